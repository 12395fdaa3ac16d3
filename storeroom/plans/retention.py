"""Retention: archive aged landing files and purge expired backup folders.

Planning is a pure DataFrame job over file listings: which landing CSV files
move into which per-day backup folder, and which expired backup folders go,
oldest first and at most ``limit`` per run.  Applying a plan is separate:
executors rename each file into its backup folder through ``pyarrow.fs`` and
hand every path to be removed to a remover the caller supplies, report one
status per path, and the run fails if any path failed.  Applying is
idempotent: a file already in its backup folder counts as moved, and a
folder already gone counts as deleted.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window, functions as F

from storeroom.functions.dates import day_key, is_expired, local_date, parse_day_key
from storeroom.operators.ranking import rank_by_day
from storeroom.sources.paths import open_path

CSV_SUFFIX = ".csv"
STATUS_SCHEMA = "path string, action string, target string, status string, detail string"


def landing_csv_files(listing: DataFrame) -> DataFrame:
    """Distinct landing files whose path ends in '.csv' exactly (case-sensitive).

    Rows equal in path are copies of one listing entry, so one row per path
    is kept; the de-duplication only shuffles the CSV rows.
    """
    return listing.where(F.col("path").endswith(CSV_SUFFIX)).dropDuplicates(["path"]).select(
        "path", "modified_at", "size_bytes"
    )


def archive_candidates(listing: DataFrame, as_of: str | dt.date, archive_days: int, backup_root: str) -> DataFrame:
    """CSV files whose business day is strictly before the cutoff, with their target folder."""
    files = landing_csv_files(listing)
    aged = files.where(is_expired(local_date("modified_at"), as_of, archive_days)).withColumn(
        "day_key", day_key("modified_at")
    )
    root = backup_root.rstrip("/")
    return aged.withColumn("target", F.concat(F.lit(root + "/"), F.col("day_key")))


def archive_plan(listing: DataFrame, as_of: str | dt.date, archive_days: int, backup_root: str) -> DataFrame:
    """One row per file to archive: path, its day key and its target folder."""
    return archive_candidates(listing, as_of, archive_days, backup_root).select("path", "day_key", "target")


def backup_folders_needed(listing: DataFrame, as_of: str | dt.date, archive_days: int, backup_root: str) -> DataFrame:
    """The backup folders the archive step creates, with the files and bytes each receives."""
    return archive_candidates(listing, as_of, archive_days, backup_root).groupBy("target").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes")
    )


def expired_backups(folders: DataFrame, as_of: str | dt.date, purge_days: int) -> DataFrame:
    """Backup folders named by a real ``yyyyMMdd`` day strictly before the cutoff.

    Other names (``misc``, ``2023-10-05``, ``20231301``) are skipped.
    """
    segment = F.substring_index(F.col("path"), "/", -1)
    day = parse_day_key(segment)
    return folders.select("path", segment.alias("day_key"), day.alias("__day")).where(
        F.col("__day").isNotNull() & is_expired("__day", as_of, purge_days)
    ).select("path", "day_key")


def purge_plan(folders: DataFrame, as_of: str | dt.date, purge_days: int, limit: int) -> DataFrame:
    """The ``limit`` oldest expired folders, ranked 1 for the oldest.

    Filtering happens before the limit.  The limit is a top-k: each task
    keeps at most ``limit`` rows, and the rank is numbered over those rows.
    """
    oldest = expired_backups(folders, as_of, purge_days).orderBy("day_key", "path").limit(limit)
    return oldest.select(
        "path", "day_key", F.row_number().over(Window.orderBy("day_key", "path")).cast("int").alias("rank")
    )


def purge_schedule(folders: DataFrame, as_of: str | dt.date, purge_days: int, limit: int) -> DataFrame:
    """In which capped run each expired folder goes when the purge repeats until none remain."""
    ranked = rank_by_day(expired_backups(folders, as_of, purge_days), "day_key", "path", "rank")
    run = (F.floor((F.col("rank") - 1) / F.lit(limit)) + 1).cast("int")
    return ranked.select("path", "day_key", run.alias("run"))


def retention_plan(
    listing: DataFrame,
    folders: DataFrame,
    as_of: str | dt.date,
    archive_days: int,
    purge_days: int,
    backup_root: str,
    limit: int,
) -> DataFrame:
    """Every planned action of a nightly run: archive moves and capped purges.

    The two periods are separate parameters; with equal values a file can be
    archived and its folder purged by the same run, as a single shared
    period would do.  Planning never deletes anything.
    """
    archive = archive_plan(listing, as_of, archive_days, backup_root).select(
        "path", F.lit("archive").alias("action"), "target"
    )
    purge = purge_plan(folders, as_of, purge_days, limit).select(
        "path", F.lit("purge").alias("action"), F.lit(None).cast("string").alias("target")
    )
    return archive.unionByName(purge)


def run_day_keys(listing: DataFrame) -> DataFrame:
    """Business day of every distinct (path, modified_at) at fixed UTC-03:00."""
    return listing.select("path", "modified_at").distinct().withColumn("day_key", day_key("modified_at"))


def landing_volume_daily(listing: DataFrame) -> DataFrame:
    """Files, bytes and CSV files arriving per business day, over distinct listing rows."""
    return (
        listing.distinct()
        .groupBy(day_key("modified_at").alias("day_key"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("size_bytes").cast("bigint").alias("bytes"),
            F.count(F.when(F.col("path").endswith(CSV_SUFFIX), F.lit(1))).alias("csv_files"),
        )
    )


# --- applying a plan ----------------------------------------------------------

# remover(path) deletes one path on the storage; supplied by the caller.
Remover = Callable[[str], None]


def _applier(remover: Remover | None):
    def apply_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, action, target, claims in batch[["path", "action", "target", "claims"]].itertuples(index=False):
                try:
                    done = _apply_one(path, action, target, remover) if claims else ("failed", "another file takes that name")
                except (OSError, ValueError) as exc:
                    done = "failed", f"{type(exc).__name__}: {exc}"
                out.append((path, action, target, *done))
            yield pd.DataFrame(out, columns=["path", "action", "target", "status", "detail"])

    return apply_batches


def _apply_one(path: str, action: str, target: str | None, remover: Remover | None) -> tuple[str, str | None]:
    filesystem, local = open_path(path)
    exists = lambda place: filesystem.get_file_info(place).type != fs.FileType.NotFound
    if action == "archive":
        _, folder = open_path(target)
        destination = posixpath.join(folder, posixpath.basename(local))
        taken = exists(destination)
        if not exists(local):
            return ("already_moved", None) if taken else ("failed", "source file not found")
        if taken:
            return "failed", "the backup folder has a file of that name"
        filesystem.create_dir(folder, recursive=True)
        filesystem.move(local, destination)
        return "moved", None
    if action == "purge":
        if not exists(local):
            return "already_deleted", None
        if remover is None:
            return "left_in_place", "no remover supplied"
        remover(path)
        return "deleted", None
    return "failed", f"unknown action {action!r}"


def carry_out(plan: DataFrame, status_path: str, remover: Remover | None = None, tasks: int = 64) -> DataFrame:
    """Carry out a retention plan on the executors and return one status per path, failures included.

    Archiving renames each file into its backup day folder within the file
    system, creating only the folders that receive a file.  A name already
    taken there is a failure: nothing is overwritten and the original stays.
    Of several files that would take one name, the first by path moves.
    The library never deletes a listed path itself: each expired folder is
    handed to ``remover(path)``, a function the caller supplies for its
    storage, and reported as left in place without one.  Paths are spread over
    ``tasks`` tasks.  The status log is written once and read back, so
    inspecting it repeats no work.
    """
    same_name = Window.partitionBy("action", "target", F.substring_index("path", "/", -1)).orderBy("path")
    claims = (F.col("action") != "archive") | (F.row_number().over(same_name) == 1)
    spread = plan.select("path", "action", "target", claims.alias("claims")).repartition(tasks, "path")
    spread.mapInPandas(_applier(remover), STATUS_SCHEMA).write.mode("errorifexists").parquet(status_path)
    return plan.sparkSession.read.parquet(status_path)


def apply_plan(plan: DataFrame, status_path: str, remover: Remover | None = None, tasks: int = 64) -> DataFrame:
    """``carry_out``, raising ``RuntimeError`` when any path failed."""
    log = carry_out(plan, status_path, remover, tasks)
    failed = log.where(F.col("status") == F.lit("failed")).limit(5).collect()
    if failed:
        details = "; ".join(f"{r.path}: {r.detail}" for r in failed)
        raise RuntimeError(f"retention run failed for some paths: {details}")
    return log
