"""Entry points of the retention plans, each taking ``(spark, data_dir)``.

They plan from the listings in the data folder, or from the stored folders themselves; applying a plan to a real
filesystem is ``storeroom.plans.retention.apply_plan``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from storeroom.jobs.defaults import ARCHIVE_DAYS, AS_OF_ISO, BACKUP_ROOT, PURGE_DAYS, PURGE_LIMIT
from storeroom.plans import retention as plan
from storeroom.session import materialize
from storeroom.sources.files import list_folders
from storeroom.sources.tables import read_table


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def _backups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backup_dirs")


def landing_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV files of the landing folder."""
    return plan.landing_csv_files(_landing(spark, data_dir))


def archive_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which aged landing CSV files move into which backup folder."""
    return plan.archive_plan(_landing(spark, data_dir), AS_OF_ISO, ARCHIVE_DAYS, BACKUP_ROOT)


def backup_folders_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backup folders the archive step creates, with files and bytes."""
    return plan.backup_folders_needed(_landing(spark, data_dir), AS_OF_ISO, ARCHIVE_DAYS, BACKUP_ROOT)


def purge_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oldest expired backup folders, at most 100."""
    return plan.purge_plan(_backups(spark, data_dir), AS_OF_ISO, PURGE_DAYS, PURGE_LIMIT)


def purge_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purge run in which each expired backup folder goes."""
    return plan.purge_schedule(_backups(spark, data_dir), AS_OF_ISO, PURGE_DAYS, PURGE_LIMIT)


def retention_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan every action of the nightly retention run: archive moves and capped purges.

    ``storeroom.plans.retention.apply_plan`` carries the plan out and returns a status per path.
    """
    return plan.retention_plan(
        _landing(spark, data_dir), _backups(spark, data_dir), AS_OF_ISO, ARCHIVE_DAYS, PURGE_DAYS, BACKUP_ROOT, PURGE_LIMIT
    )


def stored_files(spark: SparkSession, landing: str, backup_root: str) -> DataFrame:
    """What retention works on, as it is stored: the CSV files of the landing folder and the backup folders."""
    entries = list_folders(spark, [landing, backup_root])
    in_landing = F.substring_index("path", "/", -1) == F.substring(F.col("path"), len(landing.rstrip("/")) + 2, 1 << 30)
    is_landing = F.col("path").startswith(landing.rstrip("/") + "/") & in_landing
    csv = (F.col("kind") == "file") & is_landing & F.col("path").endswith(plan.CSV_SUFFIX)
    return entries.where(csv | ((F.col("kind") == "folder") & ~is_landing))


def stored_retention_plan(
    spark: SparkSession, landing: str, backup_root: str, as_of: str, archive_days: int = ARCHIVE_DAYS, purge_days: int = PURGE_DAYS
) -> DataFrame:
    """The nightly run's plan from what is stored, without a prepared listing."""
    stored = materialize(stored_files(spark, landing, backup_root), "stored-files")
    return plan.retention_plan(
        stored.where("kind = 'file'"), stored.where("kind = 'folder'"), as_of, archive_days, purge_days, backup_root, PURGE_LIMIT
    )


def run_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business day of every landing file."""
    return plan.run_day_keys(_landing(spark, data_dir))


def landing_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily landing volume by business day."""
    return plan.landing_volume_daily(_landing(spark, data_dir))
