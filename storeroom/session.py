"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  UTC keeps rendered timestamps stable; the
# date logic itself never depends on the session zone (see functions.dates).
# AQE coalesces shuffle partitions towards the advisory size and splits
# skewed join partitions, so spark.sql.shuffle.partitions can be set high
# (about total shuffle bytes / 256 MB, thousands at 100 TB) without leaving
# many tiny tasks on small days.  Streaming state lives in RocksDB, off the
# JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}

_in_block: ContextVar[list[str] | None] = ContextVar("intermediate_tables", default=None)


def build_session(
    master: str | None = None, app_name: str = "storeroom", conf: dict[str, str] | None = None
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for job output and lineage cuts.

    This is the folder the cluster names in ``spark.checkpoint.dir``.  On a
    cluster, jobs never fall back to a machine-local temporary folder, which
    the other executors could not see; only a ``local`` session without the
    setting gets a fresh folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A local session runs on one machine, so a fresh local folder is shared by all its tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storeroom-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/storeroom/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh Parquet folder under the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    only once; executors lost later re-read the files instead of recomputing.
    """
    table, path = materialize_at(df, label)
    if (block := _in_block.get()) is not None:
        block.append(path)
    return table


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` writes inside the block when it ends; results must lie elsewhere by then."""
    written: list[str] = []
    token = _in_block.set(written)
    try:
        yield
    finally:
        _in_block.reset(token)
        for path in written:
            remove_run_folder(spark, path)


def materialize_at(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``materialize``, also returning the folder so the caller can remove it when done."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path), path


def file_system(spark: SparkSession, path: str):
    """Spark's own file system for ``path`` (local disk, HDFS, object store) and the path on it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (never one passed in from outside)."""
    files, jvm_path = file_system(spark, path)
    files.delete(jvm_path, True)
