"""Streaming entry points, each taking ``(spark, data_dir)``.

Each reads its table from the data folder as a stream, runs every available
micro-batch to completion into a fresh folder under the shared folder, and
returns the current result resolved from the change log.  Pointing the same
job at the same output folder again resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeroom.jobs.defaults import ARCHIVE_DAYS, AS_OF_ISO, BACKUP_ROOT, RUN_DATE
from storeroom.session import new_run_folder
from storeroom.sources.tables import table_path
from storeroom.streaming import incremental as inc


FILES_PER_BATCH = 1_000


def _stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The table as a stream, whether it is one file or a folder of part files."""
    path = table_path(data_dir, name)
    # A stream needs a folder or a pattern to list: this pattern matches the table alone.
    return inc.stream_parquet(spark, f"{path[:-1]}[{path[-1]}]", spark.read.parquet(path).schema, files_per_batch)


def _run(spark: SparkSession, label: str, changes: DataFrame) -> DataFrame:
    inc.use_rocksdb_state(spark)
    output = new_run_folder(spark, label)
    inc.run_to_completion(changes, output)
    return inc.read_changes(spark, output, changes.schema)


def stream_latest_sales(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Latest version of every sale, maintained as stage rows stream in."""
    changes = _run(spark, "stream-latest-sales", inc.latest_sale_changes(_stream(spark, data_dir, "stage_sales", files_per_batch)))
    return inc.resolve_latest_sales(changes)


def stream_cancelled_orders(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The cancelled-orders snapshot maintained as both stage tables stream in."""
    sales = _run(spark, "stream-sales", inc.latest_sale_changes(_stream(spark, data_dir, "stage_sales", files_per_batch)))
    products = _run(spark, "stream-products", inc.latest_product_changes(_stream(spark, data_dir, "stage_products", files_per_batch)))
    return inc.resolve_cancelled_orders(sales, products, RUN_DATE)


def stream_customer_summaries(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per customer and day, the nested summary of inactive lines, as order rows stream in."""
    changes = _run(spark, "stream-summaries", inc.order_line_count_changes(_stream(spark, data_dir, "work_orders", files_per_batch)))
    return inc.resolve_customer_summaries(changes)


def stream_archive_plan(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The archive plan built as listing rows stream in."""
    plan = inc.archive_plan_changes(_stream(spark, data_dir, "landing_files", files_per_batch), AS_OF_ISO, ARCHIVE_DAYS, BACKUP_ROOT)
    inc.use_rocksdb_state(spark)
    output = new_run_folder(spark, "stream-archive")
    inc.run_to_completion(plan, output, mode="append")
    return inc.resolve_archive_plan(inc.read_changes(spark, output, plan.schema))


def stream_bulk_error_counts(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running receipt counts per error type as responses stream in."""
    changes = _run(spark, "stream-errors", inc.error_count_changes(_stream(spark, data_dir, "bulk_responses", files_per_batch)))
    return inc.resolve_error_counts(changes)


def stream_load_volume_hourly(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Hourly arrival volume of sale stage rows, late rows included."""
    changes = _run(spark, "stream-hourly", inc.hourly_volume_changes(_stream(spark, data_dir, "stage_sales", files_per_batch)))
    return inc.resolve_hourly_volume(changes)
