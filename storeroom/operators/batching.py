"""Splitting rows into bounded batches without a global window.

Rows are spread over hash buckets of the key; inside a bucket they are
numbered in key order and cut every ``max_items`` rows.  The bucket count
grows with the data (about ``rows_per_bucket`` rows each), so every window
partition stays small while the batch ids stay stable across reruns over
the same input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

# Batch ids are bucket * BUCKET_STRIDE + batch number within the bucket.
BUCKET_STRIDE = 1_000_000


def bucket_count(rows: int, max_items: int, rows_per_bucket_batches: int = 64) -> int:
    """Buckets needed so each holds about ``rows_per_bucket_batches`` full batches."""
    per_bucket = max_items * rows_per_bucket_batches
    return max(1, -(-rows // per_bucket))


def assign_batches(df: DataFrame, max_items: int, key: str, order_by: Sequence[str], buckets: int) -> DataFrame:
    """Add ``batch_id`` and ``batch_pos``: no batch holds more than ``max_items`` rows.

    Every row lies in exactly one batch and no batch is empty.  Which rows
    share a batch depends only on the data, ``max_items`` and ``buckets``.
    """
    if max_items < 1:
        raise ValueError("max_items must be at least 1")
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    numbered = df.withColumn("__bucket", bucket).withColumn(
        "__pos", F.row_number().over(Window.partitionBy("__bucket").orderBy(*order_by)) - 1
    )
    within = F.floor(F.col("__pos") / F.lit(max_items))
    return numbered.select(
        *df.columns,
        (F.col("__bucket") * F.lit(BUCKET_STRIDE) + within).cast("bigint").alias("batch_id"),
        (F.col("__pos") % F.lit(max_items)).cast("int").alias("batch_pos"),
    )
