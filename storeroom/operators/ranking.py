"""Global ranking by day without a single-partition window.

Rows are ranked by (day, tie-break).  The rank of a row is the number of
rows on earlier days plus its position within its own day.  Only the
per-day counts, one row per distinct day, go through an unpartitioned
running sum; a calendar bounds that table (about 366 rows a year), however
many rows each day holds.  The within-day position is a window partitioned
by day, and the day offsets join back by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def rank_by_day(df: DataFrame, day: str, tie_break: str, name: str = "rank") -> DataFrame:
    """Add a 1-based rank over (``day``, ``tie_break``) ascending; ``day`` must not be NULL."""
    per_day = df.groupBy(day).agg(F.count(F.lit(1)).alias("__day_rows"))
    offsets = per_day.select(
        day,
        (F.sum("__day_rows").over(Window.orderBy(day).rowsBetween(Window.unboundedPreceding, -1))).alias("__before"),
    )
    within = df.withColumn("__pos", F.row_number().over(Window.partitionBy(day).orderBy(tie_break)))
    return within.join(offsets, day, "inner").select(
        *df.columns,
        (F.coalesce(F.col("__before"), F.lit(0)) + F.col("__pos")).cast("int").alias(name),
    )
