"""What changes between kept daily snapshots of cancelled orders.

Snapshot rows have no key, so they are compared over all columns but the run
date, NULL equal to NULL: a changed line is one removed and one added row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

CONTENT = ("cancelled_sale_id", "original_sale_id", "cancelled_on", "reason", "product_id", "barcode", "model", "flag")


def day_diff(snapshots: DataFrame, old_day: str, new_day: str) -> DataFrame:
    """Content that two runs hold in different numbers of copies, and by how many.

    A day without a partition counts as empty.
    """
    day = F.col("run_date")
    balance = (day == new_day).cast("long") - (day == old_day).cast("long")
    changed = snapshots.where(day.isin(old_day, new_day)).groupBy(*CONTENT).agg(F.sum(balance).alias("balance"))
    return changed.where("balance <> 0").select(
        *CONTENT,
        F.when(F.col("balance") > 0, "added").otherwise("removed").alias("change"),
        F.abs("balance").alias("copies"),
    )


def history(snapshots: DataFrame) -> DataFrame:
    """One row per distinct content and unbroken series of runs that hold it.

    Runs are numbered over the distinct run dates, which a calendar bounds, the
    last one getting number 0; within one content, a run's number less its rank is constant as long as no
    run is missed.
    """
    dates = snapshots.select("run_date").distinct()
    runs = dates.select(
        "run_date",
        (1 - F.row_number().over(Window.orderBy(F.desc("run_date")))).alias("run"),
    ).withColumn("is_last", F.col("run") == 0)
    held = snapshots.select("run_date", *CONTENT).distinct().join(runs, "run_date")
    series = F.col("run") - F.row_number().over(Window.partitionBy(*CONTENT).orderBy("run"))
    return (
        held.withColumn("series", series)
        .groupBy(*CONTENT, "series")
        .agg(F.min("run_date").alias("valid_from"), F.max("run_date").alias("valid_to"), F.max("is_last").alias("is_current"))
        .drop("series")
    )


def restore(periods: DataFrame, run_date: str) -> DataFrame:
    """The distinct rows of one run's snapshot, taken from the history."""
    return periods.where(F.lit(run_date).between(F.col("valid_from"), F.col("valid_to"))).select(*CONTENT)
