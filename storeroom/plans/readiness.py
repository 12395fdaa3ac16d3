"""Whether the daily inputs have arrived in their usual volume, before jobs turn a missing load into an empty result."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from storeroom.functions.dates import DAY_KEY_FORMAT, day_key, to_date

# The column that tells which day's load a row belongs to; times count by business day.
ARRIVAL_DAY: dict[str, Column | str] = {
    "stage_sales": "loaded_at", "stage_products": "load_date", "work_orders": "updated_on", "work_customers": "updated_on",
    "landing_files": "modified_at",
}
TIMES = ("loaded_at", "modified_at")
USUAL_DAYS = 7


def input_readiness(tables: dict[str, DataFrame], first_day: str, last_day: str) -> DataFrame:
    """(table_name, day, rows, usual, state) for every table and day from ``first_day`` to ``last_day``.

    ``usual`` is the median of the seven days before; a day without rows is
    ``missing``, and one with less than half or more than twice the usual rows
    is ``low`` or ``high``.  Only rows per day are compared, a calendar's worth.
    """
    counts = []
    for name, rows in tables.items():
        column = ARRIVAL_DAY[name]
        day = day_key(column) if column in TIMES else F.col(column)
        counts.append(rows.groupBy(day.alias("day")).agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "*"))
    spark = next(iter(tables.values())).sparkSession
    days = F.sequence(F.date_sub(F.lit(to_date(first_day)), USUAL_DAYS), F.lit(to_date(last_day)))
    calendar = spark.createDataFrame([(name,) for name in tables], "table_name string").select(
        "table_name", F.explode(F.transform(days, lambda d: F.date_format(d, DAY_KEY_FORMAT))).alias("day")
    )
    known = calendar.join(reduce(DataFrame.unionByName, counts), ["table_name", "day"], "left").fillna(0, ["rows"])
    before = Window.partitionBy("table_name").orderBy("day").rowsBetween(-USUAL_DAYS, -1)
    usual = F.sort_array(F.collect_list("rows").over(before))
    judged = known.withColumn("week", usual).where(F.col("day") >= first_day).withColumn("usual", F.col("week")[USUAL_DAYS // 2])
    state = (
        F.when(F.col("rows") == 0, "missing")
        .when(F.col("rows") * 2 < F.col("usual"), "low")
        .when(F.col("rows") > 2 * F.col("usual"), "high")
        .otherwise("usual")
    )
    return judged.select("table_name", "day", "rows", "usual", state.alias("state"))
