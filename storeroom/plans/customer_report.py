"""Customer report: the build step of the daily customer index load.

For a run date the job takes the inactive order lines updated that day,
counts lines per (customer, order, product), nests each customer's distinct
(count, product) pairs into a sorted summary and joins the customer rows
updated the same day.  Customers are not de-duplicated: a customer with two
rows that day gives two documents, which the load treats as a conflict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storeroom.functions.dates import is_valid_day_key
from storeroom.functions.documents import (
    document,
    document_json,
    enabled_flag,
    reversed_doc_id,
    summary_json,
)
from storeroom.operators.nesting import count_lines, nest_distinct

# The flag value of an inactive order line, compared exactly.
INACTIVE = "false"

ORDER_COLUMNS = ("customer_id", "order_id", "product", "is_active", "updated_on")
REPORT_COLUMNS = ("doc_id", "name", "customer_id", "is_enabled", "summary", "updated_on")


def inactive_order_lines(orders: DataFrame, run_date: str) -> DataFrame:
    """Lines updated exactly on ``run_date`` (as text) whose flag is exactly 'false'."""
    return orders.select(*ORDER_COLUMNS).where(
        (F.col("updated_on") == F.lit(run_date)) & (F.col("is_active") == F.lit(INACTIVE))
    )


def order_line_counts(orders: DataFrame, run_date: str) -> DataFrame:
    """Inactive lines of the day per (customer, order, product); repeats are counted."""
    return count_lines(inactive_order_lines(orders, run_date), ["customer_id", "order_id", "product"])


def customer_order_summary(orders: DataFrame, run_date: str) -> DataFrame:
    """Each customer's sorted set of (qtd, product) pairs for the day."""
    nested = nest_distinct(order_line_counts(orders, run_date), ["customer_id"])
    return nested.select("customer_id", F.lit(run_date).alias("updated_on"), "summary")


def customers_for_day(customers: DataFrame, run_date: str) -> DataFrame:
    """Customer rows updated on ``run_date`` with defaults applied; repeats kept."""
    return customers.where(F.col("updated_on") == F.lit(run_date)).select(
        reversed_doc_id("customer_id").alias("doc_id"),
        "customer_id",
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        enabled_flag("is_enabled").alias("is_enabled"),
    )


def customer_report(orders: DataFrame, customers: DataFrame, run_date: str, as_of: str) -> DataFrame:
    """One document per customer row of the day that has inactive lines that day.

    ``as_of`` is the processing day stamped on every document, fixed once per
    run so both passes of a load carry the same stamp.
    """
    summaries = customer_order_summary(orders, run_date).select("customer_id", "summary")
    people = customers_for_day(customers, run_date)
    return people.join(summaries, "customer_id", "inner").select(
        "doc_id", "name", "customer_id", "is_enabled", "summary", F.lit(as_of).alias("updated_on")
    )


def customer_report_json(report: DataFrame) -> DataFrame:
    """The report with its summary rendered as JSON text, as the index receives it."""
    return report.withColumn("summary", summary_json("summary"))


def report_documents(report: DataFrame) -> DataFrame:
    """``(doc_id, doc)``: each report row as a typed document struct."""
    return report.select("doc_id", document().alias("doc"))


def customer_report_backfill(orders: DataFrame, customers: DataFrame, as_of: str) -> DataFrame:
    """The daily report for every day present in the work orders, in one run.

    Instead of one job per day, the day becomes a key: lines are counted and
    nested per (customer, day), and customers join on (customer, day).  Each
    day's rows equal those of a separate daily run; days match as text.
    """
    lines = orders.select(*ORDER_COLUMNS).where(
        F.col("updated_on").isNotNull() & (F.col("is_active") == F.lit(INACTIVE))
    )
    counted = count_lines(lines, ["updated_on", "customer_id", "order_id", "product"])
    nested = nest_distinct(counted, ["updated_on", "customer_id"])
    people = customers.where(F.col("updated_on").isNotNull()).select(
        F.col("updated_on").alias("run_date"),
        reversed_doc_id("customer_id").alias("doc_id"),
        "customer_id",
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        enabled_flag("is_enabled").alias("is_enabled"),
    )
    joined = people.join(
        nested.withColumnRenamed("updated_on", "run_date"), ["run_date", "customer_id"], "inner"
    )
    return joined.select(
        "run_date", "doc_id", "name", "customer_id", "is_enabled", "summary", F.lit(as_of).alias("updated_on")
    )


def conflicting_documents(report: DataFrame) -> DataFrame:
    """Doc ids produced with different contents; they would overwrite each other."""
    per_row = report.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_doc = per_row.groupBy("doc_id").agg(
        F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return per_doc.where(F.col("variants") >= 2)


def customer_day_repeats(customers: DataFrame) -> DataFrame:
    """Customers with several rows on one day, with their distinct names."""
    return (
        customers.groupBy("customer_id", "updated_on")
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("name")).alias("names"))
        .where(F.col("rows") > 1)
    )


def day_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per (table, updated_on value) and whether the value is a real yyyyMMdd day."""
    parts = [
        df.groupBy("updated_on")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "updated_on", "rows", is_valid_day_key("updated_on").alias("valid"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def document_ids(customers: DataFrame) -> DataFrame:
    """The reversed document id of every distinct customer id."""
    return customers.select("customer_id").distinct().select(
        "customer_id", reversed_doc_id("customer_id").alias("doc_id")
    )


def report_json_documents(report: DataFrame) -> DataFrame:
    """``(doc_id, document)``: each report row's document as JSON text."""
    return report.select("doc_id", document_json(document()).alias("document"))
