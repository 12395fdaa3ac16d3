"""Entry points over the order and customer work tables, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeroom.functions.documents import order_item_json as item_json
from storeroom.jobs.defaults import AS_OF, RUN_DATE
from storeroom.plans import customer_report as plan
from storeroom.sources.tables import read_table


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "work_orders")


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "work_customers")


def report(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE, as_of: str = AS_OF) -> DataFrame:
    """The daily customer report: one document per customer row of the day with inactive lines."""
    return plan.customer_report(_orders(spark, data_dir), _customers(spark, data_dir), run_date, as_of)


def inactive_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inactive order lines of the run date."""
    return plan.inactive_order_lines(_orders(spark, data_dir), RUN_DATE)


def order_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inactive lines per customer, order and product."""
    return plan.order_line_counts(_orders(spark, data_dir), RUN_DATE)


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's nested (qtd, product) summary of the run date."""
    return plan.customer_order_summary(_orders(spark, data_dir), RUN_DATE)


def customers_for_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows of the run date with defaults applied."""
    return plan.customers_for_day(_customers(spark, data_dir), RUN_DATE)


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reversed document id of every customer."""
    return plan.document_ids(_customers(spark, data_dir))


def customer_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report with the summary as JSON text."""
    return plan.customer_report_json(report(spark, data_dir))


def customer_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report for every day of the work tables in one run."""
    return plan.customer_report_backfill(_orders(spark, data_dir), _customers(spark, data_dir), AS_OF)


def conflicting_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doc ids the daily report produces with different contents."""
    return plan.conflicting_documents(report(spark, data_dir))


def customer_day_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with several rows on one day."""
    return plan.customer_day_repeats(_customers(spark, data_dir))


def day_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day key validity of both work tables."""
    return plan.day_key_audit(
        {"work_orders": _orders(spark, data_dir), "work_customers": _customers(spark, data_dir)}
    )


def order_item_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counted inactive line of the run date rendered as a summary item in JSON."""
    counts = plan.order_line_counts(_orders(spark, data_dir), RUN_DATE)
    return counts.withColumn("item", item_json("qtd", "product"))
