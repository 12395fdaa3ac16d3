"""Entry points over the sale and product stages, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeroom.jobs.defaults import RUN_DATE
from storeroom.plans import cancellations as plan
from storeroom.plans import products, sale_audits, snapshot_changes
from storeroom.session import new_run_folder
from storeroom.sources.tables import read_table


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_sales")


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_products")


def latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest staged version of every sale, whole row."""
    return plan.latest_sales(_sales(spark, data_dir))


def latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest load of every (sale, product) pair."""
    return plan.latest_products(_products(spark, data_dir))


def blank_placeholder_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sale versions with the placeholder sale date blanked."""
    return plan.blank_placeholder_dates(plan.latest_sales(_sales(spark, data_dir)))


def cancelled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sale versions that are cancellations with a usable id."""
    return plan.cancelled_sales(_sales(spark, data_dir))


def cancelled_orders(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """The cancelled-orders snapshot for ``run_date`` as a DataFrame (not written)."""
    return plan.cancelled_orders(_sales(spark, data_dir), _products(spark, data_dir), run_date)


def cancelled_orders_calendar(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """The snapshot with sale versions ranked by calendar date."""
    return plan.cancelled_orders(_sales(spark, data_dir), _products(spark, data_dir), run_date, calendar=True)


def reinstated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales once cancelled whose latest version is not a cancellation."""
    return plan.reinstated_sales(_sales(spark, data_dir))


def sale_version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions, distinct versions, codes and last load per sale."""
    return plan.sale_version_summary(_sales(spark, data_dir))


def orphan_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest product loads of sales that never reached the sale stage."""
    return plan.orphan_product_rows(_sales(spark, data_dir), _products(spark, data_dir))


def cancellation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled lines per month and cancellation code."""
    return plan.cancellation_counts(plan.cancelled_order_lines(_sales(spark, data_dir), _products(spark, data_dir)))


def top_cancelled_products(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """The 20 products with most cancelled lines."""
    return plan.top_cancelled_products(cancelled_orders(spark, data_dir, run_date), 20)


def stage_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated rows of the two stage tables."""
    return plan.stage_exact_duplicates(
        {"stage_sales": _sales(spark, data_dir), "stage_products": _products(spark, data_dir)}
    )


def stage_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 sale stage rows in a fixed order."""
    return plan.stage_sample(_sales(spark, data_dir), 20)


def original_sale_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale followed back through its original-sale links to the first sale of its chain."""
    return plan.original_sale_roots(_sales(spark, data_dir))


def product_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid barcode per product, repaired where the stage damaged it."""
    return products.product_barcodes(_products(spark, data_dir))


def product_cancel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each product's sales end in a cancellation."""
    return products.product_cancel_rates(_sales(spark, data_dir), _products(spark, data_dir))


def snapshot_day_diff(spark: SparkSession, data_dir: str, old_day: str = RUN_DATE, new_day: str = "20240116") -> DataFrame:
    """Rows added to and removed from the cancelled orders between two runs."""
    return snapshot_changes.day_diff(read_table(spark, data_dir, "order_snapshots"), old_day, new_day)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept snapshots of cancelled orders folded into validity periods."""
    return snapshot_changes.history(read_table(spark, data_dir, "order_snapshots"))


def cancellation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every sale that was ever staged as cancelled."""
    return sale_audits.cancellation_outcomes(_sales(spark, data_dir), _products(spark, data_dir))


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current cancellations name each reason."""
    return sale_audits.cancellation_reasons(plan.cancelled_sales(_sales(spark, data_dir)))


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales stage with typed values; rows without faults are written as a table, the others in raw form beside it."""
    folder = new_run_folder(spark, "typed-sales")
    typed, raw = sale_audits.typed_sales(_sales(spark, data_dir))
    typed.where("size(faults) = 0").drop("faults").write.parquet(f"{folder}/typed")
    raw.write.parquet(f"{folder}/quarantine")
    return typed
