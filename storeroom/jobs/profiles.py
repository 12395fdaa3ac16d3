"""Entry points of the approximate profiles, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeroom.plans import profiles as plan
from storeroom.sources.tables import read_table


def approx_distinct_cancelling_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cancelling clients per month of loading."""
    return plan.approx_distinct_cancelling_clients(read_table(spark, data_dir, "stage_sales"))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least 1% of product stage rows."""
    return plan.heavy_products(read_table(spark, data_dir, "stage_products"), 0.01)


def approx_load_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of the sale-to-stage delay per type code."""
    return plan.load_lag_quantiles(read_table(spark, data_dir, "stage_sales"))


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing file size quantiles per extension."""
    return plan.file_size_quantiles(read_table(spark, data_dir, "landing_files"))
