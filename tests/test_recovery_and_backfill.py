"""Catching up, recovering and backfilling: expected-results SQL, restarts, and what must stay untouched."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from storeroom.sources.catalog import point_view
from storeroom.sources.tables import read_table


def folder_with_days(spark, source: str, folder: str, last: str) -> str:
    """A data folder whose orders end with day ``last``."""
    for table in ("work_orders", "work_customers", "index_documents"):
        rows = read_table(spark, source, table)
        rows = rows.where(F.col("updated_on") <= last) if table == "work_orders" else rows
        rows.write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_backfill_keeps_rows_that_days_share_once(spark):
    from storeroom.plans.cancellations import cancelled_order_spans, cancelled_orders_on

    loaded = F.timestamp_seconds(F.lit(1704200000))  # 2 January 2024
    sales = spark.range(50).select(
        F.col("id").cast("string").alias("sale_id"), *[F.lit("x").alias(c) for c in ("client_id", "original_sale_id", "remark")],
        F.lit("OP05").alias("type_code"), F.lit("01.01.2024").alias("sale_date"), loaded.alias("loaded_at"),
    )
    products = sales.select("sale_id", *[F.lit("p").alias(c) for c in ("product_id", "barcode", "model")], F.lit("20240103").alias("load_date"))
    spans = cancelled_order_spans(sales, products, "20240101", "20240131")
    assert spans.count() == 50  # not one copy for each of 29 days
    assert [cancelled_orders_on(spans, day).count() for day in ("20240102", "20240103", "20240131")] == [0, 50, 50]


def test_jobs_read_catalog_databases(spark, small_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS office")
    for table in ("stage_sales", "stage_products"):
        point_view(spark, f"office.{table}", f"{small_dir}/{table}.parquet")
    from storeroom.jobs.sales import cancelled_orders

    rows = lambda source: sorted(map(str, cancelled_orders(spark, source).collect()))
    assert rows("office") == rows(small_dir) != []
