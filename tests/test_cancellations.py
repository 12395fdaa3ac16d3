"""Cancelled-orders plans against their expected-results SQL, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeroom.jobs import sales as jobs
from storeroom.plans import cancellations as plan
from storeroom.plans import cancellations_sql as ref
from storeroom.sources.tables import read_table
from tests.compare import assert_same_rows

CASES = [
    (jobs.latest_sales, ref.LATEST_SALES_SQL),
    (jobs.latest_products, ref.LATEST_PRODUCTS_SQL),
    (jobs.blank_placeholder_dates, ref.BLANK_PLACEHOLDER_DATES_SQL),
    (jobs.cancelled_sales, ref.CANCELLED_SALES_SQL),
    (jobs.cancelled_orders, ref.CANCELLED_ORDERS_SNAPSHOT_SQL),
    (jobs.cancelled_orders_calendar, ref.CANCELLED_ORDERS_CALENDAR_SQL),
    (jobs.reinstated_sales, ref.REINSTATED_SALES_SQL),
    (jobs.sale_version_summary, ref.SALE_VERSION_SUMMARY_SQL),
    (jobs.orphan_product_rows, ref.ORPHAN_PRODUCT_ROWS_SQL),
    (jobs.cancellation_counts, ref.CANCELLATION_COUNTS_SQL),
    (jobs.top_cancelled_products, ref.TOP_CANCELLED_PRODUCTS_SQL),
    (jobs.stage_exact_duplicates, ref.STAGE_EXACT_DUPLICATES_SQL),
    (jobs.stage_sample, ref.STAGE_SAMPLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert assert_same_rows(job(spark, sf_dir), duck, sql) > 0


SALE_SCHEMA = "sale_id string, client_id string, original_sale_id string, type_code string, sale_date string, remark string, loaded_at timestamp"
PRODUCT_SCHEMA = "sale_id string, product_id string, barcode string, model string, load_date string"
T0 = dt.datetime(2024, 1, 1, 12, 0)


def test_superseded_cancellation_is_excluded(spark):
    sales = spark.createDataFrame(
        [
            ("1", "c", None, "OP05", "10.01.2024", "r", T0),
            ("1", "c", None, "OP01", "11.01.2024", "r", T0),  # later version reinstates the sale
            ("2", "c", None, "OP06", "00.00.0000", "r", T0),
            ("2", "c", None, "OP06", "00.00.0000", "r", T0),  # exact repeat
            ("3", "c", None, "op05", "01.01.2024", "r", T0),  # lower case is not a cancellation
            ("", "c", None, "OP05", "01.01.2024", "r", T0),
            (None, "c", None, "OP05", "01.01.2024", "r", T0),
        ],
        SALE_SCHEMA,
    )
    products = spark.createDataFrame(
        [
            ("1", "p1", "b", "m", "20240101"),
            ("2", "p1", "b1", "m1", "20240101"),
            ("2", "p1", "b2", "m2", "20240102"),
            ("2", "p2", "b3", "m3", None),
            ("", "p1", "b", "m", "20240101"),
        ],
        PRODUCT_SCHEMA,
    )
    rows = plan.cancelled_orders(sales, products, "20240115").orderBy("product_id").collect()
    assert [(r.cancelled_sale_id, r.product_id, r.barcode, r.cancelled_on, r.flag) for r in rows] == [
        ("2", "p1", "b2", "", 0),
        ("2", "p2", "b3", "", 0),
    ]


def test_raw_text_versus_calendar_order(spark):
    sales = spark.createDataFrame(
        [
            ("1", "c", None, "OP05", "31.01.2024", "r", T0),
            ("1", "c", None, "OP01", "01.02.2024", "r", T0),
            ("1", "c", None, "OP01", "2024-03-01", "r", T0),
        ],
        SALE_SCHEMA,
    )
    raw = plan.latest_sales(sales).collect()[0]
    cal = plan.latest_sales(sales, calendar=True).collect()[0]
    assert raw.sale_date == "31.01.2024"
    assert cal.sale_date == "01.02.2024"


def test_latest_sales_ignores_input_order(spark):
    rows = [
        ("7", "c1", "5", "OP05", "01.01.2024", "a", T0),
        ("7", "c2", "5", "OP05", "01.01.2024", "a", T0),
        ("7", "c1", "6", "OP05", "01.01.2024", None, T0),
        ("7", None, "6", "OP05", "01.01.2024", None, T0),
    ]
    a = plan.latest_sales(spark.createDataFrame(rows, SALE_SCHEMA)).collect()
    b = plan.latest_sales(spark.createDataFrame(list(reversed(rows)), SALE_SCHEMA).repartition(3)).collect()
    assert a == b and a[0].original_sale_id == "6" and a[0].client_id == "c1"


def test_a_sale_with_half_of_all_loads_is_spread_over_tasks(spark, sf_dir):
    sales = read_table(spark, sf_dir, "stage_sales")
    products = read_table(spark, sf_dir, "stage_products")
    sale = plan.cancelled_sales(sales).agg(F.min("cancelled_sale_id")).first()[0]
    more = products.limit(1).crossJoin(spark.range(products.count())).select(
        F.lit(sale).alias("sale_id"), F.concat(F.lit("9"), (F.col("id") % 5000).cast("string")).alias("product_id"),
        "barcode", "model", F.lit("20240101").alias("load_date"),
    )
    skewed = products.unionByName(more)
    expected = plan.cancelled_order_lines(sales, skewed)
    spread = plan.cancelled_order_lines(sales, skewed, heavy_rows=1000)
    text = lambda lines: sorted(map(str, lines.select(sorted(lines.columns)).collect()))
    assert text(spread) == text(expected)
    # As with large tables: no join by broadcast, and no small partitions put together.
    large = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in large}
    for name, value in large.items():
        spark.conf.set(name, value)
    try:
        expected = plan.cancelled_order_lines(sales, skewed)
        spread = plan.cancelled_order_lines(sales, skewed, heavy_rows=1000)
        tasks = lambda lines: lines.where(F.col("sale_id") == sale).select(F.spark_partition_id()).distinct().count()
        assert tasks(expected) == 1 and tasks(spread) > 4
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_loads_are_not_sorted_for_the_join(spark, capsys):
    sales = spark.range(20).selectExpr(
        "concat('s', id) AS sale_id", "'c' AS client_id", "'' AS original_sale_id", "'OP05' AS type_code",
        "'01.01.2024' AS sale_date", "'' AS remark", "timestamp'2024-01-01' AS loaded_at",
    )
    products = spark.range(90).selectExpr(
        "concat('s', id % 30) AS sale_id", "concat('p', id % 45) AS product_id", "'' AS barcode", "concat('m', id) AS model",
        "'20240101' AS load_date",
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan.cancelled_order_lines(sales, products)
        lines.explain()
        got = {(r.sale_id, r.product_id): r.model for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    text = capsys.readouterr().out
    assert "ShuffledHashJoin" in text and text.count("Exchange") == 2
    loads = sorted((f"s{i % 30}", f"p{i % 45}", f"m{i}") for i in range(90) if i % 30 < 20)
    assert got == {(sale, product): model for sale, product, model in loads}
