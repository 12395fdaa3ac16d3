"""Customer report plans against their expected-results SQL, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from storeroom.jobs import customers as jobs
from storeroom.plans import customer_report as plan
from storeroom.plans import customer_report_sql as ref
from tests.compare import assert_same_rows

CASES = [
    (jobs.inactive_order_lines, ref.INACTIVE_ORDER_LINES_SQL),
    (jobs.order_line_counts, ref.ORDER_LINE_COUNTS_SQL),
    (jobs.customer_order_summary, ref.CUSTOMER_ORDER_SUMMARY_SQL),
    (jobs.customers_for_day, ref.CUSTOMERS_FOR_DAY_SQL),
    (jobs.report, ref.CUSTOMER_REPORT_SQL),
    (jobs.customer_report_backfill, ref.CUSTOMER_REPORT_BACKFILL_SQL),
    (jobs.conflicting_documents, ref.CONFLICTING_DOCUMENTS_SQL),
    (jobs.customer_day_repeats, ref.CUSTOMER_DAY_REPEATS_SQL),
    (jobs.day_key_audit, ref.DAY_KEY_AUDIT_SQL),
    (jobs.document_ids, ref.DOCUMENT_IDS_SQL),
    (jobs.customer_report_json, ref.CUSTOMER_REPORT_JSON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert assert_same_rows(job(spark, sf_dir), duck, sql) > 0


ORDERS = "customer_id string, order_id string, product string, is_active string, updated_on string"
CUSTOMERS = "customer_id string, name string, is_enabled string, updated_on string"


def test_summary_rules(spark):
    orders = spark.createDataFrame(
        [
            ("1", "A", "pen", "false", "20240115"),
            ("1", "A", "pen", "false", "20240115"),  # repeated line counts twice
            ("1", "B", "pen", "false", "20240115"),
            ("1", "C", "pen", "false", "20240115"),  # same (1, pen) as order B: appears once
            ("1", "D", 'say "hi" 100%', "false", "20240115"),
            ("1", "E", "cup", "FALSE", "20240115"),  # not exactly 'false'
            ("1", "F", "cup", "false", "2024-01-15"),  # other day text
            ("2", "G", None, "false", "20240115"),  # only NULL products: kept with []
        ],
        ORDERS,
    )
    customers = spark.createDataFrame(
        [
            ("1", None, "TRUE", "20240115"),
            ("2", "Ann", None, "20240115"),
            ("2", "Ann", None, "20240115"),  # repeated customer row fans out
            ("3", "Bob", "false", "20240115"),  # no lines: absent
        ],
        CUSTOMERS,
    )
    rows = plan.customer_report(orders, customers, "20240115", "20240201").orderBy("customer_id").collect()
    assert [r.customer_id for r in rows] == ["1", "2", "2"]
    first = rows[0]
    assert first.doc_id == "1" and first.name == "" and first.is_enabled is True
    assert [(i.qtd, i.products) for i in first.summary] == [(1, "pen"), (1, 'say "hi" 100%'), (2, "pen")]
    assert rows[1].summary == [] and rows[1].updated_on == "20240201"
    js = plan.customer_report_json(plan.customer_report(orders, customers, "20240115", "20240201"))
    texts = {r.customer_id: r.summary for r in js.collect()}
    assert texts["2"] == "[]"
    import json

    assert json.loads(texts["1"])[1] == {"qtd": 1, "products": 'say "hi" 100%'}


def test_unreadable_enabled_flag_fails(spark):
    orders = spark.createDataFrame([("1", "A", "pen", "false", "20240115")], ORDERS)
    customers = spark.createDataFrame([("1", "x", "maybe", "20240115")], CUSTOMERS)
    with pytest.raises((PySparkException, CapturedException, Exception)):
        plan.customer_report(orders, customers, "20240115", "20240201").collect()


def test_reversed_ids_keep_leading_zeros(spark):
    customers = spark.createDataFrame([("120", "a", "true", "d"), ("500", "b", "true", "d")], CUSTOMERS)
    ids = {r.customer_id: r.doc_id for r in plan.document_ids(customers).collect()}
    assert ids == {"120": "021", "500": "005"}


def test_order_item_json_matches_sql(spark, sf_dir, duck):
    assert assert_same_rows(jobs.order_item_json(spark, sf_dir), duck, ref.ORDER_ITEM_JSON_SQL, json_columns=("item",)) > 0
