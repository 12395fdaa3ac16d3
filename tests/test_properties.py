"""Property checks: JSON encoding round-trips any text, and the pipelines stay in the JVM."""

from __future__ import annotations

import json

from hypothesis import given, settings, strategies as st

from storeroom.functions.documents import document, document_json
from storeroom.jobs import customers, sales

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(TEXT, st.one_of(st.none(), TEXT)), min_size=1, max_size=6))
def test_document_json_round_trips_any_text(spark, items):
    summary = [{"qtd": i + 1, "products": p} for i, (_, p) in enumerate(items)]
    name = items[0][0]
    df = spark.createDataFrame(
        [(name, "1", True, summary, "20240201")],
        "name string, customer_id string, is_enabled boolean, "
        "summary array<struct<qtd:bigint,products:string>>, updated_on string",
    )
    text = df.select(document_json(document()).alias("j")).first().j
    parsed = json.loads(text)
    assert parsed["name"] == name
    assert parsed["summary"] == summary
    assert list(parsed) == ["name", "customerId", "flagEnabled", "summary", "ultimaAtualizacao"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pipelines_run_without_python_udfs(spark, sf_dir):
    for df in (sales.cancelled_orders(spark, sf_dir), customers.report(spark, sf_dir)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "Window" in plan or "HashAggregate" in plan or "ObjectHashAggregate" in plan


def test_deduplication_windows_are_partitioned_and_limited_before_the_shuffle(spark, sf_dir):
    plan = _plan(sales.latest_sales(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "SinglePartition" not in plan


SALES = "sale_id string, client_id string, original_sale_id string, type_code string, sale_date string, remark string, loaded_at timestamp"
SMALL_TEXT = st.one_of(st.none(), st.sampled_from(["", "1", "2", "a", "00.00.0000", "31.01.2024", "01.02.2024"]))


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(SMALL_TEXT, SMALL_TEXT, SMALL_TEXT, SMALL_TEXT, SMALL_TEXT, SMALL_TEXT), min_size=1, max_size=25),
    st.randoms(use_true_random=False),
)
def test_latest_sales_ignore_input_order(spark, rows, rnd):
    import datetime as dt

    from storeroom.plans.cancellations import latest_sales

    data = [(*r, dt.datetime(2024, 1, 1)) for r in rows]
    shuffled = list(data)
    rnd.shuffle(shuffled)
    a = latest_sales(spark.createDataFrame(data, SALES)).collect()
    b = latest_sales(spark.createDataFrame(shuffled, SALES).repartition(3)).collect()
    def key(row):
        return tuple((v is None, "" if v is None else str(v)) for v in row)

    assert sorted(a, key=key) == sorted(b, key=key)
    assert len(a) == len({r[0] for r in data})


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=0, max_value=400), st.integers(min_value=1, max_value=60), st.integers(min_value=1, max_value=5))
def test_batches_cover_every_row_once(spark, rows, max_items, buckets):
    from pyspark.sql import functions as F

    from storeroom.operators.batching import assign_batches

    df = spark.range(rows).select(F.format_string("k%04d", "id").alias("doc_id"))
    got = assign_batches(df, max_items, "doc_id", ["doc_id"], buckets).collect()
    assert sorted(r.doc_id for r in got) == sorted(f"k{i:04d}" for i in range(rows))
    sizes = {}
    for r in got:
        sizes.setdefault(r.batch_id, set()).add(r.batch_pos)
    assert all(len(positions) <= max_items for positions in sizes.values())
    assert all(positions == set(range(len(positions))) for positions in sizes.values())


@settings(max_examples=8, deadline=None)
@given(
    st.dictionaries(st.sampled_from("abcdefgh"), st.tuples(st.one_of(st.none(), st.text(max_size=3)), st.text(max_size=3)), max_size=6),
    st.dictionaries(st.sampled_from("abcdefghij"), st.one_of(st.none(), st.text(max_size=3)), max_size=6),
)
def test_upsert_matches_a_plain_merge(spark, target, changes):
    from storeroom.plans.index_load import upsert

    target_df = spark.createDataFrame([(k, n, s) for k, (n, s) in target.items()], "doc_id string, name string, segment string")
    changes_df = spark.createDataFrame(list(changes.items()), "doc_id string, name string")
    expected = {k: (n, s) for k, (n, s) in target.items()}
    for k, n in changes.items():
        expected[k] = (n, target[k][1] if k in target else None)
    once = upsert(target_df, changes_df, "doc_id", ["name"])
    twice = upsert(once, changes_df, "doc_id", ["name"])
    assert {r.doc_id: (r.name, r.segment) for r in once.collect()} == expected
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
