"""The bucketed customer index against full rewrites, and which buckets a load leaves alone."""

from __future__ import annotations

from pyspark.sql import functions as F
from storeroom.plans import index_load as plan
from storeroom.sources import buckets
from storeroom.sources.buckets import (
    bucket_of,
    merged_buckets,
    publish_buckets,
    publish_layers,
    published_version,
    write_buckets,
)


def as_text(rows):
    return sorted(map(str, rows.collect()))


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    schema = "doc_id string, name string, segment string"
    rows = spark.createDataFrame([(str(i), "old", "a b%c") for i in range(2000)], schema)
    folders = write_buckets(rows, "doc_id", 16, f"{tmp_path}/first run")
    first = publish_buckets(rows, "few_touched", 16, folders, f"{tmp_path}/first run/table")
    shown = published_version(spark, "few_touched")
    assert len(folders) == 16 and shown.table == first.table and all(shown.folders[b].endswith(f) for b, f in folders.items())
    changes = spark.createDataFrame([("7", "new"), ("new one", "new")], "doc_id string, name string")
    touched = {r[0] for r in changes.select(bucket_of("doc_id", 16)).collect()}
    merge = lambda held, changed: plan.upsert(held, changed, "doc_id", ["name"])
    after = merged_buckets(spark, shown, changes, "doc_id", merge, f"{tmp_path}/second")
    assert {b for b in after if after[b] != shown.folders[b]} == touched
    publish_buckets(rows, "few_touched", 16, after, f"{tmp_path}/second/table")
    assert as_text(spark.table("few_touched")) == as_text(merge(rows, changes))
    assert as_text(first.rows(spark)) == as_text(rows)  # those who still read the old version find it whole


def rows_scanned(df):
    """Rows that the Parquet reader handed on, before Spark filtered them."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_a_few_documents_are_found_without_reading_the_rest(spark, tmp_path):
    rows = spark.range(0, 40_000, 2).selectExpr("format_string('%06d', id) AS doc_id", "'n' AS name")
    folders = write_buckets(rows, "doc_id", 4, f"{tmp_path}/buckets")
    version = publish_buckets(rows, "looked_up", 4, folders, f"{tmp_path}/table")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = version.find(spark, "doc_id", ["000010", "000012", "000011"])
        assert sorted(r.doc_id for r in found.collect()) == ["000010", "000012"]
        assert 0 < rows_scanned(version.find(spark, "doc_id", ["000010"])) < 6_000
        assert rows_scanned(version.find(spark, "doc_id", ["000011"])) == 0  # between others, but in no Bloom filter
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert version.find(spark, "doc_id", []).count() == 0


def test_layers_are_merged_by_readers_and_taken_in_by_the_next_rewrite(spark, tmp_path):
    rows = spark.createDataFrame([(str(i), "old", "s") for i in range(100)], "doc_id string, name string, segment string")
    first = publish_buckets(rows, "layered", 4, write_buckets(rows, "doc_id", 4, f"{tmp_path}/first"), f"{tmp_path}/table")
    days = {"20240102": [("7", "b"), ("new", "b")], "20240103": [("7", None), ("8", "c")], "20240104": [("9", "too late")]}
    changes = {day: spark.createDataFrame(found, "doc_id string, name string") for day, found in days.items()}
    for day, found in changes.items():
        found.withColumn("day", F.lit(day)).write.mode("append").partitionBy("day").parquet(f"{tmp_path}/changes")
    publish_layers(spark, "layered", first, "doc_id", f"{tmp_path}/changes", ("day", "20240102", "20240103"))
    merge = lambda held, changed: plan.upsert(held, changed, "doc_id", ["name"])
    expected = merge(merge(rows, changes["20240102"]), changes["20240103"])
    shown = published_version(spark, "layered")
    assert as_text(spark.newSession().table("layered")) == as_text(shown.rows(spark)) == as_text(expected)
    assert {tuple(r) for r in shown.find(spark, "doc_id", ["7", "new", "1"]).collect()} == {("7", None, "s"), ("new", "b", None), ("1", "old", "s")}
    after = merged_buckets(spark, shown, changes["20240104"], "doc_id", merge, f"{tmp_path}/second")
    publish_buckets(rows, "layered", 4, after, f"{tmp_path}/second/table")
    assert published_version(spark, "layered").merged is None
    assert as_text(spark.table("layered")) == as_text(merge(expected, changes["20240104"]))
