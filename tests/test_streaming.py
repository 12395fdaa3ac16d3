"""Streaming jobs: final results equal the batch queries, and a restart resumes correctly."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pytest

from storeroom.jobs import streams as jobs
from storeroom.plans import cancellations as plan
from storeroom.plans import streaming_sql as ref
from storeroom.sources.tables import read_table, table_path
from storeroom.streaming import incremental as inc
from tests.compare import assert_same_rows, spark_rows

CASES = [
    (jobs.stream_latest_sales, ref.STREAM_LATEST_SALES_SQL),
    (jobs.stream_cancelled_orders, ref.STREAM_CANCELLED_ORDERS_SQL),
    (jobs.stream_customer_summaries, ref.STREAM_CUSTOMER_SUMMARIES_SQL),
    (jobs.stream_archive_plan, ref.STREAM_ARCHIVE_PLAN_SQL),
    (jobs.stream_bulk_error_counts, ref.STREAM_BULK_ERROR_COUNTS_SQL),
    (jobs.stream_load_volume_hourly, ref.STREAM_LOAD_VOLUME_HOURLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_result_matches_batch_sql(spark, small_dir, job, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("stage_sales", "stage_products", "work_orders", "landing_files", "bulk_responses"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(small_dir, name)}')")
    assert assert_same_rows(job(spark, small_dir), con, sql) > 0


def _split(spark, small_dir, name, folder, parts):
    # Shuffle rows across files so late versions arrive in any order.
    df = read_table(spark, small_dir, name)
    df.repartition(parts).write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_restart_resumes_without_losing_or_repeating_rows(spark, small_dir, tmp_path):
    staged, source = str(tmp_path / "staged"), str(tmp_path / "source")
    os.makedirs(source)
    files = _split(spark, small_dir, "stage_sales", staged, 6)
    schema = read_table(spark, small_dir, "stage_sales").schema
    output = str(tmp_path / "out")
    for batch in (files[:3], files[3:]):
        for name in batch:
            shutil.copy(os.path.join(staged, name), os.path.join(source, name))
        stream = inc.stream_parquet(spark, source, schema)
        changes = inc.latest_sale_changes(stream)
        inc.run_to_completion(changes, output)
    result = inc.resolve_latest_sales(inc.read_changes(spark, output, changes.schema))
    expected = plan.latest_sales(read_table(spark, small_dir, "stage_sales"))
    assert Counter(spark_rows(result, expected.columns)) == Counter(spark_rows(expected))
    committed = os.listdir(os.path.join(output, "checkpoint", "commits"))
    assert len([c for c in committed if not c.startswith(".")]) == len(files)


def test_resent_request_counts_once(spark, small_dir, tmp_path):
    responses = read_table(spark, small_dir, "bulk_responses")
    source = str(tmp_path / "responses")
    responses.write.parquet(f"{source}/a")
    responses.write.parquet(f"{source}/b")  # every request arrives twice
    stream = inc.stream_parquet(spark, f"{source}/*", responses.schema)
    changes = inc.error_count_changes(stream)
    out = str(tmp_path / "out")
    inc.run_to_completion(changes, out)
    twice = {r.error_type: r.items for r in inc.resolve_error_counts(inc.read_changes(spark, out, changes.schema)).collect()}
    once = {r.error_type: r.items for r in jobs.stream_bulk_error_counts(spark, small_dir).collect()}
    assert twice == once


def test_folded_change_log_gives_the_same_result(spark, small_dir, tmp_path):
    staged, source = str(tmp_path / "staged"), str(tmp_path / "source")
    os.makedirs(source)
    files = _split(spark, small_dir, "stage_sales", staged, 6)
    schema = read_table(spark, small_dir, "stage_sales").schema
    output = str(tmp_path / "out")
    for batch in (files[:2], files[2:4], files[4:]):
        for name in batch:
            shutil.copy(os.path.join(staged, name), os.path.join(source, name))
        changes = inc.latest_sale_changes(inc.stream_parquet(spark, source, schema))
        inc.run_to_completion(changes, output)
        if batch is not files[4:]:
            assert inc.compact_changes(spark, output, changes.schema, ["sale_id"]) is not None
    log = inc.read_changes(spark, output, changes.schema)
    result = inc.resolve_latest_sales(log)
    expected = plan.latest_sales(read_table(spark, small_dir, "stage_sales"))
    assert Counter(spark_rows(result, expected.columns)) == Counter(spark_rows(expected))
    # The read covers the newest folded log and the batches after it, not the whole log.
    whole_log = spark.read.parquet(os.path.join(output, "changes")).count()
    assert log.count() < whole_log


def test_a_folder_of_part_files_gives_the_same_rows(spark, small_dir, tmp_path):
    from storeroom.jobs import streams

    spark.read.parquet(f"{small_dir}/stage_sales.parquet").repartition(3).write.parquet(f"{tmp_path}/stage_sales.parquet")
    one = streams.stream_load_volume_hourly(spark, small_dir).collect()
    parts = streams.stream_load_volume_hourly(spark, str(tmp_path), files_per_batch=2).collect()
    assert one and sorted(one) == sorted(parts)
