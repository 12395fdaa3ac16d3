"""Index-load plans against their expected-results SQL, plus delivery and load behaviour."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from storeroom.functions.receipts import DOCUMENT_MISSING
from storeroom.plans import index_load as plan
from storeroom.plans.customer_report import report_documents
from tests.compare import parse_json_lines


def test_ndjson_files_hold_each_action_once(spark, tmp_path):
    from storeroom.sources.bulk import NdjsonFileTransport, batch_actions, deliver

    actions = spark.range(0, 1234).select(
        F.format_string("%05d", "id").alias("doc_id"),
        F.concat(F.lit('{"index":{"_id":"'), F.format_string("%05d", "id"), F.lit('"}}\n{"a":1}\n')).alias("action"),
    )
    batched = batch_actions(actions, 100)
    folder = str(tmp_path / "out")
    log = deliver(batched, NdjsonFileTransport(folder), str(tmp_path / "log")).collect()
    assert sum(r.actions for r in log) == 1234 and all(r.actions <= 100 for r in log)
    files = sorted(os.listdir(folder))
    assert len(files) == len(log) and all(f.startswith("batch-") and f.endswith(".ndjson") for f in files)
    ids = []
    for name in files:
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            lines = parse_json_lines(fh.read())
        ids += [dict(line)["index"] for line in lines[0::2]]
    assert len(ids) == 1234 and len(set(ids)) == 1234


def test_two_pass_load_inserts_only_missing_documents(spark):
    report = spark.createDataFrame(
        [("1", "a", "1", True, [], "20240201"), ("2", "b", "2", None, None, "20240201"), ("3", "c", "3", False, [], "20240201")],
        "doc_id string, name string, customer_id string, is_enabled boolean, "
        "summary array<struct<qtd:bigint,products:string>>, updated_on string",
    )
    docs = report_documents(report)

    def canned(actions):
        # Made-up index answers for the test: 1 is missing, 2 hits a version conflict.
        status = F.when(F.col("doc_id") == "1", 404).when(F.col("doc_id") == "2", 409).otherwise(200)
        error = F.when(F.col("doc_id") == "1", F.lit(DOCUMENT_MISSING)).when(F.col("doc_id") == "2", F.lit("version_conflict_engine_exception"))
        return actions.select("doc_id", "action", status.alias("status"), error.alias("error_type"), F.lit(None).cast("string").alias("reason"))

    actions, receipts = plan.two_pass_load(docs, canned)
    got = sorted((r.doc_id, r.action) for r in actions.collect())
    assert got == [("1", "index"), ("1", "update"), ("2", "update"), ("3", "update")]
    assert receipts.count() == 4
    payload = {r.doc_id: json.loads(r.payload) for r in actions.where("action = 'update'").collect()}
    assert payload["2"]["doc"]["summary"] == [] and payload["2"]["doc"]["flagEnabled"] is None


def test_upsert_is_idempotent_and_keeps_other_fields(spark, sf_dir):
    from storeroom.jobs import customers
    from storeroom.sources.tables import read_table

    index = read_table(spark, sf_dir, "index_documents")
    accepted, _ = plan.split_conflicts(customers.report(spark, sf_dir))
    once = plan.upsert(index, accepted, "doc_id", plan.DOCUMENT_FIELDS)
    twice = plan.upsert(once, accepted, "doc_id", plan.DOCUMENT_FIELDS)
    assert sorted(once.collect()) == sorted(twice.collect())
    segments = {r.doc_id: r.segment for r in index.collect()}
    assert all(r.segment == segments[r.doc_id] for r in once.collect() if r.doc_id in segments)


def test_supplied_null_overwrites(spark):
    target = spark.createDataFrame([("k", "old", "seg")], "doc_id string, name string, segment string")
    changes = spark.createDataFrame([("k", None), ("n", "new")], "doc_id string, name string")
    out = sorted(plan.upsert(target, changes, "doc_id", ["name"]).collect())
    assert [tuple(r) for r in out] == [("k", None, "seg"), ("n", "new", None)]


def test_two_pass_load_over_a_bulk_transport(spark, tmp_path):
    from storeroom.sources.bulk import HttpBulkTransport

    def fake_open(request, timeout):
        # Made-up index for the test: it holds every document except ids ending in "1".
        import io
        import json as js

        lines = request.data.decode("utf-8").splitlines()
        items = []
        for header in lines[0::2]:
            action, meta = next(iter(js.loads(header).items()))
            missing = action == "update" and meta["_id"].endswith("1")
            outcome = {"_id": meta["_id"], "status": 404 if missing else (201 if action == "index" else 200)}
            if missing:
                outcome["error"] = {"type": "document_missing_exception", "reason": "document missing"}
            items.append({action: outcome})
        body = js.dumps({"took": 1, "errors": True, "items": items}).encode("utf-8")

        class Response(io.BytesIO):
            def __enter__(self):
                return self

            def __exit__(self, *exc):
                return False

        return Response(body)

    report = spark.createDataFrame(
        [(f"{i}", "n", str(i), True, [], "20240201") for i in range(1, 30)],
        "doc_id string, name string, customer_id string, is_enabled boolean, "
        "summary array<struct<qtd:bigint,products:string>>, updated_on string",
    )
    transport = HttpBulkTransport("http://index.invalid:9200", "customers", "customer", opener=fake_open)
    receipts_for = plan.transport_receipts(transport, str(tmp_path / "log"), max_items=7)
    actions, receipts = plan.two_pass_load(report_documents(report), receipts_for)
    inserted = sorted(r.doc_id for r in actions.where("action = 'index'").collect())
    assert inserted == sorted(str(i) for i in range(1, 30) if str(i).endswith("1"))
    statuses = sorted((r.action, r.status) for r in receipts.collect())
    assert statuses.count(("index", 201)) == len(inserted) and len(statuses) == 29 + len(inserted)


def test_retry_rounds_against_a_walk(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 10)
    # Made-up receipts for the test: (doc_id, minutes after t, request, item, status, error type).
    raw = [
        ("a", 0, 1, 0, 429, None), ("a", 5, 2, 0, 200, None),
        ("b", 0, 1, 1, 404, "document_missing_exception"), ("b", 5, 2, 1, 201, None),
        ("c", 0, 1, 2, 400, "mapper_parsing_exception"),
        ("d", 0, 1, 3, 429, None), ("d", 1, 2, 3, 429, None), ("d", 2, 3, 3, 429, None),
        ("e", 0, 1, 4, 429, None),
        ("f", 0, 1, 5, 409, "version_conflict_engine_exception"),
        ("g", 0, 1, 6, 200, None), ("g", 1, 2, 6, 429, None), ("g", 2, 3, 6, 201, None), ("g", 3, 4, 6, 400, None),
        ("h", 0, 1, 7, 429, None), ("h", 1, 2, 7, 429, None), ("h", 2, 3, 7, 429, None), ("h", 3, 4, 7, 200, None),
        ("i", 0, 1, 8, None, None),
    ]
    rows = [(d, t + dt.timedelta(minutes=m), r, i, s, e) for d, m, r, i, s, e in raw]
    receipts = spark.createDataFrame(
        rows, "doc_id string, sent_at timestamp, request_id bigint, item_no int, status int, error_type string"
    )
    got = {(r.doc_id, r.series): (r.rounds, r.last_status, r.outcome) for r in plan.retry_rounds(receipts, 3).collect()}
    assert got == {
        ("a", 1): (2, 200, "accepted"),
        ("b", 1): (2, 201, "accepted"),
        ("c", 1): (1, 400, "failed"),
        ("d", 1): (3, 429, "exhausted"),
        ("e", 1): (1, 429, "pending"),
        ("f", 1): (1, 409, "failed"),
        ("g", 1): (1, 200, "accepted"), ("g", 2): (2, 201, "accepted"), ("g", 3): (1, 400, "failed"),
        ("h", 1): (3, 429, "exhausted"), ("h", 2): (1, 200, "accepted"),
        ("i", 1): (1, None, "failed"),
    }


def test_unreadable_responses_leave_failed_receipts(spark, tmp_path):
    from storeroom.plans import index_load

    actions = spark.createDataFrame([(str(i), "update", "{}") for i in range(10)], "doc_id string, action string, payload string")
    send = index_load.transport_receipts(lambda batch, text: ("page", "<html>busy</html>"), f"{tmp_path}/log", 4)
    receipts = send(actions).collect()
    assert sorted(r.doc_id for r in receipts) == [str(i) for i in range(10)]
    assert {r.error_type for r in receipts} == {"unreadable_response"}
