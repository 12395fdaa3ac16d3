"""Loads through an index that rejects, misses or doesn't answer; every answer below is made up for the test."""

from __future__ import annotations

import io
import json
import os
import urllib.error
from collections import Counter

import pytest

from storeroom.functions.documents import document
from storeroom.plans.logged_load import LoadStopped, load_documents
from storeroom.sources.bulk import HttpBulkTransport

REPORT = (
    "doc_id string, name string, customer_id string, is_enabled boolean, "
    "summary array<struct<qtd:bigint,products:string>>, updated_on string"
)


class FakeIndex:
    """Notes every sending as an empty file, so tasks in any process share what the index has seen."""

    def __init__(self, folder, rules, reachable=True):
        self.folder, self.rules, self.reachable = str(folder), rules, reachable

    def __call__(self, request, timeout):
        ids = [next(iter(json.loads(line).items())) for line in request.data.decode().splitlines()[::2]]
        if not self.reachable and any(meta["_id"] == "cut off" for _, meta in ids):
            raise urllib.error.URLError("connection lost")
        items = []
        for action, meta in ids:
            seen = sum(name.startswith(f"{action}-{meta['_id']}-") for name in os.listdir(self.folder))
            open(f"{self.folder}/{action}-{meta['_id']}-{seen}", "x").close()
            statuses = self.rules.get((meta["_id"], action), [201 if action == "index" else 200])
            status = statuses[min(seen, len(statuses) - 1)]
            outcome = {"_id": meta["_id"], "status": status}
            if status == 404:
                outcome["error"] = {"type": "document_missing_exception", "reason": "missing"}
            items.append({action: outcome})
        return io.BytesIO(json.dumps({"items": items}).encode())

    def sendings(self):
        return Counter(tuple(name.split("-")[:2]) for name in os.listdir(self.folder))


def documents(spark, ids):
    rows = spark.createDataFrame([(i, "n", i, True, [], "20240115") for i in ids], REPORT)
    return rows.select("doc_id", document().alias("doc"))


def transport(index):
    return HttpBulkTransport("http://index.invalid", "customers", opener=index)


RULES = {
    ("busy", "update"): [429, 429, 200], ("never", "update"): [429], ("new", "update"): [404],
    ("new busy", "update"): [429, 404], ("new busy", "index"): [429, 201], ("bad", "update"): [400],
}
EXPECTED = {
    ("fine", "update"): (1, 200, False), ("busy", "update"): (3, 200, False), ("never", "update"): (3, 429, True),
    ("new", "update"): (1, 404, False), ("new", "index"): (1, 201, False), ("new busy", "update"): (2, 404, False),
    ("new busy", "index"): (2, 201, False), ("bad", "update"): (1, 400, False), ("cut off", "update"): (1, 200, False),
}


def outcomes(rows):
    return {(r.doc_id, r.action): (r.sendings, r.status, r.given_up) for r in rows.collect()}


@pytest.mark.parametrize("max_items", [1, 3, 500])
def test_every_document_gets_its_last_answer(spark, tmp_path, max_items):
    index, pauses = FakeIndex(tmp_path, RULES), []
    log = f"{tmp_path}-log"
    found = load_documents(documents(spark, {d for d, _ in EXPECTED}), transport(index), log, max_items, wait=pauses.append)
    assert outcomes(found) == EXPECTED
    assert index.sendings() == {(action, doc): n for (doc, action), (n, _, _) in EXPECTED.items()}
    assert pauses == [1, 2, 4][: len(pauses)] and len(pauses) >= 2


def test_a_stopped_load_sends_only_what_has_no_answer(spark, tmp_path):
    ids, log = {d for d, _ in EXPECTED}, f"{tmp_path}-log"
    with pytest.raises(LoadStopped, match="1 requests have no answer"):
        load_documents(documents(spark, ids), transport(FakeIndex(tmp_path, RULES, reachable=False)), log, 1, pause=0)
    index = FakeIndex(tmp_path, RULES)
    answered = index.sendings()
    assert len(answered) == len(ids) - 1
    assert outcomes(load_documents(documents(spark, ids), transport(index), log, 1, pause=0)) == EXPECTED
    assert index.sendings() == {(action, doc): n for (doc, action), (n, _, _) in EXPECTED.items()}
    load_documents(documents(spark, ids), transport(index), log, 1, pause=0)  # all is answered
    assert sum(index.sendings().values()) == sum(n for n, _, _ in EXPECTED.values())


def test_unreadable_answers_count_as_rejections(spark, tmp_path):
    found = load_documents(documents(spark, ["a"]), lambda request, text: ("page", "<html>busy</html>"), f"{tmp_path}/log", pause=0)
    assert outcomes(found) == {("a", "update"): (3, None, True)}


def test_no_documents_need_no_requests(spark, tmp_path):
    assert load_documents(documents(spark, []), None, f"{tmp_path}/log").count() == 0
