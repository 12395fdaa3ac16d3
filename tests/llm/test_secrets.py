"""Secret spans against a plain scan.  All credentials here are made up for the test."""

import hashlib
import random
import re

from storeroom.llm.secrets import RULES, document_secrets, find_secrets, redact, trigram_query

PLAIN = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
]


def plain_spans(text):
    spans = [(m.start(), order, m.end(), kind) for order, (kind, pattern, fits) in enumerate(PLAIN) for m in pattern.finditer(text or "") if fits(m)]
    return [f"{kind}:{start}:{stop}" for start, _, stop, kind in sorted(spans)]


def texts():
    rng = random.Random(2)
    parts = ["password", "PassWd", "api_key", "APIKEY", "secret", "token", '"', "'", " ", "  ", ":", "=", "abc", "abcdef", "é", "😀", "\n", "AKIA", "0a1b2c3d4e5f", "ABCDEFGH12345678", "x.y-z", "f" * 24]
    return [None, "", "token=token: abcdef", "b" * 100_000, "secret: " + "a1" * 30] + ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(400)]


def test_queries_hold_what_a_match_needs():
    queries = {r.kind: trigram_query(r.pattern) for r in RULES}
    assert queries["hex"] is None and queries["access"] == [["aki", "kia"]]
    assert ["api", "ike", "key", "pik"] in queries["assign"] and len(queries["assign"]) == 6


def test_spans_match_a_plain_scan(spark, tmp_path):
    rows = [(i, t, "clash") for i, t in enumerate(texts())] + [(None, "password=hunter22", "x"), (7, texts()[7], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kinds string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = document_secrets(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    by_id = {i: plain_spans(t) for i, t, _ in rows}
    for r in found:
        assert r.spans == ",".join(by_id[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
        assert r.n_hex == sum(s.startswith("hex") for s in by_id[r.doc_id])
    assert find_secrets(docs.limit(0)).count() == 0


def test_redaction(spark):
    rows = [(1, "é token=0123456789abcdef0123456789 end"), (2, "clean"), (3, None), (4, "AKIA" + "Z" * 16)]
    found = redact(find_secrets(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {r.doc_id: r.text for r in found.collect()} == {1: "é [SECRET] end", 2: "clean", 3: None, 4: "[SECRET]"}
    assert found.columns == ["doc_id", "text"]


def test_texts_with_many_secrets(spark):
    rng = random.Random(4)
    parts = [rng.choice(["é ", "no secret ", ""]) + "token=" + "".join(rng.choices("0123456789abcdefXYZ", k=rng.randrange(4, 40))) + " " for _ in range(3_000)]
    text = "".join(parts)
    found = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert [f"{s.kind}:{s.start}:{s.stop}" for s in found.first().secrets] == plain_spans(text)
    clean, at = "", 0
    for start, stop in sorted((int(s.split(":")[1]), int(s.split(":")[2])) for s in plain_spans(text)):
        if start >= at:
            clean += text[at:start] + "[SECRET]"
        at = max(at, stop)
    assert redact(found).first().text == clean + text[at:]
