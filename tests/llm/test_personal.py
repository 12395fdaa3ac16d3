"""Personal data against plain patterns, and the random field on made-up examples.  All data here is invented."""

import hashlib
import itertools
import random
import re
import time

import numpy as np

from storeroom.llm.crf import ChainModel
from storeroom.llm.personal import FieldFinder, document_personal_data, luhn, pattern_spans

DIGITS = lambda m: re.sub("[^0-9]", "", m[0])
PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(DIGITS(m)) <= 19 and luhn(DIGITS(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(DIGITS(m)) <= 15),
]


def plain_spans(text):
    spans = [(m.start(), k, m.end()) for k, (_, pattern, fits) in enumerate(PLAIN) for m in re.finditer(pattern, text or "") if fits(m)]
    return sorted(spans)


def texts():
    rng = random.Random(6)
    parts = ["a.b", "@", "x-y", ".", ".com", " ", "-", "+", "1", "12", "255", "256", "007", "4111 1111 1111 1111", "4111-1111", "(555)", "555-1234", "é", "\n", "word", "😀", "378282246310005"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(3000)]


def test_luhn():
    assert luhn("4111111111111111") and luhn("378282246310005") and not luhn("4111111111111112")


def test_patterns_match_a_plain_scan():
    for text in texts():
        assert pattern_spans(text) == plain_spans(text)


def test_long_runs_take_little_time():
    start = time.perf_counter()
    for text in ("x" * 400_000, "1" * 4000 + ".", "a@" * 200_000, "1." * 200_000, "+1 " * 100_000):
        pattern_spans(text)
        FieldFinder().find([text])
    assert time.perf_counter() - start < 60


def test_decoding_finds_the_best_labels():
    rng = np.random.default_rng(0)
    model = ChainModel(["a", "b", "c"], 1)
    model.move = rng.standard_normal((3, 3))
    scores = rng.standard_normal((20, 5, 3))
    for row, labels in zip(scores, model.decode(scores)):
        value = lambda path: sum(row[t, y] for t, y in enumerate(path)) + sum(model.move[a, b] for a, b in zip(path, path[1:]))
        assert tuple(labels) == max(itertools.product(range(3), repeat=5), key=value)


def test_field_finds_looser_forms():
    found = FieldFinder().find(["please call 555-321-7654 now.", "his ssn is 321-54-9876, they say", "mail joe(at)box.example today", "In 2021 there were 12 of 300 left.", "Is the then. And 7 of it"])
    assert [[(s, e, k) for s, e, k in f] for f in found] == [[(12, 24, "phone")], [(11, 22, "id")], [(5, 23, "email")], [], []]


def test_every_row_is_returned(spark, tmp_path):
    rows = [(i, t, "clash") for i, t in enumerate([None, "", *texts()[:200]])] + [(None, "a@b.c", "x"), (5, texts()[3], "again")]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_personal_data(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    by_id = {i: ",".join(f"{PLAIN[k][0]}:{s}:{e}" for s, k, e in plain_spans(t)) for i, t, _ in rows}
    for r in found:
        assert r.base_sha256 == hashlib.sha256(by_id[r.doc_id].encode()).hexdigest()
        assert set(filter(None, by_id[r.doc_id].split(","))) <= set(r.spans.split(","))
