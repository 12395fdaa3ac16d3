"""Repeated passages against a plain count of every slice."""

import random
from collections import Counter

import pandas as pd
import pytest

from storeroom.llm import repeats
from storeroom.llm.repeats import ordered_repeats, remove_repeats


def plain_removal(texts, length, keep_first):
    """texts: (doc_id, bytes) in order."""
    slices = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    out, seen = {}, set()
    for doc, text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            part = text[i : i + length]
            if slices[part] > 1 and not (keep_first and part not in seen):
                gone[i : i + length] = [True] * length
            seen.add(part)
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(text), len(text) - len(kept), spans, kept)
    return out


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("most_places", [0, 2_000])
def test_removal_matches_a_plain_count(spark, monkeypatch, keep_first, most_places):
    monkeypatch.setattr(repeats, "COMMON_ROWS", most_places)
    rng = random.Random(11)
    prose = lambda n: "".join(rng.choice("abcdefg hijé") for _ in range(n))
    passages = [prose(n) for n in (199, 200, 201, 260, 700)]
    texts = [None, "", "short", "x" * 900, "x" * 450, "ab" * 300]
    for _ in range(60):
        parts = [prose(rng.randrange(0, 300)) for _ in range(3)]
        for p in rng.sample(passages, 2):
            at = rng.randrange(0, len(p))
            parts.insert(rng.randrange(4), rng.choice([p, p[at:], p[:at]]))
        texts.append("".join(parts))
    texts += [texts[10], texts[10], texts[11] + "y", texts[12][:-1]]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bytes string").repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, 200, keep_first, most_places).collect()}
    assert found == plain_removal([(i, (t or "").encode()) for i, t, _ in rows], 200, keep_first)


def test_rows_without_ids_and_no_rows(spark):
    text = "".join(random.Random(2).choices("abc def", k=500))
    docs = spark.createDataFrame([(None, text), (1, text), (None, "a")], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(docs, keep_first=False).collect()) == [0, 500, 500]
    assert remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("keep_first", [True, False])
def test_suffix_order_finds_every_earlier_match(keep_first):
    rng = random.Random(5)
    texts = [bytes(rng.choices(b"ab\0", k=rng.randrange(4, 30))) for _ in range(40)]
    pieces = pd.DataFrame({"doc": range(40), "at": 100, "bytes": texts})
    found = {(r.doc, at - 100) for r in ordered_repeats(pieces, 4, keep_first).itertuples() for at in range(r.start, r.stop + 1)}
    starts = [(doc, i) for doc, text in enumerate(texts) for i in range(len(text) - 3)]
    slices = {(doc, i): texts[doc][i : i + 4] for doc, i in starts}
    times, seen, expected = Counter(slices.values()), set(), set()
    for start in starts:
        if times[slices[start]] > 1 and (not keep_first or slices[start] in seen):
            expected.add(start)
        seen.add(slices[start])
    assert found == expected
