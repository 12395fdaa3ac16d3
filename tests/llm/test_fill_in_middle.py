"""Fill-in-the-middle texts against a plain version that handles one document at a time."""

import hashlib
import re

import pytest

from storeroom.llm import fill_in_middle
from storeroom.llm.fill_in_middle import rearranged_digests, rearranged_texts

WORDS = "alpha beta  gamma\tdelta\nöl 日本 x"
TEXTS = [None, "", " ", "one", " \t\r", "ends in space ", "holds <M> already", "a\x0bb\x0cc\x1cd\x85e f", "long " * 3000, "x" * 5000]


def one_document(doc_id, text, seed=42):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    n = len(units)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    big = 2**60 + 1  # would change if it passed through a float
    made = [(i, WORDS * (i % 7 + 1)) for i in range(60)] + [(100 + i, t) for i, t in enumerate(TEXTS * 3)]
    return [*made, (big, WORDS), (None, WORDS), (None, WORDS), (5, WORDS), (5, WORDS), (5, "other text here")]


@pytest.mark.parametrize("units", [1, 3, 500])
def test_every_document_equals_the_plain_version(spark, rows, monkeypatch, units):
    monkeypatch.setattr(fill_in_middle, "PIECE_UNITS", units)
    docs = spark.createDataFrame([(*r, "kept out", 0) for r in rows], "doc_id long, text string, form string, place int").repartition(3)
    expected = []
    for doc_id, text in rows:
        n, form, prefix, middle, output = one_document(doc_id, text)
        expected.append((doc_id, n, form, prefix, middle, sha(output), sha(text or "")))
    found = [tuple(r) for r in rearranged_digests(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_texts_are_the_digested_ones(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.form, r.text) for r in rearranged_texts(docs).collect()]
    expected = []
    for doc_id, text in rows:
        _, form, _, _, output = one_document(doc_id, text)
        expected.append((doc_id, form, output))
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_an_empty_table_gives_no_rows(spark):
    assert rearranged_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
