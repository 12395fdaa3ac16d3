"""Fingerprints bit by bit, the key scheme's guarantee, and grouping against all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from storeroom.llm.simhash import codeword_numbers, fingerprint, fingerprint_links, match_keys, near_duplicates
from tests.llm.test_components import plain_components


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


ODD_TEXTS = [None, "", " \t\n", "One", "one two", "ÄÖ Straße É", "a b c d e f", "x " * 5000, "The cat sat on THE mat \x0b and sat"]


def test_fingerprint_matches_its_definition():
    for text in ODD_TEXTS:
        assert fingerprint(text, 3) == plain_fingerprint(text)


def test_words_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 23, 200)
    for i, j in combinations(range(23), 2):
        both = np.stack([codeword_numbers(words), codeword_numbers(words ^ (1 << i) ^ (1 << j))])
        assert all(set(a) & set(b) for a, b in zip(*both))


def test_fingerprints_three_bits_apart_share_a_key():
    rng = random.Random(5)
    base = rng.getrandbits(64)
    patterns = [rng.sample(range(64), 3) for _ in range(3000)] + [[i, i + 1, i + 2] for i in range(62)]
    near = np.array([base] + [base ^ sum(1 << b for b in p) for p in patterns], dtype=np.uint64)
    rows, keys = match_keys(near)
    own = set(keys[rows == 0])
    assert set(rows[np.isin(keys, list(own))]) == set(range(len(near)))


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(7)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(400):
        value = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            value ^= 1 << bit
        prints.append(value)
    prints = sorted(set(prints))
    pairs = [(a, b) for a, b in combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    found = fingerprint_links(spark.createDataFrame(rows, "id long, fingerprint long")).collect()
    assert plain_components([(r.a, r.b) for r in found]) == plain_components(pairs)


def test_documents_with_odd_rows(spark):
    story = " ".join(f"word{i}" for i in range(400))
    texts = ODD_TEXTS + [story, story, story.replace("word7 ", "other "), story.upper()]
    rows = [(i + 10, t, "clash") for i, t in enumerate(texts)] + [(None, story, "x"), (10, None, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t, _ in rows if i is not None}
    pairs = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    lowest = plain_components(pairs)
    for r in found:
        if r.doc_id is not None:
            assert r.fingerprint == f"{prints[r.doc_id]:016x}"
            assert r.component_id == lowest.get(r.doc_id, r.doc_id)
    assert near_duplicates(docs.limit(0)).count() == 0
