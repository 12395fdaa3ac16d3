"""Token ids against the tokenizer itself, and packings against their rules."""

import math
import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from storeroom.llm import packing
from storeroom.llm.packing import pack, pack_documents
from storeroom.llm.tokens import WordTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", " ", "Hello, world!  It's we'll DON'T\tfine\r\nyes", "Élève çà Straße naïve 'S 12345 a1b2", "é Å İstanbul ΟΔΟΣ ὈΔΥΣΣΕΎΣ",
    "<|endoftext|> in <|start oftext|>x<|endoftext|>", "日本語 テスト 　 x y\x1cz\x85", "!!! ??? ...,,, a.b@c-d_e ~`{}[]\\", "x" * 3000, "😀👍🏽 ok", "word " * 9000,
]


def test_ids_equal_those_of_the_whole_text():
    plain = Tokenizer.from_file(PATH)
    for _ in range(2):
        ids, edges = WordTokenizer(PATH).encode(TEXTS)
        for text, start, stop in zip(TEXTS, edges[:-1], edges[1:]):
            assert ids[start:stop].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def check_packing(rows, capacity):
    """rows: (sequence_id, offset, length)."""
    sequences = defaultdict(list)
    for sequence, offset, length in rows:
        sequences[sequence].append((offset, length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_documents_with_odd_rows(spark):
    plain = Tokenizer.from_file(PATH)
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "again"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    found = pack_documents(docs, PATH, 256).collect()
    check_packing([(r.sequence_id, r.offset, r.length) for r in found], 256)
    expected = []
    for doc, text, _ in rows:
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        for piece, at in enumerate(range(0, len(ids), 256)):
            cut = ids[at : at + 256]
            expected.append((doc, piece, at, len(cut), zlib.crc32(cut.tobytes())))
    order = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted([(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found], key=order) == sorted(expected, key=order)
    assert pack_documents(docs.limit(0), PATH).count() == 0


def test_few_sequences_over_several_regions(spark):
    rng = np.random.default_rng(8)
    lengths = np.minimum(rng.lognormal(5.5, 1.2, 3000).astype(int) + 1, 4096).tolist()
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "row long, piece int, length long")
    placed = {r["row"]: r for r in pack(pieces, region_pieces=700).collect()}
    assert len(placed) == len(lengths)
    used = check_packing([(placed[i].sequence_id, placed[i].offset, n) for i, n in enumerate(lengths)], 4096)
    assert used <= math.ceil(sum(lengths) / 4096) + 2


def test_regions_stay_bounded_when_no_sequence_can_be_full(spark, monkeypatch):
    sizes, pack_regions = [], packing._pack_regions

    def watched(pieces, *rest):
        packed = pack_regions(pieces, *rest).cache()
        sizes.extend(r["count"] for r in packed.groupBy("region").count().collect())
        return packed

    monkeypatch.setattr(packing, "_pack_regions", watched)
    lengths = np.random.default_rng(3).integers(1400, 2001, 3000).tolist()  # two leave room, three never fit
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "row long, piece int, length long")
    placed = {r["row"]: r for r in pack(pieces, region_pieces=300).collect()}
    assert len(placed) == len(lengths)
    assert check_packing([(placed[i].sequence_id, placed[i].offset, n) for i, n in enumerate(lengths)], 4096) <= 1510
    assert max(sizes) < 600
