"""Near-duplicate documents by SimHash fingerprints, matched through Golay-code keys.

A document's 64-bit fingerprint holds, bit by bit, the majority of the hashes
of its word shingles.  Fingerprints within three bits of each other are found
without comparing all pairs: of four 16-bit segments at least one is free of
errors, and for some such segment the 23 bits after it hold at most two.
Those 23 bits are decoded with the perfect binary Golay code, together with
all words one bit away, which gives one to six codeword numbers each; two
words at most two bits apart always share one.  Segment and codeword number
form a key, fingerprints that share a key are compared, and links are joined
into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm.components import connected_components
from storeroom.session import materialize

MAX_BITS = 3  # the key scheme finds every pair up to this distance
SEGMENTS = 4
_GOLAY = 0b101011100011  # generator polynomial of the (23, 12) code
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_LANES = np.arange(8) * 256


def _golay_errors() -> tuple[np.ndarray, np.ndarray]:
    """The error pattern (up to three bits) of every syndrome, and the syndrome of every single bit."""
    single = []
    for bit in range(23):
        word = 1 << bit
        for high in range(22, 10, -1):
            if word >> high & 1:
                word ^= _GOLAY << (high - 11)
        single.append(word)
    errors = np.zeros(2048, dtype=np.int64)
    for i in range(23):
        errors[single[i]] = 1 << i
        for j in range(i):
            errors[single[i] ^ single[j]] = 1 << i | 1 << j
            for k in range(j):
                errors[single[i] ^ single[j] ^ single[k]] = 1 << i | 1 << j | 1 << k
    return errors, np.array(single, dtype=np.int64)


_ERRORS, _SYNDROMES = _golay_errors()


def codeword_numbers(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word, the numbers of the codewords nearest to it and to its 23 neighbours (24 columns)."""
    syndrome = np.zeros(len(words), dtype=np.int64)
    for bit in range(23):
        syndrome ^= np.where(words >> bit & 1, _SYNDROMES[bit], 0)
    out = np.empty((len(words), 24), dtype=np.int64)
    out[:, 23] = (words ^ _ERRORS[syndrome]) >> 11
    for bit in range(23):
        out[:, bit] = (words ^ 1 << bit ^ _ERRORS[syndrome ^ _SYNDROMES[bit]]) >> 11
    return out


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text; only A-Z are lower-cased, and a text without words gives 0."""
    words = (text or "").encode().lower().split()  # on bytes, both act on ASCII alone
    if not words:
        return 0
    length = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(length))))
    total = len(words) - length + 1
    counts = np.zeros((8, 8), dtype=np.int64)
    while block := [xxhash.xxh64_intdigest(x, 42) for x in islice(shingles, 1 << 18)]:
        octets = np.array(block, dtype="<u8").view(np.uint8).reshape(-1, 8)
        counts += np.bincount((octets + _LANES).ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(counts.ravel() * 2 > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(x, shingle_words) for x in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def match_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which fingerprints meet: row numbers and 30-bit keys, without repeats."""
    rows, keys = [], []
    for segment in range(SEGMENTS):
        turned = prints >> np.uint64(16 * segment) | prints << np.uint64((64 - 16 * segment) % 64)
        exact = (turned & np.uint64(0xFFFF)).astype(np.int64)
        after = (turned >> np.uint64(16) & np.uint64((1 << 23) - 1)).astype(np.int64)
        numbers = np.sort(codeword_numbers(after), axis=1)
        new = np.ones(numbers.shape, dtype=bool)
        new[:, 1:] = numbers[:, 1:] != numbers[:, :-1]
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append(segment << 28 | exact[row] << 12 | numbers[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _links_within(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints of one key that are connected, one per member rather than per pair."""
    open_rows = np.argsort(ids)
    while len(open_rows) > 1:
        root, open_rows = open_rows[0], open_rows[1:]
        reached = [root]
        while reached and len(open_rows):
            near = np.bitwise_count(prints[open_rows] ^ prints[reached.pop()]) <= max_bits
            hits = open_rows[near]
            if len(hits):
                yield ids[hits], np.full(len(hits), ids[root])
                reached.extend(hits)
                open_rows = open_rows[~near]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all ids whose fingerprints are chained by at most ``max_bits`` differing bits.

    ``prints`` holds distinct fingerprints with an id each.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 20_000):
                part = batch.iloc[at : at + 20_000]
                values = part["fingerprint"].to_numpy()
                rows, keys = match_keys(values.view(np.uint64))
                yield pd.DataFrame({"key": keys, "id": part["id"].to_numpy()[rows], "fingerprint": values[rows]})

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None  # the last key's rows: more may follow in the next batch
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            keys = rows["key"].to_numpy()
            last = np.searchsorted(keys, keys[-1])
            kept = rows.iloc[last:]
            yield from links_of(rows.iloc[:last])
        if kept is not None:
            yield from links_of(kept)

    def links_of(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        keys, ids = rows["key"].to_numpy(), rows["id"].to_numpy()
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], dtype=int)
        sizes = np.diff(np.r_[starts, len(keys)])
        pairs = starts[sizes == 2]
        near = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_bits]
        found = [(ids[near], ids[near + 1])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found.extend(_links_within(values[start : start + size], ids[start : start + size], max_bits))
        a, b = (np.concatenate(x) for x in zip(*found))
        if len(a):
            yield pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    keys = prints.select("id", "fingerprint").mapInPandas(keyed, "key long, id long, fingerprint long")
    return keys.repartition("key").sortWithinPartitions("key").mapInPandas(linked, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are chained by at most ``max_bits`` differing bits.

    Returns (doc_id, fingerprint, component_id) per row of ``docs``; the
    fingerprint as 16 hex digits, the component as its smallest doc_id.  Null
    and empty texts have fingerprint zero and are grouped like any other.
    Exact copies are merged before any comparison, so a document copied a
    million times costs as much as one.  Rows with a null doc_id keep their
    fingerprint and join the component of equal fingerprints.  Repeated rows
    are returned as often as they occur; other columns are not used.
    """
    prints = materialize(with_fingerprints(docs, shingle_words), "fingerprints")
    # One id stands for each distinct fingerprint; without any doc_id, the fingerprint can't lend one.
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id IS NOT NULL")
    components = connected_components(fingerprint_links(distinct, max_bits))
    named = distinct.join(components, distinct["id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, by three-word shingles and three bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
