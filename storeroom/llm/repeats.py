"""Long passages that occur more than once, by suffix order and longest previous factors.

A passage repeats an earlier one where its longest previous factor, the longest
match with any earlier position, reaches the wanted length.  One suffix order
over a whole corpus would need a row per byte.  So suffixes are first brought
together by an anchor chosen from their own first ``length`` bytes: equal ones
share it, and most anchors occur once and are done with.  Copies of a whole
stretch of suffixes are settled by their hashes, and one copy of each stretch
goes on.  The suffixes that share an anchor are then put in order and compared
byte by byte with their neighbours.  Where neighbours agree on ``length`` bytes,
the smallest position of the run is the earlier match of all others.  Anchors in
very many places would fill a task; their suffixes are told apart by longer
anchors instead, and at last one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm.anchors import OTHER_VALUES, RollingHash, mix, window_groups
from storeroom.session import intermediate_tables, materialize, materialize_at

JOINED_BYTES = 4_000_000  # texts are hashed together, about this much at a time
SORTED_SUFFIXES = 200_000  # suffixes are put in order together, about this many at a time
MOST_PLACES = 2_000  # suffixes whose anchor occurs in more places are not put in order in one task
COMMON_ROWS = 50_000  # keys with more rows are dealt over several tasks
COMMON_PARTS = 64
STRETCH = "doc long, start long, stop long"  # suffix starts from start to stop, both included


def _packed(docs: DataFrame) -> DataFrame:
    """(doc, bytes) with each text compressed, as whole texts are shuffled by document."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        press = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"], "bytes": [press.compress(x) for x in batch["bytes"]]})

    return docs.mapInPandas(pack, "doc long, bytes binary")


def _groups(pieces: DataFrame, length: int, gram: int) -> DataFrame:
    """Starts of all ``length``-byte slices of ``pieces`` (doc, at, bytes), grouped by anchor."""

    def group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = (batch["bytes"].str.len().cumsum() // JOINED_BYTES).to_numpy()
            for number in np.unique(part):
                rows = batch[part == number]
                data = np.frombuffer(b"".join(rows["bytes"]), dtype=np.uint8)
                if len(data) < length:
                    continue
                ends = rows["bytes"].str.len().cumsum().to_numpy()
                begins = np.r_[0, ends[:-1]]
                hashes, others = RollingHash(data), RollingHash(data, OTHER_VALUES)
                anchor, place, first, last = window_groups(hashes, length, gram)
                # Keep the starts whose slices lie in one piece: the one that holds their anchor.
                piece = np.searchsorted(ends, place, side="right")
                first, last = np.maximum(first, begins[piece]), np.minimum(last, ends[piece] - length)
                inside = first <= last
                anchor, place, first, last, piece = (x[inside] for x in (anchor, place, first, last, piece))
                stretch = hashes.slices(first, last + length) ^ mix((place - first).astype(np.uint64))
                shift = rows["at"].to_numpy()[piece] - begins[piece]
                yield pd.DataFrame(
                    {
                        "anchor": anchor.view(np.int64),
                        "stretch": stretch.view(np.int64),
                        "other": others.slices(first, last + length).view(np.int64),
                        "doc": rows["doc"].to_numpy()[piece],
                        "start": first + shift,
                        "stop": last + shift,
                    }
                )

    return pieces.mapInPandas(group, f"anchor long, stretch long, other long, {STRETCH}")


def _with_facts(rows: DataFrame, facts: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with ``facts``, which holds how many ``times`` each key occurs in them.

    Rows of common keys are dealt over several tasks.  Fewer than a thousand keys can be that common.
    """
    total = facts.agg(F.sum("times")).first()[0] or 0
    common = [r[0] for r in facts.where(F.col("times") > max(COMMON_ROWS, total // 1000)).select(keys[0]).collect()]
    if not common:
        return rows.join(facts, keys, how)
    is_common = F.col(keys[0]).isin(common)
    part = F.when(is_common, F.pmod(F.hash("doc", "start"), F.lit(COMMON_PARTS))).otherwise(0)
    parts = F.when(is_common, F.sequence(F.lit(0), F.lit(COMMON_PARTS - 1))).otherwise(F.array(F.lit(0)))
    return rows.withColumn("part", part).join(facts.withColumn("part", F.explode(parts)), [*keys, "part"], how).drop("part")


def _judged(groups: DataFrame, keep_first: bool) -> DataFrame:
    """Groups whose anchor occurs again: ``repeated`` if their whole stretch does, ``open`` if single starts may differ.

    Where an anchor has several stretches, one copy of each stays open, so that the others' parts can be found in it.
    ``places`` tells how often the anchor occurs.
    """
    anchors = groups.groupBy("anchor").agg(
        F.count("*").alias("times"), (F.min("stretch") != F.max("stretch")).alias("mixed")
    )
    near = _with_facts(groups, materialize(anchors.where("times > 1"), "anchors"), ["anchor"])
    near = materialize(near.withColumnRenamed("times", "places"), "stretches")
    same = ["stretch", "other"]
    seen = near.groupBy(same).agg(F.count("*").alias("times"), F.min(F.struct("doc", "start")).alias("earliest"))
    is_first = F.col("times").isNull() | (F.struct("doc", "start") == F.col("earliest"))
    repeated = F.col("times").isNotNull() & ~is_first if keep_first else F.col("times").isNotNull()
    return _with_facts(near, materialize(seen.where("times > 1"), "copies"), same, "left").select(
        "anchor", "places", "doc", "start", "stop", repeated.alias("repeated"), (F.col("mixed") & is_first).alias("open")
    )


def _cut(texts: DataFrame, stretches: DataFrame, length: int) -> DataFrame:
    """The bytes of each stretch with its slices, as pieces (anchor, places, doc, at, bytes)."""
    per_doc = stretches.groupBy("doc").agg(F.collect_list(F.struct("anchor", "places", "start", "stop")).alias("open"))
    columns = ["anchor", "places", "doc", "at", "bytes"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for doc, data, spans in zip(batch["doc"], batch["bytes"], batch["open"]):
                text = unpack.decompress(data)
                rows += [(s["anchor"], s["places"], doc, s["start"], text[s["start"] : s["stop"] + length]) for s in spans]
                if len(rows) > 20_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    return texts.join(per_doc, "doc").mapInPandas(cut, "anchor long, places long, doc long, at long, bytes binary")


def ordered_repeats(pieces: pd.DataFrame, length: int, keep_first: bool) -> pd.DataFrame:
    """Starts (doc, start, stop) in ``pieces`` (doc, at, bytes) whose longest previous factor has ``length`` bytes.

    Pieces come in the order of the texts.  Without ``keep_first``, matches with later starts count too.
    """
    data = np.frombuffer(b"".join(pieces["bytes"]), dtype=np.uint8)
    sizes = pieces["bytes"].str.len().to_numpy()
    counts = sizes - length + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[(np.cumsum(sizes) - sizes)[piece] + inside]
    # The sort is stable: equal suffixes stay in the order of the texts, so the first of a run is the earliest.
    column = pa.FixedSizeBinaryArray.from_buffers(pa.binary(length), len(suffixes), [None, pa.py_buffer(suffixes)])
    order = pc.sort_indices(column).to_numpy()
    suffixes = suffixes[order]
    agree = (suffixes[1:] == suffixes[:-1]).all(axis=1)
    found = np.zeros(len(piece), dtype=bool)
    found[order[1:][agree]] = True
    if not keep_first:
        found[order[:-1][agree]] = True
    at = np.flatnonzero(found)
    breaks = (np.diff(at) > 1) | (np.diff(piece[at]) > 0)
    first, last = at[np.r_[True, breaks][: len(at)]], at[np.r_[breaks, True][: len(at)]]
    docs, shift = pieces["doc"].to_numpy(), pieces["at"].to_numpy()
    return pd.DataFrame({"doc": docs[piece[first]], "start": shift[piece[first]] + inside[first], "stop": shift[piece[last]] + inside[last]})


def _in_suffix_order(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated starts in ``pieces``, each anchor's in one task."""

    def search(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        before = (rows["bytes"].str.len() - length + 1).cumsum() // SORTED_SUFFIXES
        for _, part in rows.groupby(before.groupby(rows["anchor"]).transform("first")):
            yield ordered_repeats(part, length, keep_first)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # the last anchor's pieces, which may go on in the next batch
        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True)
            is_last = rows["anchor"] == rows["anchor"].iloc[-1]
            rest = rows[is_last]
            yield from search(rows[~is_last])
        if rest is not None:
            yield from search(rest)

    by_anchor = pieces.repartition("anchor").sortWithinPartitions("anchor", "doc", "at")
    return by_anchor.select("anchor", "doc", "at", "bytes").mapInPandas(run, STRETCH)


def repeated_stretches(texts: DataFrame, length: int = 200, keep_first: bool = True, most_places: int = MOST_PLACES) -> DataFrame:
    """Starts (doc, start, stop) of all ``length``-byte slices of ``texts`` (doc, bytes) that occur before.

    With ``keep_first=False``, starts of all slices that occur anywhere else.
    """
    rough, fine = length // 4, length - length // 8
    starts = lambda judged: judged.where("repeated").select("doc", "start", "stop")
    with intermediate_tables(texts.sparkSession):
        judged = _judged(_groups(texts.select("doc", F.lit(0).alias("at"), "bytes"), length, rough), keep_first)
        judged = materialize(judged, "judged")
        pieces = materialize(_cut(_packed(texts), judged.where("open"), length), "pieces")
        found = starts(judged).union(_in_suffix_order(pieces.where(F.col("places") <= most_places), length, keep_first))
        # Longer anchors for the suffixes whose anchor is too common.
        pieces = pieces.where(F.col("places") > most_places)
        judged = materialize(_judged(_groups(pieces, length, fine), keep_first), "judged")
        found = found.union(starts(judged))
        # What is left is a few starts around each edge: take every one by itself.
        pieces = _narrowed(pieces, judged.where("open"), length)
        found = found.union(starts(_judged(_groups(pieces, length, length), keep_first)))
        return materialize_at(found, "repeats")[0]


def _narrowed(pieces: DataFrame, stretches: DataFrame, length: int) -> DataFrame:
    """Cut ``pieces`` down to ``stretches``, each of which lies within one of them."""
    whole = pieces.groupBy("doc").agg(F.collect_list(F.struct("at", "bytes")).alias("pieces"))
    inner = stretches.join(whole, "doc").select(
        "doc", "start", "stop",
        F.expr(f"filter(pieces, p -> p.at <= start AND p.at + length(p.bytes) >= stop + {length})[0]").alias("piece"),
    )
    data = F.expr(f"substring(piece.bytes, CAST(start - piece.at AS INT) + 1, CAST(stop - start AS INT) + {length})")
    return inner.select("doc", F.col("start").alias("at"), data.alias("bytes"))


def remove_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True, most_places: int = MOST_PLACES) -> DataFrame:
    """Cut passages of at least ``length`` bytes that occur before, in the same or another document.

    Texts are compared as UTF-8 bytes, in the order of doc_id and position;
    matches never cross documents.  The first occurrence stays, unless
    ``keep_first`` is false: then every occurrence goes.  Returns per row
    (doc_id, n_bytes, n_removed, n_spans, kept), ``kept`` being the remaining
    bytes; a cut may split a character.  Null texts count as empty and short
    ones stay whole.  doc_id must tell texts apart: rows with the same doc_id
    must be copies, and count as repeats of each other; rows without one are told apart by their text.
    """
    key = F.coalesce("doc_id", F.xxhash64("text"))
    texts = docs.select(key.alias("doc"), F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    stretches = repeated_stretches(texts, length, keep_first, most_places)
    per_doc = stretches.groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    rows = docs.select("doc_id", key.alias("doc"), F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for data, spans in zip(batch["bytes"], batch["spans"]):
                if spans is None:
                    out.append((len(data), 0, 0, data))
                    continue
                edges = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(edges, [s["start"] for s in spans], 1)
                np.add.at(edges, [s["stop"] + length for s in spans], -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                n_spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                out.append((len(data), len(data) - len(kept), n_spans, kept))
            frame = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            frame.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield frame

    # Ids travel as text, as pandas would turn a column with nulls into floats.
    kept = rows.join(per_doc, "doc", "left").select(F.col("doc_id").cast("string"), "bytes", "spans").mapInPandas(
        cut, "doc_id string, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return kept.withColumn("doc_id", F.col("doc_id").cast("long"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is 200-byte passages that occur anywhere else, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    cut = remove_repeats(docs, length=200, keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
