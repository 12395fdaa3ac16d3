"""Benchmark items that documents contain, whole or with small changes.

A CGK random walk reads a window character by character and, by chance, stays
on some of them; windows at a small edit distance then mostly show the same
characters at the same steps.  Sampling some steps gives a key.  Every word of
an item starts a window, so even where a fifth of the letters changed, some
windows keep some of their keys.  Places of a document where two keys agree on
where an item would begin are verified by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# With these, over nine in ten items of 85 bytes or more are found with a fifth of their letters changed; longer windows lose more.
WINDOW = 24  # bytes a walk reads on average; shorter items are looked for exactly
STEPS = 2 * WINDOW  # half of the steps stay on their character
WALKS = 3
SAMPLES = 6  # keys taken from each walk
SAMPLED_STEPS = 15
ITEMS_AT_ONCE = 50_000
FEW_WINDOWS = 16  # items with fewer windows need only one key to agree
PLACE = 32  # bytes within which keys agree on where an item begins
BATCH_BYTES = 2_000_000
STARTS_AT_ONCE = 8192  # walks taken together, few enough for the processor's cache
_SIGNS = bytes(32 if i < 128 and not chr(i).isalnum() else i for i in range(256))
_TAG_BITS = 22


def normalized(text: str | None) -> bytes:
    """Lower case, with every run of ASCII signs and white space as one space."""
    return b" ".join((text or "").lower().encode().translate(_SIGNS).split())


def _word_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero((data[1:] != 32) & (data[:-1] == 32)) + 1


class Walks:
    """The random choices of all walks, the same for items and documents."""

    def __init__(self, seed: int = 17):
        rng = np.random.default_rng(seed)
        self.moves = rng.integers(0, 2, (WALKS, STEPS, 256), dtype=np.int32).astype(np.intp)
        self.letters = rng.integers(0, 1 << 64, (STEPS, 256), dtype=np.uint64)  # a key is the sum of what its steps show
        self.sampled = np.zeros((WALKS, STEPS, SAMPLES), dtype=bool)
        for walk in range(WALKS):
            for sample in range(SAMPLES):
                self.sampled[walk, rng.choice(STEPS, SAMPLED_STEPS, replace=False), sample] = True

    def keys(self, data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """One array of keys per walk and sample for ascending ``starts``; ``data`` needs STEPS spare bytes at its end."""
        for walk in range(WALKS):
            keys = np.zeros((SAMPLES, len(starts)), dtype=np.uint64)
            for low in range(0, len(starts), STARTS_AT_ONCE):
                at = starts[low : low + STARTS_AT_ONCE]
                near, at = data[at[0] : at[-1] + STEPS].astype(np.intp), at - at[0]
                self._walk(walk, near, at, keys[:, low : low + STARTS_AT_ONCE])
            yield from keys

    def _walk(self, walk: int, data: np.ndarray, at: np.ndarray, keys: np.ndarray) -> None:
        """Take all steps from ``at``, adding what is seen to ``keys``; arrays are reused, which saves most of the time."""
        seen, move, letter = np.empty_like(at), np.empty_like(at), np.empty(len(at), dtype=np.uint64)
        for step in range(STEPS):
            data.take(at, out=seen, mode="clip")
            samples = np.flatnonzero(self.sampled[walk, step])
            if len(samples):
                self.letters[step].take(seen, out=letter, mode="clip")
            for sample in samples:
                keys[sample] += letter
            at += self.moves[walk, step].take(seen, out=move, mode="clip")


def least_edits(item: bytes, text: bytes) -> int:
    """The smallest edit distance between ``item`` and any part of ``text`` (bit-parallel columns)."""
    places: dict[int, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits = full, 0, len(item)
    best = edits
    for c in text:
        equal = places.get(c, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        more, fewer = down | ~(horizontal | up) & full, up & horizontal
        edits += bool(more & top) - bool(fewer & top)
        more, fewer = more << 1 & full, fewer << 1 & full
        up, down = fewer | ~(vertical | more) & full, more & vertical
        best = min(best, edits)
    return best


@dataclass
class ItemIndex:
    """Keys of every item's windows; tables are sorted by key."""

    items: list[tuple[int, bytes]]
    walks: Walks = field(default_factory=Walks)

    def __post_init__(self):
        self.short = [(i, b" " + text + b" ") for i, text in self.items if 0 < len(text) < WINDOW]
        self.long = [(i, text) for i, text in self.items if len(text) >= WINDOW]
        data = np.frombuffer(b" " + b"".join(text + b" " for _, text in self.long) + bytes(STEPS), dtype=np.uint8)
        ends = np.cumsum([1] + [len(text) + 1 for _, text in self.long])
        starts = _word_starts(data[: ends[-1]])
        owner = np.searchsorted(ends, starts, side="right") - 1
        whole = (starts + WINDOW < ends[owner + 1]) | (starts == ends[owner]) if len(starts) else np.array([], dtype=bool)
        starts, owner = starts[whole], owner[whole]
        self.votes = np.where(np.bincount(owner, minlength=len(self.long)) < FEW_WINDOWS, 1, 2)
        self.tables = []
        for keys in self.walks.keys(data, starts):
            order = np.argsort(keys)
            marked = np.zeros(1 << _TAG_BITS, dtype=bool)
            marked[keys >> np.uint64(64 - _TAG_BITS)] = True
            self.tables.append((marked, keys[order], owner[order], (starts - ends[owner])[order]))

    def automaton(self):
        found = ahocorasick.Automaton()
        for number, (_, text) in enumerate(self.short):
            found.add_word(text.decode(), found.get(text.decode(), ()) + (number,))
        found.make_automaton()
        return found

    def candidates(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item number, start) where enough keys agree that the item begins at or within ``PLACE`` bytes of the start."""
        starts = _word_starts(data[:-STEPS])
        places = []
        for (marked, known, owner, offset), keys in zip(self.tables, self.walks.keys(data, starts)):
            some = np.flatnonzero(marked[keys >> np.uint64(64 - _TAG_BITS)])
            low, high = (np.searchsorted(known, keys[some], side) for side in ("left", "right"))
            times = high - low
            entry = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
            begin = np.maximum(np.repeat(starts[some], times) - offset[entry], 0)
            places.append(owner[entry] << 40 | begin // PLACE)
        # Neighbouring places overlap by half, so that keys on either side of a border agree as well.
        found, votes = np.unique(np.concatenate([p + i for p in places for i in (0, 1)]), return_counts=True)
        for place in found[votes >= self.votes[found >> 40]].tolist():
            yield place >> 40, (place & (1 << 40) - 1) * PLACE


def find_items(docs: DataFrame, items: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """Items found in documents: (doc_id, item_id, edits, similarity), one row per document and item.

    Similarity is one minus the edit distance over the item's length, both
    taken after lower-casing and joining signs and white space.  Items shorter
    than 24 bytes must occur exactly, as whole words; items without letters or
    digits, null texts and null items match nothing.  Items are held in blocks of
    bounded number, each compared with all documents.  Rows that share a
    doc_id give one row each.
    """
    found, block = None, []
    rows = items.select("item_id", "text").where("text IS NOT NULL").toLocalIterator()
    for row in rows:
        block.append((row["item_id"], normalized(row["text"])))
        if len(block) == ITEMS_AT_ONCE:
            more = _find_block(docs, ItemIndex(block), least_similarity)
            found, block = more if found is None else found.union(more), []
    if block or found is None:
        more = _find_block(docs, ItemIndex(block), least_similarity)
        found = more if found is None else found.union(more)
    return found


def _find_block(docs: DataFrame, index: ItemIndex, least_similarity: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        short = index.automaton()
        for batch in batches:
            texts = [normalized(t) for t in batch["text"]]
            part = np.cumsum([len(t) for t in texts]) // BATCH_BYTES
            for number in np.unique(part):
                rows = np.flatnonzero(part == number)
                found = _search(index, short, [texts[r] for r in rows], least_similarity)
                if found:
                    at, item, edits, size = zip(*found)
                    ids = batch["doc_id"].iloc[rows[list(at)]].to_numpy()
                    yield pd.DataFrame(
                        {"doc_id": ids, "item_id": item, "edits": edits, "similarity": 1 - np.array(edits) / np.array(size)}
                    )

    # Ids travel as text, as pandas would turn a column with nulls into floats.
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(search, "doc_id string, item_id long, edits int, similarity double")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def _search(index: ItemIndex, short, texts: list[bytes], least_similarity: float) -> list[tuple[int, int, int, int]]:
    """(text number, item id, edits, item length); texts are walked together, with a gap between them."""
    gap = b" " + bytes(STEPS)
    joined = b" " + b"".join(t + gap for t in texts)
    begins = np.cumsum([1] + [len(t) + len(gap) for t in texts])
    best: dict[tuple[int, int], int] = {}
    if index.long:
        for item, start in index.candidates(np.frombuffer(joined + bytes(STEPS), dtype=np.uint8)):
            text = index.long[item][1]
            row = int(np.searchsorted(begins, start + len(text) // 2, side="right")) - 1
            row = min(max(row, 0), len(texts) - 1)
            slack = int(len(text) * (1 - least_similarity)) + PLACE
            inside = max(0, start - int(begins[row]) - slack)
            edits = least_edits(text, texts[row][inside : max(0, start - int(begins[row])) + len(text) + slack])
            if edits <= (1 - least_similarity) * len(text):
                best[row, item] = min(edits, best.get((row, item), edits))
    found = [(row, index.long[item][0], edits, len(index.long[item][1])) for (row, item), edits in best.items()]
    if index.short:
        for row, text in enumerate(texts):
            hits = {n for _, numbers in short.iter(f" {text.decode()} ") for n in numbers}
            found.extend((row, index.short[n][0], 0, len(index.short[n][1]) - 2) for n in hits)
    return found


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
