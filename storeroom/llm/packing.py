"""Pack tokenized documents into as few sequences as possible with a grouping genetic algorithm.

Pieces are dealt into regions of bounded size.  In every region several
islands each evolve a few packings: a crossover copies whole well-filled
sequences from one parent into the other, drops the sequences that now hold
repeated pieces, and puts the displaced pieces back where they fit best.
Between epochs each island's best packing moves to the next island.  Sequences
that end up with room to spare are dealt into new regions, where the evolution
starts from them, as long as that saves sequences.
"""

from __future__ import annotations

import math
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm.tokens import WordTokenizer
from storeroom.session import materialize

END_ID = 1  # closes every document
BATCH_CHARS = 4_000_000
POOL_REGIONS = 1 << 24  # region numbers kept for each pool
PIECE = "row long, doc_id string, pool string, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, apart: str | None = None) -> DataFrame:
    """Token count and checksum of every document, cut into pieces of at most ``capacity`` ids; ``pool`` is its column ``apart``."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(tokenizer_path)
        for batch in batches:
            size = batch["text"].str.len().fillna(0).cumsum() // BATCH_CHARS
            for _, part in batch.groupby(size.to_numpy(), sort=False):
                ids, edges = tokenizer.encode(part["text"])
                rows = []
                for row, start, stop in zip(part.index, edges[:-1], edges[1:]):
                    own = np.append(ids[start:stop], np.uint32(END_ID)).astype("<u4")
                    for piece, at in enumerate(range(0, len(own), capacity)):
                        cut = own[at : at + capacity]
                        rows.append((row, piece, at, len(cut), zlib.crc32(cut.tobytes())))
                frame = pd.DataFrame(rows, columns=["at", "piece", "start", "length", "ids_crc32"])
                yield part[["row", "doc_id", "pool"]].join(frame.set_index("at"))

    pool = (F.col(apart) if apart else F.lit(None)).cast("string")
    # Ids travel as text, as pandas would turn a column with nulls into floats.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), pool.alias("pool"), "text")
    return rows.mapInPandas(encode, PIECE).withColumn("doc_id", F.col("doc_id").cast("long"))


class Packings:
    """Packings of one region's pieces; a packing is a list of sequences, each a list of piece numbers."""

    def __init__(self, lengths: list[int], capacity: int, rng: np.random.Generator):
        self.lengths, self.capacity, self.rng = lengths, capacity, rng

    def fill(self, sequence: list[int]) -> int:
        return sum(map(self.lengths.__getitem__, sequence))

    def best_fit(self, packing: list[list[int]], pieces: list[int]) -> list[list[int]]:
        """Add pieces, longest first, each where least room is left over."""
        rooms = sorted((self.capacity - self.fill(s), i) for i, s in enumerate(packing))
        for piece in sorted(pieces, key=self.lengths.__getitem__, reverse=True):
            length = self.lengths[piece]
            at = bisect_left(rooms, (length, -1))
            if at < len(rooms):
                room, i = rooms.pop(at)
                packing[i].append(piece)
            else:
                room, i = self.capacity, len(packing)
                packing.append([piece])
            if room > length:
                insort(rooms, (room - length, i))
        return packing

    def start(self) -> list[list[int]]:
        """A packing from best fit, with some pieces placed first at random for variety."""
        order = self.rng.permutation(len(self.lengths)).tolist()
        early = len(order) // 10
        packing: list[list[int]] = []
        for piece in order[:early]:
            if packing and self.fill(packing[-1]) + self.lengths[piece] <= self.capacity:
                packing[-1].append(piece)
            else:
                packing.append([piece])
        return self.best_fit(packing, order[early:])

    def cross(self, one: list[list[int]], other: list[list[int]]) -> list[list[int]]:
        """Copy some of the other's well-filled sequences whole into the first."""
        full = sorted(other, key=self.fill, reverse=True)[: max(1, len(other) // 2)]
        chosen = [full[i] for i in self.rng.permutation(len(full))[: max(1, len(full) // 4)]]
        held = {piece for s in chosen for piece in s}
        kept, displaced = [list(s) for s in chosen], []
        for sequence in one:
            if held.isdisjoint(sequence):
                kept.append(list(sequence))
            else:
                displaced.extend(p for p in sequence if p not in held)
        return self.best_fit(kept, displaced)

    def score(self, packing: list[list[int]]) -> tuple[int, float]:
        """Fewer sequences first, then uneven filling, which leaves the most room in one place."""
        return -len(packing), sum((self.fill(s) / self.capacity) ** 2 for s in packing)

    def evolve(self, population: list[list[list[int]]], size: int, births: int) -> list[list[list[int]]]:
        """Best first."""
        population = population + [self.start() for _ in range(size - len(population))]
        scored = sorted(((self.score(p), i, p) for i, p in enumerate(population)), reverse=True)
        for birth in range(births):
            a, b = self.rng.choice(len(scored), 2, replace=len(scored) < 2)
            child = self.cross(scored[min(a, b)][2], scored[max(a, b)][2])
            scored.append((self.score(child), size + birth, child))
            scored = sorted(scored, reverse=True)[:size]
        return [p for _, _, p in scored]


def _held_sequences(members: list[dict]) -> list[list[list[int]]]:
    """The packing that the pieces come from, if they have one."""
    sequences: dict[int, list[int]] = {}
    for number, member in enumerate(members):
        if member["held"] is not None:
            sequences.setdefault(member["held"], []).append(number)
    return [list(sequences.values())] if sequences else []


def _pack_regions(
    pieces: DataFrame, number: int, regions: list[int], capacity: int, islands: int, epochs: int, size: int, births: int
) -> DataFrame:
    """(region, row, piece, length, sequence, offset, fill) after evolving every region.

    Pieces with the same ``held``, the sequence they are in so far, meet in one
    region, so no region ends with more sequences than it got.  ``regions`` says
    how many regions each pool has; the pool's number leads those of its regions.
    """
    together = F.when(F.col("held").isNull(), F.xxhash64("row", "piece", "length")).otherwise(F.col("held"))
    of_pool = F.array(*[F.lit(n).cast("long") for n in regions])[F.col("pool")]
    region = F.col("pool") * POOL_REGIONS + F.pmod(F.xxhash64(together, F.lit(number)), of_pool)
    dealt = pieces.withColumn("region", region)
    state = (
        dealt.groupBy("region")
        .agg(F.sort_array(F.collect_list(F.struct("length", "row", "piece", "held"))).alias("pieces"))
        .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
    )
    schema = "region long, island int, pieces array<struct<length: long, row: long, piece: int, held: long>>, population array<array<array<int>>>"

    def evolving(epoch: int):
        def evolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for region, island, members, *population in batch.itertuples(index=False):
                    rng = np.random.default_rng([region, island, epoch])
                    packings = Packings([m["length"] for m in members], capacity, rng)
                    known = [[list(s) for s in p] for p in population[0]] if population else _held_sequences(members)
                    best = packings.evolve(known, size, births)
                    yield pd.DataFrame({"region": [region], "island": [island], "pieces": [members], "population": [best]})

        return evolve

    for epoch in range(epochs):
        spread = state.select("region", "island", "pieces", *["population"][:epoch]).repartition("region", "island")
        state = materialize(spread.mapInPandas(evolving(epoch), schema), "packings")
        if epoch < epochs - 1 and islands > 1:  # the best packing of each island moves to the next
            elite = state.select("region", ((F.col("island") + 1) % islands).alias("island"), F.slice("population", 1, 1).alias("elite"))
            own = F.slice("population", 1, size - 1) if size > 1 else F.col("population")
            state = state.join(elite, ["region", "island"]).withColumn("population", F.concat("elite", own)).drop("elite")
    best = state.groupBy("region").agg(
        F.min_by(F.struct("pieces", F.col("population")[0].alias("packing")), F.struct(F.size(F.col("population")[0]), "island")).alias("best")
    )
    sequences = best.select("region", "best.pieces", F.posexplode("best.packing").alias("sequence", "members"))
    placed = sequences.select("region", "sequence", F.expr("transform(members, m -> pieces[m])").alias("members")).withColumn(
        "fill", F.expr("aggregate(members, 0L, (sum, m) -> sum + m.length)")
    )
    return placed.select("region", "sequence", "fill", "members", F.posexplode("members").alias("place", "member")).select(
        "region", "sequence", "fill", "member.*",
        F.expr("aggregate(slice(members, 1, place), 0L, (sum, m) -> sum + m.length)").alias("offset"),
    )


def pack(
    pieces: DataFrame, capacity: int = 4096, region_pieces: int = 2000, islands: int = 2, epochs: int = 2, size: int = 3, births: int = 6,
    least_saving: float = 0.001,
) -> DataFrame:
    """Give every piece (row, piece, length) a sequence_id and an offset in it.

    No sequence holds more than ``capacity`` tokens, and offsets have no gaps.
    Full pieces take a sequence each.  The others are packed in regions of about
    ``region_pieces``, however many pieces there are.  Sequences that are less
    than 99.5 % full are dealt again, until they fit in one region, cannot be
    fewer, or a round saves no more than the share ``least_saving`` of them.
    Pieces with different values of a column ``pool``, of which there should be
    few, never share a sequence.
    """
    pool = F.col("pool") if "pool" in pieces.columns else F.lit(None).cast("string")
    pieces = pieces.withColumn("pool", pool)
    full = pieces.where(F.col("length") >= capacity)
    rounds = [full.select("row", "piece", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    short = pieces.where(F.col("length") < capacity)
    sizes = {r[0]: r[1] for r in short.groupBy("pool").count().collect()}
    names = [None, *sorted(sizes.keys() - {None})]
    place = F.coalesce(F.array_position(F.array(*map(F.lit, names[1:])).cast("array<string>"), F.col("pool")), F.lit(0)).cast("int")
    rest = short.select("row", "piece", "length", F.lit(None).cast("long").alias("held"), place.alias("pool"))
    counts, dealt = [sizes.get(name, 0) for name in names], None
    for number in range(1, 64):
        if not any(counts):
            break
        regions = [max(1, math.ceil(count / region_pieces)) for count in counts]
        # Ids of different rounds are kept apart by their sign and top bits.
        name = -(F.lit(number).cast("long") * (1 << 57) + F.col("region") * (1 << 20) + F.col("sequence") + 1)
        packed = materialize(_pack_regions(rest, number, regions, capacity, islands, epochs, size, births), "packed").withColumn("held", name)
        packed = packed.withColumn("pool", F.floor(F.col("region") / POOL_REGIONS).cast("int"))
        roomy = F.col("fill") < int(capacity * 0.995)
        first = F.col("offset") == 0
        made, left, tokens, *counts = packed.agg(
            F.count_if(first), F.count_if(first & roomy), F.sum(F.when(roomy, F.col("length")).otherwise(0)),
            *[F.count_if(roomy & (F.col("pool") == i)) for i in range(len(names))],
        ).first()
        settled = dealt is not None and dealt - made <= least_saving * dealt
        last = max(regions) == 1 or settled or left <= math.ceil(tokens / capacity) or number == 63
        done = F.lit(True) if last else ~roomy
        rounds.append(packed.where(done).select("row", "piece", F.col("held").alias("sequence_id"), "offset"))
        if last:
            break
        rest, dealt = packed.where(roomy).select("row", "piece", "length", "held", "pool"), left
    placed = rounds[0]
    for more in rounds[1:]:
        placed = placed.union(more)
    return placed


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, apart: str | None = None) -> DataFrame:
    """Tokenize and pack whole documents; one row per piece.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset).
    Null and empty texts hold only the closing id.  Only documents longer than
    ``capacity`` are cut.  Rows are told apart by a number of their own, so
    doc_id may repeat or be null.  Documents that differ in column ``apart``
    never share a sequence; that column is returned as well.
    """
    rows = materialize(tokenized_pieces(docs, tokenizer_path, capacity, apart), "pieces")
    placed = pack(rows, capacity)
    return rows.join(placed, ["row", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *([F.col("pool").alias(apart)] if apart else [])
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The documents table packed into sequences of 4096 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
