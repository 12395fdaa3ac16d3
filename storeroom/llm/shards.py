"""Divide documents into shards of nearly equal size, with equal texts in one shard.

Documents with equal texts form a group that is never divided.  Groups are put
in the order of their text's hash, and the order is cut into contiguous shards
so that the largest shard is as small as it can be: a binary search finds the
least capacity with which filling shard after shard gets to the end.  The
search runs over sums of blocks of groups, a bounded number however many
documents there are; where the outcome depends on what is inside a block, that
block is divided and summed again.  A group that is larger than an even share
gets a shard of its own first.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeroom.session import intermediate_tables, materialize, materialize_at

OVERHEAD = 8  # bytes that every document takes besides its text
SHIFTS = (52, 42, 32, 22, 12, 2, 0)  # blocks of each level are groups with the same leading bits


@dataclass(frozen=True)
class Blocks:
    """Consecutive blocks of groups: level, number and first hash of each, and the sum of sizes up to its end."""

    level: np.ndarray
    number: np.ndarray
    first: np.ndarray
    single: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple]) -> Blocks:
        """From (level, number, first, last, size) in any order."""
        rows = sorted(rows, key=lambda r: r[2])
        level, number, first, last, size = (np.array(c, dtype=np.int64) for c in zip(*rows)) if rows else [np.zeros(0, np.int64)] * 5
        return cls(level, number, first, first == last, np.cumsum(size))

    def step(self, start: int, capacity: int, hopeful: bool) -> tuple[int, int]:
        """How far a shard from ``start`` reaches, and the block it ends in.

        Shards end between blocks; a hopeful one may end anywhere in a block that can still be divided.
        """
        block = int(np.searchsorted(self.ends, start + capacity, side="right"))
        if hopeful and block < len(self.ends) and not self.single[block]:
            return start + capacity, block
        return int(self.ends[block - 1]) if block else 0, block

    def walk(self, shards: int, capacity: int, hopeful: bool) -> tuple[bool, set[int]]:
        """Whether ``shards`` shards of this capacity hold everything, and the blocks they end in."""
        at, hit = 0, set()
        for _ in range(shards):
            at, block = self.step(at, capacity, hopeful)
            hit.add(block)
        return block == len(self.ends), hit

    def least(self, shards: int, hopeful: bool) -> int:
        low, high = 0, int(self.ends[-1])
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.walk(shards, middle, hopeful)[0] else (middle, high)
        return high


def smallest_capacity(blocks: Blocks, shards: int, divide: Callable[[Blocks, set[int]], Blocks]) -> tuple[int, Blocks]:
    """The least capacity with which ``shards`` contiguous shards hold all groups, and blocks fine enough to cut there."""
    while True:
        low, high = blocks.least(shards, True), blocks.least(shards, False)
        if low == high:
            return high, blocks
        tried = {low + (high - low) * i // 16 for i in range(17)}
        hit = {b for c in tried for hopeful in (True, False) for b in blocks.walk(shards, c, hopeful)[1]}
        blocks = divide(blocks, {b for b in hit if b < len(blocks.ends) and not blocks.single[b]})


def even_cuts(ends: np.ndarray, shards: int, capacity: int) -> list[int]:
    """Block numbers at which shards 1, 2, ... begin: as even as the capacity allows."""
    edges = np.concatenate([[0], ends])
    total = int(edges[-1])
    least = [total]  # where each shard has to end at least, for the rest to fit behind it
    for _ in range(shards - 1):
        least.append(int(edges[np.searchsorted(edges, least[-1] - capacity)]))
    at, cuts = 0, []
    for left, needed in zip(range(shards, 1, -1), least[::-1]):
        low = int(np.searchsorted(edges, needed))
        high = int(np.searchsorted(edges, at + capacity, side="right")) - 1
        even = at + (total - at) / left
        near = int(np.searchsorted(edges, even))
        near = min(max(near, low), high)
        if near > low and even - edges[near - 1] < edges[near] - even:
            near -= 1
        cuts.append(near)
        at = int(edges[near])
    return cuts


@dataclass(frozen=True)
class ShardPlan:
    """Which shard each group goes to: groups with a shard of their own, and the hashes at which the other shards begin."""

    shards: int
    alone: tuple[int, ...]
    begins: tuple[int, ...]

    def shard(self, group: Column) -> Column:
        number = F.lit(0)
        for begin in self.begins:
            number += (group >= begin).cast("int")
        for at, own in enumerate(self.alone):
            number = F.when(group == own, self.shards - 1 - at).otherwise(number)
        return number.cast("int")


def text_group(text: str = "text") -> Column:
    """The group of a text; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def plan_shards(groups: DataFrame, shards: int) -> ShardPlan:
    """Plan ``shards`` shards over groups (group, size), one row per group."""
    total = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    alone, free = [], shards
    for group, size in groups.select("group", "size").orderBy(F.desc("size"), "group").limit(shards).collect():
        if free == 1 or size * free < total:
            break
        alone, free, total = [*alone, group], free - 1, total - size
    rest = groups.where(~F.col("group").isin(alone)) if alone else groups

    def summed(block: Column) -> list[tuple]:
        sums = rest.groupBy(block.alias("block")).agg(F.min("group"), F.max("group"), F.sum("size")).where("block IS NOT NULL")
        return [(*r[0], *r[1:]) for r in sums.collect()]  # a bounded number of blocks

    def numbered(level: int) -> Column:
        return F.struct(F.lit(level).alias("level"), F.shiftright("group", SHIFTS[level]).alias("number"))

    def divide(blocks: Blocks, chosen: set[int]) -> Blocks:
        finer = []
        for level in {int(blocks.level[b]) for b in chosen}:
            numbers = [int(blocks.number[b]) for b in chosen if blocks.level[b] == level]
            finer.append(F.when(F.shiftright("group", SHIFTS[level]).isin(numbers), numbered(level + 1)))
        sizes = np.diff(blocks.ends, prepend=0)
        last = np.where(blocks.single, blocks.first, blocks.first + 1)
        kept = [
            (int(blocks.level[b]), int(blocks.number[b]), int(blocks.first[b]), int(last[b]), int(sizes[b]))
            for b in range(len(sizes)) if b not in chosen
        ]
        return Blocks.of(kept + summed(F.coalesce(*finer)))

    blocks = Blocks.of(summed(numbered(0)))
    if not len(blocks.ends):
        return ShardPlan(shards, tuple(alone), ())
    capacity, blocks = smallest_capacity(blocks, free, divide)
    cuts = even_cuts(blocks.ends, free, capacity)
    return ShardPlan(shards, tuple(alone), tuple(int(blocks.first[c]) for c in cuts if c < len(blocks.first)))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every document.

    ``law`` is always ``bytes``: shards are nearly equal in bytes, and
    ``grown_shard``, which other laws would need, is null.  Slots count up from
    0 in every shard.  Null texts are empty ones; ids may be null or repeat; a
    shard without documents has no rows; other columns are not looked at.
    """
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    with intermediate_tables(spark):
        # The part that a row was read in is stored with it: rows of one shard and part are few enough to number in one task.
        rows = materialize(docs.select(
            "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            text_group().alias("group"), F.spark_partition_id().alias("part"),
        ), "sized-documents")
        plan = plan_shards(materialize(rows.groupBy("group").agg(F.sum("size").alias("size")), "text-groups"), shards)
        placed = rows.withColumn("shard", plan.shard(F.col("group")))
        earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        starts = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
            "shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
        )
        place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("group", "doc_id"))
        slots = placed.withColumn("place", place).join(starts, ["shard", "part"])
        return materialize_at(slots.select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("start") + F.col("place") - 1).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        ), "sharded-documents")[0]


def write_shards(docs: DataFrame, folder: str, shards: int = 24, column: str = "shard") -> ShardPlan:
    """Write whole documents as Parquet, one subfolder per shard; ``column`` must be new to the table."""
    if column in docs.columns:
        raise ValueError(f"the documents already have a column {column!r}")
    size = (F.octet_length(F.coalesce("text", F.lit(""))) + OVERHEAD).cast("long")
    with intermediate_tables(docs.sparkSession):
        groups = docs.groupBy(text_group().alias("group")).agg(F.sum(size).alias("size"))
        plan = plan_shards(materialize(groups, "text-groups"), shards)
    docs.withColumn(column, plan.shard(text_group())).write.partitionBy(column).parquet(folder)
    return plan


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table in 24 shards of nearly equal size."""
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
