"""Shard sizes against the best contiguous division, found by trying every capacity."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from storeroom.llm.shards import Blocks, even_cuts, plan_shards, shard_documents, smallest_capacity, write_shards


def best_capacity(sizes, shards):
    """The smallest capacity with which filling one shard after another needs at most ``shards``."""
    for capacity in range(max(sizes), sum(sizes) + 1):
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        if used <= shards:
            return capacity


@pytest.mark.parametrize("seed", range(12))
def test_blocks_are_divided_until_the_capacity_is_exact(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, [5, 40, 300][seed % 3], size=int(rng.integers(5, 120))).tolist()
    shards, width = int(rng.integers(1, 9)), int(rng.integers(2, 30))

    def block(groups):
        return (0, groups[0], groups[0], groups[-1], sum(sizes[g] for g in groups))

    def divide(blocks, chosen):
        firsts = [*blocks.first.tolist(), len(sizes)]
        rows = []
        for b, start in enumerate(firsts[:-1]):
            members = list(range(start, firsts[b + 1]))
            half = max(1, len(members) // 2)
            rows += [block(members[:half]), block(members[half:])] if b in chosen else [block(members)]
        return Blocks.of(rows)

    coarse = Blocks.of([block(list(range(i, min(i + width, len(sizes))))) for i in range(0, len(sizes), width)])
    capacity, blocks = smallest_capacity(coarse, shards, divide)
    assert capacity == best_capacity(sizes, shards)
    edges = [0, *even_cuts(blocks.ends, shards, capacity), len(blocks.ends)]
    ends = [0, *blocks.ends.tolist()]
    assert max(ends[b] - ends[a] for a, b in zip(edges[:-1], edges[1:])) <= capacity
    assert edges == sorted(edges)


def test_equal_texts_stay_together_and_large_groups_get_their_own_shard(spark):
    rows = [(i, f"text {i % 200} " + "x" * (i % 50)) for i in range(1000)]
    rows += [(2000 + i, "many copies of this one") for i in range(1500)] + [(None, None), (None, ""), (7, "text 7"), (7, "text 7")]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, shard int, size string").repartition(5)
    found = shard_documents(docs, 6).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (d, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t in rows
    )
    slots, homes, loads = defaultdict(list), defaultdict(set), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
        loads[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in homes.values())
    copies = homes[zlib.crc32(b"many copies of this one")]
    others = [n for shard, n in loads.items() if shard not in copies]
    assert len(others) == 5 and max(others) < 1.05 * min(others)


def test_the_plan_is_the_best_one_over_hashed_groups(spark):
    rng = np.random.default_rng(3)
    groups = sorted((int(h), int(s)) for h, s in zip(rng.integers(-(2**63), 2**63 - 1, 400), rng.integers(1, 900, 400)))
    plan = plan_shards(spark.createDataFrame(groups, "group long, size long"), 7)
    loads = Counter()
    for group, size in groups:
        loads[sum(group >= b for b in plan.begins)] += size
    assert not plan.alone and max(loads.values()) == best_capacity([s for _, s in groups], 7)


def test_fewer_groups_than_shards_and_no_groups(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "doc_id long, text string")
    found = {r.doc_id: r.shard for r in shard_documents(docs, 24).collect()}
    assert found[1] == found[3] != found[2] and set(found.values()) <= set(range(24))
    assert shard_documents(docs.where("false"), 24).count() == 0


def test_whole_documents_are_written(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i % 90}") for i in range(300)], "doc_id long, text string")
    write_shards(docs, f"{tmp_path}/shards", 4)
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert {(r.doc_id, r.text) for r in written.collect()} == {(r.doc_id, r.text) for r in docs.collect()}
    assert written.select("shard").distinct().count() == 4
    with pytest.raises(ValueError, match="already have"):
        write_shards(written, f"{tmp_path}/again", 4)
