"""Near-duplicate embedding vectors, found with a forest of random-projection trees.

Every tree splits the vectors again and again at the median of a random
projection; vectors near a split go to both sides.  Vectors that share a leaf
of any tree are compared, and the links found are united into components.
Trees are added until a pair at the threshold is likely to share a leaf.
Since linked vectors always share a component, links are then counted exactly
within each component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm.components import connected_components
from storeroom.session import materialize

SAMPLE_ROWS = 20_000  # vectors that the split points are taken from; every vector is indexed
LEAST_SAMPLE = 32  # a node with fewer sampled vectors splits where its ancestor would
BLOCK = 2_000  # vectors compared with as many others at a time


class Tree:
    """Split points of one tree for vectors of one size; deep nodes share those of their ancestor."""

    def __init__(self, sample: np.ndarray, depth: int, spill: float, seed: int):
        rng = np.random.default_rng([seed, sample.shape[1]])
        self.directions = rng.standard_normal((sample.shape[1], depth))
        own = min(depth, max(0, int(math.log2(max(1, len(sample) / LEAST_SAMPLE)))))
        projected = sample @ self.directions
        node = np.zeros(len(sample), dtype=np.int64)
        self.bands: list[np.ndarray] = []
        self.shift = [max(0, level - own) for level in range(depth)]
        for level in range(depth):
            band = np.zeros((1 << min(level, own), 2))
            middle = np.zeros(len(sample))
            for n in range(len(band)):
                inside = node == n
                values = projected[inside, level] if inside.any() else projected[:, level]
                if len(values):
                    low, half, high = np.quantile(values, [0.5 - spill, 0.5, 0.5 + spill])
                    band[n] = low, high
                    middle[inside] = half
            self.bands.append(band)
            if level < own:
                node = node * 2 + (projected[:, level] > middle)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaf numbers; a row near a split has several leaves."""
        projected = vectors @ self.directions
        rows, node = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        for level, band in enumerate(self.bands):
            value, limits = projected[rows, level], band[node >> self.shift[level]]
            left, right = value <= limits[:, 1], value >= limits[:, 0]
            rows = np.concatenate([rows[left], rows[right]])
            node = np.concatenate([node[left] * 2, node[right] * 2 + 1])
        return rows, node

    def shared(self, sample: np.ndarray, threshold: float) -> np.ndarray:
        """For every sampled vector, the chance to share a leaf with another at ``threshold``.

        Projections within a node are taken as normal.  Where a node's vectors
        are on average closer than the threshold, links join them anyway.
        """
        projected = sample @ self.directions
        node, chance = np.zeros(len(sample), dtype=np.int64), np.ones(len(sample))
        for level, band in enumerate(self.bands):
            value, inside = projected[:, level], node >> self.shift[level]
            size = np.maximum(np.bincount(inside, minlength=len(band)), 1)
            mean = (np.bincount(inside, value, len(band)) / size)[inside]
            variance = np.maximum(np.bincount(inside, (value - mean) ** 2, len(band)) / size, 1e-12)[inside]
            low, high = band[inside].T
            alike = 1 - (1 - threshold) / variance  # correlation of the two projections
            loose = alike > 0
            alike = np.clip(alike, 0, 1 - 1e-9)
            expected, spread = mean + alike * (value - mean), np.sqrt(variance * (1 - alike**2))
            far = np.where(value < low, (expected - high) / spread, np.where(value > high, (low - expected) / spread, -np.inf))
            chance[loose] *= 1 - _normal_share(far[loose])
            node = node * 2 + (value > (low + high) / 2)
        return chance


def _normal_share(limits: np.ndarray) -> np.ndarray:
    """The share of a normal distribution below each limit."""
    return np.array([(1 + math.erf(x)) / 2 for x in (limits / math.sqrt(2)).tolist()])


def grow_forest(sample: np.ndarray, depth: int, spill: float, least_trees: int, threshold: float, recall: float) -> list[Tree]:
    """As many trees as pairs at ``threshold`` need to share a leaf of one with the chance ``recall``."""
    forest: list[Tree] = []
    missed = np.ones(len(sample))
    while len(forest) < least_trees or missed.mean() > 1 - recall:
        forest.append(Tree(sample, depth, spill, len(forest)))
        missed *= 1 - forest[-1].shared(sample, threshold)
    return forest


def _unit(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _links_in_leaf(ids: np.ndarray, vectors: np.ndarray, threshold: float) -> tuple[list[int], list[int]]:
    """Links that join all connected vectors of a leaf, one per vector rather than per pair."""
    linked = np.concatenate(
        [((vectors[i : i + BLOCK] @ vectors.T) >= threshold).sum(axis=1) > 1 for i in range(0, len(vectors), BLOCK)]
    )
    rest = np.flatnonzero(linked)
    a, b = [], []
    while len(rest):
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = vectors[rest] @ vectors[reached.pop()] >= threshold
            hits, rest = rest[near], rest[~near]
            a.extend(ids[hits])
            b.extend([ids[root]] * len(hits))
            reached.extend(hits)
    return a, b


def forest_links(vectors: DataFrame, threshold: float, trees: int, leaf_rows: int, spill: float, recall: float) -> DataFrame:
    """Links (a, b) between the ids of ``vectors`` (id, vector) that share a leaf and reach the threshold."""
    depth = max(0, math.ceil(math.log2(max(1, vectors.count() / leaf_rows))))
    sampled = vectors.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    by_size: dict[int, list] = {}
    for vector in sampled:
        by_size.setdefault(len(vector), []).append(vector)
    samples = {size: _unit(pd.Series(rows)) for size, rows in by_size.items()}
    forests = {size: grow_forest(s, depth, spill, trees, threshold, recall) for size, s in samples.items()}

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].str.len()):
                forest = forests.get(size) or [Tree(np.zeros((0, size)), depth, spill, t) for t in range(trees)]
                unit, ids = _unit(part["vector"]), part["id"].to_numpy()
                for number, tree in enumerate(forest):
                    rows, leaf = tree.leaves(unit)
                    yield pd.DataFrame(
                        {"size": size, "tree": number, "leaf": leaf, "id": ids[rows], "vector": list(unit[rows])}
                    )

    def compare(leaf: pd.DataFrame) -> pd.DataFrame:
        leaf = leaf.drop_duplicates("id").sort_values("id")
        a, b = _links_in_leaf(leaf["id"].to_numpy(), np.stack(leaf["vector"].to_numpy()), threshold)
        return pd.DataFrame({"a": a, "b": b}, dtype="int64")

    routed = vectors.mapInPandas(route, "size int, tree int, leaf long, id long, vector array<double>")
    return routed.groupBy("size", "tree", "leaf").applyInPandas(compare, "a long, b long")


def link_counts(members: DataFrame, threshold: float) -> DataFrame:
    """Per id, the copies of other vectors in its component that reach the threshold.

    ``members`` holds (id, vector, copies, component).  Vectors so close to the
    component's mean direction that any two of them must be linked are only
    counted; the others are compared with the whole component, block by block.
    """
    unit = F.pandas_udf(lambda v: pd.Series(list(_unit(v))), "array<double>")
    members = members.withColumn("vector", unit("vector"))
    centres = members.groupBy("component").agg(
        vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias("centre"), F.count("*").alias("size")
    )
    half_angle = math.sqrt((1 + threshold) / 2) + 1e-9
    near = F.expr("aggregate(zip_with(vector, centre, (a, b) -> a * b), 0D, (s, x) -> s + x)") >= half_angle * F.sqrt(
        F.expr("aggregate(centre, 0D, (s, x) -> s + x * x)")
    )
    members = materialize(members.join(centres, "component").withColumn("core", near).drop("centre"), "members")
    cores = members.where("core").groupBy("component").agg(F.sum("copies").alias("core_copies"))
    outer = members.where("NOT core").groupBy("component").agg(F.count("*").alias("outer_size"))
    blocks = lambda size: F.ceil(F.col(size) / BLOCK).cast("int")
    dealt = members.join(outer, "component").select(
        "component", "id", "vector", "copies", "core",
        F.pmod(F.xxhash64("id"), blocks("size")).alias("column"), blocks("size").alias("columns"),
        F.pmod(F.xxhash64("id"), blocks("outer_size")).alias("row"), blocks("outer_size").alias("rows"),
    )
    all_of = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), (F.col(n) - 1).cast("long")))
    kept = ["component", "id", "vector", "copies", "core"]
    asked = dealt.where("NOT core").select(*kept, F.lit(True).alias("asks"), "row", all_of("columns").alias("column"))
    held = dealt.select(*kept, F.lit(False).alias("asks"), all_of("rows").alias("row"), "column")

    def count(block: pd.DataFrame) -> pd.DataFrame:
        asks, rest = block[block["asks"]], block[~block["asks"]]
        if asks.empty or rest.empty:
            return pd.DataFrame({"id": [], "links": []}, dtype="int64")
        linked = np.stack(asks["vector"].to_numpy()) @ np.stack(rest["vector"].to_numpy()).T >= threshold
        linked &= asks["id"].to_numpy()[:, None] != rest["id"].to_numpy()
        core = rest["core"].to_numpy()
        ids = np.r_[asks["id"].to_numpy(), rest["id"].to_numpy()[core]]
        links = np.r_[linked @ rest["copies"].to_numpy(), asks["copies"].to_numpy() @ linked[:, core]]
        return pd.DataFrame({"id": ids, "links": links})

    counted = asked.union(held).groupBy("component", "row", "column").applyInPandas(count, "id long, links long")
    inner = members.where("core").join(cores, "component").select("id", (F.col("core_copies") - F.col("copies")).alias("links"))
    return counted.union(inner).groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, trees: int = 12, leaf_rows: int = 500, spill: float = 0.08, recall: float = 0.99
) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine reaches ``threshold`` and group what is linked.

    Returns (vec_id, n_links, component_id, kept) per row: how many other rows
    it is linked with, the smallest vec_id reachable, and whether that is its
    own.  Vectors that are null, empty, zero or hold a null or non-finite
    number, and rows without vec_id, are linked with nothing; so are vectors
    of different sizes.  Equal vectors are compared once, for all their rows.
    At least ``trees`` trees are grown, and more where a pair just at the
    threshold would else be compared with a chance below ``recall``.
    """
    known = vectors.select("vec_id", "embedding")
    usable = F.expr(
        "vec_id IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    valid = known.where(usable)
    distinct = materialize(
        valid.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    links = forest_links(distinct.select("id", F.col("embedding").alias("vector")), threshold, trees, leaf_rows, spill, recall)
    components = connected_components(links)
    members = distinct.join(components, distinct["id"] == components["node"]).select(
        "id", F.col("embedding").alias("vector"), "copies", "component"
    )
    groups = distinct.join(components, distinct["id"] == components["node"], "left").join(
        link_counts(members, threshold), "id", "left"
    )
    named = valid.join(groups.select("embedding", "copies", "links", F.coalesce("component", "id").alias("component")), "embedding")
    found = named.select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("component").alias("component_id")
    )
    alone = known.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return found.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embeddings_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table at a cosine of 0.9."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
