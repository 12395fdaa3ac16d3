"""Linked vectors against all pairs."""

import numpy as np

from storeroom.llm.vectors import grow_forest, near_duplicate_vectors
from tests.llm.test_components import plain_components


def plain_links(rows, threshold):
    """Cosines of all pairs of usable vectors of one size."""
    usable = {}
    for i, v in rows:
        if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            usable[i] = np.array(v, dtype=np.float32).astype(float)
    ids = sorted(usable)
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b)) if len(a) == len(b) else 0
    return [(a, b) for n, a in enumerate(ids) for b in ids[:n] if cosine(usable[a], usable[b]) >= threshold]


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((300, 16))
    tight = rng.standard_normal(16) + rng.standard_normal((150, 16)) * 0.1
    loose = rng.standard_normal(16) + rng.standard_normal((80, 16)) * 0.35
    vectors = np.concatenate([base, tight, loose, tight[:9], base[:3]]).tolist()
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.1], [2.0] * 16, [1e-30] * 16]
    rows = [(i * 3 % 1009, v) for i, v in enumerate(vectors + odd)] + [(None, vectors[0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, links string")
    found = near_duplicate_vectors(table, leaf_rows=60).collect()
    assert len(found) == len(rows)
    links = plain_links(rows, 0.9)
    lowest = plain_components(links)
    counts = {}
    for a, b in links:
        counts[a], counts[b] = counts.get(a, 0) + 1, counts.get(b, 0) + 1
    got = {r.vec_id: r for r in found}
    assert sum(r.n_links for r in found) >= 0.97 * 2 * len(links)
    assert all(r.n_links <= counts.get(i, 0) for i, r in got.items())
    same = [r.component_id == lowest.get(i, i) for i, r in got.items()]
    assert sum(same) >= 0.97 * len(same)
    assert all(r.kept == (r.vec_id is not None and r.vec_id == r.component_id) for r in found)
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_enough_trees_for_deep_forests_of_similar_vectors():
    rng = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    centre = np.eye(1, 64)
    apart = lambda n: unit(np.hstack([np.zeros((n, 1)), rng.standard_normal((n, 63))]))
    others = np.sqrt(0.7) * centre + np.sqrt(0.3) * apart(10_000)  # mean cosine 0.7
    one, turn = apart(500), apart(500)
    turn = unit(turn - (turn * one).sum(axis=1, keepdims=True) * one)
    near = 2 / 3 * one + np.sqrt(5) / 3 * turn
    a, b = (np.sqrt(0.7) * centre + np.sqrt(0.3) * v for v in (one, near))
    assert np.allclose((a * b).sum(axis=1), 0.9)

    def met(forest):
        found = np.zeros(500, dtype=bool)
        for tree in forest:
            leaves = [set(zip(*(x.tolist() for x in tree.leaves(v)))) for v in (a, b)]
            found[[row for row, _ in leaves[0] & leaves[1]]] = True
        return found.mean()

    forest = grow_forest(others, 14, 0.08, 12, 0.9, 0.99)
    assert met(forest[:12]) < 0.9 and met(forest) > 0.975
