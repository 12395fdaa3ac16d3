"""Components of small link tables against a plain search."""

import random

from storeroom.llm.components import connected_components


def plain_components(links):
    lowest = {}
    for a, b in links:
        lowest.setdefault(a, a)
        lowest.setdefault(b, b)
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_components_match_a_plain_search(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 130)]  # a long chain
    links += [(500, i) for i in range(501, 540)]  # a star with its centre lowest
    links += [(999, i) for i in range(900, 930)]  # and one with its centre highest
    links += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    linked = [(a, b) for a, b in links if a != b]
    rows = links + links[:5] + [(None, 3), (4, None)]
    found = connected_components(spark.createDataFrame(rows, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == plain_components(linked)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
