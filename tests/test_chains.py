"""Chain following against a brute-force walk, cycles included."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st

from storeroom.jobs import sales as jobs
from storeroom.operators.chains import follow_links
from storeroom.sources.tables import read_table


def brute_force(nodes, parent):
    out = {}
    for start in nodes:
        seen, cur, hops = [start], start, 0
        while cur in parent:
            nxt = parent[cur]
            if nxt in seen:
                out[start] = (None, len(seen) - 1)
                break
            seen.append(nxt)
            cur, hops = nxt, hops + 1
        else:
            out[start] = (cur, hops)
    return out


def run(spark, nodes, parent):
    n = spark.createDataFrame([(x,) for x in nodes], "id string")
    links = spark.createDataFrame(list(parent.items()) or [], "id string, parent string")
    return {r.id: (r.root, r.hops) for r in follow_links(n, links).collect()}


def test_chains_cycles_and_tails(spark):
    nodes = [str(i) for i in range(12)]
    parent = {
        "1": "0", "2": "1", "3": "2",          # chain 3 -> 2 -> 1 -> 0
        "4": "5", "5": "4",                    # 2-cycle
        "6": "7", "7": "8", "8": "6",          # 3-cycle
        "9": "6", "10": "9",                   # tail into the 3-cycle
    }
    assert run(spark, nodes, parent) == brute_force(nodes, parent)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=14), min_size=15, max_size=15))
def test_random_functional_graphs(spark, targets):
    nodes = [str(i) for i in range(15)]
    parent = {str(i): str(t) for i, t in enumerate(targets) if t != i and i % 4 != 0}
    assert run(spark, nodes, parent) == brute_force(nodes, parent)


def test_original_sale_roots_on_the_stage(spark, small_dir):
    from storeroom.plans.cancellations import latest_sales

    latest = latest_sales(read_table(spark, small_dir, "stage_sales")).collect()
    ids = {r.sale_id for r in latest if r.sale_id not in (None, "")}
    parent = {
        r.sale_id: r.original_sale_id
        for r in latest
        if r.sale_id in ids and r.original_sale_id not in (None, "", r.sale_id) and r.original_sale_id in ids
    }
    got = {r.sale_id: (r.root, r.hops) for r in jobs.original_sale_roots(spark, small_dir).collect()}
    assert got == brute_force(sorted(ids), parent)
