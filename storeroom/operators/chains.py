"""Following parent links to the root of each chain, in O(log n) distributed rounds.

Each node has at most one parent.  Pointer doubling replaces every linked
node's pointer by its pointer's pointer and adds the two hop counts, so
after k rounds each node has looked 2^k links ahead; a chain of any length
is resolved in about log2(n) joins.  Only linked nodes take part: a pointer
that reaches a node without a parent has found its root and stops moving.
Pointers that still move once they have looked further ahead than there are
linked nodes are on, or lead into, a cycle.

For those, the cycle members are exactly the nodes reached after that many
steps; a second doubling labels each cycle by its smallest member (giving
the cycle's length as a count) and measures each tail node's distance to
its cycle.  Every round is a join on the node id whose result is written to
the shared folder, so the lineage stays one round long, and no step gathers
a chain in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from storeroom.session import materialize


def _rounds_needed(nodes: int) -> int:
    return max(1, math.ceil(math.log2(max(nodes, 2)))) + 2


def _jump(active: DataFrame, max_rounds: int) -> DataFrame:
    """Pointer doubling over ``(id, ptr, hops)``.

    A pointer whose target is not in ``active`` has arrived and keeps its
    value; it is set aside and only looked up from then on, so each round
    joins and writes just the pointers that still move.  Stops once none does.
    """
    moving, arrived = active, None
    for _ in range(max_rounds):
        known = moving if arrived is None else arrived.unionByName(moving)
        target = known.select(F.col("id").alias("t_id"), F.col("ptr").alias("t_ptr"), F.col("hops").alias("t_hops"))
        step = materialize(
            moving.join(target, moving["ptr"] == target["t_id"], "left").select(
                "id",
                F.coalesce(F.col("t_ptr"), F.col("ptr")).alias("ptr"),
                (F.col("hops") + F.coalesce(F.col("t_hops"), F.lit(0))).alias("hops"),
                F.col("t_id").isNotNull().alias("moved"),
            ),
            "chain-round",
        )
        done, moving = step.where("NOT moved").drop("moved"), step.where("moved").drop("moved")
        arrived = done if arrived is None else arrived.unionByName(done)
        if moving.limit(1).count() == 0:
            return arrived
    return arrived.unionByName(moving)


def follow_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, root, hops)`` for every node.

    ``nodes`` has column ``id`` (distinct, non-NULL); ``links`` has ``(id,
    parent)`` with at most one row per id and every parent a node.  A node
    without a parent is its own root with 0 hops.  A node whose chain
    returns to a node already visited gets a NULL root, and ``hops`` is the
    number of distinct nodes on its path minus one.
    """
    start = materialize(links.select("id", F.col("parent").alias("ptr"), F.lit(1).cast("long").alias("hops")), "chain-links")
    linked = start.count()
    rounds = _rounds_needed(linked)
    roots = nodes.join(start.select("id"), "id", "left_anti").select(
        "id", F.col("id").alias("root"), F.lit(0).cast("long").alias("hops")
    )
    jumped = _jump(start, rounds)
    moving = start.select(F.col("id").alias("ptr"))
    arrived = jumped.join(moving, "ptr", "left_anti").select("id", F.col("ptr").alias("root"), "hops")
    resolved = roots.unionByName(arrived)
    cyclic = jumped.join(moving, "ptr", "left_semi").select("id", "ptr")
    if cyclic.limit(1).count() == 0:
        return resolved.select("id", "root", F.col("hops").cast("int").alias("hops"))

    # After more steps than there are linked nodes, every pointer is on a cycle.
    cyclic = materialize(cyclic, "chain-cyclic")
    members = materialize(cyclic.select(F.col("ptr").alias("id")).distinct(), "chain-members")
    parent = start.select("id", F.col("ptr").alias("parent"))
    on_cycle = members.join(parent, "id", "inner")
    # Label each cycle by its smallest member: min over 2^k consecutive members.
    labels = on_cycle.select("id", F.col("parent").alias("ptr"), F.least("id", "parent").alias("label"))
    for _ in range(_rounds_needed(members.count())):
        t = labels.select(F.col("id").alias("t_id"), F.col("ptr").alias("t_ptr"), F.col("label").alias("t_label"))
        labels = materialize(
            labels.join(t, labels["ptr"] == t["t_id"], "inner").select(
                "id", F.col("t_ptr").alias("ptr"), F.least("label", "t_label").alias("label")
            ),
            "chain-labels",
        )
    lengths = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cycle_length"))
    member_length = labels.join(lengths, "label").select(F.col("id").alias("entry"), "cycle_length")

    # Tail nodes walk to their cycle, whose members now count as arrived.
    tails = cyclic.select("id").join(members, "id", "left_anti").join(parent, "id", "inner").select(
        "id", F.col("parent").alias("ptr"), F.lit(1).cast("long").alias("hops")
    )
    to_cycle = _jump(tails, rounds).unionByName(
        members.select("id", F.col("id").alias("ptr"), F.lit(0).cast("long").alias("hops"))
    )
    looped = to_cycle.join(member_length, to_cycle["ptr"] == member_length["entry"], "inner").select(
        "id", F.lit(None).cast("string").alias("root"), (F.col("hops") + F.col("cycle_length") - 1).alias("hops")
    )
    out = resolved.unionByName(looped)
    return out.select("id", "root", F.col("hops").cast("int").alias("hops"))
