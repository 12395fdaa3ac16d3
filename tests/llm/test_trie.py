"""Trie nodes against a plain version that lists the members of every prefix; the chats are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from storeroom.llm import trie
from storeroom.llm.trie import conversation_trie, conversations_from_turns

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth int, head string"


def every_node(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        said = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv_id)
        ends[said].append(conv_id)
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(sums[c][0] for c in below[node]) or 1
        size = len(node[-1][1].encode()) if node else 0
        sums[node] = leaves, sum(sums[c][1] for c in below[node]) + (len(members[node]) - 1) * size
    return sorted(
        (
            min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(below[node]), *sums[node],
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, ids in members.items()
    )


def found_nodes(frame):
    return sorted(tuple(-1 if v is None else v for v in row) for row in frame.collect())


@pytest.fixture(scope="module")
def chats():
    draw = random.Random(5)
    said = [("user", "hi"), ("assistant", "hello é"), ("user", ""), (None, None), ("", "hi"), ("user", "bye" * 40)]
    made = [(i, [said[min(int(draw.expovariate(1)), 5)] for _ in range(draw.randrange(7))]) for i in range(300)]
    made += [(1000 + i, said[:3]) for i in range(200)]  # the same talk again and again
    return [*made, (5000, None), (5001, []), (2**60 + 1, said * 20), (3, said[:2]), (3, said[:2])]


@pytest.mark.parametrize("heads, small", [(65_536, 16), (20, 0), (10**9, 0), (1, 10**9)])
def test_nodes_equal_the_plain_version(spark, chats, monkeypatch, heads, small):
    monkeypatch.setattr(trie, "SMALL", small)
    monkeypatch.setattr(trie, "ID_CHUNK", 7)
    rows = spark.createDataFrame([(*c, 0, "x") for c in chats] + [(None, [("user", "left out")], 0, "x")], SCHEMA).repartition(4)
    assert found_nodes(conversation_trie(rows, heads)) == every_node(chats)


def test_turns_are_ordered_and_nulls_come_first(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 0, "user", None), (2, 5, "x", "y"), (2, 5, "x", "y"), (None, 1, "user", "nobody")]
    found = conversations_from_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {
        1: [("", "a"), ("user", ""), ("user", "c")], 2: [("x", "y"), ("x", "y")],
    }


def test_no_conversations_give_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
