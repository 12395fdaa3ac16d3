"""A prefix trie over conversations, to see which openings they share.

The trie is a burst trie.  Conversations lie in containers, each holding the
rest of every conversation that starts with the same turns.  A container that
holds too many is burst by the next turn: its prefix becomes a head of the
trie, with a new container below it for each turn that follows.  The heads are
few, whatever the input, so every task knows them.  What is left are containers
of bounded size, spread over all tasks; each is sorted and swept once, which
closes its nodes from the leaves upwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.session import intermediate_tables, materialize, materialize_at

TURN = 16  # bytes that stand for a turn: twelve of its digest, four for the length of its text
ROOT = b"\0" * 16
HEADS = 65_536
SMALL = 16  # containers of up to so many conversations never burst
ID_CHUNK = 20_000
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string"
)


def conversations_from_turns(turns: DataFrame, *kept: str) -> DataFrame:
    """(conv_id, turns) from rows (conv_id, turn, role, text): in order of turn, null first, then of role and text.

    Null roles and texts become empty; rows without a conv_id belong to no
    conversation.  ``kept`` names columns that all rows of a conversation have
    in common, which come first in the result.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.where("conv_id IS NOT NULL").groupBy(*kept, "conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return ordered.select(*kept, "conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, path): the turns of a conversation as one string of fixed-width codes, which sorts like the turns."""

    def code(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
        return F.concat(F.substring(digest, 1, 24), F.lpad(F.hex(F.octet_length(text)), 8, "0"))

    codes = F.array_join(F.transform("turns", code), "")
    return conversations.where("conv_id IS NOT NULL").select("conv_id", F.unhex(F.coalesce(codes, F.lit(""))).alias("path"))


def _next_key(key: bytes, turn: bytes) -> bytes:
    return hashlib.md5(key + turn).digest()


def _text_bytes(turn: bytes) -> int:
    return int.from_bytes(turn[12:], "big")


def _prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every prefix of every conversation."""
    for batch in batches:
        rows = []
        for conv_id, path in batch.itertuples(index=False):
            key = ROOT
            rows.append((key, None, 0, 0, conv_id))
            for at in range(0, len(path), TURN):
                turn = path[at : at + TURN]
                parent, key = key, _next_key(key, turn)
                rows.append((key, parent, at // TURN + 1, _text_bytes(turn), conv_id))
        yield pd.DataFrame(rows, columns=["key", "parent", "depth", "size", "conv_id"])


def _trie_heads(paths: DataFrame, heads: int) -> dict[bytes, tuple]:
    """The prefixes whose containers burst: key to (parent key, depth, text bytes, conversations, smallest conv_id).

    A container bursts if it holds more than one in ``heads`` of all (conversation,
    prefix) pairs, so there are fewer heads than that.
    """
    pairs = paths.agg(F.sum(F.octet_length("path") / TURN + 1)).first()[0] or 0
    prefixes = paths.mapInPandas(_prefixes, "key binary, parent binary, depth long, size long, conv_id long")
    counts = prefixes.groupBy("key").agg(
        F.min("parent"), F.min("depth"), F.min("size"), F.count("*").alias("n"), F.min("conv_id")
    ).where((F.col("n") > max(SMALL, pairs / heads)) | (F.col("key") == F.lit(ROOT)))
    return {bytes(r[0]): (r[1] and bytes(r[1]), *r[2:]) for r in counts.collect()}


def _containers(heads: dict[bytes, tuple]):
    """Follow each conversation down the heads to its container, or to the head where it ends."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, path in batch.itertuples(index=False):
                key, at = ROOT, 0
                while at < len(path):
                    following = _next_key(key, path[at : at + TURN])
                    if following not in heads:
                        rows.append((following, key, at // TURN, path[at:], conv_id))
                        break
                    key, at = following, at + TURN
                else:
                    rows.append((None, key, at // TURN, None, conv_id))
            yield pd.DataFrame(rows, columns=["container", "head", "depth", "suffix", "conv_id"])

    return place


class _Node:
    __slots__ = ("conv_id", "size", "ended", "digest", "children", "leaves", "saved", "waiting", "n_convs")

    def __init__(self, size: int):
        self.conv_id, self.size, self.ended, self.digest = None, size, 0, hashlib.sha256()
        self.children = self.leaves = self.saved = self.n_convs = 0
        self.waiting: list[tuple] = []  # children whose parent_conv_id is not known yet

    def count(self, conv_id: int) -> None:
        self.digest.update(b",%d" % conv_id if self.ended else b"%d" % conv_id)
        self.ended += 1
        self._join(conv_id, 1)

    def _join(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n

    def adopt(self, child: _Node, row: tuple) -> None:
        self._join(child.conv_id, child.n_convs)
        self.children += 1
        self.leaves += row[3]
        self.saved += row[4]
        self.waiting.append(row)

    def close(self, depth: int) -> tuple:
        leaves = self.leaves or 1
        saved = self.saved + (self.n_convs - 1) * self.size
        return self.conv_id, depth, self.n_convs, leaves, saved, self.children, self.digest.hexdigest()


def _sweep(heads: dict[bytes, tuple]):
    """Turn sorted containers into nodes; only the nodes on the way to the current conversation are open."""

    def node_row(row: tuple, parent_conv_id: int, head: bytes | None) -> tuple:
        conv_id, depth, n_convs, leaves, saved, children, ends = row
        return conv_id, depth, parent_conv_id, n_convs, children, leaves, saved, ends, head

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in NODE.split(", ")] + ["head"]
        container = head = None
        top, suffix = 0, b""
        open_nodes: list[_Node] = []
        rows: list[tuple] = []

        def close_down_to(kept: int) -> None:
            while len(open_nodes) > kept:
                node = open_nodes.pop()
                row = node.close(top + len(open_nodes) + 1)
                rows.extend(node_row(child, node.conv_id, None) for child in node.waiting)
                if open_nodes:
                    open_nodes[-1].adopt(node, row)
                else:
                    rows.append(node_row(row, heads[head][4], head))

        for batch in batches:
            for this, above, depth, path, conv_id in batch.itertuples(index=False):
                if this != container:
                    close_down_to(0)
                    container, head, top, suffix = this, above, depth, b""
                shared = 0
                while shared < len(open_nodes) and path[shared * TURN : (shared + 1) * TURN] == suffix[shared * TURN : (shared + 1) * TURN]:
                    shared += 1
                close_down_to(shared)
                open_nodes.extend(_Node(_text_bytes(path[at : at + TURN])) for at in range(shared * TURN, len(path), TURN))
                open_nodes[-1].count(conv_id)
                suffix = path
            yield pd.DataFrame(rows, columns=columns)
            rows.clear()
        close_down_to(0)
        yield pd.DataFrame(rows, columns=columns)

    return sweep


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of sorted ids as text; a run ends with its head, its batch or after ``ID_CHUNK`` ids."""
    for batch in batches:
        for head, ids in batch.groupby("head", sort=False)["conv_id"]:
            for at in range(0, len(ids), ID_CHUNK):
                run = ids.iloc[at : at + ID_CHUNK]
                yield pd.DataFrame({"head": [head], "first": [run.iloc[0]], "last": [run.iloc[-1]], "ids": [",".join(map(str, run))]})


def _digested_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    head = digest = None
    for batch in batches:
        for this, _, _, ids in batch.itertuples(index=False):
            if this == head:
                digest.update(b"," + ids.encode())
                continue
            if head is not None:
                yield pd.DataFrame({"head": [head], "ends_sha256": [digest.hexdigest()]})
            head, digest = this, hashlib.sha256(ids.encode())
    if head is not None:
        yield pd.DataFrame({"head": [head], "ends_sha256": [digest.hexdigest()]})


def _head_nodes(heads: dict[bytes, tuple], placed: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes of the heads: sums of their containers, then of the heads below them."""
    below = nodes.where("head IS NOT NULL").groupBy("head").agg(F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens"))
    children, leaves, saved = dict.fromkeys(heads, 0), dict.fromkeys(heads, 0), dict.fromkeys(heads, 0)
    for head, n, under, kept in below.collect():  # one row per head at most
        children[bytes(head)], leaves[bytes(head)], saved[bytes(head)] = n, under, kept
    # Many conversations may end at one head, so their ids are first joined to long runs in all tasks.
    ended = placed.where("container IS NULL").select("head", "conv_id")
    runs = ended.repartitionByRange("head", "conv_id").sortWithinPartitions("head", "conv_id").mapInPandas(
        _joined_ids, "head binary, first long, last long, ids string"
    )
    digests = runs.repartition("head").sortWithinPartitions("head", "first", "last").mapInPandas(_digested_ids, "head binary, ends_sha256 string")
    ends = {bytes(r[0]): r[1] for r in digests.collect()}
    nothing = hashlib.sha256().hexdigest()
    rows = []
    for key, (parent, depth, size, n, conv_id) in sorted(heads.items(), key=lambda h: -h[1][1]):
        saved[key] += (n - 1) * size
        leaves[key] = leaves[key] or 1
        if parent is not None:
            children[parent] += 1
            leaves[parent] += leaves[key]
            saved[parent] += saved[key]
        above = None if parent is None else heads[parent][4]
        rows.append((conv_id, depth, above, n, children[key], leaves[key], saved[key], ends.get(key, nothing)))
    return placed.sparkSession.createDataFrame(rows, NODE)


def conversation_trie(conversations: DataFrame, heads: int = HEADS) -> DataFrame:
    """One row per distinct opening of the conversations (conv_id, turns array of (role, text)).

    A node is a sequence of first turns, the root being the empty one; its
    members are the conversations that start with it.  Returned are conv_id, its
    smallest member; depth; the parent's conv_id (null for the root); n_convs,
    its members; n_children; n_leaves, the childless nodes below it or itself;
    saved_tokens, the bytes of text that storing each shared turn of the subtree
    once would save; and ends_sha256, a digest of the sorted ids of the
    conversations that end there.

    Null roles and texts are empty, and null turns are no turns.  Rows with a
    null conv_id are left out; each row counts as a member, even if its conv_id
    repeats.  Without conversations there are no nodes.  Other columns are not
    looked at.
    """
    spark = conversations.sparkSession
    with intermediate_tables(spark):
        paths = materialize(_paths(conversations), "conversation-paths")
        found = _trie_heads(paths, heads)
        placed = materialize(
            paths.mapInPandas(_containers(found), "container binary, head binary, depth long, suffix binary, conv_id long"), "containers"
        )
        shards = placed.where("container IS NOT NULL").repartition("container").sortWithinPartitions("container", "suffix", "conv_id")
        nodes, _ = materialize_at(shards.mapInPandas(_sweep(found), f"{NODE}, head binary"), "trie-nodes")
        return nodes.drop("head").union(_head_nodes(found, placed, nodes))
