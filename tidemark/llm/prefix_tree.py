"""The prefix tree of all conversations: which openings are shared, and what caching them saves.

Turns become codes, so a conversation is a short binary key. Equal conversations count once and are
range-partitioned by key. Each task files its range chunk by chunk in a ternary search tree, which is
balanced because the median of every range goes in first. A chunk's inner nodes are then final. Only
the nodes on the paths to its first and last conversation can reach into other chunks; they are merged
in one pass over their sorted order, with one open path in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

CODE = 16  # bytes of a turn's code and of a node's id
ROOT = bytes(CODE)
# Turns that a task files in one tree.
CHUNK_TURNS = 200_000

NODE = ("chunk long, place long, shared boolean, depth int, node binary, parent binary, conv long, parent_conv long, "
        "size long, convs long, children long, leaves long, saved long")


class TurnTree:
    """A ternary search tree over sequences of turn numbers; parents come before their children."""

    def __init__(self) -> None:
        self.turn, self.less, self.more, self.below = [-1], [0], [0], [0]
        self.parent, self.depth, self.source = [-1], [0], [(0, 0)]

    def _new(self, turn: int, parent: int, source: tuple[int, int]) -> int:
        for column, value in ((self.turn, turn), (self.less, 0), (self.more, 0), (self.below, 0), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.source, source)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sequence: int) -> int:
        """File a sequence and return its last node; ``source`` keeps who made a node, and with which turn."""
        at = 0
        for k, turn in enumerate(turns):
            link, near = self.below, at
            while (node := link[near]) and self.turn[node] != turn:
                link, near = (self.less if turn < self.turn[node] else self.more), node
            if not node:
                node = link[near] = self._new(turn, at, (sequence, k))
            at = node
        return at

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = [node]
        while found[-1]:
            found.append(self.parent[found[-1]])
        return found[::-1]


def _medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _chunk_nodes(codes: list[bytes], sizes: list[list[int]], convs: list[int], counts: list[int],
                 chunk: int) -> pa.RecordBatch:
    """All nodes of one chunk of distinct conversations in ascending order of their codes."""
    joined = np.frombuffer(b"".join(codes), f"V{CODE}")
    turns = np.unique(joined, return_inverse=True)[1].tolist() if len(joined) else []
    starts = np.cumsum([0] + [len(s) for s in sizes]).tolist()
    tree, ends = TurnTree(), [0] * len(codes)
    for k in _medians(len(codes)):
        ends[k] = tree.insert(turns[starts[k]:starts[k + 1]], k)

    n = len(tree.turn)
    shared = [False] * n
    edge = list(dict.fromkeys(tree.path(ends[0]) + tree.path(ends[-1])))
    for node in edge:
        shared[node] = True
    members, least, children, leaves, saved = [0] * n, [None] * n, [0] * n, [0] * n, [0] * n
    for node, conv, count in zip(ends, convs, counts):
        members[node], least[node] = count, conv
    ids, size = [ROOT] * n, [0] * n
    for node in range(1, n):
        k, turn = tree.source[node]
        ids[node] = hashlib.md5(ids[tree.parent[node]] + codes[k][CODE * turn:CODE * (turn + 1)]).digest()
        size[node] = sizes[k][turn]
    for node in range(n - 1, 0, -1):
        up = tree.parent[node]
        members[up] += members[node]
        least[up] = least[node] if least[up] is None else min(least[up], least[node])
        if not shared[node]:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * size[node]
            children[up], leaves[up], saved[up] = children[up] + 1, leaves[up] + leaves[node], saved[up] + saved[node]

    order = edge + [k for k in range(n) if not shared[k]]
    up = [tree.parent[k] for k in order]
    pick = lambda column: [column[k] for k in order]
    return pa.RecordBatch.from_arrays([
        pa.array([chunk] * n), pa.array(range(chunk, chunk + n)), pa.array(pick(shared)), pa.array(pick(tree.depth), pa.int32()),
        pa.array(pick(ids), pa.binary()), pa.array([None if u < 0 else ids[u] for u in up], pa.binary()),
        pa.array(pick(least), pa.int64()), pa.array([None if u < 0 or shared[u] else least[u] for u in up], pa.int64()),
        *(pa.array(pick(c), pa.int64()) for c in (size, members, children, leaves, saved))],
        [c.split()[0] for c in NODE.split(", ")])


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees over one range of sorted conversations."""
    held, n, place = [], 0, 0

    def flush() -> pa.RecordBatch:
        return _chunk_nodes(*map(list, zip(*held)), (part << 40) + place)

    for batch in batches:
        for part, *row in zip(*(batch.column(c).to_pylist() for c in ("part", "codes", "sizes", "conv", "convs"))):
            held.append(row)
            n += len(row[1])
            if n >= CHUNK_TURNS:
                done = flush()
                yield done
                held, n, place = [], 0, place + len(done)
    if held:
        yield flush()


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Final values of the shared nodes, which come chunk by chunk, each path from the root down."""
    open_nodes: list[dict] = []

    def close(depth: int) -> list[dict]:
        done = []
        while len(open_nodes) > depth:
            node = open_nodes.pop()
            node["leaves"] = node["leaves"] or 1
            node["saved"] += (node["convs"] - 1) * node["size"]
            if open_nodes:
                up = open_nodes[-1]
                up["children"], up["leaves"], up["saved"] = (
                    up["children"] + 1, up["leaves"] + node["leaves"], up["saved"] + node["saved"])
            done.append(node)
        return done

    schema = None
    for batch in batches:
        schema, done = batch.schema, []
        for row in batch.to_pylist():
            depth = row["depth"]
            if depth < len(open_nodes) and open_nodes[depth]["node"] == row["node"]:
                node = open_nodes[depth]
                node["conv"] = min(node["conv"], row["conv"])
                for column in ("convs", "children", "leaves", "saved"):
                    node[column] += row[column]
            else:
                done += close(depth)
                open_nodes.append(row)
        yield pa.RecordBatch.from_pylist(done, schema)
    if open_nodes:
        yield pa.RecordBatch.from_pylist(close(0), schema)


def conversation_codes(turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", order_col: str = "turn",
                       role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation: ``conv``, ``codes`` and ``sizes`` of its turns, and ``node``, where it ends.

    ``ids`` may name conversations that have no turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    code = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv"), F.struct(
        F.col(order_col).alias("order"), code.alias("code"), F.octet_length(text).alias("size")).alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(conv_col).cast("long").alias("conv")), allowMissingColumns=True)
    found = rows.where("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    follow = lambda node, turn: F.unhex(F.md5(F.concat(node, turn["code"])))
    return found.select(
        "conv", F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["code"])), "")).alias("codes"),
        F.col("turns.size").alias("sizes"), F.aggregate("turns", F.lit(ROOT), follow).alias("node"))


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """All nodes of the prefix tree of ``conversation_codes``.

    Returns ``node`` and ``depth``, ``conv_id`` and ``parent_conv_id`` (the smallest member of the node
    and of its parent), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below, or itself) and
    ``saved`` (bytes of turns that needn't be read again, over the whole subtree).
    """
    distinct = conversations.groupBy("codes", "sizes").agg(F.min("conv").alias("conv"), F.count("*").alias("convs"))
    planted = materialize(
        distinct.repartitionByRange("codes").sortWithinPartitions("codes")
        .withColumn("part", F.spark_partition_id().cast("long")).mapInArrow(_plant, NODE), "chunk-nodes")
    edges = planted.where("shared")
    merged = materialize(edges.repartition(1).sortWithinPartitions("place").mapInArrow(_merge, NODE), "merged-nodes")
    # Each chunk looks its shared parents up by itself, so a parent that most nodes have is no hot key.
    parents = edges.select("chunk", "node").join(merged.select("node", "conv"), "node").select(
        "chunk", F.col("node").alias("parent"), F.col("conv").alias("merged_conv"))
    inner = planted.where("not shared").join(parents, ["chunk", "parent"], "left").withColumn(
        "parent_conv", F.coalesce("merged_conv", "parent_conv"))
    up = merged.select(F.col("node").alias("parent"), F.col("conv").alias("merged_conv"))
    outer = merged.join(up, "parent", "left").withColumn("parent_conv", F.col("merged_conv"))
    columns = ["node", "depth", F.col("conv").alias("conv_id"), F.col("parent_conv").alias("parent_conv_id"),
               F.col("convs").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
               "saved"]
    return inner.select(*columns).unionByName(outer.select(*columns))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, joined by commas, from rows sorted by node and id."""
    last, state = None, None
    for batch in batches:
        nodes, done = batch.column("node").to_pylist(), []
        start = 0
        for k in range(1, len(nodes) + 1):
            if k == len(nodes) or nodes[k] != nodes[start]:
                joined = ",".join(map(str, batch.column("conv").slice(start, k - start).to_pylist()))
                if nodes[start] != last:
                    if state:
                        done.append((last, state.hexdigest()))
                    last, state = nodes[start], hashlib.sha256()
                else:
                    joined = "," + joined
                state.update(joined.encode())
                start = k
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                         ["node", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None, **names: str) -> DataFrame:
    """Every distinct opening of the conversations, from none (the root) to whole conversations.

    Returns the columns of ``prefix_nodes`` but for ``node``, with ``saved_tokens`` for ``saved``, and
    ``ends_sha256``, the digest of the ids of the conversations that end at the node, in ascending
    order. A task reads a node's ids as a stream, so its memory doesn't grow with their number.

    Turns are ordered by ``turn``, null first; equal ones by a hash of role and text. Null roles and texts
    are empty. Repeated rows are turns of their own. Rows with a null conversation id are left out, other
    columns are ignored, and without any conversation there is no root.
    """
    conversations = materialize(conversation_codes(turns, ids, **names), "conversation-codes")
    ends = conversations.select("node", "conv").repartition("node").sortWithinPartitions("node", "conv").mapInArrow(
        _digest, "node binary, ends_sha256 string")
    return prefix_nodes(conversations).join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
