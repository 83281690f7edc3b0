"""The trie of conversation prefixes: which conversations begin alike, and how much text they share.

Turns are numbered by a dictionary, so a conversation becomes a path of turn numbers. All paths are sorted and cut into
ranges. Each range builds a ternary search tree of its paths, inserting the middle one first so that the tree stays
balanced, and sums up members, leaves and savings from the bottom. Only the nodes on a range's first and last path can
also occur in other ranges; these few are merged at the end, in the order of the ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from townscope.llm.frames import stored

RANGE_TURNS = 1 << 18
IDS_AT_ONCE = 1 << 16
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = ("range int, node long, part int, edge boolean, parent long, parent_conv_id long, depth long, turn long, "
         "chars long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends binary")


def numbered_turns(conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """``conv``, ``place`` (from 0), ``id`` and ``chars`` of every turn; equal role and text have equal ids.

    Turns are ordered by number, null first, and equal numbers by role and text. Null role or text counts as empty.
    """
    turns = conversations.select(
        F.col(conv).cast("long").alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"))
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text")
    whole = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    placed = stored(turns.select("conv", (F.row_number().over(order) - 1).alias("place"),
                                 F.unhex(F.sha2(whole, 256)).alias("key"), F.length("text").cast("long").alias("chars")),
                    "placed-turns")
    dictionary = stored(placed.select("key").distinct().withColumn("id", F.monotonically_increasing_id()), "turn-ids")
    return placed.join(dictionary, "key").select("conv", "place", "id", "chars")


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv`` with its turns in order as two lists, ``ids`` and ``chars``; both are empty without turns.

    One row holds a conversation's turn numbers, never its texts.
    """
    lists = turns.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("place", "id", "chars"))).alias("turns"))
    empty = F.array().cast("array<long>")
    return conversations.distinct().join(lists, "conv", "left").select(
        "conv", F.coalesce("turns.id", empty).alias("ids"), F.coalesce("turns.chars", empty).alias("chars"))


class TernaryTree:
    """A ternary search tree over number sequences; node 0 is the root, the empty sequence."""

    def __init__(self):
        self.less, self.more, self.down, self.up = [0], [0], [0], [-1]
        self.turn, self.chars = [-1], [0]

    def insert(self, ids: list[int], chars: list[int]) -> int:
        """The node of a sequence, made together with those above it where they're missing."""
        node = 0
        for number, length in zip(ids, chars, strict=True):
            links, at, parent = self.down, node, node
            node = links[at]
            while node and self.turn[node] != number:
                links, at = (self.less if number < self.turn[node] else self.more), node
                node = links[at]
            if not node:
                node = links[at] = len(self.turn)
                for column, value in ((self.less, 0), (self.more, 0), (self.down, 0), (self.up, parent),
                                      (self.turn, number), (self.chars, length)):
                    column.append(value)
        return node

    def ordered(self) -> list[int]:
        """All nodes, each before those below it and siblings in ascending order."""
        order, waiting = [], [(0, False)]
        while waiting:
            node, visited = waiting.pop()
            if visited:
                order.append(node)
                if self.down[node]:
                    waiting.append((self.down[node], False))
            else:
                if self.more[node]:
                    waiting.append((self.more[node], False))
                waiting.append((node, True))
                if self.less[node]:
                    waiting.append((self.less[node], False))
        return order


def middle_first(count: int) -> Iterator[int]:
    """The numbers below ``count``, each range's middle before its halves."""
    waiting = [(0, count)]
    while waiting:
        start, end = waiting.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            waiting += [(middle + 1, end), (start, middle)]


@dataclass
class Ending:
    """Distinct path of a range with the conversations that take it."""

    ids: list[int]
    chars: list[int]
    convs: list[int] = field(default_factory=list)


def joined(convs: list[int]) -> bytes:
    return ",".join(map(str, convs)).encode()


def range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie nodes of one range of sorted paths, with the sums over the parts of their subtrees in the range.

    Nodes on the first or last path are marked as ``edge``. Their sums leave out other edge nodes and their own
    saving, and ``ends`` holds the conversations that end there instead of a checksum.
    """
    endings: list[Ending] = []
    for batch in batches:
        for conv, ids, chars in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not endings or endings[-1].ids != ids:
                endings.append(Ending(ids, chars))
            endings[-1].convs.append(conv)
    if not endings:
        return
    tree = TernaryTree()
    ends = {}
    for i in middle_first(len(endings)):
        ends[tree.insert(endings[i].ids, endings[i].chars)] = endings[i].convs
    edge = [False] * len(tree.turn)
    for ending in (endings[0], endings[-1]):
        node = tree.insert(ending.ids, ending.chars)
        while node >= 0:
            edge[node] = True
            node = tree.up[node]
    order = tree.ordered()
    depth = [0] * len(order)
    for node in order[1:]:
        depth[node] = depth[tree.up[node]] + 1
    members, first = [0] * len(order), [None] * len(order)
    children, leaves, saved = [0] * len(order), [0] * len(order), [0] * len(order)
    for node in reversed(order):
        own = ends.get(node, [])
        members[node] += len(own)
        first[node] = min((c for c in (first[node], *own[:1]) if c is not None))
        if not edge[node]:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * tree.chars[node]
        up = tree.up[node]
        if up < 0:
            continue
        members[up] += members[node]
        first[up] = first[node] if first[up] is None else min(first[up], first[node])
        if not edge[node]:
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    place = TaskContext.get().partitionId()
    number = {node: i for i, node in enumerate(order)}

    def rows() -> Iterator[tuple]:
        for i, node in enumerate(order):
            up, own = tree.up[node], ends.get(node, [])
            parent = (None, None) if up < 0 else (number[up], None if edge[up] else first[up])
            what = (*parent, depth[node], tree.turn[node], tree.chars[node], first[node])
            sums = (members[node], children[node], leaves[node], saved[node])
            if edge[node]:
                yield place, i, 0, True, *what, *sums, joined(own[:IDS_AT_ONCE])
                for part, at in enumerate(range(IDS_AT_ONCE, len(own), IDS_AT_ONCE), 1):
                    yield place, i, part, True, *what, 0, 0, 0, 0, joined(own[at : at + IDS_AT_ONCE])
            else:
                yield place, i, 0, False, *what, *sums, hashlib.sha256(joined(own)).hexdigest().encode()

    yield from in_batches(rows(), NODES)


def in_batches(rows: Iterator[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    kinds = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}
    names, types = zip(*(c.split() for c in columns.split(", ")), strict=True)
    some = []
    while True:
        row = next(rows, None)
        if row is not None:
            some.append(row)
        if some and (row is None or len(some) == 10_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kinds[t]) for c, t in zip(zip(*some, strict=True), types, strict=True)], list(names))
            some = []
        if row is None:
            return


MERGED = ("range int, node long, merged long, up long, depth long, conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends_sha256 string")


@dataclass
class OpenNode:
    """An edge node whose subtree may go on in the next range."""

    merged: int
    up: int | None
    depth: int
    turn: int
    chars: int
    conv_id: int
    ends: Any = field(default_factory=hashlib.sha256)
    any_end: bool = False
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0


def merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the edge nodes of all ranges, which arrive in the order of the trie.

    Two kinds of rows come out: which merged node each edge node (``range``, ``node``) belongs to, and every merged
    node itself, with null ``range``. Only the nodes of one path are kept in memory.
    """
    path: list[OpenNode] = []
    made = 0

    def close() -> tuple:
        n = path.pop()
        n.n_leaves = n.n_leaves or 1
        n.saved_tokens += (n.n_convs - 1) * n.chars
        if path:
            path[-1].n_children += 1
            path[-1].n_leaves += n.n_leaves
            path[-1].saved_tokens += n.saved_tokens
        return (None, None, n.merged, n.up, n.depth, n.conv_id, n.n_convs, n.n_children, n.n_leaves, n.saved_tokens,
                n.ends.hexdigest())

    def rows() -> Iterator[tuple]:
        nonlocal made
        for batch in batches:
            for r in batch.to_pylist():
                depth = r["depth"]
                if len(path) <= depth or path[depth].turn != r["turn"]:
                    while len(path) > depth:
                        yield close()
                    path.append(OpenNode(made, path[-1].merged if path else None, depth, r["turn"], r["chars"], r["conv_id"]))
                    made += 1
                n = path[depth]
                n.conv_id = min(n.conv_id, r["conv_id"])
                for name in COUNTS:
                    setattr(n, name, getattr(n, name) + r[name])
                if r["ends"]:
                    n.ends.update(b"," + r["ends"] if n.any_end else r["ends"])
                    n.any_end = True
                yield (r["range"], r["node"], n.merged, *[None] * 8)
        while path:
            yield close()

    yield from in_batches(rows(), MERGED)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """One row per node of the trie of all conversations' turns.

    ``conversations`` lists the conversations, also those without turns; by default, they are those in ``turns``.
    Turns are equal if role and text are; null counts as empty. They are ordered by number, null first, then by role
    and text. Rows without a conversation are left out.
    ``conv_id`` is the smallest member and with ``depth`` names the node; ``parent_conv_id`` does so for the node above
    it, null for the root. ``n_convs`` counts the members, ``n_children`` the nodes right below. Over the subtree, the
    node included, ``n_leaves`` counts nodes without children and ``saved_tokens`` the characters that storing each
    shared turn once would save. ``ends_sha256`` is the checksum of the ids, ascending and comma-joined, of the
    conversations that end there. Without conversations the result is empty.
    """
    known = (turns if conversations is None else conversations).select(F.col(conv).cast("long").alias("conv"))
    whole = stored(paths(numbered_turns(turns, conv, turn, role, text), known.where("conv is not null")), "paths")
    size = whole.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    ranges = (whole.repartitionByRange(1 + size // RANGE_TURNS, "ids", "conv").sortWithinPartitions("ids", "conv")
              .select("conv", "ids", "chars"))
    nodes = stored(ranges.mapInArrow(range_nodes, NODES), "range-nodes")
    in_order = nodes.where("edge").repartition(1).sortWithinPartitions("range", "node", "part")
    edges = stored(in_order.mapInArrow(merge_edges, MERGED), "merged-nodes")
    merged = edges.where("range is null")
    above = merged.select(F.col("merged").alias("up"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    shared = merged.join(above, "up", "left").withColumn("parent_conv_id", F.col("above")).select(columns)
    at_edge = (edges.where("range is not null").select("range", F.col("node").alias("parent"), F.col("merged").alias("up"))
               .distinct().join(above, "up"))
    inner = (nodes.where("not edge").join(at_edge, ["range", "parent"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
             .withColumn("ends_sha256", F.col("ends").cast("string")))
    return shared.unionByName(inner.select(columns))
