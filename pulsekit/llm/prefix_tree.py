"""The tree of shared beginnings of conversations: what a model would read again and again.

Conversations are sorted by the digests of their turns, so those that begin
alike are neighbours. In every block of sorted conversations, neighbours are
joined in descending order of the turns they share; each join of components is
a point where conversations part. What blocks share with their neighbours is
put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsekit.llm.frames import stored

#: A turn in a sort key: 16 bytes of digest and 4 of word count.
TURN_BYTES = 20

#: A task joins this many different conversations at once, or as many as fit in ``BLOCK_BYTES``.
BLOCK_ROWS = 50_000
BLOCK_BYTES = 8 << 20

#: Ids of equal conversations that differ in their last bits only are joined to text before all are hashed in order.
ID_BITS = 10

_WORD = r"[^\x20\x09-\x0D]+"
_NODES = (
    "node binary, parent binary, shared boolean, depth bigint, conv_id bigint, parent_conv_id bigint,"
    " n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)
_NOTHING = hashlib.sha256(b"").hexdigest()


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, sequence``: the digests and word counts of a conversation's turns, in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit(_WORD))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", F.concat(digest, F.lpad(F.lower(F.hex(words)), 8, "0")).alias("code"))
    rows = turns.where("conv_id is not null").select("conv_id", turn.alias("coded"))
    found = rows.groupBy("conv_id").agg(F.unhex(F.array_join(F.sort_array(F.collect_list("coded"))["code"], "")).alias("sequence"))
    if conversations is None:
        return found
    silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(found, "conv_id", "left_anti")
    return found.union(silent.select("conv_id", F.lit(b"").alias("sequence")))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash of the joined ``ids`` of each run of rows with the same ``sequence``."""
    key = hashed = None
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for sequence, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if sequence != key:
                if hashed:
                    done.append((key, hashed.hexdigest()))
                key, hashed = sequence, hashlib.sha256()
            else:
                hashed.update(b",")
            hashed.update(ids.as_buffer())
        yield _pairs(done)
    if hashed:
        yield _pairs([(key, hashed.hexdigest())])


def _pairs(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["class", "ends"])


def _classes(sequences: DataFrame) -> DataFrame:
    """One row per different sequence: ``sequence, n, conv_id`` (the smallest) and ``ends``, the hash of all its ids."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    runs = sequences.groupBy("sequence", F.shiftright("conv_id", ID_BITS).alias("run")).agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), ids.cast("binary").alias("ids"))
    runs = stored(runs.withColumn("class", F.unhex(F.md5("sequence"))), "equal_conversations")
    totals = runs.groupBy("class").agg(F.sum("n").alias("n"), F.min("conv_id").alias("conv_id"), F.first("sequence").alias("sequence"))
    ends = runs.select("class", "ids", "run").repartition("class").sortWithinPartitions("class", "run").mapInArrow(_hash_ids, "class binary, ends string")
    return totals.join(ends, "class").select("sequence", "n", "conv_id", "ends")


def _shared(a: bytes, b: bytes) -> int:
    """Turns that two sequences share at their beginning."""
    least = min(len(a), len(b)) // TURN_BYTES
    if a[: least * TURN_BYTES] == b[: least * TURN_BYTES]:
        return least
    low, high = 0, least
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[: middle * TURN_BYTES] == b[: middle * TURN_BYTES] else (low, middle)
    return low


class _Forest:
    """Sorted sequences joined into a tree of the points where they part.

    A node of the tree covers the sequences ``low`` to ``high``, which share
    ``depth`` turns; ``parent`` is the next point above, -1 if there is none.
    """

    def __init__(self, sequences: list[bytes]) -> None:
        n = len(sequences)
        self.depth = [len(s) // TURN_BYTES for s in sequences]
        self.low, self.high, self.parent = list(range(n)), list(range(n)), [-1] * n
        edges = np.array([_shared(a, b) for a, b in zip(sequences, sequences[1:], strict=False)], np.int64)
        root, top = list(range(n)), list(range(n))  # union-find over sequences, and the highest node of each component

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        for edge in np.argsort(-edges, kind="stable").tolist():
            depth, left, right = int(edges[edge]), find(edge), find(edge + 1)
            # The left component may already part at this depth: then the right one joins that point.
            node, other = top[left], top[right]
            if self.depth[node] != depth:
                self.depth.append(depth)
                self.low.append(self.low[node])
                self.high.append(self.high[node])
                self.parent.append(-1)
                self.parent[node] = node = len(self.depth) - 1
            self.parent[other] = node
            self.high[node] = self.high[other]
            root[right] = left
            top[left] = node


def _block(rows: list[tuple], before: bytes | None, after: bytes | None) -> pa.RecordBatch:
    """Every node on the ways of one block of sorted sequences, ``before`` and ``after`` being its neighbours.

    Nodes that a neighbour also has are marked as shared. All their numbers are
    parts to be summed: a node, and the turn it stands for, is counted where it
    occurs first.
    """
    sequences = [r[0] for r in rows]
    forest = _Forest(sequences)
    count = len(forest.depth)
    depth, low, high, parent = (np.array(x, np.int64) for x in (forest.depth, forest.low, forest.high, forest.parent))
    first_shared = -1 if before is None else _shared(before, sequences[0])
    last_shared = -1 if after is None else _shared(sequences[-1], after)
    convs = np.concatenate([[0], np.cumsum([r[1] for r in rows])])
    n = convs[high + 1] - convs[low]
    lengths = np.array([len(s) // TURN_BYTES for s in sequences], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    turns = np.frombuffer(b"".join(sequences), np.uint8).reshape(-1, TURN_BYTES)
    words = np.concatenate([[0], np.cumsum(turns[:, 16:].copy().view(">u4").ravel().astype(np.int64))])

    # From each point up to the next one, every turn is a node with the same conversations.
    above = np.where(parent >= 0, depth[parent], -1)
    steps = depth - above
    point = np.repeat(np.arange(count), steps)
    place = np.arange(len(point)) - np.repeat(np.cumsum(steps) - steps, steps)
    at = depth[point] - place  # depths, from the point upwards
    row = low[point]
    new = ~((row == 0) & (at <= first_shared))
    shared = ~new | ((high[point] == len(rows) - 1) & (at <= last_shared))
    last_words = np.where(at > 0, words[starts[row] + at] - words[starts[row] + np.maximum(at, 1) - 1], 0)
    own_cost = (n[point] - new) * last_words

    # Sums over subtrees: points come after all points below them, so one pass upwards is enough.
    ended = np.zeros(count, bool)
    ended[: len(rows)] = True  # the first points are the sequences themselves
    childless = ended & (high == low)
    if last_shared == lengths[-1]:
        childless[len(rows) - 1] = False
    leaves, cost = childless.astype(np.int64).tolist(), np.bincount(point, own_cost, count).astype(np.int64).tolist()
    smallest = [r[2] for r in rows] + [None] * (count - len(rows))
    children = [0] * count
    top_new = new[np.cumsum(steps) - 1].tolist() if len(point) else []
    for node in np.lexsort((np.arange(count), -depth)).tolist():
        up = forest.parent[node]
        if up >= 0:
            leaves[up] += leaves[node]
            cost[up] += cost[node]
            smallest[up] = smallest[node] if smallest[up] is None else min(smallest[up], smallest[node])
            children[up] += top_new[node]
    smallest, cost, children = np.array(smallest, np.int64), np.array(cost, np.int64), np.array(children, np.int64)

    # A node's subtree costs what its point's does, less the nodes between them that lie above it.
    total = np.cumsum(own_cost)
    begin = np.repeat(np.cumsum(steps) - steps, steps)
    below_point = cost - np.bincount(point, own_cost, count).astype(np.int64)
    saved = below_point[point] + total - np.where(begin > 0, total[begin - 1], 0)
    # Between points, a node's only child is the one below it.
    child_new = np.concatenate([[False], new[:-1]])
    n_children = np.where(place == 0, children[point], child_new)

    is_top = place == steps[point] - 1
    up = np.where(is_top, parent[point], point)
    parent_shared = (at > 0) & (((low[up] == 0) & (at - 1 <= first_shared)) | ((high[up] == len(rows) - 1) & (at - 1 <= last_shared)))
    parent_known = (at > 0) & ~shared & ~parent_shared

    def names(wanted: np.ndarray, depths: np.ndarray) -> pa.Array:
        chosen = zip(wanted.tolist(), row.tolist(), depths.tolist(), strict=True)
        return pa.array([hashlib.md5(sequences[r][: d * TURN_BYTES]).digest() if w else None for w, r, d in chosen], pa.binary())

    is_end = (place == 0) & (point < len(rows))
    ends = [rows[p][3] if e else None for p, e in zip(point.tolist(), is_end.tolist(), strict=True)]
    return pa.RecordBatch.from_arrays(
        [
            names(shared, at),
            names((at > 0) & (shared | parent_shared), at - 1),
            pa.array(shared),
            pa.array(at),
            pa.array(smallest[point]),
            pa.array(smallest[up], mask=~parent_known),
            pa.array(n[point]),
            pa.array(n_children.astype(np.int64)),
            pa.array(np.array(leaves, np.int64)[point]),
            pa.array(saved),
            pa.array(ends, pa.string()),
        ],
        ["node", "parent", "shared", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"],
    )


def _forests(block_rows: int) -> object:
    """Cuts a task's sorted rows into blocks and joins each of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        part, before, size = None, None, 0
        for batch in batches:
            for where, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                edge = row[1] is None  # the nearest sequence of the part before or after this one
                if where != part:
                    if held:
                        yield _block(held, before, None)
                    part, held, before, size = where, [], None, 0
                    if edge:
                        before = row[0]
                        continue
                if edge:
                    yield _block(held, before, row[0])
                    held, size = [], 0
                    continue
                if len(held) >= block_rows or size >= BLOCK_BYTES:
                    yield _block(held, before, row[0])
                    before, held, size = held[-1][0], [], 0
                held.append(tuple(row))
                size += len(row[0])
        if held:
            yield _block(held, before, None)

    return run


def build_tree(turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every different beginning of the conversations in ``turns`` (``conv_id, turn, role, text``), as a tree.

    A node at depth d is a sequence of d turns with which at least one
    conversation starts; the root has none. Columns:

    * ``conv_id``: the smallest id of the conversations that start so; ``parent_conv_id``: that of the node above
    * ``depth``, ``n_convs``, ``n_children``
    * ``n_leaves``: nodes without children at or below this one
    * ``saved_tokens``: words of turns at or below this node that need not be read again, if each node is read once
    * ``ends_sha256``: hash of the ids, ascending and joined by commas, of the conversations that end here

    Turns are ordered by ``turn``, null first, and equal ones by their content;
    null roles and texts are empty. ``conversations`` may name more ids, which
    then have no turns. Rows without ``conv_id`` are left out; without any
    conversation there is no root. A conversation takes 20 bytes a turn in one
    row, so even ten million turns fit.
    """
    classes = _classes(_sequences(turns, conversations))
    placed = stored(classes.repartitionByRange("sequence").sortWithinPartitions("sequence").withColumn("part", F.spark_partition_id()), "sorted_conversations")
    # Every part also gets the last sequence before it and the first one after it. There is one row per part here.
    parts = placed.groupBy("part").agg(F.min("sequence").alias("first"), F.max("sequence").alias("last"))
    in_order = Window.orderBy("part")
    parts = parts.select("part", F.array(F.lag("last").over(in_order), F.lead("first").over(in_order)).alias("near"))
    parts = parts.select("part", F.explode("near").alias("sequence")).where("sequence is not null")
    rows = placed.select("part", "sequence", "n", "conv_id", "ends").unionByName(parts, allowMissingColumns=True)
    nodes = rows.repartition("part").sortWithinPartitions("part", "sequence").mapInArrow(_forests(block_rows), _NODES)
    nodes = stored(nodes, "conversation_nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where("shared").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    shared = stored(shared, "shared_nodes")
    nodes = nodes.where("not shared").unionByName(shared, allowMissingColumns=True)
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    hanging = nodes.where("parent is not null").join(above, "parent").withColumn("parent_conv_id", F.col("above")).drop("above")
    every = nodes.where("parent is null").unionByName(hanging)
    return every.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256"))
