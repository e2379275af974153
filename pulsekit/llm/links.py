"""Links between similar rows: compared group by group, counted, and joined into components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.frames import stored

#: Rows of a group that one task compares with as many others. Larger groups are cut into blocks of this size.
BLOCK_ROWS = 512

#: Tells from the payloads of two lists of rows which pairs are linked.
Compare = Callable[[list[bytes], list[bytes]], np.ndarray]


def link_groups(members: DataFrame, compare: Compare, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compares the rows of each group with each other: ``id, n_links, root``.

    ``members`` has ``group``, ``id``, ``weight`` and ``payload`` (binary). For
    every comparison of two blocks of a group, each linked row comes back with
    the summed weight of the rows it links to and the smallest id it reaches
    there, so the output grows with the rows, not with the pairs. All pairs of
    a group are compared, and none in two tasks. Rows that repeat an id in a
    group are taken for one.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("rows")).where("rows > 1").select("group", F.ceil(F.col("rows") / block_rows).cast("int").alias("blocks"))
    # Stored, so that adaptive execution can split a large group in the join; it can't where one side is an aggregate.
    sizes = stored(sizes, "group_sizes")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = members.join(sizes, "group").withColumn("block", own).select("group", "id", "weight", "payload", "block", other.alias("other"))
    dealt = dealt.select("group", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "id", "weight", "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        key = None
        out: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            keys = np.column_stack([batch.column(i).to_numpy() for i in range(3)])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if end == start:
                    continue
                if held and tuple(keys[start]) != key:
                    out.append(_link(held, compare))
                    held = []
                key = tuple(keys[start])
                held.append(batch.slice(start, end - start))
            if sum(len(x[0]) for x in out) > 10_000:
                yield _batch(out)
                out = []
        if held:
            out.append(_link(held, compare))
        if out:
            yield _batch(out)

    keys = ["group", "first", "second"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "id bigint, n_links bigint, root bigint")


def _batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*parts, strict=True)], ["id", "n_links", "root"])


def _link(held: list[pa.RecordBatch], compare: Compare) -> tuple[np.ndarray, ...]:
    """Links between two blocks, or within one."""
    table = pa.Table.from_batches(held)
    table = table.take(np.sort(np.unique(table.column("id").to_numpy(), return_index=True)[1]))
    first, second, block, ids, weights = (table.column(i).to_numpy() for i in range(1, 6))
    payloads = table.column(6).to_pylist()
    if len(ids) < 2:
        return (np.zeros(0, np.int64),) * 3
    within = first[0] == second[0]
    left = np.arange(len(ids)) if within else np.flatnonzero(block == first[0])
    right = left if within else np.flatnonzero(block == second[0])
    linked = compare([payloads[i] for i in left], [payloads[i] for i in right])
    if within:
        np.fill_diagonal(linked, False)
    links, root = np.zeros(len(ids), np.int64), ids.copy()
    links[left] += linked @ weights[right]
    if not within:
        links[right] += linked.T @ weights[left]
    pairs = np.nonzero(linked)
    pairs = left[pairs[0]], right[pairs[1]]
    while len(pairs[0]):
        before = root.copy()
        np.minimum.at(root, pairs[0], before[pairs[1]])
        np.minimum.at(root, pairs[1], before[pairs[0]])
        if np.array_equal(before, root):
            break
    some = links > 0
    return ids[some], links[some], root[some]


def connect(edges: DataFrame) -> DataFrame:
    """``id, component`` for every end of the edges ``a, b``: the smallest id that can be reached.

    Every round hangs each node's larger neighbours on its smallest one, then
    each node and its smaller neighbours on theirs, until only stars are left.
    Each round is stored, so its lineage stays short.
    """
    edges, before = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
        edges = stored(small.where("a <> b").distinct(), "edges")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
