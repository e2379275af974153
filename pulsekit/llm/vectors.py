"""Near-duplicate vectors by cross-polytope hashing.

Vectors are rotated at random with sign flips and fast Hadamard transforms; the
axis a rotated vector lies closest to, with its sign, is its hash. Vectors that
share a bucket are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.frames import stored
from pulsekit.llm.links import connect, link_groups

SIMILARITY = 0.98
#: Hash tables, and the buckets of each table that a vector is put in (the likeliest ones).
TABLES, PROBES = 8, 3


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Every row times the orthonormal Hadamard matrix; the row length is a power of two."""
    rows, width = rows.copy(), rows.shape[1]
    step = 1
    while step < width:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), width)
        step *= 2
    return rows / math.sqrt(width)


def buckets_of(vectors: np.ndarray, table: int, hashes: int, probes: int) -> np.ndarray:
    """The ``probes`` likeliest buckets of each vector in one table.

    The first is made of the largest coordinate under each of ``hashes``
    rotations. The others take the runner-up under the one rotation where it
    comes closest, then the next closest.
    """
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    draw = np.random.default_rng(1000 + table)
    first, second, gap = [], [], []
    for _ in range(hashes):
        turned = padded
        for _ in range(3):
            turned = hadamard(turned * draw.choice([-1.0, 1.0], width))
        size = np.abs(turned)
        top = np.argpartition(-size, 1, axis=1)[:, :2]
        values = np.take_along_axis(size, top, axis=1)
        top = np.where((values[:, 0] >= values[:, 1])[:, None], top, top[:, ::-1])
        names = 2 * top + (np.take_along_axis(turned, top, axis=1) < 0)
        first.append(names[:, 0])
        second.append(names[:, 1])
        gap.append(np.abs(values[:, 0] - values[:, 1]))
    scale = (2 * width) ** np.arange(hashes)
    first, second = np.stack(first, axis=1), np.stack(second, axis=1)
    best = first @ scale
    swapped = best[:, None] + (second - first) * scale
    order = np.argsort(np.stack(gap, axis=1), axis=1)
    return np.column_stack([best, np.take_along_axis(swapped, order, axis=1)])[:, :probes]


def similar_vectors(left: list[bytes], right: list[bytes], similarity: float = SIMILARITY) -> np.ndarray:
    """Which unit vectors (as doubles) have at least this cosine."""
    return np.frombuffer(b"".join(left)).reshape(len(left), -1) @ np.frombuffer(b"".join(right)).reshape(len(right), -1).T >= similarity


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Vectors link when their labels and lengths are equal and their cosine
    reaches ``similarity``. Vectors that are null, empty or zero, have a null,
    infinite or NaN component, or have no label link with nothing. Equal
    vectors are hashed once. A vector without an id has no component and is
    kept; rows that repeat an id and a vector link with each other.
    """
    x = F.col("embedding")
    usable = vectors.select("vec_id", "label", F.transform(x, lambda v: v.cast("double")).alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    )
    distinct = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")), "distinct_vectors")
    width = 2 * (distinct.agg(F.max(F.size("embedding"))).first()[0] or 1)
    hashes = max(1, round(math.log(max(distinct.count(), 2)) / math.log(max(width, 2))))

    def unit(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Unit vectors of one length, and their rows."""
        lists = batch.column("embedding")
        sizes = np.diff(lists.offsets.to_numpy())
        values = lists.flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            found = values[starts[rows][:, None] + np.arange(size)]
            found = found / np.abs(found).max(axis=1, keepdims=True)
            yield found / np.linalg.norm(found, axis=1, keepdims=True), rows

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, rows in unit(batch):
                part = batch.take(pa.array(rows))
                payload = pa.array([v.tobytes() for v in found], pa.binary())
                for table in range(tables):
                    for probe in buckets_of(found, table, hashes, probes).T:
                        yield pa.RecordBatch.from_arrays([part.column("label").cast(pa.string()), pa.array(np.full(len(rows), table), pa.int32()), pa.array(probe, pa.int64()), pa.array(np.full(len(rows), found.shape[1]), pa.int32()), part.column("id"), part.column("weight"), payload], ["label", "table", "bucket", "size", "id", "weight", "payload"])

    hashed = distinct.mapInArrow(hash_rows, "label string, table int, bucket bigint, size int, id bigint, weight bigint, payload binary")
    buckets = hashed.select(F.xxhash64("label", "table", "bucket", "size").alias("group"), "id", "weight", "payload", "label", "size")
    compare = lambda left, right: similar_vectors(left, right, similarity)
    linked = link_groups(buckets, compare)
    components = stored(connect(linked.select(F.col("id").alias("a"), F.col("root").alias("b"))), "vector_components")

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, rows in unit(batch):
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([part.column("group"), part.column("id"), part.column("weight"), pa.array([v.tobytes() for v in found], pa.binary())], ["group", "id", "weight", "payload"])

    # Links lie within components, so comparing those counts them all, each once.
    whole = distinct.join(components, "id").select(F.col("component").alias("group"), "id", "weight", "embedding")
    links = link_groups(whole.mapInArrow(payloads, "group bigint, id bigint, weight bigint, payload binary"), compare).groupBy("id").agg(F.sum("n_links").alias("n"))
    classes = distinct.join(links, "id", "left").join(components, "id", "left").select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    found = usable.join(classes, ["label", "embedding"]).groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(found, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
