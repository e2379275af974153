"""Joining documents whose word n-grams overlap, by chosen paths.

Each text is a set of five-word shingles, seen through MinHash tokens. A run
samples some tokens and puts the texts that share one into a bucket; buckets
that are still large are split again on further tokens, small ones are
compared in full. Runs are repeated until a similar pair is met with the
wanted probability. Exact shingle sets decide in the end.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.contamination import words_of
from pulsekit.llm.frames import list_array, map_texts, stored
from pulsekit.llm.links import connect, link_groups
from pulsekit.llm.shingles import ShingleHasher, hash_family

SIMILARITY = 0.8
RECALL = 0.999
#: MinHash tokens of a text.
TOKENS = 128
#: Texts meet in a bucket when they share ``FIRST`` sampled tokens in a row, so a
#: passage that many texts have in common seldom brings them together. Buckets of
#: more than ``BUCKET_ROWS`` texts are split again, up to ``DEPTH`` tokens.
FIRST, DEPTH, BUCKET_ROWS = 2, 3, 256
#: How far agreement of tokens may stay below the similarity of the sets: more than four standard deviations.
MARGIN = 0.15


def runs_needed(recall: float, depth: int) -> int:
    """Runs after which a pair at the threshold has shared a whole path with probability ``recall``.

    A pair shares one sampled token on average at each step, so it survives a
    step with probability ``1 - exp(-p)``, p being that of the steps below it.
    """
    survives = 1.0
    for _ in range(depth):
        survives = 1 - math.exp(-survives)
    return math.ceil(math.log(1 - recall) / math.log(1 - survives))


def choose_paths(paths: np.ndarray, tokens: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Goes one step on from each path: ``(row, new path)`` for every sampled token of the row.

    Which tokens are sampled depends on the path alone, so texts that share the
    path and a sampled token stay together. Of ``n`` tokens ``1 / similarity``
    are sampled on average.
    """
    place = np.arange(tokens.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    draw = _mix(paths[:, None] ^ place)
    row, token = np.nonzero(draw < np.uint64(2**64 / (similarity * tokens.shape[1])))
    return row, _mix(draw[row, token] + tokens[row, token].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def similar_sets(left: list[bytes], right: list[bytes], similarity: float) -> np.ndarray:
    """Which sets of 64-bit hashes have at least this Jaccard similarity.

    Hashes that only one set has are left out of the matrix product; the rest
    is multiplied in strips, so memory stays bounded.
    """
    sets = [np.frombuffer(x, np.uint64) for x in (*left, *right)]
    sizes = np.array([len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[column] > 1
    row, column = row[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) > 0)
    common = np.zeros((len(left), len(right)), np.float32)
    strip = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, strip):
        low, high = np.searchsorted(column, [start, start + strip])
        matrix = np.zeros((len(sets), int(column[high - 1]) - start + 1), np.float32)
        matrix[row[low:high], column[low:high] - start] = 1
        common += matrix[: len(left)] @ matrix[len(left) :].T
    total = sizes[: len(left), None] + sizes[None, len(left) :] - common
    return common >= similarity * total - 1e-6


def similar_tokens(left: list[bytes], right: list[bytes], share: float) -> np.ndarray:
    """Which pairs agree in at least this share of their tokens."""
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1).T.copy() for x in (left, right))
    same = np.zeros((len(left), len(right)), np.uint16)
    for x, y in zip(a, b, strict=True):
        same += x[:, None] == y
    return same >= share * len(a)


def words_key(words: list[bytes]) -> bytes | None:
    """A digest that texts share only if they have the same words; null without words."""
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest() if words else None


def summarise(documents: DataFrame, runs: int, similarity: float) -> DataFrame:
    """``doc_id, words, tokens, paths``: a hash of the word sequence, one byte of each MinHash token, and the first buckets of all runs.

    The first three are null for texts without words.
    """

    def prepare():
        shingles = ShingleHasher()
        factors, offsets = hash_family(TOKENS, seed=5)
        seeds = _mix(np.arange(1, runs + 1, dtype=np.uint64))

        def compute(texts: list[bytes]) -> list:
            keys, least = [], np.zeros((len(texts), TOKENS), np.uint32)
            for i, text in enumerate(texts):
                words = words_of(text)
                keys.append(words_key(words))
                if words:
                    own = shingles(words).astype(np.uint32)
                    least[i] = np.min([(own[j : j + 1024, None] * factors + offsets).min(axis=0) for j in range(0, len(own), 1024)], axis=0)
            sketch = _mix(least.astype(np.uint64)).astype(np.uint8)
            row, path = np.repeat(np.arange(len(texts)), runs), np.tile(seeds, len(texts))
            for _ in range(FIRST):
                parts = [choose_paths(path[i : i + 4096], least[row[i : i + 4096]], similarity) for i in range(0, len(path), 4096)]
                row = np.concatenate([row[i * 4096 + part[0]] for i, part in enumerate(parts)])
                path = np.concatenate([part[1] for part in parts])
            order = np.argsort(row, kind="stable")
            return [keys, [x.tobytes() for x in sketch], list_array(path[order].view(np.int64), np.bincount(row, minlength=len(texts)), pa.int64())]

        return compute

    return map_texts(documents, prepare, "words binary, tokens binary, paths array<bigint>", ["doc_id"])


def split_buckets(members: DataFrame, similarity: float) -> DataFrame:
    """``path, id``: the next step of every row of ``path, id, tokens``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint8).reshape(len(batch), -1)
            row, path = choose_paths(batch.column("path").to_numpy().view(np.uint64), tokens, similarity)
            yield pa.RecordBatch.from_arrays([pa.array(path.view(np.int64)), batch.column("id").take(pa.array(row))], ["path", "id"])

    return members.select("path", "id", "tokens").mapInArrow(run, "path bigint, id bigint")


def join_documents(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id, class_id, n_links, n_copies`` for every document.

    Documents link when the Jaccard similarity of their sets of five-word
    shingles (lower-cased words without punctuation; a shorter text is one
    shingle) reaches ``similarity``. ``class_id`` is the smallest id that links
    lead to, ``n_links`` counts the documents linked directly, and ``n_copies``
    those of them with the very same words. Texts without words, null ones
    included, and documents without an id link with nothing. Different texts
    under one id are compared like any others, so such an id has several rows.
    """
    rows = stored(summarise(documents, runs_needed(recall, DEPTH), similarity), "document_tokens")
    usable = rows.where("words is not null and doc_id is not null")
    distinct = usable.groupBy("words").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("weight"), F.first("tokens").alias("tokens"), F.first("paths").alias("paths"))
    # From here on every different text has an id of its own.
    distinct = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "distinct_documents")
    tokens = distinct.select("id", "tokens")

    paths = distinct.select(F.explode("paths").alias("path"), "id")
    candidates = None
    for depth in range(FIRST, DEPTH + 1):
        # Stored, so that adaptive execution can split a path that very many documents take.
        sizes = stored(paths.groupBy("path").agg(F.count("*").alias("rows")).where("rows > 1"), "bucket_sizes")
        shared = stored(paths.join(sizes, "path").join(tokens, "id"), "buckets")
        last = depth == DEPTH
        ready = shared if last else shared.where(F.col("rows") <= BUCKET_ROWS)
        found = link_groups(ready.select(F.col("path").alias("group"), "id", F.lit(1).cast("bigint").alias("weight"), F.col("tokens").alias("payload")), lambda a, b: similar_tokens(a, b, similarity - MARGIN))
        found = found.select(F.col("id").alias("a"), F.col("root").alias("b"))
        candidates = found if candidates is None else candidates.union(found)
        if last or shared.where(F.col("rows") > BUCKET_ROWS).isEmpty():
            break
        paths = split_buckets(shared.where(F.col("rows") > BUCKET_ROWS), similarity)

    # Every pair that agrees in its tokens is inside one group now; exact sets decide there.
    groups = distinct.select("id", "doc_id", "weight", "words").join(connect(candidates), "id")
    exact = stored(link_groups(_shingle_sets(documents, groups), lambda a, b: similar_sets(a, b, similarity)), "document_links")
    links = exact.groupBy("id").agg(F.sum("n_links").alias("n"))
    components = connect(exact.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = stored(distinct.select("id", "doc_id").join(components, "id").join(links, "id", "left"), "linked_documents")
    smallest = stored(linked.groupBy("component").agg(F.min("doc_id").alias("class_id")), "document_classes")
    classes = distinct.select("words", "id", "doc_id", "weight").join(linked.join(smallest, "component").drop("doc_id", "component"), "id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    found = usable.select("doc_id", "words").join(classes.drop("doc_id"), "words").select("doc_id", "class_id", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), (F.col("weight") - 1).alias("n_copies"))
    alone = rows.where("words is null or doc_id is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"), F.lit(0).cast("bigint").alias("n_copies"))
    return found.union(alone)


def _shingle_sets(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """The shingle sets of the grouped documents, as :func:`link_groups` takes them."""
    wanted = groups.select(F.col("component").alias("group"), "id", "doc_id", "weight", F.col("words").alias("wanted"))

    def prepare():
        shingles = ShingleHasher()

        def compute(texts: list[bytes]) -> list:
            words = [words_of(text) for text in texts]
            return [[np.unique(shingles(own)).tobytes() for own in words], [words_key(own) for own in words]]

        return compute

    texts = documents.select("doc_id", "text").join(wanted, "doc_id")
    # Another text may share the id of the wanted one.
    found = map_texts(texts, prepare, "payload binary, words binary", ["group", "id", "weight", "wanted"])
    return found.where("words = wanted").select("group", "id", "weight", "payload")
