"""Kinds of texts, such as languages, found without labels: each has its own scores for frequent words.

Expectation-maximisation over all training texts finds the kinds; only its
starting point comes from a few of them. Then every training text is given to
the kind that explains it best, and the words of all texts are counted by kind.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.frames import list_array, map_texts, places_in, slices, split_words, stored, uses_by_text, utf8

#: Kinds of texts, and the texts that each of them needs at least.
KINDS, TEXTS_A_KIND = 16, 50
#: Texts that the search for kinds starts from (about), and the most frequent words that tell kinds apart.
STARTING_TEXTS, TELLING_WORDS = 2000, 2000
#: Most frequent words that have a count for each kind.
COUNTED_WORDS = 1 << 16
#: What a kind takes over from the whole corpus's word counts.
COMMON_SHARE = 0.1
#: Passes of expectation-maximisation over the starting texts, and then over all texts.
STARTING_PASSES, PASSES = 25, 5
#: Texts whose counts are held as a matrix at once.
TEXTS_AT_ONCE = 1000


@dataclass(frozen=True)
class Mixture:
    """How common each kind of text is, and the share of each frequent word in its frequent words."""

    weights: np.ndarray
    shares: np.ndarray


def log_sum(values: np.ndarray) -> np.ndarray:
    """Log of the sum of exponentials over the first axis."""
    return np.logaddexp.reduce(values, axis=0)


def find_kinds(used: np.ndarray, kinds: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Log weights of ``kinds`` kinds and the log share of each word in them, given word counts by text.

    Starts from texts that differ from each other, drawn with chances that grow with the distance.
    """
    draw = np.random.default_rng(seed)
    common = (used.sum(0) + 0.5) / (used.sum() + 0.5 * used.shape[1])
    direction = np.sqrt(used / np.maximum(used.sum(1, keepdims=True), 1))
    distance, first = np.ones(len(used)), []
    for _ in range(kinds):
        first.append(draw.choice(len(used), p=distance / distance.sum()))
        distance = np.minimum(distance, np.maximum(1 - direction @ direction[first[-1]], 1e-9))
    member = np.exp(8 * (direction @ direction[first].T))
    member /= member.sum(1, keepdims=True)
    for _ in range(STARTING_PASSES):
        weights, shares = fit_kinds(member.sum(0), member.T @ used, common)
        member = memberships(used, weights, shares)
    return weights, shares


def fit_kinds(texts: np.ndarray, words: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log weights and log word shares of kinds, given each kind's texts and words."""
    counts = words + COMMON_SHARE * 100 * common
    return np.log((texts + 1) / (texts.sum() + len(texts))), np.log(counts / counts.sum(1, keepdims=True))


def memberships(used: np.ndarray, weights: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Probability of each kind for each text, given word counts by text."""
    score = used @ shares.T + weights
    member = np.exp(score - score.max(1, keepdims=True))
    return member / member.sum(1, keepdims=True)


def word_matrix(rows: pa.RecordBatch, width: int) -> np.ndarray:
    """Word counts by text from columns ``words, times``; texts without words are left out."""
    used = np.zeros((rows.num_rows, width))
    text = np.repeat(np.arange(rows.num_rows), pc.list_value_length(rows.column(0)).to_numpy())
    used[text, rows.column(0).flatten().to_numpy()] = rows.column(1).flatten().to_numpy()
    return used[used.any(1)]


def entries(table: np.ndarray, kind: pa.DataType) -> pa.RecordBatch:
    """What a task found, as ``kind, word, n``."""
    row, word = np.nonzero(table)
    return pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), pa.array(word, pa.int32()), pa.array(table[row, word], kind)], ["kind", "word", "n"])


def summed(found: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The sum of all tasks' :func:`entries`."""
    sums, table = found.groupBy("kind", "word").agg(F.sum("n").alias("n")).toArrow(), np.zeros(shape)
    table[sums.column("kind").to_numpy(), sums.column("word").to_numpy()] = sums.column("n").to_numpy()
    return table


def refine_kinds(texts: DataFrame, start: tuple[np.ndarray, np.ndarray], common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kinds after ``PASSES`` passes over all ``texts`` (``words, times``), from those of ``start``."""
    found = start
    for _ in range(PASSES):
        shared = texts.sparkSession.sparkContext.broadcast(found)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            weights, shares = shared.value
            total = np.zeros((len(weights), shares.shape[1] + 1))
            for batch in batches:
                for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    used = word_matrix(batch.slice(i, TEXTS_AT_ONCE), shares.shape[1])
                    # Binary fractions add up to the same sum in any order.
                    member = np.round(memberships(used, weights, shares) * 4096) / 4096
                    total[:, :-1] += member.T @ used
                    total[:, -1] += member.sum(0)
            yield entries(total, pa.float64())

        total = summed(texts.mapInArrow(expect, "kind int, word int, n double"), (len(start[0]), len(common) + 1))
        found = fit_kinds(total[:, -1], total[:, :-1], common)
    return found


def learn_mixture(training: DataFrame, n_training: int, frequent: Sequence[bytes] | pa.Array, counts: np.ndarray, kinds: int = KINDS) -> Mixture:
    """Kinds of the ``training`` texts; ``frequent`` holds words by falling frequency, ``counts`` how often each occurs.

    Fewer texts than ``TEXTS_A_KIND`` for each kind make fewer kinds, at least one.
    """
    counted = counts[:COUNTED_WORDS]
    common = counted / max(counted.sum(), 1)
    kinds = min(kinds, n_training // TEXTS_A_KIND)
    if kinds < 2 or not len(counted):
        return Mixture(np.zeros(1), common[None])
    context = training.sparkSession.sparkContext
    shared = context.broadcast(pa.array(frequent[:COUNTED_WORDS], pa.binary()))

    def prepare():
        telling = shared.value[:TELLING_WORDS]

        def compute(texts: list[bytes]) -> list:
            lengths, words = split_words(texts)
            owner, word, times = uses_by_text(lengths, places_in(words, telling) + 1, len(telling) + 1)
            told = word > 0
            sizes = np.bincount(owner[told], minlength=len(texts))
            return [list_array(word[told] - 1, sizes, pa.int32()), list_array(times[told], sizes, pa.int32())]

        return compute

    # Whole rows are hashed, so that copies of one text don't come or stay away together.
    starting = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in training.columns)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, STARTING_TEXTS / n_training))
    rows = training.select("text", starting.alias("starting"))
    texts = stored(map_texts(rows, prepare, "words array<int>, times array<int>", ["starting"]), "telling_words")
    first = texts.where("starting").select("words", "times").toArrow().to_batches()
    telling = counted[:TELLING_WORDS]
    used = np.concatenate([np.zeros((0, len(telling))), *(word_matrix(rows, len(telling)) for rows in first)])
    if len(used) < kinds:
        return Mixture(np.zeros(1), common[None])
    # Stored files are read in any order, and the search starts from texts drawn by their place.
    used = used[np.lexsort(used.T)]
    sorter = context.broadcast(refine_kinds(texts.select("words", "times"), find_kinds(used, kinds), (telling + 0.5) / (telling.sum() + 0.5 * len(telling))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, shares = sorter.value
        words, texts = np.zeros((kinds, len(shared.value)), np.int64), np.zeros(kinds, np.int64)
        for batch in batches:
            for part in slices(batch, pc.binary_length(batch.column(0)).to_numpy()):
                lengths, found = split_words(part.column(0).to_pylist())
                for at in np.split(places_in(found, shared.value), np.cumsum(lengths)[:-1]):
                    at = at[at >= 0]
                    kind = np.argmax(weights + shares[:, at[at < shares.shape[1]]].sum(1))
                    np.add.at(words[kind], at, 1)
                    texts[kind] += 1
        # The number of texts follows the words.
        yield entries(np.concatenate([words, texts[:, None]], axis=1), pa.int64())

    table = summed(training.select(utf8("text")).mapInArrow(count, "kind int, word int, n bigint"), (kinds, len(counted) + 1))
    words, texts = table[:, :-1], table[:, -1]
    own = words / np.maximum(words.sum(1, keepdims=True), 1)
    shares = np.where(words.sum(1, keepdims=True) > 0, (1 - COMMON_SHARE) * own + COMMON_SHARE * common, common)
    return Mixture(np.log((texts + 1) / (texts.sum() + kinds)), shares)
