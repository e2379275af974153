"""A byte-level convolutional network that scores the quality of whole texts.

Learned filters run over the bytes of a text. Each overlapping chunk keeps
every filter's maximum, the chunks' maxima are averaged over the document, and
a logistic layer turns the averages, and how much of the last step a text
leaves empty, into one probability.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.frames import map_texts, utf8

FILTERS = 16
#: Bytes that a filter sees, and bytes from one place it looks at to the next.
WIDTH, STRIDE = 6, 2
#: A chunk is two neighbouring steps of this many bytes, so chunks overlap by half.
STEP = 128
#: Labelled documents of each class that the network learns from at most.
SAMPLE_PER_CLASS = 1000
#: Texts of one training step.
BATCH = 32


class ByteNetwork:
    """Filters as tables: ``tables[k][b]`` is what byte ``b`` at place ``k`` adds to each filter."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.tables = draw.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.weights = np.zeros(FILTERS + 2, np.float32)
        self.prior = 0.0

    @staticmethod
    def _layout(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All texts padded to whole steps, and the steps of each."""
        steps = np.array([(len(t) + WIDTH) // STEP + 1 for t in texts])
        data = b"".join(t.ljust(n * STEP, b"\0") for t, n in zip(texts, steps.tolist(), strict=True))
        return np.frombuffer(data + bytes(WIDTH), np.uint8), steps

    def _respond(self, data: np.ndarray, first: int, last: int) -> np.ndarray:
        """Every filter at every place of the steps ``first`` to ``last``."""
        here = data[first * STEP : last * STEP + WIDTH]
        n = (last - first) * STEP // STRIDE
        out = self.tables[0].take(here[: n * STRIDE : STRIDE], axis=0)
        for k in range(1, WIDTH):
            out += self.tables[k].take(here[k : k + n * STRIDE : STRIDE], axis=0)
        return out.reshape(last - first, STEP // STRIDE, FILTERS)

    @staticmethod
    def _partners(steps: np.ndarray) -> np.ndarray:
        """The other step of each chunk: the next one, or the same at a text's end."""
        other = np.arange(1, steps.sum() + 1)
        other[np.cumsum(steps) - 1] -= 1
        return other

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is good, at the classes' shares in the labelled rows."""
        data, steps = self._layout(texts)
        maxima = np.concatenate([self._respond(data, i, min(i + 64, steps.sum())).max(axis=1) for i in range(0, int(steps.sum()), 64)])
        chunks = np.maximum(maxima, maxima[self._partners(steps)])
        return 1 / (1 + np.exp(-(self._means(chunks, steps, texts) @ self.weights).astype(float) - self.prior))

    @staticmethod
    def _means(chunks: np.ndarray, steps: np.ndarray, texts: list[bytes]) -> np.ndarray:
        """What the logistic layer sees of each text: mean maxima, the share of padding and 1."""
        means = np.add.reduceat(chunks, np.cumsum(steps) - steps, axis=0) / steps[:, None]
        empty = 1 - np.fromiter(map(len, texts), np.float32, len(texts)) / (steps * STEP)
        return np.column_stack([means, empty, np.ones(len(texts))]).astype(np.float32)

    def fit(self, texts: list[bytes], good: np.ndarray, epochs: int = 6, rate: float = 0.02, seed: int = 7) -> ByteNetwork:
        """Trains on labelled texts by gradient descent with adaptive rates (Adam)."""
        draw, turn = np.random.default_rng(seed), 0
        state = [[np.zeros_like(p), np.zeros_like(p)] for p in (self.tables, self.weights)]
        for _ in range(epochs):
            order = draw.permutation(len(texts))
            for batch in np.split(order, range(BATCH, len(order), BATCH)):
                turn += 1
                for p, (mean, square), slope in zip((self.tables, self.weights), state, self._slopes([texts[i] for i in batch], good[batch]), strict=True):
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope**2 - square)
                    p -= rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-6)
        return self

    def _slopes(self, texts: list[bytes], good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the mean log loss by the tables and by the weights."""
        data, steps = self._layout(texts)
        respond = self._respond(data, 0, int(steps.sum()))
        best = respond.argmax(axis=1)
        maxima = np.take_along_axis(respond, best[:, None], axis=1)[:, 0]
        other = self._partners(steps)
        winner = np.where(maxima >= maxima[other], np.arange(len(other))[:, None], other[:, None])
        text = np.repeat(np.arange(len(texts)), steps)
        chunks = np.take_along_axis(maxima, winner, axis=0)
        means = self._means(chunks, steps, texts)
        error = (1 / (1 + np.exp(-(means @ self.weights))) - good) / len(texts)
        to_chunk = (error / steps)[text][:, None] * self.weights[:FILTERS]
        place = winner * STEP + np.take_along_axis(best, winner, axis=0) * STRIDE
        slope = np.zeros_like(self.tables)
        filters = np.broadcast_to(np.arange(FILTERS), place.shape)
        for k in range(WIDTH):
            np.add.at(slope[k], (data[place + k], filters), to_chunk)
        return slope, (error @ means).astype(np.float32)


def learn_quality(documents: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> ByteNetwork:
    """A network fitted to at most ``sample_per_class`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``good`` (1 or 0; null rows are left out). The
    sample is drawn by a hash of the id and uses whole texts. With labels of one
    class or none the network stays undecided: 0.5 for every text.
    """
    labelled = labels.select("doc_id", F.col("good").cast("int")).where("doc_id is not null and good in (0, 1)").distinct()
    sizes = dict(labelled.groupBy("good").count().collect())
    network = ByteNetwork()
    if len(sizes) < 2:
        return network
    draws = [labelled.where(F.col("good") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class) for c in (0, 1)]
    texts = documents.select("doc_id", utf8("text").alias("text"))
    rows = sorted(texts.join(F.broadcast(draws[0].union(draws[1])), "doc_id").collect(), key=lambda r: (r.doc_id, r.good, r.text))
    network.fit([bytes(r.text) for r in rows], np.array([r.good for r in rows], np.float32))
    drawn = [min(sizes[c], sample_per_class) for c in (0, 1)]
    network.prior = float(np.log(sizes[1] / drawn[1]) - np.log(sizes[0] / drawn[0]))
    return network


def score_quality(documents: DataFrame, network: ByteNetwork, keep: list[str] | None = None) -> DataFrame:
    """Appends ``score``, the probability that a text is good; null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(network)
    return map_texts(documents, lambda: lambda texts: [shared.value.score(texts)], "score double", keep)
