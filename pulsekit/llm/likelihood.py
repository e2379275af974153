"""How probable a language model finds each document.

The model spells words from the pieces of an existing subword vocabulary. A
word's probability sums over every way to cut it into pieces; the words seen
in training are pieces of their own besides. Piece scores start from the
vocabulary's and are fitted to the training words. Frequent words have a score
for each kind of text, such as a language, and a text's probability sums over
the kinds. A text keeps using its own words, so each one becomes likelier with
every use.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.frames import count_words, list_array, map_texts, places_in, row_sums, split_words, stored, uses_by_text
from pulsekit.llm.lattice import SPACE, Lattice, Vocabulary
from pulsekit.llm.mixture import Mixture, learn_mixture, log_sum

#: Words whose counts every task holds; the counts of all others are joined.
FREQUENT_WORDS = 1 << 18
#: Bytes of the longest word that every task holds.
LONGEST_FREQUENT = 64
#: Words spelled at once.
SPELLED_AT_ONCE = 50_000
#: Words after which a text's own use of words weighs as much as the corpus's.
HABIT_WORDS = 5000
#: Added to each piece's expected count, so that no piece is impossible.
PIECE_SMOOTHING = 0.1


@dataclass(frozen=True)
class Model:
    """Training totals, fitted piece scores, and the most frequent words, each with its count; the mixture starts with the same words."""

    tokens: int
    distinct: int
    documents: int
    once: int
    lattice: Lattice
    frequent: pa.Array
    counts: np.ndarray
    mixture: Mixture

    def spell(self, words: Sequence[bytes]) -> np.ndarray:
        """Log probability of each word as one spelled anew."""
        runs = (words[i : i + SPELLED_AT_ONCE] for i in range(0, len(words), SPELLED_AT_ONCE))
        return np.concatenate([np.zeros(0), *(self.lattice.log_probabilities([SPACE + w for w in run]) for run in runs)]) + np.log(self.new_word)

    def word_scores(self) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of the frequent words: in each kind of text for the mixture's words, in any text for those after them."""
        counted, spelled = self.mixture.shares.shape[1], self.spell(self.frequent.to_pylist())
        own = self.mixture.shares * (self.seen_share * self.counts[:counted].sum())
        return np.logaddexp(np.log(own), spelled[:counted]), np.logaddexp(np.log(self.seen_share * self.counts[counted:]), spelled[counted:])

    def count_of(self, place: np.ndarray) -> np.ndarray:
        """Training counts of frequent words, by their places; 0 for place -1."""
        return np.append(self.counts, 0)[place]

    def base(self, count):
        """log10 of a token's add-half probability."""
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))

    @property
    def end(self) -> float:
        """Probability that a document ends here."""
        return (self.documents + 0.5) / (self.tokens + 1)

    @property
    def seen_share(self) -> float:
        """What one training occurrence adds to a word's probability."""
        return (1 - self.new_word) / max(self.tokens - self.documents, 1)

    @property
    def new_word(self) -> float:
        """Probability that the next word is spelled anew: the share of words seen once."""
        return (self.once + 0.5) / (self.tokens + 1)


def fit_pieces(counts: DataFrame, vocabulary: Vocabulary, passes: int) -> Lattice:
    """Piece scores after ``passes`` rounds of expectation-maximisation over all counted words.

    Every word weighs the same, since the pieces have to spell new words, which
    are like rare ones. Each task returns one expected count per piece, so what reaches the driver
    is bounded by the vocabulary.
    """
    lattice = Lattice(vocabulary.pieces, vocabulary.all_scores)
    for _ in range(passes):
        shared = counts.sparkSession.sparkContext.broadcast(lattice)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            used = np.zeros(len(shared.value.scores))
            for batch in batches:
                used += shared.value.expected_counts([SPACE + w for w in batch.column(0).to_pylist()], np.ones(len(batch)))
            piece = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int32()), pa.array(used[piece])], ["piece", "used"])

        used = np.full(len(lattice.scores), PIECE_SMOOTHING)
        for row in counts.mapInArrow(expect, "piece int, used double").groupBy("piece").agg(F.sum("used").alias("used")).collect():
            used[row.piece] += row.used
        lattice.scores = np.log(used / used.sum())
    return lattice


def _frequent(counts: DataFrame, most: int) -> tuple[pa.Array, np.ndarray]:
    """The most frequent words by falling count, at most ``most`` of them, and their counts.

    Words of more than ``LONGEST_FREQUENT`` bytes are left to the join, so the
    list stays small in texts without white space too.

    Counts are grouped into eight steps to each doubling; the driver gets the
    sizes of these steps and then only the words of the upper ones.
    """
    counts = counts.where(F.length("word") <= LONGEST_FREQUENT)
    step = F.floor(F.log2("n") * 8)
    least, room = None, most
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row.step
    if least is None:
        return pa.array([], pa.binary()), np.zeros(0, np.int64)
    found = counts.where(step >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return found.column("word").combine_chunks(), found.column("n").to_numpy()


def log_gamma(x, log):
    """Log of the gamma function from 1 upwards, of an array or a column, given the ``log`` for it (Stirling's series)."""
    x = x * 1.0
    product = x
    for k in range(1, 8):
        product = product * (x + k)
    x = x + 8
    return (x - 0.5) * log(x) - x + float(np.log(2 * np.pi)) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x) - log(product)


def log_uses(expected, times, log):
    """What the second to last of ``times`` uses of a word add to a text's log probability: each use counts the earlier ones."""
    return log_gamma(expected + times, log) - log_gamma(expected + 1, log)


def score_documents(documents: DataFrame, learn: Column, vocabulary: Vocabulary, passes: int = 1, frequent_words: int = FREQUENT_WORDS, habit_words: float = HABIT_WORDS) -> DataFrame:
    """Scores every document under a model learned from the rows where ``learn`` holds.

    Returns the columns of ``documents`` but ``text``, then ``n_tokens`` (words
    and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 under add-half token counts) and ``score`` (log10
    under the model). After ``i`` words, ``k`` of them the word in question, it
    comes next with probability ``(habit_words * p + k) / (habit_words + i)``,
    where ``p`` is its probability in the corpus. Null texts count as empty; an empty text has the end
    alone. Without training rows every token is new. Repeated rows are scored
    one by one.
    """
    training = documents.where(learn)
    counts = stored(count_words(training.select("text")), "word_counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v"), F.count_if(F.col("n") == 1).alias("once")).first()
    n_training = training.count()
    frequent, times = _frequent(counts, frequent_words)
    mixture = learn_mixture(training, n_training, frequent, times)
    model = Model(total.n + n_training, total.v + (n_training > 0), n_training, total.once, fit_pieces(counts, vocabulary, passes), frequent, times, mixture)
    shared = documents.sparkSession.sparkContext.broadcast((model, *model.word_scores()))

    def prepare():
        model, by_kind, anywhere = shared.value
        counted = by_kind.shape[1]

        def log_prob(prior: np.ndarray, times: np.ndarray) -> np.ndarray:
            uses, again = prior + np.log(habit_words), times > 1
            uses[again] += log_uses(habit_words * np.exp(prior[again]), times[again], np.log)
            return uses

        def compute(texts: list[bytes]) -> list:
            lengths, words = split_words(texts)
            words = words.dictionary_encode()
            at, distinct = words.indices.to_numpy(), words.dictionary
            held = places_in(distinct, model.frequent)
            known, new = held >= 0, np.flatnonzero(held < 0)
            spelled = np.zeros(len(distinct))
            spelled[new] = model.spell(distinct.take(pa.array(new)).to_pylist())
            base = np.where(known, model.base(model.count_of(held)), 0)
            owner, word, times = uses_by_text(lengths, at, len(distinct))
            place = held[word]
            rare, own, other = place < 0, (place >= 0) & (place < counted), place >= counted
            common = np.bincount(owner[other], log_prob(anywhere[place[other] - counted], times[other]), len(texts))
            place, of, uses = place[own], owner[own], times[own]
            score = np.array([common + np.bincount(of, log_prob(prior[place], uses), len(texts)) for prior in by_kind])
            score = log_sum(score + model.mixture.weights[:, None])
            frame = lengths * np.log(1 - model.end) + np.log(model.end) + log_gamma(habit_words + 0.0, np.log) - log_gamma(habit_words + lengths, np.log)
            per_row = np.bincount(owner[rare], minlength=len(texts))
            return [
                lengths + 1, row_sums(known[at].astype(np.int64), lengths) + (model.documents > 0),
                row_sums(base[at], lengths) + model.base(model.documents), (score + frame) / np.log(10),
                list_array(distinct.take(pa.array(word[rare])), per_row, pa.binary()), list_array(times[rare], per_row, pa.int64()), list_array(spelled[word[rare]], per_row, pa.float64()),
            ]

        return compute

    kept = [c for c in documents.columns if c.lower() != "text"]
    partial = map_texts(documents, prepare, "n_tokens bigint, n_known bigint, base_score double, score double, rare array<binary>, times array<bigint>, spelled array<double>", kept)
    partial = stored(partial.withColumn("row", F.monotonically_increasing_id()), "partial_scores")
    rare = partial.select("row", F.explode(F.arrays_zip("rare", "times", "spelled")).alias("r")).select("row", "r.*").join(counts.withColumnRenamed("word", "rare"), "rare", "left")
    seen = F.coalesce(F.col("n"), F.lit(0))
    prior = F.when(seen > 0, F.log(F.lit(model.seen_share) * seen + F.exp("spelled"))).otherwise(F.col("spelled"))
    uses = F.when(F.col("times") > 1, log_uses(habit_words * F.exp(prior), F.col("times"), F.log)).otherwise(0.0)
    rest = rare.groupBy("row").agg(
        F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10((seen + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))).alias("more_base"),
        (F.sum(prior + float(np.log(habit_words)) + uses) / float(np.log(10))).alias("more_score"),
    )
    added = {"n_tokens", "n_known", "train_tokens", "base_score", "score"}
    add = lambda column, more: (F.col(column) + F.coalesce(F.col(more), F.lit(0))).alias(column)
    return partial.join(rest, "row", "left").select(
        *(c for c in kept if c.lower() not in added), "n_tokens", add("n_known", "more_known"), F.lit(model.tokens).cast("bigint").alias("train_tokens"), add("base_score", "more_base"), add("score", "more_score")
    )
