"""Segmentation, language-model scores, token counts, encoding and text quality, against brute force and round trips."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pulsekit.llm import likelihood, mixture, pieces, quality, token_counts
from pulsekit.llm.lattice import SPACE, Lattice, Vocabulary, read_vocabulary

PIECES = [SPACE + b"a", SPACE, b"a", b"b", b"ab", b"ba", b"aba", SPACE + b"ab"]
SMALL = Vocabulary(PIECES, np.arange(len(PIECES)) + 300, np.log(np.arange(1, len(PIECES) + 1) / 36), np.arange(256))

# Made-up texts for the tests: null, empty, white space, clashing markers, rare characters, repeats and a long word.
ODD_TEXTS = [None, "", " ", "  two  spaces ", "a\n\tb", "the cat", "the cat", "▁ literal marker", "naïve 😀 \x00 end", "x" * 5000, "The cat sat on the mat. " * 300]


def cuts(word: bytes):
    """Every segmentation of a word into pieces and bytes, with its score."""
    scores = SMALL.all_scores
    known = {p: scores[i] for i, p in enumerate(PIECES)}
    for n in range(len(word)):
        for at in itertools.combinations(range(1, len(word)), n):
            parts = [word[i:j] for i, j in itertools.pairwise([0, *at, len(word)])]
            options = [[s for s in (known.get(p), scores[len(PIECES) + p[0]] if len(p) == 1 else None) if s is not None] for p in parts]
            yield from (sum(x) for x in itertools.product(*options))


@pytest.fixture
def texts(spark):
    rows = [(i, text, "clash") for i, text in enumerate(ODD_TEXTS)] + [(None, "the cat", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_lattice_sums_and_maximises_over_all_segmentations():
    words = [SPACE + bytes(w) for n in range(5) for w in itertools.product(b"abc", repeat=n)]
    lattice = Lattice(PIECES, SMALL.all_scores)
    total, (best, counts) = lattice.log_probabilities(words), lattice.best(words)
    for word, got, path in zip(words, total, np.split(best, np.cumsum(counts)[:-1]), strict=True):
        scores = list(cuts(word))
        assert math.isclose(got, np.logaddexp.reduce(scores), rel_tol=1e-9)
        assert math.isclose(SMALL.all_scores[path].sum(), max(scores), rel_tol=1e-9)


def test_expected_counts_spell_every_byte_of_the_words():
    words, weights = [SPACE + b"abab", SPACE + b"c", SPACE + b"ba"], np.array([2.0, 3.0, 1.0])
    used = Lattice(PIECES, SMALL.all_scores).expected_counts(words, weights)
    lengths = np.array([*map(len, PIECES), *[1] * 256])
    assert math.isclose(used @ lengths, sum(len(w) * n for w, n in zip(words, weights, strict=True)))


@pytest.mark.parametrize("frequent", [0, 3, 1000])
def test_scores_match_counts_made_by_hand(spark, texts, frequent):
    held = F.col("doc_id") == 5
    rows = likelihood.score_documents(texts, ~F.coalesce(held, F.lit(False)), SMALL, frequent_words=frequent).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    words = {i: (t or "").encode().lower().split() for i, t in enumerate(ODD_TEXTS)} | {None: [b"the", b"cat"]}
    seen = Counter(w for i, ws in words.items() if i != 5 for w in (*ws, None))
    total, distinct = sum(seen.values()), len(seen)
    for row in rows:
        tokens = [*words[row.doc_id], None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(seen[t] > 0 for t in tokens), total)
        assert math.isclose(row.base_score, sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens), rel_tol=1e-9)
        assert row.score < 0 and math.isfinite(row.score)


def test_repeated_words_count_their_earlier_uses(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a"), (3, "a a b a")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in likelihood.score_documents(docs, F.col("doc_id") < 3, SMALL, frequent_words=1, habit_words=5.0).collect()}
    # Training holds a, a, b and two ends; one word was seen once.
    end, new = 2.5 / 6, 1.5 / 6
    lattice = likelihood.fit_pieces(spark.createDataFrame([(b"a", 2), (b"b", 1)], "word binary, n long"), SMALL, 1)
    p = {w: (1 - new) * n / 3 + new * math.exp(lattice.log_probabilities([SPACE + w])[0]) for w, n in ((b"a", 2), (b"b", 1))}
    for number, words in ((1, [b"a", b"b"]), (3, [b"a", b"a", b"b", b"a"])):
        wanted = math.log10(end) + sum(math.log10((1 - end) * (5 * p[w] + words[:i].count(w)) / (5 + i)) for i, w in enumerate(words))
        assert math.isclose(score[number], wanted, rel_tol=1e-6)


def test_scores_do_not_depend_on_which_words_tasks_hold(spark, texts):
    scores = [sorted((str(r.doc_id), round(r.score, 6)) for r in likelihood.score_documents(texts, F.lit(True), SMALL, frequent_words=n).collect()) for n in (0, 1000)]
    assert scores[0] == scores[1]


class SpelledByDriver(Lattice):
    """Refuses to spell words inside tasks."""

    def log_probabilities(self, words):
        assert TaskContext.get() is None or not len(words)
        return super().log_probabilities(words)


def test_frequent_words_are_spelled_once_and_not_with_every_batch_of_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"the cat {i % 7} the") for i in range(40)], "doc_id long, text string").repartition(4)
    want = {r.doc_id: r.score for r in likelihood.score_documents(docs, F.lit(True), SMALL).collect()}
    monkeypatch.setattr(likelihood, "Lattice", SpelledByDriver)
    assert {r.doc_id: r.score for r in likelihood.score_documents(docs, F.lit(True), SMALL).collect()} == want


def test_kinds_do_not_depend_on_the_order_of_texts(spark):
    draw = np.random.default_rng(8)
    # Made-up words; three vocabularies and four kinds, so there is more than one way to divide the texts.
    rows = [(i, " ".join(f"{'xyz'[i % 3]}{k}" for k in draw.integers(0, 40, 60))) for i in range(240)]
    words = Counter(w.encode() for _, text in rows for w in text.split())
    frequent = sorted(words, key=lambda w: (-words[w], w))
    found = [
        mixture.learn_mixture(spark.createDataFrame(order, "doc_id long, text string").coalesce(1), 240, frequent, np.array([words[w] for w in frequent]), kinds=4)
        for order in (rows, rows[::-1])
    ]
    assert np.array_equal(found[0].shares, found[1].shares) and np.array_equal(found[0].weights, found[1].weights)


def test_kinds_of_texts_are_found_and_summed_over(spark):
    draw = np.random.default_rng(8)
    # Made-up languages: three vocabularies that share a few words.
    languages = [[f"{letter}{i}" for i in range(40)] + ["a", "b", "ab"] for letter in "xyz"]
    rows = [(i, " ".join(draw.choice(languages[i % 3], 60))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = Counter(w.encode() for i, text in rows if i >= 60 for w in text.split())
    frequent = sorted(words, key=lambda w: (-words[w], w))
    found = mixture.learn_mixture(docs.where("doc_id >= 60"), 240, frequent, np.array([words[w] for w in frequent]), kinds=3)
    assert np.allclose(found.shares.sum(1), 1) and np.allclose(np.exp(found.weights), 1 / 3, atol=0.02)
    for letter in b"xyz":
        assert sorted(found.shares[:, [w[0] == letter for w in frequent]].sum(1) > 0.5) == [False, False, True]

    learn = F.col("doc_id") >= 60
    mixed = {r.doc_id: r for r in likelihood.score_documents(docs, learn, SMALL, habit_words=1e9).collect()}
    # Without habits, each kind's probability is a product over the words.
    new, end = 0.5 / (240 * 61 + 1), 240.5 / (240 * 61 + 1)
    fitted = likelihood.fit_pieces(spark.createDataFrame([(w, n) for w, n in words.items()], "word binary, n long"), SMALL, 1)
    spelled = dict(zip(frequent, fitted.log_probabilities([SPACE + w for w in frequent]), strict=True))
    kinds = mixture.learn_mixture(docs.where(learn), 240, frequent, np.array([words[w] for w in frequent]))
    for i in (0, 1, 2):
        at = [frequent.index(w.encode()) for w in rows[i][1].split()]
        word = np.log((1 - new) * kinds.shares[:, at] + new * np.exp([spelled[frequent[k]] for k in at]))
        want = np.logaddexp.reduce(kinds.weights + word.sum(1)) + 60 * math.log(1 - end) + math.log(end)
        assert math.isclose(mixed[i].score, want / math.log(10), rel_tol=1e-5)
        assert mixed[i].score > mixed[i].base_score


def test_kinds_are_fitted_to_all_texts_and_not_to_those_they_start_from(spark):
    draw = np.random.default_rng(3)
    # Two kinds of made-up texts: words 0 to 9 and words 10 to 19, three texts in four of the second kind.
    used = np.array([np.bincount(draw.integers(0, 10, 40) + 10 * (i % 4 > 0), minlength=20) for i in range(400)], float)
    rows = [([int(w) for w in np.flatnonzero(u)], [int(n) for n in u[u > 0]]) for u in used]
    texts, common = spark.createDataFrame(rows, "words array<int>, times array<int>").repartition(3), used.sum(0) / used.sum()
    # The start has as many texts of one kind as of the other, and never saw half of the words.
    start = np.log([0.5, 0.5]), np.log(np.kron(np.eye(2), [1.0] * 5 + [0.01] * 5) + 1e-3)
    weights, shares = mixture.refine_kinds(texts, start, common)
    want = mixture.fit_kinds(np.array([100.0, 300.0]), np.array([used[::4].sum(0), used.sum(0) - used[::4].sum(0)]), common)
    np.testing.assert_allclose(weights, want[0], atol=1e-3)
    np.testing.assert_allclose(shares, want[1], atol=1e-3)


def greedy(word: bytes, vocabulary: set[bytes]) -> int:
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in vocabulary), 0)
        if not size:
            return 1
        word, count = word[size:], count + 1
    return count


def test_piece_counter_equals_greedy_longest_match():
    vocabulary = read_vocabulary().pieces[:4000] + [SPACE + b"abcdx", b"bcdz", b"cd"]
    for pieces_, alphabet in ((PIECES, b"abc"), (vocabulary, b"abcdxz")):
        counter = token_counts.PieceCounter(pieces_)
        for n in range(1, 6):
            for word in map(bytes, itertools.product(alphabet, repeat=n)):
                assert counter[word] == greedy(SPACE + word, set(pieces_)), word
        held = len(counter)
        assert counter[b"ab" * 100] == greedy(SPACE + b"ab" * 100, set(pieces_)) and len(counter) == held


def test_encoding_comes_back_exactly(spark, texts):
    rows = {r.doc_id: r for r in pieces.encode_documents(texts, read_vocabulary()).collect() if r.doc_id is not None}
    assert all(r.restored and r.n_tokens == len(r.token_ids) for r in rows.values())
    assert rows[0].token_ids == rows[1].token_ids == [] and rows[5].token_ids == rows[6].token_ids
    codec = pieces.PieceCodec(read_vocabulary())
    assert codec.decode(rows[8].token_ids).decode() == ODD_TEXTS[8]
    assert codec.decode([-1, 10**9]) == b""


def test_token_counts_of_odd_texts(spark, texts):
    rows = {r.doc_id: r for r in token_counts.count_tokens(texts, read_vocabulary()).collect()}
    assert rows[0].n_tokens == rows[1].n_tokens == rows[2].n_words == 0
    assert rows[10].n_words == 1800 and rows[10].n_tokens >= 1800


def test_characters_outside_the_vocabulary_count_as_bytes(spark):
    text = "今日は憂鬱な天気ですが散歩に出かけました"
    vocabulary = read_vocabulary()
    assert not any("鬱".encode() in piece for piece in vocabulary.pieces)
    texts = [text, "鬱", text.replace("鬱", "")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(rows, vocabulary).collect()}
    known = {*vocabulary.pieces, *(bytes([b]) for b in range(256))}
    assert got == {i: greedy(SPACE + t.encode(), known) for i, t in enumerate(texts)}
    assert got[0] == 27 and got[1] == 4


def test_quality_network_tells_held_out_noise_from_prose(spark):
    draw = np.random.default_rng(3)
    prose = [" ".join(draw.choice(["the", "river", "runs", "under", "old", "stone", "bridges", "and", "quiet", "houses"], 60)) for _ in range(120)]
    noise = ["".join(draw.choice(list("#$%&*!? zq9"), 300)) for _ in range(120)]
    rows = [(i, t) for i, t in enumerate(itertools.chain(*zip(prose, noise, strict=True)))]
    documents = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows if i < 160] + [(7, None), (None, 1)], "doc_id long, good int")
    scored = quality.score_quality(documents, quality.learn_quality(documents, labels)).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.doc_id is not None and r.doc_id >= 160]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in held]) > 0.95


def test_quality_without_labels_stays_undecided(spark, texts):
    network = quality.learn_quality(texts, spark.createDataFrame([], "doc_id long, good int"))
    assert {r.score for r in quality.score_quality(texts, network).collect()} == {0.5}


def test_empty_tables_give_empty_results(spark, texts):
    none = texts.where("false")
    for result in (
        likelihood.score_documents(none, F.lit(True), SMALL), token_counts.count_tokens(none, SMALL),
        pieces.encode_documents(none, SMALL), quality.score_quality(none, quality.ByteNetwork()),
    ):
        assert result.collect() == []
