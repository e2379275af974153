"""All segmentations of words into the pieces of a vocabulary: sums, best paths and expected counts.

A vocabulary has pieces with log scores, and 256 byte pieces behind them, so
every string has at least one segmentation. Words are byte strings; a space in
front of a word is the byte ``SPACE``, which UTF-8 never uses.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from pulsekit.llm.double_array import DoubleArrayTrie

SPACE = b"\xff"
#: What a byte piece scores below the rarest piece.
BYTE_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes (``SPACE`` for the white-space marker), their ids and natural-log scores.

    ``byte_ids`` are the ids of the 256 byte pieces.
    """

    pieces: list[bytes]
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray

    @property
    def all_scores(self) -> np.ndarray:
        """Scores of the pieces, then of the byte pieces."""
        return np.concatenate([self.scores, np.full(256, self.scores.min() - BYTE_PENALTY)])


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The pieces of a SentencePiece model file; by default the one in ``TOKENIZER_DIR``.

    Models that store merge ranks instead of log probabilities (scores 0, -1,
    -2, ...) get the log probabilities of Zipf's law at those ranks.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces, ids, scores, byte_ids = [], [], [], np.full(256, model.unk_id())
    for number in range(model.get_piece_size()):
        text = model.id_to_piece(number)
        if model.is_byte(number):
            byte_ids[int(text[1:-1], 16)] = number
        elif not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number)):
            pieces.append(text.replace("▁", " ").encode().replace(b" ", SPACE))
            ids.append(number)
            scores.append(model.get_score(number))
    score = np.array(scores, float)
    if np.array_equal(score, np.round(score)):
        rank = score.max() - score + 1
        score = -np.log(rank) - np.log((1 / rank).sum())
    return Vocabulary(pieces, np.array(ids), score, byte_ids)


class Lattice:
    """Segmentations of words under scores for every piece and byte piece."""

    def __init__(self, pieces: Sequence[bytes], scores: np.ndarray):
        self.trie, self.scores, self.n_pieces = DoubleArrayTrie(pieces), scores, len(pieces)

    def _layout(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words laid end to end, longest first: bytes, starts, lengths, and the order taken."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        data = np.frombuffer(b"\0".join([*(words[i] for i in order), b""]) + b"\0", np.uint8)
        return data, np.concatenate([[0], np.cumsum(lengths + 1)[:-1]]).astype(np.int64), lengths, order

    def _edges(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Edges ``(from, to, piece)`` by rising offset; no two of one batch share an end."""
        counts = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
        for offset, n in enumerate(counts):
            at = starts[:n] + offset
            yield at, at + 1, data[at].astype(np.int32) + self.n_pieces
            for length, index, piece in self.trie.matches(data, at):
                source = at[index]
                yield source, source + length, piece

    def log_probabilities(self, words: Sequence[bytes]) -> np.ndarray:
        """Log of the summed probability of all segmentations of each word (forward recursion)."""
        if not len(words):
            return np.zeros(0)
        data, starts, lengths, order = self._layout(words)
        total = np.full(len(data), -np.inf)
        total[starts] = 0
        for source, target, piece in self._edges(data, starts, lengths):
            total[target] = np.logaddexp(total[target], total[source] + self.scores[piece])
        out = np.empty(len(words))
        out[order] = total[starts + lengths]
        return out

    def expected_counts(self, words: Sequence[bytes], weights: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations by their probability."""
        used = np.zeros(len(self.scores))
        if not len(words):
            return used
        data, starts, lengths, order = self._layout(words)
        before, after = np.full(len(data), -np.inf), np.full(len(data), -np.inf)
        before[starts], after[starts + lengths] = 0, 0
        edges = list(self._edges(data, starts, lengths))
        for source, target, piece in edges:
            before[target] = np.logaddexp(before[target], before[source] + self.scores[piece])
        shift = np.repeat(np.log(weights[order]) - before[starts + lengths], lengths + 1)
        for source, target, piece in reversed(edges):
            rest = self.scores[piece] + after[target]
            after[source] = np.logaddexp(after[source], rest)
            used += np.bincount(piece, np.exp(before[source] + rest + shift[source]), len(used))
        return used

    def best(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The best segmentation of each word (Viterbi): all pieces in order, and the count per word."""
        if not len(words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        data, starts, lengths, order = self._layout(words)
        score = np.full(len(data), -np.inf)
        score[starts] = 0
        came, by = np.zeros(len(data), np.int64), np.zeros(len(data), np.int32)
        for source, target, piece in self._edges(data, starts, lengths):
            new = score[source] + self.scores[piece]
            better = new > score[target]
            target = target[better]
            score[target], came[target], by[target] = new[better], source[better], piece[better]
        at, word, found = starts + lengths, order, []
        open_ = at > starts
        first = starts
        while open_.any():
            at, word, first = at[open_], word[open_], first[open_]
            found.append((word, by[at]))
            at = came[at]
            open_ = at > first
        if not found:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        words_of, pieces = (np.concatenate([x[i] for x in reversed(found)]) for i in (0, 1))
        return pieces[np.argsort(words_of, kind="stable")], np.bincount(words_of, minlength=len(words))
