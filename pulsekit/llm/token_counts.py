"""Counting greedy longest-match word pieces in linear time, without building them.

The vocabulary's trie has failure links: where no piece goes on, the link leads
to the node of what is left after the pieces that are certain by then, and the
number of those pieces is stored beside it. Each byte of a word is read once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from pulsekit.llm.frames import map_texts
from pulsekit.llm.lattice import SPACE, Vocabulary

#: A task forgets its counted words when it holds this many.
HELD_WORDS = 500_000
#: Longer words (in bytes) are counted anew each time: in text without white space a word can be a whole paragraph.
LONGEST_HELD = 64


class PieceCounter(dict):
    """Number of pieces by word; words are counted when first asked for, and short ones are remembered.

    Pieces that begin a word start with ``SPACE``, the others go on with one. A
    word that greedy matching cannot cut up is one unknown token.
    """

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self.next: list[dict[int, int]] = [{}]
        self.popped, self.link = [0], [-1]
        ends = set()
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                node = self.next[node][byte]
            ends.add(node)
        self.popped, self.link = [0] * len(self.next), [-1] * len(self.next)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for byte, child in self.next[node].items():
                queue.append(child)
                if child in ends:
                    self.popped[child], self.link[child] = 1, 0
                    continue
                at, popped = self.link[node], self.popped[node]
                while at >= 0 and byte not in self.next[at]:
                    popped, at = popped + self.popped[at], self.link[at]
                if at >= 0:
                    self.popped[child], self.link[child] = popped, self.next[at][byte]

    def __missing__(self, word: bytes) -> int:
        following, popped, link = self.next, self.popped, self.link
        node = count = 0
        for byte in SPACE + word:
            while node >= 0 and byte not in following[node]:
                count, node = count + popped[node], link[node]
            if node < 0:
                break
            node = following[node][byte]
        while node > 0:
            count, node = count + popped[node], link[node]
        count = count if node == 0 else 1
        if len(word) <= LONGEST_HELD:
            self[word] = count
        return count


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, keep: list[str] | None = None) -> DataFrame:
    """Appends ``n_words`` (runs between ASCII white space) and ``n_tokens`` (their word pieces).

    A character that no piece has counts as its bytes. Null and empty texts
    have none.
    """
    shared = documents.sparkSession.sparkContext.broadcast([*vocabulary.pieces, *(bytes([b]) for b in range(256))])

    def prepare():
        counter = PieceCounter(shared.value)

        def compute(texts: list[bytes]) -> list:
            if len(counter) > HELD_WORDS:
                counter.clear()
            words = [text.split() for text in texts]
            return [np.fromiter(map(len, words), np.int64, len(words)), [sum(map(counter.__getitem__, ws)) for ws in words]]

        return compute

    return map_texts(documents, prepare, "n_words bigint, n_tokens bigint", keep)
