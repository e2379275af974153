"""Encoding texts into the ids of a SentencePiece vocabulary, and decoding them.

Each text is cut where its pieces' scores sum highest. Bytes that no piece
covers become byte pieces, so every text comes back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsekit.llm.frames import list_array, map_texts, row_sums
from pulsekit.llm.lattice import SPACE, Lattice, Vocabulary

#: Distinct words cut up at once.
CUT_AT_ONCE = 50_000
#: No piece reaches over the end of a word into white space, so words are cut up one by one.
SPACED_WORD = re.compile(rb" *[^ ]+| +")


class PieceCodec:
    """Encodes and decodes UTF-8 texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        if any(SPACE in piece.lstrip(SPACE) for piece in vocabulary.pieces):
            raise ValueError("a piece reaches from one word into the next")
        self.lattice = Lattice(vocabulary.pieces, vocabulary.all_scores)
        self.ids = np.concatenate([vocabulary.ids, vocabulary.byte_ids])
        self.bytes_of = [b""] * (int(self.ids.max()) + 1)
        for number, piece in zip(self.ids.tolist(), [*vocabulary.pieces, *(bytes([b]) for b in range(256))], strict=True):
            self.bytes_of[number] = piece

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has."""
        place: dict[bytes, int] = {}
        words = [[place.setdefault(w, len(place)) for w in SPACED_WORD.findall(b" " + text)] if text else [] for text in texts]
        distinct = [w.replace(b" ", SPACE) for w in place]
        cut = [self.lattice.best(distinct[i : i + CUT_AT_ONCE]) for i in range(0, len(distinct), CUT_AT_ONCE)]
        if not cut:
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        ids, counts = self.ids[np.concatenate([c[0] for c in cut])], np.concatenate([c[1] for c in cut])
        per_text = np.fromiter(map(len, words), np.int64, len(words))
        word = np.fromiter((w for ws in words for w in ws), np.int64, per_text.sum())
        count = counts[word]
        shift = (np.cumsum(counts) - counts)[word] - (np.cumsum(count) - count)
        return ids[np.arange(count.sum()) + np.repeat(shift, count)], row_sums(count, per_text)

    def decode(self, ids: Iterable[int]) -> bytes:
        """The text that ``ids`` stand for; ids that are no piece are left out."""
        known = len(self.bytes_of)
        return b"".join([self.bytes_of[i] for i in ids if 0 <= i < known]).replace(SPACE, b" ")[1:]


def encode_documents(documents: DataFrame, vocabulary: Vocabulary, keep: list[str] | None = None) -> DataFrame:
    """Appends ``token_ids``, ``n_tokens`` and ``restored`` (whether decoding gives the text back).

    Null and empty texts have no tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare():
        codec = PieceCodec(shared.value)

        def compute(texts: list[bytes]) -> list:
            ids, counts = codec.encode(texts)
            ends = np.cumsum(counts)
            restored = [codec.decode(ids[end - n : end].tolist()) == text for text, end, n in zip(texts, ends, counts, strict=True)]
            return [list_array(ids, counts, pa.int32()), counts, restored]

        return compute

    return map_texts(documents, prepare, "token_ids array<int>, n_tokens bigint, restored boolean", keep)
