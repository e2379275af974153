"""Hashes of runs of consecutive words."""

from __future__ import annotations

import numpy as np

#: Words of a shingle.
SHINGLE = 5
#: Words hashed at once, which bounds the memory for very long texts.
WORDS_AT_ONCE = 1 << 17
#: Base of the polynomial over a shingle's bytes, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class ShingleHasher:
    """64-bit hashes of all ``size``-word shingles of a text, one for each word that begins one.

    A text of fewer words, but not none, is one shingle.
    """

    def __init__(self, size: int = SHINGLE):
        self.size = size
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, length: int) -> None:
        if length > len(self.powers):
            self.powers, self.inverses = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2 * length, b, np.uint64)])) for b in (BASE, INVERSE))

    def __call__(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.zeros(0, np.uint64)
        size = min(self.size, len(words))
        last = len(words) - size + 1
        parts = [self._hash(words[i : min(i + WORDS_AT_ONCE, last) + size - 1], size) for i in range(0, last, WORDS_AT_ONCE)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def _hash(self, words: list[bytes], size: int) -> np.ndarray:
        data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        self._grow(len(data))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.powers[: len(data)] * data)])
        edges = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
        start = edges[: len(words) - size + 1]
        value = (total[edges[size:]] - total[start]) * self.inverses[start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))


def hash_family(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets of ``count`` multiplicative 32-bit hash functions."""
    draw = np.random.default_rng(seed)
    return draw.integers(0, 1 << 31, count).astype(np.uint32) * np.uint32(2) + np.uint32(1), draw.integers(0, 1 << 32, count).astype(np.uint32)
