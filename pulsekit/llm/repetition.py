"""Finds text that repeats itself, with a suffix array over the words of each document.

All documents of a slice share one suffix array. Words of different documents
never compare equal, so no repeat spans two of them. Memory grows with the
words of a slice (one long document is a slice of its own), never with the
number of repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.frames import map_texts, row_sums

#: Repeats of at least this many words count as repeated phrases in the base rules.
PHRASE_WORDS = 3

#: Repeats of at least this many words count as repeated passages.
PASSAGE_WORDS = 10

#: A text with a larger share of its words in repeated passages is rejected.
COVERED_SHARE = 0.2

#: A text that repeats a passage longer than this many words is rejected.
LONGEST_REPEAT = 100

SYMBOLS = b"#*$%&|<>"
_WHITE = bytes([32, *range(9, 14)])
_NO_CHARACTER = _WHITE + bytes(range(0x80, 0xC0))
_NO_SYMBOL = bytes(set(range(256)) - set(SYMBOLS))

_COLUMNS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " covered_words bigint, longest_repeat bigint, repeats array<struct<start: bigint, words: bigint>>"
)


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``tokens`` in lexicographic order.

    Prefix doubling: each pass sorts the suffixes by twice as many tokens, and
    only those still tied with another take part. A suffix that is a prefix of
    another comes first.
    """
    n = len(tokens)
    order = np.argsort(tokens, kind="stable")
    rank = np.full(n + 1, -1, np.int64)

    def number(group_start: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(np.where(group_start, np.arange(len(group_start)), 0))

    new = np.ones(n, bool)
    new[1:] = tokens[order[1:]] != tokens[order[:-1]]
    rank[order] = number(new)
    tied = order[~(new & np.append(new[1:], True))]
    length = 1
    while len(tied):
        own, then = rank[tied], rank[np.minimum(tied + length, n)]
        by = np.lexsort((then, own))
        tied, own, then = tied[by], own[by], then[by]
        first = np.ones(len(tied), bool)
        first[1:] = own[1:] != own[:-1]
        new = first.copy()
        new[1:] |= then[1:] != then[:-1]
        rank[tied] = own + number(new) - number(first)
        tied = tied[~(new & np.append(new[1:], True))]
        length *= 2
    out = np.empty(n, np.int64)
    out[rank[:n]] = np.arange(n)
    return out


def common_prefixes(tokens: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For every position, how many tokens its suffix shares with the one before it in ``suffixes``.

    Where the tokens before both suffixes are equal too, the length is one less
    than the position before has; only the others are compared token by token.
    """
    n = len(tokens)
    before = np.full(n, -1)
    before[suffixes[1:]] = suffixes[:-1]
    here = np.arange(n)
    told = (before > 0) & (here > 0) & (tokens[np.maximum(before, 1) - 1] == tokens[here - 1])
    shared = np.zeros(n, np.int64)
    left = np.flatnonzero(~told & (before >= 0))
    right = before[left]
    while len(left):
        width = max(1, 65_536 // len(left))
        steps = np.arange(width)
        at = left[:, None] + shared[left][:, None] + steps, right[:, None] + shared[left][:, None] + steps
        same = (tokens[np.minimum(at[0], n - 1)] == tokens[np.minimum(at[1], n - 1)]) & (np.maximum(*at) < n)
        whole = same.all(axis=1)
        shared[left] += np.where(whole, width, same.argmin(axis=1))
        left, right = left[whole], right[whole]
    start = np.maximum.accumulate(np.where(told, 0, here))
    return shared[start] - (here - start)


def repeat_lengths(tokens: np.ndarray) -> np.ndarray:
    """For every position, the length of the longest run of tokens that starts there and also elsewhere.

    That is the length of the deepest interval of common prefixes around the
    suffix: the longer of those it shares with its two neighbours.
    """
    if not len(tokens):
        return np.zeros(0, np.int64)
    suffixes = suffix_array(tokens)
    shared = common_prefixes(tokens, suffixes)
    longest = shared.copy()
    longest[suffixes[:-1]] = np.maximum(longest[suffixes[:-1]], shared[suffixes[1:]])
    return longest


def covered(lengths: np.ndarray, at_least: int) -> np.ndarray:
    """Which positions lie in a repeat of ``at_least`` tokens or more: the union of their spans."""
    here = np.arange(len(lengths))
    return np.maximum.accumulate(np.where(lengths >= at_least, here + lengths, 0)) > here


def _analyse(texts: list[bytes]) -> Sequence:
    words, counts, dup_lines, ids = [], [], [], {}
    for number, text in enumerate(texts):
        own = text.split()
        counts.append(len(own))
        ids.clear()
        words.append(np.fromiter((ids.setdefault(w, len(ids)) for w in own), np.int64, len(own)))
        lines = [line for line in text.split(b"\n") if line.strip(_WHITE)]
        dup_lines.append(len(lines) - len(set(lines)))
    counts = np.array(counts, np.int64)
    # A separator of its own ends every document, and each document's words get numbers of their own.
    bases = np.concatenate([[0], np.cumsum(counts + 1)])
    tokens = np.concatenate([x for own, base in zip(words, bases, strict=False) for x in (own + base, [base + len(own)])] or [np.zeros(0, np.int64)]).astype(np.int64)
    word = np.ones(len(tokens), bool)
    word[bases[1:] - 1] = False
    lengths = repeat_lengths(tokens)[word]
    passages = covered(lengths, PASSAGE_WORDS)
    # Merged spans of repeated passages: they begin where the position before isn't covered, or is in another document.
    first = np.zeros(len(lengths) + 1, bool)
    first[np.concatenate([[0], np.cumsum(counts)])] = True
    begin = np.flatnonzero(passages & (first[:-1] | ~np.concatenate([[False], passages[:-1]])))
    end = np.flatnonzero(passages & (first[1:] | ~np.concatenate([passages[1:], [False]]))) + 1
    starts = np.cumsum(counts) - counts
    owner = np.searchsorted(np.cumsum(counts), begin, side="right")
    spans = pa.StructArray.from_arrays([pa.array(begin - starts[owner]), pa.array(end - begin)], ["start", "words"])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype(np.int32)
    longest = np.maximum.reduceat(np.append(lengths, 0), starts) if len(texts) else starts
    return (
        counts,
        [len(t.translate(None, _NO_CHARACTER)) for t in texts],
        [len(t.translate(None, _NO_SYMBOL)) for t in texts],
        dup_lines,
        row_sums(covered(lengths, PHRASE_WORDS).astype(np.int64), counts),
        row_sums(passages.astype(np.int64), counts),
        np.where(counts > 0, longest, 0),
        pa.ListArray.from_arrays(pa.array(offsets), spans),
    )


def find_repeats(documents: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Adds to every document the words it repeats, and the counts that plain quality rules need.

    Words are runs of characters between ASCII white space, compared exactly.

    * ``n_words``; ``word_chars``, the characters in them; ``n_symbols``, the characters of ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words in repeats of ``PHRASE_WORDS`` or more
    * ``covered_words``: words in repeats of ``PASSAGE_WORDS`` or more, and ``repeats``, where these lie
    * ``longest_repeat``: words of the longest repeat; the two places may overlap

    A null text is empty and an empty one has no words and no repeats. Columns
    in ``keep`` (all by default) stay, but for those named like an added one.
    """
    return map_texts(documents, lambda: _analyse, _COLUMNS, keep)


def base_failed() -> Column:
    """Texts under 50 words, and those with over half of their words in repeated phrases."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def is_kept(covered_share: float = COVERED_SHARE, longest_repeat: int = LONGEST_REPEAT) -> Column:
    """Texts that pass the base rules, the limit of repeated passages and that of the longest one."""
    return ~base_failed() & (F.col("covered_words") <= covered_share * F.col("n_words")) & (F.col("longest_repeat") <= longest_repeat)
