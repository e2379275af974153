"""Finding benchmark text in training documents with suffix arrays.

Every slice of documents is a shard with a suffix array over its words. The
suffixes of all benchmark items are binary-searched in each shard, so every
verbatim match of a full window is found with its place. Matches that go on
word by word in both texts join into the longest verbatim passages.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pulsekit.llm.frames import list_array, map_texts, stored, utf8

#: Words of a window; an item with fewer words is one window.
WINDOW = 13
#: Benchmark text that is searched in one pass over the documents.
BLOCK_BYTES = 8 << 20
#: Maps A-Z to a-z and every other ASCII byte but digits and a-z to a space.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Matches joined into passages at once, which bounds the memory that repetitive text takes.
JOINED_AT_ONCE = 1 << 20
#: A passage: its first word in the document, the item, its first word there, and its length.
PASSAGE = "struct<start: int, item: string, item_start: int, n_words: int>"
#: Columns that the search adds.
ADDED = ("n_words", "matches", "items", "passages")
#: Bytes of a word's code. Codes use the bytes 1 to 254, so they sort as words do and 255 sorts behind them.
CODE = 3


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def encode_words(numbers: np.ndarray) -> np.ndarray:
    """Each word number as ``CODE`` bytes that compare like the numbers."""
    return np.stack([numbers // 254**k % 254 + 1 for k in reversed(range(CODE))], axis=-1).astype(np.uint8)


def expand(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the runs that begin at ``first`` and are ``counts`` long, each with its run."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) + (first - np.cumsum(counts) + counts)[run]


def join_matches(matches: np.ndarray) -> np.ndarray:
    """Joins matches that go on in the same item at the same distance.

    The rows are: item, distance between the places in document and item,
    first window, and the window behind the last one.
    """
    matches = matches[:, np.lexsort((matches[2], matches[1], matches[0]))]
    item, distance, start, end = matches
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (distance[1:] != distance[:-1]) | (start[1:] != end[:-1])
    first = np.flatnonzero(new)
    return np.stack([item[first], distance[first], start[first], end[np.append(first[1:], len(item))[: len(first)] - 1]])


class Windows:
    """The distinct windows of benchmark items, and where in which items each one occurs."""

    def __init__(self, items: list[Row], window: int):
        items = sorted({(r.item is not None, r.item or "", bytes(r.text)) for r in items})
        self.window, self.names = window, [name if known else None for known, name, _ in items]
        self.numbers: dict[bytes, int] = {}
        found: dict[int, dict[bytes, list[tuple[int, int]]]] = {}
        for item, (_, _, text) in enumerate(items):
            words = words_of(text)
            if not words:
                continue
            codes = encode_words(np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words])).tobytes()
            size = min(window, len(words))
            for at in range(len(words) - size + 1):
                found.setdefault(size, {}).setdefault(codes[at * CODE : (at + size) * CODE], []).append((item, at))
        if len(self.numbers) >= 254**CODE:
            raise ValueError("a block of benchmark items has too many distinct words")
        self.by_size = [
            (size, np.array(list(keys)), np.cumsum([0, *map(len, keys.values())]), np.array([place for places in keys.values() for place in places]).T)
            for size, keys in sorted(found.items())
        ]

    def search(self, documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Finds the windows in all documents, laid end to end with a gap behind each.

        Returns which words a window covers, and the longest passages as rows
        of first word, item, first word in the item, and length.
        """
        number = self.numbers.get
        words = np.array([number(w, 0) for ws in documents for w in (*ws, b"")] + [0] * self.window)
        covered, nothing = np.zeros(len(words) + 1, np.int64), np.zeros((4, 0), np.int64)
        if not self.by_size:
            return covered[:-1] > 0, nothing
        # A suffix can only match if it begins with enough words that the benchmark has.
        place = np.arange(len(words))
        gap = np.minimum.accumulate(np.where(words == 0, place, len(words))[::-1])[::-1]
        start = np.flatnonzero(gap - place >= self.by_size[0][0])
        if not len(start):
            return covered[:-1] > 0, nothing
        width = self.window * CODE
        keys = np.lib.stride_tricks.sliding_window_view(encode_words(words).ravel(), width)[start * CODE]
        keys = np.ascontiguousarray(keys).view(f"S{width}").ravel()
        order = np.argsort(keys, kind="stable")
        suffixes, start = keys[order], start[order]
        passages = []
        for size, windows, first, places in self.by_size:
            low = np.searchsorted(suffixes, windows)
            window, suffix = expand(low, np.searchsorted(suffixes, np.char.add(windows, b"\xff")) - low)
            at = start[suffix]
            np.add.at(covered, at, 1)
            np.add.at(covered, at + size, -1)
            times = np.diff(first)[window]
            parts, joined = np.cumsum(times) // JOINED_AT_ONCE, [nothing]
            for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(parts)) + 1):
                match, found = expand(first[window[part]], times[part])
                here, (item, there) = at[part][match], places[:, found]
                joined.append(join_matches(np.stack([item, here - there, here, here + 1])))
            item, distance, begin, end = join_matches(np.concatenate(joined, axis=1))
            passages.append(np.stack([begin, item, begin - distance, end - begin + size - 1]))
        found = np.concatenate(passages, axis=1)
        return np.cumsum(covered)[:-1] > 0, found[:, np.lexsort(found[2::-1])]


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Appends ``n_words``, ``matches``, ``items`` and ``passages`` to the kept columns of ``documents``.

    ``matches`` lists the longest stretches of words that benchmark windows
    cover (``start`` counts words from 0), ``items`` the ids of the items with
    such windows, as text. ``passages`` lists every longest verbatim match of
    at least a window with each item, and where it starts in both: passages of
    several items may overlap in the document. A benchmark of more than ``block_bytes`` is searched
    block by block, one pass over the documents each. Null and empty texts have
    no words; an item without an id still marks words, but isn't listed in
    ``items``, and its passages name none; repeated items count once.
    """
    texts = benchmark.select(F.col("item_id").cast("string").alias("item"), utf8("text").alias("text"))
    blocks = max(1, math.ceil((texts.agg(F.sum(F.length("text"))).first()[0] or 0) / block_bytes))
    kept = [c for c in (documents.columns if keep is None else keep) if c.lower() not in ADDED]
    result = documents
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = documents.sparkSession.sparkContext.broadcast(Windows(rows, window))

        def prepare(shared=shared):
            def compute(texts: list[bytes]) -> list:
                windows = shared.value
                words = [words_of(text) for text in texts]
                covered, found = windows.search(words)
                lengths = np.fromiter(map(len, words), np.int64, len(words))
                first = np.cumsum(lengths + 1) - lengths - 1
                edge = np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))
                start, end = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)
                owner = np.searchsorted(first, start, "right") - 1
                per_row = np.bincount(owner, minlength=len(texts))
                holder = np.searchsorted(first, found[0], "right") - 1
                names: list[set] = [set() for _ in texts]
                for document, item in np.unique(np.stack([holder, found[1]]), axis=1).T.tolist():
                    names[document].add(windows.names[item])
                passages = pa.StructArray.from_arrays(
                    [pa.array(found[0] - first[holder], pa.int32()), pa.array(windows.names, pa.string()).take(pa.array(found[1])), pa.array(found[2], pa.int32()), pa.array(found[3], pa.int32())],
                    ["start", "item", "item_start", "n_words"],
                )
                offsets = np.concatenate([[0], np.cumsum(np.bincount(holder, minlength=len(texts)))])
                return [
                    lengths, list_array(start - first[owner], per_row, pa.int32()), list_array(end - start, per_row, pa.int32()), [sorted(x - {None}) for x in names],
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), passages),
                ]

            return compute

        last = block == blocks - 1
        carried = [*kept, *(["text"] if not last and "text" not in kept else []), *(ADDED[1:] if block else [])]
        result = map_texts(result, prepare, f"n_words bigint, `new start` array<int>, `new length` array<int>, `new items` array<string>, `new passages` array<{PASSAGE}>", carried)
        matches = F.arrays_zip(F.col("new start").alias("start"), F.col("new length").alias("n_words"))
        items, passages = F.col("new items"), F.col("new passages")
        if block:
            matches, items, passages = F.concat("matches", matches), F.array_union("items", items), F.sort_array(F.concat("passages", passages))
        result = result.select(*(c for c in carried if c not in ADDED), "n_words", matches.alias("matches"), items.alias("items"), passages.alias("passages"))
        if not last:
            result = stored(result, "benchmark_matches")
    return result


def hit_words() -> Column:
    """How many words of a document the ``matches`` cover, each counted once."""
    places = F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["n_words"] - 1))
    return F.size(F.array_distinct(F.flatten(places))).cast("bigint")


def is_contaminated(share: int = 20) -> Column:
    """True when matches cover at least one word in ``share``."""
    return (hit_words() > 0) & (share * hit_words() >= F.col("n_words"))
