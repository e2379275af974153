"""Running numpy code over the texts of a table, and storing intermediate tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsekit.sources.storage import run_dir

#: Texts are handed to numpy code in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 6 << 20

#: A task's running word counts are passed on when it holds this many words.
HELD_WORDS = 200_000

Compute = Callable[[list[bytes]], Sequence]


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read again, so lost executors cost no recomputation."""
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def utf8(column: str) -> Column:
    """A text column as bytes, null as empty."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit("")).cast("binary")


def slices(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows of about ``SLICE_BYTES``; one longer row is a run of its own."""
    part = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(documents: DataFrame, prepare: Callable[[], Compute], added: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Appends columns computed from ``text``.

    ``prepare`` runs once per task and returns a function from a list of texts
    (UTF-8, null as empty) to one sequence per column of ``added`` (a DDL
    string). ``keep`` names the columns carried along, all by default; a
    carried column that has the name of an added one is replaced.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [c for c in (documents.columns if keep is None else keep) if c.lower() not in names]
    schema = StructType([documents.schema[c] for c in kept] + new.fields)
    fields = list(to_arrow_schema(new))
    rows = documents.select(*(F.col(f"`{c}`") for c in kept), utf8("text").alias("text to map"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            sizes = pc.binary_length(batch.column(len(kept))).to_numpy()
            for part in slices(batch, sizes):
                carried = part.columns[: len(kept)]
                values = compute(part.column(len(kept)).to_pylist())
                columns = [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(values, fields, strict=True)]
                yield pa.RecordBatch.from_arrays([*carried, *columns], [*kept, *(f.name for f in fields)])

    return rows.mapInArrow(run, schema)


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column: ``counts[i]`` of the ``values`` belong to row ``i``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values, kind))


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of runs of ``values``, run ``i`` being ``counts[i]`` long."""
    ends = np.cumsum(counts)
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[ends] - total[ends - counts]


def split_words(texts: Sequence[bytes]) -> tuple[np.ndarray, pa.Array]:
    """The number of words of each text, and all words in a row: lower-cased (A-Z) runs of bytes between ASCII white space."""
    words = [text.lower().split() for text in texts]
    return np.fromiter(map(len, words), np.int64, len(words)), pa.array(list(chain.from_iterable(words)), pa.binary())


def places_in(words: pa.Array, known: pa.Array) -> np.ndarray:
    """The place of each word in ``known``, -1 if it isn't there."""
    return pc.index_in(words, value_set=known).fill_null(-1).to_numpy()


def uses_by_text(lengths: np.ndarray, numbers: np.ndarray, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, the number and the count of each word in each text.

    ``numbers`` (below ``distinct``) are those of all words in a row, of which each text has ``lengths``.
    """
    pair, times = np.unique(np.repeat(np.arange(len(lengths)), lengths) * max(distinct, 1) + numbers, return_counts=True)
    return *np.divmod(pair, max(distinct, 1)), times


def count_words(texts: DataFrame, byte_map: bytes | None = None) -> DataFrame:
    """``word, n`` over the only column of ``texts``, null as empty.

    Words are lower-cased (A-Z) runs of bytes between ASCII white space, after
    ``byte_map`` (256 bytes) has replaced each byte.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                held.update((text.translate(byte_map) if byte_map else text).lower().split())
                if len(held) > HELD_WORDS:
                    yield flush()
        yield flush()

    return texts.select(utf8(texts.columns[0])).mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
