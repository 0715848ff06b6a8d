"""Arrow batches as numpy byte arrays, and maps that keep the columns of their input."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text that one numpy pass works on; longer texts form a slice of their own.
SLICE_BYTES = 250_000
_BASE = 0x9E3779B97F4A7C15


def add_columns(df: DataFrame, schema: str, make: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """Map Arrow batches to the input columns plus those of ``schema`` (DDL).

    ``make`` runs once per task and returns a function from a batch to the new
    columns, in order.  An input column named like a new one is replaced.
    """
    added = StructType.fromDDL(schema)
    names = {f.name.lower() for f in added}
    kept = [c for c in df.columns if c.lower() not in names]
    out = StructType([f for f in df.schema if f.name in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = make()
        for batch in batches:
            for part in by_bytes(batch, "text"):
                old = [part.column(part.schema.get_field_index(c)) for c in kept]
                yield pa.RecordBatch.from_arrays([*old, *columns(part)], names=out.fieldNames())

    return df.mapInArrow(run, out)


def keep_where(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """The rows of ``docs`` whose judgement meets ``condition``, with their own columns only.

    ``judge`` adds columns to ``doc_id`` and ``text``.  All else travels in a struct,
    so that no column of the caller is mistaken for one of these.
    """
    own = ("doc_id", "text")
    packed = docs.select(*own, F.struct(*[c for c in docs.columns if c not in own], F.lit(0).alias("_")).alias("row"))
    kept = judge(packed).where(condition)
    return kept.select(*[F.col(c) if c in own else F.col("row").getField(c).alias(c) for c in docs.columns])


def by_bytes(batch: pa.RecordBatch, name: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose column ``name`` holds about ``limit`` bytes each."""
    if not batch.num_rows:
        return
    _, offsets = flat_bytes(batch.column(batch.schema.get_field_index(name)))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and the n + 1 offsets of its values; nulls are empty."""
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data | 32, data)


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        _powers = tuple(
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]), dtype=np.uint64)
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        )
    return _powers


class SpanHasher:
    """64-bit hashes of any byte spans of ``data``, each in constant time from prefix sums."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._down[start])

    def all_of(self, size: int) -> np.ndarray:
        """Hashes of the windows of ``size`` bytes at every position that has one."""
        n = max(0, len(self._sums) - size)
        return mixed((self._sums[size : size + n] - self._sums[:n]) * self._down[:n])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a smaller hash."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the n + 1 offsets of each text's words.

    Words are runs of letters, digits and non-ASCII characters, with ASCII
    letters lower-cased.
    """
    data, offsets = flat_bytes(column)
    word = _WORD_BYTES[data]
    before = np.concatenate([[False], word[:-1]])[: len(word)]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(word & ~before)
    after = np.concatenate([word[1:], [False]])[: len(word)]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    return SpanHasher(lower_ascii(data))(starts, ends), np.searchsorted(starts, offsets)
