"""Words and shingles of whole Arrow text columns as 64-bit hashes.

Works on the UTF-8 bytes of a whole batch at once with numpy, so a batch costs
a few passes over its bytes instead of a Python call per word. A word is a run
of bytes other than space and the control characters 9 to 13; A-Z hash as a-z.
"""

from __future__ import annotations

import ctypes
import gc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Temporaries of eight bytes per text byte are made for blocks of this many bytes.
_BLOCK_BYTES = 1 << 20
_POSITIONS = 1 << 16
BATCH_BYTES = 8 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every bit of an unsigned 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _random_odd(n: int, seed: int) -> np.ndarray:
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


_BYTE_VALUES = _random_odd(256, 11)
_WORD_VALUES = _BYTE_VALUES.copy()
_WORD_VALUES[65:91] = _WORD_VALUES[97:123]
_WORD_VALUES[WHITE_SPACE] = 0


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows in them (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def release_memory() -> None:
    """Give freed memory back to the machine: Python workers live on between tasks, next to others."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def limit_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in batches of about ``BATCH_BYTES`` for the rest of the session.

    Spark counts rows, 10,000 a batch unless told otherwise. Of long texts or token ids that is some
    hundred megabytes, which the executor and its worker both hold, for each task."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def small_batches(batches, text: str, limit: int = 8 << 20):
    """Cut record batches into runs of rows holding about ``limit`` text bytes (a longer row alone)."""
    gc.collect()  # what the worker's last task left behind
    release_memory()
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        first = 0
        while first < len(ends):
            reached = (ends[first - 1] if first else 0) + limit
            last = max(first + 1, int(np.searchsorted(ends, reached, "right")))
            yield batch.slice(first, last - first)
            first = last
        release_memory()


def hash_runs(data: np.ndarray, starts: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each run of bytes; a run reaches to the next start (or the end).

    Bytes whose value is 0 at the end of a run do not count."""
    out = np.empty(len(starts), np.uint64)
    if len(starts) == 0:
        return out
    longest = int(np.diff(np.append(starts, len(data))).max())
    positions = _random_odd(min(longest, _POSITIONS), 23)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + _BLOCK_BYTES)))
        begin, end = starts[first], starts[last] if last < len(starts) else len(data)
        heads = starts[first:last] - begin
        place = np.arange(end - begin) - np.repeat(heads, np.diff(np.append(heads, end - begin)))
        weighted = values[data[begin:end]] * positions[place % _POSITIONS if longest > _POSITIONS else place]
        out[first:last] = np.add.reduceat(weighted, heads)
        first = last
    return mix(out)


def word_starts(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins, and for each row the number of words before it; ``apart`` marks the bytes between words."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~apart[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the column, and the number of words before each row."""
    data, offsets = text_bytes(column)
    starts, before = word_starts(data, offsets)
    return hash_runs(data, starts, _WORD_VALUES), before


def shingle_sets(column: pa.Array, width: int):
    """Per row the sorted distinct hashes of its runs of ``width`` words.

    A row with fewer words has its whole sequence as one element; one without words has none."""
    words, before = word_hashes(column)
    factors = _random_odd(width, 37)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        rolled += words[i : i + len(rolled)] * factors[i]
    rolled = mix(rolled)
    for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        elif b > a:
            yield mix((words[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield rolled[:0]
