"""Vectorised views of Arrow text columns: words, word hashes and hashes of word windows.

A word is a maximal run of characters other than space and U+0009 to U+000D.
All functions work on the column's own UTF-8 buffer, so no Python string is
made per word. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from orderlake.session import prepare
from orderlake.sources.tables import collection_path

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_rng = np.random.default_rng(20240611)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15 | 5
_WINDOW_BASE = 0xC2B2AE3D27D4EB4F | 5
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

CHUNK_BYTES = 1 << 20


BROADCAST_BYTES = 48 << 20


def broadcast_within(small: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """Ask for a broadcast of a materialised side of at most about ``most`` bytes, lists included, else let Spark join."""
    lists = [F.greatest(F.size(field.name), F.lit(0)) for field in small.schema if isinstance(field.dataType, ArrayType)]
    rows, elements = small.agg(F.count("*"), F.sum(sum(lists, F.lit(0)))).first()
    return F.broadcast(small) if 16 * (len(small.columns) * rows + (elements or 0)) <= most else small


def release_memory() -> None:
    """Give memory that this process no longer uses back to the system."""
    _powers.clear()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
        if trim:
            trim(0)


def lean(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A task function that releases its memory at its end, since Python workers live on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()

    return run


def with_columns(schema: StructType, **kinds: str) -> StructType:
    """The schema with further columns at its end."""
    more = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in kinds.items()))
    return StructType([*schema.fields, *more.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a source folder, for operators whose tasks import this package."""
    prepare(spark)
    return spark.read.parquet(collection_path(folder, name))


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below at least n; short tables are kept per process."""
    known = _powers.get(base)
    if known is None or len(known[0]) < n:
        size = max(4096, n + n // 8)
        ups = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, np.uint64(b), dtype=np.uint64)
            steps[0] = 1
            ups.append(np.multiply.accumulate(steps, out=steps))
        known = (ups[0], ups[1])
        if size <= 2 * CHUNK_BYTES:
            _powers[base] = known
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column without copying; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    if not wide and not pa.types.is_string(column.type):
        column, wide = column.cast(pa.large_string()), True
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None and data.size
            else np.zeros(0, np.uint8)), offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes together; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray,
               between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word (from offsets[0]) and the index of each text's first word.

    ``between`` marks the bytes that are in no word.
    """
    base, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    solid = np.zeros(size + 2, dtype=bool)
    np.logical_not(between[data[base:base + size]], out=solid[1:-1])
    starts = solid[1:] & ~solid[:-1]
    ends = solid[:-1] & ~solid[1:]
    cuts = offsets[1:-1] - base  # a word also ends where its text ends
    if len(cuts):
        inner = cuts[(cuts > 0) & (cuts < size)]
        inner = inner[solid[inner] & solid[inner + 1]]
        starts[inner] = True
        ends[inner] = True
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return begin, end, np.searchsorted(begin, offsets - base)


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of each word and the index of each text's first word; ``lower`` folds A-Z."""
    begin, end, first = word_spans(data, offsets)
    return span_hashes(data, offsets, begin, end, lower), first


def span_hashes(data: np.ndarray, offsets: np.ndarray, begin: np.ndarray, end: np.ndarray,
                lower: bool = False) -> np.ndarray:
    """64-bit hash of the bytes of each span (from offsets[0])."""
    base, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    up, down = powers(_BASE, size + 1)
    sums = np.zeros(size + 1, dtype=np.uint64)
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[data[base:base + size]]
    codes *= up[:size]
    np.cumsum(codes, out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive word hashes; its index is that of its first word."""
    n = len(words)
    if n < width:
        return np.zeros(0, dtype=np.uint64)
    up, down = powers(_WINDOW_BASE, n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words * up[:n], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[:n - width + 1])


def text_windows(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows that lie within one text, and the index of each text's first one."""
    counts = np.maximum(np.diff(first) - (width - 1), 0)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    every = window_hashes(words, width)
    keep = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], counts)
    return every[keep], bounds
