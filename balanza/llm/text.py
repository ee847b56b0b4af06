"""Words, rolling hashes and sampled windows of whole Arrow columns, without a Python loop over documents.

Texts are read as UTF-8 bytes.  Words are maximal runs of bytes other than
space and the controls 0x09 to 0x0D, which are single bytes in UTF-8, so a
word never splits a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

SLICE_BYTES = 1 << 20
HASHED_AT_ONCE = 1 << 18  # bytes of text per slice where several arrays are made for each word
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), SLICE_BYTES + 4096)
        steps = np.full(size, BASE, np.uint64), np.full(size, INVERSE, np.uint64)
        for step in steps:
            step[0] = 1
        _powers, _inverses = (np.cumprod(step, dtype=np.uint64) for step in steps)
    return _powers[:n], _inverses[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_hash(symbols: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` takes the polynomial hash of any span."""
    out = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(len(symbols))[0], out=out[1:])
    return out


def span_hash(running: np.ndarray, starts, ends) -> np.ndarray:
    """Hash of symbols ``starts`` to ``ends``; equal spans hash alike wherever they stand."""
    return mix((running[ends] - running[starts]) * powers(len(running))[1][starts])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes, at least one row each.

    Yields the first row, the row after the last, the bytes and the row offsets into them.  NULL reads as empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        last = min(last, len(column))
        yield row, last, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word (with the number of words at the end)."""
    solid = ~IS_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, taken piece by piece so that a very long text needs no more memory."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + SLICE_BYTES)))
        low = starts[first]
        running = running_hash(BYTE_CODES[data[low : ends[last - 1]]])
        out[first:last] = span_hash(running, starts[first:last] - low, ends[first:last] - low)
        first = last
    return out


def shingle_hashes(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a row, and the index of each row's first shingle.

    A row with some words but fewer than ``size`` has one shingle, all its words.
    """
    counts = np.diff(firsts)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    edges = np.concatenate([[0], np.cumsum(shingles)])
    starts = np.arange(edges[-1]) + np.repeat(firsts[:-1] - edges[:-1], shingles)
    ends = np.minimum(starts + size, np.repeat(firsts[1:], shingles))
    out = np.zeros(len(starts), np.uint64)
    for place in range(size):  # word by word: no prefix sums over a whole slice
        here = starts + place
        inside = here < ends
        out[inside] = mix(out[inside] * np.uint64(BASE) + hashes[here[inside]] + np.uint64(place + 1))
    return out, edges


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return x if span == width else np.minimum(x[: len(x) - (width - span)], x[width - span :])


def row_key(*columns: str) -> Column:
    """One 64-bit key of a row's id and text; repeated rows share it, and share their results."""
    return F.xxhash64(*columns)


def keyed(documents: DataFrame) -> DataFrame:
    """The id and text of each document with its row key; any other column is left out of the work."""
    return documents.select("doc_id", "text").select(row_key("doc_id", "text").alias("key"), "doc_id", "text")
