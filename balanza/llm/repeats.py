"""Repeated windows of a fixed length in a corpus, found exactly with little data shuffled.

A window of ``length`` symbols is represented by the gram of half its length
that has the smallest hash inside it.  Equal windows hold equal grams, so a
window can only repeat where its representative gram repeats.  Neighbouring
windows mostly share a representative; such a run travels as one row.

1. Runs whose gram occurs once are dropped.  This leaves the shared passages.
2. Runs that agree over their whole extent are settled together.
3. Only the runs at the edges of shared passages are opened into single windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balanza.llm.text import mix, running_hash, sliding_min, span_hash, text_slices
from balanza.sources.staging import staged

SEGMENT = 1 << 20
PLACE_BITS = np.uint64((1 << 22) - 1)

Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _segments(symbols: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces of a slice with, for each window start in them, whether the window ends inside its row."""
    sizes = np.diff(offsets)
    fits = np.maximum(sizes - length + 1, 0)
    whole = np.repeat(np.tile([True, False], len(sizes)), np.column_stack([fits, sizes - fits]).ravel())
    for low in range(0, len(symbols) - length + 1, SEGMENT):
        piece = symbols[low : low + SEGMENT + length - 1]
        inside = whole[low : low + len(piece) - length + 1]
        if inside.any():
            yield low, piece, inside


def window_runs(symbols: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one representative gram: start, number of windows, gram hash and hash of the extent."""
    gram = length // 2
    found = []
    for low, piece, inside in _segments(symbols, offsets, length):
        running = running_hash(piece)
        places = np.arange(len(piece) - gram + 1)
        grams = span_hash(running, slice(0, len(places)), slice(gram, None))
        least = sliding_min((grams & ~PLACE_BITS) | places.astype(np.uint64), length - gram + 1)
        opens, closes = inside.copy(), inside.copy()
        same = (least[1:] == least[:-1]) & inside[1:] & inside[:-1]
        opens[1:] &= ~same
        closes[:-1] &= ~same
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        chosen = grams[(least[starts] & PLACE_BITS).astype(np.int64)]
        found.append((starts + low, ends - starts, chosen, span_hash(running, starts, ends + length - 1)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def as_long(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64) if x.dtype == np.uint64 else x.astype(np.int64))


def _run_rows(symbols_of: Symbols, length: int, by_document: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ranks = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("key", "rank"))
            for first, last, data, offsets in text_slices(batch.column("text")):
                symbols, edges = symbols_of(data, offsets)
                starts, counts, grams, extents = window_runs(symbols, edges, length)
                owner = np.searchsorted(edges, starts, "right") - 1
                places = starts - edges[owner]
                key = keys[first:last][owner]
                order = ranks[first:last][owner] if by_document else occurrence(key, places)
                columns = (grams, extents, key, order, places, counts)
                yield pa.RecordBatch.from_arrays([as_long(x) for x in columns], ["gram", "extent", "key", "occurrence", "start", "windows"])

    return rows


def occurrence(key: np.ndarray, places: np.ndarray) -> np.ndarray:
    return mix(key.view(np.uint64) + places.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def _window_rows(symbols_of: Symbols, length: int, by_document: bool):
    """Single windows of the listed runs, under two independent hashes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("runs")
            keys, ranks = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("key", "rank"))
            for first, last, data, offsets in text_slices(batch.column("text")):
                symbols, edges = symbols_of(data, offsets)
                part = listed.slice(first, last - first)
                runs = part.flatten()
                owner = np.repeat(np.arange(last - first), np.asarray(part.value_lengths()))
                begins = np.asarray(runs.field("start")) + edges[owner]
                counts = np.asarray(runs.field("windows"))
                for low in range(0, len(begins), 4096):
                    some = slice(low, low + 4096)
                    sizes = counts[some]
                    steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    starts, rows_of = np.repeat(begins[some], sizes) + steps, np.repeat(owner[some], sizes)
                    one, two = _two_hashes(symbols, starts, length)
                    places = starts - edges[rows_of]
                    key = keys[first:last][rows_of]
                    order = ranks[first:last][rows_of] if by_document else occurrence(key, places)
                    yield pa.RecordBatch.from_arrays([as_long(x) for x in (one, two, key, order, places)], ["one", "two", "key", "occurrence", "start"])

    return rows


def _two_hashes(symbols: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    one, two = np.empty(len(starts), np.uint64), np.empty(len(starts), np.uint64)
    order = np.argsort(starts, kind="stable")
    first = 0
    while first < len(starts):
        low = starts[order[first]]
        last = int(np.searchsorted(starts, low + SEGMENT, sorter=order))
        some = order[first:last]
        piece = symbols[low : starts[some[-1]] + length]
        for out, stream in ((one, piece), (two, mix(piece + np.uint64(1)))):
            running = running_hash(stream)
            out[some] = span_hash(running, starts[some] - low, starts[some] - low + length)
        first = last
    return one, two


def shared_runs(runs: DataFrame) -> DataFrame:
    """The runs whose gram occurs more than once."""
    common = runs.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    return staged(runs.join(common, "gram"))


def judge_runs(shared: DataFrame, repeated: str, *carried: str) -> DataFrame:
    """Settle runs that agree over their whole extent; one of each extent stays open while its gram has other extents.

    ``repeated`` tells from ``occurrence``, the ``first`` of its extent and their number ``n`` whether a run repeats.
    Returns ``key, start, windows``, the ``carried`` columns, ``repeated`` and ``open``.
    """
    # An extent holds its gram, so its hash alone names the group, and a very common gram spreads over its extents.
    extents = shared.groupBy("extent").agg(F.min("gram").alias("gram"), F.min("occurrence").alias("first"), F.count("*").alias("n"))
    mixed = extents.groupBy("gram").agg((F.count("*") > 1).alias("mixed"))
    return staged(
        shared.drop("gram").join(extents.join(mixed, "gram").drop("gram"), "extent")
        .select("key", "start", "windows", *carried, F.expr(repeated).alias("repeated"), F.expr("mixed AND occurrence = first").alias("open"))
        .where("repeated OR open")
    )


def sampled_runs(texts: DataFrame, symbols_of: Symbols, length: int, by_document: bool) -> DataFrame:
    """Runs of windows of every text: ``gram, extent, key, occurrence, start, windows``."""
    return texts.mapInArrow(_run_rows(symbols_of, length, by_document), "gram long, extent long, key long, occurrence long, start long, windows long")


def spans_of(found: DataFrame, length: int) -> DataFrame:
    """Per row key, what runs of windows cover: ``key, spans array<struct<start, end>>``."""
    return found.groupBy("key").agg(F.collect_list(F.struct("start", (F.col("start") + F.col("windows") + (length - 1)).alias("end"))).alias("spans"))


def repeated_spans(texts: DataFrame, symbols_of: Symbols, length: int, by_document: bool) -> DataFrame:
    """Per row key, the spans of symbols covered by repeated windows: ``key, spans array<struct<start, end>>``.

    ``texts`` has ``key``, ``rank`` and ``text``.  With ``by_document`` a window counts as repeated when it also
    starts in a row of smaller rank; without it, when it also starts anywhere else.
    """
    repeated = "occurrence > first" if by_document else "n > 1"
    judged = judge_runs(shared_runs(sampled_runs(texts, symbols_of, length, by_document)), repeated)

    opened = judged.where("open").groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    windows = staged(
        texts.join(opened, "key").mapInArrow(_window_rows(symbols_of, length, by_document), "one long, two long, key long, occurrence long, start long")
    )
    known = windows.groupBy("one", "two").agg(F.min("occurrence").alias("first"), F.count("*").alias("n")).where("n > 1")
    single = windows.join(known, ["one", "two"]).where(repeated).select("key", "start", F.lit(1).cast("long").alias("windows"))
    return spans_of(judged.where("repeated").select("key", "start", "windows").unionByName(single), length)


def covered(spans: pa.ListArray, row: int, size: int) -> np.ndarray:
    """Which of the ``size`` symbols of a row its spans cover."""
    found = spans[row].values if spans[row].is_valid else None
    if found is None or not len(found):
        return np.zeros(size, bool)
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.asarray(found.field("start")), 1)
    np.add.at(change, np.asarray(found.field("end")), -1)
    return np.cumsum(change[:-1]) > 0
