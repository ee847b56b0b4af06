"""Byte strings repeated anywhere in a corpus, found by sorting suffixes digit by digit down to a limited depth.

Two strings of ``length`` bytes are equal when their suffixes fall into one
group after ``length`` bytes, so no suffix is ever ordered further.  A row per
suffix would outgrow the corpus many times; neighbouring suffixes that share a
sampled gram therefore travel as one run, and the gram is their first digit.
Each pass splits the runs that are still undecided into shorter ones, whose
suffixes have more bytes in common, and groups them by these bytes:

* a group of one leaves, as none of its suffixes repeats;
* runs that agree over all their bytes are settled together;
* what is left goes to the next pass, which ends with single suffixes compared over the full depth.

Digits are compared by 64-bit hashes: groups matter here, and their order doesn't.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balanza.llm.repeats import PLACE_BITS, as_long, covered, judge_runs, occurrence, sampled_runs, shared_runs, spans_of
from balanza.llm.text import BYTE_CODES, keyed, running_hash, span_hash, text_slices
from balanza.sources.staging import staged

STRING_BYTES = 400
FAN_OUT = 8
RUNS_AT_ONCE = 1024


def byte_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One symbol per byte."""
    return BYTE_CODES[data], offsets


def _run_bytes(length: int):
    """The bytes of each listed run of suffixes, as deep as they are compared."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, listed = batch.column("key").to_numpy(), batch.column("runs")
            for first, last, data, offsets in text_slices(batch.column("text")):
                part = listed.slice(first, last - first)
                runs, owner = part.flatten(), np.repeat(np.arange(last - first), np.asarray(part.value_lengths()))
                starts, windows = np.asarray(runs.field("start")), np.asarray(runs.field("windows"))
                begins = starts + offsets[owner]
                ends = begins + windows + length - 1
                for low in range(0, len(starts), RUNS_AT_ONCE):
                    some = slice(low, low + RUNS_AT_ONCE)
                    parts = [data[a:b].tobytes() for a, b in zip(begins[some].tolist(), ends[some].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [as_long(keys[first:last][owner[some]]), as_long(starts[some]), as_long(windows[some]), pa.array(parts, pa.binary())],
                        ["key", "origin", "windows", "data"],
                    )

    return rows


def split_runs(begins, anchors, running, lows, counts, width: int, length: int):
    """Split runs of suffixes by their distance to the sampled gram, in steps of ``width``.

    ``begins`` are where the bytes of each run's first suffix stand, ``anchors`` where its gram does.  Returns for each
    part the run it is of, its first suffix within the run, its number of suffixes, and the hashes of the bytes common
    to all suffixes at these distances and of the bytes of its own ones.
    """
    far = anchors - begins - lows
    near = far - counts + 1
    parts = far // width - near // width + 1
    run = np.repeat(np.arange(len(begins)), parts)
    step = far[run] // width - (np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts))
    high, low, anchor = np.minimum(far[run], step * width + width - 1), np.maximum(near[run], step * width), anchors[run]
    shared = span_hash(running, anchor - step * width, anchor - (step * width + width - 1) + length)
    return run, anchor - high - begins[run], high - low + 1, shared, span_hash(running, anchor - high, anchor - low + length)


def _part_rows(width: int, length: int):
    gram = length // 2

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, RUNS_AT_ONCE):
                batch = whole.slice(low, RUNS_AT_ONCE)
                data, listed = batch.column("data").to_pylist(), batch.column("runs")
                begins = np.cumsum([0, *map(len, data)])[:-1]
                running = running_hash(BYTE_CODES[np.frombuffer(b"".join(data), np.uint8)])
                # All suffixes of a run share the sampled gram of the first one.
                places = np.arange(length - gram + 1)
                at = begins[:, None] + places
                anchors = begins + np.argmin((span_hash(running, at, at + gram) & ~PLACE_BITS) | places.astype(np.uint64), axis=1)
                runs, owner = listed.flatten(), np.repeat(np.arange(len(data)), np.asarray(listed.value_lengths()))
                keys, origins = (batch.column(name).to_numpy()[owner] for name in ("key", "origin"))
                lows = np.asarray(runs.field("start")) - origins
                run, first, counts, shared, extent = split_runs(begins[owner], anchors[owner], running, lows, np.asarray(runs.field("windows")), width, length)
                starts = origins[run] + first
                columns = (shared, extent, keys[run], occurrence(keys[run], starts), starts, counts, origins[run])
                yield pa.RecordBatch.from_arrays([as_long(x) for x in columns], ["gram", "extent", "key", "occurrence", "start", "windows", "origin"])

    return rows


def repeated_strings(texts: DataFrame, length: int) -> DataFrame:
    """Per row key, the spans of bytes covered by repeated strings of ``length`` bytes: ``key, spans``."""
    judged = judge_runs(shared_runs(sampled_runs(texts, byte_symbols, length, by_document=False)), "n > 1")
    found = [judged.where("repeated")]
    # Copies of a whole row have the same runs, which are settled by now; one of each goes on.
    listed = judged.where("open").groupBy("key").agg(F.collect_set(F.struct("start", "windows")).alias("runs"))
    passages = staged(
        texts.select("key", "text").join(listed, "key").mapInArrow(_run_bytes(length), "key long, origin long, windows long, data binary")
        .dropDuplicates(["key", "origin"])
    )
    undecided = passages.select("key", "origin", "data", F.array(F.struct(F.col("origin").alias("start"), "windows")).alias("runs"))
    width = length - length // 2 + 1
    while width > 1:
        width = max(width // FAN_OUT, 1)
        parts = staged(undecided.mapInArrow(
            _part_rows(width, length), "gram long, extent long, key long, occurrence long, start long, windows long, origin long"
        ))
        judged = judge_runs(shared_runs(parts), "n > 1", "origin")
        found.append(judged.where("repeated"))
        listed = judged.where("open").groupBy("key", "origin").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
        undecided = passages.drop("windows").join(listed, ["key", "origin"])
    return spans_of(reduce(DataFrame.unionByName, (x.select("key", "start", "windows") for x in found)), length)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, rows = batch.column("spans"), []
        for first, last, data, offsets in text_slices(batch.column("text")):
            for row in range(first, last):
                body = data[offsets[row - first] : offsets[row - first + 1]]
                gone = covered(spans, row, len(body))
                edges = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(len(gone) > 0 and gone[0])
                kept = body[~gone].tobytes()
                rows.append((len(body), int(gone.sum()), int(edges), kept, hashlib.sha256(kept).hexdigest()))
        sizes, removed, runs, kept, digests = zip(*rows, strict=True) if rows else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(digests, pa.string())],
            ["key", "doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def remove_repeated_strings(documents: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else in the corpus.

    Returns per document ``key`` (of its id and text), ``doc_id``, the remaining bytes ``kept``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256``.  Texts are UTF-8 bytes, NULL is empty, and
    strings never cross documents.  They are judged on the input, so all copies of a string go; a repeated row
    counts as another document.  A cut may split a character, hence ``kept`` is binary.
    """
    texts = keyed(documents)
    spans = repeated_strings(texts.select("key", F.lit(0).cast("long").alias("rank"), "text"), length)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "key", "left").mapInArrow(
        _cut, f"key long, doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
