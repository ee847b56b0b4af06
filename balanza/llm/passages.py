"""Passages repeated across documents, removed by Rabin-Karp hashes of word windows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balanza.llm.repeats import covered, repeated_spans
from balanza.llm.text import keyed, row_key, text_slices, word_hashes, words

WINDOW_WORDS = 50


def word_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One symbol per word, and the index of each row's first."""
    starts, ends, firsts = words(data, offsets)
    return word_hashes(data, starts, ends), firsts


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, texts = batch.column("spans"), batch.column("text")
        totals, removed, kept, digests = [], [], [], []
        for first, last, data, offsets in text_slices(texts):
            starts, ends, firsts = words(data, offsets)
            raw = data.tobytes()
            for row in range(first, last):
                own = slice(firsts[row - first], firsts[row - first + 1])
                gone = covered(spans, row, own.stop - own.start)
                pieces = [raw[a:b] for a, b in zip(starts[own][~gone].tolist(), ends[own][~gone].tolist(), strict=True)]
                joined = b" ".join(pieces)
                totals.append(len(gone))
                removed.append(int(gone.sum()))
                kept.append(joined.decode() if removed[-1] else texts[row].as_py())
                digests.append(hashlib.sha256(joined).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("document"), pa.array(kept, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
            ["document", "text", "n_words", "n_removed", "kept_sha256"],
        )


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start in a document of smaller id.

    Returns each row but its text as ``document``, the remaining ``text``, ``n_words``, ``n_removed`` and
    ``kept_sha256``, the digest of the remaining words joined by single spaces.  Windows are judged on the input.
    A text that loses nothing stays as it was, white space and NULL included; one that loses words keeps the others
    joined by single spaces.  Documents with a NULL id rank last; rows with the same id never cut each other.
    """
    texts = keyed(documents)
    ranked = texts.withColumn("rank", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)))
    spans = repeated_spans(ranked.select("key", "rank", "text"), word_symbols, window, by_document=True)
    # Columns travel as one value, so their names can't clash with those used here.
    whole = documents.select(row_key("doc_id", "text").alias("key"), "text", F.struct(*(F.col(f"`{x}`") for x in documents.columns if x != "text")).alias("document"))
    kind = whole.schema["document"].dataType.simpleString()
    return whole.join(spans, "key", "left").mapInArrow(_cut, f"document {kind}, text string, n_words long, n_removed long, kept_sha256 string")
