"""Which language a text is written in, by a string kernel over short runs of bytes.

Two texts are alike by the share of n-grams of one to four bytes that both hold, however often (a blended presence
kernel).  A few texts of each language serve as landmarks (the Nyström method): kernel ridge regression of one language
against the rest is solved in the space of likenesses to them.  The solution is a sum over the landmarks' n-grams, so
it folds into one weight per n-gram and language, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balanza.llm.text import SLICE_BYTES, text_slices
from balanza.sources.staging import staged

LONGEST = 4
FEATURES = 1 << 16
ROWS = 256
SAMPLE, LANDMARKS = 2_048, 256
RIDGE = 0.1
UNKNOWN = "und"

# ASCII letters in lower case, other ASCII as spaces, the bytes of further characters as they are.
FOLD = np.full(256, 32, np.uint32)
FOLD[97:123] = FOLD[65:91] = np.arange(97, 123)
FOLD[128:] = np.arange(128, 256)


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # one row per n-gram bucket, one column per language and one of ones


def presence(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Which n-grams each text holds: a matrix of zeros and ones for up to ``ROWS`` texts at a time, used again for the next."""
    marks = np.zeros((ROWS, FEATURES), np.float32)
    flat = marks.reshape(-1)
    for first, last, data, offsets in text_slices(column):
        for low in range(0, last - first, ROWS):
            high = min(low + ROWS, last - first)
            edges = offsets[low : high + 1]
            for start in range(int(edges[0]), int(edges[-1]), SLICE_BYTES):
                codes = FOLD[data[start : min(start + SLICE_BYTES + LONGEST - 1, int(edges[-1]))]]
                inside = np.clip(edges - start, 0, len(codes))
                row = np.repeat(np.arange(high - low) * FEATURES, np.diff(inside))
                grams = codes
                for n in range(1, LONGEST + 1):
                    if n > 1:
                        grams = grams[:-1] * np.uint32(257) + codes[n - 1 :]
                    own = row[: len(grams)]
                    place = own + ((grams + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(16))
                    flat[place if n == 1 else place[own == row[n - 1 :]]] = 1
            yield first + low, first + high, marks[: high - low]
            marks[: high - low] = 0


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _sample(documents: DataFrame, languages: int, size: int) -> DataFrame:
    """Up to ``size`` different texts in all, as many of each language, in the order of a hash of the text."""
    texts = documents.select("lang", "text", F.xxhash64("text").alias("hash"))
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = texts.select("lang", "hash").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= max(1, size // languages))
    return texts.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "place").agg(F.min("text").alias("text"))


def train(documents: DataFrame, sample: int = SAMPLE, landmarks: int = LANDMARKS, ridge: float = RIDGE) -> Model | None:
    """Weights learnt from ``text`` and ``lang``; None where no text with a letter has a language.

    At most ``sample`` different texts are learnt from, and ``landmarks`` of them are landmarks, shared equally among
    the languages (at least one each).  So the driver gets a bounded number of rows, each of bounded size.
    """
    known = documents.where(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    names = sorted(row["lang"] for row in known.select("lang").distinct().collect())
    if not names:
        return None
    texts = staged(_sample(known, len(names), sample))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, marks in presence(batch.column("text")):
                row, gram = np.nonzero(marks)
                lists = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(last - first + 1)).astype(np.int32), gram.astype(np.int32))
                yield pa.RecordBatch.from_arrays([lists], ["grams"])

    chosen = texts.where(F.col("place") <= max(1, landmarks // len(names))).select("text").mapInArrow(grams, "grams array<int>").collect()
    chosen = sorted(row["grams"] for row in chosen)
    shared = documents.sparkSession.sparkContext.broadcast([np.array(x, np.int32) for x in chosen])

    def likeness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = _unit_rows(shared.value).T
        for batch in batches:
            for first, last, marks in presence(batch.column("text")):
                kernel = marks @ points / np.sqrt(marks.sum(axis=1, keepdims=True))
                lists = pa.FixedSizeListArray.from_arrays(kernel.astype(np.float32).ravel(), kernel.shape[1]).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([batch.column("lang")[first:last], lists], ["lang", "kernel"])

    rows = sorted((row["lang"], row["kernel"]) for row in texts.select("lang", "text").mapInArrow(likeness, "lang string, kernel array<float>").collect())
    kernel = np.array([x for _, x in rows], float)
    own = np.array([x for x, _ in rows])[:, None] == np.array(names)
    points = _unit_rows(shared.value)
    among = (points @ points.T).astype(float)
    solved = np.linalg.solve(kernel.T @ kernel + ridge * among + 1e-6 * np.eye(len(among)), kernel.T @ own)
    weights = np.column_stack([points.T @ solved, np.ones(FEATURES)])
    return Model(names, weights.astype(np.float32))


def _unit_rows(lists: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(lists), FEATURES), np.float32)
    for row, grams in zip(out, lists, strict=True):
        row[grams] = 1 / np.sqrt(max(1, len(grams)))
    return out


def predict(documents: DataFrame, model: Model | None) -> DataFrame:
    """Each whole row as ``document``, with ``lang_pred`` and ``score``, how sure that is, from 0 to 1.

    Only the text counts, all of it.  NULL texts, and texts without any letter, are ``und`` with score 0; so are all
    texts without a model.  Equal texts get equal answers.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    whole = documents.select(F.struct(*(F.col(f"`{x}`") for x in documents.columns)).alias("document"), F.when(_has_letter(F.col("text")), F.col("text")).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            best, sure = np.zeros(len(batch), int), np.zeros(len(batch))
            names = [*(known.languages if known else ()), UNKNOWN]
            if known:
                for first, last, marks in presence(batch.column("text")):
                    sums = marks @ known.weights
                    fit = sums[:, :-1] / np.sqrt(np.maximum(sums[:, -1:], 1))
                    best[first:last], sure[first:last] = fit.argmax(axis=1), np.clip(fit.max(axis=1), 0, 1)
            silent = np.asarray(batch.column("text").is_null())
            best[silent], sure[silent] = len(names) - 1, 0
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(names).take(pa.array(best)), pa.array(sure)], ["document", "lang_pred", "score"])

    return whole.mapInArrow(score, f"document {whole.schema['document'].dataType.simpleString()}, lang_pred string, score double")
