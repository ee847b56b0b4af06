"""A quality classifier by co-training on two views of a document.

One view is the wording of the text, the other its page: source, language,
length and layout.  A classifier for each view learns from labelled documents,
then each round gives the other the unlabelled ones it is most sure of.  Their
calibrated votes are combined to score all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balanza.llm.text import BASE, BYTE_CODES, HASHED_AT_ONCE, mix, text_slices, word_hashes, words

BUCKETS = 1 << 18
LABELLED, UNLABELLED = 12_000, 8_000
ROUNDS = 3
SURE = 0.98


def wording(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each row: whole words, their first four bytes and their last two, and row ends."""
    starts, ends, firsts = words(data, offsets)
    rows = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    codes = [word_hashes(data, starts, ends)]
    for kind, places in enumerate((range(4), range(-2, 0)), 1):
        code = np.full(len(starts), kind, np.uint64)
        for place in places:
            at = starts + place if place >= 0 else ends + place
            inside = (at >= starts) & (at < ends)
            code = mix(code * np.uint64(BASE) + np.where(inside, BYTE_CODES[data[np.clip(at, 0, len(data) - 1)]], np.uint64(0)))
        codes.append(code)
    seen = np.unique(np.concatenate([rows * BUCKETS + (x >> np.uint64(46)).astype(np.int64) for x in codes])) if len(rows) else np.zeros(0, np.int64)
    return seen % BUCKETS, np.searchsorted(seen, np.arange(len(offsets)) * BUCKETS)


def page(data: np.ndarray, offsets: np.ndarray, source: pa.Array, lang: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of each row's page: source, language, and steps of length, lines and shares of kinds of characters."""
    starts, ends, firsts = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    rows = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(firsts), 1)
    distinct = np.bincount(np.unique(np.column_stack([rows, (hashes >> np.uint64(20)).astype(np.int64)]), axis=0)[:, 0], minlength=len(size)) if len(rows) else 0 * size
    kinds = [(data == 10), (data >= 65) & (data <= 90), (data >= 48) & (data <= 57), (data > 32) & (data < 128) & ~np.isin(data, np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789.,'", np.uint8))]
    shares = [np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) / size for x in kinds]
    steps = [np.log2(size).astype(int), *((np.minimum(x, 0.99) * 50).astype(int) for x in shares), (20 * distinct / count).astype(int), (size / count).astype(int)]
    names = [[hash_name(x) for x in column.to_pylist()] for column in (source, lang)]
    codes = np.column_stack([*(np.array(x, np.uint64) for x in names), *(x.astype(np.uint64) for x in steps)])
    codes = mix(codes * np.uint64(BASE) + np.arange(codes.shape[1], dtype=np.uint64) + np.uint64(1 << 40))
    return (codes >> np.uint64(46)).astype(np.int64).ravel(), np.arange(len(offsets)) * codes.shape[1]


def hash_name(name: str | None) -> int:
    out = 0
    for byte in (name or "").encode():
        out = (out * 257 + byte + 1) & 0xFFFFFFFF
    return out


def logits(weights: np.ndarray, features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Weight sums of each row's features; the last weight is the constant."""
    return np.diff(np.concatenate([[0], np.cumsum(weights[features], dtype=float)])[edges]) + weights[-1]


class Rows:
    """Sparse feature rows of one view."""

    def __init__(self, features: np.ndarray, edges: np.ndarray):
        self.features, self.edges = features, edges

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.edges)[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return Rows(self.features[np.arange(ends[-1]) + np.repeat(self.edges[rows] - ends[:-1], sizes)], ends)


def fit(rows: Rows, good: np.ndarray, passes: int = 12, batch: int = 256) -> np.ndarray:
    """Logistic regression by adaptive gradient steps, in a fixed random order."""
    weights, squares = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-2)
    random = np.random.default_rng(3)
    for _ in range(passes):
        order = random.permutation(len(good))
        for low in range(0, len(order), batch):
            some = order[low : low + batch]
            part = rows.take(some)
            error = 1 / (1 + np.exp(-np.clip(logits(weights, part.features, part.edges), -30, 30))) - good[some]
            step = np.bincount(part.features, np.repeat(error, np.diff(part.edges)), BUCKETS + 1)
            step[-1] = error.sum()
            squares += step**2
            weights -= 0.1 * step / np.sqrt(squares) + 1e-5 * weights
    return weights


def _sample(documents: DataFrame, ids: DataFrame) -> tuple[Rows, Rows, np.ndarray]:
    """Both views and the labels (NaN for none) of the documents of a bounded list of ids."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text"), HASHED_AT_ONCE):
                own = slice(first, last)
                views = wording(data, offsets), page(data, offsets, batch.column("source")[own], batch.column("lang")[own])
                lists = [pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(x.astype(np.int32))) for x, edges in views]
                yield pa.RecordBatch.from_arrays([*lists, batch.column("good")[own]], ["wording", "page", "good"])

    chosen = documents.select("doc_id", "text", "source", "lang").join(F.broadcast(ids), "doc_id").drop("doc_id")
    table = chosen.mapInArrow(features, "wording array<int>, page array<int>, good double").toArrow().combine_chunks()
    views = []
    for name in ("wording", "page"):
        column = table.column(name).combine_chunks()
        column = column if isinstance(column, pa.ListArray) else pa.concat_arrays(column.chunks)
        views.append(Rows(np.asarray(column.flatten()).astype(np.int64), np.concatenate([[0], np.cumsum(np.asarray(column.value_lengths()))]).astype(np.int64)))
    return *views, table.column("good").to_numpy()


def train(documents: DataFrame, labels: DataFrame) -> dict[str, np.ndarray] | None:
    """Weights of both views and of their combination; None when the labels don't show both kinds.

    A document is good when its ``quality`` is 1 and it isn't ``toxic``.  Learns from at most ``LABELLED`` labelled
    and ``UNLABELLED`` other documents, chosen by a hash of their ids.  A fifth of the labelled ones only calibrates.
    """
    order = F.xxhash64(F.lit(5), "doc_id")
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min(F.expr("double(quality = 1 AND coalesce(toxic, 0) = 0)")).alias("good"))
    other = documents.select("doc_id").where("doc_id IS NOT NULL").distinct().join(known, "doc_id", "left_anti").orderBy(order).limit(UNLABELLED)
    ids = known.orderBy(order).limit(LABELLED).unionByName(other.withColumn("good", F.lit(float("nan"))))
    text, pages, good = _sample(documents, ids)
    labelled, pool = np.flatnonzero(~np.isnan(good)), np.flatnonzero(np.isnan(good))
    if len(np.unique(good[labelled])) < 2:
        return None
    held, learn = labelled[::5], np.setdiff1d(labelled, labelled[::5])
    views = [text, pages]
    taught = [(learn, good[learn]), (learn, good[learn])]
    for turn in range(ROUNDS):
        weights = [fit(view.take(rows), values) for view, (rows, values) in zip(views, taught, strict=True)]
        if turn == ROUNDS - 1 or not len(pool):
            break
        for mine, its in ((0, 1), (1, 0)):
            part = views[mine].take(pool)
            chance = 1 / (1 + np.exp(-np.clip(logits(weights[mine], part.features, part.edges), -30, 30)))
            sure = (chance > SURE) | (chance < 1 - SURE)
            taught[its] = np.concatenate([learn, pool[sure]]), np.concatenate([good[learn], (chance[sure] > 0.5).astype(float)])
    votes = np.column_stack([np.clip(logits(w, *(lambda x: (x.features, x.edges))(v.take(held))), -8, 8) for w, v in zip(weights, views, strict=True)] + [np.ones(len(held))])
    mixing = np.array([0.5, 0.5, 0.0])
    for _ in range(50):  # Newton steps with a small penalty
        chance = 1 / (1 + np.exp(-np.clip(votes @ mixing, -30, 30)))
        slope = votes.T @ (chance - good[held]) + 0.1 * (mixing - [0.5, 0.5, 0.0])
        mixing -= np.linalg.solve((votes * (chance * (1 - chance))[:, None]).T @ votes + 0.1 * np.eye(3), slope)
    return {"wording": weights[0].astype(np.float32), "page": weights[1].astype(np.float32), "mixing": mixing}


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Each whole row as ``document``, with ``wording_score``, ``page_score`` and ``score``, the chance that it is good.

    NULL texts are empty, NULL sources and languages are values of their own.  Without labels of both kinds every
    score is 1.
    """
    model = documents.sparkSession.sparkContext.broadcast(train(documents, labels))
    whole = documents.select(F.struct(*(F.col(f"`{x}`") for x in documents.columns)).alias("document"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in batches:
            document = batch.column("document")
            text, source, lang = (pc.struct_field(document, x) for x in ("text", "source", "lang"))
            for first, last, data, offsets in text_slices(text, HASHED_AT_ONCE):
                own = slice(first, last)
                scores = np.ones((3, last - first))
                if known:
                    a, b = logits(known["wording"], *wording(data, offsets)), logits(known["page"], *page(data, offsets, source[own], lang[own]))
                    both = np.column_stack([np.clip(a, -8, 8), np.clip(b, -8, 8), np.ones(len(a))]) @ known["mixing"]
                    scores = 1 / (1 + np.exp(-np.clip(np.stack([a, b, both]), -30, 30)))
                yield pa.RecordBatch.from_arrays([document[own], *map(pa.array, scores)], ["document", "wording_score", "page_score", "score"])

    return whole.mapInArrow(rows, f"document {whole.schema['document'].dataType.simpleString()}, wording_score double, page_score double, score double")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are more likely good than not, with all their columns."""
    return score_documents(documents, labels).where("score >= 0.5").select("document.*")
