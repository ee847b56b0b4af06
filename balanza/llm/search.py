"""Exact top-k search by inner product over vectors sorted by length.

Vectors are rotated onto the principal axes of the whole table, so a partial
sum over the first axes holds most of a product, and Cauchy-Schwarz bounds the
rest by the lengths of what remains.  Only queries and vectors with a pair whose
bound reaches the k-th best score so far are multiplied out, as one exact matrix
product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_ROWS = 16_384
LEADERS = 1024
TILE = 1024
HEAD = 16


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, shorter ones filled up with zeros."""
    sizes = np.asarray(column.value_lengths())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.asarray(column.flatten())
    return out


def _axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Principal axes of all vectors, from sums of products that Spark adds up."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = matrix(batch.column("vector"), width).astype(float)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "value"])

    total = np.zeros(width * width)
    for cell, value in vectors.select("vector").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        total[cell] = value
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


class Longest:
    """Vectors by descending length, ready to be searched."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray):
        order = np.argsort(-(vectors.astype(float) ** 2).sum(axis=1), kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        turned = self.vectors @ axes
        self.head, self.rest = turned[:, :HEAD], np.sqrt((turned[:, HEAD:] ** 2).sum(axis=1))
        self.length = np.sqrt((turned**2).sum(axis=1))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, axes: np.ndarray, least: np.ndarray, k: int):
        """The best ``k`` of each query that reach its ``least`` score: places of queries, ids and scores."""
        turned = queries @ axes
        head, rest, length = turned[:, :HEAD], np.sqrt((turned[:, HEAD:] ** 2).sum(axis=1)), np.sqrt((turned**2).sum(axis=1))
        # Floats hold these whole numbers exactly, and multiply far faster.
        number = float if length.max(initial=0) * self.length.max(initial=0) < 2**52 else np.int64
        least, owner, ids, scores = least.copy(), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for low in range(0, len(self.ids), TILE):
            slack = 1e-9 * length * self.length[low] + 1e-6
            active = np.flatnonzero(length * self.length[low] + slack >= least)
            if not len(active):
                break
            tile = slice(low, low + TILE)
            bound = head[active] @ self.head[tile].T + rest[active, None] * self.rest[tile]
            reach = bound + slack[active, None] >= least[active, None]
            rows, columns = active[reach.any(axis=1)], low + np.flatnonzero(reach.any(axis=0))
            products = queries[rows].astype(number) @ self.vectors[columns].astype(number).T
            near, item = np.nonzero((products >= least[rows, None]) & (self.ids[columns] != query_ids[rows, None]))
            exact, near, item = products[near, item].astype(np.int64), rows[near], columns[item]
            owner, ids, scores = np.concatenate([owner, near]), np.concatenate([ids, self.ids[item]]), np.concatenate([scores, exact])
            order = np.lexsort((ids, -scores, owner))
            owner, ids, scores = owner[order], ids[order], scores[order]
            first = np.searchsorted(owner, owner)
            best = np.arange(len(owner)) - first < k
            owner, ids, scores = owner[best], ids[best], scores[best]
            last = np.flatnonzero(np.bincount(owner, minlength=len(least)) == k)
            ends = np.searchsorted(owner, last, "right") - 1
            least[last] = np.maximum(least[last], scores[ends])
        return owner, ids, scores


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query its ``k`` other vectors of greatest inner product: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and integer ``vector`` columns.  Rows with a NULL id, vector or component take no
    part; shorter vectors count as filled up with zeros.  A query never finds rows of its own id; of repeated query
    ids the greatest vector is searched.  Ties go to the smaller id.  Products must fit 64-bit integers.
    """
    spark = vectors.sparkSession
    whole = vectors.select("vec_id", "vector", is_query.alias("asked")).where("vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    whole = whole.withColumn("length", F.expr("sqrt(aggregate(vector, 0D, (a, x) -> a + double(x) * x))"))
    count, width = whole.agg(F.count("*"), F.max(F.size("vector"))).first()
    schema = "query_id long, vec_id long, score long"
    if not count or not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    axes = _axes(whole, width)
    groups = -(-count // GROUP_ROWS)
    parts = [1 - i / groups for i in range(1, groups)]
    limits = np.array(sorted(whole.approxQuantile("length", parts, 0.1 / groups), reverse=True) if parts else [])
    longest = whole.orderBy(F.desc("length"), "vec_id").limit(LEADERS).select("vec_id", "vector").toArrow().combine_chunks().to_batches()[0]
    leaders = np.asarray(longest.column("vec_id")), matrix(longest.column("vector"), width)
    top_length = float(np.sqrt((leaders[1][0].astype(float) ** 2).sum()))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors to the group of their length; equal lengths spread over all groups that they could be in."""
        for batch in batches:
            length, ids = np.asarray(batch.column("length")), np.asarray(batch.column("vec_id"))
            low, high = np.searchsorted(-limits, -length, "left"), np.searchsorted(-limits, -length, "right")
            yield pa.RecordBatch.from_arrays([pa.array(low + ids % (high - low + 1)), pa.array(np.zeros(len(ids), bool)), batch.column("vec_id"), batch.column("vector"), pa.array(np.zeros(len(ids)))], ["group", "asks", "vec_id", "vector", "least"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries to every group whose longest vector can still reach their k-th score among the leaders."""
        first = Longest(*leaders, axes)
        upper = np.concatenate([[top_length], limits])
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids, queries = np.asarray(part.column("vec_id")), matrix(part.column("vector"), width)
                owner, _, scores = first.search(ids, queries, axes, np.full(len(ids), -np.inf), k)
                least = np.full(len(ids), -np.inf)
                full = np.flatnonzero(np.bincount(owner, minlength=len(ids)) == k)
                least[full] = scores[np.searchsorted(owner, full, "right") - 1]
                length = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
                row, group = np.nonzero(length[:, None] * upper * (1 + 1e-9) + 1e-6 >= least[:, None])
                yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(np.ones(len(row), bool)), part.column("vec_id").take(pa.array(row)), part.column("vector").take(pa.array(row)), pa.array(least[row])], ["group", "asks", "vec_id", "vector", "least"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hold the vectors of one group, and stream its queries past them."""
        at, held, ready = None, [], None
        for batch in batches:
            groups_of, asks = np.asarray(batch.column("group")), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((groups_of[1:] != groups_of[:-1]) | (asks[1:] != asks[:-1])) + 1
            for low, high in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if high == low:
                    continue
                if groups_of[low] != at:
                    at, held, ready = groups_of[low], [], None
                if not asks[low]:
                    held.append(batch.slice(low, high - low))
                    continue
                if ready is None:
                    if not held:
                        continue
                    ready = Longest(np.concatenate([np.asarray(x.column("vec_id")) for x in held]), np.concatenate([matrix(x.column("vector"), width) for x in held]), axes)
                    held = []
                for start in range(low, high, 256):
                    part = batch.slice(start, min(256, high - start))
                    ids = np.asarray(part.column("vec_id"))
                    owner, found, scores = ready.search(ids, matrix(part.column("vector"), width), axes, np.asarray(part.column("least")), k)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[owner]), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])

    form = "group long, asks boolean, vec_id long, vector array<long>, least double"
    ready = whole.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"), "length", "asked")
    queries = ready.where("asked").groupBy("vec_id").agg(F.max("vector").alias("vector"))
    both = ready.drop("asked").mapInArrow(deal, form).unionByName(queries.mapInArrow(ask, form))
    found = both.repartition(groups, "group").sortWithinPartitions("group", "asks").mapInArrow(match, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
