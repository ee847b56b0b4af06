"""Near-duplicate documents by ProbMinHash over weighted shingles, with banding and exact verification.

A shingle of weight w sends arrivals to the registers of a signature as a
Poisson process of rate w, and each register keeps the first.  Arrivals of a
shingle are drawn in order of time and end once they are later than all that
the registers hold.  Two signatures agree in a register with the probability
Jaccard similarity of the weighted shingles.  Texts that repeat shingles have a
second signature with all weights 1, since they are judged by distinct shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balanza.llm.text import BASE, HASHED_AT_ONCE, mix, shingle_hashes, text_slices, word_hashes, words
from balanza.operators.linking import connected_components
from balanza.sources.staging import discard, staged
from balanza.sources.tables import bounded_broadcast

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 4
REGISTERS = BANDS * BAND_ROWS
STRIDES = np.array([x for x in range(1, REGISTERS) if np.gcd(x, REGISTERS) == 1])
LATE = np.uint64((1 << 64) - 1)
ASKED = 1_000_000  # keys of texts that may be broadcast to find their shingles
CROWD = 32
PARITY_BITS = 512
PARITIES = [f"parity_{i}" for i in range(PARITY_BITS // 64)]


def weighted_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of every distinct shingle of each row, in order of row and hash."""
    starts, ends, firsts = words(data, offsets)
    hashes, edges = shingle_hashes(word_hashes(data, starts, ends), firsts, SHINGLE_WORDS)
    rows = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])])) if len(rows) else np.zeros(0, np.int64)
    return rows[new], hashes[new], np.diff(np.append(new, len(rows)))


def signatures(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_rows: int) -> np.ndarray:
    """The shingle that arrives first at each register of each row, as 32 bits of its hash."""
    first = np.full(n_rows * REGISTERS, LATE)
    time = np.zeros(len(rows))
    start, stride = (hashes % np.uint64(REGISTERS)).astype(np.int64), STRIDES[(hashes >> np.uint64(32)) % np.uint64(len(STRIDES))]
    weights = weights.astype(float)
    for turn in range(REGISTERS):
        draw = (mix(hashes + np.uint64((turn + 1) * BASE & (1 << 64) - 1)) >> np.uint64(11)).astype(float) + 0.5
        time = time - np.log(draw / (1 << 53)) / (weights * (REGISTERS - turn))
        # Times are positive, so their bits sort as they do; the lower half makes room for the shingle.
        arrival = (time.view(np.uint64) & np.uint64(0xFFFFFFFF00000000)) | (hashes & np.uint64(0xFFFFFFFF))
        np.minimum.at(first, rows * REGISTERS + (start + turn * stride) % REGISTERS, arrival)
        last = first.reshape(n_rows, REGISTERS).max(axis=1)
        on = arrival <= last[rows]
        if not on.any():
            break
        rows, hashes, weights, time, start, stride = rows[on], hashes[on], weights[on], time[on], start[on], stride[on]
    return (first & np.uint64(0xFFFFFFFF)).reshape(n_rows, REGISTERS)


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.asarray(batch.column("key"))
        for first, last, data, offsets in text_slices(batch.column("text"), HASHED_AT_ONCE):
            rows, hashes, weights = weighted_shingles(data, offsets)
            some = np.unique(rows)
            if not len(some):
                continue
            place, repeats = np.searchsorted(some, rows), np.zeros(len(some), bool)
            repeats[place[weights > 1]] = True
            again = repeats[place]
            # Without repeats both signatures are the same, so the bands of both kinds can share their buckets.
            even = signatures((np.cumsum(repeats) - 1)[place[again]], hashes[again], np.ones(again.sum()), repeats.sum())
            found = np.vstack([signatures(place, hashes, weights, len(some)), even]).reshape(-1, BANDS, BAND_ROWS)
            owners = keys[first:last][np.concatenate([some, some[repeats]])]
            band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(owners), BANDS)).copy()
            for place in range(BAND_ROWS):
                band = mix(band * np.uint64(BASE) + found[:, :, place])
            yield pa.RecordBatch.from_arrays([pa.array(band.ravel().view(np.int64)), pa.array(np.repeat(owners, BANDS))], ["band", "key"])


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text"), HASHED_AT_ONCE):
            rows, hashes, _ = weighted_shingles(data, offsets)
            n_rows = last - first
            place = rows * PARITY_BITS + (mix(hashes) % np.uint64(PARITY_BITS)).astype(np.int64)
            odd = np.bincount(place, minlength=n_rows * PARITY_BITS).astype(np.uint8) & 1
            bits = np.packbits(odd).view(np.int64).reshape(n_rows, len(PARITIES))
            ends = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x).slice(first, n_rows) for x in ("key", "copy")), pa.array(np.diff(ends).astype(np.int64)), *(pa.array(np.ascontiguousarray(x)) for x in bits.T), sets],
                ["key", "copy", "size", *PARITIES, "shingles"],
            )


def _may_be_similar(similarity: float) -> Column:
    """Whether texts ``a`` and ``b`` can be similar at all; never false for those that are.

    Each bit is the parity of the shingles that hash to it.  A shingle that only one of two texts has changes one bit,
    so the texts differ in at least as many shingles as bits.
    """
    differing = sum((F.bit_count(F.col(f"a.{x}").bitwiseXOR(F.col(f"b.{x}"))) for x in PARITIES), F.lit(0))
    apart = F.greatest(differing, F.abs(F.col("a.size") - F.col("b.size")))
    return apart * (1 + similarity) <= (F.col("a.size") + F.col("b.size")) * (1 - similarity) + 1e-6


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of the ``pairs`` whose sets of shingles are similar enough.  ``copy_a`` and ``copy_b`` name one row of equal texts."""
    asked = staged(pairs.select(F.col("a").alias("key"), F.col("copy_a").alias("copy")).union(pairs.select("b", "copy_b")).distinct())
    found = staged(sets.join(bounded_broadcast(asked, ASKED), ["key", "copy"]).select("key", "shingles"))
    both = (
        pairs.join(found.select(F.col("key").alias("a"), F.col("shingles").alias("x")), "a")
        .join(found.select(F.col("key").alias("b"), F.col("shingles").alias("y")), "b")
        .withColumn("common", F.size(F.array_intersect("x", "y")))
    )
    new = staged(both.where(F.col("common") >= similarity * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b", "root_a", "root_b").distinct())
    discard(asked, found)
    return new


def _split_crowds(rows: DataFrame, crowds: DataFrame, traits: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The same rows with smaller buckets in place of ``crowds``, such as those of texts that share a common passage.

    Every text of a crowd has been compared with the same leader.  What matters now is where it differs from that: the
    shingles that only one of both has.  Two similar texts that aren't both similar to the leader share such a
    difference.  So texts go to one bucket for each of their rarest differences, only as many as two similar texts can
    have before the first that they share.  ``place`` counts those before it.  In one of both it is at most half as
    many, so only there must a text lead.
    """
    sized = rows.drop("size").join(traits.select("key", "size"), "key")
    others = sized.join(crowds, "band", "left_anti").select("band", "key", "root", "size", F.lit(0).alias("place"), F.lit(True).alias("leads"))
    members = rows.join(crowds, "band").select("leader", "key", "root").distinct()
    apart = members.groupBy("leader").agg((F.min("root") != F.max("root")).alias("apart")).where("apart").select("leader")
    members = staged(members.join(apart, "leader"))
    if members.isEmpty():
        discard(members)
        return staged(others)
    keys = members.select("key").union(members.select("leader")).distinct()
    asked = staged(keys.join(traits.select("key", "copy"), "key"))
    own = staged(sets.join(bounded_broadcast(asked, ASKED), ["key", "copy"]).dropDuplicates(["key"]).select("key", "size", "shingles"))
    both = members.join(own, "key").join(own.select(F.col("key").alias("leader"), F.col("shingles").alias("led")), "leader")
    differing = F.concat(F.array_except("shingles", "led"), F.array_except("led", "shingles"))
    differences = staged(both.withColumn("differing", differing).select("leader", "key", "root", "size", F.size("differing").alias("n"), F.explode("differing").alias("shingle")))
    # Differences of one text only are its rarest; they meet nobody, so only their number counts.
    shared = differences.withColumn("count", F.count("*").over(Window.partitionBy("leader", "shingle"))).where("count > 1")
    text = Window.partitionBy("leader", "key")
    place = F.col("n") - F.count("*").over(text) + F.row_number().over(text.orderBy("count", "shingle")) - 1
    most = F.col("size") * ((1 - similarity) / similarity) + 1e-6
    rarest = shared.withColumn("place", place.cast("int")).where(F.col("place") <= most)
    smaller = rarest.select(F.xxhash64("leader", "shingle").alias("band"), "key", "root", "size", "place", (F.col("place") <= most / 2).alias("leads"))
    out = staged(others.unionByName(smaller))
    discard(members, asked, own, differences)
    return out


def _links(texts: DataFrame, similarity: float) -> DataFrame:
    """Links between different texts that join all near duplicates, without all pairs of a group.

    In each bucket every text is compared with a few leaders, which then leave the bucket: one in the first two rounds,
    and up to four times as many in each later one.  Those that meet most texts lead first, since the original of many
    edited copies is among them and joins these at once.  A bucket is done once all that is left of it is joined, so no
    text stays apart from one that it shares a bucket with without having been compared with it.  Parities of the
    shingles rule out most pairs that aren't similar before their shingles are fetched.  Buckets that are still crowded
    after the first round are split, see ``_split_crowds``.  The texts themselves are never shuffled.
    """
    spark = texts.sparkSession
    parities = ", ".join(f"{x} long" for x in PARITIES)
    sets = staged(texts.mapInArrow(_set_rows, f"key long, copy long, size long, {parities}, shingles array<int>"))
    traits = staged(sets.drop("shingles").dropDuplicates(["key"]))
    bands = texts.select("key", "text").mapInArrow(_band_rows, "band long, key long").distinct()
    # Sizes and places are known, and rule out pairs, once crowds are split.
    left = staged(bands.select("band", "key", F.col("key").alias("root"), F.lit(0).cast("long").alias("size"), F.lit(0).alias("place"), F.lit(True).alias("leads")))
    links, turn = spark.createDataFrame([], "a long, b long"), 0
    while True:
        apart = left.groupBy("band").agg((F.bool_or("leads") & (F.min("root") != F.max("root"))).alias("apart"), F.count("*").alias("crowd")).where("apart").drop("apart")
        rows = staged(left.join(apart, "band").withColumn("meets", F.sum("crowd").over(Window.partitionBy("key"))))
        discard(left)
        if rows.isEmpty():
            discard(rows, sets, traits)
            return links
        drawn = F.xxhash64(F.lit(turn), "key")
        part = F.pmod(drawn, F.lit(4 ** max(0, turn - 1))).alias("part")
        order = F.struct((-F.col("meets")).alias("meets"), drawn.alias("drawn"), "key", "root", "size", "place", "crowd")
        first = rows.where("leads").groupBy("band", part).agg(F.min(order).alias("first"))
        leaders = staged(first.select("band", F.col("first.key").alias("leader"), *(F.col(f"first.{x}").alias(f"leader_{x}") for x in ("root", "size", "place", "crowd"))))
        sizes = F.col("size") + F.col("leader_size")
        possible = (
            (F.col("root") != F.col("leader_root")) & (F.least("size", "leader_size") >= similarity * F.greatest("size", "leader_size") - 1e-6)
            & (F.col("place") + F.col("leader_place") <= sizes * ((1 - similarity) / (1 + similarity)) + 1e-6)
        )
        met = rows.join(leaders, "band").where(possible).select("key", "root", "leader", "leader_root").distinct()
        pairs = staged(
            met.join(traits.alias("a"), F.col("a.key") == met["key"]).join(traits.alias("b"), F.col("b.key") == F.col("leader"))
            .where(_may_be_similar(similarity))
            .select(F.col("a.key").alias("a"), F.col("leader").alias("b"), F.col("root").alias("root_a"), F.col("leader_root").alias("root_b"), F.col("a.copy").alias("copy_a"), F.col("b.copy").alias("copy_b"))
        )
        new = _similar(pairs, sets, similarity)
        left = rows.join(leaders.select("band", F.col("leader").alias("key")), ["band", "key"], "left_anti").drop("crowd", "meets")
        if not new.isEmpty():
            links = links.unionByName(new.select("a", "b"))
            joined = connected_components(new.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
            left = left.join(joined.select(F.col("node").alias("root"), F.col("root").alias("joined")), "root", "left").withColumn("root", F.coalesce("joined", "root")).drop("joined")
        left = staged(left)
        if turn == 0:
            whole, left = left, _split_crowds(left, leaders.where(F.col("leader_crowd") > CROWD).select("band", "leader"), traits, sets, similarity)
            discard(whole)
        discard(rows, leaders, pairs)
        turn += 1


def duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``key`` of the text and ``class_id``, the least id among its exact and near copies.

    Near copies share ``similarity`` of their distinct five-word shingles, directly or through others.  Texts of
    fewer words are one shingle.  NULL is an empty text; texts without words are copies only of equal ones.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(F.xxhash64("text").alias("key"), "doc_id", "text")
    roots = connected_components(_links(texts.select("key", F.xxhash64("doc_id").alias("copy"), "text"), similarity))
    members = texts.select("doc_id", "key").join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    least = members.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return members.join(least, "root").select("doc_id", "key", "class_id")


def keep_one_of_each(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The document of least id of each class of near duplicates, with all its columns."""
    classes = duplicate_classes(documents, similarity)
    kept = classes.where("doc_id <=> class_id").select("key").distinct()
    whole = documents.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"), F.col("doc_id").alias("id"), F.struct(*(F.col(f"`{x}`") for x in documents.columns)).alias("document"))
    first = F.row_number().over(Window.partitionBy("key").orderBy(F.col("id").asc_nulls_last()))
    return whole.withColumn("copy", first).where("copy = 1").join(kept, "key").select("document.*")
