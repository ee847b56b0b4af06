"""Document fingerprints: one-permutation MinHash with optimal densification, in packed low-order bits.

Every shingle is hashed once.  The hash names a bin and a value, and each bin
keeps its least value.  An empty bin copies that of another, chosen by a fixed
random order of bins, so equal texts fill up alike.  Only a few low bits of
each value are stored; the share of bins that agree by chance is taken off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balanza.llm.text import shingle_hashes, text_slices, word_hashes, words

BINS = 256
BITS = 8
SHINGLE_WORDS = 5
NOTHING = np.uint64((1 << 64) - 1)


def _donors(bins: int) -> np.ndarray:
    """For each bin, all bins in the order in which it looks for a value."""
    return np.argsort(np.random.default_rng(11).random((bins, bins)), axis=1)


def fingerprints(texts: pa.Array, bins: int = BINS, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Low bits of every bin for each text, and whether the text has any word."""
    out, found, donors = np.zeros((len(texts), bins), np.uint16), np.zeros(len(texts), bool), _donors(bins)
    for first, last, data, offsets in text_slices(texts):
        starts, ends, firsts = words(data, offsets)
        shingles, edges = shingle_hashes(word_hashes(data, starts, ends), firsts, SHINGLE_WORDS)
        row = np.repeat(np.arange(last - first), np.diff(edges))
        least = np.full((last - first) * bins, NOTHING)
        place = row * bins + ((shingles >> np.uint64(40)) % np.uint64(bins)).astype(np.int64)
        np.minimum.at(least, place, shingles & np.uint64((1 << 40) - 1))
        least = least.reshape(-1, bins)
        some = found[first:last] = np.diff(edges) > 0
        filled = least != NOTHING
        rows, empty = np.nonzero(~filled & some[:, None])
        for turn in range(bins):
            if not len(rows):
                break
            donor = donors[empty, turn]
            full = filled[rows, donor]
            least[rows[full], empty[full]] = least[rows[full], donor[full]]
            rows, empty = rows[~full], empty[~full]
        out[first:last] = least & np.uint64((1 << bits) - 1)
    return out, found


def packed(values: np.ndarray, found: np.ndarray, bits: int = BITS) -> list[str]:
    """Hexadecimal digits of the packed bits; empty for a text without words."""
    each = (values[:, :, None] >> np.arange(bits - 1, -1, -1, dtype=np.uint16)) & 1 if bits % 8 else values.astype(">u2").view(np.uint8).reshape(*values.shape, 2)[:, :, 2 - bits // 8 :]
    body = np.packbits(each.reshape(len(values), -1).astype(np.uint8), axis=1) if bits % 8 else each.reshape(len(values), -1)
    return [x.tobytes().hex() if some else "" for x, some in zip(body, found, strict=True)]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], bits: int = BITS) -> np.ndarray:
    """Estimated share of common shingles, with agreement by chance taken off; two texts without words are alike."""
    agree, chance = (a[0] == b[0]).mean(axis=1), 0.5**bits
    return np.where(a[1] & b[1], np.clip((agree - chance) / (1 - chance), 0, 1), (a[1] == b[1]).astype(float))


def _with_next(documents: DataFrame) -> DataFrame:
    """Documents in descending id order within buckets, each bucket ended by the document that follows it.

    Bucket limits are quantiles of the ids, one for each shuffle partition, so the driver sees no more than these
    and the first id of each bucket.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = [i / n for i in range(1, n)]
    limits = sorted({float(x) for x in rows.approxQuantile("place", parts, 0.1 / n)} or {0.0}) if parts else [0.0]
    splits = [-float("inf"), *limits, float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="at", outputCol="bucket").transform(rows.withColumn("at", F.col("place").cast("double"))).drop("at")
    tops = sorted(dealt.groupBy("bucket").agg(F.max("place")).collect(), reverse=True)
    if not tops:
        return dealt.withColumn("borrowed", F.lit(False))
    follows = spark.createDataFrame([(tops[i][1], tops[i - 1][0]) for i in range(len(tops))], "place long, target double")
    first = dealt.join(F.broadcast(follows), "place").groupBy("place", "target").agg(F.min(F.coalesce("text", F.lit(""))).alias("text"))
    borrowed = first.select(F.lit(None).cast(documents.schema["doc_id"].dataType).alias("doc_id"), "text", "place", F.col("target").alias("bucket"), F.lit(True).alias("borrowed"))
    together = dealt.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("borrowed", F.lit(False)).unionByName(borrowed)
    return together.repartition(n, "bucket").sortWithinPartitions("bucket", "borrowed", F.desc("place"), "text")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        for low in range(0, batch.num_rows, 1000):
            part = pa.Table.from_batches([batch.slice(low, 1000)]).select(["doc_id", "text", "borrowed"])
            part = part if held is None else pa.concat_tables([held, part])
            part = part.combine_chunks()
            held = part.slice(part.num_rows - 1)
            texts = part.column("text").to_pylist()
            edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:], strict=False)]
            if not edited:
                continue
            values, found = fingerprints(part.column("text").combine_chunks())
            changed = fingerprints(pa.array(edited, pa.large_string()))
            own, following = (values[:-1], found[:-1]), (values[1:], found[1:])
            out = pa.table({
                "doc_id": part.column("doc_id").slice(0, len(edited)), "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
                "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
                "fingerprint": packed(*own), "edited_fingerprint": packed(*changed),
                "near_edited": likeness(own, changed), "near_next": likeness(own, following),
            }).filter(pa.compute.invert(part.column("borrowed").slice(0, len(edited))))
            yield from out.combine_chunks().to_batches()


def compare_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of an edited one, with their likeness.

    The edited text has the last half of its characters replaced by the first of the next document in descending id
    order, after the last the first.  Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  NULL texts are empty; texts without words have an empty fingerprint.  Documents
    without an id come last, those with the same id are ordered by text.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return _with_next(documents).mapInArrow(
        _compare,
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
