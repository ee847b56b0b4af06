"""How far the wording of each source lies from the other sources of its language, in exact whole numbers.

Term counts are smoothed into shares of a billion.  Comparing every pair of sources over every term is cube-shaped
work: source, other source, term.  The cube is cut into cells of one block along each axis; every cell gets the slices
of the counts that it needs, sums its part of each pair's divergence, and the parts are added up along the terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balanza.llm.text import text_slices
from balanza.sources.staging import staged

SCALE = 1_000_000_000
LEAST_DOCUMENTS = 3
SOURCES_IN_BLOCK = 64
TERMS_IN_BLOCK = 10_000
COUNTED_AT_ONCE = 16 << 20

# Letters of terms: A to Z in lower case, and every byte of characters beyond ASCII; all else separates terms.
FOLD = np.full(256, 32, np.uint8)
FOLD[97:123] = FOLD[65:91] = np.arange(97, 123)
FOLD[128:] = np.arange(128, 256)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, counted for about 16 MB of text at a time."""
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text"), COUNTED_AT_ONCE):
            folded = pa.LargeStringArray.from_buffers(last - first, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(FOLD[data]))
            split = pc.ascii_split_whitespace(folded)
            found = split.flatten()
            row = np.repeat(np.arange(last - first), np.diff(np.asarray(split.offsets)))
            real = np.asarray(pc.not_equal(pc.binary_length(found), 0))
            terms = found.dictionary_encode()
            code, row = np.asarray(terms.indices)[real].astype(np.int64), row[real]
            names = pa.StructArray.from_arrays([batch.column(x)[first:last] for x in ("lang", "source")], ["lang", "source"])
            places = {}
            group = np.array([places.setdefault((x["lang"], x["source"]), len(places)) for x in names.to_pylist()], np.int64)
            size = len(terms.dictionary)
            in_rows, times = np.unique(row * size + code, return_counts=True)
            in_groups, at = np.unique(group[in_rows // size] * size + in_rows % size, return_inverse=True)
            keys = list(places)
            yield pa.RecordBatch.from_arrays(
                [
                    *(pa.array([x[i] for x in keys], pa.string()).take(pa.array(in_groups // size)) for i in range(2)),
                    terms.dictionary.take(pa.array(in_groups % size)).cast(pa.string()),
                    pa.array(np.bincount(at, times, len(in_groups)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(in_groups))),
                ],
                ["lang", "source", "term", "n", "documents"],
            )


def _share(count: Column, total: Column) -> Column:
    """``1 + floor(SCALE * count / total)`` by long division, three digits a step, so that it can't overflow."""
    quotient, rest = F.lit(0).cast("long"), count
    for _ in range(3):
        quotient = quotient * 1000 + F.call_function("div", rest * 1000, total)
        rest = (rest * 1000) % total
    return quotient + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _cell(key: tuple, cell: pa.Table) -> pa.Table:
    """A cell's part of the divergence of every pair of its sources.

    The cell holds each source once without a term, with its share of an unseen term, and once for each term it uses.
    Terms that no source of the cell uses add the same for each of them; their number comes with the cell of block 0.
    """
    lang, left_block, right_block, term_block = (x.as_py() for x in key)
    source = cell.column("source").combine_chunks().dictionary_encode()
    own, share = np.asarray(source.indices), np.asarray(cell.column("share"))
    used = np.asarray(cell.column("term").is_valid())
    names, size = source.dictionary, len(source.dictionary)
    base, side = np.empty(size, np.int64), np.empty(size, np.int64)
    base[own[~used]], side[own[~used]] = share[~used], np.asarray(cell.column("block"))[~used]
    terms = cell.column("term").combine_chunks().filter(pa.array(used)).dictionary_encode()
    shares = np.repeat(base[:, None], len(terms.dictionary) + 1, axis=1)  # the last column stands for unused terms
    shares[own[used], np.asarray(terms.indices)] = share[used]
    unused = (cell.column("n_terms")[0].as_py() if term_block == 0 else 0) - len(terms.dictionary)
    firsts, seconds, values = [], [], []
    for one in range(size):
        others = np.flatnonzero(side == (right_block if side[one] == left_block else left_block))
        others = others[others != one]
        gap = shares[one] - shares[others]
        part = gap * gap // shares[others]
        firsts.append(np.full(len(others), one))
        seconds.append(others)
        values.append(part[:, :-1].sum(axis=1) + unused * part[:, -1])
    firsts, seconds = (pa.array(np.concatenate(x)) for x in (firsts, seconds))
    return pa.table({"lang": pa.array([lang] * len(firsts), pa.string()), "source": names.take(firsts), "item": names.take(seconds), "value": np.concatenate(values)})


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = 200) -> DataFrame:
    """For each language and source: its divergence from each other source, and the terms that it overuses most.

    Terms are runs of ASCII letters, lower-cased, and of characters beyond ASCII.  A language keeps the terms that at
    least ``least_documents`` of its documents hold.  The share of a kept term is ``p = 1 + floor(SCALE * (n + 1) /
    (N + V))``, with ``n`` its occurrences, ``N`` those of all kept terms and ``V`` their number.  The distance of
    ``p`` from ``q`` is ``floor((p - q)**2 / q)``.

    Rows of part ``pair`` have another source as ``item`` and the summed distance from its shares as ``value``.  Rows
    of part ``term`` have a term that the source uses more than the language does, with its distance; only ranks up to
    ``top_terms`` are listed.  Ties go to the lesser item.

    NULL texts, languages and sources are empty.  Repeated rows count each time.  A source without kept terms is
    compared all the same.  A language with one source has no pairs.  No rows give no rows.
    """
    named = documents.select("text", *(F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source")))
    counted = named.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    counts = staged(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents)
    used = counts.drop("documents").join(kept.drop("documents"), ["lang", "term"])

    sources = named.select("lang", "source").distinct().join(used.groupBy("lang", "source").agg(F.sum("n").alias("in_source")), ["lang", "source"], "left")
    languages = sources.groupBy("lang").agg(F.count("*").alias("n_sources"), F.sum("in_source").alias("all_in_lang"))
    languages = languages.join(kept.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left").na.fill(0)
    sources = staged(
        sources.na.fill(0).join(languages, "lang").select(
            "lang", "source", "n_terms", "all_in_lang", (F.col("in_source") + F.col("n_terms")).alias("total"),
            F.ceil(F.col("n_sources") / SOURCES_IN_BLOCK).alias("blocks"),
            F.greatest(F.ceil(F.col("n_terms") / TERMS_IN_BLOCK), F.lit(1)).alias("term_blocks"),
        ).withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
    )
    shares = staged(
        used.join(sources, ["lang", "source"]).select(
            "lang", "source", "term", "n_terms", "blocks", "block", F.pmod(F.xxhash64("term"), "term_blocks").alias("term_block"),
            _share(F.col("n") + 1, F.col("total")).alias("share"),
            _share(F.col("in_lang") + 1, F.col("all_in_lang") + F.col("n_terms")).alias("lang_share"),
        )
    )

    unseen = sources.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), "n_terms", "blocks", "block",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)).alias("term_block"),
        F.when(F.col("total") > 0, _share(F.lit(1).cast("long"), F.greatest("total", F.lit(1)))).otherwise(1).alias("share"),
    )
    slices = shares.drop("lang_share").unionByName(unseen).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = slices.select(
        "lang", F.least("block", "other").alias("left_block"), F.greatest("block", "other").alias("right_block"), "term_block",
        "block", "source", "term", "n_terms", "share",
    )
    parts = cells.groupBy("lang", "left_block", "right_block", "term_block").applyInArrow(_cell, "lang string, source string, item string, value long")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    terms = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), _distance(F.col("share"), F.col("lang_share")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    terms = terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return pairs.unionByName(terms.where(F.col("rank") <= top_terms))
