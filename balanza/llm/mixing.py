"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source is a stream of documents in pseudo-random order, cut into blocks of
about equal numbers of words.  A binary tree divides the blocks of all sources
among the output shards: at every node the left half receives an exact number
of blocks, drawn without replacement from those of the node, so each shard gets
a fair random share of every source and no block is drawn twice.  Only DataFrame
and SQL functions run.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balanza.llm.text import row_key
from balanza.sources.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
SHARD_BLOCKS = 64
MOST_REPEATS = 3
CELLS_BITS = 12

SOURCE = ["unnamed", "name"]


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source its words, and its target: a share by weight, at most ``MOST_REPEATS`` times its words.

    Sources in code point order, NULL last, weigh 1, 2, 3, repeating.  What a full source can't take is shared again
    by weight: with sources ordered by the weight at which they fill up, the final level is the largest of those that
    follow from filling each prefix.  One row for each source goes through one task.
    """
    totals = sizes.groupBy(*SOURCE).agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(*SOURCE))
    weighed = totals.withColumn("rank", order).withColumn("weight", (F.col("rank") - 1) % 3 + 1).withColumn("most", MOST_REPEATS * F.col("source_size"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
        .select(*SOURCE, "rank", "source_size", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def _split(nodes: DataFrame, seed: int) -> DataFrame:
    """Give half the blocks of every node to its left child, drawn one by one without replacement."""
    drawn = f"""
        aggregate(sequence(1, size(counts)),
            named_struct('room', total div 2, 'rest', total, 'left', cast(array() AS array<bigint>)),
            (node, i) -> aggregate(
                if(element_at(counts, i) > 0, sequence(1L, element_at(counts, i)), cast(array() AS array<bigint>)),
                named_struct('room', node.room, 'rest', node.rest, 'taken', 0L),
                (urn, block) -> if((xxhash64({seed}L, node_id, i, block) & 4503599627370495) / 4503599627370496D * urn.rest < urn.room,
                    named_struct('room', urn.room - 1, 'rest', urn.rest - 1, 'taken', urn.taken + 1),
                    named_struct('room', urn.room, 'rest', urn.rest - 1, 'taken', urn.taken)),
                urn -> named_struct('room', urn.room, 'rest', urn.rest, 'left', concat(node.left, array(urn.taken)))),
            node -> node.left)
    """
    halves = nodes.withColumn("total", F.expr("aggregate(counts, 0L, (a, b) -> a + b)")).select("node_id", "counts", F.explode(F.array(F.expr(drawn))).alias("left"))
    return halves.select(F.explode(F.expr(
        "array(named_struct('node_id', node_id * 2, 'counts', left), named_struct('node_id', node_id * 2 + 1, 'counts', zip_with(counts, left, (a, b) -> a - b)))"
    )).alias("half")).select("half.*")


def _shards_of_blocks(blocks: DataFrame, levels: int, seed: int) -> DataFrame:
    """``rank, block, shard`` from the number of ``blocks`` of each source ``rank``."""
    nodes = blocks.agg(F.sort_array(F.collect_list(F.struct("rank", "blocks"))).alias("sources")).select(
        F.lit(0).cast("long").alias("node_id"), F.col("sources.blocks").alias("counts"), F.col("sources.rank").alias("ranks")
    )
    ranks = nodes.select("ranks")
    tree = nodes.select("node_id", "counts")
    for level in range(levels):
        tree = _split(tree, seed + level)
    own = tree.select(F.col("node_id").alias("shard"), F.posexplode("counts").alias("place", "blocks"))
    ranked = ranks.select(F.posexplode("ranks").alias("place", "rank"))
    end = F.sum("blocks").over(Window.partitionBy("rank").orderBy("shard"))
    return own.where("blocks > 0").join(ranked, "place").withColumn("end", end).select("rank", "shard", F.explode(F.expr("sequence(end - blocks, end - 1)")).alias("block"))


def _gap_fillers(placed: DataFrame) -> DataFrame:
    """``row`` and ``start`` of the documents that fill what is missing in the part drawn of each source.

    How many are drawn of each size follows from the number of documents of each size alone; which ones, from their
    pseudo-random order.  They start at pseudo-random places of the gap, so that its blocks hold about equal numbers of words.
    """
    filled = F.coalesce(F.max(F.when(F.col("fits"), F.col("end"))), F.lit(0)).alias("filled")
    gaps = staged(placed.groupBy("rank").agg(F.first("part").alias("part"), filled).selectExpr("rank", "filled", "part - filled AS missing"))
    others = placed.where("NOT fits AND size > 0").select("rank", "size", "cell", "key", "row").join(gaps, "rank").where("size < 2 * missing")
    by_size = others.groupBy("rank", "missing", "size").agg(F.count("*").alias("n"))
    sizes = by_size.groupBy("rank", "missing").agg(F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes"))
    chosen = """
        aggregate(sizes, named_struct('room', missing, 'over', 0L, 'taken', cast(array() AS array<struct<size: bigint, n: bigint>>)),
            (gap, x) -> named_struct(
                'room', gap.room - least(x.n, floor(gap.room / x.size)) * x.size,
                'over', if(x.n > floor(gap.room / x.size), x.size, gap.over),
                'taken', if(gap.room < x.size, gap.taken, concat(gap.taken, array(named_struct('size', x.size, 'n', least(x.n, floor(gap.room / x.size))))))),
            gap -> if(gap.over > 0 AND gap.over < 2 * gap.room, concat(gap.taken, array(named_struct('size', gap.over, 'n', 1L))), gap.taken))
    """
    wanted = staged(sizes.select("rank", F.explode(F.expr(chosen)).alias("x")).groupBy("rank", "x.size").agg(F.sum("x.n").alias("wanted")))
    able = others.join(wanted, ["rank", "size"])
    # Counted in two steps, so that a common size isn't sorted in one task.
    cells = able.groupBy("rank", "size", "cell").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("rank", "size").orderBy("cell")) - F.col("n")
    turn = F.row_number().over(Window.partitionBy("rank", "size", "cell").orderBy("key", "row"))
    drawn = able.join(cells.select("rank", "size", "cell", before.alias("before")), ["rank", "size", "cell"]).withColumn("turn", F.col("before") + turn)
    start = F.expr("filled + pmod(xxhash64(key), greatest(1L, cast(missing AS bigint)))")
    return drawn.where("turn <= wanted").select("row", start.alias("start"))


def plan_mix(documents: DataFrame, shards: int | None = None, seed: int = 17) -> DataFrame:
    """What the mix takes of each document.

    Returns per document ``key`` (of its id and text), ``doc_id``, ``size`` in words, the ``source_size`` and
    ``target`` of its source, and ``copies``, an array of the ``shard`` and ``place`` of each copy taken, empty for
    documents left out.  Only whole documents are taken.  All copies but the last round are whole passes over a
    source; the last draws documents in pseudo-random order up to the first that doesn't fit, and fills what is missing
    with others, the longest that fit first, until none fits.  One more is drawn if that comes nearer to the target.  Where
    the last round takes more than half of the source, the documents that it leaves out are drawn instead.  There are ``shards`` output shards, or as many as the session has shuffle partitions, rounded up
    to a power of two.  NULL texts have no words; NULL sources form one source.  The same input gives the same mix.
    """
    sizes = staged(documents.select(
        row_key("doc_id", "text").alias("key"), "doc_id", F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("name"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("cell", F.expr(f"shiftrightunsigned(xxhash64({seed}L, key), {64 - CELLS_BITS})")).withColumn("row", F.monotonically_increasing_id()))

    targets = source_targets(sizes).withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    targets = targets.withColumn("last", F.col("target") - F.col("passes") * F.col("source_size"))
    # The smaller part of the last round is drawn, be it taken or left out, so that many documents remain to fill it with.
    targets = targets.withColumn("leaves", 2 * F.col("last") > F.col("source_size"))
    targets = targets.withColumn("part", F.when(F.col("leaves"), F.col("source_size") - F.col("last")).otherwise(F.col("last")))
    # Running totals in two steps, so that a large source isn't sorted in one task.
    cells = sizes.groupBy(*SOURCE, "cell").agg(F.sum("size").alias("words"))
    earlier = F.coalesce(F.sum("words").over(Window.partitionBy(*SOURCE).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cells = cells.select(*SOURCE, "cell", earlier.alias("before")).join(targets, SOURCE)
    inside = Window.partitionBy(*SOURCE, "cell").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = staged(
        sizes.join(cells, [*SOURCE, "cell"]).withColumn("end", F.col("before") + F.sum("size").over(inside))
        .withColumn("fits", (F.col("end") <= F.col("part")) & (F.col("size") > 0))
    )

    added = _gap_fillers(placed)
    levels = ceil(log2(shards or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    block_words = max(1, (sizes.agg(F.sum("size")).first()[0] or 0) // (SHARD_BLOCKS << levels))
    drawn = F.col("fits") | F.col("start").isNotNull()
    copies = placed.join(added, "row", "left").withColumn("n", F.when(F.col("size") > 0, F.col("passes") + (drawn != F.col("leaves")).cast("int")).otherwise(0))
    start = "i * source_size + CASE WHEN i < passes THEN end - size WHEN leaves THEN greatest(0L, end - size - cast(part AS bigint)) ELSE coalesce(start, end - size) END"
    taken = staged(copies.select(
        "row", "key", "doc_id", "size", "source_size", "target", "rank",
        F.expr(f"transform(if(n > 0, sequence(0L, n - 1), cast(array() AS array<bigint>)), i -> ({start}) div {block_words})").alias("blocks"),
    ))

    blocks = taken.select("rank", F.explode("blocks").alias("block")).groupBy("rank").agg((F.max("block") + 1).alias("blocks"))
    dealt_blocks = _shards_of_blocks(blocks, levels, seed)
    each = taken.select("row", F.posexplode("blocks").alias("copy", "block"), "rank", "key")
    dealt = each.join(dealt_blocks, ["rank", "block"]).groupBy("row").agg(F.collect_list(F.struct("shard", F.xxhash64(F.lit(seed), "key", "copy").alias("place"))).alias("copies"))
    empty = F.expr("cast(array() AS array<struct<shard: bigint, place: bigint>>)")
    return taken.join(dealt, "row", "left").select("key", "doc_id", "size", "source_size", "target", F.coalesce("copies", empty).alias("copies"))


def mix_documents(documents: DataFrame, shards: int | None = None, seed: int = 17) -> DataFrame:
    """The mixed documents with all their columns, once for each copy taken, shuffled within their shards."""
    copies = plan_mix(documents, shards, seed).select("key", F.explode("copies").alias("copy")).groupBy("key").agg(F.collect_list("copy").alias("copies"))
    # Columns travel as one value, so their names can't clash with those used here.
    whole = documents.select(row_key("doc_id", "text").alias("key"), F.struct(*(F.col(f"`{x}`") for x in documents.columns)).alias("document"))
    rows = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))  # copies of repeated rows are planned together
    dealt = whole.withColumn("same", rows).where("same = 1").join(copies, "key").select("document", F.explode("copies").alias("copy"))
    return dealt.repartition("copy.shard").sortWithinPartitions("copy.shard", "copy.place").select("document.*")
