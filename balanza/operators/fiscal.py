"""Fiscal-year alignment of flows.

Flows are fiscal-year-to-date.  Most companies start their year in July;
December closers start in January, so their quarter ``(y, q)`` is restated
from July before any comparison:

* ``q`` = 1 or 2: ``R(y, q) = X(y, q) + X(y-1, 4) - X(y-1, 2)``
* ``q`` = 3 or 4: ``R(y, q) = X(y, q) - X(y, 2)``

The prior-year figure is ``R(y-1, q)``.  Strict rebasing keeps a key only if
it is present in every source period either formula uses; a June closer is
kept when it is present in the period or a year before.

Rather than joining the base to itself once per source period, every
corrected table is one aggregation: each row carries its period's weight in
the current and prior formulas (a literal CASE, since the handful of source
periods follows from ``p`` by arithmetic) and a presence bit, and a single
``groupBy(keys)`` sums the weighted amounts and ORs the bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balanza.config import DECEMBER_CLOSERS
from balanza.functions.periods import period_quarter, period_year


def _formula_terms(y: int, q: int) -> list[tuple[int, int]]:
    if q in (1, 2):
        return [(y * 100 + q, 1), ((y - 1) * 100 + 4, 1), ((y - 1) * 100 + 2, -1)]
    return [(y * 100 + q, 1), (y * 100 + 2, -1)]


def rebase_terms(p: int) -> list[tuple[int, int, int]]:
    """``(source_periodo, weight_current, weight_prior)`` for period ``p``, by source."""
    y, q = divmod(int(p), 100)
    if q not in (1, 2, 3, 4):
        raise ValueError(f"not a quarter period: {p}")
    weights: dict[int, list[int]] = {}
    for source, w in _formula_terms(y, q):
        weights.setdefault(source, [0, 0])[0] += w
    for source, w in _formula_terms(y - 1, q):
        weights.setdefault(source, [0, 0])[1] += w
    return sorted((s, wc, wp) for s, (wc, wp) in weights.items())


def required_periods(periods: DataFrame) -> DataFrame:
    """Source periods and weights of the rebasing formulas for each ``periodo``.

    ``periods`` holds a ``periodo`` column; repeats are collapsed.  The terms
    are generated per row with array expressions, so any number of periods is
    expanded in parallel.
    """
    p = F.col("periodo")
    y, q = period_year(p), period_quarter(p)

    def term(src: Column, wc: int, wp: int) -> Column:
        return F.struct(src.cast("int").alias("source_periodo"), F.lit(wc).alias("wc"), F.lit(wp).alias("wp"))

    early = F.array(
        term(p, 1, 0), term((y - 1) * 100 + 4, 1, 0), term((y - 1) * 100 + 2, -1, 0),
        term(p - 100, 0, 1), term((y - 2) * 100 + 4, 0, 1), term((y - 2) * 100 + 2, 0, -1),
    )
    late = F.array(
        term(p, 1, 0), term(y * 100 + 2, -1, 0),
        term(p - 100, 0, 1), term((y - 1) * 100 + 2, 0, -1),
    )
    return (
        periods.select(p.cast("int").alias("periodo"))
        .filter(period_quarter("periodo").between(1, 4))
        .distinct()
        .select("periodo", F.explode(F.when(q <= 2, early).otherwise(late)).alias("t"))
        .groupBy("periodo", F.col("t.source_periodo").alias("source_periodo"))
        .agg(
            F.sum("t.wc").cast("int").alias("weight_current"),
            F.sum("t.wp").cast("int").alias("weight_prior"),
        )
    )


def required_periods_of(spark: SparkSession, p: int) -> DataFrame:
    """``required_periods`` for one period."""
    return required_periods(spark.range(1).select(F.lit(int(p)).alias("periodo")))


def _case(column: str, mapping: Sequence[tuple[int, int]]) -> Column:
    expr = None
    for key, value in mapping:
        cond = F.col(column) == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)


def corrected_premiums(
    rows: DataFrame,
    keys: Sequence[str],
    p: int,
    value: str = "primas_emitidas",
    closers: Sequence[str] = DECEMBER_CLOSERS,
) -> DataFrame:
    """Current and prior-year written premiums per key, December closers rebased.

    ``rows`` holds ``keys``, ``periodo`` and ``value``; it may be raw ledger
    rows or an already aggregated base table, since both the sums and the
    presence of a key in a period are the same either way.  ``keys`` must
    include ``cod_cia``.  Rows whose current value is 0 are dropped.
    """
    terms = rebase_terms(p)
    sources = [s for s, _, _ in terms]
    bit_of = [(s, 1 << i) for i, s in enumerate(sources)]
    full_mask = (1 << len(sources)) - 1
    june_mask = sum(b for s, b in bit_of if s in (p, p - 100))
    v = F.coalesce(F.col(value).cast("bigint"), F.lit(0))
    agg = (
        rows.filter(F.col("periodo").isin(sources))
        .groupBy(*keys)
        .agg(
            F.sum(F.when(F.col("periodo") == p, v).otherwise(F.lit(0))).alias("_cur_june"),
            F.sum(F.when(F.col("periodo") == p - 100, v).otherwise(F.lit(0))).alias("_pri_june"),
            F.sum(v * _case("periodo", [(s, wc) for s, wc, _ in terms])).alias("_cur_dec"),
            F.sum(v * _case("periodo", [(s, wp) for s, _, wp in terms])).alias("_pri_dec"),
            F.bit_or(_case("periodo", bit_of)).alias("_seen"),
        )
    )
    closer = F.col("cod_cia").isin(list(closers))
    current = F.when(closer, F.col("_cur_dec")).otherwise(F.col("_cur_june"))
    prior = F.when(closer, F.col("_pri_dec")).otherwise(F.col("_pri_june"))
    keep = F.when(closer, F.col("_seen") == full_mask).otherwise((F.col("_seen").bitwiseAND(june_mask)) != 0)
    return (
        agg.filter(keep)
        .select(
            *keys,
            current.cast("bigint").alias("primas_emitidas"),
            prior.cast("bigint").alias("primas_emitidas_anterior"),
            F.lit(int(p)).cast("int").alias("periodo"),
        )
        .filter(F.col("primas_emitidas") != 0)
    )


def premiums_without_history(
    rows: DataFrame, keys: Sequence[str], p: int, value: str = "primas_emitidas", closers: Sequence[str] = DECEMBER_CLOSERS
) -> DataFrame:
    """Amounts at ``p`` of the December closers' keys that strict rebasing drops because a source period lacks them."""
    sources = [s for s, _, _ in rebase_terms(p)]
    own = rows.filter(F.col("periodo").isin(sources) & F.col("cod_cia").isin(list(closers)))
    sums = own.groupBy(*keys).agg(
        F.sum(F.when(F.col("periodo") == p, F.col(value))).alias(value), F.size(F.collect_set("periodo")).alias("_seen")
    )
    return sums.filter((F.col("_seen") < len(sources)) & F.col(value).isNotNull()).select(*keys, value)


def corrected_by_period(
    rows: DataFrame,
    keys: Sequence[str],
    lo: int,
    hi: int,
    value: str = "primas_emitidas",
    closers: Sequence[str] = DECEMBER_CLOSERS,
) -> DataFrame:
    """Current premiums as :func:`corrected_premiums` gives them, for every period of ``rows`` from ``lo`` to ``hi`` at once.

    A December closer's amount is sent to each period whose formulas read it.  A key is complete at a period when as
    many sources arrive as its formulas name.
    """
    amounts = rows.groupBy("periodo", *keys).agg(F.sum(value).alias("_x"))
    periods = amounts.select("periodo").distinct().filter(F.col("periodo").between(lo, hi))
    terms = required_periods(periods).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("periodo")))
    closer = F.col("cod_cia").isin(list(closers))
    sent = amounts.filter(closer).withColumnRenamed("periodo", "source_periodo").join(F.broadcast(terms), "source_periodo")
    rebased = sent.groupBy("periodo", *keys).agg(
        F.sum(F.col("_x") * F.col("weight_current")).alias("_x"), (F.count(F.lit(1)) == F.first("_n")).alias("_complete")
    ).filter("_complete")
    as_filed = amounts.filter(~closer & F.col("periodo").between(lo, hi))
    both = as_filed.unionByName(rebased.drop("_complete")).filter(F.col("_x") != 0)
    return both.select("periodo", *keys, F.col("_x").cast("bigint").alias(value))


def rebase_audit(
    rows: DataFrame,
    keys: Sequence[str],
    p: int,
    value: str = "primas_emitidas",
    closers: Sequence[str] = DECEMBER_CLOSERS,
) -> DataFrame:
    """Side-by-side audit of December-closer rebasing at ``p``.

    One row for every key a December closer has in any period: the value at
    each source period (``importe_<YYYYPP>``, missing as 0), the rebased
    current and prior values, and the formula used.  No key is dropped for a
    missing period and no zero filter applies.
    """
    terms = rebase_terms(p)
    y, q = divmod(int(p), 100)
    v = F.coalesce(F.col(value).cast("bigint"), F.lit(0))
    per_source = [
        F.sum(F.when(F.col("periodo") == s, v).otherwise(F.lit(0))).cast("bigint").alias(f"importe_{s}")
        for s, _, _ in terms
    ]
    agg = rows.filter(F.col("cod_cia").isin(list(closers))).groupBy(*keys).agg(*per_source)
    current = sum((F.col(f"importe_{s}") * wc for s, wc, _ in terms if wc), F.lit(0))
    prior = sum((F.col(f"importe_{s}") * wp for s, _, wp in terms if wp), F.lit(0))

    def text(yy: int) -> str:
        parts = _formula_terms(yy, q)
        out = f"X({parts[0][0]})"
        for s, w in parts[1:]:
            out += f" {'+' if w > 0 else '-'} X({s})"
        return out

    return agg.select(
        F.lit(int(p)).cast("int").alias("periodo_procesado"),
        F.lit(q).cast("int").alias("trimestre"),
        F.lit("especial").alias("tipo_cia"),
        *keys,
        *[f"importe_{s}" for s, _, _ in terms],
        current.cast("bigint").alias("calculo_actual"),
        prior.cast("bigint").alias("calculo_anterior"),
        F.lit(f"actual = {text(y)}; anterior = {text(y - 1)}").alias("formula"),
    )
