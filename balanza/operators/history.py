"""Six-year quarterly histories: lenient rebasing and quarter-only values.

The history rebases **every** concept of **every** period of a December
closer, counting a missing source period as 0, then keeps rows with
non-zero written premiums inside the window and de-cumulates the
fiscal-year-to-date values into quarter-only ones.

Both steps are window functions over the same partitioning (the row's key
without the period), ordered by a dense quarter index ``t``:

* the source values ``X(t - k)`` come from ``first`` of the row's array of
  concept values over the range frame ``[t - k, t - k]``, which reads the
  right quarter even when the key skips one (a plain ``lag`` would not); one
  array per offset keeps the plan at four window values for any number of
  concepts, and the formulas combine whole arrays with ``zip_with``;
* the previous quarter of the output comes from ``lag`` checked against
  ``t - 1``.

The input is already aggregated to one row per key and period, so each
window partition holds at most one row per stored quarter, however skewed
the ledger is.  Spark shuffles once by key and reuses that partitioning for
the second window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balanza.config import DECEMBER_CLOSERS
from balanza.functions.periods import period_index, period_quarter


def window_bounds(max_period: int) -> tuple[int, int]:
    """``((Y - 6) * 100 + 2, max_period)``: the six-year window ending at ``max_period``."""
    y = int(max_period) // 100
    return (y - 6) * 100 + 2, int(max_period)


def source_bounds(max_period: int) -> tuple[int, int]:
    """Periods the window's rebasing reads: from the June a year before the window starts."""
    lo, hi = window_bounds(max_period)
    return lo - 100, hi


def rebase_lenient(
    base: DataFrame,
    keys: Sequence[str],
    concepts: Sequence[str],
    closers: Sequence[str] = DECEMBER_CLOSERS,
) -> DataFrame:
    """Rebase every concept of the December closers' rows to a July start.

    For a row at ``(y, q)``: ``X + X(y-1, 4) - X(y-1, 2)`` when ``q`` is 1 or
    2, ``X - X(y, 2)`` when ``q`` is 3 or 4, a missing period counting as 0.
    Rows of other companies are unchanged.  ``keys`` excludes ``periodo``.
    """
    rows = base.withColumn("_t", period_index("periodo")).withColumn("_q", period_quarter("periodo"))
    rows = rows.withColumn("_v", F.array(*[F.col(c).cast("bigint") for c in concepts]))
    w = Window.partitionBy(*keys).orderBy("_t")
    # One window value per offset carries every concept at once: the key's
    # array of values k quarters earlier, or NULL when that quarter is absent.
    shifted = rows.select("*", *[F.first("_v").over(w.rangeBetween(-k, -k)).alias(f"_v{k}") for k in (1, 2, 3, 4)])

    zeros = F.array_repeat(F.lit(0).cast("bigint"), len(concepts))

    def at(k: int) -> Column:
        return F.coalesce(F.col(f"_v{k}"), zeros)

    def plus(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: x + y)

    def minus(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: x - y)

    v, q = F.col("_v"), F.col("_q")
    rebased = (
        F.when(q == 1, minus(plus(v, at(1)), at(3)))
        .when(q == 2, minus(plus(v, at(2)), at(4)))
        .when(q == 3, minus(v, at(1)))
        .otherwise(minus(v, at(2)))
    )
    final = F.when(F.col("cod_cia").isin(list(closers)), rebased).otherwise(v)
    others = [c for c in base.columns if c not in set(concepts)]
    return shifted.select(*others, final.alias("_r")).select(
        *others, *[F.element_at("_r", i + 1).alias(c) for i, c in enumerate(concepts)]
    )


def decumulate(df: DataFrame, keys: Sequence[str], concepts: Sequence[str]) -> DataFrame:
    """Add ``<concept>_current``: the value minus the previous quarter's row of the same key.

    September (the first fiscal quarter), and any row whose previous quarter
    is not present, keeps its full value.
    """
    rows = df.withColumn("_t", period_index("periodo")).withColumn(
        "_v", F.array(*[F.col(c).cast("bigint") for c in concepts])
    )
    w = Window.partitionBy(*keys).orderBy("_t")
    prev = rows.select("*", F.lag("_t").over(w).alias("_pt"), F.lag("_v").over(w).alias("_pv"))
    adjacent = (F.col("_pt") == F.col("_t") - 1) & (period_quarter("periodo") != 3)
    quarter_only = F.when(adjacent, F.zip_with("_v", "_pv", lambda x, y: x - y)).otherwise(F.col("_v"))
    return prev.select(*df.columns, quarter_only.alias("_c")).select(
        *df.columns, *[F.element_at("_c", i + 1).alias(f"{c}_current") for i, c in enumerate(concepts)]
    )


def rebased_window(
    base: DataFrame,
    keys: Sequence[str],
    concepts: Sequence[str],
    max_period: int,
    closers: Sequence[str] = DECEMBER_CLOSERS,
) -> DataFrame:
    """Rebase, drop zero written premiums and cut to the window."""
    lo, hi = window_bounds(max_period)
    rebased = rebase_lenient(base, keys, concepts, closers)
    return rebased.filter((F.col("primas_emitidas") != 0) & F.col("periodo").between(lo, hi))


def history(
    base: DataFrame,
    keys: Sequence[str],
    concepts: Sequence[str],
    max_period: int,
    closers: Sequence[str] = DECEMBER_CLOSERS,
) -> DataFrame:
    """The rows of the window with their quarter-only values."""
    return decumulate(rebased_window(base, keys, concepts, max_period, closers), keys, concepts)


def trailing_year(rows: DataFrame, keys: Sequence[str], flows: Sequence[str]) -> DataFrame:
    """Restate fiscal-year-to-date ``flows`` of a July year as sums over the twelve months to each quarter.

    June holds the whole year.  Any other quarter adds what the last June had beyond the same quarter a year earlier; a
    key without a row counts as 0 there.  ``completo`` says whether the company has rows, under any key, at all of these.
    ``rows`` has one row per company, ``keys`` and quarter.
    """
    q = period_quarter("periodo")
    rows = rows.withColumn("_t", period_index("periodo")).withColumn("_june", F.when(q == 3, 1).when(q == 4, 2).when(q == 1, 3))
    filed = rows.withColumn("_filed", F.collect_set("_t").over(Window.partitionBy("cod_cia")))
    w = Window.partitionBy("cod_cia", *keys).orderBy("_t")

    def earlier(flow: str, k: int) -> Column:
        return F.coalesce(F.first(flow).over(w.rangeBetween(-k, -k)), F.lit(0))

    def year(flow: str) -> Column:
        june = F.when(F.col("_june") == 1, earlier(flow, 1)).when(F.col("_june") == 2, earlier(flow, 2)).otherwise(earlier(flow, 3))
        return F.when(F.col("_june").isNull(), F.col(flow)).otherwise(F.col(flow) + june - earlier(flow, 4))

    whole = F.array_contains("_filed", F.col("_t") - F.col("_june")) & F.array_contains("_filed", F.col("_t") - 4)
    return filed.select("periodo", "cod_cia", *keys, *[year(c).alias(c) for c in flows], (F.col("_june").isNull() | whole).alias("completo"))


def quarterly_share(history_rows: DataFrame) -> DataFrame:
    """Quarter-only written premiums per company and period, with the market share of each period."""
    per_company = history_rows.groupBy("periodo", "cod_cia").agg(
        F.sum("primas_emitidas_current").cast("bigint").alias("primas_trimestre")
    )
    total = F.sum("primas_trimestre").over(Window.partitionBy("periodo"))
    share = F.when(total != 0, F.col("primas_trimestre").cast("double") * 100.0 / total.cast("double"))
    return per_company.select("periodo", "cod_cia", "primas_trimestre", share.alias("share"))
