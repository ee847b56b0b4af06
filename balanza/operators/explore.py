"""Profiles, drill-downs and lookups over the ledger and the dimensions.

Everything here is a single aggregation or a filter plus broadcast lookups;
none of it brings rows to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balanza.functions.numbers import parse_decimal_comma
from balanza.functions.periods import period_label
from balanza.sources.tables import bounded_broadcast


def stack(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of frames with the same columns (matched by name)."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to stack")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def period_snapshot(df: DataFrame, p: int | None = None) -> DataFrame:
    """Rows of period ``p``, or of the greatest period present when ``p`` is None.

    The greatest period is a one-row aggregate joined back (broadcast), so
    the frame is read in one plan and nothing comes to the driver.
    """
    if p is not None:
        return df.filter(F.col("periodo") == F.lit(int(p)))
    latest = df.agg(F.max("periodo").alias("_latest"))
    return df.join(F.broadcast(latest), F.col("periodo") == F.col("_latest"), "left_semi")


def period_stats(ledger: DataFrame) -> DataFrame:
    """Rows and distinct filing companies per stored period, with its month-name label."""
    return (
        ledger.groupBy("periodo")
        .agg(F.count(F.lit(1)).alias("filas"), F.countDistinct("cod_cia").alias("companias"))
        .select("periodo", "filas", "companias", period_label("periodo").alias("etiqueta"))
        .orderBy(F.col("periodo").desc())
    )


def ledger_profile(ledger: DataFrame) -> DataFrame:
    """One row: size, period range and distinct periods, companies and sub-lines.

    The three distinct counts are exact; Spark plans them as one expand plus
    two aggregation stages, so the ledger is read once.
    """
    return ledger.agg(
        F.count(F.lit(1)).alias("filas"),
        F.min("periodo").cast("int").alias("first_period"),
        F.max("periodo").cast("int").alias("last_period"),
        F.countDistinct("periodo").alias("periods"),
        F.countDistinct("cod_cia").alias("companies"),
        F.countDistinct("cod_subramo").alias("sublines"),
    )


def latest_periods(ledger: DataFrame, n: int) -> DataFrame:
    """The ``n`` greatest distinct periods, position 1 for the greatest.

    Distinct periods are few (four a year), so the ranking window over them
    is tiny even though it has no partition key.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    periods = ledger.select("periodo").distinct()
    ranked = periods.select(
        "periodo", F.row_number().over(Window.orderBy(F.col("periodo").desc())).cast("int").alias("position")
    )
    return ranked.filter(F.col("position") <= n)


def account_drilldown(
    ledger: DataFrame,
    accounts: DataFrame,
    lines: DataFrame,
    company: str,
    lo: int | None = None,
    hi: int | None = None,
    concept: str = "primas_emitidas",
) -> DataFrame:
    """Ledger rows of one company within ``[lo, hi]`` whose account feeds ``concept``.

    Each row carries the account's sign for the concept and ``valor =
    importe * signo``; repeated ledger rows stay repeated.  The rows are not
    sorted: one company may hold a large share of the ledger, and a viewer
    sorts the page it shows.
    """
    rows = ledger.filter(F.col("cod_cia") == F.lit(company))
    if lo is not None:
        rows = rows.filter(F.col("periodo") >= F.lit(int(lo)))
    if hi is not None:
        rows = rows.filter(F.col("periodo") <= F.lit(int(hi)))
    signs = accounts.filter(F.col("concepto") == F.lit(concept)).select("cod_cuenta", "signo")
    names = lines.select("cod_subramo", "subramo_denominacion")
    out = rows.join(bounded_broadcast(signs), "cod_cuenta", "inner").join(
        bounded_broadcast(names), "cod_subramo", "left"
    )
    return out.select(
        "periodo", "cod_subramo", "subramo_denominacion", "cod_cuenta", "importe",
        F.col("signo").cast("int").alias("signo"),
        (F.col("importe") * F.col("signo")).cast("bigint").alias("valor"),
    )


def drilldown_summary(detail: DataFrame) -> DataFrame:
    """Total ``valor`` per period of a drill-down."""
    return detail.groupBy("periodo").agg(F.sum("valor").cast("bigint").alias("total")).orderBy("periodo")


def _as_code(term: str) -> int | None:
    """The integer that a search term spells, if it is one and fits a stored code."""
    text = term.strip()
    return int(text) if re.fullmatch(r"[+-]?[0-9]{1,18}", text) else None


def search_catalog(companies: DataFrame, term: str) -> DataFrame:
    """Companies whose short name contains ``term`` (any case) or whose code equals it.

    Matching is on the stored text: no trimming and no Unicode
    normalisation.  An empty term matches every company with a name.
    """
    term = "" if term is None else str(term)
    by_name = F.lower(F.col("nombre_corto")).contains(F.lit(term.lower()))
    cond = by_name
    number = _as_code(term)
    if number is not None:
        cond = cond | (F.col("cod_cia") == F.lit(number))
    return companies.filter(F.coalesce(cond, F.lit(False)))


def search_text(df: DataFrame, term: str, columns: Sequence[str], code: str | None = None) -> DataFrame:
    """Rows where any of ``columns`` contains ``term`` ignoring case, or whose ``code`` equals it as an integer."""
    term = "" if term is None else str(term)
    cond = None
    for c in columns:
        hit = F.lower(F.col(c).cast("string")).contains(F.lit(term.lower()))
        cond = hit if cond is None else cond | hit
    number = _as_code(term)
    if code is not None and number is not None:
        cond = cond | (F.col(code) == F.lit(number))
    return df.filter(F.coalesce(cond, F.lit(False)))


def table_profile(df: DataFrame, key: Sequence[str] = ("cod_cia", "cod_subramo")) -> DataFrame:
    """Rows, first and last period, and distinct periods and distinct values of each ``key`` column."""
    return df.agg(
        F.count(F.lit(1)).alias("filas"),
        F.min("periodo").cast("int").alias("first_period"),
        F.max("periodo").cast("int").alias("last_period"),
        F.countDistinct("periodo").alias("periods"),
        *[F.countDistinct(k).alias(f"distinct_{k}") for k in key],
    )


def distinct_values(dim: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sorted distinct trimmed, non-blank values of several text columns, as ``(field, value)``."""
    stacked = dim.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.trim(F.col(c)).alias("value")) for c in columns]))
        .alias("kv")
    ).select("kv.field", "kv.value")
    return stacked.filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct().orderBy("field", "value")


def cpi_monthly(raw: DataFrame) -> DataFrame:
    """Monthly index with its decimal comma parsed; a value that does not parse is NULL."""
    return raw.select(F.col("periodo").cast("int").alias("periodo"), parse_decimal_comma("indice_ipc").alias("indice_ipc"))


def cpi_quarterly(monthly: DataFrame) -> DataFrame:
    """The closing month of each quarter, keyed like filing periods (``YYYYMM`` -> ``YYYYPP``)."""
    month = F.col("periodo") % 100
    return monthly.filter(month.isin(3, 6, 9, 12)).select(
        (F.floor(F.col("periodo") / 100) * 100 + month / 3).cast("int").alias("periodo"), "indice_ipc"
    )
