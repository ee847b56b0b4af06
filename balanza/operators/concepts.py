"""From ledger accounts to business concepts.

A concept is the signed sum of the ledger amounts of the accounts that feed
it.  The signed account map is tiny next to the ledger, so it is pivoted into
one row per account with one signed coefficient per concept and broadcast to
the ledger scan: every concept of every row is computed in a single
map-side pass, and one partial-then-final hash aggregation groups the result.
No ledger row is duplicated by the join, even when an account feeds several
concepts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balanza.config import COMPANY_CONCEPTS, LINE_CONCEPTS, MAP_REPORTS
from balanza.sources.tables import bounded_broadcast

SUBLINE_KEYS = ("cod_cia", "periodo", "cod_subramo")


def normalize_account_map(raw: DataFrame, reports: Sequence[str] = MAP_REPORTS) -> DataFrame:
    """The stored form of the raw signed account map.

    ``reporte`` is lower-cased and trimmed, ``referencia`` only lower-cased (a
    trailing space survives, as in the source file), ``codigo_completo``
    becomes ``cod_cuenta`` and ``orden`` becomes ``seq``.  Only the listed
    reports are kept; repeated accounts within a definition are kept too.
    """
    return (
        raw.select(
            F.trim(F.lower(F.col("reporte"))).alias("reporte"),
            F.lower(F.col("referencia")).alias("referencia"),
            F.col("codigo_completo").cast("string").alias("cod_cuenta"),
            F.col("signo").cast("int").alias("signo"),
            F.col("orden").cast("bigint").alias("seq"),
        )
        .filter(F.col("reporte").isin(list(reports)))
    )


def append_concepts(existing: DataFrame, new: DataFrame) -> DataFrame:
    """The catalogue with ``new`` definitions appended, numbered on from the greatest existing id.

    ``new`` must carry ``reporte``, ``referencia``, ``concepto`` and
    ``es_subramo``; ids follow the order of ``reporte, referencia, concepto``.
    The offset is one scalar aggregate over the catalogue.
    """
    required = ("reporte", "referencia", "concepto", "es_subramo")
    missing = [c for c in required if c not in new.columns]
    if missing:
        raise ValueError(f"new concepts lack columns {missing}")
    top = existing.agg(F.max("id")).first()[0] or 0
    order = Window.orderBy("reporte", "referencia", "concepto")
    added = new.select(
        (F.lit(int(top)) + F.row_number().over(order)).cast("int").alias("id"),
        F.col("reporte").cast("string"), F.col("referencia").cast("string"), F.col("concepto").cast("string"),
        F.col("es_subramo").cast("boolean"),
    )
    return existing.select("id", *required).unionByName(added)


def concept_accounts(account_map: DataFrame, concepts: DataFrame) -> DataFrame:
    """One row per (concepto, cod_cuenta) with its sign and sub-line flag.

    ``account_map`` is the normalised map.  When an account is listed more
    than once for a concept, the line with the greatest ``seq`` (the later
    line of the file) decides the sign.
    """
    joined = concepts.select("reporte", "referencia", "concepto", "es_subramo").join(
        account_map, ["reporte", "referencia"], "inner"
    )
    return joined.groupBy("concepto", "cod_cuenta").agg(
        F.max_by("signo", "seq").cast("int").alias("signo"),
        F.max_by("es_subramo", "seq").alias("es_subramo"),
    )


def concept_weights(
    accounts: DataFrame, columns: Sequence[tuple[str, str]], by_subline: bool
) -> DataFrame:
    """Pivot concept accounts into ``cod_cuenta`` plus one signed coefficient per concept.

    ``columns`` pairs a catalogue concept name with its output column.
    ``accounts`` is the output of :func:`concept_accounts`, or any frame of
    ``(concepto, cod_cuenta, signo, es_subramo)`` that may still list an
    account several times for a concept with a ``seq``; then the line with
    the greatest ``seq`` decides, resolved inside this one aggregation.
    """
    names = [c for c, _ in columns]
    chosen = accounts.filter((F.col("es_subramo") == F.lit(by_subline)) & F.col("concepto").isin(names))
    has_seq = "seq" in chosen.columns

    def weight(name: str) -> Column:
        # One SQL expression per concept keeps plan building to one call each.
        mine = f"concepto = {sql_string(name)}"
        if has_seq:
            sign = f"max_by(CASE WHEN {mine} THEN signo END, CASE WHEN {mine} THEN seq END)"
        else:
            sign = f"max(CASE WHEN {mine} THEN signo END)"
        return F.expr(f"CAST(coalesce({sign}, 0) AS BIGINT)")

    return chosen.groupBy("cod_cuenta").agg(*[weight(name).alias(f"w_{out}") for name, out in columns])


def sql_string(value: str) -> str:
    """``value`` as a SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def mapped_accounts(account_map: DataFrame, concepts: DataFrame) -> DataFrame:
    """Concept definitions joined to the normalised map, one row per map line (repeats and ``seq`` kept)."""
    return concepts.select("reporte", "referencia", "concepto", "es_subramo").join(
        account_map, ["reporte", "referencia"], "inner"
    )


def signed_sums(columns: Sequence[str]) -> list[Column]:
    """Aggregates of ``importe * w_<column>``; 0 for a group with no mapped row."""
    return [F.expr(f"CAST(coalesce(sum(importe * `w_{c}`), 0) AS BIGINT)").alias(c) for c in columns]


def with_weights(ledger: DataFrame, weights: DataFrame) -> DataFrame:
    return ledger.join(bounded_broadcast(weights), "cod_cuenta", "left")


def concepts_by_subline(
    ledger: DataFrame, accounts: DataFrame, columns: Sequence[tuple[str, str]] = LINE_CONCEPTS
) -> DataFrame:
    """``base_subramos``: line concepts per company, period and sub-line.

    Rows without a sub-line are dropped.  A group whose accounts feed no
    concept still yields a row of zeros, since presence decides later
    rebasing.
    """
    weights = concept_weights(accounts, columns, by_subline=True)
    rows = ledger.filter(
        F.col("cod_cia").isNotNull() & F.col("periodo").isNotNull() & F.col("cod_subramo").isNotNull()
    )
    return with_weights(rows, weights).groupBy(*SUBLINE_KEYS).agg(*signed_sums([c for _, c in columns]))


def concepts_by_line(
    ledger: DataFrame,
    accounts: DataFrame,
    lines: DataFrame,
    columns: Sequence[tuple[str, str]] = LINE_CONCEPTS,
) -> DataFrame:
    """``base_ramos``: line concepts per company, period and line name.

    Sub-lines missing from the line dimension are dropped.  Both lookups are
    broadcast, so the ledger is shuffled once, already partially aggregated.
    """
    weights = concept_weights(accounts, columns, by_subline=True)
    line_of = lines.select("cod_subramo", "ramo_denominacion").filter(F.col("ramo_denominacion").isNotNull())
    rows = ledger.filter(F.col("cod_cia").isNotNull() & F.col("periodo").isNotNull())
    rows = with_weights(rows, weights).join(bounded_broadcast(line_of), "cod_subramo", "inner")
    return rows.groupBy("cod_cia", "periodo", "ramo_denominacion").agg(*signed_sums([c for _, c in columns]))


def roll_up_lines(by_subline: DataFrame, lines: DataFrame) -> DataFrame:
    """``base_ramos`` from ``base_subramos``: the same rows as :func:`concepts_by_line`, without reading the ledger again."""
    line_of = lines.select("cod_subramo", "ramo_denominacion").filter(F.col("ramo_denominacion").isNotNull())
    concepts = [c for c in by_subline.columns if c not in SUBLINE_KEYS]
    rows = by_subline.join(bounded_broadcast(line_of), "cod_subramo")
    return rows.groupBy("cod_cia", "periodo", "ramo_denominacion").agg(*[F.sum(c).alias(c) for c in concepts])


def concepts_by_company(
    ledger: DataFrame,
    accounts: DataFrame,
    p: int,
    columns: Sequence[str] = COMPANY_CONCEPTS,
) -> DataFrame:
    """``base_otros_conceptos``: company concepts of every company filing at ``p``.

    All rows of the period count, whatever their sub-line; nothing is rebased.
    """
    weights = concept_weights(accounts, [(c, c) for c in columns], by_subline=False)
    rows = ledger.filter((F.col("periodo") == F.lit(p)) & F.col("cod_cia").isNotNull())
    return (
        with_weights(rows, weights)
        .groupBy("cod_cia")
        .agg(*signed_sums(columns))
        .select("cod_cia", F.lit(p).cast("int").alias("periodo"), *columns)
    )


def company_concepts_by_period(
    ledger: DataFrame, accounts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Company concepts per (periodo, cod_cia) for every period of ``ledger``."""
    weights = concept_weights(accounts, [(c, c) for c in columns], by_subline=False)
    rows = ledger.filter(F.col("cod_cia").isNotNull() & F.col("periodo").isNotNull())
    return with_weights(rows, weights).groupBy("periodo", "cod_cia").agg(*signed_sums(columns))


def catalogue_concepts(concepts: DataFrame, by_subline: bool) -> list[str]:
    """Sorted distinct concept names of one kind; the list is a handful of names."""
    rows = (
        concepts.filter(F.col("es_subramo") == F.lit(by_subline))
        .select("concepto")
        .distinct()
        .orderBy("concepto")
        .collect()
    )
    return [r[0] for r in rows]


def catalogue_order(concepts: DataFrame, by_subline: bool) -> list[str]:
    """Distinct concept names of one kind: those of the base tables in their order, then others by catalogue id.

    The catalogue is a small fixed list of definitions, read back whole in
    one pass; the names become the columns of the history datasets.
    """
    rows = concepts.select("id", "concepto", "es_subramo").collect()
    first_id: dict[str, int] = {}
    for r in rows:
        if r["es_subramo"] == by_subline and r["concepto"] is not None:
            first_id[r["concepto"]] = min(first_id.get(r["concepto"], r["id"]), r["id"])
    known = {name: place for place, (name, _) in enumerate(LINE_CONCEPTS)} if by_subline else {}
    return sorted(first_id, key=lambda name: (known.get(name, len(known)), first_id[name], name))


def latest_period(ledger: DataFrame) -> int | None:
    """The greatest stored period (a single value read back to the driver)."""
    return ledger.agg(F.max("periodo")).first()[0]
