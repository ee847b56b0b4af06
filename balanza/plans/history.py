"""Six-year history datasets and the coverage check that guards rebasing.

The histories read the ledger once, restricted (by partition filter) to
the periods the window and its rebasing need, and aggregate every
catalogued concept in one pass through the broadcast account weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balanza.config import DECEMBER_CLOSERS
from balanza.functions.periods import fiscal_quarter, period_date
from balanza.operators import concepts as C
from balanza.operators import fiscal
from balanza.operators import history as H
from balanza.operators.dimensions import with_company_keep_code
from balanza.operators.explore import cpi_monthly, cpi_quarterly, stack
from balanza.plans import base as B
from balanza.plans.base import accounts_of, resolve_period
from balanza.sources import folders
from balanza.sources.staging import staged
from balanza.sources.tables import Tables, bounded_broadcast


def _line_base(t: Tables, max_period: int, concepts: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Line concepts per company, period and ``keys`` of the sub-line dimension, over the periods rebasing reads."""
    lo, hi = H.source_bounds(max_period)
    weights = C.concept_weights(accounts_of(t), [(c, c) for c in concepts], by_subline=True)
    rows = t.ledger.filter(F.col("periodo").between(lo, hi) & F.col("cod_subramo").isNotNull())
    dim = t.sub_lines.select("cod_subramo", *[k for k in keys if k != "cod_subramo"])
    for k in keys:
        dim = dim.filter(F.col(k).isNotNull())
    joined = C.with_weights(rows, weights).join(bounded_broadcast(dim), "cod_subramo", "inner")
    return joined.groupBy("periodo", "cod_cia", *keys).agg(*C.signed_sums(concepts))


def _finish(rows: DataFrame, t: Tables) -> DataFrame:
    return with_company_keep_code(rows, t.insurers)


SUBLINE_KEYS = ("cod_subramo", "subramo_nombre_corto", "ramo_nombre_corto", "ramo_tipo")


def _subline_history(t: Tables, m: int, concepts: Sequence[str]) -> DataFrame:
    """Rebased, windowed and de-cumulated concepts per company and sub-line, before company attributes."""
    keys = list(SUBLINE_KEYS)
    return H.history(_line_base(t, m, concepts, keys), ["cod_cia", *keys], concepts, m)


def history_by_subline(spark: SparkSession, root: str, max_period: int | None = None) -> DataFrame:
    """``subramos_historico``: every sub-line concept per company and sub-line, rebased to July, with quarter-only values."""
    t = Tables(spark, root)
    m = resolve_period(t, max_period)
    concepts = C.catalogue_order(t.report_concepts, by_subline=True)
    keys = list(SUBLINE_KEYS)
    rows = _subline_history(t, m, concepts)
    rows = rows.withColumn("fiscal_quarter", fiscal_quarter("periodo")).withColumn("period_date", period_date("periodo"))
    out = _finish(rows, t)
    return out.select(
        "periodo", "cod_cia", *keys, *concepts, *[f"{c}_current" for c in concepts],
        "fiscal_quarter", "period_date", "nombre_corto", "tipo_cia",
    )


def history_by_line(spark: SparkSession, root: str, max_period: int | None = None) -> DataFrame:
    """``ramos_historico``: every sub-line concept per company and line, rebased to July, with quarter-only values."""
    t = Tables(spark, root)
    m = resolve_period(t, max_period)
    concepts = C.catalogue_order(t.report_concepts, by_subline=True)
    lo, hi = H.source_bounds(m)
    weights = C.concept_weights(accounts_of(t), [(c, c) for c in concepts], by_subline=True)
    rows = t.ledger.filter(F.col("periodo").between(lo, hi) & F.col("cod_subramo").isNotNull())
    dim = t.sub_lines.select("cod_subramo", "ramo_denominacion", "ramo_tipo").filter(
        F.col("ramo_denominacion").isNotNull() & F.col("ramo_tipo").isNotNull()
    )
    keys = ["ramo_denominacion", "ramo_tipo"]
    base = (
        C.with_weights(rows, weights).join(bounded_broadcast(dim), "cod_subramo", "inner")
        .groupBy("periodo", "cod_cia", *keys).agg(*C.signed_sums(concepts))
    )
    out = _finish(H.history(base, ["cod_cia", *keys], concepts, m), t)
    return out.select(
        "periodo", "cod_cia", *keys, *concepts, *[f"{c}_current" for c in concepts], "nombre_corto", "tipo_cia"
    )


def history_by_company(spark: SparkSession, root: str, max_period: int | None = None) -> DataFrame:
    """``otros_conceptos_historico``: company concepts per company and window period, not rebased."""
    t = Tables(spark, root)
    m = resolve_period(t, max_period)
    lo, hi = H.window_bounds(m)
    concepts = C.catalogue_order(t.report_concepts, by_subline=False)
    rows = C.company_concepts_by_period(t.ledger.filter(F.col("periodo").between(lo, hi)), accounts_of(t), concepts)
    rows = rows.withColumn("fiscal_quarter", fiscal_quarter("periodo")).withColumn("period_date", period_date("periodo"))
    out = _finish(rows, t)
    return out.select("periodo", "cod_cia", *concepts, "fiscal_quarter", "period_date", "nombre_corto", "tipo_cia")


def company_quarterly_premiums(spark: SparkSession, root: str, max_period: int | None = None) -> DataFrame:
    """Quarter-only written premiums per company over the six-year history, with market share per quarter.

    Only written premiums are carried through the history's rebasing and
    de-cumulation; the other concepts and the company attributes are not
    planned.
    """
    t = Tables(spark, root)
    m = resolve_period(t, max_period)
    return H.quarterly_share(_subline_history(t, m, ["primas_emitidas"]))


def _premiums_by(t: Tables, m: int, keys: Sequence[str], totals: Sequence[str]) -> DataFrame:
    """Rebased written premiums of the history per period and ``totals``, summed over its other ``keys``."""
    rows = H.rebased_window(_line_base(t, m, ["primas_emitidas"], keys), ["cod_cia", *keys], ["primas_emitidas"], m)
    return rows.groupBy("periodo", *totals).agg(F.sum("primas_emitidas").cast("bigint").alias("primas_emitidas"))


def real_premium_growth(spark: SparkSession, root: str, max_period: int | None = None) -> DataFrame:
    """Year-over-year growth of written premiums per sub-line, as filed and in constant prices, over the history.

    Amounts in constant prices are in pesos of the history's last quarter.  They, and the growth in them, are NULL
    where the price index lacks a quarter that they need.  In the first year there is no growth; a sub-line that only
    has no row a year earlier grew from 0, which counts as no growth.
    """
    t = Tables(spark, root)
    m = resolve_period(t, max_period)
    sums = _premiums_by(t, m, SUBLINE_KEYS, ["cod_subramo"])
    year_later = (F.col("periodo") + 100).alias("periodo")
    before = sums.select(year_later, "cod_subramo", F.col("primas_emitidas").alias("before"))
    compared = sums.select(year_later).distinct().withColumn("compared", F.lit(True))
    index = cpi_quarterly(cpi_monthly(t.cpi_monthly))
    last = F.lit(index.where(F.col("periodo") == m).agg(F.max("indice_ipc")).first()[0]).cast("double")
    rows = (
        sums.join(before, ["periodo", "cod_subramo"], "left").join(compared, "periodo", "left")
        .join(bounded_broadcast(index.select("periodo", F.col("indice_ipc").alias("now"))), "periodo", "left")
        .join(bounded_broadcast(index.select(year_later, F.col("indice_ipc").alias("then"))), "periodo", "left")
    )
    prior = F.when(F.col("compared"), F.coalesce("before", F.lit(0)))
    constant = F.try_divide(F.col("primas_emitidas") * last, F.col("now"))
    constant_prior = F.try_divide(F.col("primas_anterior") * last, F.col("then"))

    def change(now: Column, then: Column) -> Column:
        grew = (F.try_divide(now.cast("double"), then) - 1) * 100
        return F.when(F.col("primas_anterior") > 0, grew).when(F.col("primas_anterior").isNotNull(), F.lit(0.0))

    priced = last.isNotNull() & F.col("now").isNotNull() & F.col("then").isNotNull()
    return rows.withColumn("primas_anterior", prior).select(
        "periodo", "cod_subramo", "primas_emitidas", "primas_anterior", constant.alias("primas_constantes"),
        change(F.col("primas_emitidas"), F.col("primas_anterior")).alias("variacion"),
        F.when(priced, change(constant, constant_prior)).alias("variacion_real"),
    )


def line_share_shift(spark: SparkSession, root: str, max_period: int | None = None) -> DataFrame:
    """Each company's share of a line's written premiums against the same quarter a year earlier, over the history.

    Companies that entered or left have a share of 0 where they have no row, so the changes of a line add up to 0.
    """
    t = Tables(spark, root)
    m = resolve_period(t, max_period)
    sums = staged(_premiums_by(t, m, ["ramo_denominacion", "ramo_tipo"], ["ramo_denominacion", "cod_cia"]))
    total = F.sum("primas_emitidas").over(Window.partitionBy("periodo", "ramo_denominacion"))
    share = F.try_divide(F.col("primas_emitidas") * F.lit(100.0), total)
    shares = sums.select("periodo", "ramo_denominacion", "cod_cia", share.alias("cuota"), F.lit(True).alias("filed"))
    periods = sums.select("periodo").distinct()
    compared = periods.join(periods.select((F.col("periodo") + 100).alias("periodo")), "periodo", "left_semi")
    before = shares.select(
        (F.col("periodo") + 100).alias("periodo"), "ramo_denominacion", "cod_cia", F.col("cuota").alias("cuota_anterior"), F.col("filed").alias("filed_before")
    )
    both = shares.join(before, ["periodo", "ramo_denominacion", "cod_cia"], "full").join(F.broadcast(compared), "periodo", "left_semi")
    now, then = F.when(F.col("filed"), F.col("cuota")).otherwise(0.0), F.when(F.col("filed_before"), F.col("cuota_anterior")).otherwise(0.0)
    rows = with_company_keep_code(both.select("periodo", "ramo_denominacion", "cod_cia", now.alias("cuota"), then.alias("cuota_anterior")), t.insurers)
    return rows.select(
        "periodo", "ramo_denominacion", "cod_cia", "nombre_corto", "cuota", "cuota_anterior", (F.col("cuota") - F.col("cuota_anterior")).alias("cambio")
    )


def trailing_year_results(spark: SparkSession, root: str, max_period: int | None = None) -> DataFrame:
    """Technical result of each company and line over the last twelve months, for every quarter of the history.

    The first three quarters after the history's first June have no twelve months inside it and are left out.
    ``completo`` is false where the company lacks a quarter that its twelve months are made of.
    """
    t = Tables(spark, root)
    m = resolve_period(t, max_period)
    lines, flows = ["ramo_denominacion", "ramo_tipo"], ["primas_devengadas", "siniestros_devengados", "gastos_devengados"]
    concepts = ["primas_emitidas", *flows]
    rows = H.rebased_window(_line_base(t, m, concepts, lines), ["cod_cia", *lines], concepts, m)
    sums = rows.groupBy("periodo", "cod_cia", "ramo_denominacion").agg(*[F.sum(c).cast("bigint").alias(c) for c in flows])
    june = H.window_bounds(m)[0]
    years = H.trailing_year(sums, ["ramo_denominacion"], flows).filter(~F.col("periodo").isin(june + 1, june + 2, june + 99))
    premiums, claims, costs = map(F.col, flows)

    def percent(amount: Column) -> Column:
        return F.try_divide(amount * F.lit(100.0), premiums)

    result = premiums - claims - costs
    return years.select(
        "periodo", "cod_cia", "ramo_denominacion", "primas_devengadas", claims.alias("siniestros"), costs.alias("gastos"), result.alias("resultado"),
        percent(claims).alias("pct_stros"), percent(costs).alias("pct_gastos"), percent(result).alias("pct_result"), "completo",
    )


def rebase_history_check(spark: SparkSession, root: str, max_period: int | None = None) -> DataFrame:
    """Where the history's lenient rebasing and the strict premium tables disagree, for every quarter of the history.

    ``tabla`` names the grain: ``subramos``, ``ramos`` or ``cias``.  Keys that only one side has are no disagreement.
    The ledger is read once: both sides start from the same stored sums per company, quarter and sub-line.
    """
    t = Tables(spark, root)
    m = resolve_period(t, max_period)
    lo, hi = H.window_bounds(m)
    # Strict rebasing also needs the prior year's formula, which reaches back two years before the window.
    rows = B.premium_rows_by_subline(t).filter(F.col("periodo").between(lo - 200, hi))
    base = staged(rows.groupBy("cod_cia", "periodo", "cod_subramo").agg(F.sum("primas_emitidas").alias("primas_emitidas")))

    def with_keys(keys: Sequence[str]) -> DataFrame:
        dim = t.sub_lines.select("cod_subramo", *[k for k in keys if k != "cod_subramo"]).dropna(subset=list(keys))
        return base.join(bounded_broadcast(dim), "cod_subramo").groupBy("cod_cia", "periodo", *keys).agg(F.sum("primas_emitidas").alias("primas_emitidas"))

    def lenient(keys: Sequence[str], by: Sequence[str]) -> DataFrame:
        kept = H.rebased_window(with_keys(keys), ["cod_cia", *keys], ["primas_emitidas"], m)
        return kept.groupBy("periodo", *by).agg(F.sum("primas_emitidas").alias("historia"))

    def strict(rows: DataFrame, by: Sequence[str]) -> DataFrame:
        return fiscal.corrected_by_period(rows, by, lo, hi)

    line_keys = ["ramo_denominacion", "ramo_tipo"]
    tables = [
        ("subramos", lenient(SUBLINE_KEYS, ["cod_cia", "cod_subramo"]), strict(base, ["cod_cia", "cod_subramo"])),
        ("ramos", lenient(line_keys, ["cod_cia", "ramo_denominacion"]), strict(with_keys(["ramo_denominacion"]), ["cod_cia", "ramo_denominacion"])),
        ("cias", lenient(SUBLINE_KEYS, ["cod_cia"]), strict(base, ["cod_cia"])),
    ]
    found = []
    for name, history, corrected in tables:
        keys = [c for c in history.columns if c != "historia"]
        clave = F.col(keys[2]) if len(keys) > 2 else F.lit(None).cast("string")
        both = history.join(corrected.withColumnRenamed("primas_emitidas", "corregida"), keys)
        found.append(both.filter("historia <> corregida").select(
            F.lit(name).alias("tabla"), "periodo", "cod_cia", clave.alias("clave"), "historia", "corregida", (F.col("historia") - F.col("corregida")).alias("diferencia")
        ))
    return stack(found)


HISTORY_DATASETS = ("subramos_historico", "ramos_historico", "otros_conceptos_historico")


def export_history(spark: SparkSession, root: str, target: str, max_period: int | None = None) -> DataFrame:
    """Write the three history datasets for ``max_period`` under ``target``, partitioned by period.

    All three are written in full and counted elsewhere first; only then do they replace those under ``target``.  The
    export fails unless all have rows.  Returns one row per dataset with the rows written.
    """
    t = Tables(spark, root)
    m = resolve_period(t, max_period)
    frames = {
        "subramos_historico": history_by_subline(spark, root, m),
        "ramos_historico": history_by_line(spark, root, m),
        "otros_conceptos_historico": history_by_company(spark, root, m),
    }
    staging = f"{target.rstrip('/')}_new_{uuid4().hex[:8]}"
    counts = []
    for name, df in frames.items():
        df.write.partitionBy("periodo").parquet(f"{staging}/{name}")
        n = spark.read.schema(df.schema).parquet(f"{staging}/{name}").count()
        if n == 0:
            raise RuntimeError(f"history dataset {name} for {m} was written without rows")
        counts.append((name, m, n))
    folders.replace(spark, staging, target.rstrip("/"))
    return spark.createDataFrame(counts, "dataset string, max_period int, rows bigint")


def check_history_coverage(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Pairs (table, source period, December closer) that the rebasing of ``p`` needs and the bases lack.

    Empty output means every December closer has base rows in every source
    period.  Presence is read from the ledger rows that form each base.
    """
    t = Tables(spark, root)
    p = resolve_period(t, p)
    sources = [s for s, _, _ in fiscal.rebase_terms(p)]
    expected = spark.createDataFrame(
        [(s, c) for s in sources for c in DECEMBER_CLOSERS], "periodo int, cod_cia string"
    )
    needed = t.ledger.filter(
        F.col("periodo").isin(sources) & F.col("cod_cia").isin(list(DECEMBER_CLOSERS)) & F.col("cod_subramo").isNotNull()
    ).select("periodo", "cod_cia", "cod_subramo")
    lines = t.sub_lines.select("cod_subramo").filter(F.col("ramo_denominacion").isNotNull())
    in_subline = needed.select("periodo", "cod_cia").distinct()
    in_line = needed.join(bounded_broadcast(lines), "cod_subramo", "inner").select("periodo", "cod_cia").distinct()
    missing_subline = expected.join(in_subline, ["periodo", "cod_cia"], "left_anti").select(
        F.lit("base_subramos").alias("table_name"), "periodo", "cod_cia"
    )
    missing_line = expected.join(in_line, ["periodo", "cod_cia"], "left_anti").select(
        F.lit("base_ramos").alias("table_name"), "periodo", "cod_cia"
    )
    return missing_subline.unionByName(missing_line)


# DuckDB statements of the histories ending at the latest stored period.
# They are stated for the concept catalogue as shipped (its sixteen line
# concepts and twelve company concepts, in catalogue order) and written as
# self-joins at the source periods rather than windows.

CATALOGUE_LINE_CONCEPTS = (
    "primas_emitidas", "primas_devengadas", "siniestros_devengados", "gastos_devengados", "primas_cedidas",
    "gs_prod_comisiones", "gs_prod_otros", "gs_exp_sueldos", "gs_exp_ret_sindicos", "gs_exp_honorarios",
    "gs_exp_impuestos", "gs_exp_publicidad", "gs_exp_otros", "gs_reaseg_act_prod", "gs_a_c_reaseg",
    "recupero_siniestros",
)
CATALOGUE_COMPANY_CONCEPTS = (
    "resultado_tecnico", "resultado_financiero", "resultado_operaciones", "impuesto_ganancias",
    "deudas_con_asegurados", "deudas_con_asegurados_ac_reaseguros", "disponibilidades", "inmuebles_inversion",
    "inmuebles_uso_propio", "inversiones", "patrimonio_neto", "reservas_tecnicas",
)

_CLOSERS_SQL = ", ".join(f"'{c}'" for c in DECEMBER_CLOSERS)


def _sums_sql(concepts) -> str:
    return ",\n  ".join(
        f"CAST(coalesce(sum(v.val) FILTER (WHERE v.concepto = '{c}'), 0) AS BIGINT) AS {c}" for c in concepts
    )


def _history_sql(keys: list[str], rows_sql: str, attrs: list[str], calendar: bool) -> str:
    concepts = CATALOGUE_LINE_CONCEPTS

    def on(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{k} = {b}.{k}" for k in ["cod_cia", *keys])

    rebased = ",\n    ".join(
        f"CAST(CASE WHEN k.cod_cia IN ({_CLOSERS_SQL}) THEN CASE WHEN k.periodo % 100 <= 2 "
        f"THEN k.{c} + coalesce(a.{c}, 0) - coalesce(b.{c}, 0) ELSE k.{c} - coalesce(b2.{c}, 0) END "
        f"ELSE k.{c} END AS BIGINT) AS {c}"
        for c in concepts
    )
    current = ",\n  ".join(
        f"CAST(CASE WHEN w.periodo % 100 <> 3 AND pv.periodo IS NOT NULL THEN w.{c} - pv.{c} ELSE w.{c} END AS BIGINT)"
        f" AS {c}_current"
        for c in concepts
    )
    key_cols = ", ".join(f"w.{k}" for k in keys + attrs)
    calendar_cols = (
        "'Q' || CAST(CASE w.periodo % 100 WHEN 3 THEN 1 WHEN 4 THEN 2 WHEN 1 THEN 3 ELSE 4 END AS VARCHAR)"
        " AS fiscal_quarter, make_date(w.periodo // 100, (w.periodo % 100) * 3, 1) AS period_date, "
        if calendar else ""
    )
    return f"""
WITH acc AS ({B.CONCEPT_ACCOUNTS_SQL}),
m AS (SELECT max(periodo) AS m, max(periodo) // 100 AS y FROM ledger_entries),
l AS ({rows_sql}),
g AS (SELECT DISTINCT cod_cia, periodo, {', '.join(keys + attrs)} FROM l),
v AS (
  SELECT l.cod_cia, l.periodo, {', '.join('l.' + k for k in keys)}, a.concepto, l.importe * a.signo AS val
  FROM l JOIN acc a ON a.cod_cuenta = l.cod_cuenta AND a.es_subramo
),
x AS (
  SELECT g.cod_cia, g.periodo, {', '.join('g.' + k for k in keys + attrs)},
  {_sums_sql(concepts)}
  FROM g LEFT JOIN v ON {on('g', 'v')} AND g.periodo = v.periodo
  GROUP BY ALL
),
r AS (
  SELECT k.cod_cia, k.periodo, {', '.join('k.' + k for k in keys + attrs)},
    {rebased}
  FROM x k
  LEFT JOIN x a ON {on('a', 'k')} AND a.periodo = (k.periodo // 100 - 1) * 100 + 4
  LEFT JOIN x b ON {on('b', 'k')} AND b.periodo = (k.periodo // 100 - 1) * 100 + 2
  LEFT JOIN x b2 ON {on('b2', 'k')} AND b2.periodo = (k.periodo // 100) * 100 + 2
),
w AS (SELECT r.* FROM r, m WHERE r.primas_emitidas <> 0 AND r.periodo BETWEEN (m.y - 6) * 100 + 2 AND m.m)
SELECT w.periodo, w.cod_cia, {key_cols}, {', '.join('w.' + c for c in concepts)},
  {current},
  {calendar_cols}i.nombre_corto, i.tipo_cia
FROM w
LEFT JOIN w pv ON {on('pv', 'w')}
  AND pv.periodo = CASE WHEN w.periodo % 100 = 1 THEN (w.periodo // 100 - 1) * 100 + 4 ELSE w.periodo - 1 END
LEFT JOIN insurers i ON i.cod_cia = TRY_CAST(w.cod_cia AS BIGINT)
"""


HISTORY_BY_SUBLINE_SQL = _history_sql(
    ["cod_subramo"],
    "SELECT e.*, s.subramo_nombre_corto, s.ramo_nombre_corto, s.ramo_tipo FROM ledger_entries e "
    "JOIN sub_lines s ON s.cod_subramo = e.cod_subramo WHERE s.subramo_nombre_corto IS NOT NULL "
    "AND s.ramo_nombre_corto IS NOT NULL AND s.ramo_tipo IS NOT NULL",
    ["subramo_nombre_corto", "ramo_nombre_corto", "ramo_tipo"],
    calendar=True,
)

HISTORY_BY_LINE_SQL = _history_sql(
    ["ramo_denominacion", "ramo_tipo"],
    "SELECT e.*, s.ramo_denominacion, s.ramo_tipo FROM ledger_entries e "
    "JOIN sub_lines s ON s.cod_subramo = e.cod_subramo WHERE s.ramo_denominacion IS NOT NULL AND s.ramo_tipo IS NOT NULL",
    [],
    calendar=False,
)

HISTORY_BY_COMPANY_SQL = f"""
WITH acc AS ({B.CONCEPT_ACCOUNTS_SQL}),
m AS (SELECT max(periodo) AS m, max(periodo) // 100 AS y FROM ledger_entries),
l AS (SELECT e.* FROM ledger_entries e, m WHERE e.periodo BETWEEN (m.y - 6) * 100 + 2 AND m.m),
g AS (SELECT DISTINCT cod_cia, periodo FROM l),
v AS (SELECT l.cod_cia, l.periodo, a.concepto, l.importe * a.signo AS val
      FROM l JOIN acc a ON a.cod_cuenta = l.cod_cuenta AND NOT a.es_subramo),
x AS (
  SELECT g.periodo, g.cod_cia,
  {_sums_sql(CATALOGUE_COMPANY_CONCEPTS)}
  FROM g LEFT JOIN v ON g.cod_cia = v.cod_cia AND g.periodo = v.periodo GROUP BY ALL
)
SELECT x.*,
  'Q' || CAST(CASE x.periodo % 100 WHEN 3 THEN 1 WHEN 4 THEN 2 WHEN 1 THEN 3 ELSE 4 END AS VARCHAR) AS fiscal_quarter,
  make_date(x.periodo // 100, (x.periodo % 100) * 3, 1) AS period_date, i.nombre_corto, i.tipo_cia
FROM x LEFT JOIN insurers i ON i.cod_cia = TRY_CAST(x.cod_cia AS BIGINT)
"""

COMPANY_QUARTERLY_PREMIUMS_SQL = f"""
WITH h AS (
  SELECT periodo, cod_cia, CAST(sum(primas_emitidas_current) AS BIGINT) AS primas_trimestre
  FROM ({HISTORY_BY_SUBLINE_SQL}) GROUP BY periodo, cod_cia
)
SELECT h.periodo, h.cod_cia, h.primas_trimestre,
  CASE WHEN t.total <> 0 THEN CAST(h.primas_trimestre AS DOUBLE) * 100.0 / CAST(t.total AS DOUBLE) END AS share
FROM h JOIN (SELECT periodo, sum(primas_trimestre) AS total FROM h GROUP BY periodo) t ON t.periodo = h.periodo
"""

CHECK_HISTORY_COVERAGE_SQL = f"""
WITH rp AS (
  SELECT source_periodo AS periodo FROM ({B.REQUIRED_PERIODS_SQL}) WHERE periodo = {B.LATEST_PERIOD_SQL}
),
e AS (SELECT rp.periodo, c.cod_cia FROM rp, (VALUES {', '.join(f"('{c}')" for c in DECEMBER_CLOSERS)}) c(cod_cia))
SELECT 'base_subramos' AS table_name, e.periodo, e.cod_cia FROM e
WHERE NOT EXISTS (SELECT 1 FROM ledger_entries l WHERE l.periodo = e.periodo AND l.cod_cia = e.cod_cia
                  AND l.cod_subramo IS NOT NULL)
UNION ALL
SELECT 'base_ramos', e.periodo, e.cod_cia FROM e
WHERE NOT EXISTS (SELECT 1 FROM ledger_entries l JOIN sub_lines s ON s.cod_subramo = l.cod_subramo
                  WHERE l.periodo = e.periodo AND l.cod_cia = e.cod_cia)
"""

_TWELVE_MONTHS_SQL = ", ".join(f"h.{c} + CASE WHEN h.periodo % 100 = 2 THEN 0 ELSE coalesce(j.{c}, 0) - coalesce(b.{c}, 0) END AS {a}" for c, a in (
    ("primas_devengadas", "p"), ("siniestros_devengados", "s"), ("gastos_devengados", "g")))

TRAILING_YEAR_RESULTS_SQL = f"""
WITH h AS (
  SELECT periodo, cod_cia, ramo_denominacion, sum(primas_devengadas) AS primas_devengadas, sum(siniestros_devengados) AS siniestros_devengados,
         sum(gastos_devengados) AS gastos_devengados, (periodo - CASE WHEN periodo % 100 = 1 THEN 100 ELSE 0 END) // 100 * 100 + 2 AS june
  FROM ({HISTORY_BY_LINE_SQL}) GROUP BY ALL
),
c AS (SELECT DISTINCT cod_cia, periodo FROM h),
y AS (
  SELECT h.periodo, h.cod_cia, h.ramo_denominacion, {_TWELVE_MONTHS_SQL},
         (h.cod_cia, h.june) IN (SELECT (cod_cia, periodo) FROM c) AND (h.periodo % 100 = 2 OR (h.cod_cia, h.periodo - 100) IN (SELECT (cod_cia, periodo) FROM c)) AS completo
  FROM h LEFT JOIN h j ON j.periodo = h.june AND j.cod_cia = h.cod_cia AND j.ramo_denominacion = h.ramo_denominacion
  LEFT JOIN h b ON b.periodo = h.periodo - 100 AND b.cod_cia = h.cod_cia AND b.ramo_denominacion = h.ramo_denominacion
)
SELECT periodo, cod_cia, ramo_denominacion, p, s, g, p - s - g, s * 100.0 / nullif(p, 0), g * 100.0 / nullif(p, 0), (p - s - g) * 100.0 / nullif(p, 0), completo
FROM y, (SELECT {B.LATEST_PERIOD_SQL} // 100 AS m) WHERE periodo NOT IN ((m - 6) * 100 + 3, (m - 6) * 100 + 4, (m - 5) * 100 + 1)
"""

_INDEX_SQL = """
SELECT periodo // 100 * 100 + periodo % 100 // 3 AS periodo, TRY_CAST(replace(indice_ipc, ',', '.') AS DOUBLE) AS i
FROM cpi_monthly WHERE periodo % 100 IN (3, 6, 9, 12)
"""

REAL_PREMIUM_GROWTH_SQL = f"""
WITH h AS (SELECT periodo, cod_subramo, CAST(sum(primas_emitidas) AS BIGINT) AS v FROM ({HISTORY_BY_SUBLINE_SQL}) GROUP BY ALL),
ix AS ({_INDEX_SQL}),
r AS (
  SELECT h.periodo, h.cod_subramo, h.v, CASE WHEN h.periodo - 100 IN (SELECT periodo FROM h) THEN coalesce(b.v, 0) END AS prior,
         (SELECT i FROM ix WHERE periodo = {B.LATEST_PERIOD_SQL}) AS im, x.i, y.i AS iy
  FROM h LEFT JOIN h b ON b.periodo = h.periodo - 100 AND b.cod_subramo = h.cod_subramo
  LEFT JOIN ix x ON x.periodo = h.periodo LEFT JOIN ix y ON y.periodo = h.periodo - 100
)
SELECT periodo, cod_subramo, v AS primas_emitidas, prior AS primas_anterior, v * im / i AS primas_constantes,
  CASE WHEN prior > 0 THEN (v / prior - 1) * 100 WHEN prior IS NOT NULL THEN 0 END AS variacion,
  CASE WHEN im * i * iy IS NULL OR prior IS NULL THEN NULL WHEN prior > 0 THEN ((v / i) / (prior / iy) - 1) * 100 ELSE 0 END AS variacion_real
FROM r
"""

LINE_SHARE_SHIFT_SQL = f"""
WITH h AS (
  SELECT periodo, ramo_denominacion, cod_cia, sum(primas_emitidas) AS v FROM ({HISTORY_BY_LINE_SQL}) GROUP BY ALL
),
s AS (SELECT periodo, ramo_denominacion, cod_cia, v * 100.0 / nullif(sum(v) OVER (PARTITION BY periodo, ramo_denominacion), 0) AS s FROM h),
k AS (
  SELECT periodo, ramo_denominacion, cod_cia FROM s UNION SELECT periodo + 100, ramo_denominacion, cod_cia FROM s
),
r AS (
  SELECT k.*, CASE WHEN a.periodo IS NULL THEN 0 ELSE a.s END AS cuota, CASE WHEN b.periodo IS NULL THEN 0 ELSE b.s END AS cuota_anterior
  FROM k LEFT JOIN s a USING (periodo, ramo_denominacion, cod_cia)
  LEFT JOIN s b ON b.periodo = k.periodo - 100 AND b.ramo_denominacion = k.ramo_denominacion AND b.cod_cia = k.cod_cia
  WHERE k.periodo IN (SELECT periodo FROM h) AND k.periodo - 100 IN (SELECT periodo FROM h)
)
SELECT r.periodo, r.ramo_denominacion, r.cod_cia, i.nombre_corto, CAST(cuota AS DOUBLE), CAST(cuota_anterior AS DOUBLE), CAST(cuota - cuota_anterior AS DOUBLE)
FROM r LEFT JOIN insurers i ON i.cod_cia = TRY_CAST(r.cod_cia AS BIGINT)
"""
