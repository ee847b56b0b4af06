"""Ledger profiles, drill-downs, dimension loads and load previews, read from a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the tables
and returns a lazy DataFrame; nothing is written.  The jobs that write
(append, restate, delete) are in ``balanza.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balanza.config import DECEMBER_CLOSERS, MAP_REPORTS
from balanza.functions.periods import parse_period
from balanza.operators import concepts as C
from balanza.operators import explore as E
from balanza.operators import maintenance as M
from balanza.plans import base as B
from balanza.plans.base import accounts_of, resolve_period
from balanza.sources import extracts as X
from balanza.sources.tables import Tables


def period_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct filing companies per stored period, newest first, with a month-name label."""
    return E.period_stats(Tables(spark, root).ledger)


def ledger_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row: ledger size, period range and distinct periods, companies and sub-lines."""
    return E.ledger_profile(Tables(spark, root).ledger)


def latest_periods(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The newest ``n`` distinct stored periods (the dashboard shows five)."""
    return E.latest_periods(Tables(spark, root).ledger, n)


def account_drilldown(
    spark: SparkSession,
    root: str,
    company: str = DECEMBER_CLOSERS[0],
    lo: int | None = None,
    hi: int | None = None,
    concept: str = "primas_emitidas",
) -> DataFrame:
    """Ledger lines behind ``concept`` for one company over ``[lo, hi]`` (open bounds when omitted)."""
    t = Tables(spark, root)
    accounts = C.concept_accounts(C.normalize_account_map(t.account_map), t.report_concepts)
    return E.account_drilldown(t.ledger, accounts, t.sub_lines, company, lo, hi, concept)


def drilldown_summary(
    spark: SparkSession,
    root: str,
    company: str = DECEMBER_CLOSERS[0],
    lo: int | None = None,
    hi: int | None = None,
    concept: str = "primas_emitidas",
) -> DataFrame:
    """Per-period total of the drill-down."""
    return E.drilldown_summary(account_drilldown(spark, root, company, lo, hi, concept))


def base_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the sub-line concept base: rows, period range, and distinct periods, companies and sub-lines.

    This is the summary a period build reports after writing the base.
    """
    t = Tables(spark, root)
    return E.table_profile(C.concepts_by_subline(t.ledger, accounts_of(t)), ("cod_cia", "cod_subramo"))


def period_labels(spark: SparkSession, root: str) -> DataFrame:
    """Calendar labels of every stored period: month name, fiscal quarter, first day and the workbook span title."""
    from balanza.functions.periods import fiscal_quarter, fiscal_span_label, period_date, period_label

    periods = Tables(spark, root).ledger.select("periodo").distinct()
    return periods.select(
        "periodo", period_label("periodo").alias("etiqueta"), fiscal_quarter("periodo").alias("fiscal_quarter"),
        period_date("periodo").alias("period_date"), fiscal_span_label("periodo").alias("titulo"),
    )


def search_catalog(spark: SparkSession, root: str, term: str = "") -> DataFrame:
    """Companies by code or by a case-insensitive part of their short name."""
    return E.search_catalog(Tables(spark, root).insurers, term)


def company_classifications(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trimmed legal forms and activity types of the company dimension."""
    return E.distinct_values(Tables(spark, root).insurers, ["descripcion_juridica", "tipo_actividad_ssn"])


def load_cpi_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The monthly consumer price index with its decimal commas parsed."""
    return E.cpi_monthly(Tables(spark, root).cpi_monthly)


def cpi_quarterly(spark: SparkSession, root: str) -> DataFrame:
    """The index at each quarter's closing month, keyed like filing periods."""
    return E.cpi_quarterly(load_cpi_monthly(spark, root))


def load_companies(spark: SparkSession, root: str) -> DataFrame:
    """The company list as the stored dimension holds it: six typed columns, values unchanged."""
    return Tables(spark, root).insurers


def load_lines(spark: SparkSession, root: str) -> DataFrame:
    """The sub-line to line dimension, every column read as text."""
    return Tables(spark, root).sub_lines


def load_account_map(spark: SparkSession, root: str) -> DataFrame:
    """The signed account map normalised, restricted to the fourteen reports the concepts use."""
    return C.normalize_account_map(Tables(spark, root).account_map, MAP_REPORTS)


def concept_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).report_concepts


def search_concepts(spark: SparkSession, root: str, term: str = "") -> DataFrame:
    """Concept definitions whose report, reference or concept name contains ``term`` (any case), or whose id equals it."""
    return E.search_text(Tables(spark, root).report_concepts, term, ["reporte", "referencia", "concepto"], code="id")


def store_account_map(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Append the normalised account map to the stored one at ``target``; returns the stored map."""
    load_account_map(spark, root).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def _latest_extract_period(t: Tables) -> int:
    return int(t.balance_extract.agg(F.max(parse_period("periodo"))).first()[0])


def _latest_restatable_period(t: Tables) -> int:
    """The greatest extract period that the ledger already stores."""
    extract_periods = t.balance_extract.select(parse_period("periodo").alias("periodo")).distinct()
    stored = extract_periods.join(t.ledger.select("periodo").distinct(), "periodo", "left_semi")
    return int(stored.agg(F.max("periodo")).first()[0])


def load_period_extract(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Cleaned extract rows of ``p`` (default: its newest quarter), empty when ``p`` is already stored."""
    t = Tables(spark, root)
    p = _latest_extract_period(t) if p is None else p
    return M.new_period_rows(t.balance_extract, t.ledger, p)


def load_supplement(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Supplement rows of ``p`` (default: its newest period) rounded to whole pesos; fails when none remain."""
    t = Tables(spark, root)
    raw = t.supplement_entries
    p = int(raw.agg(F.max(F.col("periodo").cast("int"))).first()[0]) if p is None else p
    rows = X.clean_supplement(raw, p)
    if rows.limit(1).count() == 0:
        raise ValueError(f"the supplement holds no non-zero rows for {p}")
    return rows


def check_ledger_schema(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of the raw extract: missing columns, no rows, unparseable values."""
    return X.check_ledger_schema(Tables(spark, root).balance_extract)


def roster_diff(spark: SparkSession, root: str, p: int | None = None, s: int | None = None) -> DataFrame:
    """Companies new in the extract of ``p`` against stored period ``s``, and those missing from it.

    ``p`` defaults to the extract's newest quarter and ``s`` to the greatest
    stored period before ``p``.
    """
    t = Tables(spark, root)
    p = _latest_extract_period(t) if p is None else p
    if s is None:
        s = int(t.ledger.filter(F.col("periodo") < F.lit(int(p))).agg(F.max("periodo")).first()[0])
    return M.roster_diff(t.balance_extract, t.ledger, t.insurers, p, s)


def reload_preview(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Per company, presence and rows in the stored period ``p`` and in its cleaned replacement.

    ``p`` defaults to the newest extract quarter that is already stored.
    """
    t = Tables(spark, root)
    p = _latest_restatable_period(t) if p is None else p
    return M.reload_preview(t.balance_extract, t.ledger, p)


def check_build_inputs(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Every failed precondition of the period build; no rows when the inputs are usable.

    All five tests are ``limit(1)`` probes folded into one small frame.
    """
    t = Tables(spark, root)
    p = resolve_period(t, p)
    y = p // 100
    window = t.ledger.filter(F.col("periodo") >= F.lit((y - 2) * 100))
    account_map = C.normalize_account_map(t.account_map)
    accounts = accounts_of(t)
    lines = t.sub_lines.select("cod_subramo")
    matched = window.filter(F.col("cod_subramo").isNotNull()).join(F.broadcast(lines), "cod_subramo", "left_semi")
    probes = [
        ("empty_window", window),
        ("no_concepts", t.report_concepts),
        ("empty_account_map", account_map),
        ("no_concept_accounts", accounts),
        ("no_line_match", matched),
    ]
    frames = [df.limit(1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("check"), "n") for name, df in probes]
    return E.stack(frames).filter(F.col("n") == 0).select("check")


def company_rows(spark: SparkSession, root: str, codes: tuple[str, ...] = DECEMBER_CLOSERS) -> DataFrame:
    """Every ledger row of the listed companies, with the line and sub-line short names."""
    t = Tables(spark, root)
    from balanza.operators.dimensions import with_line

    rows = t.ledger.filter(F.col("cod_cia").isin(list(codes)))
    out = with_line(rows, t.sub_lines, ["ramo_nombre_corto", "subramo_nombre_corto"])
    return out.select(
        "cod_cia", "periodo", "cod_cuenta", "cod_subramo", "importe", "ramo_nombre_corto", "subramo_nombre_corto"
    )


def export_company(spark: SparkSession, root: str, target: str, codes: tuple[str, ...] = DECEMBER_CLOSERS) -> DataFrame:
    """Write the listed companies' rows under ``target``, one folder per company; fail if one has none.

    The presence check is one aggregation over the filtered rows, made
    before anything is written.  Returns the rows written, read back.
    """
    rows = company_rows(spark, root, codes)
    found = {r[0] for r in rows.select("cod_cia").distinct().collect()}
    absent = [c for c in codes if c not in found]
    if absent:
        raise ValueError(f"no ledger rows for companies {absent}")
    # Only the folders of these companies are replaced; earlier exports of others stay.
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("cod_cia").parquet(target)
    written = (
        "periodo int, cod_cuenta string, cod_subramo string, importe bigint, ramo_nombre_corto string, "
        "subramo_nombre_corto string, cod_cia string"
    )
    return spark.read.schema(written).parquet(target).filter(F.col("cod_cia").isin(list(codes))).select(
        "cod_cia", "periodo", "cod_cuenta", "cod_subramo", "importe", "ramo_nombre_corto", "subramo_nombre_corto"
    )


def migrate_legacy_ledger(spark: SparkSession, legacy: DataFrame, ledger_dir: str) -> DataFrame:
    """Append an older ledger table, normalised, to the stored ledger at ``ledger_dir``; returns the migrated rows."""
    rows = X.normalize_legacy_ledger(legacy)
    store = M.PeriodTable(spark, ledger_dir)
    store.append(rows)
    return rows


# DuckDB statements over the stored tables (registered as views under their
# names) that state what the queries above return with their default
# parameters.

PAD_SQL = "CASE WHEN length(trim({c})) >= 4 THEN trim({c}) ELSE lpad(trim({c}), 4, '0') END"
PARSE_PERIOD_SQL = (
    "CASE WHEN regexp_matches(trim({c}), '^[0-9]{{4}}-[1-4]$') "
    "THEN CAST(substr(trim({c}), 1, 4) AS INTEGER) * 100 + CAST(substr(trim({c}), 6, 1) AS INTEGER) END"
)

PERIOD_STATS_SQL = """
SELECT periodo, count(*) AS filas, count(DISTINCT cod_cia) AS companias,
  CASE periodo % 100 WHEN 1 THEN 'Marzo' WHEN 2 THEN 'Junio' WHEN 3 THEN 'Septiembre' ELSE 'Diciembre' END
    || ' ' || CAST(periodo // 100 AS VARCHAR) AS etiqueta
FROM ledger_entries GROUP BY periodo
"""

LEDGER_PROFILE_SQL = """
SELECT count(*) AS filas, min(periodo) AS first_period, max(periodo) AS last_period,
  count(DISTINCT periodo) AS periods, count(DISTINCT cod_cia) AS companies, count(DISTINCT cod_subramo) AS sublines
FROM ledger_entries
"""

LATEST_PERIODS_SQL = """
SELECT p.periodo, CAST((SELECT count(DISTINCT l.periodo) FROM ledger_entries l WHERE l.periodo >= p.periodo) AS INTEGER)
  AS position
FROM (SELECT DISTINCT periodo FROM ledger_entries) p
WHERE (SELECT count(DISTINCT l.periodo) FROM ledger_entries l WHERE l.periodo >= p.periodo) <= 5
"""

ACCOUNT_DRILLDOWN_SQL = f"""
WITH acc AS ({B.CONCEPT_ACCOUNTS_SQL})
SELECT l.periodo, l.cod_subramo, s.subramo_denominacion, l.cod_cuenta, l.importe, a.signo,
  l.importe * a.signo AS valor
FROM ledger_entries l
JOIN acc a ON a.cod_cuenta = l.cod_cuenta AND a.concepto = 'primas_emitidas'
LEFT JOIN sub_lines s ON s.cod_subramo = l.cod_subramo
WHERE l.cod_cia = '{DECEMBER_CLOSERS[0]}'
"""

DRILLDOWN_SUMMARY_SQL = f"""
SELECT periodo, CAST(sum(valor) AS BIGINT) AS total FROM ({ACCOUNT_DRILLDOWN_SQL}) GROUP BY periodo
"""

SEARCH_CATALOG_SQL = """
SELECT cod_cia, nombre_corto, tipo_cia, fecha, descripcion_juridica, tipo_actividad_ssn
FROM insurers WHERE nombre_corto IS NOT NULL
"""

COMPANY_CLASSIFICATIONS_SQL = """
SELECT DISTINCT 'descripcion_juridica' AS field, trim(descripcion_juridica) AS value FROM insurers
WHERE trim(descripcion_juridica) <> ''
UNION
SELECT DISTINCT 'tipo_actividad_ssn', trim(tipo_actividad_ssn) FROM insurers WHERE trim(tipo_actividad_ssn) <> ''
"""

LOAD_CPI_MONTHLY_SQL = """
SELECT CAST(periodo AS INTEGER) AS periodo,
  TRY_CAST(replace(replace(trim(indice_ipc), '.', ''), ',', '.') AS DOUBLE) AS indice_ipc
FROM cpi_monthly
"""

CPI_QUARTERLY_SQL = f"""
SELECT CAST((periodo // 100) * 100 + (periodo % 100) // 3 AS INTEGER) AS periodo, indice_ipc
FROM ({LOAD_CPI_MONTHLY_SQL}) WHERE periodo % 100 IN (3, 6, 9, 12)
"""

LOAD_COMPANIES_SQL = """
SELECT CAST(cod_cia AS BIGINT) AS cod_cia, nombre_corto, tipo_cia, fecha, descripcion_juridica, tipo_actividad_ssn
FROM insurers
"""

LOAD_LINES_SQL = """
SELECT cod_subramo, subramo_denominacion, ramo_denominacion, subramo_nombre_corto, ramo_nombre_corto, ramo_tipo
FROM sub_lines
"""

LOAD_ACCOUNT_MAP_SQL = f"""
SELECT lower(trim(reporte)) AS reporte, lower(referencia) AS referencia, CAST(codigo_completo AS VARCHAR) AS cod_cuenta,
  CAST(signo AS INTEGER) AS signo, CAST(orden AS BIGINT) AS seq
FROM account_map WHERE lower(trim(reporte)) IN ({B.MAP_REPORT_LIST_SQL})
"""

EXTRACT_PERIOD_SQL = f"(SELECT max({PARSE_PERIOD_SQL.format(c='periodo')}) FROM balance_extract)"

LOAD_PERIOD_EXTRACT_SQL = f"""
SELECT {PAD_SQL.format(c='cod_cia')} AS cod_cia, {PARSE_PERIOD_SQL.format(c='periodo')} AS periodo, cod_cuenta,
  nullif(cod_subramo, '') AS cod_subramo, CAST(importe AS BIGINT) AS importe
FROM balance_extract
WHERE {PARSE_PERIOD_SQL.format(c='periodo')} = {EXTRACT_PERIOD_SQL} AND importe <> 0
  AND NOT EXISTS (SELECT 1 FROM ledger_entries WHERE periodo = {EXTRACT_PERIOD_SQL})
"""

LOAD_SUPPLEMENT_SQL = f"""
SELECT * FROM (
  SELECT {PAD_SQL.format(c='cod_cia')} AS cod_cia, CAST(periodo AS INTEGER) AS periodo, cod_cuenta,
    nullif(cod_subramo, '') AS cod_subramo, CAST(round_even(importe, 0) AS BIGINT) AS importe
  FROM supplement_entries WHERE periodo = (SELECT max(periodo) FROM supplement_entries)
) WHERE importe <> 0
"""

CHECK_LEDGER_SCHEMA_SQL = """
SELECT * FROM (
  SELECT 'bad_value' AS "check", 'cod_cia' AS "column",
    count(*) FILTER (WHERE NOT coalesce(regexp_matches(CAST(cod_cia AS VARCHAR), '^[0-9]+$'), false)) AS bad_rows
  FROM balance_extract
  UNION ALL
  SELECT 'bad_value', 'periodo',
    count(*) FILTER (WHERE NOT coalesce(regexp_matches(CAST(periodo AS VARCHAR), '^[0-9]{4}-[1-4]$'), false))
  FROM balance_extract
  UNION ALL
  SELECT 'bad_value', 'cod_cuenta', count(*) FILTER (WHERE cod_cuenta IS NULL OR trim(cod_cuenta) = '')
  FROM balance_extract
  UNION ALL
  SELECT 'bad_value', 'importe', count(*) FILTER (WHERE importe IS NULL) FROM balance_extract
  UNION ALL
  SELECT 'empty', NULL, 0 WHERE (SELECT count(*) FROM balance_extract) = 0
) WHERE bad_rows > 0 OR "check" = 'empty'
"""

ROSTER_DIFF_SQL = f"""
WITH p AS (SELECT {EXTRACT_PERIOD_SQL} AS p),
s AS (SELECT max(periodo) AS s FROM ledger_entries, p WHERE periodo < p.p),
ext AS (
  SELECT {PAD_SQL.format(c='cod_cia')} AS cod_cia, max(razon_social) AS razon_social
  FROM balance_extract, p WHERE {PARSE_PERIOD_SQL.format(c='periodo')} = p.p GROUP BY 1
),
st AS (SELECT DISTINCT cod_cia FROM ledger_entries, s WHERE periodo = s.s),
d AS (
  SELECT e.cod_cia, 'new' AS status, e.razon_social FROM ext e WHERE e.cod_cia NOT IN (SELECT cod_cia FROM st)
  UNION ALL
  SELECT t.cod_cia, 'missing', NULL FROM st t WHERE t.cod_cia NOT IN (SELECT cod_cia FROM ext)
)
SELECT d.cod_cia, d.status,
  CASE WHEN d.status = 'new' THEN coalesce(d.razon_social, i.nombre_corto,
         'Sin nombre (código ' || CAST(TRY_CAST(d.cod_cia AS BIGINT) AS VARCHAR) || ')')
       ELSE coalesce(i.nombre_corto, 'Sin nombre (código ' || CAST(TRY_CAST(d.cod_cia AS BIGINT) AS VARCHAR) || ')')
  END AS nombre
FROM d LEFT JOIN insurers i ON i.cod_cia = TRY_CAST(d.cod_cia AS BIGINT)
"""

RESTATABLE_PERIOD_SQL = f"""(
  SELECT max(x.p) FROM (SELECT DISTINCT {PARSE_PERIOD_SQL.format(c='periodo')} AS p FROM balance_extract) x
  WHERE x.p IN (SELECT periodo FROM ledger_entries)
)"""

RELOAD_PREVIEW_SQL = f"""
WITH n AS (
  SELECT {PAD_SQL.format(c='cod_cia')} AS cod_cia, count(*) AS new_rows FROM balance_extract
  WHERE {PARSE_PERIOD_SQL.format(c='periodo')} = {RESTATABLE_PERIOD_SQL} AND importe <> 0 GROUP BY 1
),
s AS (SELECT cod_cia, count(*) AS stored_rows FROM ledger_entries WHERE periodo = {RESTATABLE_PERIOD_SQL} GROUP BY 1)
SELECT coalesce(s.cod_cia, n.cod_cia) AS cod_cia, s.cod_cia IS NOT NULL AS in_stored, n.cod_cia IS NOT NULL AS in_new,
  coalesce(s.stored_rows, 0) AS stored_rows, coalesce(n.new_rows, 0) AS new_rows
FROM s FULL JOIN n ON s.cod_cia = n.cod_cia
"""

CHECK_BUILD_INPUTS_SQL = f"""
SELECT c FROM (
  SELECT 'empty_window' AS c, (SELECT count(*) FROM ledger_entries
     WHERE periodo >= ({B.LATEST_PERIOD_SQL} // 100 - 2) * 100) AS n
  UNION ALL SELECT 'no_concepts', (SELECT count(*) FROM report_concepts)
  UNION ALL SELECT 'empty_account_map', (SELECT count(*) FROM ({LOAD_ACCOUNT_MAP_SQL}))
  UNION ALL SELECT 'no_concept_accounts', (SELECT count(*) FROM ({B.CONCEPT_ACCOUNTS_SQL}))
  UNION ALL SELECT 'no_line_match', (SELECT count(*) FROM ledger_entries l JOIN sub_lines s ON s.cod_subramo = l.cod_subramo
     WHERE l.periodo >= ({B.LATEST_PERIOD_SQL} // 100 - 2) * 100)
) WHERE n = 0
"""

BASE_PROFILE_SQL = f"""
SELECT count(*) AS filas, min(periodo) AS first_period, max(periodo) AS last_period,
  count(DISTINCT periodo) AS periods, count(DISTINCT cod_cia) AS distinct_cod_cia,
  count(DISTINCT cod_subramo) AS distinct_cod_subramo
FROM ({B.CONCEPTS_BY_SUBLINE_SQL})
"""

PERIOD_LABELS_SQL = """
SELECT periodo,
  CASE periodo % 100 WHEN 1 THEN 'Marzo' WHEN 2 THEN 'Junio' WHEN 3 THEN 'Septiembre' ELSE 'Diciembre' END
    || ' ' || CAST(periodo // 100 AS VARCHAR) AS etiqueta,
  'Q' || CAST(CASE periodo % 100 WHEN 3 THEN 1 WHEN 4 THEN 2 WHEN 1 THEN 3 ELSE 4 END AS VARCHAR) AS fiscal_quarter,
  make_date(periodo // 100, (periodo % 100) * 3, 1) AS period_date,
  'JULIO/' || lpad(CAST(CASE WHEN periodo % 100 <= 2 THEN periodo // 100 - 1 ELSE periodo // 100 END % 100 AS VARCHAR), 2, '0')
    || ' - ' || CASE periodo % 100 WHEN 1 THEN 'MARZO' WHEN 2 THEN 'JUNIO' WHEN 3 THEN 'SEPTIEMBRE' ELSE 'DICIEMBRE' END
    || '/' || lpad(CAST((periodo // 100) % 100 AS VARCHAR), 2, '0') || ', EN MILES DE PESOS' AS titulo
FROM (SELECT DISTINCT periodo FROM ledger_entries)
"""

SEARCH_CONCEPTS_SQL = """
SELECT id, reporte, referencia, concepto, es_subramo FROM report_concepts
WHERE reporte IS NOT NULL OR referencia IS NOT NULL OR concepto IS NOT NULL
"""

COMPANY_ROWS_SQL = f"""
SELECT l.cod_cia, l.periodo, l.cod_cuenta, l.cod_subramo, l.importe, s.ramo_nombre_corto, s.subramo_nombre_corto
FROM ledger_entries l LEFT JOIN sub_lines s ON s.cod_subramo = l.cod_subramo
WHERE l.cod_cia IN ({', '.join(f"'{c}'" for c in DECEMBER_CLOSERS)})
"""
