"""Concept bases and rebased premium tables, read from a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the tables and
returns a lazy DataFrame.  A period parameter left as ``None`` means the
greatest period stored in the ledger.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balanza.config import DECEMBER_CLOSERS
from balanza.operators import concepts as C
from balanza.operators import fiscal
from balanza.sources.tables import Tables, bounded_broadcast


def resolve_period(t: Tables, p: int | None) -> int:
    return int(p) if p is not None else int(C.latest_period(t.ledger))


def accounts_of(t: Tables) -> DataFrame:
    """Concept definitions joined to the normalised account map, one row per map line.

    Weights resolve repeated accounts by ``seq`` as they pivot, so the
    separate de-duplication of :func:`concept_accounts` is not planned.
    """
    return C.mapped_accounts(C.normalize_account_map(t.account_map), t.report_concepts)


def premium_rows_by_subline(t: Tables) -> DataFrame:
    """Ledger rows with their signed written-premium amount, keyed by sub-line."""
    weights = C.concept_weights(accounts_of(t), [("primas_emitidas", "primas_emitidas")], by_subline=True)
    rows = t.ledger.filter(F.col("cod_subramo").isNotNull())
    return C.with_weights(rows, weights).select(
        "cod_cia", "periodo", "cod_subramo",
        F.coalesce(F.col("importe") * F.col("w_primas_emitidas"), F.lit(0)).alias("primas_emitidas"),
    )


def premium_rows_by_line(t: Tables) -> DataFrame:
    line_of = t.sub_lines.select("cod_subramo", "ramo_denominacion").filter(F.col("ramo_denominacion").isNotNull())
    return premium_rows_by_subline(t).join(bounded_broadcast(line_of), "cod_subramo", "inner")


def concept_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Each concept's accounts and signs through the normalised account map."""
    t = Tables(spark, root)
    return C.concept_accounts(C.normalize_account_map(t.account_map), t.report_concepts)


def concepts_by_subline(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen line concepts per company, period and sub-line, all periods."""
    t = Tables(spark, root)
    return C.concepts_by_subline(t.ledger, accounts_of(t))


def concepts_by_line(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen line concepts per company, period and line name, all periods."""
    t = Tables(spark, root)
    return C.concepts_by_line(t.ledger, accounts_of(t), t.sub_lines)


def concepts_by_company(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """The eleven company concepts of every company filing at ``p``."""
    t = Tables(spark, root)
    return C.concepts_by_company(t.ledger, accounts_of(t), resolve_period(t, p))


def recent_periods(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Ledger rows from January two years before ``p``'s year onwards, with no upper bound.

    Without ``p`` the year is the current calendar year, as when a new
    quarter is being prepared.
    """
    t = Tables(spark, root)
    y = int(p) // 100 if p is not None else datetime.date.today().year
    return t.ledger.filter(F.col("periodo") >= F.lit((y - 2) * 100))


def required_periods(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Source periods and weights of the December-closer formulas, for ``p`` or every stored period."""
    t = Tables(spark, root)
    if p is not None:
        return fiscal.required_periods_of(spark, p)
    return fiscal.required_periods(t.ledger.select("periodo"))


def corrected_by_subline(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Written premiums per company and sub-line at ``p`` and a year earlier, rebased to July."""
    t = Tables(spark, root)
    rows = premium_rows_by_subline(t)
    out = fiscal.corrected_premiums(rows, ["cod_cia", "cod_subramo"], resolve_period(t, p), closers=DECEMBER_CLOSERS)
    return out.select("cod_cia", "cod_subramo", "primas_emitidas", "primas_emitidas_anterior", "periodo")


def corrected_by_line(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Written premiums per company and line at ``p`` and a year earlier, rebased to July."""
    t = Tables(spark, root)
    rows = premium_rows_by_line(t)
    out = fiscal.corrected_premiums(rows, ["cod_cia", "ramo_denominacion"], resolve_period(t, p))
    return out.select("cod_cia", "ramo_denominacion", "primas_emitidas", "primas_emitidas_anterior", "periodo")


def corrected_by_company(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Written premiums per company at ``p`` and a year earlier; completeness judged per company."""
    t = Tables(spark, root)
    rows = premium_rows_by_subline(t)
    return fiscal.corrected_premiums(rows, ["cod_cia"], resolve_period(t, p))


def rebase_audit_by_subline(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """December-closer rebasing per company and sub-line, source periods side by side."""
    t = Tables(spark, root)
    return fiscal.rebase_audit(premium_rows_by_subline(t), ["cod_cia", "cod_subramo"], resolve_period(t, p))


def rebase_audit_by_line(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """December-closer rebasing per company and line name, source periods side by side."""
    t = Tables(spark, root)
    out = fiscal.rebase_audit(premium_rows_by_line(t), ["cod_cia", "ramo_denominacion"], resolve_period(t, p))
    return out.withColumn("tipo_tabla", F.lit("ramos"))


# DuckDB statements over the stored tables (registered as views under their
# names) that state what the queries above return.  They are written in
# another shape than the Spark plans (self-joins and filtered aggregates), so
# that agreement between the two means something.

MAP_REPORT_LIST_SQL = ", ".join(f"'{r}'" for r in C.MAP_REPORTS)

CONCEPT_ACCOUNTS_SQL = f"""
WITH m AS (
  SELECT lower(trim(reporte)) AS reporte, lower(referencia) AS referencia,
         CAST(codigo_completo AS VARCHAR) AS cod_cuenta, CAST(signo AS INTEGER) AS signo, orden AS seq
  FROM account_map WHERE lower(trim(reporte)) IN ({MAP_REPORT_LIST_SQL})
), j AS (
  SELECT c.concepto, m.cod_cuenta, m.signo, c.es_subramo,
         row_number() OVER (PARTITION BY c.concepto, m.cod_cuenta ORDER BY m.seq DESC) AS rn
  FROM report_concepts c JOIN m ON c.reporte = m.reporte AND c.referencia = m.referencia
)
SELECT concepto, cod_cuenta, signo, es_subramo FROM j WHERE rn = 1
"""

LINE_CONCEPT_SUMS_SQL = ",\n  ".join(
    f"CAST(coalesce(sum(v.val) FILTER (WHERE v.concepto = '{cat}'), 0) AS BIGINT) AS {out}"
    for cat, out in C.LINE_CONCEPTS
)
COMPANY_CONCEPT_SUMS_SQL = ",\n  ".join(
    f"CAST(coalesce(sum(v.val) FILTER (WHERE v.concepto = '{c}'), 0) AS BIGINT) AS {c}"
    for c in C.COMPANY_CONCEPTS
)

CONCEPTS_BY_SUBLINE_SQL = f"""
WITH acc AS ({CONCEPT_ACCOUNTS_SQL}),
g AS (SELECT DISTINCT cod_cia, periodo, cod_subramo FROM ledger_entries WHERE cod_subramo IS NOT NULL),
v AS (
  SELECT l.cod_cia, l.periodo, l.cod_subramo, a.concepto, l.importe * a.signo AS val
  FROM ledger_entries l JOIN acc a ON l.cod_cuenta = a.cod_cuenta AND a.es_subramo
  WHERE l.cod_subramo IS NOT NULL
)
SELECT g.cod_cia, g.periodo, g.cod_subramo,
  {LINE_CONCEPT_SUMS_SQL}
FROM g LEFT JOIN v ON g.cod_cia = v.cod_cia AND g.periodo = v.periodo AND g.cod_subramo = v.cod_subramo
GROUP BY g.cod_cia, g.periodo, g.cod_subramo
"""

CONCEPTS_BY_LINE_SQL = f"""
WITH acc AS ({CONCEPT_ACCOUNTS_SQL}),
l AS (SELECT e.*, s.ramo_denominacion FROM ledger_entries e JOIN sub_lines s ON e.cod_subramo = s.cod_subramo),
g AS (SELECT DISTINCT cod_cia, periodo, ramo_denominacion FROM l),
v AS (
  SELECT l.cod_cia, l.periodo, l.ramo_denominacion, a.concepto, l.importe * a.signo AS val
  FROM l JOIN acc a ON l.cod_cuenta = a.cod_cuenta AND a.es_subramo
)
SELECT g.cod_cia, g.periodo, g.ramo_denominacion,
  {LINE_CONCEPT_SUMS_SQL}
FROM g LEFT JOIN v ON g.cod_cia = v.cod_cia AND g.periodo = v.periodo AND g.ramo_denominacion = v.ramo_denominacion
GROUP BY g.cod_cia, g.periodo, g.ramo_denominacion
"""

LATEST_PERIOD_SQL = "(SELECT max(periodo) FROM ledger_entries)"

CONCEPTS_BY_COMPANY_SQL = f"""
WITH acc AS ({CONCEPT_ACCOUNTS_SQL}),
e AS (SELECT * FROM ledger_entries WHERE periodo = {LATEST_PERIOD_SQL}),
g AS (SELECT DISTINCT cod_cia, periodo FROM e),
v AS (
  SELECT e.cod_cia, a.concepto, e.importe * a.signo AS val
  FROM e JOIN acc a ON e.cod_cuenta = a.cod_cuenta AND NOT a.es_subramo
)
SELECT g.cod_cia, g.periodo,
  {COMPANY_CONCEPT_SUMS_SQL}
FROM g LEFT JOIN v ON g.cod_cia = v.cod_cia
GROUP BY g.cod_cia, g.periodo
"""

RECENT_PERIODS_SQL = """
SELECT * FROM ledger_entries
WHERE periodo >= (year(current_date) - 2) * 100
"""

REQUIRED_PERIODS_SQL = """
WITH p AS (SELECT DISTINCT periodo, periodo // 100 AS y, periodo % 100 AS q FROM ledger_entries),
t AS (
  SELECT periodo, periodo AS s, 1 AS wc, 0 AS wp FROM p
  UNION ALL SELECT periodo, CASE WHEN q <= 2 THEN (y - 1) * 100 + 4 ELSE y * 100 + 2 END,
                   CASE WHEN q <= 2 THEN 1 ELSE -1 END, 0 FROM p
  UNION ALL SELECT periodo, (y - 1) * 100 + 2, -1, 0 FROM p WHERE q <= 2
  UNION ALL SELECT periodo, periodo - 100, 0, 1 FROM p
  UNION ALL SELECT periodo, CASE WHEN q <= 2 THEN (y - 2) * 100 + 4 ELSE (y - 1) * 100 + 2 END,
                   0, CASE WHEN q <= 2 THEN 1 ELSE -1 END FROM p
  UNION ALL SELECT periodo, (y - 2) * 100 + 2, 0, -1 FROM p WHERE q <= 2
)
SELECT periodo, s AS source_periodo, CAST(sum(wc) AS INTEGER) AS weight_current,
       CAST(sum(wp) AS INTEGER) AS weight_prior
FROM t GROUP BY periodo, s
"""


def _corrected_sql(base_sql: str, keys: list[str]) -> str:
    """Strict rebasing stated as inner self-joins of the base at every source period."""
    kl = ", ".join(keys)

    def on(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{k} = {b}.{k}" for k in keys)

    ksel = ", ".join(f"k.{k}" for k in keys)
    closers = ", ".join(f"'{c}'" for c in DECEMBER_CLOSERS)
    return f"""
WITH base AS ({base_sql}),
per AS (SELECT p, p // 100 AS y, p % 100 AS q FROM (SELECT {LATEST_PERIOD_SQL} AS p)),
june_keys AS (
  SELECT DISTINCT {kl} FROM base, per
  WHERE base.periodo IN (per.p, per.p - 100) AND base.cod_cia NOT IN ({closers})
),
june AS (
  SELECT {ksel}, coalesce(c.primas_emitidas, 0) AS primas_emitidas,
         coalesce(b.primas_emitidas, 0) AS primas_emitidas_anterior, per.p AS periodo
  FROM june_keys k CROSS JOIN per
  LEFT JOIN base c ON {on('c', 'k')} AND c.periodo = per.p
  LEFT JOIN base b ON {on('b', 'k')} AND b.periodo = per.p - 100
),
dec_early AS (
  SELECT {ksel}, k.primas_emitidas + a.primas_emitidas - b.primas_emitidas AS primas_emitidas,
         c.primas_emitidas + d.primas_emitidas - e.primas_emitidas AS primas_emitidas_anterior, per.p AS periodo
  FROM per
  JOIN base k ON k.periodo = per.p
  JOIN base a ON {on('a', 'k')} AND a.periodo = (per.y - 1) * 100 + 4
  JOIN base b ON {on('b', 'k')} AND b.periodo = (per.y - 1) * 100 + 2
  JOIN base c ON {on('c', 'k')} AND c.periodo = per.p - 100
  JOIN base d ON {on('d', 'k')} AND d.periodo = (per.y - 2) * 100 + 4
  JOIN base e ON {on('e', 'k')} AND e.periodo = (per.y - 2) * 100 + 2
  WHERE per.q <= 2 AND k.cod_cia IN ({closers})
),
dec_late AS (
  SELECT {ksel}, k.primas_emitidas - a.primas_emitidas AS primas_emitidas,
         c.primas_emitidas - d.primas_emitidas AS primas_emitidas_anterior, per.p AS periodo
  FROM per
  JOIN base k ON k.periodo = per.p
  JOIN base a ON {on('a', 'k')} AND a.periodo = per.y * 100 + 2
  JOIN base c ON {on('c', 'k')} AND c.periodo = per.p - 100
  JOIN base d ON {on('d', 'k')} AND d.periodo = (per.y - 1) * 100 + 2
  WHERE per.q >= 3 AND k.cod_cia IN ({closers})
),
allrows AS (SELECT * FROM june UNION ALL SELECT * FROM dec_early UNION ALL SELECT * FROM dec_late)
SELECT {kl}, CAST(primas_emitidas AS BIGINT) AS primas_emitidas,
       CAST(primas_emitidas_anterior AS BIGINT) AS primas_emitidas_anterior, CAST(periodo AS INTEGER) AS periodo
FROM allrows WHERE primas_emitidas <> 0
"""


# Written premiums per company, period and sub-line / line / company, as bases for the corrected tables.
PREMIUMS_BY_SUBLINE_SQL = f"SELECT cod_cia, periodo, cod_subramo, primas_emitidas FROM ({CONCEPTS_BY_SUBLINE_SQL})"
PREMIUMS_BY_LINE_SQL = f"SELECT cod_cia, periodo, ramo_denominacion, primas_emitidas FROM ({CONCEPTS_BY_LINE_SQL})"
PREMIUMS_BY_COMPANY_SQL = (
    f"SELECT cod_cia, periodo, sum(primas_emitidas) AS primas_emitidas FROM ({CONCEPTS_BY_SUBLINE_SQL}) "
    "GROUP BY cod_cia, periodo"
)

CORRECTED_BY_SUBLINE_SQL = _corrected_sql(PREMIUMS_BY_SUBLINE_SQL, ["cod_cia", "cod_subramo"])
CORRECTED_BY_LINE_SQL = _corrected_sql(PREMIUMS_BY_LINE_SQL, ["cod_cia", "ramo_denominacion"])
CORRECTED_BY_COMPANY_SQL = _corrected_sql(PREMIUMS_BY_COMPANY_SQL, ["cod_cia"])
