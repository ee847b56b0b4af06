"""What to look at before a quarter is restated or reported: changed amounts, missing filings and faults of the catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balanza.config import DECEMBER_CLOSERS, TECHNICAL_RESULT_EXCLUDED_SUBLINES
from balanza.functions.periods import company_number
from balanza.operators import concepts as C
from balanza.operators import fiscal
from balanza.operators.explore import stack
from balanza.plans import base as B
from balanza.plans.base import CONCEPT_ACCOUNTS_SQL, LATEST_PERIOD_SQL, MAP_REPORT_LIST_SQL, resolve_period
from balanza.plans.ledger import PAD_SQL, PARSE_PERIOD_SQL, RESTATABLE_PERIOD_SQL, _latest_restatable_period
from balanza.sources.extracts import clean_balance, clean_supplement
from balanza.sources.staging import staged
from balanza.sources.tables import Tables, bounded_broadcast


def restatement_impact(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Per company and concept, how the extract of ``p`` would change the amounts behind the reports if it replaced them.

    ``p`` defaults to the newest extract quarter that is stored.  Stored rows count against, new rows for, so that one
    aggregation holds both sides; each row goes to every concept that its account feeds.  Companies that one side lacks
    count as 0 there.  Nothing is rebased and nothing stored changes.
    """
    t = Tables(spark, root)
    p = _latest_restatable_period(t) if p is None else int(p)
    accounts = C.concept_accounts(C.normalize_account_map(t.account_map), t.report_concepts)
    sides = [
        t.ledger.filter(F.col("periodo") == p).withColumn("new", F.lit(False)),
        clean_balance(t.balance_extract, p).withColumn("new", F.lit(True)),
    ]
    rows = stack([x.select("cod_cia", "cod_cuenta", "cod_subramo", "importe", "new") for x in sides])
    fed = rows.join(bounded_broadcast(accounts), "cod_cuenta").filter(~F.col("es_subramo") | F.col("cod_subramo").isNotNull())
    amount = F.col("importe") * F.col("signo")

    def total(new: bool):
        return F.sum(F.when(F.col("new") == F.lit(new), amount).otherwise(0))

    sums = fed.groupBy("cod_cia", "concepto").agg(total(False).alias("antes"), total(True).alias("despues"))
    return sums.withColumn("diferencia", F.col("despues") - F.col("antes")).filter("diferencia <> 0")


def _blank(column: str):
    return F.coalesce(F.col(column), F.lit("")).rlike(r"^\s*$")


def check_master_data(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Companies, sub-lines, concepts and accounts of ``p`` whose catalogue entries are missing or contradictory.

    ``unlisted_company``, ``company_without_type`` and ``unclassified_company`` (no legal form or no activity) concern
    the company list, ``unlisted_subline`` the sub-line list.  ``concept_without_accounts`` and ``conflicting_sign`` (an
    account with both signs in one definition) concern the account map.  ``rows`` counts the ledger rows touched.  The
    ledger is read once for all three kinds of keys.
    """
    t = Tables(spark, root)
    filed = t.ledger.filter(F.col("periodo") == resolve_period(t, p))
    sets = [[F.col("cod_cia")], [F.col("cod_subramo")], [F.col("cod_cuenta")]]
    counts = filed.groupingSets(sets, "cod_cia", "cod_subramo", "cod_cuenta").agg(F.grouping_id().alias("kind"), F.count(F.lit(1)).alias("rows"))

    def keys(kind: int, column: str) -> DataFrame:
        return counts.filter((F.col("kind") == kind) & F.col(column).isNotNull()).select(F.col(column).alias("item"), "rows")

    companies = t.insurers.select(
        F.col("cod_cia").alias("code"), F.lit(True).alias("listed"), _blank("tipo_cia").alias("untyped"),
        (_blank("descripcion_juridica") | _blank("tipo_actividad_ssn")).alias("unclassified"),
    )
    looked_up = keys(0b011, "cod_cia").withColumn("code", company_number("item")).join(bounded_broadcast(companies), "code", "left")
    faults = F.array(
        F.when(F.col("listed").isNull(), F.lit("unlisted_company")), F.when(F.col("untyped"), F.lit("company_without_type")),
        F.when(F.col("unclassified"), F.lit("unclassified_company")),
    )
    by_company = looked_up.select(F.explode(F.array_compact(faults)).alias("check"), "item", "rows")

    listed = t.sub_lines.select(F.col("cod_subramo").alias("item"))
    by_subline = keys(0b101, "cod_subramo").join(bounded_broadcast(listed), "item", "left_anti").select(F.lit("unlisted_subline").alias("check"), "item", "rows")

    account_map = C.normalize_account_map(t.account_map)
    mapped = C.mapped_accounts(account_map, t.report_concepts).select("concepto")
    unmapped = t.report_concepts.select("concepto").distinct().join(mapped, "concepto", "left_anti")
    by_concept = unmapped.select(F.lit("concept_without_accounts").alias("check"), F.col("concepto").alias("item"), F.lit(0).cast("long").alias("rows"))

    signs = account_map.groupBy("reporte", "referencia", "cod_cuenta").agg((F.min("signo") < F.max("signo")).alias("both"))
    clashing = signs.filter("both").select(F.col("cod_cuenta").alias("item")).distinct()
    by_account = clashing.join(keys(0b110, "cod_cuenta"), "item", "left").select(F.lit("conflicting_sign").alias("check"), "item", F.coalesce("rows", F.lit(0)).alias("rows"))
    return stack([by_company, by_subline, by_concept, by_account])


def filing_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of quarters that a company skipped for a sub-line, and what the supplement holds for them.

    Only quarters between the first and the last filing count, and only those in which anybody filed.  Company-level
    accounts, which have no sub-line, are a key of their own.  ``sin_balance`` counts the quarters in which the company
    filed nothing at all.  Nothing is appended.
    """
    t = Tables(spark, root)
    key = ["cod_cia", "cod_subramo"]
    filed = staged(t.ledger.select(*key, "periodo").distinct())
    quarters = bounded_broadcast(filed.select("periodo").distinct().withColumn("n", F.row_number().over(Window.orderBy("periodo"))))
    last = F.lag("n").over(Window.partitionBy(*key).orderBy("n"))
    gaps = filed.join(quarters, "periodo").select(*key, (last + 1).alias("start"), (F.col("n") - 1).alias("end")).filter("start <= end")
    missed = gaps.select(*key, "start", F.explode(F.sequence("start", "end")).alias("n")).join(quarters, "n")
    active = filed.select("cod_cia", "periodo").distinct().withColumn("active", F.lit(True))
    late = clean_supplement(t.supplement_entries).groupBy(F.col("cod_cia").alias("cia"), F.col("cod_subramo").alias("subramo"), F.col("periodo").alias("quarter"))
    late = late.agg(F.count(F.lit(1)).alias("filas"), F.sum("importe").alias("importe"))
    same = (F.col("cia") == F.col("cod_cia")) & F.col("subramo").eqNullSafe(F.col("cod_subramo")) & (F.col("quarter") == F.col("periodo"))
    return missed.join(active, ["cod_cia", "periodo"], "left").join(late, same, "left").groupBy(*key, "start").agg(
        F.min("periodo").alias("desde"), F.max("periodo").alias("hasta"), F.count(F.lit(1)).alias("trimestres"), F.count_if(F.col("active").isNull()).alias("sin_balance"),
        F.coalesce(F.sum("filas"), F.lit(0)).alias("filas"), F.coalesce(F.sum("importe"), F.lit(0)).alias("importe"),
    ).drop("start")


def unusual_changes(spark: SparkSession, root: str, factor: float = 10) -> DataFrame:
    """Company amounts that grew or shrank ``factor`` times more than the market's median within a year, in any quarter.

    Amounts are as filed and compared without their signs.  Those that are 0 or missing in either quarter are left out.
    A filing in thousands instead of units stands out this way, while a change that all companies share does not.
    """
    t = Tables(spark, root)
    accounts = C.concept_accounts(C.normalize_account_map(t.account_map), t.report_concepts)
    fed = t.ledger.join(bounded_broadcast(accounts), "cod_cuenta").filter(~F.col("es_subramo") | F.col("cod_subramo").isNotNull())
    sums = fed.groupBy("periodo", "cod_cia", "concepto").agg(F.sum(F.col("importe") * F.col("signo")).alias("importe"))
    year_before = Window.partitionBy("cod_cia", "concepto").orderBy("periodo").rangeBetween(-100, -100)
    pairs = sums.withColumn("anterior", F.first("importe").over(year_before)).filter("importe <> 0 AND anterior <> 0")
    changes = pairs.withColumn("cambio", F.abs("importe") / F.abs("anterior"))
    # At most one row per listed company in each of these partitions.
    judged = changes.withColumn("mercado", F.median("cambio").over(Window.partitionBy("periodo", "concepto")))
    far = (F.col("cambio") >= F.col("mercado") * factor) | (F.col("cambio") <= F.col("mercado") / factor)
    return judged.filter(far).select("periodo", "cod_cia", "concepto", "importe", "anterior", "cambio", "mercado")


PREMIUM_REPORTS = ("cuadro_principal", "ranking_comparativo", "ranking_comparativo_por_ramo", "apertura_por_subramo")


def reconcile_premiums(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Why a company's written premiums in a report of ``p`` differ from those that it filed, cause by cause.

    ``informadas - presentadas`` is the sum of ``excluidas`` (sub-lines that the report leaves out), ``sin_catalogo``
    (sub-lines without a line), ``sin_historia`` (December closers' premiums dropped because a quarter that rebasing needs
    is missing) and ``rebase`` (the shift to a July year).  Companies whose amounts agree have no row.
    """
    t = Tables(spark, root)
    p = resolve_period(t, p)
    sources = [source for source, _, _ in fiscal.rebase_terms(p)]
    filed = B.premium_rows_by_subline(t).filter(F.col("periodo").isin(sources))
    filed = staged(filed.groupBy("cod_cia", "periodo", "cod_subramo").agg(F.sum("primas_emitidas").alias("primas_emitidas")))
    lines = t.sub_lines.select("cod_subramo", "ramo_denominacion", F.lit(True).alias("listed"))
    placed = filed.join(bounded_broadcast(lines), "cod_subramo", "left")
    amount, report = F.col("primas_emitidas"), F.col("report")
    columns = ("presentadas", "informadas", "excluidas", "sin_catalogo", "sin_historia")

    def part(rows: DataFrame, **amounts) -> DataFrame:
        return rows.select("cod_cia", "report", *[F.coalesce(amounts.get(c, F.lit(0)), F.lit(0)).cast("bigint").alias(c) for c in columns])

    left_out = F.col("cod_subramo").isin(*TECHNICAL_RESULT_EXCLUDED_SUBLINES)
    main, by_line = report == "cuadro_principal", report == "ranking_comparativo_por_ramo"
    own = placed.filter(F.col("periodo") == p).withColumn("report", F.explode(F.array(*map(F.lit, PREMIUM_REPORTS))))
    parts = [part(
        own, presentadas=amount, informadas=F.when(main & ~left_out, amount), excluidas=F.when(main & left_out, -amount),
        sin_catalogo=F.when(by_line & F.col("listed").isNull(), -amount),
    )]
    rebased = zip(PREMIUM_REPORTS[1:], (filed, placed.filter("ramo_denominacion IS NOT NULL"), filed), ([], ["ramo_denominacion"], ["cod_subramo"]), strict=True)
    for name, rows, keys in rebased:
        parts.append(part(fiscal.corrected_premiums(rows, ["cod_cia", *keys], p).withColumn("report", F.lit(name)), informadas=amount))
        parts.append(part(fiscal.premiums_without_history(rows, ["cod_cia", *keys], p).withColumn("report", F.lit(name)), sin_historia=-amount))
    sums = stack(parts).groupBy("cod_cia", "report").agg(*[F.sum(c).alias(c) for c in columns]).filter("informadas <> presentadas")
    return sums.withColumn("rebase", F.expr("informadas - presentadas - excluidas - sin_catalogo - sin_historia"))


# DuckDB statements of what the queries above return with their default parameters.

_RESTATED_SUMS = """
SELECT e.cod_cia, a.concepto, sum(e.importe * a.signo) AS v FROM {rows} e JOIN acc a ON a.cod_cuenta = e.cod_cuenta
WHERE NOT a.es_subramo OR e.cod_subramo IS NOT NULL GROUP BY ALL
"""

RESTATEMENT_IMPACT_SQL = f"""
WITH acc AS ({CONCEPT_ACCOUNTS_SQL}), p AS (SELECT {RESTATABLE_PERIOD_SQL} AS p),
stored AS (SELECT l.* FROM ledger_entries l, p WHERE l.periodo = p.p),
new AS (
  SELECT {PAD_SQL.format(c='cod_cia')} AS cod_cia, cod_cuenta, nullif(cod_subramo, '') AS cod_subramo, importe
  FROM balance_extract, p WHERE {PARSE_PERIOD_SQL.format(c='periodo')} = p.p AND importe <> 0
),
a AS ({_RESTATED_SUMS.format(rows='stored')}), b AS ({_RESTATED_SUMS.format(rows='new')})
SELECT cod_cia, concepto, CAST(coalesce(a.v, 0) AS BIGINT) AS antes, CAST(coalesce(b.v, 0) AS BIGINT) AS despues,
       CAST(coalesce(b.v, 0) - coalesce(a.v, 0) AS BIGINT) AS diferencia
FROM a FULL JOIN b USING (cod_cia, concepto) WHERE coalesce(a.v, 0) <> coalesce(b.v, 0)
"""

FILING_GAPS_SQL = f"""
WITH q AS (SELECT periodo, row_number() OVER (ORDER BY periodo) AS n FROM (SELECT DISTINCT periodo FROM ledger_entries)),
f AS (SELECT DISTINCT cod_cia, coalesce(cod_subramo, '') AS s, n FROM ledger_entries JOIN q USING (periodo)),
k AS (SELECT cod_cia, s, min(n) AS a, max(n) AS b FROM f GROUP BY ALL),
g AS (
  SELECT k.cod_cia, k.s, q.n, q.periodo, q.n - row_number() OVER (PARTITION BY k.cod_cia, k.s ORDER BY q.n) AS island,
         NOT EXISTS (SELECT 1 FROM f WHERE f.cod_cia = k.cod_cia AND f.n = q.n) AS absent
  FROM k JOIN q ON q.n BETWEEN k.a AND k.b ANTI JOIN f ON f.cod_cia = k.cod_cia AND f.s = k.s AND f.n = q.n
),
x AS (
  SELECT {PAD_SQL.format(c='cod_cia')} AS cod_cia, CAST(periodo AS INTEGER) AS periodo, coalesce(cod_subramo, '') AS s, round_even(importe, 0) AS v
  FROM supplement_entries WHERE round_even(importe, 0) <> 0
),
z AS (SELECT cod_cia, periodo, s, count(*) AS c, sum(v) AS v FROM x GROUP BY ALL)
SELECT g.cod_cia, nullif(g.s, '') AS cod_subramo, min(g.periodo) AS desde, max(g.periodo) AS hasta, count(*) AS trimestres,
       count(*) FILTER (WHERE absent) AS sin_balance, CAST(coalesce(sum(z.c), 0) AS BIGINT) AS filas, CAST(coalesce(sum(z.v), 0) AS BIGINT) AS importe
FROM g LEFT JOIN z ON z.cod_cia = g.cod_cia AND z.periodo = g.periodo AND z.s = g.s GROUP BY g.cod_cia, g.s, g.island
"""

UNUSUAL_CHANGES_SQL = f"""
WITH acc AS ({CONCEPT_ACCOUNTS_SQL}),
v AS (SELECT periodo, e.cod_cia, a.concepto, CAST(sum(e.importe * a.signo) AS BIGINT) AS v FROM ledger_entries e JOIN acc a ON a.cod_cuenta = e.cod_cuenta
      WHERE NOT a.es_subramo OR e.cod_subramo IS NOT NULL GROUP BY ALL),
c AS (SELECT a.periodo, a.cod_cia, a.concepto, a.v AS importe, b.v AS anterior, abs(a.v) / abs(b.v) AS cambio
      FROM v a JOIN v b ON b.periodo = a.periodo - 100 AND b.cod_cia = a.cod_cia AND b.concepto = a.concepto WHERE a.v <> 0 AND b.v <> 0),
m AS (SELECT periodo, concepto, median(cambio) AS mercado FROM c GROUP BY ALL)
SELECT c.*, m.mercado FROM c JOIN m USING (periodo, concepto) WHERE cambio >= 10 * mercado OR cambio <= mercado / 10
"""


def _lost_sql(report: str, base_sql: str, keys: str) -> str:
    closers = ", ".join(f"'{c}'" for c in DECEMBER_CLOSERS)
    return f"""
SELECT '{report}' AS report, cod_cia, sum(v) AS v FROM (
  SELECT {keys}, sum(primas_emitidas) FILTER (WHERE periodo = {LATEST_PERIOD_SQL}) AS v FROM ({base_sql})
  WHERE cod_cia IN ({closers}) AND periodo IN (SELECT s FROM need) GROUP BY {keys} HAVING count(DISTINCT periodo) < (SELECT count(*) FROM need)
) GROUP BY cod_cia"""


RECONCILE_PREMIUMS_SQL = f"""
WITH need AS (SELECT source_periodo AS s FROM ({B.REQUIRED_PERIODS_SQL}) WHERE periodo = {LATEST_PERIOD_SQL}),
b AS (SELECT *, cod_subramo IN ('2.070.01', '2.070.02', '3.000.99') AS skipped, cod_subramo NOT IN (SELECT cod_subramo FROM sub_lines) AS unlisted
      FROM ({B.PREMIUMS_BY_SUBLINE_SQL}) WHERE periodo = {LATEST_PERIOD_SQL}),
f AS (SELECT cod_cia, sum(primas_emitidas) AS v, coalesce(sum(primas_emitidas) FILTER (WHERE skipped), 0) AS skipped,
             coalesce(sum(primas_emitidas) FILTER (WHERE unlisted), 0) AS unlisted FROM b GROUP BY cod_cia),
c AS (
  SELECT 'ranking_comparativo' AS report, cod_cia, primas_emitidas AS v FROM ({B.CORRECTED_BY_COMPANY_SQL})
  UNION ALL SELECT 'ranking_comparativo_por_ramo', cod_cia, sum(primas_emitidas) FROM ({B.CORRECTED_BY_LINE_SQL}) GROUP BY cod_cia
  UNION ALL SELECT 'apertura_por_subramo', cod_cia, sum(primas_emitidas) FROM ({B.CORRECTED_BY_SUBLINE_SQL}) GROUP BY cod_cia
),
l AS (
  {_lost_sql('ranking_comparativo', B.PREMIUMS_BY_COMPANY_SQL, 'cod_cia')}
  UNION ALL {_lost_sql('ranking_comparativo_por_ramo', B.PREMIUMS_BY_LINE_SQL, 'cod_cia, ramo_denominacion')}
  UNION ALL {_lost_sql('apertura_por_subramo', B.PREMIUMS_BY_SUBLINE_SQL, 'cod_cia, cod_subramo')}
),
r AS (
  SELECT cod_cia, 'cuadro_principal' AS report, v AS presentadas, v - skipped AS informadas, -skipped AS excluidas, 0 AS sin_catalogo, 0 AS sin_historia FROM f
  UNION ALL
  SELECT f.cod_cia, n.report, f.v, coalesce(c.v, 0), 0, CASE WHEN n.report = 'ranking_comparativo_por_ramo' THEN -unlisted ELSE 0 END, -coalesce(l.v, 0)
  FROM f CROSS JOIN (SELECT unnest(['ranking_comparativo', 'ranking_comparativo_por_ramo', 'apertura_por_subramo']) AS report) n
  LEFT JOIN c ON c.report = n.report AND c.cod_cia = f.cod_cia LEFT JOIN l ON l.report = n.report AND l.cod_cia = f.cod_cia
)
SELECT cod_cia, report, CAST(presentadas AS BIGINT), CAST(informadas AS BIGINT), CAST(excluidas AS BIGINT), CAST(sin_catalogo AS BIGINT), CAST(sin_historia AS BIGINT),
       CAST(informadas - presentadas - excluidas - sin_catalogo - sin_historia AS BIGINT) FROM r WHERE informadas <> presentadas
"""

_IS_BLANK = "regexp_full_match(coalesce({c}, ''), '\\s*')"

CHECK_MASTER_DATA_SQL = f"""
WITH e AS (SELECT * FROM ledger_entries WHERE periodo = {LATEST_PERIOD_SQL}),
c AS (SELECT cod_cia, TRY_CAST(cod_cia AS BIGINT) AS code, count(*) AS rows FROM e GROUP BY ALL),
i AS (SELECT c.cod_cia AS item, c.rows, i.* FROM c JOIN insurers i ON i.cod_cia = c.code),
m AS (SELECT lower(trim(reporte)) AS reporte, lower(referencia) AS referencia, codigo_completo, signo FROM account_map
      WHERE lower(trim(reporte)) IN ({MAP_REPORT_LIST_SQL}))
SELECT 'unlisted_company' AS "check", cod_cia AS item, rows FROM c WHERE NOT EXISTS (SELECT 1 FROM insurers i WHERE i.cod_cia = c.code)
UNION ALL SELECT 'company_without_type', item, rows FROM i WHERE {_IS_BLANK.format(c='tipo_cia')}
UNION ALL SELECT 'unclassified_company', item, rows FROM i
  WHERE {_IS_BLANK.format(c='descripcion_juridica')} OR {_IS_BLANK.format(c='tipo_actividad_ssn')}
UNION ALL SELECT 'unlisted_subline', cod_subramo, count(*) FROM e
  WHERE cod_subramo IS NOT NULL AND cod_subramo NOT IN (SELECT cod_subramo FROM sub_lines) GROUP BY ALL
UNION ALL SELECT DISTINCT 'concept_without_accounts', concepto, 0 FROM report_concepts
  WHERE concepto NOT IN (SELECT concepto FROM ({CONCEPT_ACCOUNTS_SQL}))
UNION ALL SELECT 'conflicting_sign', x.codigo_completo, (SELECT count(*) FROM e WHERE e.cod_cuenta = x.codigo_completo) FROM (
  SELECT DISTINCT codigo_completo FROM (SELECT codigo_completo FROM m GROUP BY reporte, referencia, codigo_completo HAVING count(DISTINCT signo) > 1)) x
"""
