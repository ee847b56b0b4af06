"""Workbook totals of one period, read from a folder of tables.

Each function runs the period report it totals (see ``balanza.plans.reports``)
and adds the subtotals, totals, rankings or shares of its workbook.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balanza.operators import reports as R
from balanza.operators import totals as T
from balanza.plans import reports as PR
from balanza.sources.tables import Tables


def _report(spark: SparkSession, root: str, p: int | None, name: str) -> DataFrame:
    return R.REPORT_BUILDERS[name](PR.period_tables(Tables(spark, root), p))


def production_ranking(spark: SparkSession, root: str, p: int | None = None, scope: str = "all") -> DataFrame:
    """Companies ranked by rebased written premiums, for one type or for all five, with a total."""
    return T.production_ranking(_report(spark, root, p, "ranking_comparativo"), scope)


def share_within_type(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Each company's share of its type's rebased premiums, with type subtotals."""
    return T.share_within_type(_report(spark, root, p, "ranking_comparativo"))


def market_mix(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Rebased premiums and market percentage per company type."""
    return T.market_mix(_report(spark, root, p, "ranking_comparativo"))


def salary_ratios(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Salary and expense ratios per company and type, with a grand total."""
    return T.salary_ratios(_report(spark, root, p, "sueldos_y_gastos"))


def totals_expenses(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Expense ratios per company type and for the market."""
    return T.totals_expenses(_report(spark, root, p, "detalle_gastos"))


def totals_real_estate(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Real estate per company holding any, with a total per listed type."""
    return T.totals_real_estate(_report(spark, root, p, "detalle_inmuebles"))


def totals_investments(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Investment mix per company type and for the market."""
    return T.totals_investments(_report(spark, root, p, "distribucion_inversiones"))


def solvency_ratios(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Solvency ratios per company, with type subtotals and a market total."""
    return T.solvency_ratios(_report(spark, root, p, "indicadores_solvencia"))


def totals_balance_summary(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Balance summary amounts summed per company type."""
    return T.totals_balance_summary(_report(spark, root, p, "cuadro_nuevo"))


def totals_technical_result(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Technical-result workbook with line totals and section market totals."""
    return T.totals_technical_result(_report(spark, root, p, "cuadro_principal"))


def winners_and_losers(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Companies with a profit and with a loss per type, with side and type totals."""
    return T.winners_and_losers(_report(spark, root, p, "ganaron_perdieron"))


def totals_subline_share(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Sub-line share workbook over the listed sub-lines."""
    return T.totals_subline_share(_report(spark, root, p, "apertura_por_subramo"))


def totals_subline_growth(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Sub-line growth workbook over the listed sub-lines."""
    return T.totals_subline_growth(_report(spark, root, p, "apertura_por_subramo_comparativo"))


def totals_reinsurance(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Reinsurance per company type, Retiro left out, with type totals."""
    return T.totals_reinsurance(_report(spark, root, p, "primas_cedidas_reaseguro"))


def totals_growth_by_type(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Company premium growth per type with subtotals."""
    return T.totals_growth_by_type(_report(spark, root, p, "ranking_comparativo"))


def market_growth_ranking(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Market-wide company ranking over the five types, with totals."""
    return T.market_growth_ranking(_report(spark, root, p, "ranking_comparativo"))


def totals_growth_by_line(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Line premium growth with line subtotals and a grand total."""
    return T.totals_growth_by_line(_report(spark, root, p, "ranking_comparativo_por_ramo"))


# DuckDB statements of the totals at the latest stored period, over the report statements.

TYPES_SQL = "('Generales', 'Vida', 'Retiro', 'ART', 'M.T.P.P.')"
LABEL_SQL = "CASE WHEN tipo_cia = 'M.T.P.P.' THEN 'MTTP' ELSE tipo_cia END"


def _pct_sql(num: str, den: str, guard: str) -> str:
    return PR.pct_sql(num, den, guard, places=None)


def _growth_sql(cur: str, prior: str) -> str:
    return PR.growth_sql(cur, prior, "positive", places=None)


PRODUCTION_RANKING_SQL = f"""
WITH r AS (SELECT * FROM ({PR.COMPANY_GROWTH_SQL}) WHERE tipo_cia IN {TYPES_SQL})
SELECT 'all' AS scope, 'detail' AS level,
  CAST((SELECT count(*) FROM r h WHERE h.primas_emitidas > r.primas_emitidas
        OR (h.primas_emitidas = r.primas_emitidas AND h.cod_cia < r.cod_cia)) + 1 AS INTEGER) AS position,
  nombre_corto, cod_cia, primas_emitidas FROM r
UNION ALL
SELECT 'all', 'total', NULL, NULL, NULL, CAST(coalesce(sum(primas_emitidas), 0) AS BIGINT) FROM r
"""

MARKET_MIX_SQL = f"""
WITH r AS (SELECT * FROM ({PR.COMPANY_GROWTH_SQL}) WHERE tipo_cia IN {TYPES_SQL}),
g AS (SELECT tipo_cia, CAST(sum(primas_emitidas) AS BIGINT) AS pe FROM r GROUP BY tipo_cia)
SELECT 'detail' AS level, {LABEL_SQL} AS tipo_label, pe AS primas_emitidas,
  CASE WHEN (SELECT sum(pe) FROM g) <> 0 THEN pe * 100.0 / (SELECT sum(pe) FROM g) END AS pct FROM g
UNION ALL SELECT 'total', NULL, CAST(coalesce(sum(pe), 0) AS BIGINT), 100.0 FROM g
"""

TOTALS_EXPENSES_SQL = f"""
WITH r AS ({PR.EXPENSES_SQL}),
g AS (
  SELECT 'subtotal' AS level, tipo_cia, sum(primas_emitidas) pe, sum(total_primas_devengadas) pd,
    sum(total_gs_prod) gp, sum(total_gs_explot) ge, sum(total_gs) gt FROM r GROUP BY tipo_cia
  UNION ALL
  SELECT 'total', NULL, sum(primas_emitidas), sum(total_primas_devengadas), sum(total_gs_prod),
    sum(total_gs_explot), sum(total_gs) FROM r
)
SELECT level, tipo_cia, CAST(pe AS BIGINT), CAST(pd AS BIGINT), CAST(gp AS BIGINT), CAST(ge AS BIGINT),
  CAST(gt AS BIGINT), {_pct_sql('gp', 'pd', 'positive')}, {_pct_sql('ge', 'pd', 'positive')},
  {_pct_sql('gt', 'pd', 'positive')}
FROM g
"""

TOTALS_INVESTMENTS_SQL = f"""
WITH r AS ({PR.INVESTMENTS_SQL}),
g AS (
  SELECT 'subtotal' AS level, tipo_cia, sum(total_inv) t, sum(total_inv_inm) i, sum(total_inv_liq) l
  FROM r GROUP BY tipo_cia
  UNION ALL SELECT 'total', NULL, sum(total_inv), sum(total_inv_inm), sum(total_inv_liq) FROM r
)
SELECT level, tipo_cia, CAST(t AS BIGINT), CAST(i AS BIGINT), CAST(l AS BIGINT),
  {_pct_sql('i', 't', 'positive')}, {_pct_sql('l', 't', 'positive')}
FROM g
"""

TOTALS_BALANCE_SUMMARY_SQL = f"""
SELECT tipo_cia, {', '.join(f'CAST(coalesce(sum({c}), 0) AS BIGINT)' for c in T.BALANCE_AMOUNTS)}
FROM ({PR.BALANCE_SUMMARY_SQL}) WHERE tipo_cia IS NOT NULL GROUP BY tipo_cia
"""

TOTALS_GROWTH_BY_LINE_SQL = f"""
WITH r AS ({PR.LINE_GROWTH_SQL}),
g AS (
  SELECT 'subtotal' AS level, ramo_denominacion, sum(primas_emitidas) pe, sum(primas_anterior) pa
  FROM r GROUP BY ramo_denominacion
  UNION ALL SELECT 'total', NULL, sum(primas_emitidas), sum(primas_anterior) FROM r
)
SELECT 'detail', ramo_denominacion, nombre_corto, cod_cia, primas_emitidas, variacion, primas_anterior FROM r
UNION ALL
SELECT level, ramo_denominacion, NULL, NULL, CAST(pe AS BIGINT), {_growth_sql('pe', 'pa')}, CAST(pa AS BIGINT) FROM g
"""

TOTALS_REINSURANCE_SQL = f"""
WITH r AS (SELECT * FROM ({PR.REINSURANCE_SQL}) WHERE tipo_cia IN ('ART', 'Generales', 'M.T.P.P.', 'Vida'))
SELECT 'detail', {LABEL_SQL}, nombre_corto, cod_cia, primas_emitidas, primas_cedidas, pct_cesion, primas_retenidas,
  pct_ret FROM r
UNION ALL
SELECT 'total', {LABEL_SQL}, NULL, NULL, CAST(sum(primas_emitidas) AS BIGINT), CAST(sum(primas_cedidas) AS BIGINT),
  {_pct_sql('sum(primas_cedidas)', 'sum(primas_emitidas)', 'positive')}, CAST(sum(primas_retenidas) AS BIGINT),
  {_pct_sql('sum(primas_retenidas)', 'sum(primas_emitidas)', 'positive')}
FROM r GROUP BY tipo_cia
"""

TOTALS_GROWTH_BY_TYPE_SQL = f"""
WITH r AS (SELECT * FROM ({PR.COMPANY_GROWTH_SQL}) WHERE tipo_cia IN {TYPES_SQL})
SELECT 'detail', {LABEL_SQL}, nombre_corto, cod_cia, primas_emitidas, variacion, primas_anterior FROM r
UNION ALL
SELECT 'subtotal', {LABEL_SQL}, NULL, NULL, CAST(sum(primas_emitidas) AS BIGINT),
  {_growth_sql('sum(primas_emitidas)', 'sum(primas_anterior)')}, CAST(sum(primas_anterior) AS BIGINT)
FROM r GROUP BY tipo_cia
"""

WINNERS_AND_LOSERS_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN resultado > 0 THEN 'ganaron' WHEN resultado < 0 THEN 'perdieron' END AS side
  FROM ({PR.PROFIT_LOSS_SQL}) WHERE tipo_cia IS NOT NULL
),
g AS (
  SELECT 'subtotal' AS level, tipo_cia, side, sum(resultado_tecnico) rt, sum(resultado_financiero) rf,
    sum(resultado_operaciones) ro, sum(impuesto_ganancias) ig, sum(resultado) res, sum(primas_devengadas) pd
  FROM r WHERE side IS NOT NULL GROUP BY tipo_cia, side
  UNION ALL
  SELECT 'total', tipo_cia, NULL, sum(resultado_tecnico), sum(resultado_financiero), sum(resultado_operaciones),
    sum(impuesto_ganancias), sum(resultado), sum(primas_devengadas)
  FROM r GROUP BY tipo_cia
)
SELECT 'detail', tipo_cia, side, nombre_corto, cod_cia, resultado_tecnico, pct_rt, resultado_financiero, pct_rf,
  resultado_operaciones, impuesto_ganancias, resultado, pct_result, primas_devengadas
FROM r WHERE side IS NOT NULL
UNION ALL
SELECT level, tipo_cia, side, NULL, NULL, CAST(coalesce(rt, 0) AS BIGINT), {PR.pct_sql('rt', 'pd', 'null', 1)},
  CAST(coalesce(rf, 0) AS BIGINT), {PR.pct_sql('rf', 'pd', 'null', 1)}, CAST(coalesce(ro, 0) AS BIGINT),
  CAST(coalesce(ig, 0) AS BIGINT), CAST(coalesce(res, 0) AS BIGINT), {PR.pct_sql('res', 'pd', 'null', 1)},
  CAST(coalesce(pd, 0) AS BIGINT)
FROM g
"""

SHARE_WITHIN_TYPE_SQL = f"""
WITH r AS (SELECT * FROM ({PR.COMPANY_GROWTH_SQL}) WHERE tipo_cia IN {TYPES_SQL}),
t AS (SELECT tipo_cia, CAST(sum(primas_emitidas) AS BIGINT) AS s FROM r GROUP BY tipo_cia),
d AS (
  SELECT r.*, CASE WHEN t.s <> 0 THEN CAST(r.primas_emitidas AS DOUBLE) * 100.0 / CAST(t.s AS DOUBLE) END AS share
  FROM r JOIN t ON t.tipo_cia = r.tipo_cia
)
SELECT 'detail' AS level, {LABEL_SQL} AS tipo_label, nombre_corto, cod_cia, primas_emitidas, share,
  (SELECT sum(e.share) FROM d e WHERE e.tipo_cia = d.tipo_cia
     AND (e.primas_emitidas > d.primas_emitidas OR (e.primas_emitidas = d.primas_emitidas AND e.cod_cia <= d.cod_cia)))
  AS running_share
FROM d
UNION ALL
SELECT 'subtotal', {LABEL_SQL}, NULL, NULL, s, CASE WHEN s <> 0 THEN 100.0 END, NULL FROM t
"""

SALARY_RATIOS_SQL = f"""
WITH r AS ({PR.SALARIES_SQL})
SELECT 'detail' AS level, tipo_cia, nombre_corto, cod_cia, total_primas_devengadas, total_gs_prod, total_sueldos,
  total_gs, gs_reaseguro, {_pct_sql('total_sueldos', 'total_primas_devengadas', 'zero')},
  {_pct_sql('total_gs_prod', 'total_primas_devengadas', 'zero')}, {_pct_sql('total_gs', 'total_primas_devengadas', 'zero')}
FROM r
UNION ALL
SELECT 'subtotal', tipo_cia, NULL, NULL, CAST(sum(total_primas_devengadas) AS BIGINT), CAST(sum(total_gs_prod) AS BIGINT),
  CAST(sum(total_sueldos) AS BIGINT), CAST(sum(total_gs) AS BIGINT), CAST(sum(gs_reaseguro) AS BIGINT),
  {_pct_sql('sum(total_sueldos)', 'sum(total_primas_devengadas)', 'zero')},
  {_pct_sql('sum(total_gs_prod)', 'sum(total_primas_devengadas)', 'zero')},
  {_pct_sql('sum(total_gs)', 'sum(total_primas_devengadas)', 'zero')}
FROM r GROUP BY tipo_cia
UNION ALL
SELECT 'total', NULL, NULL, NULL, CAST(sum(total_primas_devengadas) AS BIGINT), CAST(sum(total_gs_prod) AS BIGINT),
  CAST(sum(total_sueldos) AS BIGINT), CAST(sum(total_gs) AS BIGINT), CAST(sum(gs_reaseguro) AS BIGINT), NULL, NULL, NULL
FROM r
"""

TOTALS_REAL_ESTATE_SQL = f"""
WITH d AS (
  SELECT * FROM ({PR.REAL_ESTATE_SQL}) WHERE tipo_cia IN {TYPES_SQL}
    AND NOT (inmuebles_inversion = 0 AND inmuebles_uso_propio = 0 AND inmuebles_total = 0)
)
SELECT 'detail' AS level, tipo_cia, nombre_corto, cod_cia, inmuebles_inversion, inmuebles_uso_propio, inmuebles_total
FROM d
UNION ALL
SELECT 'total', t.tipo_cia, NULL, NULL, CAST(coalesce(sum(d.inmuebles_inversion), 0) AS BIGINT),
  CAST(coalesce(sum(d.inmuebles_uso_propio), 0) AS BIGINT), CAST(coalesce(sum(d.inmuebles_total), 0) AS BIGINT)
FROM (SELECT unnest(['Generales', 'Vida', 'Retiro', 'ART', 'M.T.P.P.']) AS tipo_cia) t
LEFT JOIN d ON d.tipo_cia = t.tipo_cia GROUP BY t.tipo_cia
"""

SOLVENCY_RATIOS_SQL = f"""
WITH r AS ({PR.SOLVENCY_SQL}),
g AS (
  SELECT 'subtotal' AS level, tipo_cia, sum(inmuebles_inversion) ii, sum(inversiones) inv, sum(disponibilidades) di,
    sum(deudas_con_asegurados) de FROM r GROUP BY tipo_cia
  UNION ALL
  SELECT 'total', NULL, sum(inmuebles_inversion), sum(inversiones), sum(disponibilidades), sum(deudas_con_asegurados) FROM r
)
SELECT 'detail', tipo_cia, nombre_corto, cod_cia, inmuebles_inversion, inversiones, disponibilidades, deudas_con_asegurados,
  CASE WHEN deudas_con_asegurados <> 0 THEN CAST(disponibilidades + inversiones AS DOUBLE) * 100.0
    / CAST(deudas_con_asegurados AS DOUBLE) END,
  CASE WHEN deudas_con_asegurados <> 0 THEN CAST(disponibilidades + inversiones + inmuebles_inversion AS DOUBLE) * 100.0
    / CAST(deudas_con_asegurados AS DOUBLE) END,
  deudas_con_asegurados = 0
FROM r
UNION ALL
SELECT level, tipo_cia, NULL, NULL, CAST(ii AS BIGINT), CAST(inv AS BIGINT), CAST(di AS BIGINT), CAST(de AS BIGINT),
  CASE WHEN de > 0 THEN CAST(di + inv AS DOUBLE) * 100.0 / CAST(de AS DOUBLE) ELSE 0.0 END,
  CASE WHEN de > 0 THEN CAST(di + inv + ii AS DOUBLE) * 100.0 / CAST(de AS DOUBLE) ELSE 0.0 END,
  false
FROM g
"""

MARKET_GROWTH_RANKING_SQL = f"""
WITH a AS ({PR.COMPANY_GROWTH_SQL}), r AS (SELECT * FROM a WHERE tipo_cia IN {TYPES_SQL})
SELECT 'detail' AS level,
  CAST((SELECT count(*) FROM r h WHERE h.primas_emitidas > r.primas_emitidas
        OR (h.primas_emitidas = r.primas_emitidas AND h.cod_cia < r.cod_cia)) + 1 AS INTEGER) AS position,
  {LABEL_SQL} AS tipo_label, nombre_corto, cod_cia, primas_emitidas, variacion, primas_anterior
FROM r
UNION ALL
SELECT 'total', NULL, NULL, NULL, NULL, CAST(coalesce(sum(primas_emitidas), 0) AS BIGINT),
  {_growth_sql('coalesce(sum(primas_emitidas), 0)', 'coalesce(sum(primas_anterior), 0)')},
  CAST(coalesce(sum(primas_anterior), 0) AS BIGINT)
FROM r
UNION ALL
SELECT 'total_all', NULL, NULL, NULL, NULL, CAST(coalesce(sum(primas_emitidas), 0) AS BIGINT),
  {_growth_sql('coalesce(sum(primas_emitidas), 0)', 'coalesce(sum(primas_anterior), 0)')},
  CAST(coalesce(sum(primas_anterior), 0) AS BIGINT)
FROM a
"""
