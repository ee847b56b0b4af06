"""The thirteen period reports, read from a folder of tables.

Each function builds the period's derived tables lazily from the stored
ledger, account map, concept catalogue and dimensions, then runs one report.
Only the derived tables a report needs are ever computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balanza.operators import concepts as C
from balanza.operators import fiscal
from balanza.operators import reports as R
from balanza.operators.totals import in_thousands
from balanza.plans import base as B
from balanza.sources.tables import Tables


def period_tables(t: Tables, p: int | None = None) -> R.PeriodTables:
    """The derived tables of period ``p`` (default: the latest stored period), as lazy plans."""
    p = B.resolve_period(t, p)
    acc = B.accounts_of(t)
    return R.PeriodTables(
        p=p,
        companies=t.insurers,
        lines=t.sub_lines,
        subline_base=lambda: C.concepts_by_subline(t.ledger.filter(F.col("periodo") == F.lit(p)), acc),
        company_base=lambda: C.concepts_by_company(t.ledger, acc, p),
        corrected_subline=lambda: fiscal.corrected_premiums(B.premium_rows_by_subline(t), ["cod_cia", "cod_subramo"], p),
        corrected_line=lambda: fiscal.corrected_premiums(B.premium_rows_by_line(t), ["cod_cia", "ramo_denominacion"], p),
        corrected_company=lambda: fiscal.corrected_premiums(B.premium_rows_by_subline(t), ["cod_cia"], p),
    )


def report_thousands(spark: SparkSession, root: str, p: int | None = None, report: str = "cuadro_principal") -> DataFrame:
    """Any report by name, with its amounts in thousands of pesos as the workbooks print them.

    Names, codes and percentages stay as in the report, and no row is dropped where its amounts become 0.
    """
    rows = _run(spark, root, p, report)
    amounts = [name for name, kind in rows.dtypes if kind == "bigint" and name != "cod_cia"]
    return in_thousands(rows, amounts)


def _run(spark: SparkSession, root: str, p: int | None, report: str) -> DataFrame:
    return R.ordered(report, R.REPORT_BUILDERS[report](period_tables(Tables(spark, root), p)))


def report_balance_summary(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Balance summary per company (``cuadro_nuevo``)."""
    return _run(spark, root, p, "cuadro_nuevo")


def report_technical_result(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Technical result per line and company (``cuadro_principal``)."""
    return _run(spark, root, p, "cuadro_principal")


def report_profit_loss(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Results, tax and net result per company (``ganaron_perdieron``)."""
    return _run(spark, root, p, "ganaron_perdieron")


def report_subline_share(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Rebased premiums per sub-line and company with shares (``apertura_por_subramo``)."""
    return _run(spark, root, p, "apertura_por_subramo")


def report_subline_growth(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Sub-line shares with prior-year premiums and growth (``apertura_por_subramo_comparativo``)."""
    return _run(spark, root, p, "apertura_por_subramo_comparativo")


def report_reinsurance(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Written, ceded and retained premiums per company (``primas_cedidas_reaseguro``)."""
    return _run(spark, root, p, "primas_cedidas_reaseguro")


def report_company_growth(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Rebased premiums per company with growth (``ranking_comparativo``)."""
    return _run(spark, root, p, "ranking_comparativo")


def report_line_growth(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Rebased premiums per line and company with growth (``ranking_comparativo_por_ramo``)."""
    return _run(spark, root, p, "ranking_comparativo_por_ramo")


def report_salaries(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Earned premiums and expenses per listed company (``sueldos_y_gastos``)."""
    return _run(spark, root, p, "sueldos_y_gastos")


def report_real_estate(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Investment and own-use property per company (``detalle_inmuebles``)."""
    return _run(spark, root, p, "detalle_inmuebles")


def report_expenses(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Expense ratios per listed company (``detalle_gastos``)."""
    return _run(spark, root, p, "detalle_gastos")


def report_investments(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Investment mix per company (``distribucion_inversiones``)."""
    return _run(spark, root, p, "distribucion_inversiones")


def report_solvency(spark: SparkSession, root: str, p: int | None = None) -> DataFrame:
    """Solvency inputs per company (``indicadores_solvencia``)."""
    return _run(spark, root, p, "indicadores_solvencia")


# DuckDB statements of the reports at the latest stored period.


def round2_sql(expr: str, places: int = 2) -> str:
    scale = 10 ** places
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5) / {scale} + 0.0)"


def pct_sql(num: str, den: str, guard: str, places: int | None = 2) -> str:
    value = f"(CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) * 100.0)"
    if places is not None:
        value = round2_sql(value, places)
    if guard == "null":
        return f"CASE WHEN {den} <> 0 THEN {value} END"
    if guard == "zero":
        return f"CASE WHEN {den} = 0 THEN 0.0 ELSE {value} END"
    return f"CASE WHEN {den} > 0 THEN {value} ELSE 0.0 END"


def growth_sql(cur: str, prior: str, guard: str = "zero", places: int | None = 2) -> str:
    value = f"((CAST({cur} AS DOUBLE) / CAST({prior} AS DOUBLE) - 1.0) * 100.0)"
    if places is not None:
        value = round2_sql(value, places)
    if guard == "zero":
        return f"CASE WHEN {prior} = 0 THEN 0.0 ELSE {value} END"
    return f"CASE WHEN {prior} > 0 THEN {value} ELSE 0.0 END"


A1_AT_P_SQL = f"SELECT * FROM ({B.CONCEPTS_BY_SUBLINE_SQL}) WHERE periodo = {B.LATEST_PERIOD_SQL}"
COMPANY_JOIN_SQL = "LEFT JOIN insurers i ON TRY_CAST(trim(x.cod_cia) AS BIGINT) = i.cod_cia"

BALANCE_SUMMARY_SQL = f"""
SELECT i.tipo_cia, i.nombre_corto, i.cod_cia,
  (SELECT CAST(sum(s.primas_emitidas) AS BIGINT) FROM ({A1_AT_P_SQL}) s WHERE s.cod_cia = x.cod_cia) AS primas_emitidas,
  x.disponibilidades, x.inversiones, x.inmuebles_inversion + x.inmuebles_uso_propio AS inmuebles,
  x.deudas_con_asegurados - x.deudas_con_asegurados_ac_reaseguros AS deudas_total_aseg,
  x.deudas_con_asegurados_ac_reaseguros, x.deudas_con_asegurados AS deudas_neto, x.patrimonio_neto,
  x.inmuebles_inversion, x.inmuebles_uso_propio
FROM ({B.CONCEPTS_BY_COMPANY_SQL}) x {COMPANY_JOIN_SQL}
"""

TECHNICAL_RESULT_SQL = f"""
WITH g AS (
  SELECT l.ramo_denominacion, i.nombre_corto, i.cod_cia,
    CAST(sum(x.primas_emitidas) AS BIGINT) AS primas_emitidas,
    CAST(sum(x.primas_devengadas) AS BIGINT) AS primas_devengadas,
    CAST(sum(x.siniestros_devengados) AS BIGINT) AS siniestros,
    CAST(sum(x.gastos_totales_devengados) AS BIGINT) AS gastos
  FROM ({A1_AT_P_SQL}) x
  LEFT JOIN sub_lines l ON l.cod_subramo = x.cod_subramo
  {COMPANY_JOIN_SQL}
  WHERE x.cod_subramo NOT IN ('2.070.01', '2.070.02', '3.000.99')
  GROUP BY ALL
)
SELECT ramo_denominacion, nombre_corto, cod_cia, primas_emitidas, primas_devengadas, siniestros,
  {pct_sql('siniestros', 'primas_devengadas', 'null')} AS pct_stros, gastos,
  {pct_sql('gastos', 'primas_devengadas', 'null')} AS pct_gastos,
  primas_devengadas - siniestros - gastos AS resultado,
  {pct_sql('(primas_devengadas - siniestros - gastos)', 'primas_devengadas', 'null')} AS pct_result
FROM g WHERE primas_emitidas <> 0
"""

PROFIT_LOSS_SQL = f"""
WITH b AS (
  SELECT x.*, i.tipo_cia, i.nombre_corto, i.cod_cia AS dim_cia,
    (SELECT CAST(sum(s.primas_devengadas) AS BIGINT) FROM ({A1_AT_P_SQL}) s WHERE s.cod_cia = x.cod_cia) AS pd,
    x.resultado_tecnico + x.resultado_financiero + x.resultado_operaciones - x.impuesto_ganancias AS res
  FROM ({B.CONCEPTS_BY_COMPANY_SQL}) x {COMPANY_JOIN_SQL}
)
SELECT tipo_cia, nombre_corto, dim_cia AS cod_cia, resultado_tecnico, {pct_sql('resultado_tecnico', 'pd', 'null')} AS pct_rt,
  resultado_financiero, {pct_sql('resultado_financiero', 'pd', 'null')} AS pct_rf, resultado_operaciones,
  -impuesto_ganancias AS impuesto_ganancias, res AS resultado, {pct_sql('res', 'pd', 'null')} AS pct_result,
  pd AS primas_devengadas
FROM b
"""


def _subline_share_sql(with_prior: bool) -> str:
    prior = ", CAST(sum(x.primas_emitidas_anterior) AS BIGINT) AS primas_anterior" if with_prior else ""
    prior_out = (
        f"primas_anterior, {growth_sql('primas', 'primas_anterior')} AS variacion, " if with_prior else ""
    )
    return f"""
WITH g AS (
  SELECT l.subramo_denominacion, i.nombre_corto, i.cod_cia, CAST(sum(x.primas_emitidas) AS BIGINT) AS primas{prior}
  FROM ({B.CORRECTED_BY_SUBLINE_SQL}) x
  LEFT JOIN sub_lines l ON l.cod_subramo = x.cod_subramo
  {COMPANY_JOIN_SQL}
  GROUP BY ALL
), t AS (
  SELECT g.*,
    (SELECT sum(h.primas) FROM g h WHERE h.subramo_denominacion IS NOT DISTINCT FROM g.subramo_denominacion) AS total,
    (SELECT sum(h.primas) FROM g h WHERE h.subramo_denominacion IS NOT DISTINCT FROM g.subramo_denominacion
       AND h.primas >= g.primas) AS running
  FROM g
)
SELECT subramo_denominacion, nombre_corto, cod_cia, primas, {prior_out}
  CASE WHEN total <> 0 THEN CAST(primas AS DOUBLE) * 100.0 / CAST(total AS DOUBLE) END AS porcentaje,
  CASE WHEN total <> 0 THEN CAST(running AS DOUBLE) * 100.0 / CAST(total AS DOUBLE) END AS porcentaje_acumulado
FROM t
"""


SUBLINE_SHARE_SQL = _subline_share_sql(False)
SUBLINE_GROWTH_SQL = _subline_share_sql(True)

REINSURANCE_SQL = f"""
WITH g AS (
  SELECT cod_cia, CAST(sum(primas_emitidas) AS BIGINT) AS pe, CAST(sum(primas_cedidas) AS BIGINT) AS pc
  FROM ({A1_AT_P_SQL}) GROUP BY cod_cia
)
SELECT i.tipo_cia, i.nombre_corto, i.cod_cia, x.pe AS primas_emitidas, x.pc AS primas_cedidas,
  {pct_sql('x.pc', 'x.pe', 'null')} AS pct_cesion, x.pe - x.pc AS primas_retenidas,
  CASE WHEN x.pe - x.pc = 0 THEN 0.0 ELSE {pct_sql('(x.pe - x.pc)', 'x.pe', 'null')} END AS pct_ret
FROM g x {COMPANY_JOIN_SQL} WHERE x.pe <> 0
"""

COMPANY_GROWTH_SQL = f"""
SELECT i.tipo_cia, i.nombre_corto, i.cod_cia, x.primas_emitidas,
  {growth_sql('x.primas_emitidas', 'x.primas_emitidas_anterior')} AS variacion,
  x.primas_emitidas_anterior AS primas_anterior
FROM ({B.CORRECTED_BY_COMPANY_SQL}) x {COMPANY_JOIN_SQL}
"""

LINE_GROWTH_SQL = f"""
WITH g AS (
  SELECT x.ramo_denominacion, i.nombre_corto, i.cod_cia, CAST(sum(x.primas_emitidas) AS BIGINT) AS primas_emitidas,
    CAST(sum(x.primas_emitidas_anterior) AS BIGINT) AS primas_anterior
  FROM ({B.CORRECTED_BY_LINE_SQL}) x {COMPANY_JOIN_SQL}
  GROUP BY ALL
)
SELECT ramo_denominacion, nombre_corto, cod_cia, primas_emitidas,
  {growth_sql('primas_emitidas', 'primas_anterior')} AS variacion, primas_anterior
FROM g
"""

EXPENSE_SUMS_SQL = f"""
SELECT cod_cia, CAST(sum(primas_emitidas) AS BIGINT) AS primas_emitidas,
  CAST(sum(primas_devengadas) AS BIGINT) AS total_primas_devengadas,
  CAST(sum(gs_prod_comisiones + gs_prod_otros - gs_a_c_reaseguro) AS BIGINT) AS total_gs_prod,
  CAST(sum(gs_exp_sueldos + gs_exp_ret_sindicos + gs_exp_honorarios + gs_exp_impuestos + gs_exp_publicidad
           + gs_exp_otros + gs_reaseg_act_prod) AS BIGINT) AS total_gs_explot,
  CAST(sum(gs_exp_sueldos) AS BIGINT) AS total_sueldos,
  CAST(sum(gastos_totales_devengados) AS BIGINT) AS total_gs,
  CAST(sum(gs_a_c_reaseguro) AS BIGINT) AS gs_reaseguro
FROM ({A1_AT_P_SQL}) GROUP BY cod_cia
"""

SALARIES_SQL = f"""
SELECT i.nombre_corto, i.cod_cia, i.tipo_cia, x.total_primas_devengadas, x.total_gs_prod, x.total_sueldos,
  x.total_gs, x.gs_reaseguro
FROM ({EXPENSE_SUMS_SQL}) x JOIN insurers i ON TRY_CAST(trim(x.cod_cia) AS BIGINT) = i.cod_cia
"""

REAL_ESTATE_SQL = f"""
SELECT i.tipo_cia, i.nombre_corto, i.cod_cia, x.inmuebles_inversion, x.inmuebles_uso_propio,
  x.inmuebles_inversion + x.inmuebles_uso_propio AS inmuebles_total
FROM ({B.CONCEPTS_BY_COMPANY_SQL}) x {COMPANY_JOIN_SQL}
"""

EXPENSES_SQL = f"""
SELECT i.tipo_cia, i.nombre_corto, i.cod_cia, x.primas_emitidas, x.total_primas_devengadas, x.total_gs_prod,
  x.total_gs_explot, x.total_gs,
  {pct_sql('x.total_gs_prod', 'x.total_primas_devengadas', 'zero')} AS pct_gastos_produccion,
  {pct_sql('x.total_gs_explot', 'x.total_primas_devengadas', 'zero')} AS pct_gastos_explotacion,
  {pct_sql('x.total_gs', 'x.total_primas_devengadas', 'zero')} AS pct_gastos_totales
FROM ({EXPENSE_SUMS_SQL}) x JOIN insurers i ON TRY_CAST(trim(x.cod_cia) AS BIGINT) = i.cod_cia
"""

INVESTMENTS_SQL = f"""
SELECT i.tipo_cia, i.nombre_corto, i.cod_cia, x.inmuebles_inversion + x.inversiones AS total_inv,
  x.inmuebles_inversion AS total_inv_inm, x.inversiones AS total_inv_liq,
  {pct_sql('x.inmuebles_inversion', '(x.inmuebles_inversion + x.inversiones)', 'zero')} AS pct_inmuebles_inversion,
  {pct_sql('x.inversiones', '(x.inmuebles_inversion + x.inversiones)', 'zero')} AS pct_inversiones_liquidas
FROM ({B.CONCEPTS_BY_COMPANY_SQL}) x {COMPANY_JOIN_SQL}
"""

SOLVENCY_SQL = f"""
SELECT i.tipo_cia, i.nombre_corto, i.cod_cia, x.inmuebles_inversion, x.inversiones, x.disponibilidades,
  x.deudas_con_asegurados
FROM ({B.CONCEPTS_BY_COMPANY_SQL}) x {COMPANY_JOIN_SQL}
"""

_AMOUNTS = ("primas_emitidas", "primas_devengadas", "siniestros", "gastos", "resultado")
REPORT_THOUSANDS_SQL = f"""
SELECT * REPLACE ({", ".join(f"CAST(round({c} / 1000.0) AS BIGINT) AS {c}" for c in _AMOUNTS)}) FROM ({TECHNICAL_RESULT_SQL})
"""
