"""The thirteen period reports.

Every report reads the derived tables of one period: the sub-line concept
base at ``p``, the company concept base of ``p`` and the three corrected
premium tables.  Amounts are aggregated at company grain first and the
dimensions are joined afterwards (broadcast), so no report shuffles more
than one row per company and key.  Each report is returned in its contracted
column order; ``ordered`` applies its published row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balanza.config import REPORT_CONTRACTS, TECHNICAL_RESULT_EXCLUDED_SUBLINES
from balanza.functions.numbers import growth, percent
from balanza.operators.dimensions import with_company, with_line


class PeriodTables:
    """The derived tables one period's reports read, built on first use.

    ``subline_base`` holds concepts per company and sub-line (any periods;
    the reports keep ``p``), ``company_base`` the company concepts of ``p``,
    and the ``corrected_*`` tables the rebased premiums of ``p``.  Each may be
    given as a DataFrame or as a function returning one, so a report plans
    only the tables it reads.
    """

    TABLES = ("subline_base", "company_base", "corrected_subline", "corrected_line", "corrected_company")

    def __init__(self, p: int, companies: DataFrame, lines: DataFrame, **tables):
        unknown = set(tables) - set(self.TABLES)
        if unknown:
            raise TypeError(f"unknown period tables {sorted(unknown)}")
        self.p = p
        self.companies = companies
        self.lines = lines
        self._sources = tables
        self._built: dict[str, DataFrame] = {}

    def _table(self, name: str) -> DataFrame:
        if name not in self._built:
            source = self._sources[name]
            self._built[name] = source() if callable(source) else source
        return self._built[name]

    subline_base = property(lambda self: self._table("subline_base"))
    company_base = property(lambda self: self._table("company_base"))
    corrected_subline = property(lambda self: self._table("corrected_subline"))
    corrected_line = property(lambda self: self._table("corrected_line"))
    corrected_company = property(lambda self: self._table("corrected_company"))

    def subline_at_p(self) -> DataFrame:
        return self.subline_base.filter(F.col("periodo") == F.lit(self.p))

    def company_at_p(self) -> DataFrame:
        return self.company_base.filter(F.col("periodo") == F.lit(self.p))


def _sum(c: str, alias: str | None = None):
    return F.sum(c).cast("bigint").alias(alias or c)


def _company_sums(t: PeriodTables, columns: Sequence[tuple[str, str]]) -> DataFrame:
    return t.subline_at_p().groupBy("cod_cia").agg(*[_sum(c, a) for c, a in columns])


def balance_summary(t: PeriodTables) -> DataFrame:
    """``cuadro_nuevo``: written premiums, cash, investments, property, debts and equity."""
    premiums = _company_sums(t, [("primas_emitidas", "primas_emitidas")])
    rows = t.company_at_p().join(premiums, "cod_cia", "left")
    rows = with_company(rows, t.companies)
    out = rows.select(
        "tipo_cia", "nombre_corto", "cod_cia", "primas_emitidas", "disponibilidades", "inversiones",
        (F.col("inmuebles_inversion") + F.col("inmuebles_uso_propio")).alias("inmuebles"),
        (F.col("deudas_con_asegurados") - F.col("deudas_con_asegurados_ac_reaseguros")).alias("deudas_total_aseg"),
        "deudas_con_asegurados_ac_reaseguros",
        F.col("deudas_con_asegurados").alias("deudas_neto"),
        "patrimonio_neto", "inmuebles_inversion", "inmuebles_uso_propio",
    )
    return out


def technical_result(t: PeriodTables, excluded: Sequence[str] = TECHNICAL_RESULT_EXCLUDED_SUBLINES) -> DataFrame:
    """``cuadro_principal``: premiums, claims, expenses and result per line and company."""
    rows = t.subline_at_p().filter(~F.col("cod_subramo").isin(list(excluded)))
    rows = with_company(with_line(rows, t.lines, ["ramo_denominacion"]), t.companies, columns=["nombre_corto"])
    g = rows.groupBy("ramo_denominacion", "nombre_corto", "cod_cia").agg(
        _sum("primas_emitidas"), _sum("primas_devengadas"),
        _sum("siniestros_devengados", "siniestros"), _sum("gastos_totales_devengados", "gastos"),
    ).filter(F.col("primas_emitidas") != 0)
    resultado = F.col("primas_devengadas") - F.col("siniestros") - F.col("gastos")
    out = g.withColumn("resultado", resultado.cast("bigint")).select(
        "ramo_denominacion", "nombre_corto", "cod_cia", "primas_emitidas", "primas_devengadas", "siniestros",
        percent("siniestros", "primas_devengadas", "null", 2).alias("pct_stros"),
        "gastos",
        percent("gastos", "primas_devengadas", "null", 2).alias("pct_gastos"),
        "resultado",
        percent("resultado", "primas_devengadas", "null", 2).alias("pct_result"),
    )
    return out


def profit_loss(t: PeriodTables) -> DataFrame:
    """``ganaron_perdieron``: technical, financial and extraordinary results, tax and net result."""
    earned = _company_sums(t, [("primas_devengadas", "primas_devengadas")])
    rows = with_company(t.company_at_p().join(earned, "cod_cia", "left"), t.companies)
    resultado = (
        F.col("resultado_tecnico") + F.col("resultado_financiero") + F.col("resultado_operaciones")
        - F.col("impuesto_ganancias")
    ).cast("bigint")
    out = rows.withColumn("resultado", resultado).select(
        "tipo_cia", "nombre_corto", "cod_cia", "resultado_tecnico",
        percent("resultado_tecnico", "primas_devengadas", "null", 2).alias("pct_rt"),
        "resultado_financiero",
        percent("resultado_financiero", "primas_devengadas", "null", 2).alias("pct_rf"),
        "resultado_operaciones",
        (-F.col("impuesto_ganancias")).cast("bigint").alias("impuesto_ganancias"),
        "resultado",
        percent("resultado", "primas_devengadas", "null", 2).alias("pct_result"),
        "primas_devengadas",
    )
    return out


def _subline_shares(t: PeriodTables, with_prior: bool) -> DataFrame:
    rows = with_company(
        with_line(t.corrected_subline, t.lines, ["subramo_denominacion"]), t.companies, columns=["nombre_corto"]
    )
    aggs = [_sum("primas_emitidas", "primas")]
    if with_prior:
        aggs.append(_sum("primas_emitidas_anterior", "primas_anterior"))
    g = rows.groupBy("subramo_denominacion", "nombre_corto", "cod_cia").agg(*aggs)
    whole = Window.partitionBy("subramo_denominacion")
    running = whole.orderBy(F.col("primas").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Shares accumulate the integer amounts and divide once, so the result does
    # not depend on the order in which tied rows are summed.
    total = F.sum("primas").over(whole)
    return g.select(
        "*",
        percent("primas", total, "null", scale_first=True).alias("porcentaje"),
        percent(F.sum("primas").over(running), total, "null", scale_first=True).alias("porcentaje_acumulado"),
    )


def subline_share(t: PeriodTables) -> DataFrame:
    """``apertura_por_subramo``: rebased premiums per sub-line and company with share and running share."""
    out = _subline_shares(t, with_prior=False).select(
        "subramo_denominacion", "nombre_corto", "cod_cia", "primas", "porcentaje", "porcentaje_acumulado"
    )
    return out


def subline_growth(t: PeriodTables) -> DataFrame:
    """``apertura_por_subramo_comparativo``: the share report plus prior-year premiums and growth."""
    out = _subline_shares(t, with_prior=True).select(
        "subramo_denominacion", "nombre_corto", "cod_cia", "primas", "primas_anterior",
        growth("primas", "primas_anterior", "zero", 2).alias("variacion"),
        "porcentaje", "porcentaje_acumulado",
    )
    return out


def reinsurance(t: PeriodTables) -> DataFrame:
    """``primas_cedidas_reaseguro``: written, ceded and retained premiums with percentages."""
    g = _company_sums(t, [("primas_emitidas", "primas_emitidas"), ("primas_cedidas", "primas_cedidas")]).filter(
        F.col("primas_emitidas") != 0
    )
    g = g.withColumn("primas_retenidas", (F.col("primas_emitidas") - F.col("primas_cedidas")).cast("bigint"))
    out = with_company(g, t.companies).select(
        "tipo_cia", "nombre_corto", "cod_cia", "primas_emitidas", "primas_cedidas",
        percent("primas_cedidas", "primas_emitidas", "null", 2).alias("pct_cesion"),
        "primas_retenidas",
        F.when(F.col("primas_retenidas") == 0, F.lit(0.0))
        .otherwise(percent("primas_retenidas", "primas_emitidas", "null", 2))
        .alias("pct_ret"),
    )
    return out


def company_growth(t: PeriodTables) -> DataFrame:
    """``ranking_comparativo``: rebased premiums per company, a year earlier, and growth."""
    rows = with_company(t.corrected_company, t.companies)
    out = rows.select(
        "tipo_cia", "nombre_corto", "cod_cia", F.col("primas_emitidas").cast("bigint").alias("primas_emitidas"),
        growth("primas_emitidas", "primas_emitidas_anterior", "zero", 2).alias("variacion"),
        F.col("primas_emitidas_anterior").cast("bigint").alias("primas_anterior"),
    )
    return out


def line_growth(t: PeriodTables) -> DataFrame:
    """``ranking_comparativo_por_ramo``: rebased premiums per line and company with growth."""
    rows = with_company(t.corrected_line, t.companies, columns=["nombre_corto"])
    g = rows.groupBy("ramo_denominacion", "nombre_corto", "cod_cia").agg(
        _sum("primas_emitidas"), _sum("primas_emitidas_anterior", "primas_anterior")
    )
    out = g.select(
        "ramo_denominacion", "nombre_corto", "cod_cia", "primas_emitidas",
        growth("primas_emitidas", "primas_anterior", "zero", 2).alias("variacion"),
        "primas_anterior",
    )
    return out


def _expense_sums(t: PeriodTables) -> DataFrame:
    prod = F.col("gs_prod_comisiones") + F.col("gs_prod_otros") - F.col("gs_a_c_reaseguro")
    explot = (
        F.col("gs_exp_sueldos") + F.col("gs_exp_ret_sindicos") + F.col("gs_exp_honorarios")
        + F.col("gs_exp_impuestos") + F.col("gs_exp_publicidad") + F.col("gs_exp_otros")
        + F.col("gs_reaseg_act_prod")
    )
    return t.subline_at_p().groupBy("cod_cia").agg(
        _sum("primas_emitidas"),
        _sum("primas_devengadas", "total_primas_devengadas"),
        F.sum(prod).cast("bigint").alias("total_gs_prod"),
        F.sum(explot).cast("bigint").alias("total_gs_explot"),
        _sum("gs_exp_sueldos", "total_sueldos"),
        _sum("gastos_totales_devengados", "total_gs"),
        _sum("gs_a_c_reaseguro", "gs_reaseguro"),
    )


def salaries(t: PeriodTables) -> DataFrame:
    """``sueldos_y_gastos``: earned premiums, production expense, salaries, total and reinsurance expense."""
    rows = with_company(_expense_sums(t), t.companies, how="inner")
    out = rows.select(
        "nombre_corto", "cod_cia", "tipo_cia", "total_primas_devengadas", "total_gs_prod", "total_sueldos",
        "total_gs", "gs_reaseguro",
    )
    return out


def real_estate(t: PeriodTables) -> DataFrame:
    """``detalle_inmuebles``: investment and own-use property and their total."""
    rows = with_company(t.company_at_p(), t.companies)
    out = rows.select(
        "tipo_cia", "nombre_corto", "cod_cia", "inmuebles_inversion", "inmuebles_uso_propio",
        (F.col("inmuebles_inversion") + F.col("inmuebles_uso_propio")).cast("bigint").alias("inmuebles_total"),
    )
    return out


def expenses(t: PeriodTables) -> DataFrame:
    """``detalle_gastos``: production, operating and total expense over earned premiums."""
    rows = with_company(_expense_sums(t), t.companies, how="inner")
    out = rows.select(
        "tipo_cia", "nombre_corto", "cod_cia", "primas_emitidas", "total_primas_devengadas", "total_gs_prod",
        "total_gs_explot", "total_gs",
        percent("total_gs_prod", "total_primas_devengadas", "zero", 2).alias("pct_gastos_produccion"),
        percent("total_gs_explot", "total_primas_devengadas", "zero", 2).alias("pct_gastos_explotacion"),
        percent("total_gs", "total_primas_devengadas", "zero", 2).alias("pct_gastos_totales"),
    )
    return out


def investments(t: PeriodTables) -> DataFrame:
    """``distribucion_inversiones``: property and liquid investments and their shares."""
    rows = with_company(t.company_at_p(), t.companies).withColumn(
        "total_inv", (F.col("inmuebles_inversion") + F.col("inversiones")).cast("bigint")
    )
    out = rows.select(
        "tipo_cia", "nombre_corto", "cod_cia", "total_inv",
        F.col("inmuebles_inversion").alias("total_inv_inm"),
        F.col("inversiones").alias("total_inv_liq"),
        percent("inmuebles_inversion", "total_inv", "zero", 2).alias("pct_inmuebles_inversion"),
        percent("inversiones", "total_inv", "zero", 2).alias("pct_inversiones_liquidas"),
    )
    return out


def solvency(t: PeriodTables) -> DataFrame:
    """``indicadores_solvencia``: the four inputs of the solvency ratios."""
    rows = with_company(t.company_at_p(), t.companies)
    out = rows.select(
        "tipo_cia", "nombre_corto", "cod_cia", "inmuebles_inversion", "inversiones", "disponibilidades",
        "deudas_con_asegurados",
    )
    return out


# Report name -> builder, in publication order.
REPORT_BUILDERS = {
    "cuadro_nuevo": balance_summary,
    "cuadro_principal": technical_result,
    "ganaron_perdieron": profit_loss,
    "apertura_por_subramo": subline_share,
    "apertura_por_subramo_comparativo": subline_growth,
    "primas_cedidas_reaseguro": reinsurance,
    "ranking_comparativo": company_growth,
    "ranking_comparativo_por_ramo": line_growth,
    "sueldos_y_gastos": salaries,
    "detalle_inmuebles": real_estate,
    "detalle_gastos": expenses,
    "distribucion_inversiones": investments,
    "indicadores_solvencia": solvency,
}

assert tuple(REPORT_BUILDERS) == tuple(REPORT_CONTRACTS)


# Report name -> the row order it is published in.  Builders return unsorted
# frames so that totals and checks built on a report never pay for a global
# sort; the order is applied only where a report is shown or written.
REPORT_ORDER = {
    "cuadro_nuevo": (("tipo_cia", "asc"), ("primas_emitidas", "desc")),
    "cuadro_principal": (("ramo_denominacion", "asc"), ("primas_emitidas", "desc")),
    "ganaron_perdieron": (("tipo_cia", "asc"), ("resultado", "desc")),
    "apertura_por_subramo": (("subramo_denominacion", "asc"), ("primas", "desc")),
    "apertura_por_subramo_comparativo": (("subramo_denominacion", "asc"), ("primas", "desc")),
    "primas_cedidas_reaseguro": (("tipo_cia", "asc"), ("nombre_corto", "asc")),
    "ranking_comparativo": (("tipo_cia", "asc"), ("nombre_corto", "asc")),
    "ranking_comparativo_por_ramo": (("ramo_denominacion", "asc"), ("nombre_corto", "asc")),
    "sueldos_y_gastos": (("tipo_cia", "asc"), ("nombre_corto", "asc")),
    "detalle_inmuebles": (("tipo_cia", "asc"), ("inmuebles_total", "desc")),
    "detalle_gastos": (("tipo_cia", "asc"), ("primas_emitidas", "desc")),
    "distribucion_inversiones": (("tipo_cia", "asc"), ("nombre_corto", "asc")),
    "indicadores_solvencia": (("tipo_cia", "asc"), ("nombre_corto", "asc")),
}


def ordered(name: str, df: DataFrame) -> DataFrame:
    """The report in its published row order: ascending keys put NULL first, descending ones last."""
    keys = [
        F.col(c).asc_nulls_first() if direction == "asc" else F.col(c).desc_nulls_last()
        for c, direction in REPORT_ORDER[name]
    ]
    return df.orderBy(*keys)


def period_reports(t: PeriodTables, only: str | None = None) -> dict[str, DataFrame]:
    """All thirteen reports of the period, or only the one named."""
    names = [only] if only else list(REPORT_BUILDERS)
    unknown = [n for n in names if n not in REPORT_BUILDERS]
    if unknown:
        raise KeyError(f"unknown report {unknown[0]!r}")
    return {n: REPORT_BUILDERS[n](t) for n in names}
