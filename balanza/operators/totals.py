"""Subtotals, totals, rankings and shares over the period reports.

The workbooks published with each period add per-type, per-line and market
totals to the company-grain reports.  Reports hold at most one row per
company and key, so every total here is a small aggregation; it is written
as ``groupBy`` / ``rollup`` plus ``unionByName`` with the detail rows, and
the ``level`` column tells detail, subtotal and total rows apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balanza.config import COMPANY_TYPES, SUBLINE_GROUP_NAMES, SUBLINE_LABELS, TECHNICAL_SECTIONS
from balanza.functions.numbers import growth, percent, thousands


def type_label(c: Column | str = "tipo_cia") -> Column:
    """The company type as shown in the workbooks: ``M.T.P.P.`` reads ``MTTP``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit("M.T.P.P."), F.lit("MTTP")).otherwise(c)


def in_thousands(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The listed amounts shown in thousands of pesos, rounded half away from zero, as the workbooks print them."""
    wanted = set(columns)
    return df.select(*[thousands(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def _sums(columns: Sequence[str]) -> list[Column]:
    return [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns]


def _level(name: str) -> Column:
    return F.lit(name).alias("level")


def _null(name: str, dtype: str) -> Column:
    return F.lit(None).cast(dtype).alias(name)


def _of_types(df: DataFrame, types: Sequence[str]) -> DataFrame:
    return df.filter(F.col("tipo_cia").isin(list(types)))


def rank_within(group: Sequence[str], order: Sequence[Column]) -> Column:
    """Position 1, 2, ... of each row within its ``group`` (the whole frame when empty) in ``order``.

    Used on report rows, one per company and key; with no group the window
    is global, which the company count bounds.
    """
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return F.row_number().over(w).cast("int")


def _ranked(df: DataFrame) -> Column:
    return rank_within([], [F.col("primas_emitidas").desc_nulls_last(), F.col("cod_cia").asc_nulls_last()])


def production_ranking(company_growth: DataFrame, scope: str = "all") -> DataFrame:
    """Companies of one type (or of all five) ranked by rebased written premiums, with a total.

    The ranking is a global order over one row per company, bounded by the
    number of listed companies.
    """
    types = list(COMPANY_TYPES) if scope == "all" else [scope]
    rows = _of_types(company_growth, types)
    detail = rows.select(
        F.lit(scope).alias("scope"), _level("detail"), _ranked(rows).alias("position"),
        "nombre_corto", F.col("cod_cia").cast("bigint").alias("cod_cia"), "primas_emitidas",
    )
    total = rows.agg(*_sums(["primas_emitidas"])).select(
        F.lit(scope).alias("scope"), _level("total"), _null("position", "int"), _null("nombre_corto", "string"),
        _null("cod_cia", "bigint"), "primas_emitidas",
    )
    return detail.unionByName(total)


def share_within_type(company_growth: DataFrame) -> DataFrame:
    """Each company's share of its type's premiums and its running share, plus type subtotals."""
    rows = _of_types(company_growth, COMPANY_TYPES)
    by_type = Window.partitionBy("tipo_cia")
    order = by_type.orderBy(F.col("primas_emitidas").desc_nulls_last(), F.col("cod_cia").asc_nulls_last())
    shared = rows.select(
        "tipo_cia", "nombre_corto", "cod_cia", "primas_emitidas",
        percent("primas_emitidas", F.sum("primas_emitidas").over(by_type), "null", scale_first=True).alias("share"),
    )
    detail = shared.select(
        _level("detail"), type_label().alias("tipo_label"), "nombre_corto", F.col("cod_cia").cast("bigint"),
        "primas_emitidas", "share",
        F.sum("share").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running_share"),
    )
    subtotal = rows.groupBy("tipo_cia").agg(*_sums(["primas_emitidas"])).select(
        _level("subtotal"), type_label().alias("tipo_label"), _null("nombre_corto", "string"),
        _null("cod_cia", "bigint"), "primas_emitidas",
        F.when(F.col("primas_emitidas") != 0, F.lit(100.0)).alias("share"), _null("running_share", "double"),
    )
    return detail.unionByName(subtotal)


def market_mix(company_growth: DataFrame) -> DataFrame:
    """Premiums and market percentage per company type, with a total row of 100."""
    per_type = _of_types(company_growth, COMPANY_TYPES).groupBy("tipo_cia").agg(*_sums(["primas_emitidas"]))
    overall = F.sum("primas_emitidas").over(Window.partitionBy())
    detail = per_type.select(
        _level("detail"), type_label().alias("tipo_label"), "primas_emitidas",
        percent("primas_emitidas", overall, "null", scale_first=True).alias("pct"),
    )
    total = per_type.agg(*_sums(["primas_emitidas"])).select(
        _level("total"), _null("tipo_label", "string"), "primas_emitidas", F.lit(100.0).alias("pct")
    )
    return detail.unionByName(total)


def _with_grouping(df: DataFrame, key: str, amounts: Sequence[str]) -> DataFrame:
    """One row per ``key`` value (NULL is a group of its own) and a total, via ``rollup``."""
    return df.rollup(key).agg(*_sums(amounts), F.grouping_id().alias("_gid")).select(
        F.when(F.col("_gid") == 0, F.lit("subtotal")).otherwise(F.lit("total")).alias("level"),
        F.when(F.col("_gid") == 0, F.col(key)).alias(key),
        *amounts,
    )


SALARY_AMOUNTS = ("total_primas_devengadas", "total_gs_prod", "total_sueldos", "total_gs", "gs_reaseguro")


def salary_ratios(salaries: DataFrame) -> DataFrame:
    """Salary and expense ratios per company and per type, with a grand total of the amounts."""

    def ratios(df: DataFrame) -> list[Column]:
        den = "total_primas_devengadas"
        return [
            percent("total_sueldos", den, "zero").alias("pct_sueldos"),
            percent("total_gs_prod", den, "zero").alias("pct_gs_prod"),
            percent("total_gs", den, "zero").alias("pct_gs_total"),
        ]

    detail = salaries.select(
        _level("detail"), "tipo_cia", "nombre_corto", F.col("cod_cia").cast("bigint"), *SALARY_AMOUNTS,
        *ratios(salaries),
    )
    grouped = _with_grouping(salaries, "tipo_cia", SALARY_AMOUNTS)
    subtotal = grouped.filter(F.col("level") == "subtotal").select(
        "level", "tipo_cia", _null("nombre_corto", "string"), _null("cod_cia", "bigint"), *SALARY_AMOUNTS,
        *ratios(grouped),
    )
    total = grouped.filter(F.col("level") == "total").select(
        "level", "tipo_cia", _null("nombre_corto", "string"), _null("cod_cia", "bigint"), *SALARY_AMOUNTS,
        _null("pct_sueldos", "double"), _null("pct_gs_prod", "double"), _null("pct_gs_total", "double"),
    )
    return detail.unionByName(subtotal).unionByName(total)


EXPENSE_AMOUNTS = ("primas_emitidas", "total_primas_devengadas", "total_gs_prod", "total_gs_explot", "total_gs")


def totals_expenses(expenses: DataFrame) -> DataFrame:
    """The three expense ratios per company type and for the whole market."""
    den = "total_primas_devengadas"
    return _with_grouping(expenses, "tipo_cia", EXPENSE_AMOUNTS).select(
        "level", "tipo_cia", *EXPENSE_AMOUNTS,
        percent("total_gs_prod", den, "positive").alias("pct_gastos_produccion"),
        percent("total_gs_explot", den, "positive").alias("pct_gastos_explotacion"),
        percent("total_gs", den, "positive").alias("pct_gastos_totales"),
    )


REAL_ESTATE_AMOUNTS = ("inmuebles_inversion", "inmuebles_uso_propio", "inmuebles_total")


def totals_real_estate(real_estate: DataFrame, types: Sequence[str] = COMPANY_TYPES) -> DataFrame:
    """Companies holding real estate, with a total per listed type (zeros for a type with none)."""
    holders = _of_types(real_estate, types).filter(
        ~((F.col("inmuebles_inversion") == 0) & (F.col("inmuebles_uso_propio") == 0) & (F.col("inmuebles_total") == 0))
    )
    detail = holders.select(
        _level("detail"), "tipo_cia", "nombre_corto", F.col("cod_cia").cast("bigint"), *REAL_ESTATE_AMOUNTS
    )
    listed = real_estate.sparkSession.createDataFrame([(t,) for t in types], "tipo_cia string")
    sums = holders.groupBy("tipo_cia").agg(*_sums(REAL_ESTATE_AMOUNTS))
    total = listed.join(F.broadcast(sums), "tipo_cia", "left").select(
        _level("total"), "tipo_cia", _null("nombre_corto", "string"), _null("cod_cia", "bigint"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in REAL_ESTATE_AMOUNTS],
    )
    return detail.unionByName(total)


INVESTMENT_AMOUNTS = ("total_inv", "total_inv_inm", "total_inv_liq")


def totals_investments(investments: DataFrame) -> DataFrame:
    """Investment mix per company type and for the whole market."""
    return _with_grouping(investments, "tipo_cia", INVESTMENT_AMOUNTS).select(
        "level", "tipo_cia", *INVESTMENT_AMOUNTS,
        percent("total_inv_inm", "total_inv", "positive").alias("pct_inmuebles_inversion"),
        percent("total_inv_liq", "total_inv", "positive").alias("pct_inversiones_liquidas"),
    )


SOLVENCY_AMOUNTS = ("inmuebles_inversion", "inversiones", "disponibilidades", "deudas_con_asegurados")


def solvency_ratios(solvency: DataFrame) -> DataFrame:
    """Liquid assets over policyholder debts, with and without investment property.

    Companies without debts get NULL ratios and ``sin_deudas``; subtotals per
    type and the market total divide the summed amounts.
    """
    liquid = F.col("disponibilidades") + F.col("inversiones")
    with_property = liquid + F.col("inmuebles_inversion")
    debt = "deudas_con_asegurados"
    detail = solvency.select(
        _level("detail"), "tipo_cia", "nombre_corto", F.col("cod_cia").cast("bigint"), *SOLVENCY_AMOUNTS,
        percent(liquid, debt, "null", scale_first=True).alias("ratio1"),
        percent(with_property, debt, "null", scale_first=True).alias("ratio2"),
        (F.col(debt) == 0).alias("sin_deudas"),
    )
    grouped = _with_grouping(solvency, "tipo_cia", SOLVENCY_AMOUNTS).select(
        "level", "tipo_cia", _null("nombre_corto", "string"), _null("cod_cia", "bigint"), *SOLVENCY_AMOUNTS,
        percent(liquid, debt, "positive", scale_first=True).alias("ratio1"),
        percent(with_property, debt, "positive", scale_first=True).alias("ratio2"),
        F.lit(False).alias("sin_deudas"),
    )
    return detail.unionByName(grouped)


BALANCE_AMOUNTS = (
    "primas_emitidas", "disponibilidades", "inversiones", "inmuebles", "deudas_total_aseg",
    "deudas_con_asegurados_ac_reaseguros", "deudas_neto", "patrimonio_neto",
)


def totals_balance_summary(balance_summary: DataFrame) -> DataFrame:
    """Per company type, the sums of the balance summary's eight amounts."""
    return (
        balance_summary.filter(F.col("tipo_cia").isNotNull())
        .groupBy("tipo_cia")
        .agg(*_sums(BALANCE_AMOUNTS))
    )


def classify_lines(technical_result: DataFrame, sections: Sequence[tuple[str, str, str]] = TECHNICAL_SECTIONS) -> DataFrame:
    """Attach each line's workbook section and display label; lines of no section are dropped."""
    spark = technical_result.sparkSession
    lookup = spark.createDataFrame(list(sections), "section string, ramo_denominacion string, ramo_label string")
    return technical_result.join(F.broadcast(lookup), "ramo_denominacion", "inner")


TECHNICAL_AMOUNTS = ("primas_emitidas", "primas_devengadas", "siniestros", "gastos", "resultado")


def totals_technical_result(technical_result: DataFrame) -> DataFrame:
    """The technical-result workbook: details per section and line, line totals and section market totals.

    Only the Generales and Vida sections carry a market total.  Total ratios
    are rounded to one place; a zero denominator gives NULL.
    """
    rows = classify_lines(technical_result)
    detail = rows.select(
        "section", _level("detail"), "ramo_label", "ramo_denominacion", "nombre_corto",
        F.col("cod_cia").cast("bigint"), *TECHNICAL_AMOUNTS, "pct_stros", "pct_gastos", "pct_result",
    )
    g = rows.rollup("section", "ramo_denominacion", "ramo_label").agg(
        *_sums(TECHNICAL_AMOUNTS), F.grouping_id().alias("_gid")
    )
    # _gid 0: a line; 3: a section (line and label rolled up); the grand total is not wanted.
    g = g.filter((F.col("_gid") == 0) | ((F.col("_gid") == 3) & F.col("section").isin("Generales", "Vida")))

    def pct(c: str) -> Column:
        return percent(c, "primas_devengadas", "null", 1)

    totals = g.select(
        "section",
        F.when(F.col("_gid") == 0, F.lit("line_total")).otherwise(F.lit("market_total")).alias("level"),
        F.when(F.col("_gid") == 0, F.col("ramo_label")).otherwise(F.lit("TOTAL DEL MERCADO")).alias("ramo_label"),
        "ramo_denominacion", _null("nombre_corto", "string"), _null("cod_cia", "bigint"), *TECHNICAL_AMOUNTS,
        pct("siniestros").alias("pct_stros"), pct("gastos").alias("pct_gastos"), pct("resultado").alias("pct_result"),
    )
    return detail.unionByName(totals)


def winners_and_losers(profit_loss: DataFrame) -> DataFrame:
    """Per type, companies with a profit and with a loss, each side totalled, and a type total."""
    amounts = (
        "resultado_tecnico", "resultado_financiero", "resultado_operaciones", "impuesto_ganancias", "resultado",
        "primas_devengadas",
    )
    rows = profit_loss.filter(F.col("tipo_cia").isNotNull()).withColumn(
        "side",
        F.when(F.col("resultado") > 0, F.lit("ganaron")).when(F.col("resultado") < 0, F.lit("perdieron")),
    )
    detail = rows.filter(F.col("side").isNotNull()).select(
        _level("detail"), "tipo_cia", "side", "nombre_corto", F.col("cod_cia").cast("bigint"),
        *amounts, "pct_rt", "pct_rf", "pct_result",
    )

    def pct(c: str) -> Column:
        return percent(c, "primas_devengadas", "null", 1)

    grouped = rows.rollup("tipo_cia", "side").agg(*_sums(amounts), F.grouping_id().alias("_gid"))
    # _gid 0: a type and side (break-even rows, with side NULL, are left out); 1: a whole type.
    grouped = grouped.filter(((F.col("_gid") == 0) & F.col("side").isNotNull()) | (F.col("_gid") == 1))
    grouped = grouped.filter(F.col("tipo_cia").isNotNull()).select(
        F.when(F.col("_gid") == 0, F.lit("subtotal")).otherwise(F.lit("total")).alias("level"),
        "tipo_cia", F.when(F.col("_gid") == 0, F.col("side")).alias("side"),
        _null("nombre_corto", "string"), _null("cod_cia", "bigint"), *amounts,
        pct("resultado_tecnico").alias("pct_rt"), pct("resultado_financiero").alias("pct_rf"),
        pct("resultado").alias("pct_result"),
    )
    return detail.unionByName(grouped).select(
        "level", "tipo_cia", "side", "nombre_corto", "cod_cia", "resultado_tecnico", "pct_rt",
        "resultado_financiero", "pct_rf", "resultado_operaciones", "impuesto_ganancias", "resultado",
        "pct_result", "primas_devengadas",
    )


def label_sublines(df: DataFrame, labels: Sequence[tuple[str, str]] = SUBLINE_LABELS) -> DataFrame:
    """Keep the listed sub-lines, with their display label and the workbook group they belong to.

    The group is the text before the first ``' - '`` of the sub-line name,
    with a few groups shown under a longer name.
    """
    spark = df.sparkSession
    lookup = spark.createDataFrame(list(labels), "subramo_denominacion string, subramo_label string")
    names = spark.createDataFrame(list(SUBLINE_GROUP_NAMES.items()), "_grp string, _grp_name string")
    out = df.join(F.broadcast(lookup), "subramo_denominacion", "inner").withColumn(
        "_grp", F.trim(F.substring_index("subramo_denominacion", " - ", 1))
    )
    out = out.join(F.broadcast(names), "_grp", "left")
    return out.withColumn("ramo_label", F.coalesce("_grp_name", "_grp")).drop("_grp", "_grp_name")


def _rowwise_shares(df: DataFrame, zero_total: str) -> DataFrame:
    whole = Window.partitionBy("subramo_denominacion")
    order = whole.orderBy(F.col("primas").desc_nulls_last(), F.col("cod_cia").asc_nulls_last())
    share = percent("primas", F.sum("primas").over(whole), zero_total, scale_first=True)
    return df.withColumn("share", share).withColumn(
        "running_share", F.sum("share").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def totals_subline_share(subline_share: DataFrame) -> DataFrame:
    """The sub-line share workbook: listed sub-lines, shares recomputed row by row, a total per sub-line."""
    rows = _rowwise_shares(label_sublines(subline_share), "null")
    detail = rows.select(
        _level("detail"), "ramo_label", "subramo_label", "subramo_denominacion", "nombre_corto",
        F.col("cod_cia").cast("bigint"), "primas", "share", "running_share",
    )
    total = rows.groupBy("ramo_label", "subramo_label", "subramo_denominacion").agg(*_sums(["primas"])).select(
        _level("total"), "ramo_label", "subramo_label", "subramo_denominacion", _null("nombre_corto", "string"),
        _null("cod_cia", "bigint"), "primas", _null("share", "double"), _null("running_share", "double"),
    )
    return detail.unionByName(total)


def totals_subline_growth(subline_growth: DataFrame) -> DataFrame:
    """The sub-line growth workbook: row-by-row shares (0 on a zero total), growth per sub-line and overall."""
    rows = _rowwise_shares(label_sublines(subline_growth), "zero")
    detail = rows.select(
        _level("detail"), "ramo_label", "subramo_label", "subramo_denominacion", "nombre_corto",
        F.col("cod_cia").cast("bigint"), "primas", "primas_anterior", "variacion", "share", "running_share",
    )
    g = rows.rollup(F.struct("ramo_label", "subramo_label", "subramo_denominacion").alias("k")).agg(
        *_sums(["primas", "primas_anterior"]), F.grouping_id().alias("_gid")
    )
    total = g.select(
        F.when(F.col("_gid") == 0, F.lit("total")).otherwise(F.lit("overall")).alias("level"),
        F.col("k.ramo_label"), F.col("k.subramo_label"), F.col("k.subramo_denominacion"),
        _null("nombre_corto", "string"), _null("cod_cia", "bigint"), "primas", "primas_anterior",
        growth("primas", "primas_anterior", "positive").alias("variacion"),
        _null("share", "double"), _null("running_share", "double"),
    )
    return detail.unionByName(total)


REINSURANCE_TYPES = ("ART", "Generales", "M.T.P.P.", "Vida")


def totals_reinsurance(reinsurance: DataFrame) -> DataFrame:
    """Reinsurance per company type (Retiro left out) with type totals and percentages."""
    rows = _of_types(reinsurance, REINSURANCE_TYPES)
    detail = rows.select(
        _level("detail"), type_label().alias("tipo_label"), "nombre_corto", F.col("cod_cia").cast("bigint"),
        "primas_emitidas", "primas_cedidas", "pct_cesion", "primas_retenidas", "pct_ret",
    )
    total = rows.groupBy("tipo_cia").agg(*_sums(["primas_emitidas", "primas_cedidas", "primas_retenidas"])).select(
        _level("total"), type_label().alias("tipo_label"), _null("nombre_corto", "string"), _null("cod_cia", "bigint"),
        "primas_emitidas", "primas_cedidas", percent("primas_cedidas", "primas_emitidas", "positive").alias("pct_cesion"),
        "primas_retenidas", percent("primas_retenidas", "primas_emitidas", "positive").alias("pct_ret"),
    )
    return detail.unionByName(total)


def totals_growth_by_type(company_growth: DataFrame) -> DataFrame:
    """Company premium growth grouped by type, with a subtotal and its growth per type."""
    rows = _of_types(company_growth, COMPANY_TYPES)
    detail = rows.select(
        _level("detail"), type_label().alias("tipo_label"), "nombre_corto", F.col("cod_cia").cast("bigint"),
        "primas_emitidas", "variacion", "primas_anterior",
    )
    subtotal = rows.groupBy("tipo_cia").agg(*_sums(["primas_emitidas", "primas_anterior"])).select(
        _level("subtotal"), type_label().alias("tipo_label"), _null("nombre_corto", "string"),
        _null("cod_cia", "bigint"), "primas_emitidas",
        growth("primas_emitidas", "primas_anterior", "positive").alias("variacion"), "primas_anterior",
    )
    return detail.unionByName(subtotal)


def market_growth_ranking(company_growth: DataFrame) -> DataFrame:
    """Market-wide ranking over the five types, a total of the ranked rows and a total of every row."""
    rows = _of_types(company_growth, COMPANY_TYPES)
    detail = rows.select(
        _level("detail"), _ranked(rows).alias("position"), type_label().alias("tipo_label"), "nombre_corto",
        F.col("cod_cia").cast("bigint"), "primas_emitidas", "variacion", "primas_anterior",
    )

    def total(df: DataFrame, level: str) -> DataFrame:
        return df.agg(*_sums(["primas_emitidas", "primas_anterior"])).select(
            _level(level), _null("position", "int"), _null("tipo_label", "string"), _null("nombre_corto", "string"),
            _null("cod_cia", "bigint"), "primas_emitidas",
            growth("primas_emitidas", "primas_anterior", "positive").alias("variacion"), "primas_anterior",
        )

    return detail.unionByName(total(rows, "total")).unionByName(total(company_growth, "total_all"))


def totals_growth_by_line(line_growth: DataFrame) -> DataFrame:
    """Line premium growth with a subtotal per line and a grand total."""
    detail = line_growth.select(
        _level("detail"), "ramo_denominacion", "nombre_corto", F.col("cod_cia").cast("bigint"),
        "primas_emitidas", "variacion", "primas_anterior",
    )
    grouped = _with_grouping(line_growth, "ramo_denominacion", ["primas_emitidas", "primas_anterior"]).select(
        "level", "ramo_denominacion", _null("nombre_corto", "string"), _null("cod_cia", "bigint"), "primas_emitidas",
        growth("primas_emitidas", "primas_anterior", "positive").alias("variacion"), "primas_anterior",
    )
    return detail.unionByName(grouped)
