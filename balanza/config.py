"""Domain constants of the insurance-filing pipeline.

Everything here is configuration, not logic: company codes that close their
fiscal year in December, the account-map reports the concepts use, the
concept columns of each base table and the column contracts of the thirteen
period reports.
"""

from __future__ import annotations

# Companies whose fiscal year closes in December; every other company closes in June.
DECEMBER_CLOSERS: tuple[str, ...] = ("0541", "0686", "0829")

# Sub-lines that the technical-result report leaves out.
TECHNICAL_RESULT_EXCLUDED_SUBLINES: tuple[str, ...] = ("2.070.01", "2.070.02", "3.000.99")

# The five company types, in display order.
COMPANY_TYPES: tuple[str, ...] = ("Generales", "Vida", "Retiro", "ART", "M.T.P.P.")

# Display label of each company type in the workbooks (M.T.P.P. is shown as MTTP).
TYPE_LABELS: dict[str, str] = {
    "Generales": "Generales",
    "Vida": "Vida",
    "Retiro": "Retiro",
    "ART": "ART",
    "M.T.P.P.": "MTTP",
}

# The fourteen account-map reports that concept definitions refer to.
MAP_REPORTS: tuple[str, ...] = (
    "anexo13-b", "anexo14-b", "anexo14-a", "anexo13-a", "resultados", "anexo12-bm", "anexo12-am",
    "anexo16", "anexo8-a", "anexo11-a", "ganaron-perdieron", "nuevort", "pasivo", "inversiones",
)

# Line-of-business concepts of the base tables: (catalogue name, column name).
LINE_CONCEPTS: tuple[tuple[str, str], ...] = (
    ("primas_emitidas", "primas_emitidas"),
    ("primas_devengadas", "primas_devengadas"),
    ("siniestros_devengados", "siniestros_devengados"),
    ("gastos_devengados", "gastos_totales_devengados"),
    ("primas_cedidas", "primas_cedidas"),
    ("gs_prod_comisiones", "gs_prod_comisiones"),
    ("gs_prod_otros", "gs_prod_otros"),
    ("gs_exp_sueldos", "gs_exp_sueldos"),
    ("gs_exp_ret_sindicos", "gs_exp_ret_sindicos"),
    ("gs_exp_honorarios", "gs_exp_honorarios"),
    ("gs_exp_impuestos", "gs_exp_impuestos"),
    ("gs_exp_publicidad", "gs_exp_publicidad"),
    ("gs_exp_otros", "gs_exp_otros"),
    ("gs_reaseg_act_prod", "gs_reaseg_act_prod"),
    ("gs_a_c_reaseg", "gs_a_c_reaseguro"),
)

# Company-level concepts of the company base table (catalogue name = column name).
COMPANY_CONCEPTS: tuple[str, ...] = (
    "resultado_tecnico", "resultado_financiero", "resultado_operaciones", "impuesto_ganancias",
    "deudas_con_asegurados", "deudas_con_asegurados_ac_reaseguros", "disponibilidades",
    "inmuebles_inversion", "inmuebles_uso_propio", "inversiones", "patrimonio_neto",
)

# Spanish name of the closing month of each quarter.
QUARTER_MONTH_NAMES: tuple[str, ...] = ("Marzo", "Junio", "Septiembre", "Diciembre")

# Fiscal quarter of each calendar quarter for a July fiscal start (calendar 1..4).
FISCAL_QUARTERS: tuple[str, ...] = ("Q3", "Q4", "Q1", "Q2")

# Report name -> (CSV separator, decimal mark, exact output columns).
REPORT_CONTRACTS: dict[str, tuple[str, str, tuple[str, ...]]] = {
    "cuadro_nuevo": (",", ".", (
        "tipo_cia", "nombre_corto", "cod_cia", "primas_emitidas", "disponibilidades", "inversiones",
        "inmuebles", "deudas_total_aseg", "deudas_con_asegurados_ac_reaseguros", "deudas_neto",
        "patrimonio_neto", "inmuebles_inversion", "inmuebles_uso_propio")),
    "cuadro_principal": (";", ",", (
        "ramo_denominacion", "nombre_corto", "cod_cia", "primas_emitidas", "primas_devengadas",
        "siniestros", "pct_stros", "gastos", "pct_gastos", "resultado", "pct_result")),
    "ganaron_perdieron": (";", ",", (
        "tipo_cia", "nombre_corto", "cod_cia", "resultado_tecnico", "pct_rt", "resultado_financiero",
        "pct_rf", "resultado_operaciones", "impuesto_ganancias", "resultado", "pct_result",
        "primas_devengadas")),
    "apertura_por_subramo": (";", ",", (
        "subramo_denominacion", "nombre_corto", "cod_cia", "primas", "porcentaje",
        "porcentaje_acumulado")),
    "apertura_por_subramo_comparativo": (";", ",", (
        "subramo_denominacion", "nombre_corto", "cod_cia", "primas", "primas_anterior", "variacion",
        "porcentaje", "porcentaje_acumulado")),
    "primas_cedidas_reaseguro": (";", ",", (
        "tipo_cia", "nombre_corto", "cod_cia", "primas_emitidas", "primas_cedidas", "pct_cesion",
        "primas_retenidas", "pct_ret")),
    "ranking_comparativo": (";", ",", (
        "tipo_cia", "nombre_corto", "cod_cia", "primas_emitidas", "variacion", "primas_anterior")),
    "ranking_comparativo_por_ramo": (";", ",", (
        "ramo_denominacion", "nombre_corto", "cod_cia", "primas_emitidas", "variacion",
        "primas_anterior")),
    "sueldos_y_gastos": (";", ",", (
        "nombre_corto", "cod_cia", "tipo_cia", "total_primas_devengadas", "total_gs_prod",
        "total_sueldos", "total_gs", "gs_reaseguro")),
    "detalle_inmuebles": (",", ".", (
        "tipo_cia", "nombre_corto", "cod_cia", "inmuebles_inversion", "inmuebles_uso_propio",
        "inmuebles_total")),
    "detalle_gastos": (",", ".", (
        "tipo_cia", "nombre_corto", "cod_cia", "primas_emitidas", "total_primas_devengadas",
        "total_gs_prod", "total_gs_explot", "total_gs", "pct_gastos_produccion",
        "pct_gastos_explotacion", "pct_gastos_totales")),
    "distribucion_inversiones": (",", ".", (
        "tipo_cia", "nombre_corto", "cod_cia", "total_inv", "total_inv_inm", "total_inv_liq",
        "pct_inmuebles_inversion", "pct_inversiones_liquidas")),
    "indicadores_solvencia": (",", ".", (
        "tipo_cia", "nombre_corto", "cod_cia", "inmuebles_inversion", "inversiones",
        "disponibilidades", "deudas_con_asegurados")),
}

# Derived tables of one period, as stored by the period build.
BASE_TABLES: tuple[str, ...] = ("recent_window", "base_subramos", "base_ramos", "base_otros_conceptos")
CORRECTED_TABLES: tuple[str, ...] = (
    "base_subramos_corregida_actual", "base_ramos_corregida_actual", "base_cias_corregida_actual",
)
SINGLE_PERIOD_TABLES: tuple[str, ...] = ("base_otros_conceptos",) + CORRECTED_TABLES

# Largest dimension row count that may be broadcast to every task.
BROADCAST_ROW_LIMIT: int = 200_000

# Company codes are 1..9999, which bounds the company dimension.
MAX_COMPANY_CODE: int = 9999
MAX_NAME_LENGTH: int = 100

# Sections of the technical-result workbook: (section, line name, display label), in display order.
TECHNICAL_SECTIONS: tuple[tuple[str, str, str], ...] = (
    ("Generales", "Accidentes a Pasajeros", "ACCIDENTES A PASAJEROS"),
    ("Generales", "Aeronavegación", "AERONAVEGACION"),
    ("Generales", "Automotores", "AUTOMOTORES"),
    ("Generales", "Caución", "CAUCION"),
    ("Generales", "Combinado Familiar e Integral", "COMBINADO FLIAR. E INTEGR."),
    ("Generales", "Créditos", "CREDITO"),
    ("Generales", "Incendio", "INCENDIO"),
    ("Generales", "Motovehículos", "MOTOVEHICULOS"),
    ("Generales", "Otros Riesgos de Daños Patrimoniales", "OTROS RIESGOS PATRIMONIALES"),
    ("Generales", "Responsabilidad Civil", "RESPONSABILIDAD CIVIL"),
    ("Generales", "Riesgos Agropecuarios y Forestales", "RIESGOS AGROPEC. Y FOREST."),
    ("Generales", "Robo y Riesgos Similares", "ROBO Y RIESGOS SIMILARES"),
    ("Generales", "Técnico", "TECNICO"),
    ("Generales", "Transporte Público de Pasajeros", "TRANSPORTE PUBL. DE PASAJ."),
    ("Generales", "Transporte de Mercaderías", "TRANSPORTE DE MERCADERIAS"),
    ("Generales", "Transportes - Cascos", "TRANSPORTES - CASCOS"),
    ("Generales", "Transportes - Mercaderías", "TRANSPORTES - MERCADERIAS"),
    ("Vida", "Accidentes Personales", "ACCIDENTES PERSONALES"),
    ("Vida", "Retiro", "RETIRO"),
    ("Vida", "Salud", "SALUD"),
    ("Vida", "Sepelio", "SEPELIO"),
    ("Vida", "Vida", "VIDA"),
    ("ART", "Riesgos del Trabajo", "ART"),
)

# Sub-lines listed in the sub-line workbooks: (sub-line name, display label).
SUBLINE_LABELS: tuple[tuple[str, str], ...] = (
    ("Comb. Fam. e Int. - Comb. Fam.", "Combinado Familiar"),
    ("Comb. Fam. e Int. - Int. de Com.", "Integral de Comercio"),
    ("Comb. Fam. e Int. - Otros", "Otros"),
    ("Automotores - Cascos y Otras Cob.", "Cascos y Otras Coberturas"),
    ("Automotores - RC Exclusivo", "RC Exclusivo"),
    ("RC - Mala Práctica Médica", "Mala Praxis Médica"),
    ("RC - Profesional Otras Profesiones", "Otras Profesiones"),
    ("RC - Accidentes de Trabajo", "Accidentes de Trabajo"),
    ("RC - Otros", "Otros"),
    ("Ot. Rs. de Ds Patrim. - Cristales", "Cristales"),
    ("Ot. Rs. de Ds Patrim. - R.Varios", "Riesgos Varios"),
    ("Ot. Rs. de Ds Patrim. - Otros", "Otros"),
    ("Motos - Cascos y Otras Cob.", "Cascos y Otras Coberturas"),
    ("Motos - RC Exclusivo", "RC Exclusivo"),
    ("Acc. Personales - Individual", "Individual"),
    ("Acc. Personales - Colectivo", "Colectivo"),
    ("Salud - Individual", "Individual"),
    ("Salud - Colectivo", "Colectivo"),
    ("Vida - Individual", "Individual"),
    ("Vida - Colectivo", "Colectivo"),
    ("Vida - Obligatorios", "Obligatorios"),
    ("Vida - Saldo Deudor", "Saldo Deudor"),
    ("Sepelio - Individual", "Individual"),
    ("Sepelio - Colectivo", "Colectivo"),
    ("Retiro - Individual", "Individual"),
    ("Retiro - Colectivo", "Colectivo"),
)

# Longer names of some sub-line groups in the workbooks (group = text before the first " - ").
SUBLINE_GROUP_NAMES: dict[str, str] = {
    "Ot. Rs. de Ds Patrim.": "Otros Riesgos",
    "RC": "Responsabilidad Civil",
    "Acc. Personales": "Accidentes Personales",
    "Comb. Fam. e Int.": "Combinado Familiar",
    "Motos": "Motovehículos",
}
