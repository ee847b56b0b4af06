"""Company linking over long re-key chains, checks of the extract as it arrived, exports, report reading and search."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from balanza.operators.explore import search_catalog
from balanza.operators.linking import connected_components
from balanza.operators.merges import merge_companies
from balanza.plans import history, ledger
from balanza.sources.extracts import read_report_csv
from balanza.sources.tables import read_table, table_path

COMPANIES = "cod_cia long, nombre_corto string, tipo_cia string, fecha timestamp_ntz, descripcion_juridica string, tipo_actividad_ssn string"
CHANGES = (
    "change_id long, op string, cod_cia long, new_cod_cia long, nombre_corto string, tipo_cia string, "
    "descripcion_juridica string, tipo_actividad_ssn string, changed_at timestamp_ntz"
)


def test_components_of_a_shuffled_chain_a_star_and_a_loop(spark):
    chain = [(i * 7 % 101 + 1000, (i + 1) * 7 % 101 + 1000) for i in range(100)]
    links = [*chain, *((1, x) for x in range(2, 60)), (200, 201), (201, 202), (202, 200), (5, 5), (None, 7)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {x: 1000 for x in range(1000, 1101)} | {x: 1 for x in range(1, 60)} | {x: 200 for x in (200, 201, 202)}
    assert got == want


def test_one_company_follows_a_chain_of_200_rekeys(spark):
    companies = spark.createDataFrame([(1, "Primera", "Vida", None, "SA", "Seguros"), (900, "Otra", "Vida", None, "SA", "Seguros")], COMPANIES)
    changes = spark.createDataFrame([(i, "rekey", i, i + 1, None, None, None, None, None) for i in range(1, 201)], CHANGES)
    final, rejected = merge_companies(companies, changes)
    assert sorted((r["cod_cia"], r["nombre_corto"]) for r in final.collect()) == [(201, "Primera"), (900, "Otra")]
    assert rejected.count() == 0


@pytest.mark.parametrize("column", ["cod_subramo", "importe"])
def test_a_missing_column_of_the_extract_is_reported(spark, sf01, workdir, column):
    read_table(spark, sf01, "balance_extract").drop(column).write.parquet(table_path(workdir, "balance_extract"))
    found = [tuple(r) for r in ledger.check_ledger_schema(spark, workdir).collect()]
    assert found == [("missing_column", column, 0)]


def test_amounts_that_arrive_as_text_are_checked(spark, sf01, workdir):
    extract = read_table(spark, sf01, "balance_extract").limit(5).withColumn("importe", F.lit("12,5"))
    extract.write.parquet(table_path(workdir, "balance_extract"))
    assert [tuple(r) for r in ledger.check_ledger_schema(spark, workdir).collect()] == [("bad_value", "importe", 5)]


def test_exports_of_other_companies_stay(spark, sf01, workdir):
    first = ledger.export_company(spark, sf01, f"{workdir}/out", ("0541",)).count()
    ledger.export_company(spark, sf01, f"{workdir}/out", ("0686",))
    assert spark.read.parquet(f"{workdir}/out").where("cod_cia = 541").count() == first > 0


def test_decimal_points_in_a_semicolon_report(spark, workdir):
    header = "tipo_cia;nombre_corto;cod_cia;primas_emitidas;variacion;primas_anterior"
    spark.createDataFrame([(f"{header}\nVida;Primera;1;200;20.5;166\nVida;Otra;2;200;20,5;166",)], "value string").coalesce(1).write.text(f"{workdir}/report")
    rows = read_report_csv(spark, f"{workdir}/report", _growth()[0])
    assert [r["variacion"] for r in rows.orderBy("cod_cia").collect()] == [20.5, 20.5]


def _growth():
    from balanza.config import REPORT_CONTRACTS

    return [name for name, contract in REPORT_CONTRACTS.items() if tuple(contract[2])[3:] == ("primas_emitidas", "variacion", "primas_anterior")]


@pytest.mark.parametrize("term", ["--5", "²", "+", "9" * 40])
def test_odd_search_terms_find_nothing(spark, sf01, term):
    assert search_catalog(read_table(spark, sf01, "insurers"), term).count() == 0


def test_history_columns_keep_their_published_order(spark, sf01):
    columns = history.history_by_subline(spark, sf01, 202503).columns
    assert columns[6:11] == ["primas_emitidas", "primas_devengadas", "siniestros_devengados", "gastos_devengados", "primas_cedidas"]
    assert columns[22:24] == ["primas_emitidas_current", "primas_devengadas_current"]
