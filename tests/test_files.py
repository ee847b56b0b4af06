"""Delimited input files: encodings, separators, decimal commas and explicit typing."""

from __future__ import annotations

import os

import pytest

from balanza.sources import extracts as X
from balanza.sources import files as FS


def write(path: str, text: str, encoding: str = "utf-8") -> str:
    with open(path, "w", encoding=encoding) as f:
        f.write(text)
    return path


def test_supplement_falls_back_to_latin1(spark, workdir):
    # Made-up supplement rows; the second file is Latin-1, so its accented name does not decode as UTF-8.
    header = "COD_CIA,PERIODO,COD_CUENTA,COD_SUBRAMO,IMPORTE,NOMBRE\n"
    utf8 = write(os.path.join(workdir, "a.csv"), header + "41,202501,1.01,,10.5,Compañía\n")
    latin = write(os.path.join(workdir, "b.csv"), header + "41,202501,1.01,,2.5,Compañía\n", "latin-1")
    for path in (utf8, latin):
        df = FS.read_text_table(spark, path)
        assert df.first()["nombre"] == "Compañía"
    rows = X.clean_supplement(FS.read_supplement(spark, latin), 202501).collect()
    assert [tuple(r) for r in rows] == [("0041", 202501, "1.01", None, 2)]


def test_extract_export_keeps_codes_as_text(spark, workdir):
    # Made-up extract export with padded and unpadded codes and a blank sub-line.
    path = write(
        os.path.join(workdir, "extract.csv"),
        "cod_cia,periodo,cod_cuenta,cod_subramo,importe,razon_social,nivel\n"
        "0041,2025-1,4.01.02,1.030.02,100,Sur SA,3\n41,2025-1,1.01,,0,Sur SA,2\n7,2025-1,1.02,,-5,,2\n",
    )
    raw = FS.read_balance_extract(spark, path)
    assert raw.schema["importe"].dataType.simpleString() == "bigint"
    assert X.check_ledger_schema(raw).count() == 0
    rows = sorted(tuple(r) for r in X.clean_balance(raw, 202501).collect())
    assert rows == [("0007", 202501, "1.02", None, -5), ("0041", 202501, "4.01.02", "1.030.02", 100)]


def test_dimension_and_cpi_files(spark, workdir):
    # Made-up dimension, index and map files.
    companies = write(os.path.join(workdir, "c.csv"),
                      "cod_cia,nombre_corto,tipo_cia,fecha,descripcion_juridica,tipo_actividad_ssn\n"
                      "0541,Señorial ,Generales,2023-12-02 03:58:00,,\n")
    row = FS.read_companies(spark, companies).first()
    assert (row["cod_cia"], row["nombre_corto"], str(row["fecha"])) == (541, "Señorial ", "2023-12-02 03:58:00")
    lines = write(os.path.join(workdir, "l.csv"),
                  "cod_subramo,subramo_denominacion,ramo_denominacion,subramo_nombre_corto,ramo_nombre_corto,ramo_tipo\n"
                  "01.030,Vida - Colectivo,Vida,Colectivo,Vida,Personas\n")
    assert FS.read_lines(spark, lines).first()["cod_subramo"] == "01.030"
    cpi = write(os.path.join(workdir, "ipc.csv"), "periodo;indice_ipc\n202403;1234,56\n202404;bad\n")
    assert sorted(tuple(r) for r in FS.read_cpi_monthly(spark, cpi).collect()) == [(202403, 1234.56), (202404, None)]
    amap = write(os.path.join(workdir, "map.csv"),
                 "Reporte;Referencia;Codigo_Completo;Signo\n ANEXO16 ;Ref15 ;5.01;1\nOtro;r;5.02;1\nanexo16;ref15 ;5.01;-1\n")
    got = [tuple(r) for r in FS.read_account_map(spark, amap).orderBy("seq").collect()]
    assert [g[:4] for g in got] == [("anexo16", "ref15 ", "5.01", 1), ("anexo16", "ref15 ", "5.01", -1)]


def test_quoted_values_keep_breaks_quotes_and_separators_in_any_mix_of_files(spark, workdir):
    # Made-up extract exports: three encodings, orders and quotings of the same columns, and an empty file.
    folder = os.path.join(workdir, "arrived files")
    os.makedirs(folder)
    write(os.path.join(folder, "a.csv"), 'cod_cia,periodo,cod_cuenta,cod_subramo,importe,razon_social\n'
          '0041,2026-1,1.010.01,,5,"Sur\nSA"\n41,2026-1,1.01,2,6,"says ""a"", b"\n')
    write(os.path.join(folder, "b.csv"), "importe,cod_cia,periodo,cod_cuenta,cod_subramo,razon_social\n7,0541,2026-1,1.01,,Señorial\n", "latin-1")
    write(os.path.join(folder, "c.csv"), "\ufeffcod_cia,periodo,cod_cuenta,cod_subramo,importe,razon_social\r\n12,2026-1,1.01,,8,Compañía\r\n")
    write(os.path.join(folder, "d.csv"), "")
    rows = FS.read_balance_extract(spark, folder).select("cod_cia", "cod_cuenta", "cod_subramo", "importe", "razon_social")
    assert sorted(map(tuple, rows.collect())) == [
        ("0041", "1.010.01", "", 5, "Sur\nSA"), ("0541", "1.01", "", 7, "Señorial"), ("12", "1.01", "", 8, "Compañía"), ("41", "1.01", "2", 6, 'says "a", b'),
    ]


def test_files_without_a_required_column_are_refused(spark, workdir):
    path = write(os.path.join(workdir, "x.csv"), "cod_cia,periodo,cod_cuenta,importe\n1,2026-1,1.01,5\n")
    for read in (FS.read_balance_extract, FS.read_supplement):
        with pytest.raises(ValueError, match="cod_subramo"):
            read(spark, path)


def test_append_concepts_numbers_on_from_the_greatest_id(spark):
    from balanza.operators.concepts import append_concepts

    # Made-up catalogue and new definitions.
    existing = spark.createDataFrame([(3, "a", "r1", "x", True), (7, "a", "r2", "y", False)],
                                     "id int, reporte string, referencia string, concepto string, es_subramo boolean")
    new = spark.createDataFrame([("b", "r9", "z", True), ("a", "r5", "w", False)],
                                "reporte string, referencia string, concepto string, es_subramo boolean")
    got = sorted(tuple(r) for r in append_concepts(existing, new).collect())
    assert got == [(3, "a", "r1", "x", True), (7, "a", "r2", "y", False), (8, "a", "r5", "w", False),
                   (9, "b", "r9", "z", True)]


def test_search_concepts_and_store_account_map(spark, sf01, workdir):
    from balanza.plans import ledger as PL

    found = PL.search_concepts(spark, sf01, "PRIMAS").collect()
    assert found and all("primas" in r["concepto"] for r in found)
    by_code = PL.search_concepts(spark, sf01, "4").collect()
    assert 4 in {r["id"] for r in by_code}
    assert all(r["id"] == 4 or "4" in r["reporte"] + r["referencia"] + r["concepto"] for r in by_code)
    target = os.path.join(workdir, "map")
    n = PL.load_account_map(spark, sf01).count()
    PL.store_account_map(spark, sf01, target)
    assert PL.store_account_map(spark, sf01, target).count() == 2 * n


def test_report_writer_truncates_and_prints_decimal_commas(spark, workdir):
    from balanza.operators.totals import in_thousands

    # Made-up report rows.
    df = spark.createDataFrame([("Vida", "Sur", 57, 1234567, 12.5, 1000000)],
                               "tipo_cia string, nombre_corto string, cod_cia bigint, primas_emitidas bigint, "
                               "variacion double, primas_anterior bigint")
    path = os.path.join(workdir, "out")
    X.write_report_csv(df.withColumn("primas_emitidas", df["primas_emitidas"] + 0.7), path, "ranking_comparativo",
                       int_columns=["primas_emitidas"])
    text = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], encoding="utf-8").read()
    assert text.splitlines() == ["tipo_cia;nombre_corto;cod_cia;primas_emitidas;variacion;primas_anterior",
                                 "Vida;Sur;57;1234567;12,5;1000000"]
    shown = in_thousands(df, ["primas_emitidas", "primas_anterior"]).first()
    assert (shown["primas_emitidas"], shown["primas_anterior"], shown["variacion"]) == (1235, 1000, 12.5)
