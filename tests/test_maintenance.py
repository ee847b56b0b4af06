"""Loading, restating and deleting periods of a stored ledger, and invalidating what depends on them."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from balanza.operators import maintenance as M
from balanza.plans import jobs as J
from balanza.plans import ledger as PL
from balanza.sources import extracts as X
from balanza.sources.tables import Tables


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def store(spark, odd, workdir):
    table = M.PeriodTable(spark, os.path.join(workdir, "ledger"))
    table.replace(Tables(spark, odd).ledger)
    return table


def test_delete_period_removes_only_that_period(spark, odd, store):
    ledger = Tables(spark, odd).ledger
    p = 202402
    held = ledger.filter(F.col("periodo") == p).count()
    out = M.delete_period(store, p).collect()
    assert [tuple(r) for r in out] == [(p, held)]
    assert bag(store.read()) == bag(ledger.filter(F.col("periodo") != p))
    assert M.delete_period(store, p).first()["rows_deleted"] == 0


def test_load_period_extract_appends_once(spark, odd, store):
    t = Tables(spark, odd)
    p = 202601
    expected = bag(X.clean_balance(t.balance_extract, p))
    first = M.load_period_extract(store, t.balance_extract, p).first()
    assert first["rows"] == sum(expected.values()) > 0
    second = M.load_period_extract(store, t.balance_extract, p).first()
    assert (second["rows"], second["companies"]) == (0, 0)
    assert bag(store.read().filter(F.col("periodo") == p)) == expected


def test_load_period_extract_skips_a_stored_period(spark, odd, store):
    t = Tables(spark, odd)
    before = bag(store.read())
    out = M.load_period_extract(store, t.balance_extract, 202504).first()
    assert out["rows"] == 0
    assert bag(store.read()) == before


def test_restate_replaces_one_period_and_reconciles(spark, odd, store):
    t = Tables(spark, odd)
    p = 202504
    old = t.ledger.filter(F.col("periodo") == p)
    new_rows = X.clean_balance(t.balance_extract, p)
    row = M.restate_period(store, new_rows, p).first()
    assert row["old_rows"] == old.count()
    assert row["old_companies"] == old.select("cod_cia").distinct().count()
    assert row["new_rows"] == new_rows.count()
    assert bag(store.read().filter(F.col("periodo") == p)) == bag(new_rows)
    assert bag(store.read().filter(F.col("periodo") != p)) == bag(t.ledger.filter(F.col("periodo") != p))


def test_restate_refuses_unstored_or_foreign_periods(spark, odd, store):
    t = Tables(spark, odd)
    before = bag(store.read())
    with pytest.raises(M.RestatementError):
        M.restate_period(store, X.clean_balance(t.balance_extract, 202601), 202601)
    with pytest.raises(M.RestatementError):
        M.restate_period(store, X.clean_balance(t.balance_extract), 202504)
    with pytest.raises(M.RestatementError):
        M.restate_period(store, X.clean_balance(t.balance_extract, 209901), 202504)
    assert bag(store.read()) == before


def test_supplement_rounds_half_to_even_then_drops_zeros(spark, workdir):
    # Made-up supplement rows exercising the rounding and padding rules.
    raw = spark.createDataFrame(
        [("41", 202501, "1.01", "", 0.5), ("41", 202501, "1.02", "1.030.02", 1.5),
         ("0041", 202501, "1.03", "1.030.02", 2.5), ("12345", 202501, "1.04", "", -0.5),
         ("7", 202501, "1.05", "", -1.5), ("7", 202501, "1.05", "", -1.5), ("7", 202412, "1.06", "", 9.0)],
        "cod_cia string, periodo int, cod_cuenta string, cod_subramo string, importe double",
    )
    rows = X.clean_supplement(raw, 202501)
    assert sorted(tuple(r) for r in rows.collect()) == sorted([
        ("0041", 202501, "1.02", "1.030.02", 2), ("0041", 202501, "1.03", "1.030.02", 2),
        ("0007", 202501, "1.05", None, -2), ("0007", 202501, "1.05", None, -2),
    ])
    store = M.PeriodTable(spark, os.path.join(workdir, "ledger"))
    summary = M.append_supplement(store, rows).first()
    assert tuple(summary) == (4, 2, 0)
    with pytest.raises(ValueError):
        M.append_supplement(store, X.clean_supplement(raw, 202301))


def test_build_invalidate_and_freshness(spark, sf01, workdir):
    tables = os.path.join(workdir, "tables")
    q = 202504
    built = {r["table_name"]: r["rows"] for r in J.build_period_tables(spark, sf01, tables, q).collect()}
    assert set(built) == set(J.DERIVED_TABLES) and all(built.values())
    assert J.check_freshness(spark, tables, q).count() == 0
    # 202402 is a source period of the rebasing of 202504, so corrected tables are emptied too.
    removed = {r["table_name"]: r["rows_removed"] for r in J.invalidate_derived(spark, tables, q, 202402).collect()}
    assert set(removed) == {"recent_window", "base_subramos", "base_ramos"} | set(J.CORRECTED_TABLES)
    problems = {tuple(r) for r in J.check_freshness(spark, tables, q).collect()}
    assert problems == {(name, "no_rows") for name in J.CORRECTED_TABLES}


def test_invalidate_keeps_corrected_tables_when_not_a_source(spark, sf01, workdir):
    tables = os.path.join(workdir, "tables")
    J.build_period_tables(spark, sf01, tables, 202504)
    removed = {r["table_name"] for r in J.invalidate_derived(spark, tables, 202504, 202403).collect()}
    assert removed == {"recent_window", "base_subramos", "base_ramos"}
    assert J.check_freshness(spark, tables, 202504).count() == 0


def test_freshness_reports_missing_and_foreign_periods(spark, sf01, workdir):
    tables = os.path.join(workdir, "tables")
    J.build_period_tables(spark, sf01, tables, 202504)
    # Planted fault: a single-period table also holding another period.
    other = spark.read.parquet(os.path.join(tables, "base_otros_conceptos")).withColumn("periodo", F.lit(202503))
    other.write.mode("append").partitionBy("periodo").parquet(os.path.join(tables, "base_otros_conceptos"))
    problems = {tuple(r) for r in J.check_freshness(spark, tables, 202504).collect()}
    assert problems == {("base_otros_conceptos", "other_periods")}
    assert {tuple(r) for r in J.check_freshness(spark, os.path.join(workdir, "none"), 202504).collect()} == {
        (name, "missing") for name in J.DERIVED_TABLES
    }


def test_run_period_reports_publishes_all_and_reads_back(spark, sf01, workdir):
    tables, out = os.path.join(workdir, "tables"), os.path.join(workdir, "reports")
    J.build_period_tables(spark, sf01, tables, 202504)
    status = J.run_period_reports(spark, sf01, tables, out, 202504)
    rows = {r["report"]: (r["rows"], r["status"]) for r in status.collect()}
    assert len(rows) == 13 and all(s == "ok" and n > 0 for n, s in rows.values())
    published = sorted(os.listdir(os.path.join(out, "202504")))
    assert published == sorted(rows)
    from balanza.plans import reports as PR

    want = PR.report_company_growth(spark, sf01)
    got = X.read_report_csv(spark, os.path.join(out, "202504", "ranking_comparativo"), "ranking_comparativo")
    assert got.columns == want.columns
    assert bag(got.select("cod_cia", "primas_emitidas", "primas_anterior")) == bag(
        want.select("cod_cia", "primas_emitidas", "primas_anterior")
    )
    assert bag(got.select("cod_cia", "variacion")) == bag(want.select("cod_cia", "variacion"))


def test_run_period_reports_stops_on_stale_tables(spark, sf01, workdir):
    with pytest.raises(J.PreflightError):
        J.run_period_reports(spark, sf01, os.path.join(workdir, "none"), os.path.join(workdir, "out"), 202504)
    assert not os.path.exists(os.path.join(workdir, "out", "202504"))


def test_read_report_csv_retries_the_other_separator(spark, workdir):
    path = os.path.join(workdir, "r.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("tipo_cia,nombre_corto,cod_cia,primas_emitidas,variacion,primas_anterior\nVida,Sur,57,1200,20.5,1000\n")
    df = X.read_report_csv(spark, path, "ranking_comparativo")
    assert [tuple(r) for r in df.collect()] == [("Vida", "Sur", 57, 1200, 20.5, 1000)]


def test_export_company_fails_on_a_company_without_rows(spark, sf01, workdir):
    with pytest.raises(ValueError):
        PL.export_company(spark, sf01, os.path.join(workdir, "out"), ("0541", "9998"))
    out = PL.export_company(spark, sf01, os.path.join(workdir, "ok"), ("0541",))
    assert out.count() == Tables(spark, sf01).ledger.filter(F.col("cod_cia") == "0541").count()
    assert os.listdir(os.path.join(workdir, "ok")).count("cod_cia=0541") == 1


def test_migrate_legacy_ledger_keeps_codes_and_zero_amounts(spark, workdir):
    # Made-up legacy rows: upper-case headers, text periods, blank sub-lines, a zero amount.
    legacy = spark.createDataFrame(
        [("41", "2019-1", "4.01", "", 0), ("0541", "2019-2", "4.02", "1.030.02", -5)],
        "COD_CIA string, PERIODO string, COD_CUENTA string, COD_SUBRAMO string, IMPORTE bigint",
    )
    rows = PL.migrate_legacy_ledger(spark, legacy, os.path.join(workdir, "ledger"))
    assert sorted(tuple(r) for r in rows.collect()) == [
        ("0541", 201902, "4.02", "1.030.02", -5), ("41", 201901, "4.01", None, 0),
    ]
    assert M.PeriodTable(spark, os.path.join(workdir, "ledger")).read().count() == 2


def test_reports_are_not_published_when_one_fails(spark, data_dir, workdir):
    # A copy of the smallest tables whose company list is empty: the reports that keep only
    # listed companies come out empty, so the run is partial and nothing is published.
    small = os.path.join(data_dir, "sf0.001")
    root = os.path.join(workdir, "tables_in")
    for name in ("ledger_entries", "account_map", "report_concepts", "sub_lines", "insurers"):
        df = spark.read.parquet(os.path.join(small, f"{name}.parquet"))
        if name == "insurers":
            df = df.limit(0)
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    tables, out = os.path.join(workdir, "derived"), os.path.join(workdir, "reports")
    J.build_period_tables(spark, root, tables, 202504)
    status = {r["report"]: r["status"] for r in J.run_period_reports(spark, root, tables, out, 202504).collect()}
    assert status["sueldos_y_gastos"] == "failed" and status["detalle_gastos"] == "failed"
    assert status["cuadro_nuevo"] == "ok"
    assert not os.path.exists(os.path.join(out, "202504"))
    outcome = spark.read.option("header", True).csv(os.path.join(out, "_outcome_202504"))
    assert {r["outcome"] for r in outcome.collect()} == {"partial"}


def test_history_export_covers_the_six_year_window(spark, sf01, workdir):
    from balanza.plans import history as PH

    counts = {r["dataset"]: r["rows"] for r in PH.export_history(spark, sf01, os.path.join(workdir, "h"), 202503).collect()}
    assert set(counts) == set(PH.HISTORY_DATASETS) and all(counts.values())
    for name in PH.HISTORY_DATASETS:
        periods = spark.read.parquet(os.path.join(workdir, "h", name)).agg(F.min("periodo"), F.max("periodo")).first()
        assert periods[0] >= 201902 and periods[1] == 202503


def test_command_line_builds_and_publishes(spark, data_dir, workdir, capsys):
    from balanza.__main__ import main

    small = os.path.join(data_dir, "sf0.001")
    derived, out = os.path.join(workdir, "derived"), os.path.join(workdir, "reports")
    main(["build", "--tables", small, "--derived", derived, "--period", "202504"])
    main(["reports", "--tables", small, "--derived", derived, "--out", out, "--period", "202504"])
    assert len(os.listdir(os.path.join(out, "202504"))) == 13
    main(["delete", "--ledger", os.path.join(workdir, "missing_ledger"), "--period", "202504"])
    assert "rows_deleted" in capsys.readouterr().out
