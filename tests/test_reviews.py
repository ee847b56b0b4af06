"""Reviews, histories and jobs on small made-up tables whose results are worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from balanza.config import DECEMBER_CLOSERS
from balanza.operators import fiscal
from balanza.operators import maintenance as M
from balanza.operators.history import trailing_year
from balanza.operators.merges import company_change_effects
from balanza.plans import base, history, jobs, reviews
from balanza.sources.named_tables import save_table
from balanza.sources.tables import TABLE_SCHEMAS, Tables, read_table, table_path

EXTRACT = "cod_cia string, periodo string, cod_cuenta string, cod_subramo string, importe bigint"
MAP = [(1, "ANEXO16 ", "P", "4.1", 1, None), (2, "anexo16", "i", "4.1", -1, None), (3, "anexo16", "i", "1.1", 1, None)]
CONCEPTS = [(1, "anexo16", "p", "primas_emitidas", True), (2, "anexo16", "i", "inversiones", False)]
LINES = [("1", "L - A", "L", "A", "L", "Otros"), ("2", "L - B", "L", "B", "L", "Personas")]


@pytest.fixture()
def tables(spark, workdir):
    """Write tables from rows; the account 4.1 feeds two concepts, with opposite signs."""

    def write(**rows) -> str:
        for name, values in ({"account_map": MAP, "report_concepts": CONCEPTS, "sub_lines": LINES, "insurers": []} | rows).items():
            spark.createDataFrame(values, TABLE_SCHEMAS.get(name, EXTRACT)).write.parquet(table_path(workdir, name))
        return workdir

    return write


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_restatement_with_a_vanished_company(spark, tables):
    root = tables(
        ledger_entries=[("0001", 202504, "4.1", "1", 10), ("0001", 202504, "4.1", "1", 10), ("0001", 202504, "4.1", None, 5), ("0002", 202504, "1.1", None, 7),
                        ("0003", 202504, "1.1", None, 9), ("0002", 202503, "1.1", None, 99)],
        balance_extract=[("1", "2025-4", "4.1", "1", 30), ("0003", "2025-4", "1.1", "", 9), ("4", "2025-4", "1.1", "", -2), ("4", "2026-1", "1.1", "", 50)],
    )
    assert rows(reviews.restatement_impact(spark, root)) == [
        ("0001", "inversiones", -25, -30, -5), ("0001", "primas_emitidas", 20, 30, 10), ("0002", "inversiones", 7, 0, -7), ("0004", "inversiones", 0, -2, -2),
    ]


def test_each_fault_of_the_catalogues_is_found(spark, tables):
    root = tables(
        ledger_entries=[("0001", 202504, "4.1", "1", 1), ("0002", 202504, "4.1", "9", 1), ("0002", 202504, "9", "9", 1), ("0003", 202504, "9", None, 1),
                        ("0004", 202504, "9", "2", 1), ("0009", 202503, "9", "8", 1)],
        insurers=[(1, "Bien", "Vida", None, "SA", "Seguros"), (2, "Sin tipo", " ", None, "SA", "Seguros"), (3, "Sin clase", None, None, None, "\t")],
        account_map=[*MAP, (9, "anexo16", "p", "4.1", -1, None), (10, "otro", "p", "9", 1, None), (11, "otro", "p", "9", -1, None)],
        report_concepts=[*CONCEPTS, (3, "anexo16", "none", "sin_cuentas", True)],
    )
    assert rows(reviews.check_master_data(spark, root)) == [
        ("company_without_type", "0002", 2), ("company_without_type", "0003", 1), ("concept_without_accounts", "sin_cuentas", 0),
        ("conflicting_sign", "4.1", 2), ("unclassified_company", "0003", 1), ("unlisted_company", "0004", 1), ("unlisted_subline", "9", 2),
    ]


def test_growth_in_constant_prices(spark, tables):
    ledger = [("0001", 202403, "4.1", "1", 100), ("0001", 202503, "4.1", "1", 300), ("0002", 202503, "4.1", "2", 40), ("0001", 202504, "4.1", "1", 5)]
    root = tables(ledger_entries=ledger, cpi_monthly=[(202409, "50,0"), (202509, "100,0"), (202512, "200,0"), (202508, "1,0")])
    assert rows(history.real_premium_growth(spark, root)) == [
        (202403, "1", 100, None, 400.0, None, None),
        (202503, "1", 300, 100, 600.0, pytest.approx(200.0), pytest.approx(50.0)),
        (202503, "2", 40, 0, 80.0, 0.0, 0.0),
        (202504, "1", 5, None, 5.0, None, None),
    ]


def test_gaps_in_the_price_index(spark, tables):
    ledger = [("0001", p, "4.1", "1", x) for p, x in ((202303, 10), (202403, 20), (202503, 30))]
    root = tables(ledger_entries=ledger, cpi_monthly=[(202409, "7,0"), (202509, "7,0")])
    assert rows(history.real_premium_growth(spark, root)) == [
        (202303, "1", 10, None, None, None, None), (202403, "1", 20, 10, 20.0, 100.0, None), (202503, "1", 30, 20, 30.0, 50.0, 50.0),
    ]


def test_shares_of_entrants_and_leavers(spark, tables):
    ledger = [("0001", 202403, "4.1", "1", 60), ("0002", 202403, "4.1", "2", 40), ("0001", 202503, "4.1", "1", 30), ("0003", 202503, "4.1", "1", 90)]
    root = tables(ledger_entries=ledger, insurers=[(1, "Uno", "Vida", None, "SA", "Seguros")])
    assert rows(history.line_share_shift(spark, root)) == [
        (202503, "L", "0001", "Uno", 25.0, 60.0, -35.0), (202503, "L", "0002", None, 0.0, 40.0, -40.0), (202503, "L", "0003", None, 75.0, 0.0, 75.0),
    ]


def test_premiums_outside_the_catalogue_are_a_disagreement(spark, tables):
    root = tables(ledger_entries=[("0001", 202503, "4.1", "1", 100), ("0001", 202503, "4.1", "unlisted", 50), ("0002", 202503, "4.1", "2", 7)])
    assert rows(history.rebase_history_check(spark, root)) == [("cias", 202503, "0001", None, 100, 150, -50)]


def test_gaps_between_the_first_and_last_filing(spark, tables):
    filed = [("0001", "1", (202401, 202404)), ("0001", None, (202401, 202402, 202404)), ("0002", "1", (202402, 202404)), ("0003", "1", (202403,))]
    root = tables(
        ledger_entries=[(c, p, "4.1", s, 1) for c, s, periods in filed for p in periods],
        supplement_entries=[("1", 202402, "4.1", "1", 2.5), ("1", 202402, "4.1", "1", 2.5), ("1", 202403, "4.1", "", 7.0), ("1", 202404, "4.1", "1", 9.0), ("2", 202403, "4.1", "1", 0.4)],
    )
    assert rows(reviews.filing_gaps(spark, root)) == [
        ("0001", "1", 202402, 202403, 2, 1, 2, 4), ("0001", None, 202403, 202403, 1, 1, 1, 7), ("0002", "1", 202403, 202403, 1, 1, 0, 0),
    ]


def test_filings_in_the_wrong_unit_stand_out(spark, tables):
    # The whole market doubles; company 4 files a thousandth of its amount, company 5 turns a sign around.
    now = {"0001": 20, "0002": 40, "0003": 60, "0004": -8, "0005": -200, "0006": 0, "0007": 5}
    before = {"0001": 10, "0002": 20, "0003": 30, "0004": 4000, "0005": 100, "0006": 5}
    root = tables(ledger_entries=[(c, p, "1.1", None, x) for p, side in ((202404, before), (202504, now)) for c, x in side.items()])
    assert rows(reviews.unusual_changes(spark, root)) == [(202504, "0004", "inversiones", -8, 4000, 0.002, 2.0)]


def test_causes_of_different_premiums(spark, tables):
    closer, late = DECEMBER_CLOSERS[:2]
    ledger = [("0001", "1", 202503, 100), ("0001", "2.070.01", 202503, 30), ("0001", "unlisted", 202503, 5), (late, "1", 202503, 70)]
    ledger += [(closer, "1", p, x) for p, x in ((202503, 90), (202502, 60), (202403, 80), (202402, 50))] + [(closer, "2", 202503, 11)]
    root = tables(ledger_entries=[(c, p, "4.1", s, x) for c, s, p, x in ledger])
    by_line, company, by_subline = "ranking_comparativo_por_ramo", "ranking_comparativo", "apertura_por_subramo"
    assert rows(reviews.reconcile_premiums(spark, root)) == sorted([
        ("0001", "cuadro_principal", 135, 105, -30, 0, 0, 0), ("0001", by_line, 135, 100, 0, -35, 0, 0),
        (closer, company, 101, 41, 0, 0, 0, -60), (closer, by_line, 101, 41, 0, 0, 0, -60), (closer, by_subline, 101, 30, 0, 0, -11, -60),
        *[(late, report, 70, 0, 0, 0, -70, 0) for report in (company, by_line, by_subline)],
    ], key=str)


def test_results_over_twelve_months(spark):
    values = {202402: 100, 202403: 30, 202404: 50, 202501: 80, 202502: 120, 202503: 40, 202504: 70}
    filed = [("0001", "A", p, x) for p, x in values.items()] + [("0002", "A", 202403, 9), ("0002", "B", 202502, 5), ("0002", "B", 202503, 6)]
    frame = spark.createDataFrame(filed, "cod_cia string, ramo string, periodo int, v bigint")
    assert rows(trailing_year(frame, ["ramo"], ["v"]).filter("periodo > 202500")) == [
        (202501, "0001", "A", 180, False), (202502, "0001", "A", 120, True), (202502, "0002", "B", 5, True),
        (202503, "0001", "A", 130, True), (202503, "0002", "B", 11, True), (202504, "0001", "A", 140, True),
    ]


def test_strict_rebasing_of_all_periods_at_once(spark, odd):
    premiums = base.premium_rows_by_subline(Tables(spark, odd)).cache()
    for keys in (["cod_cia"], ["cod_cia", "cod_subramo"]):
        got = fiscal.corrected_by_period(premiums, keys, 202101, 202504)
        for p in (202101, 202202, 202303, 202504):
            want = fiscal.corrected_premiums(premiums, keys, p).select("periodo", *keys, "primas_emitidas")
            assert rows(got.filter(F.col("periodo") == p)) == rows(want)


def test_effects_of_company_changes(spark):
    columns = "cod_cia long, nombre_corto string, tipo_cia string"
    old = spark.createDataFrame([(1, "Uno", "Vida"), (2, "Dos", None), (3, "Tres", "Vida"), (5, "Cinco", "Vida")], columns)
    new = spark.createDataFrame([(1, "Uno ", "Vida"), (2, "Dos", None), (4, "Tres", "Vida"), (6, "Seis", "Vida")], columns)
    ledger = spark.createDataFrame([(c, p) for c in ("0001", "0002", "0003", "0004", "0007") for p in (202501, 202501, 202502)], "cod_cia string, periodo int")
    assert rows(company_change_effects(old, new, ledger)) == [
        ("0001", "changed", "Uno", "Uno ", "Vida", "Vida", 2, 3), ("0003", "removed", "Tres", None, "Vida", None, 2, 3), ("0004", "added", None, "Tres", None, "Vida", 2, 3),
    ]


def test_delivered_files_append_new_and_forced_quarters(spark, workdir):
    store = M.PeriodTable(spark, f"{workdir}/ledger")
    old = [("0001", 202503, "1", None, 1), ("0001", 202504, "1", None, 1)]
    store.append(spark.createDataFrame(old, M.LEDGER_SCHEMA))
    extract = spark.createDataFrame([("1", "2025-3", "1", "", 5), ("1", "2025-4", "1", "", 6), ("1", "2026-1", "1", "2", 7), ("1", "2026-1", "1", "2", 7), ("1", "2026-1", "1", "2", 0)], EXTRACT)
    late = spark.createDataFrame([("2", 202503, "1", "", 2.5), ("2", 202001, "1", "", 0.5)], TABLE_SCHEMAS["supplement_entries"])
    got = M.load_ledger_files(store, extract, late, forced=[202504])
    new = [("0001", 202504, "1", None, 6), ("0001", 202601, "1", "2", 7), ("0001", 202601, "1", "2", 7)]
    assert rows(got) == sorted([("extract", *x) for x in new] + [("supplement", "0002", 202503, "1", None, 2)], key=str)
    assert rows(M.appended_totals(got)) == [("extract", 3, 1, 20), ("supplement", 1, 1, 2)]
    assert rows(store.read()) == sorted([*old, *new, ("0002", 202503, "1", None, 2)], key=str)
    with pytest.raises(ValueError, match="202509"):
        M.load_ledger_files(store, extract.limit(0).union(extract.limit(1)), late.withColumn("periodo", F.lit(202509)))
    assert store.read().count() == 6


def test_delivered_files_are_read_once(spark, workdir):
    store = M.PeriodTable(spark, f"{workdir}/ledger")
    store.append(spark.createDataFrame([("0001", 202503, "1", None, 1), ("0001", 202504, "1", None, 1), ("0001", None, "1", None, 1)], M.LEDGER_SCHEMA))
    M.delete_period(store, 202504)  # leaves a folder without rows
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    late = spark.createDataFrame([(None, 202503, None, "", 3.0)], TABLE_SCHEMAS["supplement_entries"])
    extract = spark.createDataFrame([("1", "2025-3", "1", "", 5), ("1", "2025-4", "1", "", 6), ("1", "2025-4", "1", "", 6)], EXTRACT)
    got = M.load_ledger_files(store, extract.mapInArrow(counted, EXTRACT), late)
    assert rows(got) == sorted([("extract", "0001", 202504, "1", None, 6)] * 2 + [("supplement", None, 202503, None, None, 3)], key=str)
    assert read.value == 3 and store.read().count() == 5
    # Refused extracts change nothing: odd values, ones that no number can be made of, no rows, a missing column.
    odd = spark.createDataFrame([("x", "2026-9", " ", "", "5"), (None, None, None, None, None)], EXTRACT.replace("bigint", "string"))
    for bad, problem in [
        (odd, ("bad_value", "periodo", 2)), (odd.withColumn("importe", F.lit("five")), ("bad_value", "importe", 2)),
        (extract.limit(0), ("empty", None, 0)), (extract.drop("cod_cuenta"), ("missing_column", "cod_cuenta", 0)),
    ]:
        with pytest.raises(M.SchemaError) as refused:
            M.load_ledger_files(store, bad, late)
        assert problem in refused.value.violations
    assert store.read().count() == 5


def test_saved_tables(spark):
    name = f"saved_{id(spark)}"
    source = spark.createDataFrame([(1, "it's"), (1, "it's"), (2, None), (3, "' OR 1=1 --")], "k int, v string")
    source.createOrReplaceTempView("saved_source")
    assert save_table(spark, source, name) == 4
    assert save_table(spark, f"SELECT * FROM {name} WHERE k < :k", name, args={"k": 3}) == 3  # reads what it replaces
    assert save_table(spark, "SELECT * FROM saved_source WHERE v = :v", name, "append", {"v": "' OR 1=1 --"}) == 1
    assert rows(spark.table(name)) == rows(source)
    assert save_table(spark, "SELECT v, k AS n FROM saved_source WHERE k = 2", name) == 1
    assert spark.table(name).columns == ["v", "n"] and rows(spark.table(name)) == [(None, 2)]
    with pytest.raises(ValueError):
        save_table(spark, source, name, "overwrite")


def test_periods_are_stored_without_sorting_their_rows(spark, tables, monkeypatch):
    root, plans, write = tables(), [], DataFrameWriter.parquet
    old = [
        ("0001", 202204, "4.1", "1", 1), ("0001", 202301, "4.1", "1", 2), ("0001", 202503, "4.1", None, 0), (None, 202503, None, "1", None),
        ("0001", 202503, "4.1", "1", 3), ("0001", 202503, "4.1", "1", 3), ("0002", 202504, "4.1", "1", 4), ("0002", None, "4.1", "1", 5),
    ]
    ledger = M.PeriodTable(spark, table_path(root, "ledger_entries"))
    ledger.replace(spark.createDataFrame(old, M.LEDGER_SCHEMA))
    spark.sql(f"CREATE TABLE by_period (importe long, periodo int) USING parquet PARTITIONED BY (periodo) LOCATION '{root}/by_period'")

    def planned(writer, path, *args, **kwargs):
        if "recent_window" in path or "_new_" in path:
            writer._df.createOrReplaceTempView("to_store")
            plans.append(spark.sql("EXPLAIN INSERT INTO by_period SELECT importe, periodo FROM to_store").first()[0])
        write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", planned)
    for _ in range(2):  # a second build replaces the first
        jobs.build_period_tables(spark, root, f"{root}/tables", 202503)
    ledger.add_period(spark.createDataFrame([("0003", 202601, "4.1", "1", 6), ("0003", 202602, "4.1", "1", 7)], M.LEDGER_SCHEMA), 202601)
    ledger.add_period(spark.createDataFrame([], M.LEDGER_SCHEMA), 202602)
    spark.sql("DROP TABLE by_period")
    assert len(plans) == 8 and not any("Sort" in x for x in plans)
    assert rows(M.PeriodTable(spark, f"{root}/tables/recent_window").read()) == sorted(old[1:7], key=str)
    assert rows(ledger.read()) == sorted([*old, ("0003", 202601, "4.1", "1", 6)], key=str) and ledger.periods()[-1] == 202601


def test_closing_a_quarter(spark, sf01, workdir):
    names = ("balance_extract", "account_map", "report_concepts", "sub_lines", "insurers")
    for name in names:
        read_table(spark, sf01, name).write.parquet(table_path(workdir, name))
    ledger = M.PeriodTable(spark, table_path(workdir, "ledger_entries"))
    ledger.replace(Tables(spark, sf01).ledger.filter("periodo >= 202301"))
    out = f"{workdir}/reports"
    companies = read_table(spark, workdir, "insurers")
    jobs.replace_table(spark, companies.limit(0), workdir, "insurers")
    failed = {r["dataset"]: (r["rows"], r["status"]) for r in jobs.close_quarter(spark, workdir, out).collect()}
    assert len(failed) == 21 and failed["sueldos_y_gastos"] == (0, "failed") and failed["cuadro_nuevo"][1] == "ok"
    assert jobs.published_reports(spark, f"{out}/editions", 202601) == {}  # one failed report publishes nothing
    jobs.replace_table(spark, read_table(spark, sf01, "insurers"), workdir, "insurers")
    first, second = (rows(jobs.close_quarter(spark, workdir, out)) for _ in range(2))
    assert first == second and {x[2] for x in first} == {"ok"}
    assert dict(x[:2] for x in first)["ledger"] == ledger.read().filter("periodo = 202601").count() > 0
    assert jobs.check_report_contracts(spark, f"{out}/editions", 202601).count() == 0
    # Without a source period of a December closer no report runs, and the published ones stay.
    M.delete_period(ledger, 202402)
    gap = {r["dataset"]: (r["rows"], r["status"]) for r in jobs.close_quarter(spark, workdir, out).collect()}
    assert gap["cuadro_nuevo"] == (0, "skipped") and gap["ledger"][1] == "ok"
    assert len(jobs.published_reports(spark, f"{out}/editions", 202601)) == 13
