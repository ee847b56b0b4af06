"""The archive of reports against reports built quarter by quarter, and errata of a restatement worked out by hand."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from balanza.operators import maintenance as M
from balanza.operators import reports as R
from balanza.plans import archive as A
from balanza.plans.history import check_history_coverage
from balanza.plans.reports import period_tables
from balanza.sources.editions import Editions
from balanza.sources.tables import Tables, read_table, table_path


def long_form(p, reports):
    sums = defaultdict(lambda: None)
    for name, df in reports.items():
        amounts = [c for c, kind in df.dtypes if kind == "bigint" and c != "cod_cia"]
        for row in df.collect():
            row = row.asDict()
            for c in amounts:
                key = (p, name, row.get("ramo_denominacion") or row.get("subramo_denominacion"), row["cod_cia"], c)
                sums[key] = sums[key] if row[c] is None else (sums[key] or 0) + row[c]
    return {(*key, value) for key, value in sums.items()}


def test_archive_holds_the_reports_of_complete_quarters(spark, odd, workdir):
    store = Editions(spark, workdir)
    A.publish_quarters(spark, odd, store, [202504, 201904])
    A.publish_quarters(spark, odd, store, [202504])  # replaces the first edition
    got = {tuple(r) for r in A.published_amounts(spark, workdir).collect()}
    assert check_history_coverage(spark, odd, 201904).count() > 0
    assert got == long_form(202504, R.period_reports(period_tables(Tables(spark, odd), 202504)))


def test_errata_of_a_restatement(spark, odd, workdir):
    """The corrected extract is made up: one company's amounts double, another company is gone."""
    t, p = Tables(spark, odd), 202403
    for name in ("account_map", "report_concepts", "sub_lines", "insurers"):
        read_table(spark, odd, name).write.parquet(table_path(workdir, name))
    old = t.ledger
    M.PeriodTable(spark, table_path(workdir, "ledger_entries")).replace(old)
    doubled, gone = [r[0] for r in old.where(f"periodo = {p} AND cod_cia NOT IN ('0541', '0686', '0829')").groupBy("cod_cia").count().orderBy(F.desc("count"), "cod_cia").limit(2).collect()]
    rows = old.where((F.col("periodo") == p) & (F.col("cod_cia") != gone)).withColumn("importe", F.col("importe") * F.when(F.col("cod_cia") == doubled, 2).otherwise(1))
    t.raw("balance_extract").limit(0).unionByName(
        rows.withColumn("periodo", F.concat_ws("-", F.expr("periodo div 100"), F.expr("periodo % 100"))), allowMissingColumns=True
    ).write.parquet(table_path(workdir, "balance_extract"))
    before = {q: long_form(q, R.period_reports(period_tables(t, q))) for q in (p, p + 100)}
    got = A.republish_quarter(spark, workdir, f"{workdir}/reports", p).collect()
    assert {r["periodo"] for r in got} <= {p, p + 100} and {r["cod_cia"] for r in got} <= {int(doubled), int(gone), None}
    summary = {(r["cod_cia"], r["columna"]): (r["antes"], r["despues"]) for r in got if r["periodo"] == p and r["report"] == "cuadro_nuevo"}
    want = {k[3:5]: k[5] for k in before[p] if k[1] == "cuadro_nuevo" and k[5]}
    assert summary == {k: (v, 2 * v if k[0] == int(doubled) else 0) for k, v in want.items() if k[0] in (int(doubled), int(gone))}
    assert {r["columna"] for r in got if r["periodo"] == p + 100} == {"primas_anterior"}
