"""Published reports: comparisons between periods, the contract check on planted faults, and editions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from balanza.operators import reports as R
from balanza.plans import jobs as J
from balanza.plans.reports import period_tables
from balanza.sources.editions import Editions
from balanza.sources.tables import Tables


def publish(store, p, reports):
    edition = store.new()
    store.publish(p, edition, store.write(p, edition, reports))


@pytest.fixture(scope="module")
def store(spark, odd, tmp_path_factory):
    """The reports of two quarters a year apart, but for one report that only the newer quarter has."""
    store = Editions(spark, str(tmp_path_factory.mktemp("editions")))
    for p in (202504, 202404):
        reports = R.period_reports(period_tables(Tables(spark, odd), p))
        publish(store, p, {name: df for name, df in reports.items() if p == 202504 or name != "detalle_gastos"})
    return store


def test_roster_and_set_diff_match_the_reports(spark, store):
    p, q = 202504, 202404
    cur, prev = ({name: {r[0] for r in df.select("cod_cia").collect()} for name, df in store.read(x).items()} for x in (p, q))
    got = {r["report"]: tuple(r)[1:] for r in J.report_roster_diff(spark, store.path, p, q).collect()}
    want = {}
    for name in cur.keys() & prev.keys():
        a, b = cur[name] - {None}, prev[name] - {None}
        want[name] = (len(a), len(b), len(a - b), len(b - a))
    assert got == want and len(want) == 12
    sets = {r["report"]: (r["in_current"], r["in_previous"]) for r in J.report_set_diff(spark, store.path, p, q).collect()}
    assert sets == {name: (name in cur, name in prev) for name in cur.keys() | prev.keys()}
    assert J.report_set_diff(spark, f"{store.path}/none", p, q).count() == 0


def test_contract_check_finds_planted_faults(spark, store, workdir):
    assert J.check_report_contracts(spark, store.path, 202504).count() == 0
    reports = store.read(202504)
    broken = dict(reports)
    broken["cuadro_nuevo"] = reports["cuadro_nuevo"].select(*reversed(reports["cuadro_nuevo"].columns))
    broken["detalle_gastos"] = reports["detalle_gastos"].filter(F.lit(False))
    broken["extra"] = reports["cuadro_nuevo"]
    del broken["indicadores_solvencia"]
    publish(Editions(spark, workdir), 202504, broken)
    got = {tuple(r) for r in J.check_report_contracts(spark, workdir, 202504).collect()}
    assert got == {("cuadro_nuevo", "columns"), ("detalle_gastos", "empty"), ("extra", "unexpected_report"),
                   ("indicadores_solvencia", "missing_report")}


def test_readers_see_the_newest_published_edition(spark, workdir):
    store = Editions(spark, workdir)
    frame = lambda x: spark.createDataFrame([(x,)], "x int")
    assert store.read(202501) == {}
    publish(store, 202501, {"a": frame(1), "b": frame(1)})
    publish(store, 202501, {"a": frame(2)})
    store.write(202501, store.new(), {"a": frame(3)})  # never published
    assert {name: df.first()["x"] for name, df in store.read(202501).items()} == {"a": 2, "b": 1}
    assert list(store.read(202501, without=["a"])) == ["b"] and store.read(202502) == {}
