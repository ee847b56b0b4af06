"""Column expressions, rebasing and de-cumulation, and the data-quality checks on planted faults."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from balanza.functions import numbers as N
from balanza.functions import periods as P
from balanza.operators import explore as E
from balanza.operators import fiscal
from balanza.operators import history as H
from balanza.sources import extracts as X


def one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


def test_period_codes(spark):
    assert one(spark, P.parse_period, "2025-1", "string") == 202501
    assert one(spark, P.parse_period, " 2024-4 ", "string") == 202404
    assert one(spark, P.parse_period, "2025-5", "string") is None
    assert one(spark, P.parse_period, "202501", "string") is None
    assert one(spark, P.format_period, 202503, "int") == "2025-3"
    assert one(spark, P.fiscal_quarter, 202503, "int") == "Q1"
    assert one(spark, P.fiscal_quarter, 202502, "int") == "Q4"
    assert str(one(spark, P.period_date, 202502, "int")) == "2025-06-01"
    assert one(spark, P.period_label, 202501, "int") == "Marzo 2025"
    assert one(spark, P.fiscal_span_label, 202501, "int") == "JULIO/24 - MARZO/25, EN MILES DE PESOS"
    assert one(spark, P.fiscal_span_label, 202503, "int") == "JULIO/25 - SEPTIEMBRE/25, EN MILES DE PESOS"
    assert one(spark, P.pad_company, "41", "string") == "0041"
    assert one(spark, P.pad_company, "12345", "string") == "12345"
    assert one(spark, P.empty_to_null, "", "string") is None
    assert one(spark, lambda c: P.is_valid_period(c, 2020, 2030), 202405, "int") is False
    assert one(spark, lambda c: P.is_valid_period(c, 2020, 2030), 202404, "int") is True


def test_rounding_and_guards(spark):
    assert one(spark, lambda c: N.round_half_away(c, 2), 0.125, "double") == 0.13
    assert one(spark, lambda c: N.round_half_away(c, 2), -0.125, "double") == -0.13
    assert one(spark, lambda c: N.round_half_away(c, 1), 2.25, "double") == 2.3
    assert math.copysign(1.0, one(spark, lambda c: N.round_half_away(c, 2), -0.001, "double")) == 1.0
    assert one(spark, lambda c: N.percent(F.lit(1), c, "null"), 0, "bigint") is None
    assert one(spark, lambda c: N.percent(F.lit(1), c, "zero"), 0, "bigint") == 0.0
    assert one(spark, lambda c: N.percent(F.lit(1), c, "positive"), -4, "bigint") == 0.0
    assert one(spark, lambda c: N.growth(F.lit(150), c, "zero", 2), 100, "bigint") == 50.0
    assert one(spark, lambda c: N.growth(F.lit(150), c, "zero", 2), 0, "bigint") == 0.0
    assert one(spark, N.parse_decimal_comma, "1234,56", "string") == 1234.56
    assert one(spark, N.parse_decimal_comma, "1.234,5", "string") == 1234.5
    assert one(spark, N.parse_decimal_comma, "x", "string") is None
    assert one(spark, N.format_decimal_comma, 12.5, "double") == "12,5"


def test_required_periods_weights(spark):
    rows = fiscal.required_periods_of(spark, 202501).collect()
    got = {(r["source_periodo"], r["weight_current"], r["weight_prior"]) for r in rows}
    assert got == {(202501, 1, 0), (202404, 1, 0), (202402, -1, 0), (202401, 0, 1), (202304, 0, 1), (202302, 0, -1)}
    rows = fiscal.required_periods_of(spark, 202502).collect()
    got = {(r["source_periodo"], r["weight_current"], r["weight_prior"]) for r in rows}
    assert got == {(202502, 1, 0), (202404, 1, 0), (202402, -1, 1), (202304, 0, 1), (202302, 0, -1)}
    assert len(fiscal.required_periods_of(spark, 202503).collect()) == 4


flows = st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=12, max_size=12)


@settings(max_examples=15, deadline=None)
@given(flows)
def test_rebasing_a_complete_series_sums_flows_from_july(spark, quarterly):
    # Quarter flows of a December closer over three calendar years (2022..2024), accumulated from January.
    periods = [y * 100 + q for y in (2022, 2023, 2024) for q in (1, 2, 3, 4)]
    cum, rows = 0, []
    for i, (p, f) in enumerate(zip(periods, quarterly)):
        cum = f if p % 100 == 1 else cum + f
        rows.append(("0541", "x", p, cum))
    df = spark.createDataFrame(rows, "cod_cia string, k string, periodo int, primas_emitidas bigint")
    out = {r["periodo"]: r["primas_emitidas"] for r in H.rebase_lenient(df, ["cod_cia", "k"], ["primas_emitidas"]).collect()}
    flow = dict(zip(periods, quarterly))
    for p in periods[4:]:
        y, q = divmod(p, 100)
        start = (y - 1) * 100 + 3 if q <= 2 else y * 100 + 3
        from_july = sum(v for k, v in flow.items() if start <= k <= p)
        assert out[p] == from_july
    strict = fiscal.corrected_premiums(df, ["cod_cia", "k"], 202402).collect()
    if strict:
        assert strict[0]["primas_emitidas"] == out[202402]
        assert strict[0]["primas_emitidas_anterior"] == out[202302]


@settings(max_examples=15, deadline=None)
@given(flows)
def test_decumulating_returns_the_quarter_flows(spark, quarterly):
    periods = [y * 100 + q for y in (2022, 2023, 2024) for q in (1, 2, 3, 4)]
    cum, rows = 0, []
    for p, f in zip(periods, quarterly):
        cum = f if p % 100 == 3 else cum + f
        rows.append(("0001", p, cum))
    df = spark.createDataFrame(rows, "cod_cia string, periodo int, v bigint")
    out = {r["periodo"]: r["v_current"] for r in H.decumulate(df, ["cod_cia"], ["v"]).collect()}
    for p, f in list(zip(periods, quarterly))[1:]:
        assert out[p] == f


def test_decumulating_skips_a_missing_quarter(spark):
    df = spark.createDataFrame([("0001", 202401, 10), ("0001", 202404, 25), ("0001", 202502, 40)],
                               "cod_cia string, periodo int, v bigint")
    out = {r["periodo"]: r["v_current"] for r in H.decumulate(df, ["cod_cia"], ["v"]).collect()}
    assert out == {202401: 10, 202404: 25, 202502: 40}


def test_corrected_premiums_strict_presence(spark):
    # Made-up bases: the December closer misses 202402, so it is dropped; the June closer is kept.
    df = spark.createDataFrame(
        [("0541", 202504, 50), ("0541", 202502, 20), ("0541", 202404, 30),
         ("0001", 202504, 7), ("0001", 202404, 0), ("0002", 202404, 5)],
        "cod_cia string, periodo int, primas_emitidas bigint",
    )
    got = sorted(tuple(r) for r in fiscal.corrected_premiums(df, ["cod_cia"], 202504).collect())
    assert got == [("0001", 7, 0, 202504)]


def test_check_ledger_schema_lists_every_violation(spark):
    # Made-up extract rows with one fault per column.
    bad = spark.createDataFrame(
        [("0041", "2025-1", "1.01", "", 5), ("4a", "2025-9", " ", None, None), ("41", "2025-2", "1.02", "", 1)],
        "cod_cia string, periodo string, cod_cuenta string, cod_subramo string, importe bigint",
    )
    got = sorted(tuple(r) for r in X.check_ledger_schema(bad).collect())
    assert got == [("bad_value", "cod_cia", 1), ("bad_value", "cod_cuenta", 1), ("bad_value", "importe", 1),
                   ("bad_value", "periodo", 1)]
    missing = bad.drop("importe").limit(0)
    got = sorted(tuple(r) for r in X.check_ledger_schema(missing).collect())
    assert got == [("empty", None, 0), ("missing_column", "importe", 0)]


def test_search_catalog_matches_case_and_code(spark):
    # Made-up companies; one name uses a decomposed accent.
    dim = spark.createDataFrame(
        [(41, "Cumbre", "Vida"), (541, "Señorial ", "ART"), (7, "Señorial", "ART"), (8, None, "ART")],
        "cod_cia bigint, nombre_corto string, tipo_cia string",
    )

    def codes(term):
        return sorted(r["cod_cia"] for r in E.search_catalog(dim, term).collect())

    assert codes("CUMB") == [41]
    assert codes("señorial") == [541]
    assert codes("541") == [541]
    assert codes("") == [7, 41, 541]


def test_snapshot_stack_and_rank(spark):
    from balanza.operators.totals import rank_within

    df = spark.createDataFrame([("a", 202501, 5), ("b", 202502, 7), ("c", 202502, 7), ("d", 202502, 9)],
                               "k string, periodo int, v int")
    assert sorted(r["k"] for r in E.period_snapshot(df).collect()) == ["b", "c", "d"]
    assert [r["k"] for r in E.period_snapshot(df, 202501).collect()] == ["a"]
    assert E.stack([df, df]).count() == 8
    ranked = df.select("k", rank_within(["periodo"], [F.col("v").desc(), F.col("k")]).alias("pos")).collect()
    assert sorted((r["k"], r["pos"]) for r in ranked) == [("a", 1), ("b", 2), ("c", 3), ("d", 1)]
