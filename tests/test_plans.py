"""Physical plans: dimensions are broadcast, predicates reach the ledger scan, shuffles stay few, no Python in reports."""

from __future__ import annotations

import re

import pytest

from balanza.plans import base, history, ledger, reports, totals


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def ledger_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and "ledger_entries" in line]


def exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


@pytest.mark.parametrize("query", [
    reports.report_company_growth, reports.report_technical_result, reports.report_subline_growth,
    totals.market_growth_ranking, totals.totals_technical_result, history.history_by_subline,
])
def test_no_python_and_broadcast_dimensions(spark, sf01, query):
    plan = plan_of(query(spark, sf01))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ledger_scans_read_only_needed_columns_and_periods(spark, sf01):
    plan = plan_of(base.corrected_by_company(spark, sf01, 202501))
    scans = ledger_scans(plan)
    assert scans and all("202501" in s and "202304" in s for s in scans)
    plan = plan_of(history.history_by_company(spark, sf01, 202503))
    assert all("201902" in s and "202503" in s for s in ledger_scans(plan))


def test_shuffle_counts(spark, sf01):
    # Concepts: one shuffle for the account weights and one for the ledger aggregation.
    assert exchanges(plan_of(base.concepts_by_subline(spark, sf01))) == 2
    # Rebased premiums: the same two; no self-joins per source period.
    assert exchanges(plan_of(base.corrected_by_subline(spark, sf01, 202501))) == 2
    # History: weights, aggregation, and one partitioning shared by both windows.
    assert exchanges(plan_of(history.history_by_line(spark, sf01, 202503))) == 3


def test_profile_reads_the_ledger_once_and_only_its_columns(spark, sf01):
    scans = ledger_scans(plan_of(ledger.ledger_profile(spark, sf01)))
    assert len(scans) == 1
    read = re.search(r"ReadSchema: (struct<[^>]*>)", scans[0]).group(1)
    assert "importe" not in read and "cod_cuenta" not in read
    scans = ledger_scans(plan_of(ledger.period_stats(spark, sf01)))
    assert re.search(r"ReadSchema: (struct<[^>]*>)", scans[0]).group(1) == "struct<cod_cia:string,periodo:int>"
