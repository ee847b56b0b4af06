"""Every query with a DuckDB statement of its result returns the same rows as that statement.

Both sides run over the same Parquet tables: the regular sample and the
odd sample with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from balanza.plans import base, history, ledger, reports, reviews, totals
from helpers import assert_same_rows, duckdb_over

CASES = {
    "concept_accounts": (base.concept_accounts, base.CONCEPT_ACCOUNTS_SQL),
    "concepts_by_subline": (base.concepts_by_subline, base.CONCEPTS_BY_SUBLINE_SQL),
    "concepts_by_line": (base.concepts_by_line, base.CONCEPTS_BY_LINE_SQL),
    "concepts_by_company": (base.concepts_by_company, base.CONCEPTS_BY_COMPANY_SQL),
    "recent_periods": (base.recent_periods, base.RECENT_PERIODS_SQL),
    "required_periods": (base.required_periods, base.REQUIRED_PERIODS_SQL),
    "corrected_by_subline": (base.corrected_by_subline, base.CORRECTED_BY_SUBLINE_SQL),
    "corrected_by_line": (base.corrected_by_line, base.CORRECTED_BY_LINE_SQL),
    "corrected_by_company": (base.corrected_by_company, base.CORRECTED_BY_COMPANY_SQL),
    "period_stats": (ledger.period_stats, ledger.PERIOD_STATS_SQL),
    "ledger_profile": (ledger.ledger_profile, ledger.LEDGER_PROFILE_SQL),
    "latest_periods": (ledger.latest_periods, ledger.LATEST_PERIODS_SQL),
    "account_drilldown": (ledger.account_drilldown, ledger.ACCOUNT_DRILLDOWN_SQL),
    "drilldown_summary": (ledger.drilldown_summary, ledger.DRILLDOWN_SUMMARY_SQL),
    "search_catalog": (ledger.search_catalog, ledger.SEARCH_CATALOG_SQL),
    "company_classifications": (ledger.company_classifications, ledger.COMPANY_CLASSIFICATIONS_SQL),
    "load_cpi_monthly": (ledger.load_cpi_monthly, ledger.LOAD_CPI_MONTHLY_SQL),
    "cpi_quarterly": (ledger.cpi_quarterly, ledger.CPI_QUARTERLY_SQL),
    "load_companies": (ledger.load_companies, ledger.LOAD_COMPANIES_SQL),
    "load_lines": (ledger.load_lines, ledger.LOAD_LINES_SQL),
    "load_account_map": (ledger.load_account_map, ledger.LOAD_ACCOUNT_MAP_SQL),
    "load_period_extract": (ledger.load_period_extract, ledger.LOAD_PERIOD_EXTRACT_SQL),
    "load_supplement": (ledger.load_supplement, ledger.LOAD_SUPPLEMENT_SQL),
    "check_ledger_schema": (ledger.check_ledger_schema, ledger.CHECK_LEDGER_SCHEMA_SQL),
    "roster_diff": (ledger.roster_diff, ledger.ROSTER_DIFF_SQL),
    "reload_preview": (ledger.reload_preview, ledger.RELOAD_PREVIEW_SQL),
    "check_build_inputs": (ledger.check_build_inputs, ledger.CHECK_BUILD_INPUTS_SQL),
    "company_rows": (ledger.company_rows, ledger.COMPANY_ROWS_SQL),
    "base_profile": (ledger.base_profile, ledger.BASE_PROFILE_SQL),
    "period_labels": (ledger.period_labels, ledger.PERIOD_LABELS_SQL),
    "search_concepts": (ledger.search_concepts, ledger.SEARCH_CONCEPTS_SQL),
    "history_by_subline": (history.history_by_subline, history.HISTORY_BY_SUBLINE_SQL),
    "history_by_line": (history.history_by_line, history.HISTORY_BY_LINE_SQL),
    "history_by_company": (history.history_by_company, history.HISTORY_BY_COMPANY_SQL),
    "company_quarterly_premiums": (history.company_quarterly_premiums, history.COMPANY_QUARTERLY_PREMIUMS_SQL),
    "real_premium_growth": (history.real_premium_growth, history.REAL_PREMIUM_GROWTH_SQL),
    "line_share_shift": (history.line_share_shift, history.LINE_SHARE_SHIFT_SQL),
    "restatement_impact": (reviews.restatement_impact, reviews.RESTATEMENT_IMPACT_SQL),
    "check_master_data": (reviews.check_master_data, reviews.CHECK_MASTER_DATA_SQL),
    "trailing_year_results": (history.trailing_year_results, history.TRAILING_YEAR_RESULTS_SQL),
    "filing_gaps": (reviews.filing_gaps, reviews.FILING_GAPS_SQL),
    "unusual_changes": (reviews.unusual_changes, reviews.UNUSUAL_CHANGES_SQL),
    "reconcile_premiums": (reviews.reconcile_premiums, reviews.RECONCILE_PREMIUMS_SQL),
    "check_history_coverage": (history.check_history_coverage, history.CHECK_HISTORY_COVERAGE_SQL),
    "report_balance_summary": (reports.report_balance_summary, reports.BALANCE_SUMMARY_SQL),
    "report_technical_result": (reports.report_technical_result, reports.TECHNICAL_RESULT_SQL),
    "report_profit_loss": (reports.report_profit_loss, reports.PROFIT_LOSS_SQL),
    "report_subline_share": (reports.report_subline_share, reports.SUBLINE_SHARE_SQL),
    "report_subline_growth": (reports.report_subline_growth, reports.SUBLINE_GROWTH_SQL),
    "report_reinsurance": (reports.report_reinsurance, reports.REINSURANCE_SQL),
    "report_company_growth": (reports.report_company_growth, reports.COMPANY_GROWTH_SQL),
    "report_line_growth": (reports.report_line_growth, reports.LINE_GROWTH_SQL),
    "report_salaries": (reports.report_salaries, reports.SALARIES_SQL),
    "report_real_estate": (reports.report_real_estate, reports.REAL_ESTATE_SQL),
    "report_expenses": (reports.report_expenses, reports.EXPENSES_SQL),
    "report_investments": (reports.report_investments, reports.INVESTMENTS_SQL),
    "report_thousands": (reports.report_thousands, reports.REPORT_THOUSANDS_SQL),
    "report_solvency": (reports.report_solvency, reports.SOLVENCY_SQL),
    "production_ranking": (totals.production_ranking, totals.PRODUCTION_RANKING_SQL),
    "market_mix": (totals.market_mix, totals.MARKET_MIX_SQL),
    "totals_expenses": (totals.totals_expenses, totals.TOTALS_EXPENSES_SQL),
    "totals_investments": (totals.totals_investments, totals.TOTALS_INVESTMENTS_SQL),
    "totals_balance_summary": (totals.totals_balance_summary, totals.TOTALS_BALANCE_SUMMARY_SQL),
    "totals_growth_by_line": (totals.totals_growth_by_line, totals.TOTALS_GROWTH_BY_LINE_SQL),
    "totals_reinsurance": (totals.totals_reinsurance, totals.TOTALS_REINSURANCE_SQL),
    "totals_growth_by_type": (totals.totals_growth_by_type, totals.TOTALS_GROWTH_BY_TYPE_SQL),
    "winners_and_losers": (totals.winners_and_losers, totals.WINNERS_AND_LOSERS_SQL),
    "share_within_type": (totals.share_within_type, totals.SHARE_WITHIN_TYPE_SQL),
    "salary_ratios": (totals.salary_ratios, totals.SALARY_RATIOS_SQL),
    "totals_real_estate": (totals.totals_real_estate, totals.TOTALS_REAL_ESTATE_SQL),
    "solvency_ratios": (totals.solvency_ratios, totals.SOLVENCY_RATIOS_SQL),
    "market_growth_ranking": (totals.market_growth_ranking, totals.MARKET_GROWTH_RANKING_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duckdb_over(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_statement(spark, tables, name):
    root, con = tables
    query, sql = CASES[name]
    assert_same_rows(query(spark, root), con, sql)
