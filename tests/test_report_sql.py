"""Report jobs against their reference SQL on the sample tables (sf0.01 and the odd copy)."""

from __future__ import annotations

import os

import pytest

from labledger.plans import loads, reports, reports_sql
from tests.compare import assert_same_rows

CASES = [
    (reports.tag_calendar_periods, reports_sql.TAG_CALENDAR_PERIODS_SQL),
    (reports.tag_relative_periods, reports_sql.TAG_RELATIVE_PERIODS_SQL),
    (reports.financial_summary_report, reports_sql.FINANCIAL_SUMMARY_REPORT_SQL),
    (reports.territory_performance_report, reports_sql.TERRITORY_PERFORMANCE_REPORT_SQL),
    (reports.account_kpi_report, reports_sql.ACCOUNT_KPI_REPORT_SQL),
    (reports.territory_leaderboard, reports_sql.TERRITORY_LEADERBOARD_SQL),
    (reports.financial_overview, reports_sql.FINANCIAL_OVERVIEW_SQL),
    (reports.financial_ratios, reports_sql.FINANCIAL_RATIOS_SQL),
    (reports.monthly_revenue_trend, reports_sql.MONTHLY_REVENUE_TREND_SQL),
    (reports.financial_class_summary, reports_sql.FINANCIAL_CLASS_SUMMARY_SQL),
    (reports.financial_class_by_practice, reports_sql.FINANCIAL_CLASS_BY_PRACTICE_SQL),
    (reports.territory_profit_ranking, reports_sql.TERRITORY_PROFIT_RANKING_SQL),
    (reports.top_accounts, reports_sql.TOP_ACCOUNTS_SQL),
    (reports.pl_period_summary, reports_sql.PL_PERIOD_SUMMARY_SQL),
    (reports.pl_monthly_trend, reports_sql.PL_MONTHLY_TREND_SQL),
    (reports.pl_monthly_statement, reports_sql.PL_MONTHLY_STATEMENT_SQL),
    (reports.practice_billing, reports_sql.PRACTICE_BILLING_SQL),
    (reports.billing_by_fallback_key, reports_sql.BILLING_BY_FALLBACK_KEY_SQL),
    (reports.payer_mix, reports_sql.PAYER_MIX_SQL),
    (reports.payer_mix_all_practices, reports_sql.PAYER_MIX_ALL_PRACTICES_SQL),
    (loads.update_collector_cost, reports_sql.UPDATE_COLLECTOR_COST_SQL),
    (loads.practice_collector_cost, reports_sql.PRACTICE_COLLECTOR_COST_SQL),
    (loads.set_collector_flag, reports_sql.SET_COLLECTOR_FLAG_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_report_matches_reference_sql(spark, data_root, folder, job, sql):
    tables_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir, tol=1e-9)
