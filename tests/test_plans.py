"""Plan checks: scans read only needed columns, filters reach the scan, no Python
in batch plans, and no nested-loop joins where an equi-join is meant."""

from __future__ import annotations

import os
from datetime import date

from labledger.plans import profitability, reports
from labledger.plans.domain import Domain


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str, table: str) -> list[str]:
    out = []
    for line in plan.splitlines():
        if "FileScan" in line and f"{table}.parquet" in line and "ReadSchema" in line:
            out.append(line.split("ReadSchema:")[1])
    return out


def test_flagship_plan(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = _plan(profitability.practice_profitability(spark, base))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    schemas = _read_schemas(plan, "billing_extract")
    assert schemas and all("notes" not in s and "insurance_name" not in s for s in schemas)


def test_report_filters_reach_the_scan(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = _plan(reports.financial_overview(spark, base))
    scan = [line for line in plan.splitlines() if "financial_summary.parquet" in line][0]
    assert "PushedFilters" in scan and "period_start" in scan.split("PushedFilters")[1]
    assert "customer_id" not in scan.split("ReadSchema")[1]


def test_collector_match_is_an_equi_join(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = _plan(profitability.match_collector(spark, base))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_top_lists_are_limited_before_the_shuffle(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = _plan(reports.top_accounts(spark, base))
    assert "TakeOrderedAndProject" in plan


def test_reports_shuffle_only_the_billing_columns_they_use(spark, data_root):
    d = Domain(spark, os.path.join(data_root, "sf0.001"))
    day = date(2025, 6, 1)
    for billed in (d.billed, d.billing_between(day, day)):
        scan = billed._jdf.queryExecution().sparkPlan().collectLeaves().head().output().mkString(" ")
        assert "initial_balance" in scan and "insurance_name" not in scan and "medical_record_number" not in scan
