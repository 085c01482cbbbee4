"""Company P&L: the statement keeps losses, and period sums follow the calendar."""

from __future__ import annotations

import os

from labledger.plans import reports


def test_statement_keeps_losses_unless_clamped(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    kept = reports.pl_monthly_statement(spark, tables_dir).where("net_profit < 0").count()
    clamped = reports.pl_monthly_statement(spark, tables_dir, clamp_negative=True).where("net_profit < 0").count()
    assert kept > 0 and clamped == 0


def test_period_days(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    (ytd,) = reports.pl_period_summary(spark, tables_dir, period="ytd").collect()
    assert ytd["days"] == 181
    (q1,) = reports.pl_period_summary(spark, tables_dir, period="q1_2025").collect()
    (fixed,) = reports.pl_period_summary(spark, tables_dir, period="q1_2025", days=90).collect()
    assert q1["days"] == 90 and fixed["spd"] == q1["spd"]
    (feb,) = reports.pl_period_summary(spark, tables_dir, period="february_2024").collect()
    assert feb["days"] == 29
