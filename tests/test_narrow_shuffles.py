"""Jobs shuffle only the rows and columns that their results need."""

from __future__ import annotations

import os
import tempfile
from datetime import date

from labledger.operators import billing
from labledger.plans.domain import Domain
from tests.conftest import billing_row


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_totals_take_only_what_they_sum(spark, raw):
    raw.billing([billing_row("s1", "2025-06-05", 1, 10, 1, "b.xlsx", 1)])
    raw.accounts([("a.xlsx", 1, "Elm", "s1", "Ann", "Northgate")])
    d = Domain(spark, raw.dir)
    for daily in (d.daily, d.daily_for(date(2025, 6, 1), date(2025, 6, 30))):
        assert "sales_rep" not in _plan(daily) and "financial_class" not in _plan(daily)
        assert [(r["practice_name"], r["samples"]) for r in daily.collect()] == [("Elm", 1)]


def _write(df, folder: str) -> str:
    path = os.path.join(folder, "batch=1", "attempt=a")
    df.write.parquet(path)
    return path
