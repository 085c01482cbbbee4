"""Stored daily totals: only changed months are rebuilt, and a report reads only its months."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from labledger.operators import accounts, billing
from labledger.operators.common import month_groups
from labledger.operators.profitability import attribute_samples, daily_activity
from labledger.plans import profitability
from labledger.plans.daily_totals import read_daily_totals, refresh_daily_totals
from labledger.plans.domain import LOADED_DIR_SETTING
from labledger.sources import sinks
from tests.conftest import billing_row


def _store(spark, folder, raw_billing, raw_accounts):
    tables = {"sample_billing": month_groups(billing.load_sample_billing(raw_billing), "placement_date"),
              "account_data": accounts.load_account_data(raw_accounts)}
    sinks.commit_versions(spark, folder, {
        name: sinks.replace_table(df, f"{folder}/{name}", ["placement_month"] if name == "sample_billing" else None)
        for name, df in tables.items()})


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def tables(spark, raw):
    """Two practices with samples in every month from January 2024 to June 2025."""
    months = [(y, m) for y in (2024, 2025) for m in range(1, 13) if (y, m) <= (2025, 6)]
    samples = [(f"{p}{y}{m}", f"{y}-{m:02d}-15", p) for y, m in months for p in ("Elm", "Oak")]

    def write(change=lambda key, row: row, practice=lambda key, p: p):
        raw.billing([change(k, billing_row(k, day, 100, 200, 50)) for k, day, _ in samples])
        raw.accounts([("a.xlsx", i, practice(k, p), k, None, "Northgate") for i, (k, _, p) in enumerate(samples)])
        return (spark.read.parquet(f"{raw.dir}/{n}_extract.parquet") for n in ("billing", "account"))

    return write


def test_only_changed_months_are_rebuilt(spark, tables):
    folder = tempfile.mkdtemp(prefix="labledger-totals-")

    def refreshed(**change):
        _store(spark, folder, *tables(**change))
        assert read_daily_totals(spark, folder) is None  # those of older tables are never read
        months = refresh_daily_totals(spark, folder)
        current = [sinks.read_committed(spark, folder, n) for n in ("sample_billing", "account_data")]
        assert _rows(read_daily_totals(spark, folder)) == _rows(daily_activity(attribute_samples(*current)))
        return [str(m)[:7] for m in months]

    assert len(refreshed()) == 18
    assert refreshed() == [] == refresh_daily_totals(spark, folder)
    paid = refreshed(change=lambda k, row: row | {"total_payments": 60.0} if k == "Elm20252" else row)
    assert paid == ["2025-02"]
    moved = refreshed(change=lambda k, row: row | {"placement_date": "2024-03-01"} if k == "Elm20252" else row)
    assert moved == ["2024-03", "2025-02"]
    assert refreshed(practice=lambda k, p: "New" if k == "Oak20245" else p) == ["2024-03", "2024-05", "2025-02"]
    assert refreshed(change=lambda k, row: row | {"placement_date": None} if "20246" in k else row) == ["2024-05", "2024-06"]


def test_a_report_reads_its_month_and_the_seventeen_before(spark, tables, raw):
    folder = tempfile.mkdtemp(prefix="labledger-totals-")
    _store(spark, folder, *tables())
    for name, schema in (("costs", []), ("collectors", []), ("aliases", [])):
        getattr(raw, name)(schema)
    expected = _rows(profitability.practice_profitability(spark, raw.dir, "may_2025"))
    refresh_daily_totals(spark, folder)
    totals = read_daily_totals(spark, folder, date(2024, 12, 1), date(2025, 5, 31))
    read = totals.select(F.input_file_name().alias("f")).distinct().collect()
    assert {r["f"].split("placement_month=")[1][:7] for r in read} == {"2024-12", *(f"2025-0{m}" for m in range(1, 6))}
    spark.conf.set(LOADED_DIR_SETTING, folder)
    try:
        assert _rows(profitability.practice_profitability(spark, raw.dir, "may_2025")) == expected
    finally:
        spark.conf.unset(LOADED_DIR_SETTING)
