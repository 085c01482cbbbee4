"""A hand-worked month: four practices, their history, pools and one collector.

Expected figures follow the report's definitions step by step (rates from
the mature window, territory fallback, 0.9 fallback, allocations by
n / N, collector costs).  Practice names and amounts are made up.
"""

from __future__ import annotations

import pytest

from labledger.plans import profitability as pp

# key, practice, territory, placement_date, initial_balance, charges, payments
SAMPLES = [
    ("K1", "Aspen", "Northgate", "2025-06-01 00:00:00", 1000, 1000, 0),
    ("K2", "Aspen", "Northgate", "2025-06-30 23:59:59", 500, 500, 0),
    ("K3", "Birch", "Northgate", "2025-06-10", 400, 400, 0),
    ("K4", "Cedar", "Northgate", "06/10/2025", 190, 190, 0),
    ("K5", "Dogwood", "Riverbend", "2025-06-10 08:00:00", 300, 300, 0),
    ("H1", "Aspen", "Northgate", "2025-04-15 00:00:00", 100, 100, 100),
    ("H2", "Aspen", "Northgate", "2025-03-15 00:00:00", 1000, 1000, 800),
    ("H3", "Aspen", "Northgate", "2025-01-15 00:00:00", 200, 200, 100),
    ("H4", "Aspen", "Northgate", "2024-09-15 00:00:00", 100, 100, 10),
    ("H5", "Birch", "Northgate", "2025-03-15 00:00:00", 100, 100, 0),
    ("H6", "Birch", "Northgate", "2024-06-15 00:00:00", 100, 100, 50),
    ("H7", "Birch", "Northgate", "2024-01-15 00:00:00", 100, 100, 30),
    ("H8", "Cedar", "Northgate", "2024-05-15 00:00:00", 100, 100, 90),
]

EXPECTED = {
    # practice: placed, revenue, cogs, profit, sales_expense, net_income, ros, pct, periods,
    #           rps, bps, gpps, eps, nips, collector, collector_cost, n
    "Aspen": (1500, 975, 200, 775, 400, 375, 94, 65, 2, 487.5, 750, 387.5, 230, 187.5, "Y", 120, 2),
    "Birch": (400, 160, 100, 60, 200, -140, -70, 40, 2, 160, 400, 60, 170, -140, "N", 0, 1),
    "Cedar": (190, 113.5, 100, 13.5, 200, -186.5, -93, 60, 0, 113.5, 190, 13.5, 170, -186.5, "N", 0, 1),
    "Dogwood": (300, 270, 70, 200, 200, 0, 0, 90, 0, 270, 300, 200, 200, 0, "N", 0, 1),
}
COLUMNS = ("placed", "revenue", "cogs", "profit", "sales_expense", "net_income", "ros", "collection_pct",
           "revenue_periods", "rps", "bps", "gpps", "eps", "nips", "collector", "collector_cost",
           "sample_count")


@pytest.fixture()
def worked(raw, spark):
    from tests.conftest import billing_row

    raw.billing([billing_row(k, d, i, c, p, row_no=n + 1) for n, (k, _, _, d, i, c, p) in enumerate(SAMPLES)])
    raw.accounts([("accounts.xlsx", n + 1, pr, k, "Rep", t) for n, (k, pr, t, *_rest) in enumerate(SAMPLES)])
    nan = None
    raw.costs([
        ("cogs_expense.xlsx", 1, "June 2025 COGS", 400.0, 70.0, nan, nan, nan, nan, None),
        ("cogs_expense.xlsx", 2, "June 2025 Expense", 800.0, 200.0, 100.0, nan, nan, nan, None),
        ("cogs_expense.xlsx", 3, "May 2025 Expense", 5.0, 5.0, 5.0, nan, nan, nan, None),
    ])
    raw.collectors([("collectors.xlsx", 1, "Northgate", "Aspen - East", "C1", 1.0, 2.0, 3.0, 120.0)])
    raw.aliases([("Nobody Med", "Nobody Medicine")])
    return raw.dir


def test_practice_rows(spark, worked):
    rows = {r["practice"]: r for r in pp.practice_profitability(spark, worked).collect()}
    assert set(rows) == set(EXPECTED)
    for practice, expected in EXPECTED.items():
        got = tuple(rows[practice][c] for c in COLUMNS)
        assert got == expected, (practice, got, expected)


def test_totals_row(spark, worked):
    (t,) = pp.profitability_totals(spark, worked).collect()
    assert t["practice"] == "TOTAL"
    assert t["placed"] == 2390 and t["revenue"] == 1518.5 and t["cogs"] == 470
    assert t["profit"] == 1048.5 and t["sales_expense"] == 1000 and t["net_income"] == 48.5
    assert t["ros"] == 5 and t["collection_pct"] == 59.7
    assert (t["rps"], t["bps"], t["gpps"], t["eps"], t["nips"]) == (303.7, 478, 209.7, 196, 9.7)
    assert t["collector_cost"] == 30 and t["sample_count"] == 5


def test_account_table_live_appends_total(spark, worked):
    rows = pp.account_table_live(spark, worked).collect()
    assert [r["practice"] for r in rows][-1] == "TOTAL"
    total = rows[-1]
    assert total["collection_pct"] == "59.7%" and total["territory"] == "" and total["collector"] == ""
    assert total["revenue_periods"] is None
    aspen = [r for r in rows if r["practice"] == "Aspen"][0]
    assert aspen["collection_pct"] == "65%"


def test_account_health(spark, worked):
    (h,) = pp.account_health(spark, worked).collect()
    assert (h["new_accounts"], h["total_accounts"], h["positive_accounts"], h["negative_accounts"]) == (2, 4, 1, 3)
    assert h["total_net_income"] == pytest.approx(-41.0)
    assert h["total_sales_expense"] == pytest.approx(1000.0)


def test_account_health_by_territory_adds_up(spark, worked):
    rows = {r["territory"]: r for r in pp.account_health_by_territory(spark, worked).collect()}
    assert set(rows) == {"Northgate", "Riverbend", "all"}
    for c in ("new_accounts", "total_accounts", "positive_accounts", "negative_accounts"):
        assert rows["Northgate"][c] + rows["Riverbend"][c] == rows["all"][c]


def test_territory_sales_expense(spark, worked):
    rows = {r["territory"]: r for r in pp.territory_sales_expense(spark, worked).collect()}
    assert (rows["Northgate"]["total_expenses"], rows["Northgate"]["total_samples"],
            rows["Northgate"]["num_practices"], rows["Northgate"]["cost_per_sample"],
            rows["Northgate"]["expense_per_practice"]) == (800, 4, 3, 200, 266.67)
    assert (rows["Coastline"]["total_samples"], rows["Coastline"]["num_practices"],
            rows["Coastline"]["cost_per_sample"]) == (0, 0, 0)
    assert (rows["TOTAL"]["total_expenses"], rows["TOTAL"]["total_samples"], rows["TOTAL"]["num_practices"],
            rows["TOTAL"]["cost_per_sample"], rows["TOTAL"]["expense_per_practice"]) == (1100, 5, 4, 220, 275)


def test_collection_rate_window(spark, worked):
    rates = {r["practice_name"]: (r["rate"], r["periods_used"]) for r in pp.collection_rate(spark, worked).collect()}
    assert rates["Aspen"][1] == 2 and rates["Aspen"][0] == pytest.approx(0.65)
    assert rates["Birch"][1] == 2 and rates["Birch"][0] == pytest.approx(0.4)
    assert rates["Cedar"] == (None, 0) and rates["Dogwood"] == (None, 0)


def test_every_month_equals_single_runs(spark, worked):
    by_month = pp.profitability_by_period(spark, worked)
    june = {r["practice"]: r for r in by_month.where("period_start = DATE'2025-06-01'").collect()}
    single = {r["practice"]: r for r in pp.practice_profitability(spark, worked).collect()}
    assert set(june) == set(single)
    for k, r in single.items():
        assert {c: june[k][c] for c in COLUMNS} == {c: r[c] for c in COLUMNS}


def test_quarter_with_all_cost_months_and_collector_month(spark, worked):
    # Q2 holds K1-K5 and H1; only May and June have pools in the made-up sheet.
    first = pp.profitability_totals(spark, worked, period="q2_2025").collect()[0]
    assert first["sales_expense"] == 0 and first["cogs"] == 0
    every = pp.profitability_totals(spark, worked, period="q2_2025", cost_months="all").collect()[0]
    assert every["sales_expense"] == 805 + 205 and every["cogs"] == 400 + 70
    march = {r["practice"]: r for r in pp.practice_profitability(spark, worked, collector_month="march").collect()}
    assert march["Aspen"]["collector"] == "Y" and march["Aspen"]["collector_cost"] == 1.0
