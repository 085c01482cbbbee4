"""Property tests: the set-wise operators equal plain loops over their definitions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labledger.operators import billing, rates


def _month(start: dt.date, back: int) -> dt.date:
    y, m = start.year, start.month - back
    while m <= 0:
        y, m = y - 1, m + 12
    return dt.date(y, m, 1)


def _loop_rate(points: dict[int, tuple[int, int]]):
    """The rule step by step: find the anchor, then walk the window."""
    usable = {lag: p / c for lag, (c, p) in points.items() if c > 0 and p > 0}
    anchor = next((lag for lag in range(3, 13) if lag in usable), None)
    if anchor is None:
        return None, 0
    window = [usable[lag] for lag in range(anchor, anchor + 6) if lag in usable]
    return sum(window) / len(window), len(window)


history = st.dictionaries(st.integers(min_value=0, max_value=24),
                          st.tuples(st.integers(min_value=-5, max_value=50), st.integers(min_value=-5, max_value=50)),
                          max_size=14)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(history, min_size=1, max_size=4))
def test_collection_rate_equals_loop(spark, practices):
    start = dt.date(2025, 6, 1)
    rows = [(f"P{i}", _month(start, lag), Decimal(c), Decimal(p))
            for i, h in enumerate(practices) for lag, (c, p) in h.items()]
    if not rows:
        return
    mc = spark.createDataFrame(rows, "practice_name string, month date, charges decimal(25,2), payments decimal(25,2)")
    got = {r["practice_name"]: (r["rate"], r["periods_used"]) for r in rates.collection_rate(mc, start).collect()}
    by_month = {(r["practice_name"], r["period_start"]): (r["rate"], r["periods_used"])
                for r in rates.collection_rates_by_month(mc).collect()}
    for i, h in enumerate(practices):
        if not h:
            continue
        rate, used = _loop_rate(h)
        g_rate, g_used = got[f"P{i}"]
        assert g_used == used
        assert (g_rate is None) == (rate is None)
        if rate is not None:
            assert abs(g_rate - rate) < 1e-12
        # The all-months form gives the same answer for this report month.
        m_rate, m_used = by_month.get((f"P{i}", start), (None, 0))
        assert m_used == used and (m_rate is None) == (rate is None)


def test_billing_winner_and_partitioning(spark):
    from tests.conftest import BILLING_SCHEMA, billing_row

    # Made-up billing rows: one sample billed three times, one only undated, a NULL key twice.
    rows = [
        billing_row("S1", "2025-01-05 10:00:00", 10, 10, 1, source_file="b_01.xlsx", row_no=1),
        billing_row("S1", "2025-02-05", 20, 20, 2, source_file="b_02.xlsx", row_no=7),
        billing_row("S1", "pending", 30, 30, 3, source_file="b_03.xlsx", row_no=2),
        billing_row("S2", "NaT", 5, 5, 5, source_file="b_01.xlsx", row_no=2),
        billing_row("S3", "02/30/2025", 5, 5, 5, source_file="b_01.xlsx", row_no=3),
        billing_row("S4", "2025-03-01", 5, 5, 5, source_file="b_01.xlsx", row_no=4, service_thru=""),
        billing_row("S5", "2025-03-01", 5, 5, 5, source_file="b_01.xlsx", row_no=5),
        billing_row("S5", "2025-03-01 00:00:00", 6, 6, 6, source_file="b_01.xlsx", row_no=6),
        billing_row(None, "2025-03-02", 7, 7, 7, source_file="b_02.xlsx", row_no=1),
        billing_row(None, "2025-03-03", 8, 8, 8, source_file="b_02.xlsx", row_no=2),
    ]
    cols = [f.split()[0] for f in BILLING_SCHEMA.split(", ")]
    raw = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows + rows[:2]], BILLING_SCHEMA)
    want = {"S1": 20.0, "S5": 6.0, None: 8.0}
    outcomes = {}
    for parts in (1, 3, 7):
        got = {r["client_account_number"]: float(r["initial_balance"])
               for r in billing.load_sample_billing(raw.repartition(parts)).collect()}
        assert got == want
        outcomes[parts] = sorted((r["source_file"], r["row_no"], r["outcome"])
                                 for r in billing.billing_outcomes(raw.repartition(parts)).collect())
    assert outcomes[1] == outcomes[3] == outcomes[7]
    by_row = {(f, n): o for f, n, o in outcomes[1]}
    assert by_row[("b_02.xlsx", 7)] == "loaded" and by_row[("b_03.xlsx", 2)] == "superseded"
    assert by_row[("b_01.xlsx", 2)] == "no_placement_date" and by_row[("b_01.xlsx", 3)] == "no_placement_date"
    assert by_row[("b_01.xlsx", 4)] == "no_service_date" and len(by_row) == 10
    loaded = billing.load_sample_billing(raw).where(F.col("client_account_number") == "S5").collect()[0]
    assert loaded["billed_date"] == dt.date(2025, 7, 1)


def test_allocations_sum_to_the_pools(spark, data_root):
    import os

    from labledger.plans import profitability as pp

    base = os.path.join(data_root, "sf0.01")
    pools = {r["territory"]: r for r in pp.attach_cost_pools(spark, base).collect()}
    counts = {r["territory"]: r["total_samples"] for r in pp.territory_sample_counts(spark, base).collect()}
    cogs, expense = {}, {}
    for r in pp.allocate_cogs(spark, base).collect():
        cogs[r["territory"]] = cogs.get(r["territory"], 0.0) + r["cogs"]
    for r in pp.allocate_sales_expense(spark, base).collect():
        expense[r["territory"]] = expense.get(r["territory"], 0.0) + r["sales_expense"]
    checked = 0
    for territory, n in counts.items():
        pool = pools.get(territory)
        if n > 0 and pool is not None:
            assert abs(cogs[territory] - float(pool["cogs_pool"] or 0)) < 1e-6
            assert abs(expense[territory] - float(pool["expense_pool"] or 0)) < 1e-6
            checked += 1
    assert checked > 0


def test_global_positions_number_rows_in_order(spark):
    from labledger.operators.common import global_positions

    rows = [(i, (i * 7919) % 1000, None if i % 13 == 0 else f"k{i % 17}") for i in range(1000)]
    df = spark.createDataFrame(rows, "id int, score int, tag string").repartition(7)
    out = global_positions(df, [F.col("score").desc(), F.col("id").asc()]).collect()
    got = sorted((r["position"], r["id"]) for r in out)
    want = [(n + 1, i) for n, (i, _, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]
    assert got == want
