"""Reference SQL (DuckDB dialect) for the profitability jobs, period June 2025.

The collection-rate window is written the plain way -- find the anchor,
then average the window -- and the collector match as a full containment
comparison, so the set-wise Spark plans are checked against the direct
definitions.
"""

from labledger.plans.loads_sql import (
    ACCOUNT_DATA_CTE, COGS_EXPENSE_CTE, COLLECTORS_CTE, SAMPLE_BILLING_CTE,
)

# Loaded billing joined to its practice, then restricted to June 2025.
SAMPLES_CTE = SAMPLE_BILLING_CTE + "," + ACCOUNT_DATA_CTE + r""",
attributed AS (
  SELECT sb.client_account_number, ad.practice_name, ad.territory, sb.placement_date,
         sb.initial_balance, sb.total_charges, sb.total_payments, sb.financial_class
  FROM sample_billing sb JOIN account_data ad ON sb.client_account_number = ad.account_number
),
period_samples AS (
  SELECT * FROM attributed
  WHERE CAST(placement_date AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
)"""

VOLUME_CTE = SAMPLES_CTE + r""",
volume AS (
  SELECT practice_name, territory, CAST(COALESCE(SUM(initial_balance), 0) AS DECIMAL(25,2)) AS placed,
         COUNT(DISTINCT client_account_number) AS sample_count
  FROM period_samples GROUP BY practice_name, territory
)"""

# Monthly collections and the mature-window rate anchored at June 2025.
RATES_CTE = VOLUME_CTE + r""",
monthly AS (
  SELECT practice_name, CAST(date_trunc('month', placement_date) AS DATE) AS month,
         CAST(COALESCE(SUM(total_charges), 0) AS DECIMAL(25,2)) AS charges,
         CAST(COALESCE(SUM(total_payments), 0) AS DECIMAL(25,2)) AS payments
  FROM attributed WHERE practice_name IS NOT NULL GROUP BY 1, 2
),
usable AS (
  SELECT practice_name, date_diff('month', month, DATE '2025-06-01') AS lag,
         CAST(payments AS DOUBLE) / CAST(charges AS DOUBLE) AS ratio
  FROM monthly WHERE charges > 0 AND payments > 0
),
anchors AS (
  SELECT practice_name, min(lag) AS anchor FROM usable WHERE lag BETWEEN 3 AND 12 GROUP BY 1
),
windowed AS (
  SELECT u.practice_name, avg(u.ratio) AS rate, count(*) AS periods_used
  FROM usable u JOIN anchors a USING (practice_name)
  WHERE u.lag >= a.anchor AND u.lag < a.anchor + 6 GROUP BY 1
),
rates AS (
  SELECT m.practice_name, w.rate, CAST(COALESCE(w.periods_used, 0) AS INTEGER) AS periods_used
  FROM (SELECT DISTINCT practice_name FROM monthly) m LEFT JOIN windowed w USING (practice_name)
)"""

# Everything the report needs per practice row, unrounded.
ROWS_CTE = RATES_CTE + "," + COGS_EXPENSE_CTE + "," + COLLECTORS_CTE + r""",
vr AS (
  SELECT v.*, r.rate, r.periods_used FROM volume v LEFT JOIN rates r USING (practice_name)
),
territory_rates AS (
  SELECT territory,
         CASE WHEN SUM(CAST(placed AS DOUBLE)) > 0
              THEN SUM(CAST(placed AS DOUBLE) * rate) / SUM(CAST(placed AS DOUBLE)) ELSE 0.6 END AS territory_rate
  FROM vr WHERE rate IS NOT NULL GROUP BY territory
),
pools AS (
  SELECT territory, MAX(CASE WHEN expense_type = 'COGS' THEN amount END) AS cogs_pool,
         MAX(CASE WHEN expense_type = 'Expense' THEN amount END) AS expense_pool
  FROM cogs_expense WHERE month_year = 'June 2025' GROUP BY territory
),
counts AS (SELECT territory, count(*) AS total_samples FROM period_samples GROUP BY territory),
territory_collectors AS (SELECT territory, SUM(june_amount) AS k FROM collectors GROUP BY territory),
matches AS (
  SELECT practice_name, collector, june_amount FROM (
    SELECT n.practice_name, c.collector, c.june_amount,
           row_number() OVER (PARTITION BY n.practice_name ORDER BY c.id) AS first_match
    FROM (SELECT DISTINCT practice_name FROM volume WHERE practice_name IS NOT NULL) n
    JOIN collectors c ON c.practice IS NOT NULL AND strpos(c.practice, n.practice_name) > 0
  ) WHERE first_match = 1
),
report_rows AS (
  SELECT vr.practice_name, vr.territory, vr.placed AS placed_amount, CAST(vr.placed AS DOUBLE) AS placed,
    vr.sample_count AS n, vr.rate, vr.periods_used,
    COALESCE(vr.rate, tr.territory_rate, 0.9) AS used_rate,
    COALESCE(ct.total_samples, 0) AS big_n, p.cogs_pool, p.expense_pool, tc.k,
    CASE WHEN m.collector IS NOT NULL AND m.collector <> '' THEN 'Y' ELSE 'N' END AS collector,
    CAST(COALESCE(m.june_amount, 0) AS DOUBLE) AS collector_cost
  FROM vr
  LEFT JOIN territory_rates tr ON vr.territory IS NOT DISTINCT FROM tr.territory
  LEFT JOIN pools p ON vr.territory IS NOT DISTINCT FROM p.territory
  LEFT JOIN counts ct ON vr.territory IS NOT DISTINCT FROM ct.territory
  LEFT JOIN territory_collectors tc ON vr.territory IS NOT DISTINCT FROM tc.territory
  LEFT JOIN matches m ON vr.practice_name = m.practice_name
),
amounts AS (
  SELECT *, placed * used_rate AS revenue,
    CASE WHEN big_n > 0 THEN CAST(COALESCE(cogs_pool, 0) AS DOUBLE) / big_n * n ELSE 0.0 END AS cogs,
    CASE WHEN big_n > 0 THEN CAST(COALESCE(expense_pool, 0) AS DOUBLE) / big_n * n ELSE 0.0 END AS sales_expense,
    CASE WHEN expense_pool IS NOT NULL AND big_n > 0
         THEN (CAST(expense_pool AS DOUBLE) - CAST(COALESCE(k, 0) AS DOUBLE)) / big_n ELSE 0.0 END
    + CASE WHEN collector = 'Y' AND n > 0 THEN collector_cost / n ELSE 0.0 END AS eps,
    CASE WHEN rate IS NOT NULL THEN periods_used ELSE 0 END AS revenue_periods
  FROM report_rows
),
profit_rows AS (
  SELECT *, revenue - cogs AS profit, revenue - cogs - sales_expense AS net_income FROM amounts
)"""

PRACTICE_VOLUME_SQL = "WITH " + VOLUME_CTE + "\nSELECT * FROM volume"

ATTRIBUTE_SAMPLES_SQL = "WITH " + SAMPLES_CTE + "\nSELECT * FROM period_samples"

TERRITORY_SAMPLE_COUNTS_SQL = "WITH " + SAMPLES_CTE + """
SELECT territory, count(*) AS total_samples FROM period_samples GROUP BY territory"""

TERRITORY_PRACTICE_COUNTS_SQL = "WITH " + ACCOUNT_DATA_CTE + """
SELECT territory, count(DISTINCT practice_name) AS num_practices FROM account_data GROUP BY territory"""

TERRITORY_COLLECTOR_COSTS_SQL = "WITH " + COLLECTORS_CTE + """
SELECT territory, CAST(SUM(june_amount) AS DECIMAL(25,2)) AS collector_cost FROM collectors GROUP BY territory"""

MONTHLY_COLLECTIONS_SQL = "WITH " + RATES_CTE + "\nSELECT * FROM monthly"

COLLECTION_RATE_SQL = "WITH " + RATES_CTE + "\nSELECT * FROM rates"

TERRITORY_COLLECTION_RATE_SQL = "WITH " + ROWS_CTE + """
SELECT territory, territory_rate AS rate FROM territory_rates"""

ESTIMATE_REVENUE_SQL = "WITH " + ROWS_CTE + """
SELECT practice_name, territory, placed_amount AS placed, used_rate, revenue,
       CAST(round_even(100.0 * used_rate, 0) AS INTEGER) AS collection_pct, revenue_periods
FROM profit_rows"""

ATTACH_COST_POOLS_SQL = "WITH " + ROWS_CTE + """
SELECT COALESCE(p.territory, v.territory) AS territory, p.cogs_pool, p.expense_pool
FROM pools p FULL OUTER JOIN (SELECT DISTINCT territory FROM volume) v
  ON p.territory IS NOT DISTINCT FROM v.territory"""

MATCH_COLLECTOR_SQL = "WITH " + ROWS_CTE + """
SELECT n.practice_name,
       CASE WHEN m.collector IS NOT NULL AND m.collector <> '' THEN 'Y' ELSE 'N' END AS collector,
       CAST(COALESCE(m.june_amount, 0) AS DECIMAL(15,2)) AS collector_cost
FROM (SELECT DISTINCT practice_name FROM volume) n LEFT JOIN matches m ON n.practice_name = m.practice_name"""

ALLOCATE_COGS_SQL = "WITH " + ROWS_CTE + "\nSELECT practice_name, territory, cogs FROM profit_rows"

ALLOCATE_SALES_EXPENSE_SQL = "WITH " + ROWS_CTE + """
SELECT practice_name, territory, sales_expense FROM profit_rows"""

EXPENSE_PER_SAMPLE_SQL = "WITH " + ROWS_CTE + "\nSELECT practice_name, territory, eps FROM profit_rows"

PRACTICE_PROFITABILITY_SQL = "WITH " + ROWS_CTE + """
SELECT practice_name AS practice, territory,
  round_even(placed * 100, 0) / 100 + 0.0 AS placed,
  round_even(revenue * 100, 0) / 100 + 0.0 AS revenue,
  round_even(cogs * 100, 0) / 100 + 0.0 AS cogs,
  round_even(profit * 100, 0) / 100 + 0.0 AS profit,
  round_even(sales_expense * 100, 0) / 100 + 0.0 AS sales_expense,
  round_even(net_income * 100, 0) / 100 + 0.0 AS net_income,
  CASE WHEN sales_expense > 0 THEN CAST(round_even(100.0 * net_income / sales_expense, 0) AS INTEGER) ELSE 0 END AS ros,
  CAST(round_even(100.0 * used_rate, 0) AS INTEGER) AS collection_pct,
  CAST(revenue_periods AS INTEGER) AS revenue_periods,
  CASE WHEN n > 0 THEN round_even(revenue / n * 100, 0) / 100 + 0.0 ELSE 0.0 END AS rps,
  CASE WHEN n > 0 THEN round_even(placed / n * 100, 0) / 100 + 0.0 ELSE 0.0 END AS bps,
  CASE WHEN n > 0 THEN round_even(profit / n * 100, 0) / 100 + 0.0 ELSE 0.0 END AS gpps,
  round_even(eps * 100, 0) / 100 + 0.0 AS eps,
  CASE WHEN n > 0 THEN round_even(net_income / n * 100, 0) / 100 + 0.0 ELSE 0.0 END AS nips,
  collector, round_even(collector_cost * 100, 0) / 100 + 0.0 AS collector_cost,
  CAST(n AS BIGINT) AS sample_count
FROM profit_rows"""

PROFITABILITY_TOTALS_SQL = "WITH " + ROWS_CTE + """,
sums AS (
  SELECT COALESCE(SUM(placed), 0.0) AS placed, COALESCE(SUM(revenue), 0.0) AS revenue,
         COALESCE(SUM(cogs), 0.0) AS cogs, COALESCE(SUM(profit), 0.0) AS profit,
         COALESCE(SUM(sales_expense), 0.0) AS sales_expense, COALESCE(SUM(n), 0) AS s,
         COALESCE(AVG(collector_cost), 0.0) AS collector_cost,
         SUM(CASE WHEN rate IS NOT NULL THEN placed * rate END) AS w,
         SUM(CASE WHEN rate IS NOT NULL THEN placed END) AS wp,
         (SELECT SUM(amount) FROM cogs_expense WHERE month_year = 'June 2025' AND expense_type = 'Expense') AS pools,
         (SELECT SUM(june_amount) FROM collectors) AS kk
  FROM profit_rows
),
t AS (SELECT *, revenue - cogs - sales_expense AS net FROM sums)
SELECT 'TOTAL' AS practice,
  round_even(placed * 100, 0) / 100 + 0.0 AS placed, round_even(revenue * 100, 0) / 100 + 0.0 AS revenue,
  round_even(cogs * 100, 0) / 100 + 0.0 AS cogs, round_even(profit * 100, 0) / 100 + 0.0 AS profit,
  round_even(sales_expense * 100, 0) / 100 + 0.0 AS sales_expense,
  round_even(net * 100, 0) / 100 + 0.0 AS net_income,
  CASE WHEN sales_expense > 0 THEN CAST(round_even(100.0 * net / sales_expense, 0) AS INTEGER) ELSE 0 END AS ros,
  round_even(100.0 * CASE WHEN wp > 0 THEN w / wp ELSE 0.0 END * 10, 0) / 10 + 0.0 AS collection_pct,
  CASE WHEN s > 0 THEN round_even(revenue / s * 100, 0) / 100 + 0.0 ELSE 0.0 END AS rps,
  CASE WHEN s > 0 THEN round_even(placed / s * 100, 0) / 100 + 0.0 ELSE 0.0 END AS bps,
  CASE WHEN s > 0 THEN round_even(profit / s * 100, 0) / 100 + 0.0 ELSE 0.0 END AS gpps,
  CASE WHEN s > 0 THEN round_even((CAST(COALESCE(pools, 0) AS DOUBLE) - CAST(COALESCE(kk, 0) AS DOUBLE)) / s * 100, 0) / 100 + 0.0 ELSE 0.0 END AS eps,
  CASE WHEN s > 0 THEN round_even(net / s * 100, 0) / 100 + 0.0 ELSE 0.0 END AS nips,
  round_even(collector_cost * 100, 0) / 100 + 0.0 AS collector_cost, CAST(s AS BIGINT) AS sample_count
FROM t"""

ACCOUNT_HEALTH_ROWS_CTE = ROWS_CTE + r""",
health AS (
  SELECT territory, rate IS NULL AS is_new,
    placed * COALESCE(rate, 0.6) - cogs - sales_expense AS net_income, sales_expense
  FROM profit_rows
)"""

ACCOUNT_HEALTH_SQL = "WITH " + ACCOUNT_HEALTH_ROWS_CTE + """
SELECT count(*) FILTER (WHERE is_new) AS new_accounts, count(*) AS total_accounts,
  count(*) FILTER (WHERE round_even(net_income * 100, 0) / 100 > 0) AS positive_accounts,
  count(*) FILTER (WHERE NOT (round_even(net_income * 100, 0) / 100 > 0)) AS negative_accounts,
  COALESCE(SUM(net_income), 0.0) AS total_net_income, COALESCE(SUM(sales_expense), 0.0) AS total_sales_expense
FROM health"""

TERRITORY_SALES_EXPENSE_SQL = "WITH " + ROWS_CTE + """,
practices AS (SELECT territory, count(DISTINCT practice_name) AS num_practices FROM account_data GROUP BY territory),
t AS (
  SELECT p.territory, CAST(p.expense_pool AS DOUBLE) AS total_expenses,
         COALESCE(c.total_samples, 0) AS total_samples, COALESCE(pr.num_practices, 0) AS num_practices
  FROM pools p LEFT JOIN counts c ON p.territory = c.territory
  LEFT JOIN practices pr ON p.territory = pr.territory
  WHERE p.expense_pool IS NOT NULL
),
u AS (
  SELECT * FROM t
  UNION ALL
  SELECT 'TOTAL', COALESCE(SUM(total_expenses), 0.0), COALESCE(SUM(total_samples), 0), COALESCE(SUM(num_practices), 0) FROM t
)
SELECT territory, total_expenses, CAST(total_samples AS BIGINT) AS total_samples,
  CAST(num_practices AS BIGINT) AS num_practices,
  CASE WHEN total_samples > 0 THEN round_even(total_expenses / total_samples * 100, 0) / 100 + 0.0 ELSE 0.0 END AS cost_per_sample,
  CASE WHEN num_practices > 0 THEN round_even(total_expenses / num_practices * 100, 0) / 100 + 0.0 ELSE 0.0 END AS expense_per_practice
FROM u"""

ACCOUNT_HEALTH_BY_TERRITORY_SQL = "WITH " + ACCOUNT_HEALTH_ROWS_CTE + """
SELECT territory, count(*) FILTER (WHERE is_new) AS new_accounts, count(*) AS total_accounts,
  count(*) FILTER (WHERE round_even(net_income * 100, 0) / 100 > 0) AS positive_accounts,
  count(*) FILTER (WHERE NOT (round_even(net_income * 100, 0) / 100 > 0)) AS negative_accounts,
  COALESCE(SUM(net_income), 0.0) AS total_net_income, COALESCE(SUM(sales_expense), 0.0) AS total_sales_expense
FROM health GROUP BY territory
UNION ALL
SELECT 'all', count(*) FILTER (WHERE is_new), count(*),
  count(*) FILTER (WHERE round_even(net_income * 100, 0) / 100 > 0),
  count(*) FILTER (WHERE NOT (round_even(net_income * 100, 0) / 100 > 0)),
  COALESCE(SUM(net_income), 0.0), COALESCE(SUM(sales_expense), 0.0)
FROM health"""

ACCOUNT_TABLE_LIVE_SQL = (
    "WITH practice_rows AS (" + PRACTICE_PROFITABILITY_SQL + "), total_row AS ("
    + PROFITABILITY_TOTALS_SQL + ")\n" + """
SELECT practice, territory, placed, revenue, cogs, profit, sales_expense, net_income, ros,
  CAST(collection_pct AS VARCHAR) || '%' AS collection_pct, revenue_periods, rps, bps, gpps, eps, nips,
  collector, collector_cost, sample_count
FROM practice_rows
UNION ALL
SELECT practice, '' AS territory, placed, revenue, cogs, profit, sales_expense, net_income, ros,
  printf('%.1f', collection_pct) || '%' AS collection_pct, CAST(NULL AS INTEGER) AS revenue_periods,
  rps, bps, gpps, eps, nips, '' AS collector, collector_cost, sample_count
FROM total_row""")

COLLECTION_RATE_HISTORY_SQL = "WITH " + RATES_CTE + r""",
bounds AS (SELECT min(month) AS lo, max(month) AS hi FROM monthly),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS report_month FROM bounds),
grid AS (
  SELECT p.practice_name, m.report_month FROM (SELECT DISTINCT practice_name FROM monthly) p CROSS JOIN months m
),
points AS (
  SELECT g.practice_name, g.report_month, date_diff('month', u.month, g.report_month) AS lag,
         CAST(u.payments AS DOUBLE) / CAST(u.charges AS DOUBLE) AS ratio
  FROM grid g JOIN monthly u ON u.practice_name = g.practice_name AND u.charges > 0 AND u.payments > 0
),
history_anchors AS (
  SELECT practice_name, report_month, min(lag) AS anchor FROM points WHERE lag BETWEEN 3 AND 12 GROUP BY 1, 2
),
history_windows AS (
  SELECT p.practice_name, p.report_month, avg(p.ratio) AS rate, count(*) AS periods_used
  FROM points p JOIN history_anchors a USING (practice_name, report_month)
  WHERE p.lag >= a.anchor AND p.lag < a.anchor + 6 GROUP BY 1, 2
)
SELECT g.report_month AS month, g.practice_name, w.rate, CAST(COALESCE(w.periods_used, 0) AS INTEGER) AS periods_used
FROM grid g LEFT JOIN history_windows w USING (practice_name, report_month)"""


def _by_unit_sql(unit: str) -> str:
    """Practice profitability of every month or quarter of the history, written per period."""
    return "WITH " + SAMPLES_CTE + "," + COGS_EXPENSE_CTE + "," + COLLECTORS_CTE + rf""",
tagged AS (SELECT *, CAST(date_trunc('{unit}', placement_date) AS DATE) AS period_start FROM attributed),
pvolume AS (
  SELECT period_start, practice_name, territory, CAST(COALESCE(SUM(initial_balance), 0) AS DECIMAL(25,2)) AS placed,
         COUNT(DISTINCT client_account_number) AS sample_count
  FROM tagged GROUP BY ALL
),
pmonthly AS (
  SELECT practice_name, CAST(date_trunc('month', placement_date) AS DATE) AS month,
         SUM(COALESCE(total_charges, 0)) AS charges, SUM(COALESCE(total_payments, 0)) AS payments
  FROM attributed WHERE practice_name IS NOT NULL GROUP BY 1, 2
),
ppoints AS (
  SELECT v.practice_name, v.period_start, date_diff('month', m.month, v.period_start) AS lag,
         CAST(m.payments AS DOUBLE) / CAST(m.charges AS DOUBLE) AS ratio
  FROM (SELECT DISTINCT practice_name, period_start FROM pvolume) v
  JOIN pmonthly m ON m.practice_name = v.practice_name AND m.charges > 0 AND m.payments > 0
),
panchors AS (SELECT practice_name, period_start, min(lag) AS anchor FROM ppoints WHERE lag BETWEEN 3 AND 12 GROUP BY 1, 2),
prates AS (
  SELECT p.practice_name, p.period_start, avg(p.ratio) AS rate, count(*) AS periods_used
  FROM ppoints p JOIN panchors a USING (practice_name, period_start)
  WHERE p.lag >= a.anchor AND p.lag < a.anchor + 6 GROUP BY 1, 2
),
pvr AS (SELECT v.*, r.rate, r.periods_used FROM pvolume v LEFT JOIN prates r USING (practice_name, period_start)),
pterritory_rates AS (
  SELECT period_start, territory,
         CASE WHEN SUM(CAST(placed AS DOUBLE)) > 0
              THEN SUM(CAST(placed AS DOUBLE) * rate) / SUM(CAST(placed AS DOUBLE)) ELSE 0.6 END AS territory_rate
  FROM pvr WHERE rate IS NOT NULL GROUP BY period_start, territory
),
ppools AS (
  SELECT l.period_start, c.territory,
         MAX(CASE WHEN c.expense_type = 'COGS' THEN c.amount END) AS cogs_pool,
         MAX(CASE WHEN c.expense_type = 'Expense' THEN c.amount END) AS expense_pool
  FROM cogs_expense c JOIN (SELECT DISTINCT period_start, strftime(period_start, '%B %Y') AS label FROM pvolume) l
    ON c.month_year = l.label
  GROUP BY 1, 2
),
pcounts AS (SELECT period_start, territory, count(*) AS total_samples FROM tagged GROUP BY 1, 2),
territory_collectors AS (SELECT territory, SUM(june_amount) AS k FROM collectors GROUP BY territory),
matches AS (
  SELECT practice_name, collector, june_amount FROM (
    SELECT n.practice_name, c.collector, c.june_amount,
           row_number() OVER (PARTITION BY n.practice_name ORDER BY c.id) AS first_match
    FROM (SELECT DISTINCT practice_name FROM pvolume WHERE practice_name IS NOT NULL) n
    JOIN collectors c ON c.practice IS NOT NULL AND strpos(c.practice, n.practice_name) > 0
  ) WHERE first_match = 1
),
rrows AS (
  SELECT v.period_start, v.practice_name, v.territory, CAST(v.placed AS DOUBLE) AS placed, v.sample_count AS n,
    v.rate, v.periods_used, COALESCE(v.rate, tr.territory_rate, 0.9) AS used_rate,
    COALESCE(ct.total_samples, 0) AS big_n, p.cogs_pool, p.expense_pool, tc.k,
    CASE WHEN m.collector IS NOT NULL AND m.collector <> '' THEN 'Y' ELSE 'N' END AS collector,
    CAST(COALESCE(m.june_amount, 0) AS DOUBLE) AS collector_cost
  FROM pvr v
  LEFT JOIN pterritory_rates tr ON v.period_start = tr.period_start AND v.territory IS NOT DISTINCT FROM tr.territory
  LEFT JOIN ppools p ON v.period_start = p.period_start AND v.territory IS NOT DISTINCT FROM p.territory
  LEFT JOIN pcounts ct ON v.period_start = ct.period_start AND v.territory IS NOT DISTINCT FROM ct.territory
  LEFT JOIN territory_collectors tc ON v.territory IS NOT DISTINCT FROM tc.territory
  LEFT JOIN matches m ON v.practice_name = m.practice_name
),
ramounts AS (
  SELECT *, placed * used_rate AS revenue,
    CASE WHEN big_n > 0 THEN CAST(COALESCE(cogs_pool, 0) AS DOUBLE) / big_n * n ELSE 0.0 END AS cogs,
    CASE WHEN big_n > 0 THEN CAST(COALESCE(expense_pool, 0) AS DOUBLE) / big_n * n ELSE 0.0 END AS sales_expense,
    CASE WHEN expense_pool IS NOT NULL AND big_n > 0
         THEN (CAST(expense_pool AS DOUBLE) - CAST(COALESCE(k, 0) AS DOUBLE)) / big_n ELSE 0.0 END
    + CASE WHEN collector = 'Y' AND n > 0 THEN collector_cost / n ELSE 0.0 END AS eps,
    CASE WHEN rate IS NOT NULL THEN periods_used ELSE 0 END AS revenue_periods
  FROM rrows
),
rprofit AS (SELECT *, revenue - cogs AS profit, revenue - cogs - sales_expense AS net_income FROM ramounts)
SELECT period_start, practice_name AS practice, territory,
  round_even(placed * 100, 0) / 100 + 0.0 AS placed, round_even(revenue * 100, 0) / 100 + 0.0 AS revenue,
  round_even(cogs * 100, 0) / 100 + 0.0 AS cogs, round_even(profit * 100, 0) / 100 + 0.0 AS profit,
  round_even(sales_expense * 100, 0) / 100 + 0.0 AS sales_expense,
  round_even(net_income * 100, 0) / 100 + 0.0 AS net_income,
  CASE WHEN sales_expense > 0 THEN CAST(round_even(100.0 * net_income / sales_expense, 0) AS INTEGER) ELSE 0 END AS ros,
  CAST(round_even(100.0 * used_rate, 0) AS INTEGER) AS collection_pct, CAST(revenue_periods AS INTEGER) AS revenue_periods,
  CASE WHEN n > 0 THEN round_even(revenue / n * 100, 0) / 100 + 0.0 ELSE 0.0 END AS rps,
  CASE WHEN n > 0 THEN round_even(placed / n * 100, 0) / 100 + 0.0 ELSE 0.0 END AS bps,
  CASE WHEN n > 0 THEN round_even(profit / n * 100, 0) / 100 + 0.0 ELSE 0.0 END AS gpps,
  round_even(eps * 100, 0) / 100 + 0.0 AS eps,
  CASE WHEN n > 0 THEN round_even(net_income / n * 100, 0) / 100 + 0.0 ELSE 0.0 END AS nips,
  collector, round_even(collector_cost * 100, 0) / 100 + 0.0 AS collector_cost, CAST(n AS BIGINT) AS sample_count
FROM rprofit"""


PROFITABILITY_BY_PERIOD_SQL = _by_unit_sql("month")
QUARTERLY_PROFITABILITY_SQL = _by_unit_sql("quarter")

TERRITORY_PROFITABILITY_SQL = "WITH " + ROWS_CTE + """,
t AS (
  SELECT territory, count(*) AS practices, SUM(placed) AS placed, SUM(revenue) AS revenue, SUM(cogs) AS cogs,
         SUM(sales_expense) AS sales_expense, SUM(n) AS s
  FROM profit_rows GROUP BY territory
)
SELECT territory, practices, round_even(placed * 100, 0) / 100 + 0.0 AS placed,
  round_even(revenue * 100, 0) / 100 + 0.0 AS revenue, round_even(cogs * 100, 0) / 100 + 0.0 AS cogs,
  round_even((revenue - cogs) * 100, 0) / 100 + 0.0 AS profit,
  round_even(sales_expense * 100, 0) / 100 + 0.0 AS sales_expense,
  round_even((revenue - cogs - sales_expense) * 100, 0) / 100 + 0.0 AS net_income,
  CASE WHEN sales_expense > 0 THEN CAST(round_even(100.0 * (revenue - cogs - sales_expense) / sales_expense, 0) AS INTEGER) ELSE 0 END AS ros,
  CASE WHEN s > 0 THEN round_even(revenue / s * 100, 0) / 100 + 0.0 ELSE 0.0 END AS rps,
  CASE WHEN s > 0 THEN round_even(placed / s * 100, 0) / 100 + 0.0 ELSE 0.0 END AS bps,
  CASE WHEN s > 0 THEN round_even((revenue - cogs) / s * 100, 0) / 100 + 0.0 ELSE 0.0 END AS gpps,
  CASE WHEN s > 0 THEN round_even((revenue - cogs - sales_expense) / s * 100, 0) / 100 + 0.0 ELSE 0.0 END AS nips,
  CAST(s AS BIGINT) AS sample_count
FROM t"""
