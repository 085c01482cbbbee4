"""Reference SQL (DuckDB dialect) for the report jobs, with their default parameters.

Periods: ``june_2025`` is 2025-06-01 to 2025-06-30, ``ytd`` 2025-01-01 to
2025-06-30 (as of 2025-06-30), ``previous_month`` May 2025.
"""

from labledger.plans.loads_sql import ACCOUNT_DATA_CTE, PL_CONSOLIDATED_CTE, SAMPLE_BILLING_CTE

# The default calendar tokens of 2025 and their inclusive day ranges.
CALENDAR_PERIODS_CTE = r"""
periods AS (
  SELECT * FROM (VALUES
    ('january_2025', DATE '2025-01-01', DATE '2025-01-31'),
    ('february_2025', DATE '2025-02-01', DATE '2025-02-28'),
    ('march_2025', DATE '2025-03-01', DATE '2025-03-31'),
    ('april_2025', DATE '2025-04-01', DATE '2025-04-30'),
    ('may_2025', DATE '2025-05-01', DATE '2025-05-31'),
    ('june_2025', DATE '2025-06-01', DATE '2025-06-30'),
    ('july_2025', DATE '2025-07-01', DATE '2025-07-31'),
    ('august_2025', DATE '2025-08-01', DATE '2025-08-31'),
    ('september_2025', DATE '2025-09-01', DATE '2025-09-30'),
    ('october_2025', DATE '2025-10-01', DATE '2025-10-31'),
    ('november_2025', DATE '2025-11-01', DATE '2025-11-30'),
    ('december_2025', DATE '2025-12-01', DATE '2025-12-31'),
    ('q1_2025', DATE '2025-01-01', DATE '2025-03-31'),
    ('q2_2025', DATE '2025-04-01', DATE '2025-06-30'),
    ('q3_2025', DATE '2025-07-01', DATE '2025-09-30'),
    ('q4_2025', DATE '2025-10-01', DATE '2025-12-31'),
    ('ytd', DATE '2025-01-01', DATE '2025-06-30')
  ) AS t(period, period_start, period_end)
)"""

# previous_month, current_month, qtd and ytd as of 2025-06-30.
RELATIVE_PERIODS_CTE = r"""
periods AS (
  SELECT * FROM (VALUES
    ('previous_month', DATE '2025-05-01', DATE '2025-05-31'),
    ('current_month', DATE '2025-06-01', DATE '2025-06-30'),
    ('qtd', DATE '2025-04-01', DATE '2025-06-30'),
    ('ytd', DATE '2025-01-01', DATE '2025-06-30')
  ) AS t(period, period_start, period_end)
)"""

_TAG = r"""
SELECT p.period, p.period_start, p.period_end, s.client_account_number
FROM sample_billing s JOIN periods p
  ON CAST(s.placement_date AS DATE) BETWEEN p.period_start AND p.period_end"""

TAG_CALENDAR_PERIODS_SQL = "WITH " + SAMPLE_BILLING_CTE + "," + CALENDAR_PERIODS_CTE + _TAG
TAG_RELATIVE_PERIODS_SQL = "WITH " + SAMPLE_BILLING_CTE + "," + RELATIVE_PERIODS_CTE + _TAG

FINANCIAL_SUMMARY_REPORT_SQL = """
SELECT customer_id, account_id,
  COALESCE(total_revenue, 0) AS total_revenue, COALESCE(total_cogs, 0) AS total_cogs,
  COALESCE(total_expenses, 0) AS total_expenses, COALESCE(gross_profit, 0) AS gross_profit,
  COALESCE(net_profit, 0) AS net_profit, period_start, period_end, region, territory
FROM financial_summary"""

TERRITORY_PERFORMANCE_REPORT_SQL = """
SELECT territory_name, COALESCE(total_sales, 0) AS total_sales, num_accounts,
  COALESCE(avg_revenue_per_account, 0) AS avg_revenue_per_account, report_date, period_type
FROM territory_performance WHERE period_type = 'monthly'"""

ACCOUNT_KPI_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY revenue_per_sample DESC NULLS FIRST, account_id ASC NULLS LAST,
                                   report_date ASC NULLS LAST) AS position,
  account_id, account_name, COALESCE(revenue_per_sample, 0) AS revenue_per_sample,
  COALESCE(cost_of_sale, 0) AS cost_of_sale, COALESCE(billing_per_sample, 0) AS billing_per_sample,
  COALESCE(collection_rate, 0) AS collection_rate, territory, report_date
FROM account_kpis"""

TERRITORY_LEADERBOARD_SQL = """
SELECT territory_name, total_sales, num_accounts, avg_revenue_per_account
FROM territory_performance WHERE report_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'"""

_JUNE = "period_start >= DATE '2025-06-01' AND period_end <= DATE '2025-06-30'"

FINANCIAL_OVERVIEW_SQL = f"""
SELECT CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(25,2)) AS total_revenue,
  CAST(COALESCE(SUM(total_cogs), 0) AS DECIMAL(25,2)) AS total_cogs,
  CAST(COALESCE(SUM(total_expenses), 0) AS DECIMAL(25,2)) AS total_expenses,
  CAST(COALESCE(SUM(gross_profit), 0) AS DECIMAL(25,2)) AS gross_profit,
  CAST(COALESCE(SUM(net_profit), 0) AS DECIMAL(25,2)) AS net_profit,
  count(DISTINCT account_id) AS num_accounts
FROM financial_summary WHERE {_JUNE}"""

FINANCIAL_RATIOS_SQL = f"""
WITH o AS (
  SELECT CAST(COALESCE(SUM(total_revenue), 0) AS DOUBLE) AS rev, CAST(COALESCE(SUM(total_cogs), 0) AS DOUBLE) AS cogs,
         CAST(COALESCE(SUM(gross_profit), 0) AS DOUBLE) AS gp, CAST(COALESCE(SUM(net_profit), 0) AS DOUBLE) AS np,
         count(DISTINCT account_id) AS n
  FROM financial_summary WHERE {_JUNE}
)
SELECT 100.0 * CASE WHEN rev > 0 THEN gp / rev ELSE 0.0 END AS gross_margin,
       100.0 * CASE WHEN rev > 0 THEN np / rev ELSE 0.0 END AS net_margin,
       CASE WHEN n > 0 THEN rev / n ELSE 0.0 END AS revenue_per_account,
       100.0 * CASE WHEN rev > 0 THEN cogs / rev ELSE 0.0 END AS cogs_pct
FROM o"""

MONTHLY_REVENUE_TREND_SQL = """
SELECT CAST(year(period_start) AS INTEGER) AS year, CAST(month(period_start) AS INTEGER) AS month,
  strftime(period_start, '%b') AS month_name,
  CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(25,2)) AS revenue,
  CAST(COALESCE(SUM(net_profit), 0) AS DECIMAL(25,2)) AS income
FROM financial_summary
WHERE period_start >= DATE '2025-01-01' AND period_end <= DATE '2025-06-30'
GROUP BY 1, 2, 3"""

FINANCIAL_CLASS_BY_PRACTICE_SQL = f"""
SELECT practice_name, financial_class, count(DISTINCT account_id) AS account_count,
  CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(25,2)) AS total_revenue,
  COALESCE(AVG(CAST(collection_pct AS DOUBLE)), 0.0) AS avg_collection_pct
FROM financial_summary WHERE {_JUNE} GROUP BY practice_name, financial_class"""

FINANCIAL_CLASS_SUMMARY_SQL = f"""
WITH chosen AS (
  SELECT practice_name FROM financial_summary WHERE {_JUNE} AND practice_name IS NOT NULL
  GROUP BY practice_name ORDER BY count(*) DESC, practice_name LIMIT 1
)
SELECT financial_class, count(DISTINCT account_id) AS account_count,
  CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(25,2)) AS total_revenue,
  COALESCE(AVG(CAST(collection_pct AS DOUBLE)), 0.0) AS avg_collection_pct
FROM financial_summary
WHERE {_JUNE} AND practice_name = (SELECT practice_name FROM chosen)
GROUP BY financial_class"""

TERRITORY_PROFIT_RANKING_SQL = f"""
WITH t AS (
  SELECT territory, CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(25,2)) AS revenue,
    CAST(COALESCE(SUM(net_profit), 0) AS DECIMAL(25,2)) AS profit, count(DISTINCT account_id) AS accounts
  FROM financial_summary WHERE {_JUNE} GROUP BY territory
)
SELECT territory, CASE WHEN territory IS NULL OR territory = '' THEN 'Unknown' ELSE territory END AS name,
  revenue, profit, accounts,
  CAST(row_number() OVER (ORDER BY profit DESC, territory ASC NULLS FIRST) AS INTEGER) AS rank
FROM t"""

TOP_ACCOUNTS_SQL = f"""
WITH a AS (
  SELECT account_id, CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(25,2)) AS revenue,
    CAST(COALESCE(SUM(net_profit), 0) AS DECIMAL(25,2)) AS profit, count(*) AS transactions
  FROM financial_summary WHERE {_JUNE} GROUP BY account_id
)
SELECT CAST(row_number() OVER (ORDER BY profit DESC, account_id ASC NULLS LAST) AS INTEGER) AS rank,
  account_id, revenue, profit, transactions
FROM a ORDER BY profit DESC, account_id ASC NULLS LAST LIMIT 20"""

PL_PERIOD_SUMMARY_SQL = "WITH " + PL_CONSOLIDATED_CTE + r""",
s AS (
  SELECT
    COALESCE(SUM(CASE WHEN metric_type = 'Revenue' THEN CAST(amount AS DOUBLE) END), 0.0) AS total_revenue,
    COALESCE(SUM(CASE WHEN metric_type = 'COGS' THEN CAST(amount AS DOUBLE) END), 0.0) AS total_cogs,
    COALESCE(SUM(CASE WHEN metric_type = 'Expense' THEN CAST(amount AS DOUBLE) END), 0.0) AS total_expenses,
    COALESCE(SUM(CASE WHEN metric_type = 'Net Operating Income' THEN CAST(amount AS DOUBLE) END), 0.0) AS net_operating_income,
    COALESCE(SUM(CASE WHEN metric_type = 'Placed' THEN CAST(amount AS DOUBLE) END), 0.0) AS total_placed
  FROM pl_consolidated WHERE year = 2025 AND month_number = 6
)
SELECT *, 30 AS days, total_placed / 30 AS spd,
  CASE WHEN total_placed > 0 THEN total_revenue / total_placed ELSE 0.0 END AS bps,
  CASE WHEN total_placed > 0 THEN total_revenue / total_placed ELSE 0.0 END AS rps
FROM s"""

PL_MONTHLY_TREND_SQL = "WITH " + PL_CONSOLIDATED_CTE + r"""
SELECT month_number, strftime(make_date(2025, month_number, 1), '%B') || ' 2025' AS month_name,
  COALESCE(SUM(CASE WHEN metric_type = 'Revenue' THEN CAST(amount AS DOUBLE) END), 0.0) AS revenue,
  COALESCE(SUM(CASE WHEN metric_type = 'Net Operating Income' THEN CAST(amount AS DOUBLE) END), 0.0) AS income
FROM pl_consolidated WHERE year = 2025 GROUP BY month_number"""

PL_MONTHLY_STATEMENT_SQL = "WITH " + PL_CONSOLIDATED_CTE + r"""
SELECT year, month_number, month_name, make_date(year, month_number, 1) AS period_start,
  last_day(make_date(year, month_number, 1)) AS period_end,
  CAST(COALESCE(MAX(CASE WHEN metric_type = 'Revenue' THEN amount END), 0) AS DECIMAL(15,2)) AS total_revenue,
  CAST(COALESCE(MAX(CASE WHEN metric_type = 'COGS' THEN amount END), 0) AS DECIMAL(15,2)) AS total_cogs,
  CAST(COALESCE(MAX(CASE WHEN metric_type = 'Expense' THEN amount END), 0) AS DECIMAL(15,2)) AS total_expenses,
  CAST(COALESCE(MAX(CASE WHEN metric_type = 'Revenue' THEN amount END), 0)
       - COALESCE(MAX(CASE WHEN metric_type = 'COGS' THEN amount END), 0) AS DECIMAL(16,2)) AS gross_profit,
  CAST(COALESCE(MAX(CASE WHEN metric_type = 'Net Income' THEN amount END), 0) AS DECIMAL(15,2)) AS net_profit
FROM pl_consolidated GROUP BY year, month_number, month_name"""

PRACTICE_BILLING_SQL = "WITH " + SAMPLE_BILLING_CTE + r""",
practice_samples AS (
  SELECT sample_number, practice_name FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_number ORDER BY source_file DESC, row_no DESC) AS pick
    FROM practice_roster WHERE sample_number IS NOT NULL
  ) WHERE pick = 1
),
agg AS (
  SELECT ps.practice_name, count(*) AS sample_count,
         CAST(COALESCE(SUM(sb.total_charges), 0) AS DECIMAL(25,2)) AS total_charges
  FROM practice_samples ps LEFT JOIN sample_billing sb ON ps.sample_number = sb.account_number
  GROUP BY ps.practice_name
),
cents AS (SELECT *, CAST(total_charges * 100 AS HUGEINT) AS c FROM agg)
SELECT practice_name, sample_count, total_charges,
  CAST(CAST(sign(c) * ((2 * abs(c) + sample_count) // (2 * sample_count)) AS DECIMAL(38,0))
       * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(25,2)) AS bps
FROM cents"""

# Billing rows of June 2025 by billing account, falling back to the sample number.
FALLBACK_CTE = SAMPLE_BILLING_CTE + "," + ACCOUNT_DATA_CTE + r""",
june_billing AS (
  SELECT * FROM sample_billing
  WHERE CAST(placement_date AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
),
numbers AS (SELECT practice_name, account_number FROM account_data WHERE practice_name IS NOT NULL),
by_account AS (
  SELECT n.practice_name, b.client_account_number, b.financial_class, b.initial_balance
  FROM june_billing b JOIN numbers n ON b.account_number = n.account_number
),
by_sample AS (
  SELECT n.practice_name, b.client_account_number, b.financial_class, b.initial_balance
  FROM june_billing b JOIN numbers n ON b.client_account_number = n.account_number
  WHERE n.practice_name NOT IN (SELECT practice_name FROM by_account)
),
fallback AS (
  SELECT *, 'account_number' AS matched_on FROM by_account
  UNION ALL
  SELECT *, 'client_account_number' AS matched_on FROM by_sample
),
mix AS (
  SELECT practice_name, financial_class,
         CAST(COALESCE(SUM(initial_balance), 0) AS DECIMAL(25,2)) AS revenue
  FROM fallback GROUP BY practice_name, financial_class
),
mix_pct AS (
  SELECT practice_name, financial_class, revenue,
    CASE WHEN SUM(revenue) OVER (PARTITION BY practice_name) <> 0
         THEN round_even(100.0 * CAST(revenue AS DOUBLE)
                         / CAST(SUM(revenue) OVER (PARTITION BY practice_name) AS DOUBLE) * 10, 0) / 10 + 0.0
         ELSE 0.0 END AS percent
  FROM mix
)"""

BILLING_BY_FALLBACK_KEY_SQL = "WITH " + FALLBACK_CTE + "\nSELECT * FROM fallback"

PAYER_MIX_ALL_PRACTICES_SQL = "WITH " + FALLBACK_CTE + "\nSELECT * FROM mix_pct"

PAYER_MIX_SQL = "WITH " + FALLBACK_CTE + r""",
chosen AS (
  SELECT practice_name FROM fallback GROUP BY practice_name
  ORDER BY SUM(COALESCE(initial_balance, 0)) DESC, practice_name LIMIT 1
)
SELECT financial_class, revenue, percent FROM mix_pct
WHERE practice_name = (SELECT practice_name FROM chosen)"""

_REQUESTS = r"""
requests AS (SELECT DISTINCT * FROM collector_requests)"""

UPDATE_COLLECTOR_COST_SQL = "WITH " + ACCOUNT_DATA_CTE + "," + _REQUESTS + r""",
winners AS (
  SELECT practice_name, territory, collector_cost FROM (
    SELECT *, row_number() OVER (PARTITION BY practice_name, territory
                                 ORDER BY requested_at DESC, request_id DESC) AS pick
    FROM requests
    WHERE action = 'collector_cost' AND practice_name IS NOT NULL AND territory IS NOT NULL
      AND collector_cost IS NOT NULL AND collector_cost >= 0
  ) WHERE pick = 1
)
SELECT a.account_number, a.practice_name, a.sales_rep, a.territory, a.collector,
  CAST(CASE WHEN w.practice_name IS NOT NULL THEN w.collector_cost ELSE a.collector_cost END AS DECIMAL(10,2)) AS collector_cost
FROM account_data a LEFT JOIN winners w ON a.practice_name = w.practice_name AND a.territory = w.territory"""

SET_COLLECTOR_FLAG_SQL = "WITH " + ACCOUNT_DATA_CTE + "," + _REQUESTS + r""",
winners AS (
  SELECT practice_name, collector_flag FROM (
    SELECT *, row_number() OVER (PARTITION BY practice_name ORDER BY requested_at DESC, request_id DESC) AS pick
    FROM requests
    WHERE action = 'collector_flag' AND practice_name IS NOT NULL AND collector_flag IN ('Y', 'N')
  ) WHERE pick = 1
)
SELECT a.account_number, a.practice_name, a.sales_rep, a.territory,
  COALESCE(w.collector_flag, a.collector) AS collector, a.collector_cost
FROM account_data a LEFT JOIN winners w ON a.practice_name = w.practice_name"""

PRACTICE_COLLECTOR_COST_SQL = "WITH " + ACCOUNT_DATA_CTE + "," + _REQUESTS + r""",
winners AS (
  SELECT practice_name, arg_max(collector_cost, (requested_at, request_id)) AS cost FROM requests
  WHERE action = 'collector_cost' AND practice_name <> '' AND collector_cost IS NOT NULL GROUP BY practice_name
)
SELECT a.* REPLACE (CAST(COALESCE(w.cost, a.collector_cost) AS DECIMAL(10,2)) AS collector_cost)
FROM account_data a LEFT JOIN winners w ON a.practice_name = w.practice_name"""
