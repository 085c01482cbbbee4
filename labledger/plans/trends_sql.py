"""Reference SQL (DuckDB dialect) for the month-by-month reports."""

from labledger.plans.loads_sql import COGS_EXPENSE_CTE, LOAD_ACCOUNT_MAPPING_SQL
from labledger.plans.profitability_sql import SAMPLES_CTE

# Every sample with its practice's used rate in its month; r holds one row per month, practice and territory.
PRICED_CTE = SAMPLES_CTE + r""",
a AS (
  SELECT sb.client_account_number, ad.practice_name, ad.territory, ad.sales_rep, sb.financial_class,
         CAST(sb.placement_date AS DATE) AS day, CAST(date_trunc('month', sb.placement_date) AS DATE) AS month,
         COALESCE(sb.initial_balance, 0) AS placed, COALESCE(sb.total_payments, 0) AS paid, COALESCE(sb.total_charges, 0) AS charged
  FROM sample_billing sb JOIN account_data ad ON sb.client_account_number = ad.account_number
),
m AS (SELECT practice_name, month, SUM(paid) / SUM(charged) AS ratio FROM a WHERE practice_name IS NOT NULL
      GROUP BY ALL HAVING SUM(paid) > 0 AND SUM(charged) > 0),
v AS (SELECT month, practice_name, territory, SUM(placed) AS placed, SUM(paid) AS paid FROM a GROUP BY ALL),
own AS (
  SELECT v.month, v.practice_name, v.territory, v.placed, v.paid, (
    SELECT avg(ratio) FROM m JOIN (
      SELECT min(date_diff('month', n.month, v.month)) AS first FROM m n
      WHERE n.practice_name = v.practice_name AND date_diff('month', n.month, v.month) BETWEEN 3 AND 12) f
    ON date_diff('month', m.month, v.month) BETWEEN f.first AND f.first + 5
    WHERE m.practice_name = v.practice_name) AS rate
  FROM v
),
tr AS (SELECT month, territory, CASE WHEN SUM(placed) > 0 THEN SUM(placed * rate) / SUM(placed) ELSE 0.6 END AS rate
       FROM own WHERE rate IS NOT NULL GROUP BY ALL),
r AS (
  SELECT own.*, COALESCE(own.rate, tr.rate, 0.9) AS used_rate,
         CASE WHEN own.rate IS NOT NULL THEN 'practice' WHEN tr.rate IS NOT NULL THEN 'territory' ELSE 'default' END AS rate_source
  FROM own LEFT JOIN tr ON own.month = tr.month AND own.territory IS NOT DISTINCT FROM tr.territory
),
priced AS (
  SELECT a.*, r.used_rate FROM a JOIN r ON a.month = r.month AND a.practice_name IS NOT DISTINCT FROM r.practice_name
    AND a.territory IS NOT DISTINCT FROM r.territory
)"""

REVENUE_BACKTEST_SQL = "WITH " + PRICED_CTE + """
SELECT month, practice_name, territory, placed, CAST(placed AS DOUBLE) * used_rate AS expected, paid AS collected,
       CAST(placed AS DOUBLE) * used_rate - CAST(paid AS DOUBLE) AS error, rate_source,
       date_diff('month', month, (SELECT max(placement_date) FROM sample_billing)) >= 3 AS mature
FROM r"""

SALES_REP_PERFORMANCE_SQL = "WITH " + PRICED_CTE + """,
months AS (
  SELECT sales_rep, month, count(DISTINCT practice_name) AS practices, count(*) AS samples, SUM(placed) AS placed,
         SUM(CAST(placed AS DOUBLE) * used_rate) AS revenue
  FROM priced GROUP BY ALL
)
SELECT sales_rep, month, date_diff('month', min(month) OVER (PARTITION BY sales_rep), month) + 1 AS month_no,
       practices, samples, placed, revenue, SUM(revenue) OVER (PARTITION BY sales_rep ORDER BY month) AS revenue_to_date
FROM months"""

PRACTICE_TREND_SQL = "WITH " + SAMPLES_CTE + r""",
b AS (SELECT regexp_replace(lower(practice_name), '^\s+|\s+$', '', 'g') AS practice,
             CAST(date_trunc('month', placement_date) AS DATE) AS month, COALESCE(initial_balance, 0) AS placed
      FROM attributed WHERE practice_name IS NOT NULL),
f AS (SELECT practice, min(month) AS first FROM b GROUP BY practice),
grid AS (
  SELECT practice, CAST(unnest(range(first, (SELECT max(placement_date) FROM attributed), INTERVAL 1 MONTH)) AS DATE) AS month FROM f
),
g AS (SELECT grid.practice, grid.month, count(b.month) AS samples, COALESCE(SUM(b.placed), 0) AS placed
      FROM grid LEFT JOIN b ON grid.practice = b.practice AND grid.month = b.month GROUP BY ALL)
SELECT practice, month, samples, placed,
  placed - (SELECT o.placed FROM g o WHERE o.practice = g.practice AND o.month = g.month - INTERVAL 1 MONTH) AS month_change,
  placed - (SELECT o.placed FROM g o WHERE o.practice = g.practice AND o.month = g.month - INTERVAL 1 YEAR) AS year_change,
  date_diff('month', (SELECT max(o.month) FROM g o WHERE o.practice = g.practice AND o.month <= g.month AND o.samples > 0), month)
    AS idle_months
FROM g"""

FINANCIAL_SUMMARY_REFRESH_SQL = "WITH " + PRICED_CTE + "," + COGS_EXPENSE_CTE + """,
n AS (SELECT month, territory, count(*) AS total FROM a GROUP BY ALL),
s AS (SELECT month, practice_name, territory, financial_class, used_rate, count(*) AS n,
             SUM(CAST(placed AS DOUBLE) * used_rate) AS revenue FROM priced GROUP BY ALL),
pools AS (SELECT month_year, territory, max(CASE WHEN expense_type = 'COGS' THEN amount END) AS cogs,
                 max(CASE WHEN expense_type = 'Expense' THEN amount END) AS expenses FROM cogs_expense GROUP BY ALL),
c AS (
  SELECT s.*, s.n / n.total * COALESCE(p.cogs, 0) AS cogs, s.n / n.total * COALESCE(p.expenses, 0) AS expenses
  FROM s JOIN n ON s.month = n.month AND s.territory IS NOT DISTINCT FROM n.territory
  LEFT JOIN pools p ON p.territory = s.territory AND p.month_year = strftime(s.month, '%B %Y')
)
SELECT practice_name AS account_id, practice_name, territory, financial_class, month AS period_start,
       last_day(month) AS period_end, revenue AS total_revenue, cogs AS total_cogs, expenses AS total_expenses,
       revenue - cogs AS gross_profit, revenue - cogs - expenses AS net_profit, 100 * used_rate AS collection_pct
FROM c"""

TERRITORY_PERFORMANCE_REFRESH_SQL = "WITH " + PRICED_CTE + """,
p AS (
  SELECT *, 'daily' AS period_type, day AS report_date FROM priced
  UNION ALL SELECT *, 'weekly', CAST(date_trunc('week', day) + INTERVAL 6 DAY AS DATE) FROM priced
  UNION ALL SELECT *, 'monthly', last_day(day) FROM priced
),
q AS (SELECT territory AS territory_name, period_type, report_date, SUM(CAST(placed AS DOUBLE) * used_rate) AS total_sales,
             count(DISTINCT practice_name) AS num_accounts FROM p GROUP BY ALL)
SELECT *, CASE WHEN num_accounts > 0 THEN total_sales / num_accounts ELSE 0 END AS avg_revenue_per_account FROM q"""

# Samples and placed billing only: the others are those of the profitability report.
TERRITORY_REALIGNMENT_VOLUME_SQL = "WITH " + SAMPLES_CTE + ", mapped AS (" + LOAD_ACCOUNT_MAPPING_SQL + """),
t AS (
  SELECT s.territory AS old, COALESCE(mapped.territory_name, s.territory) AS new, COALESCE(initial_balance, 0) AS placed
  FROM period_samples s LEFT JOIN mapped ON s.client_account_number = mapped.account_number
),
u AS (SELECT old AS territory, 1 AS b, 0 AS f, placed FROM t UNION ALL SELECT new, 0, 1, placed FROM t)
SELECT territory, SUM(b) AS samples_before, SUM(f) AS samples_after, SUM(b * placed) AS placed_before, SUM(f * placed) AS placed_after
FROM u GROUP BY territory"""
