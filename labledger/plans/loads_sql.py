"""Reference SQL (DuckDB dialect) for the loader jobs, over the raw tables as views.

Each constant states in plain SQL what the matching job in ``loads`` returns;
tests run both and compare.  Shared steps are CTE bodies reused by the
report SQL as well.
"""

# Billing rows typed and conformed: NaN money is NULL, dates parse strictly.
BILLING_CLEAN_CTE = r"""
billing_clean AS (
  SELECT
    account_number,
    CASE WHEN regexp_full_match(billed_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(billed_date AS DATE) END AS billed_date,
    billing_provider_name, billing_provider_npi_number, client_account_number,
    try_cast(CASE WHEN NOT isnan(current_balance) THEN current_balance END AS DECIMAL(15,2)) AS current_balance,
    facility, financial_class,
    try_cast(CASE WHEN NOT isnan(initial_balance) THEN initial_balance END AS DECIMAL(15,2)) AS initial_balance,
    insurance_cob_sequence, insurance_group_number, insurance_name, medical_record_number,
    payer_name_primary, payer_name_secondary, place_of_service,
    CASE
      WHEN regexp_full_match(placement_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
        THEN try_cast(placement_date AS TIMESTAMP)
      WHEN regexp_full_match(placement_date, '\d{2}/\d{2}/\d{4}')
        THEN try_strptime(placement_date, '%m/%d/%Y')
    END AS placement_date,
    CASE WHEN regexp_full_match(service_date_from, '\d{4}-\d{2}-\d{2}') THEN try_cast(service_date_from AS DATE) END AS service_date_from,
    CASE WHEN regexp_full_match(service_date_thru, '\d{4}-\d{2}-\d{2}') THEN try_cast(service_date_thru AS DATE) END AS service_date_thru,
    subscriber_id,
    try_cast(CASE WHEN NOT isnan(total_adjustments) THEN total_adjustments END AS DECIMAL(15,2)) AS total_adjustments,
    try_cast(CASE WHEN NOT isnan(total_charges) THEN total_charges END AS DECIMAL(15,2)) AS total_charges,
    try_cast(CASE WHEN NOT isnan(total_payments) THEN total_payments END AS DECIMAL(15,2)) AS total_payments,
    try_cast(CASE WHEN NOT isnan(total_payments_by_insurance) THEN total_payments_by_insurance END AS DECIMAL(15,2)) AS total_payments_by_insurance,
    try_cast(CASE WHEN NOT isnan(total_payments_by_patient) THEN total_payments_by_patient END AS DECIMAL(15,2)) AS total_payments_by_patient,
    source_file, row_no
  FROM billing_extract
),
billing_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY client_account_number
    ORDER BY (placement_date IS NOT NULL) DESC, placement_date DESC NULLS LAST, source_file DESC, row_no DESC
  ) AS pick
  FROM billing_clean
)"""

SAMPLE_BILLING_CTE = BILLING_CLEAN_CTE + r""",
sample_billing AS (
  SELECT account_number, COALESCE(billed_date, DATE '1900-01-01') AS billed_date,
    billing_provider_name, billing_provider_npi_number, client_account_number, current_balance,
    facility, financial_class, initial_balance, insurance_cob_sequence, insurance_group_number,
    insurance_name, medical_record_number, payer_name_primary, payer_name_secondary,
    place_of_service, placement_date, service_date_from, service_date_thru, subscriber_id,
    total_adjustments, total_charges, total_payments, total_payments_by_insurance,
    total_payments_by_patient
  FROM billing_ranked
  WHERE pick = 1 AND placement_date IS NOT NULL AND service_date_from IS NOT NULL
    AND service_date_thru IS NOT NULL
)"""

# First row per non-blank account number in load order, default collector fields.
ACCOUNT_DATA_CTE = r"""
account_data AS (
  SELECT account_number, practice_name, sales_rep, territory, 'N' AS collector,
         CAST(0 AS DECIMAL(10,2)) AS collector_cost
  FROM (
    SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY source_file, row_no) AS pick
    FROM account_extract
    WHERE account_number IS NOT NULL AND NOT regexp_full_match(account_number, '\s*')
  ) WHERE pick = 1
)"""

# Cost workbook labels split into month and type, territory columns melted.
COGS_EXPENSE_CTE = r"""
cost_labels AS (
  SELECT *, string_split_regex(regexp_replace(label, '^\s+|\s+$', '', 'g'), '\s+') AS tok
  FROM cost_sheet
),
cost_cells AS (
  SELECT source_file, row_no, tok[1] || ' ' || tok[2] AS month_year, tok[3] AS expense_type,
         territory, amount
  FROM cost_labels
  UNPIVOT (amount FOR territory IN (Northgate, Riverbend, Coastline, Highland, Sunvale, Westbrook))
  WHERE len(tok) >= 3 AND amount IS NOT NULL AND NOT isnan(amount)
),
cogs_expense AS (
  SELECT territory, month_year, expense_type, try_cast(amount AS DECIMAL(12,2)) AS amount
  FROM (
    SELECT *, row_number() OVER (PARTITION BY territory, month_year, expense_type
                                 ORDER BY source_file DESC, row_no DESC) AS pick
    FROM cost_cells
  ) WHERE pick = 1
)"""

# Collector rows numbered in load order, amounts zero-filled, names canonical.
COLLECTORS_CTE = r"""
collector_rows AS (
  SELECT row_number() OVER (ORDER BY source_file, row_no) AS id, *
  FROM collector_sheet
),
alias_pick AS (
  SELECT alias_name, min(canonical_name) AS canonical_name FROM practice_aliases GROUP BY alias_name
),
collectors AS (
  SELECT CAST(c.id AS BIGINT) AS id, c.Territory AS territory,
         COALESCE(a.canonical_name, c.Practice) AS practice, c.Collector AS collector,
         COALESCE(try_cast(CASE WHEN NOT isnan(c.March) THEN c.March END AS DECIMAL(15,2)), 0) AS march_amount,
         COALESCE(try_cast(CASE WHEN NOT isnan(c.April) THEN c.April END AS DECIMAL(15,2)), 0) AS april_amount,
         COALESCE(try_cast(CASE WHEN NOT isnan(c.May) THEN c.May END AS DECIMAL(15,2)), 0) AS may_amount,
         COALESCE(try_cast(CASE WHEN NOT isnan(c.June) THEN c.June END AS DECIMAL(15,2)), 0) AS june_amount,
         a.alias_name IS NOT NULL AS renamed
  FROM collector_rows c LEFT JOIN alias_pick a ON c.Practice = a.alias_name
)"""

# Company P&L melted to one row per metric, month and year.
PL_CONSOLIDATED_CTE = r"""
pl_cells AS (
  SELECT source_file, row_no, regexp_replace(label, '^\s+|\s+$', '', 'g') AS metric_type,
         CAST(sheet_year AS INTEGER) AS year, month_name, amount
  FROM pl_sheet
  UNPIVOT (amount FOR month_name IN (January, February, March, April, May, June))
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND label IS NOT NULL
),
pl_consolidated AS (
  SELECT metric_type, month_name, year,
         CAST(CASE month_name WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3
              WHEN 'April' THEN 4 WHEN 'May' THEN 5 ELSE 6 END AS INTEGER) AS month_number,
         try_cast(amount AS DECIMAL(15,2)) AS amount
  FROM (
    SELECT *, row_number() OVER (PARTITION BY metric_type, month_name, year
                                 ORDER BY source_file DESC, row_no DESC) AS pick
    FROM pl_cells
  ) WHERE pick = 1
)"""

# Mapping rows trimmed, 'nan' and empty as NULL, last row per (file, account).
MAPPING_CLEAN_CTE = r"""
mapping_rows AS (
  SELECT source_file, row_no,
    NULLIF(NULLIF(regexp_replace(acct_no, '^\s+|\s+$', '', 'g'), ''), 'nan') AS account_number,
    NULLIF(NULLIF(regexp_replace(rep, '^\s+|\s+$', '', 'g'), ''), 'nan') AS sales_rep_name,
    NULLIF(NULLIF(regexp_replace(terr, '^\s+|\s+$', '', 'g'), ''), 'nan') AS territory_name,
    NULLIF(NULLIF(regexp_replace(rgn, '^\s+|\s+$', '', 'g'), ''), 'nan') AS region,
    CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS as_of
  FROM mapping_extract
),
mapping_clean AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, account_number ORDER BY row_no DESC) AS pick
    FROM mapping_rows WHERE account_number IS NOT NULL
  ) WHERE pick = 1
)"""

LOAD_SAMPLE_BILLING_SQL = "WITH " + SAMPLE_BILLING_CTE + "\nSELECT * FROM sample_billing"

SPLIT_REJECTS_SQL = "WITH " + BILLING_CLEAN_CTE + r""",
distinct_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, row_no ORDER BY pick) AS copy_no
    FROM billing_ranked
  ) WHERE copy_no = 1
)
SELECT source_file, row_no, client_account_number,
  CASE WHEN pick > 1 THEN 'superseded'
       WHEN placement_date IS NULL THEN 'no_placement_date'
       WHEN service_date_from IS NULL OR service_date_thru IS NULL THEN 'no_service_date'
       ELSE 'loaded' END AS outcome
FROM distinct_rows"""

LOAD_ACCOUNT_DATA_SQL = "WITH " + ACCOUNT_DATA_CTE + "\nSELECT * FROM account_data"

TERRITORY_DISTRIBUTION_SQL = "WITH " + ACCOUNT_DATA_CTE + """
SELECT territory, count(*) AS accounts FROM account_data GROUP BY territory"""

LOAD_PRACTICE_SAMPLES_SQL = """
SELECT sample_number, practice_name, sales_rep, territory FROM (
  SELECT *, row_number() OVER (PARTITION BY sample_number ORDER BY source_file DESC, row_no DESC) AS pick
  FROM practice_roster WHERE sample_number IS NOT NULL
) WHERE pick = 1"""

LOAD_COGS_EXPENSE_SQL = "WITH " + COGS_EXPENSE_CTE + "\nSELECT * FROM cogs_expense"

LOAD_PREVIEW_SQL = "WITH " + COGS_EXPENSE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY territory, month_year, expense_type) AS INTEGER) AS position,
       territory, month_year, expense_type, amount,
       (SELECT count(*) FROM cogs_expense) AS total_rows
FROM cogs_expense ORDER BY territory, month_year, expense_type LIMIT 10"""

LOAD_PL_CONSOLIDATED_SQL = "WITH " + PL_CONSOLIDATED_CTE + "\nSELECT * FROM pl_consolidated"

LOAD_COLLECTORS_SQL = "WITH " + COLLECTORS_CTE + """
SELECT id, territory, practice, collector, march_amount, april_amount, may_amount, june_amount
FROM collectors"""

CANONICALIZE_PRACTICE_NAMES_SQL = "WITH " + COLLECTORS_CTE + "\nSELECT id, practice, renamed FROM collectors"

DISTINCT_COLLECTORS_SQL = "WITH " + COLLECTORS_CTE + """
SELECT DISTINCT collector, (SELECT count(DISTINCT collector) FROM collectors) AS collector_count
FROM collectors"""

PROFILE_COLUMNS_SQL = """
SELECT column_name, rows, missing,
  regexp_matches(lower(column_name), 'account|client|sample|number|id') AS account_candidate,
  regexp_matches(lower(column_name), 'rep|representative|sales|name') AS rep_candidate,
  regexp_matches(lower(column_name), 'territory|region|area') AS territory_candidate
FROM (
  SELECT count(*) AS rows,
    count(*) - count(source_file) AS source_file, count(*) - count(row_no) AS row_no,
    count(*) - count(acct_no) AS acct_no, count(*) - count(rep) AS rep,
    count(*) - count(terr) AS terr, count(*) - count(rgn) AS rgn,
    count(*) - count(comments) AS comments
  FROM mapping_extract
) UNPIVOT (missing FOR column_name IN (source_file, row_no, acct_no, rep, terr, rgn, comments))"""

EXISTING_KEYS_SQL = "WITH " + MAPPING_CLEAN_CTE + """
SELECT source_file, account_number FROM (
  SELECT DISTINCT source_file, account_number,
         min(source_file) OVER (PARTITION BY account_number) AS first_file
  FROM mapping_clean
) WHERE source_file > first_file"""

LOAD_ACCOUNT_MAPPING_SQL = "WITH " + MAPPING_CLEAN_CTE + """,
first_seen AS (
  SELECT account_number, arg_min(as_of, source_file) AS effective_date FROM mapping_clean GROUP BY 1
),
last_seen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY source_file DESC) AS latest
    FROM mapping_clean
  ) WHERE latest = 1
)
SELECT l.account_number, l.sales_rep_name, CAST(NULL AS VARCHAR) AS sales_rep_id, l.territory_name,
       CAST(NULL AS VARCHAR) AS territory_id, l.region, TRUE AS is_active, f.effective_date,
       CAST(NULL AS DATE) AS end_date, CAST(l.as_of AS TIMESTAMP) AS updated_at
FROM last_seen l JOIN first_seen f USING (account_number)"""

INSERT_NEW_MAPPINGS_SQL = "WITH " + MAPPING_CLEAN_CTE + """
SELECT account_number, sales_rep_name, CAST(NULL AS VARCHAR) AS sales_rep_id, territory_name,
       CAST(NULL AS VARCHAR) AS territory_id, region, TRUE AS is_active, as_of AS effective_date,
       CAST(NULL AS DATE) AS end_date, CAST(as_of AS TIMESTAMP) AS updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY source_file) AS first_file
  FROM mapping_clean
) WHERE first_file = 1"""

BILLING_REJECTS_BY_FILE_SQL = "WITH split AS (" + SPLIT_REJECTS_SQL + """)
SELECT source_file, outcome, count(*) AS rows FROM split GROUP BY source_file, outcome"""
