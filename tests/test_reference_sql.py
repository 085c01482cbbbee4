"""Jobs against their reference SQL on the sample tables (sf0.01 and the odd copy).

The odd copy has NULLs, repeated rows and repeated keys in every table.
"""

from __future__ import annotations

import os

import pytest

from labledger.plans import loads, loads_sql, profitability, profitability_sql
from tests.compare import assert_same_rows

CASES = [
    (loads.load_sample_billing, loads_sql.LOAD_SAMPLE_BILLING_SQL),
    (loads.split_rejects, loads_sql.SPLIT_REJECTS_SQL),
    (loads.load_account_data, loads_sql.LOAD_ACCOUNT_DATA_SQL),
    (loads.territory_distribution, loads_sql.TERRITORY_DISTRIBUTION_SQL),
    (loads.load_practice_samples, loads_sql.LOAD_PRACTICE_SAMPLES_SQL),
    (loads.load_cogs_expense, loads_sql.LOAD_COGS_EXPENSE_SQL),
    (loads.load_preview, loads_sql.LOAD_PREVIEW_SQL),
    (loads.load_pl_consolidated, loads_sql.LOAD_PL_CONSOLIDATED_SQL),
    (loads.load_collectors, loads_sql.LOAD_COLLECTORS_SQL),
    (loads.canonicalize_practice_names, loads_sql.CANONICALIZE_PRACTICE_NAMES_SQL),
    (loads.distinct_collectors, loads_sql.DISTINCT_COLLECTORS_SQL),
    (loads.profile_columns, loads_sql.PROFILE_COLUMNS_SQL),
    (loads.existing_keys, loads_sql.EXISTING_KEYS_SQL),
    (loads.load_account_mapping, loads_sql.LOAD_ACCOUNT_MAPPING_SQL),
    (loads.insert_new_mappings, loads_sql.INSERT_NEW_MAPPINGS_SQL),
    (loads.billing_rejects_by_file, loads_sql.BILLING_REJECTS_BY_FILE_SQL),
    (profitability.attribute_samples, profitability_sql.ATTRIBUTE_SAMPLES_SQL),
    (profitability.practice_volume, profitability_sql.PRACTICE_VOLUME_SQL),
    (profitability.territory_sample_counts, profitability_sql.TERRITORY_SAMPLE_COUNTS_SQL),
    (profitability.territory_practice_counts, profitability_sql.TERRITORY_PRACTICE_COUNTS_SQL),
    (profitability.territory_collector_costs, profitability_sql.TERRITORY_COLLECTOR_COSTS_SQL),
    (profitability.monthly_collections, profitability_sql.MONTHLY_COLLECTIONS_SQL),
    (profitability.collection_rate, profitability_sql.COLLECTION_RATE_SQL),
    (profitability.territory_collection_rate, profitability_sql.TERRITORY_COLLECTION_RATE_SQL),
    (profitability.estimate_revenue, profitability_sql.ESTIMATE_REVENUE_SQL),
    (profitability.attach_cost_pools, profitability_sql.ATTACH_COST_POOLS_SQL),
    (profitability.match_collector, profitability_sql.MATCH_COLLECTOR_SQL),
    (profitability.allocate_cogs, profitability_sql.ALLOCATE_COGS_SQL),
    (profitability.allocate_sales_expense, profitability_sql.ALLOCATE_SALES_EXPENSE_SQL),
    (profitability.expense_per_sample, profitability_sql.EXPENSE_PER_SAMPLE_SQL),
    (profitability.practice_profitability, profitability_sql.PRACTICE_PROFITABILITY_SQL),
    (profitability.profitability_totals, profitability_sql.PROFITABILITY_TOTALS_SQL),
    (profitability.account_health, profitability_sql.ACCOUNT_HEALTH_SQL),
    (profitability.territory_sales_expense, profitability_sql.TERRITORY_SALES_EXPENSE_SQL),
    (profitability.account_health_by_territory, profitability_sql.ACCOUNT_HEALTH_BY_TERRITORY_SQL),
    (profitability.account_table_live, profitability_sql.ACCOUNT_TABLE_LIVE_SQL),
    (profitability.collection_rate_history, profitability_sql.COLLECTION_RATE_HISTORY_SQL),
    (profitability.profitability_by_period, profitability_sql.PROFITABILITY_BY_PERIOD_SQL),
    (profitability.quarterly_profitability, profitability_sql.QUARTERLY_PROFITABILITY_SQL),
    (profitability.territory_profitability, profitability_sql.TERRITORY_PROFITABILITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    tables_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir, tol=1e-9)
