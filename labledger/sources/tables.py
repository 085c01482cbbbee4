"""Reading the raw tables of a folder.

A tables folder holds one Parquet dataset per table, ``<dir>/<name>.parquet``.
The raw extracts keep their load position in ``source_file`` and ``row_no``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw extracts and report-input tables this library reads.
BILLING_EXTRACT = "billing_extract"
ACCOUNT_EXTRACT = "account_extract"
PRACTICE_ROSTER = "practice_roster"
COST_SHEET = "cost_sheet"
PL_SHEET = "pl_sheet"
COLLECTOR_SHEET = "collector_sheet"
PRACTICE_ALIASES = "practice_aliases"
MAPPING_EXTRACT = "mapping_extract"
FINANCIAL_SUMMARY = "financial_summary"
TERRITORY_PERFORMANCE = "territory_performance"
ACCOUNT_KPIS = "account_kpis"
COLLECTOR_REQUESTS = "collector_requests"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes its columns and pushes filters down."""
    return spark.read.parquet(table_path(tables_dir, name))

