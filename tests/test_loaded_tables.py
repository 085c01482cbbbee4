"""Reports over stored loaded tables equal reports over the extracts, and read
only the placement months they need."""

from __future__ import annotations

import os
import tempfile

from labledger.plans import loads, profitability, reports
from labledger.plans.domain import LOADED_DIR_SETTING


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reports_over_stored_tables(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    jobs = [profitability.practice_profitability, profitability.attribute_samples,
            reports.billing_by_fallback_key, reports.tag_relative_periods, profitability.monthly_collections]
    expected = [_rows(job(spark, tables_dir)) for job in jobs]
    loaded = tempfile.mkdtemp(prefix="labledger-loaded-")
    loads.write_loaded_tables(spark, tables_dir, loaded)
    spark.conf.set(LOADED_DIR_SETTING, loaded)
    try:
        for job, want in zip(jobs, expected):
            assert _rows(job(spark, tables_dir)) == want, job.__name__
        plan = profitability.attribute_samples(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
        scan = [line for line in plan.splitlines() if "sample_billing" in line and "FileScan" in line][0]
        assert "PartitionFilters" in scan and "placement_month" in scan.split("PartitionFilters")[1]
    finally:
        spark.conf.unset(LOADED_DIR_SETTING)
