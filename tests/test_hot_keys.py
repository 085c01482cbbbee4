"""A key with half of all rows is shared by many tasks, and rows stay the same."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from labledger.operators import billing
from labledger.operators.accounts import load_account_data
from tests.conftest import billing_row


@pytest.fixture()
def plain_shuffle(spark):
    """Neither joined partitions nor broadcasts, as with large tables."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "40"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _largest_share(df) -> float:
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_rows_without_a_sample_number(spark, raw, plain_shuffle):
    rows = [billing_row(None if k % 2 else f"s{k}", f"2025-06-{1 + k % 28:02d}", 1, 1, 1, row_no=k) for k in range(4000)]
    raw.billing(rows + rows[:100])
    outcomes = billing.billing_outcomes(spark.read.parquet(os.path.join(raw.dir, "billing_extract.parquet")))
    assert _largest_share(outcomes) < 0.12
    assert {r["outcome"]: r["count"] for r in outcomes.groupBy("outcome").count().collect()} == {"loaded": 2001, "superseded": 1999}
