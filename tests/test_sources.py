"""Readers and writers: positions of CSV rows, round trips through Parquet and JDBC."""

from __future__ import annotations

import os
import tempfile

from labledger.operators import accounts
from labledger.sources import sinks


def test_partition_replacement_keeps_other_years_and_old_versions(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="labledger-sink-"), "pl")
    first = spark.createDataFrame([("Revenue", 2024, 1.0), ("Revenue", 2025, 2.0)], "m string, year int, amount double")
    v1 = sinks.replace_partitions(first, out, "year")
    v2 = sinks.replace_partitions(spark.createDataFrame([("Revenue", 2025, 3.0)], "m string, year int, amount double"),
                                  out, "year")
    got = sorted((r["year"], r["amount"]) for r in sinks.read_current(spark, out).collect())
    assert got == [(2024, 1.0), (2025, 3.0)]
    assert v1 != v2 and sorted((r["year"], r["amount"]) for r in spark.read.parquet(v1).collect()) == [
        (2024, 1.0), (2025, 2.0)]
