"""Daily totals per practice and territory, stored by placement month.

Profitability reports and collection rates are sums of these totals, which are far
smaller than billing.  They are kept beside the tables they come from, and a refresh
rebuilds only months whose samples, amounts, practices or territories changed.  Their own
commit record holds the version of every month and the versions of ``sample_billing``
and ``account_data`` they were built from; totals of other versions are never read.
"""

from __future__ import annotations

import os
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.operators import profitability as prof
from labledger.sources import sinks

TABLE = "daily_totals"
SOURCES = ("sample_billing", "account_data")
MONTH = "placement_month"
# What a report takes from the sources; a change of anything else rebuilds nothing.
BILLED = ("client_account_number", "placement_date", "initial_balance", "total_charges", "total_payments")
MAPPED = ("account_number", "practice_name", "territory")


def _table(spark: SparkSession, stored_dir: str, name: str, version: str) -> DataFrame:
    return spark.read.parquet(os.path.join(stored_dir, name, version))


def _record(spark: SparkSession, stored_dir: str) -> dict[str, str]:
    """Versions of the months (by their first day) and of the sources they were built from."""
    return sinks.committed_versions(spark, os.path.join(stored_dir, TABLE))


def _built_from(record: dict[str, str]) -> list[str | None]:
    return [record.get(name) for name in SOURCES]


def _month_digests(billing: DataFrame) -> DataFrame:
    row = F.xxhash64(*BILLED)
    return billing.groupBy(F.col(MONTH).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor(row).alias("all"), F.sum(row.bitwiseAND(0xFFFFFFFF)).alias("sum"))


def changed_months(billing: DataFrame, accounts: DataFrame, old_billing: DataFrame,
                   old_accounts: DataFrame) -> DataFrame:
    """Months (``month``) with other samples or amounts than before, or with samples of another practice or territory."""
    new, old = _month_digests(billing), _month_digests(old_billing)
    differ = new.exceptAll(old).unionAll(old.exceptAll(new)).select("month")
    mapped = F.struct(*MAPPED[1:])
    both = accounts.select(*MAPPED).unionAll(old_accounts.select(*MAPPED))
    moved = both.groupBy("account_number").agg(
        F.count(F.lit(1)).alias("n"), F.min(mapped).alias("low"), F.max(mapped).alias("high")).where(
        "n <> 2 OR NOT low <=> high").select(F.col("account_number").alias("client_account_number"))
    return differ.unionAll(billing.join(moved, "client_account_number", "left_semi").select(
        F.col(MONTH).alias("month"))).distinct()


def refresh_daily_totals(spark: SparkSession, stored_dir: str) -> list[date]:
    """Rebuild the months that changed since the last refresh, and commit them; returns these months."""
    versions = sinks.committed_versions(spark, stored_dir)
    current = [versions[name] for name in SOURCES]
    built_from = _built_from(_record(spark, stored_dir))
    if current == built_from:
        return []
    billing, accounts = (_table(spark, stored_dir, n, v) for n, v in zip(SOURCES, current))
    if None in built_from:
        months = billing.select(F.col(MONTH).alias("month")).distinct()
    else:
        months = changed_months(billing, accounts, *(
            _table(spark, stored_dir, n, v) for n, v in zip(SOURCES, built_from)))
    months = sorted(r["month"] for r in months.collect())
    state = dict(zip(SOURCES, current))
    if months:
        daily = prof.daily_activity(prof.attribute_samples(billing.where(F.col(MONTH).isin(months)), accounts))
        path = sinks.replace_table(daily.withColumn(MONTH, F.trunc("day", "month")).hint("rebalance", F.col(MONTH)),
                                   os.path.join(stored_dir, TABLE), [MONTH])
        state |= {str(month): os.path.basename(path) for month in months}
    sinks.commit_versions(spark, os.path.join(stored_dir, TABLE), state)
    return months


def read_daily_totals(spark: SparkSession, stored_dir: str, start: date | None = None,
                      end: date | None = None) -> DataFrame | None:
    """Totals of the days from ``start`` to ``end``, or ``None`` if they are not up to date.

    Only the folders of these months are read.
    """
    versions, record = sinks.committed_versions(spark, stored_dir), _record(spark, stored_dir)
    if None in _built_from(record) or _built_from(record) != [versions.get(name) for name in SOURCES]:
        return None
    held: dict[str, list[date]] = {}
    for name, version in record.items():
        if name in SOURCES:
            continue
        month = date.fromisoformat(name)
        if (start is None or month >= start.replace(day=1)) and (end is None or month <= end):
            held.setdefault(version, []).append(month)
    if not held:
        return None
    parts = [_table(spark, stored_dir, TABLE, version).where(F.col(MONTH).isin(months)) for version, months in held.items()]
    daily = reduce(DataFrame.unionByName, parts).drop(MONTH)
    return daily if start is None else daily.where(F.col("day").between(F.lit(start), F.lit(end)))
