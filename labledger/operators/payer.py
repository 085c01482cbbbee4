"""Legacy billing views: practice billing per roster and payer mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labledger.functions.money import round_half_even

SUM_TYPE = "decimal(25,2)"


def practice_billing(practice_samples: DataFrame, sample_billing: DataFrame) -> DataFrame:
    """Per roster practice: joined billing rows, total charges and billing per sample.

    Left join ``sample_number = sample_billing.account_number`` (the billing
    account), all dates; an unbilled sample counts once.  ``bps`` is rounded
    half up to cents.
    """
    # Billing is summed per billing account first: a practice code used as the
    # account of many samples becomes one row per task before any shuffle.
    per_account = sample_billing.groupBy(F.col("account_number").alias("sample_number")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("total_charges").alias("_charges"))
    joined = practice_samples.select("sample_number", "practice_name").join(per_account, "sample_number", "left")
    agg = joined.groupBy("practice_name").agg(
        F.sum(F.coalesce(F.col("_rows"), F.lit(1))).cast("bigint").alias("sample_count"),
        F.coalesce(F.sum("_charges"), F.lit(0).cast(SUM_TYPE)).cast(SUM_TYPE).alias("total_charges"),
    )
    bps = F.when(F.col("sample_count") > 0,
                 F.round(F.col("total_charges") / F.col("sample_count").cast("decimal(20,0)"), 2)
                 ).otherwise(F.lit(0))
    return agg.select("practice_name", "sample_count", "total_charges", bps.cast(SUM_TYPE).alias("bps"))


def billing_by_fallback_key(account_data: DataFrame, period_billing: DataFrame) -> DataFrame:
    """Each practice's billing rows in a period, by billing account number, or
    by sample number when no row matches the account number.

    ``period_billing`` is ``sample_billing`` restricted to the period.  A
    practice's numbers are the account numbers of its ``account_data`` rows.
    """
    numbers = account_data.where(F.col("practice_name").isNotNull()).select(
        "practice_name", F.col("account_number").alias("_number"))
    cols = ["client_account_number", "financial_class", "initial_balance"]
    by_account = period_billing.select(F.col("account_number").alias("_number"), *cols).join(
        numbers, "_number").drop("_number")
    matched = by_account.select(F.col("practice_name").alias("_p")).distinct()
    by_sample = period_billing.select(F.col("client_account_number").alias("_number"), *cols).join(
        numbers, "_number").drop("_number")
    fallback = by_sample.join(matched, F.col("practice_name") == F.col("_p"), "left_anti")
    return by_account.withColumn("matched_on", F.lit("account_number")).unionByName(
        fallback.withColumn("matched_on", F.lit("client_account_number"))
    ).select("practice_name", *cols, "matched_on")


def payer_mix(rows: DataFrame) -> DataFrame:
    """Placed billing per (practice, financial class) and its share of the practice total.

    The share is taken over the aggregated rows (a handful per practice), so
    a large practice costs no more than a small one.
    """
    agg = rows.groupBy("practice_name", "financial_class").agg(
        F.coalesce(F.sum("initial_balance"), F.lit(0).cast(SUM_TYPE)).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("practice_name"))
    pct = F.when(total != 0, round_half_even(F.lit(100.0) * F.col("revenue").cast("double")
                                            / total.cast("double"), 1)).otherwise(F.lit(0.0))
    return agg.select("practice_name", "financial_class", "revenue", pct.alias("percent")).orderBy(
        "practice_name", F.col("revenue").desc())


def largest_practice(rows: DataFrame) -> Column:
    """The practice with the most placed billing (ties by name), as a scalar subquery."""
    totals = rows.groupBy("practice_name").agg(
        F.sum(F.coalesce(F.col("initial_balance"), F.lit(0))).alias("_placed"))
    return totals.orderBy(F.col("_placed").desc(), "practice_name").limit(1).select("practice_name").scalar()
