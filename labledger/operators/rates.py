"""Collection rates: how much of what a practice bills it actually collects.

``monthly_collections`` sums charges and payments per practice and placement
month over the whole billing history.  A practice's rate for a report
period starting in month S is the mean monthly ``payments / charges`` over a
mature window:

* ``lag`` is the number of calendar months from a month to S;
* a month is usable when its charges and payments are both above 0;
* the anchor is the smallest usable lag from 3 to 12 -- the three most
  recent months are too young to have been collected;
* the window is lags ``anchor .. anchor + 5``; usable months in it count,
  unusable ones are skipped (not replaced).

Set-wise: only usable lags 3 to 17 can matter, and each (practice, report
month) has at most 15 of them, so they are gathered into a short array and
the rule is evaluated with array functions -- one aggregation, no loop.
History is never filtered by territory: a practice has one rate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labledger.functions.dates import month_start, months_between_starts

# Window rule parameters.
MIN_LAG = 3
MAX_ANCHOR_LAG = 12
WINDOW_MONTHS = 6
MAX_LAG = MAX_ANCHOR_LAG + WINDOW_MONTHS - 1

# Placed-weighted territory rate when the rated practices placed nothing.
TERRITORY_RATE_DEFAULT = 0.6


def monthly_collections(samples: DataFrame) -> DataFrame:
    """Charges and payments per (practice, placement month), NULLs as 0.

    ``samples`` are billing rows joined to their practice (any period).
    Rows without a practice are left out.  A partial aggregate runs before
    the shuffle, so a large practice costs one row per month per task.
    """
    return (
        samples.where(F.col("practice_name").isNotNull())
        .groupBy("practice_name", month_start(F.col("placement_date")).alias("month"))
        .agg(
            F.coalesce(F.sum("total_charges"), F.lit(0).cast("decimal(25,2)")).alias("charges"),
            F.coalesce(F.sum("total_payments"), F.lit(0).cast("decimal(25,2)")).alias("payments"),
        )
    )


def monthly_collections_from_daily(daily: DataFrame) -> DataFrame:
    """:func:`monthly_collections` computed from the daily pre-aggregate."""
    return (
        daily.where(F.col("practice_name").isNotNull())
        .groupBy("practice_name", F.trunc(F.col("day"), "month").alias("month"))
        .agg(
            F.coalesce(F.sum("charges"), F.lit(0)).cast("decimal(25,2)").alias("charges"),
            F.coalesce(F.sum("payments"), F.lit(0)).cast("decimal(25,2)").alias("payments"),
        )
    )


def _usable_point(lag: Column) -> Column:
    """``(lag, ratio)`` of a usable month within reach of an anchor, else NULL."""
    usable = (F.col("charges") > 0) & (F.col("payments") > 0) & lag.between(MIN_LAG, MAX_LAG)
    ratio = F.col("payments").cast("double") / F.col("charges").cast("double")
    return F.when(usable, F.struct(lag.alias("lag"), ratio.alias("ratio")))


def _rate_from_points(points: Column) -> tuple[Column, Column]:
    """Apply the window rule to an array of ``(lag, ratio)`` points."""
    anchors = F.filter(points, lambda p: p["lag"] <= MAX_ANCHOR_LAG)
    anchor = F.array_min(F.transform(anchors, lambda p: p["lag"]))
    window = F.array_sort(F.filter(points, lambda p: p["lag"] < anchor + WINDOW_MONTHS))
    used = F.when(anchor.isNull(), F.lit(0)).otherwise(F.size(window))
    total = F.aggregate(window, F.lit(0.0), lambda acc, p: acc + p["ratio"])
    rate = F.when(used > 0, total / used)
    return rate.alias("rate"), used.cast("int").alias("periods_used")


def collection_rate(mc: DataFrame, period_first_month: date) -> DataFrame:
    """``(practice_name, rate, periods_used)`` for one report month, every practice of ``mc``."""
    lag = months_between_starts(F.lit(period_first_month), F.col("month"))
    per_practice = mc.groupBy("practice_name").agg(F.collect_list(_usable_point(lag)).alias("_pts"))
    return per_practice.select("practice_name", *_rate_from_points(F.col("_pts")))


def collection_rates_by_month(mc: DataFrame) -> DataFrame:
    """``(practice_name, period_start, rate, periods_used)`` for every report month a
    usable month can reach (3 to 17 months later).

    Each usable month is fanned out to the 15 report months it can serve and
    grouped back per (practice, report month): at most 15 points per group.
    Pairs absent here have no rate (NULL, 0 periods).
    """
    lags = F.explode(F.sequence(F.lit(MIN_LAG), F.lit(MAX_LAG))).alias("_lag")
    fanned = mc.where((F.col("charges") > 0) & (F.col("payments") > 0)).select(
        "practice_name", "month", "charges", "payments", lags
    ).withColumn("period_start", F.add_months(F.col("month"), F.col("_lag")))
    grouped = fanned.groupBy("practice_name", "period_start").agg(
        F.collect_list(_usable_point(F.col("_lag"))).alias("_pts")
    )
    return grouped.select("practice_name", "period_start", *_rate_from_points(F.col("_pts"))).where(
        F.col("rate").isNotNull()
    )


def collection_rate_history(mc: DataFrame) -> DataFrame:
    """Every practice's rate for every report month from the first to the last
    month of ``mc`` (NULL and 0 periods where it has no anchor).

    The month range comes from scalar subqueries; each practice row is
    expanded to the range, then the computed rates are attached.
    """
    first = mc.select(F.min("month")).scalar()
    last = mc.select(F.max("month")).scalar()
    grid = mc.select("practice_name").distinct().select(
        "practice_name",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    rates = collection_rates_by_month(mc).withColumnRenamed("period_start", "month")
    joined = grid.join(rates, ["practice_name", "month"], "left")
    return joined.select(
        "month", "practice_name", "rate",
        F.coalesce(F.col("periods_used"), F.lit(0)).cast("int").alias("periods_used"),
    )


def territory_collection_rate(volume_with_rates: DataFrame, keys: list[str]) -> DataFrame:
    """Placed-weighted rate per territory over practices that have their own rate.

    ``volume_with_rates`` has ``placed`` and ``rate`` per practice row;
    grouped by ``keys`` (territory, plus the period when several are
    computed at once).  0.6 when the rated practices placed nothing.
    """
    rated = volume_with_rates.where(F.col("rate").isNotNull())
    placed = F.col("placed").cast("double")
    agg = rated.groupBy(*keys).agg(
        F.sum(placed * F.col("rate")).alias("_weighted"), F.sum(placed).alias("_placed")
    )
    rate = F.when(F.col("_placed") > 0, F.col("_weighted") / F.col("_placed")).otherwise(
        F.lit(TERRITORY_RATE_DEFAULT)
    )
    return agg.select(*keys, rate.alias("territory_rate"))
