"""Company P&L reports over ``pl_consolidated`` (long form: metric, month, year)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labledger.functions.dates import month_name
from labledger.functions.money import MONEY, safe_ratio
from labledger.functions.periods import Period
from labledger.operators.costs import COGS, EXPENSE, NET_INCOME, NET_OPERATING_INCOME, PLACED, REVENUE


def _metric_sum(metric: str, amount: Column | None = None) -> Column:
    amount = F.col("amount") if amount is None else amount
    return F.coalesce(F.sum(F.when(F.col("metric_type") == metric, amount.cast("double"))), F.lit(0.0))


def in_months(pl: DataFrame, p: Period) -> DataFrame:
    """Rows whose (year, month) lies in the period's months; the year always counts."""
    ym = F.col("year") * 12 + F.col("month_number")
    lo = p.start.year * 12 + p.start.month
    hi = p.end.year * 12 + p.end.month
    return pl.where(ym.between(lo, hi))


def pl_period_summary(pl: DataFrame, p: Period, days: int | None = None) -> DataFrame:
    """One row of period totals with placed volume per day and revenue per placed unit.

    ``days`` defaults to the calendar days of the period (to ``as_of`` for
    year to date); pass a number to divide by a fixed day count instead.
    """
    rows = in_months(pl, p)
    agg = rows.agg(
        _metric_sum(REVENUE).alias("total_revenue"), _metric_sum(COGS).alias("total_cogs"),
        _metric_sum(EXPENSE).alias("total_expenses"),
        _metric_sum(NET_OPERATING_INCOME).alias("net_operating_income"),
        _metric_sum(PLACED).alias("total_placed"),
    )
    days = F.lit(days if days is not None else p.days).cast("int")
    per_placed = safe_ratio(F.col("total_revenue"), F.col("total_placed"))
    return agg.select("*", days.alias("days"), (F.col("total_placed") / days).alias("spd"),
                      per_placed.alias("bps"), per_placed.alias("rps"))


def pl_monthly_trend(pl: DataFrame, year: int) -> DataFrame:
    """Revenue and net operating income per month of one year, labelled ``January 2025``."""
    rows = pl.where(F.col("year") == year)
    agg = rows.groupBy("month_number").agg(
        _metric_sum(REVENUE).alias("revenue"), _metric_sum(NET_OPERATING_INCOME).alias("income"))
    label = F.concat(month_name(F.col("month_number")), F.lit(" "), F.lit(str(year)))
    return agg.select(F.col("month_number").cast("int").alias("month_number"),
                      label.alias("month_name"), "revenue", "income").orderBy("month_number")


def pl_monthly_statement(pl: DataFrame, clamp_negative: bool = False) -> DataFrame:
    """One row per month: revenue, COGS, expenses, gross and net profit.

    Losses stay negative unless ``clamp_negative`` reads every negative
    amount as 0 first.
    """
    amount = F.col("amount")
    if clamp_negative:
        amount = F.when(amount < 0, F.lit(0).cast(MONEY)).otherwise(amount)

    def metric(name: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("metric_type") == name, amount)), F.lit(0).cast(MONEY))

    agg = pl.groupBy("year", "month_number", "month_name").agg(
        metric(REVENUE).alias("total_revenue"), metric(COGS).alias("total_cogs"),
        metric(EXPENSE).alias("total_expenses"), metric(NET_INCOME).alias("net_profit"))
    start = F.make_date(F.col("year"), F.col("month_number"), F.lit(1))
    return agg.select(
        F.col("year").cast("int").alias("year"), F.col("month_number").cast("int").alias("month_number"),
        "month_name", start.alias("period_start"), F.last_day(start).alias("period_end"),
        F.col("total_revenue").cast(MONEY).alias("total_revenue"),
        F.col("total_cogs").cast(MONEY).alias("total_cogs"),
        F.col("total_expenses").cast(MONEY).alias("total_expenses"),
        (F.col("total_revenue") - F.col("total_cogs")).cast("decimal(16,2)").alias("gross_profit"),
        F.col("net_profit").cast(MONEY).alias("net_profit"),
    )
