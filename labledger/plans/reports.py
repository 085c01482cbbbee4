"""Report jobs over the report-input tables, the P&L and legacy billing views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.functions.periods import (
    default_calendar_tokens, periods_frame, resolve, resolve_calendar, resolve_relative,
)
from labledger.operators import payer, pl, summaries
from labledger.operators import periods as tagging
from labledger.operators import profitability as prof
from labledger.operators.common import global_positions
from labledger.plans.domain import Domain
from labledger.sources import tables as t

DEFAULT_PERIOD = "june_2025"


# -- period tagging --------------------------------------------------------

def _billing_in(d: Domain, periods) -> DataFrame:
    """Loaded billing placed within the span of the periods (pruned when stored)."""
    return d.billing_between(min(p.start for p in periods), max(p.end for p in periods)).select(
        "client_account_number", "placement_date")


def tag_calendar_periods(spark: SparkSession, tables_dir: str, tokens: list[str] | None = None,
                         as_of: date | str | None = None) -> DataFrame:
    """Every loaded sample tagged with each calendar period containing its placement day."""
    tokens = tokens or default_calendar_tokens(2025)
    resolved = [resolve_calendar(tok, as_of) for tok in tokens]
    periods = periods_frame(spark, resolved)
    sb = _billing_in(Domain.of(spark, tables_dir), resolved)
    return tagging.tag_periods(sb, periods).select("period", "period_start", "period_end",
                                                   "client_account_number")


def tag_relative_periods(spark: SparkSession, tables_dir: str, tokens: list[str] | None = None,
                         as_of: date | str | None = None) -> DataFrame:
    """Every loaded sample tagged with previous month, current month, QTD and YTD."""
    tokens = tokens or ["previous_month", "current_month", "qtd", "ytd"]
    resolved = [resolve_relative(tok, as_of) for tok in tokens]
    periods = periods_frame(spark, resolved)
    sb = _billing_in(Domain.of(spark, tables_dir), resolved)
    return tagging.tag_periods(sb, periods).select("period", "period_start", "period_end",
                                                   "client_account_number")


# -- report-input tables --------------------------------------------------

def _fs(spark, tables_dir):
    return Domain.of(spark, tables_dir).raw(t.FINANCIAL_SUMMARY)


def financial_summary_report(spark: SparkSession, tables_dir: str, start=None, end=None,
                             territory: str | None = None, account_id: str | None = None) -> DataFrame:
    """Account summary rows inside an optional range, NULL money as 0, newest first."""
    return summaries.filter_financial_summary(_fs(spark, tables_dir), start, end, territory, account_id)


def territory_performance_report(spark: SparkSession, tables_dir: str, period_type: str = "monthly",
                                 start=None, end=None) -> DataFrame:
    """Territory performance rows of one period type within optional report dates."""
    tp = Domain.of(spark, tables_dir).raw(t.TERRITORY_PERFORMANCE)
    return summaries.filter_territory_performance(tp, period_type, start, end)


def account_kpi_report(spark: SparkSession, tables_dir: str, territory: str | None = None,
                       min_revenue=None, max_revenue=None, sort_by: str = "revenue_per_sample",
                       sort_order: str = "desc") -> DataFrame:
    """Account KPI rows filtered and numbered in the chosen KPI order."""
    k = Domain.of(spark, tables_dir).raw(t.ACCOUNT_KPIS)
    return summaries.filter_account_kpis(k, territory, min_revenue, max_revenue, sort_by, sort_order)


def territory_leaderboard(spark: SparkSession, tables_dir: str, period: str = "previous_month",
                          as_of: date | str | None = None) -> DataFrame:
    """Territory performance rows reported in the period, highest sales first."""
    tp = Domain.of(spark, tables_dir).raw(t.TERRITORY_PERFORMANCE)
    return summaries.territory_leaderboard(tp, resolve(period, as_of))


def dashboard_overview(spark: SparkSession, tables_dir: str, period: str = "previous_month",
                       as_of: date | str | None = None) -> DataFrame:
    """Financial overview and territory leaderboard of one period as one result.

    Long form: one ``overview`` row, then one ``leaderboard`` row per
    territory performance row in the period, numbered by sales.
    """
    p = resolve(period, as_of)
    d = Domain.of(spark, tables_dir)
    ov = summaries.financial_overview(d.raw(t.FINANCIAL_SUMMARY), p)
    board = summaries.territory_leaderboard(d.raw(t.TERRITORY_PERFORMANCE), p)
    board = global_positions(board, [F.col("total_sales").desc_nulls_first(), F.col("territory_name")])
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("decimal(25,2)")
    head = ov.select(
        F.lit("overview").alias("section"), F.lit(0).cast("bigint").alias("position"),
        "total_revenue", "total_cogs", "total_expenses", "gross_profit", "net_profit", "num_accounts",
        none_s.alias("territory_name"), none_d.alias("total_sales"),
        F.lit(None).cast("int").alias("num_accounts_in_territory"), none_d.alias("avg_revenue_per_account"))
    rows = board.select(
        F.lit("leaderboard").alias("section"), "position",
        none_d.alias("total_revenue"), none_d.alias("total_cogs"), none_d.alias("total_expenses"),
        none_d.alias("gross_profit"), none_d.alias("net_profit"), F.lit(None).cast("bigint").alias("num_accounts"),
        "territory_name", F.col("total_sales").cast("decimal(25,2)").alias("total_sales"),
        F.col("num_accounts").alias("num_accounts_in_territory"),
        F.col("avg_revenue_per_account").cast("decimal(25,2)").alias("avg_revenue_per_account"))
    return head.unionByName(rows).withColumn("period", F.lit(p.token)).withColumn(
        "period_start", F.lit(p.start)).withColumn("period_end", F.lit(p.end))


def financial_overview(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                       as_of: date | str | None = None) -> DataFrame:
    """One row of revenue, costs, profits and accounts for the period."""
    return summaries.financial_overview(_fs(spark, tables_dir), resolve_calendar(period, as_of))


def financial_ratios(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                     as_of: date | str | None = None) -> DataFrame:
    """Margins, revenue per account and COGS share for the period."""
    return summaries.financial_ratios(_fs(spark, tables_dir), resolve_calendar(period, as_of))


def monthly_revenue_trend(spark: SparkSession, tables_dir: str, period: str = "ytd",
                          as_of: date | str | None = None) -> DataFrame:
    """Revenue and net profit per month within the period."""
    return summaries.monthly_revenue_trend(_fs(spark, tables_dir), resolve_calendar(period, as_of))


def financial_class_summary(spark: SparkSession, tables_dir: str, practice: str | None = None,
                            period: str = DEFAULT_PERIOD, as_of: date | str | None = None) -> DataFrame:
    """Payer class breakdown of one practice.

    Without a practice, the practice with the most summary rows in the
    period is shown (ties by name).
    """
    p = resolve_calendar(period, as_of)
    fs = _fs(spark, tables_dir)
    chosen = F.lit(practice) if practice is not None else summaries.busiest_practice(fs, p)
    return summaries.financial_class_breakdown(fs.where(F.col("practice_name") == chosen), p,
                                               ["financial_class"])


def financial_class_by_practice(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                                as_of: date | str | None = None) -> DataFrame:
    """Payer class breakdown of every practice at once."""
    return summaries.financial_class_breakdown(_fs(spark, tables_dir), resolve_calendar(period, as_of),
                                               ["practice_name", "financial_class"])


def territory_profit_ranking(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                             as_of: date | str | None = None) -> DataFrame:
    """Territories ranked by summed net profit."""
    return summaries.territory_profit_ranking(_fs(spark, tables_dir), resolve_calendar(period, as_of))


def top_accounts(spark: SparkSession, tables_dir: str, k: int = 20, period: str = DEFAULT_PERIOD,
                 as_of: date | str | None = None) -> DataFrame:
    """The k most profitable accounts of the period."""
    return summaries.top_accounts(_fs(spark, tables_dir), resolve_calendar(period, as_of), k)


def performance_brief(spark: SparkSession, tables_dir: str, tokens: list[str] | None = None,
                      as_of: date | str | None = None) -> DataFrame:
    """Per period, the figures behind a written performance summary."""
    tokens = tokens or ["june_2025", "q2_2025", "ytd"]
    periods = periods_frame(spark, [resolve(tok, as_of) for tok in tokens])
    return summaries.performance_brief(_fs(spark, tables_dir), periods)


# -- company P&L -------------------------------------------------------------

def pl_period_summary(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                      as_of: date | str | None = None, days: int | None = None) -> DataFrame:
    """Company P&L totals of a period with placed per day and revenue per placed unit."""
    return pl.pl_period_summary(Domain.of(spark, tables_dir).pl_consolidated, resolve_calendar(period, as_of), days)


def pl_monthly_trend(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Monthly revenue and net operating income of one year."""
    return pl.pl_monthly_trend(Domain.of(spark, tables_dir).pl_consolidated, year)


def pl_monthly_statement(spark: SparkSession, tables_dir: str, clamp_negative: bool = False) -> DataFrame:
    """The monthly P&L statement, losses kept negative."""
    return pl.pl_monthly_statement(Domain.of(spark, tables_dir).pl_consolidated, clamp_negative)


def live_dashboard_data(spark: SparkSession, tables_dir: str, period: str = "ytd",
                        as_of: date | str | None = None) -> DataFrame:
    """Period summary and the monthly trend of its year, as one long result.

    One ``summary`` row with the period totals, then one ``trend`` row per
    month of the year of ``as_of``'s period.
    """
    p = resolve_calendar(period, as_of)
    table = Domain.of(spark, tables_dir).pl_consolidated
    summary = pl.pl_period_summary(table, p)
    trend = pl.pl_monthly_trend(table, p.end.year)
    none = F.lit(None).cast("double")
    head = summary.select(F.lit("summary").alias("section"), F.lit(None).cast("int").alias("month_number"),
                          F.lit(None).cast("string").alias("month_name"), "*", none.alias("revenue"),
                          none.alias("income"))
    rows = trend.select(F.lit("trend").alias("section"), "month_number", "month_name",
                        *[none.alias(c) for c in ("total_revenue", "total_cogs", "total_expenses",
                                                  "net_operating_income", "total_placed")],
                        F.lit(None).cast("int").alias("days"), none.alias("spd"), none.alias("bps"),
                        none.alias("rps"), "revenue", "income")
    return head.unionByName(rows).withColumn("period", F.lit(p.token))


# -- legacy billing views ---------------------------------------------------

def practice_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing rows, charges and billing per sample of each roster practice."""
    d = Domain.of(spark, tables_dir)
    return payer.practice_billing(d.practice_samples, d.sample_billing)


def _fallback(d: Domain, period: str, as_of) -> DataFrame:
    p = resolve_calendar(period, as_of)
    return payer.billing_by_fallback_key(d.account_data, d.billing_between(
        p.start, p.end, ("account_number", *prof.BILLED_COLUMNS)))


def billing_by_fallback_key(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                            as_of: date | str | None = None) -> DataFrame:
    """Each practice's period billing rows by account number, else by sample number."""
    return _fallback(Domain.of(spark, tables_dir), period, as_of)


def payer_mix_all_practices(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                            as_of: date | str | None = None) -> DataFrame:
    """Payer mix of every practice of the period."""
    return payer.payer_mix(_fallback(Domain.of(spark, tables_dir), period, as_of))


def payer_mix(spark: SparkSession, tables_dir: str, practice: str | None = None,
              period: str = DEFAULT_PERIOD, as_of: date | str | None = None) -> DataFrame:
    """Payer mix of one practice: placed billing per class and its share.

    Without a practice, the practice with the most placed billing in the
    period is shown (ties by name).
    """
    rows = _fallback(Domain.of(spark, tables_dir), period, as_of)
    chosen = F.lit(practice) if practice is not None else payer.largest_practice(rows)
    return payer.payer_mix(rows.where(F.col("practice_name") == chosen)).select(
        "financial_class", "revenue", "percent")
