"""Reports over the report-input tables ``financial_summary``,
``territory_performance`` and ``account_kpis``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labledger.functions.money import dollars_text, round_half_even, safe_ratio
from labledger.functions.periods import Period
from labledger.operators.common import global_positions, top_k_per_group

FS_MONEY = ("total_revenue", "total_cogs", "total_expenses", "gross_profit", "net_profit")
KPI_COLUMNS = ("revenue_per_sample", "cost_of_sale", "billing_per_sample", "collection_rate")
SUM_TYPE = "decimal(25,2)"


def _zero(c: str, dtype: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast(dtype)).alias(c)


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast(SUM_TYPE))


def within(fs: DataFrame, p: Period) -> DataFrame:
    """Summary rows lying wholly inside the period (a quarter row never counts in a month)."""
    return fs.where((F.col("period_start") >= F.lit(p.start)) & (F.col("period_end") <= F.lit(p.end)))


def filter_financial_summary(fs: DataFrame, start=None, end=None, territory: str | None = None,
                             account_id: str | None = None) -> DataFrame:
    """Optional filters; NULL money shown as 0; newest ``period_start`` first."""
    rows = fs
    if start is not None:
        rows = rows.where(F.col("period_start") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("period_end") <= F.lit(end).cast("date"))
    if territory is not None:
        rows = rows.where(F.col("territory") == territory)
    if account_id is not None:
        rows = rows.where(F.col("account_id") == account_id)
    return rows.orderBy(F.col("period_start").desc_nulls_first()).select(
        "customer_id", "account_id", *[_zero(c, "decimal(15,2)") for c in FS_MONEY],
        "period_start", "period_end", "region", "territory")


def filter_territory_performance(tp: DataFrame, period_type: str = "monthly", start=None,
                                 end=None) -> DataFrame:
    """Rows of one period type (exact) within optional report dates; NULL money as 0."""
    rows = tp.where(F.col("period_type") == period_type)
    if start is not None:
        rows = rows.where(F.col("report_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("report_date") <= F.lit(end).cast("date"))
    return rows.orderBy(F.col("report_date").desc_nulls_first(), F.col("total_sales").desc_nulls_first()).select(
        "territory_name", _zero("total_sales", "decimal(15,2)"), "num_accounts",
        _zero("avg_revenue_per_account", "decimal(15,2)"), "report_date", "period_type")


def filter_account_kpis(k: DataFrame, territory: str | None = None, min_revenue=None,
                        max_revenue=None, sort_by: str = "revenue_per_sample",
                        sort_order: str = "desc") -> DataFrame:
    """KPI rows by territory and revenue-per-sample range, sorted by one KPI.

    An unknown sort key means ``revenue_per_sample``, an unknown direction
    ``desc``; NULLs sort first descending and last ascending; ties by
    ``account_id`` then ``report_date``.  KPIs show 0 for NULL after sorting.
    """
    rows = k
    if territory is not None:
        rows = rows.where(F.col("territory") == territory)
    if min_revenue is not None:
        rows = rows.where(F.col("revenue_per_sample") >= F.lit(min_revenue))
    if max_revenue is not None:
        rows = rows.where(F.col("revenue_per_sample") <= F.lit(max_revenue))
    key = sort_by if sort_by in KPI_COLUMNS else "revenue_per_sample"
    asc = str(sort_order).lower() == "asc"
    first = F.col(key).asc_nulls_last() if asc else F.col(key).desc_nulls_first()
    order = [first, F.col("account_id").asc_nulls_last(), F.col("report_date").asc_nulls_last()]
    ranked = global_positions(rows, order)
    return ranked.select(
        "position", "account_id", "account_name",
        _zero("revenue_per_sample", "decimal(15,2)"), _zero("cost_of_sale", "decimal(15,2)"),
        _zero("billing_per_sample", "decimal(15,2)"), _zero("collection_rate", "decimal(5,2)"),
        "territory", "report_date")


def territory_leaderboard(tp: DataFrame, p: Period) -> DataFrame:
    """Rows of any period type reported in the period, highest sales first (NULL first)."""
    rows = tp.where(F.col("report_date").between(F.lit(p.start), F.lit(p.end)))
    return rows.orderBy(F.col("total_sales").desc_nulls_first()).select(
        "territory_name", "total_sales", "num_accounts", "avg_revenue_per_account")


def overview_aggs() -> list[Column]:
    return [_sum0(c).alias(c) for c in FS_MONEY] + [
        F.count_distinct("account_id").cast("bigint").alias("num_accounts")]


def financial_overview(fs: DataFrame, p: Period) -> DataFrame:
    """One row of sums and distinct accounts over rows inside the period."""
    return within(fs, p).agg(*overview_aggs())


def ratio_columns() -> list[Column]:
    rev = F.col("total_revenue")
    return [
        (F.lit(100.0) * safe_ratio(F.col("gross_profit"), rev)).alias("gross_margin"),
        (F.lit(100.0) * safe_ratio(F.col("net_profit"), rev)).alias("net_margin"),
        safe_ratio(rev, F.col("num_accounts")).alias("revenue_per_account"),
        (F.lit(100.0) * safe_ratio(F.col("total_cogs"), rev)).alias("cogs_pct"),
    ]


def financial_ratios(fs: DataFrame, p: Period) -> DataFrame:
    """Gross and net margin, revenue per account and COGS share, unrounded."""
    return financial_overview(fs, p).select(*ratio_columns())


def monthly_revenue_trend(fs: DataFrame, p: Period) -> DataFrame:
    """Revenue and net profit per (year, month) of ``period_start``, labelled ``Jan``."""
    rows = within(fs, p)
    agg = rows.groupBy(F.year("period_start").alias("year"), F.month("period_start").alias("month")).agg(
        _sum0("total_revenue").alias("revenue"), _sum0("net_profit").alias("income"))
    label = F.date_format(F.make_date(F.col("year"), F.col("month"), F.lit(1)), "MMM")
    return agg.select(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                      label.alias("month_name"), "revenue", "income").orderBy("year", "month")


def financial_class_breakdown(fs: DataFrame, p: Period, keys: list[str]) -> DataFrame:
    """Accounts, revenue and unweighted mean collection % per group of ``keys``."""
    return within(fs, p).groupBy(*keys).agg(
        F.count_distinct("account_id").cast("bigint").alias("account_count"),
        _sum0("total_revenue").alias("total_revenue"),
        F.coalesce(F.avg(F.col("collection_pct").cast("double")), F.lit(0.0)).alias("avg_collection_pct"),
    )


def territory_profit_ranking(fs: DataFrame, p: Period) -> DataFrame:
    """Revenue, profit and accounts per territory, ranked by profit.

    One row per territory value after the aggregate, so the ranking window
    sees only those few rows.
    """
    agg = within(fs, p).groupBy("territory").agg(
        _sum0("total_revenue").alias("revenue"), _sum0("net_profit").alias("profit"),
        F.count_distinct("account_id").cast("bigint").alias("accounts"))
    name = F.when(F.col("territory").isNull() | (F.col("territory") == ""), F.lit("Unknown")).otherwise(
        F.col("territory"))
    w = Window.orderBy(F.col("profit").desc(), F.col("territory").asc_nulls_first())
    return agg.select("territory", name.alias("name"), "revenue", "profit", "accounts",
                      F.row_number().over(w).cast("int").alias("rank"))


def account_totals(fs: DataFrame) -> DataFrame:
    return fs.groupBy("account_id").agg(
        _sum0("total_revenue").alias("revenue"), _sum0("net_profit").alias("profit"),
        F.count(F.lit(1)).cast("bigint").alias("transactions"))


def top_accounts(fs: DataFrame, p: Period, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the highest summed net profit (a top-k, not a full sort)."""
    order = [F.col("profit").desc(), F.col("account_id").asc_nulls_last()]
    top = account_totals(within(fs, p)).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "account_id", "revenue", "profit", "transactions")


def performance_brief(fs: DataFrame, periods: DataFrame, top_n: int = 5) -> DataFrame:
    """Per period: overview figures, ratios, top territories and accounts, and
    formatted summary lines -- the facts behind a written performance summary.

    ``periods`` is ``(period, period_start, period_end)``, one row per token.
    Rows are tagged with every period they fall in (a broadcast range join
    against the small periods frame); top lists keep ``top_n`` entries per
    period with a partial limit before the shuffle.
    """
    tagged = fs.join(
        F.broadcast(periods),
        (fs["period_start"] >= periods["period_start"]) & (fs["period_end"] <= periods["period_end"]),
    ).drop(periods["period_start"]).drop(periods["period_end"])
    overview = tagged.groupBy("period").agg(*overview_aggs())
    overview = overview.select("*", *ratio_columns())

    terr = tagged.groupBy("period", "territory").agg(_sum0("net_profit").alias("profit"),
                                                     _sum0("total_revenue").alias("revenue"))
    terr_top = top_k_per_group(terr, ["period"], [F.col("profit").desc(), F.col("territory").asc_nulls_first()],
                               top_n, "_r")
    terr_list = terr_top.groupBy("period").agg(F.sort_array(F.collect_list(F.struct(
        F.col("_r").alias("rank"),
        F.coalesce(F.nullif(F.col("territory"), F.lit("")), F.lit("Unknown")).alias("name"),
        "revenue", "profit"))).alias("top_territories"))

    acct = tagged.groupBy("period", "account_id").agg(_sum0("net_profit").alias("profit"),
                                                      _sum0("total_revenue").alias("revenue"))
    acct_top = top_k_per_group(acct, ["period"], [F.col("profit").desc(), F.col("account_id").asc_nulls_last()],
                               top_n, "_r")
    acct_list = acct_top.groupBy("period").agg(F.sort_array(F.collect_list(F.struct(
        F.col("_r").alias("rank"), "account_id", "revenue", "profit"))).alias("top_accounts"))

    out = periods.select("period").join(overview, "period", "left").join(terr_list, "period", "left") \
        .join(acct_list, "period", "left")
    lines = F.array(
        F.concat(F.lit("Revenue: "), dollars_text(F.coalesce(F.col("total_revenue"), F.lit(0)))),
        F.concat(F.lit("Net profit: "), dollars_text(F.coalesce(F.col("net_profit"), F.lit(0)))),
        F.concat(F.lit("Gross margin: "), F.format_string("%.1f%%", round_half_even(
            F.coalesce(F.col("gross_margin"), F.lit(0.0)), 1))),
        F.concat(F.lit("Net margin: "), F.format_string("%.1f%%", round_half_even(
            F.coalesce(F.col("net_margin"), F.lit(0.0)), 1))),
        F.concat(F.lit("Accounts: "), F.coalesce(F.col("num_accounts"), F.lit(0)).cast("string")),
        F.concat(F.lit("Top territories: "), F.coalesce(F.array_join(F.transform(
            F.col("top_territories"), lambda t: F.concat(t["name"], F.lit(" ("), dollars_text(t["profit"]),
                                                         F.lit(")"))), ", "), F.lit(""))),
        F.concat(F.lit("Top accounts: "), F.coalesce(F.array_join(F.transform(
            F.col("top_accounts"), lambda a: F.concat(F.coalesce(a["account_id"], F.lit("?")), F.lit(" ("),
                                                      dollars_text(a["profit"]), F.lit(")"))), ", "),
            F.lit(""))),
    )
    return out.withColumn("summary_lines", lines)


def busiest_practice(fs: DataFrame, p: Period) -> Column:
    """The practice with the most summary rows in the period (ties by name), as a scalar subquery."""
    counts = within(fs, p).where(F.col("practice_name").isNotNull()).groupBy("practice_name").agg(
        F.count(F.lit(1)).alias("_rows"))
    return counts.orderBy(F.col("_rows").desc(), "practice_name").limit(1).select("practice_name").scalar()
