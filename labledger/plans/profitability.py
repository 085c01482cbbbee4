"""Profitability jobs: attribution, volumes, rates, allocations and reports.

Period parameters are tokens (``june_2025``, ``q2_2025``, ``ytd``, ``month``)
resolved against ``as_of`` (default 2025-06-30).  A period's cost pools and
rate anchor are those of its first month.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.functions.money import percent_text
from labledger.functions.periods import Period, months_before, resolve_calendar
from labledger.operators import accounts
from labledger.operators import profitability as prof
from labledger.operators import rates
from labledger.plans.domain import Domain

P = prof.P
DEFAULT_PERIOD = "june_2025"


def _period(period: str, as_of) -> Period:
    return resolve_calendar(period, as_of)


def _tagged(d: Domain, p: Period, territory: str = "all") -> DataFrame:
    attributed = prof.attribute_samples(d.billing_between(p.start, p.end), d.account_data)
    tagged = prof.in_period(attributed, p.start, p.end)
    if territory != "all":
        tagged = tagged.where(F.col("territory") == territory)
    return tagged


def _daily(d: Domain, p: Period, territory: str = "all") -> DataFrame:
    tagged = prof.daily_in_period(d.daily_for(p.first_month, p.end), p.start, p.end)
    if territory != "all":
        tagged = tagged.where(F.col("territory") == territory)
    return tagged


def _monthly(d: Domain) -> DataFrame:
    return rates.monthly_collections_from_daily(d.daily)


def _rates_for(d: Domain, p: Period) -> DataFrame:
    """Rates of the practices billed in the months that a rate of this period can reach."""
    monthly = rates.monthly_collections_from_daily(d.daily_for(p.first_month, p.end))
    return rates.collection_rate(monthly, p.first_month).withColumn(P, F.lit(p.first_month))


COLLECTOR_MONTHS = {"march": "march_amount", "april": "april_amount", "may": "may_amount",
                    "june": "june_amount"}


def _collector_column(month: str) -> str:
    if month.lower() not in COLLECTOR_MONTHS:
        raise ValueError(f"collector costs exist for {sorted(COLLECTOR_MONTHS)}, not {month!r}")
    return COLLECTOR_MONTHS[month.lower()]


def _months_of(p: Period) -> list[date]:
    months, m = [], p.first_month
    while m <= p.end:
        months.append(m)
        m = date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return months


class _PeriodReport:
    """The shared frames of one report period (or of every month/quarter).

    Everything is derived from the persisted daily pre-aggregate, so the
    billing extract is loaded once per report.  A single period is charged
    with the pools of its first month (``cost_months="first"``) or of all
    its months (``"all"``); collector costs are those of ``collector_month``.
    """

    def __init__(self, d: Domain, tagged_daily: DataFrame, rate_frame: DataFrame, period: Period | None = None,
                 cost_months: str = "first", collector_month: str = "june"):
        self.d = d
        self.month_col = _collector_column(collector_month)
        # Several branches read both; they are far smaller than the daily totals.
        self.volume = d.persist(prof.volume_from_daily(tagged_daily))
        self.counts = prof.counts_from_daily(tagged_daily)
        if period is None:
            self.pools = prof.cost_pools(d.cogs_expense, self.volume)
        elif cost_months == "first":
            self.pools = prof.cost_pools_for_month(d.cogs_expense, period.first_month)
        elif cost_months == "all":
            self.pools = prof.cost_pools_for_months(d.cogs_expense, _months_of(period), period.first_month)
        else:
            raise ValueError(f"cost_months is 'first' or 'all', not {cost_months!r}")
        self.rates = d.persist(rate_frame)
        self.collector_costs = prof.territory_collector_costs(d.collectors, self.month_col)
        self.match = prof.match_collector(self.volume.select("practice_name"), d.collectors, self.month_col)

    @cached_property
    def rows(self) -> DataFrame:
        """Unrounded rows, one per practice and territory (and period).

        Persisted: the live table reads them twice (practice rows and the
        TOTAL row), and they are small.
        """
        return self.d.persist(prof.profitability_rows(self.volume, self.rates, self.pools, self.counts,
                                                     self.collector_costs, self.match))


def _report_for(d: Domain, p: Period, cost_months: str = "first", collector_month: str = "june") -> _PeriodReport:
    return d.memo(("period", p.start, p.end, cost_months, collector_month.lower()),
                  lambda: _PeriodReport(d, _daily(d, p), _rates_for(d, p), p, cost_months, collector_month))


def _single(d: Domain, period: str, as_of, cost_months: str = "first",
            collector_month: str = "june") -> tuple[Period, _PeriodReport]:
    p = _period(period, as_of)
    return p, _report_for(d, p, cost_months, collector_month)


def period_rows(d: Domain, period: str, as_of, account_data: DataFrame | None = None) -> DataFrame:
    """Unrounded report rows of a period, as if ``account_data`` were the account table."""
    if account_data is None:
        return _single(d, period, as_of)[1].rows
    p = _period(period, as_of)
    billed = d.billing_between(months_before(p.first_month, rates.MAX_LAG), p.end)
    daily = d.persist(prof.daily_activity(prof.attribute_samples(billed, account_data)))
    practice_rates = rates.collection_rate(rates.monthly_collections_from_daily(daily), p.first_month)
    return _PeriodReport(d, prof.daily_in_period(daily, p.start, p.end),
                         practice_rates.withColumn(P, F.lit(p.first_month)), p).rows


def attribute_samples(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                      territory: str = "all", as_of: date | str | None = None) -> DataFrame:
    """Billed samples placed in the period with their practice and territory."""
    d = Domain.of(spark, tables_dir)
    return _tagged(d, _period(period, as_of), territory).select(*prof.SAMPLE_COLUMNS)


def practice_volume(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                    territory: str = "all", as_of: date | str | None = None) -> DataFrame:
    """Placed billing and distinct samples per practice and territory."""
    d = Domain.of(spark, tables_dir)
    v = prof.volume_from_daily(_daily(d, _period(period, as_of), territory))
    return v.select("practice_name", "territory", "placed", "sample_count")


def territory_practice_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct practices per territory over the whole account mapping."""
    return accounts.territory_practice_counts(Domain.of(spark, tables_dir).account_data)


def approx_territory_practice_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct practices per territory."""
    return accounts.approx_territory_practice_counts(Domain.of(spark, tables_dir).account_data)


def territory_sample_counts(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                            as_of: date | str | None = None) -> DataFrame:
    """Billed samples per territory in the period (all territories)."""
    d = Domain.of(spark, tables_dir)
    return prof.counts_from_daily(_daily(d, _period(period, as_of))).select("territory", "total_samples")


def territory_collector_costs(spark: SparkSession, tables_dir: str, month: str = "june") -> DataFrame:
    """Collector cost per territory for one month of the workbook (March to June; June by default)."""
    months = {"march": "march_amount", "april": "april_amount", "may": "may_amount", "june": "june_amount"}
    if month.lower() not in months:
        raise ValueError(f"collector costs exist for {sorted(months)}, not {month!r}")
    return prof.territory_collector_costs(Domain.of(spark, tables_dir).collectors, months[month.lower()])


def monthly_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges and payments per practice and placement month, all history."""
    return _monthly(Domain.of(spark, tables_dir))


def collection_rate(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                    as_of: date | str | None = None) -> DataFrame:
    """Each practice's collection rate anchored at the period's first month."""
    d = Domain.of(spark, tables_dir)
    p = _period(period, as_of)
    return rates.collection_rate(_monthly(d), p.first_month)


def collection_rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every practice's rate for every month of the history."""
    return rates.collection_rate_history(_monthly(Domain.of(spark, tables_dir)))


def territory_collection_rate(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                              as_of: date | str | None = None) -> DataFrame:
    """Placed-weighted rate per territory over practices with their own rate."""
    d = Domain.of(spark, tables_dir)
    p, r = _single(d, period, as_of)
    v = r.volume.join(r.rates, ["practice_name", P], "left")
    return rates.territory_collection_rate(v, [P, "territory"]).select(
        "territory", F.col("territory_rate").alias("rate"))


def estimate_revenue(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                     as_of: date | str | None = None) -> DataFrame:
    """Expected revenue per practice: placed x (own, territory or 0.9 rate)."""
    d = Domain.of(spark, tables_dir)
    _, r = _single(d, period, as_of)
    return r.rows.select(
        "practice_name", "territory", F.col("placed_amount").alias("placed"), "used_rate", "revenue",
        F.rint(F.lit(100.0) * F.col("used_rate")).cast("int").alias("collection_pct"),
        "revenue_periods")


def attach_cost_pools(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                      as_of: date | str | None = None) -> DataFrame:
    """COGS and Expense pools of the period's first month per territory."""
    d = Domain.of(spark, tables_dir)
    p = _period(period, as_of)
    pools = prof.cost_pools_for_month(d.cogs_expense, p.first_month)
    volume = prof.volume_from_daily(_daily(d, p))
    return prof.attach_cost_pools(pools, volume).select("territory", "cogs_pool", "expense_pool")


def match_collector(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                    as_of: date | str | None = None) -> DataFrame:
    """Collector flag and June cost of each practice of the period."""
    d = Domain.of(spark, tables_dir)
    volume = prof.volume_from_daily(_daily(d, _period(period, as_of)))
    return prof.match_collector(volume.select("practice_name"), d.collectors)


def allocate_cogs(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                  as_of: date | str | None = None) -> DataFrame:
    """Territory COGS spread over practices by sample count."""
    _, r = _single(Domain.of(spark, tables_dir), period, as_of)
    return r.rows.select("practice_name", "territory", "cogs")


def allocate_sales_expense(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                           as_of: date | str | None = None) -> DataFrame:
    """Territory Expense spread over practices by sample count."""
    _, r = _single(Domain.of(spark, tables_dir), period, as_of)
    return r.rows.select("practice_name", "territory", "sales_expense")


def expense_per_sample(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                       as_of: date | str | None = None) -> DataFrame:
    """Expense per sample net of territory collector costs plus own collector cost."""
    _, r = _single(Domain.of(spark, tables_dir), period, as_of)
    return r.rows.select("practice_name", "territory", "eps")


def practice_profitability(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                           as_of: date | str | None = None, cost_months: str = "first",
                           collector_month: str = "june") -> DataFrame:
    """The practice profitability report of one period.

    ``cost_months="all"`` charges a quarter or year to date with the pools of
    all its months instead of its first; ``collector_month`` picks the
    collector amounts (March to June).
    """
    _, r = _single(Domain.of(spark, tables_dir), period, as_of, cost_months, collector_month)
    return prof.present_profitability(r.rows)


def territory_profitability(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                            as_of: date | str | None = None) -> DataFrame:
    """Practice profitability rolled up per territory, ratios recomputed from the sums."""
    _, r = _single(Domain.of(spark, tables_dir), period, as_of)
    return prof.territory_rollup(r.rows, ["territory"])


def _totals(d: Domain, p: Period, r: _PeriodReport) -> DataFrame:
    pools_total = r.pools.select(F.sum("expense_pool")).scalar()
    collectors_total = d.collectors.select(F.sum(r.month_col)).scalar()
    return prof.profitability_totals(r.rows, pools_total, collectors_total)


def profitability_totals(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                         as_of: date | str | None = None, cost_months: str = "first",
                         collector_month: str = "june") -> DataFrame:
    """The TOTAL row of the practice profitability report."""
    d = Domain.of(spark, tables_dir)
    p, r = _single(d, period, as_of, cost_months, collector_month)
    return _totals(d, p, r)


def account_table_live(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                       as_of: date | str | None = None, cost_months: str = "first",
                       collector_month: str = "june") -> DataFrame:
    """Practice rows followed by their TOTAL row, collection percentages as text."""
    d = Domain.of(spark, tables_dir)
    p, r = _single(d, period, as_of, cost_months, collector_month)
    rows = prof.present_profitability(r.rows).withColumn(
        "collection_pct", percent_text(F.col("collection_pct"), 0)).withColumn("_block", F.lit(0))
    total = _totals(d, p, r).select(
        "practice", F.lit("").alias("territory"), "placed", "revenue", "cogs", "profit",
        "sales_expense", "net_income", "ros", percent_text(F.col("collection_pct"), 1)
        .alias("collection_pct"), F.lit(None).cast("int").alias("revenue_periods"), "rps", "bps",
        "gpps", "eps", "nips", F.lit("").alias("collector"), "collector_cost", "sample_count",
        F.lit(1).alias("_block"))
    return rows.unionByName(total).orderBy("_block", "practice", "territory").drop("_block")


def _health_rows(d: Domain, p: Period) -> DataFrame:
    r = _report_for(d, p)
    return prof.account_health_rows(r.volume, r.rates, r.pools, r.counts)


def account_health(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                   territory: str = "all", as_of: date | str | None = None) -> DataFrame:
    """New, profitable and unprofitable practice counts with totals."""
    d = Domain.of(spark, tables_dir)
    rows = _health_rows(d, _period(period, as_of))
    if territory != "all":
        rows = rows.where(F.col("territory") == territory)
    return prof.account_health_figures(rows, [])


def account_health_by_territory(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                                as_of: date | str | None = None) -> DataFrame:
    """Account health of every territory and of all territories, in one job."""
    d = Domain.of(spark, tables_dir)
    rows = _health_rows(d, _period(period, as_of))
    per = prof.account_health_figures(rows, ["territory"])
    total = prof.account_health_figures(rows, []).select(F.lit("all").alias("territory"), "*")
    return per.unionByName(total)


def territory_sales_expense(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                            as_of: date | str | None = None) -> DataFrame:
    """Expense pools per territory with samples, practices and unit costs, plus TOTAL."""
    d = Domain.of(spark, tables_dir)
    p = _period(period, as_of)
    pools = prof.cost_pools_for_month(d.cogs_expense, p.first_month)
    counts = prof.counts_from_daily(_daily(d, p))
    practices = accounts.territory_practice_counts(d.account_data)
    return prof.territory_sales_expense(pools, counts, practices)


def _by_unit(spark: SparkSession, tables_dir: str, unit: str) -> DataFrame:
    d = Domain.of(spark, tables_dir)
    r = d.memo(("unit", unit), lambda: _PeriodReport(
        d, prof.daily_by_calendar_unit(d.daily, unit), rates.collection_rates_by_month(_monthly(d))))
    return prof.present_profitability(r.rows, with_period=True)


def profitability_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practice profitability for every month of the billing history, in one job."""
    return _by_unit(spark, tables_dir, "month")


def quarterly_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practice profitability for every calendar quarter of the billing history."""
    return _by_unit(spark, tables_dir, "quarter")
