"""Practice profitability: expected revenue and allocated costs per practice.

Every frame here is keyed by ``period_start`` -- the first day of the report
period -- so one plan computes a single period or every month (or quarter)
of the history at once.  Notation: ``n`` is a practice's distinct sample
count, ``N`` its territory's billed-row count in the period (the divisor of
every allocation).  Any division by a divisor that is not positive gives 0.
Territories are joined NULL-safely: a NULL territory matches NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labledger.functions.dates import month_label
from labledger.functions.money import round_half_even, round_to_int, safe_ratio
from labledger.operators.costs import COGS, EXPENSE
from labledger.operators.rates import territory_collection_rate

P = "period_start"

# Revenue rate of a practice with no history when its territory has no rated practice.
DEFAULT_RATE = 0.9
# Flat rate of a practice without its own history in the account-health report.
NEW_ACCOUNT_RATE = 0.6

# Gram length of the collector name index (see match_collector).
GRAM = 4

SAMPLE_COLUMNS = ("client_account_number", "practice_name", "territory", "placement_date",
                  "initial_balance", "total_charges", "total_payments", "financial_class")


# What reports take from billing.
BILLED_COLUMNS = ("client_account_number", "placement_date", "initial_balance", "total_charges",
                  "total_payments", "financial_class")


# What the daily totals are sums of.
DAILY_COLUMNS = tuple(c for c in BILLED_COLUMNS if c != "financial_class")


def join_territory(left: DataFrame, right: DataFrame, how: str = "left",
                   with_period: bool = True) -> DataFrame:
    """Join on territory, NULL matching NULL (and on the period when asked).

    The right side's keys are renamed first, so frames derived from the same
    source join without ambiguity; the left side keeps its key columns.
    """
    r = right.withColumnRenamed("territory", "_r_territory")
    cond = F.col("territory").eqNullSafe(F.col("_r_territory"))
    if with_period:
        r = r.withColumnRenamed(P, "_r_period")
        cond = cond & (F.col(P) == F.col("_r_period"))
    out = left.join(r, cond, how).drop("_r_territory")
    return out.drop("_r_period") if with_period else out


def attribute_samples(sample_billing: DataFrame, account_data: DataFrame) -> DataFrame:
    """Billing rows with their practice and territory; unmapped samples drop out.

    Inner join ``client_account_number = account_number``, exact text.
    """
    sb = sample_billing.select(*[c for c in BILLED_COLUMNS if c in sample_billing.columns])
    ad = account_data.select(
        F.col("account_number").alias("client_account_number"), "practice_name", "territory"
    )
    return sb.join(ad, "client_account_number", "inner").select(
        *[c for c in SAMPLE_COLUMNS if c in (*sb.columns, "practice_name", "territory")])


def daily_activity(samples: DataFrame) -> DataFrame:
    """Attributed samples summed per (practice, territory, placement day).

    Every report reads billing only through this pre-aggregate: volumes and
    sample counts of any period, and monthly collections for rates, are sums
    of it.  Callers persist it because one report reads it in several
    branches; one row per practice, territory and day is far smaller than
    the samples.  Sums of NULL stay NULL so a group of only
    NULL amounts is told apart from 0 downstream.  Loaded billing has one row
    per sample and the mapping one row per sample number, so row counts are
    distinct sample counts.
    """
    return samples.groupBy(
        "practice_name", "territory", F.to_date(F.col("placement_date")).alias("day")
    ).agg(
        F.sum("initial_balance").alias("placed"),
        F.count(F.lit(1)).alias("samples"),
        F.sum("total_charges").alias("charges"),
        F.sum("total_payments").alias("payments"),
    )


def daily_in_period(daily: DataFrame, start, end) -> DataFrame:
    """Daily rows of ``[start, end]`` tagged with ``period_start``."""
    return daily.where(F.col("day").between(F.lit(start), F.lit(end))).withColumn(
        P, F.lit(start.replace(day=1)))


def daily_by_calendar_unit(daily: DataFrame, unit: str = "month") -> DataFrame:
    """Daily rows tagged with the first day of their month or quarter."""
    return daily.withColumn(P, F.trunc(F.col("day"), unit))


def volume_from_daily(tagged_daily: DataFrame) -> DataFrame:
    """``placed`` (NULL as 0) and ``sample_count`` per (period, practice, territory)."""
    return tagged_daily.groupBy(P, "practice_name", "territory").agg(
        F.coalesce(F.sum("placed"), F.lit(0).cast("decimal(25,2)")).cast("decimal(25,2)").alias("placed"),
        F.sum("samples").cast("bigint").alias("sample_count"),
    )


def counts_from_daily(tagged_daily: DataFrame) -> DataFrame:
    """Billed rows per (period, territory)."""
    return tagged_daily.groupBy(P, "territory").agg(F.sum("samples").cast("bigint").alias("total_samples"))


def in_period(samples: DataFrame, start, end) -> DataFrame:
    """Samples whose placement day lies in ``[start, end]``, tagged with ``period_start``."""
    day = F.to_date(F.col("placement_date"))
    return samples.where(day.between(F.lit(start), F.lit(end))).withColumn(
        P, F.lit(start.replace(day=1))
    )


def practice_volume(tagged: DataFrame, distinct_samples: bool = False) -> DataFrame:
    """``placed`` (NULL as 0) and ``sample_count`` per (period, practice, territory).

    Loaded billing has one row per sample and the mapping one row per sample
    number, so joined rows are distinct samples and a plain count (a partial
    aggregate before the shuffle) equals the distinct count.  Pass
    ``distinct_samples=True`` for input that may repeat a sample.
    """
    count = (F.count_distinct("client_account_number") if distinct_samples
             else F.count("client_account_number"))
    return tagged.groupBy(P, "practice_name", "territory").agg(
        F.coalesce(F.sum("initial_balance"), F.lit(0).cast("decimal(25,2)")).alias("placed"),
        count.cast("bigint").alias("sample_count"),
    )


def territory_sample_counts(tagged: DataFrame) -> DataFrame:
    """Billed rows per (period, territory): ``N``, not a distinct count."""
    return tagged.groupBy(P, "territory").agg(F.count(F.lit(1)).alias("total_samples"))


def territory_collector_costs(collectors: DataFrame, month_col: str = "june_amount") -> DataFrame:
    """Collector cost per territory (June's amount by default), repeated practices included."""
    return collectors.groupBy("territory").agg(
        F.coalesce(F.sum(month_col), F.lit(0).cast("decimal(25,2)")).alias("collector_cost")
    )


def cost_pools(cogs_expense: DataFrame, periods: DataFrame) -> DataFrame:
    """``(period_start, territory, cogs_pool, expense_pool)`` for each period's first month.

    Pools are matched on the month label (``June 2025``); a missing pool
    stays NULL, distinct from 0.
    """
    labels = periods.select(P).distinct().withColumn("_label", month_label(F.col(P)))
    joined = cogs_expense.join(labels, cogs_expense["month_year"] == labels["_label"])
    return joined.groupBy(P, "territory").agg(
        F.max(F.when(F.col("expense_type") == COGS, F.col("amount"))).alias("cogs_pool"),
        F.max(F.when(F.col("expense_type") == EXPENSE, F.col("amount"))).alias("expense_pool"),
    )


def cost_pools_for_month(cogs_expense: DataFrame, first_month) -> DataFrame:
    """:func:`cost_pools` of a single report period: a filter on its month label."""
    label = month_label(F.lit(first_month))
    return cogs_expense.where(F.col("month_year") == label).groupBy("territory").agg(
        F.max(F.when(F.col("expense_type") == COGS, F.col("amount"))).alias("cogs_pool"),
        F.max(F.when(F.col("expense_type") == EXPENSE, F.col("amount"))).alias("expense_pool"),
    ).select(F.lit(first_month).alias(P), "territory", "cogs_pool", "expense_pool")


def cost_pools_for_months(cogs_expense: DataFrame, months: list, period_start) -> DataFrame:
    """Pools summed over every month of a period (NULL where a territory has no
    row of that type in any of them), tagged with ``period_start``."""
    labels = [m.strftime("%B %Y") for m in months]
    return cogs_expense.where(F.col("month_year").isin(labels)).groupBy("territory").agg(
        F.sum(F.when(F.col("expense_type") == COGS, F.col("amount"))).alias("cogs_pool"),
        F.sum(F.when(F.col("expense_type") == EXPENSE, F.col("amount"))).alias("expense_pool"),
    ).select(F.lit(period_start).alias(P), "territory", "cogs_pool", "expense_pool")


def attach_cost_pools(pools: DataFrame, volume: DataFrame) -> DataFrame:
    """Pools of every territory present in the pools or in the volume rows."""
    terr = volume.select(F.col(P).alias("_v_period"), F.col("territory").alias("_v_territory")).distinct()
    cond = F.col("territory").eqNullSafe(F.col("_v_territory")) & (F.col(P) == F.col("_v_period"))
    joined = pools.withColumn("_in_pools", F.lit(True)).join(terr, cond, "full_outer")
    from_pools = F.col("_in_pools").isNotNull()
    return joined.select(
        F.when(from_pools, F.col(P)).otherwise(F.col("_v_period")).alias(P),
        F.when(from_pools, F.col("territory")).otherwise(F.col("_v_territory")).alias("territory"),
        "cogs_pool", "expense_pool",
    )


def _haystack_grams(text: Column) -> Column:
    """Every substring of length 1 to GRAM of ``text``, without repeats."""
    n = F.length(text)
    lengths = F.filter(F.sequence(F.lit(1), F.lit(GRAM)), lambda j: j <= n)
    grams = F.transform(
        lengths,
        lambda j: F.transform(F.sequence(F.lit(1), n - j + 1), lambda i: F.substring(text, i, j)),
    )
    return F.array_distinct(F.flatten(grams))


def _needle_grams(text: Column) -> Column:
    """The substrings of length ``min(GRAM, len)`` at every position of ``text``."""
    n = F.length(text)
    size = F.least(n, F.lit(GRAM))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), n - size + 1), lambda i: F.substring(text, i, size)))


def match_collector(practice_names: DataFrame, collectors: DataFrame,
                    month_col: str = "june_amount") -> DataFrame:
    """Each practice's collector row: the lowest ``id`` whose ``practice`` contains the name.

    Containment is literal and case-sensitive (``%`` and ``_`` are ordinary
    characters); territory is ignored.  Instead of comparing every name with
    every collector row, collector names are indexed by their substrings of
    up to ``GRAM`` characters.  Each practice name probes the index with its
    rarest gram (the one held by the fewest collector rows); a name with a
    gram no collector holds cannot match at all.  Candidates are then checked
    exactly, so the result equals the full comparison.  An empty name is
    contained in every row.  Output ``(practice_name, collector,
    collector_cost)``: ``Y`` when the row's collector is neither NULL nor
    empty, cost its amount of ``month_col`` (June by default; 0 without a
    match); a NULL name gets ``N`` and 0.
    """
    names = practice_names.select("practice_name").distinct()
    rows = collectors.where(F.col("practice").isNotNull()).select(
        "id", "practice", "collector", F.col(month_col).alias("june_amount")
    )
    index = rows.select("id", "practice", "collector", "june_amount",
                        F.explode(_haystack_grams(F.col("practice"))).alias("_gram"))
    freq = index.groupBy("_gram").agg(F.count(F.lit(1)).alias("_freq"))
    probes = names.where(F.length("practice_name") > 0).select(
        "practice_name", F.explode(_needle_grams(F.col("practice_name"))).alias("_gram")
    ).join(freq, "_gram", "left")
    rarest = probes.groupBy("practice_name").agg(
        F.min_by(F.col("_gram"), F.col("_freq")).alias("_gram"),
        F.count_if(F.col("_freq").isNull()).alias("_absent"),
    ).where(F.col("_absent") == 0).drop("_absent")
    cand = rarest.join(index, "_gram").where(F.instr(F.col("practice"), F.col("practice_name")) > 0)
    payload = F.struct("collector", "june_amount")
    found = cand.groupBy("practice_name").agg(F.min_by(payload, F.col("id")).alias("_m"))
    first_row = rows.select(F.min_by(payload, F.col("id"))).scalar()
    empty = names.where(F.col("practice_name") == "").select(
        "practice_name", first_row.alias("_m")).where(F.col("_m").isNotNull())
    found = found.unionByName(empty).withColumnRenamed("practice_name", "_f_name")
    joined = names.join(found, F.col("practice_name").eqNullSafe(F.col("_f_name")), "left")
    has = F.col("_m").isNotNull() & F.col("_m.collector").isNotNull() & (F.col("_m.collector") != "")
    return joined.select(
        "practice_name",
        F.when(has, F.lit("Y")).otherwise(F.lit("N")).alias("collector"),
        F.coalesce(F.col("_m.june_amount"), F.lit(0).cast("decimal(15,2)")).alias("collector_cost"),
    )


def profitability_rows(volume: DataFrame, rates: DataFrame, pools: DataFrame, counts: DataFrame,
                       collector_costs: DataFrame, collector_match: DataFrame) -> DataFrame:
    """Unrounded profitability per (period, practice, territory).

    ``rates`` has ``(practice_name, period_start, rate, periods_used)``.
    Revenue uses the practice's rate, else its territory's placed-weighted
    rate, else 0.9.  COGS and sales expense are the territory pools spread
    by ``n / N``; ``eps`` is the territory expense net of collector costs per
    billed row plus the practice's own collector cost per sample.
    """
    v = volume.join(rates, ["practice_name", P], "left")
    terr = territory_collection_rate(v, [P, "territory"])
    v = join_territory(v, terr)
    v = join_territory(v, pools)
    v = join_territory(v, counts)
    v = join_territory(v, collector_costs.withColumnRenamed("collector_cost", "_terr_collector_cost"),
                       with_period=False)
    m = collector_match.withColumnRenamed("practice_name", "_m_practice")
    v = v.join(m, F.col("practice_name").eqNullSafe(F.col("_m_practice")), "left").drop("_m_practice")

    n = F.col("sample_count")
    big_n = F.coalesce(F.col("total_samples"), F.lit(0))
    placed = F.col("placed").cast("double")
    own = F.col("rate")
    used_rate = F.coalesce(own, F.col("territory_rate"), F.lit(DEFAULT_RATE))
    revenue = placed * used_rate
    cogs = F.when(big_n > 0, F.coalesce(F.col("cogs_pool"), F.lit(0)).cast("double") / big_n * n) \
        .otherwise(F.lit(0.0))
    sales_expense = F.when(big_n > 0, F.coalesce(F.col("expense_pool"), F.lit(0)).cast("double")
                           / big_n * n).otherwise(F.lit(0.0))
    base = F.when(F.col("expense_pool").isNotNull() & (big_n > 0),
                  (F.col("expense_pool").cast("double")
                   - F.coalesce(F.col("_terr_collector_cost"), F.lit(0)).cast("double")) / big_n
                  ).otherwise(F.lit(0.0))
    flagged = F.coalesce(F.col("collector"), F.lit("N"))
    ccost = F.coalesce(F.col("collector_cost"), F.lit(0)).cast("double")
    own_eps = F.when((flagged == "Y") & (n > 0), ccost / n).otherwise(F.lit(0.0))
    return v.select(
        P, "practice_name", "territory", F.col("placed").alias("placed_amount"),
        placed.alias("placed"), n.alias("sample_count"),
        own.alias("rate"), used_rate.alias("used_rate"), revenue.alias("revenue"),
        F.when(own.isNotNull(), F.col("periods_used")).otherwise(F.lit(0)).cast("int")
        .alias("revenue_periods"),
        cogs.alias("cogs"), sales_expense.alias("sales_expense"), (base + own_eps).alias("eps"),
        flagged.alias("collector"), ccost.alias("collector_cost"),
    ).withColumns({
        "profit": F.col("revenue") - F.col("cogs"),
    }).withColumns({
        "net_income": F.col("profit") - F.col("sales_expense"),
    })


def present_profitability(rows: DataFrame, with_period: bool = False) -> DataFrame:
    """The report columns, amounts rounded half-even to cents."""
    n = F.col("sample_count")
    r2 = round_half_even
    cols = [
        F.col("practice_name").alias("practice"), "territory",
        r2(F.col("placed")).alias("placed"), r2(F.col("revenue")).alias("revenue"),
        r2(F.col("cogs")).alias("cogs"), r2(F.col("profit")).alias("profit"),
        r2(F.col("sales_expense")).alias("sales_expense"), r2(F.col("net_income")).alias("net_income"),
        F.when(F.col("sales_expense") > 0,
               round_to_int(F.lit(100.0) * F.col("net_income") / F.col("sales_expense")))
        .otherwise(F.lit(0)).cast("int").alias("ros"),
        round_to_int(F.lit(100.0) * F.col("used_rate")).alias("collection_pct"),
        F.col("revenue_periods").cast("int").alias("revenue_periods"),
        r2(safe_ratio(F.col("revenue"), n)).alias("rps"),
        r2(safe_ratio(F.col("placed"), n)).alias("bps"),
        r2(safe_ratio(F.col("profit"), n)).alias("gpps"),
        r2(F.col("eps")).alias("eps"),
        r2(safe_ratio(F.col("net_income"), n)).alias("nips"),
        "collector", r2(F.col("collector_cost")).alias("collector_cost"),
        n.cast("bigint").alias("sample_count"),
    ]
    if with_period:
        cols = [F.col(P)] + cols
    return rows.select(*cols)


def profitability_totals(rows: DataFrame, expense_pool_total: Column, collector_cost_total: Column) -> DataFrame:
    """The ``TOTAL`` row from unrounded rows of one period: sums, with ratios
    recomputed from the sums.  Exactly one row, even without data.

    ``eps`` = (all territories' Expense pools - all collectors' cost) / S,
    idle territories included; ``collector_cost`` is the mean over rows;
    ``collection_pct`` is weighted by placed over rows using their own rate.
    """
    own_placed = F.when(F.col("rate").isNotNull(), F.col("placed"))
    agg = rows.agg(
        F.sum("placed").alias("placed"), F.sum("revenue").alias("revenue"),
        F.sum("cogs").alias("cogs"), F.sum("profit").alias("profit"),
        F.sum("sales_expense").alias("sales_expense"), F.sum("sample_count").alias("s"),
        F.avg("collector_cost").alias("collector_cost"),
        F.sum(own_placed * F.col("rate")).alias("_w"), F.sum(own_placed).alias("_wp"),
    )
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0)).cast("double")

    s = F.coalesce(F.col("s"), F.lit(0)).cast("bigint")
    net = z("revenue") - z("cogs") - z("sales_expense")
    eps = safe_ratio(F.coalesce(expense_pool_total, F.lit(0)).cast("double")
                     - F.coalesce(collector_cost_total, F.lit(0)).cast("double"), s)
    r2 = round_half_even
    return agg.select(
        F.lit("TOTAL").alias("practice"),
        r2(z("placed")).alias("placed"), r2(z("revenue")).alias("revenue"),
        r2(z("cogs")).alias("cogs"), r2(z("profit")).alias("profit"),
        r2(z("sales_expense")).alias("sales_expense"), r2(net).alias("net_income"),
        F.when(z("sales_expense") > 0, round_to_int(F.lit(100.0) * net / z("sales_expense")))
        .otherwise(F.lit(0)).cast("int").alias("ros"),
        round_half_even(F.lit(100.0) * safe_ratio(F.col("_w"), F.col("_wp")), 1).alias("collection_pct"),
        r2(safe_ratio(z("revenue"), s)).alias("rps"), r2(safe_ratio(z("placed"), s)).alias("bps"),
        r2(safe_ratio(z("profit"), s)).alias("gpps"), r2(eps).alias("eps"),
        r2(safe_ratio(net, s)).alias("nips"), r2(z("collector_cost")).alias("collector_cost"),
        s.alias("sample_count"),
    )


def territory_rollup(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Unrounded practice rows summed per territory, ratios recomputed from the sums.

    ``net_income`` is revenue - cogs - sales_expense of the sums; per-sample
    figures divide by the summed sample count; ``ros`` by the summed sales
    expense.  Rounded half-even to cents on output.
    """
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("practices"),
        F.sum("placed").alias("placed"), F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"),
        F.sum("sales_expense").alias("sales_expense"), F.sum("sample_count").cast("bigint").alias("sample_count"),
    )
    net = F.col("revenue") - F.col("cogs") - F.col("sales_expense")
    s = F.col("sample_count")
    r2 = round_half_even
    return agg.select(
        *keys, "practices", r2(F.col("placed")).alias("placed"), r2(F.col("revenue")).alias("revenue"),
        r2(F.col("cogs")).alias("cogs"), r2(F.col("revenue") - F.col("cogs")).alias("profit"),
        r2(F.col("sales_expense")).alias("sales_expense"), r2(net).alias("net_income"),
        F.when(F.col("sales_expense") > 0, round_to_int(F.lit(100.0) * net / F.col("sales_expense")))
        .otherwise(F.lit(0)).cast("int").alias("ros"),
        r2(safe_ratio(F.col("revenue"), s)).alias("rps"), r2(safe_ratio(F.col("placed"), s)).alias("bps"),
        r2(safe_ratio(F.col("revenue") - F.col("cogs"), s)).alias("gpps"),
        r2(safe_ratio(net, s)).alias("nips"), "sample_count",
    )


def account_health_rows(volume: DataFrame, rates: DataFrame, pools: DataFrame, counts: DataFrame) -> DataFrame:
    """Per group: own rate else the flat 0.6 (a *new* account); net income
    after allocated COGS and sales expense."""
    v = volume.join(rates, ["practice_name", P], "left")
    v = join_territory(v, pools)
    v = join_territory(v, counts)
    n = F.col("sample_count")
    big_n = F.coalesce(F.col("total_samples"), F.lit(0))
    rate = F.coalesce(F.col("rate"), F.lit(NEW_ACCOUNT_RATE))
    revenue = F.col("placed").cast("double") * rate

    def alloc(pool: str) -> Column:
        return F.when(big_n > 0, F.coalesce(F.col(pool), F.lit(0)).cast("double") / big_n * n
                      ).otherwise(F.lit(0.0))

    net = revenue - alloc("cogs_pool") - alloc("expense_pool")
    return v.select(P, "practice_name", "territory", F.col("rate").isNull().alias("is_new"),
                    net.alias("net_income"), alloc("expense_pool").alias("sales_expense"))


def account_health_figures(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Counts of new, positive and non-positive groups and total net income and sales expense."""
    positive = round_half_even(F.col("net_income")) > 0
    aggs = [
        F.count_if(F.col("is_new")).cast("bigint").alias("new_accounts"),
        F.count(F.lit(1)).cast("bigint").alias("total_accounts"),
        F.count_if(positive).cast("bigint").alias("positive_accounts"),
        F.count_if(~positive).cast("bigint").alias("negative_accounts"),
        F.coalesce(F.sum("net_income"), F.lit(0.0)).alias("total_net_income"),
        F.coalesce(F.sum("sales_expense"), F.lit(0.0)).alias("total_sales_expense"),
    ]
    return rows.groupBy(*keys).agg(*aggs) if keys else rows.agg(*aggs)


def territory_sales_expense(pools: DataFrame, counts: DataFrame, practices: DataFrame) -> DataFrame:
    """Each territory with an Expense pool, its samples, practices (all time),
    cost per sample and expense per practice, then a ``TOTAL`` row."""
    e = pools.where(F.col("expense_pool").isNotNull()).select("territory", "expense_pool")
    j = e.join(counts.select("territory", "total_samples"), "territory", "left").join(
        practices, "territory", "left")
    rows = j.select(
        "territory", F.col("expense_pool").cast("double").alias("total_expenses"),
        F.coalesce(F.col("total_samples"), F.lit(0)).cast("bigint").alias("total_samples"),
        F.coalesce(F.col("num_practices"), F.lit(0)).cast("bigint").alias("num_practices"),
    )

    def ratios(df: DataFrame) -> DataFrame:
        return df.withColumns({
            "cost_per_sample": round_half_even(safe_ratio(F.col("total_expenses"), F.col("total_samples"))),
            "expense_per_practice": round_half_even(
                safe_ratio(F.col("total_expenses"), F.col("num_practices"))),
        })

    total = rows.agg(
        F.lit("TOTAL").alias("territory"),
        F.coalesce(F.sum("total_expenses"), F.lit(0.0)).alias("total_expenses"),
        F.coalesce(F.sum("total_samples"), F.lit(0)).cast("bigint").alias("total_samples"),
        F.coalesce(F.sum("num_practices"), F.lit(0)).cast("bigint").alias("num_practices"),
    )
    return ratios(rows).unionByName(ratios(total))
