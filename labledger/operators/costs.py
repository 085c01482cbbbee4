"""Cost pools, company P&L and collectors: wide workbooks to long tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.functions.money import COST, MONEY, nan_to_null, to_money
from labledger.functions.text import strip_ws
from labledger.operators.common import keep_last, load_order, load_order_ids

# Territory columns of the monthly cost workbook, one pool amount each.
COST_TERRITORIES = ("Northgate", "Riverbend", "Coastline", "Highland", "Sunvale", "Westbrook")

# Month columns of the P&L workbook with their month numbers.
PL_MONTHS = (("January", 1), ("February", 2), ("March", 3), ("April", 4), ("May", 5), ("June", 6))

# Metric names of the consolidated P&L.
REVENUE = "Revenue"
COGS = "COGS"
EXPENSE = "Expense"
NET_OPERATING_INCOME = "Net Operating Income"
PLACED = "Placed"
NET_INCOME = "Net Income"

# Month columns of the collector workbook and their loaded names.
COLLECTOR_MONTHS = (("March", "march_amount"), ("April", "april_amount"),
                    ("May", "may_amount"), ("June", "june_amount"))
COLLECTORS_COLUMNS = ("id", "territory", "practice", "collector",
                      "march_amount", "april_amount", "may_amount", "june_amount")


def _melt(df: DataFrame, ids: list[str], value_cols: list[str], var: str, val: str) -> DataFrame:
    """Unpivot ``value_cols`` to ``(var, val)`` rows; NULL and NaN cells give no row."""
    casted = df.select(*ids, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in value_cols])
    long = casted.unpivot(ids, value_cols, var, val)
    return long.where(F.col(val).isNotNull())


def unpivot_costs(cost_sheet: DataFrame, territories: tuple[str, ...] = COST_TERRITORIES) -> DataFrame:
    """Cost rows ``(territory, month_year, expense_type, amount)`` before de-duplication.

    A label like ``March 2025 COGS`` is split on white space: fewer than
    three tokens skip the row, extra tokens are ignored.
    """
    tokens = F.split(strip_ws(F.col("label")), r"\s+")
    labelled = cost_sheet.select(
        "source_file", "row_no", tokens.alias("_t"), *[F.col(c) for c in territories]
    ).where(F.size("_t") >= 3)
    labelled = labelled.select(
        "source_file", "row_no",
        F.concat_ws(" ", F.col("_t")[0], F.col("_t")[1]).alias("month_year"),
        F.col("_t")[2].alias("expense_type"),
        *territories,
    )
    return _melt(labelled, ["source_file", "row_no", "month_year", "expense_type"],
                 list(territories), "territory", "amount")


def load_cogs_expense(cost_sheet: DataFrame, territories: tuple[str, ...] = COST_TERRITORIES) -> DataFrame:
    """The ``cogs_expense`` table: the last row per (territory, month, type) wins."""
    rows = unpivot_costs(cost_sheet, territories)
    kept = keep_last(rows, ["territory", "month_year", "expense_type"], load_order(rows), ["amount"])
    return kept.select("territory", "month_year", "expense_type",
                       F.col("amount").try_cast(COST).alias("amount"))


def unpivot_pl(pl_sheet: DataFrame) -> DataFrame:
    """P&L workbook rows to ``(metric_type, month_name, year, month_number, amount)``.

    Metric names lose surrounding white space; empty cells give no row.
    """
    months = [m for m, _ in PL_MONTHS]
    base = pl_sheet.select(
        "source_file", "row_no", strip_ws(F.col("label")).alias("metric_type"),
        F.col("sheet_year").cast("int").alias("year"), *[F.col(m) for m in months],
    ).where(F.col("metric_type").isNotNull())
    long = _melt(base, ["source_file", "row_no", "metric_type", "year"], months, "month_name", "amount")
    number = F.create_map(*[x for m, n in PL_MONTHS for x in (F.lit(m), F.lit(n))])
    return long.withColumn("month_number", number[F.col("month_name")])


def load_pl_consolidated(pl_sheet: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The next ``pl_consolidated``: each loaded year replaces that year's rows.

    The last row per (metric, month, year) in load order wins; other years of
    ``existing`` stay; signs are kept.
    """
    rows = unpivot_pl(pl_sheet)
    kept = keep_last(rows, ["metric_type", "month_name", "year"], load_order(rows),
                     ["month_number", "amount"])
    loaded = kept.select("metric_type", "month_name", "year",
                         F.col("month_number").cast("int").alias("month_number"),
                         F.col("amount").try_cast(MONEY).alias("amount"))
    if existing is None:
        return loaded
    years = loaded.select("year").distinct()
    return existing.join(years, "year", "left_anti").select(*loaded.columns).unionByName(loaded)


def canonical_aliases(aliases: DataFrame) -> DataFrame:
    """One canonical name per alias: the smallest when an alias has several."""
    return aliases.groupBy("alias_name").agg(F.min("canonical_name").alias("canonical_name"))


def canonicalize_names(df: DataFrame, name_col: str, aliases: DataFrame) -> DataFrame:
    """Replace ``name_col`` by its canonical name where it equals an alias exactly.

    Adds ``renamed``: whether the name matched an alias.  The rewrite is
    applied once (a canonical name that is itself an alias stays).
    """
    canon = canonical_aliases(aliases)
    joined = df.join(canon, df[name_col] == canon["alias_name"], "left")
    return joined.withColumn("renamed", F.col("alias_name").isNotNull()).withColumn(
        name_col, F.coalesce(F.col("canonical_name"), F.col(name_col))
    ).drop("alias_name", "canonical_name")


def load_collectors(collector_sheet: DataFrame, aliases: DataFrame) -> DataFrame:
    """The ``collectors`` table: load-order ids, zero-filled amounts, canonical names.

    Only amounts are filled; a blank or NULL collector stays as it is.
    Repeated practices keep all their rows.
    """
    base = collector_sheet.select(
        "source_file", "row_no",
        F.col("Territory").alias("territory"), F.col("Practice").alias("practice"),
        F.col("Collector").alias("collector"),
        *[F.coalesce(to_money(F.col(src), MONEY), F.lit(0).cast(MONEY)).alias(dst)
          for src, dst in COLLECTOR_MONTHS],
    )
    numbered = load_order_ids(base)
    renamed = canonicalize_names(numbered, "practice", aliases)
    return renamed.select(*COLLECTORS_COLUMNS)


def canonicalized_collector_names(collector_sheet: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(id, practice, renamed)`` for every collector row."""
    base = collector_sheet.select("source_file", "row_no", F.col("Practice").alias("practice"))
    return canonicalize_names(load_order_ids(base), "practice", aliases).select(
        "id", "practice", "renamed"
    )


def distinct_collectors(collectors: DataFrame) -> DataFrame:
    """Every distinct collector value (NULL and empty included) and the count of non-NULL ones."""
    values = collectors.select("collector").distinct()
    count = collectors.select(F.count_distinct("collector")).scalar()
    return values.select("collector", count.cast("bigint").alias("collector_count")).orderBy(
        F.col("collector").asc_nulls_first()
    )


def load_preview(table: DataFrame, order_cols: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in key order, numbered, with the table's row count.

    A top-``n`` sort (no full sort of the table); the row count is a scalar
    subquery.
    """
    from pyspark.sql import Window

    total = table.select(F.count(F.lit(1))).scalar()
    first = table.orderBy(*[F.col(c).asc() for c in order_cols]).limit(n)
    w = Window.orderBy(*[F.col(c).asc() for c in order_cols])
    return first.select(F.row_number().over(w).cast("int").alias("position"), *table.columns,
                        total.cast("bigint").alias("total_rows"))
