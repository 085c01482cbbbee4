"""Loading the billing extract into ``sample_billing``.

The extract holds one row per billed sample line, in monthly files that
also carry late rows placed months earlier; a sample can be billed again in
a later file.  Loading:

1. normalizes headers and conforms the 25 columns (an absent one is NULL);
2. turns ``NaN`` money and NULL, blank or ``NaT`` dates into NULL and parses
   dates strictly;
3. keeps one row per ``client_account_number``: the latest placement date,
   a dated row over an undated one, the later row in load order on ties;
4. drops the kept row if it lacks a placement or service date (an older row
   never takes its place), and defaults a missing billed date to 1900-01-01.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labledger.functions.dates import iso_date_sql, placement_timestamp_sql
from labledger.functions.money import MONEY, money_sql
from labledger.operators.common import normalize_headers, split_join

KEY = "client_account_number"

# Columns of sample_billing, in table order, by kind.
SAMPLE_BILLING_COLUMNS = (
    "account_number", "billed_date", "billing_provider_name", "billing_provider_npi_number",
    "client_account_number", "current_balance", "facility", "financial_class",
    "initial_balance", "insurance_cob_sequence", "insurance_group_number", "insurance_name",
    "medical_record_number", "payer_name_primary", "payer_name_secondary", "place_of_service",
    "placement_date", "service_date_from", "service_date_thru", "subscriber_id",
    "total_adjustments", "total_charges", "total_payments", "total_payments_by_insurance",
    "total_payments_by_patient",
)
MONEY_COLUMNS = (
    "current_balance", "initial_balance", "total_adjustments", "total_charges",
    "total_payments", "total_payments_by_insurance", "total_payments_by_patient",
)
DATE_COLUMNS = ("billed_date", "service_date_from", "service_date_thru")
TIMESTAMP_COLUMN = "placement_date"
REQUIRED_DATES = ("placement_date", "service_date_from", "service_date_thru")
DEFAULT_BILLED_DATE = "1900-01-01"

OUTCOME_LOADED = "loaded"
OUTCOME_SUPERSEDED = "superseded"
OUTCOME_NO_PLACEMENT = "no_placement_date"
OUTCOME_NO_SERVICE = "no_service_date"


def clean_billing_rows(extract: DataFrame) -> DataFrame:
    """Typed, conformed billing rows with their load position.

    Output: the 25 table columns plus ``source_file`` and ``row_no``.  The
    conversions are SQL expressions in a single projection (narrow, fused
    into the scan): ``NaN`` money is NULL, dates parse only in their exact
    layouts (``NaT``, blank and impossible dates are NULL).
    """
    df = normalize_headers(extract)
    present = set(df.columns)
    if TIMESTAMP_COLUMN not in present:
        raise ValueError("billing extract has no placement_date column")
    exprs = []
    for c in SAMPLE_BILLING_COLUMNS:
        if c not in present:
            kind = MONEY if c in MONEY_COLUMNS else "DATE" if c in DATE_COLUMNS else "STRING"
            exprs.append(f"CAST(NULL AS {kind}) AS `{c}`")
        elif c in MONEY_COLUMNS:
            exprs.append(f"{money_sql(c, MONEY)} AS `{c}`")
        elif c in DATE_COLUMNS:
            exprs.append(f"{iso_date_sql(c)} AS `{c}`")
        elif c == TIMESTAMP_COLUMN:
            exprs.append(f"{placement_timestamp_sql(c)} AS `{c}`")
        else:
            exprs.append(f"CAST(`{c}` AS STRING) AS `{c}`")
    return df.selectExpr(*exprs, "source_file", "row_no")


def winner_order(df: DataFrame | None = None) -> Column:
    """Order that picks a sample's row: dated first, latest date, latest load position."""
    return F.struct(
        F.col(TIMESTAMP_COLUMN).isNotNull().alias("dated"),
        F.col(TIMESTAMP_COLUMN).alias("placed"),
        F.col("source_file").alias("file"),
        F.col("row_no").alias("row"),
    )


def has_required_dates() -> Column:
    cond = None
    for c in REQUIRED_DATES:
        e = F.col(c).isNotNull()
        cond = e if cond is None else cond & e
    return cond


def finish_sample_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows lacking required dates; default the billed date; ``columns`` or all in table order."""
    billed = F.coalesce(F.col("billed_date"), F.lit(DEFAULT_BILLED_DATE).cast("date")).alias("billed_date")
    return df.where(has_required_dates()).select(
        *[billed if c == "billed_date" else c for c in columns or SAMPLE_BILLING_COLUMNS])


def pick_sample_rows(clean: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per sample (the winner), before the required-date check.

    It has all columns, or only ``columns`` and the required dates: the fewer, the less is shuffled.

    One aggregation with a partial maximum: duplicates of a sample are
    reduced map-side before the shuffle on the sample number.
    """
    wanted = {*columns, *REQUIRED_DATES} if columns else {*SAMPLE_BILLING_COLUMNS, "source_file", "row_no"}
    payload = [c for c in (*SAMPLE_BILLING_COLUMNS, "source_file", "row_no") if c != KEY and c in wanted]
    ordered = {TIMESTAMP_COLUMN: "placed", "source_file": "file", "row_no": "row"}  # shuffled once, as part of the order
    rest = [F.col(c) for c in payload if c not in ordered]
    best = F.max(F.struct(winner_order().alias("_order"), *rest)).alias("_w")
    return clean.groupBy(KEY).agg(best).select(
        F.col(KEY), *[F.col(f"_w._order.{ordered[c]}" if c in ordered else f"_w.{c}").alias(c) for c in payload]
    )


def sample_billing_schema() -> str:
    """DDL schema of ``sample_billing``."""
    types = []
    for c in SAMPLE_BILLING_COLUMNS:
        if c in MONEY_COLUMNS:
            types.append(f"{c} {MONEY}")
        elif c in DATE_COLUMNS:
            types.append(f"{c} date")
        elif c == TIMESTAMP_COLUMN:
            types.append(f"{c} timestamp_ntz")
        else:
            types.append(f"{c} string")
    return ", ".join(types)


def load_sample_billing(extract: DataFrame, placed_from: date | None = None,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """The ``sample_billing`` table from a raw billing extract.

    With ``placed_from``, only samples placed on that day or later.  A sample takes the
    row with its latest placement date, so rows placed before that day are left out
    before any shuffle.  With ``columns``, the table has only these.
    """
    rows = clean_billing_rows(extract)
    if placed_from:
        rows = rows.where(F.col(TIMESTAMP_COLUMN) >= F.lit(placed_from))
    return finish_sample_rows(pick_sample_rows(rows, columns), columns)


def billing_outcomes(extract: DataFrame) -> DataFrame:
    """Load outcome of every distinct raw row ``(source_file, row_no)``.

    ``loaded`` for the row kept for its sample, ``superseded`` when another
    row of the sample was chosen, and for a chosen row that is dropped
    ``no_placement_date`` or ``no_service_date``.  Exact copies count once.

    The best order per sample is a partial aggregate (small shuffle); the
    rows are then shuffled once by sample and, because copies share their
    sample, de-duplicated within that same partitioning.  Rows without a sample
    number are one sample; as there can be many, several tasks share them.
    """
    clean = clean_billing_rows(extract)
    sample = F.struct(F.col(KEY).isNull().alias("n"), F.coalesce(F.col(KEY), F.lit("")).alias("k"))
    rows = clean.withColumn("_order", winner_order()).withColumn("_sample", sample)
    best = rows.groupBy(F.col("_sample").alias("_b_sample")).agg(F.max("_order").alias("_best"))
    joined = split_join(rows, best, ["_sample"], ["_b_sample"], F.struct("source_file", "row_no"), "inner",
                        F.col("_sample.n"), F.col("_b_sample.n")).dropDuplicates(
        ["_sample", "_part", "source_file", "row_no"])
    outcome = (
        F.when(F.col("_order") != F.col("_best"), F.lit(OUTCOME_SUPERSEDED))
        .when(F.col(TIMESTAMP_COLUMN).isNull(), F.lit(OUTCOME_NO_PLACEMENT))
        .when(F.col("service_date_from").isNull() | F.col("service_date_thru").isNull(),
              F.lit(OUTCOME_NO_SERVICE))
        .otherwise(F.lit(OUTCOME_LOADED))
    )
    return joined.select("source_file", "row_no", KEY, outcome.alias("outcome"))


def split_rejects(extract: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(loaded, rejected, counts)``: rows kept, rows not kept with a reason, counts per outcome."""
    outcomes = billing_outcomes(extract)
    rejected = outcomes.where(F.col("outcome") != OUTCOME_LOADED)
    counts = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
    return load_sample_billing(extract), rejected, counts


def outcomes_by_file(outcomes: DataFrame) -> DataFrame:
    """Rows per (extract file, outcome) -- a bad monthly file stands out by its
    share of rejected rows.  One row per file and outcome present."""
    return outcomes.groupBy("source_file", "outcome").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
