"""Sample-to-practice mappings: ``account_data`` and ``practice_samples``.

An account number identifies one sample; the customer is the practice.
Both tables are as large as the billing fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.functions.money import COLLECTOR_COST
from labledger.functions.text import is_blank
from labledger.operators.common import keep_first, load_order
from labledger.operators.merge import upsert

ACCOUNT_DATA_COLUMNS = ("account_number", "practice_name", "sales_rep", "territory",
                        "collector", "collector_cost")
PRACTICE_SAMPLES_COLUMNS = ("sample_number", "practice_name", "sales_rep", "territory")

# Collector fields every loaded account starts with.
DEFAULT_COLLECTOR = "N"
DEFAULT_COLLECTOR_COST = "0.00"


def add_default_columns(df: DataFrame) -> DataFrame:
    """``collector = 'N'`` and ``collector_cost = 0.00`` where absent."""
    defaults = {}
    if "collector" not in df.columns:
        defaults["collector"] = F.lit(DEFAULT_COLLECTOR)
    if "collector_cost" not in df.columns:
        defaults["collector_cost"] = F.lit(DEFAULT_COLLECTOR_COST).cast(COLLECTOR_COST)
    return df.withColumns(defaults) if defaults else df


def keep_first_rows(extract: DataFrame) -> DataFrame:
    """Non-blank account numbers, first row per number in load order (values as given)."""
    kept = extract.where(~is_blank(F.col("account_number")))
    cols = [c for c in extract.columns if c not in ("account_number", "source_file", "row_no")]
    return keep_first(kept, ["account_number"], load_order(kept), cols)


def load_territories(extract: DataFrame) -> DataFrame:
    """``account_number``, ``practice_name`` and ``territory`` of :func:`load_account_data`."""
    return keep_first_rows(extract.select("source_file", "row_no", "account_number", "practice_name", "territory"))


def load_account_data(extract: DataFrame) -> DataFrame:
    """One row per account number: the first row in load order.

    Rows with a NULL, empty or white-space account number are dropped; keys
    compare exactly (a padded number is another key) and values are kept as
    given.
    """
    cols = extract.select("source_file", "row_no", "account_number", "practice_name", "sales_rep", "territory")
    return add_default_columns(keep_first_rows(cols)).select(*ACCOUNT_DATA_COLUMNS)


def load_practice_samples(roster: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert the roster on ``sample_number``; the last row in load order wins.

    Rows with a NULL sample number are rejected.  Loading the same rows
    again leaves the table unchanged.
    """
    rows = roster.where(F.col("sample_number").isNotNull()).select(
        "sample_number", "practice_name", "sales_rep", "territory", "source_file", "row_no"
    )
    order = load_order(rows)
    rows = rows.withColumn("_order", order).drop("source_file", "row_no")
    merged = upsert(existing, rows, ["sample_number"], F.col("_order"))
    return merged.select(*PRACTICE_SAMPLES_COLUMNS)


def territory_distribution(account_data: DataFrame) -> DataFrame:
    """Account rows per territory value (NULL is a group), largest first."""
    return account_data.groupBy("territory").agg(F.count(F.lit(1)).alias("accounts")).orderBy(
        F.col("accounts").desc(), F.col("territory").asc_nulls_first()
    )


def territory_practice_counts(account_data: DataFrame) -> DataFrame:
    """Distinct non-NULL practice names per territory, over all time."""
    return account_data.groupBy("territory").agg(
        F.count_distinct("practice_name").alias("num_practices")
    )


def approx_territory_practice_counts(account_data: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct practices per territory, for dashboards over huge mappings.

    One theta sketch of ``2 ** log_size`` hashes per territory, merged map-side in
    one pass.  It counts exactly until it is full and stays within about 1% after.
    """
    sketch = F.theta_sketch_agg("practice_name", log_size)
    return account_data.groupBy("territory").agg(
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double").alias("est_practices"))
