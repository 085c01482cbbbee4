"""Loader jobs: raw extracts to loaded tables, with their checks and reports.

The ``run_*`` functions write the next version of a table, quarantine rejected
rows and return figures, as a scheduled load would.  A ``load_*`` job does the
same in ``target_dir`` (by default a new folder), logs the figures in
``load_log`` there, and returns the table as stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.operators import accounts, billing, costs, mapping, merge, updates
from labledger.operators.common import month_groups
from labledger.plans.domain import Domain
from labledger.session import output_folder
from labledger.sources import sinks
from labledger.sources import tables as t

COGS_KEY_ORDER = ["territory", "month_year", "expense_type"]


def log_load(spark: SparkSession, folder: str, load: str, figures: dict[str, int]) -> None:
    """Append a load's figures to ``load_log``, a row each."""
    rows = [(load, name, int(value)) for name, value in figures.items()]
    sinks.append_rows(spark.createDataFrame(rows, "load string, figure string, value bigint").coalesce(1),
                      os.path.join(folder, "load_log"))


def load_sample_billing(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """``sample_billing``: one typed row per billed sample, stored by placement month.

    Rows left out are in ``quarantine`` with their reason.
    """
    root = target_dir or output_folder(spark, "sample_billing")
    table = os.path.join(root, "sample_billing")
    report = run_billing_load(spark, tables_dir, table, os.path.join(root, "quarantine"))
    log_load(spark, root, "sample_billing", {"read": report["read"], "loaded": report["loaded"]} | report["dropped"])
    return sinks.read_current(spark, table).select(*billing.SAMPLE_BILLING_COLUMNS)


def split_rejects(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load outcome of every raw billing row: loaded or why not.

    Rejected rows are stored in ``quarantine``, and rows per outcome are logged.
    """
    root = target_dir or output_folder(spark, "billing-outcomes")
    raw = Domain.of(spark, tables_dir, use_stored=False).raw(t.BILLING_EXTRACT)
    outcomes = spark.read.parquet(sinks.replace_table(billing.billing_outcomes(raw), os.path.join(root, "outcomes")))
    rejected = outcomes.where(F.col("outcome") != billing.OUTCOME_LOADED).withColumnRenamed("outcome", "reason")
    sinks.append_rows(rejected, os.path.join(root, "quarantine"))
    log_load(spark, root, "billing_outcomes", {r[0]: r[1] for r in outcomes.groupBy("outcome").count().collect()})
    return outcomes


def billing_rejects_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw billing rows per extract file and load outcome."""
    return billing.outcomes_by_file(billing.billing_outcomes(Domain.of(spark, tables_dir, use_stored=False).raw(t.BILLING_EXTRACT)))


def run_billing_load(spark: SparkSession, tables_dir: str, target_dir: str, quarantine_dir: str) -> dict:
    """Write ``sample_billing`` partitioned by placement month and quarantine
    rejected rows with their reason; return rows read, loaded and dropped."""
    raw = Domain.of(spark, tables_dir, use_stored=False).raw(t.BILLING_EXTRACT)
    table = sinks.replace_table(month_groups(billing.load_sample_billing(raw), "placement_date"), target_dir, ["placement_month"])
    load = os.path.basename(sinks.unique_folder("", "load"))
    rejected = billing.billing_outcomes(raw).where(F.col("outcome") != billing.OUTCOME_LOADED)
    sinks.append_rows(rejected.select("source_file", "row_no", "client_account_number", F.col("outcome").alias("reason"),
                                      F.lit(load).alias("load_id")), quarantine_dir)
    stored = spark.read.parquet(quarantine_dir).where(F.col("load_id") == load)
    dropped = {r["reason"]: r["count"] for r in stored.groupBy("reason").count().collect()}
    loaded = spark.read.parquet(table).count()
    return {"read": loaded + sum(dropped.values()), "loaded": loaded, "dropped": dropped}


def load_account_data(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """``account_data``: one row per sample number with default collector fields."""
    root = target_dir or output_folder(spark, "account_data")
    table = os.path.join(root, "account_data")
    report = run_account_load(spark, tables_dir, table)
    log_load(spark, root, "account_data", {"rows": report["rows"]} | _territory_rows(report))
    return sinks.read_current(spark, table)


def _territory_rows(report: dict) -> dict[str, int]:
    return {f"territory {'(none)' if name is None else name}": rows for name, rows in report["per_territory"]}


def run_account_load(spark: SparkSession, tables_dir: str, target_dir: str) -> dict:
    """Write the next ``account_data`` version; report its row count and rows per territory."""
    d = Domain.of(spark, tables_dir, use_stored=False)
    stored = spark.read.parquet(sinks.replace_table(d.account_data, target_dir))
    per_territory = accounts.territory_distribution(stored).collect()
    return {"rows": stored.count(), "per_territory": [(r["territory"], r["accounts"]) for r in per_territory]}


def territory_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded account rows per territory, largest first."""
    return accounts.territory_distribution(Domain.of(spark, tables_dir, use_stored=False).account_data)


def load_practice_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``practice_samples`` upserted from the roster, last row per sample winning."""
    return Domain.of(spark, tables_dir, use_stored=False).practice_samples


def load_cogs_expense(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """``cogs_expense``: cost pools per territory, month and type."""
    root = target_dir or output_folder(spark, "cogs_expense")
    return _previewed(spark, root, "cogs_expense", run_cost_load(spark, tables_dir, os.path.join(root, "cogs_expense")))


def _previewed(spark: SparkSession, root: str, table: str, report: dict) -> DataFrame:
    """Log a load's row count, keep its preview beside the table, and return the table."""
    stored = spark.read.parquet(report["path"])
    log_load(spark, root, table, {"rows": report["preview"][0]["total_rows"] if report["preview"] else 0})
    schema = costs.load_preview(stored, stored.columns).schema
    sinks.replace_table(spark.createDataFrame(report["preview"], schema).coalesce(1), os.path.join(root, "preview"))
    return stored


def load_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The loaded cost pools' row count and first rows in key order."""
    return costs.load_preview(Domain.of(spark, tables_dir, use_stored=False).cogs_expense, COGS_KEY_ORDER, n)


def load_pl_consolidated(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """``pl_consolidated`` in long form; years that the workbook lacks stay as they are stored."""
    root = target_dir or output_folder(spark, "pl_consolidated")
    stored = _previewed(spark, root, "pl_consolidated", run_pl_load(spark, tables_dir, os.path.join(root, "pl_consolidated")))
    return stored.select("metric_type", "month_name", "year", "month_number", "amount")


def run_pl_load(spark: SparkSession, tables_dir: str, target_dir: str, preview_rows: int = 10) -> dict:
    """Next ``pl_consolidated`` version: the workbook's years replaced, other years kept.

    Returns the new version's folder and a preview of its first rows in key order.
    """
    path = sinks.replace_partitions(Domain.of(spark, tables_dir, use_stored=False).pl_consolidated, target_dir, "year")
    stored = spark.read.parquet(path)
    preview = costs.load_preview(stored, ["metric_type", "month_name", "year"], preview_rows).collect()
    return {"path": path, "preview": [r.asDict() for r in preview]}


def run_cost_load(spark: SparkSession, tables_dir: str, target_dir: str, preview_rows: int = 10) -> dict:
    """Next ``cogs_expense`` version (a full replacement) and a preview in key order."""
    path = sinks.replace_table(Domain.of(spark, tables_dir, use_stored=False).cogs_expense, target_dir)
    preview = costs.load_preview(spark.read.parquet(path), COGS_KEY_ORDER, preview_rows).collect()
    return {"path": path, "preview": [r.asDict() for r in preview]}


def run_collectors_load(spark: SparkSession, tables_dir: str, target_dir: str) -> dict:
    """Next ``collectors`` version; report its distinct collectors and rows per territory."""
    path = sinks.replace_table(Domain.of(spark, tables_dir, use_stored=False).collectors, target_dir)
    stored = spark.read.parquet(path)
    names = costs.distinct_collectors(stored).collect()
    per_territory = accounts.territory_distribution(stored).collect()
    return {"path": path, "collectors": [r["collector"] for r in names],
            "collector_count": names[0]["collector_count"] if names else 0,
            "per_territory": [(r["territory"], r["accounts"]) for r in per_territory]}


def run_practice_samples_load(spark: SparkSession, tables_dir: str, target_dir: str) -> str:
    """Upsert the roster into the current ``practice_samples`` version; write the next one."""
    d = Domain.of(spark, tables_dir, use_stored=False)
    current = sinks.read_current(spark, target_dir)
    return sinks.replace_table(accounts.load_practice_samples(d.raw(t.PRACTICE_ROSTER), current), target_dir)


def load_collectors(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """``collectors`` with load-order ids, zero-filled amounts and canonical names."""
    root = target_dir or output_folder(spark, "collectors")
    report = run_collectors_load(spark, tables_dir, os.path.join(root, "collectors"))
    log_load(spark, root, "collectors", {"collectors": report["collector_count"]} | _territory_rows(report))
    return spark.read.parquet(report["path"])


def distinct_collectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct collector names of the loaded collectors and their count."""
    return costs.distinct_collectors(Domain.of(spark, tables_dir, use_stored=False).collectors)


def canonicalize_practice_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector practice names rewritten by the alias list."""
    d = Domain.of(spark, tables_dir, use_stored=False)
    return costs.canonicalized_collector_names(d.raw(t.COLLECTOR_SHEET), d.raw(t.PRACTICE_ALIASES))


def _clean_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mapping.clean_mapping(Domain.of(spark, tables_dir, use_stored=False).raw(t.MAPPING_EXTRACT))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, missing values and role hints of every mapping extract column."""
    return mapping.profile_columns(Domain.of(spark, tables_dir, use_stored=False).raw(t.MAPPING_EXTRACT))


def existing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts of each mapping file already mapped by an earlier file."""
    return mapping.keys_seen_before(_clean_mapping(spark, tables_dir))


def load_account_mapping(spark: SparkSession, tables_dir: str, target_dir: str | None = None,
                         insert_only: bool = False) -> DataFrame:
    """``account_territory_mapping`` after merging every mapping file in order."""
    root = target_dir or output_folder(spark, "account_territory_mapping")
    table = os.path.join(root, "account_territory_mapping")
    report = run_mapping_load(spark, tables_dir, table, insert_only)
    missing = {f"missing {p['column_name']}": p["missing"] for p in report["profile"]}
    log_load(spark, root, "account_territory_mapping", {"rows": report["rows"], "known_keys": report["existing_keys"]} | missing)
    return sinks.read_current(spark, table)


def insert_new_mappings(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """``account_territory_mapping`` when files only add unseen accounts."""
    return load_account_mapping(spark, tables_dir, target_dir, insert_only=True)


def run_mapping_load(spark: SparkSession, tables_dir: str, target_dir: str, insert_only: bool = False) -> dict:
    """Profile the files, report accounts known already, and write the stored mapping with the files merged in.

    Known accounts take the files' rep, territory and region, or keep their own
    with ``insert_only``; accounts that no file holds stay as they are.
    """
    d = Domain.of(spark, tables_dir, use_stored=False)
    raw = d.raw(t.MAPPING_EXTRACT)
    profile = mapping.profile_columns(raw).collect()
    clean = mapping.clean_mapping(raw)
    table = mapping.insert_new_mappings(clean) if insert_only else mapping.merge_mapping_files(clean)
    known, current = mapping.keys_seen_before(clean).select("account_number"), sinks.read_current(spark, target_dir)
    if current is not None:
        known = known.unionAll(merge.existing_keys(current, table, "account_number").select("account_number"))
        table = (merge.insert_new_only(current, table, "account_number", F.col("updated_at")) if insert_only else
                 merge.upsert(current, table, ["account_number"], F.col("updated_at"), mapping.UPDATED_COLUMNS))
    known = known.distinct().count()
    path = sinks.replace_table(table, target_dir)
    return {"profile": [r.asDict() for r in profile], "existing_keys": known,
            "rows": spark.read.parquet(path).count()}


def run_collector_requests(spark: SparkSession, tables_dir: str, account_data_dir: str,
                           rejects_dir: str) -> dict:
    """Apply flag and cost requests to the current ``account_data`` version (the
    loaded extract when there is none yet): write the next version, append
    rejected requests with their reason, and report requests that matched nothing."""
    d = Domain.of(spark, tables_dir, use_stored=False)
    current = sinks.read_current(spark, account_data_dir)
    current = d.account_data if current is None else current
    requests = d.raw(t.COLLECTOR_REQUESTS)
    flags = updates.set_collector_flag(current, requests)
    cost = updates.update_collector_cost(flags.snapshot, requests)
    path = sinks.replace_table(cost.snapshot, account_data_dir)
    rejected = flags.rejected.unionByName(cost.rejected)
    sinks.append_rows(rejected, rejects_dir)
    return {"path": path, "rejected": rejected.count(),
            "flags_not_found": [r["practice_name"] for r in flags.not_found.collect()],
            "costs_not_found": [(r["practice_name"], r["territory"]) for r in cost.not_found.collect()]}


def write_loaded_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the next version of every loaded table under ``out_dir``; return their folders."""
    d = Domain.of(spark, tables_dir, use_stored=False)
    paths = {}
    for name, df, parts in (
        ("sample_billing", month_groups(d.sample_billing, "placement_date"), ["placement_month"]),
        ("account_data", d.account_data, None),
        ("practice_samples", d.practice_samples, None),
        ("cogs_expense", d.cogs_expense, None),
        ("pl_consolidated", d.pl_consolidated, ["year"]),
        ("collectors", d.collectors, None),
    ):
        paths[name] = sinks.replace_table(df, os.path.join(out_dir, name), parts)
    return paths


def store_update(spark: SparkSession, tables_dir: str, update, name: str, target_dir: str | None = None) -> DataFrame:
    """Apply collector requests to ``account_data`` by ``update`` and return the next snapshot as stored.

    Invalid requests are kept in ``rejected`` with their reason, and valid ones that match
    no row in ``not_found``.
    """
    root = target_dir or output_folder(spark, name)
    d = Domain.of(spark, tables_dir)
    current = sinks.read_current(spark, os.path.join(root, "account_data"))
    result = update(d.account_data if current is None else current, d.raw(t.COLLECTOR_REQUESTS))
    snapshot = sinks.replace_table(result.snapshot, os.path.join(root, "account_data"))
    reports = {n: spark.read.parquet(sinks.replace_table(df, os.path.join(root, n)))
               for n, df in (("rejected", result.rejected), ("not_found", result.not_found))}
    log_load(spark, root, name, {n: df.count() for n, df in reports.items()})
    return spark.read.parquet(snapshot)


def update_collector_cost(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """The next account_data after cost requests by practice and territory."""
    return store_update(spark, tables_dir, updates.update_collector_cost, "collector_cost", target_dir)


def practice_collector_cost(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """The next account_data after cost requests that apply to a whole practice."""
    return store_update(spark, tables_dir, updates.set_practice_cost, "practice_cost", target_dir)


def set_collector_flag(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """The next account_data after collector flag requests."""
    return store_update(spark, tables_dir, updates.set_collector_flag, "collector_flag", target_dir)
