"""Loader runs: tables are written as new versions, rejected rows are quarantined
with their reason, and the reported counts add up."""

from __future__ import annotations

import os
import tempfile

from labledger.plans import loads
from labledger.sources import sinks


def test_billing_load_writes_table_and_quarantine(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="labledger-load-")
    report = loads.run_billing_load(spark, tables_dir, os.path.join(out, "sample_billing"),
                                    os.path.join(out, "rejects"))
    stored = sinks.read_current(spark, os.path.join(out, "sample_billing"))
    assert stored.count() == report["loaded"] == loads.load_sample_billing(spark, tables_dir).count()
    assert "placement_month" in stored.columns
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.count() == sum(report["dropped"].values())
    assert report["read"] == report["loaded"] + sum(report["dropped"].values())
    assert set(report["dropped"]) <= {"superseded", "no_placement_date", "no_service_date"}


def test_reloads_write_new_versions(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="labledger-load-")
    first = loads.run_pl_load(spark, tables_dir, os.path.join(out, "pl"))["path"]
    second = loads.run_pl_load(spark, tables_dir, os.path.join(out, "pl"))["path"]
    assert first != second
    a, b = spark.read.parquet(first), spark.read.parquet(second)
    assert a.count() == b.count() and a.exceptAll(b.select(*a.columns)).count() == 0
    accounts = loads.run_account_load(spark, tables_dir, os.path.join(out, "account_data"))
    assert accounts["rows"] == sum(n for _, n in accounts["per_territory"])
    mapping = loads.run_mapping_load(spark, tables_dir, os.path.join(out, "mapping"))
    assert {p["column_name"] for p in mapping["profile"]} >= {"acct_no", "rep", "terr", "rgn"}
    assert mapping["rows"] == loads.load_account_mapping(spark, tables_dir).count()


def test_cost_collector_and_roster_runs(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="labledger-load-")
    cost = loads.run_cost_load(spark, tables_dir, os.path.join(out, "cogs_expense"))
    assert [p["position"] for p in cost["preview"]] == list(range(1, len(cost["preview"]) + 1))
    coll = loads.run_collectors_load(spark, tables_dir, os.path.join(out, "collectors"))
    assert coll["collector_count"] == len([c for c in coll["collectors"] if c is not None])
    pl = loads.run_pl_load(spark, tables_dir, os.path.join(out, "pl"))
    assert pl["preview"] and pl["preview"][0]["total_rows"] == spark.read.parquet(pl["path"]).count()
    first = loads.run_practice_samples_load(spark, tables_dir, os.path.join(out, "practice_samples"))
    again = loads.run_practice_samples_load(spark, tables_dir, os.path.join(out, "practice_samples"))
    a, b = spark.read.parquet(first), spark.read.parquet(again)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_collector_request_run(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="labledger-req-")
    report = loads.run_collector_requests(spark, tables_dir, os.path.join(out, "account_data"),
                                          os.path.join(out, "rejects"))
    assert spark.read.parquet(os.path.join(out, "rejects")).count() == report["rejected"] > 0
    snapshot = spark.read.parquet(report["path"])
    assert snapshot.count() == loads.load_account_data(spark, tables_dir).count()


def _log(spark, folder):
    return {(r["load"], r["figure"]): r["value"] for r in spark.read.parquet(os.path.join(folder, "load_log")).collect()}


def test_load_jobs_store_their_table_and_log_figures(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")

    def run(job):
        folder = tempfile.mkdtemp(prefix="labledger-job-")
        table = job(spark, tables_dir, folder)
        assert table.inputFiles() and all(folder in f for f in table.inputFiles())
        return folder, table.count(), _log(spark, folder)

    folder, rows, log = run(loads.load_sample_billing)
    rejects = spark.read.parquet(os.path.join(folder, "quarantine"))
    assert log["sample_billing", "loaded"] == rows
    assert log["sample_billing", "read"] == rows + rejects.where("reason IS NOT NULL").count()
    folder, rows, log = run(loads.split_rejects)
    assert sum(log.values()) == rows
    assert spark.read.parquet(os.path.join(folder, "quarantine")).count() == rows - log["billing_outcomes", "loaded"]
    _, rows, log = run(loads.load_account_data)
    assert log["account_data", "rows"] == rows == sum(v for (_, name), v in log.items() if name.startswith("territory"))
    for job, name in ((loads.load_cogs_expense, "cogs_expense"), (loads.load_pl_consolidated, "pl_consolidated")):
        folder, rows, log = run(job)
        assert log[name, "rows"] == rows
        assert spark.read.parquet(os.path.join(folder, "preview", "version=1")).count() == min(rows, 10)
    assert run(loads.load_collectors)[2]["collectors", "collectors"] >= 1
    for job in (loads.load_account_mapping, loads.insert_new_mappings):
        _, rows, log = run(job)
        assert log["account_territory_mapping", "rows"] == rows and log["account_territory_mapping", "known_keys"] > 0
    for job in (loads.update_collector_cost, loads.practice_collector_cost, loads.set_collector_flag):
        folder, _, log = run(job)
        rejected = spark.read.parquet(os.path.join(folder, "rejected", "version=1"))
        assert rejected.where("reason IS NULL").count() == 0
        assert sorted(log.values()) == sorted([rejected.count(), spark.read.parquet(
            os.path.join(folder, "not_found", "version=1")).count()])
