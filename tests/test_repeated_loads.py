"""Loads that follow earlier ones, finished or killed, and small hand-worked results."""

from __future__ import annotations

import os
import tempfile

from labledger.operators.accounts import approx_territory_practice_counts
from labledger.operators.merge import insert_new_only
from labledger.operators.payer import payer_mix
from labledger.plans import loads
from labledger.plans.domain import LOADED_DIR_SETTING
from labledger.sources import sinks

MAPPING = "source_file string, row_no bigint, acct_no string, rep string, terr string, rgn string, comments string"


def test_killed_write_does_not_block_the_next(spark):
    root = tempfile.mkdtemp(prefix="labledger-killed-")
    table = spark.range(3)
    sinks.replace_table(table, root)
    os.makedirs(os.path.join(root, "version=2"))  # begun, never completed
    assert sinks.replace_table(table, root).endswith("version=3")
    assert sinks.versions(spark, root) == [1, 3]


def test_loads_read_the_extracts_whatever_is_stored(spark, data_root):
    loaded = tempfile.mkdtemp(prefix="labledger-loaded-")
    loads.write_loaded_tables(spark, os.path.join(data_root, "sf0.001"), loaded)
    new = os.path.join(data_root, "odd")
    expected = loads.load_cogs_expense(spark, new).count()
    spark.conf.set(LOADED_DIR_SETTING, loaded)
    try:
        path = loads.run_cost_load(spark, new, os.path.join(loaded, "cogs_expense"))["path"]
        assert spark.read.parquet(path).count() == expected
    finally:
        spark.conf.unset(LOADED_DIR_SETTING)


def test_second_mapping_file_keeps_and_updates_accounts(spark, raw):
    target = tempfile.mkdtemp(prefix="labledger-mapping-")

    def load(rows, **options):
        raw.write("mapping_extract", rows, MAPPING)
        report = loads.run_mapping_load(spark, raw.dir, target, **options)
        stored = sinks.read_current(spark, target)
        return report, sorted((r["account_number"], r["territory_name"]) for r in stored.collect())

    load([("m_2025-01-31.csv", 1, "A1", "Kim", "North", "R1", None), ("m_2025-01-31.csv", 2, "A2", "Lee", "South", "R1", None)])
    second = [("m_2025-02-28.csv", 1, "A2", "Lee", "West", "R1", None), ("m_2025-02-28.csv", 2, "A3", "Kim", "East", "R1", None)]
    report, rows = load(second)
    assert report["existing_keys"] == 1
    assert rows == [("A1", "North"), ("A2", "West"), ("A3", "East")]
    _, rows = load([("m_2025-03-31.csv", 1, "A3", "Kim", "North", "R1", None),
                    ("m_2025-03-31.csv", 2, "A4", "Kim", "North", "R1", None)], insert_only=True)
    assert rows == [("A1", "North"), ("A2", "West"), ("A3", "East"), ("A4", "North")]


def test_a_repeated_new_key_is_inserted_once(spark):
    columns = "account_number string, territory string"
    target = spark.createDataFrame([("A1", "North")], columns)
    source = spark.createDataFrame([("A1", "West", 1), ("A3", "East", 2), ("A3", "West", 4), ("A3", "East", 3)],
                                   columns + ", row_no int")
    merged = insert_new_only(target, source, "account_number", source["row_no"]).collect()
    assert sorted(map(tuple, merged)) == [("A1", "North"), ("A3", "West")]  # the last row wins


def test_payer_mix_of_a_negative_total(spark):
    rows = spark.createDataFrame([("P", "Commercial", -30), ("P", "Medicare", -10), ("Q", "Self", 5), ("Q", "Medicare", -5)],
                                 "practice_name string, financial_class string, initial_balance int")
    rows = rows.withColumn("initial_balance", rows.initial_balance.cast("decimal(15,2)"))
    got = {(r["practice_name"], r["financial_class"]): r["percent"] for r in payer_mix(rows).collect()}
    assert got == {("P", "Commercial"): 75.0, ("P", "Medicare"): 25.0, ("Q", "Self"): 0.0, ("Q", "Medicare"): 0.0}


def test_practice_estimates(spark):
    rows = spark.range(47_000).selectExpr("'Large' AS territory", "concat('p', id) AS practice_name")
    rows = rows.unionAll(spark.range(99).selectExpr("'Small'", "concat('p', id)")).unionAll(
        spark.range(5).selectExpr("'Unnamed'", "CAST(NULL AS string)"))
    results = [{r["territory"]: r["est_practices"] for r in approx_territory_practice_counts(rows.repartition(n)).collect()}
               for n in (1, 7)]
    assert results[0] == results[1]
    assert results[0]["Small"] == 99 and results[0]["Unnamed"] == 0
    assert abs(results[0]["Large"] - 47_000) < 0.05 * 47_000
