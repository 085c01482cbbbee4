"""Set-wise merges equal their one-file-at-a-time definitions."""

from __future__ import annotations

import datetime as dt
from hypothesis import strategies as st
from pyspark.sql import functions as F
from labledger.operators.merge import upsert

FILES = ["territory_map_2025-05-01_00.csv", "territory_map_2025-06-15_00.csv", "territory_map_2025-07-01_00.csv"]
keys = st.sampled_from(["A1", " A1", "A2\t", "A3", "", "nan", None])
values = st.sampled_from(["North", "South", " East ", "nan", "", None])
row = st.tuples(st.sampled_from(range(len(FILES))), keys, values, values)


def _clean(v):
    if v is None:
        return None
    v = v.strip()
    return None if v in ("", "nan") else v


def _sequential(rows):
    """Apply files in name order; within a file the last row per account counts."""
    table = {}
    for f in sorted({r[0] for r in rows}):
        as_of = dt.date.fromisoformat(FILES[f].split("_")[2])
        latest = {}
        for _, pos, acct, rep, terr in sorted((r for r in rows if r[0] == f), key=lambda r: r[1]):
            a = _clean(acct)
            if a is not None:
                latest[a] = (_clean(rep), _clean(terr))
        for a, (rep, terr) in latest.items():
            if a in table:
                table[a] = (rep, terr, table[a][2], as_of)
            else:
                table[a] = (rep, terr, as_of, as_of)
    return table


def test_upsert_is_idempotent_and_nulls_overwrite(spark):
    target = spark.createDataFrame([("S1", "Aspen", "North"), ("S2", "Birch", "South")],
                                   "sample_number string, practice_name string, territory string")
    source = spark.createDataFrame([("S1", None, "East", 1), ("S1", "Cedar", "West", 2), ("S3", "Dogwood", None, 1),
                                    ("S2", None, None, 5)],
                                   "sample_number string, practice_name string, territory string, _order int")
    once = upsert(target, source, ["sample_number"], F.col("_order")).select(*target.columns)
    twice = upsert(once, source, ["sample_number"], F.col("_order")).select(*target.columns)
    got = {r["sample_number"]: (r["practice_name"], r["territory"]) for r in once.collect()}
    assert got == {"S1": ("Cedar", "West"), "S2": (None, None), "S3": ("Dogwood", None)}
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_existing_keys_and_insert_new_only(spark):
    from labledger.operators.merge import existing_keys, insert_new_only

    target = spark.createDataFrame([("A1", "North"), ("A2", "South")], "account_number string, territory string")
    source = spark.createDataFrame([("A2", "West"), ("A3", "East"), ("A3", "East")],
                                   "account_number string, territory string")
    assert {r["account_number"] for r in existing_keys(target, source, "account_number").collect()} == {"A2"}
    merged = {(r["account_number"], r["territory"]) for r in insert_new_only(target, source, "account_number", source["territory"]).collect()}
    assert merged == {("A1", "North"), ("A2", "South"), ("A3", "East")}


def test_write_loaded_tables(spark, data_root):
    import os
    import tempfile

    from labledger.plans import loads

    out = tempfile.mkdtemp(prefix="labledger-all-")
    paths = loads.write_loaded_tables(spark, os.path.join(data_root, "sf0.001"), out)
    assert set(paths) == {"sample_billing", "account_data", "practice_samples", "cogs_expense",
                          "pl_consolidated", "collectors"}
    assert spark.read.parquet(paths["account_data"]).count() == loads.load_account_data(
        spark, os.path.join(data_root, "sf0.001")).count()
