"""Jobs of a session share loaded frames only while the tables folder is unchanged."""

from __future__ import annotations

import os
import shutil
import tempfile

from labledger.plans import profitability
from labledger.plans.domain import Domain
from tests.conftest import billing_row


def test_changed_folder_gives_fresh_results(spark, data_root):
    folder = tempfile.mkdtemp(prefix="labledger-domain-")
    src = os.path.join(data_root, "sf0.001")
    for name in ("billing_extract", "account_extract", "cost_sheet", "collector_sheet", "practice_aliases"):
        path, dest = os.path.join(src, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet")
        (shutil.copytree if os.path.isdir(path) else shutil.copy)(path, dest)
    first = Domain.of(spark, folder)
    assert Domain.of(spark, folder) is first
    before = profitability.monthly_collections(spark, folder).count()
    assert before > 0
    # Replace the account mapping with an empty one: nothing is attributed any more.
    accounts = os.path.join(folder, "account_extract.parquet")
    empty = spark.read.parquet(accounts).limit(0)
    other = os.path.join(folder, "account_extract_empty.parquet")
    empty.write.parquet(other)
    os.rename(accounts, os.path.join(folder, "account_extract_old.parquet"))
    os.rename(other, accounts)
    assert Domain.of(spark, folder) is not first
    assert profitability.monthly_collections(spark, folder).count() == 0


def test_only_the_last_folders_stay_cached(spark, raw):
    def cached():
        return spark.sparkContext._jsc.getPersistentRDDs().size()

    raw.billing([billing_row("s1", "2025-06-03", 100, 200, 50)])
    raw.accounts([("a.xlsx", 1, "Elm", "s1", None, "Northgate")])
    raw.costs([])
    raw.collectors([])
    raw.aliases([])
    held = []
    for _ in range(10):
        folder = tempfile.mkdtemp(prefix="labledger-domain-")
        for name in os.listdir(raw.dir):
            os.symlink(os.path.join(raw.dir, name), os.path.join(folder, name))
        assert profitability.practice_profitability(spark, folder).count() == 1
        held.append(cached())
    assert len(Domain._shared) == 2
    assert held[-1] <= held[2]
