"""Loaded tables derived from a folder of raw extracts.

The raw tables are what the loaders receive; the loaded tables
(``sample_billing``, ``account_data`` ...) are computed from them by the
loader operators, lazily, so a report is one plan from the raw scans to its
result and Catalyst prunes every column the report does not need.

When the session sets ``labledger.loaded.dir`` to a folder written by
``plans.loads.write_loaded_tables``, the loaded tables are read from there
instead (their newest versions), and period jobs read only the
``placement_month`` partitions of ``sample_billing`` they need.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.functions.periods import months_before
from labledger.operators import accounts, billing, costs
from labledger.operators import profitability as prof
from labledger.operators.rates import MAX_LAG
from labledger.plans.daily_totals import read_daily_totals
from labledger.sources import sinks
from labledger.sources import tables as t


def _folder_signature(spark: SparkSession, tables_dir: str) -> tuple:
    """Names, sizes and modification times of the folder's entries (one listing call)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(tables_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return tuple(sorted((st.getPath().getName(), st.getLen(), st.getModificationTime())
                        for st in fs.listStatus(path)))


LOADED_DIR_SETTING = "labledger.loaded.dir"
KEPT_FOLDERS = 2  # tables folders whose frames stay cached: the current one and the one before


class Domain:
    """Lazy loaded tables over one tables folder."""

    _shared: dict = {}

    def __init__(self, spark: SparkSession, tables_dir: str, loaded_dir: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.loaded_dir = loaded_dir
        self._memo: dict = {}
        self._persisted: list[DataFrame] = []

    def stored(self, name: str) -> DataFrame | None:
        """The stored loaded table, when a loaded folder is set.

        Tables loaded together are read as of their last common commit, others in
        their newest version.
        """
        if not self.loaded_dir:
            return None
        version = self.memo("commits", lambda: sinks.committed_versions(self.spark, self.loaded_dir)).get(name)
        if version:
            return self.spark.read.parquet(os.path.join(self.loaded_dir, name, version))
        return sinks.read_current(self.spark, os.path.join(self.loaded_dir, name))

    def billing_between(self, start, end, columns: Sequence[str] = prof.BILLED_COLUMNS) -> DataFrame:
        """``columns`` of the ``sample_billing`` rows placed in ``[start, end]`` (calendar days).

        From a stored table only the placement months of the range are read.  From
        the extract, older rows are dropped before billing is shuffled.
        """
        day = F.to_date(F.col("placement_date"))
        stored = self.stored("sample_billing")
        if stored is not None and "placement_month" in stored.columns:
            months = F.col("placement_month").between(F.lit(start.replace(day=1)), F.lit(end.replace(day=1)))
            return stored.where(months & day.between(F.lit(start), F.lit(end))).select(
                *columns)
        loaded = stored.select(*columns) if stored is not None else billing.load_sample_billing(
            self.raw(t.BILLING_EXTRACT), start, columns)
        return loaded.where(day.between(F.lit(start), F.lit(end)))

    def persist(self, df: DataFrame) -> DataFrame:
        """Keep ``df`` (memory, spilling to disk) while this Domain is current."""
        self._persisted.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def release(self) -> None:
        """Drop this Domain's cached frames (Spark matches cached scans by path,
        so frames of a changed folder must not stay cached)."""
        for df in self._persisted:
            df.unpersist(blocking=False)
        self._persisted.clear()
        self._memo.clear()

    def memo(self, key, build):
        """A frame (or group of frames) built once per Domain for ``key``."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    @classmethod
    def of(cls, spark: SparkSession, tables_dir: str, use_stored: bool = True) -> "Domain":
        """The session's Domain of a folder, reused while the folder is unchanged.

        Jobs of one session then share the same scans and derived frames
        (already analyzed, and cached where persisted).  The folder's entries
        are listed on every call; a table added, removed or rewritten at the
        top of the folder (name, size or modification time changed) gives a
        new Domain and releases the old one's cached frames, and so does the use
        of more than ``KEPT_FOLDERS`` other folders since.  Loads set
        ``use_stored`` to false: they read the extracts, whatever is stored.
        """
        loaded_dir = (spark.conf.get(LOADED_DIR_SETTING, None) or None) if use_stored else None
        key = (id(spark), tables_dir, loaded_dir)
        signature = _folder_signature(spark, tables_dir)
        if loaded_dir:
            signature += tuple(_folder_signature(spark, os.path.join(loaded_dir, n))
                               for n in sinks.complete_children_any(spark, loaded_dir, ""))
        found = cls._shared.pop(key, None)
        if found is None or found[0] != signature or found[1].spark is not spark:
            if found is not None:
                found[1].release()
            found = (signature, cls(spark, tables_dir, loaded_dir))
        cls._shared[key] = found  # the last used comes last
        while len(cls._shared) > KEPT_FOLDERS:
            cls._shared.pop(next(iter(cls._shared)))[1].release()
        return found[1]

    def raw(self, name: str) -> DataFrame:
        return t.read_table(self.spark, self.tables_dir, name)

    @cached_property
    def sample_billing(self) -> DataFrame:
        stored = self.stored("sample_billing")
        if stored is not None:
            return stored.select(*billing.SAMPLE_BILLING_COLUMNS)
        return billing.load_sample_billing(self.raw(t.BILLING_EXTRACT))

    @cached_property
    def billed(self) -> DataFrame:
        """What reports take from ``sample_billing``, all dates."""
        if self.stored("sample_billing") is not None:
            return self.sample_billing.select(*prof.BILLED_COLUMNS)
        return billing.load_sample_billing(self.raw(t.BILLING_EXTRACT), columns=prof.BILLED_COLUMNS)

    @cached_property
    def account_data(self) -> DataFrame:
        stored = self.stored("account_data")
        if stored is not None:
            return stored.select(*accounts.ACCOUNT_DATA_COLUMNS)
        return accounts.load_account_data(self.raw(t.ACCOUNT_EXTRACT))

    @cached_property
    def territories(self) -> DataFrame:
        """Practice and territory of each account number: all that sums of billing take from the accounts."""
        stored = self.stored("account_data")
        if stored is not None:
            return stored.select("account_number", "practice_name", "territory")
        return accounts.load_territories(self.raw(t.ACCOUNT_EXTRACT))

    @cached_property
    def account_territories(self) -> DataFrame:
        """Practice and territory of each account number, persisted for jobs that read them in every batch."""
        return self.persist(self.account_data.select("account_number", "practice_name", "territory"))

    @cached_property
    def practice_samples(self) -> DataFrame:
        stored = self.stored("practice_samples")
        if stored is not None:
            return stored.select(*accounts.PRACTICE_SAMPLES_COLUMNS)
        return accounts.load_practice_samples(self.raw(t.PRACTICE_ROSTER))

    @cached_property
    def cogs_expense(self) -> DataFrame:
        """Cost pools; small (territories x months x types) and read by several
        branches of a report, so persisted."""
        stored = self.stored("cogs_expense")
        return self.persist(stored if stored is not None else costs.load_cogs_expense(self.raw(t.COST_SHEET)))

    @cached_property
    def pl_consolidated(self) -> DataFrame:
        stored = self.stored("pl_consolidated")
        if stored is not None:
            return stored.select("metric_type", "month_name", "year", "month_number", "amount")
        return costs.load_pl_consolidated(self.raw(t.PL_SHEET))

    @cached_property
    def collectors(self) -> DataFrame:
        """Collectors; one row per workbook row, read by several branches of a
        report, so persisted."""
        stored = self.stored("collectors")
        return self.persist(stored if stored is not None
                            else costs.load_collectors(self.raw(t.COLLECTOR_SHEET), self.raw(t.PRACTICE_ALIASES)))

    @cached_property
    def samples(self) -> DataFrame:
        """Loaded billing rows with practice and territory, all dates."""
        return prof.attribute_samples(self.billed, self.account_data)

    @cached_property
    def daily(self) -> DataFrame:
        """Attributed billing summed per practice, territory and day, all dates.

        Read from the stored totals if they are up to date, else summed and persisted.
        """
        totals = read_daily_totals(self.spark, self.loaded_dir) if self.loaded_dir else None
        if totals is not None:
            return totals
        stored = self.stored("sample_billing")
        billed = stored.select(*prof.DAILY_COLUMNS) if stored is not None else billing.load_sample_billing(
            self.raw(t.BILLING_EXTRACT), columns=prof.DAILY_COLUMNS)
        return self.persist(prof.daily_activity(prof.attribute_samples(billed, self.territories)))

    def daily_for(self, first_month: date, end: date) -> DataFrame:
        """The daily totals a report of ``first_month`` to ``end`` needs: its own days and
        the months before it that its collection rates can reach."""
        start = months_before(first_month, MAX_LAG)
        if "daily" in self.__dict__:  # summed before in this session
            return self.daily.where(F.col("day").between(F.lit(start), F.lit(end)))
        for key, daily in self._memo.items():
            if key[0] == "daily" and key[1] <= start and end <= key[2]:  # a longer span has these days
                return daily.where(F.col("day").between(F.lit(start), F.lit(end)))
        return self.memo(("daily", start, end), lambda: self._daily_between(start, end))

    def _daily_between(self, start: date, end: date) -> DataFrame:
        totals = read_daily_totals(self.spark, self.loaded_dir, start, end) if self.loaded_dir else None
        if totals is not None:
            return totals
        return self.persist(prof.daily_activity(
            prof.attribute_samples(self.billing_between(start, end, prof.DAILY_COLUMNS), self.territories)))
