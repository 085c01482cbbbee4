"""Writers that never delete: new tables, versioned snapshots and appends.

Parquet has no ``UPDATE`` or ``MERGE``, and a job must not remove data it did
not create, so a table that is "replaced" is a folder of versions:
``<table>/version=N``.  Each replacement writes the next version (a fresh
folder) and readers take the highest complete one.  A plan therefore never
overwrites the path it reads, a failed write leaves the previous version in
place, and old versions stay until an operator removes them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"  # folder of the records that make several tables current at once

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def complete_children(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of ``root``'s sub-folders starting with ``prefix`` whose write completed."""
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(name)
    return out


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a table to a folder that must not exist yet."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def unique_folder(root: str, prefix: str = "attempt") -> str:
    return os.path.join(root, f"{prefix}={uuid.uuid4().hex}")


def versions(spark: SparkSession, table_root: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in complete_children(spark, table_root, "version="))


def current_version_path(spark: SparkSession, table_root: str) -> str | None:
    v = versions(spark, table_root)
    return os.path.join(table_root, f"version={v[-1]}") if v else None


def read_current(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The newest complete version of a versioned table, or ``None``."""
    path = current_version_path(spark, table_root)
    return spark.read.parquet(path) if path else None


def replace_table(df: DataFrame, table_root: str, partition_by: list[str] | None = None) -> str:
    """Full refresh: write ``df`` as the next version of the table; return its folder.

    Numbers go on after every version there is, complete or not, so a killed
    write does not stand in the way of the next.  If two writers race for the
    same version number, the second fails instead of overwriting.
    """
    taken = [int(n.split("=", 1)[1]) for n in complete_children_any(df.sparkSession, table_root, "version=")]
    path = os.path.join(table_root, f"version={max(taken, default=0) + 1}")
    return write_new(df, path, partition_by)


def commit_versions(spark: SparkSession, root: str, tables: dict[str, str]) -> None:
    """Make table versions under ``root`` current together, by one record that names them all.

    ``tables`` maps table names to version folders.  Tables that it leaves out keep
    the version of the record before.
    """
    state = committed_versions(spark, root) | {n: os.path.basename(p) for n, p in tables.items()}
    replace_table(spark.createDataFrame(sorted(state.items()), "table_name string, version string").coalesce(1),
                  os.path.join(root, COMMITS))


def committed_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """The version folder's name of every table in the newest commit record; empty without one."""
    record = read_current(spark, os.path.join(root, COMMITS))
    return {} if record is None else {r["table_name"]: r["version"] for r in record.collect()}


def read_committed(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """A table as of the newest commit record, or ``None`` if no record names it."""
    version = committed_versions(spark, root).get(table)
    return spark.read.parquet(os.path.join(root, table, version)) if version else None


def replace_partitions(df: DataFrame, table_root: str, partition_col: str) -> str:
    """Next version holding ``df``'s partitions (by value of ``partition_col``) and
    every other partition of the current version unchanged.  An empty ``df``
    clears nothing."""
    spark = df.sparkSession
    current = read_current(spark, table_root)
    if current is not None:
        kept = current.join(df.select(partition_col).distinct(), partition_col, "left_anti")
        df = kept.select(*df.columns).unionByName(df)
    return replace_table(df, table_root, [partition_col])


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a table folder."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 1000,
               properties: dict | None = None) -> None:
    """Append to a relational table (or create it with ``mode='errorifexists'``),
    ``batch_size`` rows per insert batch."""
    w = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table).option(
        "batchsize", batch_size)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def complete_attempts(spark: SparkSession, root: str) -> dict[int, list[str]]:
    """``batch -> [attempt folders]`` of ``root/batch=N/attempt=...`` whose write completed."""
    out: dict[int, list[str]] = {}
    for name in complete_children_any(spark, root, "batch="):
        batch = int(name.split("=", 1)[1])
        folder = os.path.join(root, name)
        done = sorted(complete_children(spark, folder, "attempt="))
        if done:
            out[batch] = [os.path.join(folder, a) for a in done]
    return out


def complete_children_any(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of ``root``'s sub-folders starting with ``prefix``."""
    fs, hpath, _ = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)]
