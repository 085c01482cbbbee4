"""Keyed updates on immutable tables.

Each operator returns the next snapshot of a table instead of updating it
in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labledger.operators.common import keep_last


def upsert(target: DataFrame | None, source: DataFrame, keys: list[str], order: Column,
           update_cols: list[str] | None = None) -> DataFrame:
    """``INSERT ... ON CONFLICT DO UPDATE``: the last source row per key wins.

    Matched keys take the source values of ``update_cols`` (all non-key
    columns by default), NULLs included; unmatched target rows stay and new
    keys are inserted.  Running it again with the same source changes nothing.
    """
    cols = [c for c in source.columns if c not in keys]
    latest = keep_last(source, keys, order, cols)
    if target is None:
        return latest
    update_cols = update_cols or cols
    t = target.alias("t")
    s = latest.withColumn("_s_present", F.lit(True)).alias("s")
    cond = None
    for k in keys:
        e = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = e if cond is None else cond & e
    joined = t.join(s, cond, "full_outer")
    matched = F.col("s._s_present")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"s.{c}"), F.col(f"t.{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(matched.isNotNull(), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def existing_keys(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Incoming rows whose key is already present in the target."""
    return source.join(target.select(key).distinct(), key, "left_semi")


def insert_new_only(target: DataFrame, source: DataFrame, key: str, order: Column) -> DataFrame:
    """Add the last row, by ``order``, of each unseen key; existing rows are left alone."""
    fresh = source.join(target.select(key), key, "left_anti")
    return target.unionByName(keep_last(fresh, [key], order).select(*target.columns))
