"""Comparing a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every table of the folder registered as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v)) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isnan(float(a)) or math.isnan(float(b)):
            return math.isnan(float(a)) and math.isnan(float(b))
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, tol: float = 1e-9, max_diffs: int = 5) -> int:
    """Same columns, and the same multiset of rows up to a numeric tolerance."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b, tol) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:max_diffs]}"
    return len(got)
