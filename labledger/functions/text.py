"""String cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs included.

    Spark's ``trim`` removes spaces only.
    """
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    """NULL, empty or white space only."""
    return c.isNull() | c.rlike(r"^\s*$")


def blank_to_null(c: Column, sentinels: tuple[str, ...] = ()) -> Column:
    """Stripped text; empty text and the given sentinels become NULL."""
    s = strip_ws(c)
    bad = s == F.lit("")
    for token in sentinels:
        bad = bad | (s == F.lit(token))
    return F.when(bad, F.lit(None).cast("string")).otherwise(s)


def normalize_header(name: str) -> str:
    """Lower-case; spaces and hyphens become underscores; one pass of ``__`` to ``_``.

    ``"Client - Account"`` becomes ``client__account`` (three underscores
    collapse once to two), as the billing loader names its columns.
    """
    out = name.lower().replace(" ", "_").replace("-", "_")
    return out.replace("__", "_")
