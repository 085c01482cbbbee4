"""Date parsing and month arithmetic.

Parsing is strict about the layout and independent of the session time
zone: timestamps are cast to ``timestamp_ntz`` from the text itself, so a
wall-clock time inside a daylight-saving gap is kept as written.  The
parsers are SQL expressions so a wide extract is converted in one
projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts accepted for a placement date, with the pattern each one must match.
TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"  # yyyy-MM-dd HH:mm:ss
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"  # yyyy-MM-dd
US_DATE_PATTERN = r"^(\d{2})/(\d{2})/(\d{4})$"  # MM/dd/yyyy


def _sql_pattern(pattern: str) -> str:
    """A regular expression as a SQL string literal (backslashes escaped)."""
    return "'" + pattern.replace("\\", "\\\\") + "'"


def iso_date_sql(column: str) -> str:
    """SQL expression: ``yyyy-MM-dd`` text to ``date``; anything else (NULL,
    blank, ``NaT``, impossible dates) is NULL."""
    s = f"CAST(`{column}` AS STRING)"
    return f"TRY_CAST(CASE WHEN {s} RLIKE {_sql_pattern(DATE_PATTERN)} THEN {s} END AS DATE)"


def placement_timestamp_sql(column: str) -> str:
    """SQL expression: ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd`` or ``MM/dd/yyyy``
    text to ``timestamp_ntz``; any other text and impossible dates are NULL."""
    s = f"CAST(`{column}` AS STRING)"
    us = f"regexp_replace({s}, {_sql_pattern(US_DATE_PATTERN)}, '$3-$1-$2')"
    return (f"TRY_CAST(CASE WHEN {s} RLIKE {_sql_pattern(TS_PATTERN)} OR {s} RLIKE {_sql_pattern(DATE_PATTERN)} "
            f"THEN {s} WHEN {s} RLIKE {_sql_pattern(US_DATE_PATTERN)} THEN {us} END AS TIMESTAMP_NTZ)")


def month_start(c: Column) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(c), "month")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (day ignored)."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def month_label(c: Column) -> Column:
    """``June 2025``: English month name and year."""
    return F.date_format(c, "MMMM yyyy")


def month_name(month_number: Column) -> Column:
    """English month name of a month number 1 to 12."""
    return F.date_format(F.make_date(F.lit(2000), month_number, F.lit(1)), "MMMM")
