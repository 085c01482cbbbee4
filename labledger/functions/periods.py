"""Reporting periods from tokens.

A period is an inclusive range of calendar days.  Tokens are parameters of a
report, resolved against an ``as_of`` date that is always passed in (never
read from the clock):

* calendar: ``<month>_<year>`` (English month name, any case), ``q1_<year>``
  to ``q4_<year>``, ``ytd`` (January 1 of ``as_of``'s year to ``as_of``) and
  ``month`` (first of ``as_of``'s month to ``as_of``);
* relative: ``previous_month`` (the whole month before ``as_of``'s month,
  December of the previous year in January), ``current_month`` (first of
  the month to ``as_of``), ``qtd`` (first day of the quarter to ``as_of``)
  and ``ytd``.

Any other token raises ``ValueError``.
"""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

# English month names, January first; tokens match them in any case.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

CALENDAR_TOKENS = ("ytd", "month")
RELATIVE_TOKENS = ("previous_month", "current_month", "qtd", "ytd")

DEFAULT_AS_OF = date(2025, 6, 30)


@dataclass(frozen=True)
class Period:
    """A named, inclusive range of days."""

    token: str
    start: date
    end: date

    @property
    def first_month(self) -> date:
        return self.start.replace(day=1)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


def _month_end(year: int, month: int) -> date:
    return date(year, month, calendar.monthrange(year, month)[1])


def months_before(day: date, months: int) -> date:
    """First day of the month that lies ``months`` months before that of ``day``."""
    index = day.year * 12 + day.month - 1 - months
    return date(index // 12, index % 12 + 1, 1)


def _as_date(value: date | str | None) -> date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        return date.fromisoformat(value)
    return value


def resolve_calendar(token: str, as_of: date | str | None = None) -> Period:
    """Resolve a calendar token (``june_2025``, ``q2_2025``, ``ytd``, ``month``)."""
    d = _as_date(as_of)
    t = token.strip().lower()
    m = re.fullmatch(r"([a-z]+)_(\d{4})", t)
    if m and m.group(1) in MONTH_NAMES:
        year, month = int(m.group(2)), MONTH_NAMES.index(m.group(1)) + 1
        return Period(token, date(year, month, 1), _month_end(year, month))
    m = re.fullmatch(r"q([1-4])_(\d{4})", t)
    if m:
        q, year = int(m.group(1)), int(m.group(2))
        first = 3 * (q - 1) + 1
        return Period(token, date(year, first, 1), _month_end(year, first + 2))
    if t == "ytd":
        return Period(token, date(d.year, 1, 1), d)
    if t == "month":
        return Period(token, d.replace(day=1), d)
    raise ValueError(f"unknown calendar period token: {token!r}")


def resolve_relative(token: str, as_of: date | str | None = None) -> Period:
    """Resolve ``previous_month``, ``current_month``, ``qtd`` or ``ytd``."""
    d = _as_date(as_of)
    t = token.strip().lower()
    if t == "previous_month":
        year, month = (d.year - 1, 12) if d.month == 1 else (d.year, d.month - 1)
        return Period(token, date(year, month, 1), _month_end(year, month))
    if t == "current_month":
        return Period(token, d.replace(day=1), d)
    if t == "qtd":
        first = 3 * ((d.month - 1) // 3) + 1
        return Period(token, date(d.year, first, 1), d)
    if t == "ytd":
        return Period(token, date(d.year, 1, 1), d)
    raise ValueError(f"unknown relative period token: {token!r}")


def resolve(token: str, as_of: date | str | None = None) -> Period:
    """Resolve a relative or calendar token."""
    if token.strip().lower() in RELATIVE_TOKENS:
        return resolve_relative(token, as_of)
    return resolve_calendar(token, as_of)


def default_calendar_tokens(year: int = 2025) -> list[str]:
    """The twelve month tokens of a year, its four quarters and ``ytd``."""
    return [f"{m}_{year}" for m in MONTH_NAMES] + [f"q{q}_{year}" for q in range(1, 5)] + ["ytd"]


def periods_frame(spark: SparkSession, periods: list[Period]) -> DataFrame:
    """The periods as a small DataFrame ``(period, period_start, period_end)``.

    Its size is the number of tokens the caller passed, so it is safe to
    broadcast.
    """
    rows = [(p.token, p.start, p.end) for p in periods]
    return spark.createDataFrame(rows, "period string, period_start date, period_end date")
