"""Tagging rows with reporting periods, many periods in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_periods(facts: DataFrame, periods: DataFrame, date_col: str = "placement_date") -> DataFrame:
    """One row per (period, fact) whose calendar day lies in the period, ends inclusive.

    ``periods`` has one row per requested token, so it is broadcast and each
    fact is compared with every period in the same task (a range join with
    no shuffle of the facts).
    """
    day = F.to_date(facts[date_col])
    cond = (day >= periods["period_start"]) & (day <= periods["period_end"])
    return facts.join(F.broadcast(periods), cond, "inner")
