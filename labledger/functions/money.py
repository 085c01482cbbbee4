"""Money and ratio expressions.

Money in raw extracts is ``double`` with ``NaN`` cells; loaded tables hold
``decimal`` money.  Rates and derived amounts are ``double``; they are
rounded once, on output, half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal types of the loaded tables.
MONEY = "decimal(15,2)"
COST = "decimal(12,2)"
COLLECTOR_COST = "decimal(10,2)"
PERCENT = "decimal(5,2)"


def nan_to_null(c: Column) -> Column:
    """``NaN`` becomes NULL (Spark orders ``NaN`` above every number)."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def to_money(c: Column, dtype: str = MONEY) -> Column:
    """Double money cell to decimal; ``NaN`` and out-of-range values are NULL."""
    return nan_to_null(c.cast("double")).try_cast(dtype)


def money_sql(column: str, dtype: str = MONEY) -> str:
    """SQL expression of :func:`to_money` for one column."""
    v = f"CAST(`{column}` AS DOUBLE)"
    return f"TRY_CAST(CASE WHEN isnan({v}) THEN NULL ELSE {v} END AS {dtype})"


def safe_ratio(a: Column, b: Column, default: float = 0.0) -> Column:
    """``a / b`` when ``b`` is positive, else ``default`` (0)."""
    return F.when(b > 0, F.try_divide(a.cast("double"), b.cast("double"))).otherwise(
        F.lit(default)
    )


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round a double half to even at ``digits`` decimals.

    ``rint(x * 10^d) / 10^d`` rather than ``bround``: it agrees with the same
    formula in other engines on every binary value.  Adding ``0.0`` clears a
    negative zero.
    """
    scale = float(10**digits)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_to_int(x: Column) -> Column:
    """Half-even rounding to an integer."""
    return F.rint(x.cast("double")).cast("int")


def percent_text(x: Column, decimals: int) -> Column:
    """``65%`` or ``59.7%``: a number already rounded, followed by ``%``."""
    if decimals == 0:
        return F.concat(x.cast("long").cast("string"), F.lit("%"))
    return F.concat(F.format_string(f"%.{decimals}f", x.cast("double")), F.lit("%"))


def dollars_text(x: Column) -> Column:
    """``$1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(x.cast("double"), 2))
