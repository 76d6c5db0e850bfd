"""Numeric parsing and rounding as Spark expressions.

Money and percentages are computed in decimal so rounding is exact: SQL
``round`` on a decimal rounds halves away from zero, ``bround`` to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# An optionally signed decimal with optional fraction and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_integer_text(col) -> Column:
    """True when the text is an optionally signed integer (no spaces, no fraction)."""
    return _c(col).rlike(INTEGER_TEXT)


def is_decimal_text(col) -> Column:
    """True when the text is a plain decimal number; ``nan`` and ``inf`` are not."""
    return _c(col).rlike(DECIMAL_TEXT)


def round_to_step(col, step: float) -> Column:
    """Round to the nearest multiple of ``step``, halves to even (2.25 -> 2.0 at 0.5)."""
    return F.bround(_c(col) / F.lit(step), 0) * F.lit(step)


def round_half_up(col, places: int = 0) -> Column:
    """Exact rounding of a decimal, halves away from zero."""
    return F.round(_c(col), places)


def ratio(num, den) -> Column:
    """``num / den`` as a double, null when the denominator is zero or null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def round_ratio(num, den, places: int = 2, scale: int = 1) -> Column:
    """``scale * num / den`` rounded to ``places``, halves away from zero, as a double.

    Integer inputs are divided as decimals with at least 15 fractional digits,
    so the final rounding sees the exact quotient for any realistic input.
    Null when ``den`` is zero or null.
    """
    n = (_c(num).cast("decimal(20,0)") * F.lit(scale).cast("decimal(5,0)"))
    d = _c(den).cast("decimal(20,0)")
    q = F.try_divide(n, d)
    return F.round(q, places).cast("double")


def percent(num, den, places: int = 2) -> Column:
    """``100 * num / den`` rounded to ``places``, halves away from zero; null if den is 0."""
    return round_ratio(num, den, places, 100)

