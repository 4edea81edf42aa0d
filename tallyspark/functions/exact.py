"""Exact decimal arithmetic for money, means and ratios.

Reports round a quotient once, half away from zero, from exact operands.  Spark's
``avg`` on decimals pre-rounds to scale + 4 and decimal division rounds at a scale it
chooses, so a quotient just below a rounding boundary could round twice.  Here the
quotient is computed in integer arithmetic on unscaled values instead:

    round(n / d, s) = sign(n d) * floor((2 |N| 10^s + |D|) / (2 |D|)) / 10^s

with N and D the operands scaled to integers.  The floor of a non-negative quotient
is taken as ``(a - a % b) / b``, an exact division.  Division by zero gives NULL.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

from tallyspark.functions.text import col_of

_INT = DecimalType(38, 0)


def _unscaled(c: Column, in_scale: int) -> Column:
    return (c.cast(DecimalType(38, in_scale)) * F.lit(Decimal(10) ** in_scale)).cast(_INT)


def _floor_divide(a: Column, b: Column) -> Column:
    """floor(a / b) for a >= 0 and b > 0, exactly."""
    a = a.cast(_INT)
    b = b.cast(_INT)
    return ((a - a % b) / b).cast(_INT)


def round_ratio(num: str | Column, den: str | Column, scale: int = 2,
                in_scale: int = 4, precision: int = 18) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    Operands may be integers or decimals with at most ``in_scale`` fraction digits.
    The result is ``decimal(precision, scale)``; NULL when ``den`` is 0 or NULL.
    """
    n = _unscaled(col_of(num), in_scale)
    d = _unscaled(col_of(den), in_scale)
    safe_d = F.when(d != 0, F.abs(d))
    top = F.abs(n) * F.lit(Decimal(2) * Decimal(10) ** scale) + safe_d
    q = _floor_divide(top, safe_d * F.lit(Decimal(2)))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    value = signed * F.lit(Decimal(1).scaleb(-scale))
    return value.cast(DecimalType(precision, scale))


def round_money(c: str | Column, scale: int = 2, precision: int = 18) -> Column:
    """Round a decimal half away from zero and fix its type."""
    return F.round(col_of(c), scale).cast(DecimalType(precision, scale))


def percent(part: str | Column, whole: str | Column, scale: int = 2,
            precision: int = 7, in_scale: int = 4) -> Column:
    """round(100 * part / whole, scale) exactly; NULL when ``whole`` is 0."""
    return round_ratio(col_of(part) * F.lit(100), whole, scale, in_scale, precision)
