"""Validation and conversion of numbers held as text.

Patterns are anchored with ``\\A`` and ``\\z`` so that a trailing line break cannot
slip through (Java's ``$`` also matches before a final newline).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DataType

from tallyspark.functions.text import col_of, strip_whitespace

UNSIGNED_INTEGER = r"\A[0-9]+\z"
UNSIGNED_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"
SIGNED_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
ZERO_FRACTION = r"\A[0-9]+\.0+\z"
# What a lenient numeric parser accepts: sign, leading or trailing dot, exponent.
LENIENT_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def valid_or_null(c: str | Column, pattern: str) -> Column:
    x = col_of(c)
    return F.when(x.rlike(pattern), x)


def drop_zero_fraction(c: str | Column) -> Column:
    """'3.0' -> '3'; other text passes through unchanged."""
    x = col_of(c)
    return F.when(x.rlike(ZERO_FRACTION), F.substring_index(x, ".", 1)).otherwise(x)


def typed(c: str | Column, pattern: str, data_type: DataType | str) -> Column:
    """Validated text cast to ``data_type``; decimals round half up, overflow is NULL."""
    return valid_or_null(c, pattern).try_cast(data_type)


def lenient_double(c: str | Column) -> Column:
    """Text that, stripped of whitespace, is a signed decimal with optional exponent or
    leading dot becomes a double; anything else NULL."""
    s = strip_whitespace(c)
    return F.when(s.rlike(LENIENT_NUMBER), s).try_cast("double")
