"""Text normalisation rules.

Two notions of whitespace are in use:

* the strict profile trims only the space character U+0020, as SQL ``TRIM`` does,
  so tabs and non-breaking spaces survive and make a value invalid;
* the imputing profile strips every character Python's ``str.isspace`` accepts.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters for which Python's str.isspace() is true.
PY_WHITESPACE = ("\\t\\n\\x0B\\f\\r\\x1C\\x1D\\x1E\\x1F \\x{85}\\x{A0}\\x{1680}"
                 "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}")
_STRIP_RE = f"^[{PY_WHITESPACE}]+|[{PY_WHITESPACE}]+$"
_BLANK_RE = f"^[{PY_WHITESPACE}]*$"

# Tokens the imputing loader reads as a missing value (exact, case-sensitive).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trim spaces (U+0020 only); an empty result becomes NULL."""
    trimmed = F.trim(col_of(c))
    return F.when(trimmed != F.lit(""), trimmed)


def strip_whitespace(c: str | Column) -> Column:
    """Strip leading and trailing whitespace as Python's ``str.strip()`` does."""
    return F.regexp_replace(col_of(c), _STRIP_RE, "")


def is_blank(c: str | Column) -> Column:
    """NULL, empty or whitespace only (any whitespace)."""
    x = col_of(c)
    return x.isNull() | x.rlike(_BLANK_RE)


def missing_to_null(c: str | Column) -> Column:
    """NULL when the text is one of the missing-value tokens."""
    x = col_of(c)
    return F.when(~x.isin(*MISSING_TOKENS), x)


def fill_unknown(c: str | Column, label: str = "Unknown") -> Column:
    return F.coalesce(col_of(c), F.lit(label))


def canonical_country(c: str | Column, upper_other: bool) -> Column:
    """Fold the spellings of the United States and Canada.

    ``upper_other`` keeps other countries upper-cased (imputing profile) rather than
    as spelled (strict profile).  NULL stays NULL.
    """
    x = col_of(c)
    up = F.upper(x)
    other = up if upper_other else x
    return (F.when(up.isin("USA", "US", "UNITED STATES"), F.lit("USA"))
            .when(up == F.lit("CANADA"), F.lit("Canada"))
            .otherwise(other))


def whitelist(c: str | Column, allowed: tuple[str, ...], fallback: str = "Unknown") -> Column:
    """Keep the value as spelled when it matches an allowed value ignoring case."""
    x = col_of(c)
    return F.when(F.lower(x).isin(*[a.lower() for a in allowed]), x).otherwise(F.lit(fallback))


def parse_boolean(c: str | Column) -> Column:
    """TRUE/1 -> true, FALSE/0 -> false (any case); anything else NULL."""
    up = F.upper(col_of(c))
    return (F.when(up.isin("TRUE", "1"), F.lit(True))
            .when(up.isin("FALSE", "0"), F.lit(False)))
