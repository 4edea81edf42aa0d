"""Lenient date and date-time parsing.

A layout only matches its exact number of digits (one or two for ``M`` and ``d``), and a
date must exist in the calendar.  Date-times are wall-clock ``timestamp_ntz`` whatever
the session's time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

from tallyspark.functions.text import col_of

# Date layouts tried in order: year-month-day, month/day/year, day/month/year.
FLEXIBLE_DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy", "d/M/yyyy")

# Date-times: ISO with a space or a 'T' and an optional fraction of one to six digits;
# or month-first, then day-first, without a fraction.
ISO_DATETIME = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
SLASHED_DATETIME = r"\A\S+ \d{2}:\d{2}:\d{2}\z"
SLASHED_DATE_FORMATS = ("M/d/yyyy", "d/M/yyyy")

# Retail order dates: month/day/year, else year/day/month.
RETAIL_DATE_FORMATS = ("M/d/yyyy", "yyyy/d/M")


def first_date(c: str | Column, formats: tuple[str, ...]) -> Column:
    x = col_of(c)

    digits = {"yyyy": r"\d{4}", "M": r"\d{1,2}", "d": r"\d{1,2}"}

    def pattern(layout: str) -> str:
        return r"\A" + re.sub("[a-zA-Z]+", lambda m: digits[m[0]], layout) + r"\z"

    return F.coalesce(*[F.when(x.rlike(pattern(f)), F.try_to_date(x, f)) for f in formats])


def flexible_date(c: str | Column) -> Column:
    """The text before the first space, read with the first matching date layout."""
    token = F.substring_index(col_of(c), " ", 1)
    return first_date(token, FLEXIBLE_DATE_FORMATS)


def flexible_datetime(c: str | Column) -> Column:
    x = col_of(c)
    day = (F.when(x.rlike(ISO_DATETIME), first_date(F.substring(x, 1, 10), FLEXIBLE_DATE_FORMATS[:1]))
           .when(x.rlike(SLASHED_DATETIME), first_date(F.substring_index(x, " ", 1), SLASHED_DATE_FORMATS)))
    time = F.regexp_extract(x, r"\d{2}:.*$", 0)
    return F.concat(day.cast("string"), F.lit(" "), time).try_cast("timestamp_ntz")
