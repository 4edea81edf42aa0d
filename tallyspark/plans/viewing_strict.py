"""Strict viewing profile: normalise, validate and type the four raw tables.

Every raw value is text.  Each column goes through one rule chain, and all of a
table's chains run in a single projection, so cleaning is one narrow pass with no
shuffle and no row dropped (repeats are kept).

Rule chains, applied after trimming spaces (U+0020 only) and turning blanks into NULL:

* ``text``      nothing more
* ``unknown``   NULL becomes 'Unknown'
* ``country``   US, USA, UNITED STATES (any case) -> 'USA', CANADA -> 'Canada'
* ``plan``      Basic, Standard, Premium, Premium+ kept as spelled (any case), else 'Unknown'
* ``bool``      TRUE/1 -> true, FALSE/0 -> false, else NULL
* ``int``       digits only, optionally after dropping an all-zero fraction (``int0``)
* ``udec``      unsigned decimal; ``sdec`` allows a leading '-'
* ``date``      leading token as yyyy-M-d, M/d/yyyy or d/M/yyyy
* ``datetime``  ISO with ' ' or 'T' and optional fraction, then M/d/yyyy, d/M/yyyy times

Decimals are cast with ``try_cast`` (half-up rounding; overflow gives NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DecimalType

from tallyspark.functions.dates import flexible_date, flexible_datetime
from tallyspark.functions.numbers import (SIGNED_DECIMAL, UNSIGNED_DECIMAL, UNSIGNED_INTEGER,
                                          drop_zero_fraction, typed)
from tallyspark.functions.text import (blank_to_null, canonical_country, fill_unknown,
                                       parse_boolean, whitelist)
from tallyspark.session import job_folder
from tallyspark.sources.sinks import publish
from tallyspark.sources.tables import read_table

# Subscription plans accepted by the strict profile.
PLANS = ("Basic", "Standard", "Premium", "Premium+")

# (column, rule, decimal type or None) per table, in output order.
RULES: dict[str, list[tuple[str, str, object]]] = {
    "viewers": [
        ("user_id", "text", None), ("email", "text", None), ("first_name", "text", None),
        ("last_name", "text", None), ("age", "sdec", DecimalType(5, 1)),
        ("gender", "unknown", None), ("country", "country", None),
        ("state_province", "text", None), ("city", "text", None),
        ("subscription_plan", "plan", None), ("subscription_start_date", "date", None),
        ("is_active", "bool", None), ("monthly_spend", "udec", DecimalType(10, 2)),
        ("primary_device", "unknown", None), ("household_size", "int0", None),
        ("created_at", "datetime", None),
    ],
    "titles": [
        ("movie_id", "text", None), ("title", "text", None), ("content_type", "unknown", None),
        ("genre_primary", "unknown", None), ("genre_secondary", "unknown", None),
        ("release_year", "int", None), ("duration_minutes", "udec", DecimalType(8, 1)),
        ("rating", "unknown", None), ("language", "unknown", None),
        ("country_of_origin", "unknown", None), ("imdb_rating", "udec", DecimalType(3, 1)),
        ("production_budget", "udec", DecimalType(15, 2)),
        ("box_office_revenue", "udec", DecimalType(15, 2)),
        ("number_of_seasons", "int0", None), ("number_of_episodes", "int0", None),
        ("is_original", "bool", None), ("added_to_platform", "date", None),
        ("content_warning", "bool", None),
    ],
    "watch_sessions": [
        ("session_id", "text", None), ("user_id", "text", None), ("movie_id", "text", None),
        ("watch_date", "date", None), ("device_type", "unknown", None),
        ("watch_duration_minutes", "udec", DecimalType(8, 1)),
        ("progress_percentage", "udec", DecimalType(5, 1)), ("action", "unknown", None),
        ("quality", "unknown", None), ("location_country", "country", None),
        ("is_download", "bool", None), ("user_rating", "udec", DecimalType(3, 1)),
    ],
    "title_reviews": [
        ("review_id", "text", None), ("user_id", "text", None), ("movie_id", "text", None),
        ("rating", "udec", DecimalType(3, 1)), ("review_date", "date", None),
        ("device_type", "unknown", None), ("is_verified_watch", "bool", None),
        ("helpful_votes", "udec", DecimalType(10, 1)), ("total_votes", "udec", DecimalType(10, 1)),
        ("review_text", "text", None), ("sentiment", "unknown", None),
        ("sentiment_score", "sdec", DecimalType(5, 3)),
    ],
}


def clean_column(name: str, rule: str, dtype) -> Column:
    v = blank_to_null(name)
    if rule == "text":
        out = v
    elif rule == "unknown":
        out = fill_unknown(v)
    elif rule == "country":
        out = canonical_country(v, upper_other=False)
    elif rule == "plan":
        out = whitelist(v, PLANS)
    elif rule == "bool":
        out = parse_boolean(v)
    elif rule == "int":
        out = typed(v, UNSIGNED_INTEGER, "int")
    elif rule == "int0":
        out = typed(drop_zero_fraction(v), UNSIGNED_INTEGER, "int")
    elif rule == "udec":
        out = typed(v, UNSIGNED_DECIMAL, dtype)
    elif rule == "sdec":
        out = typed(v, SIGNED_DECIMAL, dtype)
    elif rule == "date":
        out = flexible_date(v)
    elif rule == "datetime":
        out = flexible_datetime(v)
    else:
        raise ValueError(f"unknown rule {rule!r}")
    return out.alias(name)


def clean_strict(raw: DataFrame, table: str) -> DataFrame:
    """One projection applying every column's rule chain; every row is kept."""
    return raw.select(*[clean_column(c, r, t) for c, r, t in RULES[table]])


def clean_viewers_strict(raw: DataFrame) -> DataFrame:
    return clean_strict(raw, "viewers")


def clean_titles_strict(raw: DataFrame) -> DataFrame:
    return clean_strict(raw, "titles")


def clean_sessions_strict(raw: DataFrame) -> DataFrame:
    return clean_strict(raw, "watch_sessions")


def clean_reviews_strict(raw: DataFrame) -> DataFrame:
    return clean_strict(raw, "title_reviews")


def clean_viewers_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_viewers_strict(read_table(spark, data_dir, "viewers"))


def clean_titles_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_titles_strict(read_table(spark, data_dir, "titles"))


def write_sessions_by_date(spark: SparkSession, run_dir: str, typed: DataFrame,
                           name: str = "clean_sessions_strict") -> DataFrame:
    """Write typed sessions partitioned by watch_date and return them as read back.

    Range-partitioning on (date, session) gives each task a contiguous run of dates,
    so the writer opens few files per task, and a very busy date can still be split
    across tasks by session id.
    """
    ranged = typed.repartitionByRange(F.col("watch_date"), F.col("session_id"))
    return publish(spark, run_dir, name, ranged.sortWithinPartitions("watch_date"), ["watch_date"])


def clean_sessions_strict_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean the sessions and write the typed table partitioned by watch date to a new
    run folder; returns the table as written."""
    typed = clean_sessions_strict(read_table(spark, data_dir, "watch_sessions"))
    return write_sessions_by_date(spark, job_folder(spark, "clean_sessions_strict", out_root), typed)


def clean_reviews_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_reviews_strict(read_table(spark, data_dir, "title_reviews"))


def strict_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: clean_strict(read_table(spark, data_dir, t), t) for t in RULES}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the four cleaners, one expression per rule.

def _sql_rule(name: str, rule: str, dtype) -> str:
    t = f"nullif(trim({name}, ' '), '')"
    if rule == "text":
        e = t
    elif rule == "unknown":
        e = f"coalesce({t}, 'Unknown')"
    elif rule == "country":
        e = (f"CASE WHEN upper({t}) IN ('USA', 'US', 'UNITED STATES') THEN 'USA' "
             f"WHEN upper({t}) = 'CANADA' THEN 'Canada' ELSE {t} END")
    elif rule == "plan":
        allowed = ", ".join(f"'{p.lower()}'" for p in PLANS)
        e = f"CASE WHEN lower({t}) IN ({allowed}) THEN {t} ELSE 'Unknown' END"
    elif rule == "bool":
        e = (f"CASE WHEN upper({t}) IN ('TRUE', '1') THEN true "
             f"WHEN upper({t}) IN ('FALSE', '0') THEN false END")
    elif rule in ("int", "int0"):
        src = t if rule == "int" else (
            f"(CASE WHEN regexp_full_match({t}, '[0-9]+[.]0+') THEN split_part({t}, '.', 1) ELSE {t} END)")
        e = f"CASE WHEN regexp_full_match({src}, '[0-9]+') THEN TRY_CAST({src} AS INTEGER) END"
    elif rule in ("udec", "sdec"):
        pat = "[0-9]+([.][0-9]+)?" if rule == "udec" else "-?[0-9]+([.][0-9]+)?"
        e = (f"CASE WHEN regexp_full_match({t}, '{pat}') "
             f"THEN TRY_CAST({t} AS DECIMAL({dtype.precision},{dtype.scale})) END")
    elif rule == "date":
        tok = f"split_part({t}, ' ', 1)"
        e = ("coalesce(" + ", ".join(
            f"CASE WHEN regexp_full_match({tok}, '{pat}') THEN try_strptime({tok}, '{fmt}')::DATE END"
            for pat, fmt in (("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
                             ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
                             ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"))) + ")")
    elif rule == "datetime":
        iso = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?"
        us = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}"
        e = (f"coalesce(CASE WHEN regexp_full_match({t}, '{iso}') "
             f"THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END, "
             f"CASE WHEN regexp_full_match({t}, '{us}') THEN try_strptime({t}, '%m/%d/%Y %H:%M:%S') END, "
             f"CASE WHEN regexp_full_match({t}, '{us}') THEN try_strptime({t}, '%d/%m/%Y %H:%M:%S') END)")
    else:
        raise ValueError(rule)
    return f"{e} AS {name}"


def _clean_sql(table: str) -> str:
    return "SELECT " + ",\n  ".join(_sql_rule(c, r, t) for c, r, t in RULES[table]) + f"\nFROM {table}"


CLEAN_VIEWERS_STRICT_SQL = _clean_sql("viewers")
CLEAN_TITLES_STRICT_SQL = _clean_sql("titles")
CLEAN_SESSIONS_STRICT_SQL = _clean_sql("watch_sessions")
CLEAN_REVIEWS_STRICT_SQL = _clean_sql("title_reviews")
