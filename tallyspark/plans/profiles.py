"""Profiling jobs: the first look at the raw tables before and after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import profiling
from tallyspark.sources.schemas import RESTAURANT_TABLES, VIEWING_TABLES
from tallyspark.sources.tables import read_table

SHAPE_TABLES = (*VIEWING_TABLES, "store_lines", *RESTAURANT_TABLES)
DUPLICATE_TABLES = (*VIEWING_TABLES, "store_lines", "qr_sessions", "dine_orders",
                    "order_lines", "payments")


def table_shapes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_shapes({t: read_table(spark, data_dir, t) for t in SHAPE_TABLES})


def preview_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview_rows(read_table(spark, data_dir, "watch_sessions"), 10, ["session_id"])


def null_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts({t: read_table(spark, data_dir, t) for t in VIEWING_TABLES})


def duplicate_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_counts({t: read_table(spark, data_dir, t) for t in DUPLICATE_TABLES})


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _cols(t: str) -> list[str]:
    from tallyspark.sources.schemas import SCHEMAS
    return SCHEMAS[t].fieldNames()


TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST({len(_cols(t))} AS INTEGER) AS column_count FROM {t}" for t in SHAPE_TABLES)

PREVIEW_SESSIONS_SQL = ("SELECT * FROM watch_sessions ORDER BY "
                        + ", ".join(f"{c} ASC NULLS FIRST" for c in _cols("watch_sessions"))
                        + " LIMIT 10")


def _blank(c: str) -> str:
    ws = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
    return f"({c} IS NULL OR regexp_full_match({c}, '{ws}*'))"


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_blank(c)}) AS BIGINT) "
     f"AS missing_count FROM {t}" for t in VIEWING_TABLES for c in _cols(t)]
    + [f"SELECT '{t}' AS table_name, '*' AS column_name, CAST("
       + " + ".join(f"count(*) FILTER (WHERE {_blank(c)})" for c in _cols(t))
       + f" AS BIGINT) AS missing_count FROM {t}" for t in VIEWING_TABLES])

DUPLICATE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) - "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS duplicate_rows"
    for t in DUPLICATE_TABLES)
