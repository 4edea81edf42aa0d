"""Sessions and watch minutes per title and day, maintained as raw sessions stream in.

Rows are cleaned by the strict rules as they arrive and aggregated by
(movie_id, watch_date) in Spark's state store.  There is no watermark: a session dated
months back still lands in its day, so late rows are never dropped; the state holds
one row per (title, day), which grows with the catalogue and the calendar, not with
the number of sessions.  Each micro-batch emits only the groups it changed (update
mode), appended to the output with the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DecimalType

from tallyspark.plans.viewing_strict import clean_sessions_strict
from tallyspark.session import job_folder
from tallyspark.streaming.common import append_batch, file_stream, latest_per_key, run_to_completion, table_files

KEYS = ["movie_id", "watch_date"]


def daily_title_watch(cleaned: DataFrame) -> DataFrame:
    """The aggregation itself, for a stream or a batch of strictly cleaned sessions."""
    return cleaned.groupBy(*KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.coalesce(F.sum("watch_duration_minutes"), F.lit(0)).cast(DecimalType(18, 1)).alias("total_minutes"))


def start(spark: SparkSession, source_dir: str, run_dir: str, file_glob: str | None = None,
          max_files_per_trigger: int | None = None, once: bool = True) -> str:
    """Run (or resume) the stream whose checkpoint and output live in ``run_dir``."""
    raw = file_stream(spark, source_dir, "watch_sessions", file_glob, max_files_per_trigger)
    agg = daily_title_watch(clean_sessions_strict(raw))
    out = f"{run_dir}/daily_title_watch"
    run_to_completion(agg, f"{run_dir}/checkpoint", lambda df, bid: append_batch(df, bid, out), "update", once)
    return out


def current(spark: SparkSession, run_dir: str) -> DataFrame:
    out = latest_per_key(spark, f"{run_dir}/daily_title_watch", KEYS)
    return out.select("movie_id", "watch_date", "sessions", "total_minutes")


def daily_title_watch_stream_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream the session table of ``data_dir`` to completion and return the result."""
    run = job_folder(spark, "daily_title_watch_stream", out_root)
    start(spark, table_files(data_dir, "watch_sessions"), run)
    return current(spark, run)
