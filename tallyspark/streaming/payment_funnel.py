"""The payment funnel, kept current as payment rows stream in.

A payment delivered again (same payment_id: an identical copy) must count once, even
in a later micro-batch, so the stream is deduplicated on payment_id in the state
store before it is aggregated per (created date, method, provider).  The dedupe state
holds one key per payment ever seen; on a large cluster run it with the RocksDB state
store provider so that state lives on local disk rather than the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyspark.functions.exact import percent
from tallyspark.plans.restaurant_orders import COLLECTED
from tallyspark.session import job_folder
from tallyspark.streaming.common import append_batch, file_stream, latest_per_key, run_to_completion, table_files

KEYS = ["business_date", "method", "provider"]


def funnel_counts(payments: DataFrame) -> DataFrame:
    st = F.col("status")
    return (payments.groupBy(F.to_date("created_at").alias("business_date"), "method", "provider")
            .agg(F.count(F.lit(1)).cast("bigint").alias("payment_attempts"),
                 F.count_if(st == "CAPTURED").cast("bigint").alias("captured_count"),
                 F.count_if(st == "PARTIALLY_REFUNDED").cast("bigint").alias("partially_refunded_count"),
                 F.count_if(st == "REFUNDED").cast("bigint").alias("refunded_count"),
                 F.count_if(st == "FAILED").cast("bigint").alias("failed_count"),
                 F.sum(F.when(st.isin(*COLLECTED), F.col("captured_amount") + F.col("tip_amount")))
                 .alias("collected")))


def start(spark: SparkSession, source_dir: str, run_dir: str, file_glob: str | None = None,
          max_files_per_trigger: int | None = None, once: bool = True) -> str:
    raw = file_stream(spark, source_dir, "payments", file_glob, max_files_per_trigger)
    agg = funnel_counts(raw.dropDuplicates(["payment_id"]))
    out = f"{run_dir}/payment_funnel"
    run_to_completion(agg, f"{run_dir}/checkpoint", lambda df, bid: append_batch(df, bid, out), "update", once)
    return out


def current(spark: SparkSession, run_dir: str) -> DataFrame:
    c = latest_per_key(spark, f"{run_dir}/payment_funnel", KEYS)
    return c.select(
        *KEYS, "payment_attempts", "captured_count", "partially_refunded_count", "refunded_count",
        "failed_count",
        F.round(F.coalesce("collected", F.lit(0)), 2).cast("decimal(18,2)").alias("net_collected_amount"),
        percent("failed_count", "payment_attempts", 2, 7).alias("failure_rate_pct"))


def payment_funnel_stream_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    run = job_folder(spark, "payment_funnel_stream", out_root)
    start(spark, table_files(data_dir, "payments"), run)
    return current(spark, run)
