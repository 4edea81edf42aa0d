"""Approximate viewing statistics for the heavily skewed session table.

Quantiles use Greenwald-Khanna sketches merged across partitions; where an exact answer
costs no more than a sketch (counts and distinct viewers per title) it is computed exactly.
Every aggregation is partial on the map side, so a hot title or viewer costs no more
than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyspark.functions.text import strip_whitespace
from tallyspark.operators.stats import approx_quantiles
from tallyspark.plans.viewing_imputed import coerce_sessions
from tallyspark.plans.viewing_strict import clean_sessions_strict
from tallyspark.session import cut_lineage
from tallyspark.sources.tables import read_table

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _ids(sessions: DataFrame) -> DataFrame:
    s = sessions.select(strip_whitespace("movie_id").alias("movie_id"),
                        strip_whitespace("user_id").alias("user_id"))
    return s.filter((F.col("movie_id") != "") & F.col("movie_id").isNotNull())


def approx_distinct_viewers_per_title(sessions: DataFrame) -> DataFrame:
    """Distinct viewers per title, counted exactly.

    The count has two levels: the first shuffle is on (title, viewer), where repeated
    visits have already collapsed, and the second carries one partial count per title and
    partition.  So no task holds a whole title, however popular, and a sketch per title
    would save nothing.
    """
    s = _ids(sessions).filter((F.col("user_id") != "") & F.col("user_id").isNotNull())
    return s.groupBy("movie_id").agg(F.count_distinct("user_id").cast("bigint").alias("approx_viewers"))


def approx_watch_minutes_quantiles(strict_sessions: DataFrame) -> DataFrame:
    """Rank-bounded percentiles (error <= n/10000) of recorded watch minutes."""
    q = approx_quantiles(strict_sessions.filter(F.col("watch_duration_minutes").isNotNull()),
                         "watch_duration_minutes", list(QUANTILES))
    return q.select("p", F.col("value").cast("decimal(8,1)").alias("minutes"))


def approx_imputation_medians(coerced_sessions: DataFrame) -> DataFrame:
    """Approximate medians of duration and progress after dedupe and coercion."""
    cols = ["watch_duration_minutes", "progress_percentage"]
    agg = coerced_sessions.agg(*[F.percentile_approx(c, 0.5, 10000).alias(c) for c in cols])
    return agg.unpivot([], cols, "column_name", "approx_median")


def frequent_titles_approx(sessions: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles with at least ``share`` of all sessions, with their session counts.

    Per-title counts are an aggregate with map-side combine, so they are exact and
    as cheap as a sketch; they are checkpointed (one row per title) and the total is
    summed from them, so the sessions are scanned once.
    """
    per = cut_lineage(_ids(sessions).groupBy("movie_id")
                      .agg(F.count(F.lit(1)).cast("bigint").alias("approx_sessions")))
    total = per.agg(F.sum("approx_sessions")).first()[0] or 0
    return per.filter(F.col("approx_sessions") >= F.lit(total * share))


def approx_distinct_viewers_per_title_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_viewers_per_title(read_table(spark, data_dir, "watch_sessions"))


def approx_watch_minutes_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_watch_minutes_quantiles(
        clean_sessions_strict(read_table(spark, data_dir, "watch_sessions")))


def approx_imputation_medians_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_imputation_medians(coerce_sessions(read_table(spark, data_dir, "watch_sessions")))


def frequent_titles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_titles_approx(read_table(spark, data_dir, "watch_sessions"))
