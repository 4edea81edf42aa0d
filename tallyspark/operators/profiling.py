"""Profiling: the first look at raw tables.

Each profile is one aggregation pass per table (no driver-side loops over rows):
counts come back as small DataFrames that are unioned, so the work stays on the
executors and grows with the data only through the scans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegerType

from tallyspark.functions.text import is_blank
from tallyspark.session import cut_lineage


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count per table (repeats included)."""
    return union_all([
        df.groupBy().count().select(
            F.lit(name).alias("table_name"),
            F.col("count").cast("bigint").alias("row_count"),
            F.lit(len(df.columns)).cast(IntegerType()).alias("column_count"))
        for name, df in tables.items()])


def preview_rows(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order; remaining columns break ties
    (NULL first), so the preview is deterministic.  A top-k, not a full sort."""
    keys = list(order_by or []) + [c for c in df.columns if c not in (order_by or [])]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)


def null_counts(tables: dict[str, DataFrame], missing=is_blank) -> DataFrame:
    """Missing values per column, plus a ``'*'`` row per table with their sum.

    One aggregate per table computes every column's count in a single scan; the
    result is unpivoted into (table_name, column_name, missing_count).
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(missing(F.col(c))).alias(c) for c in df.columns])
        long = counts.unpivot([], df.columns, "column_name", "missing_count")
        total = counts.select(F.lit("*").alias("column_name"),
                              reduce(lambda a, b: a + b,
                                     [F.col(c) for c in df.columns]).alias("missing_count"))
        parts.append(long.unionByName(total).select(
            F.lit(name).alias("table_name"), "column_name",
            F.col("missing_count").cast("bigint").alias("missing_count")))
    return union_all(parts)


def duplicate_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows beyond the first of each identical group (NULL equals NULL).

    Grouping by every column and summing ``count - 1`` keeps the work distributed;
    partial aggregation collapses a hot repeated row before the shuffle.
    """
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).count()
        parts.append(per_row.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0))
                                 .cast("bigint").alias("duplicate_rows"))
                     .select(F.lit(name).alias("table_name"), "duplicate_rows"))
    return union_all(parts)


def value_counts(df: DataFrame, col: str, count_name: str = "count",
                 dropna: bool = False) -> DataFrame:
    """Frequency of each value; the NULL group is kept unless ``dropna``."""
    src = df.filter(F.col(col).isNotNull()) if dropna else df
    return src.groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over [min, max] of the non-NULL values, empty bins included.

    Edges are e_i = lo + i * (hi - lo) / bins, with the last edge exactly hi; a value v
    falls in bin i when e_(i-1) <= v < e_i, and the last bin also holds hi.  The first
    guess floor((v - lo) / step) is corrected by comparing v with the edges themselves,
    so values lying on an edge in floating point land in the same bin as the edges
    say.  When min = max the range is widened by 0.5 on each side.

    The values are checkpointed, their bounds taken in one global aggregate, and they
    are then counted per bin with partial aggregation; a ``range`` of bin numbers
    supplies the empty bins.
    """
    values = cut_lineage(df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull()))
    mn, mx = values.agg(F.min("v"), F.max("v")).first()
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if mn is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("bin_start"),
                               F.lit(None).cast("double").alias("bin_end"),
                               F.lit(0).cast("bigint").alias("session_count")).limit(0)
    if mn == mx:
        mn, mx = mn - 0.5, mx + 0.5
    lo, hi = F.lit(mn), F.lit(mx)
    step = (hi - lo) / F.lit(float(bins))

    def edge(i):
        return F.when(i >= bins, hi).otherwise(i.cast("double") * step + lo)

    guess = F.least(F.floor((F.col("v") - lo) * (F.lit(float(bins)) / (hi - lo))).cast("int"), F.lit(bins - 1))
    placed = values.select("v", guess.alias("g"))
    fixed = (F.when(F.col("v") < edge(F.col("g")), F.col("g") - 1)
             .when((F.col("g") != bins - 1) & (F.col("v") >= edge(F.col("g") + 1)), F.col("g") + 1)
             .otherwise(F.col("g")))
    counted = (placed.select((fixed + 1).alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("session_count")))
    zero_based = F.col("bin") - 1
    return (all_bins.join(counted, "bin", "left")
            .select("bin", edge(zero_based).alias("bin_start"), edge(F.col("bin")).alias("bin_end"),
                    F.coalesce("session_count", F.lit(0)).cast("bigint").alias("session_count")))
