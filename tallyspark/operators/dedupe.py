"""Deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _ascending_nulls_last(cols: list[str]) -> Column:
    return F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")) for c in cols])


def dedupe_keep_first(df: DataFrame, keys: list[Column | str], order_by: list[str]) -> DataFrame:
    """One row per key: the first in ``order_by`` order (ascending, NULLs last).

    ``min_by`` over a struct of the ordering columns is an aggregate, so a key holding
    a large share of the rows is reduced by partial aggregation on the map side
    instead of being sorted in one task.  Rows whose key has a NULL are grouped like
    any other key; callers that keep them all filter them out first.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    names = [f"_key{i}" for i in range(len(key_cols))]
    keyed = df.select(*[c.alias(n) for c, n in zip(key_cols, names)], F.struct(*df.columns).alias("_row"))
    return (keyed.groupBy(*names)
            .agg(F.min_by("_row", _ascending_nulls_last([f"_row.{c}" for c in order_by])).alias("_row"))
            .select("_row.*"))
