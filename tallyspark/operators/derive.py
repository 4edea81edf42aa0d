"""Table derivations: expanding, resolving and assigning rows.

These are the set operations used to lay out restaurant reference data (slots per
table, codes resolved to ids, staff per order), written as joins and generators
instead of loops or recursive counters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def expand_series(df: DataFrame, n: int | str | Column, name: str = "n") -> DataFrame:
    """Repeat each row once for every value 1..n (``n`` a number or a per-row column)."""
    count = F.lit(n) if isinstance(n, int) else (F.col(n) if isinstance(n, str) else n)
    return df.withColumn(name, F.explode(F.sequence(F.lit(1), count)))


def resolve_natural_keys(df: DataFrame, dim: DataFrame, code: str, key: str,
                         dim_code: str | None = None) -> DataFrame:
    """Swap a business code for the dimension's id; rows whose code is unknown drop out."""
    d = dim.select(F.col(dim_code or code).alias(code), F.col(key))
    return df.join(d, code, "inner").drop(code)


def round_robin_assign(df: DataFrame, pool: DataFrame, group: str, key: str, member: str,
                       pool_order: str, offset: int = 0, keep_unmatched: bool = False) -> DataFrame:
    """Give each row the pool member at slot ``(key + offset) mod size + 1`` of its group.

    The pool is numbered within each group by ``pool_order`` (a window per group over
    the pool, which is small: staff per branch, items per branch) and joined back on
    (group, slot); the rows are never collected.  A row whose group has an empty pool
    is dropped, or kept with a NULL member when ``keep_unmatched``.
    """
    w = Window.partitionBy(group).orderBy(pool_order)
    numbered = pool.select(F.col(group), F.col(member), F.row_number().over(w).alias("_slot"),
                           F.count(F.lit(1)).over(Window.partitionBy(group)).alias("_size"))
    sizes = numbered.select(group, "_size").distinct()
    slotted = (df.join(sizes, group, "left" if keep_unmatched else "inner")
               .withColumn("_slot", F.pmod(F.col(key) + F.lit(offset), F.col("_size")) + 1))
    return (slotted.join(numbered.drop("_size"), [group, "_slot"], "left")
            .drop("_slot", "_size"))
