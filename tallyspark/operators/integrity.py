"""Table-wide constraint checks and cascades.

A database rejects a bad row when it is written.  Over files, the same constraints are
checked afterwards, as jobs that return the offending keys.  Rows identical in all
columns count once (a delivered-twice row is not a violation), but deduplicating a
whole table means shuffling it on every column, so each check first narrows the rows
to candidates -- keys seen twice, dangling references, failing values -- with cheap
aggregations or filters, and deduplicates only those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

# Collation for text keys: case- and accent-insensitive.
KEY_COLLATION = "UNICODE_CI_AI"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unique_violations(df: DataFrame, table: str, *key_sets: list[str]) -> DataFrame:
    """Values of each key that two or more distinct rows share.

    Text keys compare under :data:`KEY_COLLATION`; a key with any NULL never clashes.
    ``key_value`` is the key joined by '|', as the row that sorts lowest has it.

    One pass over the table gives every key of every row, with a hash of the row by which
    exact copies count once, so only keys and hashes are shuffled.
    """
    width = max(map(len, key_sets))
    names = [f"_k{n}" for n in range(width)]

    def key(number: int, keys: list[str]) -> Column:
        parts = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (width - len(keys))
        known = reduce(lambda x, y: x & y, [F.col(k).isNotNull() for k in keys])
        return F.when(known, F.struct(F.lit(number).alias("_set"), F.concat_ws("|", *parts[:len(keys)]).alias("_text"),
                                      *[F.collate(p, KEY_COLLATION).alias(n) for p, n in zip(parts, names)]))

    # Hashes skip NULLs, so where these stand is hashed too.
    row = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    keys = F.array_compact(F.array(*[key(n, k) for n, k in enumerate(key_sets)]))
    labels = F.array(*[F.lit("+".join(k)) for k in key_sets])
    return (df.select(F.xxhash64(*row).alias("_a"), F.xxhash64(F.lit(1), *row).alias("_b"), F.explode(keys).alias("_key"))
            .select("_a", "_b", "_key.*").groupBy("_set", *names)
            .agg(F.count_distinct("_a", "_b").cast("bigint").alias("duplicate_rows"), F.min("_text").alias("key_value"))
            .filter(F.col("duplicate_rows") >= 2)
            .select(F.lit(table).alias("table_name"), F.get(labels, F.col("_set")).alias("constraint_name"),
                    "key_value", "duplicate_rows"))


def foreign_key_violations(child: DataFrame, table: str, column: str,
                           parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL references with no parent row, with the number of distinct
    child rows carrying each.

    The distinct referenced values (partial aggregation collapses a hot value) are
    anti-joined to the parent keys; only child rows carrying a missing value are then
    deduplicated and counted.
    """
    present = child.filter(F.col(column).isNotNull())
    values = present.select(column).distinct()
    parents = parent.select(F.col(parent_column).alias(column)).distinct()
    missing = values.join(parents, column, "left_anti")
    return (present.join(missing, column, "left_semi").dropDuplicates()
            .groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("child_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("bigint").alias("missing_value"), "child_rows"))


def check_violations(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    """(table, check, first column as text) for every row whose check is FALSE.

    A NULL outcome passes, as in SQL.  All checks run in one scan: the names of the
    failing checks are collected per row and exploded; the output is distinct, so a
    repeated row appears once.
    """
    key = df.columns[0]
    failing = F.array_compact(F.array(*[F.when(~pred, F.lit(name)) for name, pred in checks.items()]))
    return (df.select(F.col(key).cast("string").alias("row_key"), F.explode(failing).alias("check_name"))
            .select(F.lit(table).alias("table_name"), "check_name", "row_key")
            .distinct())


def domain_violations(df: DataFrame, table: str, domains: dict[str, tuple[str, ...]]) -> DataFrame:
    """Values outside each column's declared set (NULL included), with the number of
    distinct rows holding each.  Offending rows are filtered before they are
    deduplicated, so only they are shuffled."""
    parts = []
    for column, allowed in domains.items():
        bad = F.col(column).isNull() | ~F.col(column).isin(*allowed)
        parts.append(df.filter(bad).dropDuplicates().groupBy(column)
                     .agg(F.count(F.lit(1)).cast("bigint").alias("bad_rows"))
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             F.col(column).cast("string").alias("bad_value"), "bad_rows"))
    return _union(parts)


def apply_defaults(incoming: DataFrame, defaults: dict[str, object], target_columns: list[str],
                   as_of: Column, stamp: tuple[str, ...] = ("created_at", "updated_at")) -> DataFrame:
    """Fill columns the incoming rows omit from declared defaults.

    Only *omitted* columns are filled: an explicit NULL in a supplied column is kept.
    Omitted creation and update times are stamped with ``as_of``; other omitted
    columns without a default become NULL.  The result has ``target_columns`` order.
    """
    fills = {}
    for c in target_columns:
        if c in incoming.columns:
            continue
        if c in stamp:
            fills[c] = as_of
        elif c in defaults:
            fills[c] = F.lit(defaults[c])
        else:
            fills[c] = F.lit(None)
    return incoming.withColumns(fills).select(*target_columns)


def remap_keys(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace ``column`` values found in ``mapping(old_key, new_key)``; others stay."""
    m = mapping.select(F.col("old_key").alias("_old"), F.col("new_key").alias("_new"))
    return (df.join(m, F.col(column) == F.col("_old"), "left")
            .withColumn(column, F.coalesce(F.col("_new"), F.col(column)).cast(df.schema[column].dataType))
            .drop("_old", "_new"))
