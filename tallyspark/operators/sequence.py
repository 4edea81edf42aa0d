"""Gap-free numbering at scale (a replacement for auto-increment ids).

A window ``row_number()`` with no partition key would pull every row into one task.
Instead the rows are range-partitioned on the ordering keys (Spark samples the keys
to pick balanced boundaries, and because the keys include a unique tie-breaker a hot
value can still be split), sorted inside each partition and numbered there.  Only the
per-partition counts -- one number per partition -- go through a running sum on the
driver, and the resulting offsets are added back by a broadcast join on the
partition number (a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def assign_sequence(df: DataFrame, order_by: list[str], name: str = "seq_no",
                    start: int = 1, partitions: int | None = None) -> DataFrame:
    """Number the rows ``start, start+1, ...`` in ``order_by`` order (ascending).

    ``order_by`` must identify rows uniquely for the numbering to be deterministic.
    The numbered frame is checkpointed to the shared checkpoint folder so the counts
    and the numbers come from the same partitioning, even if tasks are retried.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *[F.col(c).asc_nulls_first() for c in order_by])
              .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order_by])
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    ranged = ranged.withColumns({
        "_part": F.shiftright(F.col("_mid"), _ROW_BITS),
        "_idx": F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
    })
    # One count per partition (not per row) comes back to the driver; the running
    # offsets go out again as a table of one row per partition.
    counts = sorted(tuple(r) for r in ranged.groupBy("_part").agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    offsets_df = spark.createDataFrame(offsets, "_part bigint, _off bigint")
    return (ranged.join(F.broadcast(offsets_df), "_part")
            .withColumn(name, (F.coalesce("_off", F.lit(0)) + F.col("_idx") + F.lit(start)).cast("bigint"))
            .drop("_mid", "_part", "_idx", "_off"))
