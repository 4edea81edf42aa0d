"""Shared pieces of the streaming jobs.

Each job reads raw rows as a file stream with the table's declared schema, keeps its
progress (and any aggregation state) in a checkpoint folder, and publishes results
through ``foreachBatch`` by *appending* rows tagged with the micro-batch id to an
output table.  The current result is the row of the highest batch id per key.

Why this is safe: Structured Streaming replays a failed micro-batch with the same id
and the same input, and a stateful aggregation restored from the checkpoint emits the
same rows again, so a replay appends identical rows for that id; a reader that keeps
the highest-id row per key is unaffected.  A write that dies part way leaves only
uncommitted temporary files, which readers ignore.  Nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.sources.schemas import SCHEMAS

BATCH = "batch_id"


def file_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``table`` arriving in ``folder`` (optionally filtered by name)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_files(data_dir: str, table: str) -> str:
    """Where the files of a table of ``data_dir`` lie, be the table one file or a folder of
    many.  It is a pattern that fits only this name, as a stream takes no path of a single file."""
    return f"{data_dir.rstrip('/')}/{{{table}.parquet}}"


def append_batch(df: DataFrame, batch_id: int, path: str) -> None:
    df.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema_of: DataFrame | None = None) -> DataFrame:
    """Rows of the highest batch id per key (NULL keys group together)."""
    from tallyspark.sources.sinks import path_exists
    if not path_exists(spark, path):
        if schema_of is None:
            raise FileNotFoundError(path)
        return schema_of.limit(0)
    df = spark.read.parquet(path)
    values = [c for c in df.columns if c not in keys and c != BATCH]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
            .select(*keys, "_v.*"))


def start_query(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
                output_mode: str = "update", once: bool = True) -> StreamingQuery:
    """Start a query over everything available now (or without an end when ``once`` is False)."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch))
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait for a query and raise its error, if it had one."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def run_to_completion(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
                      output_mode: str = "update", once: bool = True) -> None:
    """Process everything available now (or keep running when ``once`` is False)."""
    finish(start_query(stream, checkpoint, on_batch, output_mode, once))
