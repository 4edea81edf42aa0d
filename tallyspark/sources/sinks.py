"""Writing results.

Every write goes to a folder created for this run, so a retried or failed run never
deletes anything another run wrote.  A run is published by writing a ``_COMMITTED``
marker once all of its outputs exist; readers take the newest committed run.  Spark's
own output committer makes each table write atomic per folder, so a task lost part way
through a write is simply re-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a new folder (fails rather than overwrite)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def mark_committed(spark: SparkSession, run_dir: str) -> None:
    """Publish a run: create ``<run_dir>/_COMMITTED``."""
    fs, _ = _fs(spark, run_dir)
    jvm = spark.sparkContext._jvm
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{run_dir}/_COMMITTED"), True).close()


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty when it is missing)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_runs(spark: SparkSession, job_dir: str) -> list[str]:
    """The ``run=...`` folders under ``job_dir`` that carry ``_COMMITTED``, oldest first."""
    return [f"{job_dir}/{name}" for name in list_children(spark, job_dir)
            if name.startswith("run=") and path_exists(spark, f"{job_dir}/{name}/_COMMITTED")]


def latest_committed_run(spark: SparkSession, job_dir: str) -> str | None:
    """The newest committed run."""
    return next(reversed(committed_runs(spark, job_dir)), None)


def read_appended(spark: SparkSession, job_dir: str, name: str, schema: StructType) -> DataFrame:
    """A table that every committed run added rows to as ``<run>/<name>``.  A run that failed
    half way added nothing, so running it again does not add its rows twice."""
    paths = [f"{run}/{name}" for run in committed_runs(spark, job_dir)]
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return rows.select(*schema.names)


def written_counts(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    """One row per written output with the row count read back from storage."""
    parts = [spark.read.parquet(path).groupBy().count()
             .select(F.lit(name).alias("output_name"),
                     F.col("count").cast("bigint").alias("rows_written"))
             for name, path in outputs.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def publish(spark: SparkSession, run_dir: str, name: str, df: DataFrame,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as ``<run_dir>/<name>``, commit the run, and return the table as
    read back (columns in the order of ``df``)."""
    path = write_table(df, f"{run_dir}/{name}", partition_by)
    mark_committed(spark, run_dir)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
