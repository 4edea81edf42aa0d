"""Session construction and the shared work folder.

Jobs that write (refresh jobs, stream state, lineage cuts) place their output under
the folder the cluster names in ``spark.checkpoint.dir``; it must be a shared file
system on a real cluster.  Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tallyspark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC wall clock, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that write")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def job_folder(spark: SparkSession, job: str, out_root: str | None = None) -> str:
    """A fresh folder for one run of ``job``; earlier runs are never touched."""
    base = (out_root or f"{checkpoint_root(spark)}/tallyspark").rstrip("/")
    return f"{base}/{job}/run={new_run_id()}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from the files.

    Used where one expensive intermediate (a deduplication shuffle, a multi-way join)
    feeds both a small global statistic and the main result: the statistic and the
    result then read the checkpoint instead of recomputing the plan, and a lost
    executor re-reads files rather than replaying the lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_few(df, rows: int = 500_000):
    """``df``, materialised, and marked for broadcast if it has at most ``rows`` rows.

    Meant for narrow rows (ids and numbers), so that this is some ten megabytes at most; a
    larger one is joined by a shuffle.
    """
    from pyspark.sql import functions as F
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= rows else df
