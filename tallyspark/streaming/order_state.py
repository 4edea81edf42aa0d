"""Orders kept current while line changes and payment changes arrive as streams.

Changes may arrive in any order, twice, and in batches of any size.  The work of a batch
follows what it touches, not the history, as Spark's state store holds one row per key:

1. **Items.** Each feed is grouped by line or payment.  A line's state is its first and
   latest row and its latest known price and rate; a payment's is the set of its changes.
   Both merge whatever arrives, so order and repetition do not matter.  Every batch writes
   the new states of the items it touched.
2. **Orders.** These states are a stream in turn, sent to every order an item ever belonged
   to (a line moved between orders re-totals both) and grouped by order.  Every batch totals
   and settles the orders it touched, by the same functions as the batch jobs.

The current result is the latest row of each order.  A batch that is run again after a
failure writes the same states under the same number, which changes nothing.  An order is
always settled from its own status, so one that an earlier total completed too soon is
taken back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructType

from tallyspark.plans.payment_changes import apply_payment_changes
from tallyspark.plans.restaurant_orders import distinct_orders, line_states, price_line_states, with_totals
from tallyspark.session import cut_lineage, job_folder
from tallyspark.sources.schemas import SCHEMAS
from tallyspark.sources.sinks import path_exists
from tallyspark.sources.tables import read_table
from tallyspark.streaming.common import BATCH, append_batch, file_stream, finish, latest_per_key, start_query, table_files

#: Files of item states that a batch of orders takes in at most; what is left waits.
FILES_PER_BATCH = 1000

RESULT = ("order_id bigint, subtotal_amount decimal(10,2), tax_amount decimal(10,2), "
          "service_charge_amount decimal(10,2), total_amount decimal(10,2), version_no bigint, "
          "peak_paid decimal(12,2), status string, completed_at timestamp_ntz")


def line_items(changes: DataFrame) -> DataFrame:
    """The state of each line, with the changes by the order they name."""
    return line_states(changes, F.collect_set(F.struct("order_id", "change_seq")).alias("changes"))


def payment_items(changes: DataFrame) -> DataFrame:
    """The changes of each payment."""
    return changes.groupBy("payment_id").agg(F.collect_set(F.struct(
        "order_id", "change_seq", "op", "status", "captured_amount", "tip_amount")).alias("changes"))


ITEMS = {"order_lines": line_items, "payment_changes": payment_items}


def items_by_order(items: dict[str, DataFrame]) -> DataFrame:
    """Every version of the items of each order: (order_id, order_lines, payment_changes)."""
    rows = []
    for feed, df in items.items():
        versions = {name: F.struct(*other.columns) if name == feed else F.lit(None).cast(StructType(other.schema.fields))
                    for name, other in items.items()}
        orders = F.array_distinct(F.transform("changes", lambda change: change["order_id"]))
        rows.append(df.select(F.explode(orders).alias("order_id"), *[v.alias(n) for n, v in versions.items()]))
    both = rows[0]
    for more in rows[1:]:
        both = both.unionByName(more)
    return both.groupBy("order_id").agg(*[F.collect_set(name).alias(name) for name in items])


def latest_items(touched: DataFrame, feed: str, key: str) -> DataFrame:
    """The latest version of each item of the touched orders."""
    versions = touched.select(F.inline(feed))
    values = [c for c in versions.columns if c not in (key, BATCH)]
    return versions.groupBy(key).agg(F.max_by(F.struct(*values), BATCH).alias("latest")).select(key, "latest.*")


def settle_touched(touched: DataFrame, orders: DataFrame, menu_items: DataFrame, branches: DataFrame) -> DataFrame:
    """Totals and settlement of the touched orders from the latest state of their items."""
    lines = latest_items(touched, "order_lines", "order_item_id")
    ids = touched.select("order_id")
    # A line's tax rate comes from its first order, which may be another one.
    known = orders.join(ids.union(lines.select("first.order_id")).distinct(), "order_id", "left_semi")
    totals = with_totals(known.join(ids, "order_id", "left_semi"), price_line_states(lines, known, menu_items, branches),
                         lines.select(F.inline("changes")), branches)
    if "payment_changes" in touched.columns:
        payments = latest_items(touched, "payment_changes", "payment_id").select("payment_id", F.inline("changes"))
        totals = apply_payment_changes(totals, payments)
    else:
        totals = totals.withColumn("peak_paid", F.lit(None).cast("decimal(12,2)"))
    return totals.select(*[c.split()[0] for c in RESULT.split(", ")])


def start(spark: SparkSession, source_dir: str, static_dir: str, run_dir: str,
          file_glob: str | None = None, max_files_per_trigger: int | None = None,
          once: bool = True, payments_dir: str | None = None, payments_glob: str | None = None) -> str:
    """Run (or resume) the streams of ``order_lines`` files in ``source_dir`` and, if given,
    of ``payment_changes`` files in ``payments_dir``; the other tables are read from
    ``static_dir``.  Progress and state lie in ``run_dir``."""
    sources = {"order_lines": (source_dir, file_glob)}
    if payments_dir:
        sources["payment_changes"] = (payments_dir, payments_glob)
    queries, items = [], {}
    for feed, (folder, glob) in sources.items():
        out = f"{run_dir}/items/{feed}"
        empty = ITEMS[feed](spark.createDataFrame([], SCHEMAS[feed]))
        if not path_exists(spark, out):
            append_batch(empty, -1, out)
        states = ITEMS[feed](file_stream(spark, folder, feed, glob, max_files_per_trigger))
        queries.append(start_query(states, f"{run_dir}/checkpoints/{feed}",
                                   lambda df, number, out=out: append_batch(df, number, out), once=once))
        items[feed] = (out, StructType(empty.schema.fields).add(BATCH, LongType()))
    if once:
        for query in queries:
            finish(query)

    static = [read_table(spark, static_dir, name) for name in ("dine_orders", "menu_items", "branches")]
    result = f"{run_dir}/orders"
    streams = {feed: spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(path)
               for feed, (path, schema) in items.items()}

    def write_orders(touched: DataFrame, number: int) -> None:
        append_batch(settle_touched(cut_lineage(touched), *static), number, result)

    finish(start_query(items_by_order(streams), f"{run_dir}/checkpoints/orders", write_orders, once=once))
    return result


def current_orders(spark: SparkSession, static_dir: str, run_dir: str) -> DataFrame:
    """Current totals and settlement of every order of ``dine_orders``, also of those that
    no change ever named."""
    orders = distinct_orders(read_table(spark, static_dir, "dine_orders")).select(
        "order_id", "discount_amount", F.col("status").alias("given"), F.col("completed_at").alias("given_at"))
    latest = latest_per_key(spark, f"{run_dir}/orders", ["order_id"], schema_of=spark.createDataFrame([], RESULT))
    zero = F.lit(0).cast("decimal(10,2)")
    untouched = F.col("version_no").isNull()
    return (orders.join(latest, "order_id", "left")
            .select("order_id",
                    *[F.coalesce(c, zero).alias(c) for c in ("subtotal_amount", "tax_amount", "service_charge_amount")],
                    F.coalesce("total_amount", F.greatest(zero - F.col("discount_amount"), zero).cast("decimal(10,2)")).alias("total_amount"),
                    F.coalesce("version_no", F.lit(1).cast("bigint")).alias("version_no"),
                    F.coalesce("peak_paid", F.lit(0).cast("decimal(12,2)")).alias("peak_paid_amount"),
                    F.when(untouched, F.col("given")).otherwise(F.col("status")).alias("status"),
                    F.when(untouched, F.col("given_at")).otherwise(F.col("completed_at")).alias("completed_at")))


def current(spark: SparkSession, static_dir: str, run_dir: str) -> DataFrame:
    """Current totals of every order."""
    return current_orders(spark, static_dir, run_dir).drop("peak_paid_amount", "status", "completed_at")


def order_state_stream_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream all line changes of a folder and return the order totals."""
    run = job_folder(spark, "order_state_stream", out_root)
    start(spark, table_files(data_dir, "order_lines"), data_dir, run)
    return current(spark, data_dir, run)


def order_settlement_stream_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream all line and payment changes of a folder and return the settled orders."""
    run = job_folder(spark, "order_settlement_stream", out_root)
    start(spark, table_files(data_dir, "order_lines"), data_dir, run,
          payments_dir=table_files(data_dir, "payment_changes"))
    return current_orders(spark, data_dir, run).select(
        "order_id", "total_amount", "peak_paid_amount", "status", "completed_at")
