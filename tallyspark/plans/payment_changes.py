"""Replaying payment inserts, updates and deletes against order totals.

The settlement rule runs after every payment change, and a completed order never
reverts: an order that was covered at any point stays completed even if the covering
payment is later deleted or refunded.  So the question per order is whether its
running collected amount ever reached its total.

Each change contributes (captured + tip when its status is collected, else 0) to its
order, replacing the payment's previous contribution.  The change feed is turned into
signed deltas per order (a payment moved to another order gives a minus on the old
order and a plus on the new one), and a running sum per order in change order gives
the paid amount after every change.  The per-payment ``lag`` and the per-order running
sum are windows that stream through each group in order with constant state; a very
busy order is sorted (with spill) in one task but never held in memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import DecimalType

from tallyspark.plans.restaurant_orders import AS_OF, COLLECTED, RestaurantTables, ntz
from tallyspark.sources.tables import read_table

AMOUNT = DecimalType(12, 2)


def payment_deltas(changes: DataFrame) -> DataFrame:
    """(order_id, change_seq, delta) rows from a payment change feed with columns
    change_seq, op, payment_id, order_id, status, captured_amount, tip_amount."""
    c = changes.dropDuplicates(["change_seq"])
    contribution = F.when((F.col("op") != "DELETE") & F.col("status").isin(*COLLECTED),
                          F.col("captured_amount") + F.col("tip_amount")).otherwise(F.lit(0))
    w = Window.partitionBy("payment_id").orderBy("change_seq")
    steps = c.select("payment_id", "change_seq", "order_id", contribution.cast(AMOUNT).alias("now")).select(
        "*", F.lag("now").over(w).alias("before"), F.lag("order_id").over(w).alias("before_order"))
    plus = steps.select("order_id", "change_seq", F.col("now").alias("delta"))
    minus = (steps.filter(F.col("before").isNotNull())
             .select(F.col("before_order").alias("order_id"), "change_seq", (-F.col("before")).alias("delta")))
    return plus.unionByName(minus).filter(F.col("delta") != 0)


def apply_payment_changes(orders_with_totals: DataFrame, changes: DataFrame,
                          as_of: dt.datetime = AS_OF) -> DataFrame:
    """Orders with the status and completion time left by replaying ``changes``.

    Adds ``peak_paid`` (the highest running collected amount) and ``paid_amount``
    (after the last change).
    """
    # Net the deltas of one change per order first: an in-place update is a minus
    # and a plus at the same change_seq, which must land in the running sum together.
    d = payment_deltas(changes).groupBy("order_id", "change_seq").agg(F.sum("delta").alias("delta"))
    run = F.sum("delta").over(Window.partitionBy("order_id").orderBy("change_seq")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_order = (d.select("order_id", "delta", run.alias("paid_after"))
                 .groupBy("order_id").agg(F.max("paid_after").alias("peak_paid"),
                                          F.sum("delta").alias("paid_amount")))
    o = (orders_with_totals.join(per_order, "order_id", "left")
         .withColumns({"peak_paid": F.coalesce("peak_paid", F.lit(0)).cast(AMOUNT),
                       "paid_amount": F.coalesce("paid_amount", F.lit(0)).cast(AMOUNT)}))
    ever = (F.col("total_amount") > 0) & (F.col("peak_paid") >= F.col("total_amount"))
    return o.withColumns({
        "status": F.when(ever & (F.col("status") != "CANCELLED"), F.lit("COMPLETED")).otherwise(F.col("status")),
        "completed_at": F.when(ever, F.coalesce("completed_at", ntz(as_of))).otherwise(F.col("completed_at")),
    })


def apply_payment_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole payment change export against the orders' totals."""
    orders = RestaurantTables(spark, data_dir).totals()
    return (apply_payment_changes(orders, read_table(spark, data_dir, "payment_changes"))
            .select("order_id", "total_amount", "peak_paid", "paid_amount", "status", "completed_at"))
