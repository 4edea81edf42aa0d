"""Keeping the restaurant tables small: archiving finished orders, forgetting old guests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyspark.operators.references import delete_rows
from tallyspark.plans.restaurant_integrity import KEYS, REFERENCES
from tallyspark.plans.restaurant_orders import distinct_orders, ntz, retotal_orders
from tallyspark.session import cut_lineage, job_folder
from tallyspark.sources.sinks import mark_committed, write_table
from tallyspark.sources.tables import read_table

CUTOFF = dt.datetime(2025, 7, 1)
ORDER_TABLES = ("dine_orders", "order_lines", "payments")


def finished_orders(orders: DataFrame, before: dt.datetime) -> DataFrame:
    """(order_id, branch_id, status, month) of orders placed before a time and then completed
    or cancelled."""
    old = orders.filter((F.col("placed_at") < ntz(before)) & F.col("status").isin("COMPLETED", "CANCELLED"))
    return distinct_orders(old).select("order_id", "branch_id", "status", F.trunc("placed_at", "month").alias("month"))


def monthly_sales(finished: DataFrame, orders: DataFrame, order_lines: DataFrame, payments: DataFrame,
                  menu_items: DataFrame, branches: DataFrame) -> DataFrame:
    """What the finished orders hold, by branch and month: orders, line changes, payments, and
    the value of those that were not cancelled."""
    ids = finished.select("order_id")
    lines = order_lines.join(ids, "order_id", "left_semi")
    # A line may have been on another order before or after, so its whole history counts.
    history = order_lines.join(lines.select("order_item_id").distinct(), "order_item_id", "left_semi")
    totals = retotal_orders(history, ids, orders, menu_items, branches).select("order_id", "total_amount")

    def counted(rows: DataFrame, key: str, name: str) -> DataFrame:
        return (rows.join(ids, "order_id", "left_semi").select("order_id", key).distinct()
                .groupBy("order_id").agg(F.count(key).alias(name)))

    # A change or payment carries one order, so counts of orders add up.
    return (finished.join(counted(order_lines, "change_seq", "changes"), "order_id", "left")
            .join(counted(payments, "payment_id", "paid"), "order_id", "left").join(totals, "order_id", "left")
            .groupBy("branch_id", "month").agg(
                F.count("*").alias("archived_orders"), F.coalesce(F.sum("changes"), F.lit(0)).alias("archived_line_changes"),
                F.coalesce(F.sum("paid"), F.lit(0)).alias("archived_payments"),
                F.coalesce(F.sum(F.when(F.col("status") != "CANCELLED", F.col("total_amount"))), F.lit(0))
                .cast("decimal(18,2)").alias("order_value")))


def archive_finished_orders_job(spark: SparkSession, data_dir: str, before: dt.datetime = CUTOFF,
                                out_root: str | None = None, static_dir: str | None = None) -> DataFrame:
    """Move finished orders placed before a time, with their lines and payments, into a monthly
    archive, and return the monthly sales.

    One run writes everything and commits it at once: ``archive/<table>`` by month,
    ``remaining/<table>.parquet``, and ``monthly_sales``.  The remaining tables are a folder
    like ``data_dir``, so the next run starts from them (with ``static_dir`` for the menu and
    branches); ``read_appended`` reads the archive of all runs.  Rows are moved as they
    are, repeated ones included.
    """
    tables = {name: read_table(spark, data_dir, name) for name in ORDER_TABLES}
    static = [read_table(spark, static_dir or data_dir, name) for name in ("menu_items", "branches")]
    finished = cut_lineage(finished_orders(tables["dine_orders"], before))
    run = job_folder(spark, "archive_finished_orders", out_root)
    for name, rows in tables.items():
        moved = rows.join(finished.select("order_id", "month"), "order_id").select(*rows.columns, "month")
        write_table(moved.repartitionByRange("month", "order_id"), f"{run}/archive/{name}", ["month"])
        write_table(rows.join(finished, "order_id", "left_anti").select(*rows.columns), f"{run}/remaining/{name}.parquet")
    path = write_table(monthly_sales(finished, *tables.values(), *static), f"{run}/monthly_sales")
    mark_committed(spark, run)
    return spark.read.parquet(path)


def inactive_guests(guests: DataFrame, sessions: DataFrame, since: dt.datetime) -> DataFrame:
    """Guests known before a time who started no session from then on: (customer_id,
    sessions_unlinked, last_visit_at)."""
    visits = (sessions.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count("*").alias("visits"), F.max("started_at").alias("last_visit_at")))
    return (guests.filter(F.col("created_at") < ntz(since)).select("customer_id").distinct()
            .join(visits, "customer_id", "left")
            .filter(F.col("last_visit_at").isNull() | (F.col("last_visit_at") < ntz(since)))
            .select("customer_id", F.coalesce("visits", F.lit(0)).cast("bigint").alias("sessions_unlinked"), "last_visit_at"))


def purge_inactive_guests_job(spark: SparkSession, data_dir: str, since: dt.datetime = CUTOFF,
                              out_root: str | None = None) -> DataFrame:
    """Delete guests who have not visited since a time, keep their sessions without them, and
    write both tables anew.  Returns one row for each removed guest."""
    tables = {name: read_table(spark, data_dir, name) for name in ("guests", "qr_sessions")}
    report = cut_lineage(inactive_guests(*tables.values(), since))
    _, kept = delete_rows(tables, KEYS, REFERENCES, "guests", report.select("customer_id"))
    run = job_folder(spark, "purge_inactive_guests", out_root)
    for name, rows in kept.items():
        write_table(rows, f"{run}/{name}.parquet")
    path = write_table(report, f"{run}/report")
    mark_committed(spark, run)
    return spark.read.parquet(path)
