"""Restaurant order maintenance: lines, prices, totals and payment settlement.

Pricing a line and re-totalling its order are rules a database would run in row
triggers, one row at a time.  Here they run as set-based jobs over the change export
of order lines (one row per committed change, ``change_seq`` giving commit order):

1. **Current lines** -- each line's rows replayed in ``change_seq`` order.  The replay
   only needs "the latest row", "the first row" and "the latest non-NULL price/rate",
   so it is a single ``groupBy(order_item_id)`` with ``max_by``/``min_by``: partial
   aggregation handles a line or order with very many changes, and copies of a change
   (same ``change_seq``) cannot change any of those picks.
2. **Order totals** -- sums over current non-voided lines, the branch service charge,
   discount, and a version number counting the order's distinct changes.
3. **Settlement** -- collected payments plus tips against the total.

Money is decimal throughout and rounded half away from zero at each pricing step (line
subtotal, line tax, service charge), so results are exact to the cent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DecimalType

from tallyspark.session import job_folder, new_run_id
from tallyspark.sources.sinks import latest_committed_run, publish, write_table
from tallyspark.sources.tables import read_table

AS_OF = dt.datetime(2026, 1, 1)

# Payment statuses whose captured amount and tip count as money collected.
COLLECTED = ("CAPTURED", "PARTIALLY_REFUNDED", "REFUNDED")

ORDER_TOTAL_COLUMNS = ["order_id", "subtotal_amount", "tax_amount", "service_charge_amount",
                       "total_amount", "version_no"]

MONEY = DecimalType(10, 2)
RATE = DecimalType(5, 4)


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def ntz(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal, independent of any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id (rows sharing an order_id are identical copies)."""
    return orders.dropDuplicates(["order_id"])


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per payment_id (rows sharing a payment_id are identical copies)."""
    return payments.dropDuplicates(["payment_id"])


def _money(c: Column) -> Column:
    return F.round(c, 2).cast(MONEY)


def _price_line(unit_price: Column, tax_rate: Column, quantity: Column) -> dict[str, Column]:
    subtotal = _money(unit_price * quantity)
    tax = _money(subtotal * tax_rate)
    return {"line_subtotal": subtotal, "line_tax": tax, "line_total": (subtotal + tax).cast(MONEY)}


def order_branches(orders: DataFrame) -> DataFrame:
    """(order_id, branch_id), one row per order (the same dedupe as
    :func:`distinct_orders`, so a plan using both shuffles the orders once)."""
    return distinct_orders(orders).select("order_id", "branch_id")


def line_states(changes: DataFrame, *more: Column) -> DataFrame:
    """What ``changes`` tell about each line: its first and its latest row, and the
    latest known price and tax rate, each with its ``change_seq``; and the aggregates
    ``more``.

    States of the same lines merge (:func:`merge_line_states`), so a kept table takes in
    new changes in any order without the rows it was made from.
    """
    seq = F.col("change_seq")
    return changes.groupBy("order_item_id").agg(
        F.min(F.struct(seq, "order_id", "menu_item_id")).alias("first"),
        F.max(F.struct(seq, "order_id", "menu_item_id", "quantity", "item_status", "op")).alias("last"),
        F.max(F.when(F.col("unit_price").isNotNull(), F.struct(seq, "unit_price"))).alias("price"),
        F.max(F.when(F.col("tax_rate").isNotNull(), F.struct(seq, "tax_rate"))).alias("rate"), *more)


def merge_line_states(kept: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` line states into ``kept`` ones.  Repeated and late changes do no
    harm, and a deleted line stays known, so that a later change can revive it."""
    return kept.unionByName(new).groupBy("order_item_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.max("price").alias("price"), F.max("rate").alias("rate"))


def current_order_lines(order_lines: DataFrame, orders: DataFrame, menu_items: DataFrame,
                        branches: DataFrame) -> DataFrame:
    """The current state of every order line that is not deleted."""
    return price_line_states(line_states(order_lines), orders, menu_items, branches)


def price_line_states(states: DataFrame, orders: DataFrame, menu_items: DataFrame,
                      branches: DataFrame) -> DataFrame:
    """Price the lines that are not deleted.

    Price: the latest non-NULL unit_price, else the first row's menu item base price,
    else 0.  Rate: the latest non-NULL tax_rate, else the tax rate of the branch of the
    first row's order, else 0.  Everything else comes from the latest row.
    """
    menu = menu_items.select(F.col("item_id").alias("first_item"), F.col("base_price"))
    rates = (order_branches(orders)
             .join(branches.select("branch_id", F.col("tax_rate").alias("branch_rate")), "branch_id")
             .select(F.col("order_id").alias("first_order"), "branch_rate"))
    lines = (states.filter(F.col("last.op") != F.lit("DELETE"))
             .select("order_item_id", "last", F.col("first.order_id").alias("first_order"),
                     F.col("first.menu_item_id").alias("first_item"), F.col("price.unit_price").alias("price"),
                     F.col("rate.tax_rate").alias("rate"), F.col("last.change_seq").alias("last_change_seq"))
             .join(menu, "first_item", "left")
             .join(rates, "first_order", "left"))
    unit_price = F.coalesce("price", "base_price", _zero()).cast(MONEY)
    tax_rate = F.coalesce("rate", "branch_rate", F.lit(0).cast(RATE)).cast(RATE)
    priced = lines.select(
        "order_item_id",
        F.col("last.order_id").alias("order_id"),
        F.col("last.menu_item_id").alias("menu_item_id"),
        F.col("last.quantity").alias("quantity"),
        F.col("last.item_status").alias("item_status"),
        unit_price.alias("unit_price"), tax_rate.alias("tax_rate"), "last_change_seq")
    amounts = _price_line(F.col("unit_price"), F.col("tax_rate"), F.col("quantity"))
    return priced.withColumns(amounts).select(
        "order_item_id", "order_id", "menu_item_id", "quantity", "item_status", "unit_price",
        "tax_rate", "line_subtotal", "line_tax", "line_total", "last_change_seq")


def price_order_lines(order_lines: DataFrame, orders: DataFrame, menu_items: DataFrame,
                      branches: DataFrame) -> DataFrame:
    """Price each inserted line as the insert rule does (one row per INSERT change)."""
    inserts = order_lines.filter(F.col("op") == "INSERT").dropDuplicates(["change_seq"])
    menu = menu_items.select(F.col("item_id").alias("menu_item_id"), "base_price")
    rates = (order_branches(orders)
             .join(branches.select("branch_id", F.col("tax_rate").alias("branch_rate")), "branch_id")
             .select("order_id", "branch_rate"))
    priced = (inserts.join(menu, "menu_item_id", "left").join(rates, "order_id", "left")
              .select("change_seq", "order_item_id", "order_id", "quantity",
                      F.coalesce("unit_price", "base_price", _zero()).cast(MONEY).alias("unit_price"),
                      F.coalesce("tax_rate", "branch_rate", F.lit(0).cast(RATE)).cast(RATE).alias("tax_rate")))
    return priced.withColumns(_price_line(F.col("unit_price"), F.col("tax_rate"), F.col("quantity"))).select(
        "change_seq", "order_item_id", "order_id", "unit_price", "tax_rate",
        "line_subtotal", "line_tax", "line_total")


def reprice_order_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Price updated lines as the update rule does: a NULL price or rate falls back to
    the old row's value, then 0 (never to the menu), and the amounts are recomputed.

    ``old`` holds the lines' previous state (order_item_id, unit_price, tax_rate);
    ``new`` the updated rows.
    """
    prev = old.select("order_item_id", F.col("unit_price").alias("_old_price"),
                      F.col("tax_rate").alias("_old_rate"))
    j = new.join(prev, "order_item_id", "left").withColumns({
        "unit_price": F.coalesce("unit_price", "_old_price", _zero()).cast(MONEY),
        "tax_rate": F.coalesce("tax_rate", "_old_rate", F.lit(0).cast(RATE)).cast(RATE)})
    return j.withColumns(_price_line(F.col("unit_price"), F.col("tax_rate"), F.col("quantity"))) \
        .drop("_old_price", "_old_rate")


def line_sums(current_lines: DataFrame) -> DataFrame:
    """Subtotal and tax per order over current non-voided lines."""
    return (current_lines.filter(F.col("item_status") != F.lit("VOIDED"))
            .groupBy("order_id")
            .agg(F.sum("line_subtotal").alias("_sub"), F.sum("line_tax").alias("_tax")))


def change_counts(order_lines: DataFrame) -> DataFrame:
    """Distinct changes carrying each order id (a line moved between orders counts
    for both)."""
    return (order_lines.select("order_id", "change_seq").distinct()
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("_changes")))


def with_totals(orders: DataFrame, current_lines: DataFrame, order_lines: DataFrame,
                branches: DataFrame) -> DataFrame:
    """Distinct orders with subtotal, tax, service charge, total and version number.

    Service = round(subtotal x branch service rate, 2), before the discount;
    total = greatest(subtotal + tax + service - discount, 0); a missing branch counts
    as rate 0; version_no = 1 + distinct changes carrying the order id.
    """
    o = distinct_orders(orders)
    rates = branches.select("branch_id", F.col("service_charge_rate").alias("_svc_rate"))
    j = (o.join(line_sums(current_lines), "order_id", "left")
         .join(change_counts(order_lines), "order_id", "left")
         .join(rates, "branch_id", "left"))
    sub = F.coalesce("_sub", _zero()).cast(MONEY)
    tax = F.coalesce("_tax", _zero()).cast(MONEY)
    svc = _money(sub * F.coalesce("_svc_rate", F.lit(0).cast(RATE)))
    total = F.greatest(sub + tax + svc - F.col("discount_amount"), _zero()).cast(MONEY)
    return (j.withColumns({"subtotal_amount": sub, "tax_amount": tax,
                           "service_charge_amount": svc})
            .withColumn("total_amount", total)
            .withColumn("version_no", (F.coalesce("_changes", F.lit(0)) + 1).cast("bigint"))
            .drop("_sub", "_tax", "_svc_rate", "_changes"))


def retotal_orders(line_history: DataFrame, touched_orders: DataFrame, orders: DataFrame,
                   menu_items: DataFrame, branches: DataFrame) -> DataFrame:
    """Totals of ``touched_orders`` from the complete change history of every line
    that has ever belonged to one of them (copies of a change are dropped here)."""
    history = line_history.dropDuplicates(["change_seq"])
    lines = current_order_lines(history, orders, menu_items, branches)
    order_history = history.join(touched_orders, "order_id", "left_semi")
    touched = distinct_orders(orders).join(touched_orders, "order_id", "left_semi")
    return with_totals(touched, lines, order_history, branches).select(*ORDER_TOTAL_COLUMNS)


def apply_item_changes(history: DataFrame, changes: DataFrame, orders: DataFrame,
                       menu_items: DataFrame, branches: DataFrame) -> DataFrame:
    """Apply a batch of line changes on top of ``history`` and return new totals for
    exactly the orders they touch.

    Touched orders are every order a changed line has ever belonged to (a line moved
    between orders re-totals both); their lines are replayed from the whole history,
    so re-applying a batch or receiving a change twice changes nothing.
    """
    rows = history.unionByName(changes)
    touched_orders = (rows.join(changes.select("order_item_id").distinct(), "order_item_id", "left_semi")
                      .select("order_id").distinct())
    items = rows.join(touched_orders, "order_id", "left_semi").select("order_item_id").distinct()
    return retotal_orders(rows.join(items, "order_item_id", "left_semi"), touched_orders,
                          orders, menu_items, branches)


def paid_per_order(payments: DataFrame) -> DataFrame:
    """Per order: collected captured amount, collected tips, and whether any payment
    failed; over distinct payments."""
    p = distinct_payments(payments)
    collected = F.col("status").isin(*COLLECTED)
    return p.groupBy("order_id").agg(
        F.sum(F.when(collected, F.col("captured_amount"))).alias("_cash"),
        F.sum(F.when(collected, F.col("tip_amount"))).alias("_tips"),
        F.max(F.col("status") == F.lit("FAILED")).alias("_failed"))


def settle(orders_with_totals: DataFrame, payments: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Mark covered orders completed: paid (captured + tips over collected payments)
    reaches a positive total.  A cancelled order keeps its status but still gets a
    completion time; a status is never moved back."""
    paid = paid_per_order(payments)
    j = orders_with_totals.join(paid, "order_id", "left")
    paid_amount = (F.coalesce("_cash", _zero()) + F.coalesce("_tips", _zero())).cast(DecimalType(12, 2))
    covered = (F.col("total_amount") > 0) & (F.col("paid_amount") >= F.col("total_amount"))
    return (j.withColumn("paid_amount", paid_amount)
            .withColumn("_covered", covered)
            .withColumns({
                "status": F.when(F.col("_covered") & (F.col("status") != F.lit("CANCELLED")),
                                 F.lit("COMPLETED")).otherwise(F.col("status")),
                "completed_at": F.when(F.col("_covered"),
                                       F.coalesce(F.col("completed_at"), ntz(as_of)))
                .otherwise(F.col("completed_at")),
            })
            .drop("_covered", "_cash", "_tips", "_failed"))


class RestaurantTables:
    """The raw restaurant tables of one folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        for name in ("branches", "dining_tables", "menu_items", "qr_sessions",
                     "dine_orders", "order_lines", "payments"):
            setattr(self, name, read_table(spark, data_dir, name))

    def current_lines(self) -> DataFrame:
        return current_order_lines(self.order_lines, self.dine_orders, self.menu_items, self.branches)

    def totals(self) -> DataFrame:
        return with_totals(self.dine_orders, self.current_lines(), self.order_lines, self.branches)

    def settled(self, as_of: dt.datetime = AS_OF) -> DataFrame:
        return settle(self.totals(), self.payments, as_of)


def order_totals(orders_with_totals: DataFrame) -> DataFrame:
    return orders_with_totals.select(*ORDER_TOTAL_COLUMNS)


def payment_status(settled: DataFrame) -> DataFrame:
    return settled.select("order_id", "total_amount", "paid_amount", "status", "completed_at")


def refreshed_orders(settled: DataFrame) -> DataFrame:
    return settled.select("order_id", "branch_id", "status", "subtotal_amount", "tax_amount",
                          "service_charge_amount", "total_amount", "version_no", "completed_at")


def billable_orders(orders_with_totals: DataFrame, *more: str) -> DataFrame:
    """Served or completed orders with a positive total, with the amount due and the
    settlement time: completed, else served, else placed + 45 minutes; and the columns
    ``more``."""
    o = orders_with_totals.filter(F.col("status").isin("SERVED", "COMPLETED") & (F.col("total_amount") > 0))
    settle_at = F.coalesce("completed_at", "served_at",
                           F.timestamp_add("MINUTE", F.lit(45), F.col("placed_at")))
    return o.select("order_id", "status", F.col("total_amount").alias("amount_due"),
                    settle_at.alias("settle_at"), *more)


def open_balances(orders_with_totals: DataFrame, payments: DataFrame) -> DataFrame:
    """Billable orders whose money kept after refunds differs from the amount due.

    Kept money is the captured amount of captured and partly refunded payments, without
    tips."""
    kept = (distinct_payments(payments.filter(F.col("status").isin("CAPTURED", "PARTIALLY_REFUNDED")))
            .groupBy("order_id").agg(F.sum("captured_amount").alias("_kept")))
    money = DecimalType(12, 2)
    return (billable_orders(orders_with_totals, "branch_id").join(kept, "order_id", "left")
            .withColumn("kept_amount", F.coalesce("_kept", _zero()).cast(money))
            .withColumn("balance", (F.col("amount_due") - F.col("kept_amount")).cast(money))
            .filter("balance != 0")
            .select("order_id", "branch_id", "amount_due", "kept_amount", "balance",
                    F.when(F.col("kept_amount") == 0, "UNPAID").when(F.col("balance") > 0, "UNDERPAID")
                    .otherwise("OVERPAID").alias("state")))


# Refund reasons by payment status.
FULL_REFUND_REASON = "Guest complaint - full goodwill refund"
PARTIAL_REFUND_REASON = "Item unavailable - partial refund"


def derive_refunds(payments: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One refund per refunded or partly refunded payment: the full amount, or amount
    less captured amount; processed 5 minutes after payment (or after ``as_of``)."""
    # Copies of a payment are identical, so the status filter can run before the dedupe.
    p = distinct_payments(payments.filter(F.col("status").isin("REFUNDED", "PARTIALLY_REFUNDED")))
    full = F.col("status") == F.lit("REFUNDED")
    return p.select(
        "payment_id", "order_id",
        F.when(full, F.col("amount")).otherwise(_money(F.col("amount") - F.col("captured_amount")))
        .cast(MONEY).alias("refund_amount"),
        F.when(full, F.lit(FULL_REFUND_REASON)).otherwise(F.lit(PARTIAL_REFUND_REASON)).alias("reason"),
        F.timestamp_add("MINUTE", F.lit(5),
                        F.coalesce(F.col("paid_at"), ntz(as_of))).alias("processed_at"))


def _pad(c: Column, width: int) -> Column:
    """Decimal text left-padded with zeros to at least ``width`` digits (never cut)."""
    s = c.cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def reference_keys(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Canonical order numbers and payment references with idempotency hashes."""
    o = distinct_orders(orders).select(
        F.lit("ORDER").alias("kind"), F.col("order_id").alias("entity_id"),
        F.concat(F.lit("ORD-"), F.date_format("placed_at", "yyyyMMdd"), F.lit("-"),
                 _pad(F.col("order_id"), 6)).alias("reference"),
        F.lit(None).cast("string").alias("idem_hash"))
    p = distinct_payments(payments).select(
        F.lit("PAYMENT").alias("kind"), F.col("payment_id").alias("entity_id"),
        F.concat(F.lit("PAY-"), _pad(F.col("order_id"), 8), F.lit("-"),
                 F.col("payment_id").cast("string")).alias("reference"),
        F.sha2(F.concat(F.lit("idem-"), F.col("order_id").cast("string"), F.lit("-"),
                        F.col("payment_id").cast("string")), 256).alias("idem_hash"))
    return o.unionByName(p)


def build_audit_log(settled: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One ORDER_PLACED event per order and one PAYMENT_<status> event per payment of
    an existing order, with the order's staff member as actor and a JSON payload that
    keeps NULL members."""
    opts = {"ignoreNullFields": "false"}
    placed = settled.select(
        F.lit("ORDER").alias("entity_type"), F.col("order_id").alias("entity_id"),
        F.lit("ORDER_PLACED").alias("event_type"), F.col("assigned_staff_id").alias("actor_staff_id"),
        F.to_json(F.struct("order_number", "table_id", "status", "total_amount"), opts).alias("payload"),
        F.col("placed_at").alias("created_at"))
    staff = orders.select("order_id", F.col("assigned_staff_id").alias("_actor")).distinct()
    pays = distinct_payments(payments).join(staff, "order_id").select(
        F.lit("PAYMENT").alias("entity_type"), F.col("payment_id").alias("entity_id"),
        F.concat(F.lit("PAYMENT_"), F.col("status")).alias("event_type"),
        F.col("_actor").alias("actor_staff_id"),
        F.to_json(F.struct("order_id", "method", "status", "amount", "captured_amount"), opts).alias("payload"),
        F.coalesce("paid_at", "created_at").alias("created_at"))
    return placed.unionByName(pays)


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables.

def current_order_lines_job(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                            out_root: str | None = None) -> DataFrame:
    """Upsert the change export of ``data_dir`` into the lines table kept in
    ``table_dir`` (a new one when none is given) and return the current lines.

    An export may hold only new changes, or repeat old ones.  Each version is a new
    committed run folder under the table folder, with the line states and the priced
    lines; the previous version is read, never rewritten.
    """
    t = RestaurantTables(spark, data_dir)
    base = table_dir or job_folder(spark, "current_order_lines", out_root)
    previous = latest_committed_run(spark, base) if table_dir else None
    states = line_states(t.order_lines)
    if previous:
        states = merge_line_states(spark.read.schema(states.schema).parquet(f"{previous}/line_states"), states)
    run = f"{base}/run={new_run_id()}" if table_dir else base
    kept = spark.read.schema(states.schema).parquet(write_table(states, f"{run}/line_states"))
    return publish(spark, run, "current_order_lines",
                   price_line_states(kept, t.dine_orders, t.menu_items, t.branches))


def order_revisions(entered: DataFrame, merged: DataFrame, later: DataFrame, orders: DataFrame, menu_items: DataFrame,
                    branches: DataFrame) -> DataFrame:
    """How later line changes altered each order's sales.

    ``entered`` holds the line states as first entered, ``merged`` those after the changes
    ``later``.  One row per order that a later change carries.
    """
    def subtotals(states: DataFrame, name: str) -> DataFrame:
        lines = price_line_states(states, orders, menu_items, branches)
        return line_sums(lines).select("order_id", F.col("_sub").alias(name))

    def money(c) -> Column:
        return F.coalesce(c, _zero()).cast(DecimalType(12, 2))

    return (change_counts(later).withColumnRenamed("_changes", "later_changes")
            .join(subtotals(entered, "before"), "order_id", "left")
            .join(subtotals(merged, "after"), "order_id", "left")
            .select("order_id", "later_changes", money("before").alias("entered_subtotal"),
                    money("after").alias("current_subtotal"),
                    (money("after") - money("before")).cast(DecimalType(12, 2)).alias("adjustment")))


def order_revisions_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Keep a table of the lines as first entered, and merge all later changes into its next
    version, without replaying the first ones."""
    t = RestaurantTables(spark, data_dir)
    changes = t.order_lines
    first_rows = (changes.groupBy("order_item_id")
                  .agg(F.min_by(F.struct("change_seq", "order_id", "menu_item_id", "quantity", "item_status", "op",
                                         "unit_price", "tax_rate"), "change_seq").alias("row"))
                  .select("order_item_id", "row.*"))
    states = line_states(first_rows)
    folder = job_folder(spark, "order_revisions", out_root)
    entered = spark.read.schema(states.schema).parquet(write_table(states, f"{folder}/entered_lines"))
    later = (changes.join(entered.select("order_item_id", F.col("first.change_seq").alias("_entered")), "order_item_id")
             .filter("change_seq > _entered").drop("_entered"))
    merged = publish(spark, folder, "current_lines", merge_line_states(entered, line_states(later)))
    return order_revisions(entered, merged, later, t.dine_orders, t.menu_items, t.branches)


def price_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RestaurantTables(spark, data_dir)
    return price_order_lines(t.order_lines, t.dine_orders, t.menu_items, t.branches)


def order_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_totals(RestaurantTables(spark, data_dir).totals())


def payment_status_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_status(RestaurantTables(spark, data_dir).settled())


def billable_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return billable_orders(RestaurantTables(spark, data_dir).totals())


def open_balances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RestaurantTables(spark, data_dir)
    return open_balances(t.totals(), t.payments)


def derive_refunds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_refunds(read_table(spark, data_dir, "payments"))


def reference_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference_keys(read_table(spark, data_dir, "dine_orders"), read_table(spark, data_dir, "payments"))


def build_audit_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RestaurantTables(spark, data_dir)
    return build_audit_log(t.settled(), t.dine_orders, t.payments)


def assign_order_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tallyspark.operators.sequence import assign_sequence
    from tallyspark.session import checkpoint_root
    checkpoint_root(spark)
    o = distinct_orders(read_table(spark, data_dir, "dine_orders")).select("order_id", "placed_at")
    return assign_sequence(o, ["placed_at", "order_id"], "seq_no")
