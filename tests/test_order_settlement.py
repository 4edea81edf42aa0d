"""Settled orders from two streams, in any batches, against the batch jobs."""

import os
import shutil

from pyspark.sql import functions as F

from tallyspark.plans.payment_changes import apply_payment_changes
from tallyspark.plans.restaurant_orders import RestaurantTables
from tallyspark.sources.tables import read_table
from tallyspark.streaming import order_state
from tests.conftest import data_dir
from tests.test_streaming import _deliver, _rows, _split


def expected(spark, d, changes):
    return apply_payment_changes(RestaurantTables(spark, d).totals(), changes).select(
        "order_id", "total_amount", "peak_paid", "status", "completed_at")


def settled(spark, d, run):
    return order_state.current_orders(spark, d, run).select(
        "order_id", "total_amount", "peak_paid_amount", "status", "completed_at")


def test_any_batches_restarts_and_repeats_equal_the_batch_jobs(spark, scratch):
    d = data_dir("odd")
    lines, payments = read_table(spark, d, "order_lines"), read_table(spark, d, "payment_changes")
    line_files, payment_files = _split(spark, lines, f"{scratch}/l", 3), _split(spark, payments, f"{scratch}/p", 3)
    landing, paid, run = f"{scratch}/lines", f"{scratch}/payments", f"{scratch}/run"
    os.makedirs(landing), os.makedirs(paid)
    # The payments come first, so some orders are judged by totals that are too small.
    _deliver(payment_files, paid, [2, 0])
    order_state.start(spark, landing, d, run, payments_dir=paid, max_files_per_trigger=1)
    _deliver(line_files, landing, [1])
    order_state.start(spark, landing, d, run, payments_dir=paid)
    _deliver(line_files, landing, [0, 2])
    _deliver(payment_files, paid, [1])
    shutil.copy(line_files[1][0], f"{landing}/again-1.parquet")
    shutil.copy(payment_files[2][0], f"{paid}/again-2.parquet")
    order_state.start(spark, landing, d, run, payments_dir=paid, max_files_per_trigger=2)
    assert _rows(settled(spark, d, run), None) == _rows(expected(spark, d, payments), None)


def test_a_late_change_moves_the_peak_and_an_early_completion_is_taken_back(spark, scratch):
    d = data_dir("odd")
    t = RestaurantTables(spark, d)
    order, item = (t.dine_orders.filter("status = 'PLACED' and discount_amount = 0 and branch_id = 1").orderBy("order_id").first().order_id,
                   t.menu_items.orderBy("item_id").first().item_id)
    landing, paid, run = f"{scratch}/lines", f"{scratch}/payments", f"{scratch}/run"
    os.makedirs(landing), os.makedirs(paid)

    def deliver(rows, table, folder, name):  # made-up changes
        df = spark.createDataFrame(rows, read_table(spark, d, table).schema).coalesce(1)
        df.write.parquet(f"{scratch}/{name}")
        file = next(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".parquet"))
        shutil.copy(f"{scratch}/{name}/{file}", f"{folder}/{name}.parquet")
        order_state.start(spark, landing, d, run, payments_dir=paid)
        return settled(spark, d, run).filter(F.col("order_id") == order).first()

    from decimal import Decimal as D
    deliver([(10**12, "INSERT", 10**12, order, item, 1, D("10.00"), D("0.0000"), "SERVED", None, None)], "order_lines", landing, "a")
    first = deliver([(5, "INSERT", 10**12, order, "CAPTURED", D(20), D(0), D("20.00"), None)], "payment_changes", paid, "b")
    assert (first.status, first.peak_paid_amount) == ("COMPLETED", D("20.00")) and first.completed_at is not None
    more = deliver([(10**12 + 1, "INSERT", 10**12 + 1, order, item, 1, D("15.00"), D("0.0000"), "SERVED", None, None)], "order_lines", landing, "c")
    assert (more.status, more.completed_at) == ("PLACED", None)
    # Another payment, taken back before the first came, never adds to it; one in between does.
    late = deliver([(3, "INSERT", 10**12 + 1, order, "CAPTURED", D(9), D(0), D("9.00"), None),
                    (4, "DELETE", 10**12 + 1, order, "CAPTURED", D(9), D(0), D("9.00"), None)], "payment_changes", paid, "d")
    assert (late.status, late.peak_paid_amount) == ("PLACED", D("20.00"))
    last = deliver([(2, "INSERT", 10**12 + 2, order, "CAPTURED", D(9), D(0), D("9.00"), None),
                    (6, "DELETE", 10**12 + 2, order, "CAPTURED", D(9), D(0), D("9.00"), None)], "payment_changes", paid, "e")
    assert (last.status, last.peak_paid_amount) == ("COMPLETED", D("29.00"))


def test_work_follows_the_batch(spark, scratch, monkeypatch):
    """Batches of the same size: the item states that one handles do not grow with the history."""
    d = data_dir("odd")
    ids = [r.order_id for r in read_table(spark, d, "dine_orders").select("order_id").distinct().orderBy("order_id").limit(8).collect()]
    handled, settle = [], order_state.settle_touched

    def counted(touched, *static):
        handled.append((touched.count(), touched.select(F.sum(F.size("order_lines"))).first()[0]))
        return settle(touched, *static)

    monkeypatch.setattr(order_state, "settle_touched", counted)
    for n, order in enumerate(ids):
        rows = [(k, "INSERT", k, order, 1, 2, None, None, "SERVED", None, None) for k in range(n * 4, n * 4 + 4)]  # made-up changes
        spark.createDataFrame(rows, read_table(spark, d, "order_lines").schema).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        order_state.start(spark, f"{scratch}/landing", d, f"{scratch}/run")
    assert [h for h in handled if h[0]] == [(1, 4)] * 8
