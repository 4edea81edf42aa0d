import datetime as dt
from decimal import Decimal

from tallyspark.plans import restaurant_orders as ro
from tallyspark.plans.payment_changes import apply_payment_changes, apply_payment_changes_job
from tests.conftest import data_dir

AS_OF = dt.datetime(2026, 1, 1)


def _orders(spark, status="SERVED"):
    return spark.createDataFrame([(1, status, None, Decimal("18.29")), (2, "SERVED", None, Decimal("10.00"))],
                                 "order_id bigint, status string, completed_at timestamp_ntz, "
                                 "total_amount decimal(10,2)")


def _changes(spark, rows):
    return spark.createDataFrame(rows, "change_seq bigint, op string, payment_id bigint, order_id bigint, "
                                       "status string, captured_amount decimal(10,2), tip_amount decimal(10,2)")


def test_covered_then_deleted_stays_completed(spark):
    ch = _changes(spark, [(1, "INSERT", 7, 1, "CAPTURED", Decimal("18.29"), Decimal("0")),
                          (2, "DELETE", 7, 1, "CAPTURED", Decimal("18.29"), Decimal("0")),
                          (2, "DELETE", 7, 1, "CAPTURED", Decimal("18.29"), Decimal("0"))])
    out = {r.order_id: r for r in apply_payment_changes(_orders(spark), ch, AS_OF).collect()}
    assert out[1].status == "COMPLETED" and out[1].completed_at == AS_OF
    assert out[1].peak_paid == Decimal("18.29") and out[1].paid_amount == Decimal("0.00")
    assert out[2].status == "SERVED" and out[2].completed_at is None


def test_partial_payments_accumulate_and_moves(spark):
    ch = _changes(spark, [(1, "INSERT", 1, 2, "CAPTURED", Decimal("6.00"), Decimal("0")),
                          (2, "INSERT", 2, 2, "FAILED", Decimal("0"), Decimal("0")),
                          (3, "UPDATE", 1, 1, "CAPTURED", Decimal("6.00"), Decimal("0")),
                          (4, "INSERT", 3, 2, "CAPTURED", Decimal("5.00"), Decimal("0"))])
    out = {r.order_id: r for r in apply_payment_changes(_orders(spark), ch, AS_OF).collect()}
    # Order 2 peaks at 6.00 then 5.00 after the move: never covered.
    assert out[2].status == "SERVED" and out[2].peak_paid == Decimal("6.00")
    assert out[1].paid_amount == Decimal("6.00") and out[1].status == "SERVED"


def test_cancelled_gets_time_but_keeps_status(spark):
    ch = _changes(spark, [(1, "INSERT", 7, 1, "REFUNDED", Decimal("17.00"), Decimal("1.29"))])
    out = {r.order_id: r for r in apply_payment_changes(_orders(spark, "CANCELLED"), ch, AS_OF).collect()}
    assert out[1].status == "CANCELLED" and out[1].completed_at == AS_OF


def test_update_in_place_does_not_double_count(spark):
    ch = _changes(spark, [(1, "INSERT", 7, 1, "CAPTURED", Decimal("10.00"), Decimal("0")),
                          (2, "UPDATE", 7, 1, "CAPTURED", Decimal("12.00"), Decimal("0"))])
    out = {r.order_id: r for r in apply_payment_changes(_orders(spark), ch, AS_OF).collect()}
    assert out[1].peak_paid == Decimal("12.00") and out[1].status == "SERVED"


def test_export_replay_ends_at_the_stored_payments(spark):
    d = data_dir("sf0.01")
    settled = {r.order_id: r for r in ro.payment_status_refresh_job(spark, d).collect()}
    replayed = {r.order_id: r for r in apply_payment_changes_job(spark, d).collect()}
    assert {k: r.paid_amount for k, r in replayed.items()} == {k: r.paid_amount for k, r in settled.items()}
    # An order that is covered now was covered at some time.
    assert all(replayed[k].status == "COMPLETED" for k, r in settled.items() if r.status == "COMPLETED")
