import datetime as dt
import json
from decimal import Decimal

import pytest

from tallyspark.plans import restaurant_integrity as ri
from tallyspark.plans import restaurant_orders as ro
from tallyspark.sources.schemas import SCHEMAS
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (ri.unique_violations_job, ri.UNIQUE_VIOLATIONS_SQL),
    (ri.foreign_key_violations_job, ri.FOREIGN_KEY_VIOLATIONS_SQL),
    (ri.check_violations_job, ri.CHECK_VIOLATIONS_SQL),
    (ri.domain_violations_job, ri.DOMAIN_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_integrity_matches_sql(spark, job, sql, folder):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d)


def _frame(spark, table, rows):
    cols = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[table])


def test_unique_keys_ignore_case_and_accents_and_nulls(spark):
    # Made-up payment references for the test.
    pays = _frame(spark, "payments", [
        dict(payment_id=1, payment_reference="Ref-É", provider_transaction_id=None, idempotency_key="a"),
        dict(payment_id=2, payment_reference="ref-e", provider_transaction_id=None, idempotency_key="b"),
        dict(payment_id=3, payment_reference="x", provider_transaction_id=None, idempotency_key="c"),
        dict(payment_id=3, payment_reference="x", provider_transaction_id=None, idempotency_key="c")])
    out = ri.integrity.unique_violations(pays, "payments", ["payment_reference"]).collect()
    assert len(out) == 1 and out[0].duplicate_rows == 2 and out[0].key_value == "Ref-É"
    assert ri.integrity.unique_violations(pays, "payments", ["provider_transaction_id"]).count() == 0
    assert ri.integrity.unique_violations(pays, "payments", ["payment_id"]).count() == 0


def test_checks_null_passes(spark):
    lines = _frame(spark, "order_lines", [
        dict(change_seq=1, quantity=0, unit_price=None, tax_rate=Decimal("0.1")),
        dict(change_seq=2, quantity=5, unit_price=None, tax_rate=None),
        dict(change_seq=3, quantity=None, unit_price=Decimal("-1"), tax_rate=None)])
    out = sorted((r.check_name, r.row_key) for r in
                 ri.integrity.check_violations(lines, "order_lines", ri.checks()["order_lines"]).collect())
    assert out == [("line_price", "3"), ("line_quantity", "1")]


def test_cascade_delete(spark, scratch):
    d = data_dir("odd")
    report = ri.cascade_delete_orders_job(spark, d, out_root=scratch).collect()
    t = ro.RestaurantTables(spark, d)
    paid_orders = {r.order_id for r in t.payments.collect()}
    cancelled = {r.order_id for r in t.dine_orders.collect() if r.status == "CANCELLED"}
    assert {r.order_id for r in report} == cancelled
    for r in report:
        assert r.deleted == (r.order_id not in paid_orders)
    from tallyspark.sources.sinks import latest_committed_run
    run = latest_committed_run(spark, f"{scratch}/cascade_delete_orders")
    kept = {r.order_id for r in spark.read.parquet(f"{run}/dine_orders").collect()}
    deleted = {r.order_id for r in report if r.deleted}
    assert not (kept & deleted)
    kept_lines = {r.order_id for r in spark.read.parquet(f"{run}/order_lines").collect()}
    assert not (kept_lines & deleted)


def test_cascade_delete_matches_sql(spark, scratch):
    d = data_dir("sf0.01")
    assert_matches_sql(ri.cascade_delete_orders_job(spark, d, out_root=scratch), ri.CASCADE_DELETE_ORDERS_SQL, d)


def test_cascade_key_update_renumbers_children(spark, scratch):
    d = data_dir("odd")
    summary = {(r.table_name, r.column_name): r for r in ri.cascade_key_update_job(spark, d, out_root=scratch).collect()}
    assert ("payments", "order_id") in summary and ("dining_tables", "branch_id") in summary
    from tallyspark.sources.sinks import latest_committed_run
    run = latest_committed_run(spark, f"{scratch}/cascade_key_update")
    t = ro.RestaurantTables(spark, d)
    for parent, key in ri.PARENT_KEYS:
        old = {r[0] for r in getattr(t, parent).select(key).collect() if r[0] is not None}
        ids = sorted({r[0] for r in spark.read.parquet(f"{run}/{parent}").select(key).collect() if r[0] is not None})
        assert ids == list(range(max(old) + 1, max(old) + 1 + len(ids))), parent
    # References that had a parent still point at the same parent row.
    old_orders = {r.order_id: r.order_number for r in t.dine_orders.collect()}
    new_orders = {r.order_number: r.order_id for r in spark.read.parquet(f"{run}/dine_orders").collect()}
    old_pays = {r.payment_id: r.order_id for r in t.payments.collect()}
    for p in spark.read.parquet(f"{run}/payments").collect():
        old = old_pays[p.payment_id]
        if old in old_orders:
            assert p.order_id == new_orders[old_orders[old]]
        else:
            assert p.order_id == old
    assert summary[("payments", "order_id")].rows == t.payments.count()


def test_apply_defaults_fills_only_omitted(spark):
    incoming = spark.createDataFrame([(1, "ORD-1", 10, None)],
                                     "order_id bigint, order_number string, session_id bigint, status string")
    out = ri.apply_defaults(incoming, "dine_orders", dt.datetime(2026, 1, 1)).first()
    assert out.status is None
    assert out.discount_amount == Decimal("0.00")
    assert out.placed_at == dt.datetime(2026, 1, 1) and out.created_at == dt.datetime(2026, 1, 1)
    out2 = ri.apply_defaults(incoming.drop("status"), "dine_orders").first()
    assert out2.status == "PLACED"


def test_audit_log_payloads(spark):
    d = data_dir("odd")
    t = ro.RestaurantTables(spark, d)
    log = ro.build_audit_log(t.settled(), t.dine_orders, t.payments)
    rows = log.collect()
    orders = {r.order_id: r for r in t.settled().collect()}
    pays = {r.payment_id: r for r in t.payments.collect()}
    order_rows = [r for r in rows if r.entity_type == "ORDER"]
    assert len(order_rows) == len(orders)
    for r in order_rows:
        p = json.loads(r.payload)
        o = orders[r.entity_id]
        assert set(p) == {"order_number", "table_id", "status", "total_amount"}
        assert p["status"] == o.status and Decimal(str(p["total_amount"])) == o.total_amount
        assert r.actor_staff_id == o.assigned_staff_id and r.created_at == o.placed_at
    pay_rows = [r for r in rows if r.entity_type == "PAYMENT"]
    expected = {k for k, v in pays.items() if v.order_id in orders}
    assert {r.entity_id for r in pay_rows} == expected
    for r in pay_rows:
        p = json.loads(r.payload)
        src = pays[r.entity_id]
        assert r.event_type == "PAYMENT_" + src.status
        assert r.created_at == (src.paid_at or src.created_at)
        assert "order_id" in p and "captured_amount" in p
