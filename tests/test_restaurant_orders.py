import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyspark.plans import restaurant_orders as ro
from tallyspark.sources.schemas import SCHEMAS
from tests.conftest import data_dir

TWO = Decimal("0.01")


def _round(x):
    return x.quantize(TWO, rounding=ROUND_HALF_UP)


def brute_current_lines(spark, d):
    """Replay every line's changes one by one, in change_seq order."""
    t = ro.RestaurantTables(spark, d)
    changes = {r.change_seq: r for r in t.order_lines.collect()}
    menu = {r.item_id: r.base_price for r in t.menu_items.collect()}
    branch_rate = {r.branch_id: r.tax_rate for r in t.branches.collect()}
    order_branch = {r.order_id: r.branch_id for r in t.dine_orders.collect()}
    by_line = {}
    for seq in sorted(changes):
        by_line.setdefault(changes[seq].order_item_id, []).append(changes[seq])
    out = {}
    for item, rows in by_line.items():
        price = rate = None
        for i, r in enumerate(rows):
            if i == 0:
                price = r.unit_price if r.unit_price is not None else menu.get(r.menu_item_id) or Decimal(0)
                if menu.get(r.menu_item_id) is None and r.unit_price is None:
                    price = Decimal(0)
                br = branch_rate.get(order_branch.get(r.order_id))
                rate = r.tax_rate if r.tax_rate is not None else (br if br is not None else Decimal(0))
            else:
                price = r.unit_price if r.unit_price is not None else price
                rate = r.tax_rate if r.tax_rate is not None else rate
        last = rows[-1]
        if last.op == "DELETE":
            continue
        sub = _round(price * last.quantity)
        tax = _round(sub * rate)
        out[item] = (last.order_id, last.menu_item_id, last.quantity, last.item_status,
                     price, rate, sub, tax, sub + tax, last.change_seq)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_lines_match_replay(spark, folder):
    d = data_dir(folder)
    expected = brute_current_lines(spark, d)
    got = {r.order_item_id: tuple(r)[1:] for r in ro.current_order_lines_job(spark, d).collect()}
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == expected[k], (k, got[k], expected[k])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_totals_match_replay(spark, folder):
    d = data_dir(folder)
    lines = brute_current_lines(spark, d)
    t = ro.RestaurantTables(spark, d)
    orders = {r.order_id: r for r in t.dine_orders.collect()}
    svc = {r.branch_id: r.service_charge_rate for r in t.branches.collect()}
    changes = {}
    for r in t.order_lines.collect():
        changes.setdefault(r.order_id, set()).add(r.change_seq)
    got = {r.order_id: r for r in ro.order_totals_job(spark, d).collect()}
    assert got.keys() == orders.keys()
    for oid, o in orders.items():
        mine = [v for v in lines.values() if v[0] == oid and v[3] != "VOIDED"]
        sub = sum((v[6] for v in mine), Decimal(0))
        tax = sum((v[7] for v in mine), Decimal(0))
        service = _round(sub * svc.get(o.branch_id, Decimal(0)))
        total = max(sub + tax + service - o.discount_amount, Decimal(0))
        g = got[oid]
        assert (g.subtotal_amount, g.tax_amount, g.service_charge_amount, g.total_amount) == \
            (sub, tax, service, total), oid
        assert g.version_no == 1 + len(changes.get(oid, ()))


def _frame(spark, table, rows):
    cols = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[table])


T0 = dt.datetime(2025, 3, 1, 12, 0)


def _hand_tables(spark, status="SERVED", payments=()):
    branches = _frame(spark, "branches", [dict(branch_id=1, branch_code="B1", tax_rate=Decimal("0.1000"),
                                               service_charge_rate=Decimal("0.0500"))])
    menu = _frame(spark, "menu_items", [dict(item_id=7, branch_id=1, base_price=Decimal("6.75"),
                                             food_cost=Decimal("2.00"))])
    orders = _frame(spark, "dine_orders", [dict(order_id=1, branch_id=1, status=status, placed_at=T0,
                                                discount_amount=Decimal("5.00"))])
    lines = _frame(spark, "order_lines", [
        dict(change_seq=1, op="INSERT", order_item_id=10, order_id=1, menu_item_id=7, quantity=3,
             item_status="PENDING"),
        dict(change_seq=2, op="INSERT", order_item_id=11, order_id=1, menu_item_id=7, quantity=1,
             item_status="VOIDED")])
    pays = _frame(spark, "payments", list(payments))
    return branches, menu, orders, lines, pays


def test_hand_worked_order(spark):
    branches, menu, orders, lines, pays = _hand_tables(spark)
    cur = {r.order_item_id: r for r in ro.current_order_lines(lines, orders, menu, branches).collect()}
    assert (cur[10].line_subtotal, cur[10].line_tax, cur[10].line_total) == \
        (Decimal("20.25"), Decimal("2.03"), Decimal("22.28"))
    tot = ro.with_totals(orders, ro.current_order_lines(lines, orders, menu, branches), lines, branches).first()
    assert tot.service_charge_amount == Decimal("1.01") and tot.total_amount == Decimal("18.29")
    assert tot.version_no == 3


def test_all_voided_total_is_zero(spark):
    branches, menu, orders, lines, pays = _hand_tables(spark)
    lines = lines.withColumn("item_status", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("VOIDED"))
    tot = ro.with_totals(orders, ro.current_order_lines(lines, orders, menu, branches), lines, branches).first()
    assert tot.total_amount == Decimal("0.00")


@pytest.mark.parametrize("status,expected", [("SERVED", "COMPLETED"), ("CANCELLED", "CANCELLED")])
def test_refunded_payment_with_tip_covers(spark, status, expected):
    pay = dict(payment_id=1, order_id=1, status="REFUNDED", amount=Decimal("18.29"),
               captured_amount=Decimal("17.00"), tip_amount=Decimal("1.29"))
    branches, menu, orders, lines, pays = _hand_tables(spark, status, [pay, pay])
    cur = ro.current_order_lines(lines, orders, menu, branches)
    s = ro.settle(ro.with_totals(orders, cur, lines, branches), pays, dt.datetime(2026, 1, 1)).first()
    assert s.paid_amount == Decimal("18.29")
    assert s.status == expected
    assert s.completed_at == dt.datetime(2026, 1, 1)


def test_refunds_and_reference_keys(spark):
    pays = _frame(spark, "payments", [
        dict(payment_id=5, order_id=42, status="PARTIALLY_REFUNDED", amount=Decimal("10.00"),
             captured_amount=Decimal("12.50"), paid_at=T0),
        dict(payment_id=6, order_id=42, status="REFUNDED", amount=Decimal("3.00"),
             captured_amount=Decimal("3.00")),
        dict(payment_id=7, order_id=42, status="CAPTURED", amount=Decimal("3.00"))])
    r = {x.payment_id: x for x in ro.derive_refunds(pays).collect()}
    assert sorted(r) == [5, 6]
    assert r[5].refund_amount == Decimal("-2.50") and r[5].processed_at == T0 + dt.timedelta(minutes=5)
    assert r[6].refund_amount == Decimal("3.00") and r[6].processed_at == dt.datetime(2026, 1, 1, 0, 5)
    orders = _frame(spark, "dine_orders", [dict(order_id=42, placed_at=T0), dict(order_id=12345678, placed_at=T0)])
    keys = {(x.kind, x.entity_id): x for x in ro.reference_keys(orders, pays).collect()}
    assert keys[("ORDER", 42)].reference == "ORD-20250301-000042"
    assert keys[("ORDER", 12345678)].reference == "ORD-20250301-12345678"
    import hashlib
    assert keys[("PAYMENT", 5)].reference == "PAY-00000042-5"
    assert keys[("PAYMENT", 5)].idem_hash == hashlib.sha256(b"idem-42-5").hexdigest()
    assert keys[("ORDER", 42)].idem_hash is None


def test_assign_sequence_is_gap_free(spark):
    d = data_dir("odd")
    out = ro.assign_order_sequence_job(spark, d).collect()
    t = ro.RestaurantTables(spark, d)
    orders = sorted({(r.placed_at, r.order_id) for r in t.dine_orders.collect()})
    assert len(out) == len(orders)
    by_id = {r.order_id: r.seq_no for r in out}
    assert [by_id[o] for _, o in orders] == list(range(1, len(orders) + 1))


def test_apply_item_changes_in_two_batches_equals_full_totals(spark):
    from pyspark.sql import functions as F
    d = data_dir("odd")
    t = ro.RestaurantTables(spark, d)
    first = t.order_lines.filter(F.pmod(F.col("change_seq"), F.lit(2)) == 0)
    second = t.order_lines.filter(F.pmod(F.col("change_seq"), F.lit(2)) == 1)
    touched = {r.order_id for r in second.select("order_id").distinct().collect()}
    got = {r.order_id: tuple(r) for r in
           ro.apply_item_changes(first, second, t.dine_orders, t.menu_items, t.branches).collect()}
    full = {r.order_id: tuple(r) for r in ro.order_totals(t.totals()).collect()}
    assert touched <= set(got) and set(got) <= set(full)
    for oid, row in got.items():
        assert row == full[oid]


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_kept_lines_take_in_changes_in_any_order(spark):
    """Made-up changes of four lines: only new ones, a late one, repeated ones, and one
    that arrives after a DELETE; each way ends where a full replay does."""
    menu = _frame(spark, "menu_items", [dict(item_id=1, base_price=Decimal("6.75")), dict(item_id=2, base_price=Decimal("9.00"))])
    branches = _frame(spark, "branches", [dict(branch_id=1, tax_rate=Decimal("0.1000"))])
    orders = _frame(spark, "dine_orders", [dict(order_id=1, branch_id=1)])

    def change(seq, line, op="UPDATE", price=None, quantity=1, item=1):
        return dict(change_seq=seq, order_item_id=line, order_id=1, menu_item_id=item, op=op, quantity=quantity,
                    unit_price=price and Decimal(price), item_status="SERVED")

    rows = [change(1, 1, "INSERT", "5.00"), change(2, 2, "INSERT"), change(3, 2, price="4.00"), change(4, 3, "INSERT"),
            change(5, 2, quantity=3), change(6, 3, "DELETE"), change(7, 1, quantity=2), change(8, 3, quantity=4),
            change(9, 4, "INSERT"), change(10, 4, item=2)]
    full = ro.current_order_lines(_frame(spark, "order_lines", rows), orders, menu, branches)
    by_line = {r.order_item_id: (r.unit_price, r.quantity, r.last_change_seq) for r in full.collect()}
    assert by_line == {1: (Decimal("5.00"), 2, 7), 2: (Decimal("4.00"), 3, 5), 3: (Decimal("6.75"), 4, 8),
                       4: (Decimal("6.75"), 1, 10)}
    for first, second in [((1, 2, 3, 4, 5, 6), (7, 8, 9, 10)), ((1, 2, 4, 5, 7), (3, 6, 8, 9, 10)),
                          ((1, 2, 3, 4, 5, 6, 7), range(1, 11)), ((8, 10), (1, 2, 3, 4, 5, 6, 7, 9))]:
        kept, new = (ro.line_states(_frame(spark, "order_lines", [r for r in rows if r["change_seq"] in part]))
                     for part in (first, second))
        merged = ro.price_line_states(ro.merge_line_states(kept, new), orders, menu, branches)
        assert _rows(merged) == _rows(full)


def test_current_lines_table_is_upserted_again(spark, scratch):
    d = data_dir("odd")
    first = _rows(ro.current_order_lines_job(spark, d, table_dir=f"{scratch}/lines"))
    assert _rows(ro.current_order_lines_job(spark, d, table_dir=f"{scratch}/lines")) == first


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_revisions_match_replay(spark, folder):
    d = data_dir(folder)
    t = ro.RestaurantTables(spark, d)
    rows = {r.change_seq: r for r in t.order_lines.collect()}
    entered = {}
    for seq in sorted(rows):
        entered.setdefault(rows[seq].order_item_id, seq)
    first = set(entered.values())
    later = {}
    for seq in rows.keys() - first:
        later[rows[seq].order_id] = later.get(rows[seq].order_id, 0) + 1

    def subtotals(changes):
        sums = {}
        lines = ro.current_order_lines(changes, t.dine_orders, t.menu_items, t.branches)
        for r in lines.collect():
            if r.item_status != "VOIDED":
                sums[r.order_id] = sums.get(r.order_id, Decimal(0)) + r.line_subtotal
        return sums

    before = subtotals(spark.createDataFrame([rows[s] for s in first], t.order_lines.schema))
    after = subtotals(t.order_lines)
    expected = [(o, n, before.get(o, Decimal(0)), after.get(o, Decimal(0)), after.get(o, Decimal(0)) - before.get(o, Decimal(0)))
                for o, n in later.items()]
    assert _rows(ro.order_revisions_job(spark, d)) == sorted(expected)


def test_open_balances(spark):
    """Made-up orders: unpaid, exact, overpaid, refunded and not yet served."""
    orders = spark.createDataFrame(
        [(i, 1, "PLACED" if i == 5 else "SERVED", Decimal("10.00"), None, None, None) for i in range(1, 6)],
        "order_id long, branch_id long, status string, total_amount decimal(10,2), completed_at timestamp_ntz, "
        "served_at timestamp_ntz, placed_at timestamp_ntz")
    paid = [(1, 2, "CAPTURED", "10.00"), (1, 2, "CAPTURED", "10.00"), (2, 3, "CAPTURED", "12.00"),
            (3, 4, "REFUNDED", "10.00"), (4, 4, "PARTIALLY_REFUNDED", "4.00")]
    payments = _frame(spark, "payments", [dict(payment_id=p, order_id=o, status=s, captured_amount=Decimal(a),
                                              tip_amount=Decimal("1.00")) for p, o, s, a in paid])
    got = {r.order_id: (r.balance, r.state) for r in ro.open_balances(orders, payments).collect()}
    assert got == {1: (Decimal("10.00"), "UNPAID"), 3: (Decimal("-2.00"), "OVERPAID"), 4: (Decimal("6.00"), "UNDERPAID")}
