import datetime as dt
from decimal import Decimal

import pytest

from tallyspark.plans import restaurant_orders as ro
from tallyspark.plans import restaurant_reports as rr
from tallyspark.plans import restaurant_sql as rs
from tallyspark.sources.schemas import SCHEMAS
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (ro.current_order_lines_job, rs.CURRENT_ORDER_LINES_SQL),
    (ro.price_order_lines_job, rs.PRICE_ORDER_LINES_SQL),
    (ro.order_totals_job, rs.ORDER_TOTALS_SQL),
    (ro.payment_status_refresh_job, rs.PAYMENT_STATUS_REFRESH_SQL),
    (ro.billable_orders_job, rs.BILLABLE_ORDERS_SQL),
    (ro.derive_refunds_job, rs.DERIVE_REFUNDS_SQL),
    (ro.assign_order_sequence_job, rs.ASSIGN_ORDER_SEQUENCE_SQL),
    (ro.reference_keys_job, rs.REFERENCE_KEYS_SQL),
    (rr.daily_branch_sales_job, rs.DAILY_BRANCH_SALES_SQL),
    (rr.menu_item_performance_job, rs.MENU_ITEM_PERFORMANCE_SQL),
    (rr.hourly_demand_job, rs.HOURLY_DEMAND_SQL),
    (rr.table_turnover_job, rs.TABLE_TURNOVER_SQL),
    (rr.payment_funnel_job, rs.PAYMENT_FUNNEL_SQL),
    (rr.kpi_board_job, rs.KPI_BOARD_SQL),
    (rr.peak_hours_job, rs.PEAK_HOURS_SQL),
    (rr.menu_reprice_shortlist_job, rs.MENU_REPRICE_SHORTLIST_SQL),
    (rr.star_items_job, rs.STAR_ITEMS_SQL),
    (rr.payment_reliability_job, rs.PAYMENT_RELIABILITY_SQL),
    (rr.table_productivity_job, rs.TABLE_PRODUCTIVITY_SQL),
    (rr.repeat_customers_job, rs.REPEAT_CUSTOMERS_SQL),
    (rr.session_conversion_job, rs.SESSION_CONVERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restaurant_matches_sql(spark, job, sql, folder):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d)


def _frame(spark, table, rows):
    cols = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[table])


def test_daily_sales_hand_case(spark):
    t0 = dt.datetime(2025, 5, 1, 12, 0)
    branches = _frame(spark, "branches", [dict(branch_id=1, branch_code="B1", name="One")])
    settled = spark.createDataFrame(
        [(1, 1, "SERVED", t0, Decimal("20.00"), Decimal("0"), Decimal("0"), Decimal("20.00")),
         (2, 1, "CANCELLED", t0, Decimal("10.00"), Decimal("0"), Decimal("0"), Decimal("10.00"))],
        "order_id bigint, branch_id bigint, status string, placed_at timestamp_ntz, subtotal_amount decimal(10,2), "
        "tax_amount decimal(10,2), service_charge_amount decimal(10,2), total_amount decimal(10,2)")
    pays = _frame(spark, "payments", [
        dict(payment_id=1, order_id=1, status="FAILED", captured_amount=Decimal("0"), tip_amount=Decimal("0")),
        dict(payment_id=2, order_id=1, status="CAPTURED", captured_amount=Decimal("20.00"), tip_amount=Decimal("0")),
        dict(payment_id=3, order_id=2, status="CAPTURED", captured_amount=Decimal("10.00"), tip_amount=Decimal("0"))])
    r = rr.daily_branch_sales(settled, branches, pays).first()
    assert r.total_orders == 2 and r.gross_order_value == Decimal("20.00")
    assert r.avg_ticket_size == Decimal("20.00") and r.cash_collected == Decimal("30.00")
    assert r.payment_issue_rate_pct == Decimal("50.00")


def test_session_minutes_truncate(spark):
    t0 = dt.datetime(2025, 5, 1, 0, 0, 50)
    tables = _frame(spark, "dining_tables", [dict(table_id=1, branch_id=1), dict(table_id=2, branch_id=1)])
    branches = _frame(spark, "branches", [dict(branch_id=1, branch_code="B1")])
    sessions = _frame(spark, "qr_sessions", [dict(session_id=1, table_id=1, started_at=t0,
                                                   closed_at=dt.datetime(2025, 5, 1, 0, 1, 10))])
    settled = spark.createDataFrame([], "session_id bigint, status string, total_amount decimal(10,2)")
    out = {r.table_id: r for r in rr.table_turnover(tables, branches, sessions, settled).collect()}
    assert out[1].avg_session_minutes == Decimal("0.0") and out[1].sessions_count == 1
    assert out[2].sessions_count == 0 and out[2].total_revenue == Decimal("0.00")
    assert out[2].avg_session_minutes is None and out[2].revenue_per_session is None


def test_repeat_customer_counts_orders(spark):
    sessions = _frame(spark, "qr_sessions", [dict(session_id=1, customer_id=9)])
    settled = spark.createDataFrame([(1, "SERVED", Decimal("10.00"))] * 3,
                                    "session_id bigint, status string, total_amount decimal(10,2)")
    r = rr.repeat_customers(sessions, settled).collect()
    assert len(r) == 1 and r[0].visit_count == 3 and r[0].lifetime_value == Decimal("30.00")


def test_staff_performance(spark):
    """Made-up staff: ranks tie without a gap, and service time keeps its fractions."""
    t0 = dt.datetime(2025, 5, 1, 12, 0)
    staff = _frame(spark, "staff", [dict(staff_id=i, branch_id=1, full_name=f"S{i}", role="SERVER") for i in (1, 2, 3)])
    served = [(1, 1, "SERVED", "10.00", 90), (2, 1, "SERVED", "5.00", 61), (3, 2, "PLACED", "15.00", None),
              (4, 3, "CANCELLED", "99.00", 60)]
    orders = spark.createDataFrame(
        [(o, s, st, Decimal(v), t0, None if sec is None else t0 + dt.timedelta(seconds=sec)) for o, s, st, v, sec in served],
        "order_id long, assigned_staff_id long, status string, total_amount decimal(10,2), "
        "accepted_at timestamp_ntz, served_at timestamp_ntz")
    pays = _frame(spark, "payments", [dict(payment_id=1, order_id=1, status="REFUNDED", tip_amount=Decimal("2.00")),
                                      dict(payment_id=2, order_id=1, status="FAILED", tip_amount=Decimal("3.00"))])
    got = {r.staff_id: tuple(r)[4:] for r in rr.staff_performance(staff, orders, pays).collect()}
    assert got == {1: (2, Decimal("15.00"), Decimal("2.00"), Decimal("1.26"), 1),
                   2: (1, Decimal("15.00"), Decimal("0.00"), None, 1),
                   3: (0, Decimal("0.00"), Decimal("0.00"), None, 2)}
