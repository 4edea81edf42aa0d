"""Reports on a few made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tallyspark.plans import restaurant_integrity as ri
from tallyspark.plans import restaurant_orders as ro
from tallyspark.plans import restaurant_reports as rr
from tallyspark.plans import retail


def at(day, hour=12, minute=0):
    return dt.datetime(2025, 12, day, hour, minute)


@pytest.fixture(scope="module")
def shop(spark):
    """Two branches; B has one table and one order, which was cancelled."""
    def table(columns, *rows):
        return spark.createDataFrame(list(rows), columns)

    return {
        "branches": table("branch_id long, branch_code string, name string", (1, "A", "Abbey"), (2, "B", "Barn")),
        "tables": table("table_id long, branch_id long, table_number string, zone string", (10, 1, "1", "bar"), (11, 1, "2", "bar"), (20, 2, "1", "hall")),
        "sessions": table("session_id long, table_id long, status string, started_at timestamp_ntz, closed_at timestamp_ntz",
                          (1, 10, "CLOSED", at(30, 12), at(30, 13)), (2, 10, "ACTIVE", at(30, 12, 59), None), (3, 11, "CLOSED", at(30, 13), at(30, 13, 30)),
                          (4, 20, "CLOSED", at(1, 9), at(1, 10)), (5, 99, "CLOSED", at(1, 9), at(1, 10))),
        "orders": table("order_id long, session_id long, branch_id long, status string, total_amount decimal(10,2)",
                        (100, 1, 1, "COMPLETED", D("50.00")), (101, 1, 1, "PLACED", D("10.00")), (102, 3, 1, "CANCELLED", D("99.00")), (103, 4, 2, "CANCELLED", D("7.00"))),
        "menu": table("item_id long, category_name string, sku string, name string, food_cost decimal(10,2)",
                      (7, "Soup", "s7", "Broth", D("1.00")), (8, "Fish", "f8", "Trout", D("9.00"))),
        "lines": table("order_id long, menu_item_id long, item_status string, quantity int, unit_price decimal(10,2), line_subtotal decimal(10,2)",
                       (100, 7, "SERVED", 30, D("3.00"), D("90.00")), (101, 7, "SERVED", 2, D("4.00"), D("8.00")), (100, 8, "SERVED", 1, D("10.00"), D("10.00")),
                       (100, 8, "VOIDED", 5, D("10.00"), D("50.00")), (102, 8, "SERVED", 1, D("10.00"), D("10.00")), (100, 55, "SERVED", 1, D("1.00"), D("1.00"))),
    }


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_menu(spark, shop):
    menu = rr.menu_item_performance(shop["lines"], shop["orders"], shop["menu"], shop["branches"])
    # Margin of broth: 30 x 2.00 + 2 x 3.00; its share: 98 of 108.
    assert rows(menu) == [(1, "A", "Abbey", "Fish", 8, "f8", "Trout", 1, D("10.00"), D("1.00"), D("10.00"), D("9.26"), 2),
                          (1, "A", "Abbey", "Soup", 7, "s7", "Broth", 32, D("98.00"), D("66.00"), D("3.50"), D("90.74"), 1)]
    assert rows(rr.star_items(menu)) == [("A", 7, "Broth", 32, D("98.00"), D("66.00"), D("67.35"))]
    assert [r.item_id for r in rr.menu_reprice_shortlist(menu).collect()] == [8]


def test_demand_and_conversion(spark, shop):
    hourly = rr.hourly_demand(shop["sessions"], shop["tables"], shop["branches"], shop["orders"])
    day = dt.date(2025, 12, 30)
    assert rows(hourly) == [(1, "A", "Abbey", day, 12, 2, 1, 2, D("60.00")), (1, "A", "Abbey", day, 13, 1, 0, 1, D("0.00")),
                            (2, "B", "Barn", dt.date(2025, 12, 1), 9, 1, 0, 1, D("0.00"))]
    assert [tuple(r) for r in rr.peak_hours(hourly).collect()] == [("A", 12, 2, 2, D("60.00")), ("A", 13, 1, 1, D("0.00")), ("B", 9, 1, 1, D("0.00"))]
    conversion = rr.session_conversion(shop["branches"], shop["tables"], shop["sessions"], shop["orders"])
    assert [tuple(r) for r in conversion.collect()] == [("B", 1, 1, D("100.00")), ("A", 3, 2, D("66.67"))]


def test_tables(spark, shop):
    turnover = rr.table_turnover(shop["tables"], shop["branches"], shop["sessions"], shop["orders"], as_of=at(30, 14))
    # Table 10: 60 and 61 minutes, and 60.00 of live orders.
    assert [tuple(r) for r in rr.table_productivity(turnover).collect()] == [
        ("A", 10, "1", "bar", 2, D("60.5"), D("60.00"), D("30.00")), ("A", 11, "2", "bar", 1, D("30.0"), D("0.00"), D("0.00")),
        ("B", 20, "1", "hall", 1, D("60.0"), D("0.00"), D("0.00"))]


def test_payments(spark):
    kind = ("payment_id long, created_at timestamp_ntz, method string, provider string, status string, "
            "captured_amount decimal(10,2), tip_amount decimal(10,2)")
    pays = [(1, at(31), "CARD", "x", "CAPTURED", D("10.00"), D("1.00")), (1, at(31), "CARD", "x", "CAPTURED", D("10.00"), D("1.00")),
            (2, at(31, 1), "CARD", "x", "FAILED", D("5.00"), D("0.00")), (3, at(31), "CARD", "x", "REFUNDED", D("4.00"), D("0.50")),
            (4, at(2), "CARD", "x", "FAILED", D("0.00"), D("0.00")), (5, dt.datetime(2025, 12, 1, 23), "CASH", "y", "FAILED", D("0.00"), D("0.00"))]
    funnel = rr.payment_funnel(spark.createDataFrame(pays, kind))
    assert rows(funnel)[-1] == (dt.date(2025, 12, 31), "CARD", "x", 3, 1, 0, 1, 1, D("15.50"), D("33.33"))
    assert rows(rr.payment_reliability(funnel, as_of=dt.datetime(2026, 1, 1))) == [("CARD", "x", 4, 2, D("50.00"), D("15.50"))]


def test_kpi_board_has_eight_dates(spark):
    kind = ("business_date date, branch_code string, total_orders long, cancelled_orders long, gross_order_value int, cash_collected int, "
            "tips_collected int, avg_ticket_size int, payment_issue_rate_pct int, other int")
    daily = spark.createDataFrame([(dt.date(2025, 12, d), b, 1, 0, 1, 1, 1, 1, 0, 0) for d in range(20, 32) for b in "BA"], kind)
    got = [(r.business_date.day, r.branch_code) for r in rr.kpi_board(daily, as_of=dt.datetime(2026, 1, 1, 8)).collect()]
    assert got == [(d, b) for d in range(31, 24, -1) for b in "AB"]  # from 25 December on


def test_billable_orders(spark):
    orders = spark.createDataFrame(
        [(1, "SERVED", D("5.00"), at(1, 10), None, None), (2, "COMPLETED", D("5.00"), at(1, 10), at(1, 11), at(1, 12)), (3, "SERVED", D("5.00"), at(1, 10), at(1, 11), None),
         (4, "SERVED", D("0.00"), at(1), None, None), (5, "PLACED", D("5.00"), at(1), None, None)],
        "order_id long, status string, total_amount decimal(10,2), placed_at timestamp_ntz, served_at timestamp_ntz, completed_at timestamp_ntz")
    assert {r.order_id: r.settle_at for r in ro.billable_orders(orders).collect()} == {1: at(1, 10, 45), 2: at(1, 12), 3: at(1, 11)}


def test_references_and_domains(spark):
    child = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (3, 6), (4, None), (5, 1)], "id long, parent long")
    parents = spark.createDataFrame([(1,), (2,)], "key long")
    assert rows(ri.integrity.foreign_key_violations(child, "c", "parent", parents, "key")) == [("c", "parent", 5, 2), ("c", "parent", 6, 1)]
    values = spark.createDataFrame([(1, "ON"), (2, "on"), (3, "on"), (3, "on"), (4, None)], "id long, state string")
    assert rows(ri.integrity.domain_violations(values, "v", {"state": ("ON", "OFF")})) == [("v", "state", "on", 2), ("v", "state", None, 1)]


def test_employees(spark):
    kind = "row_id long, id_employee int, category string, order_date date, sales decimal(14,4), profit decimal(14,4)"
    lines = spark.createDataFrame([
        (1, 3, "Art", dt.date(2016, 12, 1), D("10"), D("2.5")), (1, 3, "Art", dt.date(2016, 12, 1), D("10"), D("2.5")),
        (2, 3, "Art", dt.date(2017, 1, 1), D("20"), D("-1")), (3, 3, "Pens", dt.date(2016, 12, 31), D("0"), D("1")), (4, None, "Art", None, D("4"), D("1"))], kind)
    assert [tuple(r) for r in retail.employee_category_report(lines).collect()] == [
        (None, "Art", D("4.00"), D("1.00"), None), (3, "Art", D("30.00"), D("1.50"), D("0.05")), (3, "Pens", D("0.00"), D("1.00"), D("0.00"))]
    repaired = retail.distinct_lines(lines)
    assert tuple(retail.employee_revenue(repaired).first()) == (D("10.00"), D("3.50"))
    assert tuple(retail.employee_revenue(repaired, employee=9).first()) == (None, None)
