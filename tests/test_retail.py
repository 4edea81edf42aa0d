import datetime as dt
from decimal import Decimal

import pytest

from tallyspark.plans import retail
from tests.oracle import assert_matches_sql

CASES = [
    (retail.standardize_order_dates_job, retail.STANDARDIZE_ORDER_DATES_SQL),
    (retail.quarterly_sales_job, retail.QUARTERLY_SALES_SQL),
    (retail.discount_impact_job, retail.DISCOUNT_IMPACT_SQL),
    (retail.segment_top_categories_job, retail.SEGMENT_TOP_CATEGORIES_SQL),
    (retail.employee_profit_share_job, retail.EMPLOYEE_PROFIT_SHARE_SQL),
    (retail.employee_profit_ratio_job, retail.EMPLOYEE_PROFIT_RATIO_SQL),
    (retail.employee_category_report_job, retail.EMPLOYEE_CATEGORY_REPORT_SQL),
    (retail.employee_revenue_job, retail.EMPLOYEE_REVENUE_SQL),
    (retail.products_per_category_job, retail.PRODUCTS_PER_CATEGORY_SQL),
    (retail.missing_order_dates_job, retail.MISSING_ORDER_DATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retail_reports_match_sql(spark, job, sql, folder):
    from tests.conftest import data_dir
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d)


def _lines(spark, rows):
    schema = ("row_id bigint, order_id string, order_date string, ship_date string, "
              "customer_id string, segment string, product_id string, category string, "
              "id_employee int, sales decimal(14,4), discount decimal(4,2), profit decimal(14,4)")
    return spark.createDataFrame(rows, schema)


def test_date_repair_layouts(spark):
    rows = [(1, "o1", "12/5/2016", "2016/5/12", "c", "s", "p", "X", 1, Decimal(1), Decimal(0), Decimal(1)),
            (2, "o2", "2016-12-05", None, "c", "s", "p", "X", 1, Decimal(1), Decimal(0), Decimal(1)),
            (3, "o3", "2/30/2016", "junk", "c", "s", "p", "X", 1, Decimal(1), Decimal(0), Decimal(1)),
            (3, "o3", "2/30/2016", "junk", "c", "s", "p", "X", 1, Decimal(1), Decimal(0), Decimal(1))]
    out = {r.row_id: r for r in retail.standardize_order_dates(_lines(spark, rows)).collect()}
    assert len(out) == 3
    assert out[1].order_date == dt.date(2016, 12, 5) and out[1].ship_date == dt.date(2016, 12, 5)
    assert out[2].order_date is None and out[3].order_date is None and out[3].ship_date is None
    again = retail.standardize_order_dates(retail.standardize_order_dates(_lines(spark, rows)))
    assert {r.row_id: r.order_date for r in again.collect()} == {k: v.order_date for k, v in out.items()}


def test_discount_bands_boundaries(spark):
    vals = [Decimal("0"), Decimal("0.2"), Decimal("0.5"), Decimal("0.51"), None, Decimal("-0.1")]
    rows = [(i, f"o{i}", "1/1/2016", None, "c", "s", "p", "X", 1, Decimal(1), v, Decimal(1))
            for i, v in enumerate(vals)]
    df = _lines(spark, rows).withColumn("band", retail.discount_level())
    assert [r.band for r in df.orderBy("row_id").collect()] == [
        "No Discount", "Low Discount", "Medium Discount", "High Discount", "High Discount",
        "High Discount"]


def test_segment_ranks_keep_ties(spark):
    profits = [10, 10, 7, 3]
    rows = [(i, f"o{i}", None, None, "c", "Consumer", "p", f"cat{i}", 1, Decimal(1), Decimal(0),
             Decimal(p)) for i, p in enumerate(profits)]
    out = retail.segment_top_categories(_lines(spark, rows)).collect()
    assert sorted(r.profit_rank for r in out) == [1, 1, 2]


def test_profit_share_and_ratio_rules(spark):
    rows = [(1, "o1", None, None, "c", "s", "p", "A", 1, Decimal(1000), Decimal(0), Decimal(150)),
            (2, "o2", None, None, "c", "s", "p", "B", 1, Decimal(10), Decimal(0), Decimal(-50)),
            (3, "o3", None, None, "c", "s", "p", "A", 2, Decimal(0), Decimal(0), Decimal(50)),
            (4, "o4", None, None, "c", "s", "p", "B", 2, Decimal(0), Decimal(0), Decimal(-50))]
    share = {(r.id_employee, r.category): r.profit_percentage
             for r in retail.employee_profit_share(_lines(spark, rows)).collect()}
    assert share[(1, "A")] == Decimal("150.00") and share[(1, "B")] == Decimal("-50.00")
    assert share[(2, "A")] is None and share[(2, "B")] is None
    rows.append((5, "o5", None, None, "c", "s", "p", "C", 3, Decimal(1000), Decimal(0), Decimal(479)))
    ratio = {(r.id_employee, r.category): r.profitability_ratio
             for r in retail.employee_profit_ratio(_lines(spark, rows)).collect()}
    assert len(ratio) == 9
    assert ratio[(3, "C")] == Decimal("0.48")
    assert ratio[(2, "A")] == Decimal("0.00")
    assert ratio[(3, "A")] is None


def test_segment_category_pairs(spark):
    """Made-up baskets: two customers share A and B, one has B only, one no category."""
    bought = [("c1", "A"), ("c1", "B"), ("c1", "A"), ("c2", "B"), ("c2", "A"), ("c3", "B"), ("c4", None)]
    rows = [(i, f"o{i}", None, None, c, "s", "p", k, 1, Decimal(1), Decimal(0), Decimal(1))
            for i, (c, k) in enumerate(bought)]
    got = [tuple(r) for r in retail.segment_category_pairs(_lines(spark, rows)).collect()]
    assert got == [("s", "A", "B", 2, 2, 3, Decimal("1.3333"))]


def test_quarters_have_four_digit_years(spark):
    lines = spark.createDataFrame([("Furnishings", dt.date(999, 5, 1), Decimal("1.5")), ("Furnishings", None, Decimal("2"))],
                                  "category string, order_date date, sales decimal(14,4)")
    assert [tuple(r) for r in retail.quarterly_sales(lines).collect()] == [(None, Decimal("2.00")), ("Q2-0999", Decimal("1.50"))]
