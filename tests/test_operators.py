import os
from decimal import Decimal

from tallyspark.operators import derive
from tallyspark.operators.dedupe import dedupe_keep_first
from tallyspark.plans.restaurant_orders import reprice_order_lines
from tallyspark.sources.tables import read_csv_inferred


def test_expand_series(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1)], "k string, c int")
    assert sorted(tuple(r) for r in derive.expand_series(df, "c").select("k", "n").collect()) == \
        [("a", 1), ("a", 2), ("a", 3), ("b", 1)]
    assert derive.expand_series(df, 2).count() == 4


def test_resolve_natural_keys_drops_unknown(spark):
    rows = spark.createDataFrame([("B1", 1), ("B9", 2)], "branch_code string, x int")
    dim = spark.createDataFrame([("B1", 10)], "branch_code string, branch_id bigint")
    assert [tuple(r) for r in derive.resolve_natural_keys(rows, dim, "branch_code", "branch_id").collect()] == [(1, 10)]


def test_round_robin_assign(spark):
    orders = spark.createDataFrame([(1, 0), (1, 1), (1, 2), (1, 3), (2, 5)], "branch_id int, order_id int")
    staff = spark.createDataFrame([(1, "amy"), (1, "bob"), (1, "cal")], "branch_id int, name string")
    got = {r.order_id: r.name for r in derive.round_robin_assign(orders, staff, "branch_id", "order_id",
                                                                 "name", "name").collect()}
    assert got == {0: "amy", 1: "bob", 2: "cal", 3: "amy"}
    kept = {r.order_id: r.name for r in derive.round_robin_assign(orders, staff, "branch_id", "order_id", "name",
                                                                  "name", keep_unmatched=True).collect()}
    assert kept[5] is None


def test_dedupe_keep_first_nulls_last(spark):
    df = spark.createDataFrame([("k", None, "x"), ("k", 2, "y"), ("k", 2, "a"), ("j", None, "z")],
                               "k string, t int, v string")
    got = {r.k: (r.t, r.v) for r in dedupe_keep_first(df, ["k"], ["t", "v"]).collect()}
    assert got == {"k": (2, "a"), "j": (None, "z")}


def test_reprice_falls_back_to_old_then_zero(spark):
    old = spark.createDataFrame([(1, Decimal("6.75"), Decimal("0.1000"))],
                                "order_item_id bigint, unit_price decimal(10,2), tax_rate decimal(5,4)")
    new = spark.createDataFrame([(1, 3, None, None), (2, 2, None, None)],
                                "order_item_id bigint, quantity int, unit_price decimal(10,2), tax_rate decimal(5,4)")
    got = {r.order_item_id: r for r in reprice_order_lines(old, new).collect()}
    assert (got[1].line_subtotal, got[1].line_tax, got[1].line_total) == \
        (Decimal("20.25"), Decimal("2.03"), Decimal("22.28"))
    assert got[2].unit_price == Decimal("0.00") and got[2].line_total == Decimal("0.00")


def test_csv_inferred_missing_tokens(spark, scratch):
    # Made-up rows for the test.
    rows = [("u1", "34", "NA", "Basic"), ("u2", "41", "", "N/A"), ("u3", "29", "Canada", "Premium")]
    spark.createDataFrame(rows, "user_id string, age string, country string, plan string") \
        .coalesce(1).write.option("header", True).csv(os.path.join(scratch, "viewers"))
    df = read_csv_inferred(spark, os.path.join(scratch, "viewers"))
    got = {r.user_id: r for r in df.collect()}
    assert dict(df.dtypes)["age"] == "bigint"
    assert got["u1"].country is None and got["u2"].plan is None and got["u2"].country is None
