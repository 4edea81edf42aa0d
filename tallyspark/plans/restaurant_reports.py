"""Restaurant KPI views and the reports built on them.

Every view starts from the orders with their recomputed totals, settled or not: settling
never cancels an order nor changes an amount.  "Live" means not CANCELLED;
"collected" means CAPTURED, PARTIALLY_REFUNDED or REFUNDED.  Facts are always
aggregated to the grain of the join key before joining (payments per order, orders
per session, lines per order and item), so nothing is double counted and hot keys
are reduced by partial aggregation before a shuffle.  The dimension tables
(branches, dining tables, menu items) are small and fixed; the planner broadcasts
them on its own size estimate, with no hints.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import DecimalType

from tallyspark.functions.exact import percent, round_money, round_ratio
from tallyspark.plans.restaurant_orders import (AS_OF, COLLECTED, RestaurantTables, current_order_lines,
                                                distinct_payments, ntz, paid_per_order, with_totals)
from tallyspark.sources.tables import read_table


def live() -> F.Column:
    """Orders that are not cancelled."""
    return F.col("status") != F.lit("CANCELLED")


def first_moment(as_of: dt.datetime, days: int) -> F.Column:
    """Midnight ``days`` days before the date of ``as_of``: comparing a raw timestamp with
    it lets the scan skip what is older."""
    return ntz(dt.datetime.combine(as_of.date() - dt.timedelta(days=days), dt.time()))


def _zero(scale: int = 2) -> F.Column:
    return F.lit(0).cast(DecimalType(18, scale))


def daily_branch_sales(settled: DataFrame, branches: DataFrame, payments: DataFrame) -> DataFrame:
    """Per branch and placed date: orders, cancellations, live money and collections."""
    pay = paid_per_order(payments)
    b = branches.select("branch_id", "branch_code", F.col("name").alias("branch_name"))
    o = (settled.join(b, "branch_id").join(pay, "order_id", "left")
         .withColumn("business_date", F.to_date("placed_at")))
    is_live = live()
    return (o.groupBy("branch_id", "branch_code", "branch_name", "business_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.count_if(~is_live).cast("bigint").alias("cancelled_orders"),
        round_money(F.coalesce(F.sum(F.when(is_live, F.col("subtotal_amount"))), _zero())).alias("net_subtotal"),
        round_money(F.coalesce(F.sum(F.when(is_live, F.col("tax_amount") + F.col("service_charge_amount"))),
                               _zero())).alias("taxes_and_service"),
        round_money(F.coalesce(F.sum(F.when(is_live, F.col("total_amount"))), _zero())).alias("gross_order_value"),
        round_ratio(F.sum(F.when(is_live, F.col("total_amount"))), F.count_if(is_live), 2, 2, 12).alias("avg_ticket_size"),
        round_money(F.coalesce(F.sum("_cash"), _zero())).alias("cash_collected"),
        round_money(F.coalesce(F.sum("_tips"), _zero())).alias("tips_collected"),
        percent(F.count_if(F.coalesce(F.col("_failed"), F.lit(False))), F.count(F.lit(1)), 2, 7)
        .alias("payment_issue_rate_pct")))


def menu_item_performance(current_lines: DataFrame, settled: DataFrame, menu_items: DataFrame,
                          branches: DataFrame) -> DataFrame:
    """Per branch (the order's) and menu item, over non-voided lines of live orders.

    Lines are first reduced to one row per (order, item) with their sums, then joined
    to the live orders for the branch, then summed per (branch, item); mix and rank
    are windows over the branch's item rows.
    """
    menu = menu_items.select(F.col("item_id").alias("menu_item_id"), "category_name", "sku",
                             F.col("name").alias("item_name"), "food_cost")
    per_order_item = (current_lines.filter(F.col("item_status") != F.lit("VOIDED"))
                      .join(menu, "menu_item_id")
                      .groupBy("order_id", "menu_item_id")
                      .agg(F.sum("quantity").alias("q"), F.sum("line_subtotal").alias("sub"),
                           F.sum((F.col("unit_price") - F.col("food_cost")) * F.col("quantity")).alias("margin"),
                           F.sum("unit_price").alias("price_sum"), F.count(F.lit(1)).alias("n")))
    live_orders = settled.filter(live()).select("order_id", "branch_id")
    b = branches.select("branch_id", "branch_code", F.col("name").alias("branch_name"))
    per = (per_order_item.join(live_orders, "order_id").join(b, "branch_id")
           .groupBy("branch_id", "branch_code", "branch_name", "menu_item_id")
           .agg(F.sum("q").cast("bigint").alias("units_sold"),
                round_money(F.sum("sub")).alias("gross_sales"),
                round_money(F.sum("margin")).alias("gross_margin"),
                round_ratio(F.sum("price_sum"), F.sum("n"), 2, 2, 12).alias("avg_selling_price")))
    branch_w = Window.partitionBy("branch_id")
    rank_w = Window.partitionBy("branch_id").orderBy(F.col("gross_sales").desc())
    return (per.join(menu.drop("food_cost"), "menu_item_id")
            .select("branch_id", "branch_code", "branch_name", "category_name",
                    F.col("menu_item_id").alias("item_id"), "sku", "item_name", "units_sold",
                    "gross_sales", "gross_margin", "avg_selling_price",
                    percent("gross_sales", F.sum("gross_sales").over(branch_w), 2, 7).alias("revenue_mix_pct"),
                    F.dense_rank().over(rank_w).cast("int").alias("sales_rank_in_branch")))


def _sessions_with_branch(sessions: DataFrame, dining_tables: DataFrame, branches: DataFrame) -> DataFrame:
    t = dining_tables.select("table_id", "branch_id")
    b = branches.select("branch_id", "branch_code", F.col("name").alias("branch_name"))
    return sessions.join(t, "table_id").join(b, "branch_id")


def _orders_per_session(settled: DataFrame) -> DataFrame:
    return settled.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum(F.when(live(), F.col("total_amount"))).alias("_live_value"),
        F.count_if(live()).alias("_live_orders"))


def hourly_demand(sessions: DataFrame, dining_tables: DataFrame, branches: DataFrame,
                  settled: DataFrame) -> DataFrame:
    """Scans, active sessions, orders and live order value per branch, date and hour
    of session start."""
    s = (_sessions_with_branch(sessions, dining_tables, branches)
         .join(_orders_per_session(settled), "session_id", "left"))
    return (s.groupBy("branch_id", "branch_code", "branch_name",
                      F.to_date("started_at").alias("business_date"),
                      F.hour("started_at").cast("int").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("qr_scans"),
                 F.count_if(F.col("status") == F.lit("ACTIVE")).cast("bigint").alias("currently_active_sessions"),
                 F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders_created"),
                 round_money(F.coalesce(F.sum("_live_value"), _zero())).alias("order_value")))


def table_turnover(dining_tables: DataFrame, branches: DataFrame, sessions: DataFrame,
                   settled: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per dining table: sessions, mean and longest whole minutes, live revenue and
    revenue per session; tables without sessions included."""
    minutes = F.timestamp_diff("MINUTE", F.col("started_at"),
                               F.coalesce(F.col("closed_at"), ntz(as_of)))
    per_session = (sessions.select("session_id", "table_id", minutes.alias("_min"))
                   .join(_orders_per_session(settled), "session_id", "left"))
    per_table = per_session.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_min").alias("_sum_min"),
        F.max("_min").alias("_max_min"), F.sum("_live_value").alias("_rev"))
    t = (dining_tables.join(branches.select("branch_id", "branch_code"), "branch_id")
         .join(per_table, "table_id", "left"))
    n = F.coalesce(F.col("_n"), F.lit(0))
    rev = F.coalesce(F.col("_rev"), _zero())
    return t.select(
        "branch_id", "branch_code", "table_id", "table_number", "zone",
        n.cast("bigint").alias("sessions_count"),
        round_ratio(F.col("_sum_min"), F.col("_n"), 1, 0, 10).alias("avg_session_minutes"),
        F.col("_max_min").cast(DecimalType(10, 1)).alias("max_session_minutes"),
        round_money(rev).alias("total_revenue"),
        round_ratio(rev, F.col("_n"), 2, 2, 12).alias("revenue_per_session"))


def payment_funnel(payments: DataFrame) -> DataFrame:
    """Attempts, outcomes, money collected (with tips) and failure rate per created
    date, method and provider."""
    p = distinct_payments(payments)
    st = F.col("status")
    return (p.groupBy(F.to_date("created_at").alias("business_date"), "method", "provider")
            .agg(F.count(F.lit(1)).cast("bigint").alias("payment_attempts"),
                 F.count_if(st == "CAPTURED").cast("bigint").alias("captured_count"),
                 F.count_if(st == "PARTIALLY_REFUNDED").cast("bigint").alias("partially_refunded_count"),
                 F.count_if(st == "REFUNDED").cast("bigint").alias("refunded_count"),
                 F.count_if(st == "FAILED").cast("bigint").alias("failed_count"),
                 round_money(F.coalesce(F.sum(F.when(st.isin(*COLLECTED),
                                                     F.col("captured_amount") + F.col("tip_amount"))),
                                        _zero())).alias("net_collected_amount"))
            .withColumn("failure_rate_pct", percent("failed_count", "payment_attempts", 2, 7)))


KPI_DAYS, RELIABILITY_DAYS = 7, 30


def kpi_board(daily: DataFrame, as_of: dt.datetime = AS_OF, days: int = KPI_DAYS) -> DataFrame:
    """The last ``days`` days (eight calendar dates, no upper bound) of daily sales."""
    since = F.date_sub(F.to_date(ntz(as_of)), days)
    return (daily.filter(F.col("business_date") >= since)
            .select("business_date", "branch_code", "total_orders", "cancelled_orders",
                    "gross_order_value", "cash_collected", "tips_collected", "avg_ticket_size",
                    "payment_issue_rate_pct")
            .orderBy(F.col("business_date").desc(), F.col("branch_code").asc()))


def peak_hours(hourly: DataFrame) -> DataFrame:
    return (hourly.groupBy("branch_code", "hour_of_day")
            .agg(F.sum("qr_scans").cast("bigint").alias("scans"),
                 F.sum("orders_created").cast("bigint").alias("orders"),
                 round_money(F.sum("order_value")).alias("revenue"))
            .orderBy(F.col("branch_code").asc(), F.col("revenue").desc()))


def _margin_ratio_at_least(margin: F.Column, sales: F.Column, bound: float) -> F.Column:
    """margin / sales >= bound, compared exactly as margin >= bound * sales (sales > 0)."""
    return margin >= F.lit(str(bound)).cast(DecimalType(10, 4)) * sales


def menu_reprice_shortlist(perf: DataFrame, min_mix: float = 3.0, max_margin: float = 0.58) -> DataFrame:
    """High revenue share with a thin margin: mix >= min_mix and margin/sales < max_margin."""
    ok = ((F.col("gross_sales") > 0) & F.col("revenue_mix_pct").isNotNull()
          & (F.col("revenue_mix_pct") >= F.lit(str(min_mix)).cast(DecimalType(7, 2)))
          & ~_margin_ratio_at_least(F.col("gross_margin"), F.col("gross_sales"), max_margin))
    return (perf.filter(ok)
            .select("branch_code", "category_name", "item_name", "item_id", "units_sold", "gross_sales",
                    "gross_margin", "revenue_mix_pct", "sales_rank_in_branch")
            .orderBy(F.col("branch_code").asc(), F.col("gross_sales").desc()))


def star_items(perf: DataFrame, min_units: int = 30, min_margin: float = 0.62) -> DataFrame:
    """High volume and high margin: units >= min_units and margin/sales >= min_margin."""
    ok = ((F.col("units_sold") >= min_units) & (F.col("gross_sales") > 0)
          & _margin_ratio_at_least(F.col("gross_margin"), F.col("gross_sales"), min_margin))
    return (perf.filter(ok)
            .select("branch_code", "item_id", "item_name", "units_sold", "gross_sales", "gross_margin",
                    percent("gross_margin", "gross_sales", 2, 10).alias("margin_pct"))
            .orderBy(F.col("branch_code").asc(), F.col("gross_margin").desc()))


def payment_reliability(funnel: DataFrame, as_of: dt.datetime = AS_OF, days: int = RELIABILITY_DAYS) -> DataFrame:
    since = F.date_sub(F.to_date(ntz(as_of)), days)
    return (funnel.filter(F.col("business_date") >= since)
            .groupBy("method", "provider")
            .agg(F.sum("payment_attempts").cast("bigint").alias("attempts"),
                 F.sum("failed_count").cast("bigint").alias("failures"),
                 round_money(F.sum("net_collected_amount")).alias("net_collected"))
            .select("method", "provider", "attempts", "failures",
                    percent("failures", "attempts", 2, 7).alias("fail_rate_pct"), "net_collected")
            .orderBy(F.col("fail_rate_pct").desc(), F.col("attempts").desc()))


def table_productivity(turnover: DataFrame) -> DataFrame:
    return (turnover.select("branch_code", "table_id", "table_number", "zone", "sessions_count",
                            "avg_session_minutes", "total_revenue", "revenue_per_session")
            .orderBy(F.col("branch_code").asc(), F.col("revenue_per_session").desc_nulls_last(),
                     F.col("sessions_count").desc()))


def repeat_customers(sessions: DataFrame, settled: DataFrame, min_visits: int = 3, n: int = 25) -> DataFrame:
    """Top returning guests by lifetime value of live orders (visit_count counts orders)."""
    guests = sessions.filter(F.col("customer_id").isNotNull()).select("session_id", "customer_id")
    pairs = settled.filter(live()).select("session_id", "total_amount").join(guests, "session_id")
    return (pairs.groupBy("customer_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("visit_count"),
                 round_ratio(F.sum("total_amount"), F.count(F.lit(1)), 2, 2, 12).alias("avg_order_value"),
                 round_money(F.sum("total_amount")).alias("lifetime_value"))
            .filter(F.col("visit_count") >= min_visits)
            .orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc())
            .limit(n))


def session_conversion(branches: DataFrame, dining_tables: DataFrame, sessions: DataFrame,
                       orders: DataFrame) -> DataFrame:
    """Share of sessions per branch with at least one order (any status)."""
    ordered = orders.select("session_id").distinct().withColumn("_has", F.lit(True))
    s = _sessions_with_branch(sessions, dining_tables, branches).join(ordered, "session_id", "left")
    return (s.groupBy("branch_code")
            .agg(F.count(F.lit(1)).cast("bigint").alias("sessions"),
                 F.count_if(F.coalesce("_has", F.lit(False))).cast("bigint").alias("sessions_with_order"))
            .withColumn("conversion_rate_pct", percent("sessions_with_order", "sessions", 2, 7))
            .orderBy(F.col("conversion_rate_pct").desc()))


def staff_performance(staff: DataFrame, orders_with_totals: DataFrame, payments: DataFrame) -> DataFrame:
    """Live orders, sales, tips and exact mean service time of every staff member, ranked
    by sales within the branch that employs them."""
    tips = paid_per_order(payments).select("order_id", "_tips")
    micros = F.timestamp_diff("MICROSECOND", F.col("accepted_at"), F.col("served_at"))
    per = (orders_with_totals.filter(live() & F.col("assigned_staff_id").isNotNull())
           .join(tips, "order_id", "left").groupBy(F.col("assigned_staff_id").alias("staff_id"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("value"), F.sum("_tips").alias("tips"),
                F.sum(micros.cast(DecimalType(20, 0))).alias("micros"), F.count(micros).alias("timed")))
    rank = Window.partitionBy("branch_id").orderBy(F.col("order_value").desc())
    return (staff.join(per, "staff_id", "left")
            .select("staff_id", "branch_id", "full_name", "role",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("value", _zero()).cast(DecimalType(18, 2)).alias("order_value"),
                    F.coalesce("tips", _zero()).cast(DecimalType(18, 2)).alias("tips"),
                    round_ratio(F.col("micros"), F.col("timed") * 60_000_000, 2, 0, 12).alias("avg_service_minutes"))
            .withColumn("value_rank", F.dense_rank().over(rank).cast("int")))


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables.

def daily_branch_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RestaurantTables(spark, data_dir)
    return daily_branch_sales(t.totals(), t.branches, t.payments)


def menu_item_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RestaurantTables(spark, data_dir)
    # Settling never cancels an order, so the orders as they are say which are live.
    orders = t.dine_orders.select("order_id", "branch_id", "status").distinct()
    return menu_item_performance(t.current_lines(), orders, t.menu_items, t.branches)


def hourly_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RestaurantTables(spark, data_dir)
    return hourly_demand(t.qr_sessions, t.dining_tables, t.branches, t.totals())


def table_turnover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RestaurantTables(spark, data_dir)
    return table_turnover(t.dining_tables, t.branches, t.qr_sessions, t.totals())


def payment_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_funnel(RestaurantTables(spark, data_dir).payments)


def kpi_board_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals only the orders of the reported days, from the changes of their lines."""
    t = RestaurantTables(spark, data_dir)
    orders = t.dine_orders.filter(F.col("placed_at") >= first_moment(AS_OF, KPI_DAYS))
    ids = orders.select("order_id").distinct()
    items = t.order_lines.join(ids, "order_id", "left_semi").select("order_item_id").distinct()
    # A line may have come from an older order, whose branch then gives its tax rate.
    changes = t.order_lines.join(items, "order_item_id", "left_semi")
    lines = current_order_lines(changes, t.dine_orders, t.menu_items, t.branches)
    payments = t.payments.join(ids, "order_id", "left_semi")
    totals = with_totals(orders, lines, changes, t.branches)
    return kpi_board(daily_branch_sales(totals, t.branches, payments))


def peak_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_hours(hourly_demand_job(spark, data_dir))


def menu_reprice_shortlist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return menu_reprice_shortlist(menu_item_performance_job(spark, data_dir))


def star_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_items(menu_item_performance_job(spark, data_dir))


def payment_reliability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = RestaurantTables(spark, data_dir).payments
    recent = payments.filter(F.col("created_at") >= first_moment(AS_OF, RELIABILITY_DAYS))
    return payment_reliability(payment_funnel(recent))


def table_productivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_productivity(table_turnover_job(spark, data_dir))


def repeat_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RestaurantTables(spark, data_dir)
    return repeat_customers(t.qr_sessions, t.totals())


def session_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RestaurantTables(spark, data_dir)
    return session_conversion(t.branches, t.dining_tables, t.qr_sessions, t.dine_orders)


def staff_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RestaurantTables(spark, data_dir)
    return staff_performance(read_table(spark, data_dir, "staff"), t.totals(), t.payments)
