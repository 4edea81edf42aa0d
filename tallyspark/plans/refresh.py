"""Whole jobs: read raw tables, clean or resolve them, write them, write the reports.

Each run writes into a new folder ``<root>/<job>/run=<id>`` and is published by a
``_COMMITTED`` marker once every output exists, so a run replaces the previous one as
a whole and a failed run is never half-visible.  Reports are built from the tables the
run has just written: that cuts the lineage (a lost executor re-reads files instead of
recomputing the cleaning) and lets several reports share one materialised input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyspark.operators import profiling
from tallyspark.plans import (restaurant_orders as ro, restaurant_reports as rr, retail,
                              viewing_imputed as vi, viewing_reports as vr, viewing_strict as vs)
from tallyspark.session import job_folder
from tallyspark.sources.schemas import VIEWING_TABLES
from tallyspark.sources.sinks import mark_committed, write_table, written_counts
from tallyspark.sources.tables import read_table


class Run:
    """Outputs of one run, written under one folder."""

    def __init__(self, spark: SparkSession, job: str, out_root: str | None):
        self.spark = spark
        self.dir = job_folder(spark, job, out_root)
        self.outputs: dict[str, str] = {}

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              listed: bool = True) -> DataFrame:
        path = write_table(df, f"{self.dir}/{name}", partition_by)
        if listed:
            self.outputs[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self) -> DataFrame:
        mark_committed(self.spark, self.dir)
        return written_counts(self.spark, self.outputs)


# ---------------------------------------------------------------------------
# Retail

def retail_refresh(spark: SparkSession, lines: DataFrame, out_root: str | None = None) -> DataFrame:
    """Inspect, repair dates, write the repaired lines, then the reports.

    ``lines`` may be the raw export or a previous run's repaired table: typed dates
    pass through the repair unchanged.
    """
    run = Run(spark, "retail_refresh", out_root)
    run.write("profile/missing_order_dates", retail.missing_order_dates(lines), listed=False)
    run.write("profile/products_per_category", retail.products_per_category(lines), listed=False)
    repaired = run.write("standardize_order_dates", retail.standardize_order_dates(lines))
    run.write("quarterly_sales", retail.quarterly_sales(repaired))
    run.write("discount_impact", retail.discount_impact(repaired))
    run.write("segment_top_categories", retail.segment_top_categories(repaired))
    run.write("employee_profit_share", retail.employee_profit_share(repaired))
    run.write("employee_category_report", retail.employee_category_report(repaired))
    run.write("employee_revenue", retail.employee_revenue(repaired))
    return run.commit()


def retail_refresh_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    return retail_refresh(spark, read_table(spark, data_dir, "store_lines"), out_root)


# ---------------------------------------------------------------------------
# Viewing, strict profile

STRICT_OUTPUTS = {"viewers": "clean_viewers_strict", "titles": "clean_titles_strict",
                  "watch_sessions": "clean_sessions_strict", "title_reviews": "clean_reviews_strict"}


def viewing_strict_refresh(spark: SparkSession, raw: dict[str, DataFrame], out_root: str | None = None) -> DataFrame:
    """Profile the raw text tables, write the four typed tables (sessions partitioned
    by watch date) and the six reports built on them."""
    run = Run(spark, "viewing_strict_refresh", out_root)
    run.write("profile/table_shapes", profiling.table_shapes(raw), listed=False)
    run.write("profile/null_counts", profiling.null_counts(raw), listed=False)
    run.write("profile/duplicate_counts", profiling.duplicate_counts(raw), listed=False)
    typed = {}
    for table, name in STRICT_OUTPUTS.items():
        clean = vs.clean_strict(raw[table], table)
        if table == "watch_sessions":
            ranged = clean.repartitionByRange(F.col("watch_date"), F.col("session_id"))
            typed[table] = run.write(name, ranged.sortWithinPartitions("watch_date"), ["watch_date"])
            typed[table] = typed[table].select(*clean.columns)
        else:
            typed[table] = run.write(name, clean)
    v, t, s, r = (typed[k] for k in ("viewers", "titles", "watch_sessions", "title_reviews"))
    run.write("watch_time_by_plan", vr.watch_time_by_plan(s, v))
    run.write("avg_watch_time_by_genre", vr.avg_watch_time_by_genre(s, t))
    run.write("users_by_country", vr.users_by_country(v))
    run.write("avg_rating_by_device", vr.avg_rating_by_device(r))
    run.write("engagement_by_age_group", vr.engagement_by_age_group(v, s))
    run.write("top_genres_by_watch_time", vr.top_genres_by_watch_time(s, t))
    return run.commit()


def viewing_strict_refresh_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    return viewing_strict_refresh(spark, {t: read_table(spark, data_dir, t) for t in VIEWING_TABLES}, out_root)


# ---------------------------------------------------------------------------
# Viewing, imputing profile

def standardize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names, spaces becoming '_'; two columns mapping to
    one name is an error."""
    names = [c.strip().lower().replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after standardising: {df.columns}")
    return df.toDF(*names)


def viewing_imputed_refresh(spark: SparkSession, raw: dict[str, DataFrame], out_root: str | None = None,
                            print_snapshot: bool = True) -> DataFrame:
    """Snapshot the raw tables, write the four cleaned tables, the analysis table,
    the four summaries and the data behind the charts.

    The snapshot (shapes, missing values per column, duplicate rows) is written and,
    unless ``print_snapshot`` is False, printed: it has one row per table or column.
    """
    raw = {k: standardize_column_names(v) for k, v in raw.items()}
    run = Run(spark, "viewing_imputed_refresh", out_root)
    snapshot = [run.write("profile/table_shapes", profiling.table_shapes(raw), listed=False),
                run.write("profile/null_counts", profiling.null_counts(raw), listed=False),
                run.write("profile/duplicate_counts", profiling.duplicate_counts(raw), listed=False)]
    if print_snapshot:
        for part in snapshot:
            part.show(part.count(), truncate=False)
    v = run.write("clean_viewers_imputed", vi.clean_viewers_imputed(raw["viewers"]))
    t = run.write("clean_titles_imputed", vi.clean_titles_imputed(raw["titles"]))
    s = run.write("clean_sessions_imputed", vi.clean_sessions_imputed(raw["watch_sessions"]))
    r = run.write("clean_reviews_imputed", vi.clean_reviews_imputed(raw["title_reviews"]))
    a = run.write("watch_analysis", vi.watch_analysis(s, v, t))
    run.write("watch_time_by_plan_imputed", vi.watch_time_by_plan_imputed(a))
    run.write("avg_watch_time_by_genre_imputed", vi.avg_watch_time_by_genre_imputed(a))
    run.write("avg_rating_by_device_imputed", vi.avg_rating_by_device_imputed(r))
    run.write("top_countries_imputed", vi.top_countries_imputed(v))
    run.write("watch_time_histogram", vi.watch_time_histogram(a), listed=False)
    run.write("plan_value_counts", vi.plan_value_counts(raw["viewers"]), listed=False)
    return run.commit()


def viewing_imputed_refresh_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    return viewing_imputed_refresh(spark, {t: read_table(spark, data_dir, t) for t in VIEWING_TABLES}, out_root)


# ---------------------------------------------------------------------------
# Restaurant

def restaurant_refresh(spark: SparkSession, tables: ro.RestaurantTables, out_root: str | None = None,
                       as_of: dt.datetime = ro.AS_OF) -> tuple[DataFrame, str]:
    """Resolve and price current lines, total and settle every order, then publish
    the five views, the eight reports and the audit log.

    Returns the settled orders (read back from the run) and the run folder.
    """
    run = Run(spark, "restaurant_refresh", out_root)
    lines = run.write("current_order_lines", tables.current_lines())
    totals = ro.with_totals(tables.dine_orders, lines, tables.order_lines, tables.branches)
    settled = run.write("settled_orders", ro.settle(totals, tables.payments, as_of))
    daily = run.write("daily_branch_sales", rr.daily_branch_sales(settled, tables.branches, tables.payments))
    perf = run.write("menu_item_performance",
                     rr.menu_item_performance(lines, settled, tables.menu_items, tables.branches))
    hourly = run.write("hourly_demand", rr.hourly_demand(tables.qr_sessions, tables.dining_tables,
                                                         tables.branches, settled))
    turnover = run.write("table_turnover", rr.table_turnover(tables.dining_tables, tables.branches,
                                                             tables.qr_sessions, settled, as_of))
    funnel = run.write("payment_funnel", rr.payment_funnel(tables.payments))
    run.write("kpi_board", rr.kpi_board(daily, as_of))
    run.write("peak_hours", rr.peak_hours(hourly))
    run.write("menu_reprice_shortlist", rr.menu_reprice_shortlist(perf))
    run.write("star_items", rr.star_items(perf))
    run.write("payment_reliability", rr.payment_reliability(funnel, as_of))
    run.write("table_productivity", rr.table_productivity(turnover))
    run.write("repeat_customers", rr.repeat_customers(tables.qr_sessions, settled))
    run.write("session_conversion", rr.session_conversion(tables.branches, tables.dining_tables,
                                                          tables.qr_sessions, tables.dine_orders))
    run.write("audit_log", ro.build_audit_log(settled, tables.dine_orders, tables.payments))
    mark_committed(spark, run.dir)
    return ro.refreshed_orders(settled), run.dir


def restaurant_refresh_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    settled, _ = restaurant_refresh(spark, ro.RestaurantTables(spark, data_dir), out_root)
    return settled
