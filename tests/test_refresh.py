import pytest

from tallyspark.plans import refresh, restaurant_sql as rs, retail
from tallyspark.plans import viewing_reports as vr, viewing_strict as vs
from tallyspark.sources.sinks import latest_committed_run
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql, normalized


def _same(a, b):
    assert a.columns == b.columns
    assert normalized(a.collect()) == normalized(b.collect())


def test_retail_refresh_writes_and_reruns(spark, scratch):
    d = data_dir("odd")
    counts = {r.output_name: r.rows_written for r in refresh.retail_refresh_job(spark, d, scratch).collect()}
    assert set(counts) == {"standardize_order_dates", "quarterly_sales", "discount_impact",
                           "segment_top_categories", "employee_profit_share", "employee_category_report",
                           "employee_revenue"}
    run1 = latest_committed_run(spark, f"{scratch}/retail_refresh")
    lines = retail.read_table(spark, d, "store_lines")
    _same(spark.read.parquet(f"{run1}/quarterly_sales"), retail.quarterly_sales_job(spark, d))
    assert counts["standardize_order_dates"] == lines.select("row_id").distinct().count()
    repaired = spark.read.parquet(f"{run1}/standardize_order_dates")
    refresh.retail_refresh(spark, repaired, scratch)
    run2 = latest_committed_run(spark, f"{scratch}/retail_refresh")
    assert run2 != run1
    _same(spark.read.parquet(f"{run2}/standardize_order_dates"), repaired)
    for name in ("quarterly_sales", "employee_revenue", "discount_impact"):
        _same(spark.read.parquet(f"{run2}/{name}"), spark.read.parquet(f"{run1}/{name}"))


def test_viewing_strict_refresh_reads_back(spark, scratch):
    d = data_dir("odd")
    counts = {r.output_name: r.rows_written for r in refresh.viewing_strict_refresh_job(spark, d, scratch).collect()}
    run = latest_committed_run(spark, f"{scratch}/viewing_strict_refresh")
    assert len(counts) == 10
    raw_counts = {t: vs.read_table(spark, d, t).count() for t in vs.RULES}
    for table, name in refresh.STRICT_OUTPUTS.items():
        assert counts[name] == raw_counts[table]
    sessions = spark.read.parquet(f"{run}/clean_sessions_strict")
    _same(sessions.select(*vs.clean_sessions_strict_job(spark, d).columns), vs.clean_sessions_strict_job(spark, d))
    _same(spark.read.parquet(f"{run}/watch_time_by_plan"), vr.watch_time_by_plan_job(spark, d))
    _same(spark.read.parquet(f"{run}/engagement_by_age_group"), vr.engagement_by_age_group_job(spark, d))


def test_standardize_column_names(spark):
    df = spark.createDataFrame([(1, 2)], "` User ID` int, `Age` int")
    assert refresh.standardize_column_names(df).columns == ["user_id", "age"]
    with pytest.raises(ValueError):
        refresh.standardize_column_names(spark.createDataFrame([(1, 2)], "`a b` int, `A_B` int"))


def test_restaurant_refresh(spark, scratch):
    d = data_dir("sf0.01")
    result = refresh.restaurant_refresh_job(spark, d, scratch)
    assert_matches_sql(result, rs.RESTAURANT_REFRESH_SQL, d)
    run = latest_committed_run(spark, f"{scratch}/restaurant_refresh")
    assert_matches_sql(spark.read.parquet(f"{run}/star_items"), rs.STAR_ITEMS_SQL, d)
    assert_matches_sql(spark.read.parquet(f"{run}/kpi_board"), rs.KPI_BOARD_SQL, d)
    assert spark.read.parquet(f"{run}/audit_log").count() > 0
