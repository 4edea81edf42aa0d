"""Streams fed from landing folders that receive the table in several files, with
stops, restarts and re-delivered rows; results must equal the batch jobs."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import restaurant_orders as ro
from tallyspark.plans import restaurant_reports as rr
from tallyspark.plans.viewing_strict import clean_sessions_strict
from tallyspark.sources.tables import read_table
from tallyspark.streaming import daily_title_watch, order_state, payment_funnel
from tests.conftest import data_dir


def _split(spark, df, folder, parts, order_col=None):
    """Write ``df`` as ``parts`` files, one file per sub-folder write, in a fixed order."""
    os.makedirs(folder, exist_ok=True)
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    files = []
    for i in range(parts):
        tmp = f"{folder}_tmp{i}"
        keyed.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        files.append((f"{tmp}/{src}", f"part-{i:03d}.parquet"))
    return files


def _deliver(files, landing, which):
    for i in which:
        src, name = files[i]
        shutil.copy(src, f"{landing}/{name}")


def _rows(df, keys):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_daily_title_watch_restart_equals_batch(spark, scratch):
    d = data_dir("odd")
    raw = read_table(spark, d, "watch_sessions")
    landing = f"{scratch}/landing"
    files = _split(spark, raw, f"{scratch}/parts", 5)
    os.makedirs(landing)
    run = f"{scratch}/run"
    _deliver(files, landing, [3, 0])
    daily_title_watch.start(spark, landing, run, max_files_per_trigger=1)
    _deliver(files, landing, [4, 1, 2])
    daily_title_watch.start(spark, landing, run, max_files_per_trigger=2)
    # Offering the same files again changes nothing.
    daily_title_watch.start(spark, landing, run)
    got = daily_title_watch.current(spark, run)
    expected = daily_title_watch.daily_title_watch(clean_sessions_strict(raw))
    assert _rows(got, None) == _rows(expected, None)


def test_payment_funnel_stream_counts_redelivery_once(spark, scratch):
    d = data_dir("odd")
    raw = read_table(spark, d, "payments")
    files = _split(spark, raw, f"{scratch}/parts", 4)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    run = f"{scratch}/run"
    _deliver(files, landing, [2, 0])
    payment_funnel.start(spark, landing, run, max_files_per_trigger=1)
    _deliver(files, landing, [1, 3])
    # The same rows re-delivered under a new file name, in a later batch.
    shutil.copy(files[0][0], f"{landing}/again-000.parquet")
    payment_funnel.start(spark, landing, run, max_files_per_trigger=1)
    got = payment_funnel.current(spark, run)
    expected = rr.payment_funnel(raw)
    assert _rows(got, None) == _rows(expected, None)


def test_order_state_stream_matches_batch(spark, scratch):
    d = data_dir("odd")
    lines = read_table(spark, d, "order_lines")
    files = _split(spark, lines, f"{scratch}/parts", 4)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    run = f"{scratch}/run"
    _deliver(files, landing, [3])
    order_state.start(spark, landing, d, run, max_files_per_trigger=1)
    _deliver(files, landing, [1, 0])
    shutil.copy(files[3][0], f"{landing}/again-003.parquet")
    order_state.start(spark, landing, d, run, max_files_per_trigger=1)
    _deliver(files, landing, [2])
    order_state.start(spark, landing, d, run)
    got = order_state.current(spark, d, run)
    expected = ro.order_totals(ro.RestaurantTables(spark, d).totals())
    assert _rows(got, None) == _rows(expected, None)


@pytest.mark.parametrize("job,batch", [
    (daily_title_watch.daily_title_watch_stream_job,
     lambda s, d: daily_title_watch.daily_title_watch(clean_sessions_strict(read_table(s, d, "watch_sessions")))),
    (payment_funnel.payment_funnel_stream_job, lambda s, d: rr.payment_funnel(read_table(s, d, "payments"))),
    (order_state.order_state_stream_job, lambda s, d: ro.order_totals(ro.RestaurantTables(s, d).totals())),
])
def test_stream_jobs_on_table_folder(spark, scratch, job, batch):
    d = data_dir("sf0.01")
    assert _rows(job(spark, d, out_root=scratch), None) == _rows(batch(spark, d), None)


@pytest.mark.parametrize("job,tables", [
    (daily_title_watch.daily_title_watch_stream_job, ["watch_sessions"]),
    (payment_funnel.payment_funnel_stream_job, ["payments"]),
    (order_state.order_state_stream_job, ["order_lines", "dine_orders", "menu_items", "branches"]),
    (order_state.order_settlement_stream_job, ["order_lines", "payment_changes", "dine_orders", "menu_items", "branches"]),
])
def test_stream_jobs_read_tables_of_many_files(spark, scratch, job, tables):
    d = data_dir("odd")
    for table in tables:
        read_table(spark, d, table).repartition(3).write.parquet(f"{scratch}/tables/{table}.parquet")
    got = _rows(job(spark, f"{scratch}/tables", out_root=scratch), None)
    assert got and got == _rows(job(spark, d, out_root=scratch), None)


def test_order_state_moved_line_retotals_both_orders(spark, scratch):
    d = data_dir("odd")
    t = ro.RestaurantTables(spark, d)
    first_two = [r.order_id for r in t.dine_orders.select("order_id").distinct().orderBy("order_id").limit(2).collect()]
    a, b = first_two
    schema = t.order_lines.schema
    # Made-up changes for the test: a line inserted on one order, then moved to another.
    rows1 = [(10**12 + 1, "INSERT", 10**12, a, 1, 2, None, None, "PENDING", None, None)]
    rows2 = [(10**12 + 2, "UPDATE", 10**12, b, 1, 2, None, None, "PENDING", None, None)]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    spark.createDataFrame(rows1, schema).coalesce(1).write.parquet(f"{scratch}/p1")
    spark.createDataFrame(rows2, schema).coalesce(1).write.parquet(f"{scratch}/p2")
    for i, src in enumerate([f"{scratch}/p1", f"{scratch}/p2"]):
        f = [x for x in os.listdir(src) if x.endswith(".parquet")][0]
        shutil.copy(f"{src}/{f}", f"{landing}/part-{i}.parquet")
    run = f"{scratch}/run"
    order_state.start(spark, landing, d, run, max_files_per_trigger=1)
    got = {r.order_id: r for r in order_state.current(spark, d, run).collect()}
    both = spark.createDataFrame(rows1 + rows2, schema)
    expected = {r.order_id: r for r in ro.order_totals(ro.with_totals(t.dine_orders, ro.current_order_lines(
        both, t.dine_orders, t.menu_items, t.branches), both, t.branches)).collect()}
    assert got[a] == expected[a] and got[b] == expected[b]
    assert got[a].version_no == 2 and got[b].version_no == 2
