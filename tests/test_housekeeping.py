"""Archiving, purging and the walk over references."""

import datetime as dt
from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from tallyspark.operators.references import Reference, delete_rows
from tallyspark.plans import housekeeping as hk
from tallyspark.plans.restaurant_orders import RestaurantTables
from tallyspark.sources.sinks import read_appended
from tallyspark.sources.tables import read_table
from tests.conftest import data_dir


def rows(df):
    return sorted(map(repr, df.collect()))


def test_archive_and_rest_are_the_tables_and_a_second_run_moves_nothing(spark, scratch):
    d = data_dir("odd")
    sales = hk.archive_finished_orders_job(spark, d, out_root=scratch)
    (run,) = Path(scratch, "archive_finished_orders").iterdir()
    for name in hk.ORDER_TABLES:
        table = read_table(spark, d, name)
        moved = read_appended(spark, str(run.parent), f"archive/{name}", table.schema)
        assert rows(moved.union(read_table(spark, f"{run}/remaining", name))) == rows(table)

    totals = {r.order_id: r.total_amount for r in RestaurantTables(spark, d).totals().collect()}
    expected = defaultdict(lambda: [set(), set(), set(), 0])
    months = {}
    for o in set(read_table(spark, d, "dine_orders").collect()):
        if o.placed_at < dt.datetime(2025, 7, 1) and o.status in ("COMPLETED", "CANCELLED"):
            months[o.order_id] = (o.branch_id, o.placed_at.date().replace(day=1))
            expected[months[o.order_id]][0].add(o.order_id)
            expected[months[o.order_id]][3] += totals[o.order_id] if o.status == "COMPLETED" else 0
    for name, place, key in (("order_lines", 1, "change_seq"), ("payments", 2, "payment_id")):
        for r in read_table(spark, d, name).collect():
            if r.order_id in months:
                expected[months[r.order_id]][place].add(r[key])
    assert {(r.branch_id, r.month): (r.archived_orders, r.archived_line_changes, r.archived_payments, r.order_value)
            for r in sales.collect()} == {k: (len(a), len(b), len(c), v) for k, (a, b, c, v) in expected.items()}

    again = hk.archive_finished_orders_job(spark, f"{run}/remaining", out_root=scratch, static_dir=d)
    assert again.count() == 0
    assert read_appended(spark, str(run.parent), "archive/payments", read_table(spark, d, "payments").schema).count() == \
        read_table(spark, d, "payments").count() - read_table(spark, f"{run}/remaining", "payments").count()


def test_purged_guests_leave_their_sessions(spark, scratch):
    d = data_dir("odd")
    removed = {r.customer_id: (r.sessions_unlinked, r.last_visit_at) for r in hk.purge_inactive_guests_job(spark, d, out_root=scratch).collect()}
    sessions, guests = read_table(spark, d, "qr_sessions"), read_table(spark, d, "guests")
    visits = defaultdict(list)
    for s in sessions.collect():
        visits[s.customer_id].append(s.started_at)
    since = dt.datetime(2025, 7, 1)
    assert removed == {g.customer_id: (len(visits[g.customer_id]), max(visits[g.customer_id], default=None)) for g in guests.collect()
                       if g.created_at < since and all(v < since for v in visits[g.customer_id])}
    (run,) = Path(scratch, "purge_inactive_guests").iterdir()
    assert rows(read_table(spark, str(run), "guests")) == rows(guests.filter(~F.col("customer_id").isin(list(removed))))
    cleared = F.when(~F.coalesce(F.col("customer_id").isin(list(removed)), F.lit(False)), F.col("customer_id"))
    assert rows(read_table(spark, str(run), "qr_sessions")) == rows(sessions.withColumn("customer_id", cleared))


def test_references_block_cascade_and_clear_at_any_depth(spark):
    def table(columns, *values):
        return spark.createDataFrame(list(values), ", ".join(f"{c} int" for c in columns.split()))

    tables = {"a": table("a x", (1, 0), (2, 0), (3, 0), (4, 0)), "b": table("b a", (10, 1), (20, 2), (30, 3), (31, 3), (0, None)),
              "c": table("c b", (100, 20), (300, 99)), "d": table("d b", (5, 30), (6, 10), (7, None)), "e": table("e a", (8, 4))}
    references = [Reference("b", "a", "a", "cascade"), Reference("c", "b", "b", "block"), Reference("d", "b", "b", "clear"),
                  Reference("e", "a", "a", "clear")]
    gone, kept = delete_rows(tables, {t: t for t in tables}, references, "a", table("a", (1,), (2,), (3,), (3,), (77,)))
    assert {r.key for r in gone.collect()} == {1, 3, 77}
    assert {t: sorted(map(tuple, df.collect()), key=str) for t, df in kept.items()} == {
        "a": [(2, 0), (4, 0)], "b": [(0, None), (20, 2)], "c": [(100, 20), (300, 99)], "d": [(5, None), (6, None), (7, None)], "e": [(8, 4)]}
