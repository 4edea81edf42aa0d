"""Visit intake against applying the requests one after another."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import visit_intake as vi
from tallyspark.sources.tables import read_table
from tests.conftest import data_dir


def replay(stored, requests, table):
    """(final row or None, refused requests, requests refused) for each requested id."""
    intake = vi.INTAKES[table]
    rows = {r[intake.key]: r.asDict() for r in stored}
    refused, asked = {}, {}
    for r in sorted({r.request_seq: r for r in requests if r.table_name == table and r[intake.key] is not None}.values(),
                    key=lambda r: r.request_seq):
        key, given = r[intake.key], set(r.given)
        asked.setdefault(key, 0)
        old = rows.get(key)
        new = dict(old) if old else {c: intake.defaults.get(c) for c in stored[0].asDict()}
        if not old:
            new |= {c: r.received_at for c in (*intake.stamped, "created_at", "updated_at")} | {intake.key: key}
        new |= {c: r[c] for c in given if c in new and c != intake.key}
        if any(new[c] is None for c in intake.required):
            asked[key] += 1
            refused.setdefault(key, set()).add(r.request_seq)
            continue
        if old and new != old:
            new["updated_at"] = r.received_at
        rows[key] = new
    return {k: (rows.get(k), n) for k, n in asked.items()}, refused


def compare(spark, stored, requests, table):
    intake = vi.INTAKES[table]
    expected, refused = replay(stored.collect(), requests.collect(), table)
    judged = vi.judge_requests(stored, requests.filter(F.col("table_name") == table), intake)
    got = {r[intake.key]: r.asDict() for r in vi.resulting_rows(judged, stored, intake).collect()}
    assert got.keys() == expected.keys()
    for key, (row, number) in expected.items():
        result = got[key]
        assert (result.pop("refused_requests"), result.pop("exists")) == (number, row is not None)
        assert {c: v for c, v in result.items() if v is not None and c != intake.key} == {
            c: v for c, v in (row or {}).items() if v is not None and c != intake.key}
    assert {r.request_seq for r in judged.filter(~F.col("accepted")).collect()} == set().union(*refused.values())


@pytest.mark.parametrize("table", list(vi.INTAKES))
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables_equal_a_replay(spark, folder, table):
    d = data_dir(folder)
    compare(spark, read_table(spark, d, table), read_table(spark, d, "incoming_rows"), table)


def test_made_up_requests_equal_a_replay(spark):
    random.seed(2)
    schema = read_table(spark, data_dir("odd"), "incoming_rows").schema
    stored = read_table(spark, data_dir("odd"), "qr_sessions").orderBy("session_id").limit(4)
    ids = [r.session_id for r in stored.collect()] + [-1, -2, -3, -4, None]
    start, rows = dt.datetime(2025, 1, 1), []
    values = {"session_token": ["a", "b", None], "table_id": [1, 2, None], "customer_id": [5, None], "party_size": [2, 3],
              "status": ["ACTIVE", "CLOSED", None], "started_at": [start, None], "notes": ["n", None, ""]}
    for seq in range(400):  # few columns and values, so that requests often repeat or refuse
        given = [c for c in values if random.random() < random.choice([0.3, 0.95])]
        row = {c: random.choice(values[c]) for c in given}
        row |= {"request_seq": seq, "received_at": start + dt.timedelta(minutes=seq), "table_name": "qr_sessions",
                "given": ["session_id", *given], "session_id": random.choice(ids)}
        rows.append(tuple(row.get(c) for c in schema.names))
    compare(spark, stored, spark.createDataFrame(rows + rows[:50], schema).repartition(6), "qr_sessions")


def test_job_writes_both_tables(spark, scratch):
    d = data_dir("odd")
    report = vi.visit_intake_job(spark, d, scratch)
    (run,) = [p for p in __import__("pathlib").Path(scratch).glob("visit_intake/run=*")]
    for table, intake in vi.INTAKES.items():
        before, after = read_table(spark, d, table), spark.read.parquet(f"{run}/{table}")
        assert after.columns == before.columns
        asked = report.filter((F.col("table_name") == table) & F.col("created_at").isNotNull()).select(F.col("row_id").alias(intake.key))
        assert after.join(asked, intake.key, "left_semi").count() == asked.count()
        assert after.join(asked, intake.key, "left_anti").exceptAll(before).count() == 0
        assert after.select(intake.key).distinct().count() == before.select(intake.key).union(asked).distinct().count()
    assert report.agg(F.sum("refused_requests")).first()[0] == spark.read.parquet(f"{run}/refused_requests").count()
    assert isinstance(spark.read.parquet(f"{run}/dine_orders").first().discount_amount, Decimal)
