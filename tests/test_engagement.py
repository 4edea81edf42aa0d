import datetime as dt
from decimal import Decimal

import pytest
from tallyspark.plans import viewing_reports as vr

D = dt.date


def _sessions(spark, rows):
    return spark.createDataFrame(rows, "session_id string, user_id string, watch_date date, device_type string, "
                                       "watch_duration_minutes decimal(8,1)")


def test_engagement_subtotals(spark):
    """Made-up sessions: one repeated, one outside the dates, one by an unknown viewer."""
    rows = [("1", "u", D(2025, 1, 5), "TV", Decimal("10.5")), ("1", "u", D(2025, 1, 5), "TV", Decimal("10.5")),
            ("2", "u", D(2025, 2, 5), "TV", None), ("3", "x", D(2025, 2, 6), "TV", Decimal("1.0")),
            ("4", "u", D(2026, 1, 1), "TV", Decimal("7.0"))]
    viewers = spark.createDataFrame([("u", "Standard"), ("u", "Basic")], "user_id string, subscription_plan string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in vr.engagement_by_period(_sessions(spark, rows), viewers).collect()}
    assert got[None, None, None] == (3, 2, Decimal("11.5"))
    assert got[None, "Basic", None] == (2, 1, Decimal("10.5"))
    assert got[D(2025, 2, 1), "Unknown", "TV"] == (1, 1, Decimal("1.0"))
    assert got[D(2025, 2, 1), "Basic", "TV"] == (1, 1, Decimal("0.0"))
    assert len(got) == 3 + (3 + 2 + 2) + (2 + 2 + 1) + 1
    empty = vr.engagement_by_period(_sessions(spark, []), viewers).collect()
    assert [tuple(r) for r in empty] == [(None, None, None, 0, 0, Decimal("0.0"))]


def test_retention_cohorts(spark):
    """Made-up viewers: one comes back after a month's pause, one starts later."""
    rows = [("1", "a", D(2025, 1, 5), "TV", None), ("2", "a", D(2025, 3, 5), "TV", None), ("2", "a", D(2025, 3, 9), "TV", None),
            ("3", "b", D(2025, 1, 31), "TV", None), ("4", "c", D(2025, 2, 1), "TV", None), ("5", None, D(2025, 9, 1), "TV", None)]
    got = sorted(map(tuple, vr.viewer_retention_cohorts(_sessions(spark, rows)).collect()))
    jan, feb = D(2025, 1, 1), D(2025, 2, 1)
    assert got == [(jan, 0, 2, 2, Decimal("100.00")), (jan, 1, 2, 0, Decimal("0.00")), (jan, 2, 2, 1, Decimal("50.00")),
                   (feb, 0, 1, 1, Decimal("100.00")), (feb, 1, 1, 0, Decimal("0.00"))]
