import bisect

import pytest

from tallyspark.plans import profiles, viewing_approx as va
from tallyspark.plans.viewing_strict import CLEAN_SESSIONS_STRICT_SQL
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql, duck_rows

PROFILES = [
    (profiles.table_shapes_job, profiles.TABLE_SHAPES_SQL),
    (profiles.preview_sessions_job, profiles.PREVIEW_SESSIONS_SQL),
    (profiles.null_counts_job, profiles.NULL_COUNTS_SQL),
    (profiles.duplicate_counts_job, profiles.DUPLICATE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", PROFILES, ids=[c[0].__name__ for c in PROFILES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_match_sql(spark, job, sql, folder):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d)


def _rank_ok(sorted_vals, value, target, slack):
    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    return lo <= hi and hi >= target - slack and lo <= target + slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_bound(spark, folder):
    d = data_dir(folder)
    _, rows = duck_rows(f"SELECT watch_duration_minutes FROM ({CLEAN_SESSIONS_STRICT_SQL}) "
                        "WHERE watch_duration_minutes IS NOT NULL ORDER BY 1", d)
    vals = [r[0] for r in rows]
    n = len(vals)
    out = va.approx_watch_minutes_quantiles_job(spark, d).collect()
    assert sorted(r.p for r in out) == list(va.QUANTILES)
    for r in out:
        assert _rank_ok(vals, r.minutes, r.p * n, 0.005 * n), r


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_viewers_bounds(spark, folder):
    d = data_dir(folder)
    ws = "[\\t\\n\\x0B\\f\\r \\x{A0}]"
    strip = lambda c: f"regexp_replace({c}, '^{ws}+|{ws}+$', '', 'g')"
    _, rows = duck_rows(f"SELECT {strip('movie_id')} m, count(DISTINCT {strip('user_id')}) FROM watch_sessions "
                        f"WHERE {strip('movie_id')} <> '' AND {strip('user_id')} <> '' GROUP BY 1", d)
    exact = dict(rows)
    got = {r.movie_id: r.approx_viewers for r in va.approx_distinct_viewers_per_title_job(spark, d).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        if v <= 100:
            assert got[k] == v
        else:
            assert abs(got[k] - v) <= 0.05 * v
    assert "M000000000" in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_titles(spark, folder):
    d = data_dir(folder)
    _, rows = duck_rows("SELECT trim(movie_id) m, count(*) FROM watch_sessions "
                        "WHERE trim(movie_id) <> '' GROUP BY 1", d)
    exact = dict(rows)
    n = sum(exact.values())
    got = {r.movie_id: r.approx_sessions for r in va.frequent_titles_approx_job(spark, d).collect()}
    for k, v in exact.items():
        if v >= 0.01 * n:
            assert k in got
        if v < 0.005 * n:
            assert k not in got
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.001 * n


def test_distinct_viewers(spark):
    d = data_dir("sf0.01")
    from tallyspark.sources.tables import read_table
    s = read_table(spark, d, "watch_sessions")
    got = {r.movie_id: r.approx_viewers for r in va.approx_distinct_viewers_per_title(s).collect()}
    viewers = {}
    for title, viewer in s.select("movie_id", "user_id").collect():
        viewers.setdefault(title.strip(), set()).add(viewer.strip())
    assert got == {title: len(v) for title, v in viewers.items()}
    assert got["M000000000"] > 100
