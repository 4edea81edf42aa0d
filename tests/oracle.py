"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("viewers", "titles", "watch_sessions", "title_reviews", "store_lines", "branches",
          "dining_tables", "menu_items", "qr_sessions", "dine_orders", "order_lines", "payments")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(r) for r in res.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", str(Decimal(repr(v)).normalize()) if v != 0 else "0")
    if isinstance(v, int):
        return ("n", str(Decimal(v)))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches_sql(df, sql: str, data_dir: str, float_tol: float | None = None) -> None:
    cols, expected = duck_rows(sql, data_dir)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    if float_tol is None:
        a, b = normalized(got), normalized(expected)
        assert len(a) == len(b), (len(a), len(b))
        for x, y in zip(a, b):
            assert x == y, (x, y)
    else:
        a, b = normalized(got), normalized(expected)
        assert len(a) == len(b)
        for x, y in zip(a, b):
            for u, v in zip(x, y):
                if isinstance(u, tuple) and u and u[0] == "n" and isinstance(v, tuple):
                    assert abs(float(u[1]) - float(v[1])) <= float_tol * max(1.0, abs(float(v[1]))), (x, y)
                else:
                    assert u == v, (x, y)
