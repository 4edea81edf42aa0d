"""Fragments for the reference SQL (DuckDB dialect) kept beside each job.

DuckDB's decimal division returns a double, so an exactly rounded quotient is written
in integer arithmetic on unscaled HUGEINT values, the same rule as
:func:`tallyspark.functions.exact.round_ratio`.
"""

from __future__ import annotations


def ratio_sql(num: str, den: str, scale: int = 2, in_scale: int = 4, precision: int = 18) -> str:
    n = f"CAST(({num}) * {10 ** in_scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** in_scale} AS HUGEINT)"
    q = f"((2 * {10 ** scale} * abs({n}) + abs({d})) // (2 * abs({d})))"
    return (f"(CASE WHEN ({den}) <> 0 THEN CAST(CAST(sign({n}) * sign({d}) * {q} AS DECIMAL(38,0))"
            f" * {1 / 10 ** scale:.{scale}f} AS DECIMAL({precision},{scale})) END)")


def mean_sql(col: str, scale: int = 2, in_scale: int = 4, precision: int = 12) -> str:
    return ratio_sql(f"sum({col})", f"count({col})", scale, in_scale, precision)


def percent_sql(part: str, whole: str, scale: int = 2, precision: int = 7) -> str:
    return ratio_sql(f"100 * ({part})", whole, scale, 4, precision)
