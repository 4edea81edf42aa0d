"""Text survives CSV files, and columns get the types that their values allow."""

import re

import pytest

from tallyspark.sources.schemas import VIEWING_TABLES
from tallyspark.sources.tables import CSV_MISSING, read_csv_inferred, read_csv_text, read_table, typed_csv_load_job, write_csv
from tests.conftest import data_dir


def test_text_survives(spark, scratch):
    texts = ["a,b", 'say "x"', '"', '""', "line\nbreak", "cr\r\nlf\r", " ends ", "\t", "back\\slash", '\\"', "#x", "é \U0001f600", " NA ", "na", "x" * 200_000]
    rows = [(k, t, "z") for k, t in enumerate(texts)] + [(99, None, ""), (98, "NA", "nan")]
    df = spark.createDataFrame([(str(k), a, b) for k, a, b in rows], "`the id` string, text string, `a.b` string").repartition(3)
    back = read_csv_text(spark, write_csv(df, f"{scratch}/t"))
    assert back.columns == df.columns
    assert {r[0]: (r[1], r[2]) for r in back.collect()} == {
        str(k): tuple(None if v in CSV_MISSING else v for v in (a, b)) for k, a, b in rows}


def test_a_long_export_has_files_for_many_tasks(spark, scratch):
    path = write_csv(spark.range(250_000).selectExpr("cast(id as string) as id").coalesce(1), f"{scratch}/t")
    back = read_csv_inferred(spark, path)
    assert len(back.inputFiles()) == 3
    assert back.agg({"id": "count"}).first()[0] == back.distinct().count() == 250_000


def test_kinds(spark, scratch):
    columns = {"whole": ("1", " -2 "), "number": ("+1.5e3", ".5"), "java": ("1d", "2f"), "large": ("123456789012345678901", "1"), "truth": ("True", "false"),
               "maybe": ("True", None), "none": (None, "NA"), "mixed": ("1", "x"), "spaces": (" ", "1")}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    got = read_csv_inferred(spark, write_csv(df, f"{scratch}/t"))
    assert dict(got.dtypes) == {"whole": "bigint", "number": "double", "java": "string", "large": "double", "truth": "boolean",
                                "maybe": "string", "none": "double", "mixed": "string", "spaces": "string"}
    assert {(r.whole, r.number, r.truth) for r in got.collect()} == {(1, 1500.0, True), (-2, 0.5, False)}


def test_another_header_raises(spark, scratch):
    spark.createDataFrame([("1", "2")], "a string, b string").write.option("header", True).csv(f"{scratch}/t")
    spark.createDataFrame([("1", "2")], "b string, a string").write.mode("append").option("header", True).csv(f"{scratch}/t")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_text(spark, f"{scratch}/t").collect()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_viewing_tables(spark, scratch, folder):
    d = data_dir(folder)
    got = {(r.table_name, r.column_name): (r.inferred_type, r.missing_values, r.loaded_rows) for r in typed_csv_load_job(spark, d, scratch).collect()}
    expected, number = {}, re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.A)
    for table in VIEWING_TABLES:
        rows = read_table(spark, d, table).collect()
        for column in rows[0].asDict():
            values = [r[column] for r in rows if r[column] not in (None, *CSV_MISSING)]
            kind = ("number" if all(number.fullmatch(v) for v in values) else "boolean" if len(values) == len(rows)
                    and all(v.lower() in ("true", "false") and v[1:] in ("rue", "RUE", "alse", "ALSE") for v in values) else "text")
            expected[table, column] = (kind, len(rows) - len(values), len(rows))
    assert got == expected
