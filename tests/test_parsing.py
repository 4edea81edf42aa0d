"""Dates and CSV values as exports write them."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.dates import RETAIL_DATE_FORMATS, first_date, flexible_date, flexible_datetime
from tallyspark.sources.tables import read_csv_inferred, read_text_csv


def one(spark, value, rule):
    return spark.createDataFrame([(value,)], "v string").select(rule(F.col("v")).alias("v")).first()[0]


@pytest.mark.parametrize("text, expected", [
    ("12/5/2016", dt.date(2016, 12, 5)), ("13/4/2024", dt.date(2024, 4, 13)), ("2024-3-5", dt.date(2024, 3, 5)),
    ("012/5/2016", None), ("12/5/+12016", None), ("2/30/2024", None), ("12/5/16", None), (None, None)])
def test_dates_need_exact_digits(spark, text, expected):
    assert one(spark, text, flexible_date) == expected


def test_retail_dates(spark):
    assert one(spark, "2016/5/12", lambda c: first_date(c, RETAIL_DATE_FORMATS)) == dt.date(2016, 12, 5)
    assert one(spark, "012/5/2016", lambda c: first_date(c, RETAIL_DATE_FORMATS)) is None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_date_times_ignore_the_session_time_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for text, expected in [("2024-03-10 02:30:00", "2024-03-10 02:30:00"), ("2024-03-10T02:30:00.5", "2024-03-10 02:30:00.5"),
                               ("3/10/2024 02:30:00", "2024-03-10 02:30:00"), ("13/4/2024 01:02:03", "2024-04-13 01:02:03"),
                               ("2024-03-10 25:00:00", None), ("2024-03-10", None),
                               ("2024-03-10 02:30:00\n", None), ("3/10/2024 02:30:00\n", None)]:
            assert one(spark, text, lambda c: flexible_datetime(c).cast("string")) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_numbers_with_missing_tokens_stay_numbers(spark, scratch):
    path = os.path.join(scratch, "values.csv")
    with open(path, "w") as out:
        out.write("age,spend,name\n34,1.5,Ann\nNA,N/A,NULL\n41,2,7\n")
    df = read_csv_inferred(spark, path)
    assert df.dtypes == [("age", "bigint"), ("spend", "double"), ("name", "string")]
    assert [tuple(r) for r in df.collect()] == [(34, 1.5, "Ann"), (None, None, None), (41, 2.0, "7")]


def test_reordered_header_is_refused(spark, scratch):
    path = os.path.join(scratch, "titles.csv")
    with open(path, "w") as out:
        out.write("title,movie_id\nA,M1\n")
    with pytest.raises(Exception):
        read_text_csv(spark, path, "titles").collect()
