"""Edge cases of the column expressions."""

import datetime as dt

from pyspark.sql import functions as F

from gridcast.functions.numbers import parse_amount, present_sum, row_mean, row_sum
from gridcast.functions.timeparse import (hour_start, parse_export_date, parse_interval_time,
                                          week_ending)


def test_interval_labels(spark):
    texts = ["Oct 27, 2024 2:15 AM", "Mar 31, 2024 2:30 AM", "Feb 30, 2024 1:00 AM",
             "Feb 29, 2024 1:00 PM", "Feb 29, 2023 1:00 PM", "Dec 31, 2024 12:45 AM",
             "Dec 31, 2024 12:45 PM", "oct 1, 2024 1:00 PM", "2024-13-01 00:00", "N/A", "-", "",
             None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_interval_time("s").alias("t")).collect()]
    assert got == [dt.datetime(2024, 10, 27, 2, 15), dt.datetime(2024, 3, 31, 2, 30), None,
                   dt.datetime(2024, 2, 29, 13, 0), None, dt.datetime(2024, 12, 31, 0, 45),
                   dt.datetime(2024, 12, 31, 12, 45), None, None, None, None, None, None]
    same = [r.t for r in df.select(parse_interval_time(F.col("s")).alias("t")).collect()]
    assert same == got


def test_labels_do_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        df = spark.createDataFrame([("Mar 31, 2024 2:30 AM",), ("Oct 27, 2024 2:15 AM",)],
                                   "s string")
        rows = df.select(parse_interval_time("s").alias("t"),
                         hour_start(parse_interval_time("s")).alias("h")).collect()
        assert [r.t for r in rows] == [dt.datetime(2024, 3, 31, 2, 30),
                                       dt.datetime(2024, 10, 27, 2, 15)]
        assert [r.h for r in rows] == [dt.datetime(2024, 3, 31, 2, 0),
                                       dt.datetime(2024, 10, 27, 2, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_export_dates(spark):
    df = spark.createDataFrame([("Jan 1, 2023",), ("Feb 30, 2024",), ("-",), (None,)], "s string")
    got = [r.d for r in df.select(parse_export_date("s").alias("d")).collect()]
    assert got == [dt.date(2023, 1, 1), None, None, None]


def test_amounts(spark):
    texts = ["1,234.5", "-", "-3.5", " 7 ", "1e3", "inf", "1d", "NaN", "", None, "9,658,383.17"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(parse_amount("s").alias("v")).collect()]
    assert got == [1234.5, None, -3.5, 7.0, None, None, None, None, None, None, 9658383.17]


def test_row_mean_and_sums(spark):
    df = spark.createDataFrame([(None, None), (1.0, None), (1.0, 3.0)], "a double, b double")
    rows = df.select(row_mean(["a", "b"]).alias("m"), row_sum(["a", "b"]).alias("s"),
                     present_sum(["a", "b"]).alias("p")).collect()
    assert [(r.m, r.s, r.p) for r in rows] == [(None, 0.0, None), (1.0, 1.0, 1.0), (2.0, 4.0, 4.0)]


def test_week_ending_is_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 0),), (dt.datetime(2024, 1, 8, 0, 0),),
                                (dt.datetime(2024, 1, 22, 5, 0),)], "t timestamp_ntz")
    got = [r.w for r in df.select(week_ending("t").alias("w")).collect()]
    assert got == [dt.date(2024, 1, 7), dt.date(2024, 1, 14), dt.date(2024, 1, 28)]
