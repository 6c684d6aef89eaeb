"""The repeated autumn hour, and rows of unlike duration on one clock."""
import os
from datetime import datetime

import pytest
from tests.oracle import assert_matches, duck
from pyspark.sql import functions as F

from gridcast.operators.clock import aligned_join, intervals_on_utc_clock, on_clock
from gridcast.plans import clock

FEED = "area_id long, start_date string, end_date string, load double, published_at timestamp_ntz"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_queries_match_their_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck(root)
    assert_matches(clock.load_on_utc_clock(spark, root), con, clock.LOAD_ON_UTC_CLOCK_SQL, ["area_id", "start_utc"])
    assert_matches(clock.balancing_ledger_hourly(spark, root), con, clock.BALANCING_LEDGER_SQL, ["operator_code", "hour"])


def test_both_autumn_intervals_and_their_revisions_are_told_apart(spark):
    day = "Oct 27, 2024 "
    rows = [(1, day + "2:45 AM", day + "3:00 AM", 40.0, 1), (1, day + "2:45 AM", day + "2:00 AM", 30.0, 2), (1, day + "2:45 AM", day + "2:00 AM", 31.0, 9),
            (1, day + "2:00 AM", None, 10.0, 1), (1, day + "2:00 AM", None, 20.0, 2), (1, day + "2:00 AM", None, 12.0, 3), (1, day + "2:00 AM", None, 19.0, 4),
            (1, day + "2:00 AM", None, 19.0, 4), (1, day + "2:15 AM", None, 5.0, 1), (1, day + "1:45 AM", None, 1.0, 1), (1, day + "3:00 AM", None, 2.0, 1),
            (1, "Mar 31, 2024 2:30 AM", None, 7.0, 1), (1, "Mar 31, 2024 3:00 AM", None, 8.0, 1), (1, "soon", None, 9.0, 1), (None, day + "3:00 AM", None, float("nan"), 1)]
    feed = spark.createDataFrame([(a, s, e, x, datetime(2024, 11, 1, p)) for a, s, e, x, p in rows], FEED)
    found = {(r.area_id, r.start_utc.strftime("%m-%d %H:%M")): r.load for r in intervals_on_utc_clock(feed, ["area_id"], ["load"], "load").collect()}
    assert found == {(1, "10-27 00:45"): 31.0, (1, "10-27 01:45"): 40.0, (1, "10-27 00:00"): 12.0, (1, "10-27 01:00"): 19.0, (1, "10-27 00:15"): 5.0,
                     (1, "10-26 23:45"): 1.0, (1, "10-27 02:00"): 2.0, (1, "03-31 01:00"): 8.0, (None, "10-27 02:00"): None}


def test_a_complete_autumn_day_has_a_hundred_quarter_hours(spark, sf):
    days = clock.load_on_utc_clock(spark, sf).where("to_date(start) = '2024-10-27'").groupBy("area_id").count()
    assert days.agg(F.max("count")).first()[0] == 100


def test_totals_stay_the_same_on_any_clock(spark):
    at = lambda s: datetime.fromisoformat(s)
    rows = spark.createDataFrame([
        ("a", at("2024-01-01 00:00"), at("2024-02-01 00:00"), 744.0, 5.0), ("a", at("2024-01-01 00:50"), at("2024-01-01 01:10"), 8.0, 9.0),
        ("b", at("2023-12-31 23:45"), at("2024-01-01 00:00"), 3.0, None), ("b", at("2024-01-01 00:00"), at("2024-01-01 00:00"), 3.0, None),
        (None, None, at("2024-01-01 00:00"), 3.0, 1.0)], "k string, s timestamp_ntz, e timestamp_ntz, mwh double, price double")
    spread = lambda minutes: on_clock(rows, ["k"], F.col("s"), F.col("e"), ["mwh"], ["price"], minutes)
    for minutes, count in ((15, 2976), (60, 744), (1440, 31)):
        found = spread(minutes).groupBy("k").agg(F.sum("mwh").alias("mwh"), F.count("*").alias("n")).collect()
        assert {(r.k, round(r.mwh, 6), r.n) for r in found} == {("a", 752.0, count), ("b", 3.0, 1)}
    hour = {r.hour.hour: r for r in spread(60).where("k = 'a' and hour < '2024-01-01 03:00'").collect()}
    assert hour[0].mwh == hour[1].mwh == 5.0 and hour[2].mwh == 1.0 and hour[0].price == pytest.approx((5 * 60 + 9 * 10) / 70)


def test_aligned_feeds_join_without_comparing_all_pairs(spark):
    rows = spark.createDataFrame([("a", datetime(2024, 1, 1, h), float(h)) for h in range(3)], "k string, s timestamp_ntz, mwh double")
    clocked = lambda hours, name: on_clock(rows.where(F.hour("s") < hours), ["k"], F.col("s"), F.col("s") + F.make_dt_interval(hours=F.lit(1)),
                                           ["mwh"]).withColumnRenamed("mwh", name)
    joined = aligned_join(clocked(3, "left"), clocked(2, "right"), ["k"])
    assert {(r.hour.hour, r.left, r.right) for r in joined.collect()} == {(0, 0.0, 0.0), (1, 1.0, 1.0), (2, 2.0, None)}
    assert "NestedLoop" not in joined._jdf.queryExecution().toString() and "Cartesian" not in joined._jdf.queryExecution().toString()
