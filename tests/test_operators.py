"""Edge cases of the operators on small invented series."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridcast.operators.features import percent_change, price_features
from gridcast.operators.impute import exact_medians, fit_bounds, minmax_scale, most_frequent
from gridcast.operators.joins import join_feeds, join_per_key
from gridcast.operators.ordering import number_rows
from gridcast.operators.resample import resample_means
from gridcast.operators.revisions import count_repeats, current_rows
from gridcast.operators.stats import fit_band, linear_fit, pairwise_corr


def _ts(i):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)


def _series(spark, values):
    rows = [(1, _ts(i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "zone_id long, start timestamp_ntz, price_eur_mwh double")


def test_rolling_mean_and_volatility_skip_missing(spark):
    f = price_features(_series(spark, [1.0, None, 3.0, 5.0, 7.0]), ["zone_id"])
    rows = sorted(f.collect(), key=lambda r: r.start)
    assert [r.rolling_mean_24h for r in rows] == [1.0, 1.0, 2.0, 3.0, 4.0]
    assert [r.lag_1h for r in rows] == [None, 1.0, None, 3.0, 5.0]
    assert [r.price_diff for r in rows] == [None, None, None, 2.0, 2.0]


def test_volatility_needs_two_values(spark):
    f = price_features(_series(spark, [1.0, 3.0, None, 5.0, 5.0]), ["zone_id"])
    vol = [r.volatility_24h for r in sorted(f.collect(), key=lambda r: r.start)]
    assert vol[0] is None
    assert math.isclose(vol[1], math.sqrt(2))


def test_forward_filled_percent_change(spark):
    vals = [None, 10.0, None, 20.0, 0.0, 0.0, 5.0, -5.0, -10.0, 0.0, -1.0]
    f = price_features(_series(spark, vals), ["zone_id"])
    got = [r.price_change_1h for r in sorted(f.collect(), key=lambda r: r.start)]
    assert got == [None, None, 0.0, 100.0, -100.0, None, float("inf"), -200.0, 100.0, -100.0,
                   float("-inf")]


def test_percent_change_boundary(spark):
    df = spark.createDataFrame([(105.0, 100.0)], "c double, p double")
    v = df.select(percent_change(F.col("c"), F.col("p"), 1.0).alias("x")).first().x
    assert v > 0.05


def test_medians_fill_and_all_null_column(spark):
    df = spark.createDataFrame([(1.0, None), (None, None), (4.0, None)], "a double, b double")
    assert exact_medians(df, ["a", "b"]) == {"a": 2.5, "b": None}


def test_mode_takes_smallest_on_ties(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", None, None, None]], "s string")
    assert most_frequent(df, ["s"]) == {"s": "a"}


def test_minmax_constant_column(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "a double, b double")
    b = fit_bounds(df, ["a", "b"])
    assert [tuple(r) for r in minmax_scale(df, b).collect()] == [(None, 0.0), (None, 1.0)]
    assert [tuple(r) for r in minmax_scale(df, b, constant=0.0).collect()] == [(0.0, 0.0),
                                                                                (0.0, 1.0)]


def test_pairwise_corr_constant_and_partial_rows(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0), (2.0, None, 1.0), (3.0, 2.0, 1.0),
                                (4.0, 9.0, 1.0)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.corr for r in pairwise_corr(df, ["a", "b", "c"]).collect()}
    assert math.isclose(got[("a", "b")], 0.826033, abs_tol=1e-6)
    assert got[("a", "b")] == got[("b", "a")]
    assert got[("a", "a")] == 1.0
    assert all(got[(x, "c")] is None for x in "abc")


def test_linear_fit_and_band(spark):
    df = spark.createDataFrame([(1, float(x), 2.0 * x + 1 + (0.5 if x % 2 else -0.5))
                                for x in range(10)] + [(2, 1.0, 1.0)], "g long, x double, y double")
    fit = {r.g: r for r in linear_fit(df, ["g"], "x", "y").collect()}
    assert fit[2].n == 1 and fit[2].slope is None
    assert abs(fit[1].slope - 2.0) < 0.2
    band = fit_band(df, ["g"], "x", "y").collect()
    assert len(band) == 100 and all(r.g == 1 for r in band)
    assert all(r.lower <= r.fit <= r.upper for r in band)


def test_resample_shows_empty_hours_and_infinity_mix(spark):
    rows = [(1, dt.datetime(2024, 3, 31, 1, 0), float("inf")),
            (1, dt.datetime(2024, 3, 31, 1, 30), 1.0),
            (1, dt.datetime(2024, 3, 31, 4, 0), float("inf")),
            (1, dt.datetime(2024, 3, 31, 4, 15), float("-inf"))]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, v double")
    got = {r.h: r.v for r in resample_means(df, ["k"], "t", ["v"], "hour", "h").collect()}
    assert got == {dt.datetime(2024, 3, 31, 1): float("inf"), dt.datetime(2024, 3, 31, 2): None,
                   dt.datetime(2024, 3, 31, 3): None, dt.datetime(2024, 3, 31, 4): None}


def test_weekly_labels_are_sundays(spark):
    rows = [(1, dt.datetime(2024, 1, 7, 23), 1.0), (1, dt.datetime(2024, 1, 8, 0), 2.0),
            (1, dt.datetime(2024, 1, 22, 5), 3.0)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, v double")
    got = {r.w.date(): r.v for r in resample_means(df, ["k"], "t", ["v"], "week", "w").collect()}
    assert got == {dt.date(2024, 1, 7): 1.0, dt.date(2024, 1, 14): 2.0, dt.date(2024, 1, 21): None,
                   dt.date(2024, 1, 28): 3.0}


def test_join_suffixes_only_colliding_names(spark):
    a = spark.createDataFrame([(1, 1.0)], "k long, a double")
    b = spark.createDataFrame([(1, 2.0, 3.0)], "k long, a double, b double")
    assert join_feeds(a, [(b, "_r")], ["k"]).columns == ["k", "a", "a_r", "b"]


def test_latest_revision_and_repeats(spark):
    # Invented feed rows: one interval published twice, one exact repeat, one bad label.
    rows = [(1, "Oct 27, 2024 2:00 AM", 1.0, dt.datetime(2024, 10, 26, 10)),
            (1, "Oct 27, 2024 2:00 AM", float("nan"), dt.datetime(2024, 10, 26, 12)),
            (1, "Oct 27, 2024 2:15 AM", 3.0, dt.datetime(2024, 10, 26, 10)),
            (1, "Oct 27, 2024 2:15 AM", 3.0, dt.datetime(2024, 10, 26, 10)),
            (1, "N/A", 9.0, dt.datetime(2024, 10, 26, 10))]
    df = spark.createDataFrame(rows, "area_id long, start_date string, v double, "
                                     "published_at timestamp_ntz")
    cur = {r.start.minute: r.v for r in current_rows(df, ["area_id"], ["v"]).collect()}
    assert cur == {0: None, 15: 3.0}
    copies = sorted(r.copies for r in count_repeats(df).collect())
    assert copies == [1, 1, 1, 2]


def test_number_rows_keeps_rows_with_a_null_key(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 5)], "k string, v int")
    rows = number_rows(df, [F.col("v")], keys=["k"], name="i").collect()
    assert sorted((r.k or "", r.v, r.i) for r in rows) == [("", 1, 1), ("", 2, 2), ("a", 5, 1)]


@pytest.mark.parametrize("most", [100, 2])
def test_values_of_a_key_reach_all_its_rows(spark, most):
    # Made-up keys: one has most rows, one is NULL, one has no values.
    keys = ["a"] * 30 + [None] * 3 + ["b", "c", "d", "none"]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i int")
    table = spark.createDataFrame([("a", 30, "A"), (None, 3, "N"), ("b", 1, "B"), ("c", 1, None), ("d", 1, "D")], "k string, n long, v string")
    got = join_per_key(rows, table, ["k"], "n", most=most).orderBy("i").collect()
    values = {"a": (30, "A"), None: (3, "N"), "b": (1, "B"), "c": (1, None), "d": (1, "D"), "none": (None, None)}
    assert [tuple(r) for r in got] == [(k, i, *values[k]) for i, k in enumerate(keys)]
