"""Blocked series windows equal the plain per-series window at any block size."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridcast.operators.features import price_features
from gridcast.operators.ordering import number_rows
from gridcast.operators.series import BlockedSeries


def _series(spark, n=60, keys=2, seed=7):
    rnd = random.Random(seed)
    rows = []
    for k in range(keys):
        for i in range(n):
            v = None if rnd.random() < 0.25 else rnd.choice([0.0, 0.0, -5.0, 10.0, 3.5, 100.0])
            # Hours two apart, so some days hold 12 rows and buckets split the series.
            rows.append((k, i, v))
    df = spark.createDataFrame(rows, "k long, i long, v double")
    return df.select("k", (F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
                           + F.make_dt_interval(hours=F.col("i") * 2)).alias("start"), "v")


@pytest.mark.parametrize("block", [3, 4, 7, 50])
def test_blocked_window_equals_plain_window(spark, block):
    df = _series(spark)
    s = BlockedSeries(df, ["k"], "start", lookback=3, block_rows=block)
    f = s.forward_fill(s.frame, "v", "filled")
    f = f.select("*", F.avg("v").over(s.trailing(4)).alias("m4"),
                 F.lag("v", 3).over(s.window).alias("l3"),
                 F.lag("filled", 2).over(s.window).alias("lf2"))
    got = {(r.k, r.start): (r.m4, r.l3, r.filled, r.lf2) for r in s.finish(f).collect()}
    w = Window.partitionBy("k").orderBy("start")
    filled = F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    e = df.select("*", F.avg("v").over(w.rowsBetween(-3, 0)).alias("m4"),
                  F.lag("v", 3).over(w).alias("l3"), filled.alias("filled"))
    e = e.select("*", F.lag("filled", 2).over(w).alias("lf2"))
    exp = {(r.k, r.start): (r.m4, r.l3, r.filled, r.lf2) for r in e.collect()}
    assert got == exp


def _start(row):
    return row.start


def test_price_features_independent_of_block_size(spark):
    df = _series(spark, n=400, keys=1).withColumnRenamed("v", "price_eur_mwh")
    a = price_features(df, ["k"], block_rows=170).collect()
    b = price_features(df, ["k"], block_rows=4096).collect()
    assert sorted(a, key=_start) == sorted(b, key=_start)


def test_number_rows_within_keys(spark):
    df = spark.createDataFrame([(k, float(v)) for k in range(3) for v in range(50)],
                               "k long, v double").repartition(5)
    got = number_rows(df, [F.col("v").desc()], keys=["k"], name="r", count_name="n").collect()
    for r in got:
        assert r.r == 50 - int(r.v)
        assert r.n == 50
    assert len(got) == 150


def test_exact_percentiles_equal_interpolated_ranks(spark):
    from gridcast.operators.ordering import exact_percentiles
    rnd = random.Random(11)
    rows = [(k, rnd.choice([None, rnd.random(), 1.0, 2.0])) for k in range(4) for _ in range(37)]
    rows += [(9, 5.0)]
    df = spark.createDataFrame(rows, "k long, v double")
    got = {r.k: (r.p0, r.p1) for r in exact_percentiles(df, ["k"], "v", [0.5, 0.95]).collect()}
    exp = {r.k: tuple(r.p) for r in df.groupBy("k").agg(
        F.percentile("v", [0.5, 0.95]).alias("p")).collect() if r.p is not None}
    assert set(got) == set(exp)
    for k in exp:
        for g, e in zip(got[k], exp[k]):
            assert abs(g - e) < 1e-12
