import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.operators.features import movement_label, percent_change
from gridcast.operators.neighbours import nearest_neighbours
from gridcast.plans import model
from tests.oracle import assert_matches, duck

KEYS = {
    "price_movement_labels": ["start"],
    "model_training_table": ["start"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_model_tables_match_sql(spark, sf, name):
    assert_matches(getattr(model, name)(spark, sf), duck(sf), model.REFERENCE_SQL[name], KEYS[name])


def test_persistence_metrics_match_sql(spark, sf):
    got = model.persistence_baseline_metrics(spark, sf).collect()[0]
    exp = duck(sf).execute(model.REFERENCE_SQL["persistence_baseline_metrics"]).fetchone()
    for g, e in zip(got, exp):
        assert math.isclose(g, e, rel_tol=1e-9, abs_tol=1e-12)


def test_percent_change_and_labels(spark):
    # A series with zeros, negatives and gaps; the previous value is forward-filled.
    vals = [(None, 10.0), (10.0, 10.0), (20.0, 10.0), (0.0, 20.0), (0.0, 0.0), (5.0, 0.0),
            (-5.0, 5.0), (-10.0, -5.0), (0.0, -10.0), (-1.0, 0.0), (105.0, 100.0)]
    df = spark.createDataFrame(vals, "cur double, prev double")
    rows = df.select(percent_change(F.col("cur"), F.col("prev"), 1.0).alias("c")).collect()
    got = [r.c for r in rows]
    assert got[0] is None and got[4] is None
    assert got[5] == float("inf") and got[9] == float("-inf")
    assert got[7] == 1.0
    labels = df.select(movement_label(percent_change(F.col("cur"), F.col("prev"), 1.0))
                       .alias("l")).collect()
    assert [r.l for r in labels] == [0, 0, 1, 2, 0, 1, 2, 1, 2, 2, 1]


def test_test_quotas_sum_and_proportion():
    q = model.test_quotas({0: 17, 1: 256, 2: 258})
    assert sum(q.values()) == math.ceil(0.2 * (17 + 256 + 258))
    for c, n in {0: 17, 1: 256, 2: 258}.items():
        assert abs(q[c] - 0.2 * n) <= 1


def test_split_is_exact_and_repeatable(spark, sf):
    a = model.stratified_split(spark, sf)
    rows = a.collect()
    n = len(rows)
    assert sum(r.is_test for r in rows) == math.ceil(0.2 * n)
    b = model.stratified_split(spark, sf).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b))


@pytest.mark.parametrize("cell_points", [1000, 12])
def test_nearest_neighbours_equal_brute_force(spark, cell_points):
    rnd = random.Random(5)
    pts = [(c, i, rnd.random(), rnd.random() ** 3, rnd.random())
           for c in (0, 1) for i in range(60 if c == 0 else 7)]
    # Odd points: many exact copies of one point, a far corner, and a dense cluster.
    pts += [(0, 60 + j, *pts[0][2:]) for j in range(30)] + [(0, 90, 1.0, 1.0, 1.0)]
    pts += [(0, 91 + j, *(0.3 + rnd.random() * 1e-4 for _ in range(3))) for j in range(80)]
    pts += [(2, 0, 0.5, 0.5, 0.5), (2, 1, 0.5, 0.5, 0.5), (3, 0, 0.1, 0.1, 0.1)]
    df = spark.createDataFrame(pts, "label int, idx long, a double, b double, c double")
    rows = nearest_neighbours(df, ["a", "b", "c"], "label", 5, cell_points).collect()
    got = {(r.label, r.idx, r.rank): r.nb_idx for r in rows}
    sizes = {c: sum(1 for p in pts if p[0] == c) for c in range(4)}
    assert len(rows) == len(got) == sum(n * min(5, n - 1) for n in sizes.values())
    for c, i, *x in pts:
        others = sorted((math.dist(x, y), j) for c2, j, *y in pts if c2 == c and j != i)
        for rank, (_, j) in enumerate(others[:5], start=1):
            assert got[(c, i, rank)] == j


def test_smote_balances_and_stays_on_segments(spark, sf):
    out = model.smote_oversample(spark, sf)
    counts = {r[0]: r[1] for r in out.groupBy("price_movement").count().collect()}
    assert len(set(counts.values())) == 1
    originals = out.where(~F.col("synthetic")).count()
    split = model.stratified_split(spark, sf)
    assert originals == split.where(~F.col("is_test")).count()
    for _, rows in out.toPandas().groupby("price_movement"):
        real = rows.loc[~rows["synthetic"], model.FEATURES].to_numpy(float)
        apart = np.linalg.norm(real[:, None] - real[None], axis=2)
        np.fill_diagonal(apart, np.inf)
        # From each original to each of its five nearest.
        starts, ends = np.nonzero(apart <= np.sort(apart, axis=1)[:, [min(5, len(real) - 1) - 1]])
        steps = real[ends] - real[starts]
        for x in rows.loc[rows["synthetic"], model.FEATURES].to_numpy(float):
            along = ((x - real[starts]) * steps).sum(1) / np.maximum((steps ** 2).sum(1), 1e-300)
            off = np.linalg.norm(x - real[starts] - np.clip(along, 0, 1)[:, None] * steps, axis=1)
            assert off.min() < 1e-9


def test_combine_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0, 1), (1, 2), (0, 2), (2, 2), (1, 0)], "a int, b int")
    got = [r.p for r in df.select(model.combine(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [0, 2, 1, 2, 0]


def test_metrics_on_codes(spark):
    df = spark.createDataFrame([(0, 0), (1, 1), (2, 1), (1, 0)], "y int, p int")
    m = model.evaluation_metrics(df, "y", "p").collect()[0]
    assert m.accuracy == 0.5 and m.mae == 0.5
    assert math.isclose(m.rmse, math.sqrt(0.5))
    assert math.isclose(m.extreme_accuracy, 2 / 3)
    flat = spark.createDataFrame([(0, 1), (0, 0)], "y int, p int")
    f = model.evaluation_metrics(flat, "y", "p").collect()[0]
    assert f.volatility_capture == 0.0 and f.extreme_accuracy == 0.0
