"""Bootstrapped bands against the analytic band on made-up normal data."""
import numpy as np

from gridcast.operators.bootstrap import bootstrap_band, weights
from gridcast.operators.stats import fit_band


def test_rows_are_drawn_once_on_average():
    w = weights(np.random.default_rng(0).integers(-2**63, 2**63 - 1, 2000), 1000)
    assert w.shape == (2000, 1000) and abs(w.mean() - 1) < 0.01 and abs(w.var() - 1) < 0.02
    assert abs(np.corrcoef(w[:, 0], w[:, 1])[0, 1]) < 0.1 and abs(np.corrcoef(w[0], w[1])[0, 1]) < 0.15


def test_band_is_repeatable_and_close_to_the_analytic_one(spark):
    draw = np.random.default_rng(3)
    rows = [(g, i, float(x), float(1000 + slope * x + e)) for g, slope in (("a", 2.0), (None, -1.0))
            for i, (x, e) in enumerate(zip(draw.normal(50, 10, 400), draw.normal(0, 5, 400)))]
    rows += [("few", 0, 1.0, 1.0), ("few", 1, 2.0, 1.0), ("flat", 0, 1.0, 1.0), ("flat", 1, 1.0, 2.0), ("flat", 2, 1.0, 3.0),
             ("a", 900, None, 1.0), ("a", 901, 1.0, float("nan"))]
    df = spark.createDataFrame(rows, "g string, i int, x double, y double")
    band = lambda d: {(r.g, r.k): r for r in bootstrap_band(d, ["g"], ["i"], "x", "y").collect()}
    first, again = band(df), band(df.repartition(7))
    plain = {(r.g, r.k): r for r in fit_band(df.where("i < 900"), ["g"], "x", "y").collect()}
    assert first.keys() == plain.keys() and len(first) == 200
    for k, r in first.items():
        width = plain[k].upper - plain[k].lower
        assert abs(r.lower - again[k].lower) < 1e-8 and abs(r.x - plain[k].x) < 1e-9 and abs(r.fit - plain[k].fit) < 1e-6
        assert abs(r.lower - plain[k].lower) < 0.2 * width and abs(r.upper - plain[k].upper) < 0.2 * width
