"""Sketches within their errors, and tables whose rows SQL can state."""
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridcast.operators.stats import fit_band, linear_fit
from gridcast.plans import areas, energy, market, model, prices, sqlparts
from tests.oracle import assert_matches, duck

FEATURES = sqlparts.FEATURE_NAMES


def within(values, value, share):
    """Whether a value of the sorted ``values`` has a rank near ``share``."""
    first, last = values.index(value) + 1, len(values) - values[::-1].index(value)
    return first - 0.01 * len(values) - 1 <= share * len(values) <= last + 0.01 * len(values) + 1


def test_quantiles_lie_within_their_rank_error(spark, sf):
    con, listed = duck(sf), defaultdict(list)
    for zone, price in con.execute(f"SELECT zone_code, price_eur_mwh FROM {sqlparts.PRICES} JOIN zones USING (zone_id) WHERE price_eur_mwh IS NOT NULL ORDER BY ALL").fetchall():
        listed[zone].append(price)
    found = prices.approx_price_quantiles(spark, sf).collect()
    assert {r.zone_code: r.n for r in found} == {z: len(v) for z, v in listed.items()}
    assert all(within(listed[r.zone_code], v, q) for r in found for v, q in zip(r[2:], (0.05, 0.25, 0.5, 0.75, 0.95)))
    listed.clear()
    load = sqlparts.current("load_actual", ["area_id"], ["total_grid_load_mwh"])
    for zone, value in con.execute(f"SELECT zone_code, total_grid_load_mwh FROM {load} JOIN grid_areas USING (area_id) JOIN zones USING (zone_id) "
                                   "WHERE total_grid_load_mwh IS NOT NULL ORDER BY ALL").fetchall():
        listed[zone].append(value)
    found = energy.approx_load_quantiles_by_zone(spark, sf).collect()
    assert {r.zone_code: r.n for r in found} == {z: len(v) for z, v in listed.items()}
    assert all(within(listed[r.zone_code], v, q) for r in found for v, q in zip(r[2:], (0.5, 0.99)))


def test_distinct_areas_lie_within_five_percent(spark, sf):
    exact = dict(duck(sf).execute(f"SELECT date_trunc('hour', {sqlparts.ts('start_date')}) AS hour, count(DISTINCT area_id) FROM border_flows "
                                  "GROUP BY 1 HAVING hour IS NOT NULL").fetchall())
    found = {r.hour: r.areas for r in energy.approx_distinct_reporting_areas(spark, sf).collect()}
    assert found.keys() == exact.keys() and all(abs(n - exact[h]) <= 0.05 * exact[h] for h, n in found.items())


AREA_ROWS = f"(SELECT area_id, start, price_eur_mwh FROM ({areas.MEDIAN_FILL_JOINED_SQL}))"


def test_area_features_and_written_grains(spark, sf):
    con, features = duck(sf), sqlparts.price_features_sql(AREA_ROWS, "area_id")
    shown = areas.area_price_features(spark, sf).select("area_id", "start", *FEATURES)
    assert_matches(shown, con, f"SELECT area_id, start, {', '.join(FEATURES)} FROM {features}", ["area_id", "start"])
    steps = {"hour": ("hour", "date_trunc('hour', start)", "'1 hour'"), "day": ("day", "date_trunc('day', start)", "'1 day'"),
             "week": ("week_ending", "CAST(date_trunc('week', start) + INTERVAL 6 DAY AS TIMESTAMP)", "'7 days'")}
    report = areas.finalize_grains(spark, sf).collect()
    assert [r.grain for r in report] == list(steps)
    for r in report:
        label, bucket, step = steps[r.grain]
        table = spark.read.parquet(r.path)
        assert table.columns[0] == label and table.count() == r.rows
        assert_matches(table.select("area_id", label, *FEATURES), con, "SELECT * FROM " + sqlparts.resample_sql(features, "area_id", bucket, label, step, FEATURES), ["area_id", label])


def test_band_has_its_textbook_width(spark, sf):
    rows = spark.createDataFrame([("a", float(x), y) for x, y in enumerate([1.0, 3.0, 2.0, 5.0, 4.0])], "g string, x double, y double")
    band = {r.k: r for r in fit_band(rows, ["g"], "x", "y").collect()}
    # Slope 0.8, intercept 1.4, residual variance 3.6 / 3, spread of x 10 about 2.
    half = 1.96 * 1.2**0.5 * (1 / 5 + 4 / 10) ** 0.5
    assert len(band) == 100 and band[0].fit == pytest.approx(1.4) and band[99].fit == pytest.approx(4.6)
    assert (band[0].lower, band[0].upper) == pytest.approx((1.4 - half, 1.4 + half))
    lines = {r.zone_id: r for r in energy.flows_vs_price(spark, sf).where("n >= 3 and slope is not null").collect()}
    shown = energy.flow_price_band(spark, sf).collect()
    assert {r.zone_id for r in shown} == set(lines) and len(shown) == 100 * len(lines)
    assert all(r.fit == pytest.approx(lines[r.zone_id].intercept + lines[r.zone_id].slope * r.x, rel=1e-6, abs=1e-6) and r.lower <= r.fit <= r.upper for r in shown)


def test_costs_against_price(spark, sf):
    con = duck(sf)
    joined = f"""SELECT avg_price, balancing_mwh, balancing_services_eur FROM ({market.REFERENCE_SQL['balancing_cost_per_mwh']}) LEFT JOIN (
        SELECT CAST(date_trunc('month', start) AS DATE) AS month, avg(price_eur_mwh) AS avg_price FROM {sqlparts.PRICES} JOIN zones USING (zone_id)
        WHERE zone_code = 'DE-LU' GROUP BY 1) USING (month)"""
    for r in market.balancing_costs_vs_price(spark, sf).collect():
        a, b, both = r.col_a, r.col_b, f"{r.col_a} IS NOT NULL AND {r.col_b} IS NOT NULL"
        n, corr, flat = con.execute(f"SELECT count(*), CASE WHEN count(*) > 1 AND var_pop({a}) > 0 AND var_pop({b}) > 0 THEN corr({a}, {b}) END, NULL FROM ({joined}) WHERE {both}").fetchone()
        assert r.n == n and r.corr == (None if corr is None else pytest.approx(corr, abs=1e-6))


def test_capacity_factors_compare_energy_with_capacity(spark, sf):
    rows = market.capacity_factor_by_fuel(spark, sf).collect()
    total = duck(sf).execute(f"SELECT sum(solar_mwh) FROM {sqlparts.current('generation_actual', ['area_id'], ['solar_mwh'])} WHERE year(start) = 2024").fetchone()[0]
    assert sum(r.energy_mwh or 0 for r in rows if r.fuel == "solar") == pytest.approx(total)
    assert len({(r.zone_code, r.fuel) for r in rows}) == len(rows)
    for r in rows:
        if r.capacity_factor is not None:
            assert r.capacity_factor == pytest.approx(r.energy_mwh / r.capacity_mw / r.hours)


def test_daily_and_weekly_training_tables(spark, sf):
    found = model.daily_weekly_training_tables(spark, sf).orderBy("grain", "period").collect()
    con = duck(sf)
    for grain, bucket, rows in (("daily", "CAST(start AS DATE)", 7), ("weekly", "CAST(date_trunc('week', start) + INTERVAL 6 DAY AS DATE)", 4)):
        want = con.execute(f"""SELECT period, avg(p) FROM (SELECT {bucket} AS period, zone_id, avg(price_eur_mwh) AS p FROM {sqlparts.PRICES} JOIN zones USING (zone_id)
            WHERE zone_code IN ('DE-LU', 'BE', 'FR') GROUP BY ALL) GROUP BY 1 ORDER BY 1""").fetchall()
        got, means = [r for r in found if r.grain == grain], [m for _, m in want]
        assert [r.period for r in got] == [p for p, _ in want] and [r.avg_price for r in got] == pytest.approx(means)
        for i, r in enumerate(got):
            assert r.rolling_mean == pytest.approx(sum(means[i - rows + 1:i + 1]) / rows if i >= rows - 1 else 0)
            change = means[i] / means[i - 1] - 1 if i else 0
            assert r.price_movement == (1 if change > 0.05 else 2 if change < -0.05 else 0)


def test_scaled_features_span_zero_to_one_and_keep_their_bounds(spark, sf):
    from gridcast.plans.common import job_folder
    plain, scaled = ({r.start: r for r in f(spark, sf).collect()} for f in (model.model_training_table, model.scale_features))
    bounds = {r.feature: r for r in spark.read.parquet(job_folder(spark, sf, "feature_bounds")).collect()}
    for f in model.FEATURES:
        low, high = min(r[f] for r in plain.values()), max(r[f] for r in plain.values())
        assert (bounds[f].low, bounds[f].high) == (low, high)
        assert all(r[f] == pytest.approx((plain[k][f] - low) / (high - low)) for k, r in scaled.items())
