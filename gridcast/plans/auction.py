"""What was known before the day-ahead auction, and price forecasts from it.

The auction for a day closes at 11:00 UTC on the day before. Only rows published
earlier may explain a price, or a model would learn from the future.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.numbers import present_sum
from gridcast.functions.timeparse import day_start, hour_start
from gridcast.operators.joins import bounded_broadcast
from gridcast.plans import sqlparts
from gridcast.plans.common import area_zones, feed, job_folder, prices
from gridcast.operators.ordering import ensure_checkpoint_dir

DRIVERS = ("load_forecast_mwh", "residual_forecast_mwh", "solar_forecast_mwh", "wind_forecast_mwh",
           "previous_day_price")


def price_drivers_known_at_auction(spark: SparkSession, root: str) -> DataFrame:
    """For each zone and price interval, the forecasts of its clock hour and the price
    a day earlier, as published before the auction. Later revisions have no effect."""
    ahead = lambda rows: rows.where(F.col("published_at") < day_start("start") - F.expr("INTERVAL '13' HOUR"))
    same_day = lambda rows: rows.where(F.col("published_at") < day_start("start") + F.expr("INTERVAL '11' HOUR"))
    zone_of = bounded_broadcast(area_zones(spark, root))

    def by_hour(name: str, **sums) -> DataFrame:
        return feed(spark, root, name, keep=ahead).join(zone_of, "area_id").groupBy(
            "zone_id", hour_start("start").alias("hour")).agg(*[F.sum(c).alias(n) for n, c in sums.items()])

    load = by_hour("load_forecast", load_forecast_mwh=F.col("total_grid_load_mwh"),
                   residual_forecast_mwh=F.col("residual_load_mwh"))
    output = by_hour("generation_forecast", solar_forecast_mwh=F.col("solar_mwh"),
                     wind_forecast_mwh=present_sum(["wind_onshore_mwh", "wind_offshore_mwh"]))
    earlier = feed(spark, root, "zone_prices", keep=same_day, by_label=False).select(
        "zone_id", (F.col("start") + F.expr("INTERVAL '1' DAY")).alias("start"),
        F.col("price_eur_mwh").alias("previous_day_price"))
    return (prices(spark, root).withColumn("hour", hour_start("start"))
            .join(load, ["zone_id", "hour"], "left").join(output, ["zone_id", "hour"], "left")
            .join(earlier, ["zone_id", "start"], "left")
            .select("zone_id", "start", "price_eur_mwh", *DRIVERS))


def fit_price_model(train: DataFrame):
    """A robust linear model of the price on drivers, zone and hour of day.

    Missing drivers take the training median. Returns a pipeline model that adds
    ``forecast_eur_mwh``, or None if no training row has a finite price.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    finite = lambda c: F.when(F.abs(c) < float("inf"), F.col(c))
    known = train.where(finite("price_eur_mwh").isNotNull())
    if known.isEmpty():
        return None
    medians = known.agg(*[F.percentile_approx(finite(c), 0.5).alias(c) for c in DRIVERS]).first()
    filled = ", ".join(f"coalesce(CASE WHEN abs({c}) < double('inf') THEN {c} END, double('{medians[c] or 0.0}')) "
                       f"AS x_{c}" for c in DRIVERS)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {filled}, coalesce(string(zone_id), '') AS zone, "
                                 "string(hour(start)) AS clock FROM __THIS__"),
        StringIndexer(inputCols=["zone", "clock"], outputCols=["zone_i", "clock_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["zone_i", "clock_i"], outputCols=["zone_v", "clock_v"]),
        VectorAssembler(inputCols=[*[f"x_{c}" for c in DRIVERS], "zone_v", "clock_v"], outputCol="features"),
        LinearRegression(labelCol="price_eur_mwh", predictionCol="forecast_eur_mwh", loss="huber",
                         regParam=0.01, maxIter=100),
    ]).fit(known)


def forecast_next_day_prices(spark: SparkSession, root: str) -> DataFrame:
    """Hourly price forecasts for the last fifth of the days, learned from the others.

    The fitted model is saved in the job's output folder for later days. The price
    of the day before stands beside each forecast for comparison. With fewer than
    two days there is nothing to forecast.
    """
    ensure_checkpoint_dir(spark)
    rows = price_drivers_known_at_auction(spark, root).checkpoint()
    shown = ["zone_id", "start", "price_eur_mwh", "previous_day_price"]
    days = sorted(r[0] for r in rows.select(F.to_date("start")).distinct().collect())
    if len(days) < 2:
        return rows.where("false").select(*shown, F.lit(0.0).alias("forecast_eur_mwh"))
    first = F.lit(days[len(days) * 4 // 5])
    later = rows.where(F.to_date("start") >= first)
    model = fit_price_model(rows.where(F.to_date("start") < first))
    if model is None:
        return later.select(*shown, F.lit(0.0).alias("forecast_eur_mwh"))
    model.write().overwrite().save(job_folder(spark, root, "price_model"))
    return model.transform(later).select(*shown, "forecast_eur_mwh")


def forecast_with_saved_model(spark: SparkSession, root: str, drivers: DataFrame) -> DataFrame:
    """``drivers`` with ``forecast_eur_mwh`` from the model that :func:`forecast_next_day_prices` saved."""
    model = PipelineModel.load(job_folder(spark, root, "price_model"))
    return model.transform(drivers).select(*drivers.columns, "forecast_eur_mwh")


# Reference SQL (DuckDB) stating what the drivers are.

def _known(name: str, keys: list[str], measures: list[str], cutoff: str) -> str:
    before = f"(SELECT * FROM {name} WHERE published_at < date_trunc('day', {sqlparts.ts('start_date')}) {cutoff})"
    return sqlparts.current(before, keys, measures)


_LOAD = _known("load_forecast", ["area_id"], ["total_grid_load_mwh", "residual_load_mwh"], "- INTERVAL 13 HOUR")
_OUTPUT = _known("generation_forecast", ["area_id"], ["solar_mwh", "wind_onshore_mwh", "wind_offshore_mwh"],
                 "- INTERVAL 13 HOUR")
_EARLIER = _known("zone_prices", ["zone_id"], ["price_eur_mwh"], "+ INTERVAL 11 HOUR")

PRICE_DRIVERS_SQL = f"""
WITH l AS (SELECT zone_id, date_trunc('hour', start) AS hour, sum(total_grid_load_mwh) AS load_forecast_mwh,
                  sum(residual_load_mwh) AS residual_forecast_mwh
           FROM {_LOAD} JOIN grid_areas USING (area_id) GROUP BY ALL),
     g AS (SELECT zone_id, date_trunc('hour', start) AS hour, sum(solar_mwh) AS solar_forecast_mwh,
                  CASE WHEN count(wind_onshore_mwh) + count(wind_offshore_mwh) > 0 THEN
                    coalesce(sum(wind_onshore_mwh), 0) + coalesce(sum(wind_offshore_mwh), 0) END AS wind_forecast_mwh
           FROM {_OUTPUT} JOIN grid_areas USING (area_id) GROUP BY ALL)
SELECT p.zone_id, p.start, p.price_eur_mwh, load_forecast_mwh, residual_forecast_mwh, solar_forecast_mwh,
       wind_forecast_mwh, e.price_eur_mwh AS previous_day_price
FROM {sqlparts.PRICES} p
LEFT JOIN l ON l.zone_id = p.zone_id AND l.hour = date_trunc('hour', p.start)
LEFT JOIN g ON g.zone_id = p.zone_id AND g.hour = date_trunc('hour', p.start)
LEFT JOIN {_EARLIER} e ON e.zone_id = p.zone_id AND e.start = p.start - INTERVAL 1 DAY"""
