"""Day-ahead price queries: features, grains, trends, volatility and spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timeparse import month_start
from gridcast.operators.features import PRICE_FEATURES, price_features, rolling_volatility
from gridcast.operators.resample import resample_means
from gridcast.operators.stats import pairwise_corr
from gridcast.plans.common import (REFERENCE_ZONE_CODE, job_folder, prices, zone_ids,
                                   zones)
from gridcast.plans.sqlparts import FEATURE_NAMES, PRICES, price_features_sql, resample_sql
from gridcast.sources.tables import read_table

FEATURE_COLUMNS = ("price_eur_mwh",) + PRICE_FEATURES


def daily_price_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and local day: mean price, mean 24-row volatility, row count.

    Volatility is the sample standard deviation of the present prices among a
    row and the 23 rows before it in the zone's series.
    """
    p = prices(spark, root)
    v = rolling_volatility(p, ["zone_id"], "start", "price_eur_mwh")
    return (v.groupBy("zone_id", F.to_date("start").alias("day"))
            .agg(F.avg("price_eur_mwh").alias("avg_price"),
                 F.avg("volatility_24h").alias("volatility"),
                 F.count(F.lit(1)).alias("hours")))


DAILY_PRICE_VOLATILITY_SQL = f"""
WITH p AS {PRICES},
v AS (SELECT *, stddev_samp(price_eur_mwh) OVER (PARTITION BY zone_id ORDER BY start
        ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS vol FROM p)
SELECT zone_id, CAST(start AS DATE) AS day, avg(price_eur_mwh) AS avg_price,
       avg(vol) AS volatility, count(*) AS hours
FROM v GROUP BY 1, 2
"""


def zone_price_features(spark: SparkSession, root: str) -> DataFrame:
    """Row-window price features per zone, one row per current price row."""
    f = price_features(prices(spark, root), ["zone_id"])
    return f.select("zone_id", "start", *FEATURE_COLUMNS)


def _resample(spark: SparkSession, root: str, grain: str, label: str) -> DataFrame:
    """Means per zone and ``grain``, written with the time column first and read back."""
    f = zone_price_features(spark, root)
    means = resample_means(f, ["zone_id"], "start", FEATURE_COLUMNS, grain, label)
    path = f"{job_folder(spark, root, 'price_features')}/{grain}"
    means.select(label, *[c for c in means.columns if c != label]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(means.columns)


def resample_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means of the zone price features, empty hours as NULL rows."""
    return _resample(spark, root, "hour", "hour")


def resample_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily means of the zone price features (from feature rows), empty days shown."""
    return _resample(spark, root, "day", "day")


def resample_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Monday-to-Sunday means of the zone price features, labelled by the Sunday."""
    return _resample(spark, root, "week", "week_ending")


def reference_zone_prices(spark: SparkSession, root: str) -> DataFrame:
    """Current prices of the Germany/Luxembourg zone."""
    ids = zone_ids(spark, root, [REFERENCE_ZONE_CODE])
    return prices(spark, root).where(F.col("zone_id").isin(*ids))


def price_volatility(spark: SparkSession, root: str) -> DataFrame:
    """24-row rolling volatility of the Germany/Luxembourg price; missing prices
    keep their place in the order."""
    p = reference_zone_prices(spark, root)
    v = rolling_volatility(p, ["zone_id"], "start", "price_eur_mwh")
    return v.select("start", "price_eur_mwh", "volatility_24h")


def price_trends(spark: SparkSession, root: str) -> DataFrame:
    """Mean Germany/Luxembourg price by hour of day and by ISO week (years pooled),
    both groupings from one scan."""
    p = reference_zone_prices(spark, root).where(F.col("price_eur_mwh").isNotNull())
    p = p.select(F.hour("start").alias("hour_of_day"), F.weekofyear("start").alias("iso_week"),
                 "price_eur_mwh")
    g = p.groupingSets([["hour_of_day"], ["iso_week"]], "hour_of_day", "iso_week").agg(
        F.avg("price_eur_mwh").alias("avg_price"), F.count(F.lit(1)).alias("n"),
        F.grouping("hour_of_day").alias("_g"))
    return g.select(
        F.when(F.col("_g") == 0, F.lit("hour_of_day")).otherwise(F.lit("iso_week"))
        .alias("dimension"),
        F.when(F.col("_g") == 0, F.col("hour_of_day")).otherwise(F.col("iso_week"))
        .cast("int").alias("bucket"),
        "avg_price", "n")


def zone_price_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of hourly prices between every ordered pair of zones
    with rows; each pair uses the starts where both prices are present."""
    p = prices(spark, root)
    codes = [r[0] for r in read_table(spark, root, "zones").select("zone_code")
             .distinct().orderBy("zone_code").collect()]
    wide = (p.join(zones(spark, root), "zone_id")
            .groupBy("start").pivot("zone_code", codes).agg(F.first("price_eur_mwh")))
    cols = [f"_z{i}" for i in range(len(codes))]
    wide = wide.select(*[F.col(f"`{c}`").alias(a) for c, a in zip(codes, cols)])
    corr = pairwise_corr(wide, cols, codes, "zone_a", "zone_b")
    present = (p.join(zones(spark, root), "zone_id").select("zone_code").distinct())
    return (corr.join(present.withColumnRenamed("zone_code", "zone_a"), "zone_a", "left_semi")
            .join(present.withColumnRenamed("zone_code", "zone_b"), "zone_b", "left_semi")
            .select("zone_a", "zone_b", "corr", "n"))


def zone_average_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the present prices of all zones per start, with zone counts."""
    return prices(spark, root).groupBy("start").agg(
        F.avg("price_eur_mwh").alias("avg_price"),
        F.count("price_eur_mwh").alias("zones_present"),
        F.count(F.lit(1)).alias("zones_listed"))


def negative_price_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and month: hours with a price, negative and zero hours, lowest price."""
    p = prices(spark, root).where(F.col("price_eur_mwh").isNotNull())
    return (p.join(zones(spark, root), "zone_id")
            .groupBy("zone_code", month_start("start").alias("month"))
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.count_if(F.col("price_eur_mwh") < 0).alias("negative_hours"),
                 F.count_if(F.col("price_eur_mwh") == 0).alias("zero_hours"),
                 F.min("price_eur_mwh").alias("min_price")))


def zone_price_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per start: spread between the most and least expensive zone and whether
    the market was coupled (spread below 0.01)."""
    p = prices(spark, root).where(F.col("price_eur_mwh").isNotNull())
    p = p.join(zones(spark, root), "zone_id")
    price, zid = F.col("price_eur_mwh"), F.col("zone_id")
    g = p.groupBy("start").agg(
        F.count(F.lit(1)).alias("zones"),
        F.max_by("zone_code", F.struct(price, (-zid).alias("z"))).alias("max_zone"),
        F.min_by("zone_code", F.struct(price, zid)).alias("min_zone"),
        (F.max(price) - F.min(price)).alias("spread"))
    return g.select("start", "zones", "max_zone", "min_zone", "spread",
                    (F.col("spread") < 0.01).alias("coupled"))


def approx_price_quantiles(spark: SparkSession, root: str,
                           accuracy: int = 10000) -> DataFrame:
    """5th, 25th, 50th, 75th and 95th price percentiles per zone from a mergeable
    sketch (rank error at most n / accuracy)."""
    p = prices(spark, root).where(F.col("price_eur_mwh").isNotNull())
    qs = [0.05, 0.25, 0.5, 0.75, 0.95]
    g = p.join(zones(spark, root), "zone_id").groupBy("zone_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price_eur_mwh", qs, accuracy).alias("_q"))
    names = ["p05", "p25", "p50", "p75", "p95"]
    return g.select("zone_code", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])



# Reference SQL (DuckDB) stating what the price queries return.

ZONE_PRICE_FEATURES_SQL = f"""
SELECT zone_id, start, {', '.join(FEATURE_NAMES)}
FROM {price_features_sql(PRICES, 'zone_id')}
"""

RESAMPLE_HOURLY_SQL = f"""
SELECT * FROM {resample_sql(price_features_sql(PRICES, 'zone_id'), 'zone_id',
                            "date_trunc('hour', start)", 'hour', "'1 hour'", FEATURE_NAMES)}
"""

RESAMPLE_DAILY_SQL = f"""
SELECT * FROM {resample_sql(price_features_sql(PRICES, 'zone_id'), 'zone_id',
                            "date_trunc('day', start)", 'day', "'1 day'", FEATURE_NAMES)}
"""

RESAMPLE_WEEKLY_SQL = f"""
SELECT * FROM {resample_sql(price_features_sql(PRICES, 'zone_id'), 'zone_id',
                            "CAST(date_trunc('week', start) + INTERVAL 6 DAY AS TIMESTAMP)",
                            'week_ending', "'7 days'", FEATURE_NAMES)}
"""

_DE_LU = "(SELECT zone_id FROM zones WHERE zone_code = 'DE-LU')"

PRICE_VOLATILITY_SQL = f"""
SELECT start, price_eur_mwh, stddev_samp(price_eur_mwh) OVER (ORDER BY start
         ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS volatility_24h
FROM {PRICES} p WHERE zone_id IN {_DE_LU}
"""

PRICE_TRENDS_SQL = f"""
WITH p AS (SELECT * FROM {PRICES} x WHERE zone_id IN {_DE_LU} AND price_eur_mwh IS NOT NULL)
SELECT 'hour_of_day' AS dimension, CAST(hour(start) AS INT) AS bucket,
       avg(price_eur_mwh) AS avg_price, count(*) AS n FROM p GROUP BY 2
UNION ALL
SELECT 'iso_week', CAST(weekofyear(start) AS INT), avg(price_eur_mwh), count(*) FROM p GROUP BY 2
"""

ZONE_AVERAGE_PRICE_SQL = f"""
SELECT start, avg(price_eur_mwh) AS avg_price, count(price_eur_mwh) AS zones_present,
       count(*) AS zones_listed
FROM {PRICES} p GROUP BY start
"""

NEGATIVE_PRICE_HOURS_SQL = f"""
SELECT z.zone_code, CAST(date_trunc('month', start) AS DATE) AS month, count(*) AS hours,
       count(*) FILTER (WHERE price_eur_mwh < 0) AS negative_hours,
       count(*) FILTER (WHERE price_eur_mwh = 0) AS zero_hours,
       min(price_eur_mwh) AS min_price
FROM {PRICES} p JOIN zones z USING (zone_id)
WHERE price_eur_mwh IS NOT NULL GROUP BY 1, 2
"""

ZONE_PRICE_SPREAD_SQL = f"""
WITH p AS (SELECT p.*, z.zone_code FROM {PRICES} p JOIN zones z USING (zone_id)
           WHERE price_eur_mwh IS NOT NULL)
SELECT start, count(*) AS zones,
       arg_max(zone_code, price_eur_mwh * 1e6 - zone_id) AS max_zone,
       arg_min(zone_code, price_eur_mwh * 1e6 + zone_id) AS min_zone,
       max(price_eur_mwh) - min(price_eur_mwh) AS spread,
       max(price_eur_mwh) - min(price_eur_mwh) < 0.01 AS coupled
FROM p GROUP BY start
"""

ZONE_PRICE_CORRELATION_SQL = f"""
WITH p AS (SELECT p.start, z.zone_code, p.price_eur_mwh FROM {PRICES} p JOIN zones z USING (zone_id)),
pairs AS (SELECT a.zone_code AS zone_a, b.zone_code AS zone_b, a.price_eur_mwh AS x,
                 b.price_eur_mwh AS y
          FROM p a JOIN p b ON a.start = b.start),
s AS (SELECT zone_a, zone_b, regr_count(y, x) AS n, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx,
             regr_syy(y, x) AS syy FROM pairs GROUP BY 1, 2)
SELECT zone_a, zone_b,
       CASE WHEN n < 2 OR sxx = 0 OR syy = 0 THEN NULL
            WHEN zone_a = zone_b THEN 1.0
            ELSE greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS corr, n
FROM s
"""
