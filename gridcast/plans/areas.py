"""The seven-feed area table and the jobs built on it.

Every area feed is reduced to its current rows with partial aggregation (so
repeated copies collapse before any shuffle) and joined on ``(area_id,
start)``, which is unique per feed after that step, so the joins have no hot
keys. The zone price is attached last through the small area-to-zone map and
the price table, which the optimizer broadcasts when their measured size
allows and joins by sort-merge (with skew splitting) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.numbers import row_sum
from gridcast.functions.timeparse import hour_start, parse_interval_time
from gridcast.operators.impute import approx_medians, exact_medians, fill_values
from gridcast.operators.joins import bounded_broadcast, join_feeds
from gridcast.operators.stats import listwise_corr
from gridcast.plans.common import area_zones, feed, prices
from gridcast.sources.tables import FEEDS, read_table

ON = ["area_id", "start"]

# Columns of the joined table, in order.
JOINED_COLUMNS = (
    "area_id", "start", "price_eur_mwh", "total_grid_load_mwh", "residual_load_mwh",
    "pumped_storage_mwh", "total_grid_load_mwh_forecast_consumption",
    "residual_load_mwh_forecast_consumption", "biomass_mwh", "hydro_mwh",
    "wind_offshore_mwh", "wind_onshore_mwh", "solar_mwh", "nuclear_mwh", "lignite_mwh",
    "hard_coal_mwh", "fossil_gas_mwh", "other_mwh", "total_mwh",
    "wind_onshore_mwh_forecast_generation", "wind_offshore_mwh_forecast_generation",
    "solar_mwh_forecast_generation", "export_mwh", "import_mwh",
    "export_mwh_scheduled_exchanges", "import_mwh_scheduled_exchanges")

# Columns shown by the median-fill queries.
FILL_SHOWN = ("area_id", "start", "price_eur_mwh", "total_grid_load_mwh",
              "total_grid_load_mwh_forecast_consumption", "total_mwh", "export_mwh",
              "import_mwh")

# Features of the listwise correlation matrix, in order.
CORRELATION_FEATURES = ("price_eur_mwh", "total_grid_load_mwh", "residual_load_mwh",
                        "total_grid_load_mwh_forecast_consumption", "wind_onshore_mwh",
                        "solar_mwh", "total_mwh", "export_mwh", "import_mwh")


# Feeds joined to the actual load, in order, with the suffix that a column gets
# when an earlier feed has taken its name.
JOINED_FEEDS = (("load_forecast", "_forecast_consumption"), ("generation_actual", "_generation"),
                ("generation_forecast", "_forecast_generation"), ("border_flows", "_cross_border"),
                ("scheduled_exchanges", "_scheduled_exchanges"))


def area_feed(spark: SparkSession, root: str, name: str, **kwargs) -> DataFrame:
    """Current rows of an area feed: one row per (area_id, start) and key,
    partitioned so that the joins on (area_id, start) need no further shuffle."""
    return feed(spark, root, name, by_label=False, **kwargs)


def net_exchange(spark: SparkSession, root: str, name: str, **kwargs) -> DataFrame:
    """Per (area_id, start): present export and import summed over counterparts
    (NULL when none is present) and the number of counterpart rows."""
    rows = area_feed(spark, root, name, **kwargs)
    return rows.groupBy(*ON).agg(F.sum("export_mwh").alias("export_mwh"),
                                 F.sum("import_mwh").alias("import_mwh"),
                                 F.count(F.lit(1)).alias("counterparts"))


def area_prices(spark: SparkSession, root: str, area_rows: DataFrame, **kwargs) -> DataFrame:
    """Attach the price of each row's zone at the same start.

    The area-to-zone map (one row per area) and the current prices (one row
    per zone and hour, never more than the raw price rows, which are the ones
    counted) are broadcast after a row-count check, so the large area side
    keeps its partitioning and a zone that holds many areas causes no skew;
    past the bound the optimizer falls back to shuffle joins.
    """
    with_zone = area_rows.join(bounded_broadcast(area_zones(spark, root)), "area_id")
    price_rows = bounded_broadcast(feed(spark, root, "zone_prices", **kwargs),
                                   bound=read_table(spark, root, "zone_prices"))
    return with_zone.join(price_rows, ["zone_id", "start"])


def join_area_feeds(spark: SparkSession, root: str, known=None, wanted=None) -> DataFrame:
    """Seven-feed time join per grid area on equal (area_id, start).

    Flows and exchanges are first summed over counterpart zones. A column name
    already taken by an earlier feed gets that feed's suffix. Only starts
    present in every feed survive, so quarter hours off the hour drop out; they
    leave each feed before its revisions are compared and shuffled. So do the rows
    that ``known`` takes out of any feed and ``wanted`` out of the area feeds; both
    are functions from rows with ``start`` and ``published_at`` to those to keep.
    """
    raw_prices = read_table(spark, root, "zone_prices")
    priced = bounded_broadcast(
        raw_prices.select(parse_interval_time("start_date").alias("start")).distinct(), bound=raw_prices)

    def at_prices(rows: DataFrame) -> DataFrame:
        for keep in filter(None, (known, wanted)):
            rows = keep(rows)
        return rows.join(priced, "start", "left_semi")

    def part(name: str) -> DataFrame:
        if name in ("border_flows", "scheduled_exchanges"):
            return net_exchange(spark, root, name, keep=at_prices).drop("counterparts")
        return area_feed(spark, root, name, keep=at_prices).drop("zone_id")

    joined = join_feeds(part("load_actual"), [(part(n), suffix) for n, suffix in JOINED_FEEDS], ON)
    return area_prices(spark, root, joined, keep=known).select(*JOINED_COLUMNS)


def hourly_area_energy(spark: SparkSession, root: str) -> DataFrame:
    """Seven-feed hourly table per grid area with the energy of all quarter hours.

    Every energy column is the sum of its present values in the hour, so totals
    equal those of the feeds. ``load_quarters`` counts the load rows behind an
    hour: below 4 the hour is incomplete rather than low.
    """
    def part(name: str) -> DataFrame:
        sums = [F.sum(m).alias(m) for m in FEEDS[name].measures]
        quarters = [F.count(F.lit(1)).alias("load_quarters")] if name == "load_actual" else []
        return feed(spark, root, name).groupBy("area_id", hour_start("start").alias("hour")).agg(
            *sums, *quarters).withColumnRenamed("hour", "start")

    joined = join_feeds(part("load_actual"), [(part(n), suffix) for n, suffix in JOINED_FEEDS], ON)
    return area_prices(spark, root, joined).select(*JOINED_COLUMNS, "load_quarters").withColumnRenamed(
        "start", "hour")


def generation_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Forecast generation total (sum of the suffixed forecast columns, missing as
    0) and actual total minus it, before any filling."""
    j = join_area_feeds(spark, root)
    fc_cols = [c for c in j.columns if "forecast_generation" in c]
    total = row_sum(fc_cols)
    return j.select(*ON, total.alias("total_forecast_generation"),
                    (F.col("total_mwh") - total).alias("generation_imbalance"))


def consumption_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Actual minus forecast grid load per area and quarter hour."""
    a = area_feed(spark, root, "load_actual").select(
        *ON, F.col("total_grid_load_mwh").alias("actual_mwh"))
    f = area_feed(spark, root, "load_forecast").select(
        *ON, F.col("total_grid_load_mwh").alias("forecast_mwh"))
    return a.join(f, ON).select(*ON, "actual_mwh", "forecast_mwh",
                                (F.col("actual_mwh") - F.col("forecast_mwh"))
                                .alias("consumption_imbalance"))


def _double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]


def median_filled(spark: SparkSession, root: str, approx: bool = False) -> DataFrame:
    """The joined table with every double column's gaps filled by its median.

    The join is read twice (statistics, then the fill), so it is checkpointed
    once instead of recomputing its seven feeds.
    """
    from gridcast.operators.ordering import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    j = join_area_feeds(spark, root).checkpoint(eager=True)
    cols = _double_columns(j)
    medians = approx_medians(j, cols) if approx else exact_medians(j, cols)
    return fill_values(j, medians)


def median_fill_joined(spark: SparkSession, root: str) -> DataFrame:
    """Gaps of the joined table filled with each column's exact median."""
    return median_filled(spark, root).select(*FILL_SHOWN)


def approx_median_fill(spark: SparkSession, root: str) -> DataFrame:
    """Gaps of the joined table filled with approximate medians from a sketch."""
    return median_filled(spark, root, approx=True).select(*FILL_SHOWN)


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Listwise Pearson matrix of price and system features over the joined table."""
    return listwise_corr(join_area_feeds(spark, root), CORRELATION_FEATURES)


def top_correlates(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k features most strongly correlated with price, by absolute value."""
    c = feature_correlation(spark, root).where(
        (F.col("col_a") == "price_eur_mwh") & (F.col("col_b") != "price_eur_mwh"))
    # The matrix has one row per feature pair, so this window runs over a
    # handful of rows.
    w = Window.orderBy(F.abs("corr").desc_nulls_last(), F.col("col_b"))
    return (c.select(F.row_number().over(w).cast("int").alias("rank"),
                     F.col("col_b").alias("column_name"), "corr")
            .where(F.col("rank") <= k))


def finalized_rows(spark: SparkSession, root: str) -> DataFrame:
    """The finalize step before resampling: joined feeds, forecast total and
    generation imbalance (before filling), medians filled, price features per
    area, and the consumption imbalance (after filling)."""
    from gridcast.operators.ordering import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    j = with_imbalance(join_area_feeds(spark, root)).checkpoint(eager=True)
    cols = _double_columns(j)
    return with_features(fill_values(j, exact_medians(j, cols)))


def with_imbalance(joined: DataFrame) -> DataFrame:
    """The joined table with its forecast total and generation imbalance."""
    total = row_sum([c for c in joined.columns if "forecast_generation" in c])
    return joined.select("*", total.alias("total_forecast_generation"), (F.col("total_mwh") - total).alias("generation_imbalance"))


def with_features(filled: DataFrame) -> DataFrame:
    """The filled table with the price features of each area and the consumption imbalance."""
    from gridcast.operators.features import price_features
    feats = price_features(filled, ["area_id"], materialize=False)
    return feats.withColumn("consumption_imbalance", F.col("total_grid_load_mwh")
                            - F.col("total_grid_load_mwh_forecast_consumption"))


def area_price_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-area row-window price features of the median-filled area table, with
    the generation and consumption imbalances: the rows the finalize job
    resamples to its three grains."""
    from gridcast.operators.features import PRICE_FEATURES
    f = finalized_rows(spark, root)
    return f.select("area_id", "start", "price_eur_mwh", *PRICE_FEATURES,
                    "total_forecast_generation", "generation_imbalance", "consumption_imbalance")


def finalize_grains(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the hourly, daily and weekly tables of the finalized area rows, time
    column first; return ``(grain, path, rows)`` per written table."""
    from gridcast.operators.resample import resample_means
    from gridcast.plans.common import job_folder
    out = out or job_folder(spark, root, "finalize")
    rows = finalized_rows(spark, root).persist()
    try:
        measures = [c for c in rows.columns if c not in ("area_id", "start")]
        report = []
        for grain, label in (("hour", "hour"), ("day", "day"), ("week", "week_ending")):
            t = resample_means(rows, ["area_id"], "start", measures, grain, label)
            path = f"{out}/{grain}ly" if grain != "day" else f"{out}/daily"
            t.select(label, "area_id", *measures).write.mode("overwrite").parquet(path)
            report.append((grain, path, spark.read.parquet(path).count()))
    finally:
        rows.unpersist()
    return spark.createDataFrame(report, "grain string, path string, rows bigint")


# Reference SQL (DuckDB) stating what the area-table queries return.

def _joined_sql(hourly: bool = False) -> str:
    from gridcast.plans.sqlparts import PRICES, current
    la = current("load_actual", ["area_id"],
                 ["total_grid_load_mwh", "residual_load_mwh", "pumped_storage_mwh"])
    lf = current("load_forecast", ["area_id"], ["total_grid_load_mwh", "residual_load_mwh"])
    gen_cols = ["biomass_mwh", "hydro_mwh", "wind_offshore_mwh", "wind_onshore_mwh", "solar_mwh",
                "nuclear_mwh", "lignite_mwh", "hard_coal_mwh", "fossil_gas_mwh", "other_mwh"]
    ga = current("generation_actual", ["area_id"], gen_cols)
    gf = current("generation_forecast", ["area_id"],
                 ["total_mwh", "wind_onshore_mwh", "wind_offshore_mwh", "solar_mwh"])
    bf = current("border_flows", ["area_id", "counterpart_zone_id"], ["export_mwh", "import_mwh"])
    se = current("scheduled_exchanges", ["area_id", "counterpart_zone_id"],
                 ["export_mwh", "import_mwh"])
    start, quarters = "start", ""
    if hourly:
        start, quarters = "date_trunc('hour', start) AS start", ", la.quarters AS load_quarters"
        la, lf, ga, gf = (
            f"(SELECT area_id, {start}, count(*) AS quarters, "
            f"{', '.join(f'sum({m}) AS {m}' for m in FEEDS[name].measures)} FROM {rows} x GROUP BY 1, 2)"
            for name, rows in (("load_actual", la), ("load_forecast", lf), ("generation_actual", ga),
                               ("generation_forecast", gf)))
    return f"""(WITH la AS {la}, lf AS {lf}, ga AS {ga}, gf AS {gf},
  bf AS (SELECT area_id, {start}, sum(export_mwh) AS export_mwh, sum(import_mwh) AS import_mwh
         FROM {bf} x GROUP BY 1, 2),
  se AS (SELECT area_id, {start}, sum(export_mwh) AS export_mwh, sum(import_mwh) AS import_mwh
         FROM {se} x GROUP BY 1, 2),
  pr AS (SELECT g.area_id, p.start, p.price_eur_mwh FROM grid_areas g
         JOIN {PRICES} p ON p.zone_id = g.zone_id)
SELECT pr.area_id, pr.start, pr.price_eur_mwh, la.total_grid_load_mwh, la.residual_load_mwh,
  la.pumped_storage_mwh, lf.total_grid_load_mwh AS total_grid_load_mwh_forecast_consumption,
  lf.residual_load_mwh AS residual_load_mwh_forecast_consumption,
  {', '.join('ga.' + c for c in gen_cols)}, gf.total_mwh,
  gf.wind_onshore_mwh AS wind_onshore_mwh_forecast_generation,
  gf.wind_offshore_mwh AS wind_offshore_mwh_forecast_generation,
  gf.solar_mwh AS solar_mwh_forecast_generation, bf.export_mwh, bf.import_mwh,
  se.export_mwh AS export_mwh_scheduled_exchanges, se.import_mwh AS import_mwh_scheduled_exchanges{quarters}
FROM pr JOIN la USING (area_id, start) JOIN lf USING (area_id, start)
  JOIN ga USING (area_id, start) JOIN gf USING (area_id, start)
  JOIN bf USING (area_id, start) JOIN se USING (area_id, start))"""


JOIN_AREA_FEEDS_SQL = f"SELECT * FROM {_joined_sql()} j"
HOURLY_AREA_ENERGY_SQL = f"SELECT * RENAME (start AS hour) FROM {_joined_sql(hourly=True)} j"

GENERATION_IMBALANCE_SQL = f"""
SELECT area_id, start,
  coalesce(wind_onshore_mwh_forecast_generation, 0) + coalesce(wind_offshore_mwh_forecast_generation, 0)
    + coalesce(solar_mwh_forecast_generation, 0) AS total_forecast_generation,
  total_mwh - (coalesce(wind_onshore_mwh_forecast_generation, 0)
    + coalesce(wind_offshore_mwh_forecast_generation, 0)
    + coalesce(solar_mwh_forecast_generation, 0)) AS generation_imbalance
FROM {_joined_sql()} j
"""

MEDIAN_FILL_JOINED_SQL = f"""
WITH j AS {_joined_sql()}
SELECT area_id, start,
  {', '.join(f"coalesce({c}, (SELECT median({c}) FROM j)) AS {c}" for c in FILL_SHOWN[2:])}
FROM j
"""


def _consumption_sql() -> str:
    from gridcast.plans.sqlparts import current
    la = current("load_actual", ["area_id"], ["total_grid_load_mwh"])
    lf = current("load_forecast", ["area_id"], ["total_grid_load_mwh"])
    return f"""
SELECT a.area_id, a.start, a.total_grid_load_mwh AS actual_mwh, f.total_grid_load_mwh AS forecast_mwh,
       a.total_grid_load_mwh - f.total_grid_load_mwh AS consumption_imbalance
FROM {la} a JOIN {lf} f ON a.area_id = f.area_id AND a.start = f.start
"""


CONSUMPTION_IMBALANCE_SQL = _consumption_sql()


def _corr_sql(source: str, cols, a: str = "col_a", b: str = "col_b") -> str:
    parts = []
    for x in cols:
        for y in cols:
            parts.append(f"""SELECT '{x}' AS {a}, '{y}' AS {b},
  CASE WHEN regr_count({y}, {x}) < 2 OR regr_sxx({y}, {x}) = 0 OR regr_syy({y}, {x}) = 0 THEN NULL
       WHEN '{x}' = '{y}' THEN 1.0
       ELSE greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))))
  END AS corr, regr_count({y}, {x}) AS n FROM src""")
    return f"WITH src AS ({source})\n" + "\nUNION ALL\n".join(parts)


FEATURE_CORRELATION_SQL = _corr_sql(
    f"SELECT * FROM {_joined_sql()} j WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in CORRELATION_FEATURES), CORRELATION_FEATURES)
