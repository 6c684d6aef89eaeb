"""Area energy analyses: balances, forecast errors, shares, peaks, flows and
prices weighted by flows or output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.numbers import present_sum
from gridcast.functions.timeparse import hour_start, month_start
from gridcast.operators.bootstrap import bootstrap_band
from gridcast.operators.joins import bounded_broadcast
from gridcast.operators.ordering import number_rows
from gridcast.operators.stats import fit_band, linear_fit, pairwise_corr
from gridcast.plans.areas import ON, area_feed, area_prices, net_exchange
from gridcast.plans.common import area_zones, feed, prices, zones
from gridcast.sources.tables import FEEDS, RENEWABLE_MEASURES, read_table

GENERATION = FEEDS["generation_actual"].measures


def area_net_position(spark: SparkSession, root: str) -> DataFrame:
    """Net physical export per area and quarter hour over its counterpart zones."""
    n = net_exchange(spark, root, "border_flows")
    e, i = F.col("export_mwh"), F.col("import_mwh")
    net = F.when(e.isNotNull() | i.isNotNull(),
                 F.coalesce(e, F.lit(0.0)) - F.coalesce(i, F.lit(0.0)))
    return n.select(*ON, "export_mwh", "import_mwh", net.alias("net_mwh"), "counterparts")


def align_quarter_hours_to_hours(spark: SparkSession, root: str) -> DataFrame:
    """Quarter-hourly flows summed to hours per area and counterpart zone."""
    f = feed(spark, root, "border_flows")
    return f.groupBy("area_id", "counterpart_zone_id", hour_start("start").alias("hour")).agg(
        F.sum("export_mwh").alias("export_mwh"), F.sum("import_mwh").alias("import_mwh"),
        F.count(F.lit(1)).alias("quarters"))


def cross_border_flows_long(spark: SparkSession, root: str) -> DataFrame:
    """Export and import per start and counterpart zone, summed over areas, in
    long form: one row per (start, zone_code, direction)."""
    f = feed(spark, root, "border_flows")
    g = f.groupBy("start", "counterpart_zone_id").agg(
        F.sum("export_mwh").alias("export"), F.sum("import_mwh").alias("import"))
    z = zones(spark, root).withColumnRenamed("zone_id", "counterpart_zone_id")
    g = g.join(z, "counterpart_zone_id")
    return g.select("start", "zone_code", F.inline(F.array(
        F.struct(F.lit("export").alias("direction"), F.col("export").alias("mwh")),
        F.struct(F.lit("import").alias("direction"), F.col("import").alias("mwh")))))


def consumption_vs_price(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of the zone price with the load measures of its grid areas."""
    load = area_feed(spark, root, "load_actual")
    j = area_prices(spark, root, load)
    cols = ["price_eur_mwh", "total_grid_load_mwh", "residual_load_mwh", "pumped_storage_mwh"]
    return pairwise_corr(j.select(*cols), cols)


def net_vs_price(spark: SparkSession, root: str, name: str, *keep: str) -> DataFrame:
    """Net export ``x`` and zone price ``y`` of each area and start, with ``zone_id``."""
    n = net_exchange(spark, root, name)
    e, i = F.col("export_mwh"), F.col("import_mwh")
    x = F.when(e.isNotNull() | i.isNotNull(),
               F.coalesce(e, F.lit(0.0)) - F.coalesce(i, F.lit(0.0)))
    n = n.select(*ON, x.alias("x"))
    return area_prices(spark, root, n).select("zone_id", *keep, "x",
                                              F.col("price_eur_mwh").alias("y"))


def flows_vs_price(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of zone price on the net physical export of the zone's
    grid areas, per zone."""
    return linear_fit(net_vs_price(spark, root, "border_flows"), ["zone_id"], "x", "y")


def exchanges_vs_price(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of zone price on the scheduled net export, per zone."""
    return linear_fit(net_vs_price(spark, root, "scheduled_exchanges"), ["zone_id"], "x", "y")


def flow_price_band(spark: SparkSession, root: str) -> DataFrame:
    """Fitted price-on-net-export line with its 95% band on 100 even points, per zone."""
    return fit_band(net_vs_price(spark, root, "border_flows"), ["zone_id"], "x", "y")


def bootstrap_price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Price lines over physical and scheduled net exports per zone, with bootstrapped 95% bands.

    Unlike :func:`flow_price_band`, the band assumes nothing about how prices scatter.
    """
    pairs = [net_vs_price(spark, root, name, *ON).select(F.lit(name).alias("feed"), "*")
             for name in ("border_flows", "scheduled_exchanges")]
    return bootstrap_band(pairs[0].unionByName(pairs[1]), ["feed", "zone_id"], ON, "x", "y")


def area_daily_energy_balance(spark: SparkSession, root: str) -> DataFrame:
    """Daily generation, load and net export per area and the unexplained rest.

    The three feeds are tagged and unioned, so a single aggregation builds the
    outer combination of their (area, day) keys.
    """
    day = F.to_date("start").alias("day")
    none = F.lit(None).cast("double")
    gen = feed(spark, root, "generation_actual").select(
        "area_id", day, present_sum(GENERATION).alias("g"), none.alias("l"),
        none.alias("e"), none.alias("i"))
    load = feed(spark, root, "load_actual").select(
        "area_id", day, none.alias("g"), F.col("total_grid_load_mwh").alias("l"),
        none.alias("e"), none.alias("i"))
    flows = feed(spark, root, "border_flows").select(
        "area_id", day, none.alias("g"), none.alias("l"), F.col("export_mwh").alias("e"),
        F.col("import_mwh").alias("i"))
    g = gen.unionByName(load).unionByName(flows).groupBy("area_id", "day").agg(
        F.sum("g").alias("generation_mwh"), F.sum("l").alias("load_mwh"),
        (F.sum("e") - F.sum("i")).alias("net_export_mwh"))
    return g.select("area_id", "day", "generation_mwh", "load_mwh", "net_export_mwh",
                    (F.col("generation_mwh") - F.col("load_mwh") - F.col("net_export_mwh"))
                    .alias("residual_mwh"))


def load_forecast_error_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute percentage error and bias of the load forecast per area and
    hour of day."""
    a = area_feed(spark, root, "load_actual").select(*ON, F.col("total_grid_load_mwh").alias("a"))
    f = area_feed(spark, root, "load_forecast").select(*ON, F.col("total_grid_load_mwh").alias("f"))
    p = a.join(f, ON).where(F.col("a").isNotNull() & F.col("f").isNotNull())
    err = F.col("f") - F.col("a")
    return p.groupBy("area_id", F.hour("start").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err).alias("bias_mwh"),
        F.avg(F.when(F.col("a") > 0, F.abs(err) / F.col("a"))).alias("mape"))


def generation_forecast_error_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily wind and solar forecast energy against measured energy per area."""
    day = F.to_date("start").alias("day")

    def sums(name: str, prefix: str) -> DataFrame:
        f = feed(spark, root, name)
        return f.groupBy("area_id", day).agg(
            F.sum("solar_mwh").alias(prefix + "_solar"),
            F.sum(present_sum(["wind_onshore_mwh", "wind_offshore_mwh"])).alias(prefix + "_wind"))

    j = sums("generation_actual", "actual").join(sums("generation_forecast", "forecast"),
                                                  ["area_id", "day"])
    return j.select("area_id", "day", "actual_solar", "forecast_solar",
                    (F.col("forecast_solar") - F.col("actual_solar")).alias("solar_error"),
                    "actual_wind", "forecast_wind",
                    (F.col("forecast_wind") - F.col("actual_wind")).alias("wind_error"))


def renewable_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of renewable energy in each area's daily generation."""
    g = feed(spark, root, "generation_actual").groupBy("area_id", F.to_date("start").alias("day"))
    g = g.agg(F.sum(present_sum(RENEWABLE_MEASURES)).alias("renewable_mwh"),
              F.sum(present_sum(GENERATION)).alias("total_mwh"))
    return g.select("area_id", "day", "renewable_mwh", "total_mwh",
                    F.try_divide("renewable_mwh", "total_mwh").alias("share"))


def peak_load_top3_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-load quarter hours of each area and month.

    An (area, month) group holds at most one month of quarter hours of one
    area, so the ranking window is bounded by the calendar, not by the data.
    """
    f = feed(spark, root, "load_actual").where(F.col("total_grid_load_mwh").isNotNull())
    f = f.select("area_id", month_start("start").alias("month"), "start",
                 F.col("total_grid_load_mwh").alias("load_mwh"))
    w = Window.partitionBy("area_id", "month").orderBy(F.col("load_mwh").desc(), "start")
    return (f.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= 3)
            .select("area_id", "month", "rank", "start", "load_mwh"))


def residual_load_duration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Every quarter hour of each area ranked from highest to lowest residual load,
    with its exceedance share. Ranks come from a distributed sort, so a large
    area is spread over many tasks."""
    f = feed(spark, root, "load_actual").where(F.col("residual_load_mwh").isNotNull())
    f = f.select("area_id", "start", "residual_load_mwh")
    r = number_rows(f, [F.col("residual_load_mwh").desc(), F.col("start")], keys=["area_id"],
                    name="rank", count_name="_n")
    return r.select("area_id", "start", "rank", "residual_load_mwh",
                    (F.col("rank") / F.col("_n")).alias("exceedance"))


def counterpart_import_price(spark: SparkSession, root: str) -> DataFrame:
    """Import-weighted price of the zones each area imports from, per month.

    Every flow row takes its counterpart zone's price at the start of its hour.
    The hub zone is the counterpart of a large share of rows; the price side
    is one row per zone and hour and is broadcast after a row-count check, so
    the hub causes no skew; past the bound adaptive skew handling splits the
    hub's partition of a shuffle join.
    """
    f = feed(spark, root, "border_flows").where(F.col("import_mwh").isNotNull())
    f = f.select("area_id", "counterpart_zone_id", "start", "import_mwh",
                 hour_start("start").alias("hour"))
    p = prices(spark, root).where(F.col("price_eur_mwh").isNotNull()).select(
        F.col("zone_id").alias("counterpart_zone_id"), F.col("start").alias("hour"),
        "price_eur_mwh")
    j = f.join(bounded_broadcast(p, bound=read_table(spark, root, "zone_prices")), ["counterpart_zone_id", "hour"])
    g = j.groupBy("area_id", month_start("start").alias("month")).agg(
        F.sum("import_mwh").alias("import_mwh"),
        F.sum(F.col("import_mwh") * F.col("price_eur_mwh")).alias("_w"))
    return g.select("area_id", "month", "import_mwh",
                    F.try_divide("_w", "import_mwh").alias("weighted_price"))


def solar_capture_price(spark: SparkSession, root: str) -> DataFrame:
    """Solar-weighted zone price per area and month against the plain average."""
    g = feed(spark, root, "generation_actual").where(F.col("solar_mwh").isNotNull())
    g = g.select("area_id", "start", "solar_mwh", hour_start("start").alias("hour"))
    g = g.join(bounded_broadcast(area_zones(spark, root)), "area_id")
    p = prices(spark, root).where(F.col("price_eur_mwh").isNotNull()).select(
        "zone_id", F.col("start").alias("hour"), "price_eur_mwh")
    j = g.join(bounded_broadcast(p, bound=read_table(spark, root, "zone_prices")), ["zone_id", "hour"])
    a = j.groupBy("area_id", month_start("start").alias("month")).agg(
        F.sum("solar_mwh").alias("solar_mwh"),
        F.sum(F.col("solar_mwh") * F.col("price_eur_mwh")).alias("_w"),
        F.avg("price_eur_mwh").alias("base_price"))
    cap = F.try_divide("_w", "solar_mwh")
    return a.select("area_id", "month", "solar_mwh", cap.alias("capture_price"), "base_price",
                    F.try_divide(cap, F.col("base_price")).alias("capture_rate"))


def _load_with_zone(spark: SparkSession, root: str) -> DataFrame:
    areas = read_table(spark, root, "grid_areas").select("area_id", "zone_id", "operator_code")
    return (feed(spark, root, "load_actual").join(bounded_broadcast(areas), "area_id")
            .join(zones(spark, root), "zone_id"))


def zone_load_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily load by zone and grid operator with zone subtotals and a grand total,
    from one grouping-sets aggregation."""
    f = _load_with_zone(spark, root).select(
        F.to_date("start").alias("day"), "zone_code",
        F.upper(F.trim("operator_code")).alias("operator"), "area_id", "total_grid_load_mwh")
    g = f.groupingSets([["day", "zone_code", "operator"], ["day", "zone_code"], ["day"]],
                       "day", "zone_code", "operator").agg(
        F.sum("total_grid_load_mwh").alias("load_mwh"),
        F.count_distinct("area_id").alias("areas"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("zone_operator"))
             .when(F.col("_gid") == 1, F.lit("zone")).otherwise(F.lit("all")))
    return g.select("day", level.alias("level"), "zone_code", "operator", "load_mwh", "areas")


def load_weekly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean quarter-hour load per zone by day of week (1 = Monday) and hour."""
    f = _load_with_zone(spark, root).where(F.col("total_grid_load_mwh").isNotNull())
    dow = ((F.dayofweek("start") + 5) % 7 + 1).cast("int")
    return f.groupBy("zone_code", dow.alias("day_of_week"),
                     F.hour("start").cast("int").alias("hour_of_day")).agg(
        F.avg("total_grid_load_mwh").alias("mean_mwh"), F.count(F.lit(1)).alias("n"))


def approx_load_quantiles_by_zone(spark: SparkSession, root: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of quarter-hour load per zone."""
    f = _load_with_zone(spark, root).where(F.col("total_grid_load_mwh").isNotNull())
    g = f.groupBy("zone_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total_grid_load_mwh", [0.5, 0.99], accuracy).alias("_q"))
    return g.select("zone_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def approx_distinct_reporting_areas(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct areas reporting flows in each hour (repeats and
    revisions included), from mergeable HyperLogLog sketches."""
    from gridcast.functions.timeparse import parse_interval_time
    f = read_table(spark, root, "border_flows").select(
        "area_id", parse_interval_time("start_date").alias("start")).where(
        F.col("start").isNotNull())
    return f.groupBy(hour_start("start").alias("hour")).agg(
        F.approx_count_distinct("area_id", 0.01).alias("areas"))


# Reference SQL (DuckDB) stating what the energy analyses return.

def _sql():
    from gridcast.plans.sqlparts import PRICES, current
    gen = list(GENERATION)
    ga = current("generation_actual", ["area_id"], gen)
    gf = current("generation_forecast", ["area_id"], ["total_mwh", "wind_onshore_mwh",
                                                      "wind_offshore_mwh", "solar_mwh"])
    la = current("load_actual", ["area_id"], ["total_grid_load_mwh", "residual_load_mwh",
                                              "pumped_storage_mwh"])
    lf = current("load_forecast", ["area_id"], ["total_grid_load_mwh", "residual_load_mwh"])
    bf = current("border_flows", ["area_id", "counterpart_zone_id"], ["export_mwh", "import_mwh"])
    se = current("scheduled_exchanges", ["area_id", "counterpart_zone_id"],
                 ["export_mwh", "import_mwh"])

    def psum(cols):
        return ("CASE WHEN " + " OR ".join(f"{c} IS NOT NULL" for c in cols) + " THEN "
                + " + ".join(f"coalesce({c}, 0)" for c in cols) + " END")

    def net(src):
        return f"""(SELECT area_id, start, sum(export_mwh) AS export_mwh, sum(import_mwh) AS import_mwh,
                   count(*) AS counterparts FROM {src} x GROUP BY 1, 2)"""

    def net_x(src):
        return f"""(SELECT area_id, start, CASE WHEN export_mwh IS NOT NULL OR import_mwh IS NOT NULL
                   THEN coalesce(export_mwh, 0) - coalesce(import_mwh, 0) END AS x FROM {net(src)} n)"""

    def fit(src):
        return f"""
WITH xy AS (SELECT g.zone_id, n.x, p.price_eur_mwh AS y FROM {net_x(src)} n
            JOIN grid_areas g USING (area_id) JOIN {PRICES} p ON p.zone_id = g.zone_id AND p.start = n.start
            WHERE n.x IS NOT NULL AND p.price_eur_mwh IS NOT NULL)
SELECT zone_id, count(*) AS n,
  CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN
    CASE WHEN regr_syy(y, x) = 0 THEN 1.0 ELSE regr_sxy(y, x) * regr_sxy(y, x) / (regr_sxx(y, x) * regr_syy(y, x)) END
  END AS r2
FROM xy GROUP BY zone_id"""

    day = "CAST(start AS DATE)"
    month = "CAST(date_trunc('month', start) AS DATE)"
    return {
        "area_net_position": f"""
SELECT area_id, start, export_mwh, import_mwh,
  CASE WHEN export_mwh IS NOT NULL OR import_mwh IS NOT NULL
       THEN coalesce(export_mwh, 0) - coalesce(import_mwh, 0) END AS net_mwh, counterparts
FROM {net(bf)} n""",
        "align_quarter_hours_to_hours": f"""
SELECT area_id, counterpart_zone_id, date_trunc('hour', start) AS hour, sum(export_mwh) AS export_mwh,
       sum(import_mwh) AS import_mwh, count(*) AS quarters FROM {bf} x GROUP BY 1, 2, 3""",
        "cross_border_flows_long": f"""
WITH g AS (SELECT start, counterpart_zone_id AS zone_id, sum(export_mwh) AS e, sum(import_mwh) AS i
           FROM {bf} x GROUP BY 1, 2)
SELECT start, zone_code, 'export' AS direction, e AS mwh FROM g JOIN zones USING (zone_id)
UNION ALL SELECT start, zone_code, 'import', i FROM g JOIN zones USING (zone_id)""",
        "flows_vs_price": fit(bf),
        "exchanges_vs_price": fit(se),
        "area_daily_energy_balance": f"""
WITH g AS (SELECT area_id, {day} AS day, sum({psum(gen)}) AS g FROM {ga} x GROUP BY 1, 2),
l AS (SELECT area_id, {day} AS day, sum(total_grid_load_mwh) AS l FROM {la} x GROUP BY 1, 2),
f AS (SELECT area_id, {day} AS day, sum(export_mwh) - sum(import_mwh) AS e FROM {bf} x GROUP BY 1, 2),
k AS (SELECT area_id, day FROM g UNION SELECT area_id, day FROM l UNION SELECT area_id, day FROM f)
SELECT k.area_id, k.day, g.g AS generation_mwh, l.l AS load_mwh, f.e AS net_export_mwh,
       g.g - l.l - f.e AS residual_mwh
FROM k LEFT JOIN g USING (area_id, day) LEFT JOIN l USING (area_id, day) LEFT JOIN f USING (area_id, day)""",
        "load_forecast_error_by_hour": f"""
SELECT a.area_id, CAST(hour(a.start) AS INT) AS hour_of_day, count(*) AS n,
  avg(f.total_grid_load_mwh - a.total_grid_load_mwh) AS bias_mwh,
  avg(CASE WHEN a.total_grid_load_mwh > 0 THEN abs(f.total_grid_load_mwh - a.total_grid_load_mwh)
      / a.total_grid_load_mwh END) AS mape
FROM {la} a JOIN {lf} f ON a.area_id = f.area_id AND a.start = f.start
WHERE a.total_grid_load_mwh IS NOT NULL AND f.total_grid_load_mwh IS NOT NULL GROUP BY 1, 2""",
        "generation_forecast_error_daily": f"""
WITH a AS (SELECT area_id, {day} AS day, sum(solar_mwh) AS s,
             sum({psum(['wind_onshore_mwh', 'wind_offshore_mwh'])}) AS w FROM {ga} x GROUP BY 1, 2),
f AS (SELECT area_id, {day} AS day, sum(solar_mwh) AS s,
             sum({psum(['wind_onshore_mwh', 'wind_offshore_mwh'])}) AS w FROM {gf} x GROUP BY 1, 2)
SELECT area_id, day, a.s AS actual_solar, f.s AS forecast_solar, f.s - a.s AS solar_error,
       a.w AS actual_wind, f.w AS forecast_wind, f.w - a.w AS wind_error
FROM a JOIN f USING (area_id, day)""",
        "renewable_share_daily": f"""
WITH g AS (SELECT area_id, {day} AS day, sum({psum(list(RENEWABLE_MEASURES))}) AS r,
             sum({psum(gen)}) AS t FROM {ga} x GROUP BY 1, 2)
SELECT area_id, day, r AS renewable_mwh, t AS total_mwh, CASE WHEN t <> 0 THEN r / t END AS share FROM g""",
        "peak_load_top3_monthly": f"""
SELECT area_id, month, CAST(rk AS INT) AS rank, start, load_mwh FROM (
  SELECT area_id, {month} AS month, start, total_grid_load_mwh AS load_mwh,
         row_number() OVER (PARTITION BY area_id, {month} ORDER BY total_grid_load_mwh DESC, start) AS rk
  FROM {la} x WHERE total_grid_load_mwh IS NOT NULL) WHERE rk <= 3""",
        "residual_load_duration_curve": f"""
SELECT area_id, start, rk AS rank, residual_load_mwh, rk / n AS exceedance FROM (
  SELECT area_id, start, residual_load_mwh,
         row_number() OVER (PARTITION BY area_id ORDER BY residual_load_mwh DESC, start) AS rk,
         count(*) OVER (PARTITION BY area_id) AS n
  FROM {la} x WHERE residual_load_mwh IS NOT NULL)""",
        "counterpart_import_price": f"""
SELECT f.area_id, CAST(date_trunc('month', f.start) AS DATE) AS month, sum(f.import_mwh) AS import_mwh,
  CASE WHEN sum(f.import_mwh) <> 0 THEN sum(f.import_mwh * p.price_eur_mwh) / sum(f.import_mwh) END
    AS weighted_price
FROM {bf} f JOIN {PRICES} p ON p.zone_id = f.counterpart_zone_id AND p.start = date_trunc('hour', f.start)
WHERE f.import_mwh IS NOT NULL AND p.price_eur_mwh IS NOT NULL GROUP BY 1, 2""",
        "solar_capture_price": f"""
WITH j AS (SELECT g.area_id, g.start, g.solar_mwh, p.price_eur_mwh FROM {ga} g
           JOIN grid_areas a USING (area_id)
           JOIN {PRICES} p ON p.zone_id = a.zone_id AND p.start = date_trunc('hour', g.start)
           WHERE g.solar_mwh IS NOT NULL AND p.price_eur_mwh IS NOT NULL),
m AS (SELECT area_id, CAST(date_trunc('month', start) AS DATE) AS month, sum(solar_mwh) AS s,
             sum(solar_mwh * price_eur_mwh) AS w, avg(price_eur_mwh) AS b FROM j GROUP BY 1, 2)
SELECT area_id, month, s AS solar_mwh, CASE WHEN s <> 0 THEN w / s END AS capture_price, b AS base_price,
  CASE WHEN s <> 0 AND b <> 0 THEN (w / s) / b END AS capture_rate FROM m""",
        "load_weekly_profile": f"""
SELECT z.zone_code, CAST(isodow(l.start) AS INT) AS day_of_week, CAST(hour(l.start) AS INT) AS hour_of_day,
       avg(l.total_grid_load_mwh) AS mean_mwh, count(*) AS n
FROM {la} l JOIN grid_areas g USING (area_id) JOIN zones z ON z.zone_id = g.zone_id
WHERE l.total_grid_load_mwh IS NOT NULL GROUP BY 1, 2, 3""",
        "zone_load_rollup": f"""
WITH j AS (SELECT CAST(l.start AS DATE) AS day, z.zone_code, upper(trim(g.operator_code)) AS operator,
                  l.area_id, l.total_grid_load_mwh AS v
           FROM {la} l JOIN grid_areas g USING (area_id) JOIN zones z ON z.zone_id = g.zone_id)
SELECT day, 'zone_operator' AS level, zone_code, operator, sum(v) AS load_mwh,
       count(DISTINCT area_id) AS areas FROM j GROUP BY 1, 3, 4
UNION ALL SELECT day, 'zone', zone_code, NULL, sum(v), count(DISTINCT area_id) FROM j GROUP BY 1, 3
UNION ALL SELECT day, 'all', NULL, NULL, sum(v), count(DISTINCT area_id) FROM j GROUP BY 1""",
    }


REFERENCE_SQL = _sql()


def _consumption_corr_sql() -> str:
    from gridcast.plans.areas import _corr_sql
    from gridcast.plans.sqlparts import PRICES, current
    la = current("load_actual", ["area_id"], ["total_grid_load_mwh", "residual_load_mwh",
                                              "pumped_storage_mwh"])
    src = f"""SELECT p.price_eur_mwh, l.total_grid_load_mwh, l.residual_load_mwh, l.pumped_storage_mwh
FROM {la} l JOIN grid_areas g USING (area_id) JOIN {PRICES} p ON p.zone_id = g.zone_id AND p.start = l.start"""
    return _corr_sql(src, ["price_eur_mwh", "total_grid_load_mwh", "residual_load_mwh",
                           "pumped_storage_mwh"])


REFERENCE_SQL["consumption_vs_price"] = _consumption_corr_sql()
