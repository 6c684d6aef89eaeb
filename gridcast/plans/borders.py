"""Exchange across borders: trends beside the price, and flows nobody scheduled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timeparse import hour_start
from gridcast.operators.joins import bounded_broadcast
from gridcast.operators.series import BlockedSeries
from gridcast.plans import sqlparts
from gridcast.plans.common import area_zones, feed, prices
from gridcast.sources.tables import read_table

EXCHANGE_FEEDS = ("border_flows", "scheduled_exchanges")
# Energy below this many MWh has no direction.
STILL_MWH = 0.000001


def price_and_flow_trends(spark: SparkSession, root: str) -> DataFrame:
    """24-row rolling means of price and net export side by side, per feed and zone.

    A zone's net export is what all its grid areas export less what they import.
    Windows count rows that have a price or a flow, so a gap widens them.
    """
    zone_of = bounded_broadcast(area_zones(spark, root))
    zone_prices = bounded_broadcast(prices(spark, root), bound=read_table(spark, root, "zone_prices"))
    parts = []
    for name in EXCHANGE_FEEDS:
        sums = feed(spark, root, name).join(zone_of, "area_id").groupBy("zone_id", "start").agg(
            F.sum("export_mwh").alias("e"), F.sum("import_mwh").alias("i"))
        net = F.when(F.coalesce("e", "i").isNotNull(), F.coalesce("e", F.lit(0.0)) - F.coalesce("i", F.lit(0.0)))
        parts.append(sums.join(zone_prices, ["zone_id", "start"]).select(
            F.lit(name).alias("feed"), "zone_id", "start", "price_eur_mwh", net.alias("net_mwh")))
    rows = parts[0].unionByName(parts[1]).where("price_eur_mwh is not null or net_mwh is not null")
    series = BlockedSeries(rows, ["feed", "zone_id"], "start", lookback=23)
    return series.finish(series.frame.select(
        "*", F.avg("price_eur_mwh").over(series.trailing(24)).alias("rolling_price"),
        F.avg("net_mwh").over(series.trailing(24)).alias("rolling_net"))).select(
        "feed", "zone_id", "start", "price_eur_mwh", "net_mwh", "rolling_price", "rolling_net")


def unscheduled_flows(spark: SparkSession, root: str) -> DataFrame:
    """Physical against scheduled exchange per area, counterpart and day.

    Only complete hours count: four quarter hours of flow and the hour's schedule,
    with no value missing. Both feeds meet in one aggregation by hour.
    """
    net, none = F.col("export_mwh") - F.col("import_mwh"), F.lit(None).cast("double")
    keys = ["area_id", "counterpart_zone_id", hour_start("start").alias("hour")]
    flows = feed(spark, root, "border_flows").select(
        *keys, net.alias("physical"), none.alias("scheduled"), F.lit(1).alias("quarter"))
    plans = feed(spark, root, "scheduled_exchanges").where(F.col("start") == hour_start("start")).select(
        *keys, none.alias("physical"), net.alias("scheduled"), F.lit(0).alias("quarter"))
    hours = flows.unionByName(plans).groupBy("area_id", "counterpart_zone_id", "hour").agg(
        F.sum("physical").alias("p"), F.max("scheduled").alias("s"), F.sum("quarter").alias("rows"),
        F.count("physical").alias("present")).where("rows = 4 and present = 4 and s is not null")
    opposed = (F.least("p", "s") < -STILL_MWH) & (F.greatest("p", "s") > STILL_MWH)
    return hours.groupBy("area_id", "counterpart_zone_id", F.to_date("hour").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("p").alias("physical_net_mwh"),
        F.sum("s").alias("scheduled_net_mwh"), F.sum(F.abs(F.col("p") - F.col("s"))).alias("unscheduled_mwh"),
        F.count_if(opposed).alias("opposed_hours"))


# Reference SQL (DuckDB) stating what the queries return.

def _exchange(name: str) -> str:
    return sqlparts.current(name, ["area_id", "counterpart_zone_id"], ["export_mwh", "import_mwh"])


def _trend_rows(name: str) -> str:
    return f"""SELECT '{name}' AS feed, p.zone_id, p.start, any_value(p.price_eur_mwh) AS price_eur_mwh,
        CASE WHEN count(export_mwh) + count(import_mwh) > 0
             THEN coalesce(sum(export_mwh), 0) - coalesce(sum(import_mwh), 0) END AS net_mwh
      FROM {_exchange(name)} f JOIN grid_areas a ON f.area_id = a.area_id
      JOIN {sqlparts.PRICES} p ON p.zone_id = a.zone_id AND p.start = f.start
      GROUP BY p.zone_id, p.start"""


PRICE_AND_FLOW_TRENDS_SQL = f"""
SELECT *, avg(price_eur_mwh) {sqlparts.frame('feed, zone_id', 24)} AS rolling_price,
       avg(net_mwh) {sqlparts.frame('feed, zone_id', 24)} AS rolling_net
FROM ({_trend_rows('border_flows')} UNION ALL {_trend_rows('scheduled_exchanges')})
WHERE price_eur_mwh IS NOT NULL OR net_mwh IS NOT NULL"""

UNSCHEDULED_FLOWS_SQL = f"""
WITH p AS (SELECT area_id, counterpart_zone_id, date_trunc('hour', start) AS hour,
                  sum(export_mwh - import_mwh) AS p FROM {_exchange('border_flows')}
           GROUP BY ALL HAVING count(*) = 4 AND count(export_mwh - import_mwh) = 4),
     s AS (SELECT area_id, counterpart_zone_id, start AS hour, export_mwh - import_mwh AS s
           FROM {_exchange('scheduled_exchanges')} WHERE export_mwh - import_mwh IS NOT NULL)
SELECT area_id, counterpart_zone_id, CAST(hour AS DATE) AS day, count(*) AS hours,
       sum(p) AS physical_net_mwh, sum(s) AS scheduled_net_mwh, sum(abs(p - s)) AS unscheduled_mwh,
       count(*) FILTER (WHERE (p > {STILL_MWH} AND s < -{STILL_MWH}) OR (s > {STILL_MWH} AND p < -{STILL_MWH}))
         AS opposed_hours
FROM p JOIN s USING (area_id, counterpart_zone_id, hour) GROUP BY ALL"""
