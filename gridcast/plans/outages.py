"""Outages of the interval feeds: which series reported nothing, from when to when."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.timeparse import parse_interval_time
from gridcast.operators.joins import bounded_broadcast
from gridcast.operators.ordering import ensure_checkpoint_dir
from gridcast.plans import sqlparts
from gridcast.plans.common import feed
from gridcast.sources.tables import FEEDS, read_table

HOURLY_FEEDS = ("zone_prices", "scheduled_exchanges")
# Feeds of measured, not forecast or traded, energy.
MEASURED = ("load_actual", "generation_actual", "border_flows")
SERIES = ["dataset", "area_id", "zone_id", "operator_code"]


def _spring_hour(minute: Column) -> Column:
    """First minute of the clock hour skipped in that year: 2 AM on March's last Sunday."""
    march = F.make_date(F.year(F.date_from_unix_date(F.floor(minute / 1440).cast("int"))), F.lit(3), F.lit(31))
    return (F.unix_date(march) - F.dayofweek(march) + 1) * 1440 + 120


def _skipped(minute: Column) -> Column:
    return (minute >= _spring_hour(minute)) & (minute < _spring_hour(minute) + 60)


def _after(minute: Column) -> Column:
    """The next expected interval, where ``minute`` need not be one."""
    following = F.floor(minute / F.col("step")) * F.col("step") + F.col("step")
    return F.when(_skipped(following), _spring_hour(following) + 60).otherwise(following)


def _before(minute: Column) -> Column:
    """The last expected interval ahead of ``minute``."""
    ahead = F.ceil(minute / F.col("step")) * F.col("step") - F.col("step")
    return F.when(_skipped(ahead), _spring_hour(ahead) - F.col("step")).otherwise(ahead)


def _number(minute: Column) -> Column:
    """Running number of an expected interval; the skipped hours have none."""
    springs = F.year(F.date_from_unix_date(F.floor(minute / 1440).cast("int"))) + (
        minute >= _spring_hour(minute)).cast("int")
    return (minute - 60 * springs) / F.col("step")


def _timestamp(minute: Column) -> Column:
    day = F.date_from_unix_date(F.floor(minute / 1440).cast("int"))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                F.floor(minute % 1440 / 60).cast("int"), (minute % 60).cast("int"), F.lit(0))


def series_columns(name: str) -> list[Column]:
    """What names a series of the feed ``name``: area, zone or counterpart zone, and operator, NULL where it has none."""
    given = {"zone_id" if k == "counterpart_zone_id" else k: F.col(k) for k in FEEDS[name].keys}
    kinds = {"area_id": "bigint", "zone_id": "bigint", "operator_code": "string"}
    return [given.get(k, F.lit(None)).cast(kind).alias(k) for k, kind in kinds.items()]


def feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken run of missing intervals in each series of the interval feeds.

    Each series is expected to report from the first to the last interval of its
    dataset: hourly for prices, exchanges and the areas that forecast hourly,
    else every quarter hour. No calendar is laid out; neighbouring rows show what
    lies between them. Rows off that grid fill no gap.
    """
    hourly_areas = bounded_broadcast(
        read_table(spark, root, "grid_areas").where("forecast_resolution = 'PT60M'")
        .select("area_id", F.lit(60).alias("hourly")).distinct())
    parts = []
    for name in FEEDS:
        rows = read_table(spark, root, name).select(
            F.lit(name).alias("dataset"), *series_columns(name), parse_interval_time("start_date").alias("start"))
        step = F.lit(60 if name in HOURLY_FEEDS else 15)
        if name == "generation_forecast":
            rows, step = rows.join(hourly_areas, "area_id", "left"), F.coalesce("hourly", step)
        minute = F.unix_date(F.to_date("start")) * 1440 + F.hour("start") * 60 + F.minute("start")
        parts.append(rows.where("start is not null").select(*SERIES, step.alias("step"), minute.alias("minute")))
    ensure_checkpoint_dir(spark)
    seen = reduce(DataFrame.unionByName, parts).distinct().checkpoint()
    # One row per dataset.
    spans = F.broadcast(seen.groupBy("dataset").agg(F.min("minute").alias("lo"), F.max("minute").alias("hi")))
    edges = seen.select(*SERIES, "step").distinct().join(spans, "dataset").select(
        *SERIES, "step", F.explode(F.array(_before(F.col("lo")), _after(F.col("hi")))).alias("minute"))
    on_grid = seen.where((F.col("minute") % F.col("step") == 0) & ~_skipped(F.col("minute")))
    last = F.lag("minute").over(Window.partitionBy(*SERIES).orderBy("minute"))
    missing = (_number(F.col("minute")) - _number(F.col("last")) - 1).cast("long")
    return on_grid.unionByName(edges).withColumn("last", last).withColumn("intervals", missing).where(
        "intervals > 0").select(
        *SERIES, _timestamp(_after(F.col("last"))).alias("first_missing"),
        _timestamp(_before(F.col("minute"))).alias("last_missing"), "intervals")


def complete_measured_series(spark: SparkSession, root: str) -> DataFrame:
    """Every measured load, generation and flow series without gaps; estimates are marked.

    A missing quarter hour lies on the straight line between the nearest present values
    before and after it, and equals the nearest one at either end. Only present values are
    put in order; each then fills the gap that follows it.
    """
    parts = []
    for name in MEASURED:
        spec = FEEDS[name]
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in spec.measures])
        minute = F.unix_date(F.to_date("start")) * 1440 + F.hour("start") * 60 + F.minute("start")
        parts.append(feed(spark, root, name).select(F.lit(name).alias("dataset"), *series_columns(name)[:2],
                                                    minute.alias("minute"), F.inline(values)))
    ensure_checkpoint_dir(spark)
    rows = reduce(DataFrame.unionByName, parts).withColumn("step", F.lit(15)).checkpoint()
    low, high = (F.lit(x).cast("long") for x in rows.agg(F.ceil(F.min("minute") / 15) * 15, F.floor(F.max("minute") / 15) * 15).first())
    minute, following = F.col("minute"), F.col("following")
    series = Window.partitionBy("dataset", "area_id", "zone_id", "measure").orderBy("minute")
    present = rows.where(F.col("value").isNotNull() & (minute % 15 == 0) & ~_skipped(minute)).select(
        "*", F.lead("minute").over(series).alias("following"), F.lead("value").over(series).alias("next_value"),
        F.lag("minute").over(series).isNull().alias("is_first"))
    # From each value to the next one; the first also reaches back to the start, the last on to the end.
    filled = present.withColumn("at", F.explode(F.sequence(
        F.when(F.col("is_first"), low).otherwise(minute), F.coalesce(following - 15, high), F.lit(15).cast("long")))).where(~_skipped(F.col("at")))
    way = (_number(F.col("at")) - _number(minute)) / (_number(following) - _number(minute))
    between = (F.col("at") > minute) & following.isNotNull()
    value = F.when(between, F.col("value") + (F.col("next_value") - F.col("value")) * way).otherwise(F.col("value"))
    return filled.select("dataset", "area_id", "zone_id", "measure", _timestamp(F.col("at")).alias("start"), value.alias("value"),
                         (F.col("at") != minute).alias("estimated"))


# Reference SQL (DuckDB): lays out every expected interval and looks for its row.

def _starts(name: str) -> str:
    shown = {"zone_prices": "NULL, zone_id, NULL", "balancing_energy": "NULL, NULL, operator_code",
             "border_flows": "area_id, counterpart_zone_id, NULL",
             "scheduled_exchanges": "area_id, counterpart_zone_id, NULL"}.get(name, "area_id, NULL, NULL")
    step = "60" if name in HOURLY_FEEDS else "15"
    if name == "generation_forecast":
        step = "CASE WHEN area_id IN (SELECT area_id FROM grid_areas WHERE forecast_resolution = 'PT60M') " \
               "THEN 60 ELSE 15 END"
    return f"SELECT '{name}', {shown}, {step}, {sqlparts.ts('start_date')} FROM {name}"


FEED_GAPS_SQL = f"""
WITH r(dataset, area_id, zone_id, operator_code, step, start) AS ({' UNION '.join(map(_starts, FEEDS))}),
  seen AS (SELECT * FROM r WHERE start IS NOT NULL),
  span AS (SELECT dataset, min(start) AS lo, max(start) AS hi FROM seen GROUP BY dataset),
  grid AS (SELECT dataset, unnest(generate_series(date_trunc('hour', lo), hi, INTERVAL 15 MINUTE)) AS start, lo
           FROM span),
  expected AS (SELECT s.*, g.start, row_number() OVER (PARTITION BY dataset, area_id, zone_id, operator_code ORDER BY g.start) AS n
    FROM (SELECT DISTINCT dataset, area_id, zone_id, operator_code, step FROM seen) s JOIN grid g USING (dataset)
    WHERE g.start >= g.lo AND minute(g.start) % s.step = 0 AND NOT (month(g.start) = 3 AND day(g.start) > 24
      AND dayofweek(g.start) = 0 AND hour(g.start) = 2)),
  gone AS (SELECT e.*, e.n - row_number() OVER (
      PARTITION BY e.dataset, e.area_id, e.zone_id, e.operator_code ORDER BY e.start) AS run
    FROM expected e LEFT JOIN seen s ON e.dataset = s.dataset AND e.start = s.start
      AND e.area_id IS NOT DISTINCT FROM s.area_id AND e.zone_id IS NOT DISTINCT FROM s.zone_id
      AND e.operator_code IS NOT DISTINCT FROM s.operator_code
    WHERE s.dataset IS NULL)
SELECT dataset, CAST(area_id AS BIGINT) AS area_id, CAST(zone_id AS BIGINT) AS zone_id, operator_code,
       min(start) AS first_missing, max(start) AS last_missing, count(*) AS intervals
FROM gone GROUP BY dataset, area_id, zone_id, operator_code, run"""


def _completed_sql(name: str) -> str:
    spec = FEEDS[name]
    zone = "counterpart_zone_id" if "counterpart_zone_id" in spec.keys else "NULL"
    return " UNION ALL ".join(f"SELECT '{name}' AS dataset, area_id, CAST({zone} AS BIGINT) AS zone_id, '{m}' AS measure, start, {m} AS value "
                              f"FROM {sqlparts.current(name, list(spec.keys), [m])}" for m in spec.measures)


COMPLETE_MEASURED_SERIES_SQL = f"""
WITH r AS ({' UNION ALL '.join(map(_completed_sql, MEASURED))}),
  grid AS (SELECT start, row_number() OVER (ORDER BY start) AS n FROM (SELECT unnest(generate_series(
      date_trunc('hour', min(start)), max(start), INTERVAL 15 MINUTE)) AS start, min(start) AS lo FROM r)
    WHERE start >= lo AND NOT (month(start) = 3 AND day(start) > 24 AND dayofweek(start) = 0 AND hour(start) = 2)),
  e AS (SELECT k.*, g.start, g.n, r.value, CASE WHEN r.value IS NOT NULL THEN g.n END AS seen
    FROM (SELECT DISTINCT dataset, area_id, zone_id, measure FROM r WHERE value IS NOT NULL) k CROSS JOIN grid g
    LEFT JOIN r ON r.dataset = k.dataset AND r.area_id = k.area_id AND r.zone_id IS NOT DISTINCT FROM k.zone_id
      AND r.measure = k.measure AND r.start = g.start),
  w AS (SELECT *, last_value(value IGNORE NULLS) OVER b AS v0, last_value(seen IGNORE NULLS) OVER b AS n0,
      first_value(value IGNORE NULLS) OVER f AS v1, first_value(seen IGNORE NULLS) OVER f AS n1 FROM e
    WINDOW b AS (PARTITION BY dataset, area_id, zone_id, measure ORDER BY n ROWS UNBOUNDED PRECEDING),
      f AS (PARTITION BY dataset, area_id, zone_id, measure ORDER BY n ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT dataset, area_id, zone_id, measure, start, CASE WHEN value IS NOT NULL THEN value WHEN v0 IS NULL THEN v1 WHEN v1 IS NULL THEN v0
    ELSE v0 + (v1 - v0) * (n - n0) / (n1 - n0) END AS value, value IS NULL AS estimated FROM w"""
