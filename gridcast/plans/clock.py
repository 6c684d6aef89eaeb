"""Feeds on the UTC clock, and feeds of unlike resolution on one hourly clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.clock import aligned_join, intervals_on_utc_clock, on_clock
from gridcast.plans import sqlparts
from gridcast.plans.common import feed
from gridcast.plans.market import ACTIVATED, COST_COLUMNS, REFERENCE_SQL, operator_costs_to_numbers
from gridcast.plans.prices import reference_zone_prices
from gridcast.sources.tables import FEEDS, read_table

LOAD = FEEDS["load_actual"].measures


def load_on_utc_clock(spark: SparkSession, root: str) -> DataFrame:
    """Measured load per area and real quarter hour, with its UTC start.

    Both intervals behind a label of the repeated autumn hour keep their energy.
    """
    return intervals_on_utc_clock(read_table(spark, root, "load_actual"), ["area_id"], LOAD, "total_grid_load_mwh")


def balancing_ledger_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Balancing energy, operator costs and the reference price per operator and hour.

    Monthly costs are shared among all hours of the month, quarter-hourly energy is added up.
    """
    month = F.col("month").cast("timestamp_ntz")
    costs = on_clock(operator_costs_to_numbers(spark, root), ["operator_code"], month,
                     F.add_months("month", 1).cast("timestamp_ntz"), totals=COST_COLUMNS)
    energy = on_clock(feed(spark, root, "balancing_energy"), ["operator_code"], F.col("start"),
                      F.col("start") + F.make_dt_interval(mins=F.lit(15)), totals=ACTIVATED, means=["imbalance_price_eur_mwh"])
    price = reference_zone_prices(spark, root).select(F.col("start").alias("hour"), "price_eur_mwh")
    return aligned_join(costs, energy, ["operator_code"]).join(price, "hour", "left").select(
        "operator_code", "hour", "price_eur_mwh", *ACTIVATED, "imbalance_price_eur_mwh", *COST_COLUMNS)


# Reference SQL (DuckDB) stating what the queries return.

LOAD_ON_UTC_CLOCK_SQL = f"""
WITH r AS (SELECT DISTINCT area_id, {sqlparts.ts('start_date')} AS start, {sqlparts.ts('end_date')} AS fin,
             {', '.join(f'{sqlparts.num(m)} AS {m}' for m in LOAD)}, published_at FROM load_actual),
d AS (SELECT *, make_date(year(start), 3, 31) AS m, make_date(year(start), 10, 31) AS o FROM r WHERE start IS NOT NULL),
s AS (SELECT * EXCLUDE (m, o), CAST(m - CAST(dayofweek(m) AS INT) AS TIMESTAMP) + INTERVAL 2 HOUR AS spring,
        CAST(o - CAST(dayofweek(o) AS INT) AS TIMESTAMP) + INTERVAL 2 HOUR AS autumn FROM d),
n AS (SELECT *, start >= autumn AND start < autumn + INTERVAL 1 HOUR AS twice,
        row_number() OVER w AS i, first_value(total_grid_load_mwh) OVER w AS a, nth_value(total_grid_load_mwh, 2) OVER w AS b
      FROM s WHERE NOT (start >= spring AND start < spring + INTERVAL 1 HOUR)
      WINDOW w AS (PARTITION BY area_id, start ORDER BY published_at)),
t AS (SELECT *, CASE WHEN NOT twice THEN CASE WHEN start >= spring AND start < autumn THEN 2 ELSE 1 END
        WHEN minute(start) = 45 AND fin = start - INTERVAL 45 MINUTE THEN 2 WHEN minute(start) = 45 AND fin = start + INTERVAL 15 MINUTE THEN 1
        WHEN i = 1 THEN 2 WHEN i = 2 THEN 1 WHEN abs(total_grid_load_mwh - a) < abs(total_grid_load_mwh - b) THEN 2 ELSE 1 END AS ahead FROM n)
SELECT area_id, start - ahead * INTERVAL 1 HOUR AS start_utc, start, {', '.join(LOAD)}, published_at FROM t
QUALIFY row_number() OVER (PARTITION BY area_id, start, ahead ORDER BY published_at DESC) = 1"""

BALANCING_LEDGER_SQL = f"""
WITH c AS ({REFERENCE_SQL['operator_costs_to_numbers']}),
h AS (SELECT operator_code, unnest(generate_series(CAST(month AS TIMESTAMP), month + INTERVAL 1 MONTH - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour,
        {', '.join(f'{x} / (24 * day(last_day(month))) AS {x}' for x in COST_COLUMNS)} FROM c),
e AS (SELECT operator_code, date_trunc('hour', start) AS hour, {', '.join(f'sum({m}) AS {m}' for m in ACTIVATED)},
        avg(imbalance_price_eur_mwh) AS imbalance_price_eur_mwh
      FROM {sqlparts.current('balancing_energy', ['operator_code'], [*ACTIVATED, 'imbalance_price_eur_mwh'])} GROUP BY ALL),
p AS (SELECT start AS hour, price_eur_mwh FROM {sqlparts.PRICES} JOIN zones USING (zone_id) WHERE zone_code = 'DE-LU')
SELECT operator_code, hour, price_eur_mwh, {', '.join(ACTIVATED)}, imbalance_price_eur_mwh, {', '.join(COST_COLUMNS)}
FROM h FULL JOIN e USING (operator_code, hour) LEFT JOIN p USING (hour)"""
