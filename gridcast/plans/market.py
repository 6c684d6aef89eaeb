"""Grid-operator balancing, operator costs and installed capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.numbers import parse_amount, present_sum
from gridcast.functions.timeparse import month_start, parse_export_date
from gridcast.operators.stats import pairwise_corr
from gridcast.plans.common import feed
from gridcast.plans.prices import reference_zone_prices
from gridcast.sources.tables import read_table

COST_COLUMNS = ("balancing_services_eur", "network_security_eur", "countertrading_eur")
CAPACITY_COLUMNS = ("biomass_mw", "hydropower_mw", "wind_offshore_mw", "wind_onshore_mw",
                    "photovoltaics_mw", "other_renewable_mw", "nuclear_mw", "lignite_mw",
                    "hard_coal_mw", "fossil_gas_mw", "hydro_pumped_storage_mw",
                    "other_conventional_mw")
ACTIVATED = ("afrr_up_mwh", "afrr_down_mwh", "mfrr_up_mwh", "mfrr_down_mwh")


def capacity_export_to_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Raw yearly capacity export to numbers: thousands commas read, '-' missing."""
    c = read_table(spark, root, "installed_capacity")
    return c.select("zone_id", parse_export_date("start_date").alias("start_date"),
                    parse_export_date("end_date").alias("end_date"),
                    *[parse_amount(x).alias(x) for x in CAPACITY_COLUMNS])


def operator_costs_to_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Raw monthly operator cost export to numbers, one row per operator and month.

    Repeated lines count once; when distinct lines share a key, the one with
    the most reported amounts wins, then the one with the largest total.
    """
    raw = read_table(spark, root, "operator_costs").distinct()
    rows = raw.select(F.upper(F.trim("operator_code")).alias("operator_code"),
                      parse_export_date("start_date").alias("month"),
                      *[parse_amount(c).alias(c) for c in COST_COLUMNS])
    rows = rows.where(F.col("month").isNotNull())
    rows = rows.withColumn("total_eur", present_sum(COST_COLUMNS))
    filled = sum(F.col(c).isNotNull().cast("int") for c in COST_COLUMNS)
    rank = F.struct(filled.alias("filled"), F.coalesce("total_eur", F.lit(float("-inf")))
                    .alias("total"))
    best = rows.groupBy("operator_code", "month").agg(
        F.max_by(F.struct(*COST_COLUMNS, "total_eur"), rank).alias("r"))
    return best.select("operator_code", "month", *[F.col("r")[c].alias(c) for c in COST_COLUMNS],
                       F.col("r")["total_eur"].alias("total_eur"))


def monthly_balancing(spark: SparkSession, root: str) -> DataFrame:
    """Activated balancing energy per operator and month of start."""
    b = feed(spark, root, "balancing_energy")
    return b.groupBy("operator_code", month_start("start").alias("month")).agg(
        F.sum(present_sum(ACTIVATED)).alias("balancing_mwh"))


def monthly_balancing_costs(spark: SparkSession, root: str) -> DataFrame:
    """Balancing-service cost per operator (trimmed, upper-cased) and month."""
    raw = read_table(spark, root, "operator_costs").distinct()
    c = raw.select(F.upper(F.trim("operator_code")).alias("operator_code"),
                   parse_export_date("start_date").alias("month"),
                   parse_amount("balancing_services_eur").alias("balancing_services_eur"))
    # Of repeated lines one counts; distinct lines for one key keep a reported value.
    return c.where(F.col("month").isNotNull()).groupBy("operator_code", "month").agg(
        F.max("balancing_services_eur").alias("balancing_services_eur"))


def balancing_cost_per_mwh(spark: SparkSession, root: str) -> DataFrame:
    """Monthly balancing-service cost per MWh of activated balancing energy."""
    j = monthly_balancing(spark, root).join(monthly_balancing_costs(spark, root),
                                            ["operator_code", "month"])
    return j.select("operator_code", "month", "balancing_mwh", "balancing_services_eur",
                    F.try_divide("balancing_services_eur", "balancing_mwh").alias("cost_per_mwh"))


def balancing_costs_vs_price(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of monthly balancing energy, balancing costs and the
    Germany/Luxembourg price across operators and months."""
    p = reference_zone_prices(spark, root).groupBy(month_start("start").alias("month")).agg(
        F.avg("price_eur_mwh").alias("avg_price"))
    j = (monthly_balancing(spark, root)
         .join(monthly_balancing_costs(spark, root), ["operator_code", "month"])
         .join(p, "month", "left"))
    cols = ["avg_price", "balancing_mwh", "balancing_services_eur"]
    return pairwise_corr(j.select(*cols), cols)


# Generation measures and the installed-capacity column of the same fuel.
FUEL_CAPACITY = {
    "biomass_mwh": "biomass_mw",
    "hydro_mwh": "hydropower_mw",
    "wind_offshore_mwh": "wind_offshore_mw",
    "wind_onshore_mwh": "wind_onshore_mw",
    "solar_mwh": "photovoltaics_mw",
    "nuclear_mwh": "nuclear_mw",
    "lignite_mwh": "lignite_mw",
    "hard_coal_mwh": "hard_coal_mw",
    "fossil_gas_mwh": "fossil_gas_mw",
}


def capacity_factor_by_fuel(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Capacity factor per zone and fuel in ``year``: measured energy of the zone's
    areas over installed capacity times the hours the zone reported.

    ``hours`` counts the distinct quarter hours reported by the zone's areas,
    divided by four, so a partial year is compared with its own span.
    """
    from gridcast.plans.common import zones
    g = feed(spark, root, "generation_actual").where(F.year("start") == year)
    energy = g.groupBy("zone_id").agg(
        *[F.sum(m).alias(m) for m in FUEL_CAPACITY],
        (F.count_distinct("start") / 4.0).alias("hours"))
    long_e = energy.select("zone_id", "hours", F.inline(F.array(*[
        F.struct(F.lit(m.removesuffix("_mwh")).alias("fuel"), F.col(m).alias("energy_mwh"))
        for m in FUEL_CAPACITY])))
    cap = capacity_export_to_numbers(spark, root).where(F.year("start_date") == year)
    cap = cap.groupBy("zone_id").agg(*[F.max(c).alias(c) for c in FUEL_CAPACITY.values()])
    long_c = cap.select("zone_id", F.inline(F.array(*[
        F.struct(F.lit(m.removesuffix("_mwh")).alias("fuel"), F.col(c).alias("capacity_mw"))
        for m, c in FUEL_CAPACITY.items()])))
    j = long_e.join(long_c, ["zone_id", "fuel"]).join(zones(spark, root), "zone_id")
    cf = F.try_divide(F.col("energy_mwh"), F.col("capacity_mw") * F.col("hours"))
    return j.select("zone_code", "fuel", "energy_mwh", "capacity_mw", "hours",
                    cf.alias("capacity_factor"))


# Reference SQL (DuckDB) stating what the market queries return.

def _amount_sql(c: str) -> str:
    from gridcast.functions.numbers import PLAIN_DECIMAL
    t = f"replace(trim({c}), ',', '')"
    return f"CASE WHEN regexp_matches({t}, '{PLAIN_DECIMAL}') THEN CAST({t} AS DOUBLE) END"


def _sql():
    from gridcast.plans.sqlparts import PRICES, current, day
    be = current("balancing_energy", ["operator_code"], list(ACTIVATED))
    psum = ("CASE WHEN " + " OR ".join(f"{c} IS NOT NULL" for c in ACTIVATED) + " THEN "
            + " + ".join(f"coalesce({c}, 0)" for c in ACTIVATED) + " END")
    bal = f"""(SELECT operator_code, CAST(date_trunc('month', start) AS DATE) AS month,
               sum({psum}) AS balancing_mwh FROM {be} x GROUP BY 1, 2)"""
    costs = f"""(SELECT operator_code, month, max(v) AS balancing_services_eur FROM (
               SELECT DISTINCT upper(trim(operator_code)) AS operator_code, {day('start_date')} AS month,
                      {_amount_sql('balancing_services_eur')} AS v, * EXCLUDE (operator_code)
               FROM operator_costs) WHERE month IS NOT NULL GROUP BY 1, 2)"""
    return {
        "capacity_export_to_numbers": f"""
SELECT zone_id, {day('start_date')} AS start_date, {day('end_date')} AS end_date,
  {', '.join(f'{_amount_sql(c)} AS {c}' for c in CAPACITY_COLUMNS)} FROM installed_capacity""",
        "balancing_cost_per_mwh": f"""
SELECT operator_code, month, balancing_mwh, balancing_services_eur,
  CASE WHEN balancing_mwh <> 0 THEN balancing_services_eur / balancing_mwh END AS cost_per_mwh
FROM {bal} b JOIN {costs} c USING (operator_code, month)""",
        "operator_costs_to_numbers": f"""
WITH r AS (SELECT DISTINCT * FROM operator_costs),
p AS (SELECT upper(trim(operator_code)) AS operator_code, {day('start_date')} AS month,
        {', '.join(f'{_amount_sql(c)} AS {c}' for c in COST_COLUMNS)} FROM r),
t AS (SELECT *, CASE WHEN {' OR '.join(f'{c} IS NOT NULL' for c in COST_COLUMNS)} THEN
        {' + '.join(f'coalesce({c}, 0)' for c in COST_COLUMNS)} END AS total_eur,
        {' + '.join(f'CAST({c} IS NOT NULL AS INT)' for c in COST_COLUMNS)} AS filled
      FROM p WHERE month IS NOT NULL)
SELECT operator_code, month, {', '.join(COST_COLUMNS)}, total_eur FROM t
QUALIFY row_number() OVER (PARTITION BY operator_code, month
                           ORDER BY filled DESC, coalesce(total_eur, '-inf'::DOUBLE) DESC) = 1""",
    }


REFERENCE_SQL = _sql()
