"""The market tables and what identifies a row in each feed.

Every interval feed is exported with ``start_date`` / ``end_date`` text and a
``published_at`` UTC instant. A feed row is identified by its key columns plus
``start_date``; a later ``published_at`` for the same identity is a revision.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FeedSpec:
    """Name, key columns and measure columns of an interval feed."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    carried: tuple[str, ...] = ()


# Interval feeds: table name, identifying key columns, measure columns, and
# other columns carried along unchanged.
FEEDS: dict[str, FeedSpec] = {
    "zone_prices": FeedSpec("zone_prices", ("zone_id",), ("price_eur_mwh",)),
    "load_actual": FeedSpec(
        "load_actual", ("area_id",),
        ("total_grid_load_mwh", "residual_load_mwh", "pumped_storage_mwh")),
    "load_forecast": FeedSpec(
        "load_forecast", ("area_id",), ("total_grid_load_mwh", "residual_load_mwh")),
    "generation_actual": FeedSpec(
        "generation_actual", ("area_id",),
        ("biomass_mwh", "hydro_mwh", "wind_offshore_mwh", "wind_onshore_mwh",
         "solar_mwh", "nuclear_mwh", "lignite_mwh", "hard_coal_mwh",
         "fossil_gas_mwh", "other_mwh"),
        ("zone_id",)),
    "generation_forecast": FeedSpec(
        "generation_forecast", ("area_id",),
        ("total_mwh", "wind_onshore_mwh", "wind_offshore_mwh", "solar_mwh")),
    "border_flows": FeedSpec(
        "border_flows", ("area_id", "counterpart_zone_id"), ("export_mwh", "import_mwh")),
    "scheduled_exchanges": FeedSpec(
        "scheduled_exchanges", ("area_id", "counterpart_zone_id"),
        ("export_mwh", "import_mwh")),
    "balancing_energy": FeedSpec(
        "balancing_energy", ("operator_code",),
        ("afrr_up_mwh", "afrr_down_mwh", "mfrr_up_mwh", "mfrr_down_mwh",
         "imbalance_price_eur_mwh")),
}

# Renewable fuels of the generation feed.
RENEWABLE_MEASURES = ("biomass_mwh", "hydro_mwh", "wind_offshore_mwh",
                      "wind_onshore_mwh", "solar_mwh")


_INTERVAL = "start_date string, end_date string"
_PUBLISHED = "published_at timestamp_ntz"

# Declared schemas of the market tables. Reading with a declared schema skips
# footer inference (a job per read) and fails loudly on a drifted export.
SCHEMAS: dict[str, str] = {
    "zones": "zone_id bigint, zone_code string, zone_name string, country_code string, "
             "currency string",
    "grid_areas": "area_id bigint, area_code string, area_name string, zone_id bigint, "
                  "operator_code string, counterpart_zone_ids array<bigint>, "
                  "forecast_resolution string, has_offshore boolean",
    "zone_prices": f"zone_id bigint, {_INTERVAL}, price_eur_mwh double, {_PUBLISHED}",
    "load_actual": f"area_id bigint, {_INTERVAL}, total_grid_load_mwh double, "
                   f"residual_load_mwh double, pumped_storage_mwh double, {_PUBLISHED}",
    "load_forecast": f"area_id bigint, {_INTERVAL}, total_grid_load_mwh double, "
                     f"residual_load_mwh double, {_PUBLISHED}",
    "generation_actual": f"area_id bigint, zone_id bigint, {_INTERVAL}, biomass_mwh double, "
                         "hydro_mwh double, wind_offshore_mwh double, wind_onshore_mwh double, "
                         "solar_mwh double, nuclear_mwh double, lignite_mwh double, "
                         "hard_coal_mwh double, fossil_gas_mwh double, other_mwh double, "
                         f"{_PUBLISHED}",
    "generation_forecast": f"area_id bigint, {_INTERVAL}, total_mwh double, "
                           "wind_onshore_mwh double, wind_offshore_mwh double, "
                           f"solar_mwh double, {_PUBLISHED}",
    "border_flows": f"area_id bigint, counterpart_zone_id bigint, {_INTERVAL}, "
                    f"export_mwh double, import_mwh double, {_PUBLISHED}",
    "scheduled_exchanges": f"area_id bigint, counterpart_zone_id bigint, {_INTERVAL}, "
                           f"export_mwh double, import_mwh double, {_PUBLISHED}",
    "balancing_energy": f"operator_code string, {_INTERVAL}, afrr_up_mwh double, "
                        "afrr_down_mwh double, mfrr_up_mwh double, mfrr_down_mwh double, "
                        f"imbalance_price_eur_mwh double, {_PUBLISHED}",
    "operator_costs": f"operator_code string, {_INTERVAL}, balancing_services_eur string, "
                      "network_security_eur string, countertrading_eur string",
    "installed_capacity": f"zone_id bigint, {_INTERVAL}, biomass_mw string, "
                          "hydropower_mw string, wind_offshore_mw string, "
                          "wind_onshore_mw string, photovoltaics_mw string, "
                          "other_renewable_mw string, nuclear_mw string, lignite_mw string, "
                          "hard_coal_mw string, fossil_gas_mw string, "
                          "hydro_pumped_storage_mw string, other_conventional_mw string",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``, with its declared
    schema when it is one of the market tables."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
