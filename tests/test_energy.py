import pytest

from gridcast.plans import energy
from tests.oracle import assert_matches, duck

KEYS = {
    "area_net_position": ["area_id", "start"],
    "align_quarter_hours_to_hours": ["area_id", "counterpart_zone_id", "hour"],
    "cross_border_flows_long": ["start", "zone_code", "direction"],
    "flows_vs_price": ["zone_id"],
    "exchanges_vs_price": ["zone_id"],
    "area_daily_energy_balance": ["area_id", "day"],
    "load_forecast_error_by_hour": ["area_id", "hour_of_day"],
    "generation_forecast_error_daily": ["area_id", "day"],
    "renewable_share_daily": ["area_id", "day"],
    "peak_load_top3_monthly": ["area_id", "month", "rank"],
    "residual_load_duration_curve": ["area_id", "start"],
    "counterpart_import_price": ["area_id", "month"],
    "solar_capture_price": ["area_id", "month"],
    "load_weekly_profile": ["zone_code", "day_of_week", "hour_of_day"],
    "zone_load_rollup": ["day", "level", "zone_code", "operator"],
    "consumption_vs_price": ["col_a", "col_b"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_energy_queries_match_sql(spark, sf, name):
    assert_matches(getattr(energy, name)(spark, sf), duck(sf), energy.REFERENCE_SQL[name],
                   KEYS[name], rel=1e-6)
