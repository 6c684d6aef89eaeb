import math

import pytest

from gridcast.plans import areas, auction, borders, outages
from tests.oracle import assert_matches, duck

CASES = [
    (borders.price_and_flow_trends, borders.PRICE_AND_FLOW_TRENDS_SQL, ["feed", "zone_id", "start"]),
    (borders.unscheduled_flows, borders.UNSCHEDULED_FLOWS_SQL, ["area_id", "counterpart_zone_id", "day"]),
    (outages.feed_gaps, outages.FEED_GAPS_SQL,
     ["dataset", "area_id", "zone_id", "operator_code", "first_missing"]),
    (auction.price_drivers_known_at_auction, auction.PRICE_DRIVERS_SQL, ["zone_id", "start"]),
    (areas.hourly_area_energy, areas.HOURLY_AREA_ENERGY_SQL, ["area_id", "hour"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_queries_match_sql(spark, sf, query, sql, key):
    assert_matches(query(spark, sf), duck(sf), sql, key)


@pytest.mark.parametrize("query,sql,key", CASES[1:3], ids=[c[0].__name__ for c in CASES[1:3]])
def test_queries_on_odd_rows(spark, odd, query, sql, key):
    assert_matches(query(spark, odd), duck(odd), sql, key)


def test_forecasts_are_finite_and_beat_the_mean(spark, sf):
    rows = auction.forecast_next_day_prices(spark, sf).collect()
    assert rows and all(math.isfinite(r.forecast_eur_mwh) for r in rows)
    first = min(r.start for r in rows).replace(hour=0, minute=0)
    past = [r[0] for r in auction.price_drivers_known_at_auction(spark, sf).where(f"start < '{first}'")
            .where("price_eur_mwh is not null").select("price_eur_mwh").collect()]
    mean = sum(past) / len(past)
    priced = [r for r in rows if r.price_eur_mwh is not None]
    assert sum(abs(r.price_eur_mwh - r.forecast_eur_mwh) for r in priced) < sum(
        abs(r.price_eur_mwh - mean) for r in priced)
