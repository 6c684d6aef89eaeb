import pytest

from gridcast.plans import prices
from tests.oracle import assert_matches, duck

CASES = [
    (prices.daily_price_volatility, prices.DAILY_PRICE_VOLATILITY_SQL, ["zone_id", "day"]),
    (prices.zone_price_features, prices.ZONE_PRICE_FEATURES_SQL, ["zone_id", "start"]),
    (prices.resample_hourly, prices.RESAMPLE_HOURLY_SQL, ["zone_id", "hour"]),
    (prices.resample_daily, prices.RESAMPLE_DAILY_SQL, ["zone_id", "day"]),
    (prices.resample_weekly, prices.RESAMPLE_WEEKLY_SQL, ["zone_id", "week_ending"]),
    (prices.price_volatility, prices.PRICE_VOLATILITY_SQL, ["start"]),
    (prices.price_trends, prices.PRICE_TRENDS_SQL, ["dimension", "bucket"]),
    (prices.zone_average_price, prices.ZONE_AVERAGE_PRICE_SQL, ["start"]),
    (prices.negative_price_hours, prices.NEGATIVE_PRICE_HOURS_SQL, ["zone_code", "month"]),
    (prices.zone_price_spread, prices.ZONE_PRICE_SPREAD_SQL, ["start"]),
    (prices.zone_price_correlation, prices.ZONE_PRICE_CORRELATION_SQL, ["zone_a", "zone_b"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_price_queries_match_sql(spark, sf, query, sql, key):
    assert_matches(query(spark, sf), duck(sf), sql, key)


@pytest.mark.parametrize("query,sql,key", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_price_queries_match_sql_on_odd_rows(spark, odd, query, sql, key):
    assert_matches(query(spark, odd), duck(odd), sql, key)
