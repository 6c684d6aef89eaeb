from datetime import datetime

import pytest

from gridcast.plans.common import feed, prices
from gridcast.sources.wide import long_rows, write_feeds


def test_wide_export_becomes_feed_tables(spark, tmp_path):
    wide = spark.createDataFrame(
        [("Oct 27, 2024 12:00 AM", "1,234.5", "-3", "x"), ("2024-10-27 13:00:00", "-", "7", None),
         ("N/A", "1", "1", "1")],
        "`Start date` string, `Norway 2 [€/MWh] Original resolutions` string, `France [€/MWh]` string, note string")
    rows = long_rows(wide, "zone_prices", zone_ids={"Norway 2": 5, "France": 9})
    midnight, noon = datetime(2024, 10, 27), datetime(2024, 10, 27, 13)
    assert sorted((r.zone_id, r.start, r.measure, r.value) for r in rows.collect()) == [
        (5, midnight, "price_eur_mwh", 1234.5), (9, midnight, "price_eur_mwh", -3.0),
        (9, noon, "price_eur_mwh", 7.0)]
    write_feeds(rows, str(tmp_path), ["zone_prices"])
    assert sorted(map(tuple, prices(spark, str(tmp_path)).collect())) == [
        (5, midnight, 1234.5), (9, midnight, -3.0), (9, noon, 7.0)]


def test_directions_and_areas(spark, tmp_path):
    wide = spark.createDataFrame(
        [("3", "2024-10-27", "1", "2")],
        "area_id string, `Start date` string, `4 (import) [MWh]` string, `4 (export) [MWh]` string")
    write_feeds(long_rows(wide, "border_flows", area="area_id"), str(tmp_path), ["border_flows"])
    assert [tuple(r) for r in feed(spark, str(tmp_path), "border_flows").collect()] == [
        (3, 4, datetime(2024, 10, 27), 2.0, 1.0)]


def test_strict_mode_stops_at_an_unreadable_time(spark):
    wide = spark.createDataFrame([("soon", "1")], "`Start date` string, `1 [€/MWh]` string")
    assert long_rows(wide, "zone_prices").count() == 0
    with pytest.raises(Exception, match="unreadable time: soon"):
        long_rows(wide, "zone_prices", strict=True).collect()
