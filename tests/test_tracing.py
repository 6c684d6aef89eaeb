"""Traced shares fulfil their equations, on given tables and a hand-worked case."""
from datetime import datetime

import pandas as pd
import pytest

from gridcast.plans.tracing import mixed_shares, traced_renewable_share


def test_two_zones_by_hand():
    # Zone 1 makes 100 green; zone 2 makes 50 of which none is, and imports 50 from 1; 3 makes nothing.
    row = lambda zone, origin, made, green, got: (zone, datetime(2024, 1, 1), origin, made, green, got)
    rows = pd.DataFrame([row(1, None, 100.0, 100.0, None), row(2, None, 50.0, 0.0, None), row(3, None, 0.0, 0.0, None), row(2, 1, None, None, 50.0),
                         row(2, 3, None, None, 70.0), row(3, 1, None, None, 5.0)],
                        columns=["zone_id", "hour", "origin", "generation_mwh", "renewable_mwh", "import_mwh"])
    found = mixed_shares(rows).set_index("zone_id")
    assert found["used_share"].to_dict() == pytest.approx({1: 1.0, 2: 0.5}) and found["import_mwh"].to_dict() == {1: 0.0, 2: 50.0}
    assert mixed_shares(rows[rows["zone_id"] == 3]).empty


def test_given_tables_fulfil_the_equations(spark, sf):
    from gridcast.plans.common import area_zones, feed
    found = {(r.hour, r.zone_id): r for r in traced_renewable_share(spark, sf).collect()}
    left = {k: r.used_share * (r.generation_mwh + r.import_mwh) - r.own_share * r.generation_mwh for k, r in found.items()}
    imported = dict.fromkeys(found, 0.0)
    for r in feed(spark, sf, "border_flows").join(area_zones(spark, sf), "area_id").collect():
        hour = r.start.replace(minute=0)
        if r.import_mwh and r.import_mwh > 0 and (hour, r.zone_id) in found and (hour, r.counterpart_zone_id) in found:
            left[hour, r.zone_id] -= r.import_mwh * found[hour, r.counterpart_zone_id].used_share
            imported[hour, r.zone_id] += r.import_mwh
    for k, r in found.items():
        assert 0 <= r.own_share <= 1 and 0 <= r.used_share <= 1 and r.import_mwh == pytest.approx(imported[k], abs=1e-6)
        assert abs(left[k]) < 1e-6 * (r.generation_mwh + r.import_mwh) and (r.import_mwh or r.own_share == pytest.approx(r.used_share))
