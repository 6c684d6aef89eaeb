"""Physical plans: no Python evaluation, no cartesian products, pruned scans."""

import re

import pytest

from gridcast.plans import areas, energy, prices, quality

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

QUERIES = [prices.zone_price_features, prices.resample_hourly, prices.zone_price_spread,
           areas.join_area_feeds, areas.generation_imbalance, energy.area_net_position,
           energy.counterpart_import_price, energy.solar_capture_price,
           energy.area_daily_energy_balance, quality.drop_exact_repeats,
           quality.reporting_completeness]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_forbidden_operators(spark, sf, query):
    plan = _plan(query(spark, sf))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_scans_read_only_needed_columns(spark, sf):
    plan = _plan(energy.counterpart_import_price(spark, sf))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    flows = [s for s in schemas if "import_mwh" in s]
    assert flows and all("export_mwh" not in s for s in flows)


def test_feeds_collapse_copies_before_shuffling(spark, sf):
    plan = _plan(areas.join_area_feeds(spark, sf)).splitlines()
    # Every exchange below a latest-revision aggregation is fed by its partial
    # aggregation, so copies of one row never travel to one task together.
    for i, line in enumerate(plan):
        if "Exchange hashpartitioning" in line and i + 1 < len(plan):
            below = plan[i + 1]
            if "FileScan" in below or "Filter" in below or "Project" in below:
                raise AssertionError("raw rows shuffled without partial aggregation: " + line)
