import pytest
from pyspark.sql import functions as F

from gridcast.plans import market, quality
from tests.oracle import assert_matches, duck

MARKET_KEYS = {
    "capacity_export_to_numbers": ["zone_id", "start_date"],
    "balancing_cost_per_mwh": ["operator_code", "month"],
    "operator_costs_to_numbers": ["operator_code", "month"],
}
QUALITY_KEYS = {
    "drop_exact_repeats": ["area_id", "counterpart_zone_id", "start_date", "end_date",
                           "export_mwh", "import_mwh", "published_at"],
    "reporting_completeness": ["area_id", "day"],
    "publication_latency": ["area_id"],
    "revision_stats": ["area_id"],
    "time_column_null_audit": ["dataset", "column_name"],
}


@pytest.mark.parametrize("name", sorted(MARKET_KEYS))
def test_market_queries_match_sql(spark, sf, name):
    assert_matches(getattr(market, name)(spark, sf), duck(sf), market.REFERENCE_SQL[name],
                   MARKET_KEYS[name])


@pytest.mark.parametrize("name", sorted(QUALITY_KEYS))
def test_quality_queries_match_sql(spark, sf, name):
    assert_matches(getattr(quality, name)(spark, sf), duck(sf), quality.REFERENCE_SQL[name],
                   QUALITY_KEYS[name])


def test_quarantine_matches_sql_and_counts_add_up(spark, odd):
    got = quality.validate_and_quarantine_feed(spark, odd)
    con = duck(odd)
    exp = con.execute(quality.REFERENCE_SQL["validate_and_quarantine_feed"]).fetchall()
    norm = sorted(map(str, ((r[0], r[1], r[2], r[3]) for r in got.collect())))
    assert norm == sorted(map(str, exp))
    total = con.execute("SELECT count(*) FROM generation_actual").fetchone()[0]
    assert len(norm) < total


def test_merge_is_idempotent_and_order_free(spark, sf, tmp_path):
    from gridcast.sources.tables import FEEDS, read_table
    spec = FEEDS["load_actual"]
    raw = read_table(spark, sf, "load_actual")
    a, b = raw.randomSplit([0.5, 0.5], seed=3)
    t1, t2 = str(tmp_path / "one"), str(tmp_path / "two")
    quality.merge_current(spark, t1, raw, spec.keys, spec.measures)
    assert not quality.merge_current(spark, t1, raw, spec.keys, spec.measures)
    quality.merge_current(spark, t2, b, spec.keys, spec.measures)
    quality.merge_current(spark, t2, a, spec.keys, spec.measures)
    v1 = quality.current_table_view(spark, t1, spec.keys, spec.measures)
    v2 = quality.current_table_view(spark, t2, spec.keys, spec.measures)
    assert v1.exceptAll(v2).isEmpty() and v2.exceptAll(v1).isEmpty()
    assert v1.groupBy("area_id", "start").count().where(F.col("count") > 1).isEmpty()


def test_merge_detects_only_real_changes(spark, odd, tmp_path):
    import datetime as dt
    from gridcast.sources.tables import FEEDS, read_table
    spec = FEEDS["load_actual"]
    raw = read_table(spark, odd, "load_actual")
    t = str(tmp_path / "cur")
    assert quality.merge_current(spark, t, raw, spec.keys, spec.measures)
    assert not quality.merge_current(spark, t, raw, spec.keys, spec.measures)
    # Made-up rows: a key without an area and a row without a publication time,
    # then a later revision of one of them and an older one of the other.
    late, early = dt.datetime(2030, 1, 1), dt.datetime(2000, 1, 1)
    names = raw.columns

    def row(area, pub, load):
        vals = {c: None for c in names}
        vals.update(area_id=area, start_date="Oct 1, 2024 12:00 AM",
                    end_date="Oct 1, 2024 12:15 AM", published_at=pub,
                    total_grid_load_mwh=load)
        return tuple(vals[c] for c in names)

    first = spark.createDataFrame([row(None, early, 1.0), row(77, None, 2.0)], raw.schema)
    assert quality.merge_current(spark, t, first, spec.keys, spec.measures)
    assert not quality.merge_current(spark, t, first, spec.keys, spec.measures)
    older = spark.createDataFrame([row(77, None, 9.0)], raw.schema)
    assert not quality.merge_current(spark, t, older, spec.keys, spec.measures)
    newer = spark.createDataFrame([row(None, late, 3.0)], raw.schema)
    assert quality.merge_current(spark, t, newer, spec.keys, spec.measures)
    cur = quality.current_table_view(spark, t, spec.keys, spec.measures)
    got = cur.where(F.col("area_id").isNull() & (F.col("start") == dt.datetime(2024, 10, 1)))
    assert [(r.total_grid_load_mwh, r.versions) for r in got.collect()] == [(3.0, 2)]


def test_infer_column_types_law(spark, sf):
    rows = quality.infer_column_types(spark, sf).collect()
    for r in rows:
        assert (r.inferred_type == "double") == (r.non_numeric_cells == 0)
    kinds = {(r.dataset, r.column_name): r.inferred_type for r in rows}
    assert kinds[("installed_capacity", "zone_id")] == "double"
    assert kinds[("operator_costs", "balancing_services_eur")] == "string"
