import pytest

from gridcast.plans import areas
from tests.oracle import assert_matches, duck

CASES = [
    (areas.join_area_feeds, areas.JOIN_AREA_FEEDS_SQL, ["area_id", "start"]),
    (areas.generation_imbalance, areas.GENERATION_IMBALANCE_SQL, ["area_id", "start"]),
    (areas.consumption_imbalance, areas.CONSUMPTION_IMBALANCE_SQL, ["area_id", "start"]),
    (areas.median_fill_joined, areas.MEDIAN_FILL_JOINED_SQL, ["area_id", "start"]),
    (areas.feature_correlation, areas.FEATURE_CORRELATION_SQL, ["col_a", "col_b"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_area_queries_match_sql(spark, sf, query, sql, key):
    assert_matches(query(spark, sf), duck(sf), sql, key)


def test_join_on_odd_rows(spark, odd):
    assert_matches(areas.join_area_feeds(spark, odd), duck(odd), areas.JOIN_AREA_FEEDS_SQL,
                   ["area_id", "start"])


def test_approx_median_fill_within_rank_error(spark, sf):
    exact = {_key(r): r for r in areas.median_fill_joined(spark, sf).collect()}
    approx = areas.approx_median_fill(spark, sf).collect()
    assert len(approx) == len(exact)
    j = areas.join_area_feeds(spark, sf)
    for c in areas.FILL_SHOWN[2:]:
        vals = sorted(r[0] for r in j.select(c).collect() if r[0] is not None)
        n = len(vals)
        filled = {r[c] for r, raw in zip(sorted(approx, key=_key), sorted(j.collect(), key=_key))
                  if raw[c] is None}
        for v in filled:
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rk - n / 2) <= 0.001 * n + 1 for rk in ranks), (c, v)


def _key(r):
    return (r.area_id, r.start)


def test_top_correlates_order(spark, sf):
    rows = areas.top_correlates(spark, sf).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    mags = [abs(r.corr) for r in rows if r.corr is not None]
    assert mags == sorted(mags, reverse=True)
    assert "price_eur_mwh" not in [r.column_name for r in rows]
