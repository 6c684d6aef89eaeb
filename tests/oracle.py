"""Comparison of query results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

MARKET_TABLES = ("zones", "grid_areas", "zone_prices", "load_actual", "load_forecast",
                 "generation_actual", "generation_forecast", "border_flows",
                 "scheduled_exchanges", "balancing_energy", "operator_costs",
                 "installed_capacity")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in MARKET_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _close(a, b, rel=1e-6, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def assert_matches(spark_df, con, sql: str, key: list[str], rel=1e-6):
    """Spark rows equal DuckDB rows, matched by key, floats within tolerance."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    exp_rows = res.fetchall()
    assert names == cols, (names, cols)
    exp = [tuple(_norm(v) for v in r) for r in exp_rows]
    assert len(got) == len(exp), (len(got), len(exp))
    ki = [cols.index(k) for k in key]
    gmap = {tuple(r[i] for i in ki): r for r in got}
    emap = {tuple(r[i] for i in ki): r for r in exp}
    assert len(gmap) == len(got), "duplicate keys in result"
    assert set(gmap) == set(emap), sorted(set(gmap) ^ set(emap), key=str)[:5]
    bad = []
    for k, e in emap.items():
        g = gmap[k]
        for c, gv, ev in zip(cols, g, e):
            if not _close(gv, ev, rel):
                bad.append((k, c, gv, ev))
    assert not bad, bad[:10]
