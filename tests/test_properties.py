"""Property tests: blocked row windows against pandas on random series."""

import datetime as dt
import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridcast.operators.features import price_features

VALUES = st.one_of(st.none(), st.sampled_from([0.0, -5.0, 1.5, 10.0, 100.0]),
                   st.floats(min_value=-50, max_value=50, allow_nan=False))


def _expected(values):
    s = pd.Series([np.nan if v is None else v for v in values], dtype="float64")
    filled = s.ffill()

    def pct(n):
        out = []
        for i in range(len(s)):
            cur = filled.iloc[i]
            prev = filled.iloc[i - n] if i >= n else np.nan
            if np.isnan(cur) or np.isnan(prev):
                out.append(None)
            elif prev == 0:
                out.append(None if cur == 0 else math.copysign(math.inf, cur))
            else:
                out.append((cur / prev - 1) * 100)
        return out

    return {
        "rolling_mean_24h": s.rolling(24, min_periods=1).mean(),
        "lag_1h": s.shift(1),
        "lag_24h": s.shift(24),
        "volatility_24h": s.rolling(24, min_periods=2).std(),
        "price_change_1h": pct(1),
        "price_change_24h": pct(24),
    }


def _same(a, b):
    a = None if a is None or (isinstance(a, float) and np.isnan(a)) else a
    b = None if b is None or (isinstance(b, float) and np.isnan(b)) else b
    if a is None or b is None:
        return a is None and b is None
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(VALUES, min_size=1, max_size=220),
       block=st.sampled_from([168, 200, 4096]))
def test_price_features_match_pandas(spark, values, block):
    rows = [(1, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "zone_id long, start timestamp_ntz, price_eur_mwh double")
    got = sorted(price_features(df, ["zone_id"], block_rows=block).collect(),
                 key=lambda r: r.start)
    exp = _expected(values)
    for name, series in exp.items():
        want = list(series)
        for i, r in enumerate(got):
            assert _same(r[name], want[i]), (name, i, r[name], want[i])
