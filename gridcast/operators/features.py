"""Row-window features of price series: rolling means, lags, differences,
volatility and forward-filled percent changes.

Frames count rows, not hours: "24h" means the row and the 23 rows before it in
the series order, so a gap in the series shifts the window.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators.series import BlockedSeries

PRICE_FEATURES = ("rolling_mean_24h", "rolling_mean_7d", "price_diff", "lag_1h", "lag_24h",
                  "volatility_24h", "price_change_1h", "price_change_24h")


def percent_change(cur: Column, prev: Column, scale: float = 100.0) -> Column:
    """``(cur / prev - 1) * scale``; non-zero over zero is +/-infinity by sign,
    zero over zero and a missing side are NULL."""
    inf = F.lit(float("inf"))
    ratio = (F.try_divide(cur, prev) - F.lit(1.0)) * F.lit(scale)
    return (F.when(cur.isNull() | prev.isNull(), F.lit(None).cast("double"))
            .when(prev == 0, F.when(cur > 0, inf).when(cur < 0, -inf))
            .otherwise(ratio))


def movement_label(change: Column, threshold: float = 0.05) -> Column:
    """1 for a rise above ``threshold``, 2 for a fall below ``-threshold``,
    else 0 (a missing change is 0, an infinite one is a move)."""
    return (F.when(change > threshold, F.lit(1))
            .when(change < -threshold, F.lit(2))
            .otherwise(F.lit(0))).cast("int")


def rolling_volatility(df: DataFrame, keys: Sequence[str], order: str, value: str,
                       rows: int = 24, out: str = "volatility_24h",
                       block_rows: int = 4096) -> DataFrame:
    """Sample standard deviation of the present values among the row and the
    ``rows - 1`` rows before it (NULL below two present values)."""
    s = BlockedSeries(df, keys, order, lookback=rows - 1, block_rows=block_rows)
    f = s.frame.withColumn(out, F.stddev_samp(value).over(s.trailing(rows)))
    return s.finish(f)


def price_features(df: DataFrame, keys: Sequence[str], order: str = "start",
                   value: str = "price_eur_mwh", block_rows: int = 4096,
                   materialize: bool = True) -> DataFrame:
    """Add the eight price features to every row of each series (``materialize``:
    see :class:`BlockedSeries`; off for an input that is cheap to recompute)."""
    s = BlockedSeries(df, keys, order, lookback=167, block_rows=block_rows,
                      materialize=materialize)
    p = F.col(value)
    f = s.forward_fill(s.frame, value, "_filled")
    w = s.window
    f = f.select(
        "*",
        F.avg(p).over(s.trailing(24)).alias("rolling_mean_24h"),
        F.avg(p).over(s.trailing(168)).alias("rolling_mean_7d"),
        (p - F.lag(p, 1).over(w)).alias("price_diff"),
        F.lag(p, 1).over(w).alias("lag_1h"),
        F.lag(p, 24).over(w).alias("lag_24h"),
        F.stddev_samp(p).over(s.trailing(24)).alias("volatility_24h"),
        percent_change(F.col("_filled"), F.lag("_filled", 1).over(w)).alias("price_change_1h"),
        percent_change(F.col("_filled"), F.lag("_filled", 24).over(w)).alias("price_change_24h"),
    ).drop("_filled")
    return s.finish(f)
