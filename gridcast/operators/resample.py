"""Resampling of feature rows to hourly, daily and weekly grains.

Each output column is the mean of the present values in a bucket, where an
infinity dominates a mean and a mix of both infinities is NULL. Empty buckets
between a series' first and last bucket appear as rows of NULLs, so the grain
is a complete calendar. The calendar spine is built per series from its first
and last bucket, exploding days first and hours second so that no single array
grows with the length of the whole series.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numbers import clean_mean
from gridcast.functions.timeparse import hour_start, week_ending

GRAINS = ("hour", "day", "week")


def bucket_of(ts: Column, grain: str) -> Column:
    """Bucket label: start of the hour, midnight of the day, or the week's Sunday."""
    if grain == "hour":
        return hour_start(ts)
    if grain == "day":
        return F.to_date(ts).cast("timestamp_ntz")
    if grain == "week":
        return week_ending(ts).cast("timestamp_ntz")
    raise ValueError(f"unknown grain {grain!r}")


def _spine(bounds: DataFrame, keys: Sequence[str], grain: str, label: str) -> DataFrame:
    lo, hi = F.col("_lo"), F.col("_hi")
    if grain == "week":
        days = F.sequence(F.to_date(lo), F.to_date(hi), F.expr("INTERVAL 7 DAYS"))
        weeks = bounds.select(*keys, F.explode(days).alias("_day"))
        return weeks.select(*keys, F.col("_day").cast("timestamp_ntz").alias(label))
    days = bounds.select(*keys, "_lo", "_hi", F.explode(
        F.sequence(F.to_date(lo), F.to_date(hi), F.expr("INTERVAL 1 DAY"))).alias("_day"))
    if grain == "day":
        return days.select(*keys, F.col("_day").cast("timestamp_ntz").alias(label))
    hours = F.sequence(F.lit(0), F.lit(23))
    per_hour = days.select(*keys, "_lo", "_hi", F.explode(hours).alias("_h"), "_day")
    ts = F.col("_day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("_h"))
    return (per_hour.select(*keys, "_lo", "_hi", ts.alias(label))
            .where((F.col(label) >= lo) & (F.col(label) <= hi))
            .select(*keys, label))


def resample_means(df: DataFrame, keys: Sequence[str], ts: str, columns: Sequence[str],
                   grain: str, label: str) -> DataFrame:
    """Means of ``columns`` per series and bucket, with empty buckets as NULL rows."""
    keys = list(keys)
    bucketed = df.select(*keys, bucket_of(F.col(ts), grain).alias(label), *columns)
    means = bucketed.groupBy(*keys, label).agg(*[clean_mean(c).alias(c) for c in columns])
    bounds = means.groupBy(*keys).agg(F.min(label).alias("_lo"), F.max(label).alias("_hi"))
    spine = _spine(bounds, keys, grain, label)
    return spine.join(means, on=[*keys, label], how="left").select(*keys, label, *columns)
