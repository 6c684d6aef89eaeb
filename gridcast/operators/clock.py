"""Local clock labels as instants, and rows of any duration on one clock.

Exports label intervals with the local wall clock, which runs two hours ahead of UTC in
summer and one in winter. In the repeated autumn hour a label stands for two intervals;
what tells them apart is the end of the last quarter hour and the order of publication.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numbers import nan_to_null
from gridcast.functions.timeparse import parse_interval_time

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def last_sunday(ts: Column, month: int) -> Column:
    """Midnight of the last Sunday of a month with 31 days, in the year of ``ts``."""
    return F.next_day(F.make_date(F.year(ts), F.lit(month), F.lit(24)), "Sun").cast("timestamp_ntz")


def _at(day: Column, hours: int) -> Column:
    return day + F.make_dt_interval(hours=F.lit(hours))


def is_skipped(label: Column) -> Column:
    """Whether a label lies in the spring hour that does not exist."""
    day = last_sunday(label, 3)
    return (label >= _at(day, 2)) & (label < _at(day, 3))


def is_repeated(label: Column) -> Column:
    """Whether a label lies in the autumn hour that comes twice."""
    day = last_sunday(label, 10)
    return (label >= _at(day, 2)) & (label < _at(day, 3))


def intervals_on_utc_clock(df: DataFrame, keys: Sequence[str], measures: Sequence[str], nearest: str) -> DataFrame:
    """``keys, start_utc, start, measures, published_at``: the latest values of every real interval.

    ``df`` is a feed as published, with ``start_date``, ``end_date`` and ``published_at``. Rows
    without a readable start, or labelled in the skipped spring hour, give nothing. In the
    repeated autumn hour, the quarter hour at 2:45 that ends at 2:00 is the earlier of the
    two, the one that ends at 3:00 the later. For other labels the first publication belongs
    to the earlier interval and the second to the later; further ones go with whichever of
    these has the nearer value of ``nearest``, or to the later if none is nearer.

    One aggregation does it all: only labels of the repeated hour keep more than their
    latest row.
    """
    start = F.col("start")
    rows = df.select(*keys, parse_interval_time("start_date").alias("start"), parse_interval_time("end_date").alias("_end"),
                     *[nan_to_null(m).alias(m) for m in measures], "published_at").where(start.isNotNull())
    rows = rows.where(~is_skipped(start))
    ends = F.when(F.minute(start) == 45, F.when(F.col("_end") == start - F.make_dt_interval(mins=F.lit(45)), F.lit(True))
                  .when(F.col("_end") == start + F.make_dt_interval(mins=F.lit(15)), F.lit(False)))
    values = F.struct("published_at", *measures, ends.alias("earlier"))
    found = rows.groupBy(*keys, "start").agg(
        F.max(F.when(~is_repeated(start), values)).alias("one"),
        F.array_sort(F.collect_set(F.when(is_repeated(start), values))).alias("many"))
    distance = lambda row, place: F.abs(row[nearest] - F.get("many", F.lit(place))[nearest])
    told = F.transform("many", lambda row, i: F.struct(
        F.when(row["earlier"].isNotNull(), row["earlier"]).when(i == 0, True).when(i == 1, False)
        .otherwise(F.coalesce(distance(row, 0) < distance(row, 1), F.lit(False))).alias("earlier"), row.alias("row")))
    latest = lambda earlier: F.try_element_at(F.filter(told, lambda x: x["earlier"] == F.lit(earlier)), F.lit(-1))["row"]
    day = F.when((start >= _at(last_sunday(start, 3), 2)) & (start < _at(last_sunday(start, 10), 3)), 2).otherwise(1)
    each = F.array(F.struct(day.alias("ahead"), F.col("one").alias("row")), F.struct(F.lit(2).alias("ahead"), latest(True).alias("row")),
                   F.struct(F.lit(1).alias("ahead"), latest(False).alias("row")))
    out = found.select(*keys, "start", F.explode(F.filter(each, lambda x: x["row"].isNotNull())).alias("at"))
    return out.select(*keys, (start - F.make_dt_interval(hours=F.col("at.ahead"))).alias("start_utc"), "start",
                      *[F.col(f"at.row.{m}").alias(m) for m in measures], F.col("at.row.published_at").alias("published_at"))


def on_clock(df: DataFrame, keys: Sequence[str], start: Column, end: Column, totals: Sequence[str] = (),
             means: Sequence[str] = (), minutes: int = 60, name: str = "hour") -> DataFrame:
    """Rows of any duration on a clock of equal steps: ``keys, name, totals, means``.

    ``totals``, such as energy or costs, are shared among the steps that a row touches by
    how long it overlaps them, and added up, so their sums stay the same. ``means``, such as
    prices, are averaged with the overlaps as weights. Missing values are left out. Rows
    without a duration give nothing.
    """
    step = 60 * minutes
    seconds = lambda ts: F.timestamp_diff("SECOND", F.expr(EPOCH), ts)
    rows = df.select(*keys, *totals, *means, seconds(start).alias("_from"), seconds(end).alias("_to")).where("_to > _from")
    rows = rows.withColumn("_step", F.explode(F.sequence(F.floor(F.col("_from") / step), F.ceil(F.col("_to") / step) - 1)))
    overlap = F.least("_to", (F.col("_step") + 1) * step) - F.greatest("_from", F.col("_step") * step)
    whole = F.col("_to") - F.col("_from")
    rows = rows.withColumn("_overlap", overlap.cast("double"))
    found = rows.groupBy(*keys, "_step").agg(
        *[F.sum(F.when(F.col("_overlap") == whole, F.col(c)).otherwise(F.col(c) * F.col("_overlap") / whole)).alias(c) for c in totals],
        *[(F.sum(F.col(c) * F.col("_overlap")) / F.sum(F.when(F.col(c).isNotNull(), F.col("_overlap")))).alias(c) for c in means])
    return found.select(*keys, (F.expr(EPOCH) + F.make_dt_interval(days=F.lit(0), secs=F.col("_step") * step)).alias(name), *totals,
                        *[nan_to_null(c).alias(c) for c in means])


def aligned_join(left: DataFrame, right: DataFrame, keys: Sequence[str], name: str = "hour") -> DataFrame:
    """Both results of :func:`on_clock` side by side; a step that one of them lacks has NULLs."""
    return left.join(right, [*keys, name], "full")


__all__ = ["aligned_join", "intervals_on_utc_clock", "is_repeated", "is_skipped", "last_sunday", "on_clock"]
