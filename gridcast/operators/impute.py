"""Whole-table statistics used to fill and scale columns.

These follow the estimator pattern: one aggregation computes a handful of
scalars per column (a median, a mode, a minimum and maximum), they are
returned to the driver as a single small row, and the transform applies them
as literals in one projection. Only one row of statistics crosses to the
driver, never table rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.selection import exact_medians


def approx_medians(df: DataFrame, columns: Sequence[str],
                   accuracy: int = 10000) -> dict[str, float | None]:
    """Approximate median of each column: a present value whose rank is within
    ``n / accuracy`` of the middle, from a mergeable quantile sketch."""
    if not columns:
        return {}
    row = df.agg(*[F.percentile_approx(F.col(c), 0.5, accuracy).alias(c)
                   for c in columns]).first()
    return {c: row[c] for c in columns}


def fill_values(df: DataFrame, values: dict) -> DataFrame:
    """Replace NULL cells of each column with its fill value (a NULL value
    leaves the column alone)."""
    out = []
    for c in df.columns:
        v = values.get(c)
        if c in values and v is not None:
            out.append(F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def most_frequent(df: DataFrame, columns: Sequence[str],
                  missing: Sequence[str] = ("",)) -> dict[str, str | None]:
    """Most frequent present value of each text column, the smallest value on
    ties; NULL when a column has no present value.

    Values are counted per (column, value) with partial aggregation, so a
    column with many distinct values is spread over all tasks instead of one
    map in one task.
    """
    if not columns:
        return {}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("kv")).select("kv.name", "kv.value")
    long = long.where(F.col("value").isNotNull() & ~F.col("value").isin(*missing))
    counts = long.groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("name").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("n"), F.col("value"))).alias("mode"))
    found = {r["name"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in columns}


@dataclass(frozen=True)
class Bounds:
    """Minimum and maximum of each column, as fitted on some rows."""

    low: dict
    high: dict

    def to_rows(self) -> list[tuple]:
        return [(c, self.low[c], self.high[c]) for c in self.low]

    @classmethod
    def from_rows(cls, rows) -> "Bounds":
        return cls({r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows})


def fit_bounds(df: DataFrame, columns: Sequence[str]) -> Bounds:
    """Minimum and maximum of each column in one aggregation."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias("lo_" + c), F.max(c).alias("hi_" + c)]
    row = df.agg(*aggs).first()
    return Bounds({c: row["lo_" + c] for c in columns}, {c: row["hi_" + c] for c in columns})


def minmax_scale(df: DataFrame, bounds: Bounds, constant: float | None = None) -> DataFrame:
    """``(x - min) / (max - min)`` per column with fitted bounds.

    A constant column (max equal to min) becomes ``constant`` (NULL by
    default); a column without bounds stays NULL.
    """
    out = []
    for c in df.columns:
        if c not in bounds.low:
            out.append(F.col(c))
            continue
        lo, hi = bounds.low[c], bounds.high[c]
        if lo is None or hi is None:
            out.append(F.col(c))
        elif hi == lo:
            out.append(F.when(F.col(c).isNotNull(), F.lit(constant).cast("double")).alias(c))
        else:
            out.append(((F.col(c) - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    return df.select(*out)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, missing)`` for each column, from one aggregation."""
    stats = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in columns])))


__all__ = ["exact_medians", "approx_medians", "fill_values", "most_frequent", "Bounds",
           "fit_bounds", "minmax_scale", "null_counts"]
