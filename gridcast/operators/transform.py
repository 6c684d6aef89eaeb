"""Filling and scaling with saved values.

What fills gaps and scales columns is fitted once, on rows known so far, and kept. Later rows
are treated with the same values, so that they compare with the earlier ones and change
nothing about them; scaled values can be turned back into their units.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.impute import Bounds, exact_medians, fill_values, fit_bounds, minmax_scale, most_frequent


@dataclass(frozen=True)
class FittedTransform:
    """Fill values of numeric and text columns, and the bounds of the numeric ones."""

    medians: dict[str, float | None]
    modes: dict[str, str | None]
    bounds: Bounds

    @classmethod
    def fit(cls, df: DataFrame, numeric: Sequence[str], text: Sequence[str] = ()) -> FittedTransform:
        """Median, minimum and maximum of numeric columns and the most frequent value of text columns."""
        bounds = fit_bounds(df, numeric) if numeric else Bounds({}, {})
        return cls(exact_medians(df, numeric), most_frequent(df, text), bounds)

    def apply(self, df: DataFrame, scale: bool = True) -> DataFrame:
        """Missing cells filled and, unless ``scale`` is off, numeric columns scaled so that the bounds become 0 and 1.

        Other rows than those of the fit may lie outside. A column whose bounds are equal or absent scales to NULL.
        """
        filled = fill_values(df, {**self.medians, **self.modes})
        if not scale:
            return filled
        unknown = [c for c in df.columns if c in self.bounds.low and self.bounds.low[c] is None]
        return minmax_scale(filled, self.bounds).withColumns({c: F.lit(None).cast("double") for c in unknown})

    def restore(self, df: DataFrame) -> DataFrame:
        """Scaled columns in their own units again."""
        low, high = self.bounds.low, self.bounds.high
        return df.withColumns({c: F.col(c) * F.lit(high[c] - low[c]) + F.lit(low[c]) for c in df.columns if low.get(c) is not None})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted values as a small table of one row a column."""
        rows = [(c, self.medians[c], self.bounds.low[c], self.bounds.high[c], None, False) for c in self.medians]
        rows += [(c, None, None, None, mode, True) for c, mode in self.modes.items()]
        spark.createDataFrame(rows, "name string, median double, low double, high double, mode string, is_text boolean").coalesce(1).write.mode(
            "overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedTransform:
        rows = spark.read.parquet(path).collect()
        numeric = [r for r in rows if not r.is_text]
        return cls({r["name"]: r.median for r in numeric}, {r["name"]: r["mode"] for r in rows if r.is_text},
                   Bounds({r["name"]: r.low for r in numeric}, {r["name"]: r.high for r in numeric}))
