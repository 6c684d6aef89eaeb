"""Bootstrapped confidence bands of regression lines.

Each resample draws the rows with replacement. Instead of copying rows, every row gets a
weight in every resample: how often it is drawn, which for many rows follows a Poisson
distribution with mean one. The weights come from a hash of the row's identity, so they are
the same in every run and on any number of machines. Tasks reduce their rows to five sums a
resample and group, whatever the number of rows.
"""

from __future__ import annotations

from math import exp, factorial
from typing import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS = ("n", "sx", "sy", "sxx", "sxy")
# The Poisson value at each of 65,536 even steps of its distribution.
_DRAWN = np.searchsorted(np.cumsum([exp(-1) / factorial(k) for k in range(12)]), (np.arange(65536) + 0.5) / 65536).astype(np.uint8)


def weights(rows: np.ndarray, draws: int) -> np.ndarray:
    """How often each row is drawn in each resample; ``rows`` are hashes of their identities."""
    with np.errstate(over="ignore"):
        steps = np.arange(1, draws // 4 + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        h = rows.view(np.uint64)[:, None] + steps
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h = (h ^ h >> np.uint64(shift)) * np.uint64(factor)
        h ^= h >> np.uint64(31)
    return _DRAWN[h.view(np.uint16)][:, :draws]


def bootstrap_band(df: DataFrame, keys: Sequence[str], identity: Sequence[str], x: str, y: str, points: int = 100,
                   draws: int = 1000, share: float = 0.95) -> DataFrame:
    """``keys, k, x, fit, lower, upper``: least-squares lines with bootstrapped bands.

    Each group's line is shown at ``points`` even steps from its smallest to its largest x.
    The band holds the middle ``share`` of the lines fitted to ``draws`` resamples; resamples
    with a constant x have no line and are left out. ``identity`` names the columns that tell
    the rows of a group apart. Groups with fewer than three pairs or a constant x are left out,
    and so are rows without a finite x and y.
    """
    keys = list(keys)
    finite = lambda c: F.abs(c) < float("inf")
    pairs = df.where(finite(x) & finite(y)).select(
        F.to_json(F.struct(*keys)).alias("_group"), *keys, F.xxhash64(*keys, *identity).alias("_row"), F.col(x).alias("_x"), F.col(y).alias("_y"))
    line = pairs.groupBy("_group", *keys).agg(
        F.count("*").alias("_n"), F.regr_sxx("_y", "_x").alias("_sxx"), F.regr_sxy("_y", "_x").alias("_sxy"),
        F.avg("_x").alias("_ax"), F.avg("_y").alias("_ay"), F.min("_x").alias("_low"), F.max("_x").alias("_high")
    ).where("_n >= 3 and _low < _high")

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def out():
            for group, sums in held.items():
                yield pa.record_batch([pa.array([group] * draws), pa.array(np.arange(draws)), *map(pa.array, sums.T)], ["_group", "draw", *SUMS])

        for batch in batches:
            coded = batch.column(0).dictionary_encode()
            group, (row, px, py) = coded.indices.to_numpy(), (batch.column(i).to_numpy() for i in (1, 2, 3))
            table = np.stack([np.ones(len(px)), px, py, px * px, px * py], 1)
            for g, name in enumerate(coded.dictionary.to_pylist()):
                of = np.flatnonzero(group == g)
                for at in range(0, len(of), 500):
                    part = of[at:at + 500]
                    held[name] = held.get(name, 0) + weights(row[part], draws).T.astype(float) @ table[part]
            # Groups met so far go out before they fill the memory.
            if len(held) > 500:
                yield from out()
                held.clear()
        yield from out()

    # Sums about the group's mean keep their digits where x or y lies far from zero.
    centred = pairs.select("_group", "_row", "_x", "_y").join(line.select("_group", "_ax", "_ay"), "_group").select(
        "_group", "_row", F.col("_x") - F.col("_ax"), F.col("_y") - F.col("_ay"))
    sums = centred.mapInArrow(reduce, "_group string, draw long, " + ", ".join(f"{s} double" for s in SUMS)).groupBy("_group", "draw").agg(
        *[F.sum(s).alias(s) for s in SUMS])
    spread, slope = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n"), F.col("_slope")
    lines = (sums.where("n > 0").join(line, "_group").where(spread > 1e-12 * F.col("_sxx"))
             .withColumn("_slope", (F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")) / spread)
             .select("_group", *keys, "_ax", "_ay", "_low", "_high", (F.col("_sxy") / F.col("_sxx")).alias("_fitted"), slope.alias("_slope"),
                     ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("_start"))
             .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))))
    at = F.col("_low") + F.col("k") * (F.col("_high") - F.col("_low")) / (points - 1)
    shown = lines.withColumns({"x": at, "_value": F.col("_ay") + F.col("_start") + slope * (at - F.col("_ax"))})
    rest = (1 - share) / 2
    band = shown.groupBy("_group", *keys, "k").agg(
        F.first("x").alias("x"), F.first(F.col("_ay") + F.col("_fitted") * (F.col("x") - F.col("_ax"))).alias("fit"),
        F.percentile("_value", F.array(F.lit(rest), F.lit(1 - rest))).alias("_band"))
    return band.select(*keys, "k", "x", "fit", F.col("_band")[0].alias("lower"), F.col("_band")[1].alias("upper"))
