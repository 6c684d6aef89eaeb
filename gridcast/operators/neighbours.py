"""Exact k-nearest same-class neighbours and SMOTE-style oversampling.

Neighbour search cuts each class into cells of about equally many points, by
ranks along one feature after the other, so a dense cluster gets small cells and
empty space large ones. Each point first meets the points of its own cell. The k-th
distance found there bounds the search: the point then visits only those other cells
whose bounding boxes lie within it. Of points at exactly the same place only
the first k + 1 are searched; the others share their answer. No candidate list is capped.

Oversampling draws are derived from hashes of (seed, class, draw number), so
they are reproducible and independent of partitioning.
"""

from __future__ import annotations

import math
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.joins import join_per_key
from gridcast.operators.ordering import ensure_checkpoint_dir, number_rows

# Most cells that all classes together are cut into; their boxes are sent to every task.
MAX_CELLS = 50_000
# Queries compared with a cell, or cells with a box of cells, at a time.
BLOCK = 1000


def _cut(points: DataFrame, features: Sequence[str], label: str, cells: int) -> DataFrame:
    """``points`` with ``_cell``: about ``cells`` groups of near points in each class, of equal size."""
    # About eight slices along a feature; further features are cut only for more cells.
    cuts = min(len(features), max(1, round(math.log(cells, 8))))
    slices = math.ceil(cells ** (1 / cuts) - 1e-9)
    out = points.withColumn("_cell", F.lit(0).cast("long"))
    for f in features[:cuts]:
        out = number_rows(out, [F.col(f), F.col("idx")], keys=[label, "_cell"], name="_r", count_name="_n")
        out = out.withColumn("_cell", F.col("_cell") * slices + F.floor((F.col("_r") - 1) * slices / F.col("_n"))).drop("_r", "_n")
    return out


def _nearest(queries: pd.DataFrame, cell: pd.DataFrame, k: int) -> pd.DataFrame:
    """``idx, nb_idx, d``: up to ``k`` nearest others in the cell for each query, ties to smaller ``nb_idx``."""
    places, numbers = np.stack(cell["x"].to_numpy()), cell["idx"].to_numpy()
    out = []
    for start in range(0, len(queries), BLOCK):
        some = queries.iloc[start:start + BLOCK]
        x, own = np.stack(some["x"].to_numpy()), some["idx"].to_numpy()
        d = np.sqrt(sum((x[:, None, j] - places[None, :, j]) ** 2 for j in range(x.shape[1])))
        d[own[:, None] == numbers[None, :]] = np.inf
        last = np.partition(d, min(k, d.shape[1]) - 1, axis=1)[:, min(k, d.shape[1]) - 1]
        q, c = np.nonzero((d <= last[:, None]) & np.isfinite(d))
        order = np.lexsort((numbers[c], d[q, c], q))
        q, c = q[order], c[order]
        keep = np.arange(len(q)) - np.searchsorted(q, q) < k
        q, c = q[keep], c[keep]
        out.append(pd.DataFrame({"idx": own[q], "nb_idx": numbers[c], "d": d[q, c]}))
    return pd.concat(out)


class _Boxes:
    """Bounding boxes of a class's cells, with a box around each run of neighbouring cells."""

    def __init__(self, cells: np.ndarray, low: np.ndarray, high: np.ndarray):
        order = np.argsort(cells)
        self.cells, self.low, self.high = cells[order], low[order], high[order]
        self.run = max(1, math.isqrt(len(cells)))
        starts = np.arange(0, len(cells), self.run)
        self.outer = np.minimum.reduceat(self.low, starts), np.maximum.reduceat(self.high, starts)

    def within(self, x: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's place in ``x`` and a cell that may hold points within its radius."""
        def reach(x, low, high, radius):
            return (np.maximum(np.maximum(low - x, x - high), 0) ** 2).sum(-1) <= (radius * (1 + 1e-9)) ** 2

        q, run = np.nonzero(reach(x[:, None], *(b[None] for b in self.outer), radius[:, None]))
        q, cell = np.repeat(q, self.run), (run[:, None] * self.run + np.arange(self.run)).ravel()
        q, cell = q[cell < len(self.cells)], cell[cell < len(self.cells)]
        near = reach(x[q], self.low[cell], self.high[cell], radius[q])
        return q[near], self.cells[cell[near]]


def nearest_neighbours(points: DataFrame, features: Sequence[str], label: str, k: int,
                       cell_points: int = 1000) -> DataFrame:
    """``(label, idx, rank, nb_idx)`` for the k nearest other points of the same
    class (all of them when the class has at most k other points).

    ``points`` has ``label``, an integer ``idx`` unique within the class, and
    finite features. Cells hold about ``cell_points`` points, more only where
    there would be over ``MAX_CELLS`` cells. Equal distances go to the smaller ``nb_idx``.
    """
    features = list(features)
    ensure_checkpoint_dir(points.sparkSession)
    points = points.select(label, "idx", *[F.col(f).cast("double").alias(f) for f in features])
    sizes = [r[0] for r in points.groupBy(label).count().select("count").collect()]
    cells = min(math.ceil(max(sizes, default=0) / cell_points), MAX_CELLS // max(len(sizes), 1))
    kind = points.schema[label].dataType.simpleString()
    place, copies = F.array(*features).alias("x"), None
    if cells > 1:
        numbered = number_rows(points, [F.col("idx")], keys=[label, *features], name="_copy", count_name="_copies").checkpoint()
        copies = numbered.where(F.col("_copy") > k + 1).select(label, "idx", *features)
        points = _cut(numbered.where(F.col("_copy") <= k + 1).select(label, "idx", *features), features, label, cells)
    else:
        points = points.withColumn("_cell", F.lit(0).cast("long"))
    sites = points.select(F.col(label).alias("c"), "_cell", "idx", place)

    def own(cell: pd.DataFrame) -> pd.DataFrame:
        found = _nearest(cell, cell, k)
        return found.assign(c=cell["c"].iloc[0])[["c", "idx", "nb_idx", "d"]]

    schema = f"c {kind}, idx long, nb_idx long, d double"
    found = sites.groupBy("c", "_cell").applyInPandas(own, schema)
    if cells > 1:
        sites, found = sites.checkpoint(), found.checkpoint()
        corners = sites.groupBy("c", "_cell").agg(*[f(F.col("x")[j]).alias(f"{n}{j}") for n, f in (("low", F.min), ("high", F.max))
                                                    for j in range(len(features))]).toPandas()
        boxes = {c: _Boxes(b["_cell"].to_numpy(), *(b[[f"{n}{j}" for j in range(len(features))]].to_numpy() for n in ("low", "high")))
                 for c, b in corners.groupby("c")}

        def visits(batches):
            for batch in batches:
                for c, rows in batch.groupby("c"):
                    for start in range(0, len(rows), BLOCK):
                        some = rows.iloc[start:start + BLOCK]
                        q, cell = boxes[c].within(np.stack(some["x"].to_numpy()), some["radius"].to_numpy())
                        out = some.iloc[q].assign(_home=some["_cell"].to_numpy()[q], _cell=cell)
                        yield out[out["_cell"] != out["_home"]][["c", "_cell", "idx", "x"]]

        radius = found.groupBy("c", "idx").agg(F.when(F.count("d") == k, F.max("d")).alias("radius"))
        asked = sites.join(radius, ["c", "idx"], "left").select(
            "c", "_cell", "idx", "x", F.coalesce("radius", F.lit(float("inf"))).alias("radius")).mapInPandas(
            visits, f"c {kind}, _cell long, idx long, x array<double>")

        def other(queries: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
            if not len(queries):
                return pd.DataFrame({"c": [], "idx": [], "nb_idx": [], "d": []})
            return _nearest(queries, cell, k).assign(c=cell["c"].iloc[0])[["c", "idx", "nb_idx", "d"]]

        found = found.unionByName(asked.groupBy("c", "_cell").cogroup(sites.groupBy("c", "_cell")).applyInPandas(other, schema))
    # At most k rows from each cell that a point visited.
    nearest = Window.partitionBy("c", "idx").orderBy("d", "nb_idx")
    out = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        F.col("c").alias(label), "idx", "rank", "nb_idx")
    if copies is not None:
        first = numbered.where(F.col("_copies") > k + 1).where(F.col("_copy") <= k).groupBy(label, *features).agg(
            F.first("_copies").alias("_copies"), F.sort_array(F.collect_list("idx")).alias("_first"))
        shared = join_per_key(copies, first.checkpoint(), [label, *features], "_copies")
        out = out.unionByName(shared.select(label, "idx", F.posexplode("_first").alias("rank", "nb_idx")).withColumn("rank", F.col("rank") + 1))
    return out


def _unit_hash(*cols) -> F.Column:
    """A reproducible number in [0, 1) from a hash of the given columns."""
    h = F.conv(F.substring(F.md5(F.concat_ws(":", *cols)), 1, 13), 16, 10).cast("double")
    return h / F.lit(float(16 ** 13))


def smote(train: DataFrame, features: Sequence[str], label: str, k: int = 5,
          seed: int = 42, order: str = "start") -> DataFrame:
    """Grow every class to the size of the largest by synthetic rows
    ``x + u * (nb - x)``, ``nb`` one of the k nearest same-class originals.

    Returns the originals with ``synthetic`` false plus the synthetic rows,
    with columns ``features``, ``label`` and ``synthetic``.
    """
    features = list(features)
    pts = number_rows(train.select(order, label, *features), [F.col(order)], keys=[label],
                      name="idx", count_name="_nc")
    pts = pts.withColumn("idx", F.col("idx") - 1)
    sizes = {r[0]: r[1] for r in pts.groupBy(label).agg(F.count(F.lit(1))).collect()}
    if not sizes:
        return train.select(*features, label, F.lit(False).alias("synthetic"))
    n_max = max(sizes.values())
    too_small = [c for c, n in sizes.items() if n < n_max and n < 2]
    if too_small:
        raise ValueError(f"classes {too_small} have a single row; cannot interpolate")
    originals = pts.select(*features, label, F.lit(False).alias("synthetic"))
    plan = [(c, n, n_max - n) for c, n in sorted(sizes.items()) if n < n_max]
    if not plan:
        return originals
    nn = nearest_neighbours(pts.select(label, "idx", *features), features, label, k)
    spark = train.sparkSession
    # Draw numbers 0..m-1 of each class to grow, generated in parallel.
    parts = [spark.range(m).select(F.col("id").alias("_j"), F.lit(c).cast("int").alias(label),
                                   F.lit(n).cast("long").alias("_n"),
                                   F.lit(min(k, n - 1)).cast("long").alias("_k"))
             for c, n, m in plan]
    draws = parts[0]
    for p in parts[1:]:
        draws = draws.unionByName(p)
    s = F.floor(_unit_hash(F.lit(seed), F.col(label), F.col("_j"), F.lit("pick"))
                * (F.col("_n") * F.col("_k"))).cast("long")
    draws = draws.select(label, "_j", (s / F.col("_k")).cast("long").alias("idx"),
                         (s % F.col("_k") + 1).cast("int").alias("rank"),
                         _unit_hash(F.lit(seed), F.col(label), F.col("_j"), F.lit("step"))
                         .alias("_u"))
    base = pts.select(label, "idx", *features)
    nb = pts.select(label, F.col("idx").alias("nb_idx"),
                    *[F.col(f).alias("_nb_" + f) for f in features])
    synth = (draws.join(nn, [label, "idx", "rank"]).join(base, [label, "idx"])
             .join(nb, [label, "nb_idx"]))
    synth = synth.select(*[(F.col(f) + F.col("_u") * (F.col("_nb_" + f) - F.col(f))).alias(f)
                           for f in features], label, F.lit(True).alias("synthetic"))
    return originals.unionByName(synth)
