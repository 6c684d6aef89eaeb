"""Correlation, regression and quantile statistics as single aggregations."""

from __future__ import annotations

from typing import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _corr(sxy: Column, sxx: Column, syy: Column) -> Column:
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    # least/greatest skip NULLs, so clamp only a present value.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pairwise_corr(df: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None,
                  a: str = "col_a", b: str = "col_b") -> DataFrame:
    """Pearson correlation of every ordered pair of columns, pairwise complete.

    One aggregation computes, for each unordered pair, the count of rows where
    both are present and the centred co-moments over those rows. ``corr`` is
    NULL for fewer than two rows or a constant side; the diagonal is exactly 1
    otherwise and each pair is emitted in both orders from one value, so the
    matrix is exactly symmetric. The result is one row per ordered pair:
    ``(a, b, corr, n)``.
    """
    columns = list(columns)
    names = list(names) if names is not None else columns
    if len(columns) > 2:
        return _exploded_pairwise_corr(df, columns, names, a, b)
    aggs = []
    pairs = []
    for i, x in enumerate(columns):
        for j in range(i, len(columns)):
            y = columns[j]
            tag = f"_{i}_{j}"
            aggs += [F.regr_count(F.col(y), F.col(x)).alias("n" + tag),
                     F.regr_sxy(F.col(y), F.col(x)).alias("sxy" + tag),
                     F.regr_sxx(F.col(y), F.col(x)).alias("sxx" + tag),
                     F.regr_syy(F.col(y), F.col(x)).alias("syy" + tag)]
            pairs.append((i, j, tag))
    stats = df.agg(*aggs)
    rows = []
    for i, j, tag in pairs:
        n = F.col("n" + tag)
        if i == j:
            r = F.when((n >= 2) & (F.col("sxx" + tag) > 0), F.lit(1.0))
        else:
            r = F.when(n >= 2, _corr(F.col("sxy" + tag), F.col("sxx" + tag),
                                     F.col("syy" + tag)))
        rows.append(F.struct(F.lit(names[i]).alias(a), F.lit(names[j]).alias(b),
                             r.alias("corr"), n.alias("n")))
        if i != j:
            rows.append(F.struct(F.lit(names[j]).alias(a), F.lit(names[i]).alias(b),
                                 r.alias("corr"), n.alias("n")))
    return stats.select(F.inline(F.array(*rows)))


def _exploded_pairwise_corr(df: DataFrame, columns: Sequence[str], names: Sequence[str],
                            a: str, b: str) -> DataFrame:
    """Wide inputs: every row is exploded into one (pair, x, y) row per column
    pair and a plain grouped aggregation computes the co-moments, so the
    generated code stays small however many columns there are. The number of
    pairs is fixed by the schema, not by the data."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]

    def q(c: str) -> str:
        return "`" + c.replace("`", "``") + "`"

    # One SQL expression for the whole pair list keeps plan building cheap.
    structs = ", ".join(
        f"named_struct('_i', {i}, '_j', {j}, '_x', CAST({q(columns[i])} AS DOUBLE), "
        f"'_y', CAST({q(columns[j])} AS DOUBLE))" for i, j in pairs)
    exploded = df.selectExpr(f"inline(array({structs}))")
    stats = exploded.groupBy("_i", "_j").agg(
        F.regr_count("_y", "_x").alias("n"), F.regr_sxy("_y", "_x").alias("sxy"),
        F.regr_sxx("_y", "_x").alias("sxx"), F.regr_syy("_y", "_x").alias("syy"))
    n = F.col("n")
    r = F.when(F.col("_i") == F.col("_j"),
               F.when((n >= 2) & (F.col("sxx") > 0), F.lit(1.0))).otherwise(
        F.when(n >= 2, _corr(F.col("sxy"), F.col("sxx"), F.col("syy"))))
    name_of = F.expr("array(" + ", ".join("'" + x.replace("'", "\\'") + "'" for x in names) + ")")
    stats = stats.select("_i", "_j", r.alias("corr"), n.alias("n"))
    both = stats.select(F.explode(F.array_distinct(F.array(
        F.struct(F.col("_i").alias("p"), F.col("_j").alias("q")),
        F.struct(F.col("_j").alias("p"), F.col("_i").alias("q"))))).alias("pq"), "corr", "n")
    return both.select(F.element_at(name_of, F.col("pq.p") + 1).alias(a),
                       F.element_at(name_of, F.col("pq.q") + 1).alias(b), "corr", "n")


def listwise_corr(df: DataFrame, columns: Sequence[str], a: str = "col_a", b: str = "col_b") -> DataFrame:
    """Pearson correlation of every ordered pair of columns over the rows where all are present.

    Tasks reduce their rows to one count, the sums and the cross-products about a rough
    centre, so no row is repeated for each pair. ``corr`` is NULL for fewer than two rows, a
    constant side or infinite values. The result is one row per ordered pair: ``(a, b, corr, n)``.
    """
    columns, size = list(columns), len(columns)
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).na.drop("any")

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1)
            if len(x):
                # The first row met serves as centre; it is taken out again below.
                center = x[0] if total is None else total[0]
                with np.errstate(invalid="ignore"):
                    x = x - center
                    now = len(x), x.sum(0), x.T @ x
                total = (center, *now) if total is None else (center, *(t + n for t, n in zip(total[1:], now)))
        if total:
            yield pa.record_batch([pa.array([total[1]]), *(pa.array([v.ravel().tolist()]) for v in (total[0], total[2], total[3]))],
                                  ["n", "center", "sums", "products"])

    # One row a task, each with as many numbers as there are pairs.
    n, mean, spread = 0, np.zeros(size), np.zeros((size, size))
    for r in rows.mapInArrow(moments, "n long, center array<double>, sums array<double>, products array<double>").collect():
        sums = np.array(r.sums)
        here = np.array(r.center) + sums / r.n
        apart, both = here - mean, n + r.n
        spread += np.array(r.products).reshape(size, size) - np.outer(sums, sums) / r.n + np.outer(apart, apart) * n * r.n / both
        mean, n = mean + apart * r.n / both, both
    out = []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            scale = np.sqrt(spread[i, i] * spread[j, j])
            known = n >= 2 and 0 < scale < np.inf
            out.append((x, y, (1.0 if i == j else float(np.clip(spread[i, j] / scale, -1, 1))) if known else None, n))
    return df.sparkSession.createDataFrame(out, f"`{a}` string, `{b}` string, corr double, n long")


def linear_fit(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` per group over complete pairs.

    ``n`` counts complete pairs; slope, intercept and r2 are NULL when n < 2 or
    x is constant.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    fit = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx(y, x).alias("_sxx"),
        F.regr_sxy(y, x).alias("_sxy"), F.regr_syy(y, x).alias("_syy"),
        F.regr_avgx(y, x).alias("_xbar"), F.regr_avgy(y, x).alias("_ybar"))
    ok = (F.col("n") >= 2) & (F.col("_sxx") > 0)
    slope = F.col("_sxy") / F.col("_sxx")
    r2 = F.when(F.col("_syy") == 0, F.lit(1.0)).otherwise(
        F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy")))
    return fit.select(*keys, "n",
                      F.when(ok, slope).alias("slope"),
                      F.when(ok, F.col("_ybar") - slope * F.col("_xbar")).alias("intercept"),
                      F.when(ok, r2).alias("r2"))


def fit_band(df: DataFrame, keys: Sequence[str], x: str, y: str, points: int = 100,
             z: float = 1.96) -> DataFrame:
    """Fitted line and its confidence band on an even grid of ``points`` x values.

    The band is analytic: ``z * s * sqrt(1/n + (x - xbar)^2 / sxx)`` with
    ``s`` the residual standard error. Groups with fewer than three pairs or a
    constant x are left out. One row per (group, k).
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    st = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.regr_sxx(y, x).alias("_sxx"),
        F.regr_sxy(y, x).alias("_sxy"), F.regr_syy(y, x).alias("_syy"),
        F.avg(x).alias("_xbar"), F.avg(y).alias("_ybar"),
        F.min(x).alias("_min"), F.max(x).alias("_max"))
    st = st.where((F.col("_n") >= 3) & (F.col("_sxx") > 0))
    slope = F.col("_sxy") / F.col("_sxx")
    st = st.select("*", slope.alias("_slope"),
                   (F.col("_ybar") - slope * F.col("_xbar")).alias("_icpt"))
    ssr = F.greatest(F.lit(0.0), F.col("_syy") - F.col("_slope") * F.col("_sxy"))
    st = st.withColumn("_s", F.sqrt(ssr / (F.col("_n") - 2)))
    grid = st.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    xk = F.col("_min") + F.col("k") * (F.col("_max") - F.col("_min")) / (points - 1)
    grid = grid.withColumn("x", xk)
    fit = F.col("_icpt") + F.col("_slope") * F.col("x")
    half = z * F.col("_s") * F.sqrt(1.0 / F.col("_n")
                                    + F.pow(F.col("x") - F.col("_xbar"), 2) / F.col("_sxx"))
    return grid.select(*keys, F.col("k").cast("int").alias("k"), "x", fit.alias("fit"),
                       (fit - half).alias("lower"), (fit + half).alias("upper"))
