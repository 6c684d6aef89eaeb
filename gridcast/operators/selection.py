"""Exact medians of many columns without sorting them.

A quantile sketch brackets the median of each column. One aggregation then counts what lies
below the bracket and inside it, which shows how far into the bracket the median is; brackets
that still hold many values are bracketed again. Only the last few values are put in order.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000


def exact_medians(df: DataFrame, columns: Sequence[str], most: int = 5000) -> dict[str, float | None]:
    """Exact median of each column over its present values; the mean of the middle two if their number is even.

    ``df`` is read once for the sketches, once for the counts and once for the values left,
    and twice more for every ``ACCURACY`` times as many rows. ``most`` is how many values
    of a column are put in order at the end. A column without present values has None.
    """
    columns = list(columns)
    if not columns:
        return {}
    value = lambda i: F.col(columns[i]).cast("double")
    ends = df.agg(*[x for i in range(len(columns)) for x in (
        F.count(value(i)).alias(f"n{i}"), F.min(value(i)).alias(f"a{i}"), F.max(value(i)).alias(f"b{i}"))]).first()
    size = {i: ends[f"n{i}"] for i in range(len(columns)) if ends[f"n{i}"]}
    # The wanted ranks, from 0, and for each column its bracket with the number of values below and inside.
    ranks = {i: ((n - 1) // 2, n // 2) for i, n in size.items()}
    bracket = {i: (ends[f"a{i}"], ends[f"b{i}"], 0, n) for i, n in size.items()}
    inside = lambda i, a, b: (value(i) >= a) & (value(i) <= b)
    slack, narrow = dict.fromkeys(size, 2 / ACCURACY), set()
    while wide := [i for i, (a, b, _, n) in bracket.items() if n > most and a < b and i not in narrow]:
        sketches = []
        for i in wide:
            a, b, below, n = bracket[i]
            share = [max(0.0, (ranks[i][0] - below) / n - slack[i]), min(1.0, (ranks[i][1] + 1 - below) / n + slack[i])]
            sketches.append(F.percentile_approx(F.when(inside(i, a, b), value(i)), share, ACCURACY).alias(f"s{i}"))
        found = df.agg(*sketches).first()
        counts = df.agg(*[x for i in wide for x in (F.count_if(value(i) < found[f"s{i}"][0]).alias(f"b{i}"),
                                                    F.count_if(inside(i, *found[f"s{i}"])).alias(f"n{i}"))]).first()
        for i in wide:
            low, high = found[f"s{i}"]
            below, n = counts[f"b{i}"], counts[f"n{i}"]
            if not below <= ranks[i][0] <= ranks[i][1] < below + n:
                slack[i] *= 4
                continue
            # Copies of the two ends can fill a bracket; few different values are left then.
            if n == bracket[i][3]:
                narrow.add(i)
            bracket[i] = low, high, below, n
    few = df.select(F.explode(F.array(*[F.when(inside(i, a, b), F.struct(F.lit(i).alias("i"), value(i).alias("v")))
                                        for i, (a, b, *_) in bracket.items()] or [F.lit(None).cast("struct<i:int,v:double>")])).alias("x"))
    values: dict[int, list[tuple[float, int]]] = {}
    for r in few.where("x is not null").groupBy("x.i", "x.v").count().collect():
        values.setdefault(r.i, []).append((r.v, r["count"]))

    def at(i: int, rank: int) -> float:
        rank -= bracket[i][2]
        for v, n in sorted(values[i]):
            if rank < n:
                return v
            rank -= n
        raise AssertionError("the bracket holds its ranks")

    medians = dict.fromkeys(columns)
    for i, (low, high) in ranks.items():
        a, b = at(i, low), at(i, high)
        medians[columns[i]] = a if a == b else (a + b) / 2
    return medians
