"""Mined negatives against all products of small made-up tables."""
import math
import random

import pytest
from pyspark.sql import functions as F

from gridcast.llm.hard_negatives import mine

SCHEMA = "vec_id long, embedding array<float>, label string, score int, row string"


def plain(rows, anchors):
    table = {}
    for i, v, label, *_ in rows:
        if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v):
            table[i] = label, [math.floor(256 * x) for x in v]
    out = set()
    for a in (i for i in table if anchors(i)):
        label, v = table[a]
        scores = [(-sum(map(int.__mul__, v, w)), i, l) for i, (l, w) in table.items() if i != a and len(w) == len(v)]
        for p, positive, _ in sorted(s for s in scores if s[2] == label)[:5]:
            fit = sorted((n, i) for n, i, l in scores if l != label and 80 * -p <= 100 * -n <= 100 * -p)[:5]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("dims,bucket_rows", [(3, 10**6), (3, 40), (24, 70)])
def test_same_as_all_products(spark, dims, bucket_rows):
    draw = random.Random(dims)
    center = [[draw.gauss(0, 1) for _ in range(dims)] for _ in range(4)]
    # Exactly representable components, of lengths far apart.
    vector = lambda c: [round(64 * draw.choice([0.2, 1, 5]) * (x + draw.gauss(0, 0.4))) / 64 for x in center[c]]
    rows = [(i, vector(draw.randrange(4)), draw.choice("abc"), 0, "") for i in range(300)]
    rows += [(i, rows[5][1], draw.choice("ab"), 0, "") for i in range(300, 400)]
    rows += [(400, None, "a", 0, ""), (401, [1.0] * dims, None, 0, ""), (410, [None] * dims, "a", 0, ""), (420, [float("nan")] * dims, "a", 0, ""),
             (430, [0.0] * dims, "a", 0, ""), (440, [], "a", 0, ""), (450, [1.0, 2.0], "a", 0, ""), (460, [2.0, 2.0], "b", 0, ""),
             (470, [3.0, 1.0], "a", 0, ""), (None, [1.0] * dims, "a", 0, "")]
    found = mine(spark.createDataFrame(rows + rows[:3], SCHEMA), F.col("vec_id") % 10 == 0, bucket_rows=bucket_rows).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain(rows, lambda i: i % 10 == 0)


def test_empty_table(spark):
    assert mine(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
