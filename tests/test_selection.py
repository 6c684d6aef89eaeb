"""Exact medians against Python's, on columns with ties, gaps and infinities."""
import random
import statistics

from gridcast.operators.selection import exact_medians


def test_medians_are_exact_at_any_size(spark):
    draw = random.Random(2)
    inf = float("inf")
    makers = {"even": lambda: draw.gauss(0, 1), "two": lambda: float(draw.random() < 0.5), "zero": lambda: 0.0 if draw.random() < 0.7 else draw.random(),
              "holes": lambda: draw.choice([None, draw.random()]), "none": lambda: None, "ends": lambda: draw.choice([-inf, inf, draw.gauss(5, 1)]),
              "copies": lambda: float(draw.randint(0, 3))}
    for n in (0, 1, 2, 7, 3001):
        rows = [tuple(f() for f in makers.values()) for _ in range(n)]
        df = spark.createDataFrame(rows, ", ".join(f"`{c}` double" for c in makers)).repartition(3)
        for most in (3, 5000):
            found = exact_medians(df, list(makers), most=most)
            for c, column in zip(makers, zip(*rows) if rows else [()] * len(makers)):
                present = [x for x in column if x is not None]
                want = statistics.median(present) if present else None
                assert found[c] == want or want != want, (n, most, c)


def test_long_columns_and_no_columns(spark):
    assert exact_medians(spark.range(100_001).selectExpr("cast(id as double) AS x"), ["x"]) == {"x": 50_000.0}
    assert exact_medians(spark.range(10), []) == {}
