"""Neighbours against brute force: recall on the given vectors, exact results on few."""
import numpy as np

from gridcast.llm.hash_forest import embedding_neighbours, nearest


def brute(rows, queries, k=10):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    out = {}
    for q, v in queries:
        distance = np.sqrt(((vectors - np.array(v, float)) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(distance[i])) for i in order]
    return out


def collected(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_recall_on_all_vectors(spark, sf):
    root = sf.replace("sf0.01", "sf0.1")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    got = collected(embedding_neighbours(spark, root))
    want = brute(rows, [r for r in rows if r[0] % 100 == 0])
    assert got.keys() == want.keys() and all(len(x) == 10 for x in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)


def test_few_rows_odd_rows_and_ties_are_exact(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.integers(-2, 3, 3).astype(float).tolist()) for i in range(1, 60)]
    rows = [(i, v) for i, v in rows if any(v)]
    odd = [(100, None), (101, [0.0, 0.0, 0.0]), (102, [1.0, None, 2.0]), (103, [1.0, float("nan"), 2.0]),
           (104, [float("inf"), 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (105, []), rows[0], rows[0]]
    df = spark.createDataFrame([(*r, 1.0, 2) for r in rows + odd], "vec_id long, embedding array<float>, score double, rank int")
    for size in (25_000, 20):
        got, want = collected(nearest(df, df, block_rows=size)), brute(rows, rows)
        assert got.keys() == want.keys()
        assert all(np.allclose(got[q], want[q]) for q in want)
    assert len(collected(nearest(df.where("vec_id <= 4"), df.where("vec_id = 1")))[1]) == len([r for r in rows if r[0] <= 4]) - 1
    assert nearest(df.limit(0), df.limit(0)).collect() == []
