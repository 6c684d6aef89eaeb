"""Nearest neighbours by a forest of hash-prefix trees.

Every tree gives each vector a string of bits, one for the side of each random plane
it lies on, and keeps the strings as a sorted array. Vectors that share a long prefix
with a query are a range of that array, found by binary search. A query descends to
its longest matches and then ascends in all trees at once, a bit at a time, until the
ranges hold enough rows; their true distances decide. Vectors are dealt into blocks
of bounded size, each with a forest of its own, and every query visits every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.sources.tables import read_table

BITS = 24
FOUND = "query_id long, vec_id long, score double"


class HashForest:
    """The trees of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.center = self.vectors.mean(0)
        self.planes = np.random.default_rng(17).standard_normal((trees, vectors.shape[1], BITS))
        self.trees = []
        for planes in self.planes:
            codes = self._codes(self.vectors, planes)
            order = np.argsort(codes, kind="stable")
            self.trees.append((codes[order], order))

    def _codes(self, vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return ((vectors - self.center) @ planes > 0) @ (1 << np.arange(BITS - 1, -1, -1))

    def _ranges(self, queries: np.ndarray, enough: float) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query, the range of rows that share its prefix where the ascent ends."""
        low = np.zeros((len(self.trees), len(queries)), np.int64)
        high, rising = low.copy(), np.arange(len(queries))
        codes = np.stack([self._codes(queries, planes) for planes in self.planes])
        for rest in range(BITS + 1):
            for t, (tree, _) in enumerate(self.trees):
                prefix = codes[t, rising] >> rest
                low[t, rising] = np.searchsorted(tree, prefix << rest)
                high[t, rising] = np.searchsorted(tree, prefix + 1 << rest)
            rising = rising[(high - low)[:, rising].sum(0) < enough]
            if not len(rising):
                break
        return low, high

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int, share: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each query's ``k`` nearest rows found, without rows of its own id."""
        queries = queries.astype(np.float64)
        low, high = self._ranges(queries, max(share * len(self.ids), len(self.trees) * min(len(self.ids), 10 * k)))
        for q, query in enumerate(queries):
            seen = np.zeros(len(self.ids), bool)
            for t, (_, order) in enumerate(self.trees):
                seen[order[low[t, q]:high[t, q]]] = True
            rows = np.flatnonzero(seen & (self.ids != ids[q]))
            distance = np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))
            best = np.lexsort((self.ids[rows], distance))[:k]
            yield ids[q], self.ids[rows[best]], distance[best]


def _search(k: int, trees: int, share: float):
    """Rows come sorted by block, with the vectors of each block before its queries."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, forest = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], 1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if tuple(keys[a, :2]) != block:
                    block, parts, forest = tuple(keys[a, :2]), [], None
                ids = batch.column(3).slice(a, b - a).to_numpy()
                vectors = batch.column(4).slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
                if not keys[a, 2]:
                    parts.append((ids, vectors))
                elif parts or forest:
                    if not forest:
                        forest, parts = HashForest(*map(np.concatenate, zip(*parts)), trees), []
                    for q, found, score in forest.nearest(ids, vectors, k, share):
                        yield pa.record_batch([np.full(len(found), q), found, score], ["query_id", "vec_id", "score"])
    return search


def nearest(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
            k: int = 10, trees: int = 128, share: float = 0.5, block_rows: int = 25_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest vectors found, by Euclidean distance.

    The query's own id is no neighbour; ties go to the smaller id. ``share`` sets how
    far the ascent goes: until the ranges of all trees together hold that share of the
    block's rows, repeats included, and at least ``10 * k`` rows a tree, so that small
    blocks are searched whole. Rows take no part if the id or vector is NULL, or
    the vector is empty, zero or has a NULL or non-finite component. Of rows with one
    id, the smallest vector counts. Vectors of another length have no distance.
    """
    def usable(rows: DataFrame) -> DataFrame:
        v = F.col(vector).cast("array<double>")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.where(F.col(key).isNotNull() & finite & F.exists(v, lambda x: x != 0))
                .groupBy(F.col(key).cast("long").alias("id")).agg(F.min(vector).alias("v")))

    rows = usable(vectors).withColumn("size", F.size("v"))
    blocks = max(1, -(-vectors.count() // block_rows))
    columns = ["size", "block", "asks", "id", "v"]
    index = rows.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)), "asks": F.lit(0)}).select(columns)
    asking = usable(queries).withColumns({"size": F.size("v"), "asks": F.lit(1), "block": F.explode(
        F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))}).select(columns)
    found = (index.unionByName(asking).repartition(blocks, "size", "block").sortWithinPartitions("size", "block", "asks")
             .mapInArrow(_search(k, trees, share), FOUND))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one: ``query_id, rank, vec_id, score``."""
    rows = read_table(spark, root, "embeddings")
    return nearest(rows, rows.where("vec_id % 100 = 0"))
