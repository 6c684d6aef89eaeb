"""Hard negatives for contrastive training, by pruned search of inner products.

Vectors lie in buckets of similar length, each with the sorted values of every coordinate.
To reach a score, a vector's direction must lie so close to the anchor's that its value in
any coordinate stays within a range. The ranges of the anchor's few largest coordinates are
cut out of the sorted lists and intersected; only what is left is multiplied out. Buckets
whose longest vector is too short for a score are not searched for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.saved import saved
from gridcast.operators.ordering import number_rows

FOCUS = 3
NO_LIMIT = 2**62
FOUND = "anchor_id long, positive_id long, id long, score long, positive_score long"


class Bucket:
    """Vectors of similar length, with their values in each coordinate in order."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.floats = vectors.astype(float)
        length = np.sqrt((self.floats ** 2).sum(1))
        self.longest = length.max()
        self.units = (self.floats / np.maximum(length, 1)[:, None]).T.copy()
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def feasible(self, anchor: np.ndarray, least: float) -> np.ndarray | slice:
        """Rows whose product with the anchor may reach ``least``; all, if those are more than half."""
        size = np.sqrt((anchor.astype(float) ** 2).sum())
        if least <= 0:
            return slice(None)
        near = least / max(size * self.longest, 1e-9) - 1e-9
        if near > 1:
            return np.zeros(0, np.int64)
        unit, rows = anchor / size, None
        for f in np.argsort(-np.abs(unit), kind="stable")[:FOCUS]:
            slack = np.sqrt(max(0.0, (1 - near**2) * (1 - unit[f] ** 2)))
            low = -1.0 if -unit[f] >= near else unit[f] * near - slack
            high = 1.0 if unit[f] >= near else unit[f] * near + slack
            if rows is None:
                if f not in self.sorted:
                    order = np.argsort(self.units[f], kind="stable")
                    self.sorted[f] = self.units[f][order], order
                values, order = self.sorted[f]
                rows = order[np.searchsorted(values, low - 1e-9):np.searchsorted(values, high + 1e-9, "right")]
            else:
                value = self.units[f][rows]
                rows = rows[(value >= low - 1e-9) & (value <= high + 1e-9)]
        return slice(None) if len(rows) > len(self.ids) // 2 else rows

    def best(self, own: int, label: int, anchor: np.ndarray, same: bool, lows: list[int], highs: list[int], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each range of scores, its number and the ids and scores of its ``k`` best rows of the same or another label."""
        # Products of whole numbers are exact in doubles up to 2**53.
        table, by = (self.floats, anchor.astype(float)) if self.longest * np.sqrt((anchor.astype(float) ** 2).sum()) < 2**53 else (self.vectors, anchor)

        def chosen(rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
            ids, scores = self.ids[rows], table[rows] @ by
            fits = ((self.labels[rows] == label) == same) & (ids != own)
            return ids[fits], scores[fits].astype(np.int64)

        least = min(lows)
        if same:
            # The longest rows of the label show which score the others have to reach.
            first = chosen(np.flatnonzero(self.labels == label)[:10 * k])[1]
            if len(first) >= k:
                least = max(least, int(np.partition(first, len(first) - k)[len(first) - k]))
        ids, scores = chosen(self.feasible(anchor, least))
        for number, (low, high) in enumerate(zip(lows, highs)):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            if len(inside) > k:
                bar = np.partition(scores[inside], len(inside) - k)[len(inside) - k]
                inside = inside[scores[inside] >= bar]
            inside = inside[np.lexsort((ids[inside], -scores[inside]))][:k]
            if len(inside):
                yield number, ids[inside], scores[inside]


def _search(same: bool, k: int):
    """Rows come sorted by bucket, with the vectors of each bucket, longest first, before its anchors."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, bucket = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], 1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            out = []
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if tuple(keys[a, :2]) != at:
                    at, parts, bucket = tuple(keys[a, :2]), [], None
                ids, labels = (batch.column(i).slice(a, b - a).to_numpy() for i in (3, 4))
                vectors = batch.column(5).slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
                if not keys[a, 2]:
                    parts.append((ids, labels, vectors))
                    continue
                if parts:
                    bucket, parts = Bucket(*map(np.concatenate, zip(*parts))), []
                if not bucket:
                    continue
                for own, label, vector, ranges in zip(ids.tolist(), labels, vectors, batch.column(6).slice(a, b - a).to_pylist()):
                    for number, found, scores in bucket.best(own, label, vector, same, [r["low"] for r in ranges], [r["high"] for r in ranges], k):
                        out.append((own, ranges[number]["id"], found, scores, ranges[number]["high"]))
            if out:
                times = [len(o[2]) for o in out]
                column = lambda i: pa.array(np.repeat(np.array([o[i] for o in out], np.int64), times))
                positive = pa.array([o[1] for o in out for _ in o[2]], pa.int64())
                yield pa.record_batch([column(0), positive, pa.array(np.concatenate([o[2] for o in out])),
                                       pa.array(np.concatenate([o[3] for o in out])), column(4)], [x.split()[0] for x in FOUND.split(", ")])
    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of what the buckets found for each anchor and positive, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
         scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80, bucket_rows: int = 25_000) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors whose components are ``floor(scale * x)``.
    An anchor's positives are the best ``positives`` other rows of its label; for each, the
    result has the best ``negatives`` rows of other labels that score ``least_percent`` to 100
    percent of the positive's. Ties go to the smaller id.

    Rows take no part if the id, label or vector is NULL, or the vector is empty or has a NULL
    or non-finite component. Of rows with one id, the smallest counts. Vectors of another
    length have no product. Scores must fit into 62 bits.
    """
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(v, lambda x: F.floor(x * scale).cast("long"))
    rows = (vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite & (F.size(v) > 0))
            .select(F.col(key).cast("long").alias("id"), is_anchor.alias("anchor"), F.struct(F.xxhash64(label).alias("label"), whole.alias("v")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("id", "anchor", "row.*")
            .withColumns({"size": F.size("v"), "length": F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))}))
    rows = saved(number_rows(rows, ["size", F.desc("length"), "id"], name="place").withColumn("bucket", F.floor((F.col("place") - 1) / bucket_rows)))
    # A number for each bucket, longest vectors first, tells which of them can reach a score.
    longest = {(r.size, r.bucket): r.longest for r in rows.groupBy("size", "bucket").agg(F.max("length").alias("longest")).collect()}
    buckets = {size: sorted(b for s, b in longest if s == size) for size, _ in longest}
    columns = ["bucket", "size", "asks", "id", "label", "v", "ranges"]
    ranges = "array<struct<id: long, low: long, high: long>>"
    index = rows.withColumns({"asks": F.lit(0), "ranges": F.lit(None).cast(ranges)}).select("*", "length")

    def asked(anchors: DataFrame, same: bool, k: int) -> DataFrame:
        """The best rows for each of the anchors' ranges."""
        reach = F.array_min(F.transform("ranges", lambda r: r["low"])) / F.greatest("length", F.lit(1e-9))
        way = F.array().cast("array<long>")
        for size, of in buckets.items():
            able = F.filter(F.array(*[F.struct(F.lit(b).cast("long").alias("b"), F.lit(longest[size, b]).alias("l")) for b in of]),
                            lambda x: x["l"] >= reach - 1e-6 * F.abs(reach))
            way = F.when(F.col("size") == size, F.transform(able, lambda x: x["b"])).otherwise(way)
        asks = anchors.withColumns({"asks": F.lit(1), "bucket": F.explode(way)}).select(columns)
        together = index.select(*columns, "length").unionByName(asks, allowMissingColumns=True)
        return _best(together.repartition(max(1, len(longest)), "bucket", "size").sortWithinPartitions("bucket", "size", "asks", F.desc("length"))
                     .select(columns).mapInArrow(_search(same, k), FOUND), k)

    anchors = rows.where("anchor").select("id", "label", "v", "size", "length")
    everything = F.array(F.struct(F.lit(None).cast("long").alias("id"), F.lit(-NO_LIMIT).alias("low"), F.lit(NO_LIMIT).alias("high")))
    friends = saved(asked(anchors.withColumn("ranges", everything.cast(ranges)), True, positives).select("anchor_id", "id", "score"))
    # No score is both at least 80 percent and at most 100 percent of a negative one.
    lows = friends.where("score >= 0").groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        "id", F.ceil(F.col("score") * least_percent / 100).cast("long").alias("low"), F.col("score").alias("high")))).cast(ranges).alias("ranges"))
    hard = asked(anchors.join(lows, anchors.id == lows.anchor_id).drop("anchor_id"), False, negatives)
    return hard.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
