"""Text quality from how well dictionaries of good and of bad texts compress a text.

Two zstandard dictionaries are built from labelled texts, one for each label. What a text
takes with either, as a share of its length, is close for unlike texts and apart where one
dictionary knows its words and habits. That difference becomes a probability by a
logistic curve fitted to labelled texts that neither dictionary holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import slices
from gridcast.sources.tables import read_table

# Bytes that meet a dictionary together: in longer pieces a text compresses itself.
PIECE = 1000
DICTIONARY_BYTES = 32_768
# How far short texts are pulled towards the average text: as if so many bytes of it were added.
PULL = 100


def dictionary(texts: list[bytes]) -> bytes:
    """A dictionary trained on the texts, or the texts themselves if they are too few for that."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:DICTIONARY_BYTES]


class CompressionModel:
    """Dictionaries of bad and good texts, and the curve from compressed sizes to scores."""

    def __init__(self, bad: list[bytes], good: list[bytes]):
        self.dictionaries = [dictionary(bad), dictionary(good)] if bad and good else []
        self.mean, self.slope, self.start = 0.0, 0.0, 0.0

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        held = [zstandard.ZstdCompressionDict(d) for d in self.dictionaries]
        for d in held:
            d.precompute_compress(level=3)
        return [zstandard.ZstdCompressor(dict_data=d, write_checksum=False, write_content_size=False, write_dict_id=False) for d in held]

    def difference(self, text: bytes) -> tuple[int, int]:
        """How many bytes more the whole text takes with the bad texts' dictionary, and its length."""
        bad, good = self.compressors
        pieces = [text[at:at + PIECE] for at in range(0, len(text), PIECE)]
        return sum(len(bad.compress(p)) - len(good.compress(p)) for p in pieces), len(text)

    def calibrate(self, texts: list[bytes], labels: np.ndarray, weights: np.ndarray) -> None:
        """Fit the curve by Newton's method; ``weights`` say how many texts each one stands for."""
        labels, weights = np.append(labels, [0, 1]), np.append(weights, [1, 1])
        if self.dictionaries and texts:
            more, length = np.array([self.difference(t) for t in texts]).T
            self.mean = float(np.average(more / np.maximum(length, 1), weights=weights[:-2]))
            x = np.append((more + PULL * self.mean) / (length + PULL), [self.mean] * 2)
        else:
            x = np.zeros(len(labels))
        table, curve = np.stack([np.ones(len(x)), x], 1), np.zeros(2)
        # A weak pull to zero keeps the curve finite where the labels part cleanly.
        pull = np.diag([1e-3, 1e-3])
        for _ in range(50):
            chance = 1 / (1 + np.exp(-np.clip(table @ curve, -30, 30)))
            slope = table.T @ (weights * (chance - labels)) + pull @ curve
            curve -= np.linalg.solve((table * (weights * chance * (1 - chance))[:, None]).T @ table + pull, slope)
        self.start, self.slope = curve.tolist()

    def score(self, text: bytes) -> float:
        more, length = self.difference(text) if self.dictionaries else (0, 0)
        x = (more + PULL * self.mean) / (length + PULL)
        return float(1 / (1 + np.exp(-np.clip(self.start + self.slope * x, -30, 30))))


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          texts_per_label: int = 2000, chars_per_text: int = 2000) -> CompressionModel:
    """Learn from at most ``texts_per_label`` distinct texts with label 0 and with label 1.

    Half of them go into the dictionaries, half calibrate the score. The sample is drawn by a
    hash of the text, so that copies count once and every run takes the same; of a longer
    text it takes ``chars_per_text`` characters from a hashed position. Rows without key, text
    or label take no part. With one label only, all texts score alike.
    """
    content, hashed = F.col(text), F.xxhash64(text)
    start = F.pmod(F.xxhash64(content, F.lit(1)), F.greatest(F.length(content) - chars_per_text, F.lit(1))) + 1
    texts = documents.select(F.col(key).alias("k"), hashed.alias("h"), (F.pmod(hashed, F.lit(1_000_003)) / 1_000_003.0).alias("draw"),
                             F.substring(content, start.cast("int"), F.lit(chars_per_text)).alias("t")).where(F.col(text).isNotNull())
    marks = labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("l")).where("k is not null and l in (0, 1)")
    counts = {r.l: r["count"] for r in texts.join(marks, "k").select("l", "h").distinct().groupBy("l").count().collect()}
    shares = {l: min(1.0, 1.5 * texts_per_label / n) for l, n in counts.items()}
    # The first condition holds for both labels and so applies before the join.
    drawn = texts.where(F.col("draw") <= max(shares.values(), default=0.0)).join(marks, "k").where(
        F.col("draw") <= F.when(F.col("l") == 0, shares.get(0, 0.0)).otherwise(shares.get(1, 0.0)))
    rows = sorted(drawn.dropDuplicates(["l", "h"]).select("l", "draw", "h", "t").collect())
    sample = [[r.t.encode() for r in rows if r.l == l][:texts_per_label] for l in (0, 1)]
    model = CompressionModel(sample[0][::2], sample[1][::2])
    rest = [s[1::2] for s in sample]
    model.calibrate(rest[0] + rest[1], np.repeat([0, 1], [len(r) for r in rest]),
                    np.repeat([counts.get(l, 0) / max(len(r), 1) for l, r in enumerate(rest)], [len(r) for r in rest]))
    return model


def score(text: Column, model: CompressionModel) -> Column:
    """How likely each whole text is good, from 0 to 1; NULL counts as empty, which scores as the average text."""
    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            yield pa.array((model.score((t.as_py() or "").encode()) for t in batch), pa.float64())
    return scores(text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of them.

    ``doc_id, held_out, score, predicted``: 1 is predicted from a score of 0.7.
    """
    rest = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4
    documents = read_table(spark, root, "documents").select("doc_id", "text", (rest == 2).alias("held_out"))
    model = train(documents.where("not held_out"), read_table(spark, root, "labels"))
    # Read from an array, so that the score is computed once for both columns.
    return documents.select("doc_id", "held_out", F.explode(F.array(score(F.col("text"), model))).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))
