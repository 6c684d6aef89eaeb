"""Language identification by a small convolutional network over bytes.

Filters of two, three and four bytes slide over fixed-length windows of the
text; the largest response of each filter in a window goes to a softmax over
the languages. Training runs in numpy on the driver, on a bounded sample of
labelled texts; prediction reads every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import slices, text_bytes
from gridcast.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNDETERMINED = "und"
# Bytes as filter inputs: letters without case, each byte of longer characters,
# and one class for everything else.
CLASSES = np.zeros(256, np.int64)
CLASSES[97:123] = CLASSES[65:91] = np.arange(1, 27)
CLASSES[128:] = np.arange(27, 155)
N_CLASSES = 155


def windows(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes of all texts as rows of ``WINDOW``, and the text of each row.

    Runs of other characters shrink to one; the last window of a text is padded.
    """
    sizes = np.diff(ends)
    text = np.repeat(np.arange(len(sizes)), sizes)
    codes = CLASSES[data]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0) | (text[1:] != text[:-1])
    codes, text = codes[keep], text[keep]
    length = np.bincount(text, minlength=len(sizes))
    rows = -(-length // WINDOW)
    first = np.cumsum(rows) - rows
    out = np.zeros(rows.sum() * WINDOW, np.int64)
    out[np.arange(len(codes)) + (first * WINDOW - np.cumsum(length) + length)[text]] = codes
    return out.reshape(-1, WINDOW), np.repeat(np.arange(len(sizes)), rows)


class LanguageModel:
    """The trained network. ``fit`` with no texts knows no language."""

    def __init__(self, languages: list[str], seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.weights = [draw.normal(0, 0.3, (w, N_CLASSES, FILTERS)).astype("f4") for w in WIDTHS]
        self.bias = np.zeros(len(languages), "f4")
        self.out = draw.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype("f4")

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "tables"}

    def fit(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 8, steps: int = 200,
            rate: float = 0.01) -> None:
        """Minimise the cross-entropy of the windows' labels with Adam.

        Passes over the windows ``epochs`` times, or as often as ``steps`` updates need.
        """
        draw = np.random.default_rng(11)
        params = [*self.weights, self.out, self.bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        step = 0
        for _ in range(max(epochs, -(-steps // -(-len(rows) // 128)))):
            order = draw.permutation(len(rows))
            for at in range(0, len(rows), 128):
                x, y = rows[order[at:at + 128]], labels[order[at:at + 128]]
                peaks, spots = [], []
                for width, w in zip(WIDTHS, self.weights):
                    span = WINDOW - width + 1
                    response = sum(w[j][x[:, j:j + span]] for j in range(width))
                    spots.append(response.argmax(1))
                    peaks.append(np.take_along_axis(response, spots[-1][:, None], 1)[:, 0])
                peak = np.concatenate(peaks, 1)
                hidden = np.maximum(peak, 0)
                error = softmax(hidden @ self.out + self.bias)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = (error @ self.out.T) * (peak > 0)
                grads = []
                for k, (width, w) in enumerate(zip(WIDTHS, self.weights)):
                    grad = np.zeros_like(w)
                    for j in range(width):
                        seen = np.take_along_axis(x, spots[k] + j, 1)
                        np.add.at(grad[j], (seen, np.arange(FILTERS)[None]),
                                  back[:, k * FILTERS:(k + 1) * FILTERS])
                    grads.append(grad)
                step += 1
                for p, g, (m, v) in zip(params, [*grads, hidden.T @ error, error.sum(0)], moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Responses to pairs of classes: the first pair of all filters, then the rest."""
        two, three, four = self.weights
        pair = lambda a, b: (a[:, None] + b[None]).reshape(-1, FILTERS)
        return (np.concatenate([pair(w[0], w[1]) for w in self.weights], 1),
                three[2].copy(), pair(four[2], four[3]))

    def window_logits(self, rows: np.ndarray) -> np.ndarray:
        """Log-probabilities of the languages for each window."""
        first, third, last = self.tables
        out = []
        for at in range(0, len(rows), 64):
            x = rows[at:at + 64]
            pairs = x[:, :-1] * N_CLASSES + x[:, 1:]
            response = first[pairs]
            response[:, :-1, FILTERS:2 * FILTERS] += third[x[:, 2:]]
            response[:, :-2, 2 * FILTERS:] += last[pairs[:, 2:]]
            # The last positions lack the bytes that the wider filters need.
            response[:, -1:, FILTERS:2 * FILTERS] = response[:, -2:, 2 * FILTERS:] = -np.inf
            out.append(np.maximum(response.max(1), 0) @ self.out + self.bias)
        return np.log(softmax(np.concatenate(out)) + 1e-9)

    def predict(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language index and score of each text; windows count by their letters."""
        rows, text = windows(data, ends)
        total = np.zeros((len(ends) - 1, len(self.languages)))
        if len(rows):
            weight = (rows > 0).sum(1)
            np.add.at(total, text, self.window_logits(rows) * weight[:, None])
            total /= np.maximum(np.bincount(text, weight, len(total)), 1)[:, None]
        chance = softmax(total)
        return chance.argmax(1), chance.max(1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang",
          texts_per_language: int = 400, chars_per_text: int = 1200) -> LanguageModel:
    """Fit a model on at most ``texts_per_language`` distinct labelled texts of each language.

    The sample is drawn by a hash of the text, so it is the same in every run; of
    a longer text it takes ``chars_per_text`` characters from a hashed position.
    Rows without text, letters or language take no part.
    """
    rows = labelled.select(F.col(text).alias("t"), F.col(lang).alias("l"), F.xxhash64(text).alias("h")).where(
        "t is not null and l is not null")
    counts = {r.l: r["count"] for r in rows.select("l", "h").distinct().groupBy("l").count().collect()}
    model = LanguageModel(sorted(counts))
    if not counts:
        return model
    draw = F.pmod("h", F.lit(1_000_003)) / 1_000_003.0
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col("l") == language, min(1.0, 2 * texts_per_language / count)).otherwise(share)
    start = F.pmod(F.xxhash64("t", F.lit(1)), F.greatest(F.length("t") - chars_per_text, F.lit(1))) + 1
    sample = (rows.where((draw <= share) & F.col("t").rlike(r"\p{L}"))
              .select("l", "h", draw.alias("d"), F.substring("t", start.cast("int"), F.lit(chars_per_text)).alias("t"))
              .dropDuplicates(["l", "h"])
              .toPandas().sort_values(["l", "d", "t"]).groupby("l").head(texts_per_language))
    index = {language: i for i, language in enumerate(model.languages)}
    xs, ys = [], []
    labels = sample["l"].map(index).to_numpy()
    done = 0
    for data, ends in text_bytes(pa.array(sample["t"], pa.string())):
        x, of = windows(data, ends)
        xs.append(x)
        ys.append(labels[done + of])
        done += len(ends) - 1
    if xs:
        model.fit(np.concatenate(xs), np.concatenate(ys))
    return model


def predict(text: Column, model: LanguageModel) -> Column:
    """``struct<lang_pred string, score double>`` from every window of each whole text.

    ``und`` with score 0 if the text is NULL or has no letter, or no language is known.
    """
    @F.arrow_udf("lang_pred string, score double")
    def network(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(model.languages, object)
        for batch in slices(batches):
            found = [model.predict(*piece) for piece in text_bytes(batch)]
            best, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), [])
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(score, pa.float64())], ["lang_pred", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), network(text)).otherwise(nothing)


def held_out(key: Column, folds: int) -> Column:
    """Whether a row is kept out of training: one in ``folds`` by the CRC of its key."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    ``doc_id, held_out, lang_pred, score``; only the text is an input of a prediction.
    """
    documents = read_table(spark, root, "documents").withColumn("held_out", held_out(F.col("doc_id"), 5))
    model = train(documents.where("not held_out"))
    return (documents.withColumn("found", predict(F.col("text"), model))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
