"""Language identification: held-out accuracy and defined results for odd rows."""
import random

import numpy as np
from pyspark.sql import functions as F

from gridcast.llm.language import LanguageModel, document_languages, predict, train


def test_held_out_accuracy(spark, sf):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    rows = [r for r in document_languages(spark, sf).collect()]
    assert len(rows) == len(truth) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out]
    assert len(held) > 100
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.98 * len(held)


def test_odd_rows(spark):
    schema = "text string, lang string, lang_pred int"
    draw = random.Random(1)
    words = {"en": "the house and garden of them".split(), "de": "das haus und der garten von ihnen".split()}
    texts = [(" ".join(draw.choices(words[lang], k=draw.randint(2, 9))), lang) for lang in words for _ in range(100)]
    known = spark.createDataFrame([(t, lang, 1) for t, lang in texts + [(None, "en"), ("12", "xx"), ("abc", None)]],
                                  schema)
    model = train(known)
    odd = spark.createDataFrame([(None,), ("",), ("12 +-",), ("the house of them " * 20000,), ("das haus",)], "text string")
    got = [r.p for r in odd.select(predict(F.col("text"), model).alias("p")).collect()]
    assert [p.lang_pred for p in got] == ["und"] * 3 + ["en", "de"]
    nothing = train(known.limit(0))
    assert {r.p.lang_pred for r in odd.select(predict(F.col("text"), nothing).alias("p")).collect()} == {"und"}


def test_copies_take_no_places_in_the_sample(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(LanguageModel, "fit", lambda self, rows, labels: seen.append(rows))
    texts = ["copied"] * 5000 + ["text " + "abcdefghij"[i % 10] * (1 + i // 10) for i in range(40)]
    train(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string"), texts_per_language=50)
    assert len(seen[0]) == len(np.unique(seen[0], axis=0)) == 41
