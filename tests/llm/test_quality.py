"""Compression scores on texts with known habits, and on held-out documents."""
import random

import pytest

from gridcast.llm.quality import document_quality, score, train


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(300)]
    good = [" ".join(draw.choices(words, k=draw.randint(5, 300))) + "." for _ in range(200)]
    bad = [" | ".join(w.upper() + "!!" for w in draw.choices(words, k=draw.randint(5, 300))) for _ in range(80)]
    return good, bad


def test_texts_score_by_the_labels_they_resemble(spark, texts):
    good, bad = texts
    # A third of all rows are copies of one bad text; odd rows have no text, key or label.
    rows = [(i, t, 1, "x") for i, t in enumerate(good[:150])] + [(1000 + i, t, 0, "x") for i, t in enumerate(bad[:60] + [bad[0]] * 100)]
    rows += [(5000, None, 1, "x"), (None, good[0], 0, "x"), (5001, bad[1], None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, draw string")
    model = train(table, table.select("doc_id", "quality", "draw"))
    new = spark.createDataFrame([(1, t) for t in good[150:]] + [(0, t) for t in bad[60:]], "l int, text string")
    found = new.select("l", score(new.text, model).alias("s")).collect()
    assert sum((r.s >= 0.5) == (r.l == 1) for r in found) >= len(found) - 2
    long = spark.createDataFrame([(" ".join(bad[60:70] * 30),), (None,), ("",)], "text string")
    dear, null, empty = (r[0] for r in long.select(score(long.text, model)).collect())
    assert dear < 0.1 and null == empty and 0 < empty < 1


def test_few_or_no_labels(spark):
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, quality int")
    one = table([(1, "a text", 1), (2, "another text", 1)])
    for rows in (one, one.limit(0), table([(1, "good", 1), (2, "bad", 0)])):
        scores = [r[0] for r in one.select(score(one.text, train(rows, rows))).collect()]
        assert all(0 <= s <= 1 for s in scores)


def test_held_out_documents(spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = document_quality(spark, root)
    assert found.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    held = found.where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in held) / len(held) > 0.97
    for label in (0, 1):
        of = [r.predicted == label for r in held if r.quality == label]
        assert sum(of) / len(of) > 0.93
