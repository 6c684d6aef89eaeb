"""Token counts against a plain best-split search for each word."""
import os
import random

from pyspark.sql import functions as F

from gridcast.llm.pieces import PieceModel
from gridcast.llm.token_counts import UnigramCounter, document_token_counts, rank_probabilities, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain(word, table, unknown):
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        splits = [(best[end - 1][0] + unknown, -best[end - 1][1] - 1)]
        splits += [(best[a][0] + table[word[a:end]], -best[a][1] - 1) for a in range(end) if word[a:end] in table]
        score, tokens = max(splits)
        best.append((score, -tokens))
    return best[-1][1]


def test_random_words_match_a_plain_search():
    draw = random.Random(2)
    table = {"a": -2.0, "b": -2.5, "ab": -3.25, "ba": -4.0, "aba": -4.5, "bb": -6.0, "abab": -7.0, "c": -1.0}
    counter = UnigramCounter(table)
    words = ["".join(draw.choice("abcd") for _ in range(draw.randint(1, 14))) for _ in range(2000)] + ["", "a" * 3000]
    assert counter.count(words).tolist() == [plain(w, table, counter.unknown) for w in words]
    assert counter.count(["", "abab", "a" * 300_000]).tolist() == [0, 2, 300_000]


def test_documents_match_a_plain_search(spark, sf):
    table = rank_probabilities(PieceModel.load(MODEL))
    unknown = min(table.values()) - 10
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    rows = {r.doc_id: r for r in document_token_counts(spark, sf, MODEL).collect()}
    assert rows.keys() == texts.keys()
    for key in sorted(texts, key=lambda k: len(texts[k]))[::25]:
        words = [w for w in ("▁" + texts[key].replace(" ", "▁")).replace("▁", " ▁").split(" ") if w]
        if "  " not in texts[key] and not texts[key].startswith(" ") and not texts[key].endswith(" "):
            assert (rows[key].n_words, rows[key].n_tokens) == (len(words), sum(plain(w, table, unknown) for w in words))


def test_odd_rows(spark):
    counter = UnigramCounter({"▁a": -1.0, "a": -2.0})
    df = spark.createDataFrame([(None, 1), ("", 1), ("a a", 1), ("a " * 40000 + "aa", 1)], "text string, n_tokens int")
    rows = [tuple(r.c) for r in df.select(token_counts(F.col("text"), counter).alias("c")).collect()]
    assert rows == [(0, 0), (0, 0), (2, 2), (40001, 40002)]
