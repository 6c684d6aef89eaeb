"""Encoding and decoding against the sentencepiece library, on odd and random texts."""
import hashlib
import os
import random
import time

import pytest
import sentencepiece
from pyspark.sql import functions as F

from gridcast.llm.pieces import PieceModel, decode, encode, piece_digests

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "   ", "a", "aaaa" * 40, "\n" * 30, " " * 37 + "x", "▁ ▁", "é中文😀", "</s><0x41>",
       "tab\tand\x00nul", "word " * 3000, "x" * 5000]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_random_texts_encode_and_decode_as_the_library(library):
    draw = random.Random(5)
    parts = ["a", "b", "aa", "the", "ing", " ", "  ", "▁", "é", "中", "😀", "\n", "0", "==", "er", "in", "İ"]
    texts = ODD + ["".join(draw.choice(parts) for _ in range(draw.randint(1, 50))) for _ in range(3000)]
    model = PieceModel.load(MODEL)
    want = library.encode(texts)
    assert [list(memoryview(x).cast("i")) for x in model.encode(texts, {})] == want
    assert [model.decode(ids) for ids in want] == library.decode(want)


def test_long_words_encode_as_the_library_in_bearable_time(library):
    draw, model = random.Random(7), PieceModel.load(MODEL)
    words = ["".join(draw.choices("etaoinshr", k=n)) for n in (1001, 5000, 20_000)] + ["ab" * 2000, "a" * 3001, "é中😀ing" * 300, "the" * 900 + "▁" * 2000]
    assert [list(memoryview(x).cast("i")) for x in model.encode(["x " + w + " the" for w in words], {})] == library.encode(["x " + w + " the" for w in words])
    start = time.process_time()
    model.encode(["".join(draw.choices("etaoinshr", k=300_000))], {})
    assert time.process_time() - start < 30


def test_decoding_of_broken_byte_runs_and_control_ids(library):
    draw = random.Random(6)
    model = PieceModel.load(MODEL)
    for _ in range(3000):
        ids = [draw.choice([0, 1, 2, draw.randint(3, 258), draw.randint(3, 258), 29871, 5000])
               for _ in range(draw.randint(0, 8))]
        assert model.decode(ids) == library.decode(ids)


def test_columns_handle_null_and_extra_columns(spark):
    model = PieceModel.load(MODEL)
    df = spark.createDataFrame([(1, None, 7), (1, "", 7), (None, "hi there", 7), (None, "hi there", 7)],
                               "doc_id long, text string, ids int")
    got = df.withColumn("out", encode(F.col("text"), model)).withColumn("back", decode(F.col("out"), model))
    rows = [(r.ids, r.out, r.back) for r in got.collect()]
    assert rows[:2] == [(7, [], "")] * 2
    assert rows[2] == rows[3] and rows[2][2] == "hi there"
    assert df.limit(0).select(encode(F.col("text"), model)).collect() == []


def test_digests_of_whole_documents(spark, sf, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    rows = piece_digests(spark, sf, MODEL).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
