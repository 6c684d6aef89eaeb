"""Pattern spans against plain regular expressions, and what the random field adds.

All addresses, numbers and cards here are made up for the tests.
"""
import random
import re

import pytest
from pyspark.sql import functions as F

from gridcast.llm.personal_data import candidates, find, luhn, mask, masked_text, pattern_spans, personal_data_spans, train

PARTS = ["a", "b@", "@", "c.d", ".", "1", "23", "255", "0", " ", "-", "+", "(", ")", "4111111111111111", "_", "é"]


def plain(text):
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    search = lambda kind, pattern, ok: [(kind, *m.span()) for m in re.finditer(pattern, text) if ok(m)]
    return (search("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True)
            + search("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split(".")))
            + search("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m)))
            + search("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15))


def test_patterns_match_plain_expressions():
    draw = random.Random(3)
    for _ in range(20000):
        text = "".join(draw.choice(PARTS) for _ in range(draw.randint(0, 25)))
        assert pattern_spans(text) == plain(text)


def test_long_texts_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "@" * 300_000):
        assert not [s for s in pattern_spans(text) if s[0] != "ip"]


@pytest.fixture(scope="module")
def field(spark, sf):
    return train(spark.read.parquet(f"{sf}/documents.parquet"))


def test_field_adds_a_card_glued_to_another_number(field):
    base, spans = field.all_spans("pay 4111 1111 1111 1111 123 now")
    assert base == [] and spans == [("card", 4, 23)]
    assert field.all_spans("in 2024 there were 1234567890 items on 12.5.2024") == ([], [])


def test_field_finds_secrets(field):
    # A random string made up for this test.
    value = "b7" + "0f3a9c41d5e8" * 3 + "aa"
    text = f'set token = "{value}" here'
    assert field.all_spans(text) == ([], [("secret", 13, 13 + len(value))])
    assert masked_text(text, field) == 'set token = "<secret>" here'
    assert field.all_spans("a key: international2024 or Donaudampfschifffahrt1")[0] == []


def test_chosen_spans_have_the_best_total(field):
    draw = random.Random(6)
    parts = ["4111 1111 1111 1111", "12", "+49 30 123456", "10.0.0.1", "a@b.org", "7.", "x1"]
    for _ in range(60):
        text = " ".join(draw.choices(parts, k=draw.randint(1, 3)))
        borders, pairs = candidates(text, 0, len(text))
        scores = field._scores(text, borders, pairs)[1].max(1) if pairs else []
        spans = {(borders[i], borders[j]): s for (i, j), s in zip(pairs, scores)}

        def best(start):
            """The best total of spans that do not overlap, by trying every next one."""
            if start not in known:
                known[start] = max([0.0, *[s + best(b) for (a, b), s in spans.items() if a >= start and s > 0]])
            return known[start]

        known = {}
        assert sum(spans[a, b] for _, a, b in field.spans(text)) == pytest.approx(best(0))


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    untrained = train(none)
    assert none.select(find(F.col("text"), untrained)).collect() == [] and untrained.all_spans("a@b.org 123456789")[0] == [("email", 0, 7)]


def test_columns_on_odd_rows(spark, field):
    df = spark.createDataFrame([(None, 1), ("", 1), ("mail me@example.org", 1), ("x " * 50000 + "10.0.0.1", 1)],
                               "text string, spans int")
    rows = df.select(find(F.col("text"), field).alias("f"), mask(F.col("text"), field).alias("m")).collect()
    assert [len(r.f.spans) for r in rows] == [0, 0, 1, 1]
    assert [r.m for r in rows[:3]] == [None, "", "mail <email>"] and rows[3].m.endswith("<ip>")


def test_every_document_keeps_its_pattern_spans(spark, sf):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    rows = personal_data_spans(spark, sf).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = [f"{k}:{a}:{b}" for k, a, b in plain(texts[r.doc_id] or "")]
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(base)
        assert set(base) <= set(r.spans.split(",")) or not base
