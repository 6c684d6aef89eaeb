"""Contaminated words and items against a brute-force search, on invented and given texts."""
import hashlib
import random
import re

from gridcast.llm.decontaminate import contamination, document_contamination, drop_contaminated

DOCUMENTS = "doc_id long, text string, word string, item int"
ITEMS = "item_id long, text string, doc_id int"


def split(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(texts, items, size=13):
    windows = {}
    for key, text in items:
        w = split(text)
        for i in range(max(len(w) - size, 0) + 1) if w else ():
            windows.setdefault(tuple(w[i:i + size]), set()).add(key)
    lengths = {len(w) for w in windows}
    out = []
    for key, text in texts:
        w, hit, found = split(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        out.append((key, len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    return out


def test_invented_texts_match_brute_force(spark):
    draw = random.Random(9)
    vocabulary = ["a", "b", "c", "É", "d1", "the", "rare", "x"]
    text = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    items = [(i, text(draw.choice([1, 3, 12, 13, 14, 20, 40]))) for i in range(12)]
    items += [(50, None), (51, "..."), (3, text(15)), (3, items[3][1]), (None, "lone item"), (60, "a " * 30)]
    known, texts = [t for _, t in items if t], []
    for i in range(80):
        parts = [text(draw.randint(0, 30)), draw.choice(known), text(draw.randint(0, 30))]
        texts.append((i, " - ".join(parts if i % 2 else parts[::2]).upper()))
    texts += [(100, None), (101, ""), (7, "other text of the same key"), (None, known[0]), (None, known[0]), (102, "A, " * 40)]
    docs = spark.createDataFrame([(*t, "w", 1) for t in texts], DOCUMENTS)
    bench = spark.createDataFrame([(*t, 1) for t in items], ITEMS)
    got = [(r.key, r.n_words, r.n_hit, r["items"]) for r in contamination(docs, bench).collect()]
    want = brute(texts, items)
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    clean = [k for k, n, hit, _ in want if not (hit and 20 * hit >= n)]
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(clean, key=str)


def test_given_documents_match_brute_force(spark, sf):
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{sf}/{name}.parquet").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in document_contamination(spark, sf).collect()}
    want = brute(read("documents", "doc_id"), read("benchmark", "item_id"))
    assert len(got) == len(want) and any(hit for _, _, hit, _ in want)
    for key, n, hit, items in want:
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        assert got[key] == (n, hit, len(items), digest, hit > 0 and 20 * hit >= n)


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], ITEMS)
    assert contamination(docs, bench).collect() == []
    one = spark.createDataFrame([(1, "a b", "w", 1)], DOCUMENTS)
    assert [r.n_hit for r in contamination(one, bench).collect()] == [0]
