"""The trie against plain dictionaries, and scores of the given documents."""
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from gridcast.llm.ngram_trie import DISCOUNT, EliasFano, NgramTrie, _restored, document_scores, score_texts, tokens

SCHEMA = "doc_id long, text string, score string, token int"


def split(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def test_sequences_give_their_values():
    draw = np.random.default_rng(0)
    for values in ([0], [5], [0, 0, 0], [7] * 100, np.sort(draw.integers(0, 10**9, 5000)), np.sort(draw.integers(0, 900, 5000))):
        values = np.array(values, np.int64)
        assert (EliasFano(values)[np.arange(len(values))] == values).all()


def test_trie_gives_smoothed_chances_below_their_context():
    pairs, thirds, times = np.array([7, 3, 7, 7, 900]), np.array([2, 0, 5, 2, 5]), np.array([3, 1, 1, 1, 8])
    trie = NgramTrie(pairs, thirds, times, 6)
    counts, weights, chances = trie.find(np.array([3, 5, 7]), np.array([2, 1, 3]), np.array([0, 5, 2, 2, 4, 5]))
    assert counts.tolist() == [1, 0, 5]
    assert _restored(weights) == pytest.approx([DISCOUNT, 0, DISCOUNT * 2 / 5], rel=0.05)
    assert _restored(chances) == pytest.approx([1 - DISCOUNT, 0, 0, (4 - DISCOUNT) / 5, 0, (1 - DISCOUNT) / 5], rel=0.05)


def test_tokens_are_equal_only_for_equal_words():
    texts = ["", " ", "A b\x0bab", "ab  B\n", "\x00 \x00\x00", "é É a", "", "a"]
    data = [t.encode() for t in texts]
    hashes, text = tokens(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    words = [w for t in texts for w in split(t)]
    assert text.tolist() == [i for i, t in enumerate(texts) for _ in split(t)]
    assert len(hashes) == len(words) and len({*zip(hashes.tolist(), words)}) == len({*hashes.tolist()}) == len({*words})


def plain_scores(texts, training):
    """Interpolated probabilities straight from counts in dictionaries."""
    counts = [Counter(), Counter(), Counter()]
    for text in training:
        w = split(text)
        for n in range(3):
            counts[n].update(tuple(w[i:i + n + 1]) for i in range(len(w) - n))
    total, distinct = sum(counts[0].values()), len(counts[0])
    once, twice = (sum(c == k for c in counts[0].values()) for k in (1, 2))
    discount = once / (once + 2 * twice) if once and twice else 0.5

    def chance(gram):
        if len(gram) == 1:
            return max(counts[0][gram] - discount, 0) / total + discount * distinct / total / (distinct + 1)
        context = gram[:-1]
        if context not in counts[len(context) - 1]:
            return chance(gram[1:])
        followers = [c for g, c in counts[len(gram) - 1].items() if g[:-1] == context]
        n = counts[len(context) - 1][context]
        weight = max(1 - sum(c - DISCOUNT for c in followers) / n, 1e-6)
        return max(counts[len(gram) - 1].get(gram, 0) - DISCOUNT, 0) / n + weight * chance(gram[1:])

    out = []
    for text in texts:
        w = split(text)
        base = sum(math.log10((counts[0][x,] + 0.1) / (total + 0.1 * (distinct + 1))) for x in w)
        out.append((len(w), sum((x,) in counts[0] for x in w), total, base,
                    sum(math.log10(chance(tuple(w[max(0, i - 2):i + 1]))) for i in range(len(w)))))
    return out


@pytest.mark.parametrize("block_tokens", [2_000_000, 150])
def test_scores_match_plain_interpolation_of_all_ngrams(spark, block_tokens):
    draw = random.Random(4)
    words = ["the", "The", "a", "cat", "sat", "on", "mat", "é", "x1", "rare"]
    text = lambda: " ".join(draw.choices(words, range(10, 0, -1), k=draw.randint(0, 30)))
    training = [text() for _ in range(150)] + [None, "once only"]
    texts = [text() for _ in range(30)] + [None, "", "unseen words here", "the cat unseen sat on the mat"] + ["the cat"] * 2
    frame = lambda rows: spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(rows)], SCHEMA)
    got = [tuple(r)[1:] for r in score_texts(frame(texts), frame(training), block_tokens=block_tokens).orderBy("doc_id").collect()]
    for mine, plain in zip(got, plain_scores(texts, training), strict=True):
        assert mine[:3] == plain[:3] and mine[3] == pytest.approx(plain[3])
        # Each token's probability is off by a sixteenth of an octave at most.
        assert mine[4] == pytest.approx(plain[4], abs=math.log10(2) / 16 * plain[0])


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(None, "a b", "s", 1)], SCHEMA)
    assert score_texts(none, one).collect() == []
    assert [r.n_tokens for r in score_texts(one, none).collect()] == [3]


def test_given_documents_score_above_word_counts(spark, sf):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    rows = document_scores(spark, sf).collect()
    assert len(rows) == len(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0) for r in rows)
    train = Counter(w for k, t in texts.items() if zlib.crc32(str(k).encode()) % 10 for w in split(t))
    for r in rows:
        assert r.train_tokens == sum(train.values()) and r.n_known == sum(w in train for w in split(texts[r.doc_id]))
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
