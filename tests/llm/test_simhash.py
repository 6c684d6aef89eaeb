"""Fingerprints, links and groups against brute force on small invented texts."""
import random

import pytest
import xxhash

from gridcast.llm.simhash import components, drop_near_duplicates, links, simhash

SCHEMA = "doc_id long, text string, fingerprint string, root int"


def brute_print(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - 2**64 if value >= 2**63 else value


def brute_groups(rows):
    prints = [brute_print(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            for j in range(len(rows)):
                if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    ids = {g: min((k for (k, _), x in zip(rows, group) if x == g and k is not None), default=None) for g in group}
    return sorted(((k, ids[g]) for (k, _), g in zip(rows, group)), key=str)


def invented():
    draw = random.Random(2)
    words = [f"w{i}" for i in range(50)]
    rows, base = [], [draw.choice(words) for _ in range(400)]
    for i in range(60):
        text = list(base if i % 2 else [draw.choice(words) for _ in range(30)])
        for _ in range(i % 5):
            text[draw.randrange(len(text))] = "changed"
        rows.append((i + 5, " ".join(text)))
    return rows + [(1, None), (2, ""), (3, " \n"), (70, "One Two"), (71, "one two"), (None, "one two"),
                   (72, "a"), (72, "a"), (None, "alone here"), (None, "alone here"), (None, "quite other words")]


@pytest.mark.parametrize("text", [None, "", "a", "a b", "A b c d", "É é x\x0by", "same same same same same"])
def test_fingerprint_matches_the_definition(text):
    assert simhash(text, 3) == brute_print(text)


def test_links_are_all_pairs_within_the_limit(spark):
    draw = random.Random(4)
    values = {draw.getrandbits(63) for _ in range(40)}
    values |= {v ^ 1 << draw.randrange(63) ^ 1 << draw.randrange(63) ^ (1 << draw.randrange(63)) * (i % 2)
               for i, v in enumerate(sorted(values))}
    got = links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    assert sorted(map(tuple, got)) == sorted(
        (a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2)


def test_groups_and_survivors_match_brute_force(spark):
    rows = invented()
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = [(r.key, r.component_id) for r in components(df).collect()]
    want = brute_groups(rows)
    assert sorted(got, key=str) == want
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    stay = [r.doc_id for r in kept.collect()]
    assert sorted(k for k in stay if k is not None) == sorted({c for _, c in want if c is not None})
    assert stay.count(None) == 2


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert components(df).collect() == [] and drop_near_duplicates(df).collect() == []
