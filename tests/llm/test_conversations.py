"""Repairs against every possible sequence of edits. The chats are made up for these tests."""
import hashlib
import random
import re
from itertools import product

import pytest

from gridcast.llm.conversations import repair, repair_digests

TEXTS = ["Hello there.", "Hello there.", "What now?", "cut off", "", " \t\n", None, "Is it é?\n", " "]
SCHEMA = "conv_id long, turn int, role string, text string, data string, c string, part int"


def plain_repair(rows):
    """Counts, edits and messages by trying everything; rows are in order."""
    seen, faults = set(), []
    for role, text in rows:
        last = re.search(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z", text)
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last[1] in ".!?" else "truncated")
        seen.add((role, text))
    best = None
    for edits in product("DKR", repeat=len(rows)):
        if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(faults, edits)):
            continue
        for inserts in product(("", "I", "II"), repeat=len(rows) + 1):
            audit = inserts[0] + "".join(e + i for e, i in zip(edits, inserts[1:]))
            cost = sum({"K": 0, "R": 3, "D": 4, "I": 3}[e] for e in audit) + 3 * sum(
                f == "truncated" and e != "D" for f, e in zip(faults, edits))
            if best and (cost, audit) >= best[:2]:
                continue
            at, out = iter(rows), []
            for e in audit:
                role, text = ("?", "") if e == "I" else next(at)
                if e != "D":
                    out.append(("?" if e == "R" else role, text))
            lead = bool(out) and out[0][0][:1] == "s"
            due = ["user", "assistant"] * len(out)
            named = out[:lead] + [(due[i] if r == "?" else r, t) for i, (r, t) in enumerate(out[lead:])]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in named)):
                best = cost, audit, named
    pairs = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), pairs, best[0], best[1]), best[2]


@pytest.mark.parametrize("piece_rows", [1, 2, 200])
def test_repairs_are_the_cheapest_of_all(spark, piece_rows):
    draw = random.Random(5)
    chats = {i: [(t, draw.choice(["user", "assistant", "user", "assistant", "system", None, "tool", ""]), draw.choice(TEXTS))
                 for t in sorted(draw.sample(range(9), draw.randint(1, 4)))] for i in range(60)}
    chats[None] = [(None, "user", "Hi."), (3, "assistant", "Yes.")]
    rows = [(c, *r, "x", "y", 1) for c, chat in chats.items() for r in chat]
    draw.shuffle(rows)
    got = {}
    for r in repair(spark.createDataFrame(rows, SCHEMA), piece_rows=piece_rows).collect():
        counts, edits, messages = got.setdefault(r.conv_id, (tuple(r)[1:7], [], []))
        edits.append(r.edits)
        messages += [tuple(m) for m in r.messages]
    assert set(got) == set(chats)
    for c, chat in chats.items():
        plain, messages = plain_repair([(" " if r is None else r, " " if t is None else t) for _, r, t in chat])
        turns = [t for t, _, _ in chat if t is not None]
        counts, edits, repaired = got[c]
        assert (*counts[1:], "".join(edits)) == plain and repaired == messages, chat
        assert counts[0] == max(turns) - min(turns) + 1 - len(turns)


def test_copies_and_long_conversations_give_the_same_at_any_piece_size(spark):
    draw = random.Random(6)
    long = [(7, t, draw.choice(["user", "assistant"]), f"{draw.randint(0, 900)}" + draw.choice(["", "."]), "", "", 0) for t in range(1500)]
    rows = spark.createDataFrame(long + [(7, 3, "user", "Same.", "", "", 0)] * 3000 + [(8, None, None, None, None, None, None)], SCHEMA)
    found = {n: [(r[:7], r.edits, r.messages) for r in repair(rows, piece_rows=n).orderBy("conv_id").collect()] for n in (40, 10**6)}
    joined = [("".join(e for k, e, _ in found[n] if k[0] == 7), [m for k, _, ms in found[n] if k[0] == 7 for m in ms]) for n in found]
    assert joined[0] == joined[1] and len(found[40]) > 10 and len(found[10**6]) == 2
    assert found[40][0][0] == found[10**6][0][0] and found[40][0][0][3] > 2900


def test_digests(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi.", "", "", 0), (1, 1, "user", "Well?", "", "", 0), (2, 0, "user", "", "", "", 0)], SCHEMA)
    a, b = repair_digests(rows).orderBy("conv_id").collect()
    assert (a.audit, a.cost, a.repaired_sha256) == ("KR", 3, hashlib.sha256(b"user:Hi.\nassistant:Well?").hexdigest())
    assert (b.audit, b.blank, b.repaired_sha256) == ("D", 1, hashlib.sha256(b"").hexdigest())
    assert repair_digests(rows.limit(0)).collect() == []
