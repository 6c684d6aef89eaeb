"""Repairing chat conversations at the least cost.

A conversation for training starts with at most one system message, and then user and
assistant take turns. Blank and repeated messages go; others can stay, change their role
or go, and empty messages can be put in. A depth-first branch-and-bound search finds the
cheapest such edits.

Long conversations are cut into pieces: the search finds the cheapest edits from each
state a piece can start in to each it can end in, and joining the pieces picks among them.
Copies of a message are counted before any shuffle of their conversation, so they need not
sit in one task.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from itertools import chain, groupby, islice, repeat

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What came last in the repaired conversation so far, and what may follow it.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ENDS = (NOTHING, ASSISTANT)
RIGHT_PAIRS = ("su", "ua", "au")
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
VISIBLE = r"[^\x20\x09-\x0D]"


def after(initial: str, state: int) -> int | None:
    """The state after keeping a message whose role starts with ``initial``, if it can stay."""
    if initial == "s":
        return SYSTEM if state == NOTHING else None
    return DUE[state] if ROLES[DUE[state]][0] == initial else None


def suffix_bounds(steps: list[tuple[str | None, int]]) -> list[tuple[int, int]]:
    """Least costs from each step on, if a user's or an assistant's message is due.

    These are lower bounds: here a conversation may end anywhere, and system messages
    may stay wherever a user's message is due.
    """
    user = assistant = 0
    out = [(0, 0)]
    for initial, number in reversed(steps):
        if initial is None:
            user, assistant = user + DELETE * number, assistant + DELETE * number
        else:
            stay = TRUNCATED * number
            keep_user = min(stay + assistant if initial == "u" else stay + user if initial == "s" else 1 << 60,
                            stay + REROLE + assistant, DELETE + user)
            keep_assistant = min(stay + user + (0 if initial == "a" else REROLE), DELETE + assistant)
            user, assistant = min(keep_user, INSERT + keep_assistant), min(keep_assistant, INSERT + keep_user)
        out.append((user, assistant))
    return out[::-1]


def search(steps: list[tuple[str | None, int]], start: int = NOTHING, ends: tuple[int, ...] = ENDS) -> tuple[int, str, int] | None:
    """Cost, edits and end state of the cheapest repair; among equals, the first in ASCII order.

    A step is a message as the initial of its role and whether it is truncated, or None
    and a number of messages that must go. Edits are Delete, Insert, Keep and Rerole.
    """
    bounds = suffix_bounds(steps)
    best, reached = None, {}
    stack = [(0, start, 0, "")]
    while stack:
        at, state, cost, edits = stack.pop()
        if state > max(ends) < USER:
            continue  # No edit leads back to the start.
        least = cost + bounds[at][state == USER]
        if best and (least > best[0] or least == best[0] and edits > best[1][:len(edits)]):
            continue
        # Two equally dear ways to a node differ before either ends, so the order of what follows is the same.
        if (at, state) in reached and reached[at, state] <= (cost, edits):
            continue
        reached[at, state] = cost, edits
        if at == len(steps) and state in ends:
            if not best or (cost, edits) < best[:2]:
                best = cost, edits, state
            continue
        ways = [(at, DUE[state], cost + INSERT, edits + "I")]
        if at < len(steps):
            initial, number = steps[at]
            if initial is None:
                ways.append((at + 1, state, cost + DELETE * number, edits + "D" * number))
            else:
                stay = cost + TRUNCATED * number
                ways += [(at + 1, state, cost + DELETE, edits + "D"), (at + 1, DUE[state], stay + REROLE, edits + "R")]
                if (kept := after(initial, state)) is not None:
                    ways.append((at + 1, kept, stay, edits + "K"))
        # The most promising way is on top of the stack.
        stack += sorted(ways, key=lambda w: (w[2] + bounds[w[0]][w[1] == USER], w[3]), reverse=True)
    return best


def _pieces(records: Iterator[tuple], most: int) -> Iterator[tuple[list[tuple], bool]]:
    """Sorted records in lists of one conversation each, and whether such a list surely holds all of it."""
    held, whole = [], False
    for record in records:
        if held and record[0] != held[0][0]:
            yield held, whole
            held, whole = [], True
        elif len(held) >= most and record[:4] != held[-1][:4]:
            yield held, False
            held, whole = [], False
        held.append(record)
    if held:
        yield held, False


def _examined(records: list[tuple], whole: bool) -> tuple[dict, list]:
    """What is wrong with a piece and how it can be repaired, and its messages in order."""
    steps, messages, turns, initials = [], [], [], []
    blank = duplicate = truncated = illegal = 0
    fresh = False
    for _, turn, role, _, number, is_blank, text, cut in records:
        if not number:
            steps.append((role[:1], int(cut)))
            messages.append((role, text))
            truncated, fresh = truncated + cut, True
            continue
        gone = number - fresh
        blank, duplicate, fresh = blank + gone * is_blank, duplicate + gone * (not is_blank), False
        if gone:
            steps.append((None, gone))
            messages.append(gone)
        illegal += number - 1 + (len(initials) > 0 and initials[-1] + role[:1] not in RIGHT_PAIRS)
        initials.append(role[:1])
        if turn is not None and turns[-1:] != [turn]:
            turns.append(turn)
    if whole:
        ways = {NOTHING: {ASSISTANT: search(steps)}}
    else:
        ways = {a: {b: way for b in DUE if (way := search(steps, a, (b,)))} for a in DUE}
    return {"blank": blank, "duplicate": duplicate, "truncated": truncated, "illegal": illegal, "ways": ways,
            "initials": (initials[0], initials[-1]), "turns": (turns[0], turns[-1], len(turns)) if turns else None}, messages


def _joined(pieces: list[dict]) -> tuple[dict, list[tuple[int, str]]]:
    """Counts over a whole conversation, and for each piece the state it starts in and its edits."""
    total = {name: sum(p[name] for p in pieces) for name in ("blank", "duplicate", "truncated", "illegal")}
    total["illegal"] += sum(a["initials"][1] + b["initials"][0] not in RIGHT_PAIRS for a, b in zip(pieces, pieces[1:]))
    turns = [p["turns"] for p in pieces if p["turns"]]
    distinct = sum(t[2] for t in turns) - sum(a[1] == b[0] for a, b in zip(turns, turns[1:]))
    total["gaps"] = turns[-1][1] - turns[0][0] + 1 - distinct if turns else 0
    # From the last piece to the first: the cheapest rest from each state, and the way there.
    rest, chosen = {state: (0, "") for state in ENDS}, []
    for piece in reversed(pieces):
        found = {a: min(((way[0] + rest[way[2]][0], way[1] + rest[way[2]][1], way) for way in ways.values() if way[2] in rest), default=None)
                 for a, ways in piece["ways"].items()}
        rest = {a: f[:2] for a, f in found.items() if f}
        chosen.append({a: f[2] for a, f in found.items() if f})
    total["cost"], state, plan = rest[NOTHING][0], NOTHING, []
    for ways in reversed(chosen):
        plan.append((state, ways[state][1]))
        state = ways[state][2]
    return total, plan


def _repaired(messages: list, state: int, edits: str) -> Iterator[tuple[str, str]]:
    """Roles and texts of a piece after its edits."""
    rows = chain.from_iterable(repeat(None, m) if isinstance(m, int) else (m,) for m in messages)
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(rows) or (None, "")
        if edit == "D":
            continue
        state = after(role[:1], state) if edit == "K" else DUE[state]
        yield (role if edit == "K" else ROLES[state]), text


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
MESSAGES = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _rows(batches: Iterator[pa.RecordBatch], at_once: int = 1000) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, at_once).columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, at_once: int = 100) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, at_once)):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema)


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text", piece_rows: int = 200) -> DataFrame:
    """``conversation, gaps, blank, duplicate, truncated, illegal, cost, edits, messages``: repaired conversations.

    ``messages`` has the repaired roles and texts, ``edits`` a letter for each kept, deleted,
    inserted or reroled message. The counts are missing turn numbers, messages by their first
    fault (no visible character; same role and text as an earlier one; no ``.!?`` at the end),
    neighbours whose roles do not follow each other, and what the edits cost.

    Messages are in the order of ``turn``, NULL first, then of role and text. A NULL role or
    text is a space. Rows without a conversation form one. A conversation has one row; if more
    than ``piece_rows`` messages, several, which follow each other in one partition, each with
    the counts of the whole.
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    rows = turns.select(F.col(conversation).alias("c"), F.col(turn).cast("long").alias("turn"), filled(role).alias("role"),
                        filled(text).alias("text")).withColumns(
        {"head": F.concat(F.substring("text", 1, 16), F.hex(F.xxhash64("text"))), "blank": ~F.col("text").rlike(VISIBLE)})
    first = F.min(F.struct(F.col("turn").isNotNull(), "turn"))["turn"].alias("turn")
    texts = rows.where("not blank").groupBy("c", "role", "head", "text").agg(first).select(
        "c", "turn", "role", "head", F.lit(0).cast("long").alias("n"), F.lit(False).alias("blank"), "text",
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"))
    counts = rows.groupBy("c", "turn", "role", "head", "blank").agg(F.count("*").alias("n"))
    key = ["c", "turn", "role", "head"]
    ordered = (texts.unionByName(counts, allowMissingColumns=True).repartitionByRange(*key)
               .sortWithinPartitions(*key, "n"))

    def examine(batches):
        number = TaskContext.get().partitionId() << 32
        for records, whole in _pieces(_rows(batches), 2 * piece_rows):
            facts, messages = _examined(records, whole)
            number += 1
            yield records[0][0], 0, number, pickle.dumps(facts)
            yield records[0][0], 1, number, pickle.dumps(messages)

    def assemble(batches):
        def row(key, total, edits, messages):
            return key, *(total[x] for x in COUNTS), "".join(edits), messages

        for key, records in groupby(_rows(batches, 20), lambda r: r[0]):
            facts, edits, messages, held = [], [], [], 0
            for _, part, _, data in records:
                if not part:
                    facts.append(pickle.loads(data))
                    continue
                if facts:
                    total, plan = _joined(facts)
                    plan, facts = iter(plan), None
                if held >= piece_rows:
                    yield row(key, total, edits, messages)
                    edits, messages, held = [], [], 0
                piece = pickle.loads(data)
                state, letters = next(plan)
                edits.append(letters)
                messages += _repaired(piece, state, letters)
                held += len(piece)
            yield row(key, total, edits, messages)

    spark_type = turns.schema[conversation].dataType.simpleString()
    kind = turns.select(conversation).limit(0).toArrow().schema.field(0).type
    pieces = pa.schema([("c", kind), ("part", pa.int64()), ("number", pa.int64()), ("data", pa.binary())])
    out = pa.schema([(conversation, kind), *((x, pa.int64()) for x in COUNTS), ("edits", pa.string()), ("messages", MESSAGES)])
    examined = ordered.mapInArrow(lambda b: _batches(examine(b), pieces), f"c {spark_type}, part long, number long, data binary")
    return examined.repartition("c").sortWithinPartitions("c", "part", "number").mapInArrow(
        lambda b: _batches(assemble(b), out), f"`{conversation}` {spark_type}, " + ", ".join(f"{x} long" for x in COUNTS)
        + ", edits string, messages array<struct<role string, text string>>")


def repair_digests(turns: DataFrame) -> DataFrame:
    """``conv_id``, the counts of :func:`repair`, ``audit`` and ``repaired_sha256`` for each conversation.

    The digest is of the repaired messages as ``role:text``, joined by new lines.
    """
    def digest(batches):
        for key, rows in groupby(_rows(batches, 20), lambda r: r[0]):
            sha, audit, between = hashlib.sha256(), [], ""
            for _, *total, edits, messages in rows:
                audit.append(edits)
                for m in messages:
                    sha.update(f"{between}{m['role']}:{m['text']}".encode())
                    between = "\n"
            yield key, *total, "".join(audit), sha.hexdigest()

    kind = turns.select("conv_id").limit(0).toArrow().schema.field(0).type
    out = pa.schema([("conv_id", kind), *((x, pa.int64()) for x in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return repair(turns).mapInArrow(lambda b: _batches(digest(b), out), f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, "
                               + ", ".join(f"{x} long" for x in COUNTS) + ", audit string, repaired_sha256 string")
