"""Personal data in texts: exact patterns, and a semi-Markov random field that adds to them.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
They miss what their greedy reading glues together, such as a card number
followed by another number. The random field scores whole candidate spans by
features of the span (its shape, digit count, checksum and neighbours) and
chooses boundaries and kinds jointly; what it finds beside the pattern matches
is added. It learns in numpy from a bounded sample of texts: from pattern matches, and
from values that are named as a token, key or password, which teach it a fifth kind, secrets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import slices
from gridcast.sources.tables import read_table

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
# Words with a digit or an at sign that follow each other, and what they consist of.
ISLAND = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+")
# Long strings of letters and digits are one token.
TOKEN = re.compile(r"[^\W_]{16,}|[0-9]+|[^\W\d_]+|.", re.DOTALL)
NAMED = r"(?:token|secret|passw(?:or)?d|key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?"
NAME_BEFORE = re.compile(NAMED + "$", re.IGNORECASE)
SECRET = re.compile(NAMED + r"((?=[^\s0-9]*[0-9])[A-Za-z0-9_+/-]{15,63}[A-Za-z0-9])", re.IGNORECASE)
# A candidate span has at most this many tokens and characters.
MOST_TOKENS, MOST_CHARS = 13, 64

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a digit string passes the checksum of payment cards."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            end = match.end()
            yield "email", start, end
        at = text.find("@", max(end, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns, by kind and start; kinds may overlap each other."""
    found = list(_emails(text)) if "@" in text else []
    if not DIGIT.search(text):
        return found
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text)
                  if 8 <= len(DIGIT.findall(m[0])) <= 15]
    return found


def _class(char: str) -> str:
    return "0" if char.isdigit() else "a" if char.isalpha() else char


def span_features(text: str, start: int, end: int) -> list[str]:
    """Features of the whole span and its two neighbouring characters."""
    span = text[start:end]
    digits = "".join(DIGIT.findall(span))
    shape = re.sub(r"a+", "a", re.sub(r"0+", "0", "".join(map(_class, span))))
    mixed = max(map(len, re.findall("[0a]+", shape))) > 4
    octets = shape == "0.0.0.0" and all(len(p) <= 3 and int(p) <= 255 for p in span.split("."))
    checked = 16 <= len(digits) <= 19 and not re.search(r"[^0-9 -]", span) and luhn(digits)
    plus = "+" * (span[0] == "+")
    return ["span", "shape mixed" if mixed else f"shape {shape}",
            f"named {NAME_BEFORE.search(text, max(start - 20, 0), start) is not None}", f"digits {plus}{min(len(digits), 20)}", f"checksum {checked}",
            f"octets {octets}", f"address {'@' in span[1:-1] and '.' in span[span.find('@'):]}",
            f"before {_class(text[max(start - 1, 0):start].strip())}", f"after {_class(text[end:end + 1].strip())}"]


def candidates(text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int]]]:
    """Token borders of an island, and its candidate spans as pairs of border numbers."""
    tokens = [m.span() for m in TOKEN.finditer(text, start, end)]
    borders = [a for a, _ in tokens] + [end]
    solid = [text[a].isalnum() for a, _ in tokens]
    telling = [text[a] == "@" or DIGIT.search(text, a, b) is not None for a, b in tokens]
    pairs = []
    for i, (a, _) in enumerate(tokens):
        if solid[i] or text[a] == "+":
            told = False
            for j in range(i, min(i + MOST_TOKENS, len(tokens))):
                told |= telling[j]
                if tokens[j][1] - a > MOST_CHARS:
                    break
                if told and solid[j] and tokens[j][1] - a >= 7:
                    pairs.append((i, j + 1))
    return borders, pairs


class SpanField:
    """Semi-Markov conditional random field over the tokens of an island."""

    def __init__(self):
        self.index: dict[str, int] = {}
        self.weights = np.zeros((1, len(KINDS)))

    def _scores(self, text: str, borders, pairs) -> tuple[np.ndarray, np.ndarray]:
        rows = np.array([[self.index.get(f, 0) for f in span_features(text, borders[i], borders[j])]
                         for i, j in pairs])
        return rows, self.weights[rows].sum(1)

    def fit(self, islands: list[tuple[str, int, int, list[Span]]], epochs: int = 6, rate: float = 0.3) -> None:
        """Maximise the likelihood of the known spans by stochastic gradient steps.

        Each island is a text, where in it the island starts and ends, and its spans.
        """
        prepared = []
        for text, start, end, known in islands:
            borders, pairs = candidates(text, start, end)
            names = [span_features(text, borders[i], borders[j]) for i, j in pairs]
            if names:
                truth = {(a, b): KINDS.index(kind) for kind, a, b in known}
                rows = np.array([[self.index.setdefault(f, len(self.index) + 1) for f in x] for x in names])
                seen = [(k, truth[borders[i], borders[j]]) for k, (i, j) in enumerate(pairs)
                        if (borders[i], borders[j]) in truth]
                prepared.append((len(borders) - 1, pairs, rows, seen))
        self.weights = np.zeros((len(self.index) + 1, len(KINDS)))
        self.weights[self.index.get("span", 0)] = -2
        squares = np.full_like(self.weights, 1e-6)
        order = np.random.default_rng(3)
        for _ in range(epochs):
            for at in order.permutation(len(prepared)):
                n, pairs, rows, seen = prepared[at]
                potential = np.exp(np.clip(self.weights[rows].sum(1), -30, 30))
                mass = potential.sum(1).tolist()
                ahead, behind = [1.0] + [0.0] * n, [0.0] * n + [1.0]
                ends: list[list[int]] = [[] for _ in range(n + 1)]
                starts: list[list[int]] = [[] for _ in range(n + 1)]
                for k, (i, j) in enumerate(pairs):
                    ends[j].append(k)
                    starts[i].append(k)
                for j in range(1, n + 1):
                    ahead[j] = ahead[j - 1] + sum(ahead[pairs[k][0]] * mass[k] for k in ends[j])
                for i in range(n - 1, -1, -1):
                    behind[i] = behind[i + 1] + sum(behind[pairs[k][1]] * mass[k] for k in starts[i])
                outside = np.array([ahead[i] * behind[j] / ahead[n] for i, j in pairs])
                error = -potential * outside[:, None]
                for k, kind in seen:
                    error[k, kind] += 1
                slope = np.zeros_like(self.weights)
                np.add.at(slope, rows, np.broadcast_to(error[:, None], (*rows.shape, len(KINDS))))
                squares += slope * slope
                self.weights += rate * slope / np.sqrt(squares)
        self.weights[0] = 0

    def spans(self, text: str) -> list[Span]:
        """The most likely spans of the whole text; words without digit or @ hold none."""
        found: list[Span] = []
        for island in ISLAND.finditer(text):
            if island.end() - island.start() < 7:
                continue
            borders, pairs = candidates(text, *island.span())
            if not pairs:
                continue
            _, scores = self._scores(text, borders, pairs)
            kinds, scores = scores.argmax(1), scores.max(1).tolist()
            best, last = [0.0] + [-math.inf] * (len(borders) - 1), [-1] * len(borders)
            by_end: dict[int, list[int]] = {}
            for k, (_, j) in enumerate(pairs):
                if scores[k] > 0:
                    by_end.setdefault(j, []).append(k)
            for j in range(1, len(borders)):
                best[j] = best[j - 1]
                for k in by_end.get(j, ()):
                    if best[pairs[k][0]] + scores[k] > best[j]:
                        best[j], last[j] = best[pairs[k][0]] + scores[k], k
            j = len(borders) - 1
            while j > 0:
                if last[j] < 0:
                    j -= 1
                    continue
                i = pairs[last[j]][0]
                found.append((KINDS[kinds[last[j]]], borders[i], borders[j]))
                j = i
        return found

    def all_spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Pattern matches, and these with the field's further spans, by kind and start."""
        base = pattern_spans(text)
        more = [s for s in self.spans(text) if all(s[2] <= a or b <= s[1] for _, a, b in base)]
        return base, sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1]))


def train(texts: DataFrame, text: str = "text", sample: int = 3000, chars: int = 20_000, longest: int = 300) -> SpanField:
    """Fit the field on known spans in at most ``sample`` texts with a digit or @.

    Texts are drawn by a hash, and read up to ``chars`` characters each: this bounds
    what reaches the driver. Strings of over ``longest`` characters teach nothing, and
    of the others the first ``2 * sample`` do. Finding spans afterwards reads whole texts.
    """
    rows = texts.select(F.col(text).alias("t")).where(F.col("t").rlike("[0-9@]"))
    # The hashes alone settle the draw, so that tasks send no texts that are not drawn.
    hashed = rows.select(F.xxhash64("t").alias("h"), F.substring("t", 1, chars).alias("t"))
    last = hashed.select("h").distinct().orderBy("h").limit(sample).agg(F.max("h")).first()[0]
    drawn = hashed.where(F.col("h") <= F.lit(last).cast("long")).dropDuplicates(["h"]).orderBy("h")
    islands = []
    for (t,) in drawn.select("t").collect():
        known = pattern_spans(t) + [("secret", *m.span(1)) for m in SECRET.finditer(t)]
        for m in ISLAND.finditer(t):
            a, b = m.span()
            if b - a <= longest:
                first = max(a - 20, 0)
                islands.append((t[first:b + 1], a - first, b - first,
                                [(k, s - first, e - first) for k, s, e in known if a <= s and e <= b]))
    field = SpanField()
    field.fit(islands[:2 * sample])
    return field


def find(text: Column, field: SpanField) -> Column:
    """``struct<base, spans>``: arrays of ``struct<kind, start, end>``, ends exclusive.

    Offsets count code points of the whole text. NULL and empty texts have no spans.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    ddl = "array<struct<kind: string, start: int, end: int>>"

    @F.arrow_udf(f"base {ddl}, spans {ddl}")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ("kind", "start", "end")
        for batch in slices(batches):
            found = [field.all_spans(x.as_py() or "") for x in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([[dict(zip(names, s)) for s in f[side]] for f in found], spans) for side in (0, 1)],
                ["base", "spans"])
    return search(text)


def mask(text: Column, field: SpanField) -> Column:
    """The text with every span replaced by its kind in angle brackets; NULL stays NULL."""
    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            yield pa.array((masked_text(x.as_py(), field) for x in batch), pa.string())
    return masked(text)


def masked_text(text: str | None, field: SpanField) -> str | None:
    if not text:
        return text
    out, end = [], 0
    for kind, a, b in sorted(field.all_spans(text)[1], key=lambda s: (s[1], -s[2])):
        if a >= end:
            out += [text[end:a], f"<{kind}>"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, one row each.

    ``doc_id, n_email, n_ip, n_card, n_phone`` count pattern matches, ``base_sha256``
    is the digest of their list, and ``spans`` lists these and the field's additions
    as ``kind:start:end``, comma-joined.
    """
    documents = read_table(spark, root, "documents")
    field = train(documents)
    listed = lambda c: F.array_join(F.transform(
        c, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter("f.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = documents.select("doc_id", find(F.col("text"), field).alias("f"))
    return found.select(
        "doc_id",
        *map(number, PATTERN_KINDS),
        F.sha2(listed(F.col("f.base")), 256).alias("base_sha256"), listed(F.col("f.spans")).alias("spans"))
