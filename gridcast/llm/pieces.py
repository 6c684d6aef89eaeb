"""SentencePiece BPE encoding and decoding, by merge rounds over flat symbol arrays.

A BPE piece model merges the best-scored adjacent pair until none is left. No
piece holds a space mark after another character, so merges never leave a
word. Each batch therefore encodes its distinct words only, and all of them at
once: every round finds the best pair of each word with one segmented minimum,
merges it from the left, and compacts the arrays, until no pair remains.

The model file is read once on the driver; its 32,000 or so pieces are a fixed
size and travel with the task.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import slices
from gridcast.sources.tables import read_table

SPACE = "▁"
# Piece types of the model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
# Distinct words kept with their ids between batches of a task.
MAX_CACHED_WORDS = 50_000
# Characters from which a word is merged on its own.
LONG_WORD = 1000


def _fields(data: bytes):
    """The (number, value) fields of one protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, data[at:at + size]
            at += size


class PieceModel:
    """The pieces of a BPE model file, with the tables that merging needs."""

    def __init__(self, data: bytes):
        self.pieces, self.scores, self.kinds = [], [], []
        trainer, normalizer = {}, {}
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                self.pieces.append(piece[1].decode())
                self.scores.append(struct.unpack("<f", piece.get(2, b"\0" * 4))[0])
                self.kinds.append(piece.get(3, NORMAL))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normalizer = dict(_fields(value))
        if trainer.get(3) != 2 or USER_DEFINED in self.kinds:
            raise ValueError("only BPE models without user-defined pieces are supported")
        if normalizer.get(2) or normalizer.get(4, 1) or not normalizer.get(5, 1):
            raise ValueError("only models that keep the text as it is are supported")
        self.prefix = SPACE if normalizer.get(3, 1) else ""
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(self.pieces)
                         if self.kinds[i] == BYTE}
        self.unknown = self.kinds.index(UNKNOWN)
        self.unknown_text = trainer.get(44, b" \xe2\x81\x87 ").decode()

    @classmethod
    def load(cls, path: str) -> PieceModel:
        with open(path, "rb") as f:
            return cls(f.read())

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("merges", "pairs", "surfaces")}

    @cached_property
    def merges(self) -> dict:
        """Symbol ids, pair table and the character pairs that occur inside pieces."""
        normal = {p: i for i, p in enumerate(self.pieces) if self.kinds[i] == NORMAL}
        symbols = dict(normal)
        for char in sorted({c for p in normal for c in p}):
            symbols.setdefault(char, len(self.pieces) + len(symbols))
        base = max(symbols.values()) + 2
        order = {s: r for r, s in enumerate(sorted({-self.scores[i] for i in normal.values()}))}
        rank = {i: order[-self.scores[i]] for i in normal.values()}
        keys, ranks, merged, inner, doubles = [], [], [], set(), {}
        # The best rank of the longer pieces that each piece is a part of.
        longer = np.full(base, len(rank))
        for piece, i in normal.items():
            inner.update(zip(piece, piece[1:]))
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is None or right is None:
                    continue
                keys.append(left * base + right)
                ranks.append(rank[i])
                merged.append(i)
                if left == right:
                    doubles[left] = i
                else:
                    longer[[left, right]] = np.minimum(longer[[left, right]], rank[i])
        # A fresh piece that pairs better than it was made could take a symbol from
        # a later copy of itself: such pieces merge one at a time. Doubling takes none.
        single = [i for i, r in rank.items()
                  if longer[i] <= r or i in doubles and longer[doubles[i]] <= r]
        at = np.argsort(np.array(keys))
        chars = sorted((ord(c), i) for c, i in symbols.items() if len(c) == 1)
        one_by_one = np.zeros(base, bool)
        one_by_one[single] = True
        return {
            "base": base, "keys": np.array(keys)[at], "ranks": np.array(ranks)[at],
            "merged": np.array(merged)[at], "single": one_by_one,
            "chars": np.array([c for c, _ in chars]), "ids": np.array([i for _, i in chars]),
            "inner": np.unique([ord(a) << 21 | ord(b) for a, b in inner]),
        }

    def _find(self, table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table, values), len(table) - 1)
        return at, table[at] == values

    @cached_property
    def pairs(self) -> dict[int, tuple[int, int]]:
        """Rank and merged symbol of each pair, for words too long for rounds."""
        m = self.merges
        return dict(zip(m["keys"].tolist(), zip(m["ranks"].tolist(), m["merged"].tolist())))

    def encode_long(self, word: str) -> bytes:
        """The ids of one long word: only the neighbours of a merge are looked at again.

        Rounds over the whole word would take time with the square of its length.
        """
        m, pairs = self.merges, self.pairs
        chars = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.int64)
        at, known = self._find(m["chars"], chars)
        # A last symbol that pairs with nothing ends the word.
        symbol = np.append(np.where(known, m["ids"][at], -1 - chars), -1).tolist()
        before, after = list(range(-1, len(symbol) - 1)), list(range(1, len(symbol) + 1))
        key = lambda a, b: a * m["base"] + b if a >= 0 and b >= 0 else -1
        waiting = [(pairs[k][0], i, k) for i, k in enumerate(map(key, symbol, symbol[1:])) if k in pairs]
        heapify(waiting)
        while waiting:
            _, i, k = heappop(waiting)
            gone = after[i]
            if symbol[i] is None or gone >= len(symbol) or key(symbol[i], symbol[gone]) != k:
                continue
            symbol[i], symbol[gone] = pairs[k][1], None
            after[i] = after[gone]
            if after[i] < len(symbol):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(symbol) and (k := key(symbol[left], symbol[right])) in pairs:
                    heappush(waiting, (pairs[k][0], left, k))
        left = np.array([s for s in symbol[:-1] if s is not None])
        return self._pack(left, np.zeros(len(left), np.int64), 1)[0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian int32 bytes."""
        long = [i for i, w in enumerate(words) if len(w) > LONG_WORD]
        if long:
            rest = [w for w in words if len(w) <= LONG_WORD]
            ids = self.encode_words(rest) if rest else []
            for i in long:
                ids.insert(i, self.encode_long(words[i]))
            return ids
        m = self.merges
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        at, known = self._find(m["chars"], chars)
        # Characters outside every piece are -1 - code point and merge with nothing.
        symbol = np.where(known, m["ids"][at], -1 - chars)
        # A segment ends where no piece holds the two characters side by side.
        start = np.ones(len(chars), bool)
        start[1:] = (word[1:] != word[:-1]) | ~self._find(
            m["inner"], chars[:-1] << 21 | chars[1:])[1]
        segment = np.cumsum(start) - 1
        place = np.arange(len(chars))
        out = np.empty(len(chars), np.int64)
        kept = np.zeros(len(chars), bool)
        while len(symbol):
            left, right = symbol[:-1], symbol[1:]
            key = np.where((segment[1:] == segment[:-1]) & (left >= 0) & (right >= 0),
                           left * m["base"] + right, -1)
            at, found = self._find(m["keys"], key)
            pair = np.where(found, m["ranks"][at], len(self.pieces))
            pair = np.append(pair, len(self.pieces))
            first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
            best = np.minimum.reduceat(pair, first)
            length = np.diff(np.append(first, len(symbol)))
            done = np.repeat(best == len(self.pieces), length)
            kept[place[done]] = True
            out[place[done]] = symbol[done]
            hit = (pair == np.repeat(best, length)) & ~done
            spot = np.flatnonzero(hit)
            if not len(spot):
                break
            new = m["merged"][at[spot]]
            lead = np.append(True, segment[spot[1:]] != segment[spot[:-1]])
            head, group = np.flatnonzero(lead), np.cumsum(lead) - 1
            alone = m["single"][new[head]] | (
                np.minimum.reduceat(new, head) != np.maximum.reduceat(new, head))
            # Of copies that overlap, as in a run of one letter, every second merges.
            run = np.maximum.accumulate(np.where(
                np.append(True, np.diff(spot) != 1), np.arange(len(spot)), 0))
            take = np.where(alone[group], lead, (np.arange(len(spot)) - run) % 2 == 0)
            symbol = symbol.copy()
            symbol[spot[take]] = new[take]
            stay = ~done
            stay[spot[take] + 1] = False
            symbol, segment, place = symbol[stay], segment[stay], place[stay]
        return self._pack(out[kept], word[kept], len(words))

    def _pack(self, symbol: np.ndarray, word: np.ndarray, words: int) -> list[bytes]:
        """Per-word bytes, after characters without a piece became their UTF-8 bytes."""
        lost = np.flatnonzero((symbol < 0) | (symbol >= len(self.pieces)))
        if len(lost):
            extra = {int(i): chr(c) for c, i in zip(self.merges["chars"], self.merges["ids"])
                     if i >= len(self.pieces)}
            parts = [[self.byte_ids.get(b, self.unknown) for b in
                      (chr(-1 - s) if s < 0 else extra[s]).encode()]
                     if self.byte_ids else [self.unknown] for s in symbol[lost].tolist()]
            times = np.ones(len(symbol), np.int64)
            times[lost] = [len(p) for p in parts]
            where = np.repeat(np.isin(np.arange(len(symbol)), lost), times)
            symbol, word = np.repeat(symbol, times), np.repeat(word, times)
            symbol[where] = [i for p in parts for i in p]
        data = symbol.astype("<i4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=words))).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str | None], cache: dict[str, bytes]) -> list[bytes]:
        """The ids of each whole text; ``cache`` holds words met before."""
        split = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        parts = [split(self.prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list({w for words in parts for w in words if w not in cache})
        cache.update(zip(new, self.encode_words(new) if new else []))
        out = [b"".join(map(cache.__getitem__, words)) for words in parts]
        if len(cache) > MAX_CACHED_WORDS:
            cache.clear()
        return out

    @cached_property
    def surfaces(self) -> list[bytes]:
        """What each id adds to a decoded text."""
        byte = {i: bytes([b]) for b, i in self.byte_ids.items()}
        return [byte[i] if i in byte else b"" if kind == CONTROL
                else self.unknown_text.encode() if kind == UNKNOWN
                else p.replace(SPACE, " ").encode()
                for i, (p, kind) in enumerate(zip(self.pieces, self.kinds))]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD each."""
        table = self.surfaces
        parts = list(map(table.__getitem__, ids))
        if self.prefix:
            first = next((i for i, p in enumerate(parts) if p), None)
            if first is not None and self.kinds[ids[first]] == NORMAL \
                    and parts[first].startswith(b" "):
                parts[first] = parts[first][1:]
        if b"" not in parts:
            try:
                return b"".join(parts).decode()
            except UnicodeDecodeError:
                pass
        # Only bytes that follow each other directly can form a character.
        runs = groupby(zip(ids, parts), lambda x: self.kinds[x[0]] == BYTE)
        return "".join(_lenient(b"".join(p for _, p in run)) for _, run in runs)


def _lenient(data: bytes) -> str:
    out, at = [], 0
    while at < len(data):
        try:
            out.append(data[at:].decode())
            break
        except UnicodeDecodeError as e:
            out += [data[at:at + e.start].decode(), "�"]
            at += e.start + 1
    return "".join(out)


def encode(text: Column, model: PieceModel) -> Column:
    """Ids of each whole text as ``array<int>``, the same as the sentencepiece library's.

    NULL and empty texts give an empty array. No begin or end ids are added.
    """
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache: dict[str, bytes] = {}
        for batch in slices(batches):
            encoded = model.encode(batch.to_pylist(), cache)
            ends = np.cumsum([0, *map(len, encoded)]) // 4
            yield pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()),
                pa.array(np.frombuffer(b"".join(encoded), "<i4"), pa.int32()))
    return ids(text)


def decode(ids: Column, model: PieceModel) -> Column:
    """The text of each id array, the same as the library's ``decode``; NULL gives ''."""
    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            yield pa.array((model.decode(x.values.to_pylist() if x.is_valid else [])
                            for x in batch), pa.string())
    return texts(ids)


def round_trip(text: Column, model: PieceModel) -> Column:
    """``struct<ids array<int>, decoded string>``: ids of each whole text, and the text they give again.

    The same as :func:`encode` and then :func:`decode`, but a task needs only one Python
    worker with one copy of the model.
    """
    @F.arrow_udf("ids array<int>, decoded string")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache: dict[str, bytes] = {}
        for batch in slices(batches, 200):
            encoded = model.encode(batch.to_pylist(), cache)
            ends = np.cumsum([0, *map(len, encoded)]) // 4
            ids = pa.array(np.frombuffer(b"".join(encoded), "<i4"), pa.int32())
            decoded = pa.array((model.decode(np.frombuffer(e, "<i4").tolist()) for e in encoded), pa.string())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids), decoded], ["ids", "decoded"])
    return pieces(text)


def piece_digests(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests.

    ``doc_id, n_tokens, ids_sha256, decoded_sha256``: the digests are of the ids,
    in decimal and joined by commas, and of the decoded text. A NULL text counts
    as empty; repeated documents each keep their row.
    """
    model = PieceModel.load(model_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = read_table(spark, root, "documents").select("doc_id", round_trip(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("found.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"))
