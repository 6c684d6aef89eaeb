"""Scoring texts by an n-gram model in compact Elias-Fano tries.

Every word, pair and triple of the training texts counts, however rare. The model is
split by a hash of each triple's first two words, so its parts grow in number with the
corpus and not in size. Blocks of texts send each part their distinct triples once, with
their counts. The part builds its trie from them, whose levels are files mapped into memory,
and answers with smoothed probabilities in one byte each. Those of pairs are completed in
the block, as only word counts over all parts tell how often their first word occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import text_bytes
from gridcast.llm.language import held_out
from gridcast.llm.saved import saved
from gridcast.sources.tables import read_table

PRIME = 0x9E3779B97F4A7C15
END = np.int64(1)
# Stands for the missing third word at the end of a text; after all hashes in order.
NO_WORD = np.int64(2**63 - 1)
DISCOUNT = 0.75
# Probabilities are kept as powers of two in eighths, so they are off by a factor of 2 ** (1 / 16) at most.
STEPS = 8
# Tokens that a task handles together, in a block of texts and on average in a part of the model.
BLOCK_TOKENS = 2_000_000


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))
                 for base in (PRIME, pow(PRIME, -1, 2**64)))


def tokens(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with an end token after each text, and the text of each token."""
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    solid = (data != 32) & ((data < 9) | (data > 13))
    before = np.append(False, solid[:-1])[:len(solid)]
    before[ends[:-1][ends[:-1] < len(data)]] = False
    start = np.flatnonzero(solid & ~before)
    after = np.append(solid[1:], False)[:len(solid)]
    after[ends[1:][np.diff(ends) > 0] - 1] = False
    stop = np.flatnonzero(solid & ~after) + 1
    power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    total = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)]))
    words = (total[stop] - total[start]) * inverse[start]
    words = (words ^ words >> np.uint64(32)) * np.uint64(PRIME)
    text = np.searchsorted(ends, start, "right") - 1
    count = np.bincount(text, minlength=len(ends) - 1)
    out = np.full(len(words) + len(count), END)
    out[np.arange(len(words)) + text] = words.view(np.int64)
    return out, np.repeat(np.arange(len(count)), count + 1)


def _quantised(chances: np.ndarray) -> np.ndarray:
    """Probabilities above 0 as one byte each, from 1 for certain to 255 for 2 ** -31.75 and less."""
    return np.minimum(np.rint(-STEPS * np.log2(chances)) + 1, 255).astype(np.uint8)


def _restored(codes: np.ndarray) -> np.ndarray:
    """The probabilities of codes; 0 stands for nothing seen."""
    return np.where(codes > 0, np.exp2((1.0 - codes) / STEPS), 0)


def _mapped(values: np.ndarray) -> np.ndarray:
    """The values in a nameless file mapped into memory, which ends with the array."""
    if not len(values):
        return values
    with TemporaryFile() as file:
        file.write(values.data)
        file.flush()
        return np.asarray(np.memmap(file, values.dtype, "r", shape=values.shape))


class EliasFano:
    """A non-decreasing sequence in about two bits a value beside its low bits."""

    def __init__(self, values: np.ndarray):
        self.low_bits = max(0, int(values[-1] // len(values)).bit_length() - 1)
        self.low = _mapped((values & (1 << self.low_bits) - 1).astype(np.min_scalar_type(1 << self.low_bits)))
        high = np.zeros(int((values[-1] >> self.low_bits) + len(values)) // 64 * 64 + 64, bool)
        high[(values >> self.low_bits) + np.arange(len(values))] = True
        self.high = _mapped(np.packbits(high, bitorder="little").view(np.uint64))
        self.ones = np.append(0, np.cumsum(np.bitwise_count(self.high))).astype(np.uint32)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """Values at the given places: the position of the i-th one gives the high bits."""
        word = np.searchsorted(self.ones, index, "right") - 1
        bits, left = self.high[word], index - self.ones[word].astype(np.int64)
        place = np.zeros(len(word), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            half = np.bitwise_count(bits >> place.astype(np.uint64) & np.uint64((1 << width) - 1)).astype(np.int64)
            right = left >= half
            place, left = place + width * right, left - half * right
        return (word * 64 + place - index) << self.low_bits | self.low[index].astype(np.int64)


def _successor(children: np.ndarray, low: np.ndarray, high: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """Place of each sought child in its own sorted range, or -1."""
    end = high
    while (open_ := low < high).any():
        middle = low + high >> 1
        less = open_ & (children[np.where(open_, middle, 0)] < sought)
        low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
    inside = low < end
    return np.where(inside & (children[np.where(inside, low, 0)] == sought) if len(children) else False, low, -1)


class NgramTrie:
    """Smoothed probabilities of third words below their first two, from equal-length arrays of occurrences.

    ``pairs`` and ``thirds`` are numbers, the latter below ``size``.
    """

    def __init__(self, pairs: np.ndarray, thirds: np.ndarray, times: np.ndarray, size: int):
        pairs, context = np.unique(pairs, return_inverse=True)
        keys, place = np.unique(context * size + thirds, return_inverse=True)
        above, times = keys // size, _sums(place, times, len(keys))
        totals, followers = _sums(above, times, len(pairs)), np.bincount(above, minlength=len(pairs))
        self.pairs, self.totals = _mapped(pairs), _mapped(totals)
        self.pointers = EliasFano(np.append(0, np.cumsum(followers)))
        self.weights = _mapped(_quantised(DISCOUNT * followers / totals))
        self.children = _mapped((keys % size).astype(np.min_scalar_type(size)))
        self.chances = _mapped(_quantised((times - DISCOUNT) / totals[above]))

    def find(self, pairs: np.ndarray, children: np.ndarray, thirds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of the pairs, codes of the weight that each leaves to shorter contexts, and codes of the triples' chances.

        Each pair has ``children`` of the triples. All is 0 for what was not seen.
        """
        if not len(self.pairs):
            return np.zeros_like(pairs), np.zeros_like(pairs), np.zeros_like(thirds)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        known = self.pairs[at] == pairs
        low = self.pointers[at]
        high = np.where(known, self.pointers[at + 1], low)
        place = _successor(self.children, np.repeat(low, children), np.repeat(high, children), thirds)
        return np.where(known, self.totals[at], 0), np.where(known, self.weights[at], 0), np.where(place >= 0, self.chances[place], 0)


def _sums(place: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Whole sums of the values at each place."""
    return np.bincount(place, values, size).astype(np.int64)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as the largest needs, compressed."""
    kind = np.dtype(np.int64) if values.min(initial=0) < 0 else np.min_scalar_type(int(values.max(initial=0)))
    data = values.astype(kind).tobytes()
    return kind.char.encode() + len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[1:9], "little")
    return np.frombuffer(pa.decompress(data[9:], size, "zstd", asbytes=True), data[:1].decode()).astype(np.int64)


def _joined(column: pa.ChunkedArray, unpack=_unpacked) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows in one array, and how many each row has."""
    arrays = [unpack(x) for x in column.to_pylist()]
    return np.concatenate([np.zeros(0, np.int64), *arrays]), np.array([len(x) for x in arrays], np.int64)


def _split(values: np.ndarray, sizes: np.ndarray, pack=_packed) -> list[bytes]:
    """Packed runs of the given sizes."""
    return [pack(x) for x in np.split(values, np.cumsum(sizes)[:-1])]


class WordCode:
    """Sorted arrays of word hashes, short where the words are common.

    Common words are sent as their places in a shared sorted table, other words as they are.
    """

    def __init__(self, common: np.ndarray):
        self.common = np.unique(common)

    @classmethod
    def of(cls, blocks: DataFrame, most: int = 1 << 18, sample: int = 4) -> WordCode:
        """A code for the ``most`` frequent words of ``sample`` blocks; which these are changes only the size of what is sent."""
        words, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for row in blocks.select("words", "tokens").limit(sample).collect():
            words.append(_unpacked(row.words))
            counts.append(np.bincount(_unpacked(row.tokens), minlength=len(words[-1])))
        words, place = np.unique(np.concatenate(words), return_inverse=True)
        counts = _sums(place, np.concatenate(counts), len(words))
        return cls(words[np.argsort(-counts, kind="stable")[:most]])

    def pack(self, words: np.ndarray) -> bytes:
        place = np.minimum(np.searchsorted(self.common, words), max(len(self.common) - 1, 0))
        known = self.common[place] == words if len(self.common) else np.zeros(len(words), bool)
        steps = _packed(np.diff(place[known], prepend=0))
        return len(steps).to_bytes(8, "little") + steps + _packed(words[~known])

    def unpack(self, data: bytes) -> np.ndarray:
        end = 8 + int.from_bytes(data[:8], "little")
        return np.sort(np.concatenate([self.common[np.cumsum(_unpacked(data[8:end]))], _unpacked(data[end:])]))


class Block:
    """Consecutive texts as numbers of their distinct words, and their distinct pairs and triples.

    Pairs and triples start at each word of a text; the last triple of a text has no third word.
    ``pair_order`` and ``triple_order`` sort them by the part of the model that has them.
    """

    def __init__(self, row: dict, parts: int):
        self.words, self.tokens, self.sizes, self.train = (_unpacked(row[x]) for x in ("words", "tokens", "sizes", "train"))
        self.counts = _sums(self.tokens, np.repeat(self.train, self.sizes), len(self.words))
        mixed = self.words.view(np.uint64)
        self.word_part = (mixed >> np.uint64(20)) % np.uint64(parts)
        self.word_order = np.argsort(self.word_part, kind="stable")
        self.inner = np.ones(len(self.tokens), bool)
        self.inner[np.cumsum(self.sizes) - 1] = False

    def find_triples(self, parts: int) -> None:
        size, at = len(self.words), np.flatnonzero(self.inner)
        third = np.where(self.inner[at + 1], np.append(self.tokens, 0)[at + 2], size) if len(at) else at
        pairs, self.pair = np.unique(self.tokens[at] * size + self.tokens[at + 1], return_inverse=True)
        triples, self.triple = np.unique(self.pair * (size + 1) + third, return_inverse=True)
        self.first, self.second = pairs // size, pairs % size
        self.above, self.third = triples // (size + 1), triples % (size + 1)
        self.times = _sums(self.triple, np.repeat(self.train, self.sizes)[at], len(triples))
        words = self.words.view(np.uint64)
        mixed = (words[self.first] * np.uint64(PRIME) ^ words[self.second]) * np.uint64(PRIME)
        self.part = ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
        self.pair_order = np.argsort(self.part, kind="stable")
        self.triple_order = np.argsort(self.part[self.above], kind="stable")

    def chances(self, count, followers, pair_count, weights, codes, word_chance) -> np.ndarray:
        """Interpolated probability of each token after up to two others of its text."""
        out = word_chance[self.tokens]
        at = np.flatnonzero(self.inner)
        total, shorter = count[self.first], word_chance[self.second]
        pairs = (np.maximum(pair_count - DISCOUNT, 0) + DISCOUNT * followers[self.first] * shorter) / np.maximum(total, 1)
        out[at + 1] = np.where(total > 0, pairs, shorter)[self.pair]
        long = self.inner[at + 1] if len(at) else np.zeros(0, bool)
        at, triple = at[long], self.triple[long]
        weight = weights[self.above[triple]]
        out[at + 2] = _restored(codes[triple]) + np.where(weight > 0, _restored(weight), 1) * out[at + 2]
        return out


def _blocks(texts: DataFrame, block_tokens: int) -> DataFrame:
    """``key, text, train, scored`` as rows of about ``block_tokens`` tokens each."""
    def pack(batches):
        held, size, number = [], 0, TaskContext.get().partitionId() << 32

        def block():
            words, index = np.unique(np.concatenate([h[2] for h in held]), return_inverse=True)
            keys = pa.concat_arrays([h[0] for h in held])
            train, scored = np.concatenate([h[1] for h in held], 1)
            return pa.record_batch(
                [pa.array([number]), pa.array([len(index)]), pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                 *[pa.array([_packed(x)], pa.binary()) for x in (words, index, np.concatenate([h[3] for h in held]), train, scored)]],
                ["block", "n", "keys", "words", "tokens", "sizes", "train", "scored"])

        for batch in batches:
            flags, done = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3)]).astype(np.int64), 0
            for piece in text_bytes(batch.column(1), 1_000_000):
                (hashes, text), n = tokens(*piece), len(piece[1]) - 1
                # Taken, not sliced: a slice would keep the whole batch in memory.
                held.append((batch.column(0).take(pa.array(np.arange(done, done + n))), flags[:, done:done + n], hashes,
                             np.bincount(text, minlength=n)))
                done, size = done + n, size + len(hashes)
                if size >= block_tokens:
                    yield block()
                    held, size, number = [], 0, number + 1
        if held:
            yield block()

    kind = texts.schema["key"].dataType.simpleString()
    return texts.select("key", "text", "train", "scored").mapInArrow(
        pack, f"block long, n long, keys array<{kind}>, words binary, tokens binary, sizes binary, train binary, scored binary")


def _triple_counts(blocks: DataFrame, parts: int, code: WordCode) -> DataFrame:
    """Each part's answers to each block: ``pairs, weights, triples`` in the block's order.

    Rows without a block hold, in the first two, words and how many distinct words follow them in the part.
    """
    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, parts)
                block.find_triples(parts)
                words, rows = np.append(block.words, NO_WORD), []
                pairs = np.split(block.pair_order, np.cumsum(np.bincount(block.part, minlength=parts))[:-1])
                triples = np.split(block.triple_order, np.cumsum(np.bincount(block.part[block.above], minlength=parts))[:-1])
                children = np.bincount(block.above, minlength=len(block.first))
                for part, (pair, triple) in enumerate(zip(pairs, triples)):
                    if len(pair):
                        used, number = np.unique(np.concatenate([block.first[pair], block.second[pair], block.third[triple]]), return_inverse=True)
                        first, second, third = np.split(number, [len(pair), 2 * len(pair)])
                        rows.append((part, row["block"], code.pack(words[used]),
                                     *map(_packed, (np.diff(first, prepend=0), second, children[pair], third, block.times[triple]))))
                if rows:
                    yield pa.record_batch([pa.array(x) for x in zip(*rows)], names)

    def answer(table):
        words, sizes = _joined(table.column("words"), code.unpack)
        # Pairs come in the order of their first words.
        first, pairs = _joined(table.column("first"), lambda data: np.cumsum(_unpacked(data)))
        (second, _), (children, _), (third, triples), (times, _) = (_joined(table.column(x)) for x in names[4:])
        words, number = np.unique(words, return_inverse=True)
        start = np.cumsum(sizes) - sizes
        first, second = (number[x + np.repeat(start, pairs)] for x in (first, second))
        third, pair = number[third + np.repeat(start, triples)], first * len(words) + second
        seen = times > 0
        trie = NgramTrie(np.repeat(pair, children)[seen], third[seen], times[seen], len(words))
        before, followers = np.unique(trie.pairs // max(len(words), 1), return_counts=True)
        found = [_split(x, n) for x, n in zip(trie.find(pair, children, third), (pairs, pairs, triples))]
        return pa.table([pa.array([*table.column("block").to_pylist(), None], pa.int64()), pa.array([table.column("part")[0].as_py()] * (len(pairs) + 1)),
                         *[pa.array([*x, _packed(y)], pa.binary()) for x, y in zip(found, (words[before], followers, followers[:0]))]],
                        ["block", "part", "pairs", "weights", "triples"])

    names = ["part", "block", "words", "first", "second", "children", "third", "times"]
    asked = blocks.mapInArrow(ask, "part long, block long, " + ", ".join(f"{x} binary" for x in names[2:]))
    return asked.groupBy("part").applyInArrow(answer, "block long, part long, pairs binary, weights binary, triples binary")


def _word_counts(blocks: DataFrame, triples: DataFrame, parts: int, code: WordCode) -> DataFrame:
    """Each part's answers to each block: ``counts, followers`` of its words, in the block's order.

    Rows without a block hold how many tokens, distinct words, and words seen once and twice the part has.
    """
    names = ["part", "block", "words", "counts", "followers"]
    schema = "part long, block long, words binary, counts binary, followers binary"

    def sent(block, words, counts, followers, part):
        order, sizes = np.argsort(part, kind="stable"), np.bincount(part.astype(np.int64), minlength=parts)
        columns = [_split(words[order], sizes, code.pack), *(_split(x[order], sizes) for x in (counts, followers))]
        rows = [(k, block, *x) for k, x in enumerate(zip(*columns)) if sizes[k]]
        return pa.record_batch([pa.array([r[i] for r in rows], pa.int64() if i < 2 else pa.binary()) for i in range(5)], names)

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, parts)
                yield sent(row["block"], block.words, block.counts, np.zeros_like(block.counts), block.word_part)

    def follow(batches):
        for batch in batches:
            for words, followers in zip(*(map(_unpacked, batch.column(i).to_pylist()) for i in (0, 1))):
                yield sent(None, words, np.zeros_like(words), followers, (words.view(np.uint64) >> np.uint64(20)) % np.uint64(parts))

    def answer(table):
        (words, sizes), (counts, _), (followers, _) = (_joined(table.column(x), f) for x, f in zip(names[2:], (code.unpack, _unpacked, _unpacked)))
        words, number = np.unique(words, return_inverse=True)
        counts, followers = (_sums(number, x, len(words)) for x in (counts, followers))
        totals = np.array([counts.sum(), (counts > 0).sum(), (counts == 1).sum(), (counts == 2).sum()])
        out = pa.table([table.column("block"), table.column("part"), *[pa.array(_split(x[number], sizes), pa.binary()) for x in (counts, followers)]],
                       ["block", "part", "counts", "followers"]).filter(table.column("block").is_valid())
        return pa.concat_tables([out, pa.table([pa.array([None], pa.int64()), table.column("part")[:1], pa.array([_packed(totals)], pa.binary()),
                                                pa.array([None], pa.binary())], out.column_names)])

    asked = blocks.mapInArrow(ask, schema).unionByName(
        triples.where("block is null").select("pairs", "weights").mapInArrow(follow, schema))
    return asked.groupBy("part").applyInArrow(answer, "block long, part long, counts binary, followers binary")


def _scores(texts: DataFrame, block_tokens: int) -> DataFrame:
    """Scores of the texts ``scored`` under a model of the texts to ``train`` on."""
    blocks = saved(_blocks(texts, block_tokens))
    parts = max(1, -(-(blocks.agg(F.sum("n")).first()[0] or 0) // block_tokens))
    code = WordCode.of(blocks)
    triples = saved(_triple_counts(blocks, parts, code))
    words = saved(_word_counts(blocks, triples, parts, code))
    total, distinct, once, twice = sum((_unpacked(r.counts) for r in words.where("block is null").select("counts").toLocalIterator()), np.zeros(4, np.int64)).tolist()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    rest = (discount * distinct / total if total else 1.0) / (distinct + 1)

    def score(left, right):
        out = []
        right = right.sort_by("part")
        of_words = right.filter(right.column("counts").is_valid())
        of_triples = right.filter(right.column("triples").is_valid())
        for row in left.to_pylist():
            block = Block(row, parts)
            block.find_triples(parts)

            def back(table, name, order):
                values = np.zeros(len(order), np.int64)
                values[order] = _joined(table.column(name))[0]
                return values

            count, followers = (back(of_words, x, block.word_order) for x in ("counts", "followers"))
            chance = block.chances(
                count, followers, *(back(of_triples, x, block.pair_order) for x in ("pairs", "weights")),
                back(of_triples, "triples", block.triple_order), np.maximum(count - discount, 0) / max(total, 1) + rest)
            text, n = np.repeat(np.arange(len(block.sizes)), block.sizes), len(block.sizes)
            base = np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))
            out.append(pa.table(
                [left.column("keys").combine_chunks().flatten(), block.sizes, _sums(text, count[block.tokens] > 0, n), np.full(n, total),
                 np.bincount(text, base[block.tokens], n), np.bincount(text, np.log10(chance), n)],
                ["key", "n_tokens", "n_known", "train_tokens", "base_score", "score"]).filter(pa.array(_unpacked(row["scored"]) > 0)))
        return pa.concat_tables(out)

    answers = triples.where("block is not null").unionByName(words.where("block is not null"), allowMissingColumns=True)
    kind = texts.schema["key"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"key {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_texts(documents: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``key, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    Tokens are words between ASCII white space, A-Z in lower case, and one end. Scores are
    log10 probabilities of the whole text: ``base_score`` under smoothed word counts,
    ``score`` under interpolated n-grams of up to three tokens, within 0.019 a token. NULL and empty texts are an
    end alone; repeated rows each keep theirs.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.lit(False).alias("train"), F.lit(True).alias("scored"))
    return _scores(rows.unionByName(training.select(
        F.lit(None).cast(documents.schema[key].dataType).alias("key"), F.col(text).alias("text"), F.lit(True).alias("train"),
        F.lit(False).alias("scored"))), block_tokens).withColumnRenamed("key", key)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of them.

    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    """
    documents = read_table(spark, root, "documents").select(
        F.col("doc_id").alias("key"), "text", (~held_out(F.col("doc_id"), 10)).alias("train"), F.lit(True).alias("scored"))
    return _scores(documents, BLOCK_TOKENS).select(
        F.col("key").alias("doc_id"), held_out(F.col("key"), 10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
