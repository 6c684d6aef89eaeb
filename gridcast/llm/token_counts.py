"""Token counts under a unigram model, with one trie for all words of a batch.

The best split of a word into pieces maximises the sum of their log-probabilities.
The best score of a prefix is the same in every word that starts with it, so the
distinct words of a batch form a trie, walked one character deeper at a time:
each node's forward score is computed once, from its ancestors, and each word's
token count is read where it ends. Where only a few long words go on, each is
finished by itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import slices
from gridcast.llm.pieces import NORMAL, SPACE, PieceModel
from gridcast.sources.tables import read_table

BASE = np.uint64(0x9E3779B97F4A7C15)
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
MAX_CACHED_WORDS = 200_000
# So few words are quicker to finish one by one than a level at a time.
FEW_WORDS = 16


def rank_probabilities(model: PieceModel) -> dict[str, float]:
    """Log-probabilities of a vocabulary that is ordered by frequency: p ~ 1 / (rank + 3)."""
    pieces = [p for _, p in sorted((-model.scores[i], p) for i, p in enumerate(model.pieces) if model.kinds[i] == NORMAL)]
    weights = 1 / (np.arange(len(pieces)) + 3.0)
    return dict(zip(pieces, np.log(weights / weights.sum()).tolist()))


class UnigramCounter:
    """Counts the pieces in the best split of words."""

    def __init__(self, log_probabilities: dict[str, float]):
        self.table = log_probabilities
        self.longest = max(map(len, log_probabilities), default=1)
        hashes = [self._hash(p) for p in log_probabilities]
        order = np.argsort(np.array(hashes, np.uint64))
        self.keys = np.array(hashes, np.uint64)[order]
        self.scores = np.array(list(log_probabilities.values()))[order]
        # A character outside the vocabulary is one token, worse than any piece.
        self.unknown = min(log_probabilities.values(), default=0.0) - 10
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.keys >> np.uint64(42)] = True

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for char in piece:
            value = (value * int(BASE) + ord(char) + 1) % 2**64
        return value

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens in the best split of each of the distinct ``words``; of equal scores, the fewest."""
        words, back = np.unique(np.array(words, object), return_inverse=True)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
        ring = self.longest + 1
        # Of the last levels: hash, best score and its tokens at each word's prefix.
        hashes, scores = np.zeros((ring, len(words)), np.uint64), np.zeros((ring, len(words)))
        tokens, out = np.zeros((ring, len(words)), np.int64), np.zeros(len(words), np.int64)
        powers = np.cumprod(np.append(np.uint64(1), np.full(self.longest, BASE)))
        active, node = np.flatnonzero(sizes > 0), np.zeros(len(words), np.int64)
        depth = 0
        while len(active) > FEW_WORDS:
            depth += 1
            char = chars[starts[active] + depth - 1]
            fresh = np.append(True, (node[active][1:] != node[active][:-1]) | (char[1:] != char[:-1]))
            child = np.cumsum(fresh) - 1
            first = active[fresh]
            now = hashes[(depth - 1) % ring, first] * BASE + char[fresh] + np.uint64(1)
            best = scores[(depth - 1) % ring, first] + self.unknown
            fewest = tokens[(depth - 1) % ring, first] + 1
            for length in range(1, min(self.longest, depth) + 1):
                level = (depth - length) % ring
                piece = now - hashes[level, first] * powers[length]
                hit = np.flatnonzero(self.maybe[piece >> np.uint64(42)])
                at = np.minimum(np.searchsorted(self.keys, piece[hit]), len(self.keys) - 1)
                real = self.keys[at] == piece[hit]
                hit, at = hit[real], at[real]
                score, count = scores[level, first[hit]] + self.scores[at], tokens[level, first[hit]] + 1
                better = (score > best[hit]) | (score == best[hit]) & (count < fewest[hit])
                best[hit[better]], fewest[hit[better]] = score[better], count[better]
            row = depth % ring
            hashes[row, active], scores[row, active], tokens[row, active] = now[child], best[child], fewest[child]
            node[active] = child
            ends = sizes[active] == depth
            out[active[ends]] = fewest[child[ends]]
            active = active[~ends]
        for i in active:
            out[i] = self._finish(words[i], depth, scores[:, i].tolist(), tokens[:, i].tolist())
        return out[back]

    def _finish(self, word: str, depth: int, scores: list[float], tokens: list[int]) -> int:
        """Tokens of one word, from the last levels at its prefix of ``depth`` characters."""
        ring, table = len(scores), self.table
        for end in range(depth + 1, len(word) + 1):
            best, fewest = scores[(end - 1) % ring] + self.unknown, tokens[(end - 1) % ring] + 1
            for start in range(end - 1, max(end - ring, -1), -1):
                score = table.get(word[start:end])
                if score is not None:
                    score += scores[start % ring]
                    if score > best or score == best and tokens[start % ring] + 1 < fewest:
                        best, fewest = score, tokens[start % ring] + 1
            scores[end % ring], tokens[end % ring] = best, fewest
        return tokens[len(word) % ring]

    def count_texts(self, texts: list[str | None], cache: dict[str, int]) -> list[tuple[int, int]]:
        """Words and tokens of each whole text; ``cache`` holds words met before."""
        parts = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list({w for words in parts for w in words if w not in cache})
        cache.update(zip(new, self.count(new).tolist() if new else []))
        out = [(len(words), sum(map(cache.__getitem__, words))) for words in parts]
        if len(cache) > MAX_CACHED_WORDS:
            cache.clear()
        return out


def token_counts(text: Column, counter: UnigramCounter) -> Column:
    """``struct<n_words, n_tokens>`` of each whole text; zeros for NULL and empty texts."""
    @F.arrow_udf("n_words long, n_tokens long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache: dict[str, int] = {}
        for batch in slices(batches):
            found = counter.count_texts(batch.to_pylist(), cache)
            yield pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["n_words", "n_tokens"])
    return counts(text)


def document_token_counts(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every document, to plan training budgets by.

    Pieces are those of a SentencePiece model, with probabilities by their rank.
    """
    model = PieceModel.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counter = UnigramCounter(rank_probabilities(model))
    return read_table(spark, root, "documents").withColumn("counted", token_counts(F.col("text"), counter)).select(
        "doc_id", "counted.n_words", "counted.n_tokens")
