"""Benchmark passages in documents, by a prefix-filtered set join.

A window of consecutive benchmark words occurs in a document only if its rarest
word does. So each window enters the join with that one word, chosen by counts
over all documents, and meets only the few document positions that hold it. The
word's place in the window then fixes where the rest must lie; positions and
lengths rule out what cannot fit, and the words themselves are compared. All of
it is DataFrame operations: documents are read, split and matched in one pass,
without a shuffle of their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.saved import saved
from gridcast.sources.tables import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Windows or words that one broadcast may hold; larger benchmarks go in several parts.
MAX_BROADCAST_ROWS = 200_000


def words(text: Column) -> Column:
    """Lower-cased words of the text: runs of a-z, digits and characters beyond ASCII.

    Only A-Z change case. NULL has no words.
    """
    text = F.coalesce(text, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # For ASCII text the built-in lower() gives the same and is much faster.
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _item_windows(benchmark: DataFrame, documents: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """Benchmark windows, grouped by the place in the item of their rarest word.

    ``word`` is that word, ``before`` the words ahead of it from the first window on,
    ``spread`` how many further windows follow, ``size`` their length, ``expected``
    the words of all of them, and ``core`` the words that they share.
    """
    items = benchmark.select(F.col(item).alias("item"), words(F.col(text)).alias("w")).where(F.size("w") > 0).distinct()
    vocabulary = items.select(F.explode("w").alias("word")).distinct()
    each = documents.select(F.explode("words").alias("word"))
    if vocabulary.count() <= MAX_BROADCAST_ROWS:
        counts = each.join(F.broadcast(vocabulary), "word").groupBy("word").count()
    else:
        counts = each.groupBy("word").count().join(vocabulary, "word")
    ranked = (items.select("item", "w", F.posexplode("w").alias("at", "word")).join(counts, "word", "left")
              .groupBy("item", "w").agg(F.sort_array(F.collect_list(
                  F.struct("at", F.coalesce("count", F.lit(0)).alias("n"), "word"))).alias("rank")))
    size = F.least(F.size("w"), F.lit(window))
    starts = ranked.select("item", "w", "rank", size.alias("size"),
                           F.explode(F.sequence(F.lit(0), F.size("w") - size)).alias("start"))
    rarest = F.array_min(F.transform(F.slice("rank", F.col("start") + 1, F.col("size")),
                                     lambda x: F.struct(x["n"].alias("n"), x["word"].alias("word"), x["at"].alias("at"))))
    return (starts.withColumn("rarest", rarest).groupBy("item", "w", "size", "rarest.word", "rarest.at")
            .agg(F.min("start").alias("first"), F.max("start").alias("last"))
            .select("item", "word", "size", (F.col("at") - F.col("first")).alias("before"),
                    (F.col("last") - F.col("first")).alias("spread"),
                    F.slice("w", F.col("first") + 1, F.col("last") - F.col("first") + F.col("size")).alias("expected"),
                    F.slice("w", F.col("last") + 1, F.col("first") - F.col("last") + F.col("size")).alias("core")))


def _matches(documents: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """Stretches of document words, ``start`` to ``end``, that occur in a benchmark item.

    Candidates that the full comparison rejects have NULL as their stretch and item.
    """
    edge = F.array_repeat(F.lit(""), window - 1)
    padded = documents.select("key", "mark", F.concat(edge, "words", edge).alias("p"))
    at = padded.select("key", "mark", "p", F.posexplode("p").alias("pos", "doc_word"))
    origin = F.col("pos") - F.col("before") + 1
    near = at.join(F.broadcast(windows), (F.col("doc_word") == F.col("word")) & (
        F.slice("p", origin + F.col("spread"), F.size("core")) == F.col("core"))).select(
        "key", "mark", "item", "size", "expected", (origin - window).alias("origin"),
        F.slice("p", origin, F.size("expected")).alias("seen"))
    # All windows here hold the rarest word, so those that match form one stretch.
    # Lambdas end generated code, so they must stay above the join: as a filter they
    # would sink into it, and every word would carry a copy of its document along.
    full = F.filter(F.sequence(F.lit(0), F.size("seen") - F.col("size")), lambda k: F.slice(
        "seen", k + 1, F.col("size")) == F.slice("expected", k + 1, F.col("size")))
    stretch = F.struct((F.col("origin") + F.array_min("full")).alias("start"),
                       (F.col("origin") + F.array_max("full") + F.col("size")).alias("end"))
    return near.withColumn("full", full).select(
        "key", "mark", F.when(F.size("full") > 0, stretch).alias("stretch"),
        F.when(F.size("full") > 0, F.col("item").cast("string")).alias("item"))


def contamination(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = 13) -> DataFrame:
    """Benchmark words in each document: ``key, mark, n_words, n_hit, items``, a row each.

    A word is hit if it lies in an occurrence of ``window`` consecutive words of an
    item, or of the whole item if that is shorter. ``items`` are the ids of those
    items, sorted as strings. Items without words match nothing; items without an
    id hit words but are not listed. ``mark`` tells apart rows of one key.
    """
    split = documents.select(F.col(key).alias("key"), F.xxhash64(F.col(key), F.col(text)).alias("mark"),
                             words(F.col(text)).alias("words"))
    windows = saved(_item_windows(benchmark, split, item, item_text, window))
    parts = -(-windows.count() // MAX_BROADCAST_ROWS)
    found = None
    for part in range(max(parts, 1)):
        some = windows if parts <= 1 else windows.where(F.pmod(F.hash("word"), F.lit(parts)) == part)
        more = _matches(split, some, window)
        found = more if found is None else found.unionByName(more)
    # Overlapping stretches count each word once: walk them in order of their start.
    covered = F.aggregate(
        F.array_sort("stretches"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, s: F.struct((done["n"] + F.greatest(s["end"] - F.greatest(s["start"], done["end"]), F.lit(0))).alias("n"),
                                 F.greatest(done["end"], s["end"]).alias("end")))["n"]
    hits = (found.groupBy("key", "mark").agg(F.collect_set("stretch").alias("stretches"), F.collect_set("item").alias("items"))
            .select(F.col("key").alias("hit_key"), F.col("mark").alias("hit_mark"),
                    covered.cast("long").alias("hit"), F.array_sort("items").alias("hit_items")))
    return (split.select("key", "mark", F.size("words").cast("long").alias("n_words"))
            .join(hits, (F.col("mark") == F.col("hit_mark")) & F.col("key").eqNullSafe(F.col("hit_key")), "left")
            .select("key", "mark", "n_words", F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("hit_items", F.array().cast("array<string>")).alias("items")))


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """Whether benchmark passages make up at least a twentieth of a document."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text", window: int = 13) -> DataFrame:
    """The documents, all columns kept, without those that :func:`is_contaminated` names."""
    bad = (contamination(documents, benchmark, key, text, item, item_text, window)
           .where(is_contaminated(F.col("n_words"), F.col("n_hit"))).select(F.col("key").alias("_key"), F.col("mark").alias("_mark")))
    return documents.join(bad, (F.xxhash64(documents[key], documents[text]) == F.col("_mark"))
                          & documents[key].eqNullSafe(F.col("_key")), "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark contamination of every document.

    ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``; the digest is of
    the item ids, sorted as strings and joined by commas.
    """
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        F.col("key").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))
