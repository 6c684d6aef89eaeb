"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Each distinct fingerprint carries its bit distances to a fixed set of reference
fingerprints. Two fingerprints that differ in ``b`` bits differ by at most ``b``
in every one of those distances, so a join discards most pairs by comparing small
numbers and verifies the survivors bit by bit. Pairs meet where they share two
blocks of bits, which pairs within the limit always do. Copies are one fingerprint
from the start, and links become groups without leaving the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import slices
from gridcast.llm.saved import saved
from gridcast.sources.tables import read_table

SEED = 42
REFERENCES = [int(x) for x in np.random.default_rng(64).integers(-2**63, 2**63 - 1, 16)]


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint: each bit is the majority over the shingles' hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends)[:max(len(words) - shingle, 0) + 1].tolist()
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], "<u8")
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[at:at + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of the whole text over ``shingle``-word shingles, as ``bigint``.

    A-Z count as lower case. Shorter texts are one shingle; NULL and texts without
    words have fingerprint 0.
    """
    @F.arrow_udf("bigint")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            yield pa.array((simhash(x.as_py(), shingle) for x in batch), pa.int64())
    return prints(text)


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs ``low, high`` of distinct fingerprints within ``max_bits`` bits.

    ``prints`` has one distinct ``fingerprint`` per row.
    """
    n = max_bits + 2
    borders = [64 * i // n for i in range(n + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(borders, borders[1:])]
    signed = lambda m: m - 2**64 if m >= 2**63 else m
    keys = F.array(*[F.struct(F.lit(k).alias("blocks"), F.col("fingerprint").bitwiseAND(
        F.lit(signed(masks[i] | masks[j]))).alias("bits")) for k, (i, j) in enumerate(combinations(range(n), 2))])
    table = prints.select(
        "fingerprint", F.explode(keys).alias("shared"),
        *[F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(r))).cast("tinyint").alias(f"to_{i}")
          for i, r in enumerate(REFERENCES)]).select("shared.*", "*").drop("shared")
    a, b = table.alias("a"), table.alias("b")
    near = [F.abs(F.col(f"a.to_{i}") - F.col(f"b.to_{i}")) <= max_bits for i in range(len(REFERENCES))]
    return (a.join(b, reduce(Column.__and__, [
        F.col("a.blocks") == F.col("b.blocks"), F.col("a.bits") == F.col("b.bits"),
        F.col("a.fingerprint") < F.col("b.fingerprint"), *near,
        F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits]))
        .select(F.col("a.fingerprint").alias("low"), F.col("b.fingerprint").alias("high")).distinct())


def smallest_reachable(pairs: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``low, high``: the smallest node it reaches.

    Every node's links move to its smallest neighbour, in turn for its larger and
    its smaller neighbours, until all links point at roots. Each step is checkpointed.
    """
    state = None
    edges = saved(pairs.select(F.col("high").alias("u"), F.col("low").alias("v")))
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        edges = saved(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def row_mark(key: str, text: str) -> Column:
    """A hash that tells apart rows of one key with different texts, and keyless rows."""
    return F.xxhash64(F.col(key), F.col(text))


def components(documents: DataFrame, key: str = "doc_id", text: str = "text",
               shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Near-duplicate groups: ``key, mark, fingerprint, root, component_id``, a row per document.

    ``component_id`` is the smallest key that links of at most ``max_bits`` bits
    reach, the document's own included; NULL keys count only where there is no
    other. ``root`` is the group's smallest fingerprint and ``mark`` its :func:`row_mark`.
    """
    rows = saved(documents.select(F.col(key).alias("key"), row_mark(key, text).alias("mark"),
                                  fingerprint(F.col(text), shingle).alias("fingerprint")))
    prints = rows.groupBy("fingerprint").agg(F.min("key").alias("first"))
    roots = smallest_reachable(links(prints.select("fingerprint"), max_bits))
    named = prints.join(roots, prints.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(named.drop("first").join(smallest, "root"), "fingerprint")


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: the smallest key's.

    Repeated rows count as copies. Rows with a NULL key stay only if their whole
    group has none.
    """
    groups = components(documents, key, text, shingle, max_bits)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("key").isNull(), "key", "mark")).alias("stays"))
    marks = first.select(F.col("stays.mark").alias("_kept_mark")).distinct()
    return (documents.withColumn("_row_mark", row_mark(key, text))
            .join(marks, F.col("_row_mark") == F.col("_kept_mark"), "left_semi")
            .dropDuplicates(["_row_mark", key]).drop("_row_mark"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: ``doc_id, fingerprint, component_id``.

    Fingerprints are over three-word shingles, as 16 hexadecimal digits, and link
    at two or fewer differing bits.
    """
    return components(read_table(spark, root, "documents")).select(
        F.col("key").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
