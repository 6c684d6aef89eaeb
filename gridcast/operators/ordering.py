"""Exact row numbering of a whole table, or within keys, without one-task windows.

``row_number()`` over a window puts each partition key in one task, and over
no key at all it moves the whole table into one partition. Here the table is
range-partitioned by a distributed sort instead, so a hot key is spread over
many tasks:

1. ``orderBy`` samples the sort keys and range-partitions the rows; each task
   sorts its own range.
2. Each row is tagged with its partition index and a per-partition running id;
   the tagged table is checkpointed so the layout stays fixed.
   Identical rows are told apart by a tiebreaker from the input layout, so
   even a run of copies is split over several ranges.
3. A table with one row per partition gives each partition's offset, so the
   global position is ``offset + index within the partition``.
4. Within keys, the position is the global position minus the key's first
   global position plus one; a key's first position and row count come from a
   partially aggregated ``groupBy``, and reach the rows without a shuffle of
   frequent keys.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.operators.joins import join_per_key


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; when none is set, one under the
    job output folder (see :func:`gridcast.plans.common.output_root`)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    from gridcast.plans.common import output_root
    target = output_root(spark) + "/checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def number_rows(df: DataFrame, order: Sequence[Column | str], keys: Sequence[str] = (),
                name: str = "position", count_name: str | None = None) -> DataFrame:
    """Add ``name``: 1-based position in ``order``, over the whole table or within
    each group of ``keys``; optionally ``count_name``: the group's row count."""
    keys = list(keys)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # A last tiebreaker taken from the input layout lets the range partitioner
    # split a run of identical rows (copies) across tasks; rows equal in every
    # sort column are interchangeable, so which of them comes first is free.
    order_cols = [F.col(k) for k in keys] + [F.col(o) if isinstance(o, str) else o
                                             for o in order] + [F.col("_tie")]
    tagged = (df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order_cols)
              .drop("_tie")
              .select("*", F.spark_partition_id().alias("_pid"),
                      F.monotonically_increasing_id().alias("_mid"))
              .checkpoint(eager=True))
    parts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                       F.min("_mid").alias("_first_mid"))
    # One row per partition of the sort, so this window is over a tiny table.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", "_first_mid",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        "_g", F.col("_off") + F.col("_mid") - F.col("_first_mid") + 1).drop(
        "_pid", "_mid", "_first_mid", "_off")
    if not keys:
        out = numbered.withColumnRenamed("_g", name)
        if count_name:
            total = parts.agg(F.sum("_n")).first()[0] or 0
            out = out.withColumn(count_name, F.lit(total).cast("long"))
        return out
    firsts = numbered.groupBy(*keys).agg(F.min("_g").alias("_g0"),
                                         F.count(F.lit(1)).alias("_cnt")).checkpoint()
    out = join_per_key(numbered, firsts, keys, "_cnt").withColumn(name, F.col("_g") - F.col("_g0") + 1)
    if count_name:
        out = out.withColumnRenamed("_cnt", count_name)
    else:
        out = out.drop("_cnt")
    return out.drop("_g", "_g0")


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      percentiles: Sequence[float]) -> DataFrame:
    """Exact percentiles of ``value`` per group with linear interpolation between
    the closest ranks (0-based position ``p * (n - 1)`` in ascending order).

    Values are ranked by a distributed sort, so no task holds a whole group or
    a map of its distinct values; only the one or two rows around each wanted
    position are aggregated. Groups without present values do not appear.
    Output: the keys and ``p0, p1, ...`` in the order of ``percentiles``.
    """
    keys = list(keys)
    present = df.select(*keys, value).where(F.col(value).isNotNull())
    ranked = number_rows(present, [F.col(value)], keys=keys, name="_r", count_name="_n")
    pos = [F.lit(p) * (F.col("_n") - 1) for p in percentiles]
    lo = [F.floor(x).cast("long") + 1 for x in pos]
    wanted = None
    for lo_i in lo:
        hit = (F.col("_r") == lo_i) | (F.col("_r") == lo_i + 1)
        wanted = hit if wanted is None else wanted | hit
    picked = ranked.where(wanted)
    aggs = []
    for i, (x, lo_i) in enumerate(zip(pos, lo)):
        aggs += [F.max(F.when(F.col("_r") == lo_i, F.col(value))).alias(f"_lo{i}"),
                 F.max(F.when(F.col("_r") == lo_i + 1, F.col(value))).alias(f"_hi{i}"),
                 F.max(x - F.floor(x)).alias(f"_f{i}")]
    g = picked.groupBy(*keys).agg(*aggs)
    out = []
    for i in range(len(percentiles)):
        lo_v, hi_v, f = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_f{i}")
        out.append(F.when((f == 0) | hi_v.isNull(), lo_v)
                   .otherwise(lo_v + f * (hi_v - lo_v)).alias(f"p{i}"))
    return g.select(*keys, *out)
