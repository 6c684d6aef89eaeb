"""Row-window features over long ordered series without one-task windows.

A window ``partitionBy(keys).orderBy(time)`` puts a whole series in one task,
and without keys it moves the whole table into a single partition. The
operators here split each series into blocks of consecutive rows instead:

1. *Positions.* Rows are numbered within small calendar buckets (a day of one
   series) and each bucket's offset comes from a small table of bucket counts,
   giving the exact 1-based position of every row in its series.
2. *Blocks.* ``block = (position - 1) div block_rows``. The last ``lookback``
   rows of each block are also copied into the next block, so a trailing frame
   of up to ``lookback`` preceding rows, or a lag of up to ``lookback`` rows,
   sees exactly the rows the global window would see. Windows run per
   ``(keys, block)`` and the copies are dropped afterwards.
3. *Forward fill* has no bounded look-back: the last present value before each
   block comes from a small per-segment table and is used where the block's
   own rows hold no present value yet.

The result equals the plain per-series window for every block size that is at
least the look-back, and no task ever holds more than ``block_rows +
lookback`` rows of a series however long or hot the series is.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.timeparse import day_start
from gridcast.operators.ordering import ensure_checkpoint_dir

POS = "_pos"
BLOCK = "_block"
COPY = "_copy"
SEG = "_seg"


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              bucket: Column, name: str = POS) -> DataFrame:
    """Exact 1-based row position within each series.

    ``bucket`` must be monotone in ``order`` (ordering by the bucket first
    gives the same order) and small enough for one task, e.g. a calendar day of
    one series; it is how the numbering is split across tasks.
    """
    keys = list(keys)
    b = "_bucket"
    with_bucket = df.withColumn(b, bucket)
    counts = with_bucket.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, b, F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*keys, b).orderBy(*order))
    numbered = with_bucket.withColumn("_local", local)
    return (numbered.join(offsets, on=[*keys, b])
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_offset", "_local", b))


class BlockedSeries:
    """Blocked layout of one or many ordered series for row-window features.

    >>> s = BlockedSeries(df, ["zone_id"], "start", lookback=167)
    >>> f = s.frame.select("*", F.avg("price").over(s.trailing(24)).alias("m24"))
    >>> result = s.finish(f)
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: str, lookback: int,
                 block_rows: int = 4096, bucket: Column | None = None,
                 materialize: bool = True):
        if lookback < 1 or block_rows < lookback:
            raise ValueError("need 1 <= lookback <= block_rows")
        if materialize:
            # The layout reads its input four times (bucket counts, numbering,
            # carry-in segments, blocks); a shuffle-derived input such as a
            # latest-revision feed is computed once and read back instead.
            ensure_checkpoint_dir(df.sparkSession)
            df = df.checkpoint(eager=True)
        self.keys = list(keys)
        self.order = order
        self.lookback = lookback
        self.block_rows = block_rows
        bucket = day_start(order) if bucket is None else bucket
        numbered = positions(df, self.keys, [order], bucket)
        pos0 = F.col(POS) - 1
        block = F.floor(pos0 / block_rows)
        in_tail = (pos0 % block_rows) >= (block_rows - lookback)
        # Segment 2b holds the head of block b and 2b + 1 its tail.
        self.numbered = numbered.withColumn(BLOCK, block).withColumn(
            SEG, 2 * F.col(BLOCK) + in_tail.cast("long"))
        targets = F.when(in_tail, F.array(F.col(BLOCK), F.col(BLOCK) + 1)) \
            .otherwise(F.array(F.col(BLOCK)))
        self.frame = (self.numbered
                      .withColumn("_home", F.col(BLOCK))
                      .withColumn(BLOCK, F.explode(targets))
                      .withColumn(COPY, F.col(BLOCK) != F.col("_home"))
                      .drop("_home"))
        self.window = Window.partitionBy(*self.keys, BLOCK).orderBy(POS)

    def trailing(self, rows: int):
        """Frame of the row and the ``rows - 1`` rows before it."""
        if rows - 1 > self.lookback:
            raise ValueError("frame longer than the look-back")
        return self.window.rowsBetween(-(rows - 1), 0)

    def carry_in(self, value: str) -> DataFrame:
        """Per (keys, block): last present ``value`` before the block's first row,
        copies included (NULL when there is none)."""
        seg_last = self.numbered.groupBy(*self.keys, SEG).agg(
            F.max_by(value, F.when(F.col(value).isNotNull(), F.col(POS))).alias("_last"))
        before = Window.partitionBy(*self.keys).orderBy(SEG).rowsBetween(
            Window.unboundedPreceding, -1)
        carry = seg_last.select(*self.keys, SEG, F.last("_last", ignorenulls=True)
                                .over(before).alias("_carry"))
        # A block's partition starts with the copied tail of the previous block
        # (segment 2b - 1), or with segment 0 for the first block.
        starts = carry.where((F.col(SEG) % 2 == 1) | (F.col(SEG) == 0))
        return starts.select(*self.keys, ((F.col(SEG) + 1) / 2).cast("long").alias(BLOCK),
                             "_carry")

    def forward_fill(self, frame: DataFrame, value: str, out: str) -> DataFrame:
        """Add ``out``: the last present ``value`` at or before each row."""
        carry = self.carry_in(value)
        inside = F.last(value, ignorenulls=True).over(
            self.window.rowsBetween(Window.unboundedPreceding, 0))
        return (frame.join(carry, on=[*self.keys, BLOCK], how="left")
                .withColumn(out, F.coalesce(inside, F.col("_carry")))
                .drop("_carry"))

    def finish(self, frame: DataFrame, keep_position: bool = False) -> DataFrame:
        """Drop the copied rows and the helper columns."""
        out = frame.where(~F.col(COPY)).drop(COPY, BLOCK, SEG)
        return out if keep_position else out.drop(POS)
