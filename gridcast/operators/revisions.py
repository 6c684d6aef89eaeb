"""Revisions and repeats of published feeds.

A feed row is identified by its key columns plus the ``start_date`` label. The
platform republishes an interval with other values and a later
``published_at``; the *current* row of an identity is the one published last.
Rows with the same identity and ``published_at`` are alike, so any one serves.

Keeping the latest revision is a hash aggregation with one ``max_by`` per
column rather than a window sort: the buffers are fixed-width, partial
aggregation collapses repeats before the shuffle, and a key that holds many
copies costs one buffer, not one sort run.
"""

from __future__ import annotations

from typing import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numbers import nan_to_null
from gridcast.functions.timeparse import parse_interval_time
from gridcast.sources.tables import FEEDS, FeedSpec


def current_rows(df: DataFrame, keys: Sequence[str], measures: Iterable[str],
                 carried: Iterable[str] = (), *, start_text: str = "start_date",
                 published: str = "published_at", parse=parse_interval_time,
                 with_end: bool = False, with_published: bool = False,
                 with_versions: bool = False, keep_label: bool = False,
                 by_label: bool = True,
                 keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Latest revision per identity, with ``start`` parsed and NaN as NULL.

    Rows whose start does not parse are dropped. The result has the key
    columns, ``start``, the measures and carried columns of the latest
    publication, and optionally the parsed ``end_date``, the kept
    ``published_at``, and ``versions`` (distinct publications seen).

    ``keep`` filters the dated rows before revisions are compared and shuffled,
    for example to what was published before some moment.
    """
    keys = list(keys)
    measures = list(measures)
    carried = list(carried)
    dated = df.select(*keys, start_text, parse(start_text).alias("start"),
                      *([parse("end_date").alias("end_date")] if with_end else []),
                      *measures, *carried, published).where(F.col("start").isNotNull())
    if keep:
        dated = keep(dated)
    pub = F.col(published)
    aggs = []
    if with_end:
        aggs.append(F.max_by("end_date", pub).alias("end_date"))
    aggs += [F.max_by(m, pub).alias(m) for m in measures]
    aggs += [F.max_by(c, pub).alias(c) for c in carried]
    if with_published:
        aggs.append(F.max(pub).alias(published))
    if with_versions:
        aggs.append(F.count_distinct(pub).alias("versions"))
    # ``start`` follows from the label, so grouping by it as well costs nothing
    # and keeps it available without an extra aggregate.
    if by_label:
        latest = dated.groupBy(*keys, start_text, "start").agg(*aggs)
    else:
        latest = dated.groupBy(*keys, "start").agg(*aggs)
    out = [*keys, *([start_text] if keep_label and by_label else []), "start",
           *(["end_date"] if with_end else []),
           *[nan_to_null(m).alias(m) for m in measures], *carried,
           *([published] if with_published else []),
           *(["versions"] if with_versions else [])]
    return latest.select(*out)


def current_feed(df: DataFrame, feed: str | FeedSpec, **kwargs) -> DataFrame:
    """:func:`current_rows` with the keys and measures of a known feed."""
    spec = FEEDS[feed] if isinstance(feed, str) else feed
    return current_rows(df, spec.keys, spec.measures, spec.carried, **kwargs)


def count_repeats(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct whole row with the number of copies that arrived.

    Grouping compares NULL with NULL and NaN with NaN as equal, which is
    exactly whole-row repeat semantics; the count is partially aggregated
    before the shuffle, so a row repeated many times costs one buffer.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
