"""Time joins of feeds with deterministic column naming."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_feeds(base: DataFrame, feeds: Sequence[tuple[DataFrame, str]], on: Sequence[str],
               how: str = "inner") -> DataFrame:
    """Left-deep join of ``base`` with each feed on the ``on`` columns.

    A right-hand column whose name is already taken (compared without regard
    to case, as Spark resolves names) gets the feed's suffix; other names are
    kept. Names are worked out before joining, so they do not depend on the
    physical plan the optimizer picks.
    """
    on = list(on)
    out = base
    taken = {c.lower() for c in base.columns}
    for df, suffix in feeds:
        renamed = []
        for c in df.columns:
            if c in on:
                renamed.append(df[c])
                continue
            name = c + suffix if c.lower() in taken else c
            taken.add(name.lower())
            renamed.append(df[c].alias(name))
        out = out.join(df.select(*renamed), on=on, how=how)
    return out


# Row bound for the small side of a join to be broadcast: a few tens of bytes
# per row in the hashed relation keeps it well under executor memory.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      bound: DataFrame | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else
    unchanged (the optimizer then picks a shuffle join, with adaptive skew
    splitting). The check reads at most ``max_rows + 1`` rows.

    ``bound`` is an optional input with at least as many rows as ``df`` (for
    instance the raw table that ``df`` filters or deduplicates); its rows are
    counted instead, which proves the same bound without computing ``df``
    twice, and for a plain table scan is answered from file footers.
    """
    probe = df if bound is None else bound
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_per_key(rows: DataFrame, table: DataFrame, keys: Sequence[str], count: str,
                 most: int = 200_000) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row per key; NULL where it has none.

    ``table[count]`` holds how many of ``rows`` have the key. A table of up to
    ``most`` keys is broadcast. Of a longer one only the keys that more than one
    in ``most`` rows have are, so that no task gets all rows of a frequent key;
    the rest meet in one shuffle. NULL is a key like any other. ``table`` is
    read up to three times and should be written beforehand.
    """
    size = table.agg(F.count(F.lit(1)).alias("keys"), F.sum(count).alias("rows")).first()
    values = [c for c in table.columns if c not in keys]
    packed = table.select(F.struct(*values).alias("_value"), *[F.col(k).alias(f"_key_{k}") for k in keys], F.col(count).alias("_count"))
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    extra = [*[f"_key_{k}" for k in keys], "_count"]
    if size["keys"] <= most:
        out = rows.join(F.broadcast(packed), same, "left").drop(*extra)
    else:
        frequent = F.col("_count") > size["rows"] / most
        out = rows.join(F.broadcast(packed.where(frequent)), same, "left").drop(*extra).withColumnRenamed("_value", "_found")
        # Rows already served are dealt out by their own numbers and match nothing more.
        out = out.withColumn("_deal", F.when(F.col("_found").isNull(), 0).otherwise(F.monotonically_increasing_id() + 1))
        out = out.join(packed.where(~frequent).withColumn("_none", F.lit(0).cast("long")),
                       [*same, F.col("_deal") == F.col("_none")], "left").drop(*extra, "_deal", "_none")
        out = out.withColumn("_value", F.coalesce("_found", "_value")).drop("_found")
    return out.select(*rows.columns, *[F.col("_value")[c].alias(c) for c in values])
