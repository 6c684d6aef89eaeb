"""Column selection, naming and cell-cleaning operators for wide exports.

Export headers carry entity, direction and unit (``Germany/Luxembourg
[€/MWh] Original resolutions``); these operators select and clean columns by
name or type and are usable with ``df.transform``. Names are always
backtick-quoted, so dots, brackets, slashes and spaces are safe.
"""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gridcast.functions.numbers import PLAIN_NUMBER


def q(name: str) -> Column:
    """A column by exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_time_columns(df: DataFrame, explicit: Sequence[str] | None = None) -> list[str]:
    """Columns whose lower-cased name contains ``date`` or ``time``, unless given."""
    if explicit is not None:
        return list(explicit)
    return [c for c in df.columns if "date" in c.lower() or "time" in c.lower()]


def select_by_kind(df: DataFrame, kind: str) -> list[str]:
    """Numeric columns (``kind="numeric"``) or all the others (``"categorical"``)."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    if kind == "numeric":
        return numeric
    if kind == "categorical":
        return [c for c in df.columns if c not in numeric]
    raise ValueError(f"unknown kind {kind!r}")


def select_by_name(df: DataFrame, substring: str, required: bool = False,
                   first: bool = False) -> list[str]:
    """Columns whose name contains ``substring`` (case-sensitive), in schema order."""
    found = [c for c in df.columns if substring in c]
    if required and not found:
        raise KeyError(f"no column contains {substring!r}")
    return found[:1] if first else found


def require_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project the named columns; the error lists every absent one."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"missing columns: {missing}")
    return df.select(*[q(c) for c in cols])


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim names, then delete runs of non-ASCII characters (a space exposed by
    the deletion stays)."""
    names = [re.sub(r"[^\x00-\x7f]+", "", c.strip()) for c in df.columns]
    return df.toDF(*names)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the named columns; an absent one is no error."""
    return df.drop(*[c for c in cols if c in df.columns])


def dedupe_column_names(df: DataFrame) -> DataFrame:
    """Keep the first of several columns sharing a name."""
    seen: set[str] = set()
    keep, tmp = [], []
    for i, c in enumerate(df.columns):
        tmp.append(f"_c{i}")
        if c not in seen:
            seen.add(c)
            keep.append((f"_c{i}", c))
    renamed = df.toDF(*tmp)
    return renamed.select(*[F.col(t).alias(c) for t, c in keep])


def drop_all_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop a row only when every listed column is missing."""
    return df.na.drop("all", subset=list(cols)) if cols else df


def drop_any_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop a row when any listed column is missing."""
    return df.na.drop("any", subset=list(cols)) if cols else df


def sentinel_to_null(df: DataFrame, token: str = "-") -> DataFrame:
    """Text cells equal to ``token`` become NULL (``-3.5`` is left alone)."""
    out = [F.nullif(q(f.name), F.lit(token)).alias(f.name) if f.dataType.typeName() == "string"
           else q(f.name) for f in df.schema.fields]
    return df.select(*out)


def coerce_numeric(df: DataFrame, cols: Sequence[str], thousands: str | None = None) -> DataFrame:
    """Listed columns to double; text that is not a plain number becomes NULL.

    Without ``thousands``, ``1,234.5`` is not a number; with ``thousands=","``
    the separators are removed first.
    """
    cols = set(cols)
    out = []
    for f in df.schema.fields:
        c = q(f.name)
        if f.name not in cols:
            out.append(c)
        elif isinstance(f.dataType, NumericType):
            out.append(c.cast("double").alias(f.name))
        else:
            t = F.trim(c.cast("string"))
            if thousands:
                t = F.regexp_replace(t, re.escape(thousands), "")
            out.append(F.when(t.rlike(PLAIN_NUMBER), t.cast("double")).alias(f.name))
    return df.select(*out)


def calendar_parts(df: DataFrame, ts: str) -> DataFrame:
    """Add ``Hour`` (0-23) and ISO ``Week`` (1-53) of a time column."""
    return df.select("*", F.hour(q(ts)).alias("Hour"), F.weekofyear(q(ts)).alias("Week"))


def fill_constant(df: DataFrame, value: float = 0.0, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing numeric cells (all numeric columns unless listed) become ``value``."""
    cols = set(cols) if cols is not None else set(select_by_kind(df, "numeric"))
    return df.select(*[F.coalesce(q(c), F.lit(value).cast(df.schema[c].dataType)).alias(c)
                       if c in cols else q(c) for c in df.columns])


def replace_non_finite(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NaN and +/-infinity become NULL in the listed columns."""
    cols = set(cols)
    out = []
    for c in df.columns:
        if c in cols:
            x = q(c)
            out.append(F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None))
                       .otherwise(x).alias(c))
        else:
            out.append(q(c))
    return df.select(*out)
