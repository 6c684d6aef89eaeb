"""Fragments of the reference SQL that states, in DuckDB's dialect, what the
queries return. The queries do not run this SQL; tests compare with it."""

from __future__ import annotations

from gridcast.functions.timeparse import DATE_PATTERN, INTERVAL_PATTERN


def ts(col: str) -> str:
    """Interval label text to a timestamp, NULL unless it matches exactly."""
    return (f"CASE WHEN regexp_matches({col}, '{INTERVAL_PATTERN}') "
            f"THEN try_strptime({col}, '%b %-d, %Y %-I:%M %p') END")


def day(col: str) -> str:
    """Month or year label text to a date, NULL unless it matches exactly."""
    return (f"CAST(CASE WHEN regexp_matches({col}, '{DATE_PATTERN}') "
            f"THEN try_strptime({col}, '%b %-d, %Y') END AS DATE)")


def num(col: str) -> str:
    """NaN as NULL."""
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


def current(table: str, keys: list[str], measures: list[str], extra: str = "") -> str:
    """Latest revision per (keys, start_date) with start parsed and NaN as NULL."""
    k = ", ".join(keys)
    m = ", ".join(f"{num(c)} AS {c}" for c in measures)
    return (f"(SELECT {k}, {ts('start_date')} AS start, {m}{extra} FROM {table} "
            f"WHERE {ts('start_date')} IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY {k}, start_date "
            f"ORDER BY published_at DESC) = 1)")


PRICES = current("zone_prices", ["zone_id"], ["price_eur_mwh"])


def pct(cur: str, prev: str, scale: str = "100") -> str:
    """Percent change with infinities for a zero base and NULL for 0/0."""
    return (f"CASE WHEN {cur} IS NULL OR {prev} IS NULL THEN NULL "
            f"WHEN {prev} = 0 THEN CASE WHEN {cur} > 0 THEN 'inf'::DOUBLE "
            f"WHEN {cur} < 0 THEN '-inf'::DOUBLE END "
            f"ELSE ({cur} / {prev} - 1) * {scale} END")


def frame(part: str, rows: int) -> str:
    return (f"OVER (PARTITION BY {part} ORDER BY start "
            f"ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW)")


def clean_avg(col: str) -> str:
    """Mean where a mix of infinities is NULL."""
    return f"CASE WHEN isnan(avg({col})) THEN NULL ELSE avg({col}) END"


FEATURE_NAMES = ["price_eur_mwh", "rolling_mean_24h", "rolling_mean_7d", "price_diff", "lag_1h",
                 "lag_24h", "volatility_24h", "price_change_1h", "price_change_24h"]


def price_features_sql(source: str, part: str) -> str:
    """Row-window price features over ``source`` (with ``start`` and
    ``price_eur_mwh``) per ``part``."""
    o = f"OVER (PARTITION BY {part} ORDER BY start)"
    return f"""(SELECT *,
        avg(price_eur_mwh) {frame(part, 24)} AS rolling_mean_24h,
        avg(price_eur_mwh) {frame(part, 168)} AS rolling_mean_7d,
        price_eur_mwh - lag(price_eur_mwh, 1) {o} AS price_diff,
        lag(price_eur_mwh, 1) {o} AS lag_1h,
        lag(price_eur_mwh, 24) {o} AS lag_24h,
        stddev_samp(price_eur_mwh) {frame(part, 24)} AS volatility_24h,
        {pct('_filled', f'lag(_filled, 1) {o}')} AS price_change_1h,
        {pct('_filled', f'lag(_filled, 24) {o}')} AS price_change_24h
      FROM (SELECT *, last_value(price_eur_mwh IGNORE NULLS) OVER (PARTITION BY {part}
              ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _filled
            FROM {source}))"""


def resample_sql(source: str, part: str, bucket: str, label: str, step: str,
                 cols: list[str]) -> str:
    """Means per ``part`` and bucket with a complete calendar spine."""
    means = ", ".join(f"{clean_avg(c)} AS {c}" for c in cols)
    return f"""(WITH b AS (SELECT {part}, {bucket} AS {label}, {', '.join(cols)} FROM {source}),
      m AS (SELECT {part}, {label}, {means} FROM b GROUP BY {part}, {label}),
      r AS (SELECT {part}, min({label}) AS lo, max({label}) AS hi FROM m GROUP BY {part}),
      s AS (SELECT {part}, unnest(generate_series(lo, hi, INTERVAL {step})) AS {label} FROM r)
      SELECT s.{part}, s.{label}, {', '.join('m.' + c for c in cols)}
      FROM s LEFT JOIN m ON s.{part} = m.{part} AND s.{label} = m.{label})"""
