"""Parsing of the exported time text.

Exports carry local wall-clock times as text, e.g. ``Oct 27, 2024 2:15 AM`` for
intervals and ``Oct 1, 2024`` for months and years. Parsing is done with
built-in expressions only (an exact regular expression guard, then Spark's
datetime formatter) so it stays inside whole-stage code generation, does not
depend on the session time zone, and is exact about case: ``oct 27, 2024`` is
not a valid label.
Anything that does not match, including impossible dates such as
``Feb 30, 2024``, becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations as they appear in the exports, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_MONTH = "(" + "|".join(MONTH_ABBREVIATIONS) + ")"
_DAY = "(0?[1-9]|[12][0-9]|3[01])"
_YEAR = "([0-9]{4})"

# Interval labels: "MMM d, yyyy h:mm a".
INTERVAL_PATTERN = rf"^{_MONTH} {_DAY}, {_YEAR} (0?[1-9]|1[0-2]):([0-5][0-9]) (AM|PM)$"
# Month and year labels: "MMM d, yyyy".
DATE_PATTERN = rf"^{_MONTH} {_DAY}, {_YEAR}$"
# ISO text: "yyyy-MM-dd", with or without a time.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_MONTH_ARRAY = "array(" + ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS) + ")"


def _offset_parse_sql(c: str, rx: str, fmt: str) -> str:
    # The text is parsed with an explicit +0000 offset, so the instant does not
    # depend on the session time zone, and the instant's seconds since the
    # epoch are added to the zone-less epoch: the result is the wall-clock
    # label itself, even for local times that a daylight-saving zone skips.
    return (f"CASE WHEN {c} RLIKE '{rx}' THEN timestampadd(SECOND, unix_seconds("
            f"try_to_timestamp(concat({c}, ' +0000'), '{fmt} Z')), "
            f"TIMESTAMP_NTZ '1970-01-01 00:00:00') END")


def interval_time_sql(name: str) -> str:
    """SQL text of :func:`parse_interval_time` for a column name."""
    rx = INTERVAL_PATTERN.replace("\\", "\\\\")
    return _offset_parse_sql(_quote(name), rx, "MMM d, yyyy h:mm a")


def export_timestamp_sql(name: str) -> str:
    """SQL text of :func:`parse_export_timestamp` for a column name."""
    rx = DATE_PATTERN.replace("\\", "\\\\")
    return _offset_parse_sql(_quote(name), rx, "MMM d, yyyy")


def _month_number(text: Column) -> Column:
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.array_position(names, text).cast("int")


def parse_interval_time(c) -> Column:
    """``MMM d, yyyy h:mm a`` text to a zone-less timestamp, NULL when invalid."""
    if isinstance(c, str):
        return F.expr(interval_time_sql(c))
    month, day, year, hour12, minute, half = (
        F.regexp_extract(c, INTERVAL_PATTERN, i) for i in range(1, 7))
    hour = hour12.cast("int") % 12 + F.when(half == "PM", F.lit(12)).otherwise(F.lit(0))
    ts = F.try_make_timestamp_ntz(
        year.cast("int"), _month_number(month), day.cast("int"),
        hour, minute.cast("int"), F.lit(0))
    return F.when(c.rlike(INTERVAL_PATTERN), ts)


def parse_export_timestamp(c) -> Column:
    """``MMM d, yyyy`` text to a zone-less timestamp at midnight, NULL when invalid."""
    if isinstance(c, str):
        return F.expr(export_timestamp_sql(c))
    month, day, year = (F.regexp_extract(c, DATE_PATTERN, i) for i in range(1, 4))
    ts = F.try_make_timestamp_ntz(
        year.cast("int"), _month_number(month), day.cast("int"),
        F.lit(0), F.lit(0), F.lit(0))
    return F.when(c.rlike(DATE_PATTERN), ts)


def parse_export_date(c) -> Column:
    """``MMM d, yyyy`` text to a date, NULL when invalid."""
    return F.to_date(parse_export_timestamp(c))


def parse_mixed_time(c, strict: bool = False) -> Column:
    """A time written as an interval label, a date label or ISO text.

    Each cell may use another format. Anything else is NULL, or with ``strict``
    an error that shows the text.
    """
    text = _col(c)
    iso = F.when(text.rlike(ISO_PATTERN), text.try_cast("timestamp_ntz"))
    parsed = F.coalesce(parse_interval_time(c), parse_export_timestamp(c), iso)
    if strict:
        shown = F.concat(F.lit("unreadable time: "), F.coalesce(text, F.lit("(missing)")))
        return F.coalesce(parsed, F.raise_error(shown).cast("timestamp_ntz"))
    return parsed


def interval_label(c) -> Column:
    """A zone-less timestamp as interval label, ``MMM d, yyyy h:mm a``."""
    c = _col(c)
    month = F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.month(c))
    return F.format_string("%s %d, %04d %d:%02d %s", month, F.dayofmonth(c), F.year(c),
                           (F.hour(c) + 11) % 12 + 1, F.minute(c),
                           F.when(F.hour(c) < 12, "AM").otherwise("PM"))


# Calendar buckets of zone-less timestamps. Spark's ``date_trunc`` returns a
# session-zone timestamp, which would shift labels near clock changes in a
# zone with daylight saving time; these helpers stay on the zone-less clock.

def hour_start(c) -> Column:
    """Start of the clock hour of a zone-less timestamp."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def day_start(c) -> Column:
    """Midnight of the calendar day of a zone-less timestamp."""
    return F.to_date(_col(c)).cast("timestamp_ntz")


def week_ending(c) -> Column:
    """Sunday (as a date) closing the Monday-to-Sunday week of a timestamp."""
    return F.date_add(F.trunc(F.to_date(_col(c)), "week"), 6)


def month_start(c) -> Column:
    """First day (as a date) of the calendar month of a timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")
