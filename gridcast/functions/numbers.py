"""Numeric column expressions.

The feeds carry IEEE doubles that may be NaN; every job treats NaN as missing,
so values are normalised with :func:`nan_to_null` when they enter a job (in
Spark ``NaN > 0.05`` is true, which would corrupt labels and filters). Raw
exports carry numbers as text with thousands commas and ``-`` for "not
reported"; :func:`parse_amount` reads those.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, an
# optional exponent. No thousands separators, no bare sign.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An amount after the thousands commas are taken out: no exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_plain_number(c) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return F.trim(_col(c)).rlike(PLAIN_NUMBER)


def parse_amount(c, thousands: str | None = ",") -> Column:
    """Exported amount text to double.

    Surrounding spaces are trimmed and thousands separators removed; the rest
    must be a plain decimal number, anything else (``-``, empty, words) is NULL.
    """
    text = F.trim(_col(c))
    if thousands:
        text = F.regexp_replace(text, "[" + thousands + "]", "")
    return F.when(text.rlike(PLAIN_DECIMAL), text.cast("double"))


def _cols(cols: Iterable) -> list[Column]:
    return [_col(c) for c in cols]


def row_sum(cols: Iterable) -> Column:
    """Row sum skipping missing cells; 0.0 when every cell is missing."""
    cs = _cols(cols)
    return reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in cs])


def present_sum(cols: Iterable) -> Column:
    """Row sum skipping missing cells; NULL when every cell is missing."""
    cs = _cols(cols)
    any_present = reduce(lambda a, b: a | b, [c.isNotNull() for c in cs])
    return F.when(any_present, row_sum(cs))


def row_mean(cols: Iterable) -> Column:
    """Mean of the present cells of a row; NULL when none is present."""
    cs = _cols(cols)
    present = reduce(lambda a, b: a + b, [c.isNotNull().cast("int") for c in cs])
    return F.when(present > 0, row_sum(cs) / present)


def safe_ratio(num, den) -> Column:
    """num / den, NULL when either side is NULL or den is 0."""
    return F.try_divide(_col(num), _col(den))


def clean_mean(c) -> Column:
    """Aggregate mean of present values where +inf and -inf dominate and a mix
    of both gives NULL (plain ``avg`` would give NaN)."""
    return nan_to_null(F.avg(_col(c)))
