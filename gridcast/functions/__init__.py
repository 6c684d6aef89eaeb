"""Column expressions shared by every job."""

from gridcast.functions.timeparse import (
    INTERVAL_PATTERN,
    parse_export_date,
    parse_interval_time,
)
from gridcast.functions.numbers import (
    nan_to_null,
    parse_amount,
    is_plain_number,
    row_mean,
    row_sum,
    present_sum,
    safe_ratio,
    clean_mean,
)

__all__ = [
    "INTERVAL_PATTERN",
    "parse_export_date",
    "parse_interval_time",
    "nan_to_null",
    "parse_amount",
    "is_plain_number",
    "row_mean",
    "row_sum",
    "present_sum",
    "safe_ratio",
    "clean_mean",
]
