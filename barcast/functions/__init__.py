"""Column expressions shared by the operators."""

from barcast.functions.columns import (
    fixed_text,
    nan_to_null,
    parse_instant,
    utc_day,
    utc_midnight,
)

__all__ = ["fixed_text", "nan_to_null", "parse_instant", "utc_day", "utc_midnight"]
