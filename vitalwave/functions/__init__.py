"""Scalar column helpers: rounding, NaN handling, time parsing, id rules."""

from vitalwave.functions.numeric import nan_to_null, round_half_away, safe_div
from vitalwave.functions.time import (
    as_utc_micros,
    minus_days,
    parse_start_cell,
    sunday_week_start,
    ts_lit,
    whole_minutes,
    whole_seconds,
)
from vitalwave.functions.ids import cohort_of, session_keys

__all__ = [
    "as_utc_micros",
    "cohort_of",
    "minus_days",
    "nan_to_null",
    "parse_start_cell",
    "round_half_away",
    "safe_div",
    "session_keys",
    "sunday_week_start",
    "ts_lit",
    "whole_minutes",
    "whole_seconds",
]
