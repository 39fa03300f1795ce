"""Time helpers. All instants are UTC microseconds under the hood."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# A cell is epoch seconds when it is a plain decimal number.
# The year 9999 ends here; a cell beyond it is no start time.
LATEST_MICROS = 253_402_300_800_000_000
EPOCH_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Otherwise it must be a datetime text in this layout, read as UTC.
DATETIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"


def as_utc_micros(value: str | dt.datetime | dt.date) -> int:
    """Microseconds since the epoch for a timestamp given as text or datetime.

    Naive values are taken as UTC.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal that does not depend on the session time zone."""
    return F.timestamp_micros(F.lit(as_utc_micros(value)))


def minus_days(value: str | dt.datetime, days: float) -> Column:
    """``value - days`` as a timestamp literal."""
    return F.timestamp_micros(F.lit(as_utc_micros(value) - int(round(days * 86_400_000_000))))


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds elapsed from start to end, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)


def whole_minutes(start: Column, end: Column) -> Column:
    """Whole minutes elapsed from start to end, truncated toward zero."""
    return F.timestamp_diff("MINUTE", start, end)


def parse_start_cell(cell: Column) -> Column:
    """Recording start from a header cell: epoch seconds, else UTC datetime text.

    Epoch seconds are parsed as an exact decimal and rounded to the microsecond.
    Anything else yields NULL.
    """
    c = F.trim(cell)
    epoch_us = F.round(c.try_cast("decimal(24,6)") * F.lit(1_000_000), 0).try_cast("long")
    in_range = F.abs(epoch_us) < F.lit(LATEST_MICROS)
    from_epoch = F.when(c.rlike(EPOCH_PATTERN) & in_range, F.timestamp_micros(F.when(in_range, epoch_us)))
    from_text = F.try_to_timestamp(c, F.lit(DATETIME_LAYOUT))
    return F.coalesce(from_epoch, from_text)


def sunday_week_start(day: Column) -> Column:
    """The Sunday on or before a date (Spark's own weeks start on Monday)."""
    return F.date_sub(day, F.dayofweek(day) - 1)
