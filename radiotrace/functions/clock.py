"""Timestamp parsing, time zone conversion and rounding.

An *instant* is a ``timestamp``; a *local time* is a wall-clock value, a ``timestamp_ntz``.
Rows are ordered and compared by instant, while dates and hours come from the local time. No
function here depends on the session time zone.
"""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Each unit's width, and the length of the enclosing period at which its rounding boundaries reset.
_UNIT_WIDTHS_AND_PERIODS = {
    "second": (SECOND, MINUTE),
    "minute": (MINUTE, HOUR),
    "hour": (HOUR, DAY),
    "day": (DAY, None),
}

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"([01]?\d|2[0-3]):[0-5]\d"
_UTC_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}[ T]\d\d:\d\d:\d\d(?:\.\d+)?)Z?\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def local_time(instant: Column | str, zone: str) -> Column:
    """Convert an instant to local time in the given time zone."""
    return _micros_to_timestamp(to_local_micros(instant, zone))


def local_date(instant: Column | str, zone: str) -> Column:
    """Return the calendar date of an instant in the given time zone."""
    return _micros_to_date(to_local_micros(instant, zone))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of an instant."""
    return _micros_to_date(F.unix_micros(instant))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time between two instants in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / SECOND


def shift_timestamp(instant: Column | str, offset: timedelta) -> Column:
    """Shift an instant by a fixed duration, regardless of DST transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(offset))


def time_bucket(instant: Column | str, width: timedelta) -> Column:
    """Return the index of an instant's fixed-width time bucket, counted from the Unix epoch."""
    return _floor_div(F.unix_micros(instant), to_micros(width))


def round_timestamp(instant: Column | str, width: timedelta) -> Column:
    """Round an instant half up to the nearest multiple of ``width``."""
    return F.timestamp_micros(
        _round_to_multiple(F.unix_micros(instant), to_micros(width))
    )


def round_local_time(instant: Column | str, zone: str, unit: str) -> Column:
    """Convert an instant to local time and round it half up to the nearest boundary.

    ``unit`` is a string such as ``"4 minutes"`` or ``"2 days"``. Boundaries reset every minute,
    hour, day or month, so two days means the 1st, 3rd, 5th and so on, then the next month's 1st.
    """
    return round_local_micros(to_local_micros(instant, zone), unit)


def to_local_micros(instant: Column | str, zone: str) -> Column:
    """Convert an instant to wall-clock microseconds since 1970-01-01 00:00 local time."""
    return F.unix_micros(F.from_utc_timestamp(instant, zone))


def round_local_micros(local_micros: Column, unit: str) -> Column:
    """Round the output of ``to_local_micros`` in the same way as ``round_local_time``.

    Useful for rounding one instant to several units.
    """
    width, period = _parse_unit(unit)
    if (period or DAY) % width == 0:
        return _micros_to_timestamp(_round_to_multiple(local_micros, width))
    if period:
        start = local_micros - F.pmod(local_micros, F.lit(period))
        end = start + period
    else:
        start = F.unix_date(F.trunc(_micros_to_date(local_micros), "month")) * DAY
        end = (F.unix_date(F.last_day(_micros_to_date(local_micros))) + 1) * DAY
    rounded = start + _round_to_multiple(local_micros - start, width)
    return _micros_to_timestamp(
        F.when(end - local_micros <= F.abs(rounded - local_micros), end).otherwise(
            rounded
        )
    )


def parse_local_timestamp(text: Column, zone: str) -> Column:
    """Parse a manually entered local ``yyyy-MM-dd H:mm`` into an instant, or null if malformed.

    A time in a DST gap is shifted forward, and an ambiguous time in a DST overlap resolves to the
    earlier instant.
    """
    valid_text = F.when(text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), text)
    return F.to_utc_timestamp(
        F.concat(valid_text, F.lit(":00Z")).try_cast("timestamp"), zone
    )


def parse_utc(text: Column | str) -> Column:
    """Parse a station's UTC timestamp (space or ``T`` separator); return null if malformed."""
    return F.concat(
        F.regexp_extract(text, _UTC_TIMESTAMP_PATTERN, 1), F.lit("Z")
    ).try_cast("timestamp")


def parse_date(text: Column | str) -> Column:
    """Parse a string that fully matches ``yyyy-MM-dd`` into a date; return null otherwise."""
    return F.regexp_extract(text, rf"\A{_DATE_PATTERN}\z", 0).try_cast("date")


def extract_date(text: Column | str) -> Column:
    """Parse the first ``yyyy-MM-dd`` substring; return null if it is absent or not a valid date."""
    return F.regexp_extract(text, _DATE_PATTERN, 0).try_cast("date")


def _parse_unit(unit: str) -> tuple[int, int | None]:
    match = re.fullmatch(r"(?:([1-9]\d*) +)?(second|minute|hour|day)s?", unit.strip())
    if not match:
        raise ValueError(
            f"Expected a unit such as '4 minutes' or '2 days', got {unit!r}."
        )
    unit_width, period = _UNIT_WIDTHS_AND_PERIODS[match[2]]
    width = int(match[1] or 1) * unit_width
    if width > (period or 31 * DAY):
        raise ValueError(
            f"{unit!r} is longer than the period in which it would restart."
        )
    return width, period


def _micros_to_timestamp(micros: Column) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + micros * F.expr("INTERVAL 1 MICROSECOND")


def _micros_to_date(micros: Column) -> Column:
    return F.date_from_unix_date(_floor_div(micros, DAY).cast("int"))


def _floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide a column by an integer.

    Spark's ``div`` truncates towards zero, so an offset first makes pre-1970 values positive.
    ``value`` is referenced only once, because filters and joins would re-evaluate each reference.
    """
    offset = 2**62 // divisor
    return F.call_function("div", value + offset * divisor, F.lit(divisor)) - offset


def _round_to_multiple(value: Column, width: int) -> Column:
    return _floor_div(value + width // 2, width) * width
