"""Time arithmetic in whole microseconds, which keeps every step exact."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND,
    "hour": 3_600 * MICROS_PER_SECOND,
    "day": MICROS_PER_DAY,
}


def parse_duration_micros(text: str) -> int:
    """Microseconds in a duration such as ``"10 minutes"`` or ``"5 seconds"``."""
    total = 0
    parts = re.findall(r"(\d+)\s*([a-z]+?)s?\b", text.strip().lower())
    if not parts:
        raise ValueError(f"not a duration: {text!r}")
    for amount, unit in parts:
        if unit not in _UNITS:
            raise ValueError(f"unknown unit {unit!r} in {text!r}")
        total += int(amount) * _UNITS[unit]
    return total


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds, null when either side is null."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, fraction kept."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_SECOND))


def shift_micros(ts: Column, micros: Column) -> Column:
    """``ts`` moved by a number of microseconds."""
    return F.timestamp_micros(F.unix_micros(ts) + micros)
