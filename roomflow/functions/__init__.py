"""Column expressions: strict parsing, stay lengths, money and time helpers."""

from roomflow.functions.parsing import (
    decimal_number,
    event_time,
    integer_number,
    iso_text,
    money,
    stay_days,
    stay_instant,
    two_decimals,
)
from roomflow.functions.time import (
    micros_between,
    parse_duration_micros,
    seconds_between,
    shift_micros,
)

__all__ = [
    "decimal_number",
    "event_time",
    "integer_number",
    "iso_text",
    "micros_between",
    "money",
    "parse_duration_micros",
    "seconds_between",
    "shift_micros",
    "stay_days",
    "stay_instant",
    "two_decimals",
]
