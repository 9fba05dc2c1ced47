"""Strict, null-tolerant parsing of event text.

Every parser returns null instead of failing, so one bad cell never stops a
job (Spark runs in ANSI mode, where plain casts raise on junk).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomflow.functions.time import MICROS_PER_DAY, micros_between

# Event time: yyyy-MM-ddTHH:mm:ss with an optional fraction of 1 to 6 digits.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

# Stay date: yyyy-MM-dd, then optionally T or a space and HH:mm, then
# optionally :ss and a fraction of 1 to 6 digits.
STAY_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?\z"

# Decimal text such as 361.5, -2 or 1.0E3; NaN and Infinity are not numbers here.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# Money is summed as an exact decimal so totals do not depend on row order.
MONEY_TYPE = "decimal(18,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text) -> Column:
    """Parse event-time text strictly; invalid calendar times give null."""
    text = _col(text)
    return F.when(
        text.rlike(EVENT_TIME_PATTERN),
        F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMAT)),
    )


def integer_number(text) -> Column:
    """An int from integer text (``"4"``); ``"4.0"``, ``"NA"`` and overflow give null."""
    return _col(text).try_cast("int")


def decimal_number(text) -> Column:
    """A double from decimal text; other text gives null."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def money(amount) -> Column:
    """An amount as an exact decimal, for order-independent sums; null from 10^12 on."""
    return _col(amount).try_cast(MONEY_TYPE)


def large_money(amount) -> Column:
    """An amount that ``money`` cannot hold, as a double."""
    return F.when(money(amount).isNull(), _col(amount).cast("double"))


def money_total(exact, large) -> Column:
    """The sum of both kinds of amounts as a double; null when there are none."""
    exact, large = _col(exact).cast("double"), _col(large)
    return F.coalesce(exact + large, exact, large)


def money_sum(amount) -> Column:
    """The sum of all amounts: exact where decimals hold them, plus the larger ones."""
    return money_total(F.sum(money(amount)), F.sum(large_money(amount)))


def stay_instant(text) -> Column:
    """Parse a stay date or date-time strictly; ``2026-4-9`` and ``TBD`` give null."""
    text = _col(text)
    return F.when(text.rlike(STAY_DATE_PATTERN), text.try_cast("timestamp"))


def stay_days(check_in, check_out) -> Column:
    """Whole days from check-in to check-out, floored, counting times of day."""
    diff = micros_between(stay_instant(check_in), stay_instant(check_out))
    return F.floor(diff / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def iso_text(ts) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, adding ``.ffffff`` when
    the microseconds are not zero."""
    ts = _col(ts)
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(
        F.unix_micros(ts) % 1_000_000 == 0, whole
    ).otherwise(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def two_decimals(value) -> Column:
    """Text with two decimals, for display only; results keep the exact mean."""
    return F.format_string("%.2f", _col(value))


def campaign(url) -> Column:
    """The first non-empty ``utm_campaign`` value in a URL's query string, as written; null without one."""
    pattern = r"^[^?]*\?(?:[^#]*?&)??utm_campaign=([^&#]+)"
    return F.nullif(F.regexp_extract(_col(url), pattern, 1), F.lit(""))
