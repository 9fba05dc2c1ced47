"""Renaming and filtering of parsed events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.schema import SHORT_TYPE_NAMES


def renamed_type(column: Column, mapping=None) -> Column:
    """``column`` with the exact, case-sensitive renames of ``mapping`` applied."""
    mapping = SHORT_TYPE_NAMES if mapping is None else mapping
    expr = None
    for raw, short in mapping.items():
        cond = column == F.lit(raw)
        expr = F.when(cond, F.lit(short)) if expr is None else expr.when(cond, F.lit(short))
    return column if expr is None else expr.otherwise(column)


def normalize_event_types(events: DataFrame, mapping=None, column: str = "event_type") -> DataFrame:
    """Rename ``search_hotels`` to ``search`` and ``complete_booking`` to
    ``booking``; every other value, null included, passes unchanged."""
    return events.withColumn(column, renamed_type(F.col(column), mapping))


def of_type(events: DataFrame, *types: str) -> DataFrame:
    """Keep events whose type is one of ``types`` (exact match)."""
    return events.where(F.col("event_type").isin(*types))


def with_present(events: DataFrame, *columns: str) -> DataFrame:
    """Keep events where every column in ``columns`` is not null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return events.where(cond)


def as_timestamp(value) -> Column:
    """A literal timestamp from text or a datetime."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp")


def in_range(events: DataFrame, start, end, column: str = "timestamp") -> DataFrame:
    """Keep events with ``start <= column <= end``; both ends are included."""
    return events.where(F.col(column).between(as_timestamp(start), as_timestamp(end)))
