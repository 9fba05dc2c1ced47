"""Range reports from stored sums per hour and per day.

The sums lie beside the raw event archive and hold, for each destination, the
counts that the reports need.  A report over a range adds up whole days, then
whole hours, and reads raw events only for the hours that the range cuts, so its
cost follows from the number of destinations, not of events.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.parsing import stay_days
from roomflow.schema import BOOKING, SEARCH

HOUR, DAY, TICK = timedelta(hours=1), timedelta(days=1), timedelta(microseconds=1)

MEASURES = ("searches", "bookings", "total_days", "stays")
SUMS_SCHEMA = "begins timestamp, whole_day boolean, location string, searches long, bookings long, total_days long, stays long, archive_date date"

Range = tuple[datetime, datetime]


def report_measures() -> list[Column]:
    """Per destination: searches, bookings, and the days and number of usable stays."""
    booked = F.col("event_type") == BOOKING
    days = F.when(booked, stay_days("check_in_date", "check_out_date"))
    return [
        F.count_if(F.col("event_type") == SEARCH).alias("searches"),
        F.count_if(booked).alias("bookings"),
        F.coalesce(F.sum(F.when(days >= 0, days)), F.lit(0)).cast("bigint").alias("total_days"),
        F.count_if(days >= 0).alias("stays"),
    ]


def reported_events(archived: DataFrame) -> DataFrame:
    """Archived events that a range report can count."""
    return archived.where(F.col("event_type").isin(SEARCH, BOOKING) & F.col("location").isNotNull() & F.col("timestamp").isNotNull())


def hour_and_day_sums(archived: DataFrame) -> DataFrame:
    """The sums of archived events per destination, for each hour and each day."""
    hours = reported_events(archived).groupBy("archive_date", F.date_trunc("hour", "timestamp").alias("begins"), "location").agg(*report_measures())
    days = hours.groupBy("archive_date", "location").agg(*[F.sum(m).alias(m) for m in MEASURES])
    columns = ["begins", "whole_day", "location", *MEASURES, "archive_date"]
    whole = days.withColumns({"begins": F.col("archive_date").cast("timestamp"), "whole_day": F.lit(True)})
    return hours.withColumn("whole_day", F.lit(False)).select(columns).unionByName(whole.select(columns))


def split_range(start: datetime, end: datetime) -> tuple[list[datetime], list[datetime], list[Range]]:
    """The whole days and whole hours of a closed range, and the closed ranges left at its ends."""
    days, hours, edges = [], [], []
    at = start
    while at <= end:
        hour = at.replace(minute=0, second=0, microsecond=0)
        if at == hour and hour.hour == 0 and hour + DAY - TICK <= end:
            days.append(at)
            at += DAY
        elif at == hour and hour + HOUR - TICK <= end:
            hours.append(at)
            at += HOUR
        else:
            edges.append((at, min(end, hour + HOUR - TICK)))
            at = hour + HOUR
    return days, hours, edges


def range_reports(archived: DataFrame, sums: DataFrame, ranges: Iterable[Range]) -> DataFrame:
    """The top booking and search destination and the mean stays of each range.

    One row for each answer: ``report`` is top_booking, top_search or average_stay,
    ``value`` the count or the mean in days.  Ranges are closed at both ends; one
    that is given twice is answered once, and one without matching events has no
    rows.  Ties go to the destination first in code-point order.
    """
    spark = archived.sparkSession
    parts, cut = [], set()
    for start, end in sorted(set(ranges)):
        days, hours, edges = split_range(start, end)
        parts += [(start, end, at, whole, None) for whole, found in ((True, days), (False, hours)) for at in found]
        parts += [(start, end, a, None, b) for a, b in edges]
        cut.update(edges)
    # These tables follow from the ranges alone.
    parts = spark.createDataFrame(parts, "range_start timestamp, range_end timestamp, begins timestamp, whole_day boolean, ends timestamp")
    edges = spark.createDataFrame([(a.replace(minute=0, second=0, microsecond=0), a, b) for a, b in sorted(cut)], "hour timestamp, begins timestamp, ends timestamp")

    hour = F.date_trunc("hour", "timestamp")
    dates = sorted({a.date() for a, _ in cut})
    raw = reported_events(archived.where(F.col("archive_date").isin(dates))).withColumn("hour", hour)
    inside = raw.join(F.broadcast(edges), "hour").where(F.col("timestamp").between(F.col("begins"), F.col("ends")))
    at_edges = inside.groupBy("begins", "ends", "location").agg(*report_measures())

    stored = parts.where(F.col("ends").isNull()).drop("ends").join(sums, ["begins", "whole_day"])
    columns = ["range_start", "range_end", "location", *MEASURES]
    found = stored.select(columns).unionByName(parts.drop("whole_day").join(at_edges, ["begins", "ends"]).select(columns))
    totals = found.groupBy(*columns[:3]).agg(*[F.sum(m).alias(m) for m in MEASURES])

    of_range = Window.partitionBy("range_start", "range_end")
    first = lambda measure: (F.col(measure) > 0) & (F.row_number().over(of_range.orderBy(F.desc(measure), F.asc("location"))) == 1)
    answer = lambda name, holds, value: F.when(holds, F.struct(F.lit(name).alias("report"), value.cast("double").alias("value")))
    answers = totals.select(*columns[:3], F.array_compact(F.array(
        answer("top_booking", first("bookings"), F.col("bookings")),
        answer("top_search", first("searches"), F.col("searches")),
        answer("average_stay", F.col("stays") > 0, F.col("total_days") / F.nullif("stays", F.lit(0))),
    )).alias("answers"))
    return answers.select("range_start", "range_end", "location", F.inline("answers")).select("range_start", "range_end", "report", "location", "value")
