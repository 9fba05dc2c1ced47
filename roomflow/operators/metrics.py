"""Per-destination, per-user, per-hotel and per-product aggregates.

All of them are single-scan hash aggregates: Spark combines each partition's
rows before the shuffle, so a hot destination or the shared guest account
costs no more than any other key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.parsing import large_money, money, money_sum, money_total
from roomflow.functions.time import seconds_between
from roomflow.operators.normalize import with_present
from roomflow.schema import ADD_PAYMENT, ADD_TO_CART, BOOKING, SEARCH, VIEW_HOTEL, WINDOW


def _sales(is_booking, amount="total_price"):
    """Sum of booking amounts, as a double, 0.0 when there is none."""
    return F.coalesce(
        money_sum(F.when(is_booking, F.col(amount))), F.lit(0.0)
    )


def counted_events(events: DataFrame) -> DataFrame:
    """Searches and bookings with a destination and a usable event time."""
    return with_present(
        events.where(F.col("event_type").isin(SEARCH, BOOKING)), "location", "timestamp"
    )


def destination_stats(
    events: DataFrame, window: str = WINDOW, watermark: str | None = None
) -> DataFrame:
    """Searches, bookings and booking sales per destination per event-time window.

    Windows are tumbling and aligned to 1970-01-01 UTC.  On a stream, pass
    ``watermark``; it is set after the filter, so only counted rows move it.
    A (window, destination) pair without counted rows gives no row.
    """
    kept = counted_events(events)
    if watermark:
        kept = kept.withWatermark("timestamp", watermark)
    is_search = F.col("event_type") == SEARCH
    is_booking = F.col("event_type") == BOOKING
    agg = kept.groupBy(F.window("timestamp", window).alias("w"), F.col("location")).agg(
        F.count_if(is_search).alias("search_volume"),
        F.count_if(is_booking).alias("bookings_volume"),
        _sales(is_booking).alias("sales_volume"),
    )
    return agg.select(
        F.col("w.start").alias("time"),
        F.col("location").alias("destination_name"),
        "search_volume",
        "bookings_volume",
        "sales_volume",
    )


# Sums over part of the events, which add up exactly over any number of parts.
PARTIAL_SUMS = ("searches", "bookings", "exact", "large")
PARTIAL_SCHEMA = "searches long, bookings long, exact decimal(28,6), large double"


def partial_sums(counted: DataFrame, *keys: str) -> DataFrame:
    """Searches, bookings and sales of counted events, for ``total_stats`` to add up."""
    booked = F.col("event_type") == BOOKING
    return counted.groupBy(*keys).agg(
        F.count_if(F.col("event_type") == SEARCH).alias("searches"),
        F.count_if(booked).alias("bookings"),
        F.sum(F.when(booked, money("total_price"))).alias("exact"),
        F.sum(F.when(booked, large_money("total_price"))).alias("large"),
    )


def total_stats(parts: DataFrame, names: dict[str, str | None]) -> DataFrame:
    """Window totals from partial sums with ``time`` and ``location``.

    ``names`` gives three columns (searches, bookings, sales) for each condition on
    the parts; null as a condition takes all."""
    columns = []
    for three, condition in names.items():
        total = lambda c, kept=condition: F.sum(F.when(F.expr(kept), F.col(c)) if kept else F.col(c))
        searches, bookings, sales = three.split()
        columns += [
            F.coalesce(total("searches"), F.lit(0)).cast("bigint").alias(searches),
            F.coalesce(total("bookings"), F.lit(0)).cast("bigint").alias(bookings),
            F.coalesce(money_total(total("exact"), total("large")), F.lit(0.0)).alias(sales),
        ]
    return parts.groupBy("time", F.col("location").alias("destination_name")).agg(*columns)


def daily_destination_summary(events: DataFrame) -> DataFrame:
    """Per UTC day and destination: searches, bookings, sales and distinct users."""
    kept = counted_events(events)
    is_booking = F.col("event_type") == BOOKING
    return kept.groupBy(F.to_date("timestamp").alias("day"), "location").agg(
        F.count_if(F.col("event_type") == SEARCH).alias("searches"),
        F.count_if(is_booking).alias("bookings"),
        _sales(is_booking).alias("sales"),
        F.count_distinct("user_id").alias("users"),
    )


def user_activity(events: DataFrame) -> DataFrame:
    """Per user: events, sessions, searches, bookings, sales and active period."""
    is_booking = F.col("event_type") == BOOKING
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_if(F.col("event_type") == SEARCH).alias("searches"),
            F.count_if(is_booking).alias("bookings"),
            _sales(is_booking).alias("sales"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )


def room_type_prices(events: DataFrame) -> DataFrame:
    """Cart price statistics per room type (null is its own room type)."""
    return (
        events.where(F.col("event_type") == ADD_TO_CART)
        .groupBy("room_type")
        .agg(
            F.count(F.lit(1)).alias("carts"),
            F.count("price").alias("priced"),
            (money_sum("price") / F.count("price")).alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def hotel_view_counts(events: DataFrame) -> DataFrame:
    """Per hotel: detail views, distinct viewing sessions and bookings."""
    is_view = F.col("event_type") == VIEW_HOTEL
    is_booking = F.col("event_type") == BOOKING
    return (
        events.where(F.col("hotel_id").isNotNull() & (is_view | is_booking))
        .groupBy("hotel_id")
        .agg(
            F.count_if(is_view).alias("views"),
            F.count_distinct(F.when(is_view, F.col("session_id"))).alias("view_sessions"),
            F.count_if(is_booking).alias("bookings"),
        )
    )


def payment_method_mix(events: DataFrame) -> DataFrame:
    """Per payment method: payment events, sessions choosing it, and how many
    of those sessions booked anywhere.

    One scan: payment and booking rows are counted per (session, method or
    booking), a window over each session's few resulting rows marks the
    sessions that booked, and a last aggregate sums per method.
    """
    is_pay = F.col("event_type") == ADD_PAYMENT
    per_session = (
        events.where(is_pay | (F.col("event_type") == BOOKING))
        .groupBy("session_id", is_pay.alias("_pay"), F.when(is_pay, F.col("payment_method")).alias("payment_method"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    booked = F.max(~F.col("_pay")).over(Window.partitionBy("session_id"))
    return (
        per_session.withColumn("booked", booked)
        .where(F.col("_pay"))
        .groupBy("payment_method")
        .agg(
            F.sum("n").cast("bigint").alias("events"),
            F.count("session_id").alias("sessions"),
            F.count_if(F.col("session_id").isNotNull() & F.col("booked")).alias("booked_sessions"),
        )
    )


def arrival_lag_summary(events: DataFrame, threshold_seconds: float = 1800.0) -> DataFrame:
    """Per event hour: messages, how many arrived more than ``threshold_seconds``
    after their event time, and the greatest lag.  ``events`` needs the send
    time as ``sent_at``."""
    lag = seconds_between(F.col("timestamp"), F.col("sent_at"))
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(lag > threshold_seconds).alias("over_watermark"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )
