"""Batch jobs over the message table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.operators import bookings
from roomflow.operators import changelog as cl
from roomflow.operators import funnels
from roomflow.operators import messages as mo
from roomflow.operators import metrics as mt
from roomflow.operators import reports as rp
from roomflow.operators import retention
from roomflow.operators import sessions as ss
from roomflow.operators import spellings
from roomflow.plans.common import (
    DEFAULT_END,
    DEFAULT_START,
    HOT_SESSION,
    SESSION_FIELDS,
    WINDOW_FIELDS,
    events,
    messages,
    sent_events,
)
from roomflow.schema import BOOKING, DEFAULT_FUNNEL, SEARCH
from roomflow.session import new_run_dir
from roomflow.sources.messages import parse_messages
from roomflow.streaming import jobs

STAY_FIELDS = ("event_type", "location", "check_in_date", "check_out_date")
CONTEXT_FIELDS = ("location", "check_in_date", "check_out_date", "num_guests", "hotel_id")


def parse_messages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message as its position and sixteen typed fields."""
    return parse_messages(messages(spark, base_dir))


def normalize_event_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per event type after the counted types are renamed."""
    return events(spark, base_dir, fields=("event_type",)).groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))


def batch_destination_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches, bookings and sales per destination per 50-minute window."""
    return mt.destination_stats(events(spark, base_dir, fields=WINDOW_FIELDS))


def destination_counts(spark, base_dir, event_type=BOOKING, start=DEFAULT_START, end=DEFAULT_END):
    """Events of one type per destination in a time range."""
    return rp.destination_counts(events(spark, base_dir, fields=WINDOW_FIELDS), event_type, start, end)


def top_destinations(spark, base_dir, event_type=SEARCH, k=3, start=DEFAULT_START, end=DEFAULT_END):
    """The k destinations with most events of a type in a range."""
    return rp.top_destinations(events(spark, base_dir, fields=WINDOW_FIELDS), event_type, start, end, k)


def stay_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of stay in whole days for every booking, null when unusable."""
    bookings = events(spark, base_dir, fields=STAY_FIELDS).where(F.col("event_type") == BOOKING)
    return rp.with_stay_days(bookings).select(
        "partition", "offset", "location", "check_in_date", "check_out_date", "stay_days"
    )


def stay_length_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings per destination and stay length in days."""
    return rp.stay_length_distribution(events(spark, base_dir, fields=STAY_FIELDS))


def booking_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from booking to check-in per destination."""
    return rp.booking_lead_time(events(spark, base_dir, fields=STAY_FIELDS + ("timestamp",)))


def destination_sales_rank(spark, base_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Destinations ranked by booking sales in a range."""
    return rp.destination_sales_rank(events(spark, base_dir, fields=WINDOW_FIELDS), start, end)


def search_to_booking_conversion(spark, base_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Searches, bookings and bookings per search, per destination."""
    return rp.search_to_booking_conversion(events(spark, base_dir, fields=WINDOW_FIELDS), start, end)


def window_top_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading destination by bookings in every 50-minute window."""
    return rp.window_top_destination(mt.destination_stats(events(spark, base_dir, fields=WINDOW_FIELDS)))


def daily_destination_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and destination: searches, bookings, sales and distinct users."""
    return mt.daily_destination_summary(events(spark, base_dir, fields=WINDOW_FIELDS + ("user_id",)))


def user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: events, sessions, searches, bookings, sales and active period."""
    return mt.user_activity(events(spark, base_dir, fields=("user_id", "session_id", "timestamp", "event_type", "total_price")))


def room_type_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart price statistics per room type."""
    return mt.room_type_prices(events(spark, base_dir, fields=("event_type", "room_type", "price")))


def hotel_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hotel: detail views, viewing sessions and bookings."""
    return mt.hotel_view_counts(events(spark, base_dir, fields=("event_type", "hotel_id", "session_id")))


def payment_method_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment method: payment events, sessions choosing it and how many booked."""
    return mt.payment_method_mix(events(spark, base_dir, fields=("event_type", "payment_method", "session_id")))


def arrival_lag_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival lag per event hour, against the 30-minute watermark."""
    return mt.arrival_lag_summary(sent_events(spark, base_dir, fields=("timestamp",)))


def dedup_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One message per distinct payload, the first sent: producer re-sends dropped."""
    return mo.dedup_messages(messages(spark, base_dir))


def duplicate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads sent more than once, with copies and send-time span."""
    return mo.duplicate_messages(messages(spark, base_dir))


def message_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages, distinct payloads and null payloads, to reconcile sent against received."""
    return mo.message_count(messages(spark, base_dir))


def outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per parse outcome, as a plain aggregate (no quarantine write)."""
    return mo.validate_messages(messages(spark, base_dir))


def session_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ordered session event with its search context and last viewed hotel."""
    return ss.session_context(events(spark, base_dir, fields=SESSION_FIELDS + CONTEXT_FIELDS))


def session_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per flow class: booked, left after searching, quick exit."""
    return ss.session_flows(events(spark, base_dir, fields=SESSION_FIELDS))


def funnel(spark: SparkSession, base_dir: str, steps=DEFAULT_FUNNEL) -> DataFrame:
    """Sessions per depth of the ordered booking funnel."""
    return funnels.funnel(events(spark, base_dir, fields=SESSION_FIELDS), steps)


def funnel_by_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel depth counts split by the destination a session first searched."""
    return funnels.funnel_by_destination(events(spark, base_dir, fields=SESSION_FIELDS + ("location",)))


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per session: user, period, size, searches, bookings and flow."""
    return ss.session_summary(events(spark, base_dir, fields=SESSION_FIELDS + ("user_id",)))


def cart_abandonment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per destination of the last cart event: carted and abandoned sessions."""
    return ss.cart_abandonment(events(spark, base_dir, fields=SESSION_FIELDS + ("location",)))


def stats_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The changelog a 10-minute-trigger run of the streaming aggregate writes."""
    return cl.stats_changelog(sent_events(spark, base_dir, fields=WINDOW_FIELDS))


def latest_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current statistics from the changelog."""
    return cl.latest_stats(stats_changelog(spark, base_dir)).drop("batch_id")


def build_current_stats(spark: SparkSession, base_dir: str) -> str:
    """Store the changelog and let the merge job bring a current-statistics
    table in step with it; returns the table's path."""
    run = new_run_dir(spark, "current-stats")
    changelog = jobs.with_date(stats_changelog(spark, base_dir))
    changelog.hint("rebalance", "date").write.partitionBy("date").parquet(f"{run}/changelog")
    jobs.start_current_stats(
        spark, f"{run}/changelog", f"{run}/current", f"{run}/checkpoint", {"availableNow": True}
    ).awaitTermination()
    return f"{run}/current"


def upsert_current_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-statistics table after merging every changelog batch."""
    return jobs.read_current(spark, build_current_stats(spark, base_dir))


def stats_for_range(spark, base_dir, start=DEFAULT_START, end=DEFAULT_END, current=None) -> DataFrame:
    """Destination totals over a range, read from the current statistics.

    ``current`` is the path of a table that the merge job keeps; without it,
    one is built from the messages first."""
    table = jobs.read_current(spark, current or build_current_stats(spark, base_dir))
    return rp.stats_for_range(table, start, end)


def late_dropped_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches and bookings the windowed aggregate drops because their window had closed."""
    return cl.late_dropped_events(sent_events(spark, base_dir, fields=WINDOW_FIELDS))


def watermark_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trigger: messages, counted and dropped rows, keys updated, watermark in force."""
    sent = messages(spark, base_dir).select(F.col("timestamp").alias("sent_at"))
    return cl.watermark_progress(sent_events(spark, base_dir, fields=WINDOW_FIELDS), sent=sent)


def session_context_hot_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search context per event of a topic that one automated client's session dominates."""
    return ss.session_context(events(spark, base_dir, fields=SESSION_FIELDS + CONTEXT_FIELDS, table=HOT_SESSION))


def hotels_viewed_together(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each hotel, the k others most often viewed in the same sessions."""
    return ss.hotels_viewed_together(events(spark, base_dir, keep=(), fields=("session_id", "event_type", "hotel_id")), k)


def booked_nights_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings staying over per destination and night, and arrivals that day."""
    return rp.booked_nights(events(spark, base_dir, keep=(), fields=STAY_FIELDS))


def campaign_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions, booked sessions and sales per marketing campaign."""
    return ss.campaign_conversion(events(spark, base_dir, fields=SESSION_FIELDS + ("page_url", "total_price")))


def booking_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per booking for accounting, cancellations applied and re-sent messages counted once."""
    fields = ("timestamp", "event_type", "booking_id", *bookings.LEDGER_FIELDS)
    sent = parse_messages(messages(spark, base_dir), keep=("partition", "offset", ("timestamp", "sent_at")), fields=fields)
    return bookings.booking_ledger(sent)


def destination_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spellings that split a destination over several rows of the statistics, and the name to merge them under."""
    return spellings.destination_spellings(events(spark, base_dir, keep=(), fields=("location",)))


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of first visit, how many of its new users are active on each later day."""
    return retention.user_retention(events(spark, base_dir, keep=(), fields=("user_id", "timestamp")))
