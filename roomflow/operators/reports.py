"""Report queries over stored raw events: counts, top destinations, stays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.parsing import money_sum, stay_days, stay_instant
from roomflow.functions.time import MICROS_PER_DAY, micros_between
from roomflow.operators.normalize import in_range, with_present
from roomflow.schema import BOOKING, SEARCH


def destination_counts(events: DataFrame, event_type: str, start, end) -> DataFrame:
    """Events of one type per destination with event time in ``[start, end]``."""
    kept = with_present(events.where(F.col("event_type") == event_type), "location")
    return in_range(kept, start, end).groupBy("location").agg(F.count(F.lit(1)).alias("count"))


def top_destinations(events: DataFrame, event_type: str, start, end, k: int = 3) -> DataFrame:
    """The ``k`` destinations with most events of a type, ranked 1..k; ties go
    to the destination first in code-point order."""
    counts = destination_counts(events, event_type, start, end)
    top = counts.orderBy(F.desc("count"), F.asc("location")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("location")))
    return top.select(rank.cast("int").alias("rank"), "location", "count")


def top_destination(events: DataFrame, event_type: str, start, end) -> DataFrame:
    """The single destination with most events of a type; no row when none match."""
    counts = destination_counts(events, event_type, start, end)
    return counts.orderBy(F.desc("count"), F.asc("location")).limit(1)


def with_stay_days(bookings: DataFrame) -> DataFrame:
    """Add ``stay_days``: floored whole days between the stay dates, or null."""
    return bookings.withColumn("stay_days", stay_days("check_in_date", "check_out_date"))


def average_stay(events: DataFrame, start, end) -> DataFrame:
    """Mean length of stay per destination over bookings made in ``[start, end]``.

    Bookings with unusable or reversed dates are skipped; zero-day stays count.
    The mean is returned unrounded together with its sum and count.
    """
    bookings = with_present(
        events.where(F.col("event_type") == BOOKING), "location", "check_in_date", "check_out_date"
    )
    stays = with_stay_days(in_range(bookings, start, end)).where(F.col("stay_days") >= 0)
    return (
        stays.groupBy("location")
        .agg(F.sum("stay_days").cast("bigint").alias("total_days"), F.count(F.lit(1)).alias("bookings"))
        .withColumn("avg_days", F.col("total_days") / F.col("bookings"))
    )


def stay_length_distribution(events: DataFrame) -> DataFrame:
    """Bookings per destination and whole-day stay length, over bookings with
    usable, non-reversed stay dates."""
    bookings = with_present(events.where(F.col("event_type") == BOOKING), "location")
    stays = with_stay_days(bookings).where(F.col("stay_days") >= 0)
    return stays.groupBy("location", "stay_days").agg(F.count(F.lit(1)).alias("bookings"))


def booking_lead_time(events: DataFrame) -> DataFrame:
    """Per destination, how far ahead guests book: whole days from the booking
    event to check-in (floored), as mean, least and greatest, over bookings
    with an event time and a usable check-in date."""
    bookings = with_present(events.where(F.col("event_type") == BOOKING), "location", "timestamp")
    lead = micros_between(F.col("timestamp"), stay_instant(F.col("check_in_date")))
    days = F.floor(lead / F.lit(float(MICROS_PER_DAY))).cast("bigint")
    leads = bookings.select("location", days.alias("lead_days")).where(F.col("lead_days").isNotNull())
    return leads.groupBy("location").agg(
        F.count(F.lit(1)).alias("bookings"),
        (F.sum("lead_days") / F.count(F.lit(1))).alias("avg_lead_days"),
        F.min("lead_days").alias("min_lead_days"),
        F.max("lead_days").alias("max_lead_days"),
    )


def destination_sales_rank(events: DataFrame, start, end) -> DataFrame:
    """Destinations ranked by booking sales in a range (cents, descending), then
    bookings descending, then name."""
    bookings = in_range(
        with_present(events.where(F.col("event_type") == BOOKING), "location"), start, end
    )
    per_city = bookings.groupBy("location").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.coalesce(money_sum("total_price"), F.lit(0.0)).alias("sales"),
    )
    order = Window.orderBy(F.desc(F.round("sales", 2)), F.desc("bookings"), F.asc("location"))
    return per_city.select(
        F.row_number().over(order).cast("int").alias("rank"), "location", "bookings", "sales"
    )


def search_to_booking_conversion(events: DataFrame, start, end) -> DataFrame:
    """Per destination in a range: searches, bookings and bookings per search."""
    kept = in_range(
        with_present(events.where(F.col("event_type").isin(SEARCH, BOOKING)), "location"),
        start,
        end,
    )
    per_city = kept.groupBy("location").agg(
        F.count_if(F.col("event_type") == SEARCH).alias("searches"),
        F.count_if(F.col("event_type") == BOOKING).alias("bookings"),
    )
    return per_city.withColumn(
        "conversion",
        F.when(F.col("searches") > 0, F.col("bookings") / F.col("searches")),
    )


def window_top_destination(stats: DataFrame) -> DataFrame:
    """Per window, the destination with most bookings; ties go to the larger
    sales (in cents), then the name first in code-point order."""
    order = Window.partitionBy("time").orderBy(
        F.desc("bookings_volume"), F.desc(F.round("sales_volume", 2)), F.asc("destination_name")
    )
    return (
        stats.where(F.col("bookings_volume") > 0)
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select("time", "destination_name", "bookings_volume", "sales_volume")
    )


def stats_for_range(current: DataFrame, start, end) -> DataFrame:
    """Destination totals over windows starting in ``[start, end]``, read from
    the current statistics table."""
    return (
        in_range(current, start, end, column="time")
        .groupBy("destination_name")
        .agg(
            F.sum("search_volume").cast("bigint").alias("search_volume"),
            F.sum("bookings_volume").cast("bigint").alias("bookings_volume"),
            money_sum("sales_volume").alias("sales_volume"),
        )
    )


def booked_nights(events: DataFrame) -> DataFrame:
    """Per destination and night: bookings that stay over, and those arriving that day.

    A stay covers the nights from its check-in date up to the one before its
    check-out date.  Arrivals and departures are counted per day first and
    summed up along the calendar, so a long or popular stay costs two rows, not
    one per night.
    """
    first, last = F.to_date(stay_instant("check_in_date")), F.to_date(stay_instant("check_out_date"))
    bookings = with_present(events.where(F.col("event_type") == BOOKING), "location")
    stays = bookings.select("location", first.alias("first"), last.alias("last")).where(F.col("first") < F.col("last"))
    ends = F.explode(
        F.array(
            F.struct(F.col("first").alias("day"), F.lit(1).alias("arrived"), F.lit(0).alias("departed")),
            F.struct(F.col("last").alias("day"), F.lit(0).alias("arrived"), F.lit(1).alias("departed")),
        )
    )
    days = stays.select("location", ends.alias("e")).groupBy("location", "e.day").agg(
        F.sum("e.arrived").alias("arrivals"), F.sum("e.departed").alias("departures")
    )
    calendar = Window.partitionBy("location").orderBy("day")
    spans = days.select(
        "location",
        "day",
        "arrivals",
        F.sum(F.col("arrivals") - F.col("departures")).over(calendar).alias("bookings"),
        F.lead("day").over(calendar).alias("next"),
    ).where(F.col("bookings") > 0)
    nights = F.explode(F.sequence("day", F.date_sub("next", 1)))
    return spans.withColumn("night", nights).select(
        "location", "night", "bookings", F.when(F.col("night") == F.col("day"), F.col("arrivals")).otherwise(0).alias("arrivals")
    )
