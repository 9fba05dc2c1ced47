"""Session analytics: context, flow classes, summaries.

Sessions are the events sharing a ``session_id``; they are never derived from
time gaps.  Within a session, events are ordered by event time, then by their
message position (partition, offset), so ties are broken the same way on
every run.  Events without an event time have no place in that order.

The flow, summary and cart queries are hash aggregates per session, combined
map-side.  The context query is a chunked running scan, so no session is ever
gathered into a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.parsing import campaign, large_money, money, money_total
from roomflow.functions.time import parse_duration_micros, seconds_between
from roomflow.session import materialize
from roomflow.schema import (
    ADD_TO_CART,
    BOOKING,
    CONTEXT_RESET_TYPES,
    SEARCH,
    VIEW_HOTEL,
)

ORDER_COLUMNS = ("timestamp", "partition", "offset")
FLOWS = ("browse_and_book", "browse_and_leave", "quick_exit")


def _position(order=ORDER_COLUMNS) -> Column:
    return F.struct(*[F.col(c) for c in order])


def ordered_events(events: DataFrame) -> DataFrame:
    """Session events that have a place in the session order."""
    return events.where(F.col("session_id").isNotNull() & F.col("timestamp").isNotNull())


def flow_class(has_booking: Column, has_search: Column) -> Column:
    """The flow class from whether a session booked and whether it searched."""
    return (
        F.when(has_booking, F.lit(FLOWS[0]))
        .when(has_search, F.lit(FLOWS[1]))
        .otherwise(F.lit(FLOWS[2]))
    )


def session_flags(events: DataFrame) -> DataFrame:
    """Per session: whether it booked and whether it searched, any event time."""
    return (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.max(F.col("event_type") == BOOKING).alias("has_booking"),
            F.max(F.col("event_type") == SEARCH).alias("has_search"),
        )
    )


def session_flows(events: DataFrame) -> DataFrame:
    """Sessions per flow class: booked, left after a search, or quick exit."""
    flags = session_flags(events)
    flows = flags.select(
        flow_class(F.coalesce("has_booking", F.lit(False)), F.coalesce("has_search", F.lit(False))).alias("flow")
    )
    return flows.groupBy("flow").agg(F.count(F.lit(1)).alias("sessions"))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session: user, first and last event time, duration, size,
    searches, bookings and flow class."""
    # Counting per session and user first leaves few rows, and keeps the text
    # minimum, which needs sorted input, away from the events.
    per_user = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id", "user_id")
        .agg(
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == SEARCH).alias("searches"),
            F.count_if(F.col("event_type") == BOOKING).alias("bookings"),
        )
    )
    per = per_user.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *[F.sum(c).alias(c) for c in ("events", "searches", "bookings")],
    )
    return per.select(
        "session_id",
        "user_id",
        "first_time",
        "last_time",
        seconds_between(F.col("first_time"), F.col("last_time")).alias("duration_seconds"),
        "events",
        "searches",
        "bookings",
        flow_class(F.col("bookings") > 0, F.col("searches") > 0).alias("flow"),
    )


def session_context(
    events: DataFrame, order=ORDER_COLUMNS, chunk: str = "1 hour", target_rows: int = 1_000_000
) -> DataFrame:
    """Attach the session's search context to every ordered event.

    A segment ends after each booking, cancellation or logout.  ``ctx_*``
    search fields come from the latest search at or before the event in its
    segment; ``ctx_hotel_id`` from the latest hotel view after that search (or
    since the segment start).  A resetting event keeps its own context.

    Each value is a running maximum over the session order (of the latest
    reset, search and view positions), so it is computed as a parallel prefix
    scan: a session is cut into pieces that follow each other, each piece is
    summed up by its maxima, the maxima of earlier pieces are carried into each
    piece, and the running window runs within a piece only.  A piece is a
    stretch of event time of length ``chunk``; where a session has more than
    ``target_rows`` events in one, these are dealt out in order of position,
    about ``target_rows`` to a piece.  However many events a session holds, and
    however densely, they are spread over many tasks.
    """
    step = parse_duration_micros(chunk)
    is_search = F.col("event_type") == SEARCH
    is_view = F.col("event_type") == VIEW_HOTEL
    is_reset = F.col("event_type").isin(*CONTEXT_RESET_TYPES)
    pos = _position(order)
    search = F.struct(
        pos.alias("pos"),
        F.col("location").alias("location"),
        F.col("check_in_date").alias("check_in_date"),
        F.col("check_out_date").alias("check_out_date"),
        F.col("num_guests").alias("num_guests"),
    )
    micros = F.unix_micros("timestamp")
    marked = materialize(
        ordered_events(events).select(
            *order,
            "session_id",
            "event_type",
            F.floor(micros / F.lit(float(step))).cast("bigint").alias("_span"),
            F.when(is_reset, pos).alias("_reset"),
            F.when(is_search, search).alias("_search"),
            F.when(is_view, F.struct(pos.alias("pos"), F.col("hotel_id").alias("hotel_id"))).alias("_view"),
        )
    )
    # One aggregate per (session, span) gives both the span's size and its
    # maxima, which serve as they are for all spans of one piece.
    maxima = [F.max("_reset").alias("_c_reset"), F.max("_search").alias("_c_search"), F.max("_view").alias("_c_view")]
    span = F.col("_span") * F.lit(1 << 32)
    spans = materialize(marked.groupBy("session_id", "_span").agg(F.count(F.lit(1)).alias("_n"), *maxima))
    busy = spans.where(F.col("_n") > target_rows)
    chunks = spans.where(F.col("_n") <= target_rows).select("session_id", span.alias("_chunk"), "_c_reset", "_c_search", "_c_view")
    busy_rows = busy.agg(F.sum("_n")).first()[0]
    keys = ["session_id", "_chunk"]
    if busy_rows:
        # Few spans can hold more than target_rows events, so their table is small.
        busy = busy.select("session_id", "_span")
        dealt = marked.join(busy, ["session_id", "_span"]).repartitionByRange(2 + busy_rows // target_rows, "session_id", *order)
        dealt = materialize(dealt.withColumn("_chunk", span + F.spark_partition_id()))
        chunks = chunks.unionByName(dealt.groupBy(*keys).agg(*maxima))
        marked = marked.join(busy, ["session_id", "_span"], "left_anti").withColumn("_chunk", span).unionByName(dealt)
    else:
        marked = marked.withColumn("_chunk", span)
    earlier = Window.partitionBy("session_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select(
        *keys,
        F.max("_c_reset").over(earlier).alias("_k_reset"),
        F.max("_c_search").over(earlier).alias("_k_search"),
        F.max("_c_view").over(earlier).alias("_k_view"),
    )
    w = Window.partitionBy(*keys).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    scanned = marked.join(carry, keys).select(
        *order,
        "session_id",
        "event_type",
        F.greatest("_k_reset", F.max("_reset").over(before)).alias("_r"),
        F.greatest("_k_search", F.max("_search").over(upto)).alias("_s"),
        F.greatest("_k_view", F.max("_view").over(upto)).alias("_v"),
    )
    # A missing marker sorts before every position.
    after_reset = lambda p: F.col("_r").isNull() | (p > F.col("_r"))
    search_ok = F.col("_s").isNotNull() & after_reset(F.col("_s.pos"))
    view_ok = (
        F.col("_v").isNotNull()
        & after_reset(F.col("_v.pos"))
        & (F.col("_s").isNull() | (F.col("_v.pos") > F.col("_s.pos")))
    )
    return scanned.select(
        *[c for c in order if c != "timestamp"],
        "session_id",
        "timestamp",
        "event_type",
        F.when(search_ok, F.col("_s.location")).alias("ctx_location"),
        F.when(search_ok, F.col("_s.check_in_date")).alias("ctx_check_in_date"),
        F.when(search_ok, F.col("_s.check_out_date")).alias("ctx_check_out_date"),
        F.when(search_ok, F.col("_s.num_guests")).alias("ctx_num_guests"),
        F.when(view_ok, F.col("_v.hotel_id")).alias("ctx_hotel_id"),
    )


def cart_abandonment(events: DataFrame, order=ORDER_COLUMNS) -> DataFrame:
    """Per destination of a session's last cart event: carted sessions, those
    that never booked, and the abandonment rate.

    Cart events need an event time to have a last one; any booking event of the
    session counts as booked, also one without a usable time.
    """
    is_cart = (F.col("event_type") == ADD_TO_CART) & F.col("timestamp").isNotNull()
    is_booking = F.col("event_type") == BOOKING
    per_session = events.where(F.col("session_id").isNotNull() & (is_cart | is_booking)).groupBy("session_id").agg(
        F.max_by(F.when(is_cart, F.col("location")), F.when(is_cart, _position(order))).alias("location"),
        F.max(is_cart).alias("carted"),
        F.max(is_booking).alias("booked"),
    )
    return (
        per_session.where(F.col("carted"))
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("carted_sessions"),
            F.count_if(~F.col("booked")).alias("abandoned_sessions"),
        )
        .withColumn("abandonment_rate", F.col("abandoned_sessions") / F.col("carted_sessions"))
    )


def campaign_conversion(events: DataFrame) -> DataFrame:
    """Per marketing campaign: the sessions it brought, how many booked, and their sales.

    A session belongs to the first campaign that one of its page URLs names, in
    session order with events without a time last; sessions without a campaign
    form a row of their own (null).
    """
    is_booking = F.col("event_type") == BOOKING
    named = events.where(F.col("session_id").isNotNull()).withColumn("campaign", campaign("page_url"))
    place = F.struct(F.col("timestamp").isNull().alias("untimed"), *[F.col(c) for c in ORDER_COLUMNS])
    # Events that name no campaign, nearly all, shrink to one row per session
    # here, so the ordered minimum below sees few rows.
    parts = named.groupBy("session_id", "campaign", F.when(F.col("campaign").isNotNull(), place).alias("place")).agg(
        F.count_if(is_booking).alias("bookings"),
        F.sum(F.when(is_booking, money("total_price"))).alias("exact"),
        F.sum(F.when(is_booking, large_money("total_price"))).alias("large"),
    )
    per_session = parts.groupBy("session_id").agg(
        F.min_by("campaign", "place").alias("campaign"),
        (F.sum("bookings") > 0).alias("booked"),
        F.sum("exact").alias("exact"),
        F.sum("large").alias("large"),
    )
    return per_session.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("booked").alias("booked_sessions"),
        F.coalesce(money_total(F.sum("exact"), F.sum("large")), F.lit(0.0)).alias("sales"),
    )


def hotels_viewed_together(events: DataFrame, k: int = 10, block: int = 1000) -> DataFrame:
    """For each hotel, the ``k`` others viewed in most of the same sessions.

    Ties go to the id first in code-point order.  A session that viewed more
    than ``block`` hotels is paired in blocks, so that one client that opens
    every page keeps many tasks busy instead of one.
    """
    viewed = (
        events.where((F.col("event_type") == VIEW_HOTEL) & F.col("session_id").isNotNull() & F.col("hotel_id").isNotNull())
        .select("session_id", "hotel_id")
        .distinct()
    )
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("session_id")) / F.lit(block)).cast("int")
    viewed = viewed.withColumn("blocks", blocks)
    one = viewed.select("session_id", F.col("hotel_id").alias("a"), F.pmod(F.hash("hotel_id"), "blocks").alias("block"))
    other = viewed.select(
        "session_id", F.col("hotel_id").alias("b"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )
    pairs = (
        one.join(other, ["session_id", "block"]).where(F.col("a") < F.col("b"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions"))
    )
    both = F.explode(F.array(*[F.struct(F.col(x).alias("hotel_id"), F.col(y).alias("other_hotel_id")) for x, y in ("ab", "ba")]))
    order = Window.partitionBy("hotel_id").orderBy(F.desc("sessions"), F.asc("other_hotel_id"))
    return (
        pairs.select(both.alias("p"), "sessions").select("p.*", "sessions")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("hotel_id", "rank", "other_hotel_id", "sessions")
    )
