"""Event schemas and names shared by every operator."""

from pyspark.sql import types as T

# Header fields of every event, in export order.
HEADER_FIELDS = ("user_id", "session_id", "timestamp", "event_type")

# Detail fields, in name order; the flat export writes them after the header.
DETAIL_FIELDS = (
    "booking_id",
    "check_in_date",
    "check_out_date",
    "hotel_id",
    "item_id",
    "location",
    "num_guests",
    "page_url",
    "payment_method",
    "price",
    "room_type",
    "total_price",
)

EVENT_FIELDS = HEADER_FIELDS + DETAIL_FIELDS

# Fields that are not text once an event is parsed.
TYPED_FIELDS = {
    "timestamp": T.TimestampType(),
    "num_guests": T.IntegerType(),
    "price": T.DoubleType(),
    "total_price": T.DoubleType(),
}

EVENT_SCHEMA = T.StructType(
    [T.StructField(f, TYPED_FIELDS.get(f, T.StringType())) for f in EVENT_FIELDS]
)

# The flat export as read: every column is text.
TEXT_EVENT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in EVENT_FIELDS])

# The flat export after its event time is parsed; the other columns stay text.
FLAT_EVENT_SCHEMA = T.StructType(
    [
        T.StructField(f, T.TimestampType() if f == "timestamp" else T.StringType())
        for f in EVENT_FIELDS
    ]
)

NESTED_EVENT_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in HEADER_FIELDS]
    + [T.StructField("event_details", T.MapType(T.StringType(), T.StringType()))]
)

# A topic record as a Kafka consumer (or a table copy of one) delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Event types as the site emits them, and the short names the metrics use.
SEARCH_HOTELS = "search_hotels"
COMPLETE_BOOKING = "complete_booking"
SEARCH = "search"
BOOKING = "booking"
VIEW_HOTEL = "view_hotel_details"
ADD_TO_CART = "add_to_cart"
PAGE_VIEW = "page_view"
ADD_PAYMENT = "add_payment_info"
CANCEL_BOOKING = "cancel_booking"
LOGOUT = "logout"

# Renaming applied before counting: exact, case-sensitive matches only.
SHORT_TYPE_NAMES = {SEARCH_HOTELS: SEARCH, COMPLETE_BOOKING: BOOKING}

# Events after which a session's search context is cleared.
CONTEXT_RESET_TYPES = (BOOKING, CANCEL_BOOKING, LOGOUT)

# The ordered booking funnel.
DEFAULT_FUNNEL = (PAGE_VIEW, SEARCH, ADD_TO_CART, BOOKING)

# Window, watermark and trigger of the destination statistics.
WINDOW = "50 minutes"
WATERMARK = "30 minutes"
TRIGGER = "10 minutes"
