"""Parsing edge cases: every message yields a row; bad ones yield nulls."""

from pyspark.sql import functions as F

from roomflow.operators import metrics, reports
from roomflow.operators.normalize import normalize_event_types
from roomflow.operators.messages import validate_messages
from roomflow.sources.messages import parse_messages
from tests.helpers import messages_df

# Made-up messages covering quoted and bare numbers, nulls, reversed and
# timed stay dates, a cart event with a location, junk and truncated JSON.
EDGE_LINES = [
    '{"timestamp":"2025-06-13T10:05:00","event_type":"search_hotels","location":"Paris","num_guests":"2","adjusted_timestamp":"2025-06-13T10:05:00"}',
    '{"timestamp":"2025-06-13T10:10:00","event_type":"complete_booking","location":"Paris","total_price":100.0,"check_in_date":"2025-07-01","check_out_date":"2025-07-04"}',
    '{"timestamp":"2025-06-13T10:20:00","event_type":"complete_booking","location":"Paris","total_price":"50.5","check_in_date":"2025-07-01","check_out_date":"2025-07-01"}',
    '{"timestamp":"2025-06-13T10:21:00.123456","event_type":"search_hotels","location":"Rome"}',
    '{"timestamp":"2025-06-13T10:30:00","event_type":"complete_booking","location":"Rome","total_price":null,"check_in_date":"2025-07-05","check_out_date":"2025-07-01"}',
    '{"timestamp":"2025-06-13T10:40:00","event_type":"complete_booking","location":"Rome","total_price":200.0,"check_in_date":"2025-07-01T15:00:00","check_out_date":"2025-07-03T10:00:00"}',
    '{"timestamp":"2025-06-13T10:45:00","event_type":"complete_booking","location":null,"total_price":75.0}',
    '{"timestamp":"2025-06-13T10:50:00","event_type":"add_to_cart","location":"Rome","price":"80"}',
    '{"timestamp":"2025-06-13T11:15:00","event_type":"complete_booking","location":"Tokyo","total_price":10.0,"check_in_date":"2025-07-01","check_out_date":"2025-7-9"}',
    '{"timestamp":"2025-06-13T23:59:59.500000","event_type":"complete_booking","location":"Tokyo","total_price":20.0,"check_in_date":"2025-07-01","check_out_date":"2025-07-08"}',
    '{"timestamp":"junk","event_type":"search_hotels","location":"Paris"}',
    "{oops",
]
DAY = ("2025-06-13 00:00:00", "2025-06-13 23:59:59")


def _events(spark):
    return normalize_event_types(parse_messages(messages_df(spark, EDGE_LINES)))


def test_every_message_gives_a_row(spark):
    rows = parse_messages(messages_df(spark, EDGE_LINES)).collect()
    assert len(rows) == 12
    assert rows[-1].user_id is None and rows[-1].timestamp is None and rows[-1].event_type is None
    assert rows[0].num_guests == 2
    assert rows[2].total_price == 50.5 and rows[1].total_price == 100.0
    assert rows[3].timestamp.microsecond == 123456
    assert rows[10].timestamp is None and rows[10].location == "Paris"


def test_destination_stats_of_edge_messages(spark):
    got = {
        (r.time.strftime("%H:%M"), r.destination_name): (r.search_volume, r.bookings_volume, r.sales_volume)
        for r in metrics.destination_stats(_events(spark)).collect()
    }
    assert got == {
        ("09:30", "Paris"): (1, 1, 100.0),
        ("10:20", "Paris"): (0, 1, 50.5),
        ("10:20", "Rome"): (1, 2, 200.0),
        ("11:10", "Tokyo"): (0, 1, 10.0),
        ("23:40", "Tokyo"): (0, 1, 20.0),
    }


def test_reports_of_edge_messages(spark):
    ev = _events(spark)
    top_booking = reports.top_destination(ev, "booking", *DAY).collect()
    assert [(r.location, r["count"]) for r in top_booking] == [("Paris", 2)]
    top_search = reports.top_destination(ev, "search", *DAY).collect()
    assert [(r.location, r["count"]) for r in top_search] == [("Paris", 1)]
    stays = {r.location: (r.total_days, r.bookings, r.avg_days) for r in reports.average_stay(ev, *DAY).collect()}
    assert stays == {"Paris": (3, 2, 1.5), "Rome": (1, 1, 1.0)}


def test_closed_range_excludes_half_second_past_end(spark):
    counts = reports.destination_counts(_events(spark), "booking", *DAY).collect()
    assert {r.location: r["count"] for r in counts} == {"Paris": 2, "Rome": 2, "Tokyo": 1}


def test_text_numbers_and_bad_payloads(spark):
    payloads = [
        {"timestamp": "2026-03-02T00:00:00", "num_guests": "4.0", "price": "NA", "total_price": "1e2"},
        {"timestamp": "2026-02-30T00:00:00", "num_guests": 12, "price": 361.5},
        {"timestamp": "2026-03-02 00:00:00", "location": "Zürich", "event_type": "SEARCH_HOTELS"},
        b"\xff\xfe\x00garbled\x81",
        None,
        "[1, 2]",
        "ping",
    ]
    rows = normalize_event_types(parse_messages(messages_df(spark, payloads))).collect()
    assert rows[0].num_guests is None and rows[0].price is None and rows[0].total_price == 100.0
    assert rows[1].timestamp is None and rows[1].num_guests == 12 and rows[1].price == 361.5
    assert rows[2].timestamp is None and rows[2].location == "Zürich" and rows[2].event_type == "SEARCH_HOTELS"
    assert all(r.event_type is None and r.user_id is None for r in rows[3:])
    outcomes = {r.outcome: r.messages for r in validate_messages(messages_df(spark, payloads)).collect()}
    assert outcomes == {"ok": 1, "bad_timestamp": 2, "not_json": 3, "null_value": 1}


def test_two_decimals_is_display_only(spark):
    from roomflow.functions import two_decimals

    row = spark.range(1).select(two_decimals(F.lit(9.666666)).alias("t"), F.lit(9.666666).alias("v")).first()
    assert row.t == "9.67" and row.v == 9.666666


def test_top_k_and_empty_ranges(spark):
    ev = _events(spark)
    top = [tuple(r) for r in reports.top_destinations(ev, "booking", *DAY, k=5).collect()]
    assert top == [(1, "Paris", 2), (2, "Rome", 2), (3, "Tokyo", 1)]
    assert reports.top_destinations(ev, "booking", "2030-01-01 00:00:00", "2030-01-01 23:59:59").count() == 0
    assert reports.top_destination(ev, "search", "2030-01-01 00:00:00", "2030-01-01 23:59:59").count() == 0


def test_sales_rank_orders_by_cents_then_bookings_then_name(spark):
    ev = _events(spark)
    ranked = [tuple(r) for r in reports.destination_sales_rank(ev, "2025-06-13 00:00:00", "2025-06-13 23:59:59.999999").collect()]
    assert ranked == [(1, "Rome", 2, 200.0), (2, "Paris", 2, 150.5), (3, "Tokyo", 2, 30.0)]
