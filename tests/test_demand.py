"""Campaigns, booked nights, hotels viewed together and corrected statistics, worked out by hand."""

from datetime import date, datetime

import pytest

from roomflow.functions import parsing
from roomflow.operators import reports, sessions
from roomflow.plans import batch, stream
from roomflow.streaming import jobs

FIELDS = "partition int, offset long, session_id string, timestamp timestamp, event_type string, page_url string, total_price double"
T = datetime(2026, 3, 2, 10)


@pytest.mark.parametrize(
    "url, name",
    [
        ("/a?utm_campaign=spring", "spring"),
        ("/a?x=1&utm_campaign=&utm_campaign=b%20c&utm_campaign=d#e", "b%20c"),
        ("/a?my_utm_campaign=no", None),
        ("/a#b&utm_campaign=no", None),
        ("/a?x=1#y&utm_campaign=no", None),
        ("/a?b?utm_campaign=no", None),
        (None, None),
    ],
)
def test_campaign_of_a_url(spark, url, name):
    assert spark.createDataFrame([(url,)], "url string").select(parsing.campaign("url")).first()[0] == name


def test_sessions_belong_to_their_first_campaign(spark):
    rows = [
        (0, 0, "s", None, "page_view", "/?utm_campaign=untimed", None),
        (0, 2, "s", T, "page_view", "/?utm_campaign=late", None),
        (0, 1, "s", T, "booking", "/?utm_campaign=first", 2e12),
        (0, 3, "s", T, "booking", "/", 5.0),
        (0, 4, "t", T, "page_view", "/", None),
        (0, 5, "u", T, "page_view", "/?utm_campaign=first", None),
        (0, 6, None, T, "booking", "/?utm_campaign=first", 1.0),
    ]
    result = sessions.campaign_conversion(spark.createDataFrame(rows, FIELDS)).collect()
    assert {tuple(r) for r in result} == {("first", 2, 1, 2000000000005.0), (None, 1, 0, 0.0)}


def test_nights_between_check_in_and_check_out(spark):
    rows = [
        ("booking", "Rome", "2026-04-01", "2026-04-04"),
        ("booking", "Rome", "2026-04-03T23:00", "2026-04-04 01:00"),
        ("booking", "Rome", "2026-04-06", "2026-04-07"),
        ("booking", "Rome", "2026-04-09", "2026-04-09"),
        ("booking", "Rome", "2026-04-09", "2026-04-08"),
        ("booking", "Rome", "TBD", "2026-04-08"),
        ("booking", None, "2026-04-01", "2026-04-02"),
        ("search", "Rome", "2026-04-01", "2026-04-02"),
    ]
    events = spark.createDataFrame(rows, "event_type string, location string, check_in_date string, check_out_date string")
    nights = sorted((r.night, r.bookings, r.arrivals) for r in reports.booked_nights(events).collect())
    assert nights == [
        (date(2026, 4, 1), 1, 1), (date(2026, 4, 2), 1, 0), (date(2026, 4, 3), 2, 1), (date(2026, 4, 6), 1, 1),
    ]


@pytest.mark.parametrize("block", [1, 2, 1000])
def test_hotels_viewed_in_the_same_sessions(spark, block):
    views = {"s": "AABC", "t": "AB", "u": "D", None: "AD"}
    rows = [(s, "view_hotel_details", h) for s, hotels in views.items() for h in hotels] + [("u", "booking", "A")]
    events = spark.createDataFrame(rows, "session_id string, event_type string, hotel_id string")
    result = sorted(tuple(r) for r in sessions.hotels_viewed_together(events, 1, block).collect())
    assert result == [("A", 1, "B", 2), ("B", 1, "A", 2), ("C", 1, "A", 1)]


def test_a_second_correction_changes_nothing(spark, data_root):
    base = f"{data_root}/sf0.001"
    current, archive = batch.build_current_stats(spark, base), stream.run_raw_archive(spark, base)
    assert not stream.correct_late_stats(spark, base, current, archive).isEmpty()
    assert stream.correct_late_stats(spark, base, current, archive).isEmpty()
    columns = jobs.CHANGELOG_COLUMNS
    table, whole = jobs.read_current(spark, current).select(*columns), batch.batch_destination_stats(spark, base)
    assert table.exceptAll(whole).isEmpty() and whole.exceptAll(table).isEmpty()
