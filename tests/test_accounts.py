"""Booking ledger, spellings, retention and erasure on small rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from roomflow.operators.bookings import LEDGER_FIELDS, booking_ledger
from roomflow.operators.messages import names_any
from roomflow.operators.retention import user_retention
from roomflow.operators.spellings import destination_spellings
from roomflow.sources.messages import parse_messages
from roomflow.streaming import jobs
from roomflow.streaming.compaction import CompactableArchive
from tests.helpers import messages_df

DRAIN = {"availableNow": True}


def _ledger(spark, payloads):
    fields = ("timestamp", "event_type", "booking_id", *LEDGER_FIELDS)
    sent = parse_messages(messages_df(spark, payloads), keep=("partition", "offset", ("timestamp", "sent_at")), fields=fields)
    return {r.booking_id: r for r in booking_ledger(sent).collect()}


def test_ledger_takes_the_first_message_and_any_cancellation(spark):
    book = lambda key, **more: {"event_type": "complete_booking", "booking_id": key, "timestamp": "2026-03-05T09:00:00"} | more
    cancel = lambda key, **more: {"event_type": "cancel_booking", "booking_id": key} | more
    sent = [
        cancel("early", timestamp="2026-03-05T08:00:00"), book("early", hotel_id="h1"),
        book("kept", location=None, total_price=5.0), book("kept", location="Oslo", total_price=9.0),
        cancel("undated"), book("undated"), cancel("alone", timestamp="bad"),
        {"event_type": "booking", "booking_id": "other type"}, book(None), None,
    ]
    rows = _ledger(spark, sent)
    assert {k: r.status for k, r in rows.items()} == {"early": "cancelled", "kept": "booked", "undated": "cancelled", "alone": "unmatched"}
    assert (rows["kept"].location, rows["kept"].total_price) == (None, 5.0)
    assert rows["early"].hotel_id == "h1" and rows["early"].cancelled_at.hour == 8
    assert rows["undated"].cancelled_at is None and rows["alone"].booked_at is None
    assert _ledger(spark, sent + sent) == rows


def test_spellings_share_the_most_frequent_name(spark):
    places = ["Oslo"] * 2 + [" Oslo", "OSLO", "OSLO", "OSLO ", "Zürich", "ZÜRICH", "Zurich", "New  York", "new york", "", "  ", "\tOslo", None]
    rows = {r.location: (r.destination, r.events) for r in destination_spellings(spark.createDataFrame([(p,) for p in places], "location string")).collect()}
    assert rows == {
        "Oslo": ("OSLO", 2), " Oslo": ("OSLO", 1), "OSLO": ("OSLO", 2), "OSLO ": ("OSLO", 1),  # three events each; O-S sorts first
        "Zürich": ("ZÜRICH", 1), "ZÜRICH": ("ZÜRICH", 1), "Zurich": ("Zurich", 1),
        "New  York": ("New  York", 1), "new york": ("new york", 1), "": ("", 1), "  ": ("", 1), "\tOslo": ("\tOslo", 1),
    }


def test_retention_counts_each_user_once_a_day(spark):
    visits = [("a", 1), ("a", 1), ("a", 3), ("b", 1), ("b", 2), ("c", 2), ("d", None), (None, 1)]
    events = spark.createDataFrame([(u, d and f"2026-03-0{d} 23:59:59") for u, d in visits], "user_id string, timestamp string").withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    rows = sorted((r.first_day.day, r.days_later, r.users, r.new_users, r.share) for r in user_retention(events).collect())
    assert rows == [(1, 0, 2, 2, 1.0), (1, 1, 1, 2, 0.5), (1, 2, 1, 2, 0.5), (2, 0, 1, 1, 1.0)]
    assert user_retention(events.limit(0)).count() == 0


def test_erasure_leaves_nothing_and_the_stream_goes_on(spark, scratch_dir):
    source, path = f"{scratch_dir}/source", f"{scratch_dir}/archive"
    archive = CompactableArchive(spark, path)

    def fill(*users):
        payloads = [{"user_id": u, "event_type": "page_view", "timestamp": f"2026-03-0{5 + i % 2}T10:00:00"} for i, u in enumerate(users)]
        messages_df(spark, payloads).coalesce(1).write.mode("append").parquet(source)
        archive.start(jobs.event_stream(jobs.message_stream(spark, source)), f"{scratch_dir}/checkpoint", DRAIN).awaitTermination()

    def stored_users():
        files = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").option("pathGlobFilter", "*.parquet")
        return {r.user_id for r in files.parquet(path).select("user_id").collect()} - {None}

    fill("ann", "bob", "ann", None)
    archive.compact()
    fill("ann", "annika", "bob")
    counts = {r.archive_date.day: (r.removed, r.remaining) for r in archive.erase(["ann"]).collect()}
    assert counts == {5: (3, 1), 6: (0, 3)}
    assert stored_users() == {"bob", "annika"} and archive.replaced() == []
    assert archive.erase(["ann"]).where("removed > 0").isEmpty()
    fill("carl")
    assert sorted(r.user_id or "" for r in archive.read().collect()) == ["", "annika", "bob", "bob", "carl"]
    # Another process may not delete these folders; it lists them.
    other = CompactableArchive(spark, path)
    other.erase(["bob"])
    assert other.read().where("user_id = 'bob'").isEmpty() and len(other.replaced()) == 2


def test_broken_messages_that_name_a_user(spark):
    rows = messages_df(spark, [b'{"user_id": "ann', b"\xff ann \xfe", b"an n", None, b""])
    assert [r[0] for r in rows.select(names_any("value", ["zoe", "ann"])).collect()] == [True, True, False, False, False]
    assert not any(r[0] for r in rows.select(names_any("value", [])).collect())
    with pytest.raises(ValueError, match="empty"):
        names_any("value", [""])
