"""Nightly corrections outlast later triggers and are applied once."""

from datetime import datetime

from roomflow.operators.metrics import destination_stats
from roomflow.streaming import corrections, jobs
from tests.helpers import messages_df

DRAIN = {"availableNow": True}


def _booking(time, total, city="Oslo"):
    return {"timestamp": f"2026-03-05T{time}:00", "event_type": "complete_booking", "location": city, "total_price": total}


def test_corrections_outlast_later_triggers(spark, scratch_dir):
    source, log, fixes, current = (f"{scratch_dir}/{x}" for x in ("source", "changelog", "corrections", "current"))

    def deliver(payloads, hour):
        messages_df(spark, payloads, start=datetime(2026, 3, 5, hour)).coalesce(1).write.mode("append").parquet(source)
        events = jobs.event_stream(jobs.message_stream(spark, source), keep=(), fields=jobs.STATS_FIELDS)
        jobs.start_destination_stats(events, log, f"{scratch_dir}/checkpoint", DRAIN).awaitTermination()
        corrections.start_corrected_stats(spark, log, fixes, current, f"{scratch_dir}/merge", DRAIN).awaitTermination()

    archived = lambda: jobs.event_stream(spark.read.parquet(source))
    table = lambda: sorted(jobs.read_current(spark, current).select(*jobs.CHANGELOG_COLUMNS).collect())
    everything = lambda: sorted(destination_stats(archived()).collect())

    deliver([_booking("08:00", 10.1), _booking("12:00", 20.2)], 12)
    deliver([_booking("08:05", 5.05), _booking("08:05", 7.0, "Rome"), _booking("12:05", 1.0)], 13)
    assert table() != everything()  # two events came too late
    for _ in range(2):
        corrections.correct_from_archive(archived(), log, fixes, current)
        assert table() == everything()
    deliver([_booking("12:10", 3.0)], 14)  # the same day again
    assert table() == everything()
    corrections.correct_from_archive(archived(), log, fixes, current)
    assert table() == everything()
