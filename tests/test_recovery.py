"""Open windows recovered from a checkpoint equal the last changelog rows."""

from datetime import datetime

from pyspark.sql import functions as F

from roomflow.operators.changelog import latest_stats
from roomflow.streaming import jobs, recovery
from tests.helpers import messages_df

DRAIN = {"availableNow": True}


def _search(time, total=None):
    kind = "complete_booking" if total else "search_hotels"
    return {"timestamp": f"2026-03-05T{time}:00", "event_type": kind, "location": "Oslo", "total_price": total}


def test_open_windows_come_back_and_the_stream_goes_on(spark, scratch_dir):
    source, log, checkpoint = (f"{scratch_dir}/{x}" for x in ("source", "changelog", "checkpoint"))

    def deliver(payloads, hour):
        messages_df(spark, payloads, start=datetime(2026, 3, 5, hour)).coalesce(1).write.mode("append").parquet(source)
        events = jobs.event_stream(jobs.message_stream(spark, source), keep=(), fields=jobs.STATS_FIELDS)
        jobs.start_destination_stats(events, log, checkpoint, DRAIN).awaitTermination()

    deliver([_search("08:00"), _search("12:10"), _search("12:20", 10.25), _search("12:20", 2e13)], 13)
    deliver([_search("12:25", 1.5), _search("13:10")], 14)
    reached = datetime(2026, 3, 5, 12, 40)
    lost = latest_stats(jobs.read_changelog(spark, log)).where(F.col("time") + F.expr("INTERVAL 50 MINUTES") > F.lit(reached))
    restored = recovery.restore_current_stats(spark, checkpoint, f"{scratch_dir}/current")
    columns = jobs.CHANGELOG_COLUMNS
    assert sorted(restored.select(*columns).collect()) == sorted(lost.select(*columns).collect()) and restored.count() == 2
    deliver([_search("13:15")], 15)
    assert jobs.read_changelog(spark, log).agg(F.max("search_volume")).first()[0] == 2
