"""Streaming jobs driven step by step through a file source.

Each step adds one file of messages and waits for the query to process it, so
the triggers are known.  The real stream is checked against hand-worked
results and against the batch changelog model run on the same schedule.
"""

import os
import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roomflow.operators import changelog as cl
from roomflow.operators.normalize import normalize_event_types
from roomflow.plans.stream import stored_archive
from roomflow.schema import MESSAGE_SCHEMA
from roomflow.sources.messages import parse_messages
from roomflow.streaming import jobs
from tests.helpers import message_rows

D = "2025-06-13T"
# Made-up steps: (event time, type, location, total) per message.
STEPS = [
    [("10:05", "search_hotels", "Paris", None), ("10:10", "complete_booking", "Paris", 100.0)],
    [("10:20", "complete_booking", "Paris", 50.5), ("15:00", "page_view", None, None)],
    [("11:15", "search_hotels", "Rome", None)],
    [("10:06", "search_hotels", "Paris", None)],
    [("10:25", "complete_booking", "Paris", 10.0)],
    [("12:30", "search_hotels", "Rome", None)],
    [("10:30", "complete_booking", "Paris", 999.0)],
]
EXPECTED_CHANGELOG = [
    ("09:30", "Paris", 1, 1, 100.0),
    ("10:20", "Paris", 0, 1, 50.5),
    ("11:10", "Rome", 1, 0, 0.0),
    ("10:20", "Paris", 0, 2, 60.5),
    ("12:00", "Rome", 1, 0, 0.0),
]


def _payload(t, kind, loc, total):
    p = {"user_id": "u1", "session_id": "s1", "timestamp": D + t + ":00", "event_type": kind}
    if loc:
        p["location"] = loc
    if total is not None:
        p["total_price"] = total
    return p


def _step_rows(step):
    offset = sum(len(s) for s in STEPS[:step])
    rows = message_rows([_payload(*m) for m in STEPS[step]], start=datetime(2025, 6, 13, 16, step))
    return [(p, o + offset, ts, tt, topic, k, v) for (p, o, ts, tt, topic, k, v) in rows]


def _write_step(spark, source, step):
    spark.createDataFrame(_step_rows(step), MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{source}/step={step}")


def _stream(spark, source):
    return jobs.message_stream(spark, source, recursiveFileLookup="true")


def _rows(df):
    return sorted(
        (r.time.strftime("%H:%M"), r.destination_name, r.search_volume, r.bookings_volume, r.sales_volume)
        for r in df.collect()
    )


def _run_steps(spark, source, run, steps, restart_after=None):
    q = None
    for step in steps:
        _write_step(spark, source, step)
        if q is None:
            q = jobs.start_destination_stats(
                jobs.event_stream(_stream(spark, source)), f"{run}/changelog", f"{run}/checkpoint",
                {"processingTime": "0 seconds"},
            )
        q.processAllAvailable()
        if restart_after is not None and step == restart_after:
            q.stop()
            q = None
    if q is not None:
        dropped = jobs.dropped_by_watermark(q)
        q.stop()
        return dropped
    return None


def test_micro_batches_follow_the_watermark(spark, scratch_dir):
    source, run = f"{scratch_dir}/source", f"{scratch_dir}/run"
    dropped = _run_steps(spark, source, run, range(len(STEPS)))
    changelog = spark.read.parquet(f"{run}/changelog")
    assert _rows(changelog) == sorted(EXPECTED_CHANGELOG)
    assert changelog.select("time", "destination_name").distinct().count() == 4
    assert dropped == 2
    latest = _rows(cl.latest_stats(changelog))
    assert latest == sorted([EXPECTED_CHANGELOG[i] for i in (0, 2, 3, 4)])


def test_late_rows_are_counted_beyond_the_reports_that_spark_keeps(spark, scratch_dir):
    late, kept = jobs.LateRows(), "spark.sql.streaming.numRecentProgressUpdates"
    spark.streams.addListener(late)
    spark.conf.set(kept, 1)
    try:
        _run_steps(spark, f"{scratch_dir}/source", f"{scratch_dir}/run", range(len(STEPS)))
        waited = time.monotonic() + 30
        while list(late.totals.values()) != [2] and time.monotonic() < waited:
            time.sleep(0.1)
    finally:
        spark.conf.unset(kept)
        spark.streams.removeListener(late)
    assert list(late.totals.values()) == [2]


def test_batch_model_matches_the_stream(spark):
    rows = [r for step in range(len(STEPS)) for r in _step_rows(step)]
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    events = normalize_event_types(parse_messages(msgs, keep=("partition", "offset")))
    step_of = {o: s for s in range(len(STEPS)) for (_, o, *_r) in _step_rows(s)}
    mapping = F.create_map(*[x for o, s in step_of.items() for x in (F.lit(o), F.lit(s))])
    events = events.withColumn("batch_id", mapping[F.col("offset")].cast("bigint"))
    assert _rows(cl.stats_changelog(events)) == sorted(EXPECTED_CHANGELOG)
    late = cl.late_dropped_events(events).collect()
    assert sorted((r.timestamp.strftime("%H:%M"), r.batch_id) for r in late) == [("10:06", 3), ("10:30", 6)]
    progress = {r.batch_id: (r.counted, r.dropped, r.updated_keys) for r in cl.watermark_progress(events).collect()}
    assert progress == {0: (2, 0, 1), 1: (1, 0, 1), 2: (1, 0, 1), 3: (1, 1, 0), 4: (1, 0, 1), 5: (1, 0, 1), 6: (1, 1, 0)}


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, scratch_dir):
    source, run = f"{scratch_dir}/source", f"{scratch_dir}/run"
    _run_steps(spark, source, run, range(len(STEPS)), restart_after=2)
    changelog = spark.read.parquet(f"{run}/changelog")
    assert _rows(changelog) == sorted(EXPECTED_CHANGELOG)


def test_raw_archive_keeps_every_message(spark, scratch_dir):
    source, run = f"{scratch_dir}/source", f"{scratch_dir}/run"
    for step in range(len(STEPS)):
        _write_step(spark, source, step)
    q = jobs.start_raw_archive(
        jobs.event_stream(_stream(spark, source)), f"{run}/archive", f"{run}/cp", {"availableNow": True}
    )
    q.awaitTermination()
    archived = spark.read.parquet(f"{run}/archive")
    assert archived.count() == 9
    assert archived.where(F.col("event_type") == "booking").count() == 4
    # A rerun with the same checkpoint adds nothing.
    q = jobs.start_raw_archive(
        jobs.event_stream(_stream(spark, source)), f"{run}/archive", f"{run}/cp", {"availableNow": True}
    )
    q.awaitTermination()
    assert spark.read.parquet(f"{run}/archive").count() == 9


def _merge(spark, run, checkpoint="merge-cp"):
    jobs.start_current_stats(
        spark, f"{run}/changelog", f"{run}/current", f"{run}/{checkpoint}", {"availableNow": True}
    ).awaitTermination()
    return jobs.read_current(spark, f"{run}/current")


def test_current_stats_merge_equals_latest(spark, scratch_dir):
    source, run = f"{scratch_dir}/source", f"{scratch_dir}/run"
    _run_steps(spark, source, run, range(3))
    assert _rows(_merge(spark, run)) == sorted(EXPECTED_CHANGELOG[:3])
    _run_steps(spark, source, run, range(3, len(STEPS)))
    want = sorted([EXPECTED_CHANGELOG[i] for i in (0, 2, 3, 4)])
    assert _rows(_merge(spark, run)) == want
    # Neither a run without news nor a new checkpoint on the old table changes it.
    assert _rows(_merge(spark, run)) == want
    assert _rows(_merge(spark, run, "another-cp")) == want


def test_changelog_refuses_another_checkpoint(spark, scratch_dir):
    source, run = f"{scratch_dir}/source", f"{scratch_dir}/run"
    _run_steps(spark, source, run, range(2))
    events = jobs.event_stream(_stream(spark, source))
    q = jobs.start_destination_stats(events, f"{run}/changelog", f"{run}/new-cp", {"availableNow": True})
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        q.awaitTermination()
    assert _rows(spark.read.parquet(f"{run}/changelog")) == sorted(EXPECTED_CHANGELOG[:2])


def test_backfill_resumes_from_saved_progress(spark, scratch_dir):
    source, run = f"{scratch_dir}/source", f"{scratch_dir}/run"
    from roomflow.plans.stream import backfill_totals

    for step in range(3):
        _write_step(spark, source, step)
    jobs.start_backfill(_stream(spark, source), f"{run}/progress", f"{run}/cp").awaitTermination()
    for step in range(3, len(STEPS)):
        _write_step(spark, source, step)
    jobs.start_backfill(_stream(spark, source), f"{run}/progress", f"{run}/cp").awaitTermination()
    totals = backfill_totals(spark.read.parquet(f"{run}/progress")).collect()
    assert [(r.partition, r.first_offset, r.last_offset, r.messages) for r in totals] == [(0, 0, 8, 9)]


def test_message_count_observed_per_trigger(spark, scratch_dir):
    source, run = f"{scratch_dir}/source", f"{scratch_dir}/run"
    for step in range(len(STEPS)):
        _write_step(spark, source, step)
    q = jobs.start_message_count(_stream(spark, source), f"{run}/counts", f"{run}/cp", {"availableNow": True})
    q.awaitTermination()
    observed = [p["observedMetrics"]["message_count"] for p in q.recentProgress if p.get("observedMetrics")]
    assert sum(int(m["messages"]) for m in observed) == 9
    stored = spark.read.parquet(f"{run}/counts").agg(F.sum("messages"), F.sum("parsed")).first()
    assert tuple(stored) == (9, 9)


def test_archive_to_another_data_source(spark, scratch_dir):
    source, run = f"{scratch_dir}/source", f"{scratch_dir}/run"
    for step in range(len(STEPS)):
        _write_step(spark, source, step)
    q = jobs.start_raw_archive(
        jobs.event_stream(_stream(spark, source)), f"{run}/json", f"{run}/cp", {"availableNow": True}, fmt="json"
    )
    q.awaitTermination()
    from roomflow.sources.archive import read_archive

    stored = read_archive(spark, f"{run}/json", fmt="json")
    assert stored.count() == 9
    assert stored.where(F.col("event_type") == "search").count() == 4


def test_batch_model_matches_a_real_stream_on_table_data(spark, data_root, scratch_dir):
    """Replay the smallest message table into a stream, one 12-hour send batch
    per trigger, and compare its changelog with the batch model."""
    import os

    from roomflow.plans.common import messages, sent_events

    base = os.path.join(data_root, "sf0.001")
    step = 12 * 3600 * 1_000_000
    from roomflow.session import materialize

    msgs = materialize(
        messages(spark, base).withColumn("_b", F.floor(F.unix_micros("timestamp") / F.lit(float(step)))).coalesce(1)
    )
    batches = sorted(r._b for r in msgs.select("_b").distinct().collect())
    source, run = f"{scratch_dir}/source", f"{scratch_dir}/run"
    for b in batches:
        msgs.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{source}/b={int(b):08d}")
    stream = jobs.message_stream(spark, source, recursiveFileLookup="true", maxFilesPerTrigger=1)
    q = jobs.start_destination_stats(jobs.event_stream(stream), f"{run}/changelog", f"{run}/cp", {"availableNow": True})
    q.awaitTermination()
    dropped = jobs.dropped_by_watermark(q)

    def per_batch(df):
        groups = {}
        for r in df.collect():
            groups.setdefault(r.batch_id, []).append(
                (r.time, r.destination_name, r.search_volume, r.bookings_volume, round(r.sales_volume, 6))
            )
        return [sorted(groups[k]) for k in sorted(groups)]

    model_events = sent_events(spark, base)
    streamed = per_batch(spark.read.parquet(f"{run}/changelog"))
    modelled = per_batch(cl.stats_changelog(model_events, trigger="12 hours"))
    assert len(streamed) > 10
    assert streamed == modelled
    assert dropped == cl.late_dropped_events(model_events, trigger="12 hours").count()


def test_fanout_starts_three_queries_from_one_source(spark, scratch_dir):
    source, run = f"{scratch_dir}/source", f"{scratch_dir}/run"
    for step in range(len(STEPS)):
        _write_step(spark, source, step)
    handles = jobs.start_pipeline(
        _stream(spark, source),
        {
            "archive_path": f"{run}/archive",
            "archive_checkpoint": f"{run}/archive-cp",
            "changelog_path": f"{run}/changelog",
            "changelog_checkpoint": f"{run}/changelog-cp",
            "console": True,
            "trigger": {"availableNow": True},
        },
    )
    assert set(handles) == {"archive", "changelog", "console"}
    for q in handles.values():
        q.awaitTermination()
    assert spark.read.parquet(f"{run}/archive").count() == 9
    assert _rows(cl.latest_stats(spark.read.parquet(f"{run}/changelog"))) == sorted(
        # One trigger takes every row, so nothing is late.
        [("09:30", "Paris", 2, 1, 100.0), ("10:20", "Paris", 0, 3, 1059.5), ("11:10", "Rome", 1, 0, 0.0), ("12:00", "Rome", 1, 0, 0.0)]
    )


def test_merge_is_idempotent_and_ignores_older_batches(spark, scratch_dir):
    t1, t2 = datetime(2026, 3, 5, 10, 0), datetime(2026, 3, 5, 10, 50)
    b1 = [(t1, "Paris", 1, 0, 0.0, t1.date(), 1), (t2, "Rome", 2, 1, 50.0, t1.date(), 1)]
    b2 = [(t1, "Paris", 3, 1, 20.0, t1.date(), 2)]
    want = [(1, t2, "Rome", 2, 1, 50.0), (2, t1, "Paris", 3, 1, 20.0)]
    # The later batch arrives first, then both again.
    for rows, expected in ((b2, want[1:]), (b1, want), (b2, want), (b1, want)):
        changes = spark.createDataFrame(rows, jobs.CHANGELOG_SCHEMA)
        changes.write.mode("append").partitionBy("date").parquet(f"{scratch_dir}/changelog")
        assert sorted(map(tuple, _merge(spark, scratch_dir).collect())) == expected


@pytest.mark.parametrize("name", ["one file", "folder"])
def test_lasting_archive_follows_rewritten_messages(spark, data_root, scratch_dir, name):
    table = pq.read_table(f"{data_root}/sf0.001/wire_messages.parquet").slice(0, 60)
    path = f"{scratch_dir}/wire_messages.parquet"
    if name == "folder":
        os.mkdir(path)
        path += "/part-0.parquet"
    archived = lambda: spark.read.parquet(stored_archive(spark, scratch_dir)).count()
    pq.write_table(table.slice(0, 20), path)
    few = archived()
    assert 0 < few == archived()
    pq.write_table(table, path)
    assert archived() > few
    pq.write_table(table.slice(0, 20), path)
    assert archived() == few
    if name == "folder":
        pq.write_table(table.slice(20), path.replace("part-0", "part-1"))
        assert archived() > few
