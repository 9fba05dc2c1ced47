"""The statistics stream that keeps late events, trigger by trigger."""

import random
from datetime import datetime, timedelta

import pytest

from roomflow.operators import changelog, metrics
from roomflow.streaming import jobs, late
from tests.compare import norm
from tests.helpers import messages_df

SENT = ("partition", "offset", ("timestamp", "sent_at"))


def _messages(spark, n=900):
    """Events sent every 40 seconds, a fifth of them up to five hours late."""
    rng, start = random.Random(4), datetime(2026, 3, 2)
    payloads = []
    for i in range(n):
        time = start + timedelta(seconds=40 * i) - timedelta(minutes=rng.choice([0, 0, 0, 0, rng.randrange(300)]))
        kind = rng.choice(["search_hotels", "complete_booking", "logout"])
        payloads.append({"timestamp": time.isoformat(), "event_type": kind, "location": rng.choice(["Rome", "Oslo"]), "total_price": rng.choice([0.1, 99.5, 1e13])})
    return messages_df(spark, payloads, start=start, step_seconds=40)


def test_late_events_are_kept_whatever_the_triggers(spark, scratch_dir):
    messages = _messages(spark)
    events = jobs.event_stream(messages, SENT)
    in_order = lambda rows: sorted(tuple(map(norm, r)) for r in rows.collect())
    expected_late = in_order(changelog.late_dropped_events(events).select("partition", "offset", "watermark"))
    everything = {(r.time, r.destination_name): (r.search_volume, r.bookings_volume, pytest.approx(r.sales_volume)) for r in metrics.destination_stats(events).collect()}
    assert expected_late
    results = []
    # Whole 10-minute batches: all at once, and in three deliveries with a stop between them.
    for name, cuts in {"one": [], "three": [datetime(2026, 3, 2, 3), datetime(2026, 3, 2, 5, 30)]}.items():
        source, out = f"{scratch_dir}/{name}/source", f"{scratch_dir}/{name}/stats"
        for i, (a, b) in enumerate(zip([datetime(2000, 1, 1), *cuts], [*cuts, datetime(2100, 1, 1)], strict=True)):
            part = messages.where((messages.timestamp >= a) & (messages.timestamp < b))
            part.coalesce(1).write.parquet(f"{source}/part={i}")
            stream = jobs.event_stream(jobs.message_stream(spark, source, recursiveFileLookup="true"), SENT, jobs.STATS_FIELDS)
            late.start_stats_with_late(stream, out, f"{scratch_dir}/{name}/checkpoint", {"availableNow": True}).awaitTermination()
        assert in_order(late.read_late(spark, out).select("partition", "offset", "watermark")) == expected_late
        totals = late.read_totals(spark, out)
        assert {(r[0], r[1]): (r[2] + r[5], r[3] + r[6], r[4] + r[7]) for r in totals.collect()} == everything
        results.append(in_order(totals))
    assert results[0] == results[1]
