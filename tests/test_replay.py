"""Replay preparation: laws of shifting, ticking, splitting and encoding."""

from datetime import datetime

from pyspark.sql import functions as F

from roomflow.operators import replay
from roomflow.operators.ordering import first_in_order, number_in_order
from roomflow.schema import EVENT_FIELDS
from roomflow.sources.messages import parse_json_events

ANCHOR = "2026-06-01 00:00:00"


def _flat(spark, times):
    rows = []
    for i, t in enumerate(times):
        cells = {f: "" for f in EVENT_FIELDS}
        cells.update(user_id=f"u{i}", session_id=f"s{i % 3}", event_type="page_view", timestamp=t,
                     location="Zürich" if i % 2 else "", num_guests="NA" if i % 3 == 0 else "2",
                     price="361.5" if i % 4 == 0 else "")
        rows.append(tuple(cells[f] for f in EVENT_FIELDS))
    text = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in EVENT_FIELDS))
    return replay.typed_flat_events(text)


TIMES = ["2026-03-02T00:00:07.250000", "2026-03-02T00:00:03", "junk", "2026-03-02T00:00:03", "2026-03-02T01:00:00"]


def test_rebase_keeps_gaps_and_lands_on_anchor(spark):
    rebased = replay.rebase_time(_flat(spark, TIMES), ANCHOR).collect()
    anchor = datetime(2026, 6, 1)
    usable = [r for r in rebased if r.timestamp is not None]
    assert min(r.adjusted_timestamp for r in usable) == anchor
    for a in usable:
        for b in usable:
            assert a.adjusted_timestamp - b.adjusted_timestamp == a.timestamp - b.timestamp
    assert all(r.adjusted_timestamp is None for r in rebased if r.timestamp is None)


def test_ticks_and_due_split(spark):
    rebased = replay.rebase_time(_flat(spark, TIMES), ANCHOR)
    ticks = {r.user_id: r.tick for r in replay.with_ticks(rebased, ANCHOR).collect()}
    assert ticks == {"u0": 1, "u1": 0, "u2": None, "u3": 0, "u4": 720}
    split = {r.status: r.rows for r in replay.split_due(rebased, "2026-06-01 00:00:04.250000").collect()}
    assert split == {"due": 3, "pending": 1, "unscheduled": 1}
    assert sum(split.values()) == len(TIMES)


def test_encode_then_parse_recovers_fields(spark):
    rows = replay.rebase_time(replay.blanks_to_null(_flat(spark, TIMES)), ANCHOR)
    encoded = replay.encode_replay_events(rows)
    texts = [r.value for r in encoded.collect()]
    assert all('"booking_id":null' in t for t in texts)
    assert any('"timestamp":"2026-06-01T00:00:04.250000"' in t for t in texts)
    assert any('"timestamp":"2026-06-01T00:00:00"' in t for t in texts)
    back = sorted(parse_json_events(encoded, "value").collect(), key=lambda r: r.user_id)
    want = sorted(rows.collect(), key=lambda r: r.user_id)
    for b, w in zip(back, want):
        assert b.timestamp == w.adjusted_timestamp
        assert b.location == w.location and b.session_id == w.session_id
        assert b.num_guests == (None if w.num_guests in (None, "NA") else int(w.num_guests))
        assert b.price == (float(w.price) if w.price else None)


def test_number_in_order_matches_sorting(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 1000).alias("k"), F.col("id").alias("v")
    ).repartition(13)
    numbered = number_in_order(df, [F.col("k"), F.col("v")]).collect()
    got = sorted((r.seq, r.k, r.v) for r in numbered)
    want = [(i + 1, k, v) for i, (k, v) in enumerate(sorted((r.k, r.v) for r in df.collect()))]
    assert got == want
    top = first_in_order(df, [F.col("k"), F.col("v")], 10).collect()
    assert sorted((r.seq, r.k, r.v) for r in top) == want[:10]


def test_earliest_time_ignores_unusable(spark):
    got = replay.earliest_event_time(_flat(spark, TIMES)).first().t1
    assert got == datetime(2026, 3, 2, 0, 0, 3)
    assert replay.earliest_event_time(_flat(spark, ["junk"])).first().t1 is None
