"""Session context, flows and funnels, against hand-worked and brute-force results."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from roomflow.operators import funnels, sessions
from roomflow.schema import EVENT_SCHEMA

BASE = datetime(2026, 3, 2, 10, 0, 0)
COLS = ["partition", "offset"] + [f.name for f in EVENT_SCHEMA.fields]
SCHEMA = "partition int, offset bigint, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields
)


def _event(i, session, kind, ts="auto", location=None, hotel=None, ci=None, co=None, guests=None, partition=0):
    values = dict(
        partition=partition, offset=i, user_id="u", session_id=session,
        timestamp=BASE + timedelta(minutes=i) if ts == "auto" else ts, event_type=kind,
        location=location, hotel_id=hotel, check_in_date=ci, check_out_date=co, num_guests=guests,
    )
    return tuple(values.get(c) for c in COLS)


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_session_script(spark):
    rows = [
        _event(0, "s", "page_view"),
        _event(1, "s", "search", location="Paris", ci="2026-04-01", co="2026-04-03", guests=2),
        _event(2, "s", "view_hotel_details", hotel="H1"),
        _event(3, "s", "search", location="Rome"),
        _event(4, "s", "view_hotel_details", hotel="H2"),
        _event(5, "s", "booking", location="Rome"),
        _event(6, "s", "logout"),
    ]
    df = _df(spark, rows)
    ctx = sorted(sessions.session_context(df).collect(), key=lambda r: r.offset)
    assert [(r.ctx_location, r.ctx_hotel_id) for r in ctx] == [
        (None, None), ("Paris", None), ("Paris", "H1"), ("Rome", None), ("Rome", "H2"), ("Rome", "H2"), (None, None),
    ]
    assert ctx[1].ctx_num_guests == 2 and ctx[3].ctx_num_guests is None
    assert [tuple(r) for r in sessions.session_flows(df).collect()] == [("browse_and_book", 1)]
    depths = {r.depth: r.sessions for r in funnels.funnel(df).collect()}
    assert depths == {0: 0, 1: 0, 2: 1, 3: 0, 4: 0}


def _brute_depth(types, steps):
    k = 0
    for t in types:
        if k < len(steps) and t == steps[k]:
            k += 1
    return k


def _brute_context(events):
    """events: list of (offset, kind, location, hotel) in order."""
    out, search, hotel = {}, None, None
    for off, kind, loc, h in events:
        if kind == "search":
            search, hotel = loc, None
        elif kind == "view_hotel_details":
            hotel = h
        out[off] = (search, hotel)
        if kind in ("booking", "cancel_booking", "logout"):
            search, hotel = None, None
    return out


def test_funnel_and_context_match_brute_force(spark):
    rng = random.Random(7)
    kinds = ["page_view", "search", "view_hotel_details", "add_to_cart", "booking", "logout", "cancel_booking"]
    steps = ("page_view", "search", "add_to_cart", "booking")
    rows, truth_depth, truth_ctx, off = [], {}, {}, 0
    for s in range(60):
        sid = f"s{s}"
        n = rng.randint(1, 14)
        # equal event times on purpose: partition and offset break the tie
        times = sorted(BASE + timedelta(seconds=rng.randint(0, 5)) for _ in range(n))
        seq = []
        for t in times:
            kind = rng.choice(kinds)
            loc = rng.choice(["Paris", "Rome", None]) if kind == "search" else None
            hotel = rng.choice(["H1", "H2", None]) if kind == "view_hotel_details" else None
            rows.append(_event(off, sid, kind, ts=t, location=loc, hotel=hotel))
            seq.append((off, kind, loc, hotel))
            off += 1
        truth_depth[sid] = _brute_depth([k for _, k, _, _ in seq], steps)
        truth_ctx.update(_brute_context(seq))
    # a row without event time takes no part in the order
    rows.append(_event(off, "s0", "page_view", ts=None))
    rows_df = _df(spark, rows)
    got = {r.session_id: r.depth for r in funnels.funnel_depths(rows_df, steps).collect()}
    assert got == truth_depth
    ctx = {r.offset: (r.ctx_location, r.ctx_hotel_id) for r in sessions.session_context(rows_df).collect()}
    assert ctx == truth_ctx
    # One-second chunks cut every session into several scan chunks.
    chunked = sessions.session_context(rows_df, chunk="1 second").collect()
    assert {r.offset: (r.ctx_location, r.ctx_hotel_id) for r in chunked} == truth_ctx
    # Spans of more than two events are sliced again.
    sliced = sessions.session_context(rows_df, chunk="10 seconds", target_rows=2).collect()
    assert {r.offset: (r.ctx_location, r.ctx_hotel_id) for r in sliced} == truth_ctx


def test_a_burst_in_one_session_is_spread_over_many_pieces(spark):
    rng = random.Random(3)
    kinds = ["page_view"] * 30 + ["search", "view_hotel_details", "logout"]
    seq = []
    for off in range(20_000):
        kind = rng.choice(kinds)
        seq.append((off, kind, f"L{off}" if kind == "search" else None, f"H{off}" if kind == "view_hotel_details" else None))
    # Twenty seconds with a thousand events each, all at the same instant.
    rows = [_event(off, "busy", kind, ts=BASE + timedelta(seconds=off // 1000), location=loc, hotel=hotel) for off, kind, loc, hotel in seq]
    rows += [_event(20_000 + i, f"s{i}", "page_view", ts=BASE) for i in range(50)]
    found = sessions.session_context(_df(spark, rows), target_rows=1_500)
    # Otherwise Spark joins the tasks of so small a table again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = found.where("session_id = 'busy'").select(F.spark_partition_id().alias("task")).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = [r.task for r in sizes]
    assert len(set(tasks)) > 4 and max(map(tasks.count, set(tasks))) < 10_000
    truth = _brute_context(seq) | {20_000 + i: (None, None) for i in range(50)}
    assert {r.offset: (r.ctx_location, r.ctx_hotel_id) for r in found.collect()} == truth


def test_cart_abandonment_uses_last_cart(spark):
    rows = [
        _event(0, "a", "add_to_cart", location="Paris"),
        _event(1, "a", "add_to_cart", location="Rome"),
        _event(2, "b", "add_to_cart", location="Rome"),
        _event(3, "b", "booking"),
        _event(4, "c", "add_to_cart", location=None),
        _event(5, "d", "page_view"),
        _event(6, "e", "add_to_cart", location="Oslo"),
        _event(7, "e", "booking", ts=None),
    ]
    got = {r.location: (r.carted_sessions, r.abandoned_sessions, r.abandonment_rate)
           for r in sessions.cart_abandonment(_df(spark, rows)).collect()}
    assert got == {"Rome": (2, 1, 0.5), None: (1, 1, 1.0), "Oslo": (1, 0, 0.0)}


def test_summary_and_first_search(spark):
    rows = [
        _event(0, "a", "page_view"),
        _event(1, "a", "search", location=None),
        _event(2, "a", "search", location="Oslo"),
        _event(3, "a", "search", location="Rome"),
        _event(4, "a", "booking"),
    ]
    df = _df(spark, rows)
    summary = sessions.session_summary(df).first()
    assert (summary.events, summary.searches, summary.bookings, summary.flow) == (5, 3, 1, "browse_and_book")
    assert summary.duration_seconds == 240.0
    by_dest = [tuple(r) for r in funnels.funnel_by_destination(df).collect()]
    assert by_dest == [("Oslo", 2, 1)]


def test_funnel_of_a_session_spread_over_many_tasks(spark):
    rng = random.Random(11)
    # A type may stand for two steps.
    steps = ("search", "add_to_cart", "search", "booking", "page_view")
    rare = ["page_view"] * 4000 + ["search", "add_to_cart", "booking"]
    busy = [rng.choice(rare) for _ in range(15_000)]
    rows = [_event(i, "busy", kind, ts=BASE + timedelta(seconds=i // 5000), location=f"L{i}") for i, kind in enumerate(busy)]
    truth = {"busy": _brute_depth(busy, steps)}
    for s in range(400):
        kinds = [rng.choice([*steps, "logout"]) for _ in range(rng.randint(1, 12))]
        rows += [_event(20_000 + i, f"s{s}", kind) for i, kind in enumerate(kinds)]
        truth[f"s{s}"] = _brute_depth(kinds, steps)
    first = next((f"L{i}" for i, kind in enumerate(busy) if kind == "search"), None)
    # Small batches cut sessions within a task, too.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = funnels.funnel_depths(_df(spark, rows), steps).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.session_id: r.depth for r in found} == truth
    assert {r.location for r in found} == {first, None}


def test_funnel_without_events_and_its_shuffles(spark):
    assert [tuple(r) for r in funnels.funnel(_df(spark, []), ("search",)).collect()] == [(0, 0), (1, 0)]
    plan = funnels.funnel(_df(spark, [_event(0, "s", "search")]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 3
