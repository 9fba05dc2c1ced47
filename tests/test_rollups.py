"""Range reports from stored sums against the same reports over all raw events."""

import random
from datetime import datetime, timedelta

from roomflow.operators import reports, rollups
from roomflow.schema import BOOKING, EVENT_SCHEMA, SEARCH
from roomflow.sources.archive import read_archive, write_archive
from roomflow.streaming import jobs

BASE = datetime(2026, 3, 2)


def _events(spark, rng, n, first_hour=0):
    rows = []
    for _ in range(n):
        ts = BASE + timedelta(hours=first_hour) + timedelta(seconds=rng.choice([0, 3599.999999, 86399.5, rng.random() * 4 * 86400]))
        stay = rng.choice([("2026-04-01", "2026-04-05"), ("2026-04-05", "2026-04-01"), ("TBD", "2026-04-01"), ("2026-04-01", "2026-04-01"), (None, None)])
        rows.append({"timestamp": rng.choice([ts, ts, ts, None]), "event_type": rng.choice([SEARCH, BOOKING, "logout"]), "location": rng.choice(["Rome", "Paris", "Oslo", None]), "check_in_date": stay[0], "check_out_date": stay[1]})
    return spark.createDataFrame([tuple(r.get(f) for f in EVENT_SCHEMA.names) for r in rows], EVENT_SCHEMA)


def _raw(events, start, end):
    answers = [("top_booking", reports.top_destination(events, BOOKING, start, end), "count"), ("top_search", reports.top_destination(events, SEARCH, start, end), "count"), ("average_stay", reports.average_stay(events, start, end), "avg_days")]
    return {(start, end, name, r["location"], float(r[value])) for name, rows, value in answers for r in rows.collect()}


def test_reports_equal_raw_reports_also_after_the_archive_grew(spark, scratch_dir):
    rng = random.Random(9)
    archive, sums = f"{scratch_dir}/archive", f"{scratch_dir}/sums"
    moment = lambda: BASE + timedelta(seconds=rng.choice([rng.randrange(5 * 86400), 86400 * rng.randrange(5), 3600 * rng.randrange(99)]))
    ranges = [tuple(sorted((moment(), moment()))) for _ in range(7)]
    ranges += [(BASE, BASE + timedelta(days=2) - timedelta(microseconds=1)), (BASE + timedelta(seconds=5), BASE + timedelta(seconds=5, microseconds=400)), ranges[0], (BASE - timedelta(days=9), BASE - timedelta(days=8))]
    for first_hour in (0, 30):
        write_archive(_events(spark, rng, 1500, first_hour), archive)
        jobs.start_range_sums(spark, archive, f"{sums}/table", f"{sums}/checkpoint", {"availableNow": True}).awaitTermination()
        events = read_archive(spark, archive).cache()
        found = rollups.range_reports(events, spark.read.schema(rollups.SUMS_SCHEMA).parquet(f"{sums}/table"), ranges)
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == set().union(*(_raw(events, *r) for r in set(ranges)))


def test_ranges_are_cut_into_days_hours_and_edges(spark):
    at = lambda *a: datetime(2026, 3, *a)
    tick = timedelta(microseconds=1)
    assert rollups.split_range(at(2, 22, 30), at(4, 1, 15)) == ([at(3)], [at(2, 23), at(4, 0)], [(at(2, 22, 30), at(2, 23) - tick), (at(4, 1), at(4, 1, 15))])
    assert rollups.split_range(at(2), at(3)) == ([at(2)], [], [(at(3), at(3))])
    assert rollups.split_range(at(3), at(2)) == ([], [], [])


def test_only_cut_dates_of_the_archive_are_read(spark, scratch_dir):
    write_archive(_events(spark, random.Random(1), 300), f"{scratch_dir}/archive")
    sums = rollups.hour_and_day_sums(read_archive(spark, f"{scratch_dir}/archive"))
    found = rollups.range_reports(read_archive(spark, f"{scratch_dir}/archive"), sums.limit(0), [(BASE + timedelta(hours=9, minutes=30), BASE + timedelta(days=3) - timedelta(microseconds=1))])
    opened = found._jdf.queryExecution().executedPlan().toString()
    assert "archive_date" in opened and "2026-03-02" in opened and "2026-03-03" not in opened
