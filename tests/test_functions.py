"""Column functions: strict stay dates, floored stay days, trigger boundaries."""

from datetime import datetime, timedelta


from roomflow.functions import stay_days
from roomflow.operators.changelog import with_batch_id

STAYS = [
    ("2026-07-01", "2026-07-04", 3),
    ("2026-07-01", "2026-07-01", 0),
    ("2026-07-05", "2026-07-01", -4),
    ("2026-07-01T15:00:00", "2026-07-03T10:00:00", 1),
    ("2026-07-01 15:00", "2026-07-02 15:00", 1),
    ("2026-07-01T15:00:00.5", "2026-07-02T15:00:00.4", 0),
    ("2026-07-01", "2026-7-9", None),
    ("TBD", "2026-07-09", None),
    ("2026-02-30", "2026-03-02", None),
    ("2026-07-01T25:00", "2026-07-02", None),
    (None, "2026-07-02", None),
    ("2026-07-01", "2026-07-01T", None),
]


def test_stay_days_parse_strictly_and_floor(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in STAYS], "ci string, co string")
    got = [r.d for r in df.select(stay_days("ci", "co").alias("d")).collect()]
    assert got == [d for _, _, d in STAYS]


def test_batch_boundaries_are_exact(spark):
    start = datetime(2026, 3, 5, 10, 0, 0)
    times = [start - timedelta(microseconds=1), start, start + timedelta(minutes=10) - timedelta(microseconds=1), start + timedelta(minutes=10)]
    df = spark.createDataFrame([(t,) for t in times], "sent_at timestamp")
    ids = [r.batch_id for r in with_batch_id(df).collect()]
    assert ids[1] == ids[2] == ids[0] + 1 == ids[3] - 1
    epoch_batch = int((start - datetime(1970, 1, 1)).total_seconds() // 600)
    assert ids[1] == epoch_batch
