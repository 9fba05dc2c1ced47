"""Grouping messages by payload, in tasks of bounded size."""

from datetime import datetime, timedelta

import pytest

from roomflow.operators import messages as mo

START = datetime(2026, 3, 2)


@pytest.fixture()
def sent(spark):
    """Made-up messages: one payload sent 300 times, 300 sent twice, and two nulls."""
    payloads = [b"again"] * 300 + [b"payload %03d" % (i % 300) for i in range(600)] + [None] * 2
    rows = [(i % 3, i, START + timedelta(seconds=(i * 7) % 901), p) for i, p in enumerate(payloads)]
    return rows, spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")


def test_first_copies_are_found_in_small_tasks(sent, monkeypatch):
    rows, frame = sent
    monkeypatch.setattr(mo, "PART_BYTES", 200, raising=False)
    found = mo.dedup_messages(frame)
    first = {}
    for partition, offset, at, value in rows:
        if value is not None:
            first[value] = min(first.get(value, (at, partition, offset)), (at, partition, offset))
    assert sorted((r.timestamp, r.partition, r.offset, bytes(r.value)) for r in found.collect()) == sorted((*k, v) for v, k in first.items())
    assert found.rdd.getNumPartitions() >= sum(len(r[3] or b"") for r in rows) // 200


def test_copies_are_counted_in_small_tasks(sent, monkeypatch):
    rows, frame = sent
    monkeypatch.setattr(mo, "PART_BYTES", 200, raising=False)
    found = mo.duplicate_messages(frame)
    times = {}
    for _, _, at, value in rows:
        if value is not None:
            times.setdefault(value, []).append(at)
    assert {bytes(r.value): (r.copies, r.first_sent, r.last_sent) for r in found.collect()} == {v: (len(t), min(t), max(t)) for v, t in times.items() if len(t) > 1}
    assert found.rdd.getNumPartitions() >= sum(len(r[3] or b"") for r in rows) // 200


def test_distinct_payloads_are_counted_without_moving_them(sent, capsys):
    counted = mo.message_count(sent[1])
    assert tuple(counted.first()) == (902, 301, 2)
    counted.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and all("sha2" in line for line in shuffles)
