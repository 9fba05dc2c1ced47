"""Received offset ranges against counting offset by offset."""

import random
from itertools import groupby

from roomflow.operators import offsets


def _brute(runs, extents):
    out = []
    for p, (low, high) in extents.items():
        seen = [(o, sum(o in run.get(p, ()) for run in runs)) for o in range(low, high + 1)]
        for n, group in groupby(seen, key=lambda x: x[1]):
            group = list(group)
            if n != 1:
                out.append((p, group[0][0], group[-1][0], "missing" if n == 0 else "repeated", n))
    return sorted(out)


def test_gaps_and_overlaps_match_brute_force_in_any_order(spark, scratch_dir):
    rng = random.Random(5)
    extents = {0: (0, 400), 1: (1_000_000_000, 1_000_000_700), 2: (63, 64), 3: (5, 5)}
    runs = []
    for _ in range(3):
        received = {}
        for p, (low, high) in extents.items():
            cuts = sorted(rng.randint(low, high) for _ in range(6))
            received[p] = {o for a, b in zip(cuts[::2], cuts[1::2], strict=True) for o in range(a, b + 1)} | {low}
        runs.append(received)
    table = lambda run: spark.createDataFrame([(p, o) for p, os in run.items() for o in os] * 2, "partition int, offset long")
    extent = spark.createDataFrame([(p, a, b) for p, (a, b) in extents.items()], "partition int, first_offset long, last_offset long")
    found = [offsets.received_ranges(table(run), block=100) for run in runs]
    expected = _brute(runs, extents)
    once = offsets.merged_ranges(found[0].union(found[1]).union(found[2]), block=100)
    steps = offsets.merged_ranges(found[2].union(offsets.merged_ranges(found[1].union(found[0]))))
    assert sorted(once.collect()) == sorted(steps.collect())
    for ranges in (once, steps):
        assert sorted(map(tuple, offsets.offset_audit(ranges, extent, block=100).collect())) == expected
    for i in (2, 0, 1, 0):  # saved in any order, one of them again
        offsets.save_run(table(runs[i]), f"{scratch_dir}/runs", str(i))
    assert sorted(offsets.saved_ranges(spark, f"{scratch_dir}/runs").collect()) == sorted(once.collect())


def test_a_full_run_is_one_range(spark):
    messages = spark.range(10, 5_000).selectExpr("3 AS partition", "id AS offset")
    assert [tuple(r) for r in offsets.received_ranges(messages, block=64).collect()] == [(3, 10, 4_999, 1)]
    assert offsets.received_ranges(messages.limit(0)).count() == 0
