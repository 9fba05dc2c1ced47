"""Plan shape: no Python in the hot path, pruning reaches the scans."""

import os

import pytest

from roomflow.plans import batch, exports
from roomflow.sources.archive import archive_scan, write_archive
from roomflow.plans.common import events

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _nodes(plan):
    """All nodes of an executed plan, looking through adaptive wrappers."""
    out, todo = [], [plan]
    while todo:
        node = todo.pop()
        out.append(node)
        if node.nodeName() == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        children = node.children()
        for i in range(children.size()):
            todo.append(children.apply(i))
    return out


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [
        batch.batch_destination_stats, batch.session_context, batch.stats_changelog, batch.cart_abandonment,
        batch.user_activity, batch.outcome_counts, exports.wire_roundtrip, exports.replay_ticks,
    ],
)
def test_no_python_udfs(spark, base, job):
    plan = _plan(job(spark, base))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_message_scan_reads_only_the_value(spark, base):
    plan = _plan(batch.batch_destination_stats(spark, base))
    assert "ReadSchema: struct<value:binary>" in plan, plan


def test_partial_aggregation_before_the_shuffle(spark, base):
    plan = _plan(batch.batch_destination_stats(spark, base))
    assert "partial_count" in plan and "Exchange hashpartitioning" in plan, plan


def test_archive_range_prunes_date_partitions(spark, base, scratch_dir):
    path = f"{scratch_dir}/archive"
    write_archive(events(spark, base), path)
    df = archive_scan(spark, path, "2026-03-05 00:00:00", "2026-03-05 23:59:59")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(archive_date" in plan and "2026-03-05" in plan, plan
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan, plan
    df.collect()
    executed = df._jdf.queryExecution().executedPlan()
    scans = [n for n in _nodes(executed) if "FileSourceScan" in n.nodeName() or "Scan parquet" in n.nodeName()]
    read = sum(int(s.metrics().apply("numFiles").value()) for s in scans)
    total = spark.read.parquet(path).select("archive_date").distinct().count()
    assert 1 <= read < total
