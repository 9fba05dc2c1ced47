"""The command line lists and runs the named jobs."""

import os

from roomflow.__main__ import main
from roomflow.plans.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_run_writes_the_result(spark, data_root, scratch_dir):
    out = f"{scratch_dir}/stats"
    assert main(["run", "batch_destination_stats", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_pipeline_drains_a_message_folder(spark, data_root, scratch_dir):
    from pyspark.sql import functions as F

    from roomflow.operators.changelog import latest_stats
    from roomflow.plans.common import messages

    base = os.path.join(data_root, "sf0.001")
    messages(spark, base).write.parquet(f"{scratch_dir}/topic")
    store = f"{scratch_dir}/store"
    assert main(["pipeline", "--source-dir", f"{scratch_dir}/topic", "--store", store, "--available-now"]) == 0
    archived = spark.read.parquet(f"{store}/raw_events")
    assert archived.count() == messages(spark, base).count()
    stats = latest_stats(spark.read.parquet(f"{store}/city_stats"))
    assert stats.agg(F.sum("search_volume")).first()[0] > 0
