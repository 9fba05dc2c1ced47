"""One read for several sinks, and an archive that is compacted while in use."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roomflow.operators.metrics import destination_stats
from roomflow.streaming import compaction, jobs, once
from roomflow.streaming.compaction import CompactableArchive
from tests.helpers import messages_df

DRAIN = {"availableNow": True}


def _booking(day, hour, total):
    return {"event_type": "complete_booking", "location": "Oslo", "timestamp": f"2026-03-{day:02}T{hour:02}:00:00", "total_price": total}


def _deliver(spark, source, payloads, number):
    rows = messages_df(spark, payloads, start=datetime(2026, 3, 6, number)).withColumn("offset", F.col("offset") + 100 * number)
    rows.coalesce(1).write.mode("append").parquet(source)


def _stream(spark, source):
    return jobs.event_stream(jobs.message_stream(spark, source))


def test_a_failure_between_two_sinks_repeats_nothing(spark, scratch_dir):
    source, calls, down = f"{scratch_dir}/source", [], [True]
    events, windows = once.event_documents(f"{scratch_dir}/events"), once.window_documents(f"{scratch_dir}/windows")

    def first(rows, batch_id):
        calls.append(("events", batch_id))
        events(rows, batch_id)

    def second(rows, batch_id):
        windows(rows, batch_id)  # written, but the trigger fails before it is recorded
        calls.append(("windows", batch_id))
        if down[0]:
            raise RuntimeError("out of reach")

    run = lambda: once.start_sinks(_stream(spark, source), {"events": first, "windows": second}, f"{scratch_dir}/commits", f"{scratch_dir}/checkpoint", DRAIN).awaitTermination()
    _deliver(spark, source, [_booking(5, 9, 10.0), _booking(5, 9, 5.5), None], 1)
    with pytest.raises(StreamingQueryException):
        run()
    down[0] = False
    run()
    _deliver(spark, source, [_booking(5, 9, 1.0), _booking(6, 9, 2.0)], 2)
    run()
    assert calls == [("events", 0), ("windows", 0), ("windows", 0), ("events", 1), ("windows", 1)]
    found = once.read_documents(spark, f"{scratch_dir}/events", f"{scratch_dir}/windows")
    assert sorted(r.offset for r in found.where("collection = 'raw_events'").collect()) == [100, 101, 102, 200, 201]
    stats = found.where("collection = 'city_stats'").select(*jobs.CHANGELOG_COLUMNS)
    everything = jobs.event_stream(spark.read.parquet(source))
    assert sorted(stats.collect()) == sorted(destination_stats(everything).collect())


def test_an_archive_is_compacted_while_it_is_read_and_grows(spark, scratch_dir):
    source, archive = f"{scratch_dir}/source", CompactableArchive(spark, f"{scratch_dir}/archive")
    fill = lambda: archive.start(_stream(spark, source), f"{scratch_dir}/checkpoint", DRAIN).awaitTermination()
    totals = lambda rows: sorted(r.total_price or 0 for r in rows.collect())
    for i in range(3):
        _deliver(spark, source, [_booking(5, 9, float(i)), _booking(6, 9, 10.0 + i), None], i)
        fill()
    expected = [0, 0, 0, 0, 1, 2, 10, 11, 12]
    reader, files = archive.read(), {r.archive_date: r.files for r in archive.files().collect()}
    assert sorted(files.values()) == [3, 3, 3] and totals(archive.read()) == expected
    archive.compact()
    assert totals(reader) == expected  # began before, reads after
    assert totals(archive.read()) == expected and {r.files for r in archive.files().collect()} == {1}
    archive.compact()
    assert totals(archive.read()) == expected
    _deliver(spark, source, [_booking(5, 9, 99.0)], 4)
    fill()
    assert totals(archive.read()) == [*expected, 99]
    archive.compact()
    archive.compact()
    assert totals(archive.read()) == [*expected, 99] and {r.files for r in archive.files().collect()} == {1}
    assert totals(CompactableArchive(spark, f"{scratch_dir}/archive").read()) == [*expected, 99]


def test_no_task_merges_the_files_of_two_dates(spark, scratch_dir):
    source, archive = f"{scratch_dir}/source", CompactableArchive(spark, f"{scratch_dir}/archive")
    _deliver(spark, source, [_booking(day, 9, float(day)) for day in range(1, 25)], 1)
    archive.start(_stream(spark, source), f"{scratch_dir}/checkpoint", DRAIN).awaitTermination()
    archive.compact()
    files = [r.name for r in archive.read().select(F.col("_metadata.file_name").alias("name")).distinct().collect()]
    # The name of a file begins with the number of the task that wrote it.
    assert len({name.split("-")[1] for name in files}) == 24


def test_archive_files_are_written_without_a_sort(spark, scratch_dir):
    source, archive = f"{scratch_dir}/source", CompactableArchive(spark, f"{scratch_dir}/archive")
    _deliver(spark, source, [{**_booking(5 + i % 2, 9, float(i)), "user_id": f"user {i % 3}"} for i in range(12)], 1)
    open_files, key = [], "spark.sql.maxConcurrentOutputFileWriters"
    write = compaction.replace_partitions

    def watched(rows, *where):
        open_files.append(int(rows.sparkSession.conf.get(key)))
        write(rows, *where)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(compaction, "replace_partitions", watched)
        archive.start(_stream(spark, source), f"{scratch_dir}/checkpoint", DRAIN).awaitTermination()
    assert open_files and min(open_files) > 0 and int(spark.conf.get(key)) == 0
    assert sum(r.removed for r in archive.erase(["user 1"]).collect()) == 4
    assert sorted(r.total_price for r in archive.read().collect()) == [0, 2, 3, 5, 6, 8, 9, 11]
