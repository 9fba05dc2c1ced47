"""No amount is dropped, only complete messages parse, and folders of files stream."""

from pyspark.sql import functions as F

from roomflow.functions.parsing import stay_days
from roomflow.operators.changelog import stats_changelog
from roomflow.operators.metrics import destination_stats, room_type_prices
from roomflow.operators.normalize import normalize_event_types
from roomflow.operators.reports import stats_for_range
from roomflow.plans import stream
from roomflow.sources.messages import parse_messages, with_outcome
from tests.helpers import messages_df

TIME = "2026-03-05T10:00:00"


def booking(total):
    return {"event_type": "complete_booking", "location": "Oslo", "timestamp": TIME, "total_price": total, "session_id": "s"}


def test_large_amounts_count_in_every_sum(spark):
    messages = messages_df(spark, [booking("2e12"), booking("5.0")])
    events = normalize_event_types(parse_messages(messages, keep=("partition", "offset", ("timestamp", "sent_at"))))
    assert destination_stats(events).first()["sales_volume"] == 2000000000005.0
    assert stats_changelog(events).agg(F.max("sales_volume")).first()[0] == 2000000000005.0
    assert stats_for_range(destination_stats(events), "2026-03-05 00:00:00", "2026-03-06 00:00:00").first()["sales_volume"] == 2000000000005.0
    carts = messages_df(spark, [{"event_type": "add_to_cart", "room_type": "twin", "price": p} for p in ("2e12", "10.0")])
    assert room_type_prices(parse_messages(carts)).first()["avg_price"] == 1000000000005.0


def test_only_one_complete_object_is_a_message(spark):
    good = '{"timestamp": "%s", "user_id": "u"}' % TIME
    payloads = [good, good + "\n", good + " trailing", good + good, good + "," + good, good[:-1], "{'timestamp': 'x'}", "", "  ", "[]", "1", "null", "{}"]
    # Made up: one closes the list that the parser reads it in, one holds a number that JSON lacks.
    payloads += [good + ',{"_end":"1"}]', '{"timestamp": "%s", "price": NaN}' % TIME]
    outcomes = [r["outcome"] for r in with_outcome(messages_df(spark, payloads)).orderBy("offset").collect()]
    assert outcomes == ["ok", "ok"] + ["not_json"] * 10 + ["bad_timestamp"] + ["not_json"] * 2


def test_stay_date_with_a_line_break_is_unusable(spark):
    row = spark.createDataFrame([("2026-07-01\n", "2026-07-03")], "a string, b string")
    assert row.select(stay_days("a", "b")).first()[0] is None


def test_folder_of_files_streams_like_one_file_and_reports_see_new_messages(spark, scratch_dir):
    path = f"{scratch_dir}/wire_messages.parquet"
    messages_df(spark, [booking(1.0)] * 6).repartition(3).write.parquet(path)
    assert stream.stream_message_count(spark, scratch_dir).first()["messages"] == 6
    report = lambda: stream.report_top_booking_city(spark, scratch_dir, "2026-03-05 00:00:00", "2026-03-06 00:00:00").first()["count"]
    assert report() == 6
    messages_df(spark, [booking(1.0)] * 2).write.mode("append").parquet(path)
    assert report() == 8
