"""Kafka option builders (no broker is needed to check them)."""

from roomflow.sources.kafka import kafka_options, send_in_order


def test_stream_options_start_at_latest_by_default():
    opts = kafka_options("broker:9092", "events")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "events", "startingOffsets": "latest"}


def test_extra_options_pass_through_as_text():
    opts = kafka_options("b:1", "t", "earliest", minPartitions=64, maxOffsetsPerTrigger=100000)
    assert opts["startingOffsets"] == "earliest"
    assert opts["minPartitions"] == "64" and opts["maxOffsetsPerTrigger"] == "100000"


def test_blocks_are_sent_one_after_another_in_order(spark):
    messages = spark.createDataFrame([(t * 7 % 50, f"m{t}") for t in range(50)], "tick long, value string")
    blocks = []
    assert send_in_order(messages, lambda block: blocks.append([r.tick for r in block.collect()]), ticks=20) == 3
    assert [len(b) for b in blocks] == [20, 20, 10] and sum(blocks, []) == list(range(50))
    assert send_in_order(messages.limit(0), blocks.append) == 0
