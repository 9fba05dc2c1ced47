"""Command line: list the named jobs, or run one and store or show its result.

    python -m roomflow list
    python -m roomflow run batch_destination_stats /data/clickstream --out /data/out/stats
    python -m roomflow run report_average_stay /data/clickstream --show 20
    python -m roomflow publish /data/clickstream --servers broker:9092 --topic clicks
    python -m roomflow pipeline --servers broker:9092 --topic clicks --store s3://lake/clicks

Run it through ``spark-submit`` to use a cluster's settings; the session is
taken with ``SparkSession.builder.getOrCreate()``.
"""

import argparse
import sys


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="roomflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one named job")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder holding the message table and the exports")
    run.add_argument("--out", help="write the result here (otherwise it is shown)")
    run.add_argument("--format", default="parquet", help="output format for --out")
    run.add_argument("--mode", default="errorifexists", help="save mode for --out")
    run.add_argument("--show", type=int, default=20, help="rows to show without --out")
    publish = sub.add_parser("publish", help="replay the flat export onto a Kafka topic, in order of time")
    publish.add_argument("base_dir", help="folder holding the exports")
    publish.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    publish.add_argument("--topic", required=True)
    publish.add_argument("--anchor", help="time that the earliest event is moved to, as yyyy-MM-dd HH:mm:ss")
    pipe = sub.add_parser("pipeline", help="start the archive and statistics streams and wait")
    source = pipe.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic", help="Kafka topic (with --servers)")
    source.add_argument("--source-dir", help="folder of topic records copied to Parquet files")
    pipe.add_argument("--servers", help="Kafka bootstrap servers")
    pipe.add_argument("--starting", default="latest", help="where a new Kafka stream starts: latest, earliest or offsets as JSON")
    pipe.add_argument("--max-offsets", type=int, help="Kafka messages per trigger at most; the rest follow in later ones")
    pipe.add_argument("--store", required=True, help="folder for raw_events, city_stats and checkpoints")
    pipe.add_argument("--trigger", default="10 minutes", help="processing-time trigger")
    pipe.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    pipe.add_argument("--console", action="store_true", help="also print updated totals")
    args = parser.parse_args(argv)

    if args.command == "pipeline":
        return _pipeline(parser, args)

    if args.command == "publish":
        return _publish(args)

    from roomflow.plans.catalog import JOBS

    if args.command == "list":
        for name, fn in JOBS.items():
            summary = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see 'python -m roomflow list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"roomflow {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode(args.mode).format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


def _publish(args) -> int:
    from pyspark.sql import SparkSession

    from roomflow.plans.common import DEFAULT_ANCHOR
    from roomflow.plans.exports import replay_publish
    from roomflow.session import use_utc
    from roomflow.sources.kafka import publish_events, send_in_order

    spark = use_utc(SparkSession.builder.appName("roomflow publish").getOrCreate())
    messages = replay_publish(spark, args.base_dir, args.anchor or DEFAULT_ANCHOR)
    send_in_order(messages, lambda block: publish_events(block, args.servers, args.topic))
    return 0


def _pipeline(parser, args) -> int:
    from pyspark.sql import SparkSession

    from roomflow.session import use_utc
    from roomflow.sources.kafka import kafka_stream
    from roomflow.streaming import jobs

    spark = use_utc(SparkSession.builder.appName("roomflow pipeline").getOrCreate())
    if args.topic:
        if not args.servers:
            parser.error("--topic needs --servers")
        limit = {"maxOffsetsPerTrigger": args.max_offsets} if args.max_offsets else {}
        messages = kafka_stream(spark, args.servers, args.topic, args.starting, **limit)
    else:
        messages = jobs.message_stream(spark, args.source_dir, recursiveFileLookup="true")
    spark.streams.addListener(jobs.LateRows())
    store = args.store.rstrip("/")
    handles = jobs.start_pipeline(
        messages,
        {
            "archive_path": f"{store}/raw_events",
            "archive_checkpoint": f"{store}/_checkpoints/raw_events",
            "changelog_path": f"{store}/city_stats",
            "changelog_checkpoint": f"{store}/_checkpoints/city_stats",
            "console": args.console,
            "trigger": {"availableNow": True} if args.available_now else {"processingTime": args.trigger},
        },
    )
    if args.available_now:
        for q in handles.values():
            q.awaitTermination()
    else:
        spark.streams.awaitAnyTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
