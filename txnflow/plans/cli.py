"""Command-line entry points for the scheduled jobs.

Run with ``spark-submit --py-files txnflow.zip txnflow/plans/cli.py <job> ...`` on a
cluster, or ``python -m txnflow.plans.cli <job> ...`` where PySpark is installed:

    cli.py daily-refresh --input s3a://b/drops --output s3a://b/clean \\
        --run-date 2025-06-19 --input-format csv
    cli.py drop-clean --input ... --output ... --drop-date 2025-06-19
    cli.py publish --clean s3a://b/clean --topic txn-clean \\
        --kafka kafka.bootstrap.servers=broker:9092 --outbox s3a://b/outbox
    cli.py ingest --topic txn-clean --kafka kafka.bootstrap.servers=broker:9092 \\
        --root s3a://b/serving --starting-offsets latest

Every path comes from the arguments. A failing step raises, so the
scheduler sees the run fail.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from txnflow.plans import pipelines
from txnflow.sources.topics import Topic
from txnflow.streaming import ingest


def _topic(args) -> Topic:
    options = dict(kv.split("=", 1) for kv in args.kafka or [])
    if args.topic_folder:
        return Topic(args.topic, folder=args.topic_folder)
    return Topic(args.topic, kafka_options=options)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="txnflow")
    sub = parser.add_subparsers(dest="job", required=True)

    refresh = sub.add_parser("daily-refresh", help="replace the clean table from every raw drop")
    refresh.add_argument("--input", required=True)
    refresh.add_argument("--output", required=True)
    refresh.add_argument("--run-date")
    refresh.add_argument("--input-format", choices=["parquet", "csv"], default="csv")

    drop = sub.add_parser("drop-clean", help="clean one drop date into its slice")
    drop.add_argument("--input", required=True)
    drop.add_argument("--output", required=True)
    drop.add_argument("--drop-date", required=True)
    drop.add_argument("--input-format", choices=["parquet", "csv"], default="csv")

    for name, text in (("publish", "publish the clean table in chunks"), ("ingest", "stream the topic into the serving table")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--topic", required=True)
        p.add_argument("--kafka", action="append", help="Kafka option as key=value; repeatable")
        p.add_argument("--topic-folder", help="folder topic instead of Kafka")
    sub.choices["publish"].add_argument("--clean", required=True)
    sub.choices["publish"].add_argument("--outbox", required=True)
    sub.choices["publish"].add_argument("--sequential", action="store_true")
    sub.choices["ingest"].add_argument("--root", required=True, help="folder for the serving table, rejects and checkpoint")
    sub.choices["ingest"].add_argument("--starting-offsets", choices=["earliest", "latest"], default="latest")
    sub.choices["ingest"].add_argument("--on-conflict", choices=["upsert", "error"], default="upsert")
    sub.choices["ingest"].add_argument("--trigger", default=ingest.DEFAULT_TRIGGER)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"txnflow {args.job}").getOrCreate()
    if args.job == "daily-refresh":
        pipelines.daily_refresh(spark, args.input, args.output, args.run_date, args.input_format)
    elif args.job == "drop-clean":
        pipelines.daily_drop_clean(spark, args.input, args.output, args.drop_date, args.input_format)
    elif args.job == "publish":
        sizes = pipelines.publish_in_chunks(spark.read.parquet(args.clean), _topic(args), args.outbox, sequential=args.sequential)
        print(f"published {sizes.count()} chunks")
    else:
        query = ingest.start_ingest(
            spark, _topic(args), ingest.IngestPaths.under(args.root), starting_offsets=args.starting_offsets,
            on_conflict=args.on_conflict, trigger=args.trigger,
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
