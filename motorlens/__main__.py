"""Command line: ``python -m motorlens report ...`` or ``python -m motorlens stream JOB ...``.

``report`` stages raw listings (once), answers the listing questions and
publishes the serving tables. ``stream`` starts one streaming job over the
ad topics, from Kafka or from a folder of message files, and sends its
result to a Kafka topic or a file topic, optionally also to the console.
"""

from __future__ import annotations

import argparse
import os

from motorlens.plans.listing_report import listing_report
from motorlens.session import build_session
from motorlens.sources import messages
from motorlens.streaming import jobs

STREAM_JOBS = {
    "vin_check": (jobs.start_vin_check, "vin_check"),
    "avg_mileage": (jobs.start_avg_mileage, "avg_mileage"),
    "exc_condition": (jobs.start_excellent_condition, "exc_condition"),
    "ads_per_state": (jobs.start_ads_per_state, "ads_per_state"),
    "combined_mileage": (jobs.start_combined_mileage, "avg_mileage"),
}


def _source(spark, args, topic: str):
    if args.bootstrap:
        return messages.read_kafka(spark, args.bootstrap, topic, args.starting_offsets)
    return messages.read_message_files(spark, os.path.join(args.input, topic), max_files_per_trigger=args.max_files)


def _report(args) -> None:
    spark = build_session(args.master)
    props = {}
    if args.jdbc_user:
        props["user"] = args.jdbc_user
    if args.jdbc_password_env:
        props["password"] = os.environ[args.jdbc_password_env]
    if args.jdbc_driver:
        props["driver"] = args.jdbc_driver
    summary = listing_report(spark, args.raw_listings, args.raw_births, args.staged, args.results,
                             args.jdbc_url, props, args.raw_format, args.refresh, multi_line=args.multi_line)
    summary.show(truncate=False)


def _stream(args) -> None:
    # The first run of a stateful query fixes its number of state partitions in the checkpoint.
    spark = build_session(args.master, conf={"spark.sql.shuffle.partitions": str(args.shuffle_partitions)})
    start, out_topic = STREAM_JOBS[args.job]
    out_topic = args.output_topic or out_topic
    if args.bootstrap:
        sinks = [messages.KafkaTopic(args.bootstrap, out_topic)]
    else:
        sinks = [messages.FileTopic(os.path.join(args.output, out_topic))]
    if args.console:
        sinks.append(jobs.console(args.job))
    trigger = {"availableNow": True} if args.once else None
    us = _source(spark, args, args.us_topic)
    if args.job == "combined_mileage":
        query = start(us, _source(spark, args, args.eu_topic), sinks, args.checkpoint, trigger)
    else:
        query = start(us, sinks, args.checkpoint, trigger)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="motorlens")
    parser.add_argument("--master", default=None, help="Spark master; the cluster's default when omitted")
    sub = parser.add_subparsers(dest="command", required=True)

    report = sub.add_parser("report", help="stage listings and run the batch listing report")
    report.add_argument("--raw-listings", required=True)
    report.add_argument("--raw-births", required=True)
    report.add_argument("--staged", required=True)
    report.add_argument("--results", required=True)
    report.add_argument("--raw-format", default="csv")
    report.add_argument("--refresh", action="store_true")
    report.add_argument("--multi-line", action="store_true", help="raw CSV fields may hold quoted line breaks")
    report.add_argument("--jdbc-url")
    report.add_argument("--jdbc-user")
    report.add_argument("--jdbc-password-env", help="name of the environment variable holding the password")
    report.add_argument("--jdbc-driver")
    report.set_defaults(run=_report)

    stream = sub.add_parser("stream", help="run one streaming job")
    stream.add_argument("job", choices=sorted(STREAM_JOBS))
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--bootstrap", help="Kafka bootstrap servers; file topics are used when omitted")
    stream.add_argument("--starting-offsets", default="latest")
    stream.add_argument("--input", help="folder holding one sub-folder of message files per input topic")
    stream.add_argument("--output", help="folder for file topics")
    stream.add_argument("--us-topic", default="usa_cars")
    stream.add_argument("--eu-topic", default="eu_cars")
    stream.add_argument("--output-topic")
    stream.add_argument("--max-files", type=int, default=None)
    stream.add_argument("--shuffle-partitions", type=int, default=64,
                        help="state partitions; fixed by the checkpoint after the first run")
    stream.add_argument("--console", action="store_true")
    stream.add_argument("--once", action="store_true", help="process what is available, then stop")
    stream.set_defaults(run=_stream)

    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main()
