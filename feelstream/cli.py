"""Command-line entry points for the production jobs.

    python -m feelstream.cli train CORPUS MODEL [--format parquet|json|csv]
    python -m feelstream.cli enrich --brokers B --topic T --model M --users U --table OUT --checkpoint C
    python -m feelstream.cli classify --brokers B --topic T --model M --table OUT --checkpoint C
    python -m feelstream.cli land --brokers B --topic T --table OUT --quarantine Q --checkpoint C

``--files DIR`` replaces ``--brokers`` with a folder of exported envelope files; ``--topic`` still
selects their messages.
``--jdbc-url`` (with ``--jdbc-user``/``--jdbc-password``) appends enriched rows to a JDBC table
named by ``--table`` instead of writing a file table.
"""

from __future__ import annotations

import argparse
import logging

from feelstream.operators.classifier import load_model
from feelstream.operators.profiles import type_profiles
from feelstream.session import build_session
from feelstream.sources.tables import read_user_profiles
from feelstream.sources.topics import file_stream, kafka_stream
from feelstream.streaming import jobs
from feelstream.streaming.project import train_model
from feelstream.streaming.sinks import JdbcAppendSink


def _source(spark, args):
    if args.files:
        return file_stream(spark, args.files, max_files_per_trigger=args.max_files)
    return kafka_stream(spark, args.brokers, args.topic, starting_offsets=args.starting_offsets,
                        max_offsets_per_trigger=args.max_offsets)


def _messages(args) -> dict[str, str]:
    """Which messages the jobs take; only exported files can hold copies of a message."""
    return {"topic": args.topic, "copies": "exact" if args.files else "none"}


def train(args) -> None:
    spark = build_session(app_name="feelstream-train")
    train_model(spark, args.corpus, args.model, fmt=args.format)
    logging.info("model saved at %s", args.model)


def enrich(args) -> None:
    spark = build_session(app_name="feelstream-enrich")
    model = load_model(args.model)
    profiles = type_profiles(read_user_profiles(spark, args.users, fmt=args.users_format))
    sink = None
    if args.jdbc_url:
        props = {"user": args.jdbc_user or "", "password": args.jdbc_password or ""}
        if args.jdbc_driver:
            props["driver"] = args.jdbc_driver
        sink = JdbcAppendSink(args.jdbc_url, args.table, props, count_log=args.count_log)
    q = jobs.start_enrich(_source(spark, args), model, profiles, args.table, args.checkpoint, count_log=args.count_log,
                          available_now=args.available_now, interval=args.interval, **_messages(args), sink=sink)
    q.awaitTermination()


def classify(args) -> None:
    spark = build_session(app_name="feelstream-classify")
    q = jobs.start_classify(_source(spark, args), load_model(args.model), args.table, args.checkpoint,
                            available_now=args.available_now, interval=args.interval, **_messages(args))
    q.awaitTermination()


def land(args) -> None:
    spark = build_session(app_name="feelstream-land")
    q = jobs.start_landing(_source(spark, args), args.table, args.quarantine, args.checkpoint,
                           available_now=args.available_now, interval=args.interval, **_messages(args))
    q.awaitTermination()


def main(argv=None) -> None:
    logging.basicConfig(level=logging.INFO)
    p = argparse.ArgumentParser(prog="feelstream")
    sub = p.add_subparsers(dest="cmd", required=True)
    t = sub.add_parser("train")
    t.add_argument("corpus")
    t.add_argument("model")
    t.add_argument("--format", default="json", choices=["parquet", "json", "csv"])
    t.set_defaults(fn=train)
    for name, fn in (("enrich", enrich), ("classify", classify), ("land", land)):
        s = sub.add_parser(name)
        s.add_argument("--brokers")
        s.add_argument("--topic", default="social-comments")
        s.add_argument("--starting-offsets", default="latest")
        s.add_argument("--max-offsets", type=int)
        s.add_argument("--files")
        s.add_argument("--max-files", type=int)
        s.add_argument("--table", required=True)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--interval", default=jobs.DEFAULT_INTERVAL)
        s.add_argument("--available-now", action="store_true")
        if name != "land":
            s.add_argument("--model", required=True)
        if name == "enrich":
            s.add_argument("--users", required=True)
            s.add_argument("--users-format", default="csv", choices=["csv", "parquet"])
            s.add_argument("--count-log")
            s.add_argument("--jdbc-url")
            s.add_argument("--jdbc-user")
            s.add_argument("--jdbc-password")
            s.add_argument("--jdbc-driver")
        if name == "land":
            s.add_argument("--quarantine", required=True)
        s.set_defaults(fn=fn)
    args = p.parse_args(argv)
    args.fn(args)


if __name__ == "__main__":
    main()
