"""Command line: run the pipeline or one of its steps against a store.

    python -m ontime run --store PATH --landing PATH [--target NAME]
    python -m ontime ingest --store PATH --landing PATH [--target NAME]
    python -m ontime refine --store PATH [--max-files N] [--sample-rows N]
    python -m ontime refresh --store PATH --mart carrier|route
    python -m ontime per-file-marts --store PATH [--max-files N]
    python -m ontime undo --store PATH --since TIME
    python -m ontime repair --store PATH --mart carrier|route
    python -m ontime announce --landing PATH --state PATH --topic TOPIC [--every SECONDS] [--servers HOSTS]
    python -m ontime consume --store PATH --landing PATH --topic TOPIC --checkpoint PATH [--servers HOSTS] [--follow]
    python -m ontime top-carriers --store PATH --year Y --month M [--k K]
    python -m ontime worst-routes --store PATH --year Y [--k K]

``--topic`` is a Kafka topic with ``--servers``, else a folder of JSON lines.
The Spark session comes from ``spark-submit`` (or a local default).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from ontime.operators import reports
from ontime.plans import jobs
from ontime.session import apply_recommended_conf
from ontime.sources.store import Store
from ontime.streaming import events
from ontime.streaming.announcer import announce_new_files, watch
from ontime.streaming.refresh import start_refresh_on_events


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ontime", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("run", "ingest"):
        s = sub.add_parser(name)
        s.add_argument("--landing", required=True)
        s.add_argument("--target")
    s = sub.add_parser("refine")
    s.add_argument("--max-files", type=int, default=0)
    s.add_argument("--sample-rows", type=int, default=0)
    for name in ("refresh", "repair"):
        s = sub.add_parser(name)
        s.add_argument("--mart", choices=["carrier", "route"], required=True)
    s = sub.add_parser("per-file-marts")
    s.add_argument("--max-files", type=int, default=0)
    s = sub.add_parser("undo")
    s.add_argument("--since", type=dt.datetime.fromisoformat, required=True, help="ISO time, UTC unless it says otherwise")
    for name in ("announce", "consume"):
        s = sub.add_parser(name)
        s.add_argument("--landing", required=True)
        s.add_argument("--topic", required=True)
        s.add_argument("--servers")
    sub.choices["announce"].add_argument("--state", required=True)
    sub.choices["announce"].add_argument("--every", type=float, help="repeat after this many seconds")
    sub.choices["consume"].add_argument("--checkpoint", required=True)
    sub.choices["consume"].add_argument("--follow", action="store_true", help="keep waiting for messages")
    s = sub.add_parser("top-carriers")
    s.add_argument("--year", type=int, required=True)
    s.add_argument("--month", type=int, required=True)
    s.add_argument("--k", type=int, default=10)
    s = sub.add_parser("worst-routes")
    s.add_argument("--year", type=int, required=True)
    s.add_argument("--k", type=int, default=10)
    for name, s in sub.choices.items():
        if name != "announce":
            s.add_argument("--store", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ontime-{args.command}").getOrCreate()
    apply_recommended_conf(spark)
    now = dt.datetime.now(dt.timezone.utc)
    if args.command == "announce":
        if args.every:
            watch(spark, args.landing, args.state, args.topic, args.every, args.servers)
        else:
            announce_new_files(spark, args.landing, args.state, args.topic, now, bootstrap_servers=args.servers)
        return 0
    store = Store(spark, args.store)
    if args.command == "run":
        report = jobs.run_pipeline(store, args.landing, now, target=args.target)
        print(f"bronze: {len(report.bronze.logged)} files; silver: {len(report.silver.logged)} files, "
              f"rejected {report.silver.rejected}")
        report.checks.show(truncate=False)
        return 0 if all(r.passed for r in report.checks.collect()) else 1
    if args.command == "ingest":
        store.init_layers()
        result = jobs.ingest_bronze(store, args.landing, now, target=args.target)
        print(f"loaded {len(result.logged)} files: {result.logged}")
    elif args.command == "refine":
        result = jobs.refine_silver(store, now, max_files=args.max_files, sample_rows=args.sample_rows)
        print(f"logged {result.logged}; rejected {result.rejected}")
    elif args.command == "refresh":
        jobs.refresh_mart(store, args.mart, now)
    elif args.command == "repair":
        jobs.repair_mart(store, args.mart, now)
    elif args.command == "per-file-marts":
        print(f"loaded {jobs.append_per_file_marts(store, now, max_files=args.max_files).logged}")
    elif args.command == "undo":
        jobs.undo_silver_loads(store, args.since, now)
    elif args.command == "consume":
        messages = (events.kafka_topic_stream(spark, args.servers, args.topic) if args.servers
                    else events.text_topic_stream(spark, args.topic))
        start_refresh_on_events(store, args.landing, None, events.run_requests(messages, now), args.checkpoint,
                                available_now=not args.follow).awaitTermination()
    elif args.command == "top-carriers":
        reports.top_delayed_carriers(store.read_mart("carrier"), args.year, args.month, args.k).show()
    elif args.command == "worst-routes":
        reports.least_reliable_routes(store.read_mart("route"), args.year, args.k).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
