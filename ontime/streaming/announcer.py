"""The file announcer: publishes one event per new CSV file of the landing
folder and remembers what it has announced.

Its state is two small tables: the names present at the first start, which
are never announced, and the names announced since. A name is recorded only
after its event was sent, so a crash in between repeats the event and never
loses it; consumers drop repeats by run id. The folder is listed on each pass,
so neither a file's age, size nor name keeps it from being seen.
"""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import DataFrame, SparkSession

from ontime.sources.listing import list_source_files, scan_landing
from ontime.streaming.events import build_file_events, ensure_baseline, new_files_after_baseline, publish_events


def announce_new_files(spark: SparkSession, landing: str, state: str, topic: str, now_ts: _dt.datetime,
                       listing: DataFrame | None = None, bootstrap_servers: str | None = None) -> None:
    """One pass: list the folder, publish what is new, then record it.

    The first pass over an empty ``state`` folder only saves the baseline.
    ``topic`` is a Kafka topic when ``bootstrap_servers`` are given, else a
    folder of JSON lines. ``listing`` replaces the folder scan.
    """
    files = list_source_files(scan_landing(spark, landing) if listing is None else listing, landing)
    seen = ensure_baseline(spark, f"{state}/baseline", files)
    announced = f"{state}/announced"
    # Creates the table at the first pass.
    seen.limit(0).write.mode("append").parquet(announced)
    seen = seen.unionByName(spark.read.schema("file_name string").parquet(announced))
    # One row per new file, used for the events and for the record of them.
    # It is written, so that both hold the same files.
    found = f"{state}/found/{now_ts.timestamp():.6f}"
    new_files_after_baseline(files, seen).write.mode("overwrite").parquet(found)
    new = spark.read.schema(files.schema).parquet(found)
    publish_events(build_file_events(new, now_ts), topic, bootstrap_servers=bootstrap_servers)
    new.select("file_name").write.mode("append").parquet(announced)


def watch(spark: SparkSession, landing: str, state: str, topic: str, seconds: float,
          bootstrap_servers: str | None = None) -> None:
    """Announce new files every ``seconds`` until the process is stopped."""
    while True:
        announce_new_files(spark, landing, state, topic, _dt.datetime.now(_dt.timezone.utc),
                           bootstrap_servers=bootstrap_servers)
        time.sleep(seconds)
