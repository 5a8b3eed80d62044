"""Plan shapes: pruned and filtered scans, no Python in row paths, a top-k
for rankings, partition pruning on store reads."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from ontime.operators import marts, reports
from ontime.plans import jobs
from ontime.plans.restore import restore_store
from ontime.schemas import SOURCE_FILE, STANDARD_COLUMNS
from ontime.sources.snapshot import Snapshot
from ontime.sources.store import Store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_prunes_and_stays_in_the_jvm(spark, data_dir):
    snap = Snapshot(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(marts.monthly_carrier_performance(snap.silver()))
    schemas = re.findall(r"ReadSchema: struct<[^>]*>", plan)
    assert schemas and not any("OPS_NOTE" in s for s in schemas)
    assert "PushedFilters" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "partial_count" in plan or "partial_sum" in plan


def test_ranking_is_a_top_k(spark, data_dir):
    snap = Snapshot(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(reports.top_delayed_carriers(snap.carrier_mart()))
    assert "TakeOrderedAndProject" in plan


def test_store_reads_prune_partitions(spark, data_dir, tmp_path):
    snap = Snapshot(spark, os.path.join(data_dir, "sf0.001"))
    store = restore_store(snap, Store(spark, str(tmp_path / "store")), layers=("bronze",), ledgers=())
    plan = _plan(store.files_in("bronze", ["flights_2009_01_00_0000.csv"]))
    assert "PartitionFilters: [isnotnull(_source_file" in plan
    assert "flights_2009_01_00_0000.csv" in plan.split("PartitionFilters")[1]


def test_per_file_sample_limits_rows_before_the_shuffle(spark, data_dir):
    from ontime.operators.clean import sample_rows_per_file

    snap = Snapshot(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(sample_rows_per_file(snap.bronze(), 500))
    below_exchange = plan.split("Exchange hashpartitioning(_source_file")[1]
    assert "WindowGroupLimit" in below_exchange


def test_repeated_lines_are_sent_to_the_records(spark):
    """The rows stay where they are while the stored list of repeated lines is short."""
    rows = spark.range(20_000).selectExpr("concat('f', id % 9) AS _source_file", "cast(id % 19999 AS string) AS FL_DATE", *[
        f"cast(NULL AS string) AS {c}" for c in ("OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME")])
    found = reports.cross_file_duplicate_rows(rows)
    stored = [f for f in found.inputFiles() if "repeated-lines" in f]
    assert spark.read.parquet(*stored).count() == 1
    assert "SortMergeJoin" not in _plan(found)
    assert [(r["FL_DATE"], r["files"], r["copies"]) for r in found.collect()] == [("0", 2, 2)]


def test_silver_takes_no_shuffle_from_stored_bronze(spark, tmp_path, monkeypatch):
    """The flights are made up for the test."""
    flights = spark.range(12).select(
        F.concat(F.lit("f"), F.col("id") % 3, F.lit(".csv")).alias(SOURCE_FILE),
        *[F.lit("1.0").alias(c) if c != "FL_DATE" else F.concat(F.lit("201"), F.col("id") % 2, F.lit("-06-01")).alias(c)
          for c in STANDARD_COLUMNS])
    flights.write.parquet(str(tmp_path / "flight_records.parquet"))
    log = [(layer, name) for layer, names in (("bronze", ("f0.csv", "f1.csv", "f2.csv")), ("silver", ("f0.csv", "f1.csv")))
           for name in names]
    (spark.createDataFrame(log, "layer string, file_name string")
     .withColumn("processed_at", F.lit("2020-01-01").cast("timestamp_ntz")).write.parquet(str(tmp_path / "processed_log.parquet")))
    rebalanced, write = [], Store.write_flights

    def noted(self, layer, rows, partition_by, rebalance=False):
        rebalanced.append((layer, rebalance))
        write(self, layer, rows, partition_by, rebalance)

    monkeypatch.setattr(Store, "write_flights", noted)
    snap = Snapshot(spark, str(tmp_path))
    store = restore_store(snap, Store(spark, str(tmp_path / "store")))
    expected = snap.silver()
    restored = store.read_flights("silver").select(*expected.columns)
    assert sorted(map(str, restored.collect())) == sorted(map(str, expected.collect())) and restored.count() == 8
    assert jobs.refine_silver(store, dt.datetime(2020, 7, 1, tzinfo=dt.timezone.utc)).logged == ["f2.csv"]
    assert store.read_flights("silver").count() == 12
    assert rebalanced == [("bronze", False), ("silver", False), ("silver", False)]
