"""Reload source files that were edited under their old names."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions.typing import ntz_as_utc
from ontime.operators.clean import files_with_malformed_values, filter_source_files
from ontime.operators.fingerprints import file_fingerprints
from ontime.operators.marts import MARTS
from ontime.plans.jobs import conform_bronze, refine_silver, refresh_mart
from ontime.schemas import SOURCE_FILE
from ontime.sources.listing import list_source_files, scan_landing
from ontime.sources.raw_csv import read_raw_csv
from ontime.sources.store import Store


def _compared_with(store: Store, raw: DataFrame | None, changed: DataFrame) -> DataFrame:
    """``changed`` with an ``outcome``: what its new contents call for."""
    if raw is None:
        return changed.withColumn("outcome", F.lit("emptied"))
    old = file_fingerprints(filter_source_files(store.read_flights("bronze"), changed))
    new = file_fingerprints(raw)
    refused = (files_with_malformed_values(raw).withColumnRenamed(SOURCE_FILE, "file_name")
               .join(store.read_ledger("silver"), "file_name", "left_semi").withColumn("bad", F.lit(True)))
    return (changed.join(new.select("file_name", F.col("digest").alias("new")), "file_name", "left")
            .join(old.select("file_name", F.col("digest").alias("old")), "file_name", "left")
            .join(refused, "file_name", "left")
            .withColumn("outcome", F.when(F.col("new") == F.col("old"), "unchanged")
                        .when(F.col("new").isNull(), F.when(F.col("old").isNull(), "unchanged").otherwise("emptied"))
                        .when(F.col("bad"), "refused").otherwise("reloaded"))
            .select(*changed.columns, "outcome"))


def reload_edited_files(store: Store, landing: str, run_ts: _dt.datetime,
                        listing: DataFrame | None = None) -> DataFrame:
    """Find loaded files whose rows were edited since, replace their rows in
    bronze and silver, and correct both marts.

    Only files modified after they were loaded or last compared are read. Returns
    one row per such file with its ``outcome``: ``reloaded``; ``unchanged`` (the
    same lines in any order); ``refused`` (silver typing would reject the new
    rows) or ``emptied`` (no rows are left). The last two keep their old rows.

    Edited files leave silver before bronze is replaced, so a run that died is
    finished by the next: a file is either still found edited or pending.
    """
    spark = store.spark
    if listing is None:
        listing = scan_landing(spark, landing)
    known = (store.read_ledger("bronze").select("file_name", ntz_as_utc(F.col("processed_at")).alias("known_at"))
             .unionByName(store.read_compared().select("file_name", F.col("modified_at").alias("known_at")))
             .groupBy("file_name").agg(F.max("known_at").alias("known_at")))
    changed = (list_source_files(listing, landing).join(known, "file_name")
               .where(F.col("modified_at") > F.col("known_at")).drop("known_at"))
    raw = read_raw_csv(spark, changed)
    found = store.keep_findings(_compared_with(store, raw, changed), run_ts)
    edited = found.where(F.col("outcome") == "reloaded").select("file_name")
    if not edited.isEmpty():
        store.record_undone(edited, run_ts - _dt.timedelta(microseconds=1))
        store.write_flights("bronze", conform_bronze(filter_source_files(raw, edited), run_ts), [SOURCE_FILE])
    refine_silver(store, run_ts)
    for mart in MARTS:
        refresh_mart(store, mart, run_ts)
    store.record_compared(found)
    return found.select("file_name", "outcome")
