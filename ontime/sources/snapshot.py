"""An exported pipeline state: the tables a run starts from.

A snapshot directory holds Parquet tables:

- ``flight_records``: every data line of every landed file, as text, tagged
  with the file's base name (the raw archive);
- ``landing_files``: the listing of the landing folder;
- ``processed_log``: the file ledgers of all layers;
- ``file_events``: a dump of the file-announcement topic;
- ``carrier_month_state`` and ``route_year_state``: the marts.

The bronze and silver layers are views over it: a layer holds the archived
lines of exactly the files its ledger lists, stamped with the logged time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.functions.typing import ntz_as_utc
from ontime.operators.clean import to_silver
from ontime.schemas import (
    BRONZE_COLUMNS,
    INGESTED_AT,
    LANDING_ROOT,
    RAW_COLUMNS,
    SILVER_COLUMNS,
    SOURCE_FILE,
    TRANSFORMED_AT,
)


def listed_csv(listing: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Listing rows directly under ``root`` whose name ends in lower-case .csv."""
    root = root if root.endswith("/") else root + "/"
    rel = F.substr(F.col("source_path"), F.lit(len(root) + 1))
    return listing.where(
        F.col("source_path").startswith(root)
        & ~rel.contains("/")
        & F.col("file_name").endswith(".csv")
    )


class Snapshot:
    """Reads the tables of one snapshot directory."""

    def __init__(self, spark: SparkSession, path: str, landing_root: str = LANDING_ROOT):
        self.spark = spark
        self.path = path.rstrip("/")
        self.landing_root = landing_root

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.path, f"{name}.parquet"))

    def table_path(self, name: str) -> str:
        return os.path.join(self.path, f"{name}.parquet")

    def records(self) -> DataFrame:
        """The raw archive with columns in bronze order."""
        df = self.table("flight_records")
        cols = [SOURCE_FILE] + [c for c in RAW_COLUMNS if c in df.columns]
        extra = [c for c in df.columns if c not in cols]
        return df.select(*cols, *extra)

    def listing(self) -> DataFrame:
        return self.table("landing_files")

    def listed_csv(self) -> DataFrame:
        return listed_csv(self.listing(), self.landing_root)

    def ledgers(self) -> DataFrame:
        return self.table("processed_log")

    def ledger(self, layer: str) -> DataFrame:
        """One layer's ledger: ``file_name`` and the time it was first
        logged (a name logged twice counts once)."""
        return (self.ledgers().where(F.col("layer") == layer)
                .groupBy("file_name").agg(F.min("processed_at").alias("processed_at")))

    def bronze(self) -> DataFrame:
        """Archived lines of the files logged in bronze, with their load time."""
        logged = self.ledger("bronze").select(
            F.col("file_name").alias(SOURCE_FILE),
            ntz_as_utc(F.col("processed_at")).alias(INGESTED_AT))
        rows = self.records().join(logged, SOURCE_FILE, "inner")
        return rows.select(*[c for c in BRONZE_COLUMNS if c in rows.columns])

    def silver(self, on_error: str = "fail", bronze: DataFrame | None = None) -> DataFrame:
        """Typed lines of the files logged in silver, stamped when they were.
        ``bronze`` is a stored copy of the bronze rows to read instead of the archive."""
        logged = self.ledger("silver").select(
            F.col("file_name").alias(SOURCE_FILE),
            ntz_as_utc(F.col("processed_at")).alias(TRANSFORMED_AT))
        rows = self.bronze() if bronze is None else bronze
        rows = to_silver(rows.join(logged, SOURCE_FILE, "inner"), on_error=on_error,
                         guard=F.col(TRANSFORMED_AT).isNotNull())
        return rows.select(*[c for c in SILVER_COLUMNS if c in rows.columns])

    def carrier_mart(self) -> DataFrame:
        return self.table("carrier_month_state")

    def route_mart(self) -> DataFrame:
        return self.table("route_year_state")

    def events(self) -> DataFrame:
        return self.table("file_events")
