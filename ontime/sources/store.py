"""The pipeline's own storage: layered Parquet tables plus file ledgers.

Layout under one root (any Hadoop-compatible URI)::

    <layer>/columns  every column the layer's rows have had, so reads merge no footers
    bronze/flights   raw text rows, partitioned by _source_file
    bronze/ledger    file_name, processed_at
    bronze/compared  modification times up to which loaded files were compared with their source
    bronze/edits     what each comparison found
    silver/flights   typed rows, partitioned by _source_file and flight_year
    silver/rejected  names of files that silver typing refused
    silver/sampled   files loaded as samples, which the ledger leaves out
    silver/undone    files whose silver rows up to a time no longer count
    silver/ledger
    gold/ledger
    gold/carrier_month, gold/route_year     marts by version and flight_year
    gold/parts/<mart>                       partial aggregates per file and key, by version
    gold/marks/<mart>                       high-water mark and current versions, written last
    gold/per_file_carrier, gold/per_file_route   older per-file aggregates

Data writes replace whole partitions (dynamic partition overwrite), so a
retried load of a file rewrites that file's partition instead of adding a
second copy. Ledger entries are appended only after the data is written.
A mart's years are written beside the old ones; readers see them once the
mark that names them is complete, so a job that dies changes nothing.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontime.functions.typing import ntz_as_utc, ntz_ts, utc_ts
from ontime.schemas import (
    CARRIER_MART_SCHEMA,
    CARRIER_PARTS_SCHEMA,
    LAYERS,
    LEDGER_SCHEMA,
    ROUTE_MART_SCHEMA,
    ROUTE_PARTS_SCHEMA,
    SOURCE_FILE,
    TRANSFORMED_AT,
)

MART_TABLES = {"carrier": "carrier_month", "route": "route_year"}
MART_SCHEMAS = {"carrier": CARRIER_MART_SCHEMA, "route": ROUTE_MART_SCHEMA}
PART_SCHEMAS = {"carrier": CARRIER_PARTS_SCHEMA, "route": ROUTE_PARTS_SCHEMA}
MARK_SCHEMA = "mark timestamp, partitions array<string>, parts array<string>"


class LedgerReadError(RuntimeError):
    """A ledger exists but could not be read."""


class Store:
    """Paths and typed access to one pipeline store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # States read so far; a version never changes once it is complete.
        self._states: dict[str, Row] = {}

    # paths -------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)

    def flights_path(self, layer: str) -> str:
        return self.path(layer, "flights")

    def ledger_path(self, layer: str) -> str:
        return self.path(layer, "ledger")

    def mart_path(self, mart: str) -> str:
        return self.path("gold", MART_TABLES[mart])

    def mark_path(self, mart: str) -> str:
        return self.path("gold", "marks", mart)

    def exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))

    def _subfolders(self, path: str) -> list[str]:
        """Names of the folders directly in ``path``."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())

    # small states that are replaced as a whole ---------------------------
    def _current(self, path: str) -> str | None:
        """The newest complete version of the state kept at ``path``."""
        done = (f"{path}/{name}" for name in reversed(self._subfolders(path)))
        return next((folder for folder in done if self.exists(f"{folder}/_SUCCESS")), None)

    def _replace(self, path: str, state: DataFrame) -> None:
        """Add the next version; of two writers at once, the second fails."""
        last = (self._subfolders(path) or ["0"])[-1]
        state.coalesce(1).write.parquet(f"{path}/{int(last) + 1:010d}")

    def _few(self, rows: list, schema: T.StructType | str) -> DataFrame:
        """A few rows from the driver in one partition, so that one task writes them to one file."""
        return self.spark.createDataFrame(self.spark.sparkContext.parallelize(rows, 1), schema)

    # namespaces and ledgers ---------------------------------------------
    def init_layers(self) -> None:
        """Create the three namespaces and empty typed ledgers if absent;
        existing ledgers are left untouched."""
        empty = self.spark.createDataFrame([], LEDGER_SCHEMA)
        for layer in LAYERS:
            empty.write.mode("ignore").parquet(self.ledger_path(layer))

    def read_ledger(self, layer: str) -> DataFrame:
        """The layer's ledger; an absent ledger is empty, other errors raise."""
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        path = self.ledger_path(layer)
        if not self.exists(path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        try:
            ledger = self.spark.read.schema(LEDGER_SCHEMA).parquet(path)
        except Exception as exc:
            raise LedgerReadError(f"cannot read the {layer} ledger at {path}") from exc
        return ledger if layer == "bronze" else self._without_undone(ledger, "file_name", "processed_at")

    def _without_undone(self, rows: DataFrame, file_col: str, stamp_col: str) -> DataFrame:
        """``rows`` less those of undone files stamped before they were undone."""
        path = self.path("silver", "undone")
        if not self.exists(path):
            return rows
        undone = (self.spark.read.schema("file_name string, undone_at timestamp_ntz").parquet(path)
                  .groupBy(F.col("file_name").alias("_undone")).agg(F.max("undone_at").alias("_undone_at")))
        stamp = F.col(stamp_col)
        until = F.col("_undone_at") if stamp_col == "processed_at" else ntz_as_utc(F.col("_undone_at"))
        return rows.join(undone, (F.col(file_col) == F.col("_undone")) & (stamp <= until), "left_anti")

    def record_undone(self, files: DataFrame, run_ts: _dt.datetime) -> None:
        """Take the files' silver rows and their silver and gold entries out,
        in one write. Loads stamped after ``run_ts`` count again."""
        (files.select("file_name", ntz_ts(run_ts).alias("undone_at"))
         .write.mode("append").parquet(self.path("silver", "undone")))

    def record_sampled(self, files: DataFrame, run_ts: _dt.datetime) -> None:
        (files.select("file_name", ntz_ts(run_ts).alias("processed_at"))
         .write.mode("append").parquet(self.path("silver", "sampled")))

    def retire_samples(self, files: DataFrame, run_ts: _dt.datetime) -> None:
        """Take out the samples of ``files`` loaded before ``run_ts``."""
        path = self.path("silver", "sampled")
        if self.exists(path):
            sampled = self.spark.read.schema(LEDGER_SCHEMA).parquet(path).where(F.col("processed_at") < ntz_ts(run_ts))
            old = files.select("file_name").join(sampled, "file_name", "left_semi")
            if not old.isEmpty():
                self.record_undone(old, run_ts - _dt.timedelta(microseconds=1))

    def silver_loads(self) -> DataFrame:
        """``file_name`` and UTC ``loaded_at`` of all silver loads, samples included."""
        loads = self.read_ledger("silver")
        path = self.path("silver", "sampled")
        if self.exists(path):
            sampled = self.spark.read.schema(LEDGER_SCHEMA).parquet(path)
            loads = loads.unionByName(self._without_undone(sampled, "file_name", "processed_at"))
        return loads.select("file_name", ntz_as_utc(F.col("processed_at")).alias("loaded_at"))

    def record_processed(self, layer: str, files: DataFrame, run_ts: _dt.datetime,
                         file_col: str = "file_name") -> DataFrame:
        """Append one entry per distinct name not yet logged; returns them."""
        ledger = self.read_ledger(layer)
        new = (files.select(F.col(file_col).alias("file_name")).distinct()
               .join(ledger.select("file_name"), "file_name", "left_anti")
               .select("file_name", ntz_ts(run_ts).alias("processed_at")))
        rows = new.collect()
        if rows:
            self._few(rows, LEDGER_SCHEMA).write.mode("append").parquet(self.ledger_path(layer))
        return self._few(rows, LEDGER_SCHEMA)

    def append_ledger(self, layer: str, ledger_rows: DataFrame) -> None:
        ledger_rows.select("file_name", F.col("processed_at").cast("timestamp_ntz")).write.mode(
            "append").parquet(self.ledger_path(layer))

    def read_rejected(self) -> DataFrame:
        """Names of the files that silver refused so far."""
        path = self.path("silver", "rejected")
        if not self.exists(path):
            return self.spark.createDataFrame([], "file_name string")
        return self.spark.read.schema("file_name string").parquet(path)

    def record_rejected(self, files: DataFrame) -> None:
        """Add the names not yet recorded as refused."""
        new = files.select("file_name").distinct().join(self.read_rejected(), "file_name", "left_anti")
        new.write.mode("append").parquet(self.path("silver", "rejected"))

    # files edited after they were loaded ------------------------------------
    def read_compared(self) -> DataFrame:
        """``file_name`` and ``modified_at`` of the file versions compared so far."""
        path, schema = self.path("bronze", "compared"), "file_name string, modified_at timestamp"
        if not self.exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def record_compared(self, found: DataFrame) -> None:
        if not found.isEmpty():
            found.select("file_name", "modified_at").write.mode("append").parquet(self.path("bronze", "compared"))

    def keep_findings(self, found: DataFrame, run_ts: _dt.datetime) -> DataFrame:
        """Store what a comparison found, before anything is replaced, and read it back."""
        path = self.path("bronze", "edits", f"{run_ts:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")
        found.write.parquet(path)
        return self.spark.read.schema(found.schema).parquet(path)

    # layer data ---------------------------------------------------------
    def read_flights(self, layer: str) -> DataFrame | None:
        """A layer's rows, or None before anything was written."""
        columns = self._current(self.path(layer, "columns"))
        if columns is None or not self.exists(self.flights_path(layer)):
            return None
        schema = self.spark.read.parquet(columns).schema
        rows = self.spark.read.schema(schema).parquet(self.flights_path(layer))
        return self._without_undone(rows, SOURCE_FILE, TRANSFORMED_AT) if layer == "silver" else rows

    def _add_columns(self, layer: str, schema: T.StructType) -> None:
        """Remember the columns of rows about to be written."""
        path = self.path(layer, "columns")
        current = self._current(path)
        known = list(self.spark.read.parquet(current).schema) if current else []
        names = {f.name for f in known}
        new = [f for f in schema if f.name not in names]
        if new:
            self._replace(path, self.spark.createDataFrame([], T.StructType(known + new)))

    def write_flights(self, layer: str, rows: DataFrame, partition_by: list[str],
                      rebalance: bool = False) -> None:
        """Replace the partitions present in ``rows``; others stay.

        With ``rebalance`` the rows are first rebalanced by the partition
        columns, so a partition is written as a few files instead of one small
        file per task; adaptive execution splits a partition that holds a
        large share of the rows over several tasks and merges small ones.
        Worth its shuffle when each task's rows spread over many partitions.
        """
        self._add_columns(layer, rows.schema)
        if rebalance:
            rows = rows.hint("rebalance", *partition_by)
        (rows.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by)
         .parquet(self.flights_path(layer)))

    # marts ----------------------------------------------------------------
    def _mart_state(self, mart: str):
        """The mart's mark in microseconds, its current partitions and its parts."""
        current = self._current(self.mark_path(mart))
        if current is not None and current not in self._states:
            self._states[current] = self.spark.read.schema(MARK_SCHEMA).parquet(current).select(
                F.unix_micros("mark").alias("us"), "partitions", "parts").first()
        return self._states.get(current)

    def read_mart(self, mart: str) -> DataFrame | None:
        """The mart as last completed, or None before its first build."""
        state = self._mart_state(mart)
        if state is None:
            return None
        schema = MART_SCHEMAS[mart]
        if not state["partitions"]:
            return self.spark.createDataFrame([], schema)
        root = self.mart_path(mart)
        return (self.spark.read.schema(schema).option("basePath", root)
                .parquet(*[f"{root}/{p}" for p in state["partitions"]]).select(*schema.fieldNames()))

    def write_mart(self, mart: str, rows: DataFrame, mark: _dt.datetime | None = None,
                   years: list[int] | None = None, parts: list[str] | None = None) -> None:
        """Replace the given flight years of the mart by ``rows``, or all of
        it, and set its mark and the versions of its ``parts`` (None: as before).

        The rows go to a folder of their own. The switch to it and the new
        mark are one small write at the end.
        """
        version = f"version=v{uuid.uuid4().hex}"
        folder = f"{self.mart_path(mart)}/{version}"
        rows.select(*MART_SCHEMAS[mart].fieldNames()).write.partitionBy("flight_year").parquet(folder)
        partitions = [f"{version}/{name}" for name in self._subfolders(folder) if name.startswith("flight_year=")]
        if years is not None:
            replaced = {f"flight_year={year}" for year in years}
            partitions += [p for p in self._mart_state(mart)["partitions"] if p.split("/")[1] not in replaced]
        self._set_mark(mart, mark, partitions, self.part_versions(mart) if parts is None else parts)

    def _set_mark(self, mart: str, mark: _dt.datetime | None, partitions: list[str], parts: list[str]) -> None:
        row = (mark and mark.replace(tzinfo=mark.tzinfo or _dt.timezone.utc), partitions, parts)
        self._replace(self.mark_path(mart), self._few([row], MARK_SCHEMA))

    def keep_parts(self, mart: str, mark: _dt.datetime, parts: list[str]) -> None:
        """Set the mart's mark and parts; its rows stay."""
        self._set_mark(mart, mark, self._mart_state(mart)["partitions"], parts)

    # partial aggregates of the marts ------------------------------------------
    def part_versions(self, mart: str) -> list[str]:
        """The versions that together hold the parts of every load taken in."""
        state = self._mart_state(mart)
        return list(state["parts"] or []) if state else []

    def _parts_path(self, mart: str, table: str, version: str = "") -> str:
        return self.path("gold", "parts", mart, table, version and f"version={version}").rstrip("/")

    def write_part_loads(self, mart: str, loads: DataFrame) -> str:
        """Start a version with the loads (``file_name``, ``loaded_at``) it will cover."""
        version = f"v{uuid.uuid4().hex}"
        loads.select("file_name", "loaded_at").coalesce(1).write.parquet(self._parts_path(mart, "loads", version))
        return version

    def write_parts(self, mart: str, parts: DataFrame, version: str | None = None) -> str:
        """Store ``parts``; without a ``version`` they start one for the loads they hold."""
        name = version or f"v{uuid.uuid4().hex}"
        (parts.hint("rebalance", "flight_year").write.partitionBy("flight_year")
         .parquet(self._parts_path(mart, "rows", name)))
        if version is None:
            loads = self.read_parts(mart, [name]).select("file_name", "loaded_at").distinct()
            loads.write.parquet(self._parts_path(mart, "loads", name))
        return name

    def read_parts(self, mart: str, versions: list[str]) -> DataFrame:
        """All parts of the given versions, outdated ones included."""
        return (self.spark.read.schema(PART_SCHEMAS[mart]).option("basePath", self._parts_path(mart, "rows"))
                .parquet(*[self._parts_path(mart, "rows", v) for v in versions]).drop("version"))

    def part_loads(self, mart: str, versions: list[str]) -> DataFrame:
        """The loads whose parts count: each file's latest, unless it was undone."""
        schema = "file_name string, loaded_at timestamp"
        if not versions:
            return self.spark.createDataFrame([], schema)
        loads = self.spark.read.schema(schema).parquet(*[self._parts_path(mart, "loads", v) for v in versions])
        return self._without_undone(loads, "file_name", "loaded_at").groupBy("file_name").agg(
            F.max("loaded_at").alias("loaded_at"))

    def read_mark(self, mart: str) -> _dt.datetime | None:
        state = self._mart_state(mart)
        if state is None or state["us"] is None:
            return None
        return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=state["us"])

    def files_in(self, layer: str, names: list[str]) -> DataFrame | None:
        """A layer's rows of the named files, pruned by partition."""
        df = self.read_flights(layer)
        if df is None:
            return None
        return df.where(F.col(SOURCE_FILE).isin(names))
