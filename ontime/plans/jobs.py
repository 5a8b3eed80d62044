"""End-to-end jobs over a Store: bronze load, silver refinement, mart
refreshes, the older per-file gold step, and the whole run.

Only file names, touched years and marks reach the driver; flight rows stay
in Spark. Each job writes data first and its ledger or mark last, and data
writes replace whole partitions, so a job that dies midway can simply be
rerun.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions.typing import utc_ts
from ontime.operators.clean import filter_source_files, files_with_malformed_values, sample_rows_per_file, to_silver
from ontime.operators.incremental import (
    high_water_mark,
    retain_untouched,
    rows_for_keys,
)
from ontime.operators.marts import (
    MARTS,
    MartSpec,
    aggregate_mart,
    combine_parts,
    file_parts,
    per_file_carrier_performance,
    per_file_route_reliability,
)
from ontime.operators.quality import check_not_null
from ontime.schemas import (
    BRONZE_COLUMNS,
    INGESTED_AT,
    RAW_COLUMNS,
    SILVER_COLUMNS,
    SOURCE_FILE,
    TRANSFORMED_AT,
)
from ontime.sources.listing import scan_landing, select_target_files
from ontime.sources.raw_csv import read_raw_csv
from ontime.sources.store import Store


# Versions of partial aggregates that gather before they are made one.
PART_VERSIONS = 24


@dataclass
class LoadResult:
    """What one load did: the files taken, logged and rejected."""

    files: list[str] = field(default_factory=list)
    logged: list[str] = field(default_factory=list)
    rejected: list[str] = field(default_factory=list)


def pending_names(upstream: DataFrame, ledger: DataFrame, col: str = "file_name") -> DataFrame:
    """Upstream names not in the ledger (names compare exactly)."""
    return (upstream.select(F.col(col).alias("file_name")).distinct()
            .join(ledger.select("file_name"), "file_name", "left_anti"))


def limit_pending_files(pending: DataFrame, n: int) -> DataFrame:
    """At most ``n`` pending names, lowest first; ``n = 0`` keeps all."""
    if n < 0:
        raise ValueError("n must be >= 0")
    names = pending.select("file_name").distinct()
    return names if n == 0 else names.orderBy("file_name").limit(n)


def conform_bronze(raw: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Raw rows with every bronze column, stamped with the time they were loaded."""
    for c in RAW_COLUMNS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    extra = [c for c in raw.columns if c not in BRONZE_COLUMNS]
    return raw.withColumn(INGESTED_AT, utc_ts(run_ts)).select(*BRONZE_COLUMNS, *extra)


def ingest_bronze(store: Store, landing: str, run_ts: _dt.datetime,
                  target: str | None = None, listing: DataFrame | None = None) -> LoadResult:
    """Load every pending CSV file of ``landing`` (or one ``target``) into
    bronze once: values as text, bound by each file's header names, tagged
    with the file's base name and ``run_ts``.

    ``listing`` replaces the folder scan when the caller already has one.
    """
    spark = store.spark
    if listing is None:
        # A target may name a file in a subfolder, so scan recursively then.
        listing = scan_landing(spark, landing, recursive=bool((target or "").strip()))
    files = select_target_files(listing, target, landing)
    pending = files.join(pending_names(files, store.read_ledger("bronze")), "file_name", "left_semi")
    pending_rows = pending.select("file_name", "source_path", "file_size").collect()
    result = LoadResult(files=sorted({r["file_name"] for r in pending_rows}))
    if not pending_rows:
        return result
    pending_df = spark.createDataFrame(pending_rows, "file_name string, source_path string, file_size long")
    raw = read_raw_csv(spark, pending_df)
    if raw is not None:
        store.write_flights("bronze", conform_bronze(raw, run_ts), [SOURCE_FILE])
    store.record_processed("bronze", pending_df, run_ts)
    result.logged = result.files
    return result


def refine_silver(store: Store, run_ts: _dt.datetime, max_files: int = 0,
                  sample_rows: int = 0, bronze: DataFrame | None = None) -> LoadResult:
    """Type every pending bronze file into silver and log it.

    A file holding a value silver typing rejects loads nothing, is reported
    in ``rejected`` and stays pending. With ``sample_rows`` only that many
    rows per file are written, replacing an earlier sample, and the file is
    not logged. Files refused by an earlier run do not count towards
    ``max_files`` and are tried again only by a run without it. ``bronze``
    reads bronze rows from another source than the store (such as an exported
    snapshot).
    """
    spark = store.spark
    bronze_ledger = store.read_ledger("bronze")
    pending = pending_names(bronze_ledger, store.read_ledger("silver"))
    if max_files:
        pending = pending.join(store.read_rejected(), "file_name", "left_anti")
    pending = limit_pending_files(pending, max_files).cache()
    names = sorted(r["file_name"] for r in pending.collect())
    result = LoadResult(files=names)
    if not names:
        return result
    rows = store.read_flights("bronze") if bronze is None else bronze
    if rows is not None:
        rows = filter_source_files(rows, pending)
        result.rejected = sorted(r[SOURCE_FILE] for r in files_with_malformed_values(rows).collect())
        good = rows
        if result.rejected:
            refused = spark.createDataFrame([(n,) for n in result.rejected], "file_name string")
            store.record_rejected(refused)
            good = rows.join(refused.withColumnRenamed("file_name", SOURCE_FILE), SOURCE_FILE, "left_anti")
        if sample_rows:
            good = sample_rows_per_file(good, sample_rows)
        silver = to_silver(good, run_ts)
        extra = [c for c in silver.columns if c not in SILVER_COLUMNS]
        silver = silver.select(*[c for c in SILVER_COLUMNS if c in silver.columns], *extra)
        # An earlier sample may have rows in years that this load does not write.
        store.retire_samples(pending, run_ts)
        # The store keeps its bronze rows by file already; those of another source may lie in any order.
        store.write_flights("silver", silver.withColumn("flight_year", F.year("FL_DATE")),
                            [SOURCE_FILE, "flight_year"], rebalance=bronze is not None)
    loaded = [n for n in names if n not in set(result.rejected)]
    if loaded:
        files = spark.createDataFrame([(n,) for n in loaded], "file_name string")
        if sample_rows:
            store.record_sampled(files, run_ts)
        else:
            store.record_processed("silver", files, run_ts)
            result.logged = loaded
    return result


def silver_rows(store: Store, silver: DataFrame | None = None) -> DataFrame | None:
    """Silver rows from the store, or the given ones with their flight year."""
    if silver is not None:
        return silver if "flight_year" in silver.columns else silver.withColumn(
            "flight_year", F.year("FL_DATE"))
    return store.read_flights("silver")


def build_mart(store: Store, mart: str, run_ts: _dt.datetime,
               silver: DataFrame | None = None) -> DataFrame:
    """Full build of one mart from all silver rows, replacing it, followed by
    the not-null checks of its keys (``Store.path("gold", "checks")``).

    Silver is read once, into partial aggregates per file and key. The mart is
    their sum, and later refreshes add to them.
    """
    silver = silver_rows(store, silver)
    if silver is None:
        raise RuntimeError("silver is empty; nothing to build")
    spec = MARTS[mart]
    version = store.write_parts(mart, file_parts(silver, spec))
    rows = combine_parts(store.read_parts(mart, [version]), spec, run_ts)
    store.write_mart(mart, rows, mark=_latest(store.part_loads(mart, [version])), parts=[version])
    check_marts(store, [mart], run_ts)
    return store.read_mart(mart)


def check_marts(store: Store, marts: list[str], run_ts: _dt.datetime) -> DataFrame:
    """Run the not-null checks on the marts' keys and keep the report."""
    report = check_not_null({m: store.read_mart(m) for m in marts}).withColumn("checked_at", utc_ts(run_ts))
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("mart", "checked_at").parquet(store.path("gold", "checks")))
    return report.drop("checked_at")


def _latest(loads: DataFrame) -> _dt.datetime | None:
    micros = loads.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    return None if micros is None else (
        _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=micros))


def _mark(store: Store, mart: str) -> _dt.datetime:
    """The latest load the mart has taken in, or its own latest stamp when it
    was stored without one."""
    return store.read_mark(mart) or _latest(
        high_water_mark(store.read_mart(mart)).withColumnRenamed("mark", "loaded_at"))


def _kept(rows: DataFrame) -> DataFrame:
    """``rows``, few as they are, cached in no more blocks than there are cores. A lost block is computed again."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism).cache()


def _touched_years(keys: DataFrame) -> list[int]:
    return sorted(r["flight_year"] for r in keys.select("flight_year").distinct().collect())


def upsert_mart(store: Store, mart: str, keys: DataFrame, delta: DataFrame, mark: _dt.datetime | None = None,
                parts: list[str] | None = None, years: list[int] | None = None) -> DataFrame:
    """Replace the mart rows of ``keys`` by ``delta``.

    Only the flight years among the keys are rewritten; rows of other keys in
    those years are carried over with their stamps. Without ``mark`` the
    mart's own is kept.
    """
    mark = mark or _mark(store, mart)
    years = _touched_years(keys) if years is None else years
    if years:
        old = store.read_mart(mart).where(F.col("flight_year").isin(years))
        merged = retain_untouched(old, keys, MARTS[mart].keys).unionByName(delta)
        store.write_mart(mart, merged, mark=mark, years=years, parts=parts)
    elif parts is not None:
        store.keep_parts(mart, mark, parts)
    return store.read_mart(mart)


@dataclass
class _Parts:
    """The partial aggregates of a mart with all silver loads taken in."""

    versions: list[str]
    rows: DataFrame
    loads: DataFrame
    added: DataFrame | None = None
    latest: _dt.datetime | None = None

    def keys_of(self, files: DataFrame, spec: MartSpec) -> DataFrame:
        """Keys that the files have parts for, outdated parts included."""
        return self.rows.join(files.select("file_name"), "file_name", "left_semi").select(*spec.keys).distinct()

    def combined(self, keys: DataFrame, years: list[int], spec: MartSpec, run_ts: _dt.datetime) -> DataFrame:
        """Mart rows of ``keys`` from the parts that count, read in their flight ``years`` only."""
        near = self.rows.where(F.col("flight_year").isin(years))
        return combine_parts(near.join(self.loads, ["file_name", "loaded_at"], "left_semi")
                             .join(keys, spec.keys, "left_semi"), spec, run_ts)


def _with_new_parts(store: Store, mart: str, silver: DataFrame) -> _Parts | None:
    """Aggregate the silver loads that the mart has no parts of yet; None if there are none.

    Only the rows of those files are read. When many small versions have
    gathered, they become one, without the parts that no longer count.
    """
    spec, versions = MARTS[mart], store.part_versions(mart)
    new = _kept(store.silver_loads().groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at")).join(
        store.part_loads(mart, versions), ["file_name", "loaded_at"], "left_anti"))
    latest = _latest(new)
    version = None if latest is None else store.write_part_loads(mart, new)
    new.unpersist()
    if latest is None:
        return None
    added = store.part_loads(mart, [version])
    store.write_parts(mart, file_parts(filter_source_files(silver, added), spec), version)
    parts = _stored_parts(store, mart, [*versions, version])
    parts.added, parts.latest = added, latest
    return parts


def _stored_parts(store: Store, mart: str, versions: list[str]) -> _Parts:
    return _Parts(versions, store.read_parts(mart, versions), store.part_loads(mart, versions))


def _compacted(store: Store, mart: str, parts: _Parts) -> list[str]:
    if len(parts.versions) <= PART_VERSIONS:
        return parts.versions
    version = store.write_part_loads(mart, parts.loads)
    current = parts.rows.join(parts.loads, ["file_name", "loaded_at"], "left_semi")
    return [store.write_parts(mart, current, version)]


def refresh_mart(store: Store, mart: str, run_ts: _dt.datetime,
                 silver: DataFrame | None = None) -> DataFrame:
    """Recompute the groups touched by silver loads that the mart lacks.

    Only the new files' silver rows are read, into partial aggregates per file
    and key. Touched groups are summed up from these and the stored parts of
    all other files. With nothing new, only ledgers are read. A load that is
    stamped earlier but finishes later is still counted. A mart that was
    stored without parts gets those of its whole history first. ``silver``
    reads silver rows from another source than the store.
    """
    spec = MARTS[mart]
    if store.read_mart(mart) is None:
        return store.read_mart(mart) if silver_rows(store, silver) is None else build_mart(
            store, mart, run_ts, silver)
    silver = silver_rows(store, silver)
    mark, first = _mark(store, mart), not store.part_versions(mart)
    parts = None if silver is None else _with_new_parts(store, mart, silver)
    if parts is None:
        return store.read_mart(mart)
    touched = parts.added.where(F.col("loaded_at") > utc_ts(mark)) if first else parts.added
    # One row per touched group, read for the years, the parts and the rows to replace.
    keys = _kept(parts.keys_of(touched, spec))
    years = _touched_years(keys)
    refreshed = upsert_mart(store, mart, keys, parts.combined(keys, years, spec, run_ts),
                            max(mark, parts.latest), _compacted(store, mart, parts), years)
    keys.unpersist()
    return refreshed


def undo_silver_loads(store: Store, since: _dt.datetime, run_ts: _dt.datetime,
                      silver: DataFrame | None = None) -> None:
    """Take every silver load from ``since`` on out of silver and the marts,
    and make its files pending again.

    The marts are corrected first, from the stored parts of the files that
    stay. The files leave silver and both ledgers in one write at the end, so
    a run that died can be repeated.
    """
    undone = store.silver_loads().where(F.col("loaded_at") >= utc_ts(since)).select("file_name").distinct()
    for mart, spec in MARTS.items():
        rows = silver_rows(store, silver)
        if rows is None or store.read_mart(mart) is None:
            continue
        # Parts made here are not recorded: the next refresh has yet to find their keys.
        parts = _with_new_parts(store, mart, rows) or _stored_parts(store, mart, store.part_versions(mart))
        keys = _kept(parts.keys_of(undone, spec))
        parts.loads = parts.loads.join(undone, "file_name", "left_anti")
        years = _touched_years(keys)
        upsert_mart(store, mart, keys, parts.combined(keys, years, spec, run_ts), years=years)
        keys.unpersist()
    store.record_undone(undone, run_ts)


def rows_of_keys(store: Store, mart: str, keys: DataFrame, silver: DataFrame | None = None) -> DataFrame | None:
    """Every silver row of the given mart keys, or None while silver is empty.

    The stored parts name the files that hold a key. Only these, and files
    loaded since, are opened, in the flight years among the keys.
    """
    spec, rows, versions = MARTS[mart], silver_rows(store, silver), store.part_versions(mart)
    if rows is None:
        return None
    if versions:
        near = F.col("flight_year").isin(_touched_years(keys))
        holding = store.read_parts(mart, versions).where(near).join(keys, spec.keys, "left_semi").select("file_name")
        since = store.silver_loads().join(store.part_loads(mart, versions), ["file_name", "loaded_at"], "left_anti")
        # To plan a scan, the driver holds the name of every partition anyway.
        names = [r["file_name"] for r in holding.union(since.select("file_name")).distinct().collect()]
        rows = rows.where(near & F.col(SOURCE_FILE).isin(names))
    return rows_for_keys(rows, keys, spec)


def repair_mart(store: Store, mart: str, run_ts: _dt.datetime, silver: DataFrame | None = None) -> DataFrame:
    """Make the keys of a stored mart complete and unique again.

    Equal rows become one. Rows with a NULL key part and all rows of a key
    that still repeats move to ``gold/quarantine/<mart>`` with the reason;
    repeated keys are then recomputed from silver, or left out when silver
    does not hold them.
    """
    spec = MARTS[mart]
    rows = store.read_mart(mart).distinct()
    has_null = F.greatest(*[F.col(k).isNull() for k in spec.keys])
    keyed = rows.where(~has_null)
    repeated = keyed.groupBy(*spec.keys).count().where(F.col("count") > 1).select(*spec.keys)
    bad = (rows.where(has_null).withColumn("reason", F.lit("null_key"))
           .unionByName(keyed.join(repeated, spec.keys, "left_semi").withColumn("reason", F.lit("repeated_key"))))
    (bad.withColumn("repaired_at", utc_ts(run_ts)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("repaired_at")
     .parquet(store.path("gold", "quarantine", mart)))
    good = retain_untouched(keyed, repeated, spec.keys)
    history = rows_of_keys(store, mart, repeated, silver)
    if history is not None:
        good = good.unionByName(aggregate_mart(history, spec, run_ts))
    store.write_mart(mart, good, mark=_mark(store, mart))
    return store.read_mart(mart)


def append_per_file_marts(store: Store, run_ts: _dt.datetime, max_files: int = 0,
                          use_silver_files: bool = False,
                          silver: DataFrame | None = None) -> LoadResult:
    """Older gold step: per-file carrier and route aggregates appended for
    each pending silver file, then the files are logged in the gold ledger.

    Pending files are logged in silver but not gold, or with
    ``use_silver_files`` present in silver rows (as when files were sampled).
    """
    spark = store.spark
    silver = silver_rows(store, silver)
    if use_silver_files and silver is not None:
        upstream = silver.select(F.col(SOURCE_FILE).alias("file_name")).distinct()
    else:
        upstream = store.read_ledger("silver")
    pending = limit_pending_files(pending_names(upstream, store.read_ledger("gold")), max_files)
    names = sorted(r["file_name"] for r in pending.collect())
    result = LoadResult(files=names)
    if not names:
        return result
    if silver is not None:
        rows = filter_source_files(silver, pending)
        for table, aggregate in (("per_file_carrier", per_file_carrier_performance),
                                 ("per_file_route", per_file_route_reliability)):
            # One partition per file: a rerun replaces what a dead run left.
            (aggregate(rows, run_ts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(SOURCE_FILE).parquet(store.path("gold", table)))
    store.record_processed("gold", spark.createDataFrame([(n,) for n in names], "file_name string"), run_ts)
    result.logged = names
    return result


@dataclass
class RunReport:
    """Outcome of one full run."""

    bronze: LoadResult
    silver: LoadResult
    checks: DataFrame


def run_pipeline(store: Store, landing: str, run_ts: _dt.datetime,
                 target: str | None = None, listing: DataFrame | None = None) -> RunReport:
    """Bronze, silver, both marts, then the not-null checks, in order.

    A failing step raises and later steps do not run. A file rejected by
    silver is reported, not fatal. Rerunning with nothing new changes
    nothing.
    """
    store.init_layers()
    bronze = ingest_bronze(store, landing, run_ts, target=target, listing=listing)
    silver = refine_silver(store, run_ts)
    for mart in MARTS:
        refresh_mart(store, mart, run_ts)
    checks = check_marts(store, list(MARTS), run_ts)
    return RunReport(bronze=bronze, silver=silver, checks=checks)
