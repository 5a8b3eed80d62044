"""Every job and report, run against a snapshot directory.

Each function takes ``(spark, tables_dir)`` plus keyword parameters with
the defaults a routine run uses, reads the snapshot's tables (see
``ontime.sources.snapshot``), and returns a DataFrame. Jobs that write state
first restore the snapshot into a fresh store under the session's checkpoint
folder, run there, and return what they wrote.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.functions.typing import ntz_as_utc, ntz_ts, parse_date, utc_ts
from ontime.operators import clean, fingerprints, incremental, marts, quality, reports
from ontime.operators.marts import CARRIER_MART
from ontime.plans import jobs
from ontime.plans.restore import replay_silver_files, restore_store
from ontime.schemas import (
    CARRIER_KEYS,
    CAUSE_COLUMNS,
    DEFAULT_BASELINE_AT,
    DEFAULT_CHANGE_MARK,
    DEFAULT_RUN_TS,
    LAYERS,
    MEASURE_COLUMNS,
    SOURCE_FILE,
    TRANSFORMED_AT,
)
from ontime.session import new_run_folder
from ontime.sources.listing import list_source_files as _list_source_files
from ontime.sources.listing import select_target_files as _select_target_files
from ontime.sources.snapshot import Snapshot
from ontime.sources.store import Store
from ontime.streaming import announcer
from ontime.streaming import events as ev
from ontime.streaming.refresh import refused_requests

RUN_TS = DEFAULT_RUN_TS


def _snap(spark: SparkSession, tables_dir: str) -> Snapshot:
    return Snapshot(spark, tables_dir)


def _fresh_store(spark: SparkSession, label: str) -> Store:
    return Store(spark, new_run_folder(spark, label))


def _marts(s: Snapshot) -> dict[str, DataFrame]:
    return {"carrier": s.carrier_mart(), "route": s.route_mart()}


# cleaning -------------------------------------------------------------------

def drop_junk_columns(spark, tables_dir):
    """The raw archive without the empty trailing export column."""
    return clean.drop_junk_columns(_snap(spark, tables_dir).records())


def parse_flight_date(spark, tables_dir, on_error="null"):
    """Raw FL_DATE text beside its strict yyyy-MM-dd parse."""
    r = _snap(spark, tables_dir).records()
    return r.select(SOURCE_FILE, F.col("FL_DATE").alias("FL_DATE_raw"),
                    parse_date("FL_DATE", on_error).alias("FL_DATE"))


def cast_measures(spark, tables_dir, on_error="null"):
    """Delays and flags of every raw row as doubles."""
    r = clean.cast_measures(_snap(spark, tables_dir).records(), on_error)
    return r.select(SOURCE_FILE, *MEASURE_COLUMNS)


def fill_delay_causes(spark, tables_dir, on_error="fail"):
    """The five delay causes of every raw row as doubles, NULL read as 0."""
    r = clean.fill_delay_causes(_snap(spark, tables_dir).records(), on_error)
    return r.select(SOURCE_FILE, *CAUSE_COLUMNS)


def stamp_audit(spark, tables_dir, name=TRANSFORMED_AT, run_ts=RUN_TS):
    """Bronze rows with one run stamp added."""
    return clean.stamp_audit(_snap(spark, tables_dir).bronze(), name, run_ts)


def derive_mart_keys(spark, tables_dir):
    """Mart key columns of every silver row."""
    return marts.derive_mart_keys(_snap(spark, tables_dir).silver())


def sample_rows_per_file(spark, tables_dir, n=500):
    """At most n bronze rows of each file."""
    return clean.sample_rows_per_file(_snap(spark, tables_dir).bronze(), n)


def malformed_values_by_file(spark, tables_dir):
    """Values per file and typed column that silver typing would reject."""
    return clean.malformed_values_by_file(_snap(spark, tables_dir).records())


def header_layouts(spark, tables_dir):
    """Distinct header lines of the listed CSV files and how they drift."""
    from ontime.sources.layouts import header_layouts as layouts

    return layouts(_snap(spark, tables_dir).listed_csv())


def find_resent_files(spark, tables_dir, min_share=0.5):
    """Listed files whose lines an earlier file already holds."""
    s = _snap(spark, tables_dir)
    return fingerprints.find_resent_files(s.records(), s.listed_csv(), min_share)


# listing and ledgers --------------------------------------------------------

def list_source_files(spark, tables_dir):
    """The CSV files directly in the landing folder."""
    s = _snap(spark, tables_dir)
    return _list_source_files(s.listing(), s.landing_root)


def select_target_files(spark, tables_dir, target=""):
    """One named target file in place of the listing (blank: the listing)."""
    s = _snap(spark, tables_dir)
    return _select_target_files(s.listing(), target, s.landing_root)


def read_ledger(spark, tables_dir, layer="bronze"):
    """The files already logged for one layer."""
    return _snap(spark, tables_dir).ledger(layer)


def record_processed(spark, tables_dir, layer="bronze", run_ts=RUN_TS):
    """A layer's ledger after logging the listed CSV files at ``run_ts``."""
    s = _snap(spark, tables_dir)
    ledger = s.ledger(layer)
    files = _list_source_files(s.listing(), s.landing_root)
    new = (jobs.pending_names(files, ledger)
           .select("file_name", ntz_ts(run_ts).alias("processed_at")))
    return ledger.unionByName(new)


def pending_files(spark, tables_dir):
    """Per layer, the files it still has to process."""
    s = _snap(spark, tables_dir)
    upstream = {
        "bronze": s.listed_csv().select("file_name"),
        "silver": s.ledger("bronze"),
        "gold": s.ledger("silver"),
    }
    parts = [jobs.pending_names(upstream[layer], s.ledger(layer)).select(
        F.lit(layer).alias("layer"), "file_name") for layer in LAYERS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _silver_pending(s: Snapshot) -> DataFrame:
    return jobs.pending_names(s.ledger("bronze"), s.ledger("silver"))


def limit_pending_files(spark, tables_dir, n=0):
    """At most n of the files silver still has to process (0: all)."""
    return jobs.limit_pending_files(_silver_pending(_snap(spark, tables_dir)), n)


def distinct_source_files(spark, tables_dir):
    """The files present in silver rows."""
    return _snap(spark, tables_dir).silver().select(SOURCE_FILE).distinct()


def filter_source_files(spark, tables_dir):
    """Bronze rows of the files silver still has to process."""
    s = _snap(spark, tables_dir)
    return clean.filter_source_files(s.bronze(), _silver_pending(s))


def read_file_slice(spark, tables_dir, file="flights_2009_01_00_0000.csv", limit=0):
    """One file's bronze rows, optionally at most ``limit`` of them."""
    rows = _snap(spark, tables_dir).bronze().where(F.col(SOURCE_FILE) == F.lit(file))
    return rows.limit(limit) if limit else rows


def init_layers(spark, tables_dir):
    """Ledger sizes per layer after creating absent namespaces twice over a
    store restored from the snapshot's ledgers."""
    store = restore_store(_snap(spark, tables_dir), _fresh_store(spark, "init"), layers=())
    store.init_layers()
    store.init_layers()
    parts = [store.read_ledger(layer).agg(F.count(F.lit(1)).alias("entries"))
             .select(F.lit(layer).alias("layer"), "entries") for layer in LAYERS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# silver jobs ------------------------------------------------------------------

def refine_silver(spark, tables_dir, run_ts=RUN_TS, sample_rows=0):
    """Rows a silver load appends for every pending bronze file."""
    snap = _snap(spark, tables_dir)
    store = restore_store(snap, _fresh_store(spark, "silver"), layers=())
    jobs.refine_silver(store, run_ts, sample_rows=sample_rows, bronze=snap.bronze())
    written = store.read_flights("silver")
    if written is None:
        return _snap(spark, tables_dir).silver().where(F.lit(False))
    cols = _snap(spark, tables_dir).silver().columns
    return written.where(F.col(TRANSFORMED_AT) == utc_ts(run_ts)).select(*cols)


def refine_silver_sampled(spark, tables_dir, n=500, run_ts=RUN_TS):
    """Demo-mode silver load: at most n rows per pending file, not logged."""
    return refine_silver(spark, tables_dir, run_ts=run_ts, sample_rows=n)


# marts ------------------------------------------------------------------------

def monthly_carrier_performance(spark, tables_dir):
    """The carrier mart over all silver rows (no stamp)."""
    return marts.monthly_carrier_performance(_snap(spark, tables_dir).silver())


def yearly_route_reliability(spark, tables_dir):
    """The route mart over all silver rows (no stamp)."""
    return marts.yearly_route_reliability(_snap(spark, tables_dir).silver())


def per_file_carrier_performance(spark, tables_dir):
    """Carrier measures per silver file, NULL keys kept."""
    return marts.per_file_carrier_performance(_snap(spark, tables_dir).silver())


def per_file_route_reliability(spark, tables_dir):
    """Route measures per silver file, NULL keys kept."""
    return marts.per_file_route_reliability(_snap(spark, tables_dir).silver())


def _build(spark, tables_dir, mart, run_ts):
    snap = _snap(spark, tables_dir)
    store = restore_store(snap, _fresh_store(spark, f"build-{mart}"), layers=(), ledgers=())
    return jobs.build_mart(store, mart, run_ts, silver=snap.silver())


def build_carrier_mart(spark, tables_dir, run_ts=RUN_TS):
    """First full build of the carrier mart, written by flight year."""
    return _build(spark, tables_dir, "carrier", run_ts)


def build_route_mart(spark, tables_dir, run_ts=RUN_TS):
    """First full build of the route mart, written by flight year."""
    return _build(spark, tables_dir, "route", run_ts)


def _refresh(spark, tables_dir, mart, run_ts):
    snap = _snap(spark, tables_dir)
    store = restore_store(snap, _fresh_store(spark, f"refresh-{mart}"),
                          layers=(), ledgers=("silver",), marts=(mart,))
    return jobs.refresh_mart(store, mart, run_ts, silver=snap.silver())


def refresh_carrier_mart(spark, tables_dir, run_ts=RUN_TS):
    """The carrier mart after one incremental refresh of the stored state."""
    return _refresh(spark, tables_dir, "carrier", run_ts)


def refresh_route_mart(spark, tables_dir, run_ts=RUN_TS):
    """The route mart after one incremental refresh of the stored state."""
    return _refresh(spark, tables_dir, "route", run_ts)


def repair_carrier_mart(spark, tables_dir, run_ts=RUN_TS):
    """The stored carrier mart with complete, unique keys."""
    snap = _snap(spark, tables_dir)
    store = restore_store(snap, _fresh_store(spark, "repair"), layers=(), ledgers=(), marts=("carrier",))
    return jobs.repair_mart(store, "carrier", run_ts, silver=snap.silver())


def undo_silver_loads(spark, tables_dir, since=_dt.datetime(2019, 9, 1), run_ts=RUN_TS):
    """The carrier mart after the silver loads from ``since`` on were undone."""
    snap = _snap(spark, tables_dir)
    store = restore_store(snap, _fresh_store(spark, "undo"), layers=(), marts=("carrier", "route"))
    jobs.undo_silver_loads(store, since, run_ts, silver=snap.silver())
    return store.read_mart("carrier")


def append_per_file_marts(spark, tables_dir, run_ts=RUN_TS, max_files=0):
    """Carrier rows the older per-file gold step appends."""
    snap = _snap(spark, tables_dir)
    store = restore_store(snap, _fresh_store(spark, "perfile"), layers=())
    jobs.append_per_file_marts(store, run_ts, max_files=max_files, silver=snap.silver())
    path = store.path("gold", "per_file_carrier")
    if not store.exists(path):
        return marts.per_file_carrier_performance(_snap(spark, tables_dir).silver(), run_ts).drop(
            SOURCE_FILE).where(F.lit(False))
    return spark.read.parquet(path).drop(SOURCE_FILE)


def incremental_matches_full(spark, tables_dir, mart="carrier"):
    """The mart after replaying every silver file, one refresh per file in
    order of its silver load time, each run stamped with that time."""
    s = _snap(spark, tables_dir)
    order = (s.ledger("silver")
             .select("file_name", F.unix_micros(ntz_as_utc(F.col("processed_at"))).alias("us"))
             .orderBy("us", "file_name").collect())
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    runs = [(r["file_name"], epoch + _dt.timedelta(microseconds=r["us"])) for r in order]
    store = _fresh_store(spark, "replay")
    store.init_layers()
    replay_silver_files(store, s.bronze(), runs, marts=(mart,))
    out = store.read_mart(mart)
    if out is None:
        schema = marts.monthly_carrier_performance(s.silver(), RUN_TS)
        return schema.where(F.lit(False))
    return out


# incremental pieces -------------------------------------------------------------

def high_water_mark(spark, tables_dir):
    """Latest stamp of each stored mart."""
    s = _snap(spark, tables_dir)
    parts = [incremental.high_water_mark(df).select(F.lit(name).alias("mart"), "mark")
             for name, df in _marts(s).items()]
    return parts[0].unionByName(parts[1])


def changed_since(spark, tables_dir, mark=DEFAULT_CHANGE_MARK):
    """Silver rows transformed strictly after ``mark``."""
    return incremental.changed_since(_snap(spark, tables_dir).silver(), mark)


def newer_than_target(spark, tables_dir):
    """Silver rows newer than the carrier mart's latest stamp."""
    s = _snap(spark, tables_dir)
    return incremental.newer_than_target(s.silver(), s.carrier_mart())


def changed_keys(spark, tables_dir, first_build=False):
    """Carrier-month keys of the changed (or, first build, all) silver rows."""
    s = _snap(spark, tables_dir)
    rows = s.silver() if first_build else incremental.newer_than_target(s.silver(), s.carrier_mart())
    return incremental.changed_keys(rows, CARRIER_MART)


def _touched(s: Snapshot) -> DataFrame:
    return incremental.changed_keys(incremental.newer_than_target(s.silver(), s.carrier_mart()))


def rows_for_keys(spark, tables_dir):
    """Whole silver history of every touched carrier-month."""
    s = _snap(spark, tables_dir)
    return incremental.rows_for_keys(s.silver(), _touched(s), CARRIER_MART)


def retain_untouched(spark, tables_dir):
    """Carrier mart rows whose key no change touches."""
    s = _snap(spark, tables_dir)
    return incremental.retain_untouched(s.carrier_mart(), _touched(s), CARRIER_KEYS)


def upsert_by_key(spark, tables_dir, run_ts=RUN_TS):
    """The stored carrier mart after its touched keys were recomputed and the
    flight years that hold them rewritten."""
    s = _snap(spark, tables_dir)
    store = restore_store(s, _fresh_store(spark, "upsert"), layers=(), ledgers=(), marts=("carrier",))
    keys = _touched(s).cache()
    delta = marts.aggregate_mart(incremental.rows_for_keys(s.silver(), keys), CARRIER_MART, run_ts)
    return jobs.upsert_mart(store, "carrier", keys, delta)


# reports -------------------------------------------------------------------------

def carrier_month_slice(spark, tables_dir, year=2018, month=6):
    """One month of the stored carrier mart."""
    return reports.carrier_month_slice(_snap(spark, tables_dir).carrier_mart(), year, month)


def top_delayed_carriers(spark, tables_dir, year=2018, month=6, k=10):
    """The month's most delayed carriers in the stored carrier mart."""
    return reports.top_delayed_carriers(_snap(spark, tables_dir).carrier_mart(), year, month, k)


def least_reliable_routes(spark, tables_dir, year=2018, k=10):
    """The year's routes with the worst arrival delay in the stored route mart."""
    return reports.least_reliable_routes(_snap(spark, tables_dir).route_mart(), year, k)


def carrier_delay_trend(spark, tables_dir):
    """Month-over-month delay change per carrier, over silver."""
    return reports.carrier_delay_trend(marts.monthly_carrier_performance(_snap(spark, tables_dir).silver()))


def carrier_rank_each_month(spark, tables_dir):
    """Every carrier's delay rank within each month, over silver."""
    return reports.carrier_rank_each_month(
        marts.monthly_carrier_performance(_snap(spark, tables_dir).silver()))


def route_delay_trend(spark, tables_dir):
    """Year-over-year change of each directed route's reliability, over silver."""
    return reports.route_delay_trend(marts.yearly_route_reliability(_snap(spark, tables_dir).silver()))


def late_rows_by_file(spark, tables_dir):
    """Per silver file, the rows that reopen months earlier files held."""
    return reports.late_rows_by_file(_snap(spark, tables_dir).silver())


def carrier_route_share(spark, tables_dir, k=5):
    """Each carrier's busiest routes per year and their share of its flights."""
    return reports.carrier_route_share(_snap(spark, tables_dir).silver(), k)


def carrier_delay_on_shared_routes(spark, tables_dir):
    """Each carrier's delay against its competitors on the same routes."""
    return reports.carrier_delay_on_shared_routes(_snap(spark, tables_dir).silver())


def carrier_mart_without_resends(spark, tables_dir):
    """The carrier mart with flights of re-sent files counted once."""
    s = _snap(spark, tables_dir)
    loaded = s.ledger("bronze").join(s.ledger("silver"), "file_name", "left_semi")
    return reports.carrier_mart_without_resends(clean.filter_source_files(s.records(), loaded))


def carrier_month_revisions(spark, tables_dir):
    """Each carrier-month's figures after every silver load that touched it."""
    return reports.carrier_month_revisions(_snap(spark, tables_dir).silver())


def schedule_overrun_by_route(spark, tables_dir):
    """How far each route runs over its scheduled time."""
    return reports.schedule_overrun_by_route(_snap(spark, tables_dir).silver())


def trace_file_journey(spark, tables_dir):
    """Every file's way through the layers and where it waits."""
    s = _snap(spark, tables_dir)
    events = ev.validate_file_events(s.events()).join(
        s.events().select("msg_offset", "published_at"), "msg_offset")
    ledgers = s.ledgers().withColumn("processed_at", ntz_as_utc(F.col("processed_at")))
    return reports.trace_file_journey(s.listed_csv(), events, ledgers, s.records())


def delay_cause_breakdown(spark, tables_dir):
    """Delay minutes and shares per cause, carrier and month."""
    return reports.delay_cause_breakdown(_snap(spark, tables_dir).silver())


def delay_percentiles_approx(spark, tables_dir):
    """Approximate median and 90th percentile of departure delay."""
    return reports.delay_percentiles_approx(_snap(spark, tables_dir).silver())


def cross_file_duplicate_rows(spark, tables_dir):
    """Lines of listed CSV files that occur in more than one file."""
    s = _snap(spark, tables_dir)
    names = s.listed_csv().select(F.col("file_name").alias(SOURCE_FILE)).distinct()
    return reports.cross_file_duplicate_rows(s.records().join(names, SOURCE_FILE, "left_semi"))


def excluded_null_key_rows(spark, tables_dir):
    """Silver rows each mart leaves out for a NULL key part."""
    return quality.excluded_null_key_rows(_snap(spark, tables_dir).silver())


# quality -------------------------------------------------------------------------

def check_not_null(spark, tables_dir):
    """Not-null tests on the key columns of both stored marts."""
    return quality.check_not_null(_marts(_snap(spark, tables_dir)))


def check_pass_rate(spark, tables_dir):
    """Share of passed not-null tests per stored mart."""
    return quality.check_pass_rate(check_not_null(spark, tables_dir))


def completeness_pct(spark, tables_dir):
    """Percent of rows with every key column set, per stored mart."""
    return quality.completeness_pct(_marts(_snap(spark, tables_dir)))


def uniqueness_pct(spark, tables_dir):
    """Percent of distinct keys over rows, per stored mart."""
    return quality.uniqueness_pct(_marts(_snap(spark, tables_dir)))


def check_contract_schema(spark, tables_dir):
    """The stored carrier mart's columns against the data contract."""
    return quality.check_contract_schema(spark, _snap(spark, tables_dir).carrier_mart())


def check_monthly_volume(spark, tables_dir, lo=60, hi=80):
    """Rows per month of the stored carrier mart against the expected range."""
    return quality.check_monthly_volume(_snap(spark, tables_dir).carrier_mart(), lo, hi)


def check_delay_classification(spark, tables_dir):
    """Delay and cancellation rules per carrier; the offending silver rows are
    written to a table of their own."""
    silver = _snap(spark, tables_dir).silver()
    folder = new_run_folder(spark, "delay-rules")
    quality.delay_rule_breaks(silver).write.parquet(f"{folder}/delay_rule_breaks")
    return quality.check_delay_classification(silver)


def reconcile_layer_counts(spark, tables_dir):
    """Per bronze-logged file: bronze rows against silver rows."""
    s = _snap(spark, tables_dir)
    return quality.reconcile_layer_counts(s.bronze(), s.silver(), s.ledger("bronze"), s.ledger("silver"))


def reconcile_mart_totals(spark, tables_dir):
    """Summed mart flights against the silver rows each mart covers."""
    return quality.reconcile_mart_totals(_snap(spark, tables_dir).silver())


# events -------------------------------------------------------------------------

def _drain(stream: DataFrame, label: str, spark: SparkSession) -> DataFrame:
    """Run a stream until its input is consumed; return what it wrote."""
    folder = new_run_folder(spark, label)
    query = (stream.writeStream.format("parquet")
             .option("path", f"{folder}/out")
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{folder}/out")


def _topic(spark, tables_dir) -> DataFrame:
    return ev.table_stream(spark, _snap(spark, tables_dir).table_path("file_events"))


def consume_file_events(spark, tables_dir):
    """The topic read as a stream from the start, payloads decoded."""
    return _drain(ev.consume_file_events(_topic(spark, tables_dir)), "consume", spark)


def validate_file_events(spark, tables_dir):
    """Messages that carry an event id and a file name."""
    return _drain(ev.validate_file_events(_topic(spark, tables_dir)), "valid", spark)


def rejected_file_events(spark, tables_dir):
    """Messages that fail validation, with the reason."""
    return _drain(ev.rejected_file_events(_topic(spark, tables_dir)), "rejected", spark)


def run_requests_stream(spark, tables_dir, now_ts=RUN_TS):
    """Distinct run requests from the topic, deduplicated in stream state."""
    return _drain(ev.run_requests(_topic(spark, tables_dir), now_ts), "requests", spark)


def refused_run_requests(spark, tables_dir, now_ts=RUN_TS):
    """Run requests that name no listed CSV file, from the topic as a stream."""
    s = _snap(spark, tables_dir)
    requests = ev.run_requests(_topic(spark, tables_dir), now_ts)
    return _drain(refused_requests(requests, s.listing(), s.landing_root), "refused", spark)


def _new_csv_files(s: Snapshot, baseline_at: _dt.datetime, listing: DataFrame) -> DataFrame:
    baseline = s.listed_csv().where(F.col("modified_at") <= utc_ts(baseline_at))
    fresh = listing.where(F.col("modified_at") > utc_ts(baseline_at))
    return ev.new_files_after_baseline(fresh, baseline)


def _watched(s: Snapshot, checkpoint: str, until: _dt.datetime | None) -> DataFrame:
    """New files of the landing folder as it was at ``until``, as a stream."""
    return ev.landing_stream(s.spark, s.landing_root, f"{checkpoint}/seen", s.table_path("landing_files"), until)


def watch_new_files_stream(spark, tables_dir, baseline_at=DEFAULT_BASELINE_AT):
    """New CSV files announced once each by a watch that first starts at
    ``baseline_at`` and is restarted when all files are there."""
    s, folder = _snap(spark, tables_dir), new_run_folder(spark, "watch")
    for until in (baseline_at, None):
        found = ev.announce(_watched(s, f"{folder}/checkpoint", until))
        (found.writeStream.format("parquet").option("path", f"{folder}/out")
         .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(found.schema).parquet(f"{folder}/out")


def build_file_events(spark, tables_dir, baseline_at=DEFAULT_BASELINE_AT, now_ts=RUN_TS):
    """Announcement events for the CSV files listed after the baseline."""
    s = _snap(spark, tables_dir)
    return ev.build_file_events(_new_csv_files(s, baseline_at, s.listed_csv()), now_ts)


def publish_file_events(spark, tables_dir, baseline_at=DEFAULT_BASELINE_AT, now_ts=RUN_TS):
    """The messages on the topic (a folder of JSON lines without a broker)
    after the watched folder's new files were published."""
    s, folder = _snap(spark, tables_dir), new_run_folder(spark, "publish")
    for until in (baseline_at, None):
        events = ev.build_file_events(_watched(s, f"{folder}/checkpoint", until), now_ts)
        (ev.publish_stream(events, f"{folder}/checkpoint", f"{folder}/topic")
         .trigger(availableNow=True).start().awaitTermination())
    return ev.read_text_topic(spark, f"{folder}/topic").select("msg_key", F.col("msg_value").cast("string").alias("msg_value"))


def announce_new_files(spark, tables_dir, baseline_at=DEFAULT_BASELINE_AT,
                       restart_at=_dt.datetime(2020, 1, 1, tzinfo=_dt.timezone.utc), now_ts=RUN_TS):
    """What the announcer sends when it starts at ``baseline_at``, stops at
    ``restart_at`` and is started again later; the folder's content at each
    time is told by the files' modification times."""
    s = _snap(spark, tables_dir)
    folder = new_run_folder(spark, "announcer")
    topic = f"{folder}/topic"

    def run(listing: DataFrame, at: _dt.datetime) -> DataFrame:
        announcer.announce_new_files(spark, s.landing_root, f"{folder}/state", topic, at, listing=listing)
        return ev.consume_file_events(ev.read_text_topic(spark, topic)).select(
            "event_id", "file_name", "source_path", "file_size")

    def present(at: _dt.datetime) -> DataFrame:
        return s.listing().where(F.col("modified_at") <= utc_ts(at))

    run(present(baseline_at), baseline_at)
    before = run(present(restart_at), restart_at)
    sent = run(s.listing(), now_ts)
    after = sent.join(before.select("source_path"), "source_path", "left_anti").select(*sent.columns)
    return before.withColumn("session", F.lit(1)).unionByName(after.withColumn("session", F.lit(2)))

