"""Edge cases of loading, typing, incremental marks and events, each on a
few rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ontime.operators import clean
from ontime.operators.marts import yearly_route_reliability
from ontime.plans import jobs
from ontime.sources.store import Store

T0 = dt.datetime(2020, 3, 1, tzinfo=dt.timezone.utc)
STD = "FL_DATE,OP_CARRIER,ORIGIN,DEST,DEP_DELAY,ARR_DELAY,CANCELLED,DIVERTED,AIR_TIME"


def _file(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture()
def landing(tmp_path):
    root = tmp_path / "landing"
    _file(root, "a.csv", STD + "\n2018-06-01,AA,JFK,LAX,1.0,2.0,0.0,0.0,100.0\n")
    # Same columns in another order, plus a column no standard header has.
    _file(root, "b.csv", "DEST,ORIGIN,OP_CARRIER,FL_DATE,DEP_DELAY,ARR_DELAY,CANCELLED,DIVERTED,AIR_TIME,EXTRA\n"
                         "LAX,JFK,BB,2018-06-02,3.0,4.0,0.0,0.0,200.0,x\n")
    _file(root, "2 o'x+.csv", STD + "\n2018-06-03,CC,ORD,DFW,5.0,6.0,0.0,0.0,300.0\n")
    _file(root, "_hidden.csv", STD + "\n2018-06-04,DD,ORD,DFW,7.0,8.0,0.0,0.0,400.0\n")
    _file(root, "header_only.csv", STD + "\n")
    _file(root, "zero.csv", "")
    _file(root, "upper.CSV", STD + "\n2018-06-05,EE,ORD,DFW,1.0,1.0,0.0,0.0,1.0\n")
    _file(root, "notes.txt", "not a flight file\n")
    _file(root / "archive", "a.csv", STD + "\n2018-06-06,FF,ORD,DFW,1.0,1.0,0.0,0.0,1.0\n")
    return str(root)


def test_load_binds_by_name_and_keeps_odd_names(spark, tmp_path, landing):
    store = Store(spark, str(tmp_path / "store"))
    store.init_layers()
    result = jobs.ingest_bronze(store, landing, T0)
    assert result.files == sorted(["a.csv", "b.csv", "2 o'x+.csv", "_hidden.csv", "header_only.csv", "zero.csv"])
    bronze = {r._source_file: r for r in store.read_flights("bronze").collect()}
    assert set(bronze) == {"a.csv", "b.csv", "2 o'x+.csv", "_hidden.csv"}
    assert (bronze["b.csv"].ORIGIN, bronze["b.csv"].DEST, bronze["b.csv"].OP_CARRIER) == ("JFK", "LAX", "BB")
    assert bronze["b.csv"].EXTRA == "x" and bronze["a.csv"].EXTRA is None
    logged = {r.file_name for r in store.read_ledger("bronze").collect()}
    assert logged == set(result.files)
    jobs.refine_silver(store, T0 + dt.timedelta(hours=1))
    assert "EXTRA" in store.read_flights("silver").columns
    again = jobs.ingest_bronze(store, landing, T0 + dt.timedelta(days=1))
    assert again.files == [] and store.read_flights("bronze").count() == 4


def test_empty_folder_is_a_no_op(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.init_layers()
    assert jobs.ingest_bronze(store, str(tmp_path / "nothing"), T0).files == []
    assert store.read_flights("bronze") is None


def test_malformed_file_is_rejected_and_stays_pending(spark, tmp_path):
    root = tmp_path / "landing"
    _file(root, "good.csv", STD + "\n2018-06-01,AA,JFK,LAX,1.0,2.0,0.0,0.0,abc\n")
    _file(root, "bad.csv", STD + "\n2018-6-1,AA,JFK,LAX,NA,2.0,0.0,0.0,1.0\n")
    store = Store(spark, str(tmp_path / "store"))
    store.init_layers()
    jobs.ingest_bronze(store, str(root), T0)
    result = jobs.refine_silver(store, T0 + dt.timedelta(hours=1))
    assert result.rejected == ["bad.csv"] and result.logged == ["good.csv"]
    assert {r.file_name for r in store.read_ledger("silver").collect()} == {"good.csv"}
    # A malformed AIR_TIME passes silver and fails the route mart, naming the file.
    with pytest.raises(PySparkException, match="good.csv"):
        yearly_route_reliability(store.read_flights("silver")).collect()


def test_strict_typing_modes(spark):
    # Made-up raw values, including ones that must be rejected.
    raw = spark.createDataFrame(
        [("f.csv", "2018-06-01", " 7.0 "), ("f.csv", "2018-02-30", "12,5"),
         ("g.csv", "06/01/2018", "NA"), ("g.csv", None, None), ("g.csv", " 2018-06-01", "-3")],
        "_source_file string, FL_DATE string, DEP_DELAY string")
    lenient = clean.cast_measures(clean.parse_flight_date(raw, "null"), "null", columns=["DEP_DELAY"])
    got = [(r.FL_DATE.isoformat() if r.FL_DATE else None, r.DEP_DELAY) for r in lenient.collect()]
    assert got == [("2018-06-01", 7.0), (None, None), (None, None), (None, None), (None, -3.0)]
    with pytest.raises(PySparkException, match="malformed FL_DATE value in file f.csv"):
        clean.parse_flight_date(raw.where(F.col("_source_file") == "f.csv")).collect()
    bad = {(r._source_file, r.column_name): r.bad_values for r in clean.malformed_values_by_file(raw).collect()}
    assert bad == {("f.csv", "FL_DATE"): 1, ("f.csv", "DEP_DELAY"): 1, ("g.csv", "FL_DATE"): 2,
                   ("g.csv", "DEP_DELAY"): 1}


def test_sampled_runs_then_full_run(spark, tmp_path):
    root = tmp_path / "landing"
    body = "".join(f"2018-06-{d:02d},AA,JFK,LAX,{d}.0,1.0,0.0,0.0,1.0\n" for d in range(1, 21))
    _file(root, "many.csv", STD + "\n" + body + "2018-06-01,AA,JFK,LAX,1.0,1.0,0.0,0.0,1.0\n")
    store = Store(spark, str(tmp_path / "store"))
    store.init_layers()
    jobs.ingest_bronze(store, str(root), T0)
    for i in range(2):
        r = jobs.refine_silver(store, T0 + dt.timedelta(hours=1 + i), sample_rows=5)
        assert r.logged == [] and store.read_flights("silver").count() == 5
    jobs.refine_silver(store, T0 + dt.timedelta(hours=5))
    assert store.read_flights("silver").count() == 21


def _dies_at(monkeypatch, store, step, job, *args):
    """Run a job whose process ends when it reaches one step of the store."""
    def die(*_, **__):
        raise RuntimeError("process ended")

    with monkeypatch.context() as patch:
        patch.setattr(store, step, die)
        with pytest.raises(RuntimeError, match="process ended"):
            job(store, *args)


def test_failure_before_ledger_then_rerun(spark, tmp_path, landing, monkeypatch):
    store = Store(spark, str(tmp_path / "store"))
    store.init_layers()
    _dies_at(monkeypatch, store, "record_processed", jobs.ingest_bronze, landing, T0)
    jobs.ingest_bronze(store, landing, T0 + dt.timedelta(minutes=5))
    assert store.read_flights("bronze").count() == 4
    _dies_at(monkeypatch, store, "record_processed", jobs.refine_silver, T0 + dt.timedelta(hours=1))
    jobs.refine_silver(store, T0 + dt.timedelta(hours=2))
    assert store.read_flights("silver").count() == 4
    assert store.read_ledger("silver").count() == 6


def test_ledger_times_read_as_utc_in_any_session_zone(spark, data_dir):
    from ontime.sources.snapshot import Snapshot

    snap = Snapshot(spark, os.path.join(data_dir, "sf0.001"))
    expected = (snap.ledger("silver").where(F.col("file_name") == "flights_2009_01_00_0000.csv")
                .select(F.date_format("processed_at", "yyyy-MM-dd HH:mm:ss")).first()[0])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = (snap.silver().where(F.col("_source_file") == "flights_2009_01_00_0000.csv")
               .select(F.unix_micros("_transformed_at")).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    want = dt.datetime.fromisoformat(expected).replace(tzinfo=dt.timezone.utc)
    assert got == int(want.timestamp()) * 1_000_000


def test_crash_before_mark_then_rerun(spark, tmp_path, monkeypatch):
    root = tmp_path / "landing"
    _file(root, "one.csv", STD + "\n2018-06-01,AA,JFK,LAX,10.0,2.0,0.0,0.0,100.0\n")
    store = Store(spark, str(tmp_path / "store"))
    jobs.run_pipeline(store, str(root), T0)
    _file(root, "two.csv", STD + "\n2018-06-02,AA,JFK,LAX,20.0,2.0,0.0,0.0,100.0\n")
    jobs.ingest_bronze(store, str(root), T0 + dt.timedelta(days=1))
    jobs.refine_silver(store, T0 + dt.timedelta(days=1))
    before = store.read_mart("carrier").collect()
    _dies_at(monkeypatch, store, "_replace", jobs.refresh_mart, "carrier", T0 + dt.timedelta(days=1))
    assert store.read_mart("carrier").collect() == before
    after = jobs.refresh_mart(store, "carrier", T0 + dt.timedelta(days=2)).collect()
    assert [(r.total_flights, r.avg_departure_delay) for r in after] == [(2, 15.0)]
