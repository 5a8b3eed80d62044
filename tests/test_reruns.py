"""Reruns, resamples and late loads leave each row once. All flights are made
up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from ontime.plans import jobs
from ontime.sources.store import Store

T0 = dt.datetime(2020, 3, 1, tzinfo=dt.timezone.utc)
HEADER = "FL_DATE,OP_CARRIER,ORIGIN,DEST,DEP_DELAY,ARR_DELAY,CANCELLED,DIVERTED,AIR_TIME"


def _line(date: str) -> str:
    return f"{date},AA,JFK,LAX,1.0,2.0,0.0,0.0,100.0\n"


@pytest.fixture()
def loaded(spark, tmp_path):
    """A store whose bronze layer holds the files given as name=text."""
    def load(**files) -> Store:
        folder = tmp_path / "landing"
        folder.mkdir()
        for name, text in files.items():
            Path(folder, f"{name}.csv").write_text(text)
        store = Store(spark, str(tmp_path / "store"))
        store.init_layers()
        jobs.ingest_bronze(store, str(folder), T0)
        return store
    return load


def test_header_longer_than_any_buffer(loaded):
    extra = ",".join(f"EXTRA_{i:06d}" for i in range(7000))
    store = loaded(wide=f"{extra},{HEADER}\n{',' * 7000}{_line('2018-06-01')}")
    row = store.read_flights("bronze").select("FL_DATE", "OP_CARRIER", "AIR_TIME").first()
    assert tuple(row) == ("2018-06-01", "AA", "100.0")


def test_smaller_sample_replaces_the_larger_one(loaded):
    store = loaded(a=HEADER + "\n" + "".join(_line(f"{year}-06-01") for year in range(2009, 2019)))
    jobs.refine_silver(store, T0, sample_rows=8)
    assert store.read_flights("silver").count() == 8
    jobs.refine_silver(store, T0 + dt.timedelta(hours=1), sample_rows=2)
    silver = store.read_flights("silver")
    assert silver.count() == 2
    plan = silver.where("flight_year = 2010")._jdf.queryExecution().executedPlan().toString()
    assert "flight_year" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_refused_file_does_not_block_the_next_one(loaded):
    store = loaded(a=f"{HEADER}\n{_line('2018-6-1')}", b=f"{HEADER}\n{_line('2018-06-01')}")
    assert jobs.refine_silver(store, T0, max_files=1).rejected == ["a.csv"]
    assert jobs.refine_silver(store, T0, max_files=1).logged == ["b.csv"]
    assert jobs.refine_silver(store, T0).rejected == ["a.csv"]


def test_per_file_marts_after_a_crash_before_the_ledger(loaded, monkeypatch):
    store = loaded(a=f"{HEADER}\n{_line('2018-06-01')}")
    jobs.refine_silver(store, T0)
    with monkeypatch.context() as patch:
        patch.setattr(store, "record_processed", lambda *a: (_ for _ in ()).throw(RuntimeError("crash")))
        with pytest.raises(RuntimeError):
            jobs.append_per_file_marts(store, T0)
    jobs.append_per_file_marts(store, T0)
    for table in ("per_file_carrier", "per_file_route"):
        assert store.spark.read.parquet(store.path("gold", table)).count() == 1


def test_load_that_finishes_after_a_refresh_is_counted(loaded):
    hours = [T0 + dt.timedelta(hours=h) for h in range(4)]
    store = loaded(a=f"{HEADER}\n{_line('2018-06-01')}", b=f"{HEADER}\n{_line('2018-06-02')}")
    jobs.refine_silver(store, hours[0], max_files=1)
    jobs.refresh_mart(store, "carrier", hours[2])
    jobs.refine_silver(store, hours[1])
    jobs.refresh_mart(store, "carrier", hours[3])
    assert [r["total_flights"] for r in store.read_mart("carrier").collect()] == [2]


def test_undone_load_leaves_silver_and_marts_until_loaded_again(loaded):
    hours = [T0 + dt.timedelta(hours=h) for h in range(6)]
    store = loaded(a=f"{HEADER}\n{_line('2018-06-01')}", b=f"{HEADER}\n{_line('2018-06-02')}{_line('2017-01-01')}")
    jobs.refine_silver(store, hours[0], max_files=1)
    jobs.refine_silver(store, hours[1])
    flights = lambda: sorted((r["flight_year"], r["total_flights"]) for r in store.read_mart("carrier").collect())
    for mart in ("carrier", "route"):
        jobs.refresh_mart(store, mart, hours[2])
    assert flights() == [(2017, 1), (2018, 2)]
    jobs.undo_silver_loads(store, hours[1], hours[3])
    assert flights() == [(2018, 1)]
    assert store.read_mart("route").count() == 1
    assert store.read_flights("silver").count() == 1
    assert jobs.refine_silver(store, hours[4]).logged == ["b.csv"]
    jobs.refresh_mart(store, "carrier", hours[5])
    assert flights() == [(2017, 1), (2018, 2)]


def test_refresh_reads_only_new_partitions_and_rewrites_only_touched_years(loaded):
    store = loaded(a=f"{HEADER}\n{_line('2017-06-01')}", b=f"{HEADER}\n{_line('2018-06-02')}")
    jobs.refine_silver(store, T0, max_files=1)
    jobs.refresh_mart(store, "carrier", T0)
    before = set(store.read_mart("carrier").inputFiles())
    jobs.refine_silver(store, T0 + dt.timedelta(hours=1))
    jobs.refresh_mart(store, "carrier", T0 + dt.timedelta(hours=1))
    assert before < set(store.read_mart("carrier").inputFiles())
    changed = jobs.filter_source_files(store.read_flights("silver"), store.silver_loads().where("loaded_at > '2020-03-01'"))
    assert "dynamicpruning" in changed._jdf.queryExecution().toString()


def test_build_keeps_a_check_report(loaded):
    store = loaded(a=f"{HEADER}\n{_line('2018-06-01')}")
    jobs.refine_silver(store, T0)
    jobs.build_mart(store, "carrier", T0)
    report = store.spark.read.parquet(store.path("gold", "checks")).collect()
    assert sorted(r["column_name"] for r in report if r["passed"]) == ["flight_month", "flight_year", "op_carrier"]


def test_refresh_reads_new_files_only_and_equals_a_full_build(loaded, monkeypatch):
    hours = [T0 + dt.timedelta(hours=h) for h in range(9)]
    lines = ["2018-06-02,AA,JFK,LAX,,7.5,1.0,0.0,\n2018-06-03,,JFK,LAX,1.0,2.0,0.0,0.0,90\n",
             "2018-06-04,AA,JFK,LAX,-3.0,-9.0,0.0,0.0, 80.0 \n" + _line("2017-01-01"), _line("2018-06-05")]
    store = loaded(**{f"f{i}": f"{HEADER}\n{line}" for i, line in enumerate(lines)}, empty=HEADER + "\n")
    read = []
    file_parts = jobs.file_parts
    monkeypatch.setattr(jobs, "PART_VERSIONS", 2)
    monkeypatch.setattr(jobs, "file_parts", lambda rows, *a: read.append(
        sorted(r[0] for r in rows.select("_source_file").distinct().collect())) or file_parts(rows, *a))
    for hour in hours[:4]:
        jobs.refine_silver(store, hour, max_files=1)
        for mart in jobs.MARTS:
            jobs.refresh_mart(store, mart, hour)
    # A file without rows comes first; the marts have nothing to hold until the next one.
    assert read[-2:] == [["f2.csv"], ["f2.csv"]] and all(len(files) <= 1 for files in read)
    assert len(store.part_versions("carrier")) <= 2
    read.clear()
    jobs.refresh_mart(store, "carrier", hours[6])
    assert read == []
    values = lambda mart: sorted(store.read_mart(mart).drop("_aggregated_at").collect())
    refreshed = {mart: values(mart) for mart in jobs.MARTS}
    for mart in jobs.MARTS:
        jobs.build_mart(store, mart, hours[7])
        assert values(mart) == refreshed[mart]
        plain = jobs.aggregate_mart(store.read_flights("silver"), jobs.MARTS[mart])
        assert sorted(plain.collect()) == refreshed[mart]


def test_undo_leaves_an_earlier_load_to_the_next_refresh(loaded):
    hours = [T0 + dt.timedelta(hours=h) for h in range(5)]
    store = loaded(**{name: f"{HEADER}\n{_line(f'2018-0{i + 1}-01')}" for i, name in enumerate("abc")})
    jobs.refine_silver(store, hours[0], max_files=1)
    jobs.refresh_mart(store, "carrier", hours[0])
    jobs.refine_silver(store, hours[1], max_files=1)
    jobs.refine_silver(store, hours[2])
    jobs.undo_silver_loads(store, hours[2], hours[3])
    jobs.refresh_mart(store, "carrier", hours[4])
    assert sorted(r["flight_month"] for r in store.read_mart("carrier").collect()) == [1, 2]


def test_history_of_keys_opens_only_files_that_hold_them(spark, loaded):
    store = loaded(a=f"{HEADER}\n{_line('2018-06-01')}{_line('2017-06-01')}", b=f"{HEADER}\n{_line('2018-07-01')}",
                   c=f"{HEADER}\n{_line('2018-06-02')}")
    jobs.refine_silver(store, T0)
    jobs.build_mart(store, "carrier", T0)
    # Reading a file with this text would fail.
    for part in [*Path(store.root).glob("silver/flights/_source_file=b.csv/*/*.parquet"),
                 *Path(store.root).glob("silver/flights/*/flight_year=2017/*.parquet")]:
        part.with_name(f".{part.name}.crc").unlink()
        part.write_text("not a table")
    keys = spark.createDataFrame([(2018, 6, "AA")], "flight_year int, flight_month int, op_carrier string")
    rows = jobs.rows_of_keys(store, "carrier", keys)
    assert sorted(r["_source_file"] for r in rows.select("_source_file").collect()) == ["a.csv", "c.csv"]


def test_ledger_entries_of_a_load_are_one_file(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    names = [f"{i}.csv" for i in range(20)]
    logged = store.record_processed("bronze", spark.createDataFrame([(n,) for n in names], "file_name string"), T0)
    assert sorted(r.file_name for r in logged.collect()) == sorted(names)
    assert len(list(Path(store.ledger_path("bronze")).glob("*.parquet"))) == 1


def test_few_cached_rows_take_few_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    kept = jobs._kept(spark.range(1000).repartition(20 * cores))
    assert kept.rdd.getNumPartitions() <= cores and kept.count() == 1000
    kept.unpersist()
