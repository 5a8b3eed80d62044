"""Two small landed files run through the whole pipeline, one run each.

The rows are made up for the test. They cover a cancelled flight, an early
departure, a diverted flight, a row with no date, one with no carrier and
one with no destination.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ontime.operators.marts import per_file_carrier_performance
from ontime.operators.quality import uniqueness_pct
from ontime.operators.reports import top_delayed_carriers
from ontime.plans import jobs
from ontime.sources.store import Store

HEADER = ("FL_DATE,OP_CARRIER,ORIGIN,DEST,DEP_DELAY,ARR_DELAY,CANCELLED,DIVERTED,AIR_TIME,"
          "CARRIER_DELAY,WEATHER_DELAY,NAS_DELAY,SECURITY_DELAY,LATE_AIRCRAFT_DELAY,Unnamed: 27")
FIRST = """2018-06-01,AA,JFK,LAX,10.0,5.0,0.0,0.0,300.0,,,,,,
2018-06-02,AA,JFK,LAX,50.0,45.0,0.0,0.0,320.0,5.0,30.0,10.0,0.0,0.0,
2018-06-03,AA,LAX,JFK,,,1.0,0.0,,,,,,,
2018-06-04,MQ,ORD,DFW,,,1.0,0.0,,,,,,,
2018-06-05,UA,ORD,DFW,-4.0,-9.0,0.0,0.0,120.0,,,,,,
2018-07-01,UA,ORD,DFW,20.0,,0.0,1.0,,,,,,,
,AA,JFK,LAX,99.0,99.0,0.0,0.0,999.0,,,,,,
2018-06-06,,JFK,LAX,7.0,60.0,0.0,0.0,310.0,,,,,,
"""
SECOND = """2018-06-20,AA,JFK,LAX,0.0,-2.0,0.0,0.0,290.0,,12.0,,,,
2019-01-01,UA,ORD,,15.0,8.0,0.0,0.0,110.0,,,,,,
"""

RUN1 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
RUN2 = dt.datetime(2020, 2, 1, tzinfo=dt.timezone.utc)


def _write(folder, name, header, body):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(header + "\n" + body)


def _carrier(store):
    rows = store.read_mart("carrier").collect()
    return {(r.flight_year, r.flight_month, r.op_carrier):
            (r.total_flights, r.cancelled_flights, r.avg_departure_delay, r.total_weather_delay_mins,
             r._aggregated_at) for r in rows}


def _route(store):
    rows = store.read_mart("route").collect()
    return {(r.flight_year, r.origin, r.dest):
            (r.total_flights_on_route, r.avg_air_time, r.max_arrival_delay, r._aggregated_at)
            for r in rows}


@pytest.fixture()
def two_runs(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    store = Store(spark, str(tmp_path / "store"))
    _write(landing, "first.csv", HEADER, FIRST)
    jobs.run_pipeline(store, str(landing), RUN1)
    after_first = (_carrier(store), _route(store))
    _write(landing, "second.csv", HEADER, SECOND)
    report = jobs.run_pipeline(store, str(landing), RUN2)
    return store, after_first, report


def test_marts_after_each_run(two_runs):
    store, (carrier1, route1), _ = two_runs
    assert {k: v[:4] for k, v in carrier1.items()} == {
        (2018, 6, "AA"): (3, 1, 30.0, 30.0),
        (2018, 6, "MQ"): (1, 1, None, 0.0),
        (2018, 6, "UA"): (1, 0, -4.0, 0.0),
        (2018, 7, "UA"): (1, 0, 20.0, 0.0),
    }
    carrier2 = _carrier(store)
    assert {k: v[:4] for k, v in carrier2.items()} == {
        (2018, 6, "AA"): (4, 1, 20.0, 42.0),
        (2018, 6, "MQ"): (1, 1, None, 0.0),
        (2018, 6, "UA"): (1, 0, -4.0, 0.0),
        (2018, 7, "UA"): (1, 0, 20.0, 0.0),
        (2019, 1, "UA"): (1, 0, 15.0, 0.0),
    }
    # Untouched rows keep their first stamp.
    assert carrier2[(2018, 6, "MQ")][4] == carrier1[(2018, 6, "MQ")][4]
    assert carrier2[(2018, 6, "AA")][4] != carrier1[(2018, 6, "AA")][4]
    assert {k: v[:3] for k, v in route1.items()} == {
        (2018, "JFK", "LAX"): (3, 310.0, 60.0),
        (2018, "LAX", "JFK"): (1, None, None),
        (2018, "ORD", "DFW"): (3, 120.0, -9.0),
    }
    route2 = _route(store)
    assert route2[(2018, "JFK", "LAX")][:3] == (4, 305.0, 60.0)
    assert route2[(2018, "ORD", "DFW")] == route1[(2018, "ORD", "DFW")]
    assert len(route2) == 3


def test_checks_and_reports(two_runs, spark):
    store, _, report = two_runs
    assert all(r.passed for r in report.checks.collect())
    top = top_delayed_carriers(store.read_mart("carrier"), 2018, 6)
    assert [r.op_carrier for r in top.collect()] == ["MQ", "AA", "UA"]
    per_file = per_file_carrier_performance(store.read_flights("silver"))
    assert per_file.count() == 8
    mart = per_file.withColumnRenamed("OP_CARRIER", "op_carrier")
    pct = uniqueness_pct({"carrier": mart}).first()
    assert pct.uniqueness == pytest.approx(87.5)


def test_rerun_changes_nothing(two_runs, spark, tmp_path):
    store, _, _ = two_runs
    before_carrier, before_route = _carrier(store), _route(store)
    bronze_rows = store.read_flights("bronze").count()
    again = jobs.run_pipeline(store, str(tmp_path / "landing"), RUN2 + dt.timedelta(days=1))
    assert again.bronze.files == [] and again.silver.files == []
    assert store.read_flights("bronze").count() == bronze_rows
    assert _carrier(store) == before_carrier and _route(store) == before_route


def test_silver_keeps_every_row(two_runs):
    store, _, _ = two_runs
    silver = store.read_flights("silver")
    assert silver.count() == 10
    assert "unnamed_27" not in silver.columns
    causes = silver.where(F.col("FL_DATE") == F.lit("2018-06-01").cast("date")).first()
    assert causes.WEATHER_DELAY == 0.0 and causes.DEP_DELAY == 10.0
