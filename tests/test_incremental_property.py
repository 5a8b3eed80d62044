"""Any split of the rows into files, replayed one refresh per file, gives
the marts of one full build; each key carries the run time of the last
file that touched it. Rows are generated and made up for the test."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ontime.operators.marts import CARRIER_MART, ROUTE_MART, aggregate_mart
from ontime.operators.clean import to_silver
from ontime.plans.restore import replay_silver_files
from ontime.sources.store import Store

COLS = ["_source_file", "FL_DATE", "OP_CARRIER", "ORIGIN", "DEST", "DEP_DELAY", "ARR_DELAY",
        "CANCELLED", "DIVERTED", "AIR_TIME", "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY",
        "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY"]

def maybe(s):
    return st.one_of(st.none(), s)


row = st.tuples(
    maybe(st.sampled_from(["2017-12-31", "2018-01-15", "2018-02-01", "2019-06-30"])),
    maybe(st.sampled_from(["AA", "UA", "aa"])),
    maybe(st.sampled_from(["JFK", "LAX"])),
    maybe(st.sampled_from(["JFK", "ORD"])),
    maybe(st.integers(-20, 200).map(lambda v: f"{v}.0")),
    maybe(st.integers(-30, 300).map(lambda v: f"{v}.0")),
    st.sampled_from(["0.0", "1.0"]),
    maybe(st.integers(10, 400).map(lambda v: f"{v}.0")),
    maybe(st.integers(0, 60).map(lambda v: f"{v}.0")),
)


def _expand(r, name):
    date, carrier, origin, dest, dep, arr, cancelled, air, weather = r
    return (name, date, carrier, origin, dest, dep, arr, cancelled, "0.0", air, None, weather,
            None, None, None)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(files=st.lists(st.lists(row, min_size=1, max_size=6), min_size=1, max_size=3))
def test_replay_equals_full_build(spark, tmp_path_factory, files):
    rows = [_expand(r, f"f{i}.csv") for i, rs in enumerate(files) for r in rs]
    bronze = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLS))
    base = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    runs = [(f"f{i}.csv", base + dt.timedelta(hours=i)) for i in range(len(files))]
    store = Store(spark, str(tmp_path_factory.mktemp("replay")))
    store.init_layers()
    replay_silver_files(store, bronze, runs)
    silver = to_silver(bronze, base)
    for mart, spec in (("carrier", CARRIER_MART), ("route", ROUTE_MART)):
        full = {tuple(r[k] for k in spec.keys): tuple(r)[len(spec.keys):]
                for r in aggregate_mart(silver, spec).collect()}
        got_df = store.read_mart(mart)
        got = {} if got_df is None else {
            tuple(r[k] for k in spec.keys): tuple(r)[len(spec.keys):-1] for r in got_df.collect()}
        assert got == full
        if got_df is not None:
            for r in got_df.collect():
                key = tuple(r[k] for k in spec.keys)
                last = max(i for i, rs in enumerate(files) for x in rs
                           if _key_of(spec.name, x) == key)
                assert r["_aggregated_at"] == runs[last][1].replace(tzinfo=None)


def _key_of(name, r):
    date, carrier, origin, dest = r[0], r[1], r[2], r[3]
    if date is None:
        return None
    y, m = int(date[:4]), int(date[5:7])
    return (y, m, carrier) if name == "carrier" else (y, origin, dest)
