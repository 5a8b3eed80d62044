"""Command-line argument handling, and the event flow run by its commands."""

from __future__ import annotations

import pytest

from ontime.sources.store import Store
from ontime.__main__ import _parser, main


def test_commands_parse():
    args = _parser().parse_args(["run", "--store", "/s", "--landing", "/l", "--target", "a.csv"])
    assert (args.command, args.store, args.landing, args.target) == ("run", "/s", "/l", "a.csv")
    args = _parser().parse_args(["top-carriers", "--store", "/s", "--year", "2018", "--month", "6"])
    assert (args.year, args.month, args.k) == (2018, 6, 10)
    args = _parser().parse_args(["refine", "--store", "/s", "--sample-rows", "500"])
    assert (args.max_files, args.sample_rows) == (0, 500)


def test_bad_mart_is_refused():
    with pytest.raises(SystemExit):
        _parser().parse_args(["refresh", "--store", "/s", "--mart", "airport"])


def test_announce_then_consume(spark, tmp_path):
    landing, topic = tmp_path / "flow", str(tmp_path / "topic")
    landing.mkdir()
    announce = ["announce", "--landing", str(landing), "--state", str(tmp_path / "state"), "--topic", topic]
    assert main(announce) == 0
    # A made-up flight.
    (landing / "a.csv").write_text("FL_DATE,OP_CARRIER,ORIGIN,DEST,DEP_DELAY,ARR_DELAY,CANCELLED,DIVERTED,AIR_TIME,"
                                   "CARRIER_DELAY,WEATHER_DELAY,NAS_DELAY,SECURITY_DELAY,LATE_AIRCRAFT_DELAY\n"
                                   "2018-06-01,AA,JFK,LAX,1.0,2.0,0.0,0.0,100.0,,,,,\n")
    assert main(announce) == 0
    store = str(tmp_path / "flow-store")
    assert main(["consume", "--store", store, "--landing", str(landing), "--topic", topic,
                 "--checkpoint", str(tmp_path / "ckpt")]) == 0
    assert Store(spark, store).read_mart("carrier").count() == 1
