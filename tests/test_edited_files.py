"""Files edited after loading, and files sent again. All flights are made up
for the test."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from ontime.plans import edits, jobs
from ontime.sources.store import Store

T0 = dt.datetime(2020, 3, 1, tzinfo=dt.timezone.utc)
HEADER = "FL_DATE,OP_CARRIER,ORIGIN,DEST,DEP_DELAY,ARR_DELAY,CANCELLED,DIVERTED,AIR_TIME\n"


def _line(date: str, carrier: str = "AA") -> str:
    return f"{date},{carrier},JFK,LAX,1.0,2.0,0.0,0.0,100.0\n"


def _land(folder: Path, when: dt.datetime, **files: str) -> None:
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        path = folder / f"{name}.csv"
        path.write_text(text)
        os.utime(path, (when.timestamp(), when.timestamp()))


def _mart(store: Store) -> dict:
    return {tuple(r)[:3]: (r["total_flights"], r["_aggregated_at"].astimezone(dt.timezone.utc).day)
            for r in store.read_mart("carrier").collect()}


class _DyingStore(Store):
    """A store whose process ends once edited files have left silver."""

    def write_flights(self, *args, **kwargs):
        raise RuntimeError("process ended")


@pytest.mark.parametrize("dies", [False, True])
def test_edited_files_are_reloaded(spark, tmp_path, dies):
    landing, later, run = tmp_path / "landing", T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    ab = [_line("2018-06-01"), _line("2017-05-01", "BB")]
    _land(landing, T0 - dt.timedelta(days=1), edited=HEADER + "".join(ab), reordered=HEADER + "".join(ab),
          emptied=HEADER + _line("2016-01-01"), refused=HEADER + _line("2015-01-01"), same=HEADER + _line("2018-06-01"))
    store = Store(spark, str(tmp_path / "store"))
    jobs.run_pipeline(store, str(landing), T0)
    _land(landing, later, edited=HEADER + _line("2018-06-01", "CC") * 2, reordered=HEADER + "".join(reversed(ab)),
          emptied=HEADER, refused=HEADER + _line("2015-1-1"))
    if dies:
        with pytest.raises(RuntimeError):
            edits.reload_edited_files(_DyingStore(spark, store.root), str(landing), run)
    found = {tuple(r) for r in edits.reload_edited_files(store, str(landing), run).collect()}
    assert found == {("edited.csv", "reloaded"), ("reordered.csv", "unchanged"),
                     ("emptied.csv", "emptied"), ("refused.csv", "refused")}
    assert _mart(store) == {(2018, 6, "AA"): (2, 3), (2017, 5, "BB"): (1, 3), (2018, 6, "CC"): (2, 3),
                            (2016, 1, "AA"): (1, 1), (2015, 1, "AA"): (1, 1)}
    route = {r["flight_year"]: r["total_flights_on_route"] for r in store.read_mart("route").collect()}
    assert route == {2018: 4, 2017: 1, 2016: 1, 2015: 1}
    assert edits.reload_edited_files(store, str(landing), run + dt.timedelta(days=1)).count() == 0
