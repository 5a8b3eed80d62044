"""The two gold marts and their older per-file forms.

Each mart is one ``groupBy().agg()`` of partial-aggregatable functions
(count, sum, avg, max), so every map task combines its rows before the
shuffle and a carrier or airport holding a large share of rows costs one
partial row per task, not a hot reducer.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions.typing import parse_double, utc_ts
from ontime.schemas import AGGREGATED_AT, CARRIER_KEYS, ROUTE_KEYS, SOURCE_FILE, TRANSFORMED_AT


def derive_mart_keys(silver: DataFrame) -> DataFrame:
    """Integer year and month from FL_DATE, and lower-case key names."""
    return silver.select(
        SOURCE_FILE,
        F.year("FL_DATE").alias("flight_year"),
        F.month("FL_DATE").alias("flight_month"),
        F.col("OP_CARRIER").alias("op_carrier"),
        F.col("ORIGIN").alias("origin"),
        F.col("DEST").alias("dest"),
    )


def _carrier_measures(on_error: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_flights"),
        F.sum("CANCELLED").cast("bigint").alias("cancelled_flights"),
        F.avg("DEP_DELAY").alias("avg_departure_delay"),
        F.sum("WEATHER_DELAY").alias("total_weather_delay_mins"),
    ]


def _route_measures(on_error: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_flights_on_route"),
        F.avg(parse_double("AIR_TIME", on_error)).alias("avg_air_time"),
        F.max("ARR_DELAY").alias("max_arrival_delay"),
    ]


def _carrier_parts(on_error: str) -> dict[str, Column]:
    return {
        "flights": F.count(F.lit(1)),
        "cancelled": F.sum("CANCELLED"),
        "delay_minutes": F.sum("DEP_DELAY"),
        "delays": F.count("DEP_DELAY"),
        "weather_minutes": F.sum("WEATHER_DELAY"),
    }


def _carrier_totals() -> list[Column]:
    return [
        F.sum("flights").alias("total_flights"),
        F.sum("cancelled").cast("bigint").alias("cancelled_flights"),
        F.try_divide(F.sum("delay_minutes"), F.sum("delays")).alias("avg_departure_delay"),
        F.sum("weather_minutes").alias("total_weather_delay_mins"),
    ]


def _route_parts(on_error: str) -> dict[str, Column]:
    air_time = parse_double("AIR_TIME", on_error)
    return {
        "flights": F.count(F.lit(1)),
        "air_minutes": F.sum(air_time),
        "air_times": F.count(air_time),
        "latest_arrival": F.max("ARR_DELAY"),
    }


def _route_totals() -> list[Column]:
    return [
        F.sum("flights").alias("total_flights_on_route"),
        F.try_divide(F.sum("air_minutes"), F.sum("air_times")).alias("avg_air_time"),
        F.max("latest_arrival").alias("max_arrival_delay"),
    ]


@dataclass(frozen=True)
class MartSpec:
    """How one mart derives its key from silver and what it measures.

    ``parts`` are aggregates that can be kept per file; ``totals`` turns the parts of
    any set of files into the same values that ``measures`` gives over their rows.
    """

    name: str
    keys: list[str]
    key_sources: dict[str, tuple[str, str]] = field(hash=False, compare=False)
    required: list[str] = field(default_factory=list)
    measures: Callable[[str], list[Column]] = None
    parts: Callable[[str], dict[str, Column]] = None
    totals: Callable[[], list[Column]] = None

    def key_expr(self, key: str) -> Column:
        """The silver expression of one key column."""
        fn, col = self.key_sources[key]
        return {"year": F.year, "month": F.month, "id": F.col}[fn](col)

    def key_columns(self, prefix: str = "") -> list[Column]:
        """The key expressions, aliased ``prefix + key``."""
        return [self.key_expr(k).alias(prefix + k) for k in self.keys]

    def not_null_keys(self) -> Column:
        cond = None
        for c in self.required:
            part = F.col(c).isNotNull()
            cond = part if cond is None else cond & part
        return cond


CARRIER_MART = MartSpec(
    name="carrier",
    keys=list(CARRIER_KEYS),
    key_sources={
        "flight_year": ("year", "FL_DATE"),
        "flight_month": ("month", "FL_DATE"),
        "op_carrier": ("id", "OP_CARRIER"),
    },
    required=["FL_DATE", "OP_CARRIER"],
    measures=_carrier_measures,
    parts=_carrier_parts,
    totals=_carrier_totals,
)

ROUTE_MART = MartSpec(
    name="route",
    keys=list(ROUTE_KEYS),
    key_sources={
        "flight_year": ("year", "FL_DATE"),
        "origin": ("id", "ORIGIN"),
        "dest": ("id", "DEST"),
    },
    required=["FL_DATE", "ORIGIN", "DEST"],
    measures=_route_measures,
    parts=_route_parts,
    totals=_route_totals,
)

MARTS = {"carrier": CARRIER_MART, "route": ROUTE_MART}


def aggregate_mart(silver: DataFrame, spec: MartSpec, run_ts: _dt.datetime | None = None,
                   on_error: str = "fail") -> DataFrame:
    """One row per non-NULL key of ``spec`` over the given silver rows."""
    rows = silver.where(spec.not_null_keys())
    lineage = [SOURCE_FILE] if SOURCE_FILE in silver.columns else []
    keyed = rows.select(*spec.key_columns(), *_measure_inputs(spec), *lineage)
    out = keyed.groupBy(*spec.keys).agg(*spec.measures(on_error))
    if run_ts is not None:
        out = out.withColumn(AGGREGATED_AT, utc_ts(run_ts))
    return out


def file_parts(silver: DataFrame, spec: MartSpec, on_error: str = "fail") -> DataFrame:
    """Partial aggregates of each non-NULL key, per file and time it was loaded."""
    keyed = silver.where(spec.not_null_keys()).select(
        SOURCE_FILE, TRANSFORMED_AT, *spec.key_columns(), *_measure_inputs(spec))
    parts = [part.alias(name) for name, part in spec.parts(on_error).items()]
    return (keyed.groupBy(SOURCE_FILE, TRANSFORMED_AT, *spec.keys).agg(*parts)
            .withColumnsRenamed({SOURCE_FILE: "file_name", TRANSFORMED_AT: "loaded_at"}))


def combine_parts(parts: DataFrame, spec: MartSpec, run_ts: _dt.datetime) -> DataFrame:
    """Mart rows from the partial aggregates of any set of files."""
    return parts.groupBy(*spec.keys).agg(*spec.totals()).withColumn(AGGREGATED_AT, utc_ts(run_ts))


def _measure_inputs(spec: MartSpec) -> list[str]:
    if spec.name == "carrier":
        return ["CANCELLED", "DEP_DELAY", "WEATHER_DELAY"]
    return ["AIR_TIME", "ARR_DELAY"]


def monthly_carrier_performance(silver: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Flights, cancellations, mean departure delay and weather minutes per
    (flight_year, flight_month, op_carrier); rows with a NULL date or carrier
    are left out."""
    return aggregate_mart(silver, CARRIER_MART, run_ts)


def yearly_route_reliability(silver: DataFrame, run_ts: _dt.datetime | None = None,
                             on_error: str = "fail") -> DataFrame:
    """Flights, mean air time and worst arrival delay per directed
    (flight_year, origin, dest); rows with a NULL date or airport are left out.
    AIR_TIME is still text in silver and is parsed here."""
    return aggregate_mart(silver, ROUTE_MART, run_ts, on_error)


def per_file_carrier_performance(silver: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The carrier measures per file, NULL keys kept as their own group and
    ``cancelled_flights`` left as a double."""
    out = (silver.groupBy(SOURCE_FILE,
                          F.year("FL_DATE").alias("flight_year"),
                          F.month("FL_DATE").alias("flight_month"),
                          "OP_CARRIER")
           .agg(F.count(F.lit(1)).alias("total_flights"),
                F.sum("CANCELLED").alias("cancelled_flights"),
                F.avg("DEP_DELAY").alias("avg_departure_delay"),
                F.sum("WEATHER_DELAY").alias("total_weather_delay_mins")))
    if run_ts is not None:
        out = out.withColumn(AGGREGATED_AT, utc_ts(run_ts))
    return out


def per_file_route_reliability(silver: DataFrame, run_ts: _dt.datetime | None = None,
                               on_error: str = "fail") -> DataFrame:
    """The route measures per file, NULL keys kept as their own group."""
    out = (silver.groupBy(SOURCE_FILE, F.year("FL_DATE").alias("flight_year"), "ORIGIN", "DEST")
           .agg(F.count(F.lit(1)).alias("total_flights_on_route"),
                F.avg(parse_double("AIR_TIME", on_error)).alias("avg_air_time"),
                F.max("ARR_DELAY").alias("max_arrival_delay")))
    if run_ts is not None:
        out = out.withColumn(AGGREGATED_AT, utc_ts(run_ts))
    return out
