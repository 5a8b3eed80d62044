"""Column sets, types and defaults of the flight layers and marts.

Raw flight files are US on-time performance extracts. Their header names are
upper case; mart keys are lower case.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# The 27 columns of a standard flight file header, in header order.
STANDARD_COLUMNS = [
    "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST",
    "CRS_DEP_TIME", "DEP_TIME", "DEP_DELAY", "TAXI_OUT", "WHEELS_OFF",
    "WHEELS_ON", "TAXI_IN", "CRS_ARR_TIME", "ARR_TIME", "ARR_DELAY",
    "CANCELLED", "CANCELLATION_CODE", "DIVERTED", "CRS_ELAPSED_TIME",
    "ACTUAL_ELAPSED_TIME", "AIR_TIME", "DISTANCE", "CARRIER_DELAY",
    "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY",
]

# The empty trailing header field that spreadsheet exports add, and the
# column name it gets once loaded.
JUNK_HEADER = "Unnamed: 27"
JUNK_COLUMN = "unnamed_27"

# A free-text column some files carry after the standard ones.
NOTE_COLUMN = "OPS_NOTE"

# Raw columns in the order the bronze layer presents them.
RAW_COLUMNS = STANDARD_COLUMNS + [JUNK_COLUMN, NOTE_COLUMN]

SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingested_at"
TRANSFORMED_AT = "_transformed_at"
AGGREGATED_AT = "_aggregated_at"

# Columns silver retypes; every other column passes through as text.
DATE_COLUMN = "FL_DATE"
MEASURE_COLUMNS = ["DEP_DELAY", "ARR_DELAY", "CANCELLED", "DIVERTED"]
CAUSE_COLUMNS = [
    "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY",
    "LATE_AIRCRAFT_DELAY",
]
# Short cause names used in reports, in the order of CAUSE_COLUMNS.
CAUSE_NAMES = ["carrier", "weather", "nas", "security", "late_aircraft"]
# Text columns that must still parse as numbers when a mart reads them.
NUMERIC_TEXT_COLUMNS = ["AIR_TIME"]

BRONZE_COLUMNS = [SOURCE_FILE] + RAW_COLUMNS + [INGESTED_AT]
SILVER_COLUMNS = (
    [SOURCE_FILE]
    + [c for c in RAW_COLUMNS if c != JUNK_COLUMN]
    + [INGESTED_AT, TRANSFORMED_AT]
)

LAYERS = ["bronze", "silver", "gold"]

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("processed_at", T.TimestampNTZType()),
])

LISTING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("file_size", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

CARRIER_KEYS = ["flight_year", "flight_month", "op_carrier"]
ROUTE_KEYS = ["flight_year", "origin", "dest"]

CARRIER_MART_SCHEMA = T.StructType([
    T.StructField("flight_year", T.IntegerType()),
    T.StructField("flight_month", T.IntegerType()),
    T.StructField("op_carrier", T.StringType()),
    T.StructField("total_flights", T.LongType()),
    T.StructField("cancelled_flights", T.LongType()),
    T.StructField("avg_departure_delay", T.DoubleType()),
    T.StructField("total_weather_delay_mins", T.DoubleType()),
    T.StructField(AGGREGATED_AT, T.TimestampType()),
])

ROUTE_MART_SCHEMA = T.StructType([
    T.StructField("flight_year", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("total_flights_on_route", T.LongType()),
    T.StructField("avg_air_time", T.DoubleType()),
    T.StructField("max_arrival_delay", T.DoubleType()),
    T.StructField(AGGREGATED_AT, T.TimestampType()),
])

# Partial aggregates of the marts, per file and the time it was loaded.
CARRIER_PARTS_SCHEMA = ("file_name string, loaded_at timestamp, flight_year int, flight_month int, op_carrier string, "
                        "flights long, cancelled double, delay_minutes double, delays long, weather_minutes double")
ROUTE_PARTS_SCHEMA = ("file_name string, loaded_at timestamp, flight_year int, origin string, dest string, "
                      "flights long, air_minutes double, air_times long, latest_arrival double")

# The eight columns, with types, that the carrier mart's data product contract promises to consumers.
CONTRACT_COLUMNS = [
    ("flight_year", "int"), ("flight_month", "int"), ("op_carrier", "string"),
    ("total_flights", "bigint"), ("cancelled_flights", "bigint"),
    ("avg_departure_delay", "double"), ("total_weather_delay_mins", "double"),
    (AGGREGATED_AT, "timestamp"),
]

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("file_size", T.LongType()),
    T.StructField("created_at", T.LongType()),
])

# Floor of the high-water mark of an empty mart.
EMPTY_MARK = _dt.datetime(1900, 1, 1, tzinfo=_dt.timezone.utc)

# Defaults used when a job is run without explicit times.
DEFAULT_RUN_TS = _dt.datetime(2020, 7, 1, tzinfo=_dt.timezone.utc)
DEFAULT_BASELINE_AT = _dt.datetime(2019, 6, 30, tzinfo=_dt.timezone.utc)
DEFAULT_CHANGE_MARK = _dt.datetime(
    2019, 11, 20, 6, 0, 0, 225163, tzinfo=_dt.timezone.utc)

DEFAULT_TOPIC = "flights.ingest.request"
LANDING_ROOT = "/landing/flights/"
