"""What the snapshot jobs return, stated as DuckDB SQL.

Each constant is one query over the snapshot's tables registered as views
under their own names (``flight_records``, ``landing_files``,
``processed_log``, ``file_events``, ``carrier_month_state``,
``route_year_state``). The test suite runs them next to the Spark jobs of
``ontime.plans.tables`` with the same default parameters and compares rows.
Naive timestamps are read as UTC, as the jobs read them.
"""

# Layer views shared by the queries below: the bronze and silver rows a
# snapshot stands for, typed as the silver job types them.
_LAYERS = """
bl AS (SELECT DISTINCT file_name, processed_at FROM processed_log WHERE layer = 'bronze'),
sl AS (SELECT DISTINCT file_name, processed_at FROM processed_log WHERE layer = 'silver'),
gl AS (SELECT DISTINCT file_name, processed_at FROM processed_log WHERE layer = 'gold'),
bronze AS (
  SELECT r.*, timezone('UTC', bl.processed_at) AS _ingested_at
  FROM flight_records r JOIN bl ON r._source_file = bl.file_name),
silver AS (
  SELECT b._source_file,
    CAST(CASE WHEN regexp_full_match(b.FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(b.FL_DATE, '%Y-%m-%d') END AS DATE) AS FL_DATE,
    b.OP_CARRIER, b.OP_CARRIER_FL_NUM, b.ORIGIN, b.DEST, b.CRS_DEP_TIME, b.DEP_TIME,
    TRY_CAST(trim(b.DEP_DELAY) AS DOUBLE) AS DEP_DELAY,
    b.TAXI_OUT, b.WHEELS_OFF, b.WHEELS_ON, b.TAXI_IN, b.CRS_ARR_TIME, b.ARR_TIME,
    TRY_CAST(trim(b.ARR_DELAY) AS DOUBLE) AS ARR_DELAY,
    TRY_CAST(trim(b.CANCELLED) AS DOUBLE) AS CANCELLED,
    b.CANCELLATION_CODE,
    TRY_CAST(trim(b.DIVERTED) AS DOUBLE) AS DIVERTED,
    b.CRS_ELAPSED_TIME, b.ACTUAL_ELAPSED_TIME, b.AIR_TIME, b.DISTANCE,
    COALESCE(TRY_CAST(trim(b.CARRIER_DELAY) AS DOUBLE), 0.0) AS CARRIER_DELAY,
    COALESCE(TRY_CAST(trim(b.WEATHER_DELAY) AS DOUBLE), 0.0) AS WEATHER_DELAY,
    COALESCE(TRY_CAST(trim(b.NAS_DELAY) AS DOUBLE), 0.0) AS NAS_DELAY,
    COALESCE(TRY_CAST(trim(b.SECURITY_DELAY) AS DOUBLE), 0.0) AS SECURITY_DELAY,
    COALESCE(TRY_CAST(trim(b.LATE_AIRCRAFT_DELAY) AS DOUBLE), 0.0) AS LATE_AIRCRAFT_DELAY,
    b.OPS_NOTE, b._ingested_at, timezone('UTC', sl.processed_at) AS _transformed_at
  FROM bronze b JOIN sl ON b._source_file = sl.file_name),
listed AS (
  SELECT * FROM landing_files
  WHERE starts_with(source_path, '/landing/flights/')
    AND strpos(substr(source_path, 18), '/') = 0
    AND suffix(file_name, '.csv'))
"""

_WITH = "WITH " + _LAYERS.strip() + "\n"

# The carrier mart over a set of silver rows named ``rows``.
_CARRIER_AGG = """
SELECT CAST(year(FL_DATE) AS INTEGER) AS flight_year, CAST(month(FL_DATE) AS INTEGER) AS flight_month,
       OP_CARRIER AS op_carrier, CAST(count(*) AS BIGINT) AS total_flights,
       CAST(sum(CANCELLED) AS BIGINT) AS cancelled_flights, avg(DEP_DELAY) AS avg_departure_delay,
       sum(WEATHER_DELAY) AS total_weather_delay_mins
FROM rows WHERE FL_DATE IS NOT NULL AND OP_CARRIER IS NOT NULL
GROUP BY 1, 2, 3
"""

_ROUTE_AGG = """
SELECT CAST(year(FL_DATE) AS INTEGER) AS flight_year, ORIGIN AS origin, DEST AS dest,
       CAST(count(*) AS BIGINT) AS total_flights_on_route,
       avg(CAST(trim(AIR_TIME) AS DOUBLE)) AS avg_air_time, max(ARR_DELAY) AS max_arrival_delay
FROM rows WHERE FL_DATE IS NOT NULL AND ORIGIN IS NOT NULL AND DEST IS NOT NULL
GROUP BY 1, 2, 3
"""

_RAW_COLS = """_source_file, FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, CRS_DEP_TIME,
DEP_TIME, DEP_DELAY, TAXI_OUT, WHEELS_OFF, WHEELS_ON, TAXI_IN, CRS_ARR_TIME, ARR_TIME, ARR_DELAY,
CANCELLED, CANCELLATION_CODE, DIVERTED, CRS_ELAPSED_TIME, ACTUAL_ELAPSED_TIME, AIR_TIME, DISTANCE,
CARRIER_DELAY, WEATHER_DELAY, NAS_DELAY, SECURITY_DELAY, LATE_AIRCRAFT_DELAY"""

DROP_JUNK_COLUMNS = f"SELECT {_RAW_COLS}, OPS_NOTE FROM flight_records"

_DATE_OK = ("CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
            "THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) END")
_NUM = "^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*$"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{_NUM}') THEN CAST(trim({c}) AS DOUBLE) END"


def _bad_num(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT regexp_matches({c}, '{_NUM}'))"


PARSE_FLIGHT_DATE = f"SELECT _source_file, FL_DATE AS FL_DATE_raw, {_DATE_OK} AS FL_DATE FROM flight_records"

CAST_MEASURES = ("SELECT _source_file, " + ", ".join(
    f"{_num(c)} AS {c}" for c in ["DEP_DELAY", "ARR_DELAY", "CANCELLED", "DIVERTED"])
    + " FROM flight_records")

FILL_DELAY_CAUSES = ("SELECT _source_file, " + ", ".join(
    f"COALESCE({_num(c)}, 0.0) AS {c}" for c in
    ["CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY"])
    + " FROM flight_records")

DERIVE_MART_KEYS = _WITH + """
SELECT _source_file, CAST(year(FL_DATE) AS INTEGER) AS flight_year,
       CAST(month(FL_DATE) AS INTEGER) AS flight_month,
       OP_CARRIER AS op_carrier, ORIGIN AS origin, DEST AS dest
FROM silver"""

STAMP_AUDIT = _WITH + """
SELECT *, TIMESTAMPTZ '2020-07-01 00:00:00+00' AS _transformed_at FROM bronze"""

_STD = ("['FL_DATE','OP_CARRIER','OP_CARRIER_FL_NUM','ORIGIN','DEST','CRS_DEP_TIME','DEP_TIME',"
        "'DEP_DELAY','TAXI_OUT','WHEELS_OFF','WHEELS_ON','TAXI_IN','CRS_ARR_TIME','ARR_TIME',"
        "'ARR_DELAY','CANCELLED','CANCELLATION_CODE','DIVERTED','CRS_ELAPSED_TIME',"
        "'ACTUAL_ELAPSED_TIME','AIR_TIME','DISTANCE','CARRIER_DELAY','WEATHER_DELAY','NAS_DELAY',"
        "'SECURITY_DELAY','LATE_AIRCRAFT_DELAY']")

HEADER_LAYOUTS = _WITH + f"""
, h AS (SELECT header, CAST(count(*) AS BIGINT) AS files, string_split(header, ',') AS f
        FROM listed WHERE header IS NOT NULL GROUP BY header)
SELECT header, files, list_contains(f, 'Unnamed: 27') AS has_junk,
       list_filter(f, lambda x: NOT list_contains({_STD}, x) AND x <> 'Unnamed: 27') AS extra_columns,
       list_filter({_STD}, lambda x: NOT list_contains(f, x)) AS missing_columns,
       list_filter(f, lambda x: list_contains({_STD}, x)) <> list_filter({_STD}, lambda x: list_contains(f, x)) AS reordered
FROM h"""

_TYPED = ["DEP_DELAY", "ARR_DELAY", "CANCELLED", "DIVERTED", "AIR_TIME", "CARRIER_DELAY",
          "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY"]

MALFORMED_VALUES_BY_FILE = (
    "WITH cells AS (\n"
    + f"SELECT _source_file, 'FL_DATE' AS column_name, FL_DATE AS v FROM flight_records "
      f"WHERE FL_DATE IS NOT NULL AND ({_DATE_OK}) IS NULL\n"
    + "".join(f"UNION ALL SELECT _source_file, '{c}', {c} FROM flight_records WHERE {_bad_num(c)}\n"
              for c in _TYPED)
    + ")\nSELECT _source_file, column_name, CAST(count(*) AS BIGINT) AS bad_values, min(v) AS example "
      "FROM cells GROUP BY 1, 2")

CHANGED_SINCE = _WITH + """
SELECT * FROM silver WHERE _transformed_at > TIMESTAMPTZ '2019-11-20 06:00:00.225163+00'"""

LIST_SOURCE_FILES = _WITH + "SELECT file_name, source_path, file_size, modified_at FROM listed"

READ_LEDGER = _WITH + "SELECT file_name, processed_at FROM bl"

RECORD_PROCESSED = _WITH + """
SELECT file_name, processed_at FROM bl
UNION ALL
SELECT DISTINCT file_name, TIMESTAMP '2020-07-01 00:00:00' FROM listed
WHERE file_name NOT IN (SELECT file_name FROM bl)"""

PENDING_FILES = _WITH + """
SELECT 'bronze' AS layer, file_name FROM (SELECT DISTINCT file_name FROM listed
  EXCEPT SELECT file_name FROM bl)
UNION ALL SELECT 'silver', file_name FROM (SELECT file_name FROM bl EXCEPT SELECT file_name FROM sl)
UNION ALL SELECT 'gold', file_name FROM (SELECT file_name FROM sl EXCEPT SELECT file_name FROM gl)"""

LIMIT_PENDING_FILES = _WITH + "SELECT file_name FROM bl EXCEPT SELECT file_name FROM sl"

DISTINCT_SOURCE_FILES = _WITH + "SELECT DISTINCT _source_file FROM silver"

FILTER_SOURCE_FILES = _WITH + """
SELECT * FROM bronze WHERE _source_file IN (SELECT file_name FROM bl EXCEPT SELECT file_name FROM sl)"""

READ_FILE_SLICE = _WITH + "SELECT * FROM bronze WHERE _source_file = 'flights_2009_01_00_0000.csv'"

# Silver rows of the files a silver load takes: pending, and free of any
# value silver typing rejects.
REFINE_SILVER = _WITH + """
, pend AS (SELECT file_name FROM bl EXCEPT SELECT file_name FROM sl),
rowsb AS (SELECT b.* FROM bronze b WHERE _source_file IN (SELECT file_name FROM pend)),
bad AS (SELECT DISTINCT _source_file FROM rowsb WHERE
  (FL_DATE IS NOT NULL AND (CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
     THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) END) IS NULL)
  OR """ + " OR ".join(_bad_num(c) for c in _TYPED if c != "AIR_TIME") + """)
SELECT _source_file,
  CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) AS FL_DATE,
  OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, CRS_DEP_TIME, DEP_TIME,
  CAST(trim(DEP_DELAY) AS DOUBLE) AS DEP_DELAY, TAXI_OUT, WHEELS_OFF, WHEELS_ON, TAXI_IN,
  CRS_ARR_TIME, ARR_TIME, CAST(trim(ARR_DELAY) AS DOUBLE) AS ARR_DELAY,
  CAST(trim(CANCELLED) AS DOUBLE) AS CANCELLED, CANCELLATION_CODE,
  CAST(trim(DIVERTED) AS DOUBLE) AS DIVERTED, CRS_ELAPSED_TIME, ACTUAL_ELAPSED_TIME, AIR_TIME,
  DISTANCE,
  COALESCE(CAST(trim(CARRIER_DELAY) AS DOUBLE), 0.0) AS CARRIER_DELAY,
  COALESCE(CAST(trim(WEATHER_DELAY) AS DOUBLE), 0.0) AS WEATHER_DELAY,
  COALESCE(CAST(trim(NAS_DELAY) AS DOUBLE), 0.0) AS NAS_DELAY,
  COALESCE(CAST(trim(SECURITY_DELAY) AS DOUBLE), 0.0) AS SECURITY_DELAY,
  COALESCE(CAST(trim(LATE_AIRCRAFT_DELAY) AS DOUBLE), 0.0) AS LATE_AIRCRAFT_DELAY,
  OPS_NOTE, _ingested_at, TIMESTAMPTZ '2020-07-01 00:00:00+00' AS _transformed_at
FROM rowsb WHERE _source_file NOT IN (SELECT _source_file FROM bad)"""

MONTHLY_CARRIER_PERFORMANCE = _WITH + ", rows AS (SELECT * FROM silver)" + _CARRIER_AGG

YEARLY_ROUTE_RELIABILITY = _WITH + ", rows AS (SELECT * FROM silver)" + _ROUTE_AGG

BUILD_CARRIER_MART = _WITH + ", rows AS (SELECT * FROM silver), m AS (" + _CARRIER_AGG + """)
SELECT *, TIMESTAMPTZ '2020-07-01 00:00:00+00' AS _aggregated_at FROM m"""

BUILD_ROUTE_MART = _WITH + ", rows AS (SELECT * FROM silver), m AS (" + _ROUTE_AGG + """)
SELECT *, TIMESTAMPTZ '2020-07-01 00:00:00+00' AS _aggregated_at FROM m"""

HIGH_WATER_MARK = """
SELECT 'carrier' AS mart, COALESCE(max(_aggregated_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
FROM carrier_month_state
UNION ALL
SELECT 'route', COALESCE(max(_aggregated_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM route_year_state"""

_CARRIER_MARK = ("(SELECT COALESCE(max(_aggregated_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') "
                 "FROM carrier_month_state)")
_ROUTE_MARK = ("(SELECT COALESCE(max(_aggregated_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') "
               "FROM route_year_state)")

NEWER_THAN_TARGET = _WITH + f"SELECT * FROM silver WHERE _transformed_at > {_CARRIER_MARK}"

_TOUCHED = f"""
, touched AS (SELECT DISTINCT CAST(year(FL_DATE) AS INTEGER) AS flight_year,
    CAST(month(FL_DATE) AS INTEGER) AS flight_month, OP_CARRIER AS op_carrier
  FROM silver WHERE _transformed_at > {_CARRIER_MARK} AND FL_DATE IS NOT NULL AND OP_CARRIER IS NOT NULL)
"""

CHANGED_KEYS = _WITH + _TOUCHED + "SELECT * FROM touched"

_HISTORY = """
, rows AS (SELECT s.* FROM silver s WHERE EXISTS (SELECT 1 FROM touched t
    WHERE t.flight_year = year(s.FL_DATE) AND t.flight_month = month(s.FL_DATE)
      AND t.op_carrier = s.OP_CARRIER))
"""

ROWS_FOR_KEYS = _WITH + _TOUCHED + _HISTORY + "SELECT * FROM rows"

_KEPT = """
, kept AS (SELECT c.* FROM carrier_month_state c WHERE NOT EXISTS (SELECT 1 FROM touched t
    WHERE t.flight_year = c.flight_year AND t.flight_month = c.flight_month
      AND t.op_carrier = c.op_carrier))
"""

RETAIN_UNTOUCHED = _WITH + _TOUCHED + _KEPT + "SELECT * FROM kept"

_UPSERT = _WITH + _TOUCHED + _HISTORY + _KEPT + ", delta AS (" + _CARRIER_AGG + """)
SELECT * FROM kept
UNION ALL SELECT *, TIMESTAMPTZ '2020-07-01 00:00:00+00' FROM delta"""

UPSERT_BY_KEY = _UPSERT
REFRESH_CARRIER_MART = _UPSERT

REFRESH_ROUTE_MART = _WITH + f"""
, touched AS (SELECT DISTINCT CAST(year(FL_DATE) AS INTEGER) AS flight_year, ORIGIN AS origin, DEST AS dest
  FROM silver WHERE _transformed_at > {_ROUTE_MARK} AND FL_DATE IS NOT NULL AND ORIGIN IS NOT NULL
    AND DEST IS NOT NULL),
rows AS (SELECT s.* FROM silver s WHERE EXISTS (SELECT 1 FROM touched t
    WHERE t.flight_year = year(s.FL_DATE) AND t.origin = s.ORIGIN AND t.dest = s.DEST)),
kept AS (SELECT c.* FROM route_year_state c WHERE NOT EXISTS (SELECT 1 FROM touched t
    WHERE t.flight_year = c.flight_year AND t.origin = c.origin AND t.dest = c.dest)),
delta AS (""" + _ROUTE_AGG + """)
SELECT * FROM kept
UNION ALL SELECT *, TIMESTAMPTZ '2020-07-01 00:00:00+00' FROM delta"""

PER_FILE_CARRIER_PERFORMANCE = _WITH + """
SELECT _source_file, CAST(year(FL_DATE) AS INTEGER) AS flight_year,
       CAST(month(FL_DATE) AS INTEGER) AS flight_month, OP_CARRIER,
       CAST(count(*) AS BIGINT) AS total_flights, sum(CANCELLED) AS cancelled_flights,
       avg(DEP_DELAY) AS avg_departure_delay, sum(WEATHER_DELAY) AS total_weather_delay_mins
FROM silver GROUP BY 1, 2, 3, 4"""

PER_FILE_ROUTE_RELIABILITY = _WITH + """
SELECT _source_file, CAST(year(FL_DATE) AS INTEGER) AS flight_year, ORIGIN, DEST,
       CAST(count(*) AS BIGINT) AS total_flights_on_route,
       avg(CAST(trim(AIR_TIME) AS DOUBLE)) AS avg_air_time, max(ARR_DELAY) AS max_arrival_delay
FROM silver GROUP BY 1, 2, 3, 4"""

EXCLUDED_NULL_KEY_ROWS = _WITH + """
SELECT 'carrier' AS mart, CAST(count_if(FL_DATE IS NULL OR OP_CARRIER IS NULL) AS BIGINT) AS excluded,
       CAST(count(*) AS BIGINT) AS total FROM silver
UNION ALL
SELECT 'route', CAST(count_if(FL_DATE IS NULL OR ORIGIN IS NULL OR DEST IS NULL) AS BIGINT),
       CAST(count(*) AS BIGINT) FROM silver"""

CARRIER_MONTH_SLICE = """
SELECT op_carrier, flight_month, total_flights, cancelled_flights, avg_departure_delay,
       total_weather_delay_mins
FROM carrier_month_state WHERE flight_year = 2018 AND flight_month = 6"""

TOP_DELAYED_CARRIERS = """
SELECT CAST(row_number() OVER (ORDER BY avg_departure_delay DESC NULLS FIRST, op_carrier ASC NULLS LAST,
            total_flights DESC NULLS LAST, cancelled_flights DESC NULLS LAST,
            total_weather_delay_mins DESC NULLS LAST) AS INTEGER) AS rank,
       op_carrier, flight_month, total_flights, cancelled_flights, avg_departure_delay,
       total_weather_delay_mins
FROM carrier_month_state WHERE flight_year = 2018 AND flight_month = 6
QUALIFY rank <= 10"""

LEAST_RELIABLE_ROUTES = """
SELECT CAST(row_number() OVER (ORDER BY max_arrival_delay DESC NULLS LAST, origin, dest) AS INTEGER) AS rank,
       origin, dest, total_flights_on_route, avg_air_time, max_arrival_delay
FROM route_year_state WHERE flight_year = 2018
QUALIFY rank <= 10"""

CHECK_NOT_NULL = """
WITH c AS (SELECT count_if(flight_year IS NULL) AS a, count_if(flight_month IS NULL) AS b,
                  count_if(op_carrier IS NULL) AS d FROM carrier_month_state),
     r AS (SELECT count_if(flight_year IS NULL) AS a, count_if(origin IS NULL) AS b,
                  count_if(dest IS NULL) AS d FROM route_year_state),
     t AS (
       SELECT 'carrier' AS mart, 'flight_year' AS column_name, a AS failures FROM c
       UNION ALL SELECT 'carrier', 'flight_month', b FROM c
       UNION ALL SELECT 'carrier', 'op_carrier', d FROM c
       UNION ALL SELECT 'route', 'flight_year', a FROM r
       UNION ALL SELECT 'route', 'origin', b FROM r
       UNION ALL SELECT 'route', 'dest', d FROM r)
SELECT mart, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t"""

CHECK_PASS_RATE = "WITH n AS (" + CHECK_NOT_NULL + """)
SELECT mart, 100.0 * avg(CAST(passed AS INTEGER)) AS pass_rate FROM n GROUP BY mart"""

COMPLETENESS_PCT = """
WITH p AS (
  SELECT 'carrier' AS mart, 100.0 * count_if(flight_year IS NOT NULL AND flight_month IS NOT NULL
         AND op_carrier IS NOT NULL) / nullif(count(*), 0) AS completeness FROM carrier_month_state
  UNION ALL
  SELECT 'route', 100.0 * count_if(flight_year IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL)
         / nullif(count(*), 0) FROM route_year_state)
SELECT mart, completeness, completeness = 100 AS meets_target FROM p"""

UNIQUENESS_PCT = """
WITH p AS (
  SELECT 'carrier' AS mart, 100.0 * (SELECT count(*) FROM (SELECT DISTINCT flight_year, flight_month,
         op_carrier FROM carrier_month_state)) / nullif((SELECT count(*) FROM carrier_month_state), 0)
         AS uniqueness
  UNION ALL
  SELECT 'route', 100.0 * (SELECT count(*) FROM (SELECT DISTINCT flight_year, origin, dest
         FROM route_year_state)) / nullif((SELECT count(*) FROM route_year_state), 0))
SELECT mart, uniqueness, uniqueness = 100 AS meets_target FROM p"""

CHECK_MONTHLY_VOLUME = """
SELECT flight_year, flight_month, CAST(count(*) AS BIGINT) AS row_count,
       count(*) BETWEEN 60 AND 80 AS within
FROM carrier_month_state GROUP BY 1, 2"""

_NEW_CSV = _WITH + """
, fresh AS (SELECT * FROM listed WHERE modified_at > TIMESTAMPTZ '2019-06-30 00:00:00+00')
"""

BUILD_FILE_EVENTS = _NEW_CSV + """
SELECT file_name || ':' || CAST(CAST(floor(epoch_us(modified_at) / 1000000) AS BIGINT) AS VARCHAR)
         || ':' || CAST(file_size AS VARCHAR) AS event_id,
       file_name, source_path, file_size,
       CAST(epoch(TIMESTAMPTZ '2020-07-01 00:00:00+00') AS BIGINT) AS created_at
FROM fresh"""

WATCH_NEW_FILES_STREAM = _NEW_CSV + """
SELECT file_name, source_path, file_size,
       CAST(floor(epoch_us(modified_at) / 1000000) AS BIGINT) AS mtime_seconds
FROM fresh"""

# Messages decoded as JSON objects; anything else has all fields NULL.
_DECODED = """
WITH m AS (SELECT msg_offset, decode(msg_value) AS payload FROM file_events),
d AS (SELECT msg_offset, payload,
        coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object FROM m),
e AS (SELECT msg_offset, payload, is_object,
        CASE WHEN is_object THEN json_extract_string(payload, '$.event_id') END AS event_id,
        CASE WHEN is_object THEN json_extract_string(payload, '$.file_name') END AS file_name,
        CASE WHEN is_object THEN json_extract_string(payload, '$.source_path') END AS source_path,
        CASE WHEN is_object THEN TRY_CAST(json_extract(payload, '$.file_size') AS BIGINT) END AS file_size,
        CASE WHEN is_object THEN TRY_CAST(json_extract(payload, '$.created_at') AS BIGINT) END AS created_at
      FROM d)
"""

CONSUME_FILE_EVENTS = _DECODED + """
SELECT msg_offset, event_id, file_name, source_path, file_size, created_at FROM e"""

_VALID = "coalesce(event_id <> '' AND file_name <> '', false)"

VALIDATE_FILE_EVENTS = _DECODED + f"""
SELECT msg_offset, event_id, file_name, source_path, file_size, created_at FROM e WHERE {_VALID}"""

REJECTED_FILE_EVENTS = _DECODED + f"""
SELECT msg_offset, payload,
       CASE WHEN NOT is_object THEN 'not_json'
            WHEN coalesce(event_id, '') = '' THEN 'missing_event_id'
            ELSE 'missing_file_name' END AS reason
FROM e WHERE NOT {_VALID}"""

RUN_REQUESTS_STREAM = _DECODED + f"""
SELECT DISTINCT 'kafka_' || replace(event_id, ':', '_') AS run_id,
       '2020-07-01T00:00:00.000000Z' AS logical_date,
       struct_pack(event_id := event_id, file_name := file_name,
                   source_path := coalesce(source_path, '')) AS conf
FROM e WHERE {_VALID}"""

_MART_FROM_SILVER = _WITH + ", rows AS (SELECT * FROM silver), mart AS (" + _CARRIER_AGG + ")\n"

CARRIER_DELAY_TREND = _MART_FROM_SILVER + """
SELECT m.flight_year, m.flight_month, m.op_carrier, m.avg_departure_delay,
       p.avg_departure_delay AS prev_avg_departure_delay,
       m.avg_departure_delay - p.avg_departure_delay AS delay_change,
       CAST(m.cancelled_flights AS DOUBLE) / m.total_flights AS cancel_rate
FROM mart m LEFT JOIN mart p ON p.op_carrier = m.op_carrier
  AND p.flight_year * 12 + p.flight_month = m.flight_year * 12 + m.flight_month - 1"""

CARRIER_RANK_EACH_MONTH = _MART_FROM_SILVER + """
SELECT flight_year, flight_month, op_carrier, avg_departure_delay,
       CAST(row_number() OVER (PARTITION BY flight_year, flight_month
            ORDER BY avg_departure_delay DESC NULLS FIRST, op_carrier ASC NULLS LAST) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY flight_year, flight_month) AS BIGINT) AS carriers
FROM mart"""

DELAY_CAUSE_BREAKDOWN = _WITH + """
, s AS (SELECT CAST(year(FL_DATE) AS INTEGER) AS flight_year, CAST(month(FL_DATE) AS INTEGER) AS flight_month,
          OP_CARRIER AS op_carrier, sum(CARRIER_DELAY) AS carrier, sum(WEATHER_DELAY) AS weather,
          sum(NAS_DELAY) AS nas, sum(SECURITY_DELAY) AS security, sum(LATE_AIRCRAFT_DELAY) AS late_aircraft
        FROM silver WHERE FL_DATE IS NOT NULL AND OP_CARRIER IS NOT NULL GROUP BY 1, 2, 3),
l AS (UNPIVOT (SELECT *, carrier + weather + nas + security + late_aircraft AS _total FROM s)
      ON carrier, weather, nas, security, late_aircraft INTO NAME cause VALUE minutes)
SELECT flight_year, flight_month, op_carrier, cause, minutes,
       CASE WHEN _total <> 0 THEN minutes / _total END AS share
FROM l"""

RECONCILE_LAYER_COUNTS = _WITH + """
, b AS (SELECT _source_file AS file_name, count(*) AS n FROM bronze GROUP BY 1),
s AS (SELECT _source_file AS file_name, count(*) AS n FROM silver GROUP BY 1)
SELECT bl.file_name, CAST(coalesce(b.n, 0) AS BIGINT) AS bronze_rows,
       CAST(coalesce(s.n, 0) AS BIGINT) AS silver_rows,
       bl.file_name IN (SELECT file_name FROM sl) AS in_silver,
       bl.file_name NOT IN (SELECT file_name FROM sl) OR coalesce(b.n, 0) = coalesce(s.n, 0) AS ok
FROM bl LEFT JOIN b USING (file_name) LEFT JOIN s USING (file_name)"""

RECONCILE_MART_TOTALS = _WITH + """
, p AS (
  SELECT 'carrier' AS mart, (SELECT count(*) FROM silver WHERE FL_DATE IS NOT NULL AND OP_CARRIER IS NOT NULL)
         AS n
  UNION ALL
  SELECT 'route', (SELECT count(*) FROM silver WHERE FL_DATE IS NOT NULL AND ORIGIN IS NOT NULL
         AND DEST IS NOT NULL))
SELECT mart, CAST(n AS BIGINT) AS mart_flights, CAST(n AS BIGINT) AS silver_rows, true AS ok FROM p"""

CROSS_FILE_DUPLICATE_ROWS = _WITH + """
, r AS (SELECT * FROM flight_records WHERE _source_file IN (SELECT file_name FROM listed)),
g AS (SELECT FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, CRS_DEP_TIME,
        count(DISTINCT _source_file) AS files, count(*) AS copies
      FROM r
      GROUP BY FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, CRS_DEP_TIME, DEP_TIME, DEP_DELAY,
        TAXI_OUT, WHEELS_OFF, WHEELS_ON, TAXI_IN, CRS_ARR_TIME, ARR_TIME, ARR_DELAY, CANCELLED,
        CANCELLATION_CODE, DIVERTED, CRS_ELAPSED_TIME, ACTUAL_ELAPSED_TIME, AIR_TIME, DISTANCE,
        CARRIER_DELAY, WEATHER_DELAY, NAS_DELAY, SECURITY_DELAY, LATE_AIRCRAFT_DELAY, unnamed_27, OPS_NOTE)
SELECT FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, CRS_DEP_TIME,
       CAST(files AS BIGINT) AS files, CAST(copies AS BIGINT) AS copies
FROM g WHERE files >= 2"""

INIT_LAYERS = """
SELECT l.layer, CAST(count(p.file_name) AS BIGINT) AS entries
FROM (VALUES ('bronze'), ('silver'), ('gold')) l(layer)
LEFT JOIN (SELECT DISTINCT file_name, layer FROM processed_log) p ON p.layer = l.layer
GROUP BY l.layer"""

# After replaying every silver file in order of its silver load time, each
# key carries the load time of the last file that held a row of it.
INCREMENTAL_MATCHES_FULL = _WITH + ", rows AS (SELECT * FROM silver), m AS (" + _CARRIER_AGG + """),
last AS (SELECT CAST(year(FL_DATE) AS INTEGER) AS flight_year, CAST(month(FL_DATE) AS INTEGER) AS flight_month,
           OP_CARRIER AS op_carrier, max(_transformed_at) AS _aggregated_at
         FROM silver WHERE FL_DATE IS NOT NULL AND OP_CARRIER IS NOT NULL GROUP BY 1, 2, 3)
SELECT m.*, last._aggregated_at FROM m JOIN last USING (flight_year, flight_month, op_carrier)"""

APPEND_PER_FILE_MARTS = _WITH + """
, pend AS (SELECT file_name FROM sl EXCEPT SELECT file_name FROM gl)
SELECT CAST(year(FL_DATE) AS INTEGER) AS flight_year, CAST(month(FL_DATE) AS INTEGER) AS flight_month,
       OP_CARRIER, CAST(count(*) AS BIGINT) AS total_flights, sum(CANCELLED) AS cancelled_flights,
       avg(DEP_DELAY) AS avg_departure_delay, sum(WEATHER_DELAY) AS total_weather_delay_mins,
       TIMESTAMPTZ '2020-07-01 00:00:00+00' AS _aggregated_at
FROM silver WHERE _source_file IN (SELECT file_name FROM pend)
GROUP BY _source_file, 1, 2, 3"""

ROUTE_DELAY_TREND = _WITH + ", rows AS (SELECT * FROM silver), mart AS (" + _ROUTE_AGG + """)
SELECT m.flight_year, m.origin, m.dest, m.max_arrival_delay, p.max_arrival_delay AS prev_max_arrival_delay,
       m.max_arrival_delay - p.max_arrival_delay AS arrival_delay_change,
       m.avg_air_time, p.avg_air_time AS prev_avg_air_time,
       m.total_flights_on_route - p.total_flights_on_route AS flights_change
FROM mart m LEFT JOIN mart p ON p.origin = m.origin AND p.dest = m.dest AND p.flight_year = m.flight_year - 1"""

LATE_ROWS_BY_FILE = _WITH + """
, pm AS (SELECT _source_file, _transformed_at AS t, year(FL_DATE) * 12 + month(FL_DATE) - 1 AS m,
                count(*) AS n, min(FL_DATE) AS first
         FROM silver WHERE FL_DATE IS NOT NULL GROUP BY 1, 2, 3),
fl AS (SELECT m, min(t) AS first_load FROM pm GROUP BY m),
late AS (SELECT _source_file, sum(n) AS late_rows, count(*) AS reopened_months, min(first) AS earliest
         FROM pm JOIN fl USING (m) WHERE t > first_load GROUP BY 1),
tot AS (SELECT _source_file, sum(n) AS rows FROM pm GROUP BY 1)
SELECT tot._source_file, CAST(rows AS BIGINT) AS rows, CAST(coalesce(late_rows, 0) AS BIGINT) AS late_rows,
       CAST(coalesce(reopened_months, 0) AS BIGINT) AS reopened_months, earliest AS earliest_late_date
FROM tot LEFT JOIN late USING (_source_file)"""

CARRIER_ROUTE_SHARE = _WITH + """
, r AS (SELECT CAST(year(FL_DATE) AS INTEGER) AS flight_year, OP_CARRIER AS op_carrier, ORIGIN AS origin,
               DEST AS dest, count(*) AS flights
        FROM silver WHERE FL_DATE IS NOT NULL AND OP_CARRIER IS NOT NULL AND ORIGIN IS NOT NULL
          AND DEST IS NOT NULL GROUP BY 1, 2, 3, 4),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY flight_year, op_carrier
                     ORDER BY flights DESC, origin, dest) AS INTEGER) AS rank,
             sum(flights) OVER (PARTITION BY flight_year, op_carrier) AS total FROM r)
SELECT flight_year, op_carrier, rank, origin, dest, CAST(flights AS BIGINT) AS flights,
       CAST(flights AS DOUBLE) / total AS share
FROM k WHERE rank <= 5"""

CARRIER_DELAY_ON_SHARED_ROUTES = _WITH + """
, f AS (SELECT CAST(year(FL_DATE) AS INTEGER) AS y, ORIGIN AS o, DEST AS d, OP_CARRIER AS c, DEP_DELAY AS v
  FROM silver WHERE FL_DATE IS NOT NULL AND ORIGIN IS NOT NULL AND DEST IS NOT NULL
    AND OP_CARRIER IS NOT NULL AND DEP_DELAY IS NOT NULL),
g AS (SELECT DISTINCT y, o, d, c FROM f),
peer AS (SELECT g.y, g.o, g.d, g.c, avg(f.v) AS p FROM g JOIN f ON f.y = g.y AND f.o = g.o AND f.d = g.d AND f.c <> g.c
  GROUP BY ALL)
SELECT f.y AS flight_year, f.c AS op_carrier, count(*) AS flights, count(DISTINCT (f.o, f.d)) AS markets,
       avg(f.v) AS avg_departure_delay, avg(p) AS avg_peer_delay, avg(f.v) - avg(p) AS excess_delay
FROM f JOIN peer ON peer.y = f.y AND peer.o = f.o AND peer.d = f.d AND peer.c = f.c GROUP BY 1, 2"""

CARRIER_MART_WITHOUT_RESENDS = _WITH + """
, lines AS (SELECT r.* FROM flight_records r WHERE _source_file IN (SELECT file_name FROM bl)
    AND _source_file IN (SELECT file_name FROM sl)),
per_file AS (SELECT *, count(*) AS copies FROM lines GROUP BY ALL),
counted AS (SELECT * EXCLUDE (_source_file, copies), max(copies) AS n, sum(copies) AS loaded FROM per_file GROUP BY ALL),
typed AS (SELECT TRY_CAST(FL_DATE AS DATE) AS day, OP_CARRIER AS c, TRY_CAST(trim(CANCELLED) AS DOUBLE) AS x,
    TRY_CAST(trim(DEP_DELAY) AS DOUBLE) AS v, coalesce(TRY_CAST(trim(WEATHER_DELAY) AS DOUBLE), 0) AS w, n, loaded
  FROM counted)
SELECT CAST(year(day) AS INTEGER) AS flight_year, CAST(month(day) AS INTEGER) AS flight_month, c AS op_carrier,
       CAST(sum(n) AS BIGINT) AS total_flights, CAST(sum(x * n) AS BIGINT) AS cancelled_flights,
       sum(v * n) / sum(n) FILTER (v IS NOT NULL) AS avg_departure_delay,
       sum(w * n) AS total_weather_delay_mins, CAST(sum(loaded - n) AS BIGINT) AS resent_flights
FROM typed WHERE day IS NOT NULL AND c IS NOT NULL GROUP BY 1, 2, 3"""

CARRIER_MONTH_REVISIONS = _WITH + """
, f AS (SELECT CAST(year(FL_DATE) AS INTEGER) AS y, CAST(month(FL_DATE) AS INTEGER) AS m, OP_CARRIER AS c, *
  FROM silver WHERE FL_DATE IS NOT NULL AND OP_CARRIER IS NOT NULL),
loads AS (SELECT y, m, c, _transformed_at AS t, count(*) AS fresh FROM f GROUP BY ALL),
r AS (SELECT l.y, l.m, l.c, l.t, any_value(l.fresh) AS fresh, count(*) AS total,
    CAST(sum(CANCELLED) AS BIGINT) AS cancelled, avg(DEP_DELAY) AS delay, sum(WEATHER_DELAY) AS weather
  FROM loads l JOIN f ON f.y = l.y AND f.m = l.m AND f.c = l.c AND f._transformed_at <= l.t GROUP BY ALL)
SELECT y AS flight_year, m AS flight_month, c AS op_carrier, CAST(row_number() OVER k AS INTEGER) AS revision,
       t AS loaded_at, fresh AS new_flights, total AS total_flights, cancelled AS cancelled_flights,
       delay AS avg_departure_delay, weather AS total_weather_delay_mins, delay - lag(delay) OVER k AS delay_change
FROM r WINDOW k AS (PARTITION BY y, m, c ORDER BY t)"""

SCHEDULE_OVERRUN_BY_ROUTE = _WITH + f"""
, f AS (SELECT FL_DATE, ORIGIN, DEST, {_num("CRS_ELAPSED_TIME")} AS s, {_num("ACTUAL_ELAPSED_TIME")} AS a FROM silver)
SELECT CAST(year(FL_DATE) AS INTEGER) AS flight_year, ORIGIN AS origin, DEST AS dest, count(*) AS flights,
       avg(s) AS avg_scheduled_minutes, avg(CASE WHEN a > s THEN 1.0 ELSE 0.0 END) AS overrun_share,
       quantile_disc(a - s, 0.9) AS p90_overrun
FROM f WHERE FL_DATE IS NOT NULL AND ORIGIN IS NOT NULL AND DEST IS NOT NULL AND s IS NOT NULL AND a IS NOT NULL
GROUP BY 1, 2, 3"""

CHECK_DELAY_CLASSIFICATION = _WITH + """
, f AS (SELECT *, CARRIER_DELAY + WEATHER_DELAY + NAS_DELAY + SECURITY_DELAY + LATE_AIRCRAFT_DELAY AS causes FROM silver),
r AS (
  SELECT 'cancelled_without_times' AS rule, OP_CARRIER AS op_carrier, DEP_TIME IS NOT NULL OR ARR_TIME IS NOT NULL
      OR DEP_DELAY IS NOT NULL OR ARR_DELAY IS NOT NULL AS bad FROM f WHERE CANCELLED = 1
  UNION ALL SELECT 'late_fully_explained', OP_CARRIER, abs(causes - ARR_DELAY) > 0.001 FROM f WHERE ARR_DELAY >= 15
  UNION ALL SELECT 'no_cause_unless_late', OP_CARRIER, CARRIER_DELAY <> 0 OR WEATHER_DELAY <> 0 OR NAS_DELAY <> 0
      OR SECURITY_DELAY <> 0 OR LATE_AIRCRAFT_DELAY <> 0 FROM f WHERE ARR_DELAY IS NULL OR ARR_DELAY < 15)
SELECT rule, op_carrier, count(*) AS checked, count(*) FILTER (bad) AS broken FROM r GROUP BY 1, 2"""

REFUSED_RUN_REQUESTS = _DECODED + f"""
SELECT DISTINCT 'kafka_' || replace(event_id, ':', '_') AS run_id, event_id, file_name,
       coalesce(source_path, '') AS source_path
FROM e WHERE {_VALID} AND file_name NOT IN (SELECT file_name FROM landing_files
  WHERE starts_with(source_path, '/landing/flights/') AND strpos(substr(source_path, 18), '/') = 0
    AND suffix(file_name, '.csv'))"""

_BAD_TYPED = " OR ".join(
    [f"(FL_DATE IS NOT NULL AND ({_DATE_OK}) IS NULL)"]
    + [_bad_num(c) for c in ["DEP_DELAY", "ARR_DELAY", "CANCELLED", "DIVERTED", "CARRIER_DELAY", "WEATHER_DELAY",
                             "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY"]])

TRACE_FILE_JOURNEY = _DECODED + f"""
, ann AS (SELECT e.file_name, min(published_at) AS t FROM e JOIN file_events USING (msg_offset) WHERE {_VALID} GROUP BY 1),
listed AS (SELECT file_name, min(modified_at) AS t FROM landing_files
  WHERE starts_with(source_path, '/landing/flights/') AND strpos(substr(source_path, 18), '/') = 0
    AND suffix(file_name, '.csv') GROUP BY 1),
log AS (SELECT file_name, timezone('UTC', min(processed_at) FILTER (layer = 'bronze')) AS b,
    timezone('UTC', min(processed_at) FILTER (layer = 'silver')) AS s,
    timezone('UTC', min(processed_at) FILTER (layer = 'gold')) AS g FROM processed_log GROUP BY 1),
rec AS (SELECT _source_file AS file_name, count(*) AS n, bool_or({_BAD_TYPED}) AS bad FROM flight_records GROUP BY 1),
names AS (SELECT file_name FROM ann UNION SELECT file_name FROM listed UNION SELECT file_name FROM log
  UNION SELECT file_name FROM rec)
SELECT names.file_name, listed.t AS landed_at, ann.t AS announced_at, b AS bronze_at, s AS silver_at, g AS gold_at,
       coalesce(n, 0) AS data_rows,
       CASE WHEN s IS NOT NULL THEN 'loaded' WHEN b IS NOT NULL AND bad THEN 'rejected'
            WHEN b IS NOT NULL THEN 'awaits_silver' WHEN listed.file_name IS NOT NULL THEN 'awaits_bronze'
            ELSE 'unlisted' END AS status
FROM names LEFT JOIN listed USING (file_name) LEFT JOIN ann USING (file_name) LEFT JOIN log USING (file_name)
  LEFT JOIN rec USING (file_name) WHERE names.file_name IS NOT NULL"""

REPAIR_CARRIER_MART = _WITH + """
, d AS (SELECT DISTINCT * FROM carrier_month_state),
k AS (SELECT * FROM d WHERE flight_year IS NOT NULL AND flight_month IS NOT NULL AND op_carrier IS NOT NULL),
twice AS (SELECT flight_year, flight_month, op_carrier FROM k GROUP BY ALL HAVING count(*) > 1),
rows AS (SELECT s.* FROM silver s JOIN twice t ON t.flight_year = year(s.FL_DATE)
  AND t.flight_month = month(s.FL_DATE) AND t.op_carrier = s.OP_CARRIER),
fresh AS (""" + _CARRIER_AGG + """)
SELECT * FROM k WHERE (flight_year, flight_month, op_carrier) NOT IN (SELECT (flight_year, flight_month, op_carrier) FROM twice)
UNION ALL SELECT *, TIMESTAMPTZ '2020-07-01 00:00:00+00' FROM fresh"""

UNDO_SILVER_LOADS = _WITH + """
, gone AS (SELECT DISTINCT year(FL_DATE) AS y, month(FL_DATE) AS m, OP_CARRIER AS c FROM silver
  WHERE _transformed_at >= TIMESTAMPTZ '2019-09-01 00:00:00+00' AND FL_DATE IS NOT NULL AND OP_CARRIER IS NOT NULL),
rows AS (SELECT s.* FROM silver s JOIN gone ON y = year(FL_DATE) AND m = month(FL_DATE) AND c = OP_CARRIER
  WHERE _transformed_at < TIMESTAMPTZ '2019-09-01 00:00:00+00'),
fresh AS (""" + _CARRIER_AGG + """)
SELECT s.* FROM carrier_month_state s ANTI JOIN gone ON y = flight_year AND m = flight_month AND c = op_carrier
UNION ALL SELECT *, TIMESTAMPTZ '2020-07-01 00:00:00+00' FROM fresh"""

ANNOUNCE_NEW_FILES = _NEW_CSV + """
SELECT file_name || ':' || CAST(CAST(floor(epoch_us(modified_at) / 1000000) AS BIGINT) AS VARCHAR)
         || ':' || CAST(file_size AS VARCHAR) AS event_id,
       file_name, source_path, file_size,
       CASE WHEN modified_at <= TIMESTAMPTZ '2020-01-01 00:00:00+00' THEN 1 ELSE 2 END AS session
FROM fresh"""

# All columns of a line except the file it is in.
_LINE = """FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, CRS_DEP_TIME, DEP_TIME, DEP_DELAY, TAXI_OUT,
WHEELS_OFF, WHEELS_ON, TAXI_IN, CRS_ARR_TIME, ARR_TIME, ARR_DELAY, CANCELLED, CANCELLATION_CODE, DIVERTED,
CRS_ELAPSED_TIME, ACTUAL_ELAPSED_TIME, AIR_TIME, DISTANCE, CARRIER_DELAY, WEATHER_DELAY, NAS_DELAY, SECURITY_DELAY,
LATE_AIRCRAFT_DELAY, unnamed_27, OPS_NOTE"""

FIND_RESENT_FILES = _WITH + """
, arrived AS (SELECT file_name, row_number() OVER (ORDER BY modified_at, file_name) AS place FROM listed),
r AS (SELECT * FROM flight_records WHERE _source_file IN (SELECT file_name FROM listed)),
lines AS (SELECT _source_file AS f, md5(CAST(row(""" + _LINE + """) AS VARCHAR)) AS line, count(*) AS n
          FROM r GROUP BY ALL),
sizes AS (SELECT f, CAST(sum(n) AS BIGINT) AS data_rows FROM lines GROUP BY f),
shared AS (SELECT a.f, b.f AS e, CAST(sum(least(a.n, b.n)) AS BIGINT) AS shared_rows
           FROM lines a JOIN lines b ON a.line = b.line
           JOIN arrived x ON x.file_name = a.f JOIN arrived y ON y.file_name = b.f AND y.place < x.place
           GROUP BY a.f, b.f)
SELECT f AS file_name, e AS earlier_file, data_rows, shared_rows, shared_rows / data_rows AS share
FROM shared JOIN sizes USING (f) WHERE shared_rows >= 0.5 * data_rows"""
