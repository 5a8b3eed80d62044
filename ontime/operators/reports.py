"""Reports over the marts and silver: rankings, trends, cause breakdowns,
percentiles, and duplicate lines across files.

Rankings sort a mart (a few rows per carrier-month or route-year), never
flight rows. Reports over flight rows use partial aggregation only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions.typing import parse_date, parse_double
from ontime.llm.storage import stored
from ontime.operators.clean import files_with_malformed_values
from ontime.operators.marts import CARRIER_MART
from ontime.schemas import CARRIER_KEYS, CAUSE_COLUMNS, CAUSE_NAMES, SOURCE_FILE, TRANSFORMED_AT

SLICE_COLUMNS = ["op_carrier", "flight_month", "total_flights", "cancelled_flights",
                 "avg_departure_delay", "total_weather_delay_mins"]


def carrier_month_slice(mart: DataFrame, year: int, month: int) -> DataFrame:
    """One month of the carrier mart with the six report columns."""
    return (mart.where((F.col("flight_year") == year) & (F.col("flight_month") == month))
            .select(*SLICE_COLUMNS))


def top_delayed_carriers(mart: DataFrame, year: int = 2018, month: int = 6, k: int = 10,
                         nulls_first: bool = True) -> DataFrame:
    """The month's carriers by average departure delay, most delayed first.

    A carrier with no recorded departure delay (all flights cancelled) sorts
    first unless ``nulls_first`` is False; ties go to the lower carrier code,
    a NULL carrier last. Planned as a top-k (``TakeOrderedAndProject``).
    """
    delay = F.col("avg_departure_delay")
    # After the carrier, the remaining columns only order repeated keys, so
    # ranks are reproducible.
    order = [delay.desc_nulls_first() if nulls_first else delay.desc_nulls_last(),
             F.col("op_carrier").asc_nulls_last(),
             F.col("total_flights").desc_nulls_last(), F.col("cancelled_flights").desc_nulls_last(),
             F.col("total_weather_delay_mins").desc_nulls_last()]
    top = carrier_month_slice(mart, year, month).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *SLICE_COLUMNS)


def least_reliable_routes(mart: DataFrame, year: int = 2018, k: int = 10) -> DataFrame:
    """A year's directed routes by worst arrival delay (NULL last), top k."""
    order = [F.col("max_arrival_delay").desc_nulls_last(), F.col("origin").asc(), F.col("dest").asc()]
    top = mart.where(F.col("flight_year") == year).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "origin", "dest", "total_flights_on_route", "avg_air_time", "max_arrival_delay")


def carrier_rank_each_month(mart: DataFrame) -> DataFrame:
    """Every carrier's rank within its month by average departure delay
    (most delayed first, NULL first, ties by carrier), and the month's
    carrier count. Windows run per month over mart rows only."""
    month = Window.partitionBy("flight_year", "flight_month")
    ordered = month.orderBy(F.col("avg_departure_delay").desc_nulls_first(),
                            F.col("op_carrier").asc_nulls_last())
    return mart.select(
        "flight_year", "flight_month", "op_carrier", "avg_departure_delay",
        F.row_number().over(ordered).alias("rank"),
        F.count(F.lit(1)).over(month).alias("carriers"))


def carrier_delay_trend(mart: DataFrame) -> DataFrame:
    """Each carrier-month against the carrier's immediately preceding
    calendar month: previous average delay, its change, and cancel rate."""
    idx = F.col("flight_year") * 12 + F.col("flight_month") - 1
    prev = (Window.partitionBy("op_carrier").orderBy(idx).rangeBetween(-1, -1))
    with_prev = mart.withColumn("prev_avg_departure_delay",
                                F.first("avg_departure_delay").over(prev))
    return with_prev.select(
        "flight_year", "flight_month", "op_carrier", "avg_departure_delay",
        "prev_avg_departure_delay",
        (F.col("avg_departure_delay") - F.col("prev_avg_departure_delay")).alias("delay_change"),
        F.try_divide(F.col("cancelled_flights").cast("double"), F.col("total_flights")).alias("cancel_rate"))


def route_delay_trend(mart: DataFrame) -> DataFrame:
    """Each directed route-year against the same route's previous calendar
    year: worst arrival delay, mean air time and flight count, with changes.
    Windows run per route over route-year rows only."""
    prev = Window.partitionBy("origin", "dest").orderBy("flight_year").rangeBetween(-1, -1)
    out = mart.select(
        "flight_year", "origin", "dest", "max_arrival_delay", "avg_air_time", "total_flights_on_route",
        F.first("max_arrival_delay").over(prev).alias("prev_max_arrival_delay"),
        F.first("avg_air_time").over(prev).alias("prev_avg_air_time"),
        F.first("total_flights_on_route").over(prev).alias("prev_total_flights_on_route"))
    return out.select(
        "flight_year", "origin", "dest", "max_arrival_delay", "prev_max_arrival_delay",
        (F.col("max_arrival_delay") - F.col("prev_max_arrival_delay")).alias("arrival_delay_change"),
        "avg_air_time", "prev_avg_air_time",
        (F.col("total_flights_on_route") - F.col("prev_total_flights_on_route")).alias("flights_change"))


def late_rows_by_file(silver: DataFrame) -> DataFrame:
    """Per silver file: its dated rows, and the rows, months and earliest
    date that fall in a month some earlier-loaded file already held. Those
    are the late rows that reopen old months in an incremental refresh.

    Files are ordered by their silver load time. Everything is partial
    aggregation (per file and month, then per month, then per file) and a
    join of aggregated rows, so no file's or month's rows meet in one task.
    """
    dated = silver.where(F.col("FL_DATE").isNotNull()).select(
        SOURCE_FILE, TRANSFORMED_AT, (F.year("FL_DATE") * 12 + F.month("FL_DATE") - 1).alias("_m"),
        "FL_DATE")
    per_month = dated.groupBy(SOURCE_FILE, TRANSFORMED_AT, "_m").agg(
        F.count(F.lit(1)).alias("_n"), F.min("FL_DATE").alias("_first"))
    first_load = per_month.groupBy("_m").agg(F.min(TRANSFORMED_AT).alias("_first_load"))
    reopened = (per_month.join(first_load, "_m")
                .where(F.col(TRANSFORMED_AT) > F.col("_first_load"))
                .groupBy(SOURCE_FILE)
                .agg(F.sum("_n").alias("late_rows"), F.count(F.lit(1)).alias("reopened_months"),
                     F.min("_first").alias("earliest_late_date")))
    totals = per_month.groupBy(SOURCE_FILE).agg(F.sum("_n").alias("rows"))
    return (totals.join(reopened, SOURCE_FILE, "left")
            .select(SOURCE_FILE, F.col("rows").cast("bigint"),
                    F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
                    F.coalesce("reopened_months", F.lit(0)).cast("bigint").alias("reopened_months"),
                    "earliest_late_date"))


def carrier_route_share(silver: DataFrame, k: int = 5) -> DataFrame:
    """Each carrier's k busiest directed routes per year and their share of
    the carrier's flights that year (rows missing a date, carrier or airport
    left out). Counts are partial aggregations; the per carrier-year ranking
    runs over route counts, and its ``rank <= k`` filter becomes a partial
    limit before the shuffle."""
    rows = silver.where(F.col("FL_DATE").isNotNull() & F.col("OP_CARRIER").isNotNull()
                        & F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull())
    routes = (rows.select(F.year("FL_DATE").alias("flight_year"), F.col("OP_CARRIER").alias("op_carrier"),
                          F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest"))
              .groupBy("flight_year", "op_carrier", "origin", "dest")
              .agg(F.count(F.lit(1)).alias("flights")))
    carrier_year = Window.partitionBy("flight_year", "op_carrier")
    ranked = routes.withColumn("rank", F.row_number().over(
        carrier_year.orderBy(F.col("flights").desc(), "origin", "dest")))
    totals = routes.groupBy("flight_year", "op_carrier").agg(F.sum("flights").alias("_total"))
    return (ranked.where(F.col("rank") <= k).join(totals, ["flight_year", "op_carrier"])
            .select("flight_year", "op_carrier", "rank", "origin", "dest", "flights",
                    (F.col("flights") / F.col("_total")).alias("share")))


def delay_cause_breakdown(silver: DataFrame) -> DataFrame:
    """Delay minutes per cause for each carrier-month, with each cause's
    share of the month's total (NULL when that total is zero)."""
    rows = silver.where(CARRIER_MART.not_null_keys())
    sums = (rows.select(*CARRIER_MART.key_columns(), *CAUSE_COLUMNS)
            .groupBy(*CARRIER_MART.keys)
            .agg(*[F.sum(c).alias(n) for c, n in zip(CAUSE_COLUMNS, CAUSE_NAMES)]))
    total = sum((F.col(n) for n in CAUSE_NAMES[1:]), F.col(CAUSE_NAMES[0]))
    long = (sums.withColumn("_total", total)
            .unpivot(CARRIER_MART.keys + ["_total"], CAUSE_NAMES, "cause", "minutes"))
    share = F.when(F.col("_total") != 0, F.col("minutes") / F.col("_total"))
    return long.select(*CARRIER_MART.keys, "cause", "minutes", share.alias("share"))


def delay_percentiles_approx(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of departure delay per
    carrier-month. ``percentile_approx`` is a mergeable sketch: each map
    task summarises its rows, so a hot carrier never lands on one task.
    Its rank error is at most n / ``accuracy``."""
    rows = silver.where(CARRIER_MART.not_null_keys() & F.col("DEP_DELAY").isNotNull())
    return (rows.select(*CARRIER_MART.key_columns(), "DEP_DELAY")
            .groupBy(*CARRIER_MART.keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("DEP_DELAY", [0.5, 0.9], accuracy).alias("_p"))
            .select(*CARRIER_MART.keys, "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90")))


def cross_file_duplicate_rows(records: DataFrame) -> DataFrame:
    """Lines occurring in at least two distinct files, with the file count
    and total copies.

    Candidate lines are found by shuffling only a 96-bit hash of each line
    with its file name (combined map-side), so the full rows of lines that
    occur in one file never cross the network. Candidates are then grouped
    exactly on every column, first per (line, file), then per line, so a
    hash collision can never merge two different lines.

    The candidates' hashes are stored first. Their true size is then known when
    the rows are looked up, and a short list is sent to the rows, not the rows to it.
    """
    line_cols = [c for c in records.columns if c != SOURCE_FILE]
    cols = [F.col(c) for c in line_cols]
    hashed = records.withColumns({"_h1": F.xxhash64(*cols), "_h2": F.hash(*cols)})
    candidates = (hashed.groupBy("_h1", "_h2", SOURCE_FILE).agg(F.count(F.lit(1)).alias("_n"))
                  .groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_files"))
                  .where(F.col("_files") >= 2).select("_h1", "_h2"))
    candidates = stored(candidates, "repeated-lines")
    repeated = hashed.join(candidates, ["_h1", "_h2"], "left_semi").drop("_h1", "_h2")
    per_file = repeated.groupBy(*line_cols, SOURCE_FILE).agg(F.count(F.lit(1)).alias("_n"))
    per_line = (per_file.groupBy(*line_cols)
                .agg(F.count(F.lit(1)).alias("files"), F.sum("_n").alias("copies"))
                .where(F.col("files") >= 2))
    return per_line.select("FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST",
                           "CRS_DEP_TIME", F.col("files").cast("bigint"), F.col("copies").cast("bigint"))


def carrier_delay_on_shared_routes(silver: DataFrame) -> DataFrame:
    """Each carrier's yearly departure delay beside that of its competitors
    on the same directed routes.

    Flight rows are summed once per (year, route, carrier); the competitors'
    mean is the market's total less the carrier's own part. Routes flown by
    one carrier only are left out.
    """
    market = ["flight_year", "ORIGIN", "DEST"]
    own = (silver.where(F.col("OP_CARRIER").isNotNull() & F.col("ORIGIN").isNotNull()
                        & F.col("DEST").isNotNull() & F.col("FL_DATE").isNotNull()
                        & F.col("DEP_DELAY").isNotNull())
           .groupBy(F.year("FL_DATE").alias("flight_year"), "ORIGIN", "DEST", "OP_CARRIER")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("DEP_DELAY").alias("delay")))
    # A market's window holds one row per carrier flying the route.
    whole = Window.partitionBy(*market)
    peers = (own.withColumn("peer_n", F.sum("n").over(whole) - F.col("n"))
             .withColumn("peer_delay", F.sum("delay").over(whole) - F.col("delay"))
             .where(F.col("peer_n") > 0))
    flights = F.sum("n")
    return (peers.groupBy("flight_year", F.col("OP_CARRIER").alias("op_carrier"))
            .agg(flights.alias("flights"), F.count(F.lit(1)).alias("markets"),
                 (F.sum("delay") / flights).alias("avg_departure_delay"),
                 (F.sum(F.col("n") * F.col("peer_delay") / F.col("peer_n")) / flights).alias("avg_peer_delay"))
            .withColumn("excess_delay", F.col("avg_departure_delay") - F.col("avg_peer_delay")))


def carrier_mart_without_resends(lines: DataFrame) -> DataFrame:
    """The monthly carrier figures with lines of re-sent files counted once.

    ``lines`` are raw text rows of files that silver accepted. A line counts
    as often as the one file that holds it most often repeats it; its other
    copies are reported in ``resent_flights``. Lines are compared by a
    SHA-256 of all their fields, so only that digest and the measures are
    shuffled.
    """
    fields = [F.col(c).cast("string") for c in lines.columns if c != SOURCE_FILE]
    typed = lines.select(
        SOURCE_FILE, F.unhex(F.sha2(F.to_json(F.array(*fields)), 256)).alias("line"),
        parse_date("FL_DATE", "null").alias("day"), F.col("OP_CARRIER").alias("op_carrier"),
        *[parse_double(c, "null").alias(c) for c in ("CANCELLED", "DEP_DELAY", "WEATHER_DELAY")])
    values = ["line", "day", "op_carrier", "CANCELLED", "DEP_DELAY", "WEATHER_DELAY"]
    counted = (typed.where(F.col("day").isNotNull() & F.col("op_carrier").isNotNull())
               .groupBy(SOURCE_FILE, *values).agg(F.count(F.lit(1)).alias("copies"))
               .groupBy(*values).agg(F.max("copies").alias("n"), F.sum("copies").alias("loaded")))
    n = F.col("n")
    return (counted.groupBy(F.year("day").alias("flight_year"), F.month("day").alias("flight_month"), "op_carrier")
            .agg(F.sum("n").alias("total_flights"),
                 F.sum(F.col("CANCELLED") * n).cast("bigint").alias("cancelled_flights"),
                 F.try_divide(F.sum(F.col("DEP_DELAY") * n), F.sum(F.when(F.col("DEP_DELAY").isNotNull(), n)))
                 .alias("avg_departure_delay"),
                 F.sum(F.coalesce("WEATHER_DELAY", F.lit(0.0)) * n).alias("total_weather_delay_mins"),
                 F.sum(F.col("loaded") - n).alias("resent_flights")))


def carrier_month_revisions(silver: DataFrame) -> DataFrame:
    """How each carrier-month's figures changed with every load that brought
    rows of it.

    Rows are summed per key and load first; the running totals are then taken
    over a key's loads, never over its flights.
    """
    loads = (silver.where(CARRIER_MART.not_null_keys())
             .select(*CARRIER_MART.key_columns(), F.col(TRANSFORMED_AT).alias("loaded_at"),
                     "CANCELLED", "DEP_DELAY", "WEATHER_DELAY")
             .groupBy(*CARRIER_KEYS, "loaded_at")
             .agg(F.count(F.lit(1)).alias("new_flights"), F.sum("CANCELLED").alias("cancelled"),
                  F.sum("DEP_DELAY").alias("delay"), F.count("DEP_DELAY").alias("delays"),
                  F.sum("WEATHER_DELAY").alias("weather")))
    in_order = Window.partitionBy(*CARRIER_KEYS).orderBy("loaded_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    revised = loads.select(
        *CARRIER_KEYS, F.row_number().over(in_order).alias("revision"), "loaded_at", "new_flights",
        F.sum("new_flights").over(so_far).alias("total_flights"),
        F.sum("cancelled").over(so_far).cast("bigint").alias("cancelled_flights"),
        F.try_divide(F.sum("delay").over(so_far), F.sum("delays").over(so_far)).alias("avg_departure_delay"),
        F.sum("weather").over(so_far).alias("total_weather_delay_mins"))
    return revised.withColumn(
        "delay_change", F.col("avg_departure_delay") - F.lag("avg_departure_delay").over(in_order))


def schedule_overrun_by_route(silver: DataFrame) -> DataFrame:
    """How often each directed route takes longer than scheduled in a year,
    and the minutes that nine flights in ten stay within.

    Rows without both a scheduled and an actual time are left out. The
    percentile is approximate with a rank error below 0.1% of the flights.
    """
    times = silver.where(F.col("FL_DATE").isNotNull() & F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull()).select(
        F.year("FL_DATE").alias("flight_year"), F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest"),
        parse_double("CRS_ELAPSED_TIME", "null").alias("scheduled"),
        parse_double("ACTUAL_ELAPSED_TIME", "null").alias("actual"))
    overrun = F.col("actual") - F.col("scheduled")
    return (times.where(F.col("scheduled").isNotNull() & F.col("actual").isNotNull())
            .groupBy("flight_year", "origin", "dest")
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("scheduled").alias("avg_scheduled_minutes"),
                 F.avg((overrun > 0).cast("double")).alias("overrun_share"),
                 F.percentile_approx(overrun, 0.9, 10000).alias("p90_overrun")))


def trace_file_journey(listed: DataFrame, events: DataFrame, ledgers: DataFrame, raw: DataFrame) -> DataFrame:
    """Every known file from landing to gold, and where it is held up.

    ``listed`` are the landing folder's CSV files, ``events`` valid
    announcements with ``published_at``, ``ledgers`` the entries of all
    layers with their ``layer``, ``raw`` the archived text rows. Each source
    is reduced to one row per file before they are brought together.
    """
    def stamp(layer: str):
        return F.when(F.col("layer") == layer, F.col("processed_at"))

    parts = [
        listed.groupBy("file_name").agg(F.min("modified_at").alias("landed_at"))
        .withColumn("is_listed", F.lit(True)),
        events.groupBy("file_name").agg(F.min("published_at").alias("announced_at")),
        ledgers.groupBy("file_name").agg(*[F.min(stamp(x)).alias(f"{x}_at") for x in ("bronze", "silver", "gold")]),
        raw.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(F.count(F.lit(1)).alias("data_rows")),
        files_with_malformed_values(raw).select(F.col(SOURCE_FILE).alias("file_name"), F.lit(True).alias("is_malformed")),
    ]
    known = parts[0]
    for part in parts[1:]:
        known = known.unionByName(part, allowMissingColumns=True)
    stamps = ["landed_at", "announced_at", "bronze_at", "silver_at", "gold_at"]
    files = known.where(F.col("file_name").isNotNull()).groupBy("file_name").agg(
        *[F.max(c).alias(c) for c in [*stamps, "data_rows", "is_malformed", "is_listed"]])
    status = (F.when(F.col("silver_at").isNotNull(), "loaded")
              .when(F.col("bronze_at").isNotNull() & F.col("is_malformed"), "rejected")
              .when(F.col("bronze_at").isNotNull(), "awaits_silver")
              .when(F.col("is_listed"), "awaits_bronze")
              .otherwise("unlisted"))
    return files.select("file_name", *stamps, F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
                        status.alias("status"))
