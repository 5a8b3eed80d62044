"""Raw-to-silver cleaning: drop junk, type, zero-fill, stamp, sample.

All functions are ``DataFrame -> DataFrame`` projections or filters. None
shuffles except ``sample_rows_per_file``, which ranks rows within a file.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions.typing import (
    is_malformed_date,
    is_malformed_number,
    parse_date,
    parse_double,
    utc_ts,
)
from ontime.operators.fingerprints import line_hashes
from ontime.schemas import (
    CAUSE_COLUMNS,
    DATE_COLUMN,
    JUNK_COLUMN,
    MEASURE_COLUMNS,
    NUMERIC_TEXT_COLUMNS,
    SOURCE_FILE,
    TRANSFORMED_AT,
)


def drop_junk_columns(df: DataFrame, names: Iterable[str] = (JUNK_COLUMN,)) -> DataFrame:
    """Drop the empty trailing export column if present; all else passes."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present) if present else df


def parse_flight_date(df: DataFrame, on_error: str = "fail",
                      column: str = DATE_COLUMN, guard: Column | None = None) -> DataFrame:
    """Replace FL_DATE text with a strictly parsed yyyy-MM-dd date."""
    return df.withColumn(column, parse_date(column, on_error, guard=guard))


def cast_measures(df: DataFrame, on_error: str = "fail",
                  columns: Iterable[str] = MEASURE_COLUMNS,
                  guard: Column | None = None) -> DataFrame:
    """Cast delays and flags to double; NULL stays NULL."""
    return df.withColumns({c: parse_double(c, on_error, guard=guard) for c in columns})


def fill_delay_causes(df: DataFrame, on_error: str = "fail",
                      columns: Iterable[str] = CAUSE_COLUMNS,
                      guard: Column | None = None) -> DataFrame:
    """Cast the five delay causes to double, reading NULL as 0.0."""
    return df.withColumns({
        c: F.coalesce(parse_double(c, on_error, guard=guard), F.lit(0.0)) for c in columns
    })


def stamp_audit(df: DataFrame, name: str, run_ts: _dt.datetime) -> DataFrame:
    """Add one run timestamp column; earlier stamps are kept."""
    return df.withColumn(name, utc_ts(run_ts))


def to_silver(bronze: DataFrame, run_ts: _dt.datetime | None = None,
              on_error: str = "fail", guard: Column | None = None) -> DataFrame:
    """Type bronze rows as silver: one output row per input row.

    With ``run_ts`` the rows are stamped ``_transformed_at``; without it the
    caller provides the column. ``guard`` limits failures to rows where it
    holds (see ``parse_double``).
    """
    df = drop_junk_columns(bronze)
    df = parse_flight_date(df, on_error, guard=guard)
    df = cast_measures(df, on_error, guard=guard)
    df = fill_delay_causes(df, on_error, guard=guard)
    if run_ts is not None:
        df = stamp_audit(df, TRANSFORMED_AT, run_ts)
    return df


def filter_source_files(df: DataFrame, files: DataFrame,
                        file_col: str = "file_name") -> DataFrame:
    """Keep rows whose ``_source_file`` is one of ``files`` (exact match)."""
    names = files.select(F.col(file_col).alias(SOURCE_FILE)).distinct()
    return df.join(names, SOURCE_FILE, "left_semi")


def sample_rows_per_file(df: DataFrame, n: int = 500) -> DataFrame:
    """At most ``n`` rows of each file; ``n = 0`` keeps every row.

    The choice is deterministic: rows are ranked by a 128-bit hash of their
    content, so a rerun picks the same rows. No data column is sorted on.

    Rows are ranked within (file, input partition) first, which spreads a
    large file over many tasks, then per file over the survivors.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    if n == 0:
        return df
    order = ["_line1", "_line2"]
    whole = Window.partitionBy(SOURCE_FILE).orderBy(*order)
    local = Window.partitionBy(SOURCE_FILE, "_part").orderBy(*order)
    ranked = (df.select("*", *line_hashes(df)).withColumn("_part", F.spark_partition_id())
              .withColumn("_rank", F.row_number().over(local)).where(F.col("_rank") <= n))
    return (ranked.withColumn("_rank", F.row_number().over(whole))
            .where(F.col("_rank") <= n)
            .drop("_part", "_rank", *order))


# Columns silver typing checks, with the kind of check each needs.
TYPED_COLUMNS = [(DATE_COLUMN, "date")] + [
    (c, "number") for c in MEASURE_COLUMNS + NUMERIC_TEXT_COLUMNS + CAUSE_COLUMNS
]


def malformed_values_by_file(raw: DataFrame) -> DataFrame:
    """Per file and typed column: count of values silver typing would reject.

    Only malformed cells are exploded, so clean rows add no shuffle volume.
    """
    cells = []
    for name, kind in TYPED_COLUMNS:
        if name not in raw.columns:
            continue
        text = F.col(name)
        bad = is_malformed_date(text) if kind == "date" else is_malformed_number(text)
        cells.append(F.struct(F.lit(name).alias("column_name"), text.alias("value"),
                              bad.alias("bad")))
    exploded = (raw.select(SOURCE_FILE, F.filter(F.array(*cells), lambda x: x["bad"]).alias("cells"))
                .where(F.size("cells") > 0)
                .select(SOURCE_FILE, F.explode("cells").alias("cell")))
    return (exploded.groupBy(SOURCE_FILE, F.col("cell.column_name").alias("column_name"))
            .agg(F.count(F.lit(1)).alias("bad_values"),
                 F.min("cell.value").alias("example")))


def files_with_malformed_values(raw: DataFrame) -> DataFrame:
    """Distinct files holding any value that silver typing would reject."""
    bad = None
    for name, kind in TYPED_COLUMNS:
        if name not in raw.columns or name in NUMERIC_TEXT_COLUMNS:
            continue
        text = F.col(name)
        cond = is_malformed_date(text) if kind == "date" else is_malformed_number(text)
        bad = cond if bad is None else (bad | cond)
    if bad is None:
        return raw.select(SOURCE_FILE).limit(0)
    return raw.where(bad).select(SOURCE_FILE).distinct()
