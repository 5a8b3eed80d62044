"""Strict typing of raw flight text.

Every function returns a Column built from Spark built-ins, so typing stays
inside whole-stage codegen. ``on_error="fail"`` raises from inside the task
with the offending file's name; ``on_error="null"`` turns malformed text into
NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ontime.schemas import SOURCE_FILE

# A decimal number, optionally signed, with surrounding white space allowed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
# Exactly four-digit year, two-digit month and two-digit day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

ON_ERROR = ("fail", "null")


def _check_mode(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")


def is_malformed_number(text: Column) -> Column:
    """True for non-NULL text that is not a decimal number."""
    return text.isNotNull() & ~text.rlike(DECIMAL_PATTERN)


def is_malformed_date(text: Column) -> Column:
    """True for non-NULL text that is not a real yyyy-MM-dd date."""
    return text.isNotNull() & (
        ~text.rlike(DATE_PATTERN) | F.try_to_date(text, "yyyy-MM-dd").isNull()
    )


def _failure(column_name: str, file_col: str, guard: Column | None = None) -> Column:
    err = F.raise_error(F.concat(
        F.lit(f"malformed {column_name} value in file "),
        F.coalesce(F.col(file_col), F.lit("<unknown>")),
    ))
    return err if guard is None else F.when(guard, err)


def parse_double(column_name: str, on_error: str = "fail",
                 file_col: str = SOURCE_FILE, source: Column | None = None,
                 guard: Column | None = None) -> Column:
    """Text to double; NULL stays NULL, malformed text fails or becomes NULL.

    With ``guard``, malformed text fails only on rows where it holds (and is
    NULL elsewhere). A guard that reads a column from the other side of a
    join keeps the optimizer from moving the check below that join.
    """
    _check_mode(on_error)
    text = F.col(column_name) if source is None else source
    value = text.try_cast("double")
    good = text.rlike(DECIMAL_PATTERN)
    if on_error == "null":
        return F.when(good, value)
    return (F.when(text.isNull(), F.lit(None).cast("double"))
            .when(good, value)
            .otherwise(_failure(column_name, file_col, guard)))


def parse_date(column_name: str = "FL_DATE", on_error: str = "fail",
               file_col: str = SOURCE_FILE, guard: Column | None = None) -> Column:
    """Strict yyyy-MM-dd text to date; ``guard`` as in ``parse_double``."""
    _check_mode(on_error)
    text = F.col(column_name)
    value = F.try_to_date(text, "yyyy-MM-dd")
    good = text.rlike(DATE_PATTERN) & value.isNotNull()
    if on_error == "null":
        return F.when(good, value)
    return (F.when(text.isNull(), F.lit(None).cast("date"))
            .when(good, value)
            .otherwise(_failure(column_name, file_col, guard)))


def base_name(path: Column) -> Column:
    """The last path segment of a path or URI."""
    return F.substring_index(path, "/", -1)


def utc_ts(ts: _dt.datetime | str) -> Column:
    """A timestamp literal; naive datetimes and strings are read as UTC."""
    if isinstance(ts, str):
        return F.to_timestamp(F.lit(ts))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return F.lit(ts.astimezone(_dt.timezone.utc).isoformat()).cast("timestamp")


def ntz_ts(ts: _dt.datetime) -> Column:
    """A zone-less timestamp literal holding the UTC wall time of ``ts``."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def ntz_as_utc(col: Column) -> Column:
    """A zone-less timestamp column read as a UTC wall time, whatever the
    session time zone."""
    return F.from_utc_timestamp(col.cast("timestamp"), F.current_timezone())
