"""Column expressions shared by the operators (all JVM-side built-ins)."""

from ontime.functions.typing import (
    base_name,
    is_malformed_date,
    is_malformed_number,
    ntz_as_utc,
    ntz_ts,
    parse_date,
    parse_double,
    utc_ts,
)

__all__ = [
    "base_name", "is_malformed_date", "is_malformed_number", "ntz_as_utc", "ntz_ts",
    "parse_date", "parse_double", "utc_ts",
]
