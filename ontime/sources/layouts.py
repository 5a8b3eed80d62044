"""Header layouts of landed files: how each file's columns drift from the
standard flight header. Computed with array functions on the listing's
header text, so no file is opened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.schemas import JUNK_HEADER, STANDARD_COLUMNS


def header_layouts(files: DataFrame) -> DataFrame:
    """One row per distinct header text among ``files`` (non-NULL headers):
    file count, whether it has the junk column, extra columns in header
    order, missing standard columns in standard order, and whether the
    standard columns present are out of standard order."""
    std = F.array(*[F.lit(c) for c in STANDARD_COLUMNS])
    counted = (files.where(F.col("header").isNotNull())
               .groupBy("header").agg(F.count(F.lit(1)).alias("files")))
    fields = F.split(F.col("header"), ",")
    return counted.select(
        "header",
        "files",
        F.array_contains(fields, F.lit(JUNK_HEADER)).alias("has_junk"),
        F.filter(fields, lambda x: ~F.array_contains(std, x) & (x != F.lit(JUNK_HEADER)))
        .alias("extra_columns"),
        F.filter(std, lambda x: ~F.array_contains(fields, x)).alias("missing_columns"),
        (F.filter(fields, lambda x: F.array_contains(std, x))
         != F.filter(std, lambda x: F.array_contains(fields, x))).alias("reordered"),
    )
