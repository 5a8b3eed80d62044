"""Intermediate tables kept in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.session import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a rerun.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``df``, stored, with a number ``_row`` that no two rows share."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), "rows")
