"""Layers kept in a relational database instead of Parquet, through Spark's
JDBC source and sink.

Reads can be split over executors by a numeric column; a one-file slice
pushes its filter and optional row cap into the database as a subquery, so
only that file's rows leave it. Appends batch their inserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ontime.schemas import SOURCE_FILE


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               column: str | None = None, lower: int | None = None, upper: int | None = None,
               num_partitions: int | None = None, fetch_size: int = 50_000) -> DataFrame:
    """A whole table; with ``column`` and bounds the scan is split into
    ``num_partitions`` range reads run in parallel."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def read_file_slice(spark: SparkSession, url: str, table: str, file_name: str, limit: int = 0,
                    properties: dict | None = None, fetch_size: int = 50_000) -> DataFrame:
    """One file's rows (``limit`` > 0 caps them), filtered in the database."""
    cap = f" FETCH FIRST {int(limit)} ROWS ONLY" if limit else ""
    query = f"SELECT * FROM {table} WHERE {SOURCE_FILE} = {_quote(file_name)}{cap}"
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(url, f"({query}) slice", properties=props)


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = 20_000, string_columns_as: str | None = None) -> None:
    """Append rows, creating the table on first use. ``string_columns_as``
    declares the database type of text columns on creation (for example
    ``VARCHAR(1024)``)."""
    writer = df.write.mode("append").option("batchsize", batch_size)
    if string_columns_as:
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        writer = writer.option("createTableColumnTypes",
                               ", ".join(f"{c} {string_columns_as}" for c in text_cols))
    writer.jdbc(url, table, properties=dict(properties or {}))
