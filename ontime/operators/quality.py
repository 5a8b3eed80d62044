"""Data-quality checks over the marts and reconciliations across layers.

Each check is a single aggregation pass producing a small report; nothing
is collected except the schema comparison, which needs only metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.operators.marts import CARRIER_MART, ROUTE_MART, aggregate_mart
from ontime.schemas import CARRIER_KEYS, CAUSE_COLUMNS, CONTRACT_COLUMNS, ROUTE_KEYS, SOURCE_FILE

MART_KEYS = {"carrier": CARRIER_KEYS, "route": ROUTE_KEYS}


def _one_mart_not_null(name: str, mart: DataFrame, keys: list[str]) -> DataFrame:
    counts = mart.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in keys])
    return (counts.unpivot([], keys, "column_name", "failures")
            .select(F.lit(name).alias("mart"), "column_name",
                    F.col("failures").cast("bigint").alias("failures"))
            .withColumn("passed", F.col("failures") == 0))


def check_not_null(marts: dict[str, DataFrame], keys: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per (mart, key column): NULL count and whether it is zero."""
    keys = keys or MART_KEYS
    parts = [_one_mart_not_null(name, df, keys[name]) for name, df in marts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_pass_rate(results: DataFrame) -> DataFrame:
    """Per mart: the share of its tests that passed, in percent."""
    return results.groupBy("mart").agg(
        (F.lit(100.0) * F.avg(F.col("passed").cast("int"))).alias("pass_rate"))


def _per_mart(marts: dict[str, DataFrame], fn) -> DataFrame:
    parts = [fn(name, df, MART_KEYS[name]) for name, df in marts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def completeness_pct(marts: dict[str, DataFrame]) -> DataFrame:
    """Per mart: percent of rows whose key columns are all set (NULL if empty)."""
    def one(name, df, keys):
        all_set = F.col(keys[0]).isNotNull()
        for k in keys[1:]:
            all_set = all_set & F.col(k).isNotNull()
        filled = F.count_if(all_set)
        pct = F.try_divide(F.lit(100.0) * filled, F.count(F.lit(1)))
        return df.agg(pct.alias("completeness")).select(
            F.lit(name).alias("mart"), "completeness",
            (F.col("completeness") == 100.0).alias("meets_target"))
    return _per_mart(marts, one)


def uniqueness_pct(marts: dict[str, DataFrame]) -> DataFrame:
    """Per mart: distinct key combinations over rows, in percent; a key with
    a NULL part counts as one combination."""
    def one(name, df, keys):
        distinct = F.count_distinct(F.struct(*[F.col(k) for k in keys]))
        pct = F.try_divide(F.lit(100.0) * distinct, F.count(F.lit(1)))
        return df.agg(pct.alias("uniqueness")).select(
            F.lit(name).alias("mart"), "uniqueness",
            (F.col("uniqueness") == 100.0).alias("meets_target"))
    return _per_mart(marts, one)


def check_contract_schema(spark: SparkSession, mart: DataFrame,
                          expected: list[tuple[str, str]] = CONTRACT_COLUMNS) -> DataFrame:
    """Expected against actual column types, one row per name in either
    (names compare case-insensitively)."""
    actual = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in mart.schema.fields}
    rows = []
    seen = set()
    for name, typ in expected:
        got = actual.get(name.lower())
        rows.append((name, typ, got[1] if got else None, bool(got and got[1] == typ)))
        seen.add(name.lower())
    for low, (name, typ) in actual.items():
        if low not in seen:
            rows.append((name, None, typ, False))
    return spark.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, ok boolean")


def check_monthly_volume(mart: DataFrame, lo: int = 60, hi: int = 80) -> DataFrame:
    """Rows per month of the carrier mart and whether that is within
    [lo, hi]. A warning only."""
    return (mart.groupBy("flight_year", "flight_month")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("within", F.col("row_count").between(lo, hi)))


def excluded_null_key_rows(silver: DataFrame) -> DataFrame:
    """Per mart: silver rows it leaves out because a key part is NULL."""
    carrier_null = ~CARRIER_MART.not_null_keys()
    route_null = ~ROUTE_MART.not_null_keys()
    counts = silver.agg(F.count_if(carrier_null).alias("carrier"),
                        F.count_if(route_null).alias("route"),
                        F.count(F.lit(1)).alias("total"))
    return (counts.unpivot(["total"], ["carrier", "route"], "mart", "excluded")
            .select("mart", F.col("excluded").cast("bigint").alias("excluded"),
                    F.col("total").cast("bigint").alias("total")))


def reconcile_layer_counts(bronze: DataFrame, silver: DataFrame,
                           bronze_files: DataFrame, silver_files: DataFrame) -> DataFrame:
    """Per file logged in bronze: its row count in bronze and silver, and
    whether a file logged in silver kept every bronze row."""
    b = bronze.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(F.count(F.lit(1)).alias("bronze_rows"))
    s = silver.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(F.count(F.lit(1)).alias("silver_rows"))
    logged = silver_files.select("file_name").distinct().withColumn("in_silver", F.lit(True))
    out = (bronze_files.select("file_name").distinct()
           .join(b, "file_name", "left").join(s, "file_name", "left")
           .join(logged, "file_name", "left")
           .select("file_name",
                   F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
                   F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
                   F.coalesce("in_silver", F.lit(False)).alias("in_silver")))
    return out.withColumn("ok", ~F.col("in_silver") | (F.col("bronze_rows") == F.col("silver_rows")))


def reconcile_mart_totals(silver: DataFrame) -> DataFrame:
    """Per mart: its summed flight count against the silver rows it covers."""
    parts = []
    for spec, measure in ((CARRIER_MART, "total_flights"), (ROUTE_MART, "total_flights_on_route")):
        mart_total = aggregate_mart(silver, spec).agg(F.sum(measure).alias("mart_flights"))
        covered = silver.agg(F.count_if(spec.not_null_keys())).scalar()
        parts.append(mart_total.select(
            F.lit(spec.name).alias("mart"),
            F.coalesce("mart_flights", F.lit(0)).cast("bigint").alias("mart_flights"),
            covered.cast("bigint").alias("silver_rows")))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("ok", F.col("mart_flights") == F.col("silver_rows"))


def _delay_rules() -> dict[str, tuple]:
    """Per rule: which silver rows it applies to, and which of those break it."""
    late = F.coalesce(F.col("ARR_DELAY") >= 15, F.lit(False))
    causes = sum((F.col(c) for c in CAUSE_COLUMNS[1:]), F.col(CAUSE_COLUMNS[0]))
    has_time = F.coalesce(*[F.col(c).cast("string") for c in ("DEP_TIME", "ARR_TIME", "DEP_DELAY", "ARR_DELAY")])
    has_cause = F.greatest(*[F.abs(c) for c in CAUSE_COLUMNS]) > 0
    return {
        "cancelled_without_times": (F.coalesce(F.col("CANCELLED") == 1, F.lit(False)), has_time.isNotNull()),
        "late_fully_explained": (late, F.abs(causes - F.col("ARR_DELAY")) > 0.001),
        "no_cause_unless_late": (~late, has_cause),
    }


def delay_rule_breaks(silver: DataFrame) -> DataFrame:
    """Silver rows that contradict a delay or cancellation rule, once per rule."""
    broken = [F.when(applies & breaks, F.lit(rule)) for rule, (applies, breaks) in _delay_rules().items()]
    return (silver.withColumn("rule", F.array_compact(F.array(*broken)))
            .where(F.size("rule") > 0).withColumn("rule", F.explode("rule")))


def check_delay_classification(silver: DataFrame) -> DataFrame:
    """Per rule and carrier: the rows it applies to and those that break it."""
    rules = _delay_rules()
    counts = silver.groupBy(F.col("OP_CARRIER").alias("op_carrier")).agg(*[
        F.struct(F.lit(rule).alias("rule"), F.count_if(applies).alias("checked"),
                 F.count_if(applies & breaks).alias("broken")).alias(rule)
        for rule, (applies, breaks) in rules.items()])
    return (counts.select("op_carrier", F.explode(F.array(*rules)).alias("r"))
            .where(F.col("r.checked") > 0).select("r.rule", "op_carrier", "r.checked", "r.broken"))
