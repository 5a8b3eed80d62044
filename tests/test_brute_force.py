"""Queries whose result is not one fixed row set, checked against brute
force: sampled silver loads, approximate percentiles, the schema check."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ontime.operators.quality import check_contract_schema
from ontime.plans import duckdb_sql, tables
from tests.compare import duckdb_over, rows_of_duckdb, rows_of_spark


def test_sampled_silver_is_a_sub_multiset_of_the_full_load(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    full = rows_of_duckdb(duckdb_over(folder), duckdb_sql.REFINE_SILVER)
    sample = rows_of_spark(tables.refine_silver_sampled(spark, folder, n=100))
    per_file = Counter(r[0] for r in full)
    assert Counter(r[0] for r in sample) == Counter({f: min(100, c) for f, c in per_file.items()})
    available = Counter(full)
    assert all(available[r] >= c for r, c in Counter(sample).items())


def test_percentiles_within_one_percent_of_rank(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    silver = tables._snap(spark, folder).silver()
    values = defaultdict(list)
    rows = (silver.where(F.col("FL_DATE").isNotNull() & F.col("OP_CARRIER").isNotNull()
                         & F.col("DEP_DELAY").isNotNull())
            .select(F.year("FL_DATE"), F.month("FL_DATE"), "OP_CARRIER", "DEP_DELAY").collect())
    for y, m, c, v in rows:
        values[(y, m, c)].append(v)
    got = tables.delay_percentiles_approx(spark, folder).collect()
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[(r.flight_year, r.flight_month, r.op_carrier)])
        n = len(vals)
        assert r.n == n
        for q, p in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_contract_schema_flags_type_and_name_drift(spark, data_dir):
    mart = tables._snap(spark, os.path.join(data_dir, "sf0.001")).carrier_mart()
    assert all(r.ok for r in check_contract_schema(spark, mart).collect())
    drifted = mart.withColumn("cancelled_flights", F.col("cancelled_flights").cast("double")) \
                  .drop("total_flights").withColumn("extra", F.lit(1))
    report = {r.column_name: r for r in check_contract_schema(spark, drifted).collect()}
    assert report["cancelled_flights"].actual_type == "double" and not report["cancelled_flights"].ok
    assert report["total_flights"].actual_type is None and not report["total_flights"].ok
    assert report["extra"].expected_type is None and not report["extra"].ok
