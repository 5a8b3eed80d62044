"""Sampling rows per file against a brute-force count, on both ranking
paths, and its repeatability."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from ontime.operators.clean import sample_rows_per_file
from ontime.sources.snapshot import Snapshot


@pytest.mark.parametrize("n", [1, 7, 500, 1001])
def test_sample_counts_and_multiplicity(spark, data_dir, n):
    bronze = Snapshot(spark, os.path.join(data_dir, "sf0.01")).bronze()
    rows = [tuple(r) for r in bronze.collect()]
    sample = [tuple(r) for r in sample_rows_per_file(bronze, n).collect()]
    per_file = Counter(r[0] for r in rows)
    got = Counter(r[0] for r in sample)
    assert got == Counter({f: min(n, c) for f, c in per_file.items()})
    available = Counter(rows)
    assert all(available[r] >= c for r, c in Counter(sample).items())


def test_sample_is_repeatable(spark, data_dir):
    bronze = Snapshot(spark, os.path.join(data_dir, "sf0.001")).bronze()
    first = sorted(map(tuple, sample_rows_per_file(bronze, 50).collect()), key=str)
    second = sorted(map(tuple, sample_rows_per_file(bronze.repartition(3), 50).collect()), key=str)
    assert first == second
