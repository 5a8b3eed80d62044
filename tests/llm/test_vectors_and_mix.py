"""Exact search and source mixing on small made-up tables."""

import random

from pyspark.sql import functions as F

from ontime.llm.mixing import mix_sources, training_order
from ontime.llm.topk_search import top_k


def test_top_k_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(200)]
    rows += [(i, rows[0][1]) for i in range(200, 240)]
    odd = [(300, None), (310, [1.0, None]), (320, [float("nan")] * 8), (330, [float("inf")] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = {i: [int(256 * x // 1) for x in v] for i, v in rows}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    found = top_k(vectors, F.col("vec_id") % 10 == 0, pivots=7)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), " ".join("w" * 1 for _ in range(rng.randrange(30)))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, "empty", None)], "doc_id long, source string, text string")
    mixed = mix_sources(docs).toPandas()
    assert len(mixed) == 401 and (mixed.taken <= 2 * mixed["size"]).all()
    by_source = mixed.fillna({"source": "~"}).groupby("source").agg(
        {"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (by_source["size"] == by_source.source_size).all() and (by_source.target <= 2 * by_source.source_size).all()
    assert ((by_source.taken - by_source.target).abs() <= 1).all()
    assert abs(by_source.target.sum() - 1.5 * by_source["size"].sum()) < 1e-6
    positions = [p for row in mixed.positions for p in row]
    assert min(positions) >= 0 and max(positions) <= 1
    assert training_order(docs).count() == len(positions)
    assert mix_sources(docs.limit(0)).count() == 0


def test_training_order_with_repeated_and_missing_ids(spark):
    ids = [7] * 20 + [None] * 20 + list(range(100, 120))
    docs = spark.createDataFrame([(d, "a", f"text {i}") for i, d in enumerate(ids)], "doc_id long, source string, text string")
    taken = [r.text for r in training_order(docs, share=2.0).collect()]
    assert sorted(taken) == sorted(2 * [f"text {i}" for i in range(len(ids))])
