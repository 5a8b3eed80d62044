"""Whitening against numpy's own decompositions, on made-up vectors."""

import numpy as np
import pytest

from ontime.llm.whitening import bidiagonal, right_directions, squared_singular_values, whitened_components

RNG = np.random.default_rng(11)
SQUARES = {
    "random": RNG.standard_normal((40, 40)),
    "graded": RNG.standard_normal((30, 30)) * 10.0 ** -np.arange(30)[:, None] ** 0.7,
    "equal": np.linalg.qr(RNG.standard_normal((20, 20)))[0] @ np.diag([3.0] * 7 + [2.0] * 6 + [1.0] * 7),
    "identity": np.eye(6),
    "flat": np.diag([2.0, 0.0, 1.0, 0.0]) @ RNG.standard_normal((4, 4)),
    "one": np.array([[-3.0]]),
}


@pytest.mark.parametrize("name", SQUARES)
def test_singular_values_and_directions(name):
    r = np.linalg.qr(SQUARES[name], mode="r")
    diagonal, upper, v = bidiagonal(r)
    squares = squared_singular_values(diagonal, upper)
    expected = np.linalg.svd(r, compute_uv=False)
    assert np.allclose(np.sqrt(squares), expected, rtol=1e-12, atol=1e-14 * expected[0])
    real = squares[squares > 1e-24 * squares[0]]
    directions = v @ right_directions(diagonal, upper, real)
    assert np.allclose(directions.T @ directions, np.eye(len(real)), atol=1e-11)
    assert np.allclose(np.linalg.norm(r @ directions, axis=0), np.sqrt(real), rtol=1e-9, atol=1e-13 * expected[0])


def test_matches_covariance(spark):
    vectors = RNG.standard_normal((700, 12)) @ RNG.standard_normal((12, 12))
    vectors[:, 3] = 1.5
    vectors[600:] = vectors[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist(), 1), (None, vectors[6].tolist(), 1)]
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")] * 12, 1), (903, [float("inf")] * 12, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened int").repartition(5)
    got = whitened_components(table, components=8).toPandas()
    x = np.floor(64 * np.array([v for _, v, _ in rows])).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9 and len(got) == 8 * n
    wide = got[got.vec_id.notna()].drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    expected = ((x - sums / n) @ axes / np.sqrt(np.maximum(values, 1e-9)))[:700, :8]
    signs = np.sign((wide.to_numpy() * expected).sum(0))
    assert np.allclose(wide.to_numpy() * signs, expected, atol=1e-7)
    assert np.allclose(got.groupby("component").explained.first(), values[:8] / values.sum(), rtol=1e-9)
    deviation = got.groupby("vec_id").deviation.first()
    assert [int(d) for d in deviation] == [int(((n * v - sums) ** 2).sum()) for v in x[:700]]


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3, [(1, [])], [(1, None)]):
        assert whitened_components(spark.createDataFrame(rows, schema)).count() == 0
    # Two points lie on one line; huge values are kept within bounds.
    assert whitened_components(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1e30, -1e30])], schema)).count() == 2
