"""Whitening of embeddings by the singular values of the centred table.

Blocks of centred rows are reduced to triangular factors, which are merged in a
tree of tasks until one is left. Its size depends on the dimensions alone. It
is brought to bidiagonal form by reflections; a shifted quotient-difference
iteration finds the singular values, and twisted factorisations the direction
of each. The covariance is never formed, so that small components stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from math import ceil, copysign, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.llm.storage import stored
from ontime.llm.topk_search import usable

BLOCK_ROWS = 4096
# Whole numbers are kept within this size, so that sums of them stay exact.
LARGEST = 2.0 ** 39
EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny
# Singular values closer than this, relative to their size, get their
# directions made orthogonal explicitly.
CLOSE = 1e-3


@dataclass
class Whitening:
    """A fitted model: ``x`` becomes ``(x - sums / n) @ directions / sqrt(variances)``."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _whole(batch: pa.RecordBatch, width: int, scale: int, offset: int) -> np.ndarray:
    """``floor(scale * c) + offset`` of each component; missing ones at the end count as 0."""
    lists = batch.column("embedding")
    ends = lists.offsets.to_numpy()
    sizes, made = np.diff(ends), np.zeros((len(lists), width))
    made[np.arange(width) < sizes[:, None]] = lists.values.to_numpy(zero_copy_only=False)[ends[0]:ends[-1]]
    with np.errstate(over="ignore"):
        return np.clip(np.floor(scale * made), -LARGEST, LARGEST).astype(np.int64) + offset


def _centred(x: np.ndarray, n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Distance to the mean as doubles, and to its whole part."""
    near = x - np.array([s // n for s in sums])
    return near - np.array([s % n / n for s in sums]), near


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right reflections ``v`` of ``r = u b v.T``."""
    b, d = r.astype(float).copy(), len(r)
    v = np.eye(d)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(u)
        return u / size if size else u

    for i in range(d - 1):
        u = reflector(b[i:, i])
        b[i:, i:] -= 2 * np.outer(u, u @ b[i:, i:])
        if i < d - 2:
            u = reflector(b[i, i + 1:])
            b[i:, i + 1:] -= 2 * np.outer(b[i:, i + 1:] @ u, u)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ u, u)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential quotient-difference step; None if the shift was too large."""
    d, new_q, new_e = q[0] - shift, [], []
    for i, off in enumerate(e):
        if d < 0:
            return None
        total = d + off
        ratio = q[i + 1] / total if total > TINY else 0.0
        new_q.append(total)
        new_e.append(off * ratio)
        d = (d * ratio if total > TINY else q[i + 1]) - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first."""
    found, work = [], [((diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0)]
    while work:
        q, e, moved = work.pop()
        while q:
            split = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS ** 2 * (moved + q[i + 1])
                          or e[i] <= EPS ** 2 * (moved + q[i]) and q[i + 1] == 0), None)
            if len(q) == 1 or split == len(e) - 1:
                found.append(moved + q.pop())
                e = e[:-1]
                continue
            if split is not None:
                work.append((q[:split + 1], e[:split], moved))
                q, e = q[split + 1:], e[split + 1:]
            # The smaller eigenvalue of the last two rows is a good guess; smaller ones are safe.
            a, b, c = q[-2], e[-1], q[-1]
            middle = (a + b + c) / 2
            shift = a * c / (middle + sqrt(max(middle ** 2 - a * c, 0))) if middle > TINY else 0.0
            shift *= 1 - 4 * EPS
            while (made := _sweep(q, e, shift)) is None:
                shift = shift / 4 if shift > EPS * (moved + c) else 0.0
            (q, e), moved = made, moved + shift
    return np.sort(found)[::-1]


class _Twisted:
    """``b.T b - value``, factored from both ends up to the row where they meet best."""

    def __init__(self, diagonal: np.ndarray, upper: np.ndarray, value: float):
        d, low = (diagonal ** 2).tolist(), (upper / diagonal[:-1]).tolist()
        n, small = len(d), EPS ** 2 * max(value, TINY) + TINY
        self.down, self.down_ratio, s = [], [], [-value]
        for i in range(n):
            self.down.append((s[i] + d[i]) or small)
            if i < n - 1:
                self.down_ratio.append(d[i] * low[i] / self.down[i])
                s.append(self.down_ratio[i] * low[i] * s[i] - value)
        self.up, self.up_ratio, p = [0.0] * n, [0.0] * (n - 1), [0.0] * n
        p[-1] = d[-1] - value
        for i in range(n - 2, -1, -1):
            self.up[i + 1] = (d[i] * low[i] ** 2 + p[i + 1]) or small
            ratio = d[i] / self.up[i + 1]
            self.up_ratio[i] = low[i] * ratio
            p[i] = p[i + 1] * ratio - value
        pivots = np.array(s) + np.array(p) + value
        self.row = int(np.abs(pivots).argmin())
        self.pivot = float(pivots[self.row]) or small

    def direction(self) -> np.ndarray:
        """The vector that the factors send almost to zero."""
        start = np.zeros(len(self.down))
        start[self.row] = self.pivot
        return self.solve(start)

    def solve(self, right: np.ndarray) -> np.ndarray:
        w, r = right.tolist(), self.row
        for i in range(r):
            w[i + 1] -= self.down_ratio[i] * w[i]
        for i in range(len(w) - 2, r - 1, -1):
            w[i] -= self.up_ratio[i] * w[i + 1]
        w[r] /= self.pivot
        for i in range(r - 1, -1, -1):
            w[i] = w[i] / self.down[i] - self.down_ratio[i] * w[i + 1]
        for i in range(r + 1, len(w)):
            w[i] = w[i] / self.up[i] - self.up_ratio[i - 1] * w[i - 1]
        return np.array(w) / np.linalg.norm(w)


def right_directions(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Right singular vectors, as columns, of the bidiagonal matrix for ``squares``."""
    # An exact zero on the diagonal is moved by less than rounding.
    diagonal = np.where(np.abs(diagonal) < EPS * sqrt(squares[0]) / len(diagonal), EPS * sqrt(squares[0]) / len(diagonal), diagonal)
    found, first, rng = np.zeros((len(diagonal), len(squares))), 0, np.random.default_rng(0)
    for k, value in enumerate(squares):
        if k and squares[k - 1] - value > CLOSE * squares[k - 1]:
            first = k
        factors, near = _Twisted(diagonal, upper, value), found[:, first:k]
        z = factors.direction()
        for _ in range(4):
            rest = z - near @ (near.T @ z)
            rest -= near @ (near.T @ rest)
            size = np.linalg.norm(rest)
            if size > 0.9:
                break
            # Equal values share a plane: look for another direction in it.
            if size < 0.1:
                rest = rng.standard_normal(len(z))
                rest -= near @ (near.T @ rest)
            z = factors.solve(rest)
        found[:, k] = rest / np.linalg.norm(rest)
    return found


def _merge(factors: DataFrame, tasks: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = None
        for batch in batches:
            for packed in batch.column("r").to_pylist():
                more = np.frombuffer(packed)
                more = more.reshape(-1, int(sqrt(len(more))))
                r = more if r is None else np.linalg.qr(np.vstack([r, more]), mode="r")
        if r is not None:
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["r"])

    return factors.repartition(tasks).mapInArrow(run, "r binary")


def _clean(vectors: DataFrame) -> DataFrame:
    return vectors.filter(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>"))


def fit_whitening(vectors: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000) -> Whitening | None:
    """Fit the ``components`` strongest directions to all ``vectors`` (``embedding``).

    Components ``c`` are read as whole numbers ``floor(scale * c) + offset``. Vectors
    that are NULL or hold NULL or non-finite components take no part; shorter ones
    are filled up with zeros. Directions without any variance cannot be whitened
    and are left out; None is returned if there is no other.
    """
    clean = _clean(vectors)
    size = clean.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("embedding")).alias("width")).first()
    n, width = size["n"], size["width"] or 0
    if not n or not width:
        return None

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(range(width)), pa.array(_whole(batch, width, scale, offset).sum(0))],
                                             ["at", "total"])

    totals = clean.mapInArrow(add, "at long, total long").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    sums = [int(total) for _, total in sorted(totals.collect())]

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((width, width))
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows, _ = _centred(_whole(batch.slice(start, BLOCK_ROWS), width, scale, offset), n, sums)
                r = np.linalg.qr(np.vstack([r, rows]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["r"])

    factors = clean.mapInArrow(reduce, "r binary")
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for tasks in (partitions, ceil(sqrt(partitions)), 1):
        factors = _merge(factors, tasks)
    r = np.frombuffer(factors.first()["r"]).reshape(width, width)
    diagonal, upper, reflections = bidiagonal(r)
    squares = squared_singular_values(diagonal, upper)
    real = squares[squares > (8 * width * EPS) ** 2 * squares[0]][:components]
    if not len(real) or not real[0]:
        return None
    return Whitening(n, sums, reflections @ right_directions(diagonal, upper, real), real / n, real / squares.sum())


def _apply(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """Whitened rows, and the exact sum of squares of ``n * x - sums`` for each."""
    rows, near = _centred(x, model.n, model.sums)
    left = np.array([s % model.n for s in model.sums], object)
    exact = near.astype(object) * model.n - left if np.abs(near).max(initial=0) * float(model.n) >= 2 ** 24 else (
        near * model.n - left.astype(np.int64))
    return rows @ (model.directions / np.sqrt(model.variances)), (exact ** 2).sum(1)


def whiten(vectors: DataFrame, model: Whitening, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` of each usable vector.

    ``deviation`` is the exact sum over all dimensions of ``(n * x - sums) ** 2``.
    ``scale`` and ``offset`` must be those of the fit.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    kind = dict(vectors.dtypes)["vec_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                rows, deviation = _apply(_whole(part, len(shared.value.sums), scale, offset), shared.value)
                lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)), lists],
                    ["vec_id", "deviation", "whitened"])

    return _clean(vectors).mapInArrow(run, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest entry, in size, of the covariance of ``whitened`` less the identity."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components))
        for batch in batches:
            rows = pa.ListArray.flatten(batch.column("whitened")).to_numpy().reshape(-1, components)
            total += np.vstack([rows.T @ rows, rows.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["at", "total"])

    n = whitened.count()
    sums = whitened.select("whitened").mapInArrow(add, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    total = np.array([t for _, t in sorted(sums.collect())]).reshape(components + 1, components) / n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(components)).max())


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whiten ``vectors`` (``vec_id``, ``embedding``) by a model fitted to all of them.

    One row per usable vector and component: ``vec_id``, ``component`` from 1 by falling
    variance, ``n``, ``deviation``, ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` of the whole result. Vectors that all equal each other, and
    empty tables, give no rows.
    """
    kept = stored(vectors.select("vec_id", "embedding"), "vectors")
    model = fit_whitening(kept, components)
    kind = dict(kept.dtypes)["vec_id"]
    if model is None:
        return kept.sparkSession.createDataFrame([], (
            f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"))
    rows = stored(whiten(kept, model), "whitened")
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(F.lit(model.explained.tolist()), F.col("at") + 1).alias("explained"),
                    F.lit(identity_error(rows, len(model.variances))).alias("identity_error")))
