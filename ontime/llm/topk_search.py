"""Exact top-k search by inner product as a Voronoi join.

Pivots divide the space into cells. Every vector joins the cell of its
nearest pivot, and each cell is summed up by its radius. A query is first
solved within its own cell; the k-th score found there is a lower bound. It is
then sent only to those cells whose radius allows a higher or equal score.
Cells are cut into blocks, so a cell that holds a large share of all vectors
is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontime.llm.storage import stored

PIVOTS = 64
BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 1024
# Sums of products up to this size are exact in double precision.
EXACT_DOUBLE = 2.0 ** 53


def whole_numbers(values: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component, as doubles."""
    return F.transform(values, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def usable(values: Column) -> Column:
    """Whether a vector has no NULL, NaN or infinite component."""
    return values.isNotNull() & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Rows of ``lists`` filled up with zeros to ``width``."""
    ends = lists.offsets.to_numpy()
    sizes, flat = np.diff(ends), lists.values.to_numpy(zero_copy_only=False)[:ends[-1]]
    made = np.zeros((len(sizes), width))
    made[np.arange(width) < sizes[:, None]] = flat[ends[0]:]
    return made


def _with_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``cell``, the nearest pivot, and ``distance`` to it."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value
        for batch in batches:
            points = _matrix(batch.column("values"), centres.shape[1])
            squares = (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)
            cell = squares.argmin(1)
            distance = np.sqrt(((points - centres[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(distance)],
                [*batch.schema.names, "cell", "distance"])

    return vectors.mapInArrow(run, "vec_id long, values array<double>, cell int, distance double")


def _packed(rows: DataFrame, parts: Column, width: int, name: str) -> DataFrame:
    """Blocks of ``rows`` (``vec_id``, ``values``, ``cell``), cut into ``parts`` per cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            block = np.stack([batch.column("cell").to_numpy(), batch.column("part").to_numpy()])
            cuts = [0, *(np.flatnonzero((block[:, 1:] != block[:, :-1]).any(0)) + 1), batch.num_rows]
            ids, points = batch.column("vec_id").to_numpy(), _matrix(batch.column("values"), width)
            spans = list(zip(cuts, cuts[1:]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[0, cuts[:-1]], pa.int32()), pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary()),
                 pa.array([points[a:b].tobytes() for a, b in spans], pa.binary())], ["cell", f"{name}_ids", f"{name}_rows"])

    part = F.pmod(F.xxhash64("vec_id"), parts).cast("int").alias("part")
    return (rows.select("vec_id", "values", "cell", part).repartition("cell", "part")
            .sortWithinPartitions("cell", "part", "vec_id")
            .mapInArrow(run, f"cell int, {name}_ids binary, {name}_rows binary"))


def _best(queries: DataFrame, blocks: DataFrame, width: int, k: int) -> DataFrame:
    """The ``k`` best scores of each query within each block of its cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {c: batch.column(c)[row].as_buffer() for c in batch.schema.names}
                q_ids, ids = np.frombuffer(value["query_ids"], np.int64), np.frombuffer(value["data_ids"], np.int64)
                q = np.frombuffer(value["query_rows"]).reshape(-1, width)
                x = np.frombuffer(value["data_rows"]).reshape(-1, width)
                if width and np.abs(q).max() * np.abs(x).max() * width >= EXACT_DOUBLE:
                    q, x = q.astype(np.int64), x.astype(np.int64)
                scores = (q @ x.T).astype(np.int64)
                own = q_ids[:, None] == ids
                order = np.lexsort((np.broadcast_to(ids, scores.shape), -scores, own), axis=1)[:, :k]
                kept = ~np.take_along_axis(own, order, 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(q_ids, kept.sum(1))), pa.array(ids[order][kept]),
                     pa.array(np.take_along_axis(scores, order, 1)[kept])], ["query_id", "vec_id", "score"])

    return (queries.join(blocks, "cell").select("query_ids", "query_rows", "data_ids", "data_rows")
            .mapInArrow(run, "query_id long, vec_id long, score long"))


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; components are turned into whole
    numbers by ``floor(scale * x)``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. Vectors that are
    NULL or hold NULL or non-finite components take no part, nor do rows without
    an id; shorter vectors are filled up with zeros. Rows with the query's id
    are not its partners.
    """
    clean = stored(vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
                   .select(F.col("vec_id").cast("long"), whole_numbers(F.col("embedding"), scale).alias("values")),
                   "vectors")
    width = clean.agg(F.max(F.size("values"))).first()[0] or 0
    centres = np.zeros((max(1, pivots), width))
    for i, row in enumerate(clean.orderBy(F.xxhash64(F.lit("pivot"), "vec_id")).limit(pivots).collect()):
        centres[i, :len(row["values"])] = row["values"]
    placed = stored(_with_cells(clean, centres), "cells")
    radius, blocks_of = np.full(len(centres), -1.0), [1] * len(centres)
    for row in placed.groupBy("cell").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("n")).collect():
        radius[row["cell"]], blocks_of[row["cell"]] = row["radius"], -(-row["n"] // BLOCK_ROWS)
    data = stored(_packed(placed, F.element_at(F.array(*map(F.lit, blocks_of)), F.col("cell") + 1), width, "data"),
                  "blocks")
    asked = placed.filter(is_query)
    query_parts = F.lit(-(-asked.count() // QUERY_BLOCK_ROWS) or 1)
    local = stored(_ranked(_best(_packed(asked, query_parts, width, "query"), data, width, k), k), "local")
    least = (local.groupBy("query_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
             .select(F.col("query_id").alias("vec_id"), F.when(F.col("n") >= k, F.col("least")).alias("least")))
    summary = placed.sparkSession.sparkContext.broadcast((centres, radius))

    def cells_to_ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        middle, reach = summary.value
        for batch in batches:
            points = _matrix(batch.column("values"), width)
            highest = points @ middle.T + np.sqrt((points ** 2).sum(1))[:, None] * np.maximum(reach, 0)
            bound = batch.column("least").cast(pa.float64()).fill_null(-np.inf).to_numpy()[:, None]
            slack = 1e-9 * np.abs(highest) + 1e-6
            asks = (highest + slack >= bound) & (reach >= 0)
            asks[np.arange(len(points)), batch.column("cell").to_numpy()] = False
            rows, cells = np.nonzero(asks)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), batch.column("values").take(pa.array(rows)),
                 pa.array(cells, pa.int32())], ["vec_id", "values", "cell"])

    further = (asked.join(least, "vec_id", "left").select("vec_id", "values", "cell", "least")
               .mapInArrow(cells_to_ask, "vec_id long, values array<double>, cell int"))
    remote = _best(_packed(further, query_parts, width, "query"), data, width, k)
    return (_ranked(remote.unionByName(local.drop("rank")), k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
