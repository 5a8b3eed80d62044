"""Mix sources to target weights along a curriculum that varies over time.

Each source gets a target number of words. Its weight at training time t in
[0, 1] is ``target * (1 + ramp * (2t - 1))``: a positive ramp moves the source
towards the end of training. Documents of a source are laid end to end in a
pseudo-random order; the integral of the schedule, inverted, turns each one's
place in that sequence into a training position, by which all documents are
range-sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontime.llm.storage import numbered, stored

WEIGHTS = (3.0, 1.0, 2.0)
RAMPS = (0.5, -0.5, 0.0)
# Rows of one source that are summed in one window group, on average.
ROWS_PER_SLICE = 50_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def _cycle(values: Sequence[float], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (index % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float], ramps: Sequence[float],
                   share: float, max_repeats: float) -> DataFrame:
    """Target words of each source; ``sizes`` has one row per source.

    Weights repeat over the sources by code point, NULL last. A target stops
    at ``max_repeats`` times the source's size; the excess goes to the other
    sources by weight. Sorting by the weight unit at which each source fills
    up gives the final unit in one pass. The windows see one row per source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = (sizes.withColumn("rank", rank)
              .withColumn("weight", _cycle(weights, F.col("rank")))
              .withColumn("ramp", _cycle(ramps, F.col("rank")))
              .withColumn("cap", max_repeats * F.col("source_size"))
              .withColumn("full_at", F.col("cap") / F.col("weight")))
    order = Window.orderBy("full_at", "rank")
    every = Window.orderBy("full_at", "rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    unit = left / F.sum("weight").over(after)
    return (ranked.withColumn("unit", unit)
            .withColumn("unit", F.first(F.when(F.col("full_at") > F.col("unit"), F.col("unit")),
                                        ignorenulls=True).over(every))
            .withColumn("target", F.least("cap", F.coalesce(F.col("unit") * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "target", "ramp"))


def _position(words_before: Column, target: Column, ramp: Column) -> Column:
    """Training time at which the schedule has asked for ``words_before`` words:
    the root of ``ramp * t^2 + (1 - ramp) * t = words_before / target``."""
    done = words_before / target
    return 2 * done / ((1 - ramp) + F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * done))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, ramps: Sequence[float] = RAMPS,
                share: float = 1.5, max_repeats: int = 2, keep: Sequence[str] = ()) -> DataFrame:
    """Assign training positions to ``docs`` (``doc_id``, ``source``, ``text``).

    One row per document, sorted by first position: ``doc_id``, ``source``,
    ``size`` in words, ``source_size``, ``target`` (of its source), ``taken``
    (words over all passes) and ``positions`` (one per pass in which the
    document appears; empty if it is not taken). The last document that a
    source needs is taken in part, so that the source meets its target to the
    word. Sources without words have target 0. ``ramps`` lie between -1 and 1.
    Columns named in ``keep`` are passed on. Ids may be repeated or NULL.
    """
    sized = stored(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit("mix"), F.when(F.col("doc_id").isNull(), F.col("text")), F.col("doc_id")).alias("draw"),
        *keep), "sizes")
    slices = max(1, -(-sized.count() // ROWS_PER_SLICE))
    sized = sized.withColumn("slice", F.pmod("draw", F.lit(slices)))
    per_slice = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    totals = per_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(totals, weights, ramps, share, max_repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (per_slice.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
              .alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
              .select("s.source", "slice", "slice_start", "source_size", "target", "ramp"))
    within = (Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "size", *keep)
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d")
              .join(starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
                    & (F.col("d.slice") == F.col("s.slice")))
              .select("doc_id", "d.source", "size", "source_size", "target", "ramp",
                      (F.col("slice_start") + F.col("offset")).alias("start"), *keep))
    demand = F.round("target").cast("long")
    passes = [F.col("start") + k * F.col("source_size") for k in range(int(max_repeats))]
    taken = [F.greatest(F.lit(0), F.least(F.col("size"), demand - begin)) for begin in passes]
    positions = F.array_compact(F.array(*[
        F.when(words > 0, _position(begin, F.col("target"), F.col("ramp")))
        for begin, words in zip(passes, taken)]))
    return (placed.withColumn("taken", sum(taken[1:], taken[0])).withColumn("positions", positions)
            .select("doc_id", "source", "size", "source_size", "target", "taken", "positions", *keep)
            .orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id"))


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the mix takes it.

    Documents that the mix does not take are left out. A document that is
    taken in part appears whole.
    """
    rows = numbered(docs)
    places = mix_sources(rows, keep=["_row"], **options).select("_row", F.explode("positions").alias("_position"))
    return rows.join(places, "_row").orderBy("_position", "doc_id", "_row").select(*docs.columns)
