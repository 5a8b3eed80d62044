"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of each node in ``edges`` (``a``, ``b``).

    Each round takes the smallest label among a node's neighbours, then the
    label of that label, so chains shorten by half. Rounds end when no label
    changes; each is stored, so none is run twice.
    """
    # Both directions come from one pass: edges that are computed twice may differ.
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(edges.filter("a IS NOT NULL AND b IS NOT NULL").select(F.inline(ways)).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("component")),
                    "labels")
    while True:
        near = (both.join(labels.select(F.col("id").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        closer = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("further"))
        moved = stored(closer.join(jump, "next")
                       .select("id", F.least("next", "further").alias("component"),
                               (F.least("next", "further") < F.col("component")).alias("changed")), "labels")
        labels = moved.drop("changed")
        if moved.filter("changed").isEmpty():
            return labels
