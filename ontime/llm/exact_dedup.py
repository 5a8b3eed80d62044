"""Exact deduplication of texts with a separate path for frequent copies.

A frequent-items sketch (Misra-Gries counters) names every digest that may
hold more than a fixed share of the rows. Their exact winners form a table
of bounded size that is broadcast, so rows of huge groups of copies are
settled where they lie. Only the other digests are shuffled, and none of
their groups exceeds that share.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontime.llm.storage import stored

# Share of all rows above which a digest is surely found by the sketch.
# The sketch names at most 1 / HEAVY_SHARE digests.
HEAVY_SHARE = 0.002


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text; NULL counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256)


def exact_duplicates(docs: DataFrame, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """Group equal texts of ``docs`` (``doc_id``, ``text``) and pick one each.

    One row per input row: ``doc_id``, ``keep_id`` (largest ``doc_id`` of the
    group), ``group_size``, ``kept`` and ``text_sha256``. A NULL ``doc_id``
    is kept only in a group without any id. Rows that repeat the id of the
    kept row are marked kept too.
    """
    digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "digests")
    candidates = (digests.stat.freqItems(["text_sha256"], heavy_share)
                  .select(F.explode("text_sha256_freqItems").alias("text_sha256")))
    summary = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    winners = (digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
               .groupBy("text_sha256").agg(*summary))
    marked = digests.join(F.broadcast(winners), "text_sha256", "left")
    group = Window.partitionBy("text_sha256")
    rest = (marked.filter(F.col("group_size").isNull())
            .withColumn("keep_id", F.max("doc_id").over(group))
            .withColumn("group_size", F.count(F.lit(1)).over(group)))
    return (marked.filter(F.col("group_size").isNotNull()).unionByName(rest)
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """``docs`` without the rows that :func:`exact_duplicates` does not keep.

    Rows are told apart by id and text, so a repeated id costs no other text.
    Rows that repeat both id and text of the kept row stay.
    """
    dropped = exact_duplicates(docs, heavy_share).filter(~F.col("kept")).select(
        F.col("doc_id").alias("dropped_id"), F.col("text_sha256").alias("dropped_text"))
    same = (docs["doc_id"].eqNullSafe(dropped["dropped_id"])
            & (text_digest(docs["text"]) == dropped["dropped_text"]))
    return docs.join(dropped, same, "left_anti")
