"""Places of pattern matches in texts, with the text around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_CHARS = 32


def find_spans(docs: DataFrame, patterns: dict[str, tuple[str, Column]]) -> DataFrame:
    """Leftmost non-overlapping matches of each pattern in ``docs`` (``row``, ``text``).

    ``patterns`` maps a kind to its expression, without capturing groups, and to
    a cheap condition that every text with a match meets. Returns ``row``,
    ``kind``, ``start`` and ``end`` (code points, end exclusive), ``value``, and up
    to ``CONTEXT_CHARS`` characters ``before`` and ``after``.

    Each expression is matched together with the gap before it; the lengths of
    gaps and matches add up to positions.
    """
    found = []
    for kind, (pattern, possible) in patterns.items():
        whole = F.lit(rf"(?s)(.*?)({pattern}|\z)")
        pieces = F.arrays_zip(F.regexp_extract_all("text", whole, F.lit(1)).alias("gap"),
                              F.regexp_extract_all("text", whole, F.lit(2)).alias("value"))
        short = F.transform(pieces, lambda p: F.struct(
            F.char_length(p["gap"]).alias("gap"), p["value"].alias("value"),
            F.right(p["gap"], F.lit(CONTEXT_CHARS)).alias("before"), F.left(p["gap"], F.lit(CONTEXT_CHARS)).alias("next")))
        found.append(docs.filter(possible).select("row", F.lit(kind).alias("kind"), F.posexplode(short)))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("row", "kind").orderBy("pos")
    length = F.char_length("col.value")
    end = F.sum(F.col("col.gap") + length).over(order)
    return (every.select("row", "kind", (end - length).alias("start"), end.alias("end"), "col.value", "col.before",
                         F.coalesce(F.lead("col.next").over(order), F.lit("")).alias("after"))
            .filter(F.col("value") != ""))


def character_share(value: Column, characters: str) -> Column:
    """Share of the characters of ``value`` in the class ``characters``."""
    return F.regexp_count(value, F.lit(f"[{characters}]")) / F.greatest(F.char_length(value), F.lit(1))
