"""Personal data by generators with high recall and gradient-boosted trees.

Exact formats (``BASE``) are always reported. Looser generators propose
overlapping spans; boosted trees judge them by format and context, and a
threshold per kind, calibrated on candidates that the judging trees have not seen, selects what is
added. Everything is DataFrame code.

The trees learn from the texts themselves: candidates that agree with an exact
span of their kind are positive; those that lie inside a longer token, such as
digits within a key, that fail their kind's check, or that are dates are negative.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontime.llm.spans import character_share, find_spans
from ontime.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
# Looking back to the last match or the start of a run keeps long runs linear.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[\[(]at[\])])\x20?[A-Za-z0-9-]++"
             r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[\x20.-]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9+])(?:\(?\+|\()?[0-9](?:[\x20()./-]{0,3}[0-9]){7,14}(?![0-9])",
}
# Dates have as many digits as phone numbers.
DATE = (r"^\(?(?:(?:19|20)[0-9]{2}([-./\x20]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12][0-9]|3[01])(?![0-9])"
        r"|[0-3]?[0-9][-./\x20][0-3]?[0-9][-./\x20](?:19|20)[0-9]{2}(?![0-9]))")
# The layout of exact numbers, such as a leading + or the count of digits, is no feature:
# trees would learn that numbers in other layouts are none.
# Least share of right spans among those that a threshold lets through.
PRECISION = 0.98
FEATURES = ["letters", "checked", "glued", "named", "dated", *[f"is_{k}" for k in KINDS]]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The Luhn checksum: every second digit from the right is doubled."""
    places = F.sequence(F.lit(1), F.char_length(digits))

    def worth(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(places, worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: Column, value: Column, card_digits: int = 16) -> Column:
    """Whether a match keeps the limits of its kind; cards have at least ``card_digits`` digits."""
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    digits = _digits(value)
    return (F.when(kind == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", F.when(F.char_length(digits).between(card_digits, 19), passes_luhn(digits)).otherwise(False))
            .when(kind == "phone", F.char_length(digits).between(8, 15))
            .otherwise(True))


def _possible(kind: str) -> Column:
    text = F.col("text")
    if kind == "email":
        return text.contains("@") | text.contains("[at]") | text.contains("(at)")
    return text.rlike({"ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": "[0-9]"}[kind])


def with_features(spans: DataFrame) -> DataFrame:
    """What the trees see of each span: its format, and the text around it."""
    value, before = F.col("value"), F.lower("before")
    hint = r"(?:mail|e-mail|contact|ip|host|server|address|card|visa|pay|tel|phone|call|fax|mobile)\W{0,3}$"
    # Digits that go on behind a single separator belong to a longer number.
    part = F.col("kind").isin("card", "phone") & (before.rlike(r"[0-9][\x20.-]$") | F.col("after").rlike(r"^[\x20.-][0-9]"))
    return (spans.withColumn("letters", character_share(value, "A-Za-z"))
            .withColumn("checked", is_valid(F.col("kind"), value, card_digits=13).cast("int"))
            .withColumn("glued", (before.rlike(r"[\w.=/-]$") | F.col("after").rlike(r"^[\w=/]") | part).cast("int"))
            .withColumn("dated", ((F.col("kind") == "phone") & value.rlike(DATE)).cast("int"))
            .withColumn("named", before.rlike(hint).cast("int"))
            .withColumns({f"is_{k}": (F.col("kind") == k).cast("int") for k in KINDS}))


def _accepted(candidates: DataFrame) -> DataFrame:
    """Candidates that no exact span covers and that the trees let through.

    Every candidate whose label is certain teaches the trees and helps to set the
    thresholds. Those with equal features are one row with their number as weight.
    For the thresholds, each half is judged by trees that learned from the other.
    """
    half = F.pmod(F.xxhash64("before", "value", "after"), F.lit(2))
    certain = (candidates.withColumn("label", F.when(F.col("exact"), 1.0).when(
        (F.col("glued") == 1) | (F.col("checked") == 0) | (F.col("dated") == 1), 0.0)).filter("label IS NOT NULL")
        .groupBy("kind", *FEATURES, "label", half.alias("half")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .cache())
    fresh = candidates.filter(~F.col("exact"))
    if certain.select("half", "label").distinct().count() < 4:
        return fresh.limit(0)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learner = GBTClassifier(maxIter=12, maxDepth=3, seed=7, weightCol="weight")

    def judged(spans: DataFrame, lessons: DataFrame) -> DataFrame:
        return (learner.fit(vectors.transform(lessons)).transform(vectors.transform(spans))
                .withColumn("score", vector_to_array("probability")[1]))

    halves = [certain.filter(F.col("half") == i) for i in (0, 1)]
    steps = (judged(halves[0], halves[1]).unionByName(judged(halves[1], halves[0]))
             .withColumn("step", F.floor(20 * F.col("score"))).groupBy("kind", "step")
             .agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")))
    above = Window.partitionBy("kind").orderBy(F.desc("step"))
    thresholds = (steps.withColumn("precision", F.sum("right").over(above) / F.sum("n").over(above))
                  .filter(F.col("precision") >= PRECISION).groupBy("kind").agg((F.min("step") / 20).alias("least")))
    return judged(fresh, certain).join(F.broadcast(thresholds), "kind").filter(F.col("score") >= F.col("least"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in ``docs`` (``doc_id``, ``text``).

    One row per input row: ``doc_id``, ``base`` (exact spans) and ``spans`` (those and
    the added ones), arrays of ``kind``, ``start``, ``end`` and ``value`` by kind, then
    start. Positions count code points. An added span overlaps no other.
    Texts without personal data, and NULL texts, have empty arrays.
    """
    rows = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    base = find_spans(rows, {k: (p, _possible(k)) for k, p in BASE.items()})
    base = base.filter(is_valid(F.col("kind"), F.col("value"))).withColumn("exact", F.lit(True))
    loose = find_spans(rows, {k: (p, _possible(k)) for k, p in LOOSE.items()}).withColumn("exact", F.lit(False))
    both = stored(base.unionByName(loose), "spans")
    base = both.filter("exact")
    same = ["row", "kind", "start", "end"]
    candidates = stored(with_features(both.filter(~F.col("exact")).drop("exact").join(
        base.select(*same, "exact"), same, "left").withColumn("exact", F.coalesce("exact", F.lit(False)))), "candidates")
    added = _accepted(candidates).select(*same, "value", F.lit(False).alias("exact"))
    along = Window.partitionBy("row").orderBy("start", F.desc("end"), "kind")
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    # What comes later, read from the end, so that each span is looked at once.
    later = (Window.partitionBy("row").orderBy(F.desc("start"), "end", F.desc("kind"))
             .rowsBetween(Window.unboundedPreceding, -1))
    free = ((F.coalesce(F.max("end").over(earlier), F.lit(0)) <= F.col("start"))
            & (F.coalesce(F.min(F.when(F.col("exact"), F.col("start"))).over(later), F.col("end")) >= F.col("end")))
    every = base.select(*same, "value", "exact").unionByName(added).withColumn("free", free)
    span = F.struct(F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order"), "start", "end",
                    "kind", "value")
    lists = (every.filter(F.col("exact") | F.col("free")).groupBy("row")
             .agg(F.array_sort(F.collect_list(F.when(F.col("exact"), span))).alias("base"),
                  F.array_sort(F.collect_list(span)).alias("spans")))
    none = F.array().cast(lists.schema["spans"].dataType)
    return (rows.select("row", "doc_id").join(lists, "row", "left")
            .select("doc_id", *[F.transform(F.coalesce(c, none), lambda s: F.struct(
                s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
                .alias(c) for c in ("base", "spans")]))


def count_of(kind: str, spans: Column) -> Column:
    """Number of ``spans`` of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
