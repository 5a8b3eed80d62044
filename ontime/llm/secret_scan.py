"""Secrets in texts: candidates by pattern, false positives out by a random forest.

The forest sees each candidate's length, its transitions between kinds of
characters, how much of it frequent words cover, whether it stands in a path,
and the words next to it. It learns from labelled findings. Everything is
DataFrame code.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.llm.spans import character_share, find_spans
from ontime.llm.storage import stored

# Keys whose parts are joined by dots. Repeats give nothing back, so that long keys need no stack.
DOTTED = r"SG\.[A-Za-z0-9_-]{16,}+\.[A-Za-z0-9_-]{16,}+|eyJ[A-Za-z0-9_-]{10,}+(?:\.[A-Za-z0-9_-]++)*+"
# Formats that issuers give their keys; matches are secrets beyond doubt.
KEY = (r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"
       rf"|sk_live_[A-Za-z0-9]{{16,}}|AIza[A-Za-z0-9_-]{{35}}|{DOTTED}")
ISSUED = rf"^(?:{KEY})$"
# A key of dotted parts, a value behind = or : (the first two tests only save time), any long
# token unless it is a path to an issued key, or one segment behind a dot or slash.
CANDIDATE = (rf"(?<![A-Za-z0-9_])(?:{DOTTED})"
             r"|(?<=[=:>\x20\x09\"'])(?=[A-Za-z0-9+/_!@#$%^&*-]{8})(?<=[=:]>?[\x20\x09]{0,64}[\"']?)"
             r"[A-Za-z0-9+/_!@#$%^&*-]{8,}+={0,2}"
             r"|(?<![A-Za-z0-9+/_=.-])(?=[A-Za-z0-9+/_-]{20})"
             rf"(?![A-Za-z0-9+/_-]*?/(?:{KEY})(?![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{{20,}}+={{0,2}}"
             r"|(?<=[./])[A-Za-z0-9+_-]{20,}+={0,2}")
# Paths of web addresses in which the last segment is a key.
KEY_PATH = r"(?:/T[A-Z0-9]{6,}/B[A-Z0-9]{6,}|/webhooks/[0-9]{15,})/$"
SECRET_NAME = (r"(?i)(?:passw(?:or)?d|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential|auth"
               r"|(?<![a-z])pass)[0-9_]*\W*$")
# Findings to learn from, at most about this many.
MAX_FINDINGS = 20_000
SECRET_FROM = 0.5
FEATURES = ["length", "digit_share", "upper_share", "mark_share", "transitions", "hex", "covered", "in_path",
            "named", "assigned", "quoted"]
# Syllables of frequent words in the languages of the corpus.
COMMON = (r"(?i)the|and|tion|ing|ent|ion|ness|ment|able|ough|that|with|from|der|die|ein|sch|ung|keit|lich|heit|ver"
          r"|que|les|des|eau|eux|oir|cion|ado|mente|para|los|las|example|version|license|http|www|com")


def transitions(value: Column) -> Column:
    """Changes between letters, digits and marks, per character."""
    changes = F.regexp_count(value, F.lit(r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]|[^A-Za-z0-9]"))
    return changes / F.greatest(F.char_length(value), F.lit(1))


def with_features(found: DataFrame) -> DataFrame:
    """What the forest sees of each candidate (``value``, ``before``, ``after``)."""
    value, before = F.col("value"), F.col("before")
    flags = {"hex": value.rlike("^[0-9a-fA-F]+$"), "in_path": before.rlike(r"[/\\.]$") | value.contains("//"),
             "named": before.rlike(SECRET_NAME), "assigned": before.rlike(r"[=:]>?\s*[\"']?$"),
             "quoted": before.rlike("[\"']$")}
    return (found.withColumn("length", F.char_length(value))
            .withColumn("digit_share", character_share(value, "0-9"))
            .withColumn("upper_share", character_share(value, "A-Z"))
            .withColumn("mark_share", character_share(value, "^A-Za-z0-9"))
            .withColumn("transitions", transitions(value))
            .withColumn("covered", 1 - F.char_length(F.regexp_replace(value, COMMON, "")) / F.char_length(value))
            .withColumns({name: flag.cast("int") for name, flag in flags.items()}))


def is_issued() -> Column:
    """Whether a candidate has the format of an issued key, or stands where only keys do."""
    return F.col("value").rlike(ISSUED) | F.col("before").rlike(KEY_PATH)


def findings_by_format(candidates: DataFrame) -> DataFrame:
    """Label candidates that need no reader: issued keys and assigned random
    values are secrets, values without digits or inside paths are not."""
    sure = is_issued() | ((F.col("named") == 1) & (F.col("digit_share") > 0.1))
    never = (F.col("digit_share") == 0) | (F.col("in_path") == 1)
    return candidates.withColumn("label", F.when(sure, 1.0).when(never, 0.0)).filter("label IS NOT NULL")


def scan_secrets(docs: DataFrame, findings: DataFrame | None = None, max_findings: int = MAX_FINDINGS) -> DataFrame:
    """Secrets in ``docs`` (``doc_id``, ``text``): ``doc_id``, ``start``, ``end``, ``value``, ``score``.

    ``findings`` are labelled candidates: ``value``, ``before``, ``after`` and ``label`` (1
    for a secret). Without them, candidates of clear format are labelled and
    learned from. Positions count code points, the end is exclusive. Texts
    without secrets, and NULL texts, have no rows. Keys of an issued format always
    score 1. With findings of one label
    only, candidates of an issued format are returned.
    """
    rows = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    possible = F.col("text").rlike(r"[A-Za-z0-9+/_-]{20}|[=:]>?[\x20\x09]*+[\"']?[A-Za-z0-9+/_!@#$%^&*-]{8}|eyJ|SG\.")
    found = find_spans(rows, {"secret": (CANDIDATE, possible)}).join(rows.select("row", "doc_id"), "row")
    candidates = stored(with_features(found), "candidates")
    labelled = findings_by_format(candidates) if findings is None else with_features(findings)
    share = min(1.0, max_findings / max(1, labelled.count()))
    draw = F.pmod(F.xxhash64("before", "value", "after"), F.lit(1_000_000))
    sample = labelled.filter(draw < int(share * 1_000_000)).select(*FEATURES, F.col("label").cast("double")).cache()
    if sample.select("label").distinct().count() < 2:
        judged = candidates.filter(is_issued()).withColumn("score", F.lit(1.0))
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=7).fit(vectors.transform(sample))
        judged = (forest.transform(vectors.transform(candidates))
                  .withColumn("score", F.when(is_issued(), 1.0).otherwise(vector_to_array("probability")[1])))
    sample.unpersist()
    return judged.filter(F.col("score") >= SECRET_FROM).select("doc_id", "start", "end", "value", "score")
