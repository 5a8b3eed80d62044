"""Toxicity by a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, letters of other scripts that look Latin replaced, and digits or signs inside words
read as the letters they stand for. The lexicon holds word beginnings that are
far more frequent in toxic documents; an Aho-Corasick automaton finds them in
one pass. Matches inside an exception phrase do not count. The sum of weights,
normalised by length, is calibrated to a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log, sqrt

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Letters of other scripts and the Latin letters they resemble.
LOOK_ALIKES = str.maketrans({
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
})
# Digits and signs that stand for letters inside a word.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
_SUBSTITUTE = re.compile(r"[013457@$!](?=[^\W\d_])|(?<=[^\W\d_])[013457](?![\d%])")
_WORD = re.compile(r"[^\W\d_]+")
_WORD_AFTER = re.compile(r" [^\W\d_]+")

# Labelled documents to learn from, at most about this many.
MAX_TRAINING_DOCS = 20_000
# Score from which a document counts as toxic.
TOXIC_FROM = 0.3
MAX_TERMS = 5_000
MAX_EXCEPTIONS = 1_000
STEM_LENGTHS = range(3, 11)
# A term enters the lexicon if its log-odds, less 1.5 standard errors, reach this.
LEAST_LOG_ODDS = 1.5
ROWS_PER_BATCH = 256


def fold(text: str) -> str:
    """``text`` in the form that the lexicon is written in."""
    return _SUBSTITUTE.sub(lambda m: SUBSTITUTES[m[0]], text.lower().translate(LOOK_ALIKES))


@dataclass(frozen=True)
class Lexicon:
    """Weighted word beginnings, and phrases in which they are harmless."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()

    def automaton(self) -> ahocorasick.Automaton:
        made = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            made.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            made.add_word(phrase, (len(phrase), 0.0))
        made.make_automaton()
        return made


def matches(folded: str, automaton: ahocorasick.Automaton) -> dict[int, tuple[int, float]]:
    """Start of each matching word, with the match's end and weight.

    A match begins where a word begins. The heaviest match of a word counts,
    unless an exception phrase covers it.
    """
    found: dict[int, tuple[int, float]] = {}
    excepted: list[tuple[int, int]] = []
    if not len(automaton):
        return found
    for last, (length, weight) in automaton.iter(folded):
        start = last - length + 1
        if start and folded[start - 1].isalpha():
            continue
        if not weight:
            excepted.append((start, last))
        elif start not in found or found[start][1] < weight:
            found[start] = (last, weight)
    for first, end in excepted:
        for start in [s for s in found if first <= s <= end]:
            del found[start]
    return found


def _map_texts(docs: DataFrame, schema: str, convert) -> DataFrame:
    """Apply ``convert``, from rows of ``docs`` to rows of ``schema``, to small lists of rows."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    names = arrow.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = convert()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                rows = work(batch.slice(start, ROWS_PER_BATCH).to_pylist())
                yield pa.RecordBatch.from_pydict(
                    {name: [row[i] for row in rows] for i, name in enumerate(names)}, schema=arrow)

    return docs.mapInArrow(run, schema)


def training_rows(docs: DataFrame, labels: DataFrame, usable: Column | None, max_docs: int) -> DataFrame:
    """``text`` and ``toxic`` of the labelled documents to learn from.

    At most about ``max_docs`` rows, drawn by a hash of the id, so reruns
    agree. Repeated texts count once.
    """
    known = labels.filter(F.lit(True) if usable is None else usable).filter("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int"))
    share = min(1.0, max_docs / max(1, known.count()))
    draw = F.pmod(F.xxhash64(F.lit("train"), "doc_id"), F.lit(1_000_000))
    drawn = known.filter(draw < int(share * 1_000_000))
    return (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("text", "toxic").filter("text IS NOT NULL").dropDuplicates(["text"]))


def _count_by_label(training: DataFrame, terms_of) -> DataFrame:
    """Documents with each term, by label; counted per batch before the shuffle."""
    def work():
        find = terms_of()

        def count(rows):
            counts = Counter((term, row["toxic"]) for row in rows for term in find(fold(row["text"])))
            return [(term, n * toxic, n * (1 - toxic)) for (term, toxic), n in counts.items()]
        return count
    return (_map_texts(training, "term string, toxic long, clean long", work)
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _word_before(folded: str, start: int) -> str:
    """The word that one blank separates from ``start``, with the blank."""
    begin = folded.rfind(" ", 0, start - 1) + 1 if start > 1 else start
    left = folded[begin:start]
    return left if left.endswith(" ") and left[:-1].isalpha() else ""


def _stems(folded: str) -> set[str]:
    words = set(_WORD.findall(folded))
    return {word[:n] for word in words for n in STEM_LENGTHS if len(word) >= n}


def learn_lexicon(training: DataFrame, exceptions: Sequence[str] = ()) -> Lexicon:
    """Learn terms, then the phrases that make them harmless, from ``training``.

    ``exceptions`` are added to the learned phrases. At most ``MAX_TERMS`` terms
    and ``MAX_EXCEPTIONS`` phrases reach the driver.
    """
    sizes = {row["toxic"]: row["count"] for row in training.groupBy("toxic").count().collect()}
    toxic_docs, clean_docs = sizes.get(1, 0), sizes.get(0, 0)
    odds = (F.log((F.col("toxic") + 0.5) / (toxic_docs + 1)) - F.log((F.col("clean") + 0.5) / (clean_docs + 1))
            - 1.5 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5)))
    terms = (_count_by_label(training, lambda: _stems).withColumn("weight", odds)
             .filter((F.col("toxic") >= 3) & (F.col("weight") >= LEAST_LOG_ODDS))
             .orderBy(F.desc("weight"), "term").limit(MAX_TERMS).select("term", "weight").collect())
    lexicon = Lexicon(dict(map(tuple, terms)))
    if not lexicon.weights:
        return lexicon

    def phrases():
        automaton = lexicon.automaton()

        def around(folded: str) -> set[str]:
            found = set()
            for start in matches(folded, automaton):
                word = _WORD.match(folded, start)[0]
                left, right = _word_before(folded, start), _WORD_AFTER.match(folded, start + len(word))
                found.update([left + word] if left else [], [word + right[0]] if right else [])
            return found
        return around

    harmless = (_count_by_label(training, phrases).filter((F.col("clean") >= 3) & (F.col("toxic") == 0))
                .orderBy(F.desc("clean"), "term").limit(MAX_EXCEPTIONS).select("term").collect())
    return Lexicon(lexicon.weights, tuple(fold(e) for e in exceptions) + tuple(r["term"] for r in harmless))


def weigh(docs: DataFrame, lexicon: Lexicon, column: str) -> DataFrame:
    """``column`` of ``docs`` with ``heaviest``, the largest weight of a match in ``text``, and
    ``density``, the sum of weights over the square root of the word count."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value.automaton()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                heaviest, density = [], []
                for text in part.column(1).to_pylist():
                    weights = [weight for _, weight in matches(fold(text or ""), automaton).values()]
                    heaviest.append(max(weights, default=0.0))
                    density.append(sum(weights) / sqrt(1 + len((text or "").split())))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(heaviest, pa.float64()), pa.array(density, pa.float64())],
                    [column, "heaviest", "density"])

    schema = StructType([docs.schema[column]]).add("heaviest", "double").add("density", "double")
    return docs.select(column, "text").mapInArrow(run, schema)


def learn_scoring(docs: DataFrame, labels: DataFrame, usable: Column | None, exceptions: Sequence[str],
                  max_docs: int) -> tuple[Lexicon, Column]:
    """A lexicon, and the score that follows from ``heaviest`` and ``density``."""
    training = training_rows(docs, labels, usable, max_docs).cache()
    lexicon = learn_lexicon(training, exceptions)
    features = VectorAssembler(inputCols=["heaviest", "density"], outputCol="features")
    weighed = weigh(training, lexicon, "toxic")
    share, kinds = weighed.agg(F.avg("toxic"), F.count_distinct("toxic")).first()
    if kinds < 2:
        score = F.lit(float(share or 0.0))
    else:
        model = LogisticRegression(labelCol="toxic", regParam=0.001).fit(features.transform(weighed))
        slopes = [max(0.0, x) for x in model.coefficients]
        score = 1 / (1 + F.exp(-(F.lit(model.intercept) + slopes[0] * F.col("heaviest") + slopes[1] * F.col("density"))))
    training.unpersist()
    return lexicon, score


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                   exceptions: Sequence[str] = (), max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Probability that each row of ``docs`` (``doc_id``, ``text``) is toxic.

    Learns from the rows of ``labels`` (``doc_id``, ``toxic``) that ``usable``
    selects (all, if None). Returns ``doc_id`` and ``score``; empty and NULL texts get the
    score of a text without matches. With labels of one kind only, the score
    is their share of toxic documents.
    """
    lexicon, score = learn_scoring(docs, labels, usable, exceptions, max_docs)
    return weigh(docs, lexicon, "doc_id").select("doc_id", score.alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame, exceptions: Sequence[str] = (),
               max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """The rows of ``docs`` that score below ``TOXIC_FROM``, with all their columns.

    Each row is judged where it lies, so nothing is shuffled, and rows without an id or
    with a repeated one are judged by their own text.
    """
    lexicon, score = learn_scoring(docs, labels, None, exceptions, max_docs)
    rows = docs.select(F.struct("*").alias("row"), "text")
    return weigh(rows, lexicon, "row").filter(score < TOXIC_FROM).select("row.*")
