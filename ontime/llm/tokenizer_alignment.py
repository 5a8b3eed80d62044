"""Alignment of the tokens that two tokenizers make of the same texts.

Tokens are compared by the bytes they stand for. Where both tokenizers end a
token at the same byte, a group ends; two tokens whose bytes overlap are
linked. All texts of a batch are aligned at once: their token lists are
flattened, running sums give the byte at which each token ends, and both sides
mark their ends on one line of bytes. How often each pair of ids is linked is
counted per batch and summed up by Spark.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ontime.llm.storage import stored

# A text is cut at single blanks between other characters. Neither kind of
# tokenizer joins anything across them, so each word is encoded once.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# A blank at an end of a text or beside other white space.
_OTHER_BLANK = re.compile(r" (?:(?!\S)|(?<!\S ))")
# Words, and characters in them, whose ids a Python worker remembers before it
# starts afresh.
REMEMBERED = 600_000
REMEMBERED_CHARACTERS = 16 * REMEMBERED
# Bytes of text, or rows, that are aligned at once.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024
# Pairs with more than this share of all links are looked up in a broadcast
# table, which has at most 1 / HEAVY_SHARE rows; only the others are shuffled.
HEAVY_SHARE = 1 / 200_000
PAIR = "struct<a: int, b: int, n: int>"


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Side:
    """One tokenizer, and the bytes of each id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], vocabulary: list[bytes]):
        self.encode, self.vocabulary = encode, pa.array(vocabulary, pa.large_binary())
        self.sizes = np.array([len(token) for token in vocabulary], np.int64)

    def ids(self, words: list[str]) -> pa.ListArray:
        lists = self.encode(words)
        ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.fromiter(chain.from_iterable(lists), np.int32, ends[-1]))


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self):
        super().__init__()
        self.new = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number


def split_words(text: str) -> list[str]:
    """``text`` cut at single blanks between other characters."""
    if not text:
        return []
    return _BETWEEN_WORDS.split(text) if _OTHER_BLANK.search(text) else text.split(" ")


class Encoder:
    """Encodes texts in several tokenizers and remembers the ids of words seen before."""

    def __init__(self, *sides: Side):
        self.sides = sides
        self.forget()

    def forget(self) -> None:
        self.numbers, self.characters = Numbers(), 0
        self.known = [pa.array([], pa.list_(pa.int32()))] * len(self.sides)

    def encode(self, texts: list[str]) -> list[pa.ListArray]:
        """Ids of each text in each tokenizer."""
        if len(self.numbers) > REMEMBERED or self.characters > REMEMBERED_CHARACTERS:
            self.forget()
        split = [split_words(text) for text in texts]
        last_word = np.cumsum([0, *map(len, split)])
        words = pa.array(np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int32, last_word[-1]))
        new, self.numbers.new = self.numbers.new, []
        self.characters += sum(map(len, new))
        self.known = [pa.concat_arrays([known, side.ids(new)]) for known, side in zip(self.known, self.sides)]
        made = [known.take(words) for known in self.known]
        return [pa.ListArray.from_arrays(ids.offsets.take(pa.array(last_word)), ids.values) for ids in made]


def byte_level(tokenizer_json: str) -> Side:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    byte_of = _byte_of_character()
    vocabulary = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        vocabulary[i] = bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode()
    return Side(lambda words: [e.ids for e in tokenizer.encode_batch_fast([" " + w for w in words], add_special_tokens=False)],
                vocabulary)


def pieces(model: bytes) -> Side:
    processor = SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    vocabulary = [bytes([int(name[3:5], 16)]) if processor.is_byte(i) else name.replace("▁", " ").encode()
                  for i, name in enumerate(names)]
    return Side(lambda words: processor.encode(words, num_threads=1), vocabulary)


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str, model: bytes) -> Encoder:
    return Encoder(byte_level(tokenizer_json), pieces(model))


def _joined(lists: pa.ListArray, vocabulary: pa.Array) -> list[bytes]:
    """The bytes that each list of ids stands for."""
    tokens = vocabulary.take(lists.values)
    ends = np.frombuffer(tokens.buffers()[1], np.int64)[lists.offsets.to_numpy()].tolist()
    data = memoryview(tokens.buffers()[2] or b"")
    return [bytes(data[i:j]) for i, j in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _labels(n_a: int, n_b: int) -> pa.Array:
    """Every id as text with each mark that can follow it, first those of one side, then the other."""
    return pa.array([f"{i}{mark}" for size, marks in ((n_a, (",", "|")), (n_b, (",", ";", ""))) for mark in marks
                     for i in range(size)], pa.large_string())


def _written(a: pa.ListArray, b: pa.ListArray, last_a: np.ndarray, last_b: np.ndarray, n_a: int, n_b: int) -> pa.Array:
    """Groups of each text as ``a1,a2|b1;a3|b2``; ``last_a`` and ``last_b`` are the tokens that end groups."""
    ids_a, ids_b = a.values.to_numpy(), b.values.to_numpy()
    mark_a, mark_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    mark_a[last_a], mark_b[last_b] = 1, 1
    ends_b = b.offsets.to_numpy()[1:]
    mark_b[ends_b[ends_b > b.offsets.to_numpy()[:-1]] - 1] = 2
    group_a, group_b = np.cumsum(mark_a) - mark_a, np.cumsum(mark_b > 0) - (mark_b > 0)
    order = np.empty(len(ids_a) + len(ids_b), np.int64)
    order[np.arange(len(ids_a)) + np.append(0, last_b + 1)[group_a]] = mark_a * n_a + ids_a
    order[np.arange(len(ids_b)) + (last_a + 1)[group_b]] = 2 * n_a + mark_b * n_b + ids_b
    written = _labels(n_a, n_b).take(pa.array(order))
    offsets = np.frombuffer(written.buffers()[1], np.int64)[a.offsets.to_numpy() + b.offsets.to_numpy()]
    return pa.LargeStringArray.from_buffers(len(a), pa.py_buffer(offsets), written.buffers()[2] or pa.py_buffer(b""))


def align_batch(texts: list[str], tokens: Encoder) -> pa.Table:
    """Counts, groups and linked pairs of each text in the encoder's two tokenizers."""
    (first, second), lists = tokens.sides, tokens.encode(texts)
    whole = [(" " + text).encode() if text else b"" for text in texts]
    equal = pa.array([a == text and b == text for text, a, b in
                      zip(whole, *(_joined(ids, side.vocabulary) for ids, side in zip(lists, (first, second))))], pa.bool_())
    empty = pa.scalar([], pa.list_(pa.int32()))
    a, b = (pa.concat_arrays([pc.if_else(equal, ids, empty)]) for ids in lists)
    ids_a, ids_b = pc.list_flatten(a).to_numpy(), pc.list_flatten(b).to_numpy()
    # Both sides stand for the same bytes, so their ends can be marked on one line.
    end_a, end_b = first.sizes[ids_a].cumsum(), second.sizes[ids_b].cumsum()
    marks = np.zeros((2, end_a.max(initial=0) + 1), bool)
    marks[0, end_a], marks[1, end_b] = True, True
    is_a, is_b = marks[:, np.flatnonzero(marks[0] | marks[1])]
    # Up to each end, the bytes belong to the next token that ends on either side.
    token_a, token_b, common = is_a.cumsum() - is_a, is_b.cumsum() - is_b, is_a & is_b
    text = pc.list_parent_indices(a).to_numpy()[token_a].astype(np.int64)
    n_a, n_b = len(first.vocabulary), len(second.vocabulary)
    pairs, times = np.unique((text * n_a + ids_a[token_a]) * n_b + ids_b[token_b], return_counts=True)
    per_text = lambda column: np.bincount(column, minlength=len(texts)).astype(np.int64)
    fields = [pa.array(field.astype(np.int32)) for field in (pairs // n_b % n_a, pairs % n_b, times)]
    offsets = np.append(0, per_text(pairs // (n_a * n_b)).cumsum()).astype(np.int32)
    return pa.table({
        "n_a": pc.list_value_length(a).cast(pa.int64()), "n_b": pc.list_value_length(b).cast(pa.int64()),
        "n_groups": per_text(text[common]), "n_links": per_text(text),
        "groups": _written(a, b, token_a[common], token_b[common], n_a, n_b).cast(pa.string()),
        "pairs": pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["a", "b", "n"]))})


def align_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Align the tokens of each text of ``docs`` (``doc_id``, ``text``).

    The first tokenizer is byte-level and sees a blank in front of the text; the
    second is a SentencePiece model, which adds that blank itself. Special
    tokens in texts are plain text. Per row of ``docs``: ``doc_id``, the numbers of
    tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, the ``groups`` written as
    ``a1,a2|b1;a3|b2,b3``, and the linked ``pairs`` of ids with their number.

    NULL and empty texts have no tokens, nor do texts that a tokenizer changes, so
    that its tokens do not join to the text again. Paths are read on the driver.
    """
    sc = docs.sparkSession.sparkContext
    with open(byte_level_path, encoding="utf-8") as one, open(pieces_path, "rb") as other:
        files = sc.broadcast((one.read(), other.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(*files.value)
        for batch in batches:
            texts = batch.column("text")
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = 0
            while start < batch.num_rows:
                full = sizes[start - 1] * (start > 0) + SLICE_BYTES
                stop = min(start + SLICE_ROWS, max(start + 1, int(np.searchsorted(sizes, full, "right"))))
                made = align_batch([t or "" for t in texts[start:stop].to_pylist()], tokens)
                yield from made.add_column(0, "doc_id", batch.column("doc_id")[start:stop]).combine_chunks().to_batches()
                start = stop

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<{PAIR}>")


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts: ``a``, ``b`` and ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.Table.from_struct_array(pc.list_flatten(batch.column("pairs")))
            counted = pairs.group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")])
            yield from counted.select(["a", "b", "n_sum"]).rename_columns(["a", "b", "n"]).combine_chunks().to_batches()

    return aligned.select("pairs").mapInArrow(run, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """Add to :func:`align_tokens` how common the links of each text are.

    ``count_sum`` adds up, over all links of a text, how often their pair is linked
    in all texts. ``n_best`` counts the links whose pair is the most frequent one of
    its second id, ties included. Returned without ``pairs``.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = stored(count_links(rows), "link-counts")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    rated = counts.join(most, "b").select("a", "b", F.col("n").alias("count"), (F.col("n") == F.col("most")).alias("best"))
    links = rows.select("_row", F.inline("pairs"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    heavy = F.broadcast(rated.filter(F.col("count") > total * heavy_share))
    looked_up = links.join(heavy, ["a", "b"], "left")
    rare = (looked_up.filter("count IS NULL").drop("count", "best")
            .join(rated.filter(F.col("count") <= total * heavy_share), ["a", "b"]))
    sums = [F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("count")).alias("count_sum")]
    parts = (looked_up.filter("count IS NOT NULL").groupBy("_row").agg(*sums)
             .unionByName(rare.groupBy("_row").agg(*sums)))
    by_row = parts.groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return (rows.drop("pairs").join(by_row, "_row", "left").drop("_row")
            .fillna(0, ["n_best", "count_sum"]))
