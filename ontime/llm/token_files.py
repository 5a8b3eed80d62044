"""Token ids in Parquet files for selective reads.

Each document is one row with a list of ids. Rows are in ascending
``doc_id`` order within and across files. Small row groups and pages, with
the page indexes that Parquet keeps for them, let a reader fetch some
documents, or only the counts, without touching the other ids.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ontime.llm.tokenizer_alignment import Numbers
from ontime.session import new_run_folder

ROW_GROUP_BYTES = 32 * 1024 * 1024
PAGE_BYTES = 256 * 1024
# Dictionary pages suit a fixed vocabulary; delta pages suit sorted ids.
ENCODINGS = {"dictionary": {"parquet.enable.dictionary": "true"},
             "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"}}
# Words, and characters in them, whose ids a Python worker remembers before it
# starts afresh.
REMEMBERED = 600_000
REMEMBERED_CHARACTERS = 16 * REMEMBERED
# New words that are encoded as one line.
WORDS_PER_LINE = 64
ROWS_PER_BATCH = 256
# An ASCII mark, apostrophes aside, right behind a letter or digit.
_MARK_AFTER_WORD = re.compile(r"[!-&(-/:-@\[-`{-~](?<=[^\W_İ].)")


class WordEncoder:
    """Encodes texts without special tokens and remembers the ids of words seen before.

    Only for byte-level tokenizers that lower all letters, drop white space and never look
    across it, nor from a letter or digit to a mark: each distinct stretch is then
    encoded once, whatever its case and the marks behind it. Texts that quote an added
    token, such as ``<|endoftext|>``, are encoded whole: it has an id of its own there.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.added = sorted(added | {content.lower() for content in added})
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.numbers, self.characters = Numbers(), 0
        self.known = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Ids of each text."""
        if len(self.numbers) > REMEMBERED or self.characters > REMEMBERED_CHARACTERS:
            self.forget()
        split = [self._stretches(text) for text in texts]
        last_word = np.cumsum([0, *map(len, split)])
        words = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int32, last_word[-1])
        new, self.numbers.new = self.numbers.new, []
        if new:
            self.characters += sum(map(len, new))
            self.known = pa.concat_arrays([self.known, self._encode_new(new)])
        ids = self.known.take(pa.array(words))
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(last_word)), ids.values)

    def _stretches(self, text: str) -> list[str]:
        lowered = text.lower() if text.isascii() else text
        if any(token in lowered for token in self.added):
            return [text]
        return _MARK_AFTER_WORD.sub(r" \g<0>", lowered.replace("\n", " ")).split(" ")

    def _encode_new(self, words: list[str]) -> pa.ListArray:
        """Ids of each word; those of letters alone are encoded a line at a time, which is faster."""
        of_letters = np.fromiter(map(str.isalpha, words), bool, len(words))
        order = np.argsort(~of_letters, kind="stable")
        ordered, n_letters = [words[i] for i in order], int(of_letters.sum())
        made = [self._line(ordered[i:min(i + WORDS_PER_LINE, n_letters)]) for i in range(0, n_letters, WORDS_PER_LINE)]
        made.append(self._one_by_one(ordered[n_letters:]))
        ids, sizes = map(np.concatenate, zip(*made))
        return pa.ListArray.from_arrays(np.append(0, sizes.cumsum()).astype(np.int32), ids).take(pa.array(np.argsort(order)))

    def _line(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has. Every word ends in an id that closes a word. If there
        are more of these than words, some letter was taken apart, and the words are encoded one by one."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.int32)
        sizes = np.diff(np.flatnonzero(self.closing[ids]), prepend=-1)
        return (ids, sizes) if len(sizes) == len(words) else self._one_by_one(words)

    def _one_by_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lists = [made.ids for made in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(lists), np.int32), np.fromiter(map(len, lists), np.int64)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of a Python worker, kept from task to task."""
    return WordEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      encoding: str = "dictionary") -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to ``path``.

    Columns: ``doc_id``, ``n_tokens`` and ``token_ids``, to which ``end_id`` is
    appended; an empty or NULL text has only that. ``tokenizer_path`` names a
    tokenizer file, read on the driver.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                ids = _encoder(tokenizer_json.value).encode([t or "" for t in part.column("text").to_pylist()])
                ends = ids.offsets.to_numpy()
                counts = np.diff(ends).astype(np.int64) + 1
                values = np.insert(ids.values.to_numpy(), ends[1:], end_id)
                lists = pa.ListArray.from_arrays(np.append(0, counts.cumsum()).astype(np.int32), values)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts), lists], ["doc_id", "n_tokens", "token_ids"])

    kind = dict(docs.dtypes)["doc_id"]
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, f"doc_id {kind}, n_tokens long, token_ids array<int>")
     .write.options(**ENCODINGS[encoding], compression="zstd")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .parquet(path))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the sequence of all ids in ``path``.

    ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32`` of the
    ids as little-endian unsigned 32-bit integers. Counts are summed per file
    first, so that no task sees more than one file's counts.
    """
    rows = spark.read.parquet(path).select("doc_id", "token_ids", F.col("_metadata.file_name").alias("file"))
    kind = dict(rows.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ends, ids = lists.offsets.to_pylist(), lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([b - a for a, b in zip(ends, ends[1:])], pa.int64()),
                 pa.array(sums, pa.int64()), batch.column("file")], ["doc_id", "n_tokens", "ids_crc32", "file"])

    index = rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_crc32 long, file string")
    files = (spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file"))
             .agg(F.sum("n_tokens").alias("in_file"), F.min("doc_id").alias("first_id")))
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("in_file").over(before), F.lit(0)).alias("file_start"))
    earlier = (Window.partitionBy("file").orderBy(F.col("doc_id").asc_nulls_first(), "n_tokens", "ids_crc32")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (index.withColumn("offset", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
            .join(starts, "file")
            .select("doc_id", (F.col("file_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def read_token_ids(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id`` and ``token_ids`` of the named documents only; the page
    indexes let the scan skip the others."""
    return (spark.read.parquet(path).filter(F.col("doc_id").isin(doc_ids)).select("doc_id", "token_ids"))


def write_and_index(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write ``docs`` as token files in a new shared folder and index them."""
    path = new_run_folder(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer_path, end_id)
    return token_index(docs.sparkSession, path)
