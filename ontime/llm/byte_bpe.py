"""Byte-level BPE encoding and decoding by a vocabulary of ranks.

Texts are split into pre-tokens. A minimal perfect hash over the vocabulary
resolves each pre-token that is itself a token. Any other pre-token is merged
pair by pair, lowest rank first, with a heap over a linked list of its parts.
"""

from __future__ import annotations

import base64
import heapq
import struct
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How texts are split before merging, for vocabularies of this kind.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Resolved pre-tokens that a task remembers before it starts afresh, and the
# longest pre-token, in characters, that it remembers.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64
ROWS_PER_BATCH = 256


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from lines of ``base64(token) rank``."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """Minimal perfect hash from the tokens to their ranks.

    Keys are dealt into buckets; each bucket stores the seed that sends all
    its keys to free slots, or, for a single key, the slot itself.
    """

    def __init__(self, tokens: list[bytes]):
        n = len(tokens)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.tokens, self.slots, self.seeds = tokens, array("i", [-1] * n), array("i", [0] * max(1, n // 3))
        buckets: list[list[int]] = [[] for _ in self.seeds]
        for rank, token in enumerate(tokens):
            buckets[xxhash.xxh3_64_intdigest(token) % len(buckets)].append(rank)
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        free = n - 1
        for b in order:
            ranks = buckets[b]
            if len(ranks) > 1:
                seed = 1
                while True:
                    places = {xxhash.xxh3_64_intdigest(tokens[r], seed) % n for r in ranks}
                    if len(places) == len(ranks) and all(self.slots[p] < 0 for p in places):
                        break
                    seed += 1
                self.seeds[b] = seed
                for r in ranks:
                    self.slots[xxhash.xxh3_64_intdigest(tokens[r], seed) % n] = r
            elif ranks:
                while self.slots[free] >= 0:
                    free -= 1
                self.seeds[b] = -free - 1
                self.slots[free] = ranks[0]

    def rank(self, key: bytes) -> int:
        """Rank of ``key``, or -1 if it is no token."""
        if not self.tokens:
            return -1
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % len(self.seeds)]
        slot = -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % len(self.tokens)
        found = self.slots[slot]
        return found if found >= 0 and self.tokens[found] == key else -1

    def merge(self, word: bytes) -> list[int]:
        """Ranks of the parts of ``word`` after all merges.

        Parts are known by their first byte. ``after`` leads to the next part,
        ``before`` back; a part that was merged away has no ``end``.
        """
        n, find = len(word), self.ranks.get
        after, before, end = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := find(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, left, stop = heapq.heappop(heap)
            right = after[left]
            if not end[left] or right >= n or end[right] != stop:
                continue
            end[right], end[left], after[left] = 0, stop, after[right]
            right = after[left]
            if right < n:
                before[right] = left
                if (rank := find(word[left:end[right]])) is not None:
                    heapq.heappush(heap, (rank, left, end[right]))
            previous = before[left]
            if previous >= 0 and (rank := find(word[previous:stop])) is not None:
                heapq.heappush(heap, (rank, previous, stop))
        return [self.ranks[word[i:stop]] for i, stop in enumerate(end) if stop]


class Packed(dict):
    """Pre-token to its ids as little-endian 32-bit integers, filled on demand."""

    def __init__(self, table: PerfectHash):
        super().__init__()
        self.table = table

    def __missing__(self, word: str) -> bytes:
        key = word.encode()
        rank = self.table.rank(key)
        ids = [rank] if rank >= 0 else self.table.merge(key)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = packed
        return packed


def _each(batches: Iterator[pa.RecordBatch], column: str, kind: pa.DataType, convert) -> Iterator[pa.RecordBatch]:
    """Replace ``column``, which comes last, by ``convert`` of each value."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BATCH):
            part = batch.slice(start, ROWS_PER_BATCH)
            made = pa.array([convert(v) for v in part.column(part.num_columns - 1).to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], made], [*part.schema.names[:-1], column])


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``): ``doc_id`` and ``token_ids``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers; it
    is empty for an empty or NULL text. ``ranks_path`` is read on the driver.
    """
    table = docs.sparkSession.sparkContext.broadcast(PerfectHash(read_ranks(ranks_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, split = Packed(table.value), regex.compile(pattern).findall
        return _each(batches, "token_ids", pa.binary(),
                     lambda text: b"".join(map(packed.__getitem__, split(text))) if text else b"")

    return docs.select("doc_id", "text").mapInArrow(run, _schema(docs, "token_ids binary"))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Turn ``token_ids`` of :func:`encode` back into UTF-8 ``text_bytes``."""
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens.value.__getitem__
        return _each(batches, "text_bytes", pa.binary(),
                     lambda ids: b"".join(map(token, memoryview(ids).cast("I"))) if ids else b"")

    kept = encoded.select(*[c for c in encoded.columns if c != "token_ids"], "token_ids")
    return kept.mapInArrow(run, _schema(kept, "text_bytes binary", kept.columns[:-1]))


def _schema(df: DataFrame, added: str, columns: list[str] | None = None) -> str:
    kinds = dict(df.dtypes)
    return ", ".join([*[f"`{c}` {kinds[c]}" for c in columns or ["doc_id"]], added])


def round_trip(docs: DataFrame, ranks_path: str, keep_ids: bool = False) -> DataFrame:
    """Encode every text, decode the ids again, and digest both.

    Per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256`` of the packed
    ids and ``decoded_sha256`` of the decoded bytes; with ``keep_ids``, also the
    packed ``ids``.
    """
    ids = encode(docs, ranks_path).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        *[F.col("token_ids").alias("ids")] * keep_ids, "token_ids")
    return decode(ids, ranks_path).withColumn("decoded_sha256", F.sha2("text_bytes", 256)).drop("text_bytes")
