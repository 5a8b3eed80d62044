"""Jaccard join of documents on their word n-grams.

1. Documents with equal n-gram sets collapse to one representative.
2. MinHash keys deal the representatives into tiles. So many keys are used that
   a pair at the threshold shares none with a chance below ``MISS_CHANCE``.
   Within a tile, documents are compared by ascending size, only as far as sizes
   allow a link. The bits in which two hashed bitmap signatures differ bound the
   overlap from above. Pairs that pass form families.
3. Within a family the same bound, on wider bitmaps, comes before the exact
   intersection of sorted arrays. Large families are cut into blocks, and each
   pair of blocks is compared in a task of its own.

Tasks report spanning trees of what they find, so output grows with the number
of documents, never with the number of pairs. Rows are sorted down to their id,
so a task that runs again reports the same tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.llm.components import connected_components
from ontime.llm.storage import numbered, stored

MISS_CHANCE = 1e-12
# MinHash values that make up one key.
ROWS_PER_KEY = 3
SIGNATURE_BITS = 256
# Rows of tiles compared at once. A larger tile becomes one family as a whole.
TILE_ROWS = 50_000
# Shingles in one block of a family, on average: 8 bytes each.
BLOCK_SHINGLES = 2_000_000
REMEMBERED = 1_000_000
ROWS_PER_BATCH = 256

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


class WordHashes(dict):
    """Word to its 64-bit hash, filled on demand."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        made = self[word] = xxhash.xxh3_64_intdigest(word)
        return made


def shingle_hashes(text: str | None, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles of ``text``.

    A-Z are lowered and ASCII white space separates words. A text of fewer words
    has one shingle, all its words; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(n, len(words))
    made = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        made = (made ^ codes[i:len(codes) - width + 1 + i]) * _MIX
        made ^= made >> _SHIFT
    return np.unique(made)


def _signatures(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Bitmap in which each shingle flips the bit that its hash names."""
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _can_link(total: np.ndarray, differing: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``total`` elements together, at least ``differing`` of them in one set
    only, can reach the threshold."""
    return (total - differing) * (100 + percent) >= 2 * percent * total


def _link(groups: np.ndarray, sizes: np.ndarray, bitmaps: np.ndarray, percent: int, confirm=None) -> np.ndarray:
    """Root of each row after linking rows of equal ``groups``.

    Rows are sorted by group and size. Each row meets the next one, then the
    one after, until sizes forbid a link; linked rows are not compared again.
    """
    parent = np.arange(len(groups))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    left, lag = np.arange(len(groups)), 1
    while True:
        left = left[left < len(groups) - lag]
        right = left + lag
        near = (groups[left] == groups[right]) & (100 * sizes[left] >= percent * sizes[right])
        left, right = left[near], right[near]
        if not len(left):
            break
        apart = parent[left] != parent[right]
        a, b = left[apart], right[apart]
        differing = np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(1, dtype=np.int64)
        passed = _can_link(sizes[a] + sizes[b], differing, percent)
        for i, j in zip(a[passed].tolist(), b[passed].tolist()):
            low, high = sorted((root(i), root(j)))
            if low != high and (confirm is None or confirm(i, j)):
                parent[high] = low
        lag += 1
        if lag & (lag - 1) == 0 or lag % 64 == 0:
            while (parent != parent[parent]).any():
                parent = parent[parent]
    while (parent != parent[parent]).any():
        parent = parent[parent]
    return parent


def sketch(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, digest of the set, MinHash keys and bitmap."""
    n_keys = ceil(log(MISS_CHANCE) / log(1 - (percent / 100) ** ROWS_PER_KEY))
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 2 ** 32, n_keys * ROWS_PER_KEY, np.uint32) | np.uint32(1)
    salts = rng.integers(0, 2 ** 63, n_keys, np.uint64)
    # Without them, a shingle that hashes to 0 would be the least under every factor.
    constants = rng.integers(0, 2 ** 32, len(factors), np.uint32)

    def keys_of(shingles: np.ndarray) -> np.ndarray:
        high = ((shingles * _MIX) >> np.uint64(32)).astype(np.uint32)
        lowest = np.full(len(factors), 2 ** 32 - 1, np.uint32)
        for start in range(0, len(high), 1024):
            lowest = np.minimum(lowest, (high[start:start + 1024, None] * factors + constants).min(0))
        made = salts.copy()
        for column in lowest.reshape(n_keys, ROWS_PER_KEY).T:
            made = (made ^ column) * _MIX
            made ^= made >> _SHIFT
        return made.view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                sets = [shingle_hashes(text.as_py(), words, hashes) for text in part.column(1)]
                sums = [(int(s.sum().view(np.int64)), int(((s ^ (s >> _SHIFT)) * _MIX).sum().view(np.int64)))
                        for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, sets), pa.int64()),
                     pa.array([a for a, _ in sums], pa.int64()), pa.array([b for _, b in sums], pa.int64()),
                     pa.array([keys_of(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                     pa.array([_signatures(s, SIGNATURE_BITS).tobytes() for s in sets], pa.binary())],
                    ["doc_id", "n_shingles", "digest", "digest_2", "keys", "bitmap"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest long, digest_2 long, keys array<long>, bitmap binary")


def _binary_rows(column: pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), kind) for value in column]


def families(sketches: DataFrame, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` between documents that tiles and bitmaps cannot keep apart."""
    def compare(rows: pa.Table, too_large: int | None) -> pa.RecordBatch:
        keys = rows.column("key").to_numpy()
        shared = keys[1:] == keys[:-1]
        rows = rows.filter(pa.array(np.append(shared, False) | np.append(False, shared)))
        keys, ids = rows.column("key").to_numpy(), rows.column("doc_id").to_numpy()
        if len(keys) and keys[0] == keys[-1] == too_large:
            roots = np.zeros(len(ids), np.int64)
        else:
            bitmaps = np.frombuffer(b"".join(rows.column("bitmap").to_pylist()), np.uint64)
            roots = _link(keys, rows.column("n_shingles").to_numpy(),
                          bitmaps.reshape(len(ids), SIGNATURE_BITS // 64), percent)
        linked = roots != np.arange(len(ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[roots[linked]]), pa.array(ids[linked])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, too_large = None, None
        for batch in batches:
            fresh = pa.Table.from_batches([batch])
            waiting = fresh if waiting is None else pa.concat_tables([waiting, fresh])
            if len(waiting) < TILE_ROWS:
                continue
            keys = waiting.column("key").to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                end = int(np.searchsorted(keys, keys[0], "right"))
                yield compare(waiting.slice(0, end), too_large)
                yield compare(waiting.slice(end, last - end), None)
                waiting = waiting.slice(last)
            else:  # one tile fills the buffer: keep one row to tie the rest to
                too_large = keys[0]
                yield compare(waiting, too_large)
                waiting = waiting.slice(0, 1)
        if waiting is not None and len(waiting):
            end = int(np.searchsorted(waiting.column("key").to_numpy(), waiting.column("key")[0].as_py(), "right"))
            yield compare(waiting.slice(0, end), too_large)
            yield compare(waiting.slice(end), None)

    return (sketches.select("doc_id", "n_shingles", "bitmap", F.explode("keys").alias("key"))
            .repartition("key").sortWithinPartitions("key", "n_shingles", "doc_id")
            .mapInArrow(run, "a long, b long").distinct())


def _blocks(members: DataFrame) -> DataFrame:
    """One row per member and pair of blocks that it takes part in: ``doc_id``, ``family``, ``tile``."""
    sized = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("doc_id"), F.col("blocks")), F.col("other")
    return (members.join(sized, "family")
            .select("doc_id", "family", "blocks", own.alias("own"),
                    F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select("doc_id", "family", (F.least("own", other) * F.col("blocks") + F.greatest("own", other))
                    .cast("long").alias("tile")))


def exact_links(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that span the documents linked within each family."""
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                sets = [shingle_hashes(text.as_py(), words, hashes) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "n_shingles", "shingles"])

    def compare(rows: pa.Table) -> pa.RecordBatch:
        sets = _binary_rows(rows.column("shingles").combine_chunks(), np.uint64)
        sizes, ids = rows.column("n_shingles").to_numpy(), rows.column("doc_id").to_numpy()
        bits = 1 << max(8, min(16, int(sizes.max()).bit_length() + 1))
        bitmaps = np.stack([_signatures(s, bits) for s in sets])

        def confirm(i: int, j: int) -> bool:
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            return 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both)

        roots = _link(np.zeros(len(ids), np.int64), sizes, bitmaps, percent, confirm)
        linked = roots != np.arange(len(ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[roots[linked]]), pa.array(ids[linked])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        current = None
        for batch in batches:
            if not batch.num_rows:
                continue
            family, tile = batch.column("family").to_numpy(), batch.column("tile").to_numpy()
            new = np.flatnonzero((family[1:] != family[:-1]) | (tile[1:] != tile[:-1])) + 1
            cuts = [0, *new.tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if waiting and (family[a], tile[a]) != current:
                    yield compare(pa.concat_tables(waiting))
                    waiting = []
                current = (family[a], tile[a])
                waiting.append(pa.Table.from_batches([batch.slice(a, b - a)]))
        if waiting:
            yield compare(pa.concat_tables(waiting))

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(members.select("doc_id"), "doc_id")
    sets = texts.mapInArrow(shingled, "doc_id long, n_shingles long, shingles binary")
    return (sets.join(_blocks(members), "doc_id").repartition("family", "tile")
            .sortWithinPartitions("family", "tile", "n_shingles", "doc_id").mapInArrow(run, "a long, b long"))


def _link_unique(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """:func:`link_documents` for ids that are neither repeated nor NULL."""
    sketches = stored(sketch(docs, words, percent), "sketches")
    same = ["n_shingles", "digest", "digest_2"]
    classes = sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    leaders = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    near = connected_components(families(leaders, percent))
    members = stored(near.select(F.col("id").alias("doc_id"), F.col("component").alias("family"))
                     .join(sketches.select("doc_id", "n_shingles"), "doc_id"), "families")
    linked = connected_components(exact_links(docs, members, words, percent))
    return (sketches.join(classes, same, "left")
            .join(linked.withColumnRenamed("id", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")))


def _link_rows(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """``_row``, ``doc_id``, ``n_shingles`` and ``first`` of numbered ``rows``: the ``doc_id``
    and ``_row`` of the row with the smallest id in its linked group, NULL last."""
    linked = _link_unique(rows.select(F.col("_row").alias("doc_id"), "text"), words, percent)
    ids = rows.select("_row", F.col("doc_id").cast("long"))
    linked = stored(linked.withColumnRenamed("doc_id", "_row").join(ids, "_row"), "links")
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    firsts = stored(linked.groupBy("component_id").agg(F.min(own).alias("first"), F.count(F.lit(1)).alias("n"))
                    .filter("n > 1").drop("n"), "firsts")
    return (linked.join(firsts, "component_id", "left")
            .select("_row", "doc_id", "n_shingles", F.coalesce("first", own).alias("first")))


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link ``docs`` (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of
    at least ``percent`` / 100.

    One row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable by links, itself included. Texts without words,
    and NULL texts, are linked with nothing. Rows that share an id, or have none,
    are linked by their own texts only.
    """
    return (_link_rows(numbered(docs.select("doc_id", "text")), words, percent)
            .select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row, the one of smallest id, of each linked group."""
    rows = numbered(docs)
    dropped = _link_rows(rows, words, percent).filter("first._row != _row").select("_row")
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)
