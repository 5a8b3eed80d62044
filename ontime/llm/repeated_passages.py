"""Removal of passages that an earlier document already holds.

Every stretch of ``length`` bytes (a window) that two documents share must end
up in one task, without sending each window there. So each window is known by
its anchor, the few bytes in it that rank lowest; equal windows have equal
anchors at equal places. Neighbouring windows with one anchor travel together
as a passage. Anchors with frequent bytes rank last, so that a common line or
phrase does not draw the differing texts around it into one group.

Where passages meet, they are sorted column by column, as suffix arrays of
document collections are built: each round puts one more symbol in front of
every passage, re-sorts them by that symbol alone, and updates how far
neighbours agree. The columns are counted from the anchor, so that only
windows that can be equal are compared. Neighbours that agree for ``length``
bytes hold the same window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

LENGTH = 50
ANCHOR = 8  # one word
# Bytes that a task looks at together.
BLOCK_BYTES = 1 << 20
# Blocks whose passages are compared and packed together.
BLOCKS_SENT = 32
# Groups of anchors for each shuffle partition; a task sorts one at a time.
GROUPS_PER_PARTITION = 2
RANK_BITS = 16
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
_SPANS = "doc_id long, start long, stop long, digest long"


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number, without copying them."""
    return np.ndarray(max(0, len(data) - 7), "<u8", np.ascontiguousarray(data), strides=(1,))


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(32))) * _FACTORS[1]
    return numbers ^ (numbers >> np.uint64(29))


def _anchor_hashes(words: np.ndarray) -> np.ndarray:
    return _mixed(words * _FACTORS[0])


def _hashes(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Hashes of the ``sizes`` bytes, eight at least, from ``starts`` on."""
    stops = starts + sizes
    made = words[stops - 8] * _FACTORS[0]
    for step in range(0, int(np.max(sizes, initial=0)) - 7, 8):
        inside = np.flatnonzero(starts + step + 8 <= stops)
        made[inside] = _mixed(made[inside] + words[starts[inside] + step] * _FACTORS[0])
    return made


class _Texts:
    """The texts of an Arrow batch as one run of bytes."""

    def __init__(self, batch: pa.RecordBatch):
        texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
        self.ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        self.ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:self.ends[-1]]

    def blocks(self, length: int, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Offset, bytes, and which windows lie within one text, block by block."""
        for first in range(int(self.ends[0]), len(self.data) - length + 1, size):
            data = self.data[first:first + size + length - 1]
            whole = np.ones(len(data) - length + 1, bool)
            for end in self.ends[np.searchsorted(self.ends, first, "right"):] - first:
                whole[max(0, end - length + 1):end] = False
                if end >= len(data):
                    break
            yield first, data, whole


def _rank_classes(docs: DataFrame) -> np.ndarray:
    """How often bytes with each hash occur: 0 for up to twice the mean, then one more for each doubling."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << RANK_BITS, np.int64)
        for batch in batches:
            for _, data, _ in _Texts(batch).blocks(ANCHOR):
                counts += np.bincount(_anchor_hashes(_words(data)) >> np.uint64(64 - RANK_BITS), minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["hash", "n"])

    counts = np.zeros(1 << RANK_BITS)
    for row in docs.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).collect():
        counts[row["hash"]] = row["n"]
    return np.clip(np.log2(np.maximum(counts / max(counts.mean(), 1), 1)), 0, 15).astype(np.uint64)


def _lowest(ranks: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        ranks, covered = np.minimum(ranks[:-step], ranks[step:]), covered + step
    return ranks


def _passages(data: np.ndarray, whole: np.ndarray, classes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, stop, anchor position, anchor hash and text hash of each passage in a block."""
    words = _words(data)
    hashes = _anchor_hashes(words)
    place = np.uint64(len(hashes).bit_length())
    ranks = classes[hashes >> np.uint64(64 - RANK_BITS)] << np.uint64(60) | hashes << np.uint64(RANK_BITS) >> np.uint64(4)
    ranks = (ranks >> place << place) | np.arange(len(ranks), dtype=np.uint64)
    anchors = (_lowest(ranks, length - ANCHOR + 1) & ((np.uint64(1) << place) - np.uint64(1))).astype(np.int64)
    breaks = (anchors[1:] != anchors[:-1]) | ~whole[1:] | ~whole[:-1]
    starts = np.flatnonzero(np.append(True, breaks) & whole)
    stops = np.flatnonzero(np.append(breaks, True) & whole) + length
    return starts, stops, anchors[starts], hashes[anchors[starts]], _hashes(words, starts, stops - starts)


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    same = np.ones(len(a), bool)
    for step in range(sizes.max(initial=0)):
        same &= (step >= sizes) | (data[np.minimum(a + step, len(data) - 1)] == data[np.minimum(b + step, len(data) - 1)])
    return same


def _spans(ids: np.ndarray, starts: np.ndarray, stops: np.ndarray, digests: list[int]) -> pa.RecordBatch:
    signed = np.array(digests, np.uint64).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, starts, stops, signed)],
                                      ["doc_id", "start", "stop", "digest"])


def _collected(texts: _Texts, classes: np.ndarray, length: int, block_bytes: int) -> Iterator[list[np.ndarray]]:
    """What :func:`_passages` finds in some blocks at a time, with places in all of ``texts``."""
    kept: list[tuple[np.ndarray, ...]] = []
    for first, data, whole in texts.blocks(length, block_bytes):
        starts, stops, anchors, hashes, text = _passages(data, whole, classes, length)
        kept.append((starts + first, stops + first, anchors + first, hashes, text))
        if len(kept) == BLOCKS_SENT:
            yield [np.concatenate(field) for field in zip(*kept)]
            kept = []
    if kept:
        yield [np.concatenate(field) for field in zip(*kept)]


def _send(docs: DataFrame, classes: np.ndarray, groups: int, length: int, block_bytes: int) -> DataFrame:
    """Passages of ``docs``, packed by group.

    Of equal passages that a task holds together, only those of the smallest
    ``doc_id`` are sent on; the others are settled there. Settled spans travel
    with a negative ``n``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=6).compress
        for batch in batches:
            texts = _Texts(batch)
            for starts, stops, anchors, hashes, text in _collected(texts, shared.value, length, block_bytes):
                if not len(starts):
                    continue
                row = np.searchsorted(texts.ends, starts, "right") - 1
                ids, group = texts.ids[row], (hashes % np.uint64(groups)).astype(np.int32)
                later = _held_earlier(texts.data, starts, stops, ids, text)
                if len(later):
                    apart = (row[later][1:] != row[later][:-1]) | (starts[later][1:] > stops[later][:-1])
                    a, b = later[np.append(True, apart)], later[np.append(apart, True)]
                    digests = [xxh3_64_intdigest(texts.data[i:j]) for i, j in zip(starts[a], stops[b])]
                    settled = np.stack([ids[a], starts[a] - texts.ends[row[a]], stops[b] - texts.ends[row[b]],
                                        np.array(digests, np.uint64).view(np.int64)])
                    yield _packed([int(group[a[0]])], [-len(a)], [pack(settled.tobytes())])
                sent = np.ones(len(starts), bool)
                sent[later] = False
                order = np.flatnonzero(sent)
                order = order[np.argsort(group[order], kind="stable")]
                cuts = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
                packed = []
                for a, b in zip(cuts, cuts[1:]):
                    part = order[a:b]
                    fields = (np.diff(ids[part], prepend=0).astype(np.int64), (starts - texts.ends[row])[part].astype(np.int32),
                              (anchors - starts)[part].astype(np.uint16), (stops - starts)[part].astype(np.uint16))
                    packed.append(pack(b"".join([*(f.tobytes() for f in fields),
                                                 *(texts.data[i:j] for i, j in zip(starts[part], stops[part]))])))
                yield _packed(group[order][cuts[:-1]], np.diff(cuts), packed)

    return docs.mapInArrow(run, "bucket int, n int, packed binary")


def _held_earlier(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, ids: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which passages equal one of a smaller id, by their text hashes and then their bytes."""
    order = np.lexsort((ids, text))
    head = np.append(True, text[order][1:] != text[order][:-1])
    first = np.empty(len(order), np.int64)
    first[order] = order[head][np.cumsum(head) - 1]
    later = np.flatnonzero(ids[first] < ids)
    sizes = (stops - starts)[later]
    same = sizes == (stops - starts)[first[later]]
    return later[same & _same_bytes(data, starts[later], starts[first[later]], sizes)]


def _packed(buckets, counts, packed: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), pa.array(counts, pa.int32()),
                                       pa.array(packed, pa.binary())], ["bucket", "n", "packed"])


def common_columns(column, order: np.ndarray, length: int) -> np.ndarray:
    """In how many columns from 0 on each row of ``order`` agrees with the one before it."""
    common, alive = np.zeros(len(order), np.int16), np.arange(1, len(order))
    for c in range(length):
        symbols = column(c)
        here, before = symbols[order[alive]], symbols[order[alive - 1]]
        alive = alive[(here == before) & (here > 0)]
        common[alive] += 1
        if not len(alive):
            break
    return common


def _with_partner(text: np.ndarray, starts: np.ndarray, anchors: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Passages that can share a window with another one.

    Half of the bytes that a window has besides its anchor lie on one side of it, so two
    passages with a common window agree there.
    """
    words, half = _words(text), (length - ANCHOR) // 2
    hopeful = np.zeros(len(starts), bool)
    for before, size in ((0, length - half), (half, half + ANCHOR)):
        begin = anchors - before
        inside = np.flatnonzero((begin >= starts) & (begin + size <= stops))
        side = _hashes(words, begin[inside], size)
        order = np.argsort(side)
        equal = side[order][1:] == side[order][:-1]
        hopeful[inside[order[np.append(equal, False) | np.append(False, equal)]]] = True
    return np.flatnonzero(hopeful)


def earlier_windows(text: np.ndarray, starts: np.ndarray, anchors: np.ndarray, stops: np.ndarray,
                    ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte position (exclusive) of each passage that smaller ids hold too.

    Passages lie in ``text`` from ``starts`` to ``stops``. Two windows of one passage
    always overlap, so what is to go is one span; it is empty if nothing is.
    """
    rows = _with_partner(text, starts, anchors, stops, length)
    places, owners = anchors[rows], ids[rows]
    left, right = (starts[rows] - places).astype(np.int16), (stops[rows] - places).astype(np.int16)

    def column(c: int) -> np.ndarray:
        """Symbols at ``c`` from the anchor; 0 outside the passage, which equals nothing."""
        inside = (left <= c) & (c < right)
        return (text[(places + c) * inside].astype(np.uint16) + np.uint16(1)) * inside

    order = np.arange(len(rows))
    for c in range(length - 1, -1, -1):
        order = order[np.argsort(column(c)[order], kind="stable")]
    # The column in which each row first differs from the one before it.
    differs = common_columns(column, order, length)
    first, last = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    for c in range(0, ANCHOR - length - 1, -1):
        if c:
            symbols = column(c)[order]
            moved = np.argsort(symbols, kind="stable")
            same = (symbols[moved][1:] == symbols[moved][:-1]) & (symbols[moved][1:] > 0)
            # Rows that were apart agree as far as all that lay between them did.
            between = np.minimum.reduceat(np.append(differs, c), moved + 1)[:-1] if len(moved) else differs[1:]
            order, differs = order[moved], np.append(c, np.where(same, between, c))[:len(moved)].astype(np.int16)
        head = np.flatnonzero(differs < c + length)
        if len(head) == len(order):
            continue
        least = np.repeat(np.minimum.reduceat(owners[order], head), np.diff(head, append=len(order)))
        gone = order[owners[order] > least]
        last[gone] = np.maximum(last[gone], places[gone] + c + length)
        first[gone] = places[gone] + c
    every = np.zeros((2, len(starts)), np.int64)
    every[:, rows] = first, last
    return every[0], every[1]


def _settle(passages: DataFrame, length: int) -> DataFrame:
    """Spans to remove, from passages that arrive group by group."""
    def settle(kept: list[tuple[int, bytes]]) -> pa.RecordBatch:
        fields: list[list[np.ndarray]] = [[], [], [], [], []]
        for n, raw in kept:
            at = 0
            for field, kind in zip(fields, (np.int64, np.int32, np.uint16, np.uint16)):
                field.append(np.frombuffer(raw, kind, n, at))
                at += field[-1].nbytes
            fields[0][-1] = fields[0][-1].cumsum()
            fields[4].append(np.frombuffer(raw, np.uint8, offset=at))
        ids, places, before, sizes, text = (np.concatenate(field) for field in fields)
        stops = np.cumsum(sizes, dtype=np.int64)
        starts = stops - sizes
        first, last = earlier_windows(text, starts, starts + before, stops, ids, length)
        gone = np.flatnonzero(last)
        digests = [xxh3_64_intdigest(text[i:j]) for i, j in zip(first[gone], last[gone])]
        shift = (places - starts)[gone]
        return _spans(ids[gone], first[gone] + shift, last[gone] + shift, digests)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        group, kept = None, []
        for batch in batches:
            for bucket, n, packed in zip(*(batch.column(c) for c in ("bucket", "n", "packed"))):
                raw = unpack(packed.as_py())
                if n.as_py() < 0:
                    settled = np.frombuffer(raw, np.int64).reshape(4, -1)
                    yield _spans(*settled[:3], settled[3].view(np.uint64))
                    continue
                if kept and bucket != group:
                    yield settle(kept)
                    kept = []
                group = bucket
                kept.append((n.as_py(), raw))
        if kept:
            yield settle(kept)

    return passages.mapInArrow(run, _SPANS)


def _cut(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """``text`` without ``spans``, and the number of runs removed."""
    kept, done, runs = [], 0, 0
    for start, stop in sorted((s["start"], s["stop"]) for s in spans
                              if xxh3_64_intdigest(text[s["start"]:s["stop"]]) == s["digest"] % 2 ** 64):
        if start > done or not runs:
            kept.append(text[done:start])
            runs += 1
        done = max(done, stop)
    return b"".join([*kept, text[done:]]), runs


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove from each text what a document with a smaller ``doc_id`` also holds.

    ``docs`` has ``doc_id`` and ``text``. A byte goes if it lies in ``length`` bytes
    (UTF-8) that also occur, anywhere, in a text with a smaller id; texts are
    compared as they came in. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs removed) and the ``kept`` bytes, which may begin or end within a character.

    NULL texts are empty. Rows without an id stay whole and take nothing from
    others. Rows that share an id do not take from each other.
    """
    if not ANCHOR < length < 2 ** 15:
        raise ValueError(f"length must be over {ANCHOR}")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = _send(known, _rank_classes(known), partitions * GROUPS_PER_PARTITION, length, block_bytes)
    spans = _settle(sent.repartition(partitions, "bucket").sortWithinPartitions("bucket"), length)
    by_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "digest")).alias("spans"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            packed = [compress((text or "").encode()) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "packed"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for packed, spans in zip(batch.column("packed"), batch.column("spans")):
                whole = unpack(packed.as_py())
                kept, runs = _cut(whole, spans.as_py() or [])
                rows.append((len(whole), len(whole) - len(kept), runs, kept))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.mapInArrow(pack, "doc_id long, packed binary").join(by_doc, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
