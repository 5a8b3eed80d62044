"""Removal of repeated passages against a brute-force version, on small made-up texts."""

import random

import pytest

from ontime.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, start long, spans string"


def brute_force(rows, length):
    seen = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for p in range(len(t) - length + 1) if i is not None else ():
            w = t[p:p + length]
            seen[w] = min(i, seen.get(w, i))
    out = []
    for i, t in texts:
        gone = bytearray(len(t) + 1)
        for p in range(len(t) - length + 1) if i is not None else ():
            if seen[t[p:p + length]] < i:
                gone[p:p + length] = b"\1" * length
        spans = sum(1 for p in range(len(t)) if gone[p] and (p == 0 or not gone[p - 1]))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, len(t), sum(gone), spans, kept))
    return out


def made_up_rows(seed):
    rng = random.Random(seed)
    words = ["wort", "né", "the", "x", "aaaaaaaa", "—", "lorem", " ", "\n", "zug", "99"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [text(rng.randrange(8, 60)) for _ in range(12)]
    rows = [(i, text(rng.randrange(40)) + "".join(rng.choice(shared)[rng.randrange(9):] + text(3) for _ in range(rng.randrange(4))))
            for i in rng.sample(range(-50, 900), 300)]
    rows += [(i + 1000, t) for i, t in rows[:40]] + [(5000 + i, "q" * n) for i, n in enumerate((49, 50, 51, 400))]
    return rows + [(6000, None), (6001, ""), (None, rows[0][1]), (None, None), rows[0], rows[0], (7, shared[0]), (7, shared[1] * 2)]


@pytest.mark.parametrize("length,block", [(50, 1 << 22), (50, 1000), (20, 1 << 22)])
def test_matches_brute_force(spark, length, block):
    rows = made_up_rows(length + block)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)
    got = sorted((tuple(map(lambda v: bytes(v) if isinstance(v, bytearray) else v, r))
                  for r in remove_repeated_passages(docs, length, block).collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1:]))
    assert got == sorted(brute_force(rows, length), key=lambda r: (r[0] is None, r[0] or 0, r[1:]))


def test_empty_and_very_long_texts(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(docs).count() == 0
    rng = random.Random(1)
    long = "".join(rng.choice("abcdefgh ") for _ in range(5_000_000))
    docs = spark.createDataFrame([(1, long[1_000_000:1_000_060]), (2, long), (3, long)], "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in remove_repeated_passages(docs).drop("kept").collect()}
    assert got == {1: (0, 0), 2: (60, 1), 3: (5_000_000, 1)}
