"""Token alignment against the tokenizer libraries and plain loops, on small made-up texts."""

import os
import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ontime.llm.tokenizer_alignment import Encoder, Side, align_tokens, rate_links, split_words

TEXTS = ["", None, "a", " a", "a ", "  two  blanks   three ", "The cat's tail, 1234 times!", "Schiffe überfahren <|endoftext|> <s> x",
         "line\nbreak\n\n  and\ttab \n end", "日本語 テキスト", "emoji 🙂 é ﬁ", "▁ mark", "nbsp here   x", "\x00\x1c \x1f x",
         "word " * 30, "e" * 700, "' s 's ''s", "tab\t tab", "a ́b"]


def folder():
    return os.environ["TOKENIZER_DIR"]


def plain(rows):
    """Per row: (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)."""
    a_side = Tokenizer.from_file(f"{folder()}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=f"{folder()}/piece_bpe_32k.model")
    a_vocabulary = {i: t for t, i in a_side.get_vocab().items()}
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = dict(zip(map(chr, [*kept, *range(256, 512)]), [*kept, *(b for b in range(256) if b not in kept)]))

    def b_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    counts, found = Counter(), []
    for doc_id, text in rows:
        sides = []
        if text:
            a = a_side.encode(" " + text, add_special_tokens=False).ids
            b = b_side.encode(text)
            sides = [[(i, bytes(byte_of[c] for c in a_vocabulary[i])) for i in a], [(i, b_bytes(i)) for i in b]]
            if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
                sides = []
        spans = []
        for side in sides or [[], []]:
            at, placed = 0, []
            for i, token in side:
                placed.append((i, at, at := at + len(token)))
            spans.append(placed)
        ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = [[[str(i) for i, s, e in side if low <= s and e <= high] for side in spans] for low, high in zip([0, *ends], ends)]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        counts.update(links)
        found.append((doc_id, len(spans[0]), len(spans[1]), len(ends), links, ";".join("|".join(map(",".join, g)) for g in groups)))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(d, a, b, g, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), written)
            for d, a, b, g, links, written in found]


@pytest.mark.parametrize("heavy_share", [1 / 200_000, 0.01, 1.0])
def test_matches_plain_loops(spark, heavy_share):
    rng = random.Random(5)
    words = [" ", "  ", "\n", "naïve", "Straße", "tokenizer", "the", "3.14", "http://x.y", "don't", "ß", "…", "\t", "🙂🙂"]
    rows = list(enumerate(TEXTS)) + [(100 + i, "".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randrange(60))))
                                     for i in range(150)]
    rows += [(None, "without id"), (1, "again"), (1, "again")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, pairs int, _row int").repartition(3)
    made = rate_links(align_tokens(docs, f"{folder()}/byte_bpe_50k.json", f"{folder()}/piece_bpe_32k.model"), heavy_share)
    got = made.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain(rows), key=repr)
    assert rate_links(align_tokens(docs.limit(0), f"{folder()}/byte_bpe_50k.json", f"{folder()}/piece_bpe_32k.model")).count() == 0


def test_each_word_is_encoded_once():
    encoded = []
    tokens = Encoder(Side(lambda words: encoded.extend(words) or [[len(word)] for word in words], []))
    long = "w" * 100
    first, second = tokens.encode([f"a {long}", "a"])[0], tokens.encode([f"{long} b a", ""])[0]
    assert encoded == ["a", long, "b"]
    assert first.to_pylist() == [[1, 100], [1]] and second.to_pylist() == [[100, 1, 1], []]


def test_texts_are_cut_at_single_blanks_only():
    rng = random.Random(7)
    texts = [t for t in TEXTS if t] + ["".join(rng.choices("ab \n\u00a0", k=rng.randrange(1, 12))) for _ in range(2000)]
    assert [split_words(t) for t in texts] == [re.split(r"(?<=\S) (?=\S)", t) for t in texts]
