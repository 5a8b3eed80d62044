"""Token ids against the tokenizer libraries, on made-up odd texts."""

import base64
import hashlib
import os
import struct
import zlib

import pytest
import tiktoken
from tokenizers import Tokenizer

from ontime.llm import byte_bpe, token_files

TEXTS = [None, "", " ", "Hello world's  end\n\n x", "ÄÖ ß ﬁ é ́x", "a" * 5000, "日本語 مرحبا 🙂🙂", "x\x1cy z w\t",
         "don't I'LL 12345 $$$ <|endoftext|>", "the the the",
         "Ends<|endoftext|>Begins", "É <|startoftext|>", "<|ENDOFTEXT|> <|endoftext |>"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def _folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_matches_tiktoken_and_round_trips(docs):
    path = _folder("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.round_trip(docs, path).collect():
        text = TEXTS[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_perfect_hash_is_minimal():
    tokens = [bytes([i, j]) for i in range(40) for j in range(40)]
    table = byte_bpe.PerfectHash(tokens)
    assert sorted(table.slots) == list(range(len(tokens)))
    assert all(table.rank(t) == i for i, t in enumerate(tokens)) and table.rank(b"other") == -1


@pytest.mark.parametrize("encoding", list(token_files.ENCODINGS))
def test_token_files(spark, docs, tmp_path, encoding):
    path, tokenizer = str(tmp_path / "tokens"), Tokenizer.from_file(_folder("word_bpe_49k.json"))
    token_files.write_token_files(docs, path, _folder("word_bpe_49k.json"), 1, encoding)
    start = 0
    rows = sorted(token_files.token_index(spark, path).collect())
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert [r.token_ids for r in token_files.read_token_ids(spark, path, [1]).collect()] == [[1]]


class _Counting:
    """A tokenizer that counts the lines it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.lines = tokenizer, 0

    def encode_batch_fast(self, lines, **options):
        self.lines += len(lines)
        return self.tokenizer.encode_batch_fast(lines, **options)


def test_new_words_are_encoded_many_at_a_time():
    with open(_folder("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    tokenizer = encoder.tokenizer
    encoder.tokenizer = _Counting(tokenizer)
    # Made-up words; normalising takes one letter of the last text apart.
    texts = [" ".join(a + b + c for b in "aeiouäé" for c in "lmnrst") for a in "bcdfghk"] + ["", "a\u0958b İx 12 dal"]
    made = encoder.encode(texts).to_pylist()
    assert made == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.tokenizer.lines < 100
    assert encoder.encode(texts).to_pylist() == made


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert byte_bpe.round_trip(none, _folder("byte_bpe_50k.tiktoken")).count() == 0
    token_files.write_token_files(none, str(tmp_path / "t"), _folder("word_bpe_49k.json"), 1)
    assert token_files.token_index(spark, str(tmp_path / "t")).count() == 0
