"""The operators applied to whole tables of a folder of Parquet files.

Each function takes the session and the folder, and returns one row per
document, page or query with counts and digests of what the operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.llm import (byte_bpe, exact_dedup, html_text, mixing, ngram_join, repeated_passages, secret_scan,
                        token_files, tokenizer_alignment, topk_search, whitening)
from ontime.llm import personal_data as pii
from ontime.llm import toxicity as toxic


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return byte_bpe.round_trip(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document to token files and say where its ids lie in them."""
    return token_files.write_and_index(
        _table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document by the default mix, in training order."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken",
                        F.try_element_at("positions", F.lit(1)).alias("first_position"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = toxic.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= toxic.TOXIC_FROM).cast("int").alias("predicted"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(_table(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all vectors."""
    return topk_search.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def ngram_links(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.link_documents(_table(spark, folder, "documents"), words=3, percent=90)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with their places; values are digested."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    return found.withColumn("value_sha256", F.sha2("value", 256)).drop("value")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    found = pii.find_personal_data(_table(spark, folder, "documents"))
    counts = [pii.count_of(kind, F.col("base")).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.written(F.col("base")), 256).alias("base_sha256"),
                        pii.written(F.col("spans")).alias("spans"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in every document."""
    aligned = tokenizer_alignment.align_tokens(
        _table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return tokenizer_alignment.rate_links(aligned.withColumn("groups", digest)).withColumnRenamed("groups", "groups_sha256")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of every vector."""
    made = whitening.whitened_components(_table(spark, folder, "embeddings"), components=32)
    return made.withColumn("deviation", F.col("deviation").try_cast("long"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte passages of earlier ones."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"), length=50)
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
