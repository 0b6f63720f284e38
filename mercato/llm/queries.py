"""The corpus operators applied to the tables of one data folder.

Each function takes ``(spark, data_dir)`` and covers its whole table. Where
an operator returns texts, spans or files, the query returns figures and
digests of them, so that results can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (
    decontamination, line_dedup, near_dedup, packing, quality, secret_scan, source_mixing, substring_dedup, token_store,
    top_k_search, url_filter,
)
from mercato.llm.text import read_corpus_table

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_OF_DOCUMENT = 1
# Wanted shares of all tokens per language.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def _digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its words, those in passages of earlier documents and a
    digest of the rest."""
    kept = substring_dedup.remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _digest(F.col("kept_text")).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = top_k_search.integer_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words inside benchmark windows and the items quoted."""
    found = decontamination.find_contamination(
        read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _digest(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def labelled_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text and language of the documents in the table of labels."""
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id")
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text", F.col("lang").alias("domain"))
    return documents.join(labels, "doc_id", "left_semi").drop("doc_id")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document to meet the wanted language shares."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return source_mixing.mixing_rates(documents, labelled_languages(spark, data_dir), LANGUAGE_SHARES).drop("text_key")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the
    smallest id of each group is kept."""
    groups = near_dedup.near_duplicates(read_corpus_table(spark, data_dir, "documents"), words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the credentials found: counts, spans and a digest of those
    of the base rules."""
    found = secret_scan.find_secrets(read_corpus_table(spark, data_dir, "documents"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]

    def joined(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count_of, base),
        _digest(joined(F.filter("secrets", lambda s: s["kind"].isin(base)))).alias("base_sha256"),
        joined("secrets").alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality classifier keeps, and why."""
    judged = quality.judge_quality(
        read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "labels")
    )
    return judged.drop("text_key")


def tokenised_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to a token store and read each back from it."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    documents = read_corpus_table(spark, data_dir, "documents")
    path = token_store.write_token_store(documents, tokenizer, END_OF_DOCUMENT)
    return token_store.stored_documents(spark.read.schema(token_store.BLOCK_SCHEMA).parquet(path))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines, those dropped as repeats and a digest of the rest."""
    kept = line_dedup.deduplicate_lines(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _digest(F.col("kept_text")).alias("kept_sha256"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding site rule and verdict."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages).drop("url")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences and read back where each
    piece of each document lies."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    path = packing.pack_documents(read_corpus_table(spark, data_dir, "documents"), tokenizer, BYTE_END_OF_DOCUMENT)
    sequences = spark.read.schema(packing.SEQUENCE_SCHEMA).parquet(path)
    pieces = packing.with_step_groups(packing.packed_pieces(sequences), sequences)
    return pieces.select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
        packing.sequence_id().alias("sequence_id"), F.col("offset").cast("long").alias("offset"),
        F.col("size").alias("sequence_length"), "step_group",
    )
