"""A training corpus from raw documents, in five stages.

Low-quality and toxic documents go, one document of each group of near copies
stays, documents that quote the benchmark go, languages are mixed to wanted
shares of tokens, and the rest is stored as packed token ids. Each stage
takes ``(spark, docs, data_dir)``; its result is written before the next one
reads it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import decontamination, near_dedup, quality, queries, source_mixing, token_store
from mercato.llm.text import read_corpus_table
from mercato.session import shared_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_corpus_table(spark, data_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return near_dedup.keep_first(docs)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that quote a benchmark item."""
    return decontamination.remove_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Use each document as often as the wanted language shares ask for."""
    return source_mixing.mix(docs, queries.labelled_languages(spark, data_dir), queries.LANGUAGE_SHARES)


def store_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token store; one row per stored document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    path = token_store.write_token_store(docs, tokenizer, queries.END_OF_DOCUMENT)
    stored = spark.read.schema(token_store.BLOCK_SCHEMA).parquet(path)
    return token_store.stored_documents(stored).withColumn("store", F.lit(path))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_quotes),
    ("mixing to target weights", mix_languages),
    ("token store", store_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``. Stage results go to a new
    folder in the cluster's shared folder."""
    folder = f"{shared_dir(spark)}/mercato/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_corpus_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, data_dir)
        path = f"{folder}/{number}"
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
