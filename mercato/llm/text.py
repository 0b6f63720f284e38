"""Column expressions and readers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The ASCII white space that separates words and pads lines.
ASCII_SPACES = " \t\n\x0b\x0c\r"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character unchanged.

    ``lower`` would also change letters such as É, so it serves only texts of
    single-byte characters.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression named inside a lambda function is evaluated again for every
    element; as the lambda's own variable it is evaluated once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def join_row_facts(documents: DataFrame, facts: DataFrame, how: str) -> DataFrame:
    """Join ``documents`` with per-row ``facts``, whose first two columns are
    ``doc_id`` and the text's ``xxhash64``.

    The document's columns come as one struct ``row``, so they never clash
    with those of ``facts``. NULL ids match each other.
    """
    facts = facts.toDF("fact_id", "fact_key", *facts.columns[2:])
    rows = documents.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("fact_id")) & (F.xxhash64("row.text") == F.col("fact_key"))
    return rows.join(facts, same, how)
