"""Landed comma-separated files: one header line, optional double-quote
quoting (embedded quotes doubled) and several spellings of NULL.

Spark's CSV reader accepts one ``nullValue`` token, so every field is read as
text and the NULL spellings are mapped afterwards; the empty field is read as
an empty string (not NULL) first, so that the mapping sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_SPELLINGS = ("NULL", "null", "")


def as_text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether quoted fields of the CSV files under ``path`` span lines: some
    line then holds an odd number of quotes. Other files can be read in parts,
    by several tasks each."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_landing_csv(
    spark: SparkSession, path: str, schema: T.StructType, null_spellings=NULL_SPELLINGS
) -> DataFrame:
    """Typed rows of the CSV files under ``path``.

    Columns follow ``schema`` by position after the header line, which is
    skipped. A field that is exactly one of ``null_spellings`` becomes NULL;
    every other field is kept as written (white space included) and then cast
    to the declared type.
    """
    text = (
        spark.read.schema(as_text_schema(schema))
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", has_broken_lines(spark, path))
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
    return text.select(
        *[
            F.when(F.col(f.name).isin(list(null_spellings)), F.lit(None))
            .otherwise(F.col(f.name))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema.fields
        ]
    )


def write_landing_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as landed CSV: header, quoting where needed, embedded
    quotes doubled and NULL as an empty field."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
