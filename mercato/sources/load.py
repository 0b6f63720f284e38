"""Loading the raw sources into stored raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources.landing import has_broken_lines
from mercato.sources.schemas import RAW_SCHEMAS, SOURCE_TABLES
from mercato.sources.store import TableStore
from mercato.sources.tables import read_table, table_path


class MissingSourceError(FileNotFoundError):
    """A source table is absent; nothing was loaded."""


def missing_sources(spark: SparkSession, data_dir: str, names=SOURCE_TABLES) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    missing = []
    for name in names:
        p = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        if not p.getFileSystem(conf).exists(p):
            missing.append(name)
    return missing


def load_raw_tables(
    spark: SparkSession, data_dir: str, store: TableStore, names=SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Read every source with its declared schema and replace its raw table.

    All sources are checked first, so a missing one stops the load before
    anything is written.
    """
    missing = missing_sources(spark, data_dir, names)
    if missing:
        raise MissingSourceError(f"missing source tables: {', '.join(missing)}")
    return {name: store.replace(f"raw_{name}", read_table(spark, data_dir, name)) for name in names}


def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(table_name, rows_count)`` row per table (name upper-cased) and a TOTAL row."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows_count")).select(F.lit(name.upper()).alias("table_name"), "rows_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # The audit is a handful of rows; the total is a second aggregate over it.
    total = out.agg(F.sum("rows_count").cast("bigint").alias("rows_count")).select(
        F.lit("TOTAL").alias("table_name"), "rows_count"
    )
    return out.unionByName(total)


def raw_load_audit(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Load the ten sources into raw tables and report rows per table."""
    return row_count_audit(load_raw_tables(spark, data_dir, store))


WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Stored types of the inferred column types.
COLUMN_TYPES = {"INTEGER": "bigint", "FLOAT": "double", "VARCHAR": "string"}


def infer_column_types(text: DataFrame) -> dict[str, str]:
    """INTEGER, FLOAT or VARCHAR per column, from every field of a table read as
    text, in one pass. Only a column without empty fields is INTEGER; one with
    nothing but empty fields is FLOAT."""
    facts = []
    for c in text.columns:
        field = F.col(f"`{c}`")
        whole = field.rlike(WHOLE_NUMBER) & field.try_cast("bigint").isNotNull()
        facts.append(F.struct(
            F.bool_and(F.coalesce(whole, F.lit(False))).alias("whole"),
            F.bool_and(field.isNull() | field.rlike(NUMBER)).alias("number"),
        ))
    found = text.agg(F.array(*facts).alias("columns")).first().columns
    # A table without rows has neither.
    return {
        c: "INTEGER" if f.whole else "FLOAT" if f.number is not False else "VARCHAR" for c, f in zip(text.columns, found)
    }


def ingest_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A header CSV file or folder as a raw table.

    With a declared ``schema`` the columns are read by position with those
    names and types; without one the types are inferred from all fields (an
    extra pass over the files). Column names are lower-cased either way, quoted
    fields may span lines, padding inside fields is kept, and only empty fields
    become NULL.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", has_broken_lines(spark, path))
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        df = reader.schema(schema).csv(path)
    else:
        text = reader.csv(path)
        types = infer_column_types(text)
        df = text.select(*[F.col(f"`{c}`").cast(COLUMN_TYPES[kind]).alias(c) for c, kind in types.items()])
    return df.toDF(*[c.strip().lower() for c in df.columns])


def column_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each stored table: its type, the table's rows and
    the column's non-NULL values."""
    names = {stored: kind for kind, stored in COLUMN_TYPES.items()}
    parts = [
        df.agg(F.array(*[
            F.struct(
                F.lit(table.upper()).alias("table_name"), F.lit(c.upper()).alias("column_name"),
                F.lit(names[kind]).alias("column_type"), F.count(F.lit(1)).alias("rows_count"),
                F.count(F.col(f"`{c}`")).alias("filled_count"),
            )
            for c, kind in df.dtypes
        ]).alias("columns")).select(F.inline("columns"))
        for table, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def load_csv_files(
    spark: SparkSession, folder: str, mapping: dict[str, str], store: TableStore, declared: bool = True
) -> dict[str, DataFrame]:
    """Replace the raw table of every file named in ``mapping`` (file name ->
    table name) from ``folder``; column types are declared or inferred.

    Every file is checked first, so a missing one stops the load before
    anything is written.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    missing = []
    for file_name in mapping:
        p = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
        if not p.getFileSystem(conf).exists(p):
            missing.append(file_name)
    if missing:
        raise MissingSourceError(f"missing source files: {', '.join(missing)}")
    tables = {}
    for file_name, table in mapping.items():
        schema = RAW_SCHEMAS.get(table) if declared else None
        df = ingest_csv(spark, f"{folder.rstrip('/')}/{file_name}", schema)
        tables[table] = store.replace(f"raw_{table}", df)
    return tables


def ingest_dataset(
    spark: SparkSession, folder: str, mapping: dict[str, str], store: TableStore, declared: bool = True
) -> DataFrame:
    """Load files as :func:`load_csv_files` does and report rows per table and in total."""
    return row_count_audit(load_csv_files(spark, folder, mapping, store, declared))


__all__ = [
    "RAW_SCHEMAS", "load_raw_tables", "row_count_audit", "raw_load_audit", "ingest_csv", "ingest_dataset",
    "load_csv_files", "column_report",
    "MissingSourceError",
]
