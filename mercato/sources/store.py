"""Stored tables: Parquet folders under one root, replaced as a whole or by
partition.

A :class:`TableStore` owns its root: :meth:`TableStore.create` makes a new,
uniquely named folder under a shared location, and every replace happens
inside it, so a job never deletes data it did not write itself. A store
opened on an existing root replaces only tables it wrote in the same run,
unless the caller opts in with ``allow_replace=True`` (for example to keep
loading one fact table incrementally across runs). Writes go
through Spark's writers, so they are distributed and a failed task is
retried; partitioned tables are replaced one partition at a time with
dynamic partition overwrite.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mercato.session import shared_dir


# The folder name of rows whose partition column is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Keys are random hexadecimal text, which Parquet's default codec keeps at full size.
COMPRESSION = "zstd"


@dataclass
class TableStore:
    spark: SparkSession
    root: str
    allow_replace: bool = False
    # Schemas of the tables written through this store: an empty table has no
    # data file to read a schema from.
    schemas: dict = field(default_factory=dict)

    def _check_replace(self, name: str) -> None:
        if name not in self.schemas and not self.allow_replace and self.exists(name):
            raise FileExistsError(
                f"{self.path(name)} was not written by this store; open the store with "
                "allow_replace=True to replace existing tables"
            )

    @classmethod
    def create(cls, spark: SparkSession, purpose: str, base: str | None = None) -> "TableStore":
        """A new store in a fresh folder ``<base>/mercato/<purpose>-<id>``;
        ``base`` defaults to the cluster's shared folder."""
        base = (base or shared_dir(spark)).rstrip("/")
        return cls(spark, f"{base}/mercato/{purpose}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name``, replacing all of it, and return the stored table."""
        self._check_replace(name)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self.schemas[name] = self._stored_schema(df, partition_by)
        return self.read(name)

    @staticmethod
    def _stored_schema(df: DataFrame, partition_by):
        """Columns as they read back: partition columns move to the end."""
        parts = partition_by or []
        fields = [f for f in df.schema.fields if f.name not in parts]
        fields += [df.schema[p] for p in parts]
        return StructType(fields)

    def replace_partitions(self, name: str, df: DataFrame, partition: str, touched: list) -> DataFrame:
        """Rewrite the partitions ``touched`` (values of the column
        ``partition``, few enough to list), also those that ``df`` has no rows for."""
        self._check_replace(name)
        filled = {r[0] for r in df.select(partition).distinct().collect()}
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", COMPRESSION)
            .partitionBy(partition)
            .parquet(self.path(name))
        )
        # Dynamic overwriting skips partitions without rows; each gets an empty file.
        for value in set(touched) - filled:
            folder = f"{partition}={NULL_PARTITION if value is None else value}"
            empty = df.drop(partition).limit(0).coalesce(1).write.mode("overwrite")
            empty.option("partitionOverwriteMode", "static").parquet(f"{self.path(name)}/{folder}")
        return self.read(name)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        """Whether a write of the table has completed; one that failed halfway
        leaves no success marker."""
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path(name), "_SUCCESS")
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        schema = schema or self.schemas.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))
