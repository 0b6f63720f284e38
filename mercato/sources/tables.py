"""Reading raw tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from mercato.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Nothing is inferred: the reader skips the footer scan that schema
    inference needs, and only the declared columns reach the plan, so column
    pruning and filter pushdown apply to them as usual.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass
class RawTables:
    """Lazily read raw tables of one data folder."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return self[name]
