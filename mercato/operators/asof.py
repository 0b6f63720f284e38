"""As-of joins: each row with the version that was valid at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, at: str, history: DataFrame, key: str) -> DataFrame:
    """``rows`` with a struct ``version``: the row of ``history`` with the same
    ``key`` and ``valid_from <= at < valid_to``, or NULL.

    The intervals of one key must not overlap; an open one has no ``valid_to``.
    Rows and versions are sorted together by time and each row takes the last
    version before it, so the work grows with their number and not with the
    pairs of them. Every row appears once, also without a key or time.
    """
    version = F.struct(*history.columns)
    # At equal times a version comes first.
    timeline = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_kind"), F.struct("*").alias("_row")).unionByName(
        history.select(F.col(key).alias("_key"), F.col("valid_from").alias("_at"), F.lit(0).alias("_kind"), version.alias("_version")),
        allowMissingColumns=True,
    )
    # Rows that can match nothing are spread out instead of meeting under one NULL.
    spread = F.when(F.col("_key").isNull() | F.col("_at").isNull(), F.xxhash64("_row"))
    before = Window.partitionBy("_key", spread).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last("_version", ignorenulls=True).over(before)
    matched = timeline.withColumn("_latest", latest).where("_kind = 1")
    valid = F.col("_latest.valid_to").isNull() | (F.col("_latest.valid_to") > F.col("_at"))
    return matched.select("_row.*", F.when(valid & F.col("_at").isNotNull(), F.col("_latest")).alias("version"))
