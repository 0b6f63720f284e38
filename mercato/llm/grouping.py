"""Distributed helpers for operators that link rows: groups of bounded size,
and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import checkpointed


def in_bounded_units(rows: DataFrame, group: str, member: str, weight: str, limit: int) -> DataFrame:
    """Rows of groups with two members or more, with a ``unit`` to work on.

    A group whose total ``weight`` is within ``limit`` is one unit. A heavier
    one is cut into blocks of about that weight, and each pair of blocks is a
    unit, so every two members of a group meet in at least one unit and no
    task has to hold a whole group.
    """
    totals = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("_members"), F.ceil(F.sum(weight) / limit).cast("int").alias("_blocks")
    ).where("_members > 1")
    block = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    return (
        rows.join(totals.drop("_members"), group)
        .withColumn("_block", block)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("unit", F.xxhash64(group, F.least("_block", "_other"), F.greatest("_block", "_other")))
        .drop("_blocks", "_block", "_other")
    )


def map_units(
    rows: DataFrame, order: list[str], work: Callable[[pa.Table], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Apply ``work`` to the rows of each ``unit``, sorted by ``order``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            units = batch.column("unit").to_numpy()
            cuts = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1).tolist(), len(units)]
            for start, end in zip(cuts, cuts[1:]):
                if held and start == 0 and held[-1].column("unit")[0].as_py() != units[0]:
                    yield from done(held)
                    held = []
                held.append(batch.slice(start, end - start))
                if end < len(units):
                    yield from done(held)
                    held = []
        if held:
            yield from done(held)

    def done(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = work(pa.Table.from_batches(held))
        if out is not None and out.num_rows:
            yield out

    return rows.repartition("unit").sortWithinPartitions("unit", *order).mapInArrow(run, schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for edges
    ``(a, b)`` with a > b.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest it knows. Every path
    shrinks quickly and the number of edges never grows.
    """
    edges = checkpointed(edges.distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, F.col("u") == F.col("w")).select(F.col("v").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy(F.col("a").alias("w")).agg(F.min("b").alias("m"))
        smaller = larger.join(least, F.col("a") == F.col("w")).select("a", "b", "m")
        edges = checkpointed(
            smaller.select("a", F.col("m").alias("b")).union(smaller.where("b > m").select("b", "m")).distinct()
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "component")
        state = now
