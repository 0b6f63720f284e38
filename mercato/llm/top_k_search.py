"""Exact top-k search by inner product without random access.

Candidates are dealt into blocks, and each block keeps one sorted list per
dimension. A search reads all lists from both ends, a stretch at a time. What
has been read bounds every score from below and above; once no vector outside
a query's best k can still reach them, reading stops and only the vectors
within the bounds get their final scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 4096
# Queries that meet a block of candidates together, and those scored at once.
QUERIES_PER_VISIT = 32768
QUERIES_PER_BLOCK = 1024
# The most tasks of one search; with more visits, each gets several.
MOST_TASKS = 2000
SCALE = 256
# Shares of each list read before the bounds are looked at again, to the end
# where they do not decide earlier.
STRETCHES = (0.25, 0.5, 0.75, 0.9, 1.0)


def integer_vectors(embeddings: DataFrame, *others: str, scale: int = SCALE) -> DataFrame:
    """``vec_id``, the columns ``others`` and ``vector``: ``floor(scale * x)`` of
    each component x. Vectors that are NULL or hold a NULL or non-finite
    component are left out; shorter ones are filled up with zeros."""
    usable = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    longest = embeddings.agg(F.max(F.size("embedding"))).scalar()
    missing = F.array_repeat(F.lit(0.0), longest - F.size("embedding"))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        "vec_id", *others, F.concat(whole, missing).alias("vector")
    )


class SortedLists:
    """A block of vectors (n x d) with one ascending list per dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.n = len(vectors)

    def bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible scores after ``depth`` entries of each
        end of each list have been read."""
        seen = np.zeros(self.vectors.shape, bool)
        np.put_along_axis(seen, self.order[:depth], True, 0)
        np.put_along_axis(seen, self.order[self.n - depth :], True, 0)
        # An unread component lies between the last entries read at both ends.
        low = np.take_along_axis(self.vectors, self.order[depth - 1 : depth], 0) * queries
        high = np.take_along_axis(self.vectors, self.order[self.n - depth : self.n - depth + 1], 0) * queries
        unread = (~seen).astype(np.float64).T
        read = queries @ np.where(seen, self.vectors, 0.0).T
        return read + np.minimum(low, high) @ unread, read + np.maximum(low, high) @ unread


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, lists: SortedLists, ids: np.ndarray, k: int
) -> Iterator[tuple[int, int, int]]:
    """``(query id, vector id, score)`` of each query's k best vectors of one
    block, ties to the smaller id, the query itself left out."""
    own = query_ids[:, None] == ids[None, :]
    possible = ~own
    for share in STRETCHES:
        depth = int(lists.n * share / 2)
        if depth < 1 or lists.n <= k + 1:
            continue
        low, high = lists.bounds(queries, depth)
        low[own] = -np.inf
        kth = np.partition(low, lists.n - k, axis=1)[:, lists.n - k]
        possible &= high >= kth[:, None]
        if possible.sum() <= 4 * k * len(queries):
            break
    for q, row in enumerate(possible):
        left = np.flatnonzero(row)
        scores = lists.vectors[left] @ queries[q]
        for i in np.lexsort((ids[left], -scores))[:k]:
            yield int(query_ids[q]), int(ids[left[i]]), int(scores[i])


def _unpacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows.column("vector").combine_chunks()
    return rows.column("vec_id").to_numpy(), vectors.flatten().to_numpy().reshape(len(vectors), -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k
    vectors with the greatest inner product with each query.

    Both inputs have ``vec_id`` and ``vector`` (whole numbers as doubles, all
    of one length). A query never finds the vectors that share its id; ties
    go to the smaller id. With fewer than k other vectors all are returned;
    without any the query has no row.
    """
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    parts = max(1, -(-queries.count() // QUERIES_PER_VISIT))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def visits(rows: DataFrame, block: Column, part: Column) -> GroupedData:
        # One vector a row, so that no row grows with the blocks.
        rows = rows.select("vec_id", "vector", block.alias("block")).withColumn("part", part)
        return rows.repartition(min(2 * blocks * parts, MOST_TASKS), "block", "part").groupBy("block", "part")

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(candidates) and len(asked):
            ids, matrix = _unpacked(candidates)
            query_ids, wanted = _unpacked(asked)
            lists = SortedLists(matrix)
            for start in range(0, len(query_ids), QUERIES_PER_BLOCK):
                some = slice(start, start + QUERIES_PER_BLOCK)
                found.extend(search_block(wanted[some], query_ids[some], lists, ids, k))
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    # Every part of the queries visits every block of candidates.
    found = visits(vectors, dealt(blocks), everywhere(parts)).cogroup(
        visits(queries, everywhere(blocks), dealt(parts))
    ).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
