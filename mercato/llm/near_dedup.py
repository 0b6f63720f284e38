"""Near-duplicate detection by MinHash with tensored banding.

A document's table keys combine each of m small MinHash collections with each
of m others, so 2m collections serve m * m tables. Documents that meet in a
table and have alike sketches form candidate groups, and within these every
link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.ranking import asc, global_rank
from mercato.llm.grouping import connected_components, in_bounded_units, map_units
from mercato.llm.shingles import WordHashes, mix, shingle_set
from mercato.session import checkpointed

HASHES_PER_COLLECTION = 3
# Chance that a link of exactly the least similarity meets in no table.
MISSED_LINKS = 2e-4
# Standard deviations by which a sketch may understate the similarity.
SKETCH_MARGIN = 4.3
SKETCHES_PER_UNIT = 20_000
SHINGLES_PER_UNIT = 1_000_000


def collections_for(similarity: float) -> int:
    """Collections on each side of the tables that find all but
    ``MISSED_LINKS`` of the links."""
    return math.ceil(math.log(MISSED_LINKS / 2) / math.log(1 - similarity**HASHES_PER_COLLECTION))


def min_hashes(shingles: np.ndarray, count: int) -> np.ndarray:
    """``count`` independent minima over hashed shingles."""
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 1 << 63, count, dtype=np.uint64) | np.uint64(1)
    out = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        part = shingles[at : at + 2048, None] * factors
        np.minimum(out, (part ^ (part >> np.uint64(31))).min(0), out)
    return out


class SketchGroup:
    """Documents compared by the share of equal one-byte MinHash codes."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, percent: int, least: float):
        self.codes, self.sizes, self.percent, self.least = codes, sizes, percent, least
        self.left = np.arange(len(sizes))

    def claim(self, doc: int) -> np.ndarray:
        """Take the documents that may link with ``doc`` out of those left."""
        sizes, own = self.sizes[self.left], self.sizes[doc]
        alike = 100 * np.minimum(sizes, own) >= self.percent * np.maximum(sizes, own)
        alike &= (self.codes[self.left] == self.codes[doc]).mean(1) >= self.least
        hits, self.left = self.left[alike], self.left[~alike]
        return hits


class ShingleGroup:
    """Documents compared by their full shingle sets."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(numbers, np.cumsum(self.sizes)[:-1])
        self.present = np.zeros(numbers.max() + 1 if len(numbers) else 0, bool)
        self.left, self.numbers = np.arange(len(sets)), numbers

    def claim(self, doc: int) -> np.ndarray:
        """Take the documents that link with ``doc`` out of those left."""
        sizes = self.sizes[self.left]
        starts = np.cumsum(sizes) - sizes
        if len(self.numbers) != sizes.sum():  # some have left since the last call
            self.numbers = np.concatenate([self.sets[i] for i in self.left])
        self.present[self.sets[doc]] = True
        common = np.add.reduceat(self.present[self.numbers], starts, dtype=np.int64)
        self.present[self.sets[doc]] = False
        linked = 100 * common >= self.percent * (sizes + self.sizes[doc] - common)
        hits, self.left = self.left[linked], self.left[~linked]
        return hits


def spanning_edges(group: SketchGroup | ShingleGroup) -> list[tuple[int, int]]:
    """Links that connect all linked members: fewer than there are members."""
    edges = []
    while len(group.left) > 1:
        queue, group.left = [group.left[0]], group.left[1:]
        while queue and len(group.left):
            doc = queue.pop()
            hits = group.claim(doc)
            edges += [(doc, hit) for hit in hits]
            queue += hits.tolist()
    return edges


def _edge_batch(ids: np.ndarray, edges: list[tuple[int, int]]) -> pa.RecordBatch | None:
    if not edges:
        return None
    ends = ids[np.array(edges)]
    return pa.RecordBatch.from_arrays([pa.array(ends.max(1)), pa.array(ends.min(1))], ["a", "b"])


def _sketches(documents: DataFrame, words: int, side: int) -> DataFrame:
    """One row per document: set size, digest of the set, and its sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count = WordHashes(), 2 * side * HASHES_PER_COLLECTION
        for batch in batches:
            rows = []
            for text in batch.column("text").cast(pa.binary()):
                shingles = shingle_set(known.of((text.as_py() or b"").lower().split()), words)
                minima = min_hashes(shingles, count)
                collected = minima.reshape(2 * side, HASHES_PER_COLLECTION)
                halves = np.zeros(2 * side, np.uint64)
                for i in range(HASHES_PER_COLLECTION):
                    halves = mix(halves + collected[:, i])
                codes = (minima >> np.uint64(20)).astype(np.uint8)
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), codes.tobytes(), halves.view(np.int64)))
            sizes, digests, codes, halves = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(codes, pa.binary()), pa.array(halves, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "codes", "halves"],
            )

    schema = "doc_id long, n_shingles long, digest binary, codes binary, halves array<long>"
    return documents.select("doc_id", "text").mapInArrow(sketch, schema)


def _table_keys(sets: DataFrame, side: int) -> DataFrame:
    """``(key, doc)`` for every table in which a document may meet another.

    A table key needs both of its halves, so halves that no other document
    has are left out before they are combined.
    """
    halves = sets.select("doc", F.posexplode("halves").alias("slot", "half"))
    shared = halves.groupBy("slot", "half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    own = halves.join(shared, ["slot", "half"]).groupBy("doc").agg(F.collect_list(F.struct("slot", "half")).alias("halves"))
    first = F.filter("halves", lambda h: h["slot"] < side)
    second = F.filter("halves", lambda h: h["slot"] >= side)
    return own.select("doc", F.explode(first).alias("one"), second.alias("others")).select(
        "doc", "one", F.explode("others").alias("other")
    ).select(F.xxhash64("one", "other").alias("key"), "doc")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document row.

    Two documents link when their sets of ``words``-word shingles (A-Z in lower
    case, words split at ASCII white space) share at least ``percent`` % of
    their union. ``component_id`` is the smallest ``doc_id`` reachable through
    links, itself included. A text of fewer words is one shingle; without
    words a document links with nothing. Rows without an id link with nothing
    and have no component.
    """
    side = collections_for(percent / 100)
    sketches = checkpointed(_sketches(documents, words, side))
    # Documents with equal sets are one member from here on: the smallest id.
    sets = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("doc"), F.first("n_shingles").alias("size"),
        F.first("codes").alias("codes"), F.first("halves").alias("halves"),
    )
    deviation = math.sqrt(percent / 100 * (1 - percent / 100) / (2 * side * HASHES_PER_COLLECTION))
    least = percent / 100 - SKETCH_MARGIN * deviation

    def alike(table: pa.Table) -> pa.RecordBatch | None:
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint8).reshape(table.num_rows, -1)
        return _edge_batch(
            table["doc"].to_numpy(), spanning_edges(SketchGroup(codes, table["size"].to_numpy(), percent, least))
        )

    keyed = in_bounded_units(_table_keys(sets, side).withColumn("one", F.lit(1)), "key", "doc", "one", SKETCHES_PER_UNIT)
    met = keyed.join(sets.select("doc", "size", "codes"), "doc").select("unit", "doc", "size", "codes")
    groups = connected_components(map_units(met, ["doc"], alike, "a long, b long"))
    # The smallest node of a group has no row of its own there.
    groups = groups.union(groups.select("component", "component").distinct()).toDF("doc", "group")
    members = groups.join(sets.select("doc", "size"), "doc")
    units = in_bounded_units(members, "group", "doc", "size", SHINGLES_PER_UNIT).select("unit", "doc")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc"), "text")

    def linked(table: pa.Table) -> pa.RecordBatch | None:
        known = WordHashes()
        sets = [shingle_set(known.of((t or b"").lower().split()), words) for t in table["text"].cast(pa.binary()).to_pylist()]
        return _edge_batch(table["doc"].to_numpy(), spanning_edges(ShingleGroup(sets, percent)))

    components = connected_components(map_units(units.join(texts, "doc"), ["doc"], linked, "a long, b long"))
    # A large set of copies shares one digest; adaptive execution splits it.
    owners = sets.select(F.col("digest").alias("_digest"), "doc").join(
        components, F.col("doc") == F.col("node"), "left"
    ).select("_digest", F.coalesce("component", "doc").alias("component"))
    same_set = (sketches["digest"] == F.col("_digest")) & (sketches["n_shingles"] > 0) & sketches["doc_id"].isNotNull()
    return sketches.join(owners, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_first(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group of near duplicates,
    with all its columns. Rows without an id stay. Rows that share an id are
    documents of their own, so one of equal rows stays."""
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("number"))
    shared = rows.where("number IS NOT NULL").groupBy("number").count().where("count > 1")
    if not shared.isEmpty():  # places in the order of ids tell all rows apart
        placed = global_rank(rows.withColumn("key", F.xxhash64("row.text")), [asc("number"), asc("key")], "place", None)
        rows = placed.select("row", F.when(F.col("number").isNotNull(), F.col("place")).alias("number"))
    copies = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"), words, percent)
    copies = copies.where("doc_id > component_id").select(F.col("doc_id").alias("copy"))
    return rows.join(copies, F.col("number") == F.col("copy"), "left_anti").select("row.*")
