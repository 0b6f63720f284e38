"""Hard negatives for contrastive training: for each anchor and each of its
nearest rows of the same label, the best rows of other labels whose score lies
in a window below that positive's.

Vectors are stored by their nearest reference direction and sorted by the
angle to it. By the triangle inequality, an anchor's own angle to that
direction bounds its angle to a whole run of stored vectors from below and
above. Cosine times norms, widened by what rounding can change, then bounds
their scores, and only runs that can reach into a wanted window are scored, in
whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import checkpointed

# Reference directions are a sample of this many rows.
REFERENCES = 32
BLOCK_VECTORS = 4096
ANCHORS_PER_BLOCK = 1024
RUN_VECTORS = 256
# More than rounding can change an angle, and a cosine.
ANGLE_MARGIN, COSINE_MARGIN = 1e-6, 1e-9
NO_MATCH = np.iinfo(np.int64).min


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles between each vector and each direction; a zero vector has none,
    so any angle does."""
    norms = np.linalg.norm(vectors, axis=1)[:, None] * np.linalg.norm(directions, axis=1)
    return np.arccos(np.clip(vectors @ directions.T / np.maximum(norms, 1e-300), -1, 1))


def score_bounds(
    anchor_angles: np.ndarray, anchor_norms: np.ndarray, run_angles: np.ndarray, run_norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with a run of vectors,
    from their angles to the run's reference direction."""
    nearest = np.maximum(anchor_angles - run_angles.max(), run_angles.min() - anchor_angles) - ANGLE_MARGIN
    farthest = anchor_angles + run_angles.max() + ANGLE_MARGIN
    highest = np.cos(np.clip(nearest, 0, np.pi)) + COSINE_MARGIN
    lowest = np.cos(np.clip(farthest, 0, np.pi)) - COSINE_MARGIN
    least, greatest = anchor_norms * run_norms.min(), anchor_norms * run_norms.max()
    low = np.where(lowest < 0, lowest * greatest, lowest * least)
    return low, np.where(highest < 0, highest * least, highest * greatest)


def best_in_windows(anchors: dict, block: dict, k: int, same_label: bool) -> Iterator[tuple[int, int, int, int]]:
    """``(anchor, window, row, score)`` of each anchor's ``k`` best rows of one
    block in each of its score windows, ties to the smaller id.

    ``anchors`` has id, label, vector, the windows' ``low`` and ``high`` (one
    column each) and the ``angle`` to the block's reference; ``block`` has id,
    label, vector and ascending ``angle``.
    """
    n_anchors, n_windows = anchors["low"].shape
    n = len(block["id"])
    # One number orders rows by score, then by id.
    by_id = np.empty(n, np.int64)
    by_id[np.argsort(block["id"], kind="stable")] = np.arange(n - 1, -1, -1)
    rows = np.argsort(-by_id)
    best = np.full((n_anchors, n_windows, k), NO_MATCH)
    anchor_norms, norms = (np.linalg.norm(x["vector"], axis=1) for x in (anchors, block))
    for start in range(0, n, RUN_VECTORS):
        run = slice(start, start + RUN_VECTORS)
        low, high = score_bounds(anchors["angle"], anchor_norms, block["angle"][run], norms[run])
        worst = best.min(axis=2)
        wanted = (anchors["low"] <= high[:, None]) & (anchors["high"] >= low[:, None])
        wanted &= (worst == NO_MATCH) | (high[:, None] >= worst // n)
        asked = np.flatnonzero(wanted.any(axis=1))
        if not len(asked):
            continue
        scores = np.rint(anchors["vector"][asked] @ block["vector"][run].T).astype(np.int64)
        fits = (anchors["label"][asked, None] == block["label"][run]) == same_label
        fits &= anchors["id"][asked, None] != block["id"][run]
        keys = scores * n + by_id[run]
        for window in range(n_windows):
            inside = fits & (scores >= anchors["low"][asked, window, None]) & (scores <= anchors["high"][asked, window, None])
            found = np.concatenate([best[asked, window], np.where(inside, keys, NO_MATCH)], axis=1)
            best[asked, window] = np.partition(found, found.shape[1] - k, axis=1)[:, -k:]
    for anchor, window, place in zip(*np.nonzero(best != NO_MATCH)):
        score, position = divmod(int(best[anchor, window, place]), n)
        yield int(anchors["id"][anchor]), int(window), int(block["id"][rows[n - 1 - position]]), score


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of the rows that take part: none of
    them NULL, and one row per id (the smallest)."""
    known = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    return known.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def angle_index(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The vectors in blocks by nearest reference direction, each sorted by the
    angle to it, and the directions.

    A direction that attracts many vectors gets several blocks.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).select("vector").collect()
    directions = np.array([row.vector for row in sample], float)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                to_each = angles(_matrix(batch.column("vector")), directions)
                reference = to_each.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(reference, pa.int32()), pa.array(to_each.min(axis=1))],
                    ["vec_id", "label", "vector", "reference", "angle"],
                )

    stored = checkpointed(
        vectors.mapInArrow(nearest, "vec_id long, label int, vector array<double>, reference int, angle double")
    )
    sizes = stored.groupBy("reference").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("blocks"))
    # One row per direction.
    parts = stored.join(F.broadcast(sizes), "reference").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    rows = F.sort_array(F.collect_list(F.struct("angle", "vec_id", "label", "vector")))
    return parts.groupBy("reference", "part").agg(rows.alias("rows")), directions


def _best_rows(index: DataFrame, directions: np.ndarray, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor_id``, ``window`` (its place among the anchor's), ``vec_id``,
    ``score`` and ``rank`` of the best rows per anchor and window. ``anchors``
    has ``vec_id``, ``label``, ``vector`` and ``windows``, an array of score
    ranges ``low`` and ``high``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, asked = batch.column("rows")[i].values, batch.column("anchors")[i].values
                block = {name: rows.field(name).to_numpy() for name in ("angle", "label")}
                block |= {"id": rows.field("vec_id").to_numpy(), "vector": _matrix(rows.field("vector"))}
                windows, counts = asked.field("windows"), np.diff(asked.field("windows").offsets.to_numpy())
                # Anchors with fewer windows get empty ones.
                low, high = (np.full((len(asked), counts.max()), edge) for edge in (np.inf, -np.inf))
                there = np.arange(counts.max()) < counts[:, None]
                low[there], high[there] = (windows.flatten().field(edge).to_numpy() for edge in ("low", "high"))
                own = {"id": asked.field("vec_id").to_numpy(), "label": asked.field("label").to_numpy()}
                own |= {"vector": _matrix(asked.field("vector")), "low": low, "high": high}
                reference = directions[batch.column("reference")[i].as_py()]
                own["angle"] = angles(own["vector"], reference[None])[:, 0]
                found = list(best_in_windows(own, block, k, same_label))
                columns = zip(*found) if found else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["anchor_id", "window", "vec_id", "score"]
                )

    blocks = max(1, -(-anchors.count() // ANCHORS_PER_BLOCK))
    packed = anchors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("asked")).agg(
        F.collect_list(F.struct("vec_id", "label", "vector", "windows")).alias("anchors")
    )
    # Every block of anchors visits every block of vectors.
    visits = index.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(packed, "asked")
    found = visits.select("reference", "rows", "anchors").mapInArrow(
        search, "anchor_id long, window long, vec_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (whole numbers as
    doubles, all of one length); ``is_anchor`` is a condition on them. The score of two rows is
    their inner product, ties go to the smaller id. A positive is one of the
    anchor's best other rows of the same label; its negatives are the best rows
    of other labels that score from ``low`` to ``high`` percent of it. Anchors
    without a positive, and positives without a negative, have no row. For NULLs
    and repeated ids see :func:`usable_vectors`.
    """
    rows = checkpointed(usable_vectors(vectors))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if rows.isEmpty():
        return vectors.sparkSession.createDataFrame([], schema)
    index, directions = angle_index(rows)
    index = checkpointed(index)
    anchors = rows.where(is_anchor)
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    best = _best_rows(index, directions, anchors.withColumn("windows", everything), positives, same_label=True)
    best = checkpointed(best.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("positive_id"), "score"))).alias("positives")
    ))
    score = lambda p: p["score"].cast("double")
    windows = F.transform("positives", lambda p: F.struct(
        F.ceil(score(p) * low / 100).cast("double").alias("low"), F.floor(score(p) * high / 100).cast("double").alias("high")
    ))
    asked = anchors.join(best, anchors.vec_id == best.anchor_id).select("vec_id", "label", "vector", windows.alias("windows"))
    found = _best_rows(index, directions, asked, negatives, same_label=False)
    positive = F.col("positives")[F.col("window").cast("int")]
    return found.join(best, "anchor_id").select(
        "anchor_id", positive["positive_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
