"""Mixing to target weights: how often to use each document so that the
corpus meets wanted token shares per domain.

Documents belong to domains softly: a naive Bayes model of labelled texts
gives each document a probability per domain. Non-negative document rates are
then found by gradient steps on the squared gap between expected and wanted
domain tokens; the sum of all steps is projected to rates of 0 or more. Every
step is one aggregate over the stored memberships; only sums per domain reach
the driver. Only built-in functions run.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.text import join_row_facts
from mercato.session import checkpointed

WORD_BUCKETS = 4096
# Labelled texts the model is fitted on, at most about this many.
TRAINING_DOCUMENTS = 20_000
# Words of one text are not independent; a long one counts as so many.
EVIDENCE_WORDS = 30
MAX_STEPS = 60
TOLERANCE = 1e-4
# Weight of the gap to the targets against changes of the rates, as its inverse:
# small, so that rates change as much as the targets need.
SLACK = 1e-8
# A document fits a domain when this much likelier of it than an even guess.
CLEARLY = 1e-6
# Share of each word's probability that is spread evenly over all buckets.
SMOOTHING = 0.01


def _words(rows: DataFrame) -> DataFrame:
    """``text`` replaced by one row per word with its ``bucket``; NULL for none."""
    word = F.explode_outer(F.filter(F.split("text", r"\s+"), lambda w: w != "")).alias("word")
    words = rows.select(*[c for c in rows.columns if c != "text"], word)
    bucket = F.when(F.col("word").isNotNull(), F.pmod(F.xxhash64(F.lower("word")), F.lit(WORD_BUCKETS)).cast("int"))
    return words.withColumn("bucket", bucket).drop("word")


def _word_weights(labelled: DataFrame, domains: list[str]) -> np.ndarray:
    """Log-probability of every word bucket in every domain."""
    known = labelled.where(F.col("domain").isin(domains) & F.col("text").isNotNull())
    share = min(1.0, TRAINING_DOCUMENTS / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    counts = np.zeros((len(domains), WORD_BUCKETS))
    uses = _words(sample.select("domain", "text")).where("bucket IS NOT NULL").groupBy("domain", "bucket").count()
    for row in uses.collect():  # at most one row per domain and bucket
        counts[domains.index(row["domain"]), row["bucket"]] = row["count"]
    shares = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    return np.log((1 - SMOOTHING) * shares + SMOOTHING / WORD_BUCKETS)


def domain_memberships(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_tokens`` and ``p``, one probability per
    domain in order, summing to 1. A text without words belongs to all alike.
    Rows equal in id and text are one row."""
    weights = _word_weights(labelled, domains)
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    scores = [
        F.avg(F.element_at(F.lit([float(x) for x in w]), F.col("bucket") + 1)).alias(f"s{k}") for k, w in enumerate(weights)
    ]
    scored = _words(rows).groupBy("doc_id", "text_key").agg(F.count("bucket").alias("n_tokens"), *scores)
    each = [F.coalesce(f"s{k}", F.lit(0.0)) for k in range(len(domains))]
    evidence = F.least(F.col("n_tokens"), F.lit(EVIDENCE_WORDS))
    odds = F.array(*[F.exp((s - F.greatest(*each, F.lit(-1e9))) * evidence) for s in each])
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    return scored.select("doc_id", "text_key", "n_tokens", odds.alias("odds")).select(
        "doc_id", "text_key", "n_tokens", F.transform("odds", lambda x: x / total).alias("p")
    )


def _held_domains(memberships: DataFrame, count: int) -> list[int]:
    """Numbers of the domains that some document with words fits."""
    most = memberships.where("n_tokens > 0").agg(*[F.max(F.col("p")[k]) for k in range(count)]).first()
    return [k for k, x in enumerate(most) if (x or 0.0) > 1 / count + CLEARLY]


def _within(held: list[int], count: int) -> Column:
    """Memberships ``p`` shared among the ``held`` domains only."""
    total = sum((F.col("p")[k] for k in held), F.lit(0.0))
    return F.array(*[F.col("p")[k] / total if k in held else F.lit(0.0) for k in range(count)])


def _steps_to_rate(memberships: DataFrame, targets: np.ndarray) -> Column:
    """The rate of a document as an expression of its memberships ``p``.

    A rate is 1 plus the memberships times one number per domain, or 0 if that
    is negative. The numbers minimise a convex function, so steps that lower
    it lead to the one solution: the rates nearest to 1 that meet the targets,
    or come as near to them as possible. The documents in use share one small
    matrix, whose inverse makes the full step the right length.
    """
    p = [F.col("p")[k] for k in range(len(targets))]
    tokens = F.col("n_tokens")
    total = memberships.agg(F.sum("n_tokens")).first()[0]
    if not total:
        return F.lit(1.0)

    def rate(pull: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), sum((a * float(x) for a, x in zip(p, pull)), F.lit(1.0)))

    def look(pull: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The function's value, slope and curvature."""
        used = memberships.withColumn("rate", rate(pull)).where("rate > 0")
        weight = F.col("rate") * tokens
        sums = used.agg(
            F.sum(F.col("rate") * weight), *[F.sum(weight * a) for a in p], *[F.sum(tokens * a * b) for a in p for b in p]
        ).first()
        sums = np.array([x or 0.0 for x in sums]) / total
        value = sums[0] / 2 - targets @ pull + SLACK / 2 * pull @ pull
        slope = sums[1 : len(p) + 1] - targets + SLACK * pull
        return value, slope, sums[len(p) + 1 :].reshape(len(p), -1) + SLACK * np.eye(len(p))

    pull, size = np.zeros(len(p)), 1.0
    value, slope, curvature = look(pull)
    for _ in range(MAX_STEPS):
        if np.abs(slope).max() <= TOLERANCE:
            return rate(pull)
        step = np.linalg.solve(curvature, slope)
        tried = look(pull - size * step)
        if tried[0] < value - 1e-4 * size * (slope @ step):
            pull, size = pull - size * step, 1.0
            value, slope, curvature = tried
        else:
            size /= 2
    raise RuntimeError(f"the mixing rates have not settled after {MAX_STEPS} steps")


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_tokens``, ``p_<domain>``, ``rate`` and ``copies``.

    ``labelled`` has ``text`` and ``domain``; ``targets`` gives each domain's
    wanted share of all tokens. Domains that no document fits are left out:
    their ``p`` is 0, and the other targets are scaled to sum to 1. The rates
    keep the total number of tokens. ``copies`` rounds a rate up or down at
    random, fixed by the row, so that it holds on average. Where documents
    cannot meet the targets, the rates come as near as non-negative rates can,
    and the total may change. Rates that do not settle raise an error. Rows equal in
    id and text get one row; texts without words keep a rate of their own but
    weigh nothing.
    """
    domains = sorted(targets)
    weights = np.array([targets[d] for d in domains], float)
    memberships = checkpointed(domain_memberships(documents, labelled, domains))
    held = _held_domains(memberships, len(domains))
    rate = F.lit(1.0)
    if held:
        if len(held) < len(domains):
            memberships = memberships.withColumn("p", _within(held, len(domains)))
        weights[[k for k in range(len(domains)) if k not in held]] = 0
        rate = _steps_to_rate(memberships, weights / (weights.sum() or 1))
    chance = F.pmod(F.xxhash64("doc_id", "text_key", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    rated = memberships.withColumn("rate", rate)
    return rated.select(
        "doc_id", "text_key", "n_tokens", *[F.col("p")[k].alias(f"p_{d}") for k, d in enumerate(domains)],
        "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"),
    )


def mix(documents: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """The documents, each as often as its ``copies``, with all their columns."""
    rates = mixing_rates(documents, labelled, targets).select("doc_id", "text_key", "copies").where("copies > 0")
    used = join_row_facts(documents, rates, "inner")
    return used.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
