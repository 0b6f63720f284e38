"""Quality classifier: which documents to reject, by their text and their site.

A logistic model of a few text measures is fitted on labelled documents. Its
evidence about each document is combined with how often documents of the same
host, and of the same section of that host, are bad. Sparse sections are
shrunk towards their host and sparse hosts towards the whole corpus
(hierarchical empirical Bayes), so few documents never condemn a site.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.shingles import WordHashes, shingle_set
from mercato.llm.text import join_row_facts
from mercato.session import checkpointed

# Labelled documents the model is fitted on, at most about this many.
TRAINING_DOCUMENTS = 20_000
# Words kept as signs of bad documents.
SIGN_WORDS = 5_000
# Standard errors by which a sign word's log-odds must exceed zero.
SIGN_MARGIN = 2.5
LEAST_SIGN_DOCUMENTS = 5

_PLAIN = b".,;:'\"-?()"
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _PLAIN)
_NOT_SYMBOLS = bytes(c for c in range(256) if c not in _SYMBOLS)
_NOT_UPPER = bytes(c for c in range(256) if not 65 <= c <= 90)
# A-Z in lower case, other ASCII characters than letters and digits as spaces.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def signs_in(words: list[bytes]) -> set[bytes]:
    """The distinct words, and their first four bytes as a rough stem, which
    lets rare forms of a word count together."""
    own = set(words)
    return own | {word[:4] + b"*" for word in own}


def measures(text: bytes, signs: dict[bytes, float]) -> list[float]:
    """Symbols, capitals, immediate repeats, the number of sign words and the
    strongest of them, and length."""
    words, size = words_of(text), len(text) + 1
    found = signs.keys() & signs_in(words)
    return [
        math.sqrt(len(text.translate(None, _NOT_SYMBOLS)) / size),
        len(text.translate(None, _NOT_UPPER)) / size,
        math.sqrt(sum(map(eq, words, words[1:])) / (len(words) + 1)),
        math.log1p(len(found)),
        max(map(signs.get, found), default=0.0),
        math.log1p(len(words)),
    ]


def _map_texts(rows: DataFrame, work, schema: str) -> DataFrame:
    """``work(texts as bytes)`` gives arrays that replace the column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [n for n in batch.schema.names if n != "text"]
            texts = (t.as_py() or b"" for t in batch.column("text").cast(pa.binary()))
            new = work(texts)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *new.values()], [*kept, *new])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text"]
    return rows.mapInArrow(run, ", ".join([*kept, schema]))


def _sign_words(training: DataFrame) -> dict[bytes, float]:
    """Words that bad documents hold and good ones do not, with what their
    log-odds are at least."""

    def sketch(texts) -> dict:
        known, firsts, words = WordHashes(), [], []
        for text in texts:
            own = words_of(text)
            shingles = shingle_set(known.of(own), 5)
            firsts.append(int(shingles[0]) >> 1 if len(shingles) else 0)
            words.append([w.decode("latin-1") for w in signs_in(own)])  # any bytes, cut characters too
        return {"words": pa.array(words, pa.list_(pa.string())), "first": pa.array(firsts, pa.int64())}

    # Near copies mostly share the shingle with the least hash; one of them counts.
    documents = _map_texts(training.select("bad", "text"), sketch, "words array<string>, first long")
    documents = checkpointed(documents.groupBy("first").agg(F.max("bad").alias("bad"), F.first("words").alias("words")))
    n_bad, n = documents.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.count(F.lit(1))).first()
    uses = documents.select("bad", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("bad").alias("b"), F.sum(1 - F.col("bad")).alias("g")
    ).where(F.col("b") >= LEAST_SIGN_DOCUMENTS)
    gain = F.log((F.col("b") + 0.5) / (n_bad + 1)) - F.log((F.col("g") + 0.5) / (n - n_bad + 1))
    margin = gain - SIGN_MARGIN * F.sqrt(1 / (F.col("b") + 0.5) + 1 / (F.col("g") + 0.5))
    best = uses.select("word", margin.alias("margin")).where("margin > 0").orderBy(F.desc("margin"), "word")
    return {r["word"].encode("latin-1"): r["margin"] for r in best.limit(SIGN_WORDS).collect()}


def _fit(x: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - bad) + 0.1 * weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(x.shape[1]), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _text_evidence(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``text`` replaced by ``evidence``: the log-odds that
    the text adds to a document being bad."""
    known = labels.where("quality IS NOT NULL OR toxic IS NOT NULL").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).otherwise(0)).alias("bad")
    )
    share = min(1.0, TRAINING_DOCUMENTS / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    training = checkpointed(documents.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("bad", "text"))
    signs = _sign_words(training)

    def measured(texts) -> dict:
        return {"x": pa.array([measures(t, signs) for t in texts], pa.list_(pa.float64()))}

    rows = _map_texts(training, measured, "x array<double>").collect()
    bad = np.array([r["bad"] for r in rows], float)
    if not 0 < bad.sum() < len(bad):  # nothing to tell apart
        return documents.withColumn("evidence", F.lit(0.0)).drop("text")
    x = np.array([r["x"] for r in rows])
    centre, spread = x.mean(0), x.std(0) + 1e-9
    weights = _fit(np.column_stack([np.ones(len(x)), (x - centre) / spread]), bad)
    base = math.log(bad.mean() / (1 - bad.mean()))

    def score(texts) -> dict:
        x = np.array([measures(t, signs) for t in texts]).reshape(-1, len(centre))
        return {"evidence": pa.array(weights[0] - base + ((x - centre) / spread) @ weights[1:])}

    return _map_texts(documents, score, "evidence double")


def _log_odds(p):
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, parent: str) -> DataFrame:
    """``rate``: each group's share of bad documents, drawn towards its
    ``parent`` rate by as many documents as the spread between groups says."""
    n, mean = F.col("n"), F.col("bad") / F.col("n")
    noise = F.col(parent) * (1 - F.col(parent))
    spread, noise, n_groups = groups.agg(
        F.sum(n * (mean - F.col(parent)) ** 2 - noise) / F.sum(n), F.sum(n * noise) / F.sum(n), F.count(F.lit(1))
    ).first()
    weight = noise / max(spread, noise / 10_000) if n_groups and noise else 1.0
    return groups.withColumn("rate", (F.col("bad") + max(weight, 1.0) * F.col(parent)) / (n + max(weight, 1.0)))


def judge_quality(documents: DataFrame, labels: DataFrame, host: str = "source", section: str = "lang") -> DataFrame:
    """``doc_id``, ``text_key``, ``evidence``, ``site_rate``, ``p_bad`` and
    ``kept`` of every document row; documents more likely bad than not are
    rejected.

    ``labels`` has ``doc_id``, ``quality`` (0 is bad) and ``toxic`` (1 is bad).
    Without both good and bad labelled documents all are kept. NULL and empty
    texts are judged as texts without words; NULL hosts and sections are a
    site of their own. ``text_key`` tells apart rows that share an id.
    """
    rows = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.col(host).alias("host"), F.col(section).alias("section"), "text"
    )
    scored = checkpointed(_text_evidence(rows, labels))
    known = labels.agg(F.avg(F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1.0).otherwise(0.0))).first()[0]
    overall = min(max(known or 0.0, 0.001), 0.5)
    p_text = 1 / (1 + F.exp(-(F.col("evidence") + math.log(overall / (1 - overall)))))
    sections = scored.groupBy("host", "section").agg(F.count(F.lit(1)).alias("n"), F.sum(p_text).alias("bad"))
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).withColumn("all", F.lit(overall))
    hosts = _shrunk(hosts, "all").select(F.col("host").alias("_host"), F.col("rate").alias("host_rate"))
    sections = _shrunk(sections.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host"), "host_rate")
    sites = sections.select(F.col("host").alias("_host"), F.col("section").alias("_section"), F.col("rate").alias("site_rate"))
    same_site = F.col("host").eqNullSafe(F.col("_host")) & F.col("section").eqNullSafe(F.col("_section"))
    p_bad = 1 / (1 + F.exp(-(F.col("evidence") + _log_odds(F.col("site_rate")))))
    return scored.join(sites, same_site, "left").select(
        "doc_id", "text_key", "evidence", "site_rate", p_bad.alias("p_bad"),
        ((F.col("evidence") == 0) | (p_bad <= 0.5)).alias("kept"),
    )


def keep_good(documents: DataFrame, labels: DataFrame, host: str = "source", section: str = "lang") -> DataFrame:
    """The documents that :func:`judge_quality` keeps, with all their columns."""
    rejected = judge_quality(documents, labels, host, section).where("NOT kept")
    return join_row_facts(documents, rejected.select("doc_id", "text_key"), "left_anti").select("row.*")
