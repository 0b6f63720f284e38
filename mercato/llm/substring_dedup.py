"""Substring deduplication: remove passages that an earlier document holds.

Every run of ``length`` words is anchored at its word group with the least
hash, so equal runs have equal anchors wherever they stand. Neighbouring runs
with one anchor form a segment. A segment that an earlier document holds as a
whole goes at once. Segments that share an anchor but differ are dealt to
reference shards; a suffix automaton of each shard grows document by
document, and each document's matching statistics against it give the spans
that earlier documents hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.grouping import in_bounded_units, map_units
from mercato.llm.shingles import MIX, WordHashes, mix, run_hashes
from mercato.llm.suffix_automaton import SuffixAutomaton
from mercato.session import checkpointed

LENGTH = 13
ANCHOR_WORDS = 5
# Segments whose automaton takes about 100 MB.
SEGMENTS_PER_SHARD = 10_000

# `first` to `first + runs - 1` are the positions where the segment's runs start.
SEGMENT = "key long, digest long, doc long, first int, runs int"
FIELDS = ["key", "digest", "doc", "first", "runs"]


def _texts(documents: DataFrame) -> DataFrame:
    """Texts by document. Both joins read them in this form, so that they are
    shuffled once."""
    return documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc"), "text")


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").split()


def segments(hashes: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor, digest, first run and number of runs of each segment."""
    groups = run_hashes(hashes, anchor)
    if len(hashes) < length:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    at = np.lib.stride_tricks.sliding_window_view(groups, length - anchor + 1).argmin(1)
    at += np.arange(len(at))
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    runs = np.diff(np.r_[first, len(at)])
    # A polynomial of the words from `first` on, from sums over the whole text.
    powers = np.cumprod(np.full(len(hashes), MIX))
    sums = np.r_[np.uint64(0), np.cumsum(hashes * powers)]
    ends = first + runs + length - 1
    inverse = np.uint64(pow(int(MIX), -1, 1 << 64))
    digest = (sums[ends] - sums[first]) * np.cumprod(np.full(len(hashes), inverse))[first]
    return groups[at[first]], mix(digest + runs.astype(np.uint64)), first, runs


def _batch(columns, names=FIELDS) -> pa.RecordBatch:
    kinds = [np.int32 if n in ("first", "runs") else np.int64 for n in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(k)) for c, k in zip(columns, kinds)], names
    )


def _repeats_first(digest: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which rows repeat a digest that a smaller document has."""
    order = np.lexsort((doc, digest))
    starts = np.r_[True, digest[order][1:] != digest[order][:-1]]
    least = np.empty_like(doc)
    least[order] = doc[order][np.flatnonzero(starts)][np.cumsum(starts) - 1]
    return doc > least


def _anchored_segments(documents: DataFrame, length: int, anchor: int) -> DataFrame:
    """All segments. Those that repeat an earlier document of the same batch
    are settled here, so copies don't travel: their digest is 0, their key
    that of their document, and neighbours are one row."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            docs, parts = batch.column("doc").to_numpy(), []
            for doc, text in zip(docs, batch.column("text").cast(pa.binary())):
                key, digest, first, runs = segments(known.of(_words(text.as_py())), length, anchor)
                parts.append((key, digest, np.full(len(key), doc), first, runs))
            key, digest, doc, first, runs = (np.concatenate(c) for c in zip(*parts)) if parts else _batch_of_none()
            settled = _repeats_first(digest, doc)
            yield _batch([c[~settled] for c in (key, digest, doc, first, runs)])
            doc, first, runs = doc[settled], first[settled], runs[settled]
            if len(doc):
                start = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (first[1:] != first[:-1] + runs[:-1])])
                key = mix(doc[start].astype(np.uint64))
                yield _batch([key, np.zeros(len(start), np.int64), doc[start], first[start], np.add.reduceat(runs, start)])

    def _batch_of_none():
        return [np.empty(0, np.int64)] * 5

    return _texts(documents).mapInArrow(cut, SEGMENT)


def _settle(anchored: DataFrame) -> DataFrame:
    """Segments of all batches compared by key: repeats of earlier documents
    (``digest`` 0), and the first holders of segments that differ from others
    with their anchor. The rest, unlike anything else, is left out."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of the key and digest read last: the first document, and the rows held
        # back while no other digest has the key.
        last_key = last_digest = owner = None
        held = [np.empty(0, np.int64)] * 5
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(n).to_numpy().astype(np.int64) for n in FIELDS]
            settled = columns[1] == 0
            yield _batch([c[settled] for c in columns])
            key, digest, doc, first, runs = columns = [c[~settled] for c in columns]
            if not len(key):
                continue
            if last_key == key[0] and last_digest == digest[0]:
                lead = owner
            else:
                lead = doc[0]
            new_key = np.r_[last_key != key[0], key[1:] != key[:-1]]
            new_digest = new_key | np.r_[last_digest != digest[0], digest[1:] != digest[:-1]]
            run = np.cumsum(new_digest)
            owners = np.r_[lead, doc[new_digest]][run] if not new_digest[0] else doc[new_digest][run - 1]
            repeat = doc > owners
            yield _batch([key[repeat], np.zeros(repeat.sum(), np.int64), doc[repeat], first[repeat], runs[repeat]])
            # Keys with more than one digest, the one read last included.
            group = np.cumsum(new_key)
            varied = np.zeros(group[-1] + 1, bool)
            varied[group[new_digest & ~new_key]] = True
            if last_key == key[0] and not len(held[0]):
                varied[0] = True  # seen to vary in an earlier batch
            if len(held[0]) and varied[0] and last_key == key[0]:
                yield _batch(held)
            kept = ~repeat & varied[group]
            yield _batch([c[kept] for c in columns])
            tail = ~repeat & (group == group[-1]) & ~varied[group[-1]]
            tail = [c[tail] for c in columns]
            same = last_key == key[-1] and group[-1] == 0 and not varied[0]
            held = [np.r_[a, b] for a, b in zip(held, tail)] if same else tail
            last_key, last_digest, owner = key[-1], digest[-1], owners[-1]

    return anchored.repartition("key").sortWithinPartitions("key", "digest", "doc", "first").mapInArrow(compare, SEGMENT)


def repeated_spans(documents: DataFrame, length: int = LENGTH, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``doc``, ``first`` and ``runs``: the runs of ``length`` words that start
    at the positions from ``first`` on also stand in an earlier document."""
    found = checkpointed(_settle(_anchored_segments(documents, length, anchor)))
    open_segments = found.where("digest <> 0")
    shards = max(1, -(-2 * open_segments.count() // SEGMENTS_PER_SHARD))
    sharded = open_segments.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards))).withColumn("one", F.lit(1))
    units = in_bounded_units(sharded, "shard", "doc", "one", SEGMENTS_PER_SHARD)
    wanted = units.groupBy("doc").agg(F.collect_list(F.struct("unit", "first", "runs")).alias("wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            rows = []
            for doc, text, wanted in zip(*(batch.column(n) for n in ("doc", "text", "wanted"))):
                hashes = known.of(_words((text.as_py() or "").encode()))
                for w in wanted.as_py():
                    words = hashes[w["first"] : w["first"] + w["runs"] + length - 1]
                    rows.append((w["unit"], doc.as_py(), w["first"], words.tobytes()))
            columns = list(zip(*rows)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["unit", "doc", "first", "words"]
            )

    def match(table: pa.Table) -> pa.RecordBatch | None:
        """The shard's documents in order: each is compared, then added."""
        automaton, out, waiting, current = SuffixAutomaton(), [], [], None
        for doc, first, words in zip(*(table[n].to_pylist() for n in ("doc", "first", "words"))):
            if doc != current:
                for earlier in waiting:
                    automaton.add(earlier)
                waiting, current = [], doc
            words = np.frombuffer(words, np.uint64).tolist()
            out += [(doc, first + i + 1 - length, 1) for i, n in enumerate(automaton.matches(words)) if n >= length]
            waiting.append(words)
        return _batch([np.array(c) for c in zip(*out)], ["doc", "first", "runs"]) if out else None

    fetched = _texts(documents).join(wanted, "doc").mapInArrow(fetch, "unit long, doc long, first int, words binary")
    matched = map_units(fetched, ["doc", "first"], match, "doc long, first int, runs int")
    return found.where("digest = 0").select("doc", "first", "runs").union(matched)


def remove_repeated_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every row.

    Words are split at ASCII white space. A word goes if any run of ``length``
    words around it also stands in a document with a smaller id; repeats
    within one document stay. ``kept_text`` joins the other words by spaces.
    NULL texts have no words. Rows without an id lose nothing. Ids should be
    unique: rows that share one lose words at the same positions.
    """
    spans = repeated_spans(documents, length).groupBy("doc").agg(F.collect_list(F.struct("first", "runs")).alias("spans"))
    nameless = documents.where("doc_id IS NULL").select(F.lit(None).cast("long").alias("doc"), "text")
    rows = _texts(documents).join(spans, "doc", "left").unionByName(nameless, allowMissingColumns=True)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans")):
                words = _words(text.as_py())
                edge = np.zeros(len(words) + 1, np.int64)
                if spans.is_valid:
                    first, runs = (spans.values.field(n).to_numpy().astype(np.int64) for n in ("first", "runs"))
                    # Rows that share an id may differ in length.
                    np.add.at(edge, np.minimum(first, len(words)), 1)
                    np.add.at(edge, np.minimum(first + runs + length - 1, len(words)), -1)
                stays = np.cumsum(edge)[:-1] == 0
                counts.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(w for w, s in zip(words, stays.tolist()) if s))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return rows.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string")
