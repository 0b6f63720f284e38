"""Secret scan: find credentials in texts with a trigram index.

Each Arrow batch of documents is one index block. Its postings list the
documents that hold each trigram the rules ask for; a rule's Boolean query
over them leaves few candidates for its regular expression. Rules without a
mandatory trigram scan every document of the block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as tokens
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds candidates, leftmost first and without overlaps; those
    whose ``group`` is shorter than ``min_length`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = [
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    # A shorter run never passes, so the pattern leaves such runs out at once.
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}"),
]
# Published formats of private keys and of tokens of code hosts and chat services.
FORMAT_RULES = [
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
]

# Trigram queries: None fits every document, a string is one trigram, and
# ("and" | "or", parts) combines queries.
Query = None | str | tuple


def _combine(how: str, parts: list) -> Query:
    if how == "or" and any(p is None for p in parts):
        return None
    parts = list(dict.fromkeys(p for p in parts if p is not None))
    return (how, tuple(parts)) if len(parts) > 1 else parts[0] if parts else None


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that every match of ``pattern`` must hold."""

    def walk(nodes) -> Query:
        found, run = [], ""

        def end_run():
            found.extend(run[i : i + 3] for i in range(len(run) - 2))

        for op, value in nodes:
            if op is tokens.LITERAL and value < 128:
                run += chr(value).lower()
                continue
            if op is tokens.MAX_REPEAT and value[0] == value[1] == 1:
                op, value = tokens.SUBPATTERN, (None, 0, 0, value[2])
            end_run()
            run = ""
            if op is tokens.SUBPATTERN:
                found.append(walk(value[3]))
            elif op is tokens.BRANCH:
                found.append(_combine("or", [walk(branch) for branch in value[1]]))
            elif op is tokens.MAX_REPEAT and value[0] > 0:
                found.append(walk(value[2]))
        end_run()
        return _combine("and", found)

    return walk(regex_parser.parse(pattern))


def _trigrams_of(query: Query) -> set[str]:
    if query is None:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(_trigrams_of, query[1]))


class TrigramBlock:
    """Postings of one block of texts for a set of trigrams."""

    STEP = 1 << 22  # bytes whose trigram codes are in memory at a time

    def __init__(self, texts: pa.Array, trigrams: set[str]):
        self.n = len(texts)
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + self.n + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: ends[-1] if self.n else 0]
        codes = {int.from_bytes(t.encode(), "big"): t for t in trigrams}
        wanted = np.zeros(1 << 24, bool)
        wanted[list(codes)] = True
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        rows: dict[str, list] = {t: [] for t in trigrams}
        for at in range(int(ends[0]) if self.n else 0, len(data) - 2, self.STEP):
            part = lower[data[at : at + self.STEP + 2]].astype(np.int32)
            code = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
            hits = np.flatnonzero(wanted[code])
            row = np.searchsorted(ends, hits + at, "right") - 1
            inside = hits + at + 3 <= ends[row + 1]
            for c in np.unique(code[hits]):
                rows[codes[int(c)]].append(np.unique(row[inside & (code[hits] == c)]))
        self.postings = {t: np.unique(np.concatenate(r)) if r else np.empty(0, np.int64) for t, r in rows.items()}

    def search(self, query: Query) -> np.ndarray:
        """Row numbers of the texts that can match, in order."""
        if query is None:
            return np.arange(self.n)
        if isinstance(query, str):
            return self.postings[query]
        found = [self.search(q) for q in query[1]]
        merge = np.intersect1d if query[0] == "and" else np.union1d
        out = found[0]
        for other in found[1:]:
            out = merge(out, other)
        return out


def find_secrets(documents: DataFrame, rules: list[SecretRule] | None = None) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``(kind, start, end)`` in code
    points with exclusive ends, by start and then in the order of the rules.

    One row per document row; NULL and empty texts have no secrets.
    """
    rules = BASE_RULES + FORMAT_RULES if rules is None else rules

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
        trigrams = set().union(*(_trigrams_of(query) for _, _, query in compiled))
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            block = TrigramBlock(batch.column("text"), trigrams)
            texts = batch.column("text").to_pylist()
            found: list[list] = [[] for _ in texts]
            for order, (rule, pattern, query) in enumerate(compiled):
                for row in block.search(query).tolist():
                    for m in pattern.finditer(texts[row] or ""):
                        if m.end(rule.group) - m.start(rule.group) >= rule.min_length:
                            found[row].append((m.start(), order, m.end()))
            secrets = [[{"kind": rules[o].kind, "start": s, "end": e} for s, o, e in sorted(row)] for row in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(secrets, spans)], ["doc_id", "secrets"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, secrets array<struct<kind:string,start:int,end:int>>"
    )
