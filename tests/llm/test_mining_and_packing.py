"""Hard negatives, spelling variants, packing and token ids against plain Python
versions, on rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mercato.llm import hard_negatives, packing, spelling, token_store
from mercato.llm.top_k_search import integer_vectors, top_k


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# ---------------------------------------------------------------- hard negatives
def _plain_negatives(rows: dict, every: int = 5) -> set[tuple]:
    out = set()
    for a, (label, vector) in rows.items():
        if a % every:
            continue
        scores = [(-sum(x * y for x, y in zip(vector, v)), i, k) for i, (k, v) in rows.items() if i != a]
        scores.sort()
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:3]
            out |= {(a, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(fits)}
    return out


def _vectors(seed: int) -> dict:
    rng = random.Random(seed)
    centres = [[rng.randint(-90, 90) for _ in range(6)] for _ in range(3)]
    rows = {}
    for i in range(-20, 230):
        centre = centres[i % 3] if i % 4 else [0] * 6
        rows[i] = (rng.randrange(4), [c + rng.randint(-9, 9) * (1 if i % 8 else 0) for c in centre])
    rows[300], rows[301] = rows[5], (9, [250] * 6)  # a copy, and a label of its own
    return rows


@pytest.mark.parametrize("run, block", [(256, 4096), (7, 40)])
def test_hard_negatives(spark, monkeypatch, run, block):
    monkeypatch.setattr(hard_negatives, "RUN_VECTORS", run)
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", block)
    rows = _vectors(4)
    table = [(i, label, [float(x) for x in v]) for i, (label, v) in rows.items()]
    table += [(None, 1, [1.0] * 6), (900, None, [1.0] * 6), (905, 1, None), table[3]]
    found = hard_negatives.mine_hard_negatives(
        spark.createDataFrame(table, "vec_id long, label int, vector array<double>"), "vec_id % 5 = 0"
    )
    expected = _plain_negatives(rows)
    assert len(expected) > 100 and Counter(map(tuple, found.collect())) == Counter(expected)


def test_no_vectors_no_negatives(spark):
    nothing = spark.createDataFrame([], "vec_id long, label int, vector array<double>")
    assert hard_negatives.mine_hard_negatives(nothing, "vec_id % 5 = 0").count() == 0


def test_score_bounds_hold():
    rng = np.random.default_rng(2)
    anchors, run, direction = rng.integers(-99, 99, (50, 4)), rng.integers(-99, 99, (30, 4)), rng.integers(-99, 99, (1, 4))
    to = lambda v: hard_negatives.angles(v, direction)[:, 0]
    low, high = hard_negatives.score_bounds(to(anchors), np.linalg.norm(anchors, axis=1), to(run), np.linalg.norm(run, axis=1))
    scores = anchors @ run.T
    assert (low[:, None] <= scores).all() and (scores <= high[:, None]).all()
    # A run near the direction bounds an anchor that lies across it.
    low, high = hard_negatives.score_bounds(np.array([np.pi / 2]), np.array([10.0]), np.array([0.0, 0.1]), np.array([5.0, 6.0]))
    assert -6.1 < low[0] < high[0] < 6.1


def test_vectors_of_unequal_length(spark):
    rows = [(1, [1.0, 0.5]), (2, [1.0]), (3, None), (4, [0.5, 1.0, float("inf")]), (5, [])]
    vectors = integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {r.vec_id: r.vector for r in vectors.collect()} == {1: [256, 128, 0], 2: [256, 0, 0], 5: [0, 0, 0]}
    assert [tuple(r) for r in top_k(vectors, vectors.where("vec_id = 2"), 2).collect()] == [(2, 1, 1, 65536), (2, 2, 5, 0)]


# ---------------------------------------------------------------- spelling variants
def _edits(word: str) -> set[str]:
    """Patterns that two words share if they differ by at most one character."""
    return {word[:i] + "*" + word[i:] for i in range(len(word) + 1)} | {word[:i] + "*" + word[i + 1 :] for i in range(len(word))}


def _plain_variants(texts: list, length: int = 6, count: int = 5) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= length and n >= count}
    sharing, near = defaultdict(set), defaultdict(set)
    for w in counts:
        for pattern in _edits(w):
            sharing[pattern].add(w)
    for group in sharing.values():
        for w in group:
            near[w] |= group - {w}
    form = {}
    for w in counts:
        if near[w]:
            n, best = min((-counts[x], x) for x in near[w])
            if -n >= 5 * counts[w]:
                form[w] = best
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return out


@pytest.fixture(scope="module")
def misspelt_texts() -> list:
    rng = random.Random(8)
    parts = "the tion an re Él ou ß in der st ment que anna la x ÷".split()
    words = ["".join(rng.choices(parts, k=rng.randint(2, 5))) for _ in range(150)]
    texts = [None, "", " \n", "123 ?!", "aaaaaa " * 700 + "aaaaaaa " * 140 + "aaaaaaaa " * 28 + "aaaaaaaaa " * 5]
    for i in range(300):
        out = []
        for word in rng.choices(words, k=60):
            if rng.random() < 0.3:
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "a", word[at] + "n"]) + word[at + 1 :]
            out.append(word)
        texts.append(" ".join(out) + ("." if i % 2 else "ā\n"))
    return texts


@pytest.mark.parametrize("rare", [50, 2])
def test_spelling_variants(spark, misspelt_texts, monkeypatch, rare):
    monkeypatch.setattr(spelling, "RARE_WORDS", rare)
    monkeypatch.setattr(spelling, "PIECE", 50)
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 40)
    table = spark.createDataFrame([(i, t, t) for i, t in enumerate(misspelt_texts)], "doc_id long, text string, word string")
    for length in (6, 4):
        expected = _plain_variants(misspelt_texts, length)
        found = spelling.group_variants(table.repartition(3), least_length=length).collect()
        assert Counter(map(tuple, found)) == Counter(expected)
        assert sum(form is not None for _, form, *_ in expected) > 50
    assert ("aaaaaaaaa", "aaaaaaaa", "aaaaaa", 5, 1, 28) in expected


def test_no_words_no_variants(spark):
    assert spelling.group_variants(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")).count() == 0


# ---------------------------------------------------------------- token ids
ODD_TEXTS = [
    None, "", " ", "  ", "a  b", "a   b ", "a \n b", "a\n  b\n\n c ", "\t a\t\tb", "x  y   z", "don't  we'll", "é  ÉÉ 12 345  .,! ",
    "see <|endoftext|> here", "two  <|endoftext|>  spaces", "\x1c a \x1c\x1d b", "​ b ﻿  c", "word " * 50 + "  end", "x" * 300,
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_chunks_are_those_of_the_text(name):
    tokenizer, encoder = Tokenizer.from_file(_file(name)), packing.ChunkEncoder(_file(name))
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choices(" \n\tab1.'é", weights=[5, 1, 1, 3, 3, 1, 1, 1, 1], k=30)) for _ in range(3000)]
    for text in texts:
        assert encoder.encode(text).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("lot, known, at_once", [(1 << 24, 1000, 4000), (50, 20, 3), (1, 0, 1)])
def test_ids_of_many_texts(monkeypatch, lot, known, at_once):
    for name, value in (("LOT_BYTES", lot), ("KNOWN_CHUNKS", known), ("WORDS_AT_ONCE", at_once)):
        monkeypatch.setattr(packing, name, value)
    tokenizer, encoder = Tokenizer.from_file(_file("byte_bpe_50k.json")), packing.ChunkEncoder(_file("byte_bpe_50k.json"))
    rng = random.Random(8)
    parts = [" ", "  ", "\n", "\t", "\u00a0", "\u3000", "red", "é.", "it's", "'", "$$", "12", "<|endoftext|>", "\u0301", "日本"]
    texts = [None, "", *ODD_TEXTS, *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(800)), None]
    for batch in (pa.array(texts), pa.array(["left out", *texts]).slice(1), pa.array(texts[:0], pa.string())):
        expected = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch.to_pylist()]
        assert [ids.tolist() for ids in encoder.encode_all(batch)] == expected


def test_new_words_go_to_the_tokenizer_together(monkeypatch):
    encoder, calls = packing.ChunkEncoder(_file("byte_bpe_50k.json")), []
    ids = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: calls.append(text) or ids(text))
    text = " ".join(f"word{i}{mark}" for i in range(3000) for mark in ("", "$$$", "é,"))
    assert encoder.encode(text).tolist() == ids(text) and len(calls) < 10


def test_token_ids_of_every_letter():
    tokenizer, encoder = Tokenizer.from_file(_file("word_bpe_49k.json")), token_store.TextEncoder(_file("word_bpe_49k.json"))
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    texts = [word for letter in letters for word in (letter, letter + ".", "den" + letter + ",", letter + ".,")]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    wrong = [text for text, e in zip(texts, expected) if encoder.encode(text).tolist() != e.ids]
    assert wrong == []


# ---------------------------------------------------------------- packing
def _check_pieces(rows, texts: dict, tokenizer, end_id: int, window: int) -> None:
    """Each token in one piece, pieces side by side, sequences of exact length."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(documents) == set(texts)
    for doc_id, pieces in documents.items():
        ids, at = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [end_id], 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at and p.length > 0
            at += p.length
        assert at == pieces[0].size and at <= window and at & (at - 1) == 0


@pytest.mark.parametrize("lot, files", [(1 << 22, 3), (700, 2)])
def test_packing(spark, monkeypatch, lot, files):
    monkeypatch.setattr(packing, "LOT_TOKENS", lot)
    rng = random.Random(6)
    texts = dict(enumerate(ODD_TEXTS)) | {
        i: " ".join(rng.choices(["red", "green,", "Élan", "stone\n"], k=int(rng.paretovariate(0.7)) % 3000)) for i in range(100, 400)
    }
    table = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, size int").repartition(files)
    path = packing.pack_documents(table, _file("byte_bpe_50k.json"), 1, window=256, shortest=32)
    sequences = spark.read.schema(packing.SEQUENCE_SCHEMA).parquet(path)
    pieces = packing.with_step_groups(packing.packed_pieces(sequences), sequences, step_tokens=1024)
    rows = pieces.withColumn("sequence_id", packing.sequence_id()).collect()
    _check_pieces(rows, texts, Tokenizer.from_file(_file("byte_bpe_50k.json")), 1, 256)
    # Step groups are full but for the last of each length, and hold one length.
    groups = Counter()
    for size, group in {r.sequence_id: (r.size, r.step_group) for r in rows}.values():
        groups[size, group] += size
    last = {size: max(g for s, g in groups if s == size) for size, _ in groups}
    assert all(n == 1024 or last[size] == g for (size, g), n in groups.items()) and max(groups.values()) == 1024


def test_packing_routes_by_length():
    sequences, waiting = packing.pack_tiers([5000, 900, 300, 200, 100, 60, 1500], 2048, 256, last=False)
    whole = [s for s in sequences if len(s) == 1]
    assert [(0, 0, 2048)] in whole and [(0, 2048, 2048)] in whole
    # The 1,500 tokens lead a long window, and the longest shorter pieces that fit fill it.
    assert [(6, 0, 1500), (2, 0, 300), (3, 0, 200)] == next(s for s in sequences if s[0][0] == 6)[:3]
    assert sum(n for *_, n in waiting) < 2048 and all(sum(n for *_, n in s) in (256, 512, 1024, 2048) for s in sequences)


def test_packing_of_missing_and_repeated_rows(spark):
    table = spark.createDataFrame([(None, "one two"), (3, None), (3, None), (4, "")], "doc_id long, text string").coalesce(1)
    path = packing.pack_documents(table, _file("byte_bpe_50k.json"), 1)
    rows = packing.packed_pieces(spark.read.parquet(path)).collect()
    assert Counter((r.doc_id, r.doc_tokens) for r in rows) == {(None, 3): 1, (3, 1): 2, (4, 1): 1}
    nothing = packing.pack_documents(table.limit(0), _file("byte_bpe_50k.json"), 1)
    assert packing.packed_pieces(spark.read.schema(packing.SEQUENCE_SCHEMA).parquet(nothing)).count() == 0
