"""The corpus pipeline from end to end, on documents, labels and benchmark items
made up for this test."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from mercato.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = {
    "en": "the river stone night ocean window garden letter winter silver",
    "de": "der fluss stein nacht meer fenster garten brief winter silber",
    "es": "el rio piedra noche mar ventana jardin carta invierno plata",
    "fr": "la riviere pierre nuit ocean fenetre jardin lettre hiver argent",
}


def _text(rng: random.Random, lang: str, n: int = 80) -> list[str]:
    return [rng.choice(VOCABULARY[lang].split()) + rng.choice("abcdefghijkl") for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Groups of documents by what should happen to them, and their folder."""
    rng, rows, labels, groups = random.Random(7), [], [], {"clean": [], "toxic": [], "copies": [], "quotes": []}
    item = _text(rng, "en", 20)
    for i in range(600):
        lang = list(VOCABULARY)[i % 4]
        words, kind = _text(rng, lang), "clean"
        if i % 10 == 0:
            words[::9], kind = ["grobnik"] * len(words[::9]), "toxic"  # stands for an insult
        elif i % 10 == 1 and i > 20:
            words, lang, kind = rows[2][1].split(), rows[2][2], "copies"
            words[i % 80] = "changed"
        elif i % 10 == 2 and i > 20:
            words[10:10], kind = item, "quotes"
        groups[kind].append(i)
        rows.append((i, " ".join(words), lang, f"s{i % 3}", None))
        if i % 3:
            labels.append((i, 1, int(kind == "toxic")))
    rows += [rows[3], rows[3], (None, None, None, None, None), (700, "", "en", None, 0), (None, " ".join(_text(rng, "fr")), "fr", None, 1)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", " ".join(item)), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, groups


def test_each_stage_takes_effect(spark, corpus, tmp_path):
    folder, groups = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept.append(Counter(r.doc_id for r in docs.select("doc_id").collect()))
        assert docs.columns == columns or number == len(corpus_pipeline.STAGES) - 1
    good, distinct, clean, mixed, stored = kept
    # Toxic documents go and clean ones stay, copies and quotes included.
    assert sum(d in good for d in groups["toxic"]) <= 2
    assert all(d in good for kind in ("clean", "copies", "quotes") for d in groups[kind]) and good[3] == 3
    # One document of each group of near copies stays: the original.
    assert not any(d in distinct for d in groups["copies"]) and distinct[2] == distinct[3] == 1
    assert all(d in distinct for d in groups["clean"])
    assert distinct.keys() - clean.keys() == set(groups["quotes"])
    assert set(mixed) <= set(clean) and stored == mixed
    # The store holds the ids of the mixed texts, each with its end.
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    texts = [r.text for r in spark.read.parquet(f"{tmp_path}/3").collect()]
    ids = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert sorted(r.n_tokens for r in docs.collect()) == sorted(len(e.ids) + 1 for e in ids)


def test_pipeline_without_documents(spark, corpus, tmp_path):
    folder, _ = corpus
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
