"""Grouping spelling variants: words that differ by one character, the rarer
ones assigned to a much more frequent form.

Candidates come from an index of grams of variable length. A gram starts at
every place of a word and is as long as it takes to be rare, by a dictionary
of the frequent grams. One edit changes only the grams that cover its place,
so a word's grams tell how many of them any edit can change at most; among
that many and one more of its rarest grams, two near words always share one at
nearly the same place. Only the lists of these grams are merged, and the pairs
found are verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import checkpointed

LETTER_RUN = re.compile("[A-Za-zÀ-ÿ]+")
NOT_A_LETTER = re.compile("[^A-Za-zÀ-ÿ]")
ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
SHORTEST_GRAM, LONGEST_GRAM = 3, 5
# A gram in more words than this is frequent. The limit rises with the corpus, so
# that no more than FREQUENT_GRAMS of each length are.
RARE_WORDS = 50
FREQUENT_GRAMS = 100_000
# Characters of a text looked at once, and words counted before they are passed on.
PIECE, COUNTED_WORDS = 1 << 20, 200_000


def letter_runs(text: str) -> Iterator[list[str]]:
    """The runs of letters of ``text``, a stretch of it at a time."""
    start = 0
    while start < len(text):
        cut = NOT_A_LETTER.search(text, start + PIECE)
        end = cut.start() if cut else len(text)
        yield LETTER_RUN.findall(text[start:end])
        start = end


def count_words(documents: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts. Words are runs of Latin
    letters with A-Z in lower case; NULL and empty texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            lower: Counter = Counter()
            for word, n in counts.items():
                if len(word) >= least_length:
                    lower[word.translate(ASCII_LOWER)] += n
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(lower.keys(), pa.string()), pa.array(lower.values(), pa.int64())], ["word", "n"]
            )

        for batch in batches:
            for text in batch.column("text"):
                for words in letter_runs(text.as_py() or ""):
                    counts.update(words)
                    if len(counts) > COUNTED_WORDS:
                        yield passed_on()
        yield passed_on()

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """The grams found in many words, with the number of their places; at most
    :data:`FREQUENT_GRAMS` of each length."""
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    lengths = F.array(*[F.lit(n) for n in range(min(SHORTEST_GRAM, longest), longest + 1)])
    grams = F.flatten(F.transform(lengths, lambda n: F.transform(
        F.sequence(F.lit(1), F.length(marked) - n + 1), lambda at: F.substring(marked, at, n)
    )))
    counts = words.select(F.explode(grams).alias("gram")).groupBy("gram").count()
    return {row[0]: row[1] for row in counts.where(F.col("count") > max(RARE_WORDS, places // FREQUENT_GRAMS)).collect()}


def telling_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[str, int]]:
    """``(gram, place)`` of the rarest grams of ``word``: one more than an edit
    can change."""
    marked = f"^{word}$"
    size, shortest = len(marked), min(SHORTEST_GRAM, longest)
    grams, covering = [], [0] * size
    for start in range(size - shortest + 1):
        end = start + shortest
        while end < size and end - start < longest and marked[start:end] in frequent:
            end += 1
        grams.append((frequent.get(marked[start:end], 0), start, marked[start:end]))
        for place in range(start, end):
            covering[place] += 1
    return [(gram, start) for _, start, gram in sorted(grams)[: max(covering) + 1]]


def near_words(words: DataFrame, least_length: int) -> DataFrame:
    """Pairs ``a`` and ``b`` of structs ``(word, n)`` whose words differ by one
    inserted, deleted or replaced character; each pair once."""
    # Words with more characters than the longest gram keep at least one gram whatever the edit.
    longest = min(LONGEST_GRAM, least_length - 1)
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, longest))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (gram, place, len(word), word, n)
                for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist())
                for gram, place in telling_grams(word, frequent.value, longest)
            ]
            columns = zip(*rows) if rows else ([],) * 5
            kinds = (pa.string(), pa.int32(), pa.int32(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], ["gram", "place", "length", "word", "n"]
            )

    lists = checkpointed(words.select("word", "n").mapInArrow(index, "gram string, place int, length int, word string, n long"))
    # A word meets words of its own length at the same place, and those one longer there or one place on.
    at = lambda place, length: F.struct((F.col("place") + place).alias("place"), (F.col("length") + length).alias("length"))
    asking = lists.select("gram", F.struct("word", "n").alias("a"), F.explode(F.array(at(0, 0), at(0, 1), at(1, 1))).alias("at"))
    asking = asking.select("gram", "at.*", "a")
    held = lists.select("gram", "place", "length", F.struct("word", "n").alias("b"))
    twice = (F.length("a.word") == F.length("b.word")) & (F.col("a.word") >= F.col("b.word"))
    found = asking.join(held, ["gram", "place", "length"]).where(~twice & (F.levenshtein("a.word", "b.word", 1) == 1))
    return found.select("a", "b").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it, for rows of ``word``
    and ``form``. Forms must not run in circles."""
    forms = checkpointed(forms.select("word", "form"))
    steps = forms.toDF("form", "next")
    roots = forms.toDF("word", "root")
    while not roots.join(steps, roots.root == steps.form, "left_semi").isEmpty():
        onward = roots.join(steps, roots.root == steps.form, "left")
        roots = checkpointed(onward.select("word", F.coalesce("next", "root").alias("root")))
    return roots


def group_variants(documents: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Words of the texts with the spelling they are a variant of.

    ``word`` and ``n`` as in :func:`count_words`, for words of at least
    ``least_length`` characters (4 or more) and ``least_count`` occurrences;
    ``n_near``, its near words; ``form``, the most frequent of them (ties: the
    first in code-point order) if it occurs at least ``times`` (2 or more) as
    often, with ``form_n``; and ``root``, the end of the chain of forms, the word
    itself without one.
    """
    if least_length < 4 or times < 2:
        raise ValueError("least_length must be at least 4 and times at least 2")
    words = checkpointed(count_words(documents, least_length, least_count))
    pairs = near_words(words, least_length)
    links = pairs.select("a.word", "a.n", F.col("b").alias("near")).union(pairs.select("b.word", "b.n", F.col("a").alias("near")))
    first = F.min(F.struct((-F.col("near.n")).alias("rank"), F.col("near.word").alias("form")))
    near = links.groupBy("word").agg(F.first("n").alias("n"), F.count(F.lit(1)).alias("n_near"), first.alias("first"))
    form_n = -F.col("first.rank")
    known = form_n >= times * F.col("n")
    near = checkpointed(near.select(
        "word", "n_near", F.when(known, F.col("first.form")).alias("form"), F.when(known, form_n).alias("form_n")
    ))
    roots = follow_forms(near.where("form IS NOT NULL"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
