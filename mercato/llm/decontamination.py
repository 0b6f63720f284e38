"""Benchmark decontamination: find test items quoted in training documents.

The items' word windows form a hash set that every executor holds; each
document's windows are looked up in it. Keys are the windows' words
themselves, so a hit is verified by the lookup. Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.text import ascii_lower, bind, join_row_facts

WINDOW_WORDS = 10
# ASCII letters and digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A window takes about 100 bytes, so the broadcast set stays under 100 MB;
# a larger one is joined by shuffling both sides.
BROADCAST_WINDOWS = 1_000_000


def normalised_words(text: Column) -> Column:
    """Lower-case words of a text; none for NULL."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _windows(words: Column, length: int | Column) -> Column:
    """Every run of ``length`` words, joined by spaces, in order."""
    length = F.lit(length) if isinstance(length, int) else length
    return bind(
        words,
        lambda w: F.when(
            (F.size(w) >= length) & (length > 0),
            F.transform(F.sequence(F.lit(1), F.size(w) - length + 1), lambda i: F.array_join(F.slice(w, i, length), " ")),
        ).otherwise(F.array().cast("array<string>")),
    )


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct ``(item_id, gram, length)``; an item shorter than ``window``
    words is one window, an item without words none."""
    items = benchmark.select("item_id", normalised_words(F.col("text")).alias("words"))
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window))).where("length > 0")
    return items.select("item_id", "length", F.explode(_windows(F.col("words"), F.col("length"))).alias("gram")).distinct()


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any quoted window), ``items`` (ids of the quoted items, as sorted
    strings) and ``text_key``, which tells apart rows that share an id.

    Documents without text have no words. Items without an id mark words but
    are not listed. An empty benchmark leaves every document clean.
    """
    grams = benchmark_windows(benchmark, window)
    # At most `window` lengths exist: the full one and those of shorter items.
    sizes = grams.groupBy("length").count().collect()
    docs = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    counts = docs.select("doc_id", "text_key", F.size(normalised_words(F.col("text"))).cast("long").alias("n_words"))
    if not sizes:
        return counts.select(
            "doc_id", "text_key", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items")
        )
    lookup = grams.groupBy("gram", "length").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    if sum(r["count"] for r in sizes) <= BROADCAST_WINDOWS:
        lookup = F.broadcast(lookup)
    lengths = sorted(r["length"] for r in sizes)
    words = normalised_words(F.col("text"))
    if len(lengths) == 1:
        scanned = docs.select("doc_id", "text_key", F.posexplode(_windows(words, lengths[0])).alias("start", "gram"))
    else:
        every = bind(words, lambda w: F.flatten(F.array(*[
            F.transform(_windows(w, n), lambda g, i: F.struct(i.alias("start"), g.alias("gram"))) for n in lengths
        ])))
        scanned = docs.select("doc_id", "text_key", F.inline(every))
    # Copies of a row add nothing to the sets below.
    hits = (
        scanned.join(lookup, "gram")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("items").alias("items"))
        .select(
            F.col("doc_id").alias("hit_id"),
            F.col("text_key").alias("hit_key"),
            F.size(F.array_distinct(F.flatten(F.transform(
                "spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)
            )))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )
    return counts.join(
        hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left"
    ).select(
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that quote no benchmark window, with all their columns."""
    found = find_contamination(documents.select("doc_id", "text"), benchmark, window).where("n_hit > 0")
    return join_row_facts(documents, found.select("doc_id", "text_key"), "left_anti").select("row.*")
