"""Line deduplication: drop lines that many documents repeat.

Line hashes are range-partitioned together with their document, so a line
that a third of all documents share spans many partitions; each partition
folds its part of a line into one row before the totals meet. The result is a
compressed bitmap per document, not text. Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.text import ASCII_SPACES, ascii_lower, join_row_facts
from mercato.session import checkpointed

MIN_LINE_CHARS = 20
MIN_DOCUMENTS = 3
WORD_BITS = 64


def lines_of(text: Column) -> Column:
    """The text split at line feeds; one empty line for NULL or an empty text."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_index(documents: DataFrame, min_chars: int) -> DataFrame:
    """``(key, doc_id, line)`` of every line long enough to count, sorted by
    key, document and position within ranges of (key, document)."""
    lines = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(lines_of(F.col("text"))).alias("line", "content")
    )
    stripped = F.btrim("content", F.lit(ASCII_SPACES))
    keyed = lines.where(F.char_length(stripped) >= min_chars).select(
        F.unhex(F.md5(ascii_lower(stripped))).alias("key"), "doc_id", "text_key", "line"
    )
    return keyed.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id", "line")


def dropped_lines(
    documents: DataFrame, min_chars: int = MIN_LINE_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``(doc_id, text_key, dropped, n_dropped)`` for documents that lose lines.

    A line's key is its text without outer ASCII white space, A-Z in lower
    case. Keys of at least ``min_chars`` characters found in at least
    ``min_documents`` documents stay only in the document with the largest id,
    there with all their repeats. ``dropped`` maps the number of a 64-line
    stretch to a bitmap of its dropped lines; stretches that keep every line
    are left out. Rows without an id take no part. Rows sharing an id count as
    one document; ``text_key`` tells their bitmaps apart.
    """
    # Stored, as it is read twice and costs far more to compute than to keep.
    index = checkpointed(_line_index(documents.where(F.col("doc_id").isNotNull()), min_chars))
    keepers = (
        index.groupBy("key", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("key").agg(F.count("one").alias("n_documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_documents") >= min_documents)
        .select("key", "keeper")
    )
    stretches = (
        index.join(keepers, "key").where("doc_id < keeper")
        .groupBy("doc_id", "text_key", F.floor(F.col("line") / WORD_BITS).cast("int").alias("stretch"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, line % {WORD_BITS})")).alias("bits"))
    )
    return stretches.groupBy("doc_id", "text_key").agg(
        F.map_from_entries(F.collect_list(F.struct("stretch", "bits"))).alias("dropped"),
        F.sum(F.bit_count("bits")).cast("long").alias("n_dropped"),
    )


def kept_text(text: Column, dropped: Column) -> Column:
    """The text without its dropped lines; ``dropped`` may be NULL."""

    def stays(_, i):
        bits = F.element_at(dropped, F.floor(i / WORD_BITS).cast("int"))
        return F.coalesce(F.getbit(bits, i % WORD_BITS), F.lit(0)) == 0

    whole = F.coalesce(text, F.lit(""))
    return F.when(dropped.isNull(), whole).otherwise(F.array_join(F.filter(lines_of(text), stays), "\n"))


def deduplicate_lines(
    documents: DataFrame, min_chars: int = MIN_LINE_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """The documents with ``n_lines``, ``n_dropped`` and ``kept_text`` added;
    columns of these names are replaced."""
    found = dropped_lines(documents.select("doc_id", "text"), min_chars, min_documents)
    text = F.col("row.text")
    return join_row_facts(documents, found, "left").select(
        *[f"row.`{c}`" for c in documents.columns if c not in ("n_lines", "n_dropped", "kept_text")],
        F.size(lines_of(text)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        kept_text(text, F.col("dropped")).alias("kept_text"),
    )
