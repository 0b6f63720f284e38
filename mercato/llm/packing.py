"""Packing documents into training sequences of several lengths.

Documents are routed to tiers by length: each tier has a context size, a power
of two, and takes the documents that fill more than half of it. Longer
documents first fill whole windows of the longest tier. The tiers are then
packed from the longest down; the gap beside a long document is filled with
the longest shorter ones that fit, and the last bit by cutting one. So every
sequence is exactly as long as its tier, without padding, and short documents
are not all drawn into long contexts.

Sequences of one length are gathered in step groups of equal token counts, so
that all workers of a training step have the same work.
"""

from __future__ import annotations

import json
import uuid
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import shared_dir

WINDOW = 2048
SHORTEST_TIER = 256
# Tokens that a task packs at once; what fills no window waits for the next lot.
LOT_TOKENS = 1 << 22
STEP_TOKENS = 1 << 19
# Chunks of text whose ids a worker remembers, and their greatest length in bytes.
KNOWN_CHUNKS = 600_000
CHUNK_LENGTH = 40
# Bytes of text cut into chunks at once, and new words that the tokenizer gets at once.
LOT_BYTES = 1 << 22
WORDS_AT_ONCE = 4000

# ASCII letters, the other visible ASCII characters, and first bytes of characters that are never white space.
LETTERS, MARKS, WORD_BYTES = (np.zeros(256, bool) for _ in range(3))
LETTERS[[*range(65, 91), *range(97, 123)]] = True
MARKS[33:127] = ~LETTERS[33:127]
WORD_BYTES[[*range(33, 127), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
IDS_TYPE = pa.large_list(pa.uint32())

PIECE = "struct<doc_id: long, start: long, length: int, offset: int, doc_tokens: long>"
SEQUENCE_SCHEMA = f"part int, number long, size int, size_number long, tokens array<int>, pieces array<{PIECE}>"
PIECE_TYPE = pa.struct([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("offset", pa.int32()), ("doc_tokens", pa.int64()),
])


class ChunkEncoder:
    """Token ids of texts, as ``tokenizer.encode`` gives them.

    Byte-level tokenizers always cut before a space that a word follows and
    behind the letters of a word, so a text's ids are those of its chunks in
    turn. The tokenizer gets every chunk once, many at a time; the ids of short
    ones are remembered. Where the tokenizer does not work this way, and in
    texts with special tokens, the whole text is one chunk.
    """

    # Chunks that can stand between line breaks without a change of their ids.
    SINGLE_WORD = r"^ ?[^\pZ\pC]+$"

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        rules = json.loads(self.tokenizer.to_str())
        cutter = rules["pre_tokenizer"] or {}
        self.in_chunks = cutter.get("type") == "ByteLevel" and cutter["use_regex"] and not cutter["add_prefix_space"]
        self.in_chunks &= not (rules["normalizer"] or rules["truncation"] or rules["padding"])
        self.line_break = self._ids("\n")
        self.known, self.known_ids = pa.array([], pa.large_string()), pa.array([], IDS_TYPE)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _cuts(self, texts: pa.LargeStringArray, ends: np.ndarray) -> np.ndarray:
        """Where chunks start in the bytes of ``texts``, and where the last ends;
        ``ends`` are those of the texts, after the start of the first."""
        if not self.in_chunks:
            return np.unique(ends)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        cut = np.zeros(len(data) + 1, bool)
        before, after = data[:-1], data[1:]
        cut[:-2] = (before == ord(" ")) & WORD_BYTES[after]
        cut[1:-1] |= LETTERS[before] & MARKS[after]
        for token in self.special:
            for row in np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)):
                cut[ends[row] - ends[0] : ends[row + 1] - ends[0]] = False
        cut[ends - ends[0]] = True
        return np.flatnonzero(cut) + ends[0]

    def _new(self, chunks: pa.LargeStringArray) -> pa.LargeListArray:
        """Ids of each chunk, from the tokenizer."""
        single = pc.match_substring_regex(chunks, self.SINGLE_WORD).to_numpy(zero_copy_only=False)
        single &= self.in_chunks and len(self.line_break) == 1
        words, others = chunks.filter(pa.array(single)).to_pylist(), chunks.filter(pa.array(~single)).to_pylist()
        lists = [np.array(self._ids(chunk), np.uint32) for chunk in others]
        sizes = [np.array([len(ids) for ids in lists], np.int64)]
        for first in range(0, len(words), WORDS_AT_ONCE):
            ids = np.array(self._ids("\n".join(words[first : first + WORDS_AT_ONCE]) + "\n"), np.uint32)
            is_break = ids == self.line_break[0]
            lists.append(ids[~is_break])
            sizes.append(np.diff(np.flatnonzero(is_break), prepend=-1) - 1)
        ends = np.cumsum(np.concatenate([[0], *sizes]))
        ids = pa.LargeListArray.from_arrays(ends, np.concatenate([np.empty(0, np.uint32), *lists]))
        order = np.concatenate([np.flatnonzero(~single), np.flatnonzero(single)])
        return ids.take(pa.array(np.argsort(order)))

    def _remember(self, chunks: pa.LargeStringArray, ids: pa.LargeListArray) -> None:
        short = np.flatnonzero(pc.binary_length(chunks).to_numpy() <= CHUNK_LENGTH)
        short = pa.array(short[: KNOWN_CHUNKS - len(self.known)])
        if len(short):
            self.known = pa.concat_arrays([self.known, chunks.take(short)])
            self.known_ids = pa.concat_arrays([self.known_ids, ids.take(short)])

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; NULL has none."""
        texts = texts.cast(pa.large_string())
        lots = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // LOT_BYTES
        firsts = np.flatnonzero(np.diff(lots, prepend=-1)).tolist()
        for first, end in zip(firsts, [*firsts[1:], len(texts)]):
            yield from self._encode_lot(pc.fill_null(texts.slice(first, end - first), ""))

    def _encode_lot(self, texts: pa.LargeStringArray) -> Iterator[np.ndarray]:
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        cuts = self._cuts(texts, ends)
        # The chunks lie side by side in the bytes of the texts.
        chunks = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), texts.buffers()[2]).dictionary_encode()
        found = pc.index_in(chunks.dictionary, value_set=self.known)
        new = chunks.dictionary.filter(found.is_null())
        new_ids = self._new(new)
        place = pc.fill_null(found, 0).to_numpy().astype(np.int64)
        place[found.is_null().to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(new))
        ids = pa.concat_arrays([self.known_ids, new_ids]).take(pa.array(place)).take(chunks.indices)
        self._remember(new, new_ids)
        bounds = ids.offsets.to_numpy()[np.searchsorted(cuts, ends)]
        tokens = ids.values.to_numpy()
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield tokens[start:end]

    def encode(self, text: str | None) -> np.ndarray:
        return next(self.encode_all(pa.array([text], pa.string())))


@lru_cache(maxsize=1)
def chunk_encoder(tokenizer_file: str) -> ChunkEncoder:
    """The encoder of this worker process, kept from task to task."""
    return ChunkEncoder(tokenizer_file)


def pack_tiers(lengths: list[int], window: int, shortest: int, last: bool) -> tuple[list[list[tuple]], list[tuple]]:
    """Sequences of ``(document, start, length)`` pieces, each exactly a power of
    two long, and the pieces left over.

    Fewer than ``shortest`` tokens are left over, or a longer piece that found
    nothing to fill its window. With ``last`` nothing is: the rest fills ever
    shorter sequences.
    """
    sequences, waiting = [], []
    for document, length in enumerate(lengths):
        whole = length - length % window
        sequences += [[(document, start, window)] for start in range(0, whole, window)]
        if length > whole:
            waiting.append((length - whole, document, whole))
    waiting.sort()
    left = sum(piece[0] for piece in waiting)
    size = window
    while left:
        # The tier of the longest piece; where too little is left to fill it, the next one that can be filled.
        while size > shortest and waiting[-1][0] <= size // 2:
            size //= 2
        if left < size:
            if not last:
                break
            size = 1 << left.bit_length() - 1
        sequence, gap = [], size
        while gap:
            fitting = bisect_right(waiting, (gap, len(lengths)))
            length, document, start = waiting.pop(fitting - 1 if fitting else -1)
            if length > gap:
                insort(waiting, (length - gap, document, start + gap))
                length = gap
            sequence.append((document, start, length))
            gap -= length
        sequences.append(sequence)
        left -= size
    return sequences, [(document, start, length) for length, document, start in waiting]


def pack_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, path: str | None = None,
    window: int = WINDOW, shortest: int = SHORTEST_TIER,
) -> str:
    """Tokenise every document and write packed sequences; returns their path.

    ``end_id`` closes each document, so NULL and empty texts hold one token.
    Every token is in exactly one sequence. Rows with a NULL or repeated
    ``doc_id`` are packed like the others; other columns are ignored. The rows
    of :data:`SEQUENCE_SCHEMA` hold the tokens and say which document each
    piece comes from. The default path is a new folder in the cluster's shared
    folder. ``tokenizer_file`` must exist on every executor.
    """
    if window & (window - 1) or shortest & (shortest - 1) or not 0 < shortest <= window:
        raise ValueError("context sizes must be powers of two")
    path = path or f"{shared_dir(documents.sparkSession)}/mercato/packed-{uuid.uuid4().hex[:12]}"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = chunk_encoder(tokenizer_file), TaskContext.get().partitionId()
        end = np.array([end_id], np.uint32)
        number, of_size = 0, {}

        def packed(held: list[tuple], last: bool) -> tuple[list[pa.RecordBatch], list[tuple]]:
            """Rows of the finished sequences and what waits. A held document is
            its id, its length, where the held tokens start in it, and these."""
            nonlocal number
            sequences, waiting = pack_tiers([len(tokens) for *_, tokens in held], window, shortest, last)
            rows, tokens = [], []
            for sequence in sequences:
                size, offset, pieces = sum(piece[2] for piece in sequence), 0, []
                for document, start, length in sequence:
                    doc_id, doc_tokens, first, ids = held[document]
                    tokens.append(ids[start : start + length])
                    pieces.append((doc_id, first + start, length, offset, doc_tokens))
                    offset += length
                rows.append((number, size, of_size.get(size, 0), pieces))
                of_size[size] = of_size.get(size, 0) + 1
                number += 1
            left = [(held[d][0], held[d][1], held[d][2] + s, held[d][3][s : s + n].copy()) for d, s, n in waiting]
            return _sequence_batches(part, rows, tokens), left

        held, size = [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(batch.column("text"))):
                tokens = np.concatenate([ids, end])
                held.append((doc_id, len(tokens), 0, tokens))
                size += len(tokens)
                if size >= LOT_TOKENS:
                    out, held = packed(held, last=False)
                    size = sum(len(tokens) for *_, tokens in held)
                    yield from out
        yield from packed(held, last=True)[0]

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows.mapInArrow(pack, SEQUENCE_SCHEMA).write.option("compression", "zstd").parquet(path)
    return path


def _sequence_batches(part: int, rows: list[tuple], tokens: list[np.ndarray], batch_rows: int = 1000) -> list[pa.RecordBatch]:
    """Arrow batches of finished sequences; ``tokens`` are their pieces in order."""
    out, ids, at = [], np.concatenate(tokens).astype(np.int32) if tokens else np.empty(0, np.int32), 0
    for first in range(0, len(rows), batch_rows):
        numbers, sizes, of_size, pieces = zip(*rows[first : first + batch_rows])
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        flat = [piece for sequence in pieces for piece in sequence]
        fields = [pa.array(column, field.type) for column, field in zip(zip(*flat), PIECE_TYPE)]
        counts = np.concatenate([[0], np.cumsum([len(sequence) for sequence in pieces])]).astype(np.int32)
        columns = {
            "part": pa.array([part] * len(sizes), pa.int32()),
            "number": pa.array(numbers, pa.int64()),
            "size": pa.array(sizes, pa.int32()),
            "size_number": pa.array(of_size, pa.int64()),
            "tokens": pa.ListArray.from_arrays(ends, pa.array(ids[at : at + ends[-1]])),
            "pieces": pa.ListArray.from_arrays(counts, pa.StructArray.from_arrays(fields, fields=list(PIECE_TYPE))),
        }
        at += int(ends[-1])
        out.append(pa.RecordBatch.from_pydict(columns))
    return out


def sequence_id() -> Column:
    """One number per packed sequence, from its file and its place there."""
    return F.shiftleft(F.col("part").cast("long"), 36) + F.col("number")


def with_step_groups(rows: DataFrame, sequences: DataFrame, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """``rows`` of packed sequences, or of their pieces, with their
    ``step_group``: the sequences of one length, in order, by ``step_tokens``
    tokens each. Only the last group of each length may hold fewer."""
    # One row per written file and length.
    files = sequences.groupBy("part", "size").agg(F.count(F.lit(1)).alias("held"))
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", "size", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    position = (F.col("before") + F.col("size_number")) * F.col("size")
    return rows.join(files, ["part", "size"]).withColumn("step_group", F.floor(position / step_tokens)).drop("before")


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of a document, read back from its sequence, with
    ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers."""
    kept = ("part", "number", "size", "size_number")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch.column("pieces")
            counts = np.diff(pieces.offsets.to_numpy())
            columns = {field.name: pieces.flatten().field(field.name) for field in PIECE_TYPE}
            # Pieces stand in the order of the tokens.
            ids = memoryview(batch.column("tokens").flatten().to_numpy().astype("<u4")).cast("B")
            ends = np.cumsum(columns["length"].to_numpy().astype(np.int64)) * 4
            crc = [zlib.crc32(ids[start:end]) for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]
            columns["ids_crc32"] = pa.array(crc, pa.int64())
            columns |= {name: pa.array(np.repeat(batch.column(name).to_numpy(), counts)) for name in kept}
            yield pa.RecordBatch.from_pydict(columns)

    return sequences.select("tokens", "pieces", *kept).mapInArrow(
        read,
        "doc_id long, start long, length int, offset int, doc_tokens long, ids_crc32 long, "
        "part int, number long, size int, size_number long",
    )
