"""Token-ID store: tokenised documents in fixed-width bit-packed blocks.

Every id takes the fewest bits that hold the vocabulary, most significant bit
first. A block packs the ids of consecutive documents; its row in the store
(a Parquet folder) also says where each document starts, so one document can
be read without unpacking those before it and a whole block unpacks in one
numpy call. Blocks are numbered in ascending ``doc_id`` order.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import shared_dir

BLOCK_TOKENS = 1 << 18
# Words a worker remembers, about 200 MB.
KNOWN_WORDS = 800_000
BLOCK_SCHEMA = (
    "part int, block int, width int, n_tokens long, doc_ids array<long>, starts array<long>, payload binary"
)


def id_width(vocabulary: int) -> int:
    """Bits that hold the ids 0 to ``vocabulary`` - 1."""
    return max(1, int(vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each, padded with zero bits to whole bytes."""
    if width in (8, 16, 32):  # the same bytes, without going through single bits
        return ids.astype(f">u{width // 8}").tobytes()
    shifts = np.arange(width - 1, -1, -1, dtype=np.uint32)
    return np.packbits((ids.astype(np.uint32)[:, None] >> shifts & 1).astype(np.uint8)).tobytes()


def unpack_ids(payload: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start``; reads only the bytes that hold them."""
    first = start * width // 8
    data = np.frombuffer(payload, np.uint8)[first : (start + count) * width // 8 + 1]
    if width in (8, 16, 32):
        return data[: count * width // 8].view(f">u{width // 8}").astype(np.uint32)
    bits = np.unpackbits(data)[start * width - first * 8 :][: count * width].reshape(count, width)
    return bits @ (np.uint32(1) << np.arange(width - 1, -1, -1, dtype=np.uint32))


# Byte-level vocabularies write printable bytes as themselves and the others,
# in order, as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def is_plain(word: str) -> bool:
    """Whether ``word`` has only letters that stay single letters in lower case.

    From U+0130 on, some letters come apart into a letter and a mark, which
    the tokenizer joins to the punctuation after it, and lower case may depend
    on the language or the position.
    """
    return word.isalpha() and max(word) < "\u0130"


class TextEncoder:
    """Token ids of texts, as ``tokenizer.encode`` gives them.

    Where a tokenizer drops white space and letter case, a text's ids are those
    of its words in turn. Most words then come from memory, and plain ones that
    are new go straight to the tokenizer's model.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.width = id_width(self.tokenizer.get_vocab_size())
        parts = [i for word in ("ab", "c", ".,", "d") for i in self._ids(word)]
        self.by_word = self._ids("Ab c.,\nd") == parts and self._ids(" ") == []
        self.by_word &= all(self._letters(word) == self._ids(word) for word in ("Ab", "Élan", "größe"))
        self.known = {"": b""}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        """Ids of a word of Latin letters, straight from the model."""
        letters = word.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return [token.id for token in self.tokenizer.model.tokenize(letters)]

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(".,")
        if len(letters) < len(word) and is_plain(letters):  # the tokenizer cuts here too
            common = letters in self.known
            parts = (letters, word[len(letters) :])
            encoded = b"".join([self.known.get(part) or self._word(part) for part in parts])
        else:
            common = True
            encoded = np.array(self._letters(word) if is_plain(word) else self._ids(word), np.uint32).tobytes()
        if common and len(self.known) < KNOWN_WORDS:
            self.known[word] = encoded
        return encoded

    def encode(self, text: str | None) -> np.ndarray:
        if not self.by_word:
            return np.array(self._ids(text or ""), np.uint32)
        found, known, new = [], self.known.get, self._word
        for word in (text or "").replace("\n", " ").split(" "):
            ids = known(word)
            found.append(new(word) if ids is None else ids)
        return np.frombuffer(b"".join(found), np.uint32)


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this worker process, kept from task to task."""
    return TextEncoder(tokenizer_file)


def write_token_store(
    documents: DataFrame, tokenizer_file: str, end_id: int, path: str | None = None, block_tokens: int = BLOCK_TOKENS
) -> str:
    """Tokenise every document and write the store; returns its path.

    ``end_id`` closes each document. NULL and empty texts hold only
    that id; rows without a ``doc_id`` come first, and rows that share one
    stand side by side. The default path is a new folder in the cluster's
    shared folder. ``tokenizer_file`` must exist on every executor.
    """
    path = path or f"{shared_dir(documents.sparkSession)}/mercato/tokens-{uuid.uuid4().hex[:12]}"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        part, block, held, doc_ids, starts, size = TaskContext.get().partitionId(), 0, [], [], [], 0

        def full() -> pa.RecordBatch:
            payload = pack_ids(np.concatenate(held), encoder.width)
            row = [part, block, encoder.width, size, doc_ids, starts, payload]
            kinds = [pa.int32()] * 3 + [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                tokens = encoder.encode(text.as_py())
                doc_ids.append(doc_id)
                starts.append(size)
                held += [tokens, np.array([end_id], np.uint32)]
                size += len(tokens) + 1
                if size >= block_tokens:
                    yield full()
                    block, held, doc_ids, starts, size = block + 1, [], [], [], 0
        if held:
            yield full()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Rows without an id are dealt by their text, so that many fill several parts.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", spread).sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)
    return path


def stored_documents(store: DataFrame) -> DataFrame:
    """One row per stored document, read from its block: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` (of the
    ids as little-endian unsigned 32-bit integers)."""
    # Totals per part first: the one sorted list has a row per written file.
    parts = store.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = store.select("part", "block", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("block_start"))
    offsets = offsets.join(F.broadcast(parts), "part").select(
        "part", "block", (F.col("part_start") + F.col("block_start")).alias("offset")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, width, n_tokens, doc_ids, starts, payload = (c[row].as_py() for c in batch.columns)
                ids = unpack_ids(payload, width, 0, n_tokens).astype("<u4")
                ends = [*starts[1:], n_tokens]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part] * len(starts), pa.int32()),
                    "block": pa.array([block] * len(starts), pa.int32()),
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "local_start": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array([e - s for s, e in zip(starts, ends)], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[s:e]) for s, e in zip(starts, ends)], pa.int64()),
                })

    docs = store.mapInArrow(
        read, "part int, block int, doc_id long, local_start long, n_tokens long, ids_crc32 long"
    )
    return docs.join(offsets, ["part", "block"]).select(
        "doc_id", (F.col("offset") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32"
    )
