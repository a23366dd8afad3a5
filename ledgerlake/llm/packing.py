"""Packing tokenised documents into training windows of a fixed capacity.

Full windows are cut off long documents first.  What is left of each
document is cut into short pieces, and the pieces of a batch of documents are
spread over windows by Karmarkar-Karp multiway differencing: the two partial
partitions with the largest imbalance are merged so that the fullest windows
of one meet the emptiest of the other.  The windows come out nearly equal; if
one still exceeds the capacity, the batch is divided again over one more.
Every batch lies in one task, so nothing is shuffled and memory is bounded by
a batch of documents.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame

from ledgerlake.llm.bpe import SPLIT, read_added_tokens, read_ranks, ship_vocabulary
from ledgerlake.llm.tables import table, text_or_empty

CAPACITY = 2048
# Longest piece that is packed; longer rests are cut into equal parts.
PIECE = 512
# Pieces divided together.
BATCH = 1000
# White space before a space: the only place where a cut before a space could split a piece.
SPACE_RUN = re.compile(r"\s ")
# Words kept by the cache before it starts afresh.
MAX_WORDS = 400_000

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"


def divide(sizes: list[int], windows: int) -> list[list[int]]:
    """Indexes of ``sizes`` spread over at most ``windows`` nearly equal windows."""
    # A partial partition lists its filled windows, fullest first, as (size, items).
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, merged = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        free = windows - len(merged)
        merged.extend(other[:free])
        for at, (size, items) in enumerate(other[free:], free + 1):
            own_size, own_items = merged[windows - at]
            merged[windows - at] = (own_size + size, own_items + items)
        merged.sort(key=lambda window: -window[0])
        emptiest = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (emptiest - merged[0][0], order, merged))
    return [items for _, items in heap[0][2]] if heap else []


def pack_sizes(sizes: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Windows of at most ``capacity``, each as indexes of ``sizes`` (none above the capacity)."""
    windows = -(-sum(sizes) // capacity)
    while True:
        packed = divide(sizes, windows)
        if all(sum(sizes[i] for i in items) <= capacity for items in packed):
            return packed
        windows += 1


class WordCache(dict):
    """Packs the ids of whole texts as little-endian uint32, word by word.

    ``encode`` gives the ids of a string.  No piece spans a space that follows
    a visible character, so each word is encoded once, with the space before
    it, and looked up afterwards.
    """

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        if word[-1:] in (".", ",") and word[:-1].isalpha():
            packed = self[word[:-1]] + self._pack(word[-1])
        else:
            packed = self._pack(" " + word)
        self[word] = packed
        return packed

    def _pack(self, text: str) -> bytes:
        ids = self.encode(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def pack(self, text: str) -> bytes:
        if SPACE_RUN.search(text):
            return self._pack(text)
        first, *rest = text.split(" ")
        return self._pack(first) + b"".join(map(self.__getitem__, rest))


class Packer:
    """Packs the ids of whole texts as little-endian uint32.

    A text that spells out an added token of the vocabulary has that token's
    id there, and the parts around it are encoded on their own.
    """

    def __init__(self, vocabulary: str):
        encoding = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=read_ranks(vocabulary), special_tokens={})
        self.words = WordCache(encoding.encode_ordinary)
        self.added = {token: i.to_bytes(4, "little") for token, i in read_added_tokens(vocabulary).items()}
        self.parts = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True)))})")

    def pack(self, text: str) -> bytes:
        if not any(token in text for token in self.added):
            return self.words.pack(text)
        return b"".join(self.added.get(part) or self.words.pack(part) for part in self.parts.split(text))


@lru_cache(maxsize=2)
def packer(name: str) -> Packer:
    """The packer of a shipped vocabulary, built once per Python worker."""
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return Packer(f.read())


# The split pattern in the syntax of the tokenizer library.
PATTERN = SPLIT.pattern.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = CAPACITY,
    end_id: int = 1,
    keep_ids: bool = True,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it starts in the document's ids,
    its length, and its place (``sequence_id``, ``offset``) in the packed windows.

    ``end_id`` closes each document, so a NULL or empty text packs as that id
    alone.  ``ids_crc32`` is the checksum of the piece's little-endian uint32
    ids; ``ids`` holds them unless ``keep_ids`` is off.  Repeated rows are
    packed each.  An empty table gives no rows.
    """
    name = ship_vocabulary(docs.sparkSession, vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = packer(name), end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 33
        waiting, rows = [], []

        def row(piece, window: int, offset: int) -> int:
            doc, ids, start, length = piece
            part = ids[4 * start : 4 * (start + length)]
            rows.append((doc, start, length, zlib.crc32(part), len(ids) // 4, window, offset, part if keep_ids else None))
            return offset + length

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            for items in pack_sizes([p[3] for p in waiting], capacity):
                offset = 0
                for i in items:
                    offset = row(waiting[i], sequence, offset)
                sequence += 1
            waiting.clear()
            columns = list(zip(*rows)) or [()] * 8
            rows.clear()
            ids = pa.array([None if x is None else np.frombuffer(x, "<i4") for x in columns[7]], pa.list_(pa.int32()))
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:7]), ids], SCHEMA_NAMES)

        for batch in batches:
            for doc, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = own.pack(content.as_py()) + end
                tokens, start = len(ids) // 4, 0
                while tokens - start >= capacity:
                    row((doc, ids, start, capacity), sequence, 0)
                    sequence, start = sequence + 1, start + capacity
                parts = -(-(tokens - start) // PIECE)
                for left in range(parts, 0, -1):
                    length = -(-(tokens - start) // left)
                    waiting.append((doc, ids, start, length))
                    start += length
                if len(waiting) >= BATCH or len(rows) >= BATCH:
                    yield flush()
        yield flush()

    return docs.select(docs[key].cast("long").alias("doc_id"), text_or_empty(text)).mapInArrow(pack, SCHEMA)


SCHEMA_NAMES = [field.split()[0] for field in SCHEMA.split(", ")]


def packed_pieces(spark, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every piece of ``documents`` with its place in windows of 2,048 tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table(spark, sf_dir, "documents"), vocabulary, keep_ids=False).drop("ids")
