"""Packing token sequences into fixed windows by multiway number partitioning.

The Karmarkar-Karp differencing method starts from one partial partition per piece and
keeps merging the two most uneven ones, the fullest windows of one with the emptiest of
the other, which ends in windows of nearly the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadlens.llm.common import arrow_schema, batches, map_batches, texts_of
from roadlens.llm.tokens import encoder
from roadlens.sources.tables import load_table

WINDOW = 2048
BLOCK_WINDOWS = 64
END_ID = 1


def differenced(sizes: Sequence[int], count: int) -> list[list[int]]:
    """Positions of ``sizes`` in ``count`` groups with nearly equal sums."""
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(count, np.int64)
        sums[-1] = size
        heap.append((-size, i, sums, [[] for _ in range(count - 1)] + [[i]]))
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        _, _, sums, groups = heapq.heappop(heap)
        _, _, others, more = heapq.heappop(heap)
        sums = sums + others[::-1]
        merged = [a + b for a, b in zip(groups, reversed(more))]
        order = np.argsort(sums, kind="stable")
        sums = sums[order] - sums[order[0]]
        heapq.heappush(heap, (-int(sums[-1]), made, sums, [merged[i] for i in order]))
        made += 1
    return heap[0][3] if heap else []


def windows(sizes: Sequence[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of at most ``capacity``, each a list of (position in ``sizes``, start, length).

    The count of windows rises while the sizes exceed what they hold.  What still stands
    out of a window after differencing is cut off and fills the windows that have room.
    """
    count = max(1, -(-sum(sizes) // capacity))
    out, surplus = [], []
    for group in differenced(sizes, count):
        pieces = [(i, 0, sizes[i]) for i in group]
        over = sum(sizes[i] for i in group) - capacity
        while over > 0:
            i, start, length = pieces.pop(max(range(len(pieces)), key=lambda p: pieces[p][2]))
            cut = min(over, length)
            surplus.append((i, start + length - cut, cut))
            if cut < length:
                pieces.append((i, start, length - cut))
            over -= cut
        out.append(pieces)
    for pieces in out:
        room = capacity - sum(length for _, _, length in pieces)
        while room and surplus:
            i, start, length = surplus.pop()
            taken = min(room, length)
            pieces.append((i, start, taken))
            if taken < length:
                surplus.append((i, start + taken, length - taken))
            room -= taken
    return [pieces for pieces in out if pieces]


class _Packer:
    """Packs one task's documents, a block of windows at a time."""

    def __init__(self, task: int, capacity: int, block: int):
        self.next_id, self.capacity, self.block = task << 32, capacity, block * capacity
        self.waiting: list[tuple] = []
        self.held = 0

    def _row(self, piece: tuple, offset: int, start: int, length: int) -> tuple:
        key, at, tokens, total = piece
        return self.next_id, offset, key, at + start, length, tokens[4 * start:4 * (start + length)], total

    def add(self, key, tokens: bytes) -> Iterator[tuple]:
        total, at = len(tokens) // 4, 0
        while total - at >= self.capacity:
            piece = (key, at, tokens[4 * at:4 * (at + self.capacity)], total)
            yield self._row(piece, 0, 0, self.capacity)
            self.next_id += 1
            at += self.capacity
        while at < total:
            end = min(total, at + self.block - self.held)
            self.waiting.append((key, at, tokens[4 * at:4 * end], total))
            self.held += end - at
            at = end
            if self.held == self.block:
                yield from self.flush()

    def flush(self) -> Iterator[tuple]:
        for window in windows([len(piece[2]) // 4 for piece in self.waiting], self.capacity) if self.waiting else ():
            offset = 0
            for i, start, length in window:
                yield self._row(self.waiting[i], offset, start, length)
                offset += length
            self.next_id += 1
        self.waiting, self.held = [], 0


def packed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = WINDOW,
           tokenizer: str | None = None, end_id: int = END_ID, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Sequences of at most ``capacity`` tokens that hold every document whole, in one or more pieces.

    Each document is its token ids and ``end_id``; null and empty texts are ``end_id``
    alone.  Documents of a window or more fill windows of their own; what is left of them
    and shorter documents are packed by differencing, ``block_windows`` windows at a time,
    so a task's memory does not grow with its input and nothing is shuffled.  Only the
    last windows of a task are not full.

    Returns a row per piece: ``sequence_id``, ``offset`` (in the sequence), ``doc_id``,
    ``start`` (in the document), ``length``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``doc_tokens`` (the document's length).
    """
    schema = (f"sequence_id long, offset long, doc_id {docs.schema[id_col].dataType.simpleString()}, start long, "
              "length long, ids binary, doc_tokens long")
    arrow, end = arrow_schema(schema), end_id.to_bytes(4, "little")

    def mapped(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(TaskContext.get().partitionId(), capacity, block_windows)
        encode = encoder(tokenizer).encode

        def rows() -> Iterator[tuple]:
            for part in parts:
                for key, text in zip(part.column(0).to_pylist(), texts_of(part.column(1))):
                    yield from packer.add(key, encode(text) + end)
            yield from packer.flush()

        return batches(rows(), arrow, size=lambda row: len(row[5]))

    return map_batches(docs.select(F.col(id_col), F.col(text_col).cast("string")), mapped, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    return packed(load_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
