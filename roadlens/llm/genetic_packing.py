"""Packing whole documents into as few sequences as possible by a grouping genetic algorithm.

A solution is a grouping of pieces into bins, and its genes are whole bins.  Crossover puts
well-filled bins of one parent into the other, removes the bins there that share a piece
with them, and best-fits the pieces this displaces.

The pieces are dealt over islands of bounded size, and each island evolves its own pieces in
one task.  Between rounds an island's best bins move on to the next island as patterns of
lengths, which holds other pieces of much the same lengths and fills the patterns with them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadlens.llm.common import arrow_schema, batches, map_batches, saved, texts_of
from roadlens.llm.tokens import encoder
from roadlens.session import ship_package
from roadlens.sources.tables import load_table

CAPACITY = 1024
END_ID = 2
#: Pieces on an island: what bounds a task's memory and time.
ISLAND_PIECES = 20_000
ROUNDS, POPULATION, CHILDREN = 2, 5, 40
ELITE = "island long, home boolean, lengths array<int>, ends array<int>"


class _Bins:
    """Open bins by free space; gives each piece the bin that it fills best."""

    def __init__(self, capacity: int, free: np.ndarray, numbers: np.ndarray, next_number: int):
        self.capacity, self.next = capacity, next_number
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        for room, number in zip(free.tolist(), numbers.tolist()):
            self.by_free[room].append(number)
        self.open = sum(1 << room for room in range(1, capacity + 1) if self.by_free[room])

    def place(self, size: int) -> int:
        roomy = self.open >> size
        if roomy:
            room = size + (roomy & -roomy).bit_length() - 1
            bins = self.by_free[room]
            number = bins.pop()
            if not bins:
                self.open ^= 1 << room
        else:
            room, number = self.capacity, self.next
            self.next += 1
        if room > size:
            self.by_free[room - size].append(number)
            self.open |= 1 << (room - size)
        return number


class Island:
    """Evolves groupings of one island's pieces, given by their lengths; a grouping is each piece's bin."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: int):
        self.sizes, self.capacity = sizes, capacity
        self.draw = np.random.default_rng(seed)
        self.falling = np.argsort(-sizes, kind="stable")
        large = int((sizes * 2 > capacity).sum())  # no two of these share a bin
        self.least_bins = max(-(-int(sizes.sum()) // capacity), large)
        self.people: list[tuple[tuple, np.ndarray]] = []

    def fills(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins, self.sizes).astype(np.int64)

    def _join(self, bins: np.ndarray) -> None:
        """Take a grouping into the population, its bins renumbered without gaps; the worst one leaves."""
        _, bins = np.unique(bins, return_inverse=True)
        fills = self.fills(bins)
        fitness = len(fills), -int((fills * fills).sum())  # few bins, then uneven ones: these leave usable room
        if all(fitness != other for other, _ in self.people):
            self.people = sorted([*self.people, (fitness, bins)], key=lambda person: person[0])[:POPULATION]

    def _fitted(self, bins: np.ndarray, loose: np.ndarray) -> np.ndarray:
        """``bins`` with the ``loose`` pieces (in this order) put where they fit best."""
        fixed = np.ones(len(bins), bool)
        fixed[loose] = False
        numbers, places = np.unique(bins[fixed], return_inverse=True)
        free = self.capacity - np.bincount(places, self.sizes[fixed], len(numbers)).astype(np.int64)
        place = _Bins(self.capacity, free[free > 0], numbers[free > 0], int(numbers[-1]) + 1 if len(numbers) else 0).place
        bins = bins.copy()
        bins[loose] = [place(size) for size in self.sizes[loose].tolist()]
        return bins

    def found(self) -> None:
        """Best-fit groupings in falling order of length, exact and blurred."""
        nothing = np.zeros(len(self.sizes), np.int64)
        self._join(self._fitted(nothing, self.falling))
        for blur in np.linspace(0.05, 0.3, POPULATION - 1):
            order = np.argsort(-self.sizes * self.draw.uniform(1 - blur, 1, len(self.sizes)), kind="stable")
            self._join(self._fitted(nothing, order))

    def settle(self, lengths: list[int], ends: list[int]) -> None:
        """Take in a grouping given as patterns of lengths, as far as this island has such pieces."""
        having: dict[int, list[int]] = {}
        for i, size in enumerate(self.sizes.tolist()):
            having.setdefault(size, []).append(i)
        bins, start = np.full(len(self.sizes), -1), 0
        for number, end in enumerate(ends):
            taken = []
            for size in lengths[start:end]:
                if not having.get(size):
                    break
                taken.append(having[size].pop())
            if len(taken) == end - start:
                bins[taken] = number
            else:
                for i in taken:
                    having[int(self.sizes[i])].append(i)
            start = end
        self._join(self._fitted(bins, self.falling[bins[self.falling] < 0]))

    def evolve(self) -> None:
        for _ in range(CHILDREN):
            if self.people[0][0][0] <= self.least_bins:
                return
            one, two = self.draw.integers(len(self.people), size=2)
            self._join(self.crossed(self.people[one][1], self.people[two][1]))

    def crossed(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """``host`` with some of ``donor``'s well-filled bins in place of all that share a piece with them."""
        fills = self.fills(donor)
        given = (fills >= np.median(fills)) & (self.draw.random(len(fills)) < self.draw.uniform(0.05, 0.4))
        injected = given[donor]
        broken = np.zeros(int(host.max()) + 1, bool)
        broken[host[injected]] = True
        # The emptiest bins are opened as well, else their pieces would never move.
        host_fills = self.fills(host)
        broken[np.argsort(host_fills, kind="stable")[:max(1, len(host_fills) // 50)]] = True
        child = np.where(injected, donor + len(broken), host)
        return self._fitted(child, self.falling[(broken[host] & ~injected)[self.falling]])

    def best(self) -> np.ndarray:
        return self.people[0][1]

    def patterns(self) -> tuple[np.ndarray, np.ndarray]:
        """The best grouping as lengths bin by bin, fullest bins first, and where each bin's lengths end."""
        bins = self.best()
        rank = np.empty(int(bins.max()) + 1, np.int64)
        rank[np.argsort(-self.fills(bins), kind="stable")] = np.arange(len(rank))
        order = np.argsort(rank[bins], kind="stable")
        return self.sizes[order], np.cumsum(np.bincount(rank[bins]))


def cut(docs: DataFrame, id_col: str, text_col: str, capacity: int, tokenizer: str | None, end_id: int) -> DataFrame:
    """The documents' token ids in pieces of ``capacity``, the first one shorter, each with a number of its own."""
    schema = (f"number long, doc_id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, "
              "ids binary")
    arrow, end = arrow_schema(schema), end_id.to_bytes(4, "little")

    def mapped(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = encoder(tokenizer).encode, TaskContext.get().partitionId() << 36

        def rows() -> Iterator[tuple]:
            number = first
            for part in parts:
                for key, text in zip(part.column(0).to_pylist(), texts_of(part.column(1))):
                    ids = encode(text) + end
                    start, stop, piece = 0, len(ids) // 4 % capacity or capacity, 0
                    while start * 4 < len(ids):
                        yield number, key, piece, start, stop - start, ids[4 * start:4 * stop]
                        start, stop, piece, number = stop, stop + capacity, piece + 1, number + 1

        return batches(rows(), arrow, size=lambda row: len(row[5]))

    return map_batches(docs.select(F.col(id_col), F.col(text_col).cast("string")), mapped, schema)


def densely_packed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
                   tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """As few sequences of at most ``capacity`` tokens as evolution finds, with no document cut that fits into one.

    Each document is its token ids and ``end_id``; null and empty texts are ``end_id``
    alone.  Only longer documents are cut: into full sequences, and a first piece that is
    packed with other documents.  Returns a row per piece: ``doc_id``, ``piece``,
    ``start`` (in the document), ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``sequence_id`` and ``offset`` (in the sequence).

    Repeated rows are packed each on their own, equal lengths are interchangeable, an
    empty table gives an empty result, and other columns are ignored.  The number of
    islands grows with the documents; no task holds more than one island and its ids.
    """
    spark = docs.sparkSession
    pieces = saved(cut(docs, id_col, text_col, capacity, tokenizer, end_id), "cut-documents", compression="zstd")
    short = pieces.filter(F.col("length") < capacity)
    islands = -(-short.count() // ISLAND_PIECES) or 1
    short = short.withColumn("island", F.pmod(F.xxhash64("number"), F.lit(islands)))
    ship_package(spark)

    def populated(pieces: pa.Table, elites: pa.Table | None, seed: int) -> Island:
        island = Island(pieces["length"].to_numpy(), capacity, seed)
        for elite in sorted(elites.to_pylist(), key=lambda row: not row["home"]) if elites else ():
            island.settle(elite["lengths"], elite["ends"])
        if not elites:
            island.found()
        island.evolve()
        return island

    elite_arrow = arrow_schema(ELITE)

    def emigrants(number: int, island: Island) -> pa.Table:
        """The island's best grouping, to stay and to go to the next island."""
        lengths, ends = (x.astype(np.int32) for x in island.patterns())
        rows = [(number, True, lengths, ends)] + [((number + 1) % islands, False, lengths, ends)] * (islands > 1)
        return pa.Table.from_batches(batches(rows, elite_arrow), elite_arrow)

    def begin(key: tuple, pieces: pa.Table) -> pa.Table:
        return emigrants(key[0].as_py(), populated(pieces.sort_by("number"), None, key[0].as_py()))

    def go_on(key: tuple, pieces: pa.Table, elites: pa.Table) -> pa.Table:
        return emigrants(key[0].as_py(), populated(pieces.sort_by("number"), elites, key[0].as_py()))

    out_schema = pieces.drop("number").schema.simpleString()[7:-1].replace(":", " ") + ",sequence_id long,offset long"
    out_arrow = arrow_schema(out_schema)

    def end(key: tuple, pieces: pa.Table, elites: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("number")
        bins = populated(pieces, elites, key[0].as_py()).best()
        order, sizes = np.argsort(bins, kind="stable"), pieces["length"].to_numpy()
        before = np.cumsum(sizes[order]) - sizes[order]
        firsts = np.append(True, np.diff(bins[order]) > 0)
        offsets = np.empty(len(bins), np.int64)
        offsets[order] = before - np.maximum.accumulate(np.where(firsts, before, 0))
        placed = pieces.drop_columns(["number", "island"])
        return (placed.append_column("sequence_id", pa.array(bins + (key[0].as_py() << 24)))
                .append_column("offset", pa.array(offsets)).cast(out_arrow))

    lengths = short.select("number", "island", "length")
    elites = saved(lengths.groupBy("island").applyInArrow(begin, ELITE), "elites")
    for _ in range(ROUNDS - 1):
        elites = saved(lengths.groupBy("island").cogroup(elites.groupBy("island")).applyInArrow(go_on, ELITE), "elites")
    packed = short.groupBy("island").cogroup(elites.groupBy("island")).applyInArrow(end, out_schema)
    full = pieces.filter(F.col("length") == capacity).select(
        *pieces.columns[1:], (-F.col("number") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full)


def evolved_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in as few sequences as possible, with a checksum of its ids."""
    return densely_packed(load_table(spark, data_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
