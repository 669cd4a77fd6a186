"""Near duplicates by SimHash: fingerprints within a few bits of each other, compared exactly.

Distinct fingerprints are sorted by the number of set bits of the whole and of its four
quarters and cut into tiles.  Two fingerprints whose population counts differ by more than
the radius cannot be near, so tile pairs beyond it are never formed.  Each remaining pair
of tiles is one row of work: numpy compares all its fingerprints by exclusive-or and bit
counts, and returns only as many links as keep its near fingerprints connected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadlens.llm.common import arrow_schema, map_batches, saved, texts_of
from roadlens.llm.components import connected_components
from roadlens.sources.tables import load_table

SEED = 42
WHITE_SPACE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 20
TILE = 8192
PAIRS_PER_TASK = 16


def _shingles(text: str | None, width: int) -> Iterator[list[bytes]]:
    """Lists of space-joined shingles; a very long text comes in several lists."""
    raw = (text or "").encode().lower()  # bytes: only A-Z change
    at, words, found = 0, [], False
    while at < len(raw):
        end = min(len(raw), at + CHUNK_BYTES)
        while end < len(raw) and raw[end] not in WHITE_SPACE:
            end += 1
        words += raw[at:end].split()
        at = end
        if len(words) >= width:
            yield [b" ".join(words[i:i + width]) for i in range(len(words) - width + 1)]
            words, found = words[len(words) - width + 1:], True
    if words and not found:
        yield [b" ".join(words)]


def fingerprint(text: str | None, width: int = 3) -> int:
    """Bit i is set if it is set in more than half of the shingles' hashes; no words give 0."""
    ones, total = np.zeros(64, np.int64), 0
    for shingles in _shingles(text, width):
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(shingles))
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(shingles)
    return sum(1 << i for i in np.flatnonzero(2 * ones > total).tolist())


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the raw text) and the signed 64-bit ``fingerprint`` of every row."""
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, text_key long, fingerprint long"
    arrow = arrow_schema(schema)

    def mapped(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            prints = np.array([fingerprint(text, width) for text in texts_of(part.column(2))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(prints.view(np.int64))], schema=arrow)

    rows = docs.select(F.col(id_col), F.xxhash64(F.col(text_col)).alias("text_key"), F.col(text_col).cast("string"))
    return map_batches(rows, mapped, schema)


def _counts(prints: np.ndarray) -> np.ndarray:
    """Set bits of the four quarters of each fingerprint, as columns."""
    return np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int32)


def _tiles(parts: Iterable[pa.RecordBatch], tile: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Cut sorted fingerprints into tiles that each hold one population count."""
    def packed(bits: int, prints: np.ndarray) -> pa.RecordBatch:
        quarters = _counts(prints)
        values = [int(xxhash.xxh64_intdigest(prints.tobytes()) >> 1), bits, quarters.min(0).tolist(),
                  quarters.max(0).tolist(), prints.tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

    held: dict[int, np.ndarray] = {}
    for part in parts:
        prints, bits = part.column(0).to_numpy(zero_copy_only=False).view(np.uint64), part.column(1).to_numpy()
        for n in np.unique(bits).tolist():
            waiting = np.concatenate([held.get(n, np.empty(0, np.uint64)), prints[bits == n]])
            for i in range(0, len(waiting) - tile + 1, tile):
                yield packed(n, waiting[i:i + tile])
            held[n] = waiting[len(waiting) // tile * tile:]
    for n, rest in held.items():
        if len(rest):
            yield packed(n, rest)


def near_links(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs of fingerprints that connect everything near between two arrays, as a star per group."""
    both = np.concatenate([left, right])
    group = np.arange(len(both))
    for start in range(0, len(left), 64):
        near = np.bitwise_count(left[start:start + 64, None] ^ right[None, :]) <= radius
        for i in np.flatnonzero(near.any(axis=1)).tolist():
            members = np.append(np.flatnonzero(near[i]) + len(left), start + i)
            groups = np.unique(group[members])
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    moved = np.flatnonzero(group != np.arange(len(both)))
    return [(a, b) for a, b in zip(both[moved].view(np.int64).tolist(), both[group[moved]].view(np.int64).tolist()) if a != b]


def links(prints: DataFrame, radius: int = 3, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint`` within ``radius`` bits."""
    quarter = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(65535))) for i in range(4)]
    ordered = (prints.select("fingerprint", F.bit_count("fingerprint").alias("bits")).distinct()
               .repartitionByRange("bits", *quarter, "fingerprint")
               .sortWithinPartitions("bits", *quarter, "fingerprint"))
    tile_schema = "tile long, bits int, low array<int>, high array<int>, prints binary"
    tile_arrow = arrow_schema(tile_schema)
    tiles = saved(map_batches(ordered, lambda parts: _tiles(parts, tile, tile_arrow), tile_schema), "simhash-tiles")

    # Only descriptions of tiles meet here; each class of bit counts faces the few within the radius.
    about = tiles.drop("prints")
    first = about.select(F.col("tile").alias("a"), F.col("bits").alias("a_bits"), F.col("low").alias("a_low"),
                         F.col("high").alias("a_high"),
                         F.explode(F.sequence("bits", F.col("bits") + radius)).alias("bits"))
    apart = F.aggregate(F.arrays_zip("a_low", "a_high", "low", "high"), F.lit(0), lambda total, q: total + F.greatest(
        F.lit(0), q["low"] - q["a_high"], q["a_low"] - q["high"]))
    pairs = (first.join(about, "bits").filter((F.col("a_bits") < F.col("bits")) | (F.col("a") <= F.col("tile")))
             .filter(apart <= radius).select("a", F.col("tile").alias("b")))
    data = tiles.select("tile", "prints")
    work = (pairs.join(data.toDF("a", "left"), "a").join(data.toDF("b", "right"), "b").select("a", "b", "left", "right")
            .repartition(pairs.count() // PAIRS_PER_TASK + 1, "a", "b"))
    out = arrow_schema("a long, b long")

    def compared(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for x, y in zip(part.column(2), part.column(3)):
                found = near_links(*(np.frombuffer(v.as_py(), np.uint64) for v in (x, y)), radius)
                yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], schema=out)

    return map_batches(work, compared, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                          radius: int = 3) -> DataFrame:
    """Every document with its fingerprint and the group it is linked into.

    Columns: ``doc_id``, ``text_key``, ``fingerprint`` (16 hexadecimal digits),
    ``component_id`` (smallest identifier reachable over links of at most ``radius``
    differing bits) and ``first_key`` (the smallest text key among the rows of that
    identifier).  Texts without words, null ones included, have fingerprint zero and are
    linked like any other.  Rows without an identifier count last.
    """
    prints = saved(fingerprints(docs, id_col, text_col, width), "simhash-fingerprints")
    roots = connected_components(links(prints, radius))
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    groups = prints.groupBy("fingerprint").agg(F.min(first).alias("first"))
    rooted = groups.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    component = saved(rooted.select("fingerprint", "root").join(firsts, "root").select("fingerprint", "first"),
                      "simhash-components")
    return prints.join(component, "fingerprint").select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"), F.col("first.text_key").alias("first_key"))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                  radius: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest identifier.

    Rows that repeat an identifier and a text stay or go together; remove exact duplicates first.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, width, radius)
    goes = groups.filter(~(F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("first_key"))))
    goes = saved(goes.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct(), "near-duplicates")
    return docs.join(goes, docs[id_col].eqNullSafe(goes["_id"]) & (F.xxhash64(docs[text_col]) == goes["_key"]), "left_anti")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicate_groups(load_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint", "component_id")
