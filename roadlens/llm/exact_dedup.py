"""Exact duplicates: texts that are equal up to white space, found in compressed radix tries.

Documents are dealt out by the length and a content hash of their normalised text.  The
task that owns a partition inserts the full byte strings into a Patricia trie; a terminal
node holds the row with the smallest identifier.  The same trie first runs on each input
task's own rows, so a text that fills a third of the table reaches its owner once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from roadlens.llm.common import arrow_schema, batches, map_batches
from roadlens.llm.trie import PatriciaTrie
from roadlens.sources.tables import load_table

WHITE_SPACE = b" \t\n\x0b\x0c\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def normalised(text: str | None) -> bytes:
    """UTF-8 of the text with each white-space run as one space; null counts as empty."""
    raw = (text or "").encode()
    inner = b" ".join(raw.split())
    if not inner:
        return b" " if raw else b""
    return (b" " if raw[0] in WHITE_SPACE else b"") + inner + (b" " if raw[-1] in WHITE_SPACE else b"")


def _smaller(old: tuple, new: tuple) -> tuple:
    """The row with the smaller (identifier, text); null identifiers come last. Counts add up."""
    first = min(old, new, key=lambda v: (v[0] is None, v[0] if v[0] is not None else 0, v[1] or ""))
    return first[0], first[1], first[2], old[3] + new[3]


def _owners(parts: Iterable[pa.RecordBatch], schema: pa.Schema, memory_limit: int,
            spill: bool) -> Iterator[pa.RecordBatch]:
    def rows(trie: PatriciaTrie) -> Iterator[tuple]:
        for text, (key, raw, row, count) in trie.items():
            yield key, raw, row, count, len(text), xxhash.xxh64_intdigest(text) >> 1, hashlib.sha256(text).hexdigest()

    def flushed(trie: PatriciaTrie) -> Iterator[pa.RecordBatch]:
        return batches(rows(trie), schema, size=lambda r: len(r[1] or ""))

    trie, held = PatriciaTrie(_smaller, memory_limit), 0
    for part in parts:
        for start in range(0, len(part), 256):
            piece = part.slice(start, 256)
            for key, raw, row, count in zip(*(piece.column(i).to_pylist() for i in range(4))):
                text = normalised(raw)
                trie.insert(text, (key, raw, row, count), weight=len(text))
                held += 2 * len(text)
            if not spill and held > memory_limit:
                yield from flushed(trie)
                trie, held = PatriciaTrie(_smaller, memory_limit), 0
    yield from flushed(trie)


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   memory_limit: int = 192 << 20) -> DataFrame:
    """One row per distinct text: the surviving document and the size of its group.

    Returns ``keep_id``, ``group_size``, ``text_sha256`` (of the normalised text),
    ``text`` (as the surviving row has it) and ``row`` (a struct of that row's other
    columns, whatever their names).  The row with the smallest identifier survives; of
    rows that repeat an identifier and a text, one does.  Null texts count as empty, null
    identifiers come last, an empty table gives an empty result.

    ``memory_limit`` bounds the bytes a task's trie holds before subtrees move to disk.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col] or [F.lit(True).alias("row")]
    rows = docs.select(F.col(id_col).alias("keep_id"), F.col(text_col).cast("string").alias("text"),
                       F.struct(*others).alias("row"), F.lit(1).cast("long").alias("group_size"))
    schema = T.StructType([
        *rows.schema.fields, T.StructField("n_bytes", T.LongType()), T.StructField("content_hash", T.LongType()),
        T.StructField("text_sha256", T.StringType())])
    arrow = arrow_schema(schema)
    per_task = map_batches(rows, lambda parts: _owners(parts, arrow, memory_limit, spill=False), schema)
    dealt = per_task.repartition("n_bytes", "content_hash").select("keep_id", "text", "row", "group_size")
    owned = map_batches(dealt, lambda parts: _owners(parts, arrow, memory_limit, spill=True), schema)
    return owned.drop("n_bytes", "content_hash")


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text, whole and with its own columns."""
    kept = distinct_texts(docs, id_col, text_col)
    return kept.select(*(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the one that stands for its text.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``; rows
    that repeat an identifier and a text are all marked as kept.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    owners = distinct_texts(docs).select("text_sha256", "keep_id", "group_size")
    digests = docs.select("doc_id", F.sha2(F.regexp_replace(
        F.coalesce(F.col("text").cast("string"), F.lit("")), WHITE_SPACE_RUN, " ").cast("binary"), 256).alias("text_sha256"))
    return digests.join(owners, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: which document stands for its text, and how many share it."""
    return duplicate_groups(load_table(spark, data_dir, "documents"))
