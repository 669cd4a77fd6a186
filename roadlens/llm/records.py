"""Token files for training: length-delimited binary records with an offset index.

A record is the length of its data (8 bytes), a masked checksum of that length (4), the
data, and a masked checksum of the data (4), all little-endian.  The data are a document's
token ids, 2 bytes each where the vocabulary allows it, else 4.  Beside each record file
lies an index file with one fixed-size entry per record, for reads in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from roadlens.llm.common import arrow_schema, batches, map_batches, saved, texts_of
from roadlens.llm.tokens import encoder
from roadlens.session import fresh_path
from roadlens.sources.tables import load_table

END_ID = 2
INDEX_ENTRY = np.dtype([("key", "<i8"), ("has_key", "u1"), ("offset", "<u8"), ("n_tokens", "<u8")])


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted, so that a checksum of data that hold checksums stays sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return length + struct.pack("<I", masked(length)) + data + struct.pack("<I", masked(data))


def read_frame(file) -> bytes:
    """The data of the record at the file's position; raises ``ValueError`` if it is damaged."""
    head = file.read(12)
    if len(head) < 12 or masked(head[:8]) != struct.unpack("<I", head[8:])[0]:
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    data, check = file.read(size), file.read(4)
    if len(data) < size or len(check) < 4 or masked(data) != struct.unpack("<I", check)[0]:
        raise ValueError("damaged record")
    return data


def write_records(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                  tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Write every document's ids and ``end_id`` to record files in ``folder``, in order of the identifier.

    ``folder`` must be one that all executors reach.  Returns the manifest: ``file``,
    ``part`` (files in this order hold ascending identifiers), ``width`` (bytes per id),
    ``n_records`` and ``n_tokens``.  A task that runs again writes files of a new name, so
    only the files in the manifest count.  Identifiers are integers; rows without one come
    first, rows that repeat one are ordered by text.  Null texts count as empty.
    """
    schema = "file string, part int, width int, n_records long, n_tokens long"
    arrow, end = arrow_schema(schema), end_id.to_bytes(4, "little")

    def mapped(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part_id = encoder(tokenizer), TaskContext.get().partitionId()
        files, root = fs.FileSystem.from_uri(folder)
        name = f"part-{part_id:05d}-{uuid.uuid4().hex}.records"
        entries, offset = [], 0
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{name}") as out:
            for part in parts:
                for key, text in zip(part.column(0).to_pylist(), texts_of(part.column(1))):
                    ids = np.frombuffer(coder.encode(text) + end, "<u4")
                    frame = framed(ids.astype(f"<u{coder.width}").tobytes())
                    entries.append((key or 0, key is not None, offset, len(ids)))
                    out.write(frame)
                    offset += len(frame)
        index = np.array(entries, INDEX_ENTRY)
        with files.open_output_stream(f"{root}/{name}.index") as out:
            out.write(index.tobytes())
        yield from batches([(name, part_id, coder.width, len(index), int(index["n_tokens"].sum()))], arrow)

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    return saved(map_batches(ordered, mapped, schema).filter("n_records > 0"), "token-record-manifest")


def read_records(manifest: DataFrame, folder: str) -> DataFrame:
    """The documents of a manifest's files: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids``."""
    schema = "doc_id long, start long, n_tokens long, ids binary"
    arrow = arrow_schema(schema)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over a row per file
    files = manifest.select("file", "width", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def rows(parts: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        store, root = fs.FileSystem.from_uri(folder)
        for file in (row for part in parts for row in part.to_pylist()):
            start = file["start"]
            with store.open_input_stream(f"{root}/{file['file']}.index") as stream:
                index = np.frombuffer(stream.read(), INDEX_ENTRY)
            with store.open_input_stream(f"{root}/{file['file']}") as stream:
                for key, has_key, _, n_tokens in index.tolist():
                    ids = np.frombuffer(read_frame(stream), f"<u{file['width']}").astype("<u4")
                    if len(ids) != n_tokens:
                        raise ValueError(f"{file['file']}: a record and its index entry differ")
                    yield key if has_key else None, start, n_tokens, ids.tobytes()
                    start += n_tokens

    # The manifest is tiny, but each of its rows stands for a whole file to read.
    return map_batches(files.repartition(max(1, manifest.count()), "file"), lambda parts: batches(rows(parts), arrow, size=lambda r: len(r[3])), schema)


def read_at(folder: str, file: str, width: int, position: int) -> np.ndarray:
    """The ids of one record, found through the index: for reads in shuffled order."""
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{root}/{file}.index") as stream:
        stream.seek(position * INDEX_ENTRY.itemsize)
        entry = np.frombuffer(stream.read(INDEX_ENTRY.itemsize), INDEX_ENTRY)[0]
    with store.open_input_file(f"{root}/{file}") as stream:
        stream.seek(int(entry["offset"]))
        return np.frombuffer(read_frame(stream), f"<u{width}")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token records and read back: where each starts, its length and a checksum."""
    folder = fresh_path(spark, "token-records")
    manifest = write_records(load_table(spark, data_dir, "documents"), folder)
    return read_records(manifest, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
