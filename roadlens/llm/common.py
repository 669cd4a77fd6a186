"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roadlens.session import saved, ship_package

#: Python strings handed on at once, in characters: what bounds a worker's output buffer.
OUTPUT_CHARS = 16_000_000


def arrow_schema(schema: T.StructType | str) -> pa.Schema:
    """The Arrow schema of a Spark schema or its DDL, every field nullable."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return to_arrow_schema(T.StructType([T.StructField(f.name, f.dataType) for f in fields]))


def map_batches(df: DataFrame, function: Callable, schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` with this package importable in the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def texts_of(column: pa.Array) -> Iterator[str | None]:
    """The strings of an Arrow column, converted a few at a time."""
    for start in range(0, len(column), 256):
        yield from column.slice(start, 256).to_pylist()


def batches(rows: Iterable[tuple], schema: pa.Schema, size: Callable[[tuple], int] | None = None,
            max_rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Record batches of ``rows``; ``size`` gives a row's characters where rows can be long."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += size(row) if size else 0
        if len(held) >= max_rows or chars > OUTPUT_CHARS:
            yield _batch(held, schema)
            held, chars = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=field.type) for values, field in zip(zip(*rows), schema)], schema=schema)


_KEPT: dict = {}


def kept(key, make: Callable):
    """What ``make`` gave for ``key`` in this process, which holds one such value at a time.

    Spark's Python workers go on from job to job.  What one job looks up (a vocabulary, a
    model's tables) must not stay beside what the next one needs.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


class Memo(dict):
    """A bounded cache: ``memo[key]`` computes and keeps ``make(key)``; a full cache starts anew."""

    def __init__(self, make: Callable, limit: int = 400_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value
