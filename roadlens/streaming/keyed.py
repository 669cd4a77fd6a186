"""A table of readings keyed by ``reading_id`` that batches are merged into, one version after another.

Rows lie in buckets by a hash of the key.  A manifest says which folders make up each bucket;
a merge or a compaction first writes its data, then a new manifest, which is one small file
and so is there or not.  Whatever stops a run half-way leaves the last version in force, and
readers of an older version are not disturbed.  A merge adds a folder to the buckets it
touches, and compaction folds a bucket's folders into one with one row per key.

Folders that no manifest names, or only old ones, may be deleted while nothing runs.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.sources.tables import first_arrivals

BUCKETS = 64
COMPACT_AFTER = 8
MANIFEST = "version long, batch_id long, buckets map<int, array<string>>"


class KeyedReadings:
    """The readings table in ``folder``, which keeps the earliest arrival of each ``reading_id``."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, buckets: int = BUCKETS,
                 compact_after: int = COMPACT_AFTER):
        self.spark, self.folder, self.schema = spark, folder, schema
        self.buckets, self.compact_after = buckets, compact_after

    def state(self) -> tuple[int, int, dict[int, list[str]]]:
        """The version in force: its number, the last batch merged, and each bucket's folders."""
        try:
            manifests = self.spark.read.schema(MANIFEST).parquet(f"{self.folder}/manifests/*")
        except AnalysisException:  # nothing was merged yet
            return 0, -1, {}
        last = manifests.orderBy(F.desc("version")).first()
        return (last["version"], last["batch_id"], last["buckets"] or {}) if last else (0, -1, {})

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch's readings; a batch that was merged before changes nothing."""
        version, last, buckets = self.state()
        if batch_id <= last:
            return
        name = self._write(first_arrivals(batch.select(*self.schema.names)))
        touched = self._read({name: None}).select("bucket").distinct().collect()  # at most a row per bucket
        added = {b: [*buckets.get(b, []), name] for b in (row["bucket"] for row in touched)}
        self._switch(version + 1, batch_id, {**buckets, **added})
        if max(map(len, added.values()), default=0) > self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Leave each bucket in one folder, with one row per key; buckets that are so already stay untouched."""
        version, batch_id, buckets = self.state()
        split = {b: folders for b, folders in buckets.items() if len(folders) > 1}
        if split:
            name = self._write(first_arrivals(self._rows(split)))
            self._switch(version + 1, batch_id, {**buckets, **{b: [name] for b in split}})

    def read(self) -> DataFrame:
        """One row per reading of the version in force; only buckets in several folders need merging."""
        _, _, buckets = self.state()
        single = {b: folders for b, folders in buckets.items() if len(folders) == 1}
        split = {b: folders for b, folders in buckets.items() if len(folders) > 1}
        parts = [self._rows(single)] if single else []
        parts += [first_arrivals(self._rows(split))] if split else []
        return reduce(DataFrame.unionByName, parts, self.spark.createDataFrame([], self.schema))

    def _write(self, rows: DataFrame) -> str:
        name = uuid.uuid4().hex
        bucket = F.pmod(F.xxhash64("reading_id"), F.lit(self.buckets)).cast("int")
        rows.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(
            f"{self.folder}/data/{name}")
        return name

    def _read(self, wanted: dict[str, list[int] | None]) -> DataFrame:
        """The rows of data folders, each of all its buckets or of those given."""
        schema = T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])
        parts = []
        for name, buckets in wanted.items():
            rows = self.spark.read.schema(schema).parquet(f"{self.folder}/data/{name}")
            parts.append(rows if buckets is None else rows.filter(F.col("bucket").isin(buckets)))
        return reduce(DataFrame.unionByName, parts)

    def _rows(self, buckets: dict[int, list[str]]) -> DataFrame:
        wanted: dict[str, list[int]] = {}
        for bucket, folders in buckets.items():
            for name in folders:
                wanted.setdefault(name, []).append(bucket)
        return self._read(wanted).drop("bucket")

    def _switch(self, version: int, batch_id: int, buckets: dict[int, list[str]]) -> None:
        manifest = self.spark.createDataFrame([(version, batch_id, buckets)], MANIFEST)
        manifest.coalesce(1).write.parquet(f"{self.folder}/manifests/{version:012d}-{uuid.uuid4().hex}")
