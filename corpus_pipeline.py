"""A corpus from raw documents to packed training sequences, one operator per stage.

``run`` applies the stages in order.  Each stage reads all that its predecessor kept,
from Parquet in the shared work folder.

Documents with null, empty or letterless texts go in the first stage.  Repeated rows and
equal texts leave the one with the smallest identifier, an empty table passes through all
stages, and other columns, whatever their names, are kept up to the packing.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from roadlens.llm.common import saved
from roadlens.llm.decontaminate import without_leaks
from roadlens.llm.exact_dedup import without_duplicates
from roadlens.llm.language import in_known_language
from roadlens.llm.packing import packed
from roadlens.llm.simhash import one_per_group
from roadlens.sources.tables import load_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language the model rejects, those without letters among them."""
    return in_known_language(spark, docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group within three bits of a fingerprint of three-word shingles."""
    return one_per_group(docs, width=3, radius=3)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_leaks(docs, load_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 2048 that hold every remaining document, a row per piece."""
    return packed(docs)


STAGES = [
    ("language identification", known_language),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("packing", packing),
]


def _kept(spark: SparkSession, data_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """What the documents are before the first stage and after each that drops some."""
    docs = load_table(spark, data_dir, "documents")
    yield "all documents", docs
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
        yield name, docs


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents that pass the stages."""
    for _, docs in _kept(spark, data_dir):
        pass
    return STAGES[-1][1](spark, docs, data_dir)


def report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and stage, how many documents the stage kept and dropped; ``step`` numbers the stages from 1."""
    counts = None
    for step, (name, docs) in enumerate(_kept(spark, data_dir)):
        found = docs.groupBy("source").agg(F.count("*").alias("kept")).withColumns({"step": F.lit(step), "stage": F.lit(name)})
        counts = found if counts is None else counts.unionByName(found)
    # A source whose last document went has no rows in later stages, but did keep none there.
    steps = spark.createDataFrame([(i, name) for i, (name, _) in enumerate([("all documents", None), *STAGES[:-1]])],
                                  "step int, stage string")
    sources = counts.filter("step = 0").select("source", F.explode(F.sequence(F.lit(0), F.lit(len(STAGES) - 1))).alias("step"))
    every = sources.join(F.broadcast(steps), "step").alias("e").join(
        counts.select(F.col("source").alias("of"), F.col("step").alias("at"), "kept"),
        F.col("e.source").eqNullSafe(F.col("of")) & (F.col("e.step") == F.col("at")), "left").select(
        "source", "step", "stage", F.coalesce("kept", F.lit(0)).alias("kept"))
    before = F.lag("kept").over(Window.partitionBy("source").orderBy("step"))
    return every.withColumn("dropped", before - F.col("kept")).filter("step > 0").select(
        "source", "step", "stage", "kept", "dropped")
