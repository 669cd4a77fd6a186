"""Language-model scores from the corpus's own n-gram counts, by stupid backoff.

An n-gram seen often enough scores its count over its context's count; any other scores a
fixed share of what the n-gram without its first word scores.

A document's log score is a sum over its words, and so are its parts: every word starts with
the score of the word alone, backed off all the way, and each longer n-gram that was seen
adds what it gains over the shorter one.  A table of gains is joined to the documents'
n-grams and summed per document.

The n-grams of a corpus weigh many times its texts.  So they are counted and joined by length
and, within a length, by a share of their hashes at a time, and only the counts of those seen
often enough stay.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadlens.llm.common import saved
from roadlens.sources.tables import load_table

BACKOFF = 0.4
MIN_COUNT = 2
SHARES = 2  # per word of an n-gram; more of them take less disk at a time, and more passes over the words
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files go when their query ends, not when the driver next collects garbage."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


def _words(text: Column) -> Column:
    """A 64-bit hash for each word in lower case; none for a null text."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda word: word != "")
    return F.coalesce(F.transform(words, lambda word: F.xxhash64(word)), F.array().cast("array<bigint>"))


def _gram(size: int, last: Column) -> Column:
    """The hash of the ``size`` words up to position ``last``; what lies before the text is left out."""
    return F.get("words", last) if size == 1 else F.xxhash64(_gram(size - 1, last - 1), _gram(size - 1, last))


def _grams(words: DataFrame, size: int, share: int, shares: int) -> DataFrame:
    """``doc_id`` and the ``gram`` that ends at each word, with its ``context`` and ``rest``; one share of all n-grams."""
    place = F.col("place")
    parts = {} if size == 1 else {"context": F.when(place > 0, _gram(size - 1, place - 1)), "rest": _gram(size - 1, place)}
    return (words.filter(F.size("words") > 0)
            .select("doc_id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("place"))
            .select("doc_id", _gram(size, place).alias("gram"), *[value.alias(name) for name, value in parts.items()])
            .filter(F.pmod("gram", F.lit(shares)) == share))


def _score() -> Column:
    return F.log(F.col("n") / F.col("of"))


def _counted(grams: DataFrame, shorter: DataFrame, min_count: int) -> DataFrame:
    """Each ``gram`` seen ``min_count`` times: its count ``n``, its context's (``of``), and the score ``without`` its first word.

    An n-gram is never commoner than its parts, so ``shorter`` has all that is asked for.  One that
    starts before the text has no score, but is the context of longer ones.  Few counts differ,
    so they are stored in far less space than scores.
    """
    seen = grams.groupBy("context", "rest").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)
    contexts = shorter.select(F.col("gram").alias("context"), F.col("n").alias("of"))
    rests = shorter.select(F.col("gram").alias("rest"), _score().alias("without"))
    return seen.join(contexts, "context", "left").join(rests, "rest", "left").select(
        F.xxhash64("context", "rest").alias("gram"), "n", "of", "without")


def scored(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 3,
           min_count: int = MIN_COUNT, backoff: float = BACKOFF, shares: int = SHARES) -> DataFrame:
    """Every document's ``n_words`` and ``log_score``, the mean natural logarithm of its words' scores.

    All counts are over all rows of ``docs``.  An n-gram with fewer than ``min_count``
    occurrences backs off.  Documents without words, null texts among them, have no score.
    Rows that repeat an identifier are scored together, and an empty table gives an empty
    result.  Very long texts are spread over the n-grams' partitions like any others.
    """
    with _short_lived_shuffles(docs.sparkSession):
        # A large dictionary holds the words of a file once, and each occurrence takes some 20 bits.
        words = saved(docs.select(F.col(id_col).alias("doc_id"), _words(F.col(text_col).cast("string")).alias("words")),
                      "corpus-words", **{"parquet.dictionary.page.size": 16 << 20})
        total = words.agg(F.sum(F.size("words"))).first()[0] or 1
        shorter, parts = None, [words.select("doc_id", F.size("words").cast("long").alias("n_words"), F.lit(0.0).alias("gain"))]
        for size in range(1, order + 1):
            gain = _score() + (order - 1) * math.log(backoff) if size == 1 else _score() - F.col("without") - math.log(backoff)
            tables = []
            for share in range(shares * size):  # longer n-grams repeat less, so their counts weigh more
                grams = _grams(words, size, share, shares * size)
                tables.append(saved(_counted(grams, shorter, min_count) if size > 1 else grams.groupBy("gram").agg(
                    F.count(F.lit(1)).alias("n"), F.lit(total).alias("of")), "ngram-counts"))
                gains = tables[-1].select("gram", gain.alias("gain")).filter(F.col("gain").isNotNull())
                parts.append(saved(grams.select("doc_id", "gram").join(gains, "gram").groupBy("doc_id").agg(
                    F.lit(0).cast("long").alias("n_words"), F.sum("gain").alias("gain")), "ngram-gains"))
            shorter = reduce(DataFrame.unionByName, tables)
    return reduce(DataFrame.unionByName, parts).groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"), F.sum("gain").alias("gain")).select(
        "doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("gain") / F.col("n_words")).alias("log_score"))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable each document's words are from the trigrams of all documents."""
    return scored(load_table(spark, data_dir, "documents"))
