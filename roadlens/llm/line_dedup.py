"""Boilerplate lines: lines that stand on too large a share of a host's pages are dropped.

Everything here is DataFrame operations.  A line is counted once per page.  At most
(lines per page) / (ratio) lines of a host can exceed the ratio, so each host's boilerplate
fits one small array, and pages are filtered against it without being taken apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadlens.llm.common import saved
from roadlens.sources.tables import load_table

MAX_SHARE = 0.05
MIN_PAGES = 2  # a line on one page only is no boilerplate, whatever its share


def _keys(text: Column) -> Column:
    """A 64-bit key per line, white space at its ends aside; blank lines have none."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def boilerplate(pages: DataFrame, host_col: str = "source", text_col: str = "text", max_share: float = MAX_SHARE,
                min_pages: int = MIN_PAGES) -> DataFrame:
    """Per ``host``: ``n_pages`` and ``lines``, the keys of lines on over ``max_share`` of its pages.

    A line must also stand on ``min_pages`` pages: on a small host, a single page is over any share.
    """
    pages = pages.select(F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                         F.col(text_col).cast("string").alias("text"))
    totals = pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    counts = (pages.select("host", F.explode(F.array_distinct(F.array_compact(_keys(F.col("text"))))).alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("n")).filter(F.col("n") >= min_pages))
    return (counts.join(totals, "host").filter(F.col("n") > max_share * F.col("n_pages"))
            .groupBy("host").agg(F.first("n_pages").alias("n_pages"), F.collect_list("line").alias("lines")))


def without_boilerplate(pages: DataFrame, host_col: str = "source", text_col: str = "text",
                        max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` as a struct ``row`` with the cleaned ``text`` and its ``n_lines`` and ``n_dropped``.

    Remaining lines, blank ones included, keep their order.  Null texts stay null, with no
    lines; pages without a host count as one host.  A table without boilerplate is unchanged.
    """
    found = saved(boilerplate(pages, host_col, text_col, max_share, min_pages), "boilerplate-lines").select(
        "host", F.col("lines").alias("boilerplate"))
    rows = pages.select(F.struct("*").alias("row"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                        F.split(F.col(text_col).cast("string"), "\n").alias("before"))
    kept = F.filter("before", lambda line: F.col("boilerplate").isNull() | ~F.coalesce(
        F.array_contains("boilerplate", F.xxhash64(F.trim(line))), F.lit(False)))
    return (rows.join(found, "host", "left").select("row", "before", kept.alias("after"))
            .select("row", F.array_join("after", "\n").alias("text"),
                    F.coalesce(F.size("before"), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size("before") - F.size("after"), F.lit(0)).alias("n_dropped")))


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on over a twentieth of its documents."""
    cleaned = without_boilerplate(load_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return cleaned.select("row.doc_id", "row.source", "text", "n_lines", "n_dropped")
