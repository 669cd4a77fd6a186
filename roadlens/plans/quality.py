"""Catalog-wide profiling, validation and quality scoring of the six telemetry and policy tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators import quality as Q
from roadlens.session import fresh_path
from roadlens.sources.schemas import POLICY_TABLES, SENSOR_TABLES, TABLES
from roadlens.sources.tables import load_catalog, load_table

CATALOG = (*SENSOR_TABLES, *POLICY_TABLES)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column: type, nulls, kind and logical size, with the table's shape."""
    return _union([Q.column_profile(load_table(spark, data_dir, t), t) for t in CATALOG])


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per column of every table; more than half empty is an issue."""
    return _union([Q.missing_report(load_table(spark, data_dir, t), t) for t in CATALOG])


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: rows, rows repeating an earlier identical row, their share, and the issue flag."""
    return _union([Q.duplicate_report(load_table(spark, data_dir, t), t) for t in CATALOG])


def _null_sql(c: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.DoubleType):
        return f'("{c}" IS NULL OR isnan("{c}"))'
    return f'"{c}" IS NULL'


def _bytes_sql(c: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return f'coalesce(sum(octet_length(encode("{c}"))), 0)'
    return f'count("{c}") * 8'


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS table_rows, CAST({len(TABLES[t].fields)} AS INTEGER) AS table_columns, "
    f"'{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count(*) FILTER (WHERE {_null_sql(f.name, f.dataType)}) AS nulls, "
    f"{'true' if isinstance(f.dataType, T.NumericType) else 'false'} AS is_numeric, "
    f"{'true' if isinstance(f.dataType, T.StringType) else 'false'} AS is_string, "
    f"CAST({_bytes_sql(f.name, f.dataType)} AS BIGINT) AS logical_bytes FROM {t}"
    for t in CATALOG for f in TABLES[t].fields)

MISSING_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"count(*) FILTER (WHERE {_null_sql(f.name, f.dataType)}) AS nulls, "
    f"count(*) FILTER (WHERE {_null_sql(f.name, f.dataType)}) / count(*) AS ratio, "
    f"count(*) FILTER (WHERE {_null_sql(f.name, f.dataType)}) / count(*) > 0.5 AS issue FROM {t}"
    for t in CATALOG for f in TABLES[t].fields)

DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, n AS rows, n - d AS duplicates, (n - d) / n AS ratio, n - d > 0 AS issue "
    f"FROM (SELECT (SELECT count(*) FROM {t}) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS d)"
    for t in CATALOG)


def catalog_profile_validate(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every check of every table with the table's overall validity.

    Each table is profiled first: its rows, columns, types and null counts are written to
    ``output``, by default a fresh folder below the shared work folder.  Telemetry tables get
    the sensor checks, policy tables the driving checks.  A table that cannot be opened or
    profiled is reported with a failed ``load`` check; the others continue.
    """
    frames, failures = load_catalog(spark, data_dir, CATALOG)
    profiles = []
    for table in list(frames):
        profile = Q.column_profile(frames[table], table)
        try:
            profiles.append(spark.createDataFrame(profile.collect(), profile.schema))  # a row per column
        except Exception as exc:  # a damaged file shows when it is read
            failures[table] = str(exc).splitlines()[0]
            del frames[table]
    if profiles:
        _union(profiles).coalesce(1).write.parquet(output or fresh_path(spark, "catalog_profile"))
    parts = [Q.validation_checks(df, t, "sensor" if t in SENSOR_TABLES else "driving")
             for t, df in frames.items()]
    if failures:
        schema = "table_name string, check string, column_name string, observed double, passed boolean"
        parts.append(spark.createDataFrame([(t, "load", None, None, False) for t in failures], schema))
    checks = _union(parts)
    valid = F.min(F.col("passed").cast("int")).over(Window.partitionBy("table_name")) == 1
    return checks.withColumn("table_valid", valid)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per table: score, band, rank and advice, with the catalog's mean score.

    A mean over some of the tables would pass for the catalog's, so a table that cannot be
    read is an error.
    """
    frames, failures = load_catalog(spark, data_dir, CATALOG)
    if failures:
        raise RuntimeError(f"tables that cannot be read: {failures}")
    records = _union([Q.quality_record(df, t) for t, df in frames.items()])
    score = F.col("quality_score")
    band = F.when(score >= 80, "good").when(score >= 60, "fair").otherwise("poor")
    advice = F.filter(F.array(F.when((score < 70) & (F.col("null_ratio") > 0.1), F.lit("missing")),
                              F.when((score < 70) & (F.col("duplicate_ratio") > 0.05), F.lit("duplicates"))),
                      lambda x: x.isNotNull())
    everyone = Window.partitionBy()
    return records.select(
        "table_name", "samples", "features", "null_ratio", "duplicate_ratio", "quality_score",
        (score * 100).alias("raw_score"), band.alias("band"),
        F.rank().over(Window.orderBy(score.desc())).cast("int").alias("rank"),
        advice.alias("advice"), F.avg(score).over(everyone).alias("overall_score"))


def quality_report(spark: SparkSession, data_dir: str, output: str | None = None,
                   run_date: dt.date | None = None) -> DataFrame:
    """Score, rank and band each table, and write the dated JSON summary.

    The summary holds the run date, the number of tables, total rows and columns, the
    overall score and the per-table records; it is written to ``output`` or to a fresh
    folder below the shared work folder.
    """
    scores = quality_scores(spark, data_dir).checkpoint(eager=True)
    day = (run_date or dt.date.today()).isoformat()
    summary = scores.agg(
        F.lit(day).alias("date"), F.count(F.lit(1)).alias("tables"), F.sum("samples").alias("total_rows"),
        F.sum("features").alias("total_columns"), F.first("overall_score").alias("overall_score"),
        F.sort_array(F.collect_list(F.struct("rank", "table_name", "samples", "features", "null_ratio",
                                             "duplicate_ratio", "quality_score", "band", "advice"))).alias("tables_detail"))
    summary.coalesce(1).write.mode("overwrite").json(output or fresh_path(spark, "quality_summary"))
    return scores
