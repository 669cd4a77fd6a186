"""Shared pieces of the query plans: input frames and SQL fragments for cross-checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators.sequence import Series
from roadlens.sources.tables import load_table, readings

# Series of canonical readings: per vehicle by time (nulls last), then reading id.
READING_SERIES = Series(entity="user_id", time="timestamp", tiebreak=("reading_id",))
# Sensor feeds: (user_id, timestamp) identifies a sample once repeats are removed.
SAMPLE_SERIES = Series(entity="user_id", time="timestamp", tiebreak=())


def distinct_samples(spark: SparkSession, data_dir: str, table: str,
                     columns: Sequence[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Distinct rows of a sensor feed; rows equal in (user_id, timestamp) are identical.

    They are compared by ``partitions`` tasks, by default as many as the session sets.
    """
    df = load_table(spark, data_dir, table)
    if columns is not None:
        df = df.select("user_id", "timestamp", *[c for c in columns if c not in ("user_id", "timestamp")])
    if partitions:
        df = df.repartition(partitions, "user_id", "timestamp")
    return df.dropDuplicates(["user_id", "timestamp"])


def reading_frame(spark: SparkSession, data_dir: str, columns: Sequence[str],
                  drop_null_time: bool = False) -> DataFrame:
    return readings(spark, data_dir, ["user_id", "timestamp", *[c for c in columns
                                                                  if c not in ("user_id", "timestamp")]],
                    drop_null_time=drop_null_time)


def readings_cte(columns: Sequence[str], name: str = "r", extra_filter: str = "") -> str:
    """DuckDB CTE: each reading's earliest arrival, among those with a vehicle."""
    cols = ", ".join(f'"{c}"' for c in dict.fromkeys(["user_id", *columns]) if c != "reading_id")
    where = "user_id IS NOT NULL" + (f" AND {extra_filter}" if extra_filter else "")
    return (f"{name} AS (SELECT reading_id, {cols} FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY reading_id ORDER BY ingested_at) AS _arrival FROM drive_readings) "
            f"WHERE _arrival = 1 AND {where})")


FIRST_ARRIVALS_SQL = ("(SELECT * EXCLUDE (_arrival) FROM (SELECT *, row_number() OVER "
                      "(PARTITION BY reading_id ORDER BY ingested_at) AS _arrival FROM drive_readings) "
                      "WHERE _arrival = 1)")


SERIES_ORDER_SQL = 'PARTITION BY user_id ORDER BY "timestamp" ASC NULLS LAST, reading_id'
