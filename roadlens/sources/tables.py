"""Table access: declared-schema Parquet reads, the catalog, and canonical readings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.sources.schemas import TABLES

VARIABLE_WIDTH = (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType, T.DecimalType)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; unknown tables are read as stored."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(data_dir, name))


def load_catalog(spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(TABLES)
                 ) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Open every named table and register it as a temp view.

    Returns the frames that opened and, separately, the error text of those that did
    not, so one broken table does not stop the others.
    """
    frames: dict[str, DataFrame] = {}
    failures: dict[str, str] = {}
    for name in names:
        try:
            df = load_table(spark, data_dir, name)
            df.schema  # resolve now so a missing file is reported here
            df.createOrReplaceTempView(name)
            frames[name] = df
        except Exception as exc:
            failures[name] = f"{type(exc).__name__}: {exc}".splitlines()[0]
    return frames, failures


def first_arrivals(df: DataFrame, key: str = "reading_id", arrival: str = "ingested_at") -> DataFrame:
    """One row per key: the whole row of its earliest arrival.

    Rows equal in key and arrival time are copies, so ties are interchangeable.  Copies are
    merged inside each map task before the shuffle, however many a key has.  Columns of fixed
    width are merged in a hash table, each by itself; rows with text are sorted and merged whole.
    """
    others = [c for c in df.columns if c != key]
    if not any(isinstance(df.schema[c].dataType, VARIABLE_WIDTH) for c in others):
        return df.groupBy(key).agg(*[F.min_by(c, arrival).alias(c) for c in others]).select(*df.columns)
    out = df.groupBy(key).agg(F.min_by(F.struct(*others), F.col(arrival)).alias("_first"))
    return out.select(key, *[F.col(f"_first.{c}").alias(c) for c in others]).select(*df.columns)


def readings(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None,
             drop_null_user: bool = True, drop_null_time: bool = False) -> DataFrame:
    """Canonical readings: each reading's earliest arrival, then the optional null filters.

    Only the requested columns are read (plus ``reading_id`` and ``ingested_at``, which
    decide the earliest arrival).  The filters apply after the de-duplication, because a
    reading's earliest copy decides whether it has a vehicle and a time.
    """
    df = load_table(spark, data_dir, "drive_readings")
    wanted = list(df.columns) if columns is None else ["reading_id", *[c for c in columns if c != "reading_id"]]
    needed = list(dict.fromkeys([*wanted, "ingested_at",
                                 *(["user_id"] if drop_null_user else []),
                                 *(["timestamp"] if drop_null_time else [])]))
    out = first_arrivals(df.select(*needed))
    if drop_null_user:
        out = out.filter(F.col("user_id").isNotNull())
    if drop_null_time:
        out = out.filter(F.col("timestamp").isNotNull())
    return out.select(*wanted)
