"""Structured Streaming jobs over arriving readings.

The readings arrive as Parquet files; each job reads them with ``readStream`` and the
declared schema, keeps its progress in a checkpoint folder, and writes through sinks that
are idempotent per micro-batch id, so a restarted query neither loses nor repeats work.

* ``upsert_readings`` merges batches into a readings table keyed by ``reading_id`` that
  keeps each reading's earliest arrival (see ``roadlens.streaming.keyed``).
* ``window_counts`` merges the readings that are in time by their own arrival into a table
  kept by day, and counts the windows each batch touches anew; the newest row per window
  is its final value.
* ``quarantine`` routes each distinct row to a quarantine table (once per failed check)
  or to the clean table.
* ``score_drivers`` keeps the last readings of every vehicle, so that each batch rescores
  only the vehicles it brings and a late reading still takes its place among them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions import kinematics as K
from roadlens.operators.features import SCORE_LOOKBACK, score_columns
from roadlens.operators.sequence import POS, Series, over_series, with_positions
from roadlens.sources.schemas import DRIVE_READINGS
from roadlens.sources.tables import first_arrivals
from roadlens.streaming.keyed import KeyedReadings

LATENESS_SECONDS = 600
SCORE_SERIES = Series(entity="user_id", time="timestamp", tiebreak=("reading_id",))
_BY_DAY = T.StructType([*DRIVE_READINGS.fields, T.StructField("day", T.DateType())])


def reading_source(data_dir: str) -> str:
    """File pattern of the readings under a data folder."""
    return f"{data_dir.rstrip('/')}/drive_readings*.parquet"


def reading_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The readings as a stream, with the declared schema (no inference)."""
    reader = spark.readStream.schema(DRIVE_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def drain(query: StreamingQuery) -> None:
    """Process everything available, then stop (for bounded runs and tests)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# ---------------------------------------------------------------- upsert by reading_id

def upsert_readings(spark: SparkSession, source: str, table: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge the arriving readings into the keyed table in ``table``, which keeps earliest arrivals."""
    stream = reading_stream(spark, source, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(readings_table(spark, table).merge)
            .option("checkpointLocation", checkpoint).start())


def readings_table(spark: SparkSession, table: str) -> KeyedReadings:
    return KeyedReadings(spark, table, DRIVE_READINGS)


# ---------------------------------------------------------------- event-time windows

def count_windows(readings: DataFrame, minutes: int = 5) -> DataFrame:
    """Per vehicle and event-time window: readings, mean and top speed, and readings over the limit."""
    start = F.window(F.col("timestamp").cast("timestamp"), f"{minutes} minutes")
    return (readings.groupBy("user_id", start.alias("w")).agg(
                F.count(F.lit(1)).alias("readings"), F.avg("speed_kmh").alias("avg_speed_kmh"),
                F.max("speed_kmh").alias("max_speed_kmh"),
                F.count_if(F.col("speed_kmh") > F.col("speed_limit")).alias("speeding"))
            .select("user_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                    "readings", "avg_speed_kmh", "max_speed_kmh", "speeding"))


def window_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                  minutes: int = 5, lateness_seconds: int = LATENESS_SECONDS,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-vehicle event-time windows of the readings that arrived in time.

    Each batch is merged into a readings table kept by day, then the windows it touches
    are counted anew from that table and appended under the batch id.  A reading counts by
    its own lateness, never by how far other files have got, so any batching and any order
    of files end in the same windows.
    """
    stream = reading_stream(spark, source, max_files_per_trigger)
    on_time = (F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
               & (F.col("ingested_at") <= F.timestamp_add("SECOND", F.lit(lateness_seconds), F.col("timestamp"))))
    merged, append = f"{output}_readings", keyed_batch(output)

    def write(batch: DataFrame, batch_id: int) -> None:
        (first_arrivals(batch).withColumn("day", F.to_date("timestamp")).write.mode("overwrite")
         .partitionBy("day").parquet(f"{merged}/batch_id={batch_id}"))
        new = spark.read.schema(_BY_DAY).parquet(f"{merged}/batch_id={batch_id}")
        days = [r[0] for r in new.select("day").distinct().collect()]
        touched = new.select("user_id", F.window(F.col("timestamp").cast("timestamp"), f"{minutes} minutes")["start"]
                             .cast("timestamp_ntz").alias("window_start")).distinct()
        known = spark.read.schema(_BY_DAY).parquet(merged).filter(F.col("day").isin(days))
        windows = count_windows(first_arrivals(known.select(*DRIVE_READINGS.fieldNames())), minutes)
        append(windows.join(touched, ["user_id", "window_start"], "left_semi"), batch_id)

    return (stream.filter(on_time).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).start())


def keyed_batch(table: str):
    """A ``foreachBatch`` sink writing each batch under its id (a re-run overwrites it)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{table}/batch_id={batch_id}")
    return write


def read_latest(spark: SparkSession, table: str, key: list[str]) -> DataFrame:
    """The newest row per key over all batches written by ``keyed_batch``."""
    df = spark.read.parquet(table)
    values = [c for c in df.columns if c not in (*key, "batch_id")]
    latest = df.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_s"))
    return latest.select(*key, *[F.col(f"_s.{c}").alias(c) for c in values])


# ---------------------------------------------------------------- quarantine

REASONS = ("null_user", "null_time", "late", "bad_position", "bad_speed")


def failed_checks(df: DataFrame, lateness_seconds: int = LATENESS_SECONDS):
    """Array of the reasons a reading fails (empty when it passes)."""
    lat, lon, speed = F.col("latitude"), F.col("longitude"), F.col("speed_kmh")
    late = F.col("ingested_at") > F.timestamp_add("SECOND", F.lit(lateness_seconds), F.col("timestamp"))
    checks = [
        F.when(F.col("user_id").isNull(), F.lit("null_user")),
        F.when(F.col("timestamp").isNull(), F.lit("null_time")),
        F.when(late, F.lit("late")),
        F.when(~F.coalesce(K.in_range(lat, -90, 90), F.lit(True)) | ~F.coalesce(K.in_range(lon, -180, 180), F.lit(True)),
               F.lit("bad_position")),
        F.when(~F.coalesce(K.in_range(speed, 0, 300), F.lit(True)), F.lit("bad_speed")),
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def unseen(rows: DataFrame, batch_id: int, seen: str, key: list[str], time: str) -> DataFrame:
    """One row per ``key`` that no earlier batch brought.

    Copies of a row must agree on ``time``.  The keys are kept in the table ``seen`` by day of
    that time, and a batch looks only at the days it holds itself.
    """
    spark = rows.sparkSession
    day = F.coalesce(F.to_date(time), F.lit("1970-01-01").cast("date"))
    once = rows.dropDuplicates(key).withColumn("_day", day)
    keys = once.select(*key, "_day")
    schema = T.StructType([*keys.schema.fields, T.StructField("batch_id", T.LongType())])
    keys.write.mode("overwrite").partitionBy("_day").parquet(f"{seen}/batch_id={batch_id}")
    days = [r[0] for r in spark.read.schema(schema).parquet(f"{seen}/batch_id={batch_id}").select("_day").distinct().collect()]
    known = spark.read.schema(schema).parquet(seen).filter((F.col("batch_id") < batch_id) & F.col("_day").isin(days))
    known = known.select(*[F.col(c).alias(f"_known_{c}") for c in key])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in key])
    return once.join(known, same, "left_anti").drop("_day")


def route_batch(quarantine_table: str, clean_table: str):
    """A ``foreachBatch`` sink that routes rows which no earlier batch brought."""
    others = [c for c in DRIVE_READINGS.fieldNames() if c not in ("reading_id", "ingested_at")]

    def write(batch: DataFrame, batch_id: int) -> None:
        hashed = batch.withColumn("_row_hash", F.xxhash64(*others))
        new = unseen(hashed, batch_id, f"{clean_table}_keys", ["reading_id", "ingested_at", "_row_hash"],
                     "ingested_at").select(*DRIVE_READINGS.fieldNames())
        checked = new.withColumn("_reasons", failed_checks(new))
        bad = checked.filter(F.size("_reasons") > 0).select(*DRIVE_READINGS.fieldNames(),
                                                            F.explode("_reasons").alias("reason"))
        good = checked.filter(F.size("_reasons") == 0).drop("_reasons")
        bad.write.mode("overwrite").parquet(f"{quarantine_table}/batch_id={batch_id}")
        good.write.mode("overwrite").parquet(f"{clean_table}/batch_id={batch_id}")
    return write


def quarantine(spark: SparkSession, source: str, quarantine_table: str, clean_table: str,
               checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Route each distinct row to the quarantine table (with reasons) or the clean table."""
    stream = reading_stream(spark, source, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(route_batch(quarantine_table, clean_table))
            .option("checkpointLocation", checkpoint).start())


# ---------------------------------------------------------------- live driver scores

def score_batch(scores: str):
    """A ``foreachBatch`` sink that keeps each vehicle's count, last readings and latest safety score.

    A score looks back ``SCORE_LOOKBACK`` readings, so these are all that is kept of a vehicle:
    a late reading among them corrects the score, and an earlier one only counts.  Each batch
    writes a new version of the table, a row per vehicle, from the one before it.
    """
    columns = ["reading_id", "user_id", "timestamp", "speed_kmh", "speed_limit", "gyro_x", "gyro_y", "gyro_z"]

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = first_arrivals(batch).filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        new = unseen(valid.select(*columns), batch_id, f"{scores}_keys", ["reading_id"], "timestamp").withColumn("_new", F.lit(1))
        before = last_version(batch.sparkSession, scores, batch_id)
        if before is not None:
            touched = before.join(new.select("user_id").distinct(), "user_id", "left_semi")
            new = new.unionByName(touched.select(F.inline("recent")).withColumn("_new", F.lit(0)))
        scored = over_series(new, SCORE_SERIES, SCORE_LOOKBACK, score_columns)
        placed = with_positions(scored.select(*columns, "_new", "safety_score"), SCORE_SERIES).checkpoint(eager=True)
        ends = placed.groupBy("user_id").agg(
            F.max(POS).alias("_end"), F.sum("_new").alias("readings"),
            F.max_by(F.struct("reading_id", "timestamp", "safety_score"), POS).alias("last"))
        recent = placed.join(ends.select("user_id", "_end"), "user_id").filter(
            F.col(POS) >= F.col("_end") - SCORE_LOOKBACK).groupBy("user_id").agg(
            F.collect_list(F.struct(*columns)).alias("recent"))
        found = ends.join(recent, "user_id").select(
            "user_id", "readings", F.col("last.reading_id").alias("last_reading_id"),
            F.col("last.timestamp").alias("last_timestamp"), F.col("last.safety_score").alias("last_safety_score"), "recent")
        if before is not None:
            counted = before.select("user_id", F.col("readings").alias("_before"))
            found = found.join(counted, "user_id", "left").withColumn(
                "readings", F.col("readings") + F.coalesce("_before", F.lit(0))).drop("_before").unionByName(
                before.join(found.select("user_id"), "user_id", "left_anti"))
        found.write.mode("overwrite").parquet(f"{scores}/batch_id={batch_id}")
    return write


def last_version(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The newest version in a table that each batch writes anew, if there is one from before a batch."""
    try:
        versions = spark.read.parquet(table)
    except AnalysisException:  # no batch has written yet
        return None
    if before is not None:
        versions = versions.filter(F.col("batch_id") < before)
    newest = versions.agg(F.max("batch_id")).first()[0]
    return None if newest is None else versions.filter(F.col("batch_id") == newest).drop("batch_id")


def score_drivers(spark: SparkSession, source: str, scores: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each vehicle's latest safety score while readings arrive; no batch rereads old readings."""
    stream = reading_stream(spark, source, max_files_per_trigger)
    return stream.writeStream.foreachBatch(score_batch(scores)).option("checkpointLocation", checkpoint).start()
