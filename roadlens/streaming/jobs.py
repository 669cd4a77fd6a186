"""Bounded runs of the streaming jobs over a data folder, returning their final tables.

Each run takes a fresh folder below the shared work folder (or the given ``base``) for
its checkpoint and outputs; calling it again with the same ``base`` resumes from the
checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from roadlens.operators.sequence import Series, over_series
from roadlens.plans.common import FIRST_ARRIVALS_SQL
from roadlens.session import fresh_path
from roadlens.streaming import readings as R

ALERT_SERIES = Series(entity="user_id", time="timestamp", tiebreak=("reading_id",))


def readings_upsert(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Merge the arriving readings into a table keyed by reading_id (earliest arrival wins)."""
    base = base or fresh_path(spark, "readings_upsert")
    R.drain(R.upsert_readings(spark, R.reading_source(data_dir), f"{base}/table", f"{base}/checkpoint"))
    table = R.readings_table(spark, f"{base}/table")
    table.compact()
    return table.read()


def streaming_window_counts(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Five-minute event-time windows per vehicle, leaving out readings over 10 minutes late."""
    base = base or fresh_path(spark, "window_counts")
    R.drain(R.window_counts(spark, R.reading_source(data_dir), f"{base}/windows", f"{base}/checkpoint"))
    return R.read_latest(spark, f"{base}/windows", ["user_id", "window_start"]).select(
        "user_id", "window_start", "window_end", "readings", "avg_speed_kmh", "max_speed_kmh", "speeding")


def late_readings_quarantine(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Quarantined readings with their reasons; passing readings go to the clean table."""
    base = base or fresh_path(spark, "quarantine")
    R.drain(R.quarantine(spark, R.reading_source(data_dir), f"{base}/quarantine", f"{base}/clean",
                         f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/quarantine").select("reading_id", "ingested_at", "user_id",
                                                            "timestamp", "reason")


def streaming_driver_scores(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Current per-vehicle reading count, last reading and safety score from the stream."""
    base = base or fresh_path(spark, "driver_scores")
    R.drain(R.score_drivers(spark, R.reading_source(data_dir), f"{base}/scores", f"{base}/checkpoint"))
    return R.last_version(spark, f"{base}/scores").drop("recent")


def braking_alerts(readings: DataFrame) -> DataFrame:
    """Readings whose speed dropped by more than 3 km/h since the vehicle's previous reading."""
    df = readings.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "reading_id", "user_id", "timestamp", "speed_kmh")

    def steps(f: DataFrame, w: WindowSpec) -> DataFrame:
        return f.withColumns({"speed_change": F.col("speed_kmh") - F.lag("speed_kmh").over(w),
                              "previous_reading_id": F.lag("reading_id").over(w)})

    out = over_series(df, ALERT_SERIES, 1, steps)
    return out.filter(F.col("speed_change") < -3.0).select(
        "reading_id", "user_id", "timestamp", "speed_kmh", "speed_change", "previous_reading_id")


def harsh_braking_alerts(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Harsh-braking alerts over the merged reading stream, in final event-time order.

    The stream is merged into the upsert table first, so late readings take their place
    by timestamp before each vehicle's previous reading is looked up.
    """
    return braking_alerts(readings_upsert(spark, data_dir, base))


READINGS_UPSERT_SQL = f"SELECT * FROM {FIRST_ARRIVALS_SQL}"

STREAMING_WINDOW_COUNTS_SQL = """
WITH r AS (SELECT reading_id, user_id, "timestamp" AS ts, speed_kmh, speed_limit FROM (
             SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) AS _arrival FROM drive_readings
             WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL AND ingested_at <= "timestamp" + INTERVAL 10 MINUTE)
           WHERE _arrival = 1)
SELECT user_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end, count(*) AS readings,
       avg(speed_kmh) AS avg_speed_kmh, max(speed_kmh) AS max_speed_kmh,
       count(*) FILTER (WHERE speed_kmh > speed_limit) AS speeding
FROM r GROUP BY user_id, time_bucket(INTERVAL 5 MINUTE, ts)
"""

LATE_READINGS_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM drive_readings),
c AS (SELECT reading_id, ingested_at, user_id, "timestamp",
             [CASE WHEN user_id IS NULL THEN 'null_user' END, CASE WHEN "timestamp" IS NULL THEN 'null_time' END,
              CASE WHEN ingested_at > "timestamp" + INTERVAL 10 MINUTE THEN 'late' END,
              CASE WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'bad_position' END,
              CASE WHEN speed_kmh < 0 OR speed_kmh > 300 THEN 'bad_speed' END] AS reasons FROM d)
SELECT reading_id, ingested_at, user_id, "timestamp", reason
FROM (SELECT *, unnest(reasons) AS reason FROM c) WHERE reason IS NOT NULL
"""

HARSH_BRAKING_ALERTS_SQL = f"""
WITH r AS (SELECT reading_id, user_id, "timestamp", speed_kmh FROM {FIRST_ARRIVALS_SQL}
           WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (SELECT *, speed_kmh - lag(speed_kmh) OVER w AS speed_change, lag(reading_id) OVER w AS previous_reading_id
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", reading_id))
SELECT reading_id, user_id, "timestamp", speed_kmh, speed_change, previous_reading_id FROM f WHERE speed_change < -3
"""

STREAMING_DRIVER_SCORES_SQL = f"""
WITH r AS (SELECT reading_id, user_id, "timestamp" AS ts, speed_kmh, speed_limit, gyro_x AS gx, gyro_y AS gy,
                  gyro_z AS gz FROM {FIRST_ARRIVALS_SQL} WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (SELECT *, speed_kmh - lag(speed_kmh) OVER (PARTITION BY user_id ORDER BY ts, reading_id) AS chg,
             sqrt(gx*gx + gy*gy + gz*gz) AS tr FROM r),
g AS (SELECT *, sum(CASE WHEN chg < -3 THEN 1 ELSE 0 END) OVER w50 AS bf,
             sum(CASE WHEN chg > 3 THEN 1 ELSE 0 END) OVER w50 AS af,
             sum(CASE WHEN tr > 2.0 THEN 1 ELSE 0 END) OVER w50 AS tf,
             row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, reading_id DESC) AS rn,
             count(*) OVER (PARTITION BY user_id) AS n
      FROM f WINDOW w50 AS (PARTITION BY user_id ORDER BY ts, reading_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)),
v AS (SELECT *, CASE WHEN speed_kmh IS NULL OR speed_limit IS NULL THEN NULL
                     WHEN speed_limit = 0 THEN (CASE WHEN speed_kmh > 0 THEN 1.0 END)
                     WHEN speed_kmh - speed_limit < 0 THEN 0.0
                     WHEN (speed_kmh - speed_limit) / speed_limit > 1.0 THEN 1.0
                     ELSE (speed_kmh - speed_limit) / speed_limit END AS vpart FROM g)
SELECT user_id, n AS readings, reading_id AS last_reading_id, ts AS last_timestamp,
       1.0 - (bf / 50.0 + af / 50.0 + tf / 50.0 + vpart) / 4.0 AS last_safety_score
FROM v WHERE rn = 1
"""
