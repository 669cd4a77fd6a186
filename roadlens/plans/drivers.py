"""How each driver drives: trips, profiles, scores over time, and where risk concentrates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions import kinematics as K
from roadlens.operators.sequence import Series, event_micros, forward_fill, sessions
from roadlens.plans import telemetry
from roadlens.plans.common import (READING_SERIES, SERIES_ORDER_SQL, distinct_samples, reading_frame,
                                   readings_cte)
from roadlens.sources.tables import load_table

TRIP_GAP_MINUTES = 30
TASK_SAMPLES = 200_000  # samples of the combined feeds that one task sorts, on average


def usable_position(latitude: Column, longitude: Column) -> Column:
    """True for a position on the globe other than the receivers' (0, 0)."""
    return F.coalesce(K.in_range(latitude, -90, 90) & K.in_range(longitude, -180, 180)
                      & ((latitude != 0) | (longitude != 0)), F.lit(False))


USABLE_SQL = "coalesce({0} BETWEEN -90 AND 90 AND {1} BETWEEN -180 AND 180 AND ({0} <> 0 OR {1} <> 0), false)"


def trip_segments(spark: SparkSession, data_dir: str, gap_minutes: float = TRIP_GAP_MINUTES) -> DataFrame:
    """Each vehicle's trips: readings without a longer gap than ``gap_minutes``, with distance, speed and harsh events."""
    df = reading_frame(spark, data_dir, ["speed_kmh", "latitude", "longitude", "gyro_x", "gyro_y", "gyro_z"],
                       drop_null_time=True)
    lat, lon = F.col("latitude"), F.col("longitude")
    df = df.withColumns({c: F.when(usable_position(lat, lon), F.col(c)) for c in ("latitude", "longitude")})
    change = F.col("speed_kmh") - F.col("previous_speed_kmh")
    trips = sessions(df, READING_SERIES, 60 * gap_minutes, {
        "metres": K.haversine(F.col("previous_latitude"), F.col("previous_longitude"), lat, lon),
        "speeds": F.col("speed_kmh"), "with_speed": F.col("speed_kmh").isNotNull().cast("long"),
        "harsh_braking_events": K.harsh_braking(change), "harsh_acceleration_events": K.harsh_acceleration(change),
        "sharp_turn_events": K.sharp_turn(K.norm3(F.col("gyro_x"), F.col("gyro_y"), F.col("gyro_z"))),
    }, previous=["speed_kmh", "latitude", "longitude"])
    return trips.select(
        "user_id", F.col("start").alias("trip_start"), F.col("end").alias("trip_end"), F.col("rows").alias("readings"),
        ((event_micros(F.col("end")) - event_micros(F.col("start"))) / 1_000_000).alias("duration_s"),
        (F.col("metres") / 1000).alias("distance_km"), F.try_divide("speeds", "with_speed").alias("avg_speed_kmh"),
        "harsh_braking_events", "harsh_acceleration_events", "sharp_turn_events")


TRIP_SEGMENTS_SQL = f"""
WITH {readings_cte(["timestamp", "speed_kmh", "latitude", "longitude", "gyro_x", "gyro_y", "gyro_z"],
                   extra_filter='"timestamp" IS NOT NULL')},
p AS (SELECT * REPLACE (CASE WHEN ok THEN latitude END AS latitude, CASE WHEN ok THEN longitude END AS longitude)
      FROM (SELECT *, {USABLE_SQL.format("latitude", "longitude")} AS ok FROM r)),
f AS (SELECT *, coalesce(epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > {TRIP_GAP_MINUTES * 60_000_000}, true)
               AS starts,
             lag(speed_kmh) OVER w AS ps, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
      FROM p WINDOW w AS ({SERIES_ORDER_SQL})),
t AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER ({SERIES_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS trip FROM f)
SELECT user_id, min("timestamp") AS trip_start, max("timestamp") AS trip_end, count(*) AS readings,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS duration_s,
       sum(CASE WHEN starts THEN 0.0 ELSE {telemetry._haversine_sql("plat", "plon", "latitude", "longitude")} END) / 1000
         AS distance_km,
       avg(speed_kmh) AS avg_speed_kmh,
       count(*) FILTER (WHERE NOT starts AND speed_kmh - ps < -3) AS harsh_braking_events,
       count(*) FILTER (WHERE NOT starts AND speed_kmh - ps > 3) AS harsh_acceleration_events,
       count(*) FILTER (WHERE sqrt(gyro_x*gyro_x + gyro_y*gyro_y + gyro_z*gyro_z) > 2.0) AS sharp_turn_events
FROM t GROUP BY user_id, trip
"""


def driver_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and day, the mean safety score and its change from the vehicle's previous day with a score."""
    scored = telemetry.scored_readings(spark, data_dir).filter(F.col("timestamp").isNotNull())
    days = scored.groupBy("user_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("safety_score").alias("avg_safety_score"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    with_score = F.when(F.col("avg_safety_score").isNotNull(), F.struct("day", "avg_safety_score"))
    return days.withColumn("_last", F.last(with_score, ignorenulls=True).over(earlier)).select(
        "user_id", "day", "readings", "avg_safety_score", F.col("_last.day").alias("previous_day"),
        (F.col("avg_safety_score") - F.col("_last.avg_safety_score")).alias("score_change"))


DRIVER_SCORE_TREND_SQL = f"""
WITH {telemetry._scored_sql()},
d AS (SELECT user_id, CAST("timestamp" AS DATE) AS day, count(*) AS readings, avg(safety_score) AS avg_safety_score
      FROM scored WHERE "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT user_id, day, readings, avg_safety_score,
       last_value(CASE WHEN avg_safety_score IS NOT NULL THEN day END IGNORE NULLS) OVER w AS previous_day,
       avg_safety_score - last_value(avg_safety_score IGNORE NULLS) OVER w AS score_change
FROM d WINDOW w AS (PARTITION BY user_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def risk_hotspots(spark: SparkSession, data_dir: str, cells_per_degree: int = 100) -> DataFrame:
    """Harsh events, speeding and mean safety score per cell of a geographic grid."""
    scored = telemetry.scored_readings(spark, data_dir, extra=("latitude", "longitude"))
    lat, lon = F.col("latitude"), F.col("longitude")
    cells = scored.filter(usable_position(lat, lon)).withColumns({
        "lat_cell": F.floor(lat * cells_per_degree), "lon_cell": F.floor(lon * cells_per_degree)})
    sums = {"readings": F.lit(1), "harsh_braking_events": F.col("harsh_braking"),
            "harsh_acceleration_events": F.col("harsh_acceleration"), "sharp_turn_events": F.col("sharp_turn"),
            "speeding": K.flag(F.col("speed_kmh") > F.col("speed_limit")), "_scores": F.col("safety_score"),
            "_scored": F.col("safety_score").isNotNull().cast("long")}
    by_vehicle = cells.groupBy("lat_cell", "lon_cell", "user_id").agg(*[F.sum(x).alias(c) for c, x in sums.items()])
    return by_vehicle.groupBy("lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("vehicles"), *[F.sum(c).alias(c) for c in sums]).select(
        "lat_cell", "lon_cell", "readings", "vehicles", "harsh_braking_events", "harsh_acceleration_events",
        "sharp_turn_events", "speeding", F.try_divide("_scores", "_scored").alias("avg_safety_score"))


RISK_HOTSPOTS_SQL = f"""
WITH {telemetry._scored_sql(("latitude", "longitude"))}
SELECT CAST(floor(latitude * 100) AS BIGINT) AS lat_cell, CAST(floor(longitude * 100) AS BIGINT) AS lon_cell,
       count(*) AS readings, count(DISTINCT user_id) AS vehicles, CAST(sum(harsh_braking) AS BIGINT) AS harsh_braking_events,
       CAST(sum(harsh_acceleration) AS BIGINT) AS harsh_acceleration_events,
       CAST(sum(sharp_turn) AS BIGINT) AS sharp_turn_events, count(*) FILTER (WHERE speed_kmh > speed_limit) AS speeding,
       avg(safety_score) AS avg_safety_score
FROM scored WHERE {USABLE_SQL.format("latitude", "longitude")} GROUP BY 1, 2
"""


def combined_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The speed feed's readings, each with its vehicle's latest motion sample and position at that time.

    The three feeds are stacked into one series per vehicle, samples before readings of the same
    instant, and the latest sample of each kind is carried forward: an as-of join without a join.
    Larger feeds are dealt to more tasks, so that a task's memory doesn't grow with them.
    """
    columns = {"speed_samples": ["speed_kmh", "speed_limit", "weather", "road_type"],
               "accel_samples": ["acc_x", "acc_y", "acc_z", "gyro_x", "gyro_y", "gyro_z"],
               "gps_fixes": ["latitude", "longitude"]}
    tasks = 1 + sum(load_table(spark, data_dir, feed).count() for feed in columns) // TASK_SAMPLES
    speed, motion, position = (distinct_samples(spark, data_dir, feed, names, tasks) for feed, names in columns.items())

    def sample(df: DataFrame, name: str) -> DataFrame:
        return df.select("user_id", "timestamp", F.lit(0).alias("kind"),
                         F.struct(*[c for c in df.columns if c != "user_id"]).alias(name))

    feeds = speed.withColumn("kind", F.lit(1)).unionByName(sample(motion, "motion"), allowMissingColumns=True).unionByName(
        sample(position, "position"), allowMissingColumns=True)
    filled = forward_fill(feeds, Series(tiebreak=("kind",), partitions=tasks), ["motion", "position"]).filter("kind = 1")
    return filled.select("user_id", "timestamp", "speed_kmh", "speed_limit", "motion.acc_x", "motion.acc_y", "motion.acc_z",
                         "motion.gyro_x", "motion.gyro_y", "motion.gyro_z", "position.latitude", "position.longitude",
                         "weather", "road_type", F.col("motion.timestamp").alias("accel_timestamp"),
                         F.col("position.timestamp").alias("gps_timestamp"))


COMBINED_SENSOR_READINGS_SQL = """
WITH s AS (SELECT DISTINCT * FROM speed_samples), a AS (SELECT DISTINCT * FROM accel_samples),
g AS (SELECT DISTINCT * FROM gps_fixes)
SELECT s.user_id, s."timestamp", s.speed_kmh, s.speed_limit, acc_x, acc_y, acc_z, gyro_x, gyro_y, gyro_z,
       latitude, longitude, weather, road_type, a."timestamp" AS accel_timestamp, g."timestamp" AS gps_timestamp
FROM s ASOF LEFT JOIN a ON s.user_id = a.user_id AND s."timestamp" >= a."timestamp"
       ASOF LEFT JOIN g ON s.user_id = g.user_id AND s."timestamp" >= g."timestamp"
"""


def driver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of driving-pattern features per driver from the readings and the three sensor feeds."""
    night = F.hour("timestamp") <= K.TIME_PERIODS[0][0]
    readings = telemetry.scored_readings(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("harsh_braking").cast("long").alias("harsh_braking_events"),
        F.sum("harsh_acceleration").cast("long").alias("harsh_acceleration_events"),
        F.sum("sharp_turn").cast("long").alias("sharp_turn_events"), F.avg("safety_score").alias("avg_safety_score"),
        F.var_samp("speed_change").alias("speed_change_variance"), F.avg(night.cast("int")).alias("night_share"))
    tracks = telemetry.gps_trip_distance(spark, data_dir).select("user_id", "distance_km")
    anomalies = telemetry.route_anomalies(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("route_anomalies"))
    tracks = tracks.join(anomalies, "user_id", "left").fillna(0, ["route_anomalies"])
    jerks = telemetry.jerks(spark, data_dir).groupBy("user_id").agg(F.avg("jerk").alias("avg_jerk"))
    over = (F.col("speed_kmh") > F.col("speed_limit")).cast("int")
    speeding = distinct_samples(spark, data_dir, "speed_samples", ["speed_kmh", "speed_limit"]).groupBy("user_id").agg(
        F.avg(over).alias("speeding_share"))
    out = readings
    for feed in (tracks, jerks, speeding):
        out = out.join(feed, "user_id", "full")
    return out.filter(F.col("user_id").isNotNull())


DRIVER_PROFILE_SQL = f"""
WITH {telemetry._scored_sql()},
r1 AS (SELECT user_id, count(*) AS readings, CAST(sum(harsh_braking) AS BIGINT) AS harsh_braking_events,
              CAST(sum(harsh_acceleration) AS BIGINT) AS harsh_acceleration_events,
              CAST(sum(sharp_turn) AS BIGINT) AS sharp_turn_events, avg(safety_score) AS avg_safety_score,
              var_samp(speed_change) AS speed_change_variance,
              avg(CASE WHEN "timestamp" IS NOT NULL THEN CAST(hour("timestamp") <= 6 AS INTEGER) END) AS night_share
       FROM scored GROUP BY user_id),
g1 AS (SELECT d.user_id, distance_km, coalesce(n, 0) AS route_anomalies FROM ({telemetry.GPS_TRIP_DISTANCE_SQL}) d
       LEFT JOIN (SELECT user_id, count(*) AS n FROM ({telemetry.ROUTE_ANOMALIES_SQL}) GROUP BY user_id) a USING (user_id)),
a1 AS (SELECT user_id, avg(jerk) AS avg_jerk FROM (
         SELECT user_id, abs(tot - lag(tot) OVER (PARTITION BY user_id ORDER BY "timestamp")) AS jerk FROM (
           SELECT DISTINCT user_id, "timestamp", sqrt(acc_x*acc_x + acc_y*acc_y + acc_z*acc_z) AS tot FROM accel_samples))
       GROUP BY user_id),
s1 AS (SELECT user_id, avg(CAST(speed_kmh > speed_limit AS INTEGER)) AS speeding_share
       FROM (SELECT DISTINCT * FROM speed_samples) GROUP BY user_id)
SELECT * FROM r1 FULL JOIN g1 USING (user_id) FULL JOIN a1 USING (user_id) FULL JOIN s1 USING (user_id)
"""
