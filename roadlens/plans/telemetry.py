"""Per-reading telemetry features and the driver summaries built on them.

Each query takes ``(spark, data_dir)``, reads the tables it needs with declared schemas
and returns a lazy DataFrame.  Per-vehicle windows run through the skew-safe series
framework, so a vehicle with a large share of the readings is still split over many
tasks.  The ``*_SQL`` constants state the same result in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from roadlens.functions import kinematics as K
from roadlens.operators import features as X
from roadlens.operators.quantiles import exact_quantiles
from roadlens.operators.sequence import Series, over_series, with_positions
from roadlens.plans.common import (READING_SERIES, SAMPLE_SERIES, SERIES_ORDER_SQL,
                                   distinct_samples, reading_frame, readings_cte)
from roadlens.sources.tables import load_table

W = SERIES_ORDER_SQL
SCORE_INPUTS = ["speed_kmh", "speed_limit", "gyro_x", "gyro_y", "gyro_z"]


# ---------------------------------------------------------------- speed features

def speed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed change, 5-reading variance and deviation, harsh flags and speed band."""
    df = reading_frame(spark, data_dir, ["speed_kmh"])
    out = over_series(df, READING_SERIES, X.SPEED_WINDOW - 1,
                      lambda f, w: X.add_speed_features(f, w))
    return out.select("reading_id", "user_id", "speed_change", "speed_variance", "speed_std",
                      "harsh_braking", "harsh_acceleration", "speed_category")


SPEED_FEATURES_SQL = f"""
WITH {readings_cte(["user_id", "timestamp", "speed_kmh"])},
f AS (
  SELECT reading_id, user_id, speed_kmh,
         speed_kmh - lag(speed_kmh) OVER ({W}) AS speed_change,
         var_samp(speed_kmh) OVER ({W} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS speed_variance,
         stddev_samp(speed_kmh) OVER ({W} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS speed_std
  FROM r)
SELECT reading_id, user_id, speed_change, speed_variance, speed_std,
       CASE WHEN speed_change < -3 THEN 1 ELSE 0 END AS harsh_braking,
       CASE WHEN speed_change > 3 THEN 1 ELSE 0 END AS harsh_acceleration,
       CASE WHEN speed_kmh >= 0 AND speed_kmh <= 30 THEN 'very_slow'
            WHEN speed_kmh > 30 AND speed_kmh <= 50 THEN 'slow'
            WHEN speed_kmh > 50 AND speed_kmh <= 80 THEN 'normal'
            WHEN speed_kmh > 80 AND speed_kmh <= 120 THEN 'fast'
            WHEN speed_kmh > 120 AND speed_kmh <= 300 THEN 'very_fast' END AS speed_category
FROM f
"""


# ---------------------------------------------------------------- accelerometer features

def accel_motion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and gravity-free acceleration, jerk, 10-sample variance, rotation, sharp turns."""
    df = distinct_samples(spark, data_dir, "accel_samples")

    def steps(f: DataFrame, w: WindowSpec) -> DataFrame:
        return X.add_rotation_features(X.add_acceleration_features(f, w))

    out = over_series(df, SAMPLE_SERIES, X.ACC_WINDOW - 1, steps)
    return out.select("user_id", "timestamp", "total_acceleration", "linear_acceleration",
                      "acc_jerk", "acc_variance", "total_angular_velocity", "sharp_turn")


ACCEL_MOTION_FEATURES_SQL = """
WITH s AS (SELECT DISTINCT * FROM accel_samples),
f AS (
  SELECT user_id, "timestamp",
         sqrt(acc_x*acc_x + acc_y*acc_y + acc_z*acc_z) AS total_acceleration,
         sqrt(acc_x*acc_x + acc_y*acc_y + (acc_z - 9.8)*(acc_z - 9.8)) AS linear_acceleration,
         sqrt(gyro_x*gyro_x + gyro_y*gyro_y + gyro_z*gyro_z) AS total_angular_velocity
  FROM s)
SELECT user_id, "timestamp", total_acceleration, linear_acceleration,
       total_acceleration - lag(total_acceleration) OVER (PARTITION BY user_id ORDER BY "timestamp") AS acc_jerk,
       var_samp(total_acceleration) OVER (PARTITION BY user_id ORDER BY "timestamp"
                                          ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS acc_variance,
       total_angular_velocity,
       CASE WHEN total_angular_velocity > 2.0 THEN 1 ELSE 0 END AS sharp_turn
FROM f
"""


# ---------------------------------------------------------------- GPS movement features

def movement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position change, great-circle step and 20-fix position variance per GPS fix."""
    df = distinct_samples(spark, data_dir, "gps_fixes", ["latitude", "longitude"])
    out = over_series(df, SAMPLE_SERIES, X.POSITION_WINDOW - 1,
                      lambda f, w: X.add_movement_features(f, w))
    return out.select("user_id", "timestamp", "lat_diff", "lon_diff", "distance_moved",
                      "position_variance_lat", "position_variance_lon")


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return (f"CASE WHEN {lat1} IS NULL OR {lon1} IS NULL OR {lat2} IS NULL OR {lon2} IS NULL THEN 0.0 "
            f"ELSE 6371000.0 * (2.0 * asin(sqrt(least(greatest({a}, 0.0), 1.0)))) END")


MOVEMENT_FEATURES_SQL = f"""
WITH s AS (SELECT DISTINCT user_id, "timestamp", latitude, longitude FROM gps_fixes),
f AS (
  SELECT *, lag(latitude) OVER (PARTITION BY user_id ORDER BY "timestamp") AS plat,
            lag(longitude) OVER (PARTITION BY user_id ORDER BY "timestamp") AS plon
  FROM s)
SELECT user_id, "timestamp", latitude - plat AS lat_diff, longitude - plon AS lon_diff,
       {_haversine_sql("plat", "plon", "latitude", "longitude")} AS distance_moved,
       var_samp(latitude) OVER (PARTITION BY user_id ORDER BY "timestamp"
                                ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS position_variance_lat,
       var_samp(longitude) OVER (PARTITION BY user_id ORDER BY "timestamp"
                                 ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS position_variance_lon
FROM f
"""


# ---------------------------------------------------------------- calendar features

def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday (Monday 0), month, time-of-day period, weekend and rush-hour flags."""
    df = reading_frame(spark, data_dir, [])
    out = X.add_calendar_features(df)
    return out.select("reading_id", "hour", "day_of_week", "month", "time_period",
                      "is_weekend", "is_rush_hour")


CALENDAR_FEATURES_SQL = f"""
WITH {readings_cte(["user_id", "timestamp"])},
f AS (SELECT reading_id, CAST(hour("timestamp") AS INTEGER) AS hour,
             CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week,
             CAST(month("timestamp") AS INTEGER) AS month FROM r)
SELECT reading_id, hour, day_of_week, month,
       CASE WHEN hour BETWEEN 0 AND 6 THEN 'night' WHEN hour BETWEEN 7 AND 12 THEN 'morning'
            WHEN hour BETWEEN 13 AND 18 THEN 'afternoon' WHEN hour BETWEEN 19 AND 23 THEN 'evening' END
         AS time_period,
       CASE WHEN day_of_week IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour IN (7, 8, 9, 17, 18, 19) THEN 1 ELSE 0 END AS is_rush_hour
FROM f
"""


# ---------------------------------------------------------------- rolling statistics

ROLLING_COLUMNS = ("speed_kmh", "acc_x", "acc_z")


def rolling_stats(spark: SparkSession, data_dir: str, window_size: int = X.ROLLING_WINDOW) -> DataFrame:
    """Trailing mean, deviation, min, max and range of speed and acceleration columns."""
    df = reading_frame(spark, data_dir, list(ROLLING_COLUMNS))
    out = over_series(df, READING_SERIES, window_size - 1,
                      lambda f, w: f.withColumns(X.rolling_columns(ROLLING_COLUMNS, w, window_size)))
    stats = ("mean", "std", "min", "max", "range")
    return out.select("reading_id", *[f"{c}_rolling_{s}" for c in ROLLING_COLUMNS for s in stats])


def _rolling_sql_cols() -> str:
    parts = []
    frame = f"OVER ({W} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"
    for c in ROLLING_COLUMNS:
        parts += [f"avg({c}) {frame} AS {c}_rolling_mean", f"stddev_samp({c}) {frame} AS {c}_rolling_std",
                  f"min({c}) {frame} AS {c}_rolling_min", f"max({c}) {frame} AS {c}_rolling_max",
                  f"max({c}) {frame} - min({c}) {frame} AS {c}_rolling_range"]
    return ",\n       ".join(parts)


ROLLING_STATS_SQL = f"""
WITH {readings_cte(["user_id", "timestamp", *ROLLING_COLUMNS])}
SELECT reading_id,
       {_rolling_sql_cols()}
FROM r
"""


# ---------------------------------------------------------------- one series for a whole feed

def single_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed change and 5-row variance with the whole speed feed as one series.

    The series spans all vehicles, ordered by time and then vehicle.  Positions come from
    time-chunk counts, so this runs distributed instead of in one window partition.
    """
    df = distinct_samples(spark, data_dir, "speed_samples", ["speed_kmh"])
    spec = Series(entity=None, time="timestamp", tiebreak=("user_id",))
    out = over_series(df, spec, X.SPEED_WINDOW - 1, lambda f, w: X.add_speed_features(f, w))
    return out.select("user_id", "timestamp", "speed_change", "speed_variance", "harsh_braking")


SINGLE_SERIES_FEATURES_SQL = """
WITH s AS (SELECT DISTINCT user_id, "timestamp", speed_kmh FROM speed_samples),
f AS (SELECT user_id, "timestamp",
             speed_kmh - lag(speed_kmh) OVER (ORDER BY "timestamp" NULLS LAST, user_id NULLS LAST) AS speed_change,
             var_samp(speed_kmh) OVER (ORDER BY "timestamp" NULLS LAST, user_id NULLS LAST
                                       ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS speed_variance
      FROM s)
SELECT user_id, "timestamp", speed_change, speed_variance,
       CASE WHEN speed_change < -3 THEN 1 ELSE 0 END AS harsh_braking
FROM f
"""


# ---------------------------------------------------------------- scores

def scored_readings(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Canonical readings with the per-reading score columns (trailing 50-reading frames)."""
    df = reading_frame(spark, data_dir, [*SCORE_INPUTS, *extra])
    return over_series(df, READING_SERIES, X.SCORE_LOOKBACK, lambda f, w: X.score_columns(f, w))


SCORE_COLUMNS = ["harsh_braking_freq", "harsh_accel_freq", "sharp_turn_freq", "speed_violation",
                 "speed_violation_ratio", "driving_stability", "composite_risk_score", "safety_score"]


def score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harsh-event frequencies, speed violation, stability, composite risk and safety."""
    return scored_readings(spark, data_dir).select("reading_id", "user_id", *SCORE_COLUMNS)


def _scored_sql(extra: tuple[str, ...] = ()) -> str:
    cols = ["user_id", "timestamp", *SCORE_INPUTS, *extra]
    f50 = f"OVER ({W} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)"
    return f"""{readings_cte(cols)},
f AS (SELECT *, speed_kmh - lag(speed_kmh) OVER ({W}) AS speed_change,
             stddev_samp(speed_kmh) OVER ({W} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS speed_std,
             sqrt(gyro_x*gyro_x + gyro_y*gyro_y + gyro_z*gyro_z) AS total_angular_velocity
      FROM r),
g AS (SELECT *, CASE WHEN speed_change < -3 THEN 1 ELSE 0 END AS harsh_braking,
             CASE WHEN speed_change > 3 THEN 1 ELSE 0 END AS harsh_acceleration,
             CASE WHEN total_angular_velocity > 2.0 THEN 1 ELSE 0 END AS sharp_turn,
             CASE WHEN speed_kmh - speed_limit < 0 THEN 0.0 ELSE CAST(speed_kmh - speed_limit AS DOUBLE) END
               AS speed_violation
      FROM f),
h AS (SELECT *, CAST(sum(harsh_braking) {f50} AS BIGINT) AS harsh_braking_freq,
             CAST(sum(harsh_acceleration) {f50} AS BIGINT) AS harsh_accel_freq,
             CAST(sum(sharp_turn) {f50} AS BIGINT) AS sharp_turn_freq,
             CASE WHEN speed_limit = 0 THEN NULL ELSE speed_violation / speed_limit END AS speed_violation_ratio,
             1.0 / (1.0 + speed_std) AS driving_stability
      FROM g),
k AS (SELECT *, CASE WHEN speed_limit = 0 THEN (CASE WHEN speed_kmh > 0 THEN 1.0 END)
                     WHEN speed_violation_ratio > 1.0 THEN 1.0 ELSE speed_violation_ratio END AS vpart
      FROM h),
s AS (SELECT *, (harsh_braking_freq / 50.0 + harsh_accel_freq / 50.0 + sharp_turn_freq / 50.0 + vpart) / 4.0
               AS composite_risk_score FROM k),
scored AS (SELECT *, 1.0 - composite_risk_score AS safety_score FROM s)"""


SCORE_FEATURES_SQL = f"""
WITH {_scored_sql()}
SELECT reading_id, user_id, harsh_braking_freq, harsh_accel_freq, sharp_turn_freq, speed_violation,
       speed_violation_ratio, driving_stability, composite_risk_score, safety_score
FROM scored
"""


def driver_safety_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: readings, harsh-event totals and mean safety score; least safe first."""
    scored = scored_readings(spark, data_dir)
    out = scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("harsh_braking").cast("long").alias("harsh_braking_events"),
        F.sum("harsh_acceleration").cast("long").alias("harsh_acceleration_events"),
        F.sum("sharp_turn").cast("long").alias("sharp_turn_events"),
        F.avg("safety_score").alias("avg_safety_score"))
    return out.orderBy(F.col("avg_safety_score").asc_nulls_last(), "user_id")


DRIVER_SAFETY_RANKING_SQL = f"""
WITH {_scored_sql()}
SELECT user_id, count(*) AS readings, CAST(sum(harsh_braking) AS BIGINT) AS harsh_braking_events,
       CAST(sum(harsh_acceleration) AS BIGINT) AS harsh_acceleration_events,
       CAST(sum(sharp_turn) AS BIGINT) AS sharp_turn_events, avg(safety_score) AS avg_safety_score
FROM scored GROUP BY user_id
"""


def habits_by_time_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and time of day: readings, mean speed, harsh braking, mean safety."""
    scored = scored_readings(spark, data_dir)
    period = K.time_period(K.hour(F.col("timestamp")))
    return (scored.withColumn("time_period", period)
            .groupBy("user_id", "time_period")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("speed_kmh").alias("avg_speed_kmh"),
                 F.sum("harsh_braking").cast("long").alias("harsh_braking_events"),
                 F.avg("safety_score").alias("avg_safety_score")))


HABITS_BY_TIME_PERIOD_SQL = f"""
WITH {_scored_sql()},
p AS (SELECT *, CASE WHEN hour("timestamp") <= 6 THEN 'night' WHEN hour("timestamp") <= 12 THEN 'morning'
                     WHEN hour("timestamp") <= 18 THEN 'afternoon' WHEN hour("timestamp") <= 23 THEN 'evening'
                END AS time_period FROM scored)
SELECT user_id, time_period, count(*) AS readings, avg(speed_kmh) AS avg_speed_kmh,
       CAST(sum(harsh_braking) AS BIGINT) AS harsh_braking_events, avg(safety_score) AS avg_safety_score
FROM p GROUP BY user_id, time_period
"""


def weather_road_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean safety score and harsh braking by weather and normalised road type."""
    scored = scored_readings(spark, data_dir, extra=("weather", "road_type"))
    return (scored.withColumn("road_type", F.lower(F.trim(F.col("road_type"))))
            .groupBy("weather", "road_type")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum("harsh_braking").cast("long").alias("harsh_braking_events"),
                 F.avg("safety_score").alias("avg_safety_score")))


WEATHER_ROAD_RISK_SQL = f"""
WITH {_scored_sql(("weather", "road_type"))}
SELECT weather, lower(trim(road_type)) AS road_type, count(*) AS readings,
       CAST(sum(harsh_braking) AS BIGINT) AS harsh_braking_events, avg(safety_score) AS avg_safety_score
FROM scored GROUP BY weather, lower(trim(road_type))
"""


def speed_violation_by_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of readings over the posted limit and mean overshoot ratio per road type."""
    df = reading_frame(spark, data_dir, ["speed_kmh", "speed_limit", "road_type"])
    s, lim = F.col("speed_kmh"), F.col("speed_limit")
    v = K.speed_violation(s, lim)
    return (df.withColumns({"road_type": F.lower(F.trim(F.col("road_type"))),
                            "_v": v, "_ratio": K.speed_violation_ratio(s, lim)})
            .groupBy("road_type")
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if(F.col("_v") > 0).alias("speeding"),
                 F.avg("_ratio").alias("avg_violation_ratio"))
            .withColumn("share", F.col("speeding") / F.col("readings"))
            .select("road_type", "readings", "speeding", "share", "avg_violation_ratio"))


SPEED_VIOLATION_BY_ROAD_SQL = f"""
WITH {readings_cte(["user_id", "speed_kmh", "speed_limit", "road_type"])},
v AS (SELECT lower(trim(road_type)) AS road_type,
             CASE WHEN speed_kmh - speed_limit < 0 THEN 0.0 ELSE speed_kmh - speed_limit END AS viol,
             speed_limit FROM r)
SELECT road_type, count(*) AS readings, CAST(count(*) FILTER (WHERE viol > 0) AS BIGINT) AS speeding,
       count(*) FILTER (WHERE viol > 0) / count(*) AS share,
       avg(CASE WHEN speed_limit = 0 THEN NULL ELSE viol / speed_limit END) AS avg_violation_ratio
FROM v GROUP BY road_type
"""


SCORE_SUMMARY_COLUMNS = ["harsh_braking_freq", "harsh_accel_freq", "sharp_turn_freq",
                         "composite_risk_score", "safety_score"]


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum of every score and frequency column."""
    scored = score_features(spark, data_dir)
    names = [c for c in scored.columns if "score" in c or "freq" in c]
    aggs = []
    for c in names:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.min(c).cast("double").alias(f"{c}__min"),
                 F.max(c).cast("double").alias(f"{c}__max")]
    wide = scored.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__mean").alias("mean"),
                                        F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
                               for c in names]))
    return wide.select(rows.alias("r")).select("r.*")


SCORE_SUMMARY_SQL = f"""
WITH {_scored_sql()}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg({c}) AS mean, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM scored" for c in SCORE_SUMMARY_COLUMNS)


def risk_score_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC AUC of the rule-based risk score."""
    from roadlens.operators.metrics import binary_report
    scored = scored_readings(spark, data_dir, extra=("target",))
    used = scored.filter(F.col("composite_risk_score").isNotNull())
    return binary_report(used, "composite_risk_score", "target", threshold=0.5)


RISK_SCORE_EVALUATION_SQL = f"""
WITH {_scored_sql(("target",))},
u AS (SELECT composite_risk_score AS s, target AS y, CASE WHEN composite_risk_score >= 0.5 THEN 1 ELSE 0 END AS p
      FROM scored WHERE composite_risk_score IS NOT NULL),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE p = 1 AND y = 1) AS tp, count(*) FILTER (WHERE p = 1 AND y = 0) AS fp,
             count(*) FILTER (WHERE p = 0 AND y = 1) AS fn, count(*) FILTER (WHERE p = 0 AND y = 0) AS tn FROM u),
m AS (SELECT n, (tp + tn) / n AS accuracy, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c),
gs AS (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM u GROUP BY s),
bs AS (SELECT *, sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below FROM gs)
SELECT CAST(n AS BIGINT) AS rows, accuracy, precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL OR precision + recall = 0 THEN NULL
            ELSE 2 * precision * recall / (precision + recall) END AS f1,
       (SELECT sum(pos * (coalesce(neg_below, 0) + 0.5 * neg)) FROM bs)
         / ((SELECT sum(pos) FROM gs) * (SELECT sum(neg) FROM gs)) AS auc
FROM m
"""


# ---------------------------------------------------------------- GPS tracks

def _steps(spark: SparkSession, data_dir: str, require_in_range: bool) -> DataFrame:
    df = distinct_samples(spark, data_dir, "gps_fixes", ["latitude", "longitude"])

    def steps(f: DataFrame, w: WindowSpec) -> DataFrame:
        plat, plon = F.lag("latitude").over(w), F.lag("longitude").over(w)
        d = K.haversine(plat, plon, F.col("latitude"), F.col("longitude"))
        if require_in_range:
            ok = (K.in_range(plat, -90, 90) & K.in_range(plon, -180, 180)
                  & K.in_range(F.col("latitude"), -90, 90) & K.in_range(F.col("longitude"), -180, 180))
            d = F.when(ok, d).otherwise(F.lit(0.0))
        return f.withColumn("step_m", d)

    return over_series(df, SAMPLE_SERIES, 1, steps)


def gps_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: fixes, first and last fix time and total distance travelled (km)."""
    steps = _steps(spark, data_dir, require_in_range=True)
    return steps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("fixes"), F.min("timestamp").alias("first_fix"),
        F.max("timestamp").alias("last_fix"), (F.sum("step_m") / 1000.0).alias("distance_km"))


GPS_TRIP_DISTANCE_SQL = f"""
WITH s AS (SELECT DISTINCT user_id, "timestamp", latitude, longitude FROM gps_fixes),
f AS (SELECT *, lag(latitude) OVER (PARTITION BY user_id ORDER BY "timestamp") AS plat,
                lag(longitude) OVER (PARTITION BY user_id ORDER BY "timestamp") AS plon FROM s),
d AS (SELECT *, CASE WHEN plat BETWEEN -90 AND 90 AND plon BETWEEN -180 AND 180
                          AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                     THEN {_haversine_sql("plat", "plon", "latitude", "longitude")} ELSE 0.0 END AS step_m FROM f)
SELECT user_id, count(*) AS fixes, min("timestamp") AS first_fix, max("timestamp") AS last_fix,
       sum(step_m) / 1000.0 AS distance_km
FROM d GROUP BY user_id
"""


def trajectory_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal of every fix in its vehicle's track, with the track's first and last position."""
    df = distinct_samples(spark, data_dir, "gps_fixes", ["latitude", "longitude"])
    positioned = with_positions(df, SAMPLE_SERIES)
    ends = df.groupBy("user_id").agg(
        F.min_by(F.struct("latitude", "longitude"), "timestamp").alias("first"),
        F.max_by(F.struct("latitude", "longitude"), "timestamp").alias("last"))
    out = positioned.join(ends, "user_id")
    return out.select("user_id", "timestamp", (F.col("_pos") + 1).alias("ordinal"),
                      F.col("first.latitude").alias("first_latitude"),
                      F.col("first.longitude").alias("first_longitude"),
                      F.col("last.latitude").alias("last_latitude"),
                      F.col("last.longitude").alias("last_longitude"))


TRAJECTORY_ENDPOINTS_SQL = """
WITH s AS (SELECT DISTINCT user_id, "timestamp", latitude, longitude FROM gps_fixes)
SELECT user_id, "timestamp", row_number() OVER (PARTITION BY user_id ORDER BY "timestamp") AS ordinal,
       first_value(latitude) OVER w AS first_latitude, first_value(longitude) OVER w AS first_longitude,
       last_value(latitude) OVER w AS last_latitude, last_value(longitude) OVER w AS last_longitude
FROM s
WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""


def route_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPS steps above their vehicle's own upper IQR fence (q3 + 1.5 IQR of its steps)."""
    steps = _steps(spark, data_dir, require_in_range=False).checkpoint(eager=True)
    q = exact_quantiles(steps, ["step_m"], [0.25, 0.75], groups=["user_id"])
    fences = q.select("user_id", (F.col("q")[1] + 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("fence_m"))
    out = steps.join(fences, "user_id").filter(F.col("step_m") > F.col("fence_m"))
    return out.select("user_id", "timestamp", "step_m", "fence_m")


ROUTE_ANOMALIES_SQL = f"""
WITH s AS (SELECT DISTINCT user_id, "timestamp", latitude, longitude FROM gps_fixes),
f AS (SELECT *, lag(latitude) OVER (PARTITION BY user_id ORDER BY "timestamp") AS plat,
                lag(longitude) OVER (PARTITION BY user_id ORDER BY "timestamp") AS plon FROM s),
d AS (SELECT user_id, "timestamp", {_haversine_sql("plat", "plon", "latitude", "longitude")} AS step_m FROM f),
q AS (SELECT user_id, quantile_cont(step_m, 0.25) AS q1, quantile_cont(step_m, 0.75) AS q3 FROM d GROUP BY user_id)
SELECT d.user_id, d."timestamp", d.step_m, q.q3 + 1.5 * (q.q3 - q.q1) AS fence_m
FROM d JOIN q USING (user_id) WHERE d.step_m > q.q3 + 1.5 * (q.q3 - q.q1)
"""


def jerks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accelerometer sample, the change in total acceleration since the vehicle's previous one, as ``jerk``."""
    df = distinct_samples(spark, data_dir, "accel_samples", ["acc_x", "acc_y", "acc_z"])

    def steps(f: DataFrame, w: WindowSpec) -> DataFrame:
        f = f.withColumn("_tot", K.total_acceleration(F.col("acc_x"), F.col("acc_y"), F.col("acc_z")))
        return f.withColumn("jerk", F.abs(F.col("_tot") - F.lag("_tot").over(w)))

    return over_series(df, SAMPLE_SERIES, 1, steps).drop("_tot")


def jerk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, deviation and count of |change in total acceleration| between samples."""
    return jerks(spark, data_dir).agg(F.avg("jerk").alias("jerk_mean"), F.stddev_samp("jerk").alias("jerk_std"),
                                      F.count("jerk").alias("jerks"))


JERK_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT user_id, "timestamp", acc_x, acc_y, acc_z FROM accel_samples),
t AS (SELECT user_id, "timestamp", sqrt(acc_x*acc_x + acc_y*acc_y + acc_z*acc_z) AS tot FROM s),
j AS (SELECT abs(tot - lag(tot) OVER (PARTITION BY user_id ORDER BY "timestamp")) AS jerk FROM t)
SELECT avg(jerk) AS jerk_mean, stddev_samp(jerk) AS jerk_std, count(jerk) AS jerks FROM j
"""


# ---------------------------------------------------------------- the full feature set

def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feature groups plus 10-reading rolling statistics per vehicle on the readings."""
    df = reading_frame(spark, data_dir, [c for c in load_table(spark, data_dir, "drive_readings").columns
                                         if c != "reading_id"])
    return X.derive_features(df, READING_SERIES)
