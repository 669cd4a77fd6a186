"""Time-based summaries of the readings: tumbling windows and trailing time frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import kinematics as K
from roadlens.operators import timewindows as TW
from roadlens.plans.common import reading_frame, readings_cte

WINDOW_LENGTHS = (5, 30, 300)
ORIGIN = "2024-01-01 00:00:00"


def time_window_stats(spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = WINDOW_LENGTHS,
                      origin: str = ORIGIN) -> DataFrame:
    """Per vehicle, tumbling 5, 30 and 300 second windows: readings, speed and total acceleration."""
    df = reading_frame(spark, data_dir, ["speed_kmh", "acc_x", "acc_y", "acc_z"], drop_null_time=True)
    total = K.total_acceleration(F.col("acc_x"), F.col("acc_y"), F.col("acc_z"))
    out = TW.tumbling(df, "user_id", "timestamp", lengths, origin, [
        F.count(F.lit(1)).alias("readings"), F.avg("speed_kmh").alias("avg_speed_kmh"),
        F.max("speed_kmh").alias("max_speed_kmh"), F.avg(total).alias("avg_total_acceleration")])
    return out.select("user_id", F.col("window_seconds").cast("int"), "window_start", "readings",
                      "avg_speed_kmh", "max_speed_kmh", "avg_total_acceleration")


TIME_WINDOW_STATS_SQL = f"""
WITH {readings_cte(["user_id", "timestamp", "speed_kmh", "acc_x", "acc_y", "acc_z"], extra_filter='"timestamp" IS NOT NULL')},
l AS (SELECT * FROM (VALUES (5), (30), (300)) t(len)),
k AS (SELECT r.*, len, TIMESTAMP '{ORIGIN}' + to_microseconds(CAST(floor(date_diff('microsecond', TIMESTAMP '{ORIGIN}', "timestamp")
                 / (len * 1000000)) AS BIGINT) * len * 1000000) AS window_start FROM r, l)
SELECT user_id, CAST(len AS INTEGER) AS window_seconds, window_start, count(*) AS readings,
       avg(speed_kmh) AS avg_speed_kmh, max(speed_kmh) AS max_speed_kmh,
       avg(sqrt(acc_x*acc_x + acc_y*acc_y + acc_z*acc_z)) AS avg_total_acceleration
FROM k GROUP BY user_id, len, window_start
"""


def trailing_time_speed(spark: SparkSession, data_dir: str,
                        lengths: tuple[int, ...] = WINDOW_LENGTHS) -> DataFrame:
    """Per reading, mean and count of the vehicle's speeds over the trailing 5, 30 and 300 s."""
    df = reading_frame(spark, data_dir, ["speed_kmh"])
    out = TW.trailing_time(df, "user_id", "timestamp", "reading_id", lengths, {
        "mean_{L}s": lambda w: F.avg("speed_kmh").over(w),
        "n_{L}s": lambda w: F.count(F.lit(1)).over(w)})
    no_time = F.col("timestamp").isNull()
    return out.select("reading_id", "user_id",
                      *[F.when(~no_time, F.col(f"mean_{n}s")).alias(f"mean_{n}s") for n in lengths],
                      *[F.when(no_time, F.lit(0)).otherwise(F.col(f"n_{n}s")).cast("long").alias(f"n_{n}s")
                        for n in lengths])


def _trailing_sql() -> str:
    parts_mean, parts_n = [], []
    for n in WINDOW_LENGTHS:
        w = (f'OVER (PARTITION BY user_id ORDER BY "timestamp" RANGE BETWEEN INTERVAL {n} SECONDS PRECEDING '
             f'AND CURRENT ROW)')
        parts_mean.append(f'CASE WHEN "timestamp" IS NULL THEN NULL ELSE avg(speed_kmh) {w} END AS mean_{n}s')
        parts_n.append(f'CASE WHEN "timestamp" IS NULL THEN 0 ELSE count(*) {w} END AS n_{n}s')
    return f"""
WITH {readings_cte(["user_id", "timestamp", "speed_kmh"])}
SELECT reading_id, user_id, {", ".join(parts_mean)}, {", ".join(parts_n)}
FROM r
"""


TRAILING_TIME_SPEED_SQL = _trailing_sql()
