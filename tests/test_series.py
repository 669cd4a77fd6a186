"""The skew-safe series framework against plain per-entity windows on built rows.

The rows include a hot entity holding most of the table, a null entity, null times, rows
tied on time (broken by the tiebreak column) and series that cross many blocks, with
blocks and time chunks made tiny so every boundary case is exercised.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oracle import assert_same
from roadlens.operators.sequence import Series, forward_fill, over_series, sessions, trailing, with_positions
from roadlens.plans import drivers
from roadlens.sources.tables import first_arrivals

SCHEMA = T.StructType([
    T.StructField("rid", T.LongType()),
    T.StructField("ent", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("v", T.DoubleType()),
])


def _rows(seed: int = 7) -> list[tuple]:
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows, rid = [], 0
    for ent, n in [(1, 400), (2, 17), (3, 1), (None, 9), (4, 40)]:
        t = base
        for _ in range(n):
            rid += 1
            step = rng.choice([0, 0, 1, 5, 90, 4000])  # repeated times and long gaps
            t = t + dt.timedelta(seconds=step)
            ts = None if rng.random() < 0.05 else t
            v = None if rng.random() < 0.3 else round(rng.uniform(-5, 5), 2)
            rows.append((rid, ent, ts, v))
    rng.shuffle(rows)
    return rows


SPEC = Series(entity="ent", time="ts", tiebreak=("rid",), chunk_seconds=60, block_rows=8)


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def _plain_window():
    return Window.partitionBy("ent").orderBy(F.col("ts").asc_nulls_last(), F.col("rid").asc_nulls_last())


def test_positions_match_row_number(frame):
    got = with_positions(frame, SPEC).select("rid", F.col("_pos").alias("pos"))
    expected = frame.select("rid", (F.row_number().over(_plain_window()) - 1).alias("pos")).toPandas()
    assert_same(got, expected, key=["rid"])


@pytest.mark.parametrize("lookback", [0, 1, 4, 7])
def test_trailing_frames_match_plain_window(frame, lookback):
    def steps(f, w):
        return f.withColumns({
            "prev": F.lag("v").over(w),
            "mean": F.avg("v").over(trailing(w, lookback + 1)),
            "hi": F.max("v").over(trailing(w, lookback + 1)),
        })

    got = over_series(frame, SPEC, max(lookback, 1), steps).select("rid", "prev", "mean", "hi")
    w = _plain_window()
    expected = frame.select("rid", F.lag("v").over(w).alias("prev"),
                            F.avg("v").over(trailing(w, lookback + 1)).alias("mean"),
                            F.max("v").over(trailing(w, lookback + 1)).alias("hi")).toPandas()
    assert_same(got, expected, key=["rid"])


def test_lookback_must_fit_in_a_block(frame):
    with pytest.raises(ValueError):
        over_series(frame, SPEC, SPEC.block_rows, lambda f, w: f)


def test_forward_fill_matches_plain_window(frame):
    got = forward_fill(frame, SPEC, ["v"], fallback={"v": F.lit(-99.0)}).select("rid", "v")
    upto = _plain_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = frame.select("rid", F.coalesce(F.last("v", ignorenulls=True).over(upto),
                                              F.lit(-99.0)).alias("v")).toPandas()
    assert_same(got, expected, key=["rid"])


def test_whole_table_series(frame):
    spec = Series(entity=None, time="ts", tiebreak=("rid",), chunk_seconds=60, block_rows=16)
    got = over_series(frame, spec, 3, lambda f, w: f.withColumn("s", F.sum("v").over(trailing(w, 4))))
    w = Window.orderBy(F.col("ts").asc_nulls_last(), F.col("rid").asc_nulls_last())
    expected = frame.select("rid", F.sum("v").over(trailing(w, 4)).alias("s")).toPandas()
    assert_same(got.select("rid", "s"), expected, key=["rid"])


def test_first_arrivals_keeps_whole_earliest_row(spark):
    t0 = dt.datetime(2024, 1, 1)
    schema = "reading_id long, ingested_at timestamp_ntz, a double, b string"
    rows = [
        (1, t0 + dt.timedelta(minutes=5), 1.0, "late"),
        (1, t0, None, "early"),            # earliest copy has a null: it still wins whole
        (1, t0, None, "early"),            # exact repeat of the earliest copy
        (2, t0, 2.0, "only"),
        (3, None, 3.0, "no arrival time"),
        (3, t0, 4.0, "timed"),
    ]
    got = first_arrivals(spark.createDataFrame(rows, schema)).select("reading_id", "a", "b")
    import pandas as pd
    expected = pd.DataFrame({"reading_id": [1, 2, 3], "a": [None, 2.0, 4.0], "b": ["early", "only", "timed"]})
    assert_same(got, expected, key=["reading_id"])


def test_null_time_rows_split_by_tiebreak_keep_order(spark):
    # one series whose rows mostly lack a time; their ids span many 65,536-wide ranges
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = [(i * 70_001 - 3_000_000, 1, None if rng.random() < 0.8 else base + dt.timedelta(seconds=i), float(i))
            for i in range(300)]
    rows.append((None, 1, None, -1.0))
    df = spark.createDataFrame(rows, SCHEMA)
    got = with_positions(df, SPEC).select("rid", "v", F.col("_pos").alias("pos"))
    expected = df.select("rid", "v", (F.row_number().over(_plain_window()) - 1).alias("pos")).toPandas()
    assert_same(got, expected, key=["v"])


def test_sessions_cross_blocks(spark):
    """Sessions by a plain loop, with blocks of 8 rows so that long sessions span several."""
    draw = random.Random(4)
    rows, expected = [], {}
    for vehicle, length in ((1, 200), (2, 8), (3, 1), (4, 33)):
        time, last = 0, None
        for i in range(length):
            time += draw.choice([1, 5, 60, 61] if vehicle != 4 else [1])
            value = draw.choice([None, 1.0, 7.5, 12.0])
            rows.append((vehicle, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=time), i, value))
            found = expected.setdefault(vehicle, [])
            if last is None or time - last[0] > 60:
                found.append([0, 0, 0])
                last = None
            found[-1][0] += 1
            found[-1][1] += value or 0
            found[-1][2] += last is not None and None not in (value, last[1]) and value < last[1]
            last = time, value
    df = spark.createDataFrame(rows, "user_id long, timestamp timestamp_ntz, reading_id long, speed double")
    falls = F.when(F.col("speed") < F.col("previous_speed"), 1).otherwise(0)
    out = sessions(df, Series(tiebreak=("reading_id",), block_rows=8, chunk_seconds=100), 60,
                   {"total": F.coalesce("speed", F.lit(0.0)), "falls": falls}, previous=["speed"])
    got = {}
    for r in out.orderBy("user_id", "session").collect():
        got.setdefault(r.user_id, []).append([r.rows, r.total, r.falls])
    assert got == expected


def test_whole_table_series_needs_no_single_task(spark):
    df = spark.range(5000).select((F.col("id") % 97).alias("user_id"), F.timestamp_seconds(F.hash("id") % 1000)
                                  .cast("timestamp_ntz").alias("timestamp"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the ranges are tiny here
    try:
        out = with_positions(df, Series(entity=None, tiebreak=("id",)))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = out.orderBy("timestamp", "id").select("_pos").collect()
    assert [r[0] for r in rows] == list(range(5000))
    assert out.rdd.getNumPartitions() > 1


def test_first_arrivals_merge_in_a_hash_table(spark):
    df = spark.createDataFrame([(1, 2, None), (1, 1, 5.0), (1, 1, 5.0), (2, 9, None), (2, 10, 1.0)],
                               "reading_id long, ingested_at long, speed double")
    out = first_arrivals(df)
    assert sorted(map(tuple, out.collect())) == [(1, 1, 5.0), (2, 9, None)]
    assert "SortAggregate" not in out._jdf.queryExecution().executedPlan().toString()


def test_larger_feeds_are_combined_by_more_tasks(spark, tmp_path, monkeypatch):
    feed = spark.range(3000).select((F.col("id") % 2).alias("user_id"), F.timestamp_seconds(
        F.col("id") * 60 + 1_700_000_000).cast("timestamp_ntz").alias("timestamp"), F.col("id").cast("double").alias("x"))
    at = ["user_id", "timestamp"]
    feed.select(*at, F.col("x").alias("speed_kmh"), F.lit(50).cast("long").alias("speed_limit"), F.lit("Clear").alias("weather"),
                F.lit("urban").alias("road_type")).write.parquet(f"{tmp_path}/speed_samples.parquet")
    feed.filter("x % 10 < 2").select(*at, *[F.col("x").alias(c) for c in (
        "acc_x", "acc_y", "acc_z", "gyro_x", "gyro_y", "gyro_z")]).write.parquet(f"{tmp_path}/accel_samples.parquet")
    feed.filter("x >= 100").select(*at, F.col("x").alias("latitude"), F.col("x").alias("longitude")).write.parquet(
        f"{tmp_path}/gps_fixes.parquet")
    monkeypatch.setattr(drivers, "TASK_SAMPLES", 500)
    out = drivers.combined_sensor_readings(spark, str(tmp_path))
    assert out.rdd.getNumPartitions() == 1 + (3000 + 600 + 2900) // 500
    rows = {int(r.speed_kmh): r for r in out.collect()}
    assert len(rows) == 3000
    for i, row in rows.items():
        assert row.acc_x == i - i % 10 + i % 2
        assert row.latitude == (i if i >= 100 else None)
