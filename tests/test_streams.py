"""Streams give the same result for any batching; readings are copied from the test tables."""

import os

import pytest
from pyspark.sql import functions as F

from roadlens.operators.stats import iqr_fences
from roadlens.sources.tables import first_arrivals, load_table
from roadlens.streaming import readings as R
from roadlens.streaming.keyed import KeyedReadings


def rows(df):
    return sorted(map(str, df.collect()))


def test_windows_do_not_depend_on_the_order_of_files(spark, sf0001, tmp_path):
    table = load_table(spark, sf0001, "drive_readings")
    parts = table.repartitionByRange(3, "ingested_at").withColumn("part", F.spark_partition_id()).persist()
    found = []
    for order in ([0, 1, 2], [2, 1, 0], [None]):
        base = str(tmp_path / str(order[0]))
        for step, part in enumerate(order):
            chosen = (parts if part is None else parts.filter(F.col("part") == part)).drop("part")
            chosen.coalesce(1).write.parquet(f"{base}/in/step={step}")
            # Each start resumes from the checkpoint with the files that came since.
            R.drain(R.window_counts(spark, f"{base}/in/*", f"{base}/windows", f"{base}/checkpoint"))
        latest = R.read_latest(spark, f"{base}/windows", ["user_id", "window_start"])
        found.append(rows(latest.select("user_id", "window_start", "readings", "max_speed_kmh", "speeding")))
        assert os.path.isdir(f"{base}/checkpoint")
    assert found[0] == found[1] == found[2] and found[0]


def test_fences_of_a_column_without_values(spark):
    frame = spark.createDataFrame([(None,), (None,)], "x double")
    assert all(value is None for value in iqr_fences(frame, ["x"])["x"])


def test_keyed_table_keeps_first_arrivals_through_stops(spark, sf0001, tmp_path, monkeypatch):
    source = load_table(spark, sf0001, "drive_readings")
    expected = rows(first_arrivals(source))
    parts = [source.filter(F.pmod(F.xxhash64("reading_id", "ingested_at"), F.lit(4)) == k) for k in range(4)]
    table = KeyedReadings(spark, str(tmp_path / "table"), source.schema, buckets=3, compact_after=2)
    assert table.read().count() == 0
    for batch_id in (0, 1):
        table.merge(parts[batch_id], batch_id)
    before = rows(table.read())
    table.merge(parts[0], 1)  # a batch that runs again
    assert rows(table.read()) == before
    with monkeypatch.context() as stopped:  # the run ends after its data and before its manifest
        stopped.setattr(table, "_switch", lambda *_: 1 / 0)
        for step in (lambda: table.merge(parts[2], 2), table.compact):
            with pytest.raises(ZeroDivisionError):
                step()
    assert rows(table.read()) == before
    table.merge(parts[2], 2)
    table.merge(parts[3], 3)
    assert rows(table.read()) == expected
    table.compact()
    _, _, buckets = table.state()
    on_disk = table._rows(buckets)
    assert all(len(folders) == 1 for folders in buckets.values())
    assert on_disk.count() == on_disk.select("reading_id").distinct().count() == len(expected) == table.read().count()


def test_a_copy_in_a_later_batch_is_routed_once(spark, sf0001, tmp_path):
    table = load_table(spark, sf0001, "drive_readings").filter("user_id is null or user_id % 3 = 0")
    odd = table.limit(3).selectExpr("cast(null as long) as reading_id", *[c for c in table.columns if c not in (
        "reading_id", "ingested_at")], "cast(null as timestamp_ntz) as ingested_at").select(table.columns)
    table = table.union(odd).persist()
    place = F.pmod(F.xxhash64("reading_id"), F.lit(3))
    route = R.route_batch(f"{tmp_path}/bad", f"{tmp_path}/good")
    # Every batch brings a third of the readings again; the second one runs twice.
    for batch_id, left_out in ((0, 0), (1, 1), (1, 1), (2, 2)):
        route(table.filter(place != left_out), batch_id)
    distinct = table.distinct()
    reasons = R.failed_checks(distinct)
    bad = distinct.withColumn("reason", F.explode(reasons))
    for found, expected in (("good", distinct.filter(F.size(reasons) == 0)), ("bad", bad)):
        assert rows(spark.read.parquet(f"{tmp_path}/{found}").drop("batch_id")) == rows(expected) != []


def test_scores_follow_late_readings_without_old_ones(spark, sf0001, tmp_path):
    table = load_table(spark, sf0001, "drive_readings").persist()
    whole, steps = R.score_batch(f"{tmp_path}/whole"), R.score_batch(f"{tmp_path}/steps")
    whole(table, 0)
    place = F.pmod(F.xxhash64("reading_id", "ingested_at"), F.lit(3))
    for batch_id, part in ((0, 1), (1, 0), (1, 0), (2, 2)):  # late readings everywhere; one batch runs twice
        steps(table.filter(place == part), batch_id)
    found, expected = (R.last_version(spark, f"{tmp_path}/{name}") for name in ("steps", "whole"))
    assert found.agg(F.max(F.size("recent"))).first()[0] <= R.SCORE_LOOKBACK + 1
    assert rows(found.drop("recent")) == rows(expected.drop("recent")) != []
