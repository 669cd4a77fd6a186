"""Profile, validation and quality scores on tables built for the test."""

import os

import numpy as np
import pytest

from roadlens.operators.quality import quality_record, validation_checks
from roadlens.plans.exploration import sensor_feed_profile
from roadlens.plans.quality import CATALOG, catalog_profile_validate, quality_report
from roadlens.sources.tables import load_table


def checks(df, kind):
    return {(r.check, r.column_name): (r.observed, r.passed) for r in validation_checks(df, "t", kind).collect()}


def test_sensor_checks(spark):
    # Made up for the test: a speed and a latitude out of range, one repeated row, a mostly empty column.
    df = spark.createDataFrame([(91.0, 10.0, 50.0, None), (45.0, 10.0, 301.0, None), (45.0, 10.0, 301.0, None),
                                (None, 180.0, 300.0, 1.0)],
                               "latitude double, longitude double, speed_kmh double, acc_x double")
    found = checks(df, "sensor")
    assert found["ranges", "latitude"] == (1, False) and found["ranges", "longitude"] == (0, True)
    assert found["ranges", "speed"] == (2, False)
    assert found["missing", "acc_x"] == (0.75, False) and found["missing", "latitude"] == (0.25, True)
    assert found["duplicates", None] == (1, False)
    required = {c for check, c in found if check == "required"}
    assert required == {"acceleration_y", "acceleration_z", "gyro_x", "gyro_y", "gyro_z"}
    assert not any(check in ("label", "cardinality") for check, _ in found)


def test_driving_checks(spark):
    rows = [(i, f"name {i}", "same") for i in range(10)]
    found = checks(spark.createDataFrame(rows, "id long, name string, kind string"), "driving")
    assert found["label", None] == (0, False)
    assert found["cardinality", "name"] == (1, False) and found["cardinality", "kind"] == (0.1, True)
    assert checks(spark.createDataFrame([(1, 0)], "id long, target long"), "driving")["label", None] == (1, True)


def test_a_damaged_table_does_not_stop_the_others(spark, sf0001, tmp_path):
    for table in CATALOG:
        os.symlink(f"{sf0001}/{table}.parquet", tmp_path / f"{table}.parquet")
    os.unlink(tmp_path / "gps_fixes.parquet")
    (tmp_path / "gps_fixes.parquet").write_bytes(b"PAR1 made up for the test: no table PAR1")
    rows = catalog_profile_validate(spark, str(tmp_path), str(tmp_path / "profile")).collect()
    assert {(r.check, r.passed, r.table_valid) for r in rows if r.table_name == "gps_fixes"} == {("load", False, False)}
    assert {r.table_name for r in rows} == set(CATALOG)
    profile = {(r.table_name, r.column_name): r for r in spark.read.parquet(str(tmp_path / "profile")).collect()}
    train = load_table(spark, str(tmp_path), "policy_train")
    found = profile["policy_train", "ps_car_03"]
    assert (found.table_rows, found.data_type) == (train.count(), "bigint")
    assert found.nulls == train.filter("ps_car_03 is null").count() > 0


def test_quality_scores(spark, sf0001, tmp_path):
    record = quality_record(spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "a long, b string"), "t").first()
    assert (record.samples, record.features) == (4, 2)
    assert record.null_ratio == 0.25 and record.duplicate_ratio == 0.25
    rows = quality_report(spark, sf0001, str(tmp_path / "summary")).collect()
    ranked = sorted(rows, key=lambda r: -r.quality_score)
    assert [r["rank"] for r in ranked] == [1 + sum(o.quality_score > r.quality_score for o in rows) for r in ranked]
    summary = spark.read.json(str(tmp_path / "summary")).first()
    assert summary.tables == len(CATALOG) and summary.total_rows == sum(r.samples for r in rows)


def test_feed_histograms(spark, sf0001):
    feeds = {t: load_table(spark, sf0001, t).toPandas() for t in ("gps_fixes", "accel_samples", "speed_samples")}
    accel = feeds["accel_samples"]
    accel["total_acceleration"] = np.sqrt(accel.acc_x ** 2 + accel.acc_y ** 2 + accel.acc_z ** 2)
    rows = sensor_feed_profile(spark, sf0001).collect()
    assert len(rows) == 4 + 7 + 2
    for r in rows:
        values = feeds[r.feed][r.column_name].dropna().astype(float)
        assert r["count"] == len(values) == sum(r.histogram)
        assert r.q75 == pytest.approx(values.quantile(0.75))
        expected, _ = np.histogram(values, 50)
        assert np.abs(np.cumsum(r.histogram) - np.cumsum(expected)).max() <= 0.01 * len(values)
