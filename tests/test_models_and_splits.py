"""Splits, samples, approximate statistics and classifiers on the smallest tables, each against its own rule."""

import json
import math

import numpy as np
import pytest
from roadlens.operators.stats import moments, dagostino_k2
from roadlens.plans import exploration, telemetry
from roadlens.sources.tables import load_table

SMALL = {"maxIter": 3, "maxDepth": 2}


@pytest.fixture(scope="module")
def train(spark, sf0001):
    return load_table(spark, sf0001, "policy_train").toPandas()


def test_sample_is_drawn_once(spark, sf0001, train):
    rows = exploration.sample_fixed(spark, sf0001).collect()
    assert len(rows) == min(5000, len(train)) and {r.id for r in rows} <= set(train.id) and len({r.id for r in rows}) == len(rows)


def test_correlations(spark, sf0001, train):
    for r in exploration.correlation_matrix(spark, sf0001).collect():
        a, b, value = tuple(r)[:3]
        assert value == pytest.approx(train[a].corr(train[b]), abs=1e-9, nan_ok=True)


def test_normality(spark):
    draw = np.random.default_rng(3)
    columns = {"normal": draw.normal(size=4000), "skewed": draw.exponential(size=4000)}
    df = spark.createDataFrame([tuple(map(float, row)) for row in zip(*columns.values())], list(columns))
    found = moments(df, list(columns))
    names = [c for c in found.columns if c != "column_name"]
    statistic, p = dagostino_k2(*[found[c] for c in names[:3]])
    values = {r.column_name: r.p for r in found.select("column_name", p.alias("p")).collect()}
    assert values["normal"] > 0.001 > values["skewed"]


def test_approximate_statistics(spark, sf0001):
    table = load_table(spark, sf0001, "drive_readings").toPandas()
    for r in exploration.approx_distinct_counts(spark, sf0001).collect():
        exact = table[r.column_name].nunique()
        assert abs(tuple(r)[1] - exact) <= max(2, 0.15 * exact), r
    for r in exploration.approx_quantile_profile(spark, sf0001).collect():
        values = np.sort(table[r.column_name].dropna().astype(float))
        for share, value in zip((0.25, 0.5, 0.75, 0.95), tuple(r)[1:]):
            low, high = (values[min(len(values) - 1, max(0, math.floor(len(values) * share) + d))] for d in (-2, 2))
            assert low <= value <= high


def test_derived_features(spark, sf0001):
    rows = telemetry.derive_features(spark, sf0001).toPandas().sort_values(["user_id", "timestamp", "reading_id"])
    vehicle = rows[rows.user_id == rows.user_id.mode()[0]]
    assert np.allclose(vehicle.speed_change, vehicle.speed_kmh.diff(), equal_nan=True)
    total = np.sqrt(vehicle.acc_x ** 2 + vehicle.acc_y ** 2 + vehicle.acc_z ** 2)
    assert np.allclose(vehicle.acc_jerk, total.diff(), equal_nan=True)
    assert np.allclose(vehicle.total_acceleration_rolling_max, total.rolling(10, min_periods=1).max(), equal_nan=True)
    assert np.allclose(vehicle.speed_kmh_rolling_std, vehicle.speed_kmh.rolling(10, min_periods=2).std(), equal_nan=True,
                       atol=1e-6)
