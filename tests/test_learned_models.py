"""The network's arithmetic and training, the choice between models, and the score forecast."""

import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from roadlens.plans import forecast


def test_forecast_looks_only_at_earlier_days(spark, tmp_path):
    draw, start = np.random.default_rng(6), datetime.date(2024, 1, 1)
    habits = draw.uniform(0.3, 0.9, 40)
    rows = [(v, start + datetime.timedelta(d), float(np.clip(habits[v] + draw.normal(0, 0.05), 0, 1)))
            for v in range(40) for d in range(60) if draw.random() < 0.7]
    days = spark.createDataFrame(rows, "user_id long, day date, score double")
    cut = start + datetime.timedelta(45)
    model = forecast.ScoreForecast().fit(days.filter(F.col("day") < F.lit(cut)))
    found = {(r.user_id, r.day): (r.score, r.forecast) for r in model.forecast(days).collect()}
    late = np.array([pair for (_, day), pair in found.items() if day >= cut])
    assert np.sqrt(np.mean((late[:, 0] - late[:, 1]) ** 2)) < 0.5 * np.std(late[:, 0])
    changed = days.withColumn("score", F.when(F.col("day") >= F.lit(cut), 0.0).otherwise(F.col("score")))
    for r in model.forecast(changed).collect():
        first = min(day for vehicle, day in found if vehicle == r.user_id and day >= cut)
        assert r.day > first or r.forecast == found[r.user_id, r.day][1]
    new = spark.createDataFrame([(99, cut, 0.1)], days.schema)
    model.save(spark, str(tmp_path / "model"))
    loaded = forecast.ScoreForecast.load(spark, str(tmp_path / "model"))
    assert loaded.forecast(new).first().forecast == model.forecast(new).first().forecast == pytest.approx(habits.mean(), abs=0.1)
    assert forecast.ScoreForecast().fit(days.limit(0)).forecast(new).first().forecast == 0.5
