"""Forecast each driver's safety score for a coming day from the days before it."""

from __future__ import annotations

import datetime
import json

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from roadlens.plans.drivers import driver_score_trend
from roadlens.session import fresh_path

LEARN_UNTIL = datetime.date(2024, 3, 1)
FEATURES = ["usual_score", "recent_score", "last_score", "days_known", "weekend"]
RECENT_DAYS = 7
PRIOR_DAYS = 5.0  # how many days of the fleet's mean a vehicle's own mean starts with
NO_HISTORY = 0.5  # what is forecast if there is no day at all to learn from


class ScoreForecast:
    """A linear model of a vehicle's score on a day, from its earlier days and the calendar.

    A vehicle's means start from the fleet's mean over the days learned from, so that a new
    vehicle is forecast like the fleet and a known one more and more like itself.
    """

    def __init__(self, fleet_mean: float | None = None, model: LinearRegressionModel | None = None):
        self.fleet_mean, self.model = fleet_mean, model

    def fit(self, days: DataFrame) -> "ScoreForecast":
        """Learn from ``user_id``, ``day`` and ``score``, one row per vehicle and day."""
        self.fleet_mean = days.agg(F.avg("score")).first()[0]
        if self.fleet_mean is not None:
            line = LinearRegression(featuresCol="features", labelCol="score", predictionCol="forecast", regParam=0.001)
            self.model = line.fit(self._features(days))
        return self

    def _features(self, days: DataFrame) -> DataFrame:
        earlier = Window.partitionBy("user_id").orderBy("day")
        ever, recent = (earlier.rowsBetween(start, -1) for start in (Window.unboundedPreceding, -RECENT_DAYS))
        mean = F.lit(self.fleet_mean)

        def drawn_to_fleet(window: WindowSpec) -> Column:
            total, known = F.coalesce(F.sum("score").over(window), F.lit(0.0)), F.count("score").over(window)
            return (total + PRIOR_DAYS * mean) / (known + PRIOR_DAYS)

        rows = days.withColumns({
            "usual_score": drawn_to_fleet(ever), "recent_score": drawn_to_fleet(recent),
            "last_score": F.coalesce(F.lag("score").over(earlier), mean),
            "days_known": F.log1p(F.count("score").over(ever)),
            "weekend": F.dayofweek("day").isin(1, 7).cast("double")})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    def forecast(self, days: DataFrame) -> DataFrame:
        """``days`` with ``forecast`` in [0, 1]; each looks only at the vehicle's rows of earlier days."""
        if self.model is None:
            return days.withColumn("forecast", F.lit(NO_HISTORY))
        found = self.model.transform(self._features(days)).select(*days.columns, "forecast")
        return found.withColumn("forecast", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "forecast")))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the fitted model below ``folder``, which must not hold one yet."""
        about = json.dumps({"fleet_mean": self.fleet_mean})
        spark.createDataFrame([(about,)], "about string").coalesce(1).write.text(f"{folder}/about")
        if self.model is not None:
            self.model.write().save(f"{folder}/model")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ScoreForecast":
        mean = json.loads(spark.read.text(f"{folder}/about").first()[0])["fleet_mean"]
        return cls(mean, None if mean is None else LinearRegressionModel.load(f"{folder}/model"))


def driver_score_forecast(spark: SparkSession, data_dir: str, learn_until: datetime.date = LEARN_UNTIL,
                          output: str | None = None) -> DataFrame:
    """Each vehicle's forecast and actual safety score per day from ``learn_until`` on, learned from the days before.

    Below ``output`` lie the fitted model (``forecast``) and its root mean squared error
    beside that of always forecasting the mean of the days learned from (``errors``).
    """
    output = output or fresh_path(spark, "driver_score_forecast")
    days = driver_score_trend(spark, data_dir).filter(F.col("avg_safety_score").isNotNull()).select(
        "user_id", "day", F.col("avg_safety_score").alias("score")).checkpoint(eager=True)
    fitted = ScoreForecast().fit(days.filter(F.col("day") < F.lit(learn_until)))
    fitted.save(spark, f"{output}/forecast")
    found = fitted.forecast(days).filter(F.col("day") >= F.lit(learn_until)).select(
        "user_id", "day", F.col("score").alias("actual_score"), F.col("forecast").alias("predicted_score"))
    mean = F.lit(NO_HISTORY if fitted.fleet_mean is None else fitted.fleet_mean)
    found.agg(F.count(F.lit(1)).alias("rows"),
              F.sqrt(F.avg(F.pow(F.col("predicted_score") - F.col("actual_score"), 2))).alias("forecast_error"),
              F.sqrt(F.avg(F.pow(mean - F.col("actual_score"), 2))).alias("mean_error")).write.parquet(f"{output}/errors")
    return found
