"""Tomorrow's pickups of each zone, from the days before.

A linear model weighs a zone's recent means: of the last 28 and 7 days, of
the same weekday in the last four weeks, and of yesterday. It is fitted to
the days before the first forecast, so neither the weights nor the inputs of
a forecast know the day itself or a later one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECENT = ["yesterday", "mean_7_days", "mean_28_days", "mean_weekday"]
# Days that a zone must have behind it for the model to learn from.
LEARN_AFTER = 28


def recent_demand(demand: DataFrame) -> DataFrame:
    """Adds the means of earlier days; without earlier days they are 0.

    ``demand`` has a row for every ``location_id`` and ``pickup_date``.
    """
    line = Window.partitionBy("location_id").orderBy("pickup_date")
    weekday = Window.partitionBy("location_id", F.dayofweek("pickup_date")).orderBy("pickup_date")
    mean = lambda window, days: F.coalesce(F.avg("trips").over(window.rowsBetween(-days, -1)), F.lit(0.0))
    return demand.select("location_id", "pickup_date", "trips", mean(line, 1).alias("yesterday"),
                         mean(line, 7).alias("mean_7_days"), mean(line, 28).alias("mean_28_days"),
                         mean(weekday, 4).alias("mean_weekday"), F.row_number().over(line).alias("day"))


def fit(recent: DataFrame, first: str) -> PipelineModel:
    """The weights, from all zones' days before ``first``."""
    known = recent.filter((F.col("pickup_date") < F.lit(first).cast("date")) & (F.col("day") > LEARN_AFTER))
    return Pipeline(stages=[
        VectorAssembler(inputCols=RECENT, outputCol="recent"),
        LinearRegression(featuresCol="recent", labelCol="trips", predictionCol="predicted", solver="normal", regParam=1e-3),
    ]).fit(known)


def forecast(demand: DataFrame, first: str, model_path: str) -> DataFrame:
    """Forecasts for every zone and day from ``first`` on, each made the evening before.

    The model is saved to ``model_path`` for later forecasts.
    """
    recent = recent_demand(demand)
    fit(recent, first).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    return model.transform(recent.filter(F.col("pickup_date") >= F.lit(first).cast("date"))).select(
        "location_id", "pickup_date", "trips", F.greatest("predicted", F.lit(0.0)).alias("predicted_trips"))
