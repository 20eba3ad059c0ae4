"""Tip-model jobs over an input folder: features, transforms, model, scores.

Features come from the cleaned yellow trips (as the lake holds them). The
model jobs share one deterministic split, so training, evaluation,
prediction and explanation see the same rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from farebox.ml import features as fe
from farebox.ml import model as mdl
from farebox.operators.cleaning import clean_trips
from farebox.schemas import YELLOW
from farebox.session import fresh_dir
from farebox.sources.tables import read_trips
from farebox.tables import write_parquet


def _lake_yellow(spark: SparkSession, root: str) -> DataFrame:
    return clean_trips(read_trips(spark, root, "yellow"), YELLOW)


def features_plan(spark: SparkSession, root: str) -> DataFrame:
    return fe.tip_feature_table(_lake_yellow(spark, root))


def tip_feature_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The tip-model input table, written and read back."""
    return write_parquet(features_plan(spark, root), path or fresh_dir(spark, "tip_features"))


def tip_feature_info(spark: SparkSession, root: str) -> DataFrame:
    """Range, mean, median, spread, categories and NULLs of each feature."""
    return fe.feature_info(features_plan(spark, root).drop(fe.LABEL))


def ml_impute(spark: SparkSession, root: str) -> DataFrame:
    """Features with numeric gaps filled by the mean and NULL categories named."""
    return fe.impute(features_plan(spark, root))


def ml_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Imputed numeric features and their standardised values."""
    return fe.standardize(fe.impute(features_plan(spark, root)))


def ml_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """One-hot vectors of the location and payment categories."""
    return fe.one_hot(fe.impute(features_plan(spark, root)))


def ml_multi_hot(spark: SparkSession, root: str) -> DataFrame:
    """Multi-hot vectors of the charges each yellow trip paid (an array feature)."""
    return fe.multi_hot(fe.charges_applied(_lake_yellow(spark, root)))


def ml_timestamp_features(spark: SparkSession, root: str) -> DataFrame:
    """Hour, day of week, month and year of every yellow pickup."""
    return fe.calendar_features(read_trips(spark, root, "yellow"))


def ml_bucketize(spark: SparkSession, root: str) -> DataFrame:
    """Trip distance in fixed bins split at 1, 3, 7 and 10 miles."""
    return fe.bucketize(features_plan(spark, root))


def ml_quantile_bucketize(spark: SparkSession, root: str) -> DataFrame:
    """Trip distance in four buckets of roughly equal size."""
    return fe.quantile_bucketize(features_plan(spark, root))


def ml_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Every feature row with a stable 'train' / 'eval' split."""
    return fe.train_test_split(features_plan(spark, root))


def split_table(spark: SparkSession, root: str, base: str) -> DataFrame:
    """The split feature table, recorded below ``base``."""
    return write_parquet(fe.train_test_split(features_plan(spark, root)), f"{base}/tip_split")


def trained(spark: SparkSession, root: str, base: str | None = None
            ) -> tuple[DataFrame, PipelineModel, str]:
    """Split (recorded), model trained and saved; returns split, model, model path."""
    base = base or fresh_dir(spark, "tip_model")
    split = split_table(spark, root, base)
    model = mdl.train(split)
    path = f"{base}/models/tip_model"
    model.write().overwrite().save(path)
    return split, model, path


def tip_model_train(spark: SparkSession, root: str) -> DataFrame:
    """Train the tip regression; one row per weight."""
    _, model, _ = trained(spark, root)
    return mdl.weights_table(spark, model)


def tip_model_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Regression metrics of the trained model on the held-out rows."""
    split, model, _ = trained(spark, root)
    return mdl.metrics(mdl.predict(model, mdl.eval_rows(split)))


def tip_model_predict(spark: SparkSession, root: str) -> DataFrame:
    """Every feature row with the model's predicted tip."""
    split, model, _ = trained(spark, root)
    return mdl.predict(model, split.drop("split"))


def tip_model_explain(spark: SparkSession, root: str) -> DataFrame:
    """Predictions with a baseline and the three largest feature attributions."""
    split, model, _ = trained(spark, root)
    return mdl.explain(model, split.drop("split"), split)


def tip_model_tune(spark: SparkSession, root: str) -> DataFrame:
    """Five penalty trials, two at a time; the best model is saved."""
    base = fresh_dir(spark, "tip_tune")
    split = split_table(spark, root, base)
    table, best = mdl.tune(split)
    best.write().overwrite().save(f"{base}/models/tip_model_tuned")
    return table


def score_json_records(spark: SparkSession, model_path: str, records_path: str) -> DataFrame:
    """Load a saved tip model and score JSON-lines trip records in batch."""
    schema = ("passenger_count bigint, trip_distance double, pu_location_id string, "
              "do_location_id string, payment_type string, fare_amount double, "
              "tolls_amount double")
    records = spark.read.schema(schema).json(records_path)
    return mdl.predict(PipelineModel.load(model_path), records)
