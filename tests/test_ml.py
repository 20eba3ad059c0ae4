"""Tip-model features, transforms and model laws."""

import statistics

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from farebox.ml import features_sql as sql
from farebox.ml import model as mdl
from farebox.plans import tip_model as T


@pytest.mark.parametrize("job, query", [
    (T.tip_feature_table, sql.TIP_FEATURE_TABLE_SQL),
    (T.ml_impute, sql.ML_IMPUTE_SQL),
    (T.ml_timestamp_features, sql.ML_TIMESTAMP_FEATURES_SQL),
    (T.ml_bucketize, sql.ML_BUCKETIZE_SQL),
])
def test_feature_jobs_match_sql(spark, small, job, query):
    assert_same(job(spark, small), small, query)


def test_standardized_columns_have_unit_spread(spark, small):
    out = T.ml_standardize(spark, small)
    for c in ("passenger_count", "trip_distance", "fare_amount", "tolls_amount"):
        m, s = out.agg(F.avg(f"{c}_std"), F.stddev_samp(f"{c}_std")).first()
        assert abs(m) < 1e-9 and (abs(s - 1) < 1e-9 or s == 0)


def test_quantile_buckets_monotone_and_balanced(spark, small):
    rows = T.ml_quantile_bucketize(spark, small).filter("trip_distance IS NOT NULL").collect()
    rows.sort(key=lambda r: r.trip_distance)
    assert all(a.bucket <= b.bucket for a, b in zip(rows, rows[1:]))
    n = len(rows)
    for b in (1, 2, 3, 4):
        assert abs(sum(r.bucket == b for r in rows) / n - 0.25) < 0.1


def test_split_is_stable_and_near_fifth(spark, medium):
    a = T.ml_train_test_split(spark, medium)
    b = T.ml_train_test_split(spark, medium).repartition(7)
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg((F.col("split") == "eval").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 0.01


def test_model_quality_and_explain_law(spark, medium):
    split, model, _ = T.trained(spark, medium)
    ev = mdl.eval_rows(split)
    m = mdl.metrics(mdl.predict(model, ev)).first()
    assert m.r2_score >= 0.40
    mean_tip = mdl.training_rows(split).agg(F.avg("tip_amount")).first()[0]
    base_mae = ev.agg(F.avg(F.abs(F.col("tip_amount") - mean_tip))).first()[0]
    assert m.mean_absolute_error < 0.8 * base_mae
    w = mdl.weights(model)
    assert w.numeric["fare_amount"] > 0
    full = mdl.explain(model, split.drop("split"), split, top_k=7)
    gap = full.select(F.abs(F.col("baseline_prediction_value") + F.aggregate(
        "top_feature_attributions", F.lit(0.0), lambda acc, x: acc + x["attribution"])
        - F.col("predicted_tip_amount")).alias("gap")).agg(F.max("gap")).first()[0]
    assert gap < 1e-6


def test_tune_has_one_optimal_trial(spark, small):
    rows = T.tip_model_tune(spark, small).collect()
    assert len(rows) == 5 and sum(r.is_optimal for r in rows) == 1
    best = min(rows, key=lambda r: (r.eval_loss, r.trial_id))
    assert best.is_optimal


def test_trials_equal_models_fitted_one_by_one(spark, small):
    split, _, _ = T.trained(spark, small)
    trials = ((0.0, 0.1), (0.01, 1.0), (0.1, 0.0), (20.0, 10.0))
    table, best = mdl.tune(split, trials)
    for row in table.collect():
        fitted = mdl.metrics(mdl.predict(mdl.train(split, row.l1_reg, row.l2_reg), mdl.eval_rows(split))).first()
        assert row.eval_loss == pytest.approx(fitted.mean_squared_error, rel=1e-3)


def test_median_of_even_and_odd_counts(spark):
    for errors in ([1.0, 4.0], [3.0, 3.0, 3.0, 9.0], [5.0, 1.0, 2.0], [7.0]):
        scored = spark.createDataFrame([(e, 0.0) for e in errors], "y double, p double")
        assert mdl.metrics(scored, "y", "p").first().median_absolute_error == statistics.median(errors)


def test_median_is_exact_at_any_size(spark):
    from farebox.ml.model import nth_smallest

    values = [((i * 7919) % 10_007) ** 2 / 3 for i in range(5_001)] + [1e12, 4.0, 4.0, 4.0]
    table = spark.createDataFrame([(v,) for v in values], "x double")
    for n in (0, 2_502, 5_004):
        assert nth_smallest(table, n, most=50) == sorted(values)[n]


def test_quantile_buckets_keep_their_numbers_when_boundaries_coincide(spark):
    from farebox.ml.features import quantile_bucketize

    table = spark.createDataFrame([(v,) for v in [1.0] * 15 + [5.0] * 60 + [9.0] * 25 + [None]], "trip_distance double")
    found = {(r[0], r[1]) for r in quantile_bucketize(table).collect()}
    assert found == {(1.0, 1), (5.0, 4), (9.0, 4), (None, None)}
