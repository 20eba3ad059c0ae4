"""The tip regression: a Spark ML pipeline, its metrics, scoring and tuning.

Pipeline: numeric features are cast to double, NULLs imputed with the
training mean and standardised; each category (NULL is its own category,
``__NULL__``) is indexed and one-hot encoded, unseen categories mapping to
an all-zero vector so they add nothing beyond the intercept; a linear
regression predicts the tip. Fitting, scoring and metrics are Spark jobs;
only model coefficients (one per feature or category) reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (Imputer, OneHotEncoder, SQLTransformer, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.ml import penalties
from farebox.ml.features import CATEGORICAL, LABEL, NULL_CATEGORY, NUMERIC
from farebox.session import fresh_dir
from farebox.tables import write_parquet

PREDICTION = "predicted_tip_amount"
INTERCEPT = "__INTERCEPT__"
# Values that are sorted at once when looking for a median.
SORTED_VALUES = 100_000


def pipeline(reg_param: float = 0.0, elastic_net: float = 0.0) -> Pipeline:
    prep = SQLTransformer(statement=(
        "SELECT *, " + ", ".join(
            [f"CAST({c} AS DOUBLE) AS _{c}_num" for c in NUMERIC]
            + [f"coalesce({c}, '{NULL_CATEGORY}') AS _{c}_cat" for c in CATEGORICAL])
        + " FROM __THIS__"))
    imputer = Imputer(strategy="mean", inputCols=[f"_{c}_num" for c in NUMERIC],
                      outputCols=[f"_{c}_imp" for c in NUMERIC])
    numbers = VectorAssembler(inputCols=[f"_{c}_imp" for c in NUMERIC], outputCol="_num")
    scaler = StandardScaler(inputCol="_num", outputCol="_num_std", withMean=True, withStd=True)
    indexer = StringIndexer(inputCols=[f"_{c}_cat" for c in CATEGORICAL],
                            outputCols=[f"_{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"_{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"_{c}_vec" for c in CATEGORICAL],
                            dropLast=True, handleInvalid="keep")
    features = VectorAssembler(inputCols=["_num_std", *[f"_{c}_vec" for c in CATEGORICAL]],
                               outputCol="_features")
    lr = LinearRegression(featuresCol="_features", labelCol=LABEL, predictionCol=PREDICTION,
                          regParam=reg_param, elasticNetParam=elastic_net, maxIter=200,
                          standardization=False)
    return Pipeline(stages=[prep, imputer, numbers, scaler, indexer, encoder, features, lr])


def training_rows(split: DataFrame) -> DataFrame:
    return split.filter((F.col("split") == "train") & F.col(LABEL).isNotNull())


def eval_rows(split: DataFrame) -> DataFrame:
    return split.filter((F.col("split") == "eval") & F.col(LABEL).isNotNull())


def train(split: DataFrame, l1: float = 0.0, l2: float = 0.0) -> PipelineModel:
    """Fit on the training rows with a tip. Penalties map to Spark's elastic
    net as ``regParam = l1 + l2`` and ``elasticNetParam = l1 / (l1 + l2)``."""
    reg = l1 + l2
    return pipeline(reg, l1 / reg if reg else 0.0).fit(training_rows(split))


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Input columns plus ``predicted_tip_amount``."""
    return model.transform(features).select(*features.columns, PREDICTION)


@dataclass
class Weights:
    intercept: float
    numeric: dict[str, float]
    categories: dict[str, dict[str, float]]


def weights(model: PipelineModel) -> Weights:
    """Per-feature and per-category weights (unseen categories weigh 0)."""
    lr = model.stages[-1]
    coef = lr.coefficients.toArray().tolist()
    numeric = dict(zip(NUMERIC, coef[:len(NUMERIC)]))
    cats, pos = {}, len(NUMERIC)
    indexer = next(s for s in model.stages if s.__class__.__name__ == "StringIndexerModel")
    encoder = next(s for s in model.stages if s.__class__.__name__ == "OneHotEncoderModel")
    slots = encoder.categorySizes
    for c, labels, size in zip(CATEGORICAL, indexer.labelsArray, slots):
        # Seen labels take the first slots; the trailing slot is for unseen
        # categories, which never occur in training and keep weight 0.
        cats[c] = dict(zip(labels, coef[pos:pos + len(labels)]))
        pos += size
    return Weights(lr.intercept, numeric, cats)


def weights_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    w = weights(model)
    rows = [(INTERCEPT, None, float(w.intercept))]
    rows += [(c, None, float(v)) for c, v in w.numeric.items()]
    rows += [(c, k, float(v)) for c, cats in w.categories.items() for k, v in sorted(cats.items())]
    return spark.createDataFrame(rows, "feature string, category string, weight double")


def nth_smallest(values: DataFrame, n: int, most: int = SORTED_VALUES) -> float:
    """The value with ``n`` values before it in a one-column table of doubles, exact at any size.

    Each pass counts values in 1,024 equal ranges and goes on with the one
    that holds the wanted value, until few enough are left to sort.
    """
    x = F.col(values.columns[0])
    while True:
        low, high, count = values.agg(F.min(x), F.max(x), F.count(x)).first()
        if low == high:
            return low
        if count <= most:
            return sorted(r[0] for r in values.collect())[n]
        slot = F.least(F.floor((x - low) / F.lit((high - low) / 1024)), F.lit(1023))
        for at, rows in sorted(map(tuple, values.groupBy(slot).count().collect())):
            if n < rows:
                values = values.filter(slot == at)
                break
            n -= rows


def metrics(scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """MAE, MSE, MSLE, median absolute error, R2 and explained variance.

    Labels and predictions are written once, so the passes over them don't
    score again. The median is exact: the middle absolute error, or the mean
    of the two middle ones.
    """
    scored = write_parquet(scored.select(label, prediction), fresh_dir(scored.sparkSession, "scored"))
    y, p = F.col(label), F.col(prediction)
    err = y - p
    base = scored.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.avg(F.pow(F.log1p(F.greatest(y, F.lit(0.0))) - F.log1p(F.greatest(p, F.lit(0.0))), 2))
        .alias("msle"),
        F.sum(err * err).alias("sse"),
        F.var_pop(err).alias("var_err"), F.var_pop(y).alias("var_y")).first()
    n = base["n"]
    if n == 0:
        median = None
    else:
        errors = scored.select(F.abs(err).cast("double"))
        median = middle = nth_smallest(errors, (n - 1) // 2)
        if n % 2 == 0:
            # The next error is the same again or the smallest one above it.
            e = F.col(errors.columns[0])
            upto, above = errors.agg(F.count_if(e <= middle), F.min(F.when(e > middle, e))).first()
            median = (middle + (middle if upto > n // 2 else above)) / 2
    sst = base["var_y"] * n if n else None
    r2 = 1 - base["sse"] / sst if sst else None
    ev = 1 - base["var_err"] / base["var_y"] if base["var_y"] else None
    spark = scored.sparkSession
    return spark.createDataFrame(
        [(base["mae"], base["mse"], base["msle"], median, r2, ev)],
        "mean_absolute_error double, mean_squared_error double, "
        "mean_squared_log_error double, median_absolute_error double, r2_score double, "
        "explained_variance double")


def explain(model: PipelineModel, features: DataFrame, train_split: DataFrame,
            top_k: int = 3) -> DataFrame:
    """Predictions with a baseline and each row's ``top_k`` feature attributions.

    Numeric attribution: weight x (standardised value - its training mean,
    which is 0). Category attribution: the row's category weight minus the
    feature's training-average weight. Baseline: intercept plus the
    average category weights, so baseline + attributions = prediction.
    """
    w = weights(model)
    train = training_rows(train_split)
    avg_weight = {}
    for c in CATEGORICAL:
        lookup = F.create_map(*[x for k, v in w.categories[c].items()
                                for x in (F.lit(k), F.lit(v))])
        cat = F.coalesce(F.col(c), F.lit(NULL_CATEGORY))
        avg_weight[c] = train.agg(F.avg(F.coalesce(lookup[cat], F.lit(0.0)))).first()[0] or 0.0
    baseline = w.intercept + sum(avg_weight.values())
    scored = model.transform(features).withColumn("_z", vector_to_array("_num_std"))
    attributions = []
    for i, c in enumerate(NUMERIC):
        attributions.append((c, F.lit(w.numeric[c]) * F.col("_z")[i]))
    for c in CATEGORICAL:
        lookup = F.create_map(*[x for k, v in w.categories[c].items()
                                for x in (F.lit(k), F.lit(v))])
        cat = F.coalesce(F.col(c), F.lit(NULL_CATEGORY))
        attributions.append((c, F.coalesce(lookup[cat], F.lit(0.0)) - F.lit(avg_weight[c])))
    items = F.array(*[F.struct(F.abs(a).alias("_size"), F.lit(name).alias("feature"),
                               a.alias("attribution")) for name, a in attributions])
    ranked = F.array_sort(items, lambda x, y: F.when(x["_size"] > y["_size"], -1)
                          .when(x["_size"] < y["_size"], 1)
                          .when(x["feature"] < y["feature"], -1)
                          .when(x["feature"] > y["feature"], 1).otherwise(0))
    top = F.transform(F.slice(ranked, 1, top_k),
                      lambda x: F.struct(x["feature"].alias("feature"),
                                         x["attribution"].alias("attribution")))
    return scored.select(*features.columns, PREDICTION,
                         F.lit(baseline).alias("baseline_prediction_value"),
                         top.alias("top_feature_attributions"))


# Five fixed trials over l1 in [0, 20] and l2 in {0, 0.1, 1, 10}.
TRIALS = ((0.0, 0.0), (0.0, 0.1), (0.01, 1.0), (0.1, 0.0), (20.0, 10.0))


def tune(split: DataFrame, trials=TRIALS, parallelism: int = 2
         ) -> tuple[DataFrame, PipelineModel]:
    """Try each pair of penalties (``parallelism`` at once) and fit the best.

    The features are prepared once, and one pass each over the training and
    the evaluation rows gives what every trial needs
    (``farebox.ml.penalties``). A trial's loss is the mean squared error on
    the evaluation rows with a tip.
    """
    train_rows = training_rows(split)
    prepared = Pipeline(stages=pipeline().getStages()[:-1]).fit(train_rows)
    known, held_out = (penalties.products(prepared.transform(rows), "_features", LABEL)
                       for rows in (train_rows, eval_rows(split)))
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        losses = list(pool.map(
            lambda trial: penalties.mean_squared_error(held_out, penalties.solve(known, *trial)), trials))
    best = min(range(len(trials)), key=lambda i: (losses[i], i))
    rows = [(i + 1, float(l1), float(l2), losses[i], i == best)
            for i, (l1, l2) in enumerate(trials)]
    table = split.sparkSession.createDataFrame(
        rows, "trial_id bigint, l1_reg double, l2_reg double, eval_loss double, "
              "is_optimal boolean")
    return table, train(split, *trials[best])
