"""Tip-model features: the feature table, its statistics and transformations.

Statistics are single aggregates over the table; medians and quantiles use
Spark's approximate percentile sketch, whose memory is bounded by its
accuracy setting rather than by the row count.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import (Bucketizer, CountVectorizer, OneHotEncoder,
                                StringIndexer)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = ("passenger_count", "trip_distance", "fare_amount", "tolls_amount")
CATEGORICAL = ("pu_location_id", "do_location_id", "payment_type")
LABEL = "tip_amount"
FEATURE_ORDER = ("passenger_count", "trip_distance", "pu_location_id", "do_location_id",
                 "payment_type", "fare_amount", "tolls_amount")
NULL_CATEGORY = "__NULL__"
SKETCH_ACCURACY = 100_000


def tip_feature_table(trips: DataFrame) -> DataFrame:
    """Seven features and the tip label from cleaned yellow trips.

    Rows with a zero or missing fare are removed; locations and payment
    become their decimal text so the model treats them as categories.
    """
    return (trips.filter(F.col("fare_amount") != 0)
            .select("passenger_count", "trip_distance",
                    *[F.col(c).cast("string").alias(c) for c in CATEGORICAL],
                    "fare_amount", "tolls_amount", LABEL))


def feature_info(features: DataFrame) -> DataFrame:
    """Per feature: range, mean, median, sample deviation, categories, NULLs."""
    aggs = []
    for i, c in enumerate(NUMERIC):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
                 F.avg(x).alias(f"mean{i}"),
                 F.percentile_approx(x, 0.5, SKETCH_ACCURACY).alias(f"median{i}"),
                 F.stddev_samp(x).alias(f"sd{i}"),
                 F.count_if(F.col(c).isNull()).alias(f"nulls{i}")]
    for i, c in enumerate(CATEGORICAL):
        aggs += [F.count_distinct(F.col(c)).alias(f"cats{i}"),
                 F.count_if(F.col(c).isNull()).alias(f"cnulls{i}")]
    stats = features.agg(*aggs)
    null_d, null_l = F.lit(None).cast("double"), F.lit(None).cast("bigint")
    entries = [F.struct(F.lit(c).alias("input"), F.col(f"min{i}").alias("min"),
                        F.col(f"max{i}").alias("max"), F.col(f"mean{i}").alias("mean"),
                        F.col(f"median{i}").alias("median"), F.col(f"sd{i}").alias("stddev"),
                        null_l.alias("category_count"), F.col(f"nulls{i}").alias("null_count"))
               for i, c in enumerate(NUMERIC)]
    entries += [F.struct(F.lit(c).alias("input"), null_d.alias("min"), null_d.alias("max"),
                         null_d.alias("mean"), null_d.alias("median"), null_d.alias("stddev"),
                         F.col(f"cats{i}").alias("category_count"),
                         F.col(f"cnulls{i}").alias("null_count"))
                for i, c in enumerate(CATEGORICAL)]
    return (stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
            .withColumn("dimension", F.lit(1).cast("bigint")))


def impute(features: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Numeric NULLs become the column mean (as double); NULL categories ``__NULL__``.

    ``means`` (one row of per-column means) defaults to the input's own.
    """
    means = means if means is not None else column_means(features)
    m = means.first()
    return features.select(
        *[F.coalesce(F.col(c).cast("double"), F.lit(m[c])).alias(c) if c in NUMERIC
          else F.coalesce(F.col(c), F.lit(NULL_CATEGORY)).alias(c) if c in CATEGORICAL
          else F.col(c) for c in features.columns])


def column_means(features: DataFrame) -> DataFrame:
    return features.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in NUMERIC])


def standardize(imputed: DataFrame) -> DataFrame:
    """Numeric features and ``<x>_std`` = (x - mean) / sample sd (0 when sd is 0)."""
    stats = imputed.agg(*[F.avg(c).alias(f"m_{c}") for c in NUMERIC],
                        *[F.stddev_samp(c).alias(f"s_{c}") for c in NUMERIC]).first()
    out = [F.col(c) for c in NUMERIC]
    for c in NUMERIC:
        sd = stats[f"s_{c}"]
        z = ((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(sd)) if sd else F.lit(0.0)
        out.append(z.alias(f"{c}_std"))
    return imputed.select(*out)


def one_hot(imputed: DataFrame, dummy: bool = False) -> DataFrame:
    """Category features with their one-hot (or dummy, one level dropped) vectors."""
    idx = StringIndexer(inputCols=list(CATEGORICAL),
                        outputCols=[f"{c}_index" for c in CATEGORICAL],
                        handleInvalid="keep", stringOrderType="alphabetAsc")
    enc = OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORICAL],
                        outputCols=[f"{c}_onehot" for c in CATEGORICAL],
                        dropLast=dummy, handleInvalid="keep")
    model = Pipeline(stages=[idx, enc]).fit(imputed)
    return model.transform(imputed).select(
        *CATEGORICAL, *[f"{c}_onehot" for c in CATEGORICAL])


CHARGES = ("extra", "mta_tax", "tolls_amount", "improvement_surcharge", "congestion_surcharge")


def charges_applied(trips: DataFrame) -> DataFrame:
    """An array feature derived from the trips: names of the charges a trip paid."""
    names = F.array(*[F.when(F.col(c) != 0, F.lit(c)) for c in CHARGES])
    return trips.select(F.filter(names, lambda x: x.isNotNull()).alias("charges"))


def multi_hot(arrays: DataFrame, column: str = "charges") -> DataFrame:
    """Multi-hot vector of an array-of-text column (one slot per distinct value)."""
    model = CountVectorizer(inputCol=column, outputCol=f"{column}_multi_hot", binary=True,
                            minDF=1.0, vocabSize=2**31 - 1).fit(arrays)
    return model.transform(arrays)


def calendar_features(trips: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Hour, day of week (1 = Sunday), month and year of a zone-less time."""
    return trips.select(ts, F.hour(ts).alias("pickup_hour"),
                        F.dayofweek(ts).alias("pickup_day_of_week"),
                        F.month(ts).alias("pickup_month"), F.year(ts).alias("pickup_year"))


DISTANCE_SPLITS = [1.0, 3.0, 7.0, 10.0]


def bucketize(features: DataFrame, column: str = "trip_distance",
              splits: list[float] = DISTANCE_SPLITS) -> DataFrame:
    """Fixed-split bins ``bin_1`` ... row by row; each split opens the higher bin."""
    b = Bucketizer(splits=[float("-inf"), *splits, float("inf")], inputCol="_x",
                   outputCol="_bin", handleInvalid="keep")
    rows = features.select(column, F.col(column).cast("double").alias("_x"))
    out = b.transform(rows.fillna(float("nan"), subset=["_x"]))
    label = F.concat(F.lit("bin_"), (F.col("_bin") + 1).cast("int").cast("string"))
    valid = F.col(column).isNotNull() & (F.col("_bin") < len(splits) + 1)
    return out.select(column, F.when(valid, label).alias("bucket"))


def quantile_bucketize(features: DataFrame, column: str = "trip_distance",
                       buckets: int = 4, relative_error: float = 0.001) -> DataFrame:
    """Buckets 1..n of roughly equal size, boundaries from the whole table.

    A boundary opens the higher bucket. Where one value spans several
    boundaries, the buckets between them stay empty and the others keep
    their numbers. NULL has no bucket.
    """
    x = F.col(column).cast("double")
    bounds = features.select(x.alias("_x")).approxQuantile(
        "_x", [i / buckets for i in range(1, buckets)], relative_error)
    bucket = sum((F.when(x >= b, 1).otherwise(0) for b in bounds), F.lit(1))
    return features.select(column, F.when(x.isNotNull(), bucket).cast("int").alias("bucket"))


EVAL_PER_MILLE = 200


def train_test_split(features: DataFrame, eval_per_mille: int = EVAL_PER_MILLE) -> DataFrame:
    """Add ``split``: 'eval' for about ``eval_per_mille``/1000 of rows, else 'train'.

    The choice hashes the row's own values, so identical rows share a split
    and reruns or other partitionings assign the same.
    """
    h = F.pmod(F.xxhash64(*[F.col(c) for c in features.columns]), F.lit(1000))
    return features.withColumn("split", F.when(h < eval_per_mille, "eval").otherwise("train"))
