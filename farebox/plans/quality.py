"""Data tests on the staging and fact models, and the gated warehouse build."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators import quality as q
from farebox.operators import warehouse as wh
from farebox.operators.layout import write_partitioned
from farebox.plans.loads import month_backfill
from farebox.plans.warehouse import fact_trips_plan, stg_green_trips, stg_yellow_trips
from farebox.session import fresh_dir
from farebox.sources.tables import read_trips, read_zones
from farebox.tables import write_parquet

ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]


def _staged_both(spark: SparkSession, root: str) -> DataFrame:
    return (stg_green_trips(spark, root).withColumn("service_type", F.lit("green"))
            .unionByName(stg_yellow_trips(spark, root).withColumn("service_type", F.lit("yellow"))))


def duplicate_trip_ids(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness test on the fact: trip ids occurring more than once."""
    return q.check_unique(fact_trips_plan(spark, root), "trip_id")


def invalid_payment_types(spark: SparkSession, root: str) -> DataFrame:
    """Accepted-values test on staged payment types, per service."""
    staged = _staged_both(spark, root)
    return (staged.filter(F.col("payment_type").isNotNull()
                          & ~F.col("payment_type").isin(ACCEPTED_PAYMENT_TYPES))
            .groupBy("service_type", "payment_type").agg(F.count(F.lit(1)).alias("rows")))


def orphan_zone_references(spark: SparkSession, root: str) -> DataFrame:
    """Relationship test: staged location ids missing from the zone lookup."""
    staged = _staged_both(spark, root)
    zones = read_zones(spark, root)
    ends = [("pickup", "pu_location_id"), ("dropoff", "do_location_id")]
    parts = [q.check_relationship(staged, col, zones, "locationid")
             .groupBy("service_type", F.lit(end).alias("end"),
                      F.col(col).alias("location_id"))
             .agg(F.count(F.lit(1)).alias("rows"))
             for end, col in ends]
    return reduce(DataFrame.unionByName, parts)


def file_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows per green source file against rows the backfilled table holds from it."""
    loaded = month_backfill(spark, root)
    return q.reconcile_row_counts(read_trips(spark, root, "green"), loaded)


@dataclass(frozen=True)
class DataTest:
    model: str
    test: str
    column: str
    severity: str


def model_tests(model: str, id_cols: tuple[str, str]) -> list[DataTest]:
    """The five tests every trip model carries."""
    return [
        DataTest(model, "unique", "trip_id", "warn"),
        DataTest(model, "not_null", "trip_id", "warn"),
        DataTest(model, "relationships", id_cols[0], "error"),
        DataTest(model, "relationships", id_cols[1], "error"),
        DataTest(model, "accepted_values", "payment_type", "warn"),
    ]


def failures(df: DataFrame, t: DataTest, seed: DataFrame) -> int:
    """Number of failing records of one test."""
    if t.test == "unique":
        return q.check_unique(df, t.column).count()
    if t.test == "not_null":
        return q.check_not_null(df, t.column).count()
    if t.test == "relationships":
        return q.check_relationship(df, t.column, seed, "locationid").count()
    if t.test == "accepted_values":
        return q.check_accepted_values(df, t.column, ACCEPTED_PAYMENT_TYPES).count()
    raise ValueError(t.test)


def target_schema(environment: str) -> str:
    """Production builds write to ``prod``; any other environment to ``dev_<env>``."""
    return "prod" if environment == "prod" else f"dev_{environment}"


RESULT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("test", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("severity", T.StringType()),
    T.StructField("failures", T.LongType()), T.StructField("status", T.StringType()),
])


def warehouse_build(spark: SparkSession, root: str, environment: str = "dev",
                    base: str | None = None) -> DataFrame:
    """Build seed, staging, dimension, fact and mart with tests in between.

    Tables go to ``<base>/<schema>/<model>``. After each model its tests
    run; an error-level failure on staging stops the fact, its tests and
    the mart, whose tests are reported as skipped. Returns one row per
    test with its failure count and status.
    """
    base = base or fresh_dir(spark, "warehouse")
    schema_dir = f"{base}/{target_schema(environment)}"
    seed = write_parquet(read_zones(spark, root), f"{schema_dir}/taxi_zone_lookup")
    results: list[tuple] = []

    def run(df: DataFrame | None, tests: list[DataTest]) -> bool:
        errored = False
        for t in tests:
            if df is None:
                results.append((t.model, t.test, t.column, t.severity, None, "skipped"))
                continue
            n = failures(df, t, seed)
            status = "pass" if n == 0 else t.severity
            errored |= status == "error"
            results.append((t.model, t.test, t.column, t.severity, n, status))
        return errored

    green = write_parquet(stg_green_trips(spark, root), f"{schema_dir}/stg_green_trip_data")
    yellow = write_parquet(stg_yellow_trips(spark, root), f"{schema_dir}/stg_yellow_trip_data")
    staging_error = run(green, model_tests("stg_green_trip_data",
                                           ("pu_location_id", "do_location_id")))
    staging_error |= run(yellow, model_tests("stg_yellow_trip_data",
                                             ("pu_location_id", "do_location_id")))
    fact = None
    if not staging_error:
        dim = write_parquet(wh.dim_zones(seed), f"{schema_dir}/dim_zones")
        fact = write_partitioned(wh.fact_trips(green, yellow, dim), f"{schema_dir}/fact_trips",
                                 "service_type", ["pickup_datetime"]).select(*wh.FACT_COLUMNS)
    fact_error = run(fact, model_tests("fact_trips",
                                       ("pickup_location_id", "dropoff_location_id")))
    if fact is not None and not fact_error:
        write_parquet(wh.monthly_zone_revenue(fact), f"{schema_dir}/dm_monthly_zone_revenue")
    return spark.createDataFrame(results, RESULT_SCHEMA)
