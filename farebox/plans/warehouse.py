"""Warehouse jobs over an input folder: staging, dimension, fact and marts.

Each job takes the session and the folder holding the raw tables and
returns a DataFrame. Jobs whose output is a persisted table write it below
the session's work folder and return the table read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import warehouse as wh
from farebox.schemas import GREEN, YELLOW
from farebox.session import fresh_dir
from farebox.sources.tables import read_trips, read_zones
from farebox.operators.layout import write_partitioned
from farebox.tables import FileSystem, write_parquet


def stg_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged green trips (deduplicated, typed, labelled)."""
    return wh.staged_trips(read_trips(spark, root, "green"), GREEN)


def stg_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow trips; trip type 1 and e-hail fee 0 are supplied."""
    return wh.staged_trips(read_trips(spark, root, "yellow"), YELLOW)


def dim_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zone dimension from the lookup table."""
    return wh.dim_zones(read_zones(spark, root))


def fact_trips_plan(spark: SparkSession, root: str) -> DataFrame:
    """The fact table as a lazy plan (not written)."""
    return wh.fact_trips(stg_green_trips(spark, root), stg_yellow_trips(spark, root),
                         dim_zones(spark, root))


def fact_trips(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Build the trip fact table, write it, and return it read back.

    The table is partitioned by service and range-clustered by pickup time,
    so the dashboard's service control prunes folders and a date range
    skips row groups by their min/max statistics.
    """
    path = path or fresh_dir(spark, "fact_trips")
    table = write_partitioned(fact_trips_plan(spark, root), path, "service_type",
                              ["pickup_datetime"])
    return table.select(*wh.FACT_COLUMNS)


def monthly_zone_revenue(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Build the monthly revenue mart from the fact plan, write it, read it back."""
    path = path or fresh_dir(spark, "monthly_zone_revenue")
    mart = wh.monthly_zone_revenue(fact_trips_plan(spark, root))
    return write_parquet(mart, path)


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips and revenue between pickup and drop-off boroughs per service."""
    return wh.borough_flow_matrix(fact_trips_plan(spark, root))


def distinct_values(df: DataFrame, column: str) -> list:
    """The values of a column that takes few, such as a calendar month."""
    return [r[0] for r in df.select(column).distinct().collect()]


def materialize_incremental(df: DataFrame, path: str, key: str, full_refresh: bool = False,
                            bucket: str | None = None, touched: list | None = None) -> DataFrame:
    """Incremental model: insert only rows whose ``key`` the table lacks.

    Existing rows are never rewritten; all new rows sharing a new key are
    inserted. ``full_refresh`` (or a missing table) rebuilds it from ``df``.
    With ``bucket`` (a column of ``df`` that equal keys always share) the
    table is partitioned by it and only the buckets ``df`` touches are read
    for the key comparison; rows of buckets that the table lacks are new
    without one. ``touched`` may pass those buckets, or more, where they are
    cheaper to find than from ``df``.
    """
    spark = df.sparkSession
    parts = [bucket] if bucket else None
    if full_refresh or not FileSystem(spark, path).exists(path):
        writer = df.write.mode("overwrite")
        (writer.partitionBy(*parts) if parts else writer).parquet(path)
        return spark.read.parquet(path)
    stored = spark.read.parquet(path)
    if bucket:
        if touched is None:
            touched = distinct_values(df, bucket)
        both = [b for b in distinct_values(stored, bucket) if b is not None and b in touched]
        shared = F.coalesce(F.col(bucket).isin(both), F.lit(False))
        present = stored.filter(shared).select(key, bucket).distinct()
        new = df.filter(~shared).unionByName(df.filter(shared).join(present, [key, bucket], "left_anti"))
    else:
        new = df.join(stored.select(key).distinct(), key, "left_anti")
    writer = new.select(*df.columns).write.mode("append")
    (writer.partitionBy(*parts) if parts else writer).parquet(path)
    return spark.read.parquet(path)


def incremental_fact_refresh(spark: SparkSession, root: str, path: str | None = None,
                             full_refresh: bool = False) -> DataFrame:
    """A first fact build over pickups before 2020, then an incremental run
    that inserts the trips whose id the table does not hold yet.

    The table is partitioned by pickup month: a trip id fixes its pickup
    time, so ids are compared only within the months the run touches.
    """
    path = path or f"{fresh_dir(spark, 'incremental_fact')}/fact_trips"
    month = lambda pickup: F.date_format(pickup, "yyyy-MM").alias("pickup_month")
    fact = fact_trips_plan(spark, root).withColumn("pickup_month", month("pickup_datetime"))
    # The raw trips name every month of the fact without its shuffle.
    months = read_trips(spark, root, "green").select(month(GREEN.pickup)).union(
        read_trips(spark, root, "yellow").select(month(YELLOW.pickup)))
    first = fact.filter(F.col("pickup_datetime") < F.lit("2020-01-01").cast("timestamp_ntz"))
    materialize_incremental(first, path, "trip_id", full_refresh=True, bucket="pickup_month")
    out = materialize_incremental(fact, path, "trip_id", full_refresh, bucket="pickup_month",
                                  touched=distinct_values(months, "pickup_month"))
    return out.select(*wh.FACT_COLUMNS)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None,
                key: str | None = None) -> DataFrame:
    """Materialise a model: ``view`` (temporary view), ``table`` (written
    Parquet, read back and registered as a view), ``incremental`` (the same,
    but a run only adds rows whose ``key`` the table lacks) or ``ephemeral``
    (the plan itself, inlined wherever it is used)."""
    if kind == "ephemeral":
        return df
    if kind == "table":
        df = write_parquet(df, path or fresh_dir(df.sparkSession, name))
    elif kind == "incremental":
        df = materialize_incremental(df, path, key)
    elif kind != "view":
        raise ValueError(kind)
    df.createOrReplaceTempView(name)
    return df


MATERIALIZATIONS = ("view", "table", "incremental", "ephemeral")


def model_materializations(spark: SparkSession, root: str, late: str = "2020-12") -> DataFrame:
    """The green staging model in every materialisation, and when each shows a month that arrives late."""
    base = fresh_dir(spark, "materializations")
    name, source = f"stg_green_{uuid.uuid4().hex[:8]}", f"{base}/green_trips"
    trips = read_trips(spark, root, "green")
    is_late = F.contains(F.col("source_file"), F.lit(late))
    # An ephemeral model exists only inside others, here a table that selects all of it.
    readers = {kind: f"{name}_{'selected' if kind == 'ephemeral' else kind}" for kind in MATERIALIZATIONS}

    def build() -> None:
        for kind in MATERIALIZATIONS:
            model = wh.staged_trips(spark.read.schema(trips.schema).parquet(source), GREEN)
            model = materialize(model, f"{name}_{kind}", kind, f"{base}/{kind}", "trip_id")
            if kind == "ephemeral":
                materialize(model, readers[kind], "table", f"{base}/selected")

    def count() -> list[int]:
        for view in readers.values():
            spark.catalog.refreshTable(view)
        return [spark.table(view).count() for view in readers.values()]

    trips.filter(~is_late).write.parquet(source)
    build()
    first = count()
    trips.filter(is_late).write.mode("append").parquet(source)
    arrived = count()
    build()
    known = [spark.catalog.tableExists(f"{name}_{kind}") for kind in MATERIALIZATIONS]
    rows = list(zip(MATERIALIZATIONS, known, first, arrived, count()))
    for view in readers.values():
        spark.catalog.dropTempView(view)
    return spark.createDataFrame(rows, "materialization string, in_catalog boolean, rows_first_run bigint, "
                                       "rows_after_arrival bigint, rows_second_run bigint")


def zone_revenue_rank(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Top pickup zones by monthly total revenue per service, ties kept."""
    return wh.zone_revenue_rank(wh.monthly_zone_revenue(fact_trips_plan(spark, root)), top)
