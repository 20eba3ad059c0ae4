"""Staging, dimension, fact and mart agree with the reference SQL."""

import pytest

from compare import assert_same
from farebox.plans import warehouse as w
from farebox.plans import warehouse_sql as sql


@pytest.mark.parametrize("job, query", [
    (w.stg_green_trips, sql.STAGED_GREEN_SQL),
    (w.stg_yellow_trips, sql.STAGED_YELLOW_SQL),
    (w.dim_zones, sql.DIM_ZONES_SQL),
    (w.fact_trips, sql.FACT_TRIPS_SQL),
    (w.monthly_zone_revenue, sql.MONTHLY_ZONE_REVENUE_SQL),
    (w.borough_flow_matrix, sql.BOROUGH_FLOW_MATRIX_SQL),
])
def test_models_match_sql(spark, small, job, query):
    assert assert_same(job(spark, small), small, query) > 0


@pytest.mark.parametrize("job, query", [
    (w.stg_yellow_trips, sql.STAGED_YELLOW_SQL),
    (w.monthly_zone_revenue, sql.MONTHLY_ZONE_REVENUE_SQL),
])
def test_models_match_sql_on_odd_rows(spark, odd, job, query):
    assert assert_same(job(spark, odd), odd, query) > 0


def test_mart_counts_equal_fact(spark, small):
    from pyspark.sql import functions as F
    fact = w.fact_trips(spark, small)
    mart = w.monthly_zone_revenue(spark, small)
    a = fact.agg(F.count("trip_id"), F.sum("fare_amount")).first()
    b = mart.agg(F.sum("total_monthly_trips"), F.sum("revenue_monthly_fare")).first()
    assert tuple(a) == tuple(b)


def test_incremental_fact_refresh(spark, small, tmp_path):
    path = str(tmp_path / "fact")
    out = w.incremental_fact_refresh(spark, small, path)
    assert_same(out, small, sql.INCREMENTAL_FACT_REFRESH_SQL)
    n = out.count()
    from pyspark.sql import functions as F
    fact = w.fact_trips_plan(spark, small).withColumn(
        "pickup_month", F.date_format("pickup_datetime", "yyyy-MM"))
    third = w.materialize_incremental(fact, path, "trip_id", bucket="pickup_month")
    assert third.count() == n
    rebuilt = w.materialize_incremental(fact, path, "trip_id", True, bucket="pickup_month")
    assert rebuilt.count() == fact.count()


def test_rows_of_a_new_month_are_inserted_without_a_shuffle(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = [("a", "2019-01"), ("b", "2019-01"), ("c", "2019-02"), ("d", "2019-02"), ("d", "2019-02"), (None, None)]
    old = spark.createDataFrame(rows[:1], "id string, month string")
    w.materialize_incremental(old, path, "id", bucket="month")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "id string, month string")
        out = w.materialize_incremental(new, path, "id", bucket="month")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(rows, key=str)
    # Each part of the input wrote its own file.
    assert len(list((tmp_path / "table" / "month=2019-02").glob("*.parquet"))) == 3


def test_zone_revenue_rank_matches_sql(spark, small):
    assert_same(w.zone_revenue_rank(spark, small), small, sql.ZONE_REVENUE_RANK_SQL)
