"""Physical plans: pushdown, pruning, broadcasts, map-side reduction, no Python."""

import re

from farebox.operators import merge
from farebox.operators import warehouse as wh
from farebox.plans import adhoc, loads, warehouse

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas")


def executed(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan(spark, small):
    plan = executed(wh.monthly_zone_revenue(warehouse.fact_trips_plan(spark, small)))
    assert plan.count("BroadcastHashJoin") == 2
    assert "WindowGroupLimit" in plan
    assert "SortMergeJoin" not in plan
    assert not PYTHON_NODES.search(plan)


def test_date_range_reaches_the_scan(spark, small):
    plan = executed(adhoc.vendor_trips_in_range(spark, small))
    pushed = re.findall(r"PushedFilters: \[[^\]]*\]", plan)
    assert any("tpep_pickup_datetime" in p and "GreaterThanOrEqual" in p for p in pushed)
    assert re.search(r"ReadSchema: struct<VendorID:string,tpep_pickup_datetime:timestamp_ntz>", plan)


def test_monthly_files_pushed_as_prefix(spark, small):
    plan = executed(adhoc.monthly_files(spark, small))
    assert "StringStartsWith(source_file,yellow_tripdata_2019-03.)" in plan


def test_merge_reads_only_touched_buckets(spark, small, tmp_path):
    loads.month_backfill(spark, small, target=str(tmp_path / "t"))
    batch = merge.stamp(loads.monthly_file_select(loads.read_trips(spark, small, "green"),
                                                  "green", ["2019-05"]), loads.SERVICES["green"])
    plan = executed(merge.new_rows(batch, spark.read.parquet(str(tmp_path / "t"))))
    assert re.search(r"PartitionFilters: \[[^\]]*pickup_bucket", plan)


def test_no_python_in_registered_sql_jobs(spark, small):
    for job in (adhoc.orphan_location_trips, adhoc.file_duplicate_report,
                warehouse.borough_flow_matrix):
        assert not PYTHON_NODES.search(executed(job(spark, small)))


def test_day_partitioned_range_prunes_folders(spark, small, tmp_path):
    from pyspark.sql import functions as F
    from farebox.operators import layout
    from farebox.operators.trips import vendor_trips_in_day_partitions
    from farebox.plans.loads import export_to_lake
    lake = export_to_lake(loads.read_trips(spark, small, "yellow"), "yellow", str(tmp_path / "lake"))
    table = layout.write_partitioned(
        lake.withColumn("pickup_date", F.to_date("tpep_pickup_datetime")),
        str(tmp_path / "by_day"), "pickup_date")
    out = vendor_trips_in_day_partitions(table, "tpep_pickup_datetime", "pickup_date", 1,
                                         "2019-06-01", "2020-08-31")
    plan = executed(out)
    assert re.search(r"PartitionFilters: \[[^\]]*pickup_date", plan)
    assert out.first().trips == adhoc.vendor_trips_in_range(spark, small).first().trips
