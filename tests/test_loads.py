"""Lake exports, merges, backfills and file round trips."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from farebox.plans import loads as L
from farebox.plans import loads_sql as sql


@pytest.mark.parametrize("job, query", [
    (L.lake_export_yellow, sql.LAKE_EXPORT_YELLOW_SQL),
    (L.lake_export_green, sql.LAKE_EXPORT_GREEN_SQL),
    (L.lake_export_fhv, sql.LAKE_EXPORT_FHV_SQL),
])
def test_lake_export_matches_sql(spark, small, job, query):
    assert_same(job(spark, small), small, query)


def test_lake_export_writes_one_output_per_file(spark, small, tmp_path):
    L.lake_export(spark, small, "green", str(tmp_path))
    outputs = sorted(p.name for p in (tmp_path / "data" / "green").iterdir())
    files = [r[0] for r in spark.read.parquet(f"{small}/green_trips.parquet")
             .select("source_file").distinct().collect()]
    assert outputs == sorted(f.replace(".csv.gz", ".parquet") for f in files)


def _fingerprints_consistent(df, fields):
    per_id = df.groupBy("unique_row_id").agg(
        F.count_distinct(F.to_json(F.struct(*fields))).alias("n"))
    per_fp = df.groupBy(F.to_json(F.struct(*fields))).agg(
        F.count_distinct("unique_row_id").alias("n"))
    assert per_id.filter("n > 1").count() == 0
    assert per_fp.filter("n > 1").count() == 0


def test_backfill_matches_sql_and_reruns_add_nothing(spark, small, tmp_path):
    target = str(tmp_path / "green")
    first = L.month_backfill(spark, small, target=target)
    assert_same(first.drop("unique_row_id"), small, sql.MONTH_BACKFILL_SQL)
    assert len(first.first().unique_row_id) == 32
    _fingerprints_consistent(first, list(L.SERVICES["green"].fingerprint))
    again = L.month_backfill(spark, small, target=target)
    assert again.count() == first.count()


def test_backfill_equals_month_by_month(spark, small, tmp_path):
    months = ["2019-01", "2019-02", "2019-03"]
    target, staging = str(tmp_path / "t"), str(tmp_path / "s")
    for m in months:
        y, mo = map(int, m.split("-"))
        L.load_month(spark, small, "green", y, mo, target, staging)
    assert L.load_month(spark, small, "green", 2019, 3, target, staging).count() == 0
    by_month = spark.read.parquet(target).drop("load_id", "pickup_bucket")
    raw = L.read_trips(spark, small, "green").filter(
        F.col("source_file").rlike("2019-0[123]"))
    one_job = L.backfill(spark, raw, "green", str(tmp_path / "b"))
    assert by_month.exceptAll(one_job).count() == 0
    assert one_job.exceptAll(by_month).count() == 0


def test_monthly_merge_load_matches_sql(spark, small):
    out = L.monthly_merge_load(spark, small)
    assert_same(out.drop("unique_row_id"), small, sql.MONTHLY_MERGE_LOAD_SQL)


def test_warehouse_merge_load_matches_sql(spark, small):
    out = L.warehouse_merge_load(spark, small)
    assert_same(out.drop("unique_row_id"), small, sql.WAREHOUSE_MERGE_LOAD_SQL)
    assert dict(out.dtypes)["unique_row_id"] == "binary"


def test_round_trip_keeps_every_row(spark, small):
    rows = L.trip_file_round_trip(spark, small).collect()
    assert {r.format for r in rows} == {"parquet", "csv", "json"}
    for r in rows:
        assert r.rows_written == r.rows_read == r.rows_matched > 0


def test_file_row_reconciliation_matches_sql(spark, small):
    from farebox.plans.quality import file_row_reconciliation
    assert_same(file_row_reconciliation(spark, small), small, sql.FILE_ROW_RECONCILIATION_SQL)


def test_only_strays_can_repeat_an_earlier_file(spark):
    from farebox.operators import merge

    rows = [("own", "2019-02", "2019-02"), ("own", "2019-02", "2019-02"), ("late", "2019-02", "2019-02"),
            ("late", "2019-02", "2019-03"), ("early", "2019-02", "2019-01"), ("early", "2019-02", "2019-02"),
            ("both", "2019-02", "2019-04"), ("both", "2019-02", "2019-03"), ("both", "2019-02", "2019-03"),
            ("lone", "2008-12", "2019-01")]
    stamped = spark.createDataFrame(rows, f"unique_row_id string, {merge.BUCKET} string, {merge.FILE_MONTH} string")
    first = {}
    for name, _, month in rows:
        first[name] = min(first.get(name, month), month)
    assert sorted(map(tuple, merge.first_file_rows(stamped).collect())) == sorted(r for r in rows if r[2] == first[r[0]])


@pytest.mark.parametrize("grain", ["month", "day"])
def test_trips_without_a_pickup_are_loaded_once(spark, small, tmp_path, grain):
    trips = L.read_trips(spark, small, "green").withColumn(
        "lpep_pickup_datetime", F.when(F.col("PULocationID") != "74", F.col("lpep_pickup_datetime")))
    unknown = trips.filter("lpep_pickup_datetime IS NULL")
    assert unknown.count() > 0
    first = L.backfill(spark, trips, "green", str(tmp_path / "trips"), grain=grain)
    found = first.filter("lpep_pickup_datetime IS NULL").count()
    assert found >= unknown.select("lpep_dropoff_datetime", "DOLocationID").distinct().count()
    again = L.backfill(spark, trips, "green", str(tmp_path / "trips"), grain=grain)
    assert again.filter("lpep_pickup_datetime IS NULL").count() == found
