"""Jobs that stop half-way, run again, or get their input late or in other pieces."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators import layout, partitions, versions
from farebox.plans import api, loads, rides
from farebox.sources.tables import read_trips
from farebox.streaming import jobs


class Stop(Exception):
    pass


def ids(table):
    return sorted(r.id for r in table.collect())


class Stopping:
    """A session whose n-th change of the catalog never happens."""

    def __init__(self, spark, monkeypatch, changes):
        run, left = type(spark).sql, [changes]

        def sql(self, text, *args, **kwargs):
            if text.startswith("ALTER"):
                if not left[0]:
                    raise Stop
                left[0] -= 1
            return run(self, text, *args, **kwargs)

        monkeypatch.setattr(type(spark), "sql", sql)


@pytest.mark.parametrize("changes", range(4))
def test_a_stopped_replacement_leaves_whole_partitions(spark, tmp_path, monkeypatch, changes):
    path = str(tmp_path / "t")
    old = spark.range(40).selectExpr("id", "id % 4 AS part")
    partitions.replace_partitions(old, path, "part")
    new = old.filter("part < 2").withColumn("id", F.col("id") + 100)
    Stopping(spark, monkeypatch, changes)
    try:
        partitions.replace_partitions(new, path, "part", only=["0", "1", "2"])
    except Stop:
        assert changes < 3
    monkeypatch.undo()
    by_part = {p: ids(partitions.read(spark, path).filter(F.col("part") == p)) for p in range(4)}
    for p, found in by_part.items():
        before = [i for i in range(40) if i % 4 == p]
        assert found in ([before] if p == 3 else [before, [i + 100 for i in before] if p < 2 else []])
    # Later replacements win whatever the stopped one left, and dropped partitions stay away.
    partitions.replace_partitions(old.filter("part < 2").withColumn("id", F.col("id") + 200), path, "part")
    assert partitions.drop_partitions_before(spark, path, "part", "1") == ["0"]
    after = partitions.append_rows(old.filter("id IN (0, 1)"), path, "part")
    assert ids(after.filter("part < 2")) == [0, 1, *[i + 200 for i in range(40) if i % 4 == 1]]


def test_readers_see_every_row_while_partitions_are_sorted_anew(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    rows = spark.range(60).selectExpr("id", "nullif(id % 3, 2) AS part", "id % 7 AS vendor")
    partitions.replace_partitions(rows.filter("id < 50"), path, "part", cluster_by=["vendor"])
    partitions.append_rows(rows.filter("id >= 50"), path, "part")
    seen, run = [], type(spark).sql

    def sql(self, text, *args, **kwargs):
        out = run(self, text, *args, **kwargs)
        if text.startswith("ALTER"):
            seen.append(ids(partitions.read(spark, path)))
        return out

    monkeypatch.setattr(type(spark), "sql", sql)
    files = {r[0] for r in partitions.read(spark, path).filter("part = 1").select(F.input_file_name()).collect()}
    out = partitions.recluster_partitions(spark, path, "part", ["vendor"], ["0", None])
    assert len(seen) == 2 and all(s == list(range(60)) for s in seen)
    assert {r[0] for r in out.filter("part = 1").select(F.input_file_name()).collect()} == files


def test_files_without_a_catalog_are_an_error(spark, tmp_path):
    path = str(tmp_path / "t")
    partitions.replace_partitions(spark.range(4).selectExpr("id", "id AS part"), path, "part")
    spark.sql(f"DROP TABLE {partitions.table_name(path)}")
    with pytest.raises(RuntimeError):
        partitions.replace_partitions(spark.range(4).selectExpr("id", "id AS part"), path, "part")


def test_write_tasks_follow_the_input(spark, tmp_path):
    found = []
    for n in (1000, 100_000):
        spark.range(n).selectExpr("id", "uuid() AS text", "id % 3 AS day").write.parquet(str(tmp_path / str(n)))
        rows = spark.read.parquet(str(tmp_path / str(n))).withColumn("more", F.length("text"))
        found.append(layout.write_tasks(rows, task_bytes=100_000))
    assert found[0] == int(spark.conf.get("spark.sql.shuffle.partitions")) and found[1] > 20


def test_a_new_checkpoint_loses_and_repeats_nothing(spark, small, tmp_path, monkeypatch):
    trips = read_trips(spark, small, "green")
    landing, target = str(tmp_path / "landing"), str(tmp_path / "trips")

    def arrive(month):
        trips.filter(F.contains("source_file", F.lit(month))).coalesce(1).write.mode("append").parquet(landing)

    def ingest(checkpoint):
        return jobs.merge_ingest(spark, landing, target, str(tmp_path / checkpoint), "green")

    arrive("2019-01")
    first = ingest("one")
    assert ingest("two").count() == first.count()
    arrive("2019-02")
    # The load is stopped after its rows were written, before its files were noted.
    load = jobs.backfill

    def stopped(*args, **kwargs):
        load(*args, **kwargs)
        raise Stop

    monkeypatch.setattr(jobs, "backfill", stopped)
    with pytest.raises(Exception):
        ingest("three")
    monkeypatch.undo()
    found = ingest("four")
    months = trips.filter(F.col("source_file").rlike("2019-0[12]"))
    expected = loads.backfill(spark, months, "green", str(tmp_path / "expected"))
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0
    assert jobs.loaded_files(spark, target).select("file").distinct().count() == 2


def test_a_hot_day_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(6000).selectExpr("id", "IF(id % 3 = 0, 0, id % 50) AS day", "1 AS vendor")
    parts = layout.clustered(rows, "day", ["vendor"]).filter("day = 0").select(F.spark_partition_id()).distinct()
    assert parts.count() > 1


def test_a_load_repeated_after_a_stop_adds_nothing(spark, tmp_path, monkeypatch):
    # Made-up rides.
    rows = spark.createDataFrame([("a", dt.datetime(2020, 1, 1)), ("b", dt.datetime(2020, 1, 2))],
                                 "name string, trip_dropoff_date_time timestamp")
    dest = str(tmp_path)

    def stop(*_):
        raise Stop

    monkeypatch.setattr(api, "save_state", stop)
    with pytest.raises(Stop):
        api.incremental_run(rows, dest)
    monkeypatch.undo()
    assert api.incremental_run(rows, dest) == 2
    assert api.loaded_rides(spark, dest).count() == 2
    wider = rows.withColumn("tip", F.when(F.col("name") == "c", 1.0)).unionByName(
        spark.createDataFrame([("c", dt.datetime(2020, 1, 2), 1.0)], "name string, trip_dropoff_date_time timestamp, tip double"))
    assert api.incremental_run(wider, dest) == 1
    assert sorted(r.name for r in api.loaded_rides(spark, dest).collect()) == ["a", "b", "c"]


def test_cursor_load_joins_on_keys_only(spark):
    rows = spark.range(10).selectExpr("id AS t", "'x' AS name")
    state = api.inc.CursorState(3, api.inc.cursor_append(rows, "t", api.inc.CursorState(9, None)).select(api.inc.HASH))
    plan = api.inc.cursor_append(rows, "t", state)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_history_does_not_depend_on_batches(spark, tmp_path):
    # Made-up deliveries of one ride: A, B, then A again.
    rows = spark.createDataFrame([("k", v, dt.datetime(2009, 6, d)) for v, d in (("A", 1), ("B", 2), ("A", 3))],
                                 "record_hash string, vendor_name string, extracted_at timestamp_ntz")
    whole = sorted(rides.history_rides(rows, str(tmp_path / "one")).collect())
    rides.history_rides(rows.filter("vendor_name = 'A'"), str(tmp_path / "two"))
    assert [r.vendor_name for r in sorted(whole, key=lambda r: r.valid_from)] == ["A", "B", "A"]
    rides.history_rides(rows.filter("vendor_name = 'B'"), str(tmp_path / "two"))
    stored = partitions.read(spark, str(tmp_path / "two" / "history")).select("record_hash", "vendor_name", "valid_from", "valid_to", "is_current")
    assert sorted(stored.collect(), key=str) == sorted(whole, key=str)


def deliveries(spark, first, last, day):
    """Made-up ride records, one per number."""
    return spark.range(first, last).select(
        F.concat(F.lit("ride"), "id").alias("record_hash"), F.lit(f"seen on {day}").alias("vendor_name"),
        F.lit(dt.datetime(2009, 6, day)).cast("timestamp_ntz").alias("extracted_at"))


def test_keyed_tables_get_more_buckets_as_they_grow(spark, tmp_path):
    path = str(tmp_path / "rides")
    shares = []
    for size in (150, 1600):
        rides.upsert_rides(deliveries(spark, 0, size, 1), path, bucket_rows=10)
        before = set(partitions.read(spark, path).inputFiles())
        after = rides.upsert_rides(deliveries(spark, 3, 5, 2), path, bucket_rows=10)
        assert after.count() == size
        assert sorted(r.record_hash for r in after.filter("vendor_name = 'seen on 2'").collect()) == ["ride3", "ride4"]
        shares.append(len(before - set(after.inputFiles())) / len(before))
    assert versions.bucket_count(spark, path) >= 160
    assert shares[1] < 0.02 < shares[0] < 0.2
    # Only the buckets of the batch are read to merge it.
    touched = partitions.read(spark, path).filter(versions.buckets_of(deliveries(spark, 3, 5, 2), "record_hash", 256))
    assert "PartitionFilters: [isnotnull(_bucket" in touched._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("changes", range(3))
def test_a_stopped_change_of_buckets_loses_nothing(spark, tmp_path, monkeypatch, changes):
    path = str(tmp_path / "rides")
    rides.history_rides(deliveries(spark, 0, 100, 1), path, bucket_rows=10)
    Stopping(spark, monkeypatch, changes)
    with pytest.raises(Stop):
        rides.history_rides(deliveries(spark, 50, 400, 2), path, bucket_rows=10)
    monkeypatch.undo()
    assert partitions.read(spark, f"{path}/history").count() == 100
    # Another batch comes first, then the stopped one again.
    rides.history_rides(deliveries(spark, 0, 300, 3), path, bucket_rows=10)
    got = rides.history_rides(deliveries(spark, 50, 400, 2), path, bucket_rows=10)
    assert got.count() == 100 + 350 + 300 and got.filter("is_current").count() == 400
    assert versions.bucket_count(spark, f"{path}/history") == versions.bucket_count(spark, f"{path}/deliveries")


def test_row_ids_do_not_depend_on_splits(spark, tmp_path):
    path = str(tmp_path / "r")
    spark.range(5000).selectExpr("id", "uuid() AS text").repartition(3).write.option("parquet.block.size", 4096).parquet(path)
    found = []
    for size in ("8k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append({r.id: r.row_id for r in rides.with_row_ids(spark.read.parquet(path)).collect()})
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and len(set(found[0].values())) == 5000


def test_landed_pages_end_at_the_first_empty_one(spark, tmp_path):
    # Made-up ride pages; page 3 is missing.
    for page in (1, 2, 4):
        folder = tmp_path / "pages" / f"page={page}"
        folder.mkdir(parents=True)
        (folder / "a.json").write_text(f'[{{"Fare_Amt": {page}.5}}, {{"Fare_Amt": {page}.0}}]')
    out = api.api_full_load_from_files(spark, (tmp_path / "pages").as_uri(), str(tmp_path / "dest"))
    assert sorted(r.fare_amt for r in out.collect()) == [1.0, 1.5, 2.0, 2.5]
