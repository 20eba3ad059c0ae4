"""Partitioned, clustered tables: contents, pruning, order and upkeep."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import assert_same
from farebox.operators import partitions
from farebox.plans import layout as L
from farebox.plans import layout_sql as sql


def _vendor_order_ok(table_dir, part_col):
    for part in glob.glob(os.path.join(table_dir, f"{part_col}=*")):
        files = sorted(glob.glob(os.path.join(part, "*.parquet")))
        vendors = [v for f in files for v in pq.read_table(f, columns=["vendor_id"])
                   .column(0).to_pylist()]
        key = [(v is None, v if v is not None else 0) for v in vendors]
        assert key == sorted(key), part


def test_clustered_table_contents_pruning_and_order(spark, small, tmp_path):
    table = L.partitioned_clustered_table(spark, small, base=str(tmp_path))
    assert_same(table, small, sql.PARTITIONED_CLUSTERED_TABLE_SQL)
    day = table.filter(F.col("dropoff_date") == F.lit("2019-06-03").cast("date"))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan
    _vendor_order_ok(str(tmp_path / "yellow_tripdata_partitioned_clustered"), "dropoff_date")
    before = table.count()
    again = L.partitioned_clustered_table(spark, small, base=str(tmp_path))
    assert again.count() == before


def test_partition_row_counts(spark, small):
    out = L.partition_row_counts(spark, small)
    assert_same(out, small, sql.PARTITION_ROW_COUNTS_SQL)
    rows = out.collect()
    assert rows == sorted(rows, key=lambda r: (-r.rows, r.dropoff_date))


def test_expire_old_partitions(spark, small, tmp_path):
    out = L.expire_old_partitions(spark, small, base=str(tmp_path))
    assert_same(out, small, sql.EXPIRE_OLD_PARTITIONS_SQL)
    left = partitions.read_values(spark, str(tmp_path / "yellow_tripdata_by_pickup_day"))
    assert left and all(d is None or d >= "2020-01-01" for d in left)


def test_recluster_touches_only_appended_partitions(spark, small, tmp_path):
    out = L.recluster_partitions(spark, small, base=str(tmp_path))
    assert_same(out, small, sql.RECLUSTER_PARTITIONS_SQL)
    folders = {os.path.dirname(r[0]) for r in out.select(F.input_file_name()).distinct().collect()}
    assert len(folders) == len(partitions.read_values(spark, str(tmp_path / "yellow_tripdata_partitioned_clustered")))
    for version in {os.path.dirname(f) for f in folders}:
        _vendor_order_ok(version.removeprefix("file://"), "dropoff_date")


def test_partition_scheme_layout(spark, small, tmp_path):
    out = L.partition_scheme_layout(spark, small, base=str(tmp_path))
    assert_same(out, small, sql.PARTITION_SCHEME_LAYOUT_SQL)
