"""Day-partitioned, clustered trip tables built from the lake, and their upkeep."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import layout, partitions
from farebox.plans.loads import export_to_lake
from farebox.session import fresh_dir
from farebox.sources.tables import read_trips

SCHEMES = ("hour", "month", "year", "pu_range")


def lake_tables(spark: SparkSession, lake: str, globs: list[str], view: str) -> DataFrame:
    """One table over several wildcard paths of the lake, registered as a view."""
    df = spark.read.parquet(*[f"{lake}/{g}" for g in globs])
    df.createOrReplaceTempView(view)
    return df


def build_clustered_table(source: DataFrame, path: str) -> DataFrame:
    """Trips partitioned by drop-off date and sorted by vendor inside; replaces ``path``."""
    rows = source.withColumn("dropoff_date", F.to_date("tpep_dropoff_datetime"))
    return layout.write_partitioned(rows, path, "dropoff_date", ["vendor_id"])


def partitioned_clustered_table(spark: SparkSession, root: str,
                                base: str | None = None) -> DataFrame:
    """Export yellow trips to the lake, declare one table over its monthly
    files by wildcard, and create the day-partitioned, vendor-clustered table."""
    base = base or fresh_dir(spark, "clustered")
    export_to_lake(read_trips(spark, root, "yellow"), "yellow", f"{base}/lake")
    source = lake_tables(spark, f"{base}/lake", ["data/yellow/yellow_tripdata_*.parquet"],
                         "yellow_tripdata_lake")
    return build_clustered_table(source, f"{base}/yellow_tripdata_partitioned_clustered")


def partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per drop-off-date partition of the clustered table, largest first."""
    table = partitioned_clustered_table(spark, root)
    return layout.partition_stats(table, "dropoff_date")


def partition_scheme_layout(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Cleaned yellow trips laid out under hour, month, year and id-range
    schemes (one partitioned copy each); rows per partition of each copy."""
    base = base or fresh_dir(spark, "schemes")
    lake = export_to_lake(read_trips(spark, root, "yellow"), "yellow", f"{base}/lake")
    copies = {s: lake.withColumn("partition_value", layout.scheme_value(s)) for s in SCHEMES}

    def write(scheme: str) -> None:
        layout.write_partitioned(copies[scheme], f"{base}/by_{scheme}", "partition_value")

    # The copies are independent jobs; running them together overlaps their
    # commits, which on fine schemes (one folder per hour) dominate.
    with ThreadPoolExecutor(max_workers=len(SCHEMES)) as pool:
        list(pool.map(write, SCHEMES))
    counts = [spark.read.schema("partition_value string").parquet(f"{base}/by_{s}").groupBy("partition_value").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(s).alias("scheme"), "partition_value", "rows") for s in SCHEMES]
    return reduce(DataFrame.unionByName, counts)


def expire_old_partitions(spark: SparkSession, root: str, cutoff: str = "2020-01-01",
                          base: str | None = None) -> DataFrame:
    """Build the pickup-day partitioned yellow table, then drop every
    partition before ``cutoff`` whole; return the table afterwards."""
    base = base or fresh_dir(spark, "retention")
    lake = export_to_lake(read_trips(spark, root, "yellow"), "yellow", f"{base}/lake")
    path = f"{base}/yellow_tripdata_by_pickup_day"
    partitions.replace_partitions(lake.withColumn("pickup_date", F.to_date("tpep_pickup_datetime")),
                                  path, "pickup_date", cluster_by=[])
    partitions.drop_partitions_before(spark, path, "pickup_date", cutoff)
    return partitions.read(spark, path)


def recluster_partitions(spark: SparkSession, root: str, base: str | None = None,
                         first_appended: str = "2020-01") -> DataFrame:
    """Build the clustered table from the files before a month, append all
    later files unsorted, then re-sort only the partitions the append touched."""
    base = base or fresh_dir(spark, "recluster")
    export_to_lake(read_trips(spark, root, "yellow"), "yellow", f"{base}/lake")
    files = spark.read.parquet(f"{base}/lake/data/yellow/yellow_tripdata_*.parquet")
    appended = F.regexp_extract("_metadata.file_path", r"yellow_tripdata_(\d{4}-\d{2})", 1) >= first_appended
    path = f"{base}/yellow_tripdata_partitioned_clustered"
    files = files.withColumn("dropoff_date", F.to_date("tpep_dropoff_datetime"))
    partitions.replace_partitions(files.filter(~appended), path, "dropoff_date", cluster_by=["vendor_id"])
    later = files.filter(appended)
    partitions.append_rows(later, path, "dropoff_date")
    touched = [r[0] for r in later.select(F.col("dropoff_date").cast("string")).distinct().collect()]
    return partitions.recluster_partitions(spark, path, "dropoff_date", ["vendor_id"], touched)
