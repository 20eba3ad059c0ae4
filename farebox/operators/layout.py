"""Partitioned and clustered table layouts.

``write_partitioned`` lays rows out one folder per partition value, sorted
inside by the clustering columns, so a filter on the partition column
reads only matching folders and Parquet min/max statistics skip row
groups on the clustering columns. Rows are range-partitioned on
(partition, cluster columns, a hash of the row) before the write: a
partition holding a third of all rows is spread over several tasks and
files instead of one.

``farebox.operators.partitions`` keeps such tables up to date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.tables import input_bytes

# Input that one task of a partitioned write sorts.
TASK_BYTES = 256 << 20


def write_tasks(df: DataFrame, task_bytes: int = TASK_BYTES) -> int:
    """Tasks for a partitioned write: as many as the input needs, the session's shuffle partitions at least.

    Given explicitly, so adaptive execution does not merge the pre-write
    shuffle into a few tasks that then write every folder one by one.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-input_bytes(df) // task_bytes))


def clustered(df: DataFrame, partition_col: str, cluster_by: list[str]) -> DataFrame:
    """Rows range-partitioned and sorted by partition then cluster columns (NULLs last).

    The hash as last range key splits values that many rows share.
    """
    order = [F.asc_nulls_last(partition_col)] + [F.asc_nulls_last(c) for c in cluster_by]
    return (df.repartitionByRange(write_tasks(df), *order, F.xxhash64(*df.columns))
            .sortWithinPartitions(*order))


def write_partitioned(df: DataFrame, path: str, partition_col: str,
                      cluster_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` partitioned by ``partition_col`` (clustered if asked); read it back."""
    clustered(df, partition_col, cluster_by or []).write.mode(mode).partitionBy(partition_col).parquet(path)
    return df.sparkSession.read.parquet(path)


def partition_stats(table: DataFrame, partition_col: str) -> DataFrame:
    """Rows per partition value, largest first (ties by value).

    Only the partition column is read, which Parquet answers from file
    metadata and folder names.
    """
    return (table.groupBy(partition_col).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), F.asc(partition_col)))


def scheme_value(scheme: str, ts: str = "tpep_pickup_datetime",
                 location: str = "pu_location_id", step: int = 10) -> Column:
    """Partition value of a row under a scheme: hour, month, year or an id range."""
    if scheme == "hour":
        return F.date_format(ts, "yyyy-MM-dd HH")
    if scheme == "month":
        return F.date_format(ts, "yyyy-MM")
    if scheme == "year":
        return F.date_format(ts, "yyyy")
    if scheme == "pu_range":
        return F.floor(F.col(location) / step).cast("bigint").cast("string")
    raise ValueError(scheme)
