"""Nested ride records: flattened parent and child tables, upserts, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators import nested, partitions, versions
from farebox.operators.joins import bounded_broadcast
from farebox.session import fresh_dir
from farebox.sources.tables import read_table
from farebox.tables import write_parquet


def with_row_ids(records: DataFrame) -> DataFrame:
    """Rows of Parquet files with ``row_id``: the file's number and the row's position in it.

    Files are numbered by age, so ids stay the same however the files are
    split into tasks and when newer files arrive.
    """
    file, age = F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_modification_time").alias("_age")
    files = records.select(file, age).distinct().select(
        "_file", F.row_number().over(Window.orderBy("_age", "_file")).cast("bigint").alias("_number"))
    rows = records.select("*", file, F.col("_metadata.row_index").alias("_row"))
    return rows.join(bounded_broadcast(files), "_file").select(
        (F.col("_number") * 2 ** 40 + F.col("_row")).cast("bigint").alias("row_id"), *records.columns)


def flatten_rides(records: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """Write the parent table ``rides`` and the child table ``rides__passengers``.

    Parent and child share the ``row_id`` of the record.
    Nested objects become ``a__b`` columns and time texts UTC timestamps.
    """
    with_ids = write_parquet(with_row_ids(records), f"{base}/_rides_with_ids")
    parent = nested.infer_timestamps(nested.flatten_structs(with_ids))
    parent = write_parquet(parent, f"{base}/rides")
    child = write_parquet(nested.child_table(with_ids, "row_id", "passengers"),
                          f"{base}/rides__passengers")
    return parent, child


def nested_rides_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Parent table of the flattened ride records."""
    parent, _ = flatten_rides(read_table(spark, root, "ride_records"),
                              fresh_dir(spark, "rides"))
    return parent


def nested_rides_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Child table: one row per passenger, linked to the parent's row id."""
    _, child = flatten_rides(read_table(spark, root, "ride_records"),
                             fresh_dir(spark, "rides"))
    return child


def upsert_rides(batch: DataFrame, path: str, bucket_rows: int = versions.BUCKET_ROWS) -> DataFrame:
    """Merge ride versions into the table at ``path``, keeping the latest per hash."""
    return versions.merge_into(
        batch, path, "record_hash",
        lambda rows: versions.latest_per_key(rows, "record_hash", "extracted_at"), bucket_rows)


def ride_records_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every ride record, merged into a keyed table."""
    return upsert_rides(read_table(spark, root, "ride_records"),
                        f"{fresh_dir(spark, 'ride_upsert')}/ride_records")


def history_rides(batch: DataFrame, path: str, bucket_rows: int = versions.BUCKET_ROWS) -> DataFrame:
    """Add ride deliveries to the history at ``path``: a row per version with its validity range.

    ``<path>/deliveries`` keeps every distinct delivery, so that a late one
    finds its place. ``<path>/history`` holds the versions in as many
    buckets; a batch rewrites only those of its rides, unless the deliveries
    outgrew their buckets. A batch repeated after a stop gives the same
    history.
    """
    spark, deliveries, history = batch.sparkSession, f"{path}/deliveries", f"{path}/history"
    values = [c for c in batch.columns if c not in ("record_hash", "extracted_at")]
    versions.merge_into(batch.select("record_hash", *values, "extracted_at"), deliveries, "record_hash",
                        lambda rows: rows.dropDuplicates(["record_hash", "extracted_at"]), bucket_rows)
    stored, buckets = partitions.read(spark, deliveries), versions.bucket_count(spark, deliveries)
    if buckets == versions.bucket_count(spark, history):
        stored = stored.filter(versions.buckets_of(batch, "record_hash", buckets))
    return versions.replace_buckets(versions.versions(stored.drop(versions.BUCKET), "record_hash", "extracted_at"),
                                    history, "record_hash", buckets)


def ride_records_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each ride record with its validity range."""
    return history_rides(read_table(spark, root, "ride_records"),
                         f"{fresh_dir(spark, 'ride_history')}/ride_records_history")
