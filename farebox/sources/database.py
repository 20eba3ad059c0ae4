"""Relational tables over JDBC: bulk loads of cleaned trips and reads back.

``load_trips`` creates the table from the column list when absent, then
appends in batches from every task in parallel; ``read_table`` reads it
back split into ranges of a numeric column so many tasks read at once.
The database is the caller's (a URL and connection properties).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.cleaning import clean_trips, drop_unrepresentable_dropoffs
from farebox.schemas import SERVICES

BATCH_ROWS = 10_000


def load_trips(trips: DataFrame, service: str, url: str, table: str,
               properties: dict | None = None, repair_payment: bool = True) -> DataFrame:
    """Clean raw trips of ``service`` and append them to ``table``.

    Yellow and green loads repair the payment code; for-hire loads drop
    drop-offs that are missing or beyond what nanosecond timestamps hold.
    Returns the per-file and total row counts of what was loaded.
    """
    spec = SERVICES[service]
    cleaned = clean_trips(trips, spec, repair_payment=repair_payment and service != "fhv",
                          keep=("source_file",))
    if service == "fhv":
        cleaned = drop_unrepresentable_dropoffs(cleaned)
    props = {**(properties or {}), "batchsize": str(BATCH_ROWS)}
    rows = cleaned.drop("source_file")
    rows.limit(0).write.jdbc(url, table, mode="append", properties=props)
    rows.write.jdbc(url, table, mode="append", properties=props)
    per_file = cleaned.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    total = per_file.agg(F.lit(None).cast("string").alias("source_file"),
                         F.sum("rows").alias("rows"))
    return per_file.unionByName(total)


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               split_column: str | None = None, partitions: int = 8) -> DataFrame:
    """Read a table back; with ``split_column``, in ``partitions`` parallel ranges."""
    props = {**(properties or {}), "preferTimestampNTZ": "true"}
    if split_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({split_column}) lo, MAX({split_column}) hi "
                                  f"FROM {table}) b", properties=props).first()
    if bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=int(bounds[0]),
                           upperBound=int(bounds[1]) + 1, numPartitions=partitions,
                           properties=props)
