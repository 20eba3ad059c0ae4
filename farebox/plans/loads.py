"""File and table loads: lake exports, monthly merges, backfills, round trips.

Every job writes below a folder it creates in the session's work folder
(or one passed in) and returns what it wrote, read back from storage.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import merge
from farebox.operators.cleaning import clean_trips
from farebox.operators.quality import file_month
from farebox.schemas import SERVICES, TRIP_TABLES
from farebox.session import fresh_dir
from farebox.sources.catalog import external_table
from farebox.sources.tables import monthly_file_select, read_trips, table_path
from farebox.tables import FileSystem

# ---------------------------------------------------------------- lake export


def export_to_lake(trips: DataFrame, service: str, lake: str) -> DataFrame:
    """Clean raw trips and write one Parquet output per source file.

    Outputs land in ``<lake>/data/<service>/<file>.parquet``, named after
    the source file without its ``.csv(.gz)`` suffix. Each input task
    writes its rows straight into their file's output (no shuffle), so a
    file holding a third of all rows is still written by many tasks.
    """
    spark = trips.sparkSession
    out_name = F.regexp_replace(F.col("source_file"), r"\.(csv|parquet)(\.gz)?$", "")
    cleaned = clean_trips(trips.withColumn("_out", out_name), SERVICES[service],
                          keep=("_out",))
    staging = f"{lake}/_staging_{uuid.uuid4().hex[:8]}"
    cleaned.write.mode("overwrite").partitionBy("_out").parquet(staging)
    fs = FileSystem(spark, lake)
    dest = f"{lake}/data/{service}"
    run = uuid.uuid4().hex[:12]
    for d in fs.list_dirs(staging):
        name = f"{unquote(d.split('=', 1)[1])}.parquet"
        if fs.exists(f"{dest}/{name}"):
            # Readers skip names with an underscore; the old export stays for whoever owns the lake.
            fs.rename(f"{dest}/{name}", f"{dest}/_retired/{run}/{name}")
        fs.rename(f"{staging}/{d}", f"{dest}/{name}")
    fs.delete(staging)
    return spark.read.parquet(f"{dest}/*.parquet")


def lake_export(spark: SparkSession, root: str, service: str,
                lake: str | None = None) -> DataFrame:
    """Export every monthly file of ``service`` to the lake; return it read back."""
    return export_to_lake(read_trips(spark, root, service), service,
                          lake or fresh_dir(spark, "lake"))


def lake_export_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned yellow trips in the lake, one Parquet output per source file."""
    return lake_export(spark, root, "yellow")


def lake_export_green(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned green trips in the lake, one Parquet output per source file."""
    return lake_export(spark, root, "green")


def lake_export_fhv(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned for-hire trips in the lake, one Parquet output per source file."""
    return lake_export(spark, root, "fhv")


# ------------------------------------------------------ monthly merge loads


def _stored(rows: DataFrame, load_id: str) -> DataFrame:
    return rows.withColumn(merge.LOAD_ID, F.lit(load_id)).drop(merge.FILE_MONTH)


def _append(rows: DataFrame, target: str, load_id: str) -> None:
    """Write the rows of one load to its own folder; a repeated load replaces them."""
    (_stored(rows, load_id).drop(merge.LOAD_ID).write.mode("overwrite")
     .partitionBy(merge.BUCKET).parquet(f"{target}/{merge.LOAD_ID}={load_id}"))


def _target(spark: SparkSession, stamped: DataFrame, target: str) -> DataFrame:
    """The target table, created empty when absent, read with its declared schema."""
    schema = _stored(stamped, "").schema
    if not FileSystem(spark, target).exists(target):
        spark.createDataFrame([], schema).write.partitionBy(merge.LOAD_ID, merge.BUCKET).parquet(target)
    return spark.read.schema(schema).parquet(target)


def _loaded(spark: SparkSession, stamped: DataFrame, target: str, spec,
            load_id: str | None = None) -> DataFrame:
    out = _target(spark, stamped, target)
    if load_id is not None:
        out = out.filter(F.col(merge.LOAD_ID) == load_id)
    return out.select(*merge.output_columns(spec))


def load_month(spark: SparkSession, root: str, service: str, year: int, month: int,
               target: str, staging: str) -> DataFrame:
    """Load one monthly file into the cumulative table; return the inserted rows.

    The month's file is read with the declared schema and copied into the
    staging table (replacing what it held), stamped with fingerprint and
    file name, and merged insert-only into the target, which is created
    when absent. Loading the same month again inserts nothing.
    """
    spec = SERVICES[service]
    month_rows = monthly_file_select(read_trips(spark, root, service), service,
                                     [f"{year:04d}-{month:02d}"])
    month_rows.write.mode("overwrite").parquet(staging)
    stamped = merge.stamp(spark.read.schema(month_rows.schema).parquet(staging), spec)
    load_id = f"run-{uuid.uuid4().hex}"
    _append(merge.new_rows(stamped, _target(spark, stamped, target)), target, load_id)
    return _loaded(spark, stamped, target, spec, load_id)


def backfill(spark: SparkSession, trips: DataFrame, service: str, target: str,
             fields: tuple[str, ...] | None = None, binary: bool = False,
             grain: str = "month", load_id: str | None = None) -> DataFrame:
    """All months in one job, equal to loading them one by one in order.

    Keeps each raw row whose fingerprint first occurs in its own file
    (all copies from that file) and that the target does not hold yet.
    A second run adds nothing. Returns the target read back. A job that may
    be repeated after a stop passes its own ``load_id``, whose rows are replaced.
    """
    spec = SERVICES[service]
    stamped = merge.stamp(trips, spec, fields, binary, grain)
    candidates = merge.first_file_rows(stamped)
    buckets = merge.touched_buckets(stamped)
    load_id = load_id or f"run-{uuid.uuid4().hex}"
    others = _target(spark, stamped, target).filter(F.col(merge.LOAD_ID) != load_id)
    _append(merge.new_rows(candidates, others, buckets), target, load_id)
    return _loaded(spark, stamped, target, spec)


def monthly_merge_load(spark: SparkSession, root: str, service: str = "green",
                       month: str = "2019-02", base: str | None = None) -> DataFrame:
    """Rows one monthly load inserts after all earlier months were loaded."""
    base = base or fresh_dir(spark, "monthly_merge")
    target, staging = f"{base}/{service}_tripdata", f"{base}/{service}_tripdata_staging"
    earlier = read_trips(spark, root, service).filter(file_month("source_file") < month)
    backfill(spark, earlier, service, target)
    year, mon = map(int, month.split("-"))
    return load_month(spark, root, service, year, mon, target, staging)


def month_backfill(spark: SparkSession, root: str, service: str = "green",
                   target: str | None = None) -> DataFrame:
    """The cumulative table after loading every month in ascending order."""
    target = target or f"{fresh_dir(spark, 'backfill')}/{service}_tripdata"
    return backfill(spark, read_trips(spark, root, service), service, target)


WAREHOUSE_FIELDS = ("VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                    "PULocationID", "DOLocationID")


def warehouse_merge_load(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Warehouse-style green load: external table, binary five-field
    fingerprint, insert-only merge into a target partitioned by pickup day.

    The monthly files are declared once as an external table; the month by
    month replay is computed in one job (earliest file of each fingerprint
    wins), which equals merging the months one at a time in order.
    """
    base = base or fresh_dir(spark, "warehouse_merge")
    name = f"green_tripdata_ext_{uuid.uuid4().hex[:8]}"
    spec = SERVICES["green"]
    source = external_table(spark, name, table_path(root, TRIP_TABLES["green"]), "parquet",
                            spec.schema.add("source_file", "string"))
    out = backfill(spark, source, "green", f"{base}/green_tripdata", WAREHOUSE_FIELDS,
                   binary=True, grain="day")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return out


# -------------------------------------------------------------- round trips

ROUND_TRIP_OPTIONS = {
    "csv": {"header": "true", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "nullValue": "", "emptyValue": '""'},
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "true"},
    "parquet": {},
}


def file_round_trip(df: DataFrame, base: str) -> DataFrame:
    """Write ``df`` as Parquet, CSV and JSON lines; count what survives.

    ``rows_matched`` is the size of the multiset intersection of input and
    read-back rows (NULL equal to NULL), computed by Spark.
    """
    spark = df.sparkSession
    written = df.count()
    rows = []
    for fmt, opts in ROUND_TRIP_OPTIONS.items():
        path = f"{base}/{fmt}"
        df.write.mode("overwrite").format(fmt).options(**opts).save(path)
        back = spark.read.format(fmt).options(**opts).schema(df.schema).load(path)
        rows.append((fmt, written, back.count(), df.intersectAll(back).count()))
    return spark.createDataFrame(
        rows, "format string, rows_written bigint, rows_read bigint, rows_matched bigint")


def trip_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Raw green trips through Parquet, CSV and JSON lines and back."""
    return file_round_trip(read_trips(spark, root, "green"), fresh_dir(spark, "round_trip"))
