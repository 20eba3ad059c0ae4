"""Ride API loads: full replace, cursor-based increments, plain appends.

The ride API is paged; ``api_rides`` holds its records with the page each
came on. Loads read pages from 1 up to the first empty page, normalise
names and types, and write the ``rides`` table below a destination folder.
Each incremental run writes its rows to a folder of its own
(``rides/load=<n>``) and only then the new cursor state as ``_state/v=<n>``:
a run repeated after a stop replaces its rows instead of adding them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import minute_diff, utc_instant
from farebox.operators import incremental as inc
from farebox.operators import nested
from farebox.session import fresh_dir
from farebox.sources.paged_api import load_records, read_pages
from farebox.sources.tables import read_table
from farebox.tables import FileSystem

CURSOR_COLUMN = "trip_dropoff_date_time"
INITIAL_CURSOR = "2009-06-15 00:00:00"


def paged_records(spark: SparkSession, root: str) -> DataFrame:
    """API records of pages 1.. up to the first empty page, normalised."""
    pages = inc.pages_until_empty(read_table(spark, root, "api_rides"))
    return inc.api_normalizer(pages)(pages)


UNREAD = "_unread"


def stored_fields(spark: SparkSession, dest: str) -> dict[str, str]:
    """The fields that earlier runs into ``dest`` have learned (empty before the first)."""
    if not FileSystem(spark, dest).exists(f"{dest}/_fields"):
        return {}
    return {r["field"]: r["kind"] for r in spark.read.schema("field string, kind string").json(f"{dest}/_fields").collect()}


def extract(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """Fetch and normalise all pages once, staged below ``dest`` for this run.

    What was learned about the fields is kept with the table, so that later
    runs only look at new fields and store the known ones alike. Time texts
    that can't be read become NULL and are listed by ``unread_times``.
    """
    path, known = f"{dest}/_extract", stored_fields(spark, dest)
    pages = inc.pages_until_empty(read_table(spark, root, "api_rides"))
    fields = inc.learn_fields(pages, known)
    if fields != known:
        spark.createDataFrame(sorted(fields.items()), "field string, kind string").coalesce(1) \
            .write.mode("overwrite").json(f"{dest}/_fields")
    inc.api_normalizer(pages, fields)(pages, unread=UNREAD).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).drop(UNREAD)


def unread_times(spark: SparkSession, dest: str) -> DataFrame:
    """The time texts of the last extract that could not be read: ``column`` and ``text``."""
    return spark.read.parquet(f"{dest}/_extract").select(F.explode(UNREAD).alias("found")).select("found.*")


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def api_rides_full_load(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Read every page, normalise, and replace the rides table."""
    dest = dest or fresh_dir(spark, "api")
    return replace_table(paged_records(spark, root), f"{dest}/rides")


def api_full_load_from_url(spark: SparkSession, url: str, dest: str | None = None,
                           **options) -> DataFrame:
    """Full load straight from a paged API: fetch pages in
    parallel until the first empty one, land the raw records, infer and
    normalise their types, and replace the rides table."""
    dest = dest or fresh_dir(spark, "api")
    records = load_records(read_pages(spark, url, **options), f"{dest}/_raw")
    return replace_table(inc.api_normalizer(records)(records), f"{dest}/rides")


def api_full_load_from_files(spark: SparkSession, landing: str, dest: str | None = None) -> DataFrame:
    """Full load of landed pages: folders ``page=<n>`` with a JSON array of records each.

    Spark reads them from any storage; the first page without records ends the data.
    """
    dest = dest or fresh_dir(spark, "api")
    records = inc.pages_until_empty(spark.read.option("dropFieldIfAllNull", "true").json(landing))
    return replace_table(inc.api_normalizer(records)(records), f"{dest}/rides")


def api_rides_append_twice(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Two plain appends of every record: a rerun duplicates everything."""
    dest = dest or fresh_dir(spark, "api")
    for _ in range(2):
        paged_records(spark, root).write.mode("append").parquet(f"{dest}/rides")
    return spark.read.parquet(f"{dest}/rides")


def utc_literal(text: str):
    return F.to_timestamp(F.lit(text + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def load_state(spark: SparkSession, state_dir: str) -> tuple[int, inc.CursorState | None]:
    """Latest stored state and its version number."""
    fs = FileSystem(spark, state_dir)
    versions = sorted(int(d.split("=", 1)[1]) for d in fs.list_dirs(state_dir)
                      if d.startswith("v="))
    if not versions:
        return -1, None
    path = f"{state_dir}/v={versions[-1]}"
    stored = spark.read.parquet(path)
    cursor = stored.agg(F.max("cursor")).first()[0]
    return versions[-1], inc.CursorState(cursor, stored.select(inc.HASH))


def save_state(state: inc.CursorState, state_dir: str, version: int) -> None:
    state.boundary.withColumn("cursor", F.lit(state.cursor)) \
        .write.mode("overwrite").parquet(f"{state_dir}/v={version}")


def initial_state(spark: SparkSession, initial: str) -> inc.CursorState:
    value = spark.range(1).select(utc_literal(initial)).first()[0]
    return inc.CursorState(value, None)


def incremental_run(records: DataFrame, dest: str, initial: str = INITIAL_CURSOR,
                    cursor_col: str = CURSOR_COLUMN, page_col: str | None = None) -> int:
    """One incremental load into ``<dest>/rides``; returns rows appended."""
    spark = records.sparkSession
    version, state = load_state(spark, f"{dest}/_state")
    state = state or initial_state(spark, initial)
    out = f"{dest}/rides/load={version + 1}"
    inc.cursor_append(records, cursor_col, state, page_col).write.mode("overwrite").parquet(out)
    appended = spark.read.parquet(out)
    save_state(inc.advance(state, appended, cursor_col), f"{dest}/_state", version + 1)
    return appended.count()


def loaded_rides(spark: SparkSession, dest: str) -> DataFrame:
    """The rides of all incremental runs; fields that came later are NULL in older rows."""
    return spark.read.option("mergeSchema", "true").parquet(f"{dest}/rides").drop("load", inc.HASH)


def api_rides_incremental_load(spark: SparkSession, root: str, dest: str | None = None,
                               initial: str = INITIAL_CURSOR) -> DataFrame:
    """Two incremental runs over all pages; the second appends nothing."""
    dest = dest or fresh_dir(spark, "api")
    for _ in range(2):
        incremental_run(extract(spark, root, dest), dest, initial)
    return loaded_rides(spark, dest)


def avg_api_trip_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Mean ride duration in whole minutes crossed, over every API record."""
    rides = read_table(spark, root, "api_rides")
    minutes = minute_diff(utc_instant("Trip_Pickup_DateTime"), utc_instant("Trip_Dropoff_DateTime"))
    return rides.agg(F.avg(minutes).alias("avg_minutes"))


def rides_schema_evolution(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Flat API rides, then flattened nested records, into one table.

    The second batch is appended as files of its own schema; the table is
    read with the merged schema, first batch's columns first, so new
    fields read NULL for older rows and no old file is rewritten.
    """
    dest = dest or fresh_dir(spark, "evolving")
    table = f"{dest}/rides"
    first = paged_records(spark, root)
    first.write.mode("append").parquet(table)
    nested_rows = nested.infer_timestamps(
        nested.flatten_structs(read_table(spark, root, "ride_records")))
    nested_rows.write.mode("append").parquet(table)
    columns = first.columns + [c for c in nested_rows.columns if c not in first.columns]
    return spark.read.option("mergeSchema", "true").parquet(table).select(*columns)
