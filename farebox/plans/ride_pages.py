"""Rides from landed API pages: typed rides, their passengers, and the pages that could not be read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import assemble_timestamp
from farebox.session import fresh_dir
from farebox.sources.tables import read_table
from farebox.tables import write_parquet

# Unix seconds of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def page_objects(body: Column) -> Column:
    """The objects of a page as variants; NULL unless the body is one complete JSON array of objects.

    The JSON parser stops after the first value. Inside an array and inside
    an object, no text after the body passes both times.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"page":'), body, F.lit("}")))
    objects = F.try_variant_get(in_array, "$[0]", "array<variant>")
    return F.when(in_object.isNotNull() & F.forall(
        objects, lambda o: F.coalesce(F.schema_of_variant(o).startswith("OBJECT<"), F.lit(False))), objects)


def _field(name: str) -> Column:
    """The ride's field of that name, whatever its case."""
    found = F.filter(F.map_entries("fields"), lambda e: F.lower(e["key"]) == name)
    return F.get(found, F.lit(0))["value"]


def _instant(value: Column) -> Column:
    """UTC time from an object with date and time, or from whole Unix seconds."""
    seconds = F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))
    seconds = F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)
    return F.coalesce(assemble_timestamp(unix_seconds=seconds), assemble_timestamp(
        F.try_variant_get(value, "$.date", "string"), F.try_variant_get(value, "$.time", "string")))


def _whole(value: Column) -> Column:
    text = F.try_variant_get(value, "$", "string")
    return F.when(text.rlike(r"^-?\d+(\.0*)?$"), F.substring_index(text, ".", 1).try_cast("bigint"))


def load_ride_pages(pages: DataFrame, base: str) -> DataFrame:
    """Write ``rides``, ``rides__passengers`` and ``unreadable_pages`` below ``base``; return the rides.

    ``pages`` has ``page`` and ``body``. Passengers are linked to their ride
    by page and position.
    """
    read = pages.select("page", "body", page_objects(F.col("body")).alias("objects"))
    write_parquet(read.filter("objects IS NULL").select("page", "body"), f"{base}/unreadable_pages")
    rides = (read.select("page", F.posexplode("objects").alias("position", "ride"))
             .select("page", "position", F.col("ride").try_cast("map<string,variant>").alias("fields")))

    def get(name: str, kind: str, path: str = "$") -> Column:
        return F.try_variant_get(_field(name), path, kind)

    passengers = rides.select("page", F.col("position").alias("ride_position"),
                              F.posexplode(get("passengers", "array<variant>")).alias("position", "passenger"))
    write_parquet(passengers.select("page", "ride_position", "position",
                                    F.try_variant_get("passenger", "$.name", "string").alias("name"),
                                    F.try_variant_get("passenger", "$.rating", "double").alias("rating")),
                  f"{base}/rides__passengers")
    return write_parquet(rides.select(
        "page", "position", get("vendor_name", "string").alias("vendor_name"),
        _instant(_field("trip_pickup")).alias("trip_pickup_date_time"),
        _instant(_field("trip_dropoff")).alias("trip_dropoff_date_time"),
        *[get("coordinates", "double", f"$.{end}.{part}").alias(f"{end}_{part}")
          for end in ("start", "end") for part in ("lat", "lon")],
        _whole(_field("passenger_count")).alias("passenger_count"),
        get("trip_distance", "double").alias("trip_distance"), get("payment_type", "string").alias("payment_type"),
        *[get(name, "double").alias(name) for name in ("fare_amt", "tip_amt", "tolls_amt", "total_amt")]),
        f"{base}/rides")


def api_ride_pages_load(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Typed rides of every readable page."""
    return load_ride_pages(read_table(spark, root, "api_ride_pages"), base or fresh_dir(spark, "ride_pages"))
