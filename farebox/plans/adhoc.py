"""Ad-hoc questions over the raw trip tables of an input folder.

Parameters default to the values the questions are usually asked with;
pass others to ask them about another month, day or range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import whole_number
from farebox.operators import trips as ops
from farebox.operators import quality
from farebox.schemas import GREEN, SERVICES, YELLOW
from farebox.sources.tables import (month_range, monthly_file_select, read_table, read_trips,
                                    read_zones)


def _yellow(spark, root):
    return read_trips(spark, root, "yellow")


def _green(spark, root):
    return read_trips(spark, root, "green")


def zone_labeled_trips(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips between listed zones with ``borough / zone`` labels."""
    return ops.labeled_trips(_yellow(spark, root), read_zones(spark, root),
                             YELLOW.pickup, YELLOW.dropoff)


ZONE_LABELS_BY_WHERE = """
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.total_amount,
  concat(coalesce(p.borough, ''), ' / ', coalesce(p.zone, '')) AS pickup_loc,
  concat(coalesce(d.borough, ''), ' / ', coalesce(d.zone, '')) AS dropoff_loc
FROM yellow_trips t, taxi_zones p, taxi_zones d
WHERE try_cast(round(try_cast(trim(t.PULocationID) AS DOUBLE)) AS BIGINT) = p.locationid
  AND try_cast(round(try_cast(trim(t.DOLocationID) AS DOUBLE)) AS BIGINT) = d.locationid
"""


def zone_labeled_trips_sql(spark: SparkSession, root: str) -> DataFrame:
    """The same question in Spark SQL with the join keys in WHERE; Catalyst
    turns the comma join into two broadcast inner joins."""
    _yellow(spark, root).createOrReplaceTempView("yellow_trips")
    read_zones(spark, root).createOrReplaceTempView("taxi_zones")
    return spark.sql(ZONE_LABELS_BY_WHERE)


def distance_band_counts(spark: SparkSession, root: str, month: str = "2019-10") -> DataFrame:
    """Green trips of one month in five distance bands."""
    return ops.distance_band_counts(_green(spark, root), GREEN.pickup, GREEN.dropoff, month)


def trips_per_period(spark: SparkSession, root: str) -> DataFrame:
    """Trips per service, pickup year and month over the three raw sources."""
    parts = [ops.trips_per_period(read_trips(spark, root, s), s, SERVICES[s].pickup)
             for s in ("yellow", "green", "fhv")]
    return reduce(DataFrame.unionByName, parts)


def distinct_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct pickup ids of yellow trips."""
    return _yellow(spark, root).agg(
        F.count_distinct(whole_number("PULocationID")).alias("distinct_pickup_zones"))


def approx_distinct_pickup_zones(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct yellow pickup ids."""
    return _yellow(spark, root).agg(
        F.approx_count_distinct(whole_number("PULocationID"), rsd)
        .cast("double").alias("approx_distinct_pickup_zones"))


def vendors_in_date_range(spark: SparkSession, root: str, first_day: str = "2019-06-01",
                          last_day: str = "2019-06-15") -> DataFrame:
    """Distinct yellow vendors dropped off in a range, by date and by timestamp."""
    return ops.vendors_in_date_range(_yellow(spark, root), YELLOW.dropoff, first_day, last_day)


def global_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Latest and earliest yellow pickup and the largest total amount."""
    p = YELLOW.pickup
    return _yellow(spark, root).agg(F.max(p).alias("latest_pickup"),
                                    F.min(p).alias("earliest_pickup"),
                                    F.max("total_amount").alias("max_total_amount"))


def busiest_days(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` yellow drop-off days with the most trips."""
    return ops.busiest_days(_yellow(spark, root), YELLOW.dropoff, k)


def daily_zone_stats(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips per drop-off day and drop-off location."""
    return ops.daily_zone_stats(_yellow(spark, root), YELLOW.dropoff)


def longest_trip_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Longest green trip per pickup day."""
    return ops.longest_trip_per_day(_green(spark, root), GREEN.pickup)


def zones_over_revenue(spark: SparkSession, root: str, day: str = "2019-10-18",
                       threshold: float = 13000.0) -> DataFrame:
    """Green pickup locations whose trips on ``day`` total over ``threshold``."""
    return ops.zones_over_revenue(_green(spark, root), read_zones(spark, root),
                                  GREEN.pickup, day, threshold)


def max_tip_by_dropoff(spark: SparkSession, root: str, month: str = "2019-10",
                       pickup_zone_of: int = 74) -> DataFrame:
    """Largest green tip per drop-off zone from one pickup zone in one month."""
    return ops.max_tip_by_dropoff(_green(spark, root), read_zones(spark, root),
                                  GREEN.pickup, month, pickup_zone_of)


def orphan_location_trips(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips with an end outside the zone list (SQL NOT IN semantics)."""
    return ops.orphan_location_trips(_yellow(spark, root), read_zones(spark, root),
                                     YELLOW.pickup, YELLOW.dropoff)


def zero_fare_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of yellow trips with a zero fare."""
    return _yellow(spark, root).agg(
        F.count_if(F.col("fare_amount") == 0).alias("zero_fare_trips"))


def vendor_trips_in_range(spark: SparkSession, root: str, vendor: int = 1,
                          first_day: str = "2019-06-01", last_day: str = "2020-08-31") -> DataFrame:
    """Trips of one yellow vendor with pickup dates in a range."""
    return ops.vendor_trips_in_range(_yellow(spark, root), YELLOW.pickup, vendor,
                                     first_day, last_day)


def preview_rows(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Any ``n`` raw yellow rows, unordered (a preview)."""
    return _yellow(spark, root).limit(n)


def monthly_files(spark: SparkSession, root: str, service: str = "yellow",
                  first: str = "2019-03", last: str = "2019-05") -> DataFrame:
    """Every row of the chosen monthly files of a service, in one scan."""
    return monthly_file_select(read_trips(spark, root, service), service,
                               month_range(first, last))


def missing_vendor_trips(spark: SparkSession, root: str) -> DataFrame:
    """Raw yellow rows without a vendor (NULL or blank), with their file."""
    y = _yellow(spark, root)
    missing = quality.check_not_null(
        y.withColumn("_vendor", F.nullif(F.trim("VendorID"), F.lit(""))), "_vendor")
    return missing.select("source_file", YELLOW.pickup, YELLOW.dropoff, "PULocationID",
                          "DOLocationID", "payment_type", "total_amount")


def source_freshness(spark: SparkSession, root: str, as_of: str = "2021-01-01 00:00:00",
                     warn_hours: float = 24, error_hours: float = 72) -> DataFrame:
    """Age of each raw source's newest trip at ``as_of``, with a status."""
    parts = [quality.freshness(read_trips(spark, root, s, with_source_file=False),
                               f"{s}_trips", SERVICES[s].pickup, as_of, warn_hours, error_hours)
             for s in ("yellow", "green", "fhv")]
    return reduce(DataFrame.unionByName, parts)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column types with row, non-NULL and NULL counts of the raw yellow table."""
    return quality.table_profile(read_table(spark, root, "yellow_trips"))


def mixed_type_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw yellow text columns whose values mix whole numbers, decimals and text."""
    return quality.mixed_type_columns(_yellow(spark, root), exclude=("source_file",))


def file_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly yellow file: rows, repeats inside it, repeats of earlier files."""
    return quality.file_duplicate_report(_yellow(spark, root))


def trip_speed_outliers(spark: SparkSession, root: str, max_mph: float = 100.0) -> DataFrame:
    """Yellow trips whose implied speed is impossible, per vendor and pickup month."""
    return quality.speed_outliers(_yellow(spark, root), YELLOW.pickup, YELLOW.dropoff,
                                  max_mph=max_mph)
