"""Ad-hoc trip queries: filters, counts, daily statistics and zone lookups.

Date-range filters are written as half-open ranges on the raw timestamp
(``ts >= start AND ts < next day``) so Parquet can skip row groups with
the pushed-down bounds; ``to_date(ts) = d`` would hide the bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import whole_number
from farebox.operators.joins import bounded_broadcast, flag_unlisted, zone_labels


def day_after(day: str) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()


def month_bounds(month: str) -> tuple[str, str]:
    """``'2019-10'`` -> (``'2019-10-01'``, ``'2019-11-01'``)."""
    y, m = map(int, month.split("-"))
    nxt = (y + 1, 1) if m == 12 else (y, m + 1)
    return f"{y:04d}-{m:02d}-01", f"{nxt[0]:04d}-{nxt[1]:02d}-01"


def ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def in_range(c: str, start: str, end: str):
    """``start <= c < end`` on a zone-less timestamp column."""
    return (F.col(c) >= ts(start)) & (F.col(c) < ts(end))


def in_dates(c: str, first_day: str, last_day: str):
    """The timestamp's date lies in ``[first_day, last_day]`` (inclusive)."""
    return in_range(c, first_day, day_after(last_day))


def labeled_trips(trips: DataFrame, zones: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Trips with ``borough / zone`` labels for both ends, both ends listed."""
    ids = trips.select(pickup, dropoff, "total_amount",
                       whole_number("PULocationID").alias("pu_id"),
                       whole_number("DOLocationID").alias("do_id"))
    out = zone_labels(ids, zones, "pu_id", "do_id")
    return out.select(pickup, dropoff, "total_amount", "pickup_loc", "dropoff_loc")


def distance_band_counts(trips: DataFrame, pickup: str, dropoff: str, month: str) -> DataFrame:
    """Trips of a month (both ends inside it) in five distance bands; one scan."""
    start, end = month_bounds(month)
    d = F.col("trip_distance")
    inside = trips.filter(in_range(pickup, start, end) & in_range(dropoff, start, end))
    return inside.agg(
        F.count_if(d <= 1).alias("up_to_1_mile"),
        F.count_if((d > 1) & (d <= 3)).alias("from_1_to_3_miles"),
        F.count_if((d > 3) & (d <= 7)).alias("from_3_to_7_miles"),
        F.count_if((d > 7) & (d <= 10)).alias("from_7_to_10_miles"),
        F.count_if(d > 10).alias("over_10_miles"),
    )


def trips_per_period(trips: DataFrame, service: str, pickup: str) -> DataFrame:
    """Row count per pickup year and month of one service."""
    return (trips.groupBy(F.year(pickup).alias("year"), F.month(pickup).alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .select(F.lit(service).alias("service"), "year", "month", "trips"))


def daily_stats(trips: DataFrame, day_of: str, extra_keys: dict | None = None) -> DataFrame:
    """Per day of ``day_of`` (and extra keys): trips, largest total, largest passengers."""
    keys = [F.to_date(day_of).alias("dropoff_date")]
    keys += [c.alias(n) for n, c in (extra_keys or {}).items()]
    return trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.max("total_amount").alias("max_total_amount"),
        F.max("passenger_count").alias("max_passenger_count"))


def busiest_days(trips: DataFrame, dropoff: str, k: int = 100) -> DataFrame:
    """The ``k`` drop-off days with most trips; ties go to the earlier day."""
    return (daily_stats(trips, dropoff)
            .orderBy(F.desc("trips"), F.asc("dropoff_date"))
            .limit(k))


def daily_zone_stats(trips: DataFrame, dropoff: str) -> DataFrame:
    """Per drop-off day and drop-off location id; NULL ids form one group."""
    return (daily_stats(trips, dropoff, {"do_location_id": whole_number("DOLocationID")})
            .orderBy(F.asc("dropoff_date"), F.asc_nulls_last("do_location_id")))


def longest_trip_per_day(trips: DataFrame, pickup: str) -> DataFrame:
    """Largest distance per pickup day, longest first then by date."""
    return (trips.groupBy(F.to_date(pickup).alias("pickup_date"))
            .agg(F.max("trip_distance").alias("max_trip_distance"))
            .orderBy(F.desc("max_trip_distance"), F.asc("pickup_date")))


def zones_over_revenue(trips: DataFrame, zones: DataFrame, pickup: str, day: str,
                       threshold: float) -> DataFrame:
    """Pickup ids whose trips of one day total more than ``threshold``."""
    per_id = (trips.filter(in_dates(pickup, day, day))
              .groupBy(whole_number("PULocationID").alias("pu_location_id"))
              .agg(F.sum("total_amount").alias("total_amount"))
              .filter(F.col("total_amount") > threshold))
    names = bounded_broadcast(zones.select(F.col("locationid").alias("_id"), "zone"))
    return (per_id.join(names, F.col("pu_location_id") == F.col("_id"), "left")
            .select("pu_location_id", "zone", "total_amount"))


def max_tip_by_dropoff(trips: DataFrame, zones: DataFrame, pickup: str, month: str,
                       pickup_zone_of: int) -> DataFrame:
    """Largest tip per drop-off zone name for one month, from one pickup zone.

    The pickup zone is the name of location ``pickup_zone_of``, matched
    case-insensitively, so every id carrying that name counts. Drop-off ids
    not in the lookup form the NULL group.
    """
    start, end = month_bounds(month)
    target = zones.filter(F.col("locationid") == pickup_zone_of).select(
        F.lower("zone").alias("_target"))
    pickup_ids = bounded_broadcast(
        zones.join(target, F.lower(zones["zone"]) == F.col("_target"), "left_semi")
        .select(F.col("locationid").alias("_pu")))
    names = bounded_broadcast(zones.select(F.col("locationid").alias("_do"),
                                           F.col("zone").alias("dropoff_zone")))
    rows = (trips.filter(in_range(pickup, start, end))
            .select(whole_number("PULocationID").alias("pu"),
                    whole_number("DOLocationID").alias("do"), "tip_amount")
            .join(pickup_ids, F.col("pu") == F.col("_pu"), "left_semi")
            .join(names, F.col("do") == F.col("_do"), "left"))
    return (rows.groupBy("dropoff_zone").agg(F.max("tip_amount").alias("max_tip"))
            .orderBy(F.desc_nulls_last("max_tip"), F.asc_nulls_last("dropoff_zone")))


def orphan_location_trips(trips: DataFrame, zones: DataFrame, pickup: str,
                          dropoff: str) -> DataFrame:
    """Trips with ``pu NOT IN (zones) OR do NOT IN (zones)`` under SQL logic."""
    ids = trips.select(pickup, dropoff, "total_amount",
                       whole_number("PULocationID").alias("pu_location_id"),
                       whole_number("DOLocationID").alias("do_location_id"))
    flagged = flag_unlisted(ids, zones, ["pu_location_id", "do_location_id"])
    cond = F.col("pu_location_id_not_in") | F.col("do_location_id_not_in")
    return flagged.filter(cond).select(pickup, dropoff, "pu_location_id",
                                       "do_location_id", "total_amount")


def vendors_in_date_range(trips: DataFrame, dropoff: str, first_day: str,
                          last_day: str) -> DataFrame:
    """Distinct vendors by both readings of an inclusive range on a timestamp.

    ``date``: the drop-off date lies in the range, so all of the last day
    counts. ``timestamp``: the drop-off time lies between the two days'
    first instants inclusive, so the last day after midnight is out.
    """
    vendor = whole_number("VendorID").alias("vendor_id")
    by_date = trips.filter(in_dates(dropoff, first_day, last_day)).select(
        F.lit("date").alias("form"), vendor)
    by_ts = trips.filter(F.col(dropoff).between(ts(first_day), ts(last_day))).select(
        F.lit("timestamp").alias("form"), vendor)
    return by_date.unionByName(by_ts).distinct()


def vendor_trips_in_range(trips: DataFrame, pickup: str, vendor: int, first_day: str,
                          last_day: str) -> DataFrame:
    """Trips of one vendor whose pickup date is in ``[first_day, last_day]``."""
    return (trips.filter(in_dates(pickup, first_day, last_day))
            .filter(whole_number("VendorID") == vendor)
            .agg(F.count(F.lit(1)).alias("trips")))


def in_dates_pruned(ts_col: str, date_col: str, first_day: str, last_day: str):
    """Date range on a table partitioned by the timestamp's date.

    Spark does not derive a partition filter from a predicate on the
    timestamp, so the range is stated on both: the date column prunes
    partition folders, the timestamp bound keeps row-group skipping.
    """
    dates = (F.col(date_col) >= F.lit(first_day).cast("date")) & \
        (F.col(date_col) <= F.lit(last_day).cast("date"))
    return dates & in_dates(ts_col, first_day, last_day)


def vendor_trips_in_day_partitions(table: DataFrame, pickup: str, date_col: str, vendor: int,
                                   first_day: str, last_day: str) -> DataFrame:
    """``vendor_trips_in_range`` over a table partitioned by pickup date."""
    return (table.filter(in_dates_pruned(pickup, date_col, first_day, last_day))
            .filter(F.col("vendor_id") == vendor)
            .agg(F.count(F.lit(1)).alias("trips")))
