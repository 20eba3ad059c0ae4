"""Star schema: staging models, zone dimension, trip fact and revenue mart.

The whole chain is one lazy plan. Shuffles happen only where the
semantics need them: the staging dedupe (first row per vendor and pickup,
limited map-side before the exchange) and the mart aggregate (partial then
final). The zone
dimension is broadcast after a size check, so the fact needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import month_start, payment_description, trip_id, whole_number
from farebox.operators.dedupe import first_per_key
from farebox.operators.joins import bounded_broadcast, is_small
from farebox.schemas import AMOUNTS, MONEY, ServiceSpec

STAGING_COLUMNS = (
    "trip_id", "vendor_id", "rate_code_id", "pu_location_id", "do_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", *AMOUNTS, "payment_type", "payment_type_description",
)

FACT_COLUMNS = (
    "trip_id", "vendor_id", "service_type", "rate_code_id",
    "pickup_location_id", "pickup_borough", "pickup_zone",
    "dropoff_location_id", "dropoff_borough", "dropoff_zone",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", *AMOUNTS, "payment_type", "payment_type_description",
)

_STAGE_NAMES = {
    "VendorID": "vendor_id", "RatecodeID": "rate_code_id",
    "PULocationID": "pu_location_id", "DOLocationID": "do_location_id",
}


def _money(c) -> F.Column:
    return c.try_cast(MONEY)


def staging_input(raw: DataFrame, spec: ServiceSpec) -> tuple[DataFrame, list[str]]:
    """Cleaned rows with a vendor, and the columns that order duplicates.

    Whole numbers are parsed, pickup and drop-off renamed; the order is the
    remaining trip columns in file order.
    """
    cleaned = {}
    for name, dtype in spec.columns:
        c = F.col(name)
        if name in spec.whole_numbers:
            c = whole_number(c, text=isinstance(dtype, T.StringType))
        if name == spec.pickup:
            out = "pickup_datetime"
        elif name == spec.dropoff:
            out = "dropoff_datetime"
        else:
            out = _STAGE_NAMES.get(name, name)
        cleaned[out] = c
    order = [c for c in cleaned if c not in ("vendor_id", "pickup_datetime")]
    rows = (raw.select(*[c.alias(n) for n, c in cleaned.items()])
            .filter(F.col("vendor_id").isNotNull()))
    return rows, order


def dedupe_staging(rows: DataFrame, order: list[str]) -> DataFrame:
    """One row per (vendor, pickup): the first by ``order``, NULLs last."""
    return first_per_key(rows, ["vendor_id", "pickup_datetime"], order)


def project_staging(rows: DataFrame) -> DataFrame:
    """Typed, labelled staging columns from deduplicated cleaned rows."""
    def num(name: str, default):
        return F.col(name) if name in rows.columns else default

    out = rows.select(
        trip_id("vendor_id", "pickup_datetime").alias("trip_id"),
        F.col("vendor_id"),
        F.col("rate_code_id"),
        F.col("pu_location_id"),
        F.col("do_location_id"),
        F.col("pickup_datetime"),
        F.col("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count"),
        _money(F.col("trip_distance")).alias("trip_distance"),
        num("trip_type", F.lit(1).cast("bigint")).alias("trip_type"),
        *[_money(num(a, F.lit(0))).alias(a) for a in AMOUNTS],
        F.coalesce(F.col("payment_type"), F.lit(0).cast("bigint")).alias("payment_type"),
        payment_description(F.col("payment_type")).alias("payment_type_description"),
    )
    return out.select(*STAGING_COLUMNS)


def staged_trips(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Staging model for a taxi service (green or yellow).

    Drops trips without a vendor, keeps one trip per (vendor, pickup): the
    first when ordered by the remaining trip columns in file order, cleaned
    values ascending, NULLs last. Adds ``trip_id``, types money as
    decimal(38,9), turns a missing payment code into 0 and labels it.
    Services without ``trip_type`` / ``ehail_fee`` get 1 and 0.
    """
    rows, order = staging_input(raw, spec)
    return project_staging(dedupe_staging(rows, order))


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: ``location_id`` and the 'Boro' service zone relabelled 'Green'."""
    return zones.select(
        F.col("locationid").cast("bigint").alias("location_id"),
        "borough", "zone",
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def fact_trips(green: DataFrame, yellow: DataFrame, dim: DataFrame) -> DataFrame:
    """Tagged union of staged trips with borough and zone at both ends.

    Only trips whose pickup and drop-off ids both match a zone whose
    borough is not 'Unknown' are kept; the same ``trip_id`` in both
    services stays twice.
    """
    trips = (green.withColumn("service_type", F.lit("green"))
             .unionByName(yellow.withColumn("service_type", F.lit("yellow"))))
    known = dim.filter(~F.col("borough").eqNullSafe("Unknown"))
    small = is_small(known)
    pu = bounded_broadcast(known.select(
        F.col("location_id").alias("pickup_location_id"),
        F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone")),
        small=small)
    do = bounded_broadcast(known.select(
        F.col("location_id").alias("dropoff_location_id"),
        F.col("borough").alias("dropoff_borough"), F.col("zone").alias("dropoff_zone")),
        small=small)
    out = (trips
           .join(pu, F.col("pu_location_id") == F.col("pickup_location_id"))
           .join(do, F.col("do_location_id") == F.col("dropoff_location_id")))
    return out.select(*FACT_COLUMNS)


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue mart per pickup zone name, pickup month and service.

    Sums skip NULLs and stay NULL when every value is NULL; averages are
    over non-NULL values and returned as double.
    """
    sums = [F.sum("fare_amount").alias("revenue_monthly_fare")] + [
        F.sum(a).alias(f"revenue_monthly_{a}") for a in AMOUNTS if a != "fare_amount"]
    return (fact
            .groupBy(F.col("pickup_zone").alias("revenue_zone"),
                     month_start("pickup_datetime").alias("revenue_month"),
                     "service_type")
            .agg(*sums,
                 F.count("trip_id").alias("total_monthly_trips"),
                 F.avg("passenger_count").alias("avg_monthly_passenger_count"),
                 F.avg("trip_distance").cast("double").alias("avg_monthly_trip_distance")))


def borough_flow_matrix(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per month, service and borough pair."""
    return (fact
            .groupBy(month_start("pickup_datetime").alias("month"), "service_type",
                     "pickup_borough", "dropoff_borough")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").alias("total_amount"),
                 F.avg("trip_distance").cast("double").alias("avg_trip_distance")))


def zone_revenue_rank(mart: DataFrame, top: int = 5) -> DataFrame:
    """Top pickup zones by monthly total revenue per service, ties kept.

    ``rank() <= top`` per (month, service): Spark applies the limit in each
    task before the shuffle. Zones with no total rank last.
    """
    w = Window.partitionBy("revenue_month", "service_type").orderBy(
        F.desc_nulls_last("revenue_monthly_total_amount"))
    return (mart.select("revenue_month", "service_type", "revenue_zone",
                        "revenue_monthly_total_amount")
            .withColumn("rank", F.rank().over(w))
            .filter(F.col("rank") <= top))
