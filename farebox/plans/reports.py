"""Reports on loads and demand: rows per loaded file, lost trips, revenue changes, daily demand, travel times."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import month_start
from farebox.ml.demand_forecast import forecast
from farebox.operators import warehouse as wh
from farebox.operators.cleaning import clean_trips, drop_unrepresentable_dropoffs, repaired_payment
from farebox.operators.joins import bounded_broadcast
from farebox.operators.quantiles import exact_quantiles
from farebox.plans import warehouse
from farebox.schemas import GREEN, SERVICES, YELLOW
from farebox.session import fresh_dir
from farebox.sources.tables import read_trips, read_zones
from farebox.tables import write_parquet

VOIDED = 6


def load_service(spark: SparkSession, root: str, service: str, path: str) -> DataFrame:
    """Write the cleaned trips of a service with the file they came in.

    Payment codes are repaired (``payment_repaired`` marks the rows this
    changed) and for-hire trips without a supported drop-off are left out.
    """
    spec = SERVICES[service]
    trips = clean_trips(read_trips(spark, root, service), spec, keep=("source_file",))
    if service == "fhv":
        trips = drop_unrepresentable_dropoffs(trips)
    else:
        repaired = repaired_payment(F.col("payment_type"), spec)
        trips = trips.withColumns({"payment_repaired": ~repaired.eqNullSafe(F.col("payment_type")),
                                   "payment_type": repaired})
    return write_parquet(trips, path)


def trip_load_report(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Load all three services; what became of the rows of each file."""
    base = base or fresh_dir(spark, "trip_loads")
    reports = []
    for service in SERVICES:
        loaded = load_service(spark, root, service, f"{base}/{service}_trips")
        taxi = service != "fhv"
        counts = loaded.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows_loaded"),
            (F.count_if("payment_repaired") if taxi else F.lit(0).cast("bigint")).alias("payments_repaired"),
            (F.count_if(F.col("payment_type") == VOIDED) if taxi else F.lit(0).cast("bigint")).alias("voided_trips"))
        read = read_trips(spark, root, service).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_read"))
        reports.append(read.join(counts, "source_file", "left").na.fill(0).select(
            F.lit(service).alias("service"), "source_file", "rows_read",
            (F.col("rows_read") - F.col("rows_loaded")).alias("rows_dropped"),
            "rows_loaded", "payments_repaired", "voided_trips"))
    return reduce(DataFrame.unionByName, reports)


def trip_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Where trips are lost between the raw files and the fact table, per service and month."""
    def counted(rows: DataFrame, service, pickup: str, name: str) -> DataFrame:
        return rows.groupBy(service.alias("service_type"), month_start(pickup).alias("month")).agg(
            F.count(F.lit(1)).alias(name))

    parts, staged = [], {}
    for spec in (GREEN, YELLOW):
        service, raw = F.lit(spec.name), read_trips(spark, root, spec.name)
        cleaned = clean_trips(raw, spec)
        staged[spec.name] = wh.staged_trips(raw, spec)
        parts += [counted(cleaned, service, spec.pickup, "raw_rows"),
                  counted(cleaned.filter("vendor_id IS NULL"), service, spec.pickup, "no_vendor_rows"),
                  counted(staged[spec.name], service, "pickup_datetime", "staged_rows")]
    fact = wh.fact_trips(staged["green"], staged["yellow"], wh.dim_zones(read_zones(spark, root)))
    parts.append(counted(fact, F.col("service_type"), "pickup_datetime", "fact_rows"))
    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("service_type", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("raw_rows", "no_vendor_rows", "staged_rows", "fact_rows")])
    return counts.select(
        "service_type", "month", "raw_rows", "no_vendor_rows",
        F.expr("raw_rows - no_vendor_rows - staged_rows").alias("repeated_rows"),
        F.expr("staged_rows - fact_rows").alias("unknown_zone_rows"), "fact_rows")


def zone_revenue_change(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Monthly revenue and trips of each zone in ``year`` against the year before."""
    mart = wh.monthly_zone_revenue(warehouse.fact_trips_plan(spark, root))

    def total(column: str, of_year: int, kind: str):
        mine = F.sum(F.when(F.year("revenue_month") == of_year, F.col(column)))
        return F.coalesce(mine, F.lit(0)).cast(kind)

    money, trips = "revenue_monthly_total_amount", "total_monthly_trips"
    before = F.col("revenue_year_before").cast("double")
    return (mart.filter(F.year("revenue_month").isin(year, year - 1))
            .groupBy("revenue_zone", "service_type", F.month("revenue_month").alias("month"))
            .agg(total(money, year, "decimal(38,9)").alias("revenue"),
                 total(money, year - 1, "decimal(38,9)").alias("revenue_year_before"),
                 total(trips, year, "bigint").alias("trips"),
                 total(trips, year - 1, "bigint").alias("trips_year_before"))
            .withColumn("revenue_change", F.when(before != 0, (
                F.col("revenue") - F.col("revenue_year_before")).cast("double") / before)))


def daily_zone_demand(spark: SparkSession, root: str, first: str = "2019-01-01", last: str = "2020-12-31",
                      path: str | None = None) -> DataFrame:
    """Pickups of every known zone on every day, with the zone's earlier demand.

    Zones times days is small and does not grow with the trips, which are
    counted before they meet it.
    """
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    grid = wh.dim_zones(read_zones(spark, root)).filter(~F.col("borough").eqNullSafe("Unknown")).select(
        "location_id", F.explode(days).alias("pickup_date"))
    counts = warehouse.fact_trips_plan(spark, root).groupBy(
        F.col("pickup_location_id").alias("location_id"), F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"))
    by_day = Window.partitionBy("location_id").orderBy("pickup_date")
    month = by_day.rowsBetween(-28, -1)
    demand = grid.join(counts, ["location_id", "pickup_date"], "left").na.fill(0, ["trips"]).select(
        "location_id", "pickup_date", "trips",
        F.lag("trips", 7).over(by_day).alias("trips_week_before"),
        F.when(F.count("trips").over(month) == 28, F.avg("trips").over(month)).alias("mean_prior_28_days"))
    return write_parquet(demand, path or fresh_dir(spark, "daily_zone_demand"))


def zone_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Typical and slow travel times between known zones, per service and month."""
    fhv = drop_unrepresentable_dropoffs(clean_trips(read_trips(spark, root, "fhv"), SERVICES["fhv"]))
    known = wh.dim_zones(read_zones(spark, root)).filter(~F.col("borough").eqNullSafe("Unknown")).select("location_id")
    known = bounded_broadcast(known)
    for column in ("pu_location_id", "do_location_id"):
        fhv = fhv.join(known, F.col(column) == F.col("location_id"), "left_semi")
    columns = ["service_type", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"]
    fhv = fhv.withColumnsRenamed({"pu_location_id": columns[3], "do_location_id": columns[4]})
    trips = warehouse.fact_trips_plan(spark, root).select(*columns).unionByName(
        fhv.withColumn("service_type", F.lit("fhv")).select(*columns)).filter("dropoff_datetime > pickup_datetime")
    trips = trips.select("service_type", month_start("pickup_datetime").alias("month"), *columns[3:],
                         F.timestamp_diff("MICROSECOND", "pickup_datetime", "dropoff_datetime").alias("micros"))
    times = exact_quantiles(trips, ["service_type", "month", *columns[3:]], "micros", {"median": 50, "p90": 90})
    minute = 60_000_000
    return times.select("service_type", "month", *columns[3:], F.col("n").alias("trips"),
                        (F.col("median") / minute).alias("median_minutes"), (F.col("p90") / minute).alias("p90_minutes"))


def zone_demand_forecast(spark: SparkSession, root: str, first: str = "2020-12-01", base: str | None = None) -> DataFrame:
    """Each zone's pickups forecast one day ahead, next to what came."""
    base = base or fresh_dir(spark, "demand_forecast")
    return forecast(daily_zone_demand(spark, root, path=f"{base}/demand"), first, f"{base}/model")
