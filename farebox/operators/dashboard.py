"""Datasets behind the trip dashboard, all over the fact table.

Every dataset accepts the report's two controls, a pickup-date range and
a set of services, as a ``ReportFilters``. The date control is applied as
a range on the pickup timestamp so it prunes partitions and row groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.trips import in_dates


@dataclass(frozen=True)
class ReportFilters:
    first_day: str = "2019-01-01"
    last_day: str = "2020-12-31"
    services: tuple[str, ...] = ("green", "yellow")


def filtered(fact: DataFrame, filters: ReportFilters) -> DataFrame:
    return (fact.filter(in_dates("pickup_datetime", filters.first_day, filters.last_day))
            .filter(F.col("service_type").isin(list(filters.services))))


def trips_per_day_by_service(fact: DataFrame, filters: ReportFilters = ReportFilters()) -> DataFrame:
    return (filtered(fact, filters)
            .groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "service_type")
            .agg(F.count(F.lit(1)).alias("trips")))


def trip_scorecard(fact: DataFrame, filters: ReportFilters = ReportFilters()) -> DataFrame:
    return filtered(fact, filters).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("total_passengers"))


def service_share(fact: DataFrame, filters: ReportFilters = ReportFilters()) -> DataFrame:
    """Trips per service and its share of all trips under the controls.

    The per-service counts are a handful of rows; the total is a window
    over them, so the fact is scanned once.
    """
    per = filtered(fact, filters).groupBy("service_type").agg(F.count(F.lit(1)).alias("trips"))
    # One row per service: an unpartitioned window over a handful of rows.
    total = F.sum("trips").over(Window.partitionBy())
    return per.withColumn("share", F.col("trips") / total)


def trips_per_pickup_zone(fact: DataFrame, filters: ReportFilters = ReportFilters()) -> DataFrame:
    return (filtered(fact, filters).groupBy("pickup_zone")
            .agg(F.count(F.lit(1)).alias("trips")))


def trips_per_month_by_year(fact: DataFrame, filters: ReportFilters = ReportFilters(),
                            years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Trips per month of the year with one column per year (a fixed pivot)."""
    rows = filtered(fact, filters).filter(F.year("pickup_datetime").isin(list(years)))
    out = rows.groupBy(F.month("pickup_datetime").alias("month")).agg(
        *[F.count_if(F.year("pickup_datetime") == y).alias(f"trips_{y}") for y in years])
    return out.select(F.col("month").cast("int"), *[f"trips_{y}" for y in years])
