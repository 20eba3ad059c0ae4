"""Dashboard datasets over the trip fact of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import dashboard as d
from farebox.operators.dashboard import ReportFilters
from farebox.plans.warehouse import fact_trips_plan


def trips_per_day_by_service(spark: SparkSession, root: str,
                             filters: ReportFilters = ReportFilters()) -> DataFrame:
    """Fact trips per pickup day and service under the report's controls."""
    return d.trips_per_day_by_service(fact_trips_plan(spark, root), filters)


def trip_scorecard(spark: SparkSession, root: str,
                   filters: ReportFilters = ReportFilters()) -> DataFrame:
    """Total fact trips and passengers under the report's controls."""
    return d.trip_scorecard(fact_trips_plan(spark, root), filters)


def service_share(spark: SparkSession, root: str,
                  filters: ReportFilters = ReportFilters()) -> DataFrame:
    """Each service's share of fact trips under the report's controls."""
    return d.service_share(fact_trips_plan(spark, root), filters)


def trips_per_pickup_zone(spark: SparkSession, root: str,
                          filters: ReportFilters = ReportFilters()) -> DataFrame:
    """Fact trips per pickup zone name under the report's controls."""
    return d.trips_per_pickup_zone(fact_trips_plan(spark, root), filters)


def trips_per_month_by_year(spark: SparkSession, root: str,
                            filters: ReportFilters = ReportFilters()) -> DataFrame:
    """Fact trips per month of the year, one column per year."""
    return d.trips_per_month_by_year(fact_trips_plan(spark, root), filters)
