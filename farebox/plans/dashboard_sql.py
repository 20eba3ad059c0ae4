"""Reference SQL (DuckDB dialect) for the dashboard datasets, default controls."""

from farebox.plans.warehouse_sql import FACT_TRIPS_SQL

_FILTERED = f"""
WITH f AS (SELECT * FROM ({FACT_TRIPS_SQL})
  WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'
    AND service_type IN ('green', 'yellow'))"""

TRIPS_PER_DAY_BY_SERVICE_SQL = _FILTERED + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, service_type, count(*) AS trips
FROM f GROUP BY 1, 2"""

TRIP_SCORECARD_SQL = _FILTERED + """
SELECT count(*) AS total_trips, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS total_passengers
FROM f"""

SERVICE_SHARE_SQL = _FILTERED + """
SELECT service_type, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM f GROUP BY 1"""

TRIPS_PER_PICKUP_ZONE_SQL = _FILTERED + """
SELECT pickup_zone, count(*) AS trips FROM f GROUP BY 1"""

TRIPS_PER_MONTH_BY_YEAR_SQL = _FILTERED + """
SELECT CAST(month(pickup_datetime) AS INT) AS month,
  count(*) FILTER (WHERE year(pickup_datetime) = 2019) AS trips_2019,
  count(*) FILTER (WHERE year(pickup_datetime) = 2020) AS trips_2020
FROM f WHERE year(pickup_datetime) IN (2019, 2020) GROUP BY 1"""
