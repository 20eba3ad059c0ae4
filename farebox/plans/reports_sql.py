"""Reference SQL (DuckDB dialect) for the jobs in ``farebox.plans.reports``."""

from farebox.plans.sql_parts import whole
from farebox.plans.warehouse_sql import (FACT_TRIPS_SQL, MONTHLY_ZONE_REVENUE_SQL, STAGED_GREEN_SQL,
                                         STAGED_YELLOW_SQL)

TRIP_LOAD_REPORT_SQL = f"""
WITH y AS (SELECT source_file, {whole('CAST(payment_type AS VARCHAR)')} AS code FROM yellow_trips),
g AS (SELECT source_file, {whole('CAST(payment_type AS VARCHAR)')} AS code FROM green_trips)
SELECT 'yellow' AS service, source_file, count(*) AS rows_read, 0 AS rows_dropped, count(*) AS rows_loaded,
  count(*) FILTER (code = 0) AS payments_repaired, count(*) FILTER (code IN (0, 6)) AS voided_trips
FROM y GROUP BY ALL
UNION ALL
SELECT 'green', source_file, count(*), 0, count(*), count(*) FILTER (code IS NULL),
  count(*) FILTER (code IS NULL OR code = 6)
FROM g GROUP BY ALL
UNION ALL
SELECT 'fhv', source_file, count(*),
  count(*) - count(*) FILTER ("dropOff_datetime" <= TIMESTAMP '2262-04-11 23:47:16.854775'),
  count(*) FILTER ("dropOff_datetime" <= TIMESTAMP '2262-04-11 23:47:16.854775'), 0, 0
FROM fhv_trips GROUP BY ALL"""

TRIP_ATTRITION_SQL = f"""
WITH counted AS (
  SELECT 'green' AS service_type, lpep_pickup_datetime AS t, 1 AS r,
    CASE WHEN {whole('VendorID')} IS NULL THEN 1 ELSE 0 END AS v, 0 AS s, 0 AS f FROM green_trips
  UNION ALL SELECT 'yellow', tpep_pickup_datetime, 1,
    CASE WHEN {whole('VendorID')} IS NULL THEN 1 ELSE 0 END, 0, 0 FROM yellow_trips
  UNION ALL SELECT 'green', pickup_datetime, 0, 0, 1, 0 FROM ({STAGED_GREEN_SQL})
  UNION ALL SELECT 'yellow', pickup_datetime, 0, 0, 1, 0 FROM ({STAGED_YELLOW_SQL})
  UNION ALL SELECT service_type, pickup_datetime, 0, 0, 0, 1 FROM ({FACT_TRIPS_SQL}))
SELECT service_type, CAST(date_trunc('month', t) AS TIMESTAMP) AS month, sum(r) AS raw_rows, sum(v) AS no_vendor_rows,
  sum(r) - sum(v) - sum(s) AS repeated_rows, sum(s) - sum(f) AS unknown_zone_rows, sum(f) AS fact_rows
FROM counted GROUP BY 1, 2"""

ZONE_REVENUE_CHANGE_SQL = f"""
WITH mart AS (SELECT revenue_zone, service_type, year(revenue_month) AS y, month(revenue_month) AS month,
    revenue_monthly_total_amount AS revenue, total_monthly_trips AS trips FROM ({MONTHLY_ZONE_REVENUE_SQL})),
now AS (SELECT * FROM mart WHERE y = 2020), before AS (SELECT * FROM mart WHERE y = 2019)
SELECT revenue_zone, service_type, month, coalesce(now.revenue, 0) AS revenue,
  coalesce(before.revenue, 0) AS revenue_year_before, coalesce(now.trips, 0) AS trips,
  coalesce(before.trips, 0) AS trips_year_before,
  CAST(coalesce(now.revenue, 0) - before.revenue AS DOUBLE) / nullif(CAST(before.revenue AS DOUBLE), 0) AS revenue_change
FROM now FULL JOIN before USING (revenue_zone, service_type, month)"""

DAILY_ZONE_DEMAND_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2020-12-31', INTERVAL 1 DAY)) AS DATE) AS d),
counts AS (SELECT pickup_location_id AS z, CAST(pickup_datetime AS DATE) AS d, count(*) AS n FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2),
demand AS (SELECT CAST(locationid AS BIGINT) AS z, days.d, coalesce(n, 0) AS n
  FROM taxi_zones CROSS JOIN days LEFT JOIN counts ON z = locationid AND counts.d = days.d
  WHERE borough IS DISTINCT FROM 'Unknown')
SELECT z AS location_id, d AS pickup_date, n AS trips, lag(n, 7) OVER (PARTITION BY z ORDER BY d) AS trips_week_before,
  CASE WHEN d >= DATE '2019-01-29' THEN avg(n) OVER (PARTITION BY z ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END
    AS mean_prior_28_days
FROM demand"""

ZONE_TRAVEL_TIMES_SQL = f"""
WITH known AS (SELECT CAST(locationid AS BIGINT) AS id FROM taxi_zones WHERE borough IS DISTINCT FROM 'Unknown'),
trips AS (
  SELECT service_type, pickup_datetime AS p, dropoff_datetime AS d, pickup_location_id, dropoff_location_id
  FROM ({FACT_TRIPS_SQL})
  UNION ALL SELECT 'fhv', pickup_datetime, "dropOff_datetime", "PUlocationID", "DOlocationID" FROM fhv_trips
  WHERE "dropOff_datetime" <= TIMESTAMP '2262-04-11 23:47:16.854775'
    AND "PUlocationID" IN (SELECT id FROM known) AND "DOlocationID" IN (SELECT id FROM known)),
times AS (SELECT *, date_diff('microsecond', p, d) / 60000000.0 AS minutes FROM trips WHERE d > p)
SELECT service_type, CAST(date_trunc('month', p) AS TIMESTAMP) AS month, pickup_location_id, dropoff_location_id,
  count(*) AS trips, quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.9) AS p90_minutes
FROM times GROUP BY ALL"""
