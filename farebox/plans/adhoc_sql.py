"""Reference SQL (DuckDB dialect) for the ad-hoc jobs in ``farebox.plans.adhoc``.

Each constant is computed over the raw tables registered as views under
their own names, with the jobs' default parameters.
"""

from farebox.plans.sql_parts import whole as _whole


ZONE_LABELED_TRIPS_SQL = f"""
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.total_amount,
  coalesce(p.borough, '') || ' / ' || coalesce(p.zone, '') AS pickup_loc,
  coalesce(d.borough, '') || ' / ' || coalesce(d.zone, '') AS dropoff_loc
FROM yellow_trips t, taxi_zones p, taxi_zones d
WHERE {_whole('t.PULocationID')} = p.locationid AND {_whole('t.DOLocationID')} = d.locationid"""

DISTANCE_BAND_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE trip_distance <= 1) AS up_to_1_mile,
  count(*) FILTER (WHERE trip_distance > 1 AND trip_distance <= 3) AS from_1_to_3_miles,
  count(*) FILTER (WHERE trip_distance > 3 AND trip_distance <= 7) AS from_3_to_7_miles,
  count(*) FILTER (WHERE trip_distance > 7 AND trip_distance <= 10) AS from_7_to_10_miles,
  count(*) FILTER (WHERE trip_distance > 10) AS over_10_miles
FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-10-01' AND lpep_pickup_datetime < TIMESTAMP '2019-11-01'
  AND lpep_dropoff_datetime >= TIMESTAMP '2019-10-01' AND lpep_dropoff_datetime < TIMESTAMP '2019-11-01'"""

TRIPS_PER_PERIOD_SQL = """
SELECT 'yellow' AS service, CAST(year(tpep_pickup_datetime) AS INT) AS year,
  CAST(month(tpep_pickup_datetime) AS INT) AS month, count(*) AS trips FROM yellow_trips GROUP BY 1, 2, 3
UNION ALL
SELECT 'green', CAST(year(lpep_pickup_datetime) AS INT), CAST(month(lpep_pickup_datetime) AS INT), count(*)
FROM green_trips GROUP BY 1, 2, 3
UNION ALL
SELECT 'fhv', CAST(year(pickup_datetime) AS INT), CAST(month(pickup_datetime) AS INT), count(*)
FROM fhv_trips GROUP BY 1, 2, 3"""

DISTINCT_PICKUP_ZONES_SQL = f"""
SELECT count(DISTINCT {_whole('PULocationID')}) AS distinct_pickup_zones FROM yellow_trips"""

VENDORS_IN_DATE_RANGE_SQL = f"""
SELECT DISTINCT 'date' AS form, {_whole('VendorID')} AS vendor_id FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-15'
UNION
SELECT DISTINCT 'timestamp', {_whole('VendorID')} FROM yellow_trips
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2019-06-01' AND TIMESTAMP '2019-06-15'"""

GLOBAL_MIN_MAX_SQL = """
SELECT max(tpep_pickup_datetime) AS latest_pickup, min(tpep_pickup_datetime) AS earliest_pickup,
  max(total_amount) AS max_total_amount FROM yellow_trips"""

BUSIEST_DAYS_SQL = """
SELECT CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date, count(*) AS trips,
  max(total_amount) AS max_total_amount, max(passenger_count) AS max_passenger_count
FROM yellow_trips GROUP BY 1 ORDER BY trips DESC, dropoff_date ASC LIMIT 100"""

DAILY_ZONE_STATS_SQL = f"""
SELECT CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date, {_whole('DOLocationID')} AS do_location_id,
  count(*) AS trips, max(total_amount) AS max_total_amount, max(passenger_count) AS max_passenger_count
FROM yellow_trips GROUP BY 1, 2"""

LONGEST_TRIP_PER_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, max(trip_distance) AS max_trip_distance
FROM green_trips GROUP BY 1"""

ZONES_OVER_REVENUE_SQL = f"""
WITH per_id AS (
  SELECT {_whole('PULocationID')} AS pu_location_id, sum(total_amount) AS total_amount
  FROM green_trips WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2019-10-18'
  GROUP BY 1 HAVING sum(total_amount) > 13000)
SELECT p.pu_location_id, z.zone, p.total_amount
FROM per_id p LEFT JOIN taxi_zones z ON p.pu_location_id = z.locationid"""

MAX_TIP_BY_DROPOFF_SQL = f"""
SELECT d.zone AS dropoff_zone, max(t.tip_amount) AS max_tip
FROM green_trips t
LEFT JOIN taxi_zones p ON {_whole('t.PULocationID')} = p.locationid
LEFT JOIN taxi_zones d ON {_whole('t.DOLocationID')} = d.locationid
WHERE t.lpep_pickup_datetime >= TIMESTAMP '2019-10-01' AND t.lpep_pickup_datetime < TIMESTAMP '2019-11-01'
  AND lower(p.zone) = (SELECT lower(zone) FROM taxi_zones WHERE locationid = 74)
GROUP BY 1"""

ORPHAN_LOCATION_TRIPS_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id, total_amount
FROM (SELECT *, {_whole('PULocationID')} AS pu_location_id, {_whole('DOLocationID')} AS do_location_id
      FROM yellow_trips) t
WHERE pu_location_id NOT IN (SELECT locationid FROM taxi_zones)
   OR do_location_id NOT IN (SELECT locationid FROM taxi_zones)"""

ZERO_FARE_COUNT_SQL = """
SELECT count(*) AS zero_fare_trips FROM yellow_trips WHERE fare_amount = 0"""

VENDOR_TRIPS_IN_RANGE_SQL = f"""
SELECT count(*) AS trips FROM yellow_trips
WHERE {_whole('VendorID')} = 1
  AND CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2020-08-31'"""

MONTHLY_FILES_SQL = """
SELECT * FROM yellow_trips
WHERE source_file LIKE 'yellow_tripdata_2019-03.%' OR source_file LIKE 'yellow_tripdata_2019-04.%'
   OR source_file LIKE 'yellow_tripdata_2019-05.%'"""

MISSING_VENDOR_TRIPS_SQL = """
SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
  payment_type, total_amount
FROM yellow_trips WHERE VendorID IS NULL OR trim(VendorID) = ''"""

SOURCE_FRESHNESS_SQL = """
WITH s AS (
  SELECT 'yellow_trips' AS source,
    max(tpep_pickup_datetime) FILTER (WHERE tpep_pickup_datetime <= TIMESTAMP '2021-01-01') AS newest_pickup,
    count(*) FILTER (WHERE tpep_pickup_datetime > TIMESTAMP '2021-01-01') AS future_rows FROM yellow_trips
  UNION ALL
  SELECT 'green_trips',
    max(lpep_pickup_datetime) FILTER (WHERE lpep_pickup_datetime <= TIMESTAMP '2021-01-01'),
    count(*) FILTER (WHERE lpep_pickup_datetime > TIMESTAMP '2021-01-01') FROM green_trips
  UNION ALL
  SELECT 'fhv_trips',
    max(pickup_datetime) FILTER (WHERE pickup_datetime <= TIMESTAMP '2021-01-01'),
    count(*) FILTER (WHERE pickup_datetime > TIMESTAMP '2021-01-01') FROM fhv_trips),
a AS (
  SELECT *, (epoch_us(TIMESTAMP '2021-01-01') - epoch_us(newest_pickup)) / 3600000000.0 AS age_hours FROM s)
SELECT source, newest_pickup, future_rows, age_hours,
  CASE WHEN newest_pickup IS NULL OR age_hours > 72 THEN 'error'
       WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM a"""

FILE_DUPLICATE_REPORT_SQL = """
WITH per_file AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
    mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
    source_file, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS m, count(*) AS n
  FROM yellow_trips GROUP BY ALL),
firsts AS (
  SELECT *, min(m) OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
    passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
    payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount, congestion_surcharge) AS first_m
  FROM per_file)
SELECT source_file, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS repeats_in_file,
  CAST(coalesce(sum(n) FILTER (WHERE first_m < m), 0) AS BIGINT) AS repeats_of_earlier
FROM firsts GROUP BY source_file"""

TRIP_SPEED_OUTLIERS_SQL = f"""
SELECT {_whole('VendorID')} AS vendor_id, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
  count(*) AS trips, max(trip_distance) AS max_trip_distance
FROM yellow_trips
WHERE trip_distance > 0 AND (
  date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) <= 0
  OR trip_distance * 3600 / date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) > 100)
GROUP BY 1, 2"""
