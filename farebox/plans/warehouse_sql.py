"""Reference SQL (DuckDB dialect) for the warehouse jobs.

Each constant states, over the raw tables registered as views under their
own names, what the matching job in ``farebox.plans.warehouse`` returns.
The tests run both and compare.
"""

from farebox.plans.sql_parts import whole as _whole


_MONEY = "DECIMAL(38,9)"

_PAYMENT_LABEL = """CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
    WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
    WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END"""

_STAGED_SELECT = f"""
SELECT md5(CAST(vendor_id AS VARCHAR) || '-' || strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS trip_id,
  vendor_id, rate_code_id, pu_location_id, do_location_id, pickup_datetime, dropoff_datetime,
  store_and_fwd_flag, passenger_count, CAST(trip_distance AS {_MONEY}) AS trip_distance, trip_type,
  CAST(fare_amount AS {_MONEY}) AS fare_amount, CAST(extra AS {_MONEY}) AS extra,
  CAST(mta_tax AS {_MONEY}) AS mta_tax, CAST(tip_amount AS {_MONEY}) AS tip_amount,
  CAST(tolls_amount AS {_MONEY}) AS tolls_amount, CAST(ehail_fee AS {_MONEY}) AS ehail_fee,
  CAST(improvement_surcharge AS {_MONEY}) AS improvement_surcharge,
  CAST(congestion_surcharge AS {_MONEY}) AS congestion_surcharge,
  CAST(total_amount AS {_MONEY}) AS total_amount,
  coalesce(payment_type, 0) AS payment_type,
  {_PAYMENT_LABEL} AS payment_type_description
FROM ranked WHERE rn = 1"""

STAGED_GREEN_SQL = f"""
WITH cleaned AS (
  SELECT {_whole('VendorID')} AS vendor_id, lpep_pickup_datetime AS pickup_datetime,
    lpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag,
    {_whole('RatecodeID')} AS rate_code_id, {_whole('PULocationID')} AS pu_location_id,
    {_whole('DOLocationID')} AS do_location_id, CAST(passenger_count AS BIGINT) AS passenger_count,
    trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
    improvement_surcharge, total_amount, CAST(payment_type AS BIGINT) AS payment_type,
    CAST(trip_type AS BIGINT) AS trip_type, congestion_surcharge
  FROM green_trips),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_id, pickup_datetime ORDER BY
    dropoff_datetime NULLS LAST, store_and_fwd_flag NULLS LAST, rate_code_id NULLS LAST,
    pu_location_id NULLS LAST, do_location_id NULLS LAST, passenger_count NULLS LAST,
    trip_distance NULLS LAST, fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST,
    tip_amount NULLS LAST, tolls_amount NULLS LAST, ehail_fee NULLS LAST,
    improvement_surcharge NULLS LAST, total_amount NULLS LAST, payment_type NULLS LAST,
    trip_type NULLS LAST, congestion_surcharge NULLS LAST) AS rn
  FROM cleaned WHERE vendor_id IS NOT NULL)
{_STAGED_SELECT}"""

STAGED_YELLOW_SQL = f"""
WITH cleaned AS (
  SELECT {_whole('VendorID')} AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime, CAST(passenger_count AS BIGINT) AS passenger_count,
    trip_distance, {_whole('RatecodeID')} AS rate_code_id, store_and_fwd_flag,
    {_whole('PULocationID')} AS pu_location_id, {_whole('DOLocationID')} AS do_location_id,
    CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
    CAST(1 AS BIGINT) AS trip_type, CAST(0 AS DOUBLE) AS ehail_fee
  FROM yellow_trips),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_id, pickup_datetime ORDER BY
    dropoff_datetime NULLS LAST, passenger_count NULLS LAST, trip_distance NULLS LAST,
    rate_code_id NULLS LAST, store_and_fwd_flag NULLS LAST, pu_location_id NULLS LAST,
    do_location_id NULLS LAST, payment_type NULLS LAST, fare_amount NULLS LAST,
    extra NULLS LAST, mta_tax NULLS LAST, tip_amount NULLS LAST, tolls_amount NULLS LAST,
    improvement_surcharge NULLS LAST, total_amount NULLS LAST,
    congestion_surcharge NULLS LAST) AS rn
  FROM cleaned WHERE vendor_id IS NOT NULL)
{_STAGED_SELECT}"""

DIM_ZONES_SQL = """
SELECT CAST(locationid AS BIGINT) AS location_id, borough, zone,
  replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones"""

FACT_TRIPS_SQL = f"""
WITH g AS ({STAGED_GREEN_SQL}), y AS ({STAGED_YELLOW_SQL}),
trips AS (SELECT *, 'green' AS service_type FROM g UNION ALL SELECT *, 'yellow' FROM y),
known AS (SELECT * FROM ({DIM_ZONES_SQL}) WHERE borough IS DISTINCT FROM 'Unknown')
SELECT t.trip_id, t.vendor_id, t.service_type, t.rate_code_id,
  t.pu_location_id AS pickup_location_id, p.borough AS pickup_borough, p.zone AS pickup_zone,
  t.do_location_id AS dropoff_location_id, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
  t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
  t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
  t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.congestion_surcharge,
  t.total_amount, t.payment_type, t.payment_type_description
FROM trips t
JOIN known p ON t.pu_location_id = p.location_id
JOIN known d ON t.do_location_id = d.location_id"""

MONTHLY_ZONE_REVENUE_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL})
SELECT pickup_zone AS revenue_zone,
  CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
  service_type,
  CAST(sum(fare_amount) AS {_MONEY}) AS revenue_monthly_fare,
  CAST(sum(extra) AS {_MONEY}) AS revenue_monthly_extra,
  CAST(sum(mta_tax) AS {_MONEY}) AS revenue_monthly_mta_tax,
  CAST(sum(tip_amount) AS {_MONEY}) AS revenue_monthly_tip_amount,
  CAST(sum(tolls_amount) AS {_MONEY}) AS revenue_monthly_tolls_amount,
  CAST(sum(ehail_fee) AS {_MONEY}) AS revenue_monthly_ehail_fee,
  CAST(sum(improvement_surcharge) AS {_MONEY}) AS revenue_monthly_improvement_surcharge,
  CAST(sum(congestion_surcharge) AS {_MONEY}) AS revenue_monthly_congestion_surcharge,
  CAST(sum(total_amount) AS {_MONEY}) AS revenue_monthly_total_amount,
  count(trip_id) AS total_monthly_trips,
  avg(passenger_count) AS avg_monthly_passenger_count,
  CAST(avg(trip_distance) AS DOUBLE) AS avg_monthly_trip_distance
FROM fact GROUP BY 1, 2, 3"""

BOROUGH_FLOW_MATRIX_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL})
SELECT CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS month, service_type,
  pickup_borough, dropoff_borough, count(*) AS trips,
  CAST(sum(total_amount) AS {_MONEY}) AS total_amount,
  CAST(avg(trip_distance) AS DOUBLE) AS avg_trip_distance
FROM fact GROUP BY 1, 2, 3, 4"""

INCREMENTAL_FACT_REFRESH_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL}),
first_run AS (SELECT * FROM fact WHERE pickup_datetime < TIMESTAMP '2020-01-01')
SELECT * FROM first_run
UNION ALL
SELECT * FROM fact WHERE trip_id NOT IN (SELECT trip_id FROM first_run)"""

ZONE_REVENUE_RANK_SQL = f"""
WITH mart AS ({MONTHLY_ZONE_REVENUE_SQL}),
ranked AS (
  SELECT revenue_month, service_type, revenue_zone, revenue_monthly_total_amount,
    rank() OVER (PARTITION BY revenue_month, service_type
                 ORDER BY revenue_monthly_total_amount DESC NULLS LAST) AS rank
  FROM mart)
SELECT * FROM ranked WHERE rank <= 5"""

_EARLY_GREEN_SQL = STAGED_GREEN_SQL.replace(
    "FROM green_trips", "FROM (SELECT * FROM green_trips WHERE NOT contains(source_file, '2020-12'))")

MODEL_MATERIALIZATIONS_SQL = f"""
WITH early AS ({_EARLY_GREEN_SQL}), whole AS ({STAGED_GREEN_SQL}),
n AS (SELECT (SELECT count(*) FROM early) AS a, (SELECT count(*) FROM whole) AS b,
  (SELECT count(*) FROM whole WHERE trip_id NOT IN (SELECT trip_id FROM early)) AS added)
SELECT 'view' AS materialization, true AS in_catalog, a AS rows_first_run, b AS rows_after_arrival, b AS rows_second_run FROM n
UNION ALL SELECT 'table', true, a, a, b FROM n
UNION ALL SELECT 'incremental', true, a, a, a + added FROM n
UNION ALL SELECT 'ephemeral', false, a, a, b FROM n"""
