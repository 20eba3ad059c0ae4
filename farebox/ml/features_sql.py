"""Reference SQL (DuckDB dialect) for the deterministic tip-model feature jobs."""

_LAKE_YELLOW = """
SELECT CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
  TRY_CAST(round(TRY_CAST(trim(PULocationID) AS DOUBLE)) AS BIGINT) AS pu_location_id,
  TRY_CAST(round(TRY_CAST(trim(DOLocationID) AS DOUBLE)) AS BIGINT) AS do_location_id,
  CAST(payment_type AS BIGINT) AS payment_type, fare_amount, tolls_amount, tip_amount
FROM yellow_trips"""

TIP_FEATURE_TABLE_SQL = f"""
SELECT passenger_count, trip_distance, CAST(pu_location_id AS VARCHAR) AS pu_location_id,
  CAST(do_location_id AS VARCHAR) AS do_location_id, CAST(payment_type AS VARCHAR) AS payment_type,
  fare_amount, tolls_amount, tip_amount
FROM ({_LAKE_YELLOW}) WHERE fare_amount != 0"""

ML_IMPUTE_SQL = f"""
WITH f AS ({TIP_FEATURE_TABLE_SQL})
SELECT coalesce(CAST(passenger_count AS DOUBLE), (SELECT avg(passenger_count) FROM f)) AS passenger_count,
  coalesce(trip_distance, (SELECT avg(trip_distance) FROM f)) AS trip_distance,
  coalesce(pu_location_id, '__NULL__') AS pu_location_id,
  coalesce(do_location_id, '__NULL__') AS do_location_id,
  coalesce(payment_type, '__NULL__') AS payment_type,
  coalesce(fare_amount, (SELECT avg(fare_amount) FROM f)) AS fare_amount,
  coalesce(tolls_amount, (SELECT avg(tolls_amount) FROM f)) AS tolls_amount,
  tip_amount
FROM f"""

ML_TIMESTAMP_FEATURES_SQL = """
SELECT tpep_pickup_datetime, CAST(hour(tpep_pickup_datetime) AS INT) AS pickup_hour,
  CAST(dayofweek(tpep_pickup_datetime) + 1 AS INT) AS pickup_day_of_week,
  CAST(month(tpep_pickup_datetime) AS INT) AS pickup_month,
  CAST(year(tpep_pickup_datetime) AS INT) AS pickup_year
FROM yellow_trips"""

ML_BUCKETIZE_SQL = f"""
SELECT trip_distance,
  CASE WHEN trip_distance IS NULL THEN NULL WHEN trip_distance < 1 THEN 'bin_1'
       WHEN trip_distance < 3 THEN 'bin_2' WHEN trip_distance < 7 THEN 'bin_3'
       WHEN trip_distance < 10 THEN 'bin_4' ELSE 'bin_5' END AS bucket
FROM ({TIP_FEATURE_TABLE_SQL})"""
