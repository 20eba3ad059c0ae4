"""Reference SQL (DuckDB dialect) for the ride API loads, over ``api_rides``.

The pages of the test tables are contiguous from 1, so every record is read.
"""

_RECORDS = """
WITH r AS (
  SELECT End_Lat AS end_lat, End_Lon AS end_lon, Fare_Amt AS fare_amt,
    Passenger_Count AS passenger_count, Payment_Type AS payment_type, Start_Lat AS start_lat,
    Start_Lon AS start_lon, Tip_Amt AS tip_amt, Tolls_Amt AS tolls_amt, Total_Amt AS total_amt,
    Trip_Distance AS trip_distance,
    CAST(Trip_Dropoff_DateTime AS TIMESTAMP) AS trip_dropoff_date_time,
    CAST(Trip_Pickup_DateTime AS TIMESTAMP) AS trip_pickup_date_time,
    surcharge, vendor_name
  FROM api_rides)"""

API_RIDES_FULL_LOAD_SQL = _RECORDS + "\nSELECT * FROM r"

API_RIDES_APPEND_TWICE_SQL = _RECORDS + "\nSELECT * FROM r UNION ALL SELECT * FROM r"

API_RIDES_INCREMENTAL_LOAD_SQL = _RECORDS + """,
k AS (SELECT * FROM r WHERE trip_dropoff_date_time >= TIMESTAMP '2009-06-15 00:00:00')
SELECT * FROM k WHERE trip_dropoff_date_time < (SELECT max(trip_dropoff_date_time) FROM k)
UNION ALL
SELECT DISTINCT * FROM k WHERE trip_dropoff_date_time = (SELECT max(trip_dropoff_date_time) FROM k)"""

AVG_API_TRIP_MINUTES_SQL = """
SELECT avg(date_diff('minute', CAST(Trip_Pickup_DateTime AS TIMESTAMP),
                     CAST(Trip_Dropoff_DateTime AS TIMESTAMP))) AS avg_minutes
FROM api_rides"""
