"""Reference SQL (DuckDB dialect) for the load jobs in ``farebox.plans.loads``.

The fingerprint's exact value is not fixed, so the merge statements leave
``unique_row_id`` out; the tests check it separately.
"""

from farebox.plans.sql_parts import whole as _whole


LAKE_EXPORT_YELLOW_SQL = f"""
SELECT {_whole('VendorID')} AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
  CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
  {_whole('RatecodeID')} AS rate_code_id, store_and_fwd_flag,
  {_whole('PULocationID')} AS pu_location_id, {_whole('DOLocationID')} AS do_location_id,
  CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
  tolls_amount, improvement_surcharge, total_amount, congestion_surcharge
FROM yellow_trips"""

LAKE_EXPORT_GREEN_SQL = f"""
SELECT {_whole('VendorID')} AS vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime,
  store_and_fwd_flag, {_whole('RatecodeID')} AS rate_code_id,
  {_whole('PULocationID')} AS pu_location_id, {_whole('DOLocationID')} AS do_location_id,
  CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance, fare_amount, extra,
  mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
  CAST(payment_type AS BIGINT) AS payment_type, CAST(trip_type AS BIGINT) AS trip_type,
  congestion_surcharge
FROM green_trips"""

LAKE_EXPORT_FHV_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
  PUlocationID AS pu_location_id, DOlocationID AS do_location_id,
  TRY_CAST(round(SR_Flag) AS BIGINT) AS sr_flag, Affiliated_base_number AS affiliated_base_number
FROM fhv_trips"""

_GREEN_RAW = """VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
  RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra,
  mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
  payment_type, trip_type, congestion_surcharge"""

_SEVEN = """VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
  fare_amount, trip_distance"""

_FIVE = "VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID"


def _first_file_rows(fields: str) -> str:
    return f"""
WITH t AS (SELECT *, regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) AS m FROM green_trips),
w AS (SELECT *, min(m) OVER (PARTITION BY {fields}) AS first_m FROM t)
SELECT regexp_replace(source_file, '\\.gz$', '') AS filename, {_GREEN_RAW}
FROM w WHERE m = first_m"""


MONTH_BACKFILL_SQL = _first_file_rows(_SEVEN)

WAREHOUSE_MERGE_LOAD_SQL = _first_file_rows(_FIVE)

MONTHLY_MERGE_LOAD_SQL = f"""
WITH t AS (SELECT *, regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) AS m FROM green_trips),
w AS (SELECT *, min(m) OVER (PARTITION BY {_SEVEN}) AS first_m FROM t)
SELECT regexp_replace(source_file, '\\.gz$', '') AS filename, {_GREEN_RAW}
FROM w WHERE m = '2019-02' AND first_m = '2019-02'"""

FILE_ROW_RECONCILIATION_SQL = f"""
WITH loaded AS ({MONTH_BACKFILL_SQL}),
src AS (SELECT source_file, count(*) AS source_rows FROM green_trips GROUP BY 1),
dst AS (SELECT filename, count(*) AS loaded_rows FROM loaded GROUP BY 1),
per_file AS (
  SELECT s.source_file, s.source_rows, coalesce(d.loaded_rows, 0) AS loaded_rows
  FROM src s LEFT JOIN dst d ON regexp_replace(s.source_file, '\\.gz$', '') = d.filename),
all_rows AS (
  SELECT * FROM per_file
  UNION ALL SELECT NULL, sum(source_rows), sum(loaded_rows) FROM per_file)
SELECT source_file, CAST(source_rows AS BIGINT) AS source_rows,
  CAST(loaded_rows AS BIGINT) AS loaded_rows,
  CAST(source_rows - loaded_rows AS BIGINT) AS missing_rows
FROM all_rows"""
