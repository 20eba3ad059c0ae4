"""Reference SQL (DuckDB dialect) for the nested ride record jobs.

Row ids are not fixed, so the flattened parent leaves ``row_id`` out.
"""

NESTED_RIDES_FLATTEN_SQL = """
SELECT record_hash, vendor_name,
  CAST(strptime(time.pickup, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS time__pickup,
  CAST(strptime(time.dropoff, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS time__dropoff,
  coordinates.start.lon AS coordinates__start__lon, coordinates.start.lat AS coordinates__start__lat,
  coordinates."end".lon AS coordinates__end__lon, coordinates."end".lat AS coordinates__end__lat,
  extracted_at
FROM ride_records"""

NESTED_RIDES_PASSENGERS_SQL = """
SELECT record_hash, extracted_at, CAST(u.pos - 1 AS INT) AS position, u.p.name AS name,
  u.p.rating AS rating
FROM ride_records, LATERAL (SELECT unnest(passengers) AS p, generate_subscripts(passengers, 1) AS pos) u"""

RIDE_RECORDS_UPSERT_SQL = """
SELECT DISTINCT * FROM ride_records r
WHERE extracted_at = (SELECT max(extracted_at) FROM ride_records s WHERE s.record_hash = r.record_hash)"""
