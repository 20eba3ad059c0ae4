"""Reference SQL (DuckDB dialect) for the model data tests."""

from farebox.plans.warehouse_sql import FACT_TRIPS_SQL, STAGED_GREEN_SQL, STAGED_YELLOW_SQL

_STAGED_BOTH = f"""
WITH s AS (SELECT *, 'green' AS service_type FROM ({STAGED_GREEN_SQL})
           UNION ALL SELECT *, 'yellow' FROM ({STAGED_YELLOW_SQL}))"""

DUPLICATE_TRIP_IDS_SQL = f"""
SELECT trip_id, count(*) AS occurrences FROM ({FACT_TRIPS_SQL})
WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

INVALID_PAYMENT_TYPES_SQL = _STAGED_BOTH + """
SELECT service_type, payment_type, count(*) AS rows FROM s
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 1, 2"""

ORPHAN_ZONE_REFERENCES_SQL = _STAGED_BOTH + """
SELECT service_type, 'pickup' AS "end", pu_location_id AS location_id, count(*) AS rows FROM s
WHERE pu_location_id IS NOT NULL AND pu_location_id NOT IN (SELECT locationid FROM taxi_zones)
GROUP BY 1, 2, 3
UNION ALL
SELECT service_type, 'dropoff', do_location_id, count(*) FROM s
WHERE do_location_id IS NOT NULL AND do_location_id NOT IN (SELECT locationid FROM taxi_zones)
GROUP BY 1, 2, 3"""
