"""Reference SQL (DuckDB dialect) for the partitioned table jobs."""

from farebox.plans.loads_sql import LAKE_EXPORT_YELLOW_SQL

PARTITIONED_CLUSTERED_TABLE_SQL = f"""
SELECT *, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date FROM ({LAKE_EXPORT_YELLOW_SQL})"""

RECLUSTER_PARTITIONS_SQL = PARTITIONED_CLUSTERED_TABLE_SQL

PARTITION_ROW_COUNTS_SQL = """
SELECT CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date, count(*) AS rows
FROM yellow_trips GROUP BY 1"""

EXPIRE_OLD_PARTITIONS_SQL = f"""
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM ({LAKE_EXPORT_YELLOW_SQL})
WHERE CAST(tpep_pickup_datetime AS DATE) >= DATE '2020-01-01'"""

PARTITION_SCHEME_LAYOUT_SQL = f"""
WITH lake AS ({LAKE_EXPORT_YELLOW_SQL})
SELECT 'hour' AS scheme, strftime(tpep_pickup_datetime, '%Y-%m-%d %H') AS partition_value,
  count(*) AS rows FROM lake GROUP BY 1, 2
UNION ALL SELECT 'month', strftime(tpep_pickup_datetime, '%Y-%m'), count(*) FROM lake GROUP BY 1, 2
UNION ALL SELECT 'year', strftime(tpep_pickup_datetime, '%Y'), count(*) FROM lake GROUP BY 1, 2
UNION ALL SELECT 'pu_range', CAST(CAST(floor(pu_location_id / 10) AS BIGINT) AS VARCHAR), count(*)
  FROM lake GROUP BY 1, 2"""
