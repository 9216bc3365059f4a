"""Reference SQL (DuckDB dialect) for the taxi-trip queries."""

FARE_BY_ZIP_SQL = """
SELECT pickup_zip, CAST(sum(CAST(fare_amount AS DECIMAL(12, 2))) AS DOUBLE) AS total_fare
FROM taxi_trips GROUP BY pickup_zip
"""

FARE_BY_ZIP_DAILY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(epoch(tpep_pickup_datetime) / 86400) AS INTEGER) AS pickup_date,
       pickup_zip, count(*) AS n_trips,
       CAST(sum(CAST(fare_amount AS DECIMAL(12, 2))) AS DOUBLE) AS total_fare
FROM taxi_trips GROUP BY 1, 2
"""

ZIP_FARE_STATS_SQL = """
SELECT pickup_zip, count(*) AS n_trips,
       count(*) FILTER (WHERE fare_amount IS NULL) AS n_null_fares,
       count(*) FILTER (WHERE fare_amount < 0) AS n_negative_fares,
       CAST(sum(CAST(fare_amount AS DECIMAL(12, 2))) AS DOUBLE) AS total_fare,
       avg(fare_amount) AS avg_fare,
       min(fare_amount) AS min_fare, max(fare_amount) AS max_fare
FROM taxi_trips GROUP BY pickup_zip
"""

TRIPS_QUALITY_AUDIT_SQL = """
WITH flagged AS (
  SELECT *, list_filter([
    CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup' END,
    CASE WHEN fare_amount < 0 THEN 'negative_fare' END,
    CASE WHEN dropoff_zip IS NULL THEN 'null_dropoff_zip' END,
    CASE WHEN fare_amount IS NULL THEN 'null_fare' END,
    CASE WHEN pickup_zip IS NULL THEN 'null_pickup_zip' END,
    CASE WHEN trip_distance = 0 THEN 'zero_distance' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM taxi_trips
)
SELECT * FROM flagged WHERE len(reasons) > 0
"""

TRIPS_DEDUP_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip,
       count(*) AS n_copies
FROM taxi_trips GROUP BY ALL
"""

RELEASED_TRIP_SLICE_SQL = """
SELECT t.* FROM taxi_trips t
WHERE DATE '1970-01-01' + CAST(floor(epoch(t.tpep_pickup_datetime) / 86400) AS INTEGER) IN (
  SELECT batch_date FROM release_ledger WHERE silver_job = 'silver_sessions')
"""

TABLE_PREVIEW_SQL = """
SELECT * FROM taxi_trips
ORDER BY tpep_pickup_datetime NULLS FIRST, tpep_dropoff_datetime NULLS FIRST, trip_distance NULLS FIRST,
         fare_amount NULLS FIRST, pickup_zip NULLS FIRST, dropoff_zip NULLS FIRST
LIMIT 5
"""

TABLE_SCAN_SQL = "SELECT * FROM taxi_trips"

ROW_COUNT_SQL = """
SELECT 'load_outcomes' AS "table", count(*) AS n_rows FROM load_outcomes
UNION ALL SELECT 'control_state', count(*) FROM control_state
UNION ALL SELECT 'release_ledger', count(*) FROM release_ledger
UNION ALL SELECT 'dependency_manifest', count(*) FROM dependency_manifest
UNION ALL SELECT 'job_registry', count(*) FROM job_registry
UNION ALL SELECT 'taxi_trips', count(*) FROM taxi_trips
UNION ALL SELECT 'landing_files', count(*) FROM landing_files
"""
