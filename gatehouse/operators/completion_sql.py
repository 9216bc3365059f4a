"""Reference SQL (DuckDB dialect) for the completion-table queries.

Each constant is a whole query over views named like the input tables. The
shared common table expressions define, in plain SQL, what the completion
table is; the tests compare the Spark operators with these queries."""

# Calls with a valid business date, one per distinct seq.
VALID_CALLS = """
calls AS (
  SELECT DISTINCT seq, TRY_CAST(batch_date AS DATE) AS batch_date, job_name, table_name, status,
         row_count, source_version, run_id, completed_at
  FROM load_outcomes
  WHERE length(batch_date) = 10
    AND regexp_full_match(batch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(batch_date, '%Y-%m-%d') IS NOT NULL
)"""

# The highest-seq valid call per completion key.
LATEST_CALLS = """
latest AS (
  SELECT * FROM calls
  QUALIFY row_number() OVER (PARTITION BY batch_date, job_name, table_name ORDER BY seq DESC) = 1
)"""

# The stored table with the latest calls applied.
COMPLETION = """
completion AS (
  SELECT batch_date, job_name, table_name, status, row_count, source_version, run_id, completed_at
  FROM control_state c
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.batch_date = c.batch_date
                    AND l.job_name = c.job_name AND l.table_name = c.table_name)
  UNION ALL
  SELECT batch_date, job_name, table_name, status, row_count, source_version, run_id, completed_at
  FROM latest
)"""

# The snapshot clock: 00:00 UTC after the newest business date.
CLOCK = """
clock AS (
  SELECT max(batch_date) + 1 AS as_of_date,
         to_timestamp(CAST(((max(batch_date) + 1) - DATE '1970-01-01') AS BIGINT) * 86400) AS as_of
  FROM completion
)"""

COMPLETION_CTES = "WITH" + ",".join([VALID_CALLS, LATEST_CALLS, COMPLETION, CLOCK])

COMPLETION_RECORDS_SQL = "WITH" + VALID_CALLS + "\nSELECT * FROM calls"

LATEST_COMPLETIONS_SQL = "WITH" + VALID_CALLS + """,
counted AS (
  SELECT *, CAST(count(*) OVER (PARTITION BY batch_date, job_name, table_name) AS INTEGER) AS n_calls
  FROM calls
)
SELECT batch_date, job_name, table_name, seq, status, row_count, source_version, run_id,
       completed_at, n_calls
FROM counted
QUALIFY row_number() OVER (PARTITION BY batch_date, job_name, table_name ORDER BY seq DESC) = 1
"""

RECORD_COMPLETIONS_SQL = COMPLETION_CTES + "\nSELECT * FROM completion"

REBUILD_CONTROL_TABLE_SQL = "WITH" + ",".join([VALID_CALLS, LATEST_CALLS]) + """
SELECT batch_date, job_name, table_name, status, row_count, source_version, run_id, completed_at
FROM latest
"""

COMPLETION_UPSERT_SQL = "WITH" + ",".join([VALID_CALLS, LATEST_CALLS]) + """
SELECT batch_date, job_name, table_name, status, row_count, source_version, run_id, completed_at,
       'kept' AS action
FROM control_state c
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.batch_date = c.batch_date
                  AND l.job_name = c.job_name AND l.table_name = c.table_name)
UNION ALL
SELECT batch_date, job_name, table_name, status, row_count, source_version, run_id, completed_at,
       CASE WHEN EXISTS (SELECT 1 FROM control_state c WHERE l.batch_date = c.batch_date
                         AND l.job_name = c.job_name AND l.table_name = c.table_name)
            THEN 'updated' ELSE 'inserted' END AS action
FROM latest l
"""
