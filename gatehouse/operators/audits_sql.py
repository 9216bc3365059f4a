"""Reference SQL (DuckDB dialect) for the audits, at the snapshot clock."""

from gatehouse.operators.completion_sql import COMPLETION_CTES, LATEST_CALLS, VALID_CALLS

DEADLINE = """to_timestamp(CAST({d} - DATE '1970-01-01' + 1 AS BIGINT) * 86400
                    + coalesce({h}, 9) * 3600 + coalesce({m}, 0) * 60 - 32400)"""

SILENT_DATES_SQL = COMPLETION_CTES + """,
span AS (SELECT min(batch_date) AS lo, max(batch_date) AS hi FROM completion)
SELECT CAST(d AS DATE) AS batch_date
FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(d)
WHERE CAST(d AS DATE) NOT IN (SELECT batch_date FROM completion)
"""

FAILED_LOAD_IMPACT_SQL = COMPLETION_CTES + """,
failed AS (
  SELECT batch_date, job_name FROM completion GROUP BY 1, 2
  HAVING sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END) = 0
),
edges AS (
  SELECT DISTINCT silver_job, unnest(list_distinct(requires)) AS job_name, sla_hour_jst, sla_minute_jst
  FROM dependency_manifest
)
SELECT f.batch_date, f.job_name, e.silver_job,
       """ + DEADLINE.format(d="f.batch_date", h="e.sla_hour_jst", m="e.sla_minute_jst") + """ AS deadline,
       EXISTS (SELECT 1 FROM release_ledger r WHERE r.silver_job = e.silver_job
               AND r.batch_date = f.batch_date) AS released
FROM failed f JOIN edges e ON e.job_name = f.job_name
"""

TABLE_FRESHNESS_SQL = COMPLETION_CTES + """
SELECT job_name, table_name,
       max(CASE WHEN status = 'success' THEN batch_date END) AS last_success_date,
       max(batch_date) AS last_seen_date,
       CAST((SELECT as_of_date FROM clock) - max(CASE WHEN status = 'success' THEN batch_date END)
            AS INTEGER) AS days_since_success
FROM completion GROUP BY job_name, table_name
"""

ORPHAN_JOBS_SQL = """
WITH reporting AS (SELECT DISTINCT job_name FROM load_outcomes),
required AS (SELECT DISTINCT unnest(requires) AS job_name FROM dependency_manifest)
SELECT job_name, 'unreferenced' AS kind FROM reporting WHERE job_name NOT IN (SELECT job_name FROM required)
UNION ALL
SELECT job_name, 'never_reported' AS kind FROM required WHERE job_name NOT IN (SELECT job_name FROM reporting)
"""

DUPLICATE_CALLS_SQL = """
SELECT seq, CAST(count(*) AS INTEGER) AS n_copies,
       count(DISTINCT (batch_date, job_name, table_name, status, row_count, source_version, run_id,
                       completed_at)) = 1 AS identical
FROM load_outcomes GROUP BY seq HAVING count(*) > 1
"""

LATE_COMPLETIONS_SQL = "WITH" + VALID_CALLS + """
SELECT seq, batch_date, job_name, table_name, status, completed_at,
       CAST(CAST(floor(epoch(completed_at) / 86400) AS INTEGER) - (batch_date - DATE '1970-01-01') - 1
            AS INTEGER) AS days_late
FROM calls
WHERE epoch(completed_at) >= CAST(batch_date - DATE '1970-01-01' + 2 AS BIGINT) * 86400
"""

LEDGER_DUPLICATES_SQL = """
SELECT silver_job, batch_date, CAST(count(*) AS INTEGER) AS n_releases,
       min(triggered_at) AS first_triggered_at, max(triggered_at) AS last_triggered_at,
       list_sort(list_distinct(list(trigger_run_id))) AS run_ids
FROM release_ledger GROUP BY silver_job, batch_date HAVING count(*) > 1
"""

RELEASED_THEN_FAILED_SQL = COMPLETION_CTES + """,
pairs AS (SELECT DISTINCT silver_job, batch_date FROM release_ledger),
edges AS (SELECT DISTINCT silver_job, unnest(list_distinct(requires)) AS job_name FROM dependency_manifest),
done AS (SELECT DISTINCT batch_date, job_name FROM completion WHERE status = 'success')
SELECT p.silver_job, p.batch_date, list_sort(list(e.job_name)) AS missing
FROM pairs p JOIN edges e ON e.silver_job = p.silver_job
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.batch_date = p.batch_date AND d.job_name = e.job_name)
GROUP BY p.silver_job, p.batch_date
"""

RELEASE_LATENCY_SQL = """
WITH first AS (
  SELECT silver_job, batch_date, min(triggered_at) AS first_triggered_at
  FROM release_ledger GROUP BY 1, 2
),
timed AS (
  SELECT f.*, """ + DEADLINE.format(d="f.batch_date", h="m.sla_hour_jst", m="m.sla_minute_jst") + """ AS deadline
  FROM first f JOIN dependency_manifest m ON m.silver_job = f.silver_job
)
SELECT silver_job, batch_date, first_triggered_at, deadline,
       CAST(floor((epoch_us(first_triggered_at) - epoch_us(deadline)) / 1000000) AS BIGINT)
         AS seconds_after_deadline
FROM timed
"""

DAILY_INGEST_SUMMARY_SQL = COMPLETION_CTES + """
SELECT batch_date, CAST(count(DISTINCT job_name) AS INTEGER) AS n_jobs,
       CAST(count(DISTINCT (job_name, table_name)) AS INTEGER) AS n_tables,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS n_success,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS n_failed,
       CAST(count(*) FILTER (WHERE status IS DISTINCT FROM 'success' AND status IS DISTINCT FROM 'failed')
            AS BIGINT) AS n_other,
       CAST(sum(row_count) FILTER (WHERE status = 'success') AS BIGINT) AS rows_loaded
FROM completion GROUP BY batch_date
"""

JOB_FAILURE_RATES_SQL = "WITH" + VALID_CALLS + """
SELECT job_name, count(*) AS n_calls,
       count(*) FILTER (WHERE status = 'success') AS n_success,
       count(*) FILTER (WHERE status = 'failed') AS n_failed,
       count(*) - count(*) FILTER (WHERE status = 'success') - count(*) FILTER (WHERE status = 'failed')
         AS n_other,
       (count(*) FILTER (WHERE status = 'failed')) / count(*) AS failure_rate
FROM calls GROUP BY job_name
"""

OVERWRITTEN_SUCCESSES_SQL = "WITH" + VALID_CALLS + """,
per_key AS (
  SELECT batch_date, job_name, table_name, CAST(count(*) AS INTEGER) AS n_calls,
         arg_max(status, seq) AS final_status,
         max(seq) FILTER (WHERE status = 'success') AS last_success_seq
  FROM calls GROUP BY 1, 2, 3
)
SELECT * FROM per_key WHERE last_success_seq IS NOT NULL AND final_status <> 'success'
"""

ROW_COUNT_DRIFT_SQL = "WITH" + ",".join([VALID_CALLS, LATEST_CALLS]) + """,
loads AS (SELECT * FROM latest WHERE status = 'success' AND row_count IS NOT NULL),
steps AS (
  SELECT job_name, table_name, batch_date, row_count,
         lag(batch_date) OVER w AS prev_batch_date, lag(row_count) OVER w AS prev_row_count
  FROM loads WINDOW w AS (PARTITION BY job_name, table_name ORDER BY batch_date)
)
SELECT *, CASE WHEN prev_row_count <> 0 THEN row_count / prev_row_count END AS ratio
FROM steps WHERE prev_batch_date IS NOT NULL
"""

SOURCE_VERSION_REGRESSIONS_SQL = "WITH" + VALID_CALLS + """,
steps AS (
  SELECT seq, job_name, table_name, batch_date, source_version,
         lag(seq) OVER w AS prev_seq, lag(source_version) OVER w AS prev_source_version
  FROM calls WHERE source_version IS NOT NULL
  WINDOW w AS (PARTITION BY job_name, table_name ORDER BY seq)
)
SELECT * FROM steps WHERE source_version < prev_source_version
"""

RUN_ID_TRACE_SQL = """
WITH calls AS (SELECT DISTINCT * FROM load_outcomes WHERE run_id IS NOT NULL)
SELECT run_id, CAST(count(*) AS INTEGER) AS n_calls,
       CAST(count(DISTINCT (batch_date, job_name, table_name)) AS INTEGER) AS n_keys,
       min(seq) AS first_seq, max(seq) AS last_seq,
       list_sort(list_distinct(list(job_name))) AS job_names
FROM calls GROUP BY run_id
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'control_state' AS "table", 'duplicate_key' AS "check",
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM control_state
                      GROUP BY batch_date, job_name, table_name HAVING count(*) > 1)), 0) AS BIGINT) AS n_rows
UNION ALL
SELECT 'control_state', 'null_required', CAST(count(*) AS BIGINT) FROM control_state
WHERE batch_date IS NULL OR job_name IS NULL OR table_name IS NULL OR status IS NULL OR completed_at IS NULL
UNION ALL
SELECT 'control_state', 'unknown_status', CAST(count(*) AS BIGINT) FROM control_state
WHERE status IS NULL OR status NOT IN ('success', 'failed')
UNION ALL
SELECT 'release_ledger', 'duplicate_key',
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM release_ledger
                      GROUP BY silver_job, batch_date HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'release_ledger', 'null_required', CAST(count(*) AS BIGINT) FROM release_ledger
WHERE silver_job IS NULL OR batch_date IS NULL OR triggered_at IS NULL
"""

CONTROL_QUALITY_AUDIT_SQL = """
WITH flagged AS (
  SELECT seq, count(*) AS n_copies, any_value(batch_date) AS batch_date, any_value(job_name) AS job_name,
         any_value(table_name) AS table_name, any_value(status) AS status, any_value(row_count) AS row_count
  FROM load_outcomes GROUP BY seq
),
reasons AS (
  SELECT seq, CAST(n_copies AS INTEGER) AS n_copies, list_filter([
    CASE WHEN NOT (length(batch_date) = 10 AND regexp_full_match(batch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(batch_date, '%Y-%m-%d') IS NOT NULL) THEN 'bad_batch_date' END,
    CASE WHEN status = 'failed' AND row_count IS NOT NULL THEN 'failure_with_row_count' END,
    CASE WHEN row_count < 0 THEN 'negative_row_count' END,
    CASE WHEN job_name = '' OR table_name = ''
              OR regexp_matches(job_name, '^[ \\t\\n\\r\\f\\v]|[ \\t\\n\\r\\f\\v]$')
              OR regexp_matches(table_name, '^[ \\t\\n\\r\\f\\v]|[ \\t\\n\\r\\f\\v]$') THEN 'padded_name' END,
    CASE WHEN status IS NULL OR status NOT IN ('success', 'failed') THEN 'unknown_status' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM flagged
)
SELECT seq, reasons, n_copies FROM reasons WHERE len(reasons) > 0
"""

CONTROL_STATE_DRIFT_SQL = "WITH" + ",".join([VALID_CALLS, LATEST_CALLS]) + """,
shared AS (
  SELECT DISTINCT batch_date FROM control_state
  WHERE batch_date IN (SELECT batch_date FROM calls)
),
s AS (SELECT batch_date, job_name, table_name, status AS stored_status FROM control_state
      WHERE batch_date IN (SELECT batch_date FROM shared)),
l AS (SELECT batch_date, job_name, table_name, status AS log_status FROM latest
      WHERE batch_date IN (SELECT batch_date FROM shared)),
both_sides AS (
  SELECT coalesce(s.batch_date, l.batch_date) AS batch_date, coalesce(s.job_name, l.job_name) AS job_name,
         coalesce(s.table_name, l.table_name) AS table_name, stored_status, log_status
  FROM s FULL OUTER JOIN l ON s.batch_date = l.batch_date AND s.job_name = l.job_name
                          AND s.table_name = l.table_name
)
SELECT batch_date, job_name, table_name,
       CASE WHEN log_status IS NULL THEN 'only_stored' WHEN stored_status IS NULL THEN 'only_log'
            ELSE 'status_differs' END AS kind,
       stored_status, log_status
FROM both_sides
WHERE log_status IS NULL OR stored_status IS NULL OR stored_status <> log_status
"""
