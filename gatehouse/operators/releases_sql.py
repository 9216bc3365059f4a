"""Reference SQL (DuckDB dialect) for the audits of released batches."""

from gatehouse.operators.completion_sql import COMPLETION_CTES
from gatehouse.operators.history_sql import SLA_ATTAINMENT_SQL

BATCHES = """
gated AS (SELECT silver_job, list_distinct(requires) AS reqs FROM dependency_manifest WHERE len(list_distinct(requires)) > 0),
batches AS (
  SELECT l.silver_job, l.batch_date, min(l.triggered_at) AS released_at, any_value(g.reqs) AS reqs
  FROM release_ledger l JOIN gated g ON g.silver_job = l.silver_job GROUP BY l.silver_job, l.batch_date
),
inputs AS (SELECT silver_job, batch_date, released_at, unnest(reqs) AS job_name FROM batches)"""

ATTEMPTS = """
attempts AS (
  SELECT b.silver_job, b.batch_date, r.state, r.started_at, r.ended_at
  FROM batches b JOIN silver_runs r ON r.silver_job = b.silver_job AND r.batch_date = strftime(b.batch_date, '%Y-%m-%d')
)"""

SILVER_REBUILD_PLAN_SQL = COMPLETION_CTES + "," + BATCHES + "," + ATTEMPTS + """,
built AS (
  SELECT silver_job, batch_date, max(CASE WHEN state = 'success' THEN started_at END) AS built_at, count_if(state IS NULL) AS n_open
  FROM attempts GROUP BY silver_job, batch_date
),
loads AS (SELECT batch_date, job_name, max(completed_at) AS at FROM completion WHERE status = 'success' GROUP BY batch_date, job_name),
plan AS (
  SELECT i.silver_job, i.batch_date, b.built_at, coalesce(b.n_open, 0) AS n_open,
         coalesce(list(i.job_name ORDER BY i.job_name) FILTER (WHERE l.at > b.built_at), []) AS reloaded,
         coalesce(list(i.job_name ORDER BY i.job_name) FILTER (WHERE l.at IS NULL), []) AS missing
  FROM inputs i LEFT JOIN built b ON b.silver_job = i.silver_job AND b.batch_date = i.batch_date
  LEFT JOIN loads l ON l.batch_date = i.batch_date AND l.job_name = i.job_name
  GROUP BY i.silver_job, i.batch_date, b.built_at, b.n_open
)
SELECT silver_job, batch_date, built_at, reloaded, missing, len(missing) = 0 AND n_open = 0 AS can_run
FROM plan WHERE built_at IS NULL OR len(reloaded) > 0
"""

# The completion table as it was at each release, key by key.
PREMATURE_RELEASES_SQL = COMPLETION_CTES + "," + BATCHES + """,
called AS (
  SELECT i.silver_job, i.batch_date, i.job_name, c.table_name, arg_max(c.status, c.seq) AS status
  FROM inputs i JOIN calls c ON c.batch_date = i.batch_date AND c.job_name = i.job_name AND c.completed_at <= i.released_at
  GROUP BY i.silver_job, i.batch_date, i.job_name, c.table_name
),
done AS (
  SELECT silver_job, batch_date, job_name FROM called WHERE status = 'success'
  UNION
  SELECT i.silver_job, i.batch_date, i.job_name FROM inputs i
  JOIN control_state s ON s.batch_date = i.batch_date AND s.job_name = i.job_name AND s.status = 'success'
  WHERE NOT EXISTS (SELECT 1 FROM called c WHERE c.silver_job = i.silver_job AND c.batch_date = i.batch_date
                    AND c.job_name = i.job_name AND c.table_name = s.table_name)
),
now_done AS (SELECT DISTINCT batch_date, job_name FROM completion WHERE status = 'success')
SELECT i.silver_job, i.batch_date, i.released_at, list(i.job_name ORDER BY i.job_name) AS missing,
       coalesce(list(i.job_name ORDER BY i.job_name) FILTER (WHERE n.job_name IS NULL), []) AS still_missing
FROM inputs i LEFT JOIN now_done n ON n.batch_date = i.batch_date AND n.job_name = i.job_name
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.silver_job = i.silver_job AND d.batch_date = i.batch_date AND d.job_name = i.job_name)
GROUP BY i.silver_job, i.batch_date, i.released_at
"""

BATCH_TIMELINE_SQL = "WITH attainment AS (" + SLA_ATTAINMENT_SQL + ")," + BATCHES + "," + ATTEMPTS + """,
times AS (
  SELECT b.silver_job, b.batch_date, any_value(a.ready_at) AS ready_at, any_value(b.released_at) AS released_at,
         min(t.started_at) AS started_at, min(CASE WHEN t.state = 'success' THEN t.ended_at END) AS built_at
  FROM batches b LEFT JOIN attainment a ON a.silver_job = b.silver_job AND a.batch_date = b.batch_date
  LEFT JOIN attempts t ON t.silver_job = b.silver_job AND t.batch_date = b.batch_date
  GROUP BY b.silver_job, b.batch_date
)
SELECT *, CAST(floor((epoch_us(released_at) - epoch_us(ready_at)) / 1e6) AS BIGINT) AS release_seconds,
       CAST(floor((epoch_us(started_at) - epoch_us(released_at)) / 1e6) AS BIGINT) AS start_seconds,
       CAST(floor((epoch_us(built_at) - epoch_us(started_at)) / 1e6) AS BIGINT) AS run_seconds
FROM times
"""

CRITICAL_UPSTREAMS_SQL = "WITH attainment AS (" + SLA_ATTAINMENT_SQL + """)
SELECT c.job_name, count(*) AS n_batches, count(DISTINCT a.silver_job) AS n_silver_jobs, count_if(NOT a.on_time) AS n_late,
       CAST(floor(max(CASE WHEN NOT a.on_time THEN epoch_us(a.ready_at) - epoch_us(a.deadline) END) / 1e6) AS BIGINT) AS max_seconds_late
FROM attainment a JOIN (SELECT DISTINCT seq, job_name FROM load_outcomes) c ON c.seq = a.ready_seq
WHERE a.ready_seq > 0 GROUP BY c.job_name
"""
