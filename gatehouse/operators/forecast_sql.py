"""Reference SQL (DuckDB dialect) for the forecasts: the volume forecast is
the median of each table's last 28 successful loads (linear interpolation,
as Spark's `percentile`)."""

from gatehouse.operators.completion_sql import LATEST_CALLS, VALID_CALLS
from gatehouse.operators.gate_sql import GATE_CTES

LOAD_VOLUME_FORECAST_SQL = "WITH" + ",".join([VALID_CALLS, LATEST_CALLS]) + """,
loads AS (SELECT * FROM latest WHERE status = 'success' AND row_count IS NOT NULL),
recent AS (
  SELECT *, row_number() OVER (PARTITION BY job_name, table_name ORDER BY batch_date DESC) AS rk
  FROM loads
)
SELECT job_name, table_name, max(batch_date) + 1 AS next_batch_date,
       quantile_cont(row_count, 0.5) AS forecast_rows, min(row_count) AS low_rows,
       max(row_count) AS high_rows, CAST(count(*) AS INTEGER) AS n_history
FROM recent WHERE rk <= 28 GROUP BY job_name, table_name
"""

# Waiting pairs at the snapshot clock, scored from the same silver job's earlier
# dates: among those still not ready at the same distance from their deadline,
# the smoothed share that became ready late or never.
BREACH_RISK_SCORES_SQL = GATE_CTES + """,
a_pos AS (
  SELECT DISTINCT batch_date, CAST(0 AS BIGINT) AS p FROM calls
  UNION SELECT batch_date, seq FROM calls
),
a_called AS (
  SELECT po.batch_date, po.p, c.job_name, c.table_name, arg_max(c.status, c.seq) AS status
  FROM a_pos po JOIN calls c ON c.batch_date = po.batch_date AND c.seq <= po.p
  GROUP BY po.batch_date, po.p, c.job_name, c.table_name
),
a_stored AS (
  SELECT batch_date, job_name, table_name, max(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS ok
  FROM control_state GROUP BY batch_date, job_name, table_name
),
a_state AS (
  SELECT batch_date, p, job_name, table_name, CASE WHEN status = 'success' THEN 1 ELSE 0 END AS ok
  FROM a_called
  UNION ALL
  SELECT po.batch_date, po.p, s.job_name, s.table_name, s.ok
  FROM a_pos po JOIN a_stored s ON s.batch_date = po.batch_date
  WHERE NOT EXISTS (SELECT 1 FROM a_called c WHERE c.batch_date = po.batch_date AND c.p = po.p
                    AND c.job_name = s.job_name AND c.table_name = s.table_name)
),
a_done AS (SELECT DISTINCT batch_date, p, job_name FROM a_state WHERE ok = 1),
a_edges AS (SELECT silver_job, unnest(reqs) AS job_name, len(reqs) AS n_req FROM gated),
a_ready AS (
  SELECT e.silver_job, d.batch_date, d.p
  FROM a_edges e JOIN a_done d ON d.job_name = e.job_name
  GROUP BY e.silver_job, d.batch_date, d.p, e.n_req
  HAVING count(*) = e.n_req
),
a_first AS (SELECT silver_job, batch_date, min(p) AS ready_seq FROM a_ready GROUP BY silver_job, batch_date),
past AS (
  SELECT g.silver_job, cd.batch_date AS past_date,
         epoch_us(to_timestamp(CAST(cd.batch_date - DATE '1970-01-01' + 1 AS BIGINT) * 86400
                  + coalesce(g.sla_hour_jst, 9) * 3600 + coalesce(g.sla_minute_jst, 0) * 60 - 32400))
           AS past_deadline,
         CASE WHEN f.ready_seq = 0 THEN CAST(-4611686018427387904 AS BIGINT) ELSE epoch_us(c.completed_at) END
           AS ready_us
  FROM gated g CROSS JOIN (SELECT DISTINCT batch_date FROM calls) cd
  LEFT JOIN a_first f ON f.silver_job = g.silver_job AND f.batch_date = cd.batch_date
  LEFT JOIN calls c ON c.seq = f.ready_seq
),
waiting AS (
  SELECT d.silver_job, d.batch_date, d.deadline, epoch_us(clock.as_of) - epoch_us(d.deadline) AS off
  FROM decisions d CROSS JOIN clock WHERE d.decision = 'waiting'
),
counts AS (
  SELECT w.silver_job, w.batch_date, count(*) AS n,
         sum(CASE WHEN p.ready_us IS NULL OR p.ready_us > p.past_deadline THEN 1 ELSE 0 END) AS late
  FROM waiting w JOIN past p ON p.silver_job = w.silver_job AND p.past_date < w.batch_date
  WHERE p.ready_us IS NULL OR p.ready_us > p.past_deadline + w.off
  GROUP BY w.silver_job, w.batch_date
)
SELECT w.silver_job, w.batch_date, w.deadline, CAST(coalesce(c.n, 0) AS INTEGER) AS n_history,
       CAST(coalesce(c.late, 0) AS INTEGER) AS n_late,
       (coalesce(c.late, 0) + 1) / (coalesce(c.n, 0) + 2) AS breach_probability
FROM waiting w LEFT JOIN counts c ON c.silver_job = w.silver_job AND c.batch_date = w.batch_date
"""

# Expected and pessimistic first-success times for each job's next business
# date (median and 90th percentile of its last 14 latencies, to the second).
COMPLETION_TIME_FORECAST_SQL = "WITH" + VALID_CALLS + """,
first_success AS (
  SELECT batch_date, job_name, min(completed_at) AS first_at FROM calls WHERE status = 'success'
  GROUP BY batch_date, job_name
),
latency AS (
  SELECT batch_date, job_name,
         (epoch_us(first_at) - CAST(batch_date - DATE '1970-01-01' AS BIGINT) * 86400000000) / 1e6 AS s,
         row_number() OVER (PARTITION BY job_name ORDER BY batch_date DESC) AS rk
  FROM first_success
),
per_job AS (
  SELECT job_name, max(batch_date) + 1 AS next_batch_date, quantile_cont(s, 0.5) AS p50,
         quantile_cont(s, 0.9) AS p90, CAST(count(*) AS INTEGER) AS n_history
  FROM latency WHERE rk <= 14 GROUP BY job_name
),
edges AS (
  SELECT DISTINCT silver_job, unnest(list_distinct(requires)) AS job_name,
         coalesce(sla_hour_jst, 9) AS h, coalesce(sla_minute_jst, 0) AS m
  FROM dependency_manifest
),
deadlines AS (
  SELECT p.job_name,
         min(to_timestamp(CAST(p.next_batch_date - DATE '1970-01-01' + 1 AS BIGINT) * 86400
                          + e.h * 3600 + e.m * 60 - 32400)) AS earliest_deadline
  FROM per_job p JOIN edges e ON e.job_name = p.job_name GROUP BY p.job_name
),
timed AS (
  SELECT p.*, d.earliest_deadline,
         to_timestamp(CAST(p.next_batch_date - DATE '1970-01-01' AS BIGINT) * 86400 + CAST(round(p.p50) AS BIGINT))
           AS expected_at,
         to_timestamp(CAST(p.next_batch_date - DATE '1970-01-01' AS BIGINT) * 86400 + CAST(round(p.p90) AS BIGINT))
           AS late_at
  FROM per_job p LEFT JOIN deadlines d ON d.job_name = p.job_name
)
SELECT job_name, next_batch_date, expected_at, late_at, n_history, earliest_deadline,
       coalesce(late_at > earliest_deadline, false) AS at_risk
FROM timed
"""

# Each past date's forecast from the first successes known at its start.
DEADLINE_FORECAST_ACCURACY_SQL = "WITH" + VALID_CALLS + """,
first_success AS (
  SELECT batch_date, job_name, min(completed_at) AS first_at, CAST(batch_date - DATE '1970-01-01' AS BIGINT) * 86400 AS start_s
  FROM calls WHERE status = 'success' GROUP BY batch_date, job_name
),
known AS (
  SELECT f.job_name, f.batch_date, epoch_us(k.first_at) / 1e6 - k.start_s AS s
  FROM first_success f JOIN first_success k
    ON k.job_name = f.job_name AND k.batch_date < f.batch_date AND epoch_us(k.first_at) < f.start_s * 1000000
  QUALIFY row_number() OVER (PARTITION BY f.job_name, f.batch_date ORDER BY k.batch_date DESC) <= 14
),
medians AS (SELECT job_name, batch_date, quantile_cont(s, 0.5) AS p50 FROM known GROUP BY job_name, batch_date),
timed AS (
  SELECT f.job_name, f.batch_date, f.first_at AS reported_at, to_timestamp(f.start_s + CAST(round(m.p50) AS BIGINT)) AS predicted_at
  FROM first_success f LEFT JOIN medians m ON m.job_name = f.job_name AND m.batch_date = f.batch_date
),
errors AS (SELECT *, epoch_us(predicted_at) - epoch_us(reported_at) AS us FROM timed)
SELECT * EXCLUDE (us), us / 1e6 AS error_seconds, avg(abs(us)) OVER (PARTITION BY job_name ORDER BY batch_date) / 1e6 AS mean_abs_error
FROM errors
"""
