"""Reference SQL (DuckDB dialect) for the gate queries, evaluated at the
snapshot clock with the default three-day lookback."""

from gatehouse.operators.completion_sql import COMPLETION_CTES

# Gated manifest entries, candidate dates, and every pair's decision.
GATE_CTES = COMPLETION_CTES + """,
gated AS (
  SELECT silver_job, list_distinct(requires) AS reqs, sla_hour_jst, sla_minute_jst
  FROM dependency_manifest
  WHERE len(list_distinct(requires)) > 0
),
cands AS (
  SELECT DISTINCT batch_date FROM completion, clock WHERE batch_date >= clock.as_of_date - 3
),
pairs AS (SELECT g.*, d.batch_date FROM gated g CROSS JOIN cands d),
edges AS (SELECT silver_job, batch_date, unnest(reqs) AS job_name FROM pairs),
done AS (SELECT DISTINCT batch_date, job_name FROM completion WHERE status = 'success'),
miss AS (
  SELECT e.silver_job, e.batch_date, list_sort(list(e.job_name)) AS missing
  FROM edges e
  WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.batch_date = e.batch_date AND d.job_name = e.job_name)
  GROUP BY e.silver_job, e.batch_date
),
released AS (SELECT DISTINCT silver_job, batch_date FROM release_ledger),
decisions AS (
  SELECT p.silver_job, p.batch_date,
         CASE WHEN r.silver_job IS NOT NULL THEN 'already_triggered'
              WHEN mi.missing IS NULL THEN 'ready'
              WHEN clock.as_of > to_timestamp(
                     CAST(p.batch_date - DATE '1970-01-01' + 1 AS BIGINT) * 86400
                     + coalesce(p.sla_hour_jst, 9) * 3600 + coalesce(p.sla_minute_jst, 0) * 60 - 32400)
                THEN 'breached'
              ELSE 'waiting' END AS decision,
         CAST(len(p.reqs) AS INTEGER) AS n_required,
         CAST(coalesce(len(mi.missing), 0) AS INTEGER) AS n_missing,
         coalesce(mi.missing, CAST([] AS VARCHAR[])) AS missing,
         to_timestamp(CAST(p.batch_date - DATE '1970-01-01' + 1 AS BIGINT) * 86400
                      + coalesce(p.sla_hour_jst, 9) * 3600 + coalesce(p.sla_minute_jst, 0) * 60
                      - 32400) AS deadline
  FROM pairs p
  CROSS JOIN clock
  LEFT JOIN miss mi ON mi.silver_job = p.silver_job AND mi.batch_date = p.batch_date
  LEFT JOIN released r ON r.silver_job = p.silver_job AND r.batch_date = p.batch_date
)"""

GATE_DECISIONS_SQL = GATE_CTES + "\nSELECT * FROM decisions"

CANDIDATE_BATCHES_SQL = GATE_CTES + "\nSELECT batch_date FROM cands ORDER BY batch_date"

GATE_CANDIDATES_SQL = GATE_CTES + "\nSELECT silver_job, batch_date FROM pairs"

UNTRIGGERED_BATCHES_SQL = GATE_CTES + """
SELECT p.silver_job, p.batch_date FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM release_ledger r
                  WHERE r.silver_job = p.silver_job AND r.batch_date = p.batch_date)
"""

MISSING_UPSTREAMS_SQL = GATE_CTES + """
SELECT silver_job, batch_date, missing, n_missing FROM decisions
WHERE decision IN ('breached', 'waiting')
"""

READY_BATCHES_SQL = GATE_CTES + "\nSELECT silver_job, batch_date FROM decisions WHERE decision = 'ready'"

SLA_BREACHES_SQL = GATE_CTES + """
SELECT silver_job, batch_date, deadline, missing FROM decisions WHERE decision = 'breached'
"""

SUCCESSFUL_UPSTREAMS_SQL = COMPLETION_CTES + """
SELECT DISTINCT c.batch_date, c.job_name FROM completion c
WHERE c.status = 'success'
  AND c.job_name IN (SELECT unnest(requires) FROM dependency_manifest)
"""

SLA_DEADLINES_SQL = COMPLETION_CTES + """
SELECT m.silver_job, d.batch_date,
       to_timestamp(CAST(d.batch_date - DATE '1970-01-01' + 1 AS BIGINT) * 86400
                    + coalesce(m.sla_hour_jst, 9) * 3600 + coalesce(m.sla_minute_jst, 0) * 60
                    - 32400) AS deadline
FROM dependency_manifest m CROSS JOIN (SELECT DISTINCT batch_date FROM completion) d
"""

DEPENDENCY_EDGES_SQL = """
SELECT DISTINCT silver_job, unnest(list_distinct(requires)) AS job_name,
       CAST(coalesce(sla_hour_jst, 9) AS INTEGER) AS sla_hour,
       CAST(coalesce(sla_minute_jst, 0) AS INTEGER) AS sla_minute
FROM dependency_manifest
"""

ALL_UPSTREAMS_SQL = """
SELECT DISTINCT unnest(requires) AS job_name FROM dependency_manifest ORDER BY job_name
"""

SLA_BREACH_REPORT_SQL = GATE_CTES + """
SELECT CAST(count(*) AS INTEGER) AS n_breaches,
       coalesce(string_agg(silver_job || ' batch=' || CAST(batch_date AS VARCHAR) || ' missing=['
                || array_to_string(list_transform(missing, lambda x: CASE WHEN contains(x, '''')
                     THEN '"' || x || '"' ELSE '''' || x || '''' END), ', ') || ']',
                '; ' ORDER BY silver_job, batch_date), '') AS message
FROM decisions WHERE decision = 'breached'
"""

SLA_ALERT_REPORT_SQL = GATE_CTES + """
SELECT silver_job, CAST(count(*) AS INTEGER) AS n_dates, min(batch_date) AS first_date,
       max(batch_date) AS last_date, list_sort(list_distinct(flatten(list(missing)))) AS missing_jobs,
       min(deadline) AS earliest_deadline
FROM decisions WHERE decision = 'breached' GROUP BY silver_job
"""

BLOCKING_UPSTREAMS_SQL = GATE_CTES + """,
blocked AS (
  SELECT unnest(missing) AS job_name, decision, deadline FROM decisions
  WHERE decision IN ('breached', 'waiting')
)
SELECT job_name, CAST(count(*) AS INTEGER) AS n_pairs,
       CAST(sum(CASE WHEN decision = 'breached' THEN 1 ELSE 0 END) AS INTEGER) AS n_breached,
       min(deadline) AS earliest_deadline
FROM blocked GROUP BY job_name
"""

GATE_DECISION_SUMMARY_SQL = GATE_CTES + """
SELECT batch_date,
       CAST(count(*) FILTER (WHERE decision = 'already_triggered') AS INTEGER) AS n_already_triggered,
       CAST(count(*) FILTER (WHERE decision = 'ready') AS INTEGER) AS n_ready,
       CAST(count(*) FILTER (WHERE decision = 'breached') AS INTEGER) AS n_breached,
       CAST(count(*) FILTER (WHERE decision = 'waiting') AS INTEGER) AS n_waiting,
       CAST(sum(n_missing) AS BIGINT) AS n_missing_inputs
FROM decisions GROUP BY batch_date
"""

UPSTREAM_FANOUT_SQL = """
WITH edges AS (
  SELECT DISTINCT silver_job, unnest(list_distinct(requires)) AS job_name,
         coalesce(sla_hour_jst, 9) AS h, coalesce(sla_minute_jst, 0) AS m
  FROM dependency_manifest
)
SELECT job_name, CAST(count(*) AS INTEGER) AS n_silver_jobs,
       CAST(min({'h': h, 'm': m}).h AS INTEGER) AS earliest_sla_hour,
       CAST(min({'h': h, 'm': m}).m AS INTEGER) AS earliest_sla_minute
FROM edges GROUP BY job_name
"""
