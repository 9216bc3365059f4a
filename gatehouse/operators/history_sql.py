"""Reference SQL (DuckDB dialect) for the readiness history, written straight
from the definition: the state of every key after each arrival on a date,
then the first arrival at which every required job is done. Quadratic per
date, so meant for test-sized tables."""

from gatehouse.operators.completion_sql import VALID_CALLS

SLA_ATTAINMENT_SQL = "WITH" + VALID_CALLS + """,
pos AS (
  SELECT DISTINCT batch_date, CAST(0 AS BIGINT) AS p FROM calls
  UNION SELECT batch_date, seq FROM calls
),
called AS (
  SELECT po.batch_date, po.p, c.job_name, c.table_name, arg_max(c.status, c.seq) AS status
  FROM pos po JOIN calls c ON c.batch_date = po.batch_date AND c.seq <= po.p
  GROUP BY po.batch_date, po.p, c.job_name, c.table_name
),
stored AS (
  SELECT batch_date, job_name, table_name, max(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS ok
  FROM control_state GROUP BY batch_date, job_name, table_name
),
state AS (
  SELECT batch_date, p, job_name, table_name, CASE WHEN status = 'success' THEN 1 ELSE 0 END AS ok
  FROM called
  UNION ALL
  SELECT po.batch_date, po.p, s.job_name, s.table_name, s.ok
  FROM pos po JOIN stored s ON s.batch_date = po.batch_date
  WHERE NOT EXISTS (SELECT 1 FROM called c WHERE c.batch_date = po.batch_date AND c.p = po.p
                    AND c.job_name = s.job_name AND c.table_name = s.table_name)
),
done AS (SELECT DISTINCT batch_date, p, job_name FROM state WHERE ok = 1),
gated AS (
  SELECT silver_job, list_distinct(requires) AS reqs, sla_hour_jst, sla_minute_jst
  FROM dependency_manifest WHERE len(list_distinct(requires)) > 0
),
edges AS (SELECT silver_job, unnest(reqs) AS job_name, len(reqs) AS n_req FROM gated),
ready AS (
  SELECT e.silver_job, d.batch_date, d.p
  FROM edges e JOIN done d ON d.job_name = e.job_name
  GROUP BY e.silver_job, d.batch_date, d.p, e.n_req
  HAVING count(*) = e.n_req
),
first_ready AS (SELECT silver_job, batch_date, min(p) AS ready_seq FROM ready GROUP BY silver_job, batch_date),
call_dates AS (SELECT DISTINCT batch_date FROM calls),
timed AS (
  SELECT g.silver_job, cd.batch_date, f.ready_seq,
         CASE WHEN f.ready_seq > 0 THEN c.completed_at END AS ready_at,
         to_timestamp(CAST(cd.batch_date - DATE '1970-01-01' + 1 AS BIGINT) * 86400
                      + coalesce(g.sla_hour_jst, 9) * 3600 + coalesce(g.sla_minute_jst, 0) * 60 - 32400)
           AS deadline
  FROM gated g CROSS JOIN call_dates cd
  LEFT JOIN first_ready f ON f.silver_job = g.silver_job AND f.batch_date = cd.batch_date
  LEFT JOIN calls c ON c.seq = f.ready_seq
)
SELECT silver_job, batch_date, ready_seq, ready_at, deadline,
       CASE WHEN ready_seq IS NULL THEN false WHEN ready_seq = 0 THEN true ELSE ready_at <= deadline END
         AS on_time
FROM timed
"""

# The hourly replay over the stated window (2026-08-03 00:00 to 2026-11-02 00:00 UTC).
# A pair's readiness and visibility change only at its date's call instants and
# the lookback window only closes, so the first release of a pair falls on the
# first cut or on the hour ceiling of one of its date's calls: those are the
# only cuts evaluated.
GATE_HISTORY_REPLAY_SQL = "WITH" + VALID_CALLS + """,
bounds AS (
  SELECT CAST(epoch(TIMESTAMPTZ '2026-08-03 00:00:00+00:00') AS BIGINT) AS lo,
         CAST(epoch(TIMESTAMPTZ '2026-11-02 00:00:00+00:00') AS BIGINT) AS hi
),
all_dates AS (SELECT DISTINCT batch_date FROM control_state UNION SELECT DISTINCT batch_date FROM calls),
cuts AS (
  SELECT DISTINCT c.batch_date,
         greatest(CAST(ceil(epoch_us(c.completed_at) / 3600000000.0) AS BIGINT) * 3600, b.lo) AS cut_s
  FROM calls c CROSS JOIN bounds b
  UNION
  SELECT d.batch_date, b.lo FROM all_dates d CROSS JOIN bounds b
),
cuts_in AS (SELECT cu.batch_date, cu.cut_s FROM cuts cu CROSS JOIN bounds b WHERE cu.cut_s <= b.hi),
called AS (
  SELECT cu.batch_date, cu.cut_s, c.job_name, c.table_name, arg_max(c.status, c.seq) AS status
  FROM cuts_in cu JOIN calls c
    ON c.batch_date = cu.batch_date AND epoch_us(c.completed_at) <= cu.cut_s * 1000000
  GROUP BY cu.batch_date, cu.cut_s, c.job_name, c.table_name
),
stored AS (
  SELECT batch_date, job_name, table_name, max(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS ok
  FROM control_state GROUP BY batch_date, job_name, table_name
),
state AS (
  SELECT batch_date, cut_s, job_name, table_name, CASE WHEN status = 'success' THEN 1 ELSE 0 END AS ok
  FROM called
  UNION ALL
  SELECT cu.batch_date, cu.cut_s, s.job_name, s.table_name, s.ok
  FROM cuts_in cu JOIN stored s ON s.batch_date = cu.batch_date
  WHERE NOT EXISTS (SELECT 1 FROM called c WHERE c.batch_date = cu.batch_date AND c.cut_s = cu.cut_s
                    AND c.job_name = s.job_name AND c.table_name = s.table_name)
),
done AS (SELECT DISTINCT batch_date, cut_s, job_name FROM state WHERE ok = 1),
gated AS (
  SELECT silver_job, list_distinct(requires) AS reqs, sla_hour_jst, sla_minute_jst
  FROM dependency_manifest WHERE len(list_distinct(requires)) > 0
),
edges AS (SELECT silver_job, unnest(reqs) AS job_name, len(reqs) AS n_req FROM gated),
ready AS (
  SELECT e.silver_job, d.batch_date, d.cut_s
  FROM edges e JOIN done d ON d.job_name = e.job_name
  GROUP BY e.silver_job, d.batch_date, d.cut_s, e.n_req
  HAVING count(*) = e.n_req
),
released AS (
  SELECT silver_job, batch_date, min(cut_s) AS cut_s FROM ready
  WHERE batch_date >= DATE '1970-01-01' + CAST(floor(cut_s / 86400) AS INTEGER) - 3
  GROUP BY silver_job, batch_date
),
timed AS (
  SELECT r.silver_job, r.batch_date, to_timestamp(r.cut_s) AS released_at,
         to_timestamp(CAST(r.batch_date - DATE '1970-01-01' + 1 AS BIGINT) * 86400
                      + coalesce(g.sla_hour_jst, 9) * 3600 + coalesce(g.sla_minute_jst, 0) * 60 - 32400)
           AS deadline
  FROM released r JOIN gated g ON g.silver_job = r.silver_job
)
SELECT silver_job, batch_date, released_at, deadline, released_at <= deadline AS on_time FROM timed
"""
