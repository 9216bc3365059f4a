"""Reference SQL (DuckDB dialect) for the burst grouping."""

from gatehouse.operators.completion_sql import VALID_CALLS

UPDATE_BURSTS_SQL = "WITH" + VALID_CALLS + """,
t AS (SELECT completed_at, epoch_us(completed_at) AS us FROM calls),
g AS (SELECT *, CASE WHEN lag(us) OVER (ORDER BY us) IS NULL
                       OR us - lag(us) OVER (ORDER BY us) > 120000000 THEN 1 ELSE 0 END AS s FROM t),
k AS (SELECT *, sum(s) OVER (ORDER BY us, s DESC ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT min(completed_at) AS burst_start, max(completed_at) AS burst_end,
       max(completed_at) + INTERVAL 120 SECOND AS settle_at, count(*) AS n_updates
FROM k GROUP BY burst
"""

UPDATE_BURSTS_BY_JOB_SQL = "WITH" + VALID_CALLS + """,
t AS (SELECT job_name, completed_at, epoch_us(completed_at) AS us FROM calls),
g AS (SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w > 120000000 THEN 1 ELSE 0 END AS s
      FROM t WINDOW w AS (PARTITION BY job_name ORDER BY us)),
k AS (SELECT *, sum(s) OVER (PARTITION BY job_name ORDER BY us, s DESC ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT job_name, min(completed_at) AS burst_start, max(completed_at) AS burst_end, count(*) AS n_updates
FROM k GROUP BY job_name, burst
"""
