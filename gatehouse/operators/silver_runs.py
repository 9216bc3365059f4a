"""What became of the silver runs that releases started."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["silver_job", "batch_date"]

SILVER_RUN_OUTCOMES_SQL = """
WITH started AS (
  SELECT DISTINCT silver_job, batch_date, trigger_run_id AS run_id FROM release_ledger WHERE trigger_run_id IS NOT NULL
),
attempts AS (
  SELECT s.silver_job, s.batch_date, r.attempt_id, r.state, r.ended_at, r.error
  FROM started s JOIN silver_runs r USING (run_id)
),
last AS (
  SELECT * FROM attempts
  QUALIFY row_number() OVER (PARTITION BY silver_job, batch_date ORDER BY attempt_id DESC) = 1
),
counts AS (
  SELECT silver_job, batch_date, count(*) AS n, bool_or(coalesce(state = 'success', false)) AS ok, bool_or(state IS NULL) AS open
  FROM attempts GROUP BY ALL
)
SELECT p.silver_job, p.batch_date,
       CASE WHEN n IS NULL THEN 'unknown' WHEN ok THEN 'success' WHEN open THEN 'running' ELSE 'failed' END AS outcome,
       coalesce(n, 0) AS n_attempts, attempt_id AS last_attempt_id, state AS last_state, ended_at AS last_ended_at, error AS last_error
FROM (SELECT DISTINCT silver_job, batch_date FROM release_ledger) p
LEFT JOIN counts USING (silver_job, batch_date) LEFT JOIN last USING (silver_job, batch_date)
"""


def silver_run_outcomes(ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """Every released silver job and date with the outcome of the runs its
    releases started: 'success' when any attempt succeeded, else 'running' while
    one hasn't ended, else 'failed'; 'unknown' without any attempt. Runs started
    by hand don't count. Also the last attempt's id, state, end and error."""
    started = ledger.where(F.col("trigger_run_id").isNotNull()).select(*PAIR, F.col("trigger_run_id").alias("run_id")).distinct()
    attempts = started.join(runs.select("run_id", "attempt_id", "state", "ended_at", "error"), "run_id")
    summary = attempts.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("state") == "success").alias("n_ok"),
        F.count_if(F.col("state").isNull()).alias("n_open"),
        F.max(F.struct("attempt_id", "state", "ended_at", "error")).alias("last"),
    )
    outcome = (
        F.when(F.col("n").isNull(), "unknown").when(F.col("n_ok") > 0, "success").when(F.col("n_open") > 0, "running").otherwise("failed")
    )
    return ledger.select(*PAIR).distinct().join(summary, PAIR, "left").select(
        *PAIR,
        outcome.alias("outcome"),
        F.coalesce("n", F.lit(0)).alias("n_attempts"),
        F.col("last.attempt_id").alias("last_attempt_id"),
        F.col("last.state").alias("last_state"),
        F.col("last.ended_at").alias("last_ended_at"),
        F.col("last.error").alias("last_error"),
    )
