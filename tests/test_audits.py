import pytest

from gatehouse.operators import audits_sql, completion_sql, gate_sql, silver_runs
from gatehouse.plans import audit_jobs, completion_jobs, gate_jobs
from tests.compare import assert_same, duck
from tests.conftest import sf_dir

CASES = [
    (completion_jobs.completion_records, completion_sql.COMPLETION_RECORDS_SQL),
    (completion_jobs.latest_completions, completion_sql.LATEST_COMPLETIONS_SQL),
    (completion_jobs.completion_table, completion_sql.RECORD_COMPLETIONS_SQL),
    (completion_jobs.rebuild_control_table, completion_sql.REBUILD_CONTROL_TABLE_SQL),
    (completion_jobs.completion_upsert, completion_sql.COMPLETION_UPSERT_SQL),
    (gate_jobs.sla_breach_report, gate_sql.SLA_BREACH_REPORT_SQL),
    (gate_jobs.sla_alert_report, gate_sql.SLA_ALERT_REPORT_SQL),
    (gate_jobs.blocking_upstreams, gate_sql.BLOCKING_UPSTREAMS_SQL),
    (audit_jobs.silent_dates, audits_sql.SILENT_DATES_SQL),
    (audit_jobs.failed_load_impact, audits_sql.FAILED_LOAD_IMPACT_SQL),
    (audit_jobs.table_freshness, audits_sql.TABLE_FRESHNESS_SQL),
    (audit_jobs.orphan_jobs, audits_sql.ORPHAN_JOBS_SQL),
    (audit_jobs.duplicate_calls, audits_sql.DUPLICATE_CALLS_SQL),
    (audit_jobs.late_completions, audits_sql.LATE_COMPLETIONS_SQL),
    (audit_jobs.ledger_duplicates, audits_sql.LEDGER_DUPLICATES_SQL),
    (audit_jobs.released_then_failed, audits_sql.RELEASED_THEN_FAILED_SQL),
    (audit_jobs.release_latency, audits_sql.RELEASE_LATENCY_SQL),
    (audit_jobs.daily_ingest_summary, audits_sql.DAILY_INGEST_SUMMARY_SQL),
    (audit_jobs.job_failure_rates, audits_sql.JOB_FAILURE_RATES_SQL),
    (audit_jobs.overwritten_successes, audits_sql.OVERWRITTEN_SUCCESSES_SQL),
    (audit_jobs.row_count_drift, audits_sql.ROW_COUNT_DRIFT_SQL),
    (audit_jobs.source_version_regressions, audits_sql.SOURCE_VERSION_REGRESSIONS_SQL),
    (audit_jobs.run_id_trace, audits_sql.RUN_ID_TRACE_SQL),
    (audit_jobs.constraint_violations, audits_sql.CONSTRAINT_VIOLATIONS_SQL),
    (audit_jobs.control_quality_audit, audits_sql.CONTROL_QUALITY_AUDIT_SQL),
    (audit_jobs.silver_run_outcomes, silver_runs.SILVER_RUN_OUTCOMES_SQL),
    (audit_jobs.control_state_drift, audits_sql.CONTROL_STATE_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_matches_reference_sql(spark, folder, job, sql):
    data = sf_dir(folder)
    assert_same(job(spark, data), duck(data), sql)


def test_duplicate_calls_compare_whole_rows(spark):
    import datetime as dt

    at = dt.datetime(2024, 1, 10)
    log = spark.createDataFrame([
        (1, "2024-01-10", "a", "t", "success", None, None, None, at),
        (1, "2024-01-10", "a", "t", "success", None, None, None, at),
        (2, "2024-01-10", "a", "t", "success", 5, None, None, at),
        (2, "2024-01-10", "a", "t", "failed", 5, None, None, at),
        (3, "2024-01-10", "a", "t", "success", 5, None, None, at),
    ], "seq bigint, batch_date string, job_name string, table_name string, status string, "
       "row_count bigint, source_version bigint, run_id string, completed_at timestamp")
    from gatehouse.operators.audits import duplicate_calls

    assert sorted(tuple(r) for r in duplicate_calls(log).collect()) == [(1, 2, True), (2, 2, False)]


def test_daily_summary_carries_only_what_it_counts(spark):
    plan = audit_jobs.daily_ingest_summary(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    work = [line for line in plan.splitlines() if "Relation [" not in line]
    assert work and not any("run_id" in line or "source_version" in line for line in work)
