"""Audit jobs over a folder of load-audit tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators import audits, bursts, completion, silver_runs, sketches
from gatehouse.plans.inputs import LoadAuditInputs
from gatehouse.sources.control_store import ControlStore
from gatehouse.sources.warehouse import scratch_path


def silent_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates inside the completion table's span on which nothing was recorded."""
    return audits.silent_dates(LoadAuditInputs(spark, data_dir).completion_dates())


def failed_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed required loads and the silver jobs they hold back."""
    i = LoadAuditInputs(spark, data_dir)
    return audits.failed_load_impact(i.completion(), i.manifest, i.ledger)


def table_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Latest successful business date per bronze job and table, and its age."""
    i = LoadAuditInputs(spark, data_dir)
    return audits.table_freshness(i.completion(), i.clock(as_of))


def orphan_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs that report but nobody requires, and required jobs that never report."""
    i = LoadAuditInputs(spark, data_dir)
    return audits.orphan_jobs(i.log, i.manifest)


def duplicate_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls delivered more than once, and whether the copies agree."""
    return audits.duplicate_calls(LoadAuditInputs(spark, data_dir).log)


def late_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls reported two or more days after their business date."""
    return audits.late_completions(LoadAuditInputs(spark, data_dir).log)


def ledger_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs the ledger released more than once."""
    return audits.ledger_duplicates(LoadAuditInputs(spark, data_dir).ledger)


def released_then_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Released pairs whose inputs are no longer all successful."""
    i = LoadAuditInputs(spark, data_dir)
    return audits.released_then_failed(i.completion(), i.manifest, i.ledger)


def release_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """First release of each pair against its deadline."""
    i = LoadAuditInputs(spark, data_dir)
    return audits.release_latency(i.ledger, i.manifest)


def daily_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business date: jobs, tables, outcomes and rows loaded."""
    return audits.daily_ingest_summary(LoadAuditInputs(spark, data_dir).completion(values=["status", "row_count"]))


def job_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze job: calls made and the share that failed."""
    return audits.job_failure_rates(LoadAuditInputs(spark, data_dir).log)


def overwritten_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads whose success was later overwritten by another outcome."""
    return audits.overwritten_successes(LoadAuditInputs(spark, data_dir).log)


def row_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each successful load's row count against the previous one."""
    return audits.row_count_drift(completion.latest_completions(LoadAuditInputs(spark, data_dir).log))


def source_version_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls that loaded an older source version than the previous call."""
    return audits.source_version_regressions(LoadAuditInputs(spark, data_dir).log)


def run_id_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calling run id, the calls it made."""
    return audits.run_id_trace(LoadAuditInputs(spark, data_dir).log)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and NOT NULL violations in the stored control tables."""
    i = LoadAuditInputs(spark, data_dir)
    return audits.constraint_violations(i.stored, i.ledger)


def control_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the calls that break the completion table's rules, with every
    reason, in a fresh store under the shared folder. Returns the quarantine table."""
    store = ControlStore(spark, scratch_path(spark, "call-audit"))
    store.quarantine("call_audit", audits.control_quality_audit(LoadAuditInputs(spark, data_dir).log), "seq")
    return spark.read.parquet(store.quarantine_path("call_audit"))


def silver_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every released silver job and date with the outcome of the run it started."""
    i = LoadAuditInputs(spark, data_dir)
    return silver_runs.silver_run_outcomes(i.ledger, i.table("silver_runs"))


def control_state_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored completion rows that disagree with the log on shared dates."""
    i = LoadAuditInputs(spark, data_dir)
    return audits.control_state_drift(i.stored, i.log, completion.latest_completions(i.log))


def update_bursts(spark: SparkSession, data_dir: str, gap_seconds: int = 120) -> DataFrame:
    """Bursts of completion updates over the whole log."""
    return bursts.update_bursts(LoadAuditInputs(spark, data_dir).log, gap_seconds)


def completion_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50 and p95 of how long after its business date began each job reports success."""
    return sketches.completion_latency_quantiles(LoadAuditInputs(spark, data_dir).log)


def approx_distinct_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct run ids per bronze job."""
    return sketches.approx_distinct_runs(LoadAuditInputs(spark, data_dir).log)


def update_bursts_by_job(spark: SparkSession, data_dir: str, gap_seconds: int = 120) -> DataFrame:
    """Bursts of completion calls per bronze job, in batch."""
    return bursts.update_bursts_by_job(LoadAuditInputs(spark, data_dir).log, gap_seconds)
