"""History jobs: readiness and releases replayed over the completion log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.dates import instant
from gatehouse.operators import history, releases
from gatehouse.operators.completion import valid_calls
from gatehouse.operators.gate import date_list
from gatehouse.plans.inputs import LoadAuditInputs

HOUR = dt.timedelta(hours=1)

# The replay window of the shipped history; pass None to replay the log's span.
REPLAY_FIRST_CUT = "2026-08-03 00:00:00+00:00"
REPLAY_LAST_CUT = "2026-11-02 00:00:00+00:00"


def sla_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each batch first became ready while calls arrived, and whether in time."""
    i = LoadAuditInputs(spark, data_dir)
    dates = date_list(valid_calls(i.log).select("batch_date"))
    return history.sla_attainment(i.stored, i.log, i.manifest, dates)


def _hour_floor(t: dt.datetime) -> dt.datetime:
    return t.replace(minute=0, second=0, microsecond=0)


def gate_history_replay(
    spark: SparkSession, data_dir: str, first_cut=REPLAY_FIRST_CUT, last_cut=REPLAY_LAST_CUT,
    lookback_days: int = 3,
) -> DataFrame:
    """Hourly replay of the gate from an empty ledger. A cut given as None is
    taken from the log's span: the hour of its first valid call, or the first
    whole hour at or after its last one."""
    i = LoadAuditInputs(spark, data_dir)
    if first_cut is None or last_cut is None:
        lo, hi = valid_calls(i.log).agg(F.min(F.unix_micros("completed_at")), F.max(F.unix_micros("completed_at"))).first()
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        if lo is None:
            lo = hi = 0
        start = _hour_floor(epoch + dt.timedelta(microseconds=lo))
        end = epoch + dt.timedelta(microseconds=hi)
        end = end if end == _hour_floor(end) else _hour_floor(end) + HOUR
        first_cut = first_cut or start
        last_cut = last_cut or end
    return history.gate_history_replay(i.stored, i.log, i.manifest, instant(first_cut), instant(last_cut), lookback_days)


def critical_upstreams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze jobs that decide when silver batches can start, and how often too late."""
    return releases.critical_upstreams(sla_attainment(spark, data_dir), LoadAuditInputs(spark, data_dir).log)


def batch_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every released batch from its last input to its finished table."""
    i = LoadAuditInputs(spark, data_dir)
    return releases.batch_timeline(i.ledger, i.manifest, i.table("silver_runs"), sla_attainment(spark, data_dir))


def silver_rebuild_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Released batches to build again, and whether they can run now."""
    i = LoadAuditInputs(spark, data_dir)
    return releases.silver_rebuild_plan(i.ledger, i.table("silver_runs"), i.completion(), i.manifest)


def premature_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches that were released before all their inputs had succeeded."""
    i = LoadAuditInputs(spark, data_dir)
    return releases.premature_releases(i.ledger, i.manifest, i.stored, i.log, i.completion(values=["status"]))
