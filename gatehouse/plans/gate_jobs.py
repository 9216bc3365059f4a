"""Gate jobs over a folder of load-audit tables.

`as_of` defaults to the snapshot clock (see `LoadAuditInputs.snapshot_clock`);
`lookback_days` to 3. Only the completion rows of candidate dates are built:
the lookback start is pushed into both source scans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators import gate, sla
from gatehouse.plans.inputs import LoadAuditInputs


def _decisions(inputs: LoadAuditInputs, as_of, lookback_days: int) -> DataFrame:
    now = inputs.clock(as_of)
    start = gate.lookback_start(now, lookback_days)
    dates = inputs.dates_since(start)
    return gate.gate_decisions(
        inputs.completion(start), inputs.ledger, inputs.manifest, now, lookback_days, dates
    )


def gate_decisions(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None,
    lookback_days: int = gate.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Every gated silver job and candidate date with its decision."""
    return _decisions(LoadAuditInputs(spark, data_dir), as_of, lookback_days)


def candidate_batches(
    spark: SparkSession, data_dir: str, as_of=None, lookback_days: int = gate.DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """The recent business dates the gate evaluates, ascending."""
    inputs = LoadAuditInputs(spark, data_dir)
    now = inputs.clock(as_of)
    start = gate.lookback_start(now, lookback_days)
    return inputs.completion_dates(start).orderBy("batch_date")


def gate_candidates(
    spark: SparkSession, data_dir: str, as_of=None, lookback_days: int = gate.DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Every gated silver job paired with every candidate date."""
    inputs = LoadAuditInputs(spark, data_dir)
    start = gate.lookback_start(inputs.clock(as_of), lookback_days)
    return gate.gate_candidates(inputs.manifest, inputs.dates_since(start))


def untriggered_batches(
    spark: SparkSession, data_dir: str, as_of=None, lookback_days: int = gate.DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Candidate pairs the release ledger does not hold yet."""
    inputs = LoadAuditInputs(spark, data_dir)
    start = gate.lookback_start(inputs.clock(as_of), lookback_days)
    dates = inputs.dates_since(start)
    return gate.untriggered_batches(gate.gate_candidates(inputs.manifest, dates), inputs.ledger)


def missing_upstreams(spark: SparkSession, data_dir: str, as_of=None,
                      lookback_days: int = gate.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Unreleased candidate pairs and the required jobs still missing."""
    return gate.missing_upstreams(_decisions(LoadAuditInputs(spark, data_dir), as_of, lookback_days))


def ready_batches(spark: SparkSession, data_dir: str, as_of=None,
                  lookback_days: int = gate.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Unreleased candidate pairs with every required job successful."""
    return gate.ready_batches(_decisions(LoadAuditInputs(spark, data_dir), as_of, lookback_days))


def sla_breaches(spark: SparkSession, data_dir: str, as_of=None,
                 lookback_days: int = gate.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Unreleased pairs still missing inputs after their deadline."""
    return gate.sla_breaches(_decisions(LoadAuditInputs(spark, data_dir), as_of, lookback_days))


def successful_upstreams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required bronze jobs with a successful table, per business date."""
    inputs = LoadAuditInputs(spark, data_dir)
    return gate.successful_upstreams(inputs.completion(), inputs.manifest)


def sla_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver job's deadline on every business date of the completion table."""
    inputs = LoadAuditInputs(spark, data_dir)
    return gate.sla_deadlines(inputs.manifest, inputs.business_dates())


def dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest flattened to one row per silver job and required job."""
    return gate.dependency_edges(LoadAuditInputs(spark, data_dir).manifest)


def all_upstreams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every required bronze job name, ascending."""
    return gate.all_upstreams(LoadAuditInputs(spark, data_dir).manifest)


def sla_breach_report(spark: SparkSession, data_dir: str, as_of=None,
                      lookback_days: int = gate.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """The gate's alert message over all breached pairs."""
    return sla.sla_breach_report(
        gate.sla_breaches(_decisions(LoadAuditInputs(spark, data_dir), as_of, lookback_days))
    )


def sla_alert_report(spark: SparkSession, data_dir: str, as_of=None,
                     lookback_days: int = gate.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Per silver job, a summary of its current breaches for the on-call notice."""
    return sla.sla_alert_report(
        gate.sla_breaches(_decisions(LoadAuditInputs(spark, data_dir), as_of, lookback_days))
    )


def blocking_upstreams(spark: SparkSession, data_dir: str, as_of=None,
                       lookback_days: int = gate.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Bronze jobs ranked by the unreleased pairs they hold back."""
    return sla.blocking_upstreams(_decisions(LoadAuditInputs(spark, data_dir), as_of, lookback_days))


def gate_decision_summary(spark: SparkSession, data_dir: str, as_of=None,
                          lookback_days: int = gate.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Per candidate date, the count of silver jobs per decision."""
    return gate.decision_summary(_decisions(LoadAuditInputs(spark, data_dir), as_of, lookback_days))


def upstream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze job, the silver jobs waiting for it and their earliest deadline time."""
    return gate.upstream_fanout(LoadAuditInputs(spark, data_dir).manifest)
