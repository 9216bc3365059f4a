"""Forecast jobs over a folder of load-audit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators import completion, forecast, gate, history
from gatehouse.operators.completion import valid_calls
from gatehouse.operators.gate import date_list
from gatehouse.plans.inputs import LoadAuditInputs


def load_volume_forecast(spark: SparkSession, data_dir: str, window: int = forecast.VOLUME_WINDOW) -> DataFrame:
    """Next business date's row count per bronze table."""
    return forecast.load_volume_forecast(completion.latest_completions(LoadAuditInputs(spark, data_dir).log), window)


def completion_time_forecast(spark: SparkSession, data_dir: str, window: int = forecast.LATENCY_WINDOW) -> DataFrame:
    """Expected and pessimistic completion times per bronze job for the next date."""
    i = LoadAuditInputs(spark, data_dir)
    return forecast.completion_time_forecast(i.log, i.manifest, window)


def breach_risk_scores(spark: SparkSession, data_dir: str, as_of=None,
                       lookback_days: int = gate.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Breach probability of every waiting pair at the snapshot clock."""
    i = LoadAuditInputs(spark, data_dir)
    now = i.clock(as_of)
    start = gate.lookback_start(now, lookback_days)
    decisions = gate.gate_decisions(i.completion(start), i.ledger, i.manifest, now, lookback_days, i.dates_since(start))
    attainment = history.sla_attainment(i.stored, i.log, i.manifest, date_list(valid_calls(i.log).select("batch_date")))
    return forecast.breach_risk_scores(decisions, attainment, now)


def deadline_forecast_accuracy(spark: SparkSession, data_dir: str, window: int = forecast.LATENCY_WINDOW) -> DataFrame:
    """How far completion time forecasts were off, per bronze job and past date."""
    return forecast.deadline_forecast_accuracy(LoadAuditInputs(spark, data_dir).log, window)
