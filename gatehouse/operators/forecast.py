"""Forecasts from the load history: tomorrow's row counts, tomorrow's
completion times, and how likely each waiting batch is to miss its deadline.

The models are deliberately simple and robust: medians over the most recent
`window` observations of each series, and smoothed empirical frequencies.
Each series is one (table), (job) or (silver job) group, ranked by a window
over that group only, so the work partitions by series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions.dates import deadline_at, midnight_utc
from gatehouse.operators.audits import distinct_calls
from gatehouse.operators.completion import SUCCESS
from gatehouse.operators.gate import dependency_edges

# Loads per table behind a volume forecast. Volumes scatter widely from day
# to day around a steady level; on rolling held-out backtests the median of
# the last 28 successful loads beat both shorter windows and the last value.
VOLUME_WINDOW = 28
# Days per job behind a completion-time forecast.
LATENCY_WINDOW = 14


def _recent(df: DataFrame, series: list[str], order: str, window: int) -> DataFrame:
    newest_first = Window.partitionBy(*series).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") <= window)


def load_volume_forecast(latest: DataFrame, window: int = VOLUME_WINDOW) -> DataFrame:
    """Per bronze table with successful loads: the next business date (the
    day after its latest successful load) and the forecast row count, the
    median of its last `window` successful loads, with the smallest and
    largest of them as a range."""
    loads = latest.where((F.col("status") == F.lit(SUCCESS)) & F.col("row_count").isNotNull())
    recent = _recent(loads, ["job_name", "table_name"], "batch_date", window)
    return recent.groupBy("job_name", "table_name").agg(
        F.date_add(F.max("batch_date"), 1).alias("next_batch_date"),
        F.percentile("row_count", 0.5).alias("forecast_rows"),
        F.min("row_count").alias("low_rows"),
        F.max("row_count").alias("high_rows"),
        F.count(F.lit(1)).cast("int").alias("n_history"),
    )


def first_success_latency(log: DataFrame) -> DataFrame:
    """Per business date and bronze job: seconds from 00:00 UTC of the date to
    the job's first successful valid call."""
    calls = distinct_calls(log).where(F.col("status") == F.lit(SUCCESS))
    first = calls.groupBy("batch_date", "job_name").agg(F.min("completed_at").alias("first_success"))
    return first.withColumn(
        "latency_s", (F.unix_micros("first_success") - F.unix_micros(midnight_utc("batch_date"))) / F.lit(1e6)
    )


def completion_time_forecast(log: DataFrame, manifest: DataFrame, window: int = LATENCY_WINDOW) -> DataFrame:
    """Per bronze job: when it is expected to report success for the next
    business date (median of its last `window` first-success latencies) and
    a pessimistic time (their 90th percentile), against the earliest deadline
    of the silver jobs requiring it; `at_risk` when the pessimistic time is
    after that deadline."""
    recent = _recent(first_success_latency(log), ["job_name"], "batch_date", window)
    per_job = recent.groupBy("job_name").agg(
        F.date_add(F.max("batch_date"), 1).alias("next_batch_date"),
        F.percentile("latency_s", 0.5).alias("_p50"),
        F.percentile("latency_s", 0.9).alias("_p90"),
        F.count(F.lit(1)).cast("int").alias("n_history"),
    )
    # Forecast times are given to the whole second.
    start = F.unix_date("next_batch_date").cast("long") * 86_400
    expected = F.timestamp_seconds(start + F.round("_p50").cast("long"))
    late = F.timestamp_seconds(start + F.round("_p90").cast("long"))
    edges = dependency_edges(manifest)
    deadlines = (
        per_job.select("job_name", "next_batch_date")
        .join(edges, "job_name")
        .groupBy("job_name")
        .agg(F.min(deadline_at("next_batch_date", "sla_hour", "sla_minute")).alias("earliest_deadline"))
    )
    out = per_job.join(deadlines, "job_name", "left")
    return out.select(
        "job_name", "next_batch_date", expected.alias("expected_at"), late.alias("late_at"), "n_history",
        "earliest_deadline", F.coalesce(late > F.col("earliest_deadline"), F.lit(False)).alias("at_risk"),
    )


def deadline_forecast_accuracy(log: DataFrame, window: int = LATENCY_WINDOW) -> DataFrame:
    """How far the completion time forecasts were off: per bronze job and past
    business date, the time the forecast would have given at the start of the date
    against the one reported, in seconds, positive when the job was earlier.

    A forecast uses only what was known then: first successes for earlier dates
    that had been reported by 00:00 UTC of the date, the last `window` of them.
    `mean_abs_error` is the job's mean error up to the date, sign ignored. A job
    has one entry per business date, so its history is a short array."""
    first = first_success_latency(log)
    history = first.groupBy("job_name").agg(
        F.sort_array(F.collect_list(F.struct("batch_date", "first_success", "latency_s")), asc=False).alias("history")
    )
    rows = history.select("job_name", "history", F.explode("history").alias("now")).select("job_name", "history", "now.*")
    start = midnight_utc("batch_date")
    known = F.filter("history", lambda h: (h["batch_date"] < F.col("batch_date")) & (h["first_success"] < start))
    rows = rows.withColumn("known", F.sort_array(F.transform(F.slice(known, 1, window), lambda h: h["latency_s"])))
    n = F.size("known")
    median = (F.get("known", F.floor((n - 1) / 2).cast("int")) + F.get("known", F.floor(n / 2).cast("int"))) / 2
    predicted = F.timestamp_seconds(F.unix_date("batch_date").cast("long") * 86_400 + F.round(median).cast("long"))
    error_us = F.unix_micros("predicted_at") - F.unix_micros("reported_at")
    so_far = Window.partitionBy("job_name").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.select("job_name", "batch_date", F.col("first_success").alias("reported_at"), predicted.alias("predicted_at"))
        .withColumn("error_seconds", error_us / F.lit(1e6))
        .withColumn("mean_abs_error", F.avg(F.abs(error_us)).over(so_far) / F.lit(1e6))
    )


def breach_risk_scores(decisions: DataFrame, attainment: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per waiting pair: the probability that it breaches, learned from the
    same silver job's earlier dates. Among earlier dates that were still not
    ready at the same distance from their deadline, the share that became
    ready only after the deadline or never, smoothed as (late + 1) / (n + 2).
    A job with no comparable history scores 0.5."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    now_us = (as_of - epoch) // dt.timedelta(microseconds=1)
    waiting = decisions.where(F.col("decision") == "waiting").select(
        "silver_job", "batch_date", "deadline", (F.lit(now_us) - F.unix_micros("deadline")).alias("offset")
    )
    past = attainment.select(
        "silver_job",
        F.col("batch_date").alias("past_date"),
        F.unix_micros("deadline").alias("past_deadline"),
        F.when(F.col("ready_seq") == 0, F.lit(-(2**62))).otherwise(F.unix_micros("ready_at")).alias("ready_us"),
    )
    joined = waiting.join(past, "silver_job").where(F.col("past_date") < F.col("batch_date"))
    still_waiting = F.col("ready_us").isNull() | (F.col("ready_us") > F.col("past_deadline") + F.col("offset"))
    late = F.col("ready_us").isNull() | (F.col("ready_us") > F.col("past_deadline"))
    counts = joined.where(still_waiting).groupBy("silver_job", "batch_date").agg(
        F.count(F.lit(1)).cast("int").alias("n_history"),
        F.sum(late.cast("int")).cast("int").alias("n_late"),
    )
    scored = waiting.join(counts, ["silver_job", "batch_date"], "left").select(
        "silver_job", "batch_date", "deadline",
        F.coalesce("n_history", F.lit(0)).alias("n_history"),
        F.coalesce("n_late", F.lit(0)).alias("n_late"),
    )
    return scored.withColumn(
        "breach_probability", (F.col("n_late") + 1) / (F.col("n_history") + 2)
    )
