"""Deadline reports built from the gate's decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.text import quoted_name_list


def sla_breach_report(breaches: DataFrame) -> DataFrame:
    """The one alert message the gate raises: one row with `n_breaches` and
    `message`, entries `<job> batch=<date> missing=['a', 'b']` joined by '; '
    in silver_job then batch_date order; empty when nothing is breached.

    The message is a single value by definition, so its last step runs in one
    task; everything it gathers is already one short entry per breach."""
    entry = F.concat(
        F.col("silver_job"),
        F.lit(" batch="),
        F.col("batch_date").cast("string"),
        F.lit(" missing="),
        quoted_name_list("missing"),
    )
    ordered = F.sort_array(F.collect_list(F.struct("silver_job", "batch_date", entry.alias("entry"))))
    return breaches.agg(
        F.count(F.lit(1)).cast("int").alias("n_breaches"),
        F.array_join(F.transform(ordered, lambda e: e["entry"]), "; ").alias("message"),
    )


def sla_alert_report(breaches: DataFrame) -> DataFrame:
    """Per silver job with breaches: how many dates, the first and last, the
    distinct missing bronze jobs and the earliest deadline."""
    return breaches.groupBy("silver_job").agg(
        F.count(F.lit(1)).cast("int").alias("n_dates"),
        F.min("batch_date").alias("first_date"),
        F.max("batch_date").alias("last_date"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("missing")))).alias("missing_jobs"),
        F.min("deadline").alias("earliest_deadline"),
    )


def blocking_upstreams(decisions: DataFrame) -> DataFrame:
    """Bronze jobs holding back unreleased pairs: pairs blocked, how many of
    them breached, and the earliest deadline among them. A job required by
    many silver jobs is one hot group; the aggregate is combined map-side
    before the shuffle, so the hot group costs one row per task."""
    blocked = decisions.where(F.col("decision").isin("breached", "waiting")).select(
        F.explode("missing").alias("job_name"), "decision", "deadline"
    )
    return blocked.groupBy("job_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_pairs"),
        F.sum((F.col("decision") == "breached").cast("int")).cast("int").alias("n_breached"),
        F.min("deadline").alias("earliest_deadline"),
    )
