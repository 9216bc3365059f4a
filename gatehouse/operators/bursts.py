"""Bursts of completion updates: runs of calls with no quiet spell longer than
`gap` between consecutive calls (a gap of exactly `gap` stays in the burst;
equal times stay together).

A burst boundary depends on the previous call in time order, which a plain
window would compute in one task for the whole log. Instead time is cut into
buckets exactly one gap wide. Two calls in one bucket are less than a gap
apart, so a burst can only begin at the first call of a bucket: it does when
the previous non-empty bucket ended more than a gap earlier. Bursts therefore
follow from each bucket's first and last instant and its count -- a hash
aggregate with a map-side partial phase, so a hot bucket costs one partial
row per task -- and one ordered pass over the bucket summary, which has a row
per gap-wide slice of time that holds calls, not a row per call. That pass runs
in ranges of buckets, so that a long log isn't ordered in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.audits import distinct_calls
from gatehouse.operators.sequences import with_previous, with_running

DEFAULT_GAP_SECONDS = 120
# Buckets ordered together in one task.
BUCKET_RANGE = 1 << 16


def bursts(events: DataFrame, time_col: str, gap_seconds: int = DEFAULT_GAP_SECONDS,
           keys: list[str] | None = None) -> DataFrame:
    """(keys..., burst_start, burst_end, n_updates) per burst of `events`,
    grouped separately per value of `keys`."""
    keys = list(keys or [])
    gap_us = gap_seconds * 1_000_000
    t = F.unix_micros(time_col)
    buckets = events.groupBy(*keys, F.floor(t / F.lit(gap_us)).alias("b")).agg(
        F.min(t).alias("first"), F.max(t).alias("last"), F.count(F.lit(1)).alias("n")
    )
    prev_last = F.col("prev_last")
    marked = with_previous(buckets, keys, ["b"], ["last"], BUCKET_RANGE).withColumn(
        "_start", (prev_last.isNull() | (F.col("first") - prev_last > F.lit(gap_us))).cast("int")
    )
    starts = with_running(marked, keys, ["b"], "_start", "_burst", BUCKET_RANGE)
    return starts.groupBy(*keys, "_burst").agg(
        F.min("first").alias("start"), F.max("last").alias("end"), F.sum("n").alias("n_updates")
    ).select(
        *keys,
        F.timestamp_micros("start").alias("burst_start"),
        F.timestamp_micros("end").alias("burst_end"),
        F.col("n_updates").cast("long").alias("n_updates"),
    )


def update_bursts(log: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Bursts of valid completion calls (one per distinct seq) over the whole
    log, with `settle_at`, the end of the quiet spell that closes each."""
    found = bursts(distinct_calls(log), "completed_at", gap_seconds)
    return found.select(
        "burst_start", "burst_end",
        F.timestamp_micros(F.unix_micros("burst_end") + F.lit(gap_seconds * 1_000_000)).alias("settle_at"),
        "n_updates",
    )


def update_bursts_by_job(log: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Bursts per bronze job, the batch counterpart of the burst stream."""
    return bursts(distinct_calls(log), "completed_at", gap_seconds, ["job_name"])
