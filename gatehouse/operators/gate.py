"""The ingestion gate: which downstream ("silver") jobs may run for which
business dates.

A silver job may run for a date once every bronze job it requires has a
completion row on that date with status exactly 'success' (one successful
table of a job is enough). The gate looks at the recent dates that have any
completion row, gives every (silver_job, batch_date) pair one decision, and
releases a pair at most once.

Decisions, first match wins:
  already_triggered  the release ledger holds the pair
  ready              nothing is missing (even when past the deadline)
  breached           the instant `as_of` is strictly after the deadline
  waiting            otherwise

A date without any completion row is never evaluated, so a total outage
raises no breach; `silent_dates` in the audits reports such dates.

The plan has no loop over jobs or dates. The candidate dates are a small,
calendar-bounded list: they are gathered once and attached to each manifest
row with `explode`, a narrow step, so the job × date pairs are produced where
the manifest rows already are. The missing lists come from one anti-join
between required (job, date) edges and the distinct successful (date, job)
pairs, which is small enough for adaptive execution to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.dates import deadline_at, instant, instant_column
from gatehouse.operators.completion import SUCCESS

DEFAULT_LOOKBACK_DAYS = 3

DECISIONS = ("already_triggered", "ready", "breached", "waiting")


def lookback_start(as_of: dt.datetime | str, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> dt.date:
    """The first candidate date: the UTC date of `as_of` minus the lookback,
    inclusive. There is no upper bound, so later and future dates count."""
    return instant(as_of).date() - dt.timedelta(days=lookback_days)


def dependency_edges(manifest: DataFrame) -> DataFrame:
    """One row per silver job and distinct required bronze job, with the
    deadline defaults (09:00) applied. Names are kept exactly; entries with an
    empty `requires` give no row."""
    return manifest.select(
        "silver_job",
        F.explode(F.array_distinct(F.array_compact("requires"))).alias("job_name"),
        F.coalesce("sla_hour_jst", F.lit(9)).cast("int").alias("sla_hour"),
        F.coalesce("sla_minute_jst", F.lit(0)).cast("int").alias("sla_minute"),
    )


def all_upstreams(manifest: DataFrame) -> DataFrame:
    """Every bronze job name some silver job requires, distinct, ascending."""
    return (
        manifest.select(F.explode(F.array_compact("requires")).alias("job_name"))
        .distinct()
        .orderBy("job_name")
    )


def gated_jobs(manifest: DataFrame) -> DataFrame:
    """Manifest entries the gate evaluates: those requiring at least one job.
    An empty list is rejected rather than treated as always ready."""
    required = F.array_distinct(F.array_compact("requires"))
    return manifest.where(F.size(required) > 0).select(
        "silver_job",
        required.alias("requires"),
        F.size(required).cast("int").alias("n_required"),
        F.col("sla_hour_jst").cast("int").alias("sla_hour_jst"),
        F.col("sla_minute_jst").cast("int").alias("sla_minute_jst"),
    )


def candidate_batches(
    completion: DataFrame, as_of: dt.datetime | str, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Distinct business dates of the completion table on or after the
    lookback start, ascending. Rows of any job and status count."""
    start = lookback_start(as_of, lookback_days)
    return (
        completion.where(F.col("batch_date") >= F.lit(start))
        .select("batch_date")
        .distinct()
        .orderBy("batch_date")
    )


def date_list(dates: DataFrame) -> list[dt.date]:
    """The distinct dates in order; the calendar bounds their number."""
    rows = dates.select("batch_date").where(F.col("batch_date").isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def for_each_date(df: DataFrame, dates: list[dt.date], name: str = "batch_date") -> DataFrame:
    """Every row of `df` once per date, as a narrow explode of a literal array."""
    literal = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    return df.select("*", F.explode(literal).alias(name))


def gate_candidates(manifest: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Every gated silver job paired with every candidate date."""
    return for_each_date(gated_jobs(manifest).select("silver_job"), dates)


def successful_upstreams(completion: DataFrame, manifest: DataFrame) -> DataFrame:
    """Distinct (batch_date, job_name) where the job is required by some silver
    job and has a row with status exactly 'success' on that date."""
    required = manifest.select(F.explode(F.array_compact("requires")).alias("job_name")).distinct()
    done = (
        completion.where(F.col("status") == F.lit(SUCCESS))
        .select("batch_date", "job_name")
        .distinct()
    )
    return done.join(required, "job_name", "left_semi").select("batch_date", "job_name")


def released_pairs(ledger: DataFrame, dates: list[dt.date] | None = None) -> DataFrame:
    """Distinct (silver_job, batch_date) pairs the ledger holds, optionally
    restricted to some dates (the filter reaches the ledger scan)."""
    if dates is not None:
        ledger = ledger.where(F.col("batch_date").isin(dates)) if dates else ledger.limit(0)
    return ledger.select("silver_job", "batch_date").distinct()


def missing_by_pair(completion: DataFrame, manifest: DataFrame, dates: list[dt.date]) -> DataFrame:
    """(silver_job, batch_date, missing) for pairs with at least one required
    job lacking an exact 'success' row that date; `missing` ascending."""
    edges = for_each_date(
        gated_jobs(manifest).select("silver_job", F.explode("requires").alias("job_name")), dates
    )
    done = (
        completion.where(F.col("batch_date").isin(dates) & (F.col("status") == F.lit(SUCCESS)))
        .select("batch_date", "job_name")
        .distinct()
    )
    return (
        edges.join(done, ["batch_date", "job_name"], "left_anti")
        .groupBy("silver_job", "batch_date")
        .agg(F.sort_array(F.collect_list("job_name")).alias("missing"))
    )


def gate_decisions(
    completion: DataFrame,
    ledger: DataFrame,
    manifest: DataFrame,
    as_of: dt.datetime | str,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    dates: list[dt.date] | None = None,
) -> DataFrame:
    """One decision per gated silver job and candidate date.

    Columns: silver_job, batch_date, decision, n_required, n_missing, missing,
    deadline. `completion` may be restricted to dates on or after the lookback
    start; nothing earlier is consulted. `dates` may pass the candidate dates
    when the caller has them already."""
    start = lookback_start(as_of, lookback_days)
    recent = completion.where(F.col("batch_date") >= F.lit(start))
    if dates is None:
        dates = date_list(recent)
    pairs = for_each_date(gated_jobs(manifest), dates)
    missing = missing_by_pair(recent, manifest, dates)
    released = released_pairs(ledger, dates).withColumn("_released", F.lit(True))
    now = instant_column(as_of)
    joined = pairs.join(missing, ["silver_job", "batch_date"], "left").join(
        released, ["silver_job", "batch_date"], "left"
    )
    missing_list = F.coalesce(F.col("missing"), F.array().cast("array<string>"))
    deadline = deadline_at("batch_date", "sla_hour_jst", "sla_minute_jst")
    decision = (
        F.when(F.col("_released"), F.lit("already_triggered"))
        .when(F.size(missing_list) == 0, F.lit("ready"))
        .when(now > deadline, F.lit("breached"))
        .otherwise(F.lit("waiting"))
    )
    return joined.select(
        "silver_job",
        "batch_date",
        decision.alias("decision"),
        "n_required",
        F.size(missing_list).cast("int").alias("n_missing"),
        missing_list.alias("missing"),
        deadline.alias("deadline"),
    )


def untriggered_batches(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidate pairs the ledger does not hold, matched exactly."""
    return candidates.join(
        ledger.select("silver_job", "batch_date"), ["silver_job", "batch_date"], "left_anti"
    )


def decided(decisions: DataFrame, *kinds: str) -> DataFrame:
    return decisions.where(F.col("decision").isin(list(kinds)))


def missing_upstreams(decisions: DataFrame) -> DataFrame:
    """Unreleased pairs with at least one missing required job."""
    return decided(decisions, "breached", "waiting").select(
        "silver_job", "batch_date", "missing", "n_missing"
    )


def ready_batches(decisions: DataFrame) -> DataFrame:
    """Unreleased pairs with nothing missing; the deadline plays no part."""
    return decided(decisions, "ready").select("silver_job", "batch_date")


def sla_breaches(decisions: DataFrame) -> DataFrame:
    """Unreleased pairs still missing inputs strictly after their deadline."""
    return decided(decisions, "breached").select("silver_job", "batch_date", "deadline", "missing")


def sla_deadlines(manifest: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Each silver job's deadline on every given business date."""
    jobs = manifest.select("silver_job", "sla_hour_jst", "sla_minute_jst")
    return for_each_date(jobs, dates).select(
        "silver_job", "batch_date", deadline_at("batch_date", "sla_hour_jst", "sla_minute_jst").alias("deadline")
    )



def decision_summary(decisions: DataFrame) -> DataFrame:
    """Per candidate date: how many gated silver jobs are in each decision."""
    return decisions.groupBy("batch_date").agg(
        *[F.sum((F.col("decision") == F.lit(d)).cast("int")).cast("int").alias(f"n_{d}") for d in DECISIONS],
        F.sum("n_missing").cast("long").alias("n_missing_inputs"),
    )


def upstream_fanout(manifest: DataFrame) -> DataFrame:
    """Per required bronze job: how many gated silver jobs wait for it and
    the earliest deadline time of day among them (hour, minute at +09:00),
    the loads whose delay holds back the most, soonest."""
    edges = dependency_edges(manifest)
    return edges.groupBy("job_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_silver_jobs"),
        F.min(F.struct("sla_hour", "sla_minute")).alias("_first"),
    ).select("job_name", "n_silver_jobs", F.col("_first.sla_hour").alias("earliest_sla_hour"),
             F.col("_first.sla_minute").alias("earliest_sla_minute"))
