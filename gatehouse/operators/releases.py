"""What became of released batches: whether they were released too early, what
held them up, and which have to be built again.

A batch is a silver job and business date that the ledger holds and whose job
the manifest gates. Every operator here joins on the batch or on the business
date and bronze job; call logs are reduced to one row per key before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.dates import iso_date
from gatehouse.operators import history
from gatehouse.operators.audits import distinct_calls
from gatehouse.operators.completion import SUCCESS
from gatehouse.operators.gate import gated_jobs

PAIR = ["silver_job", "batch_date"]


def _batches(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """(silver_job, batch_date, released_at): every gated batch with its first release."""
    first = ledger.groupBy(*PAIR).agg(F.min("triggered_at").alias("released_at"))
    return first.join(gated_jobs(manifest).select("silver_job"), "silver_job", "left_semi")


def _inputs(batches: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each batch once per distinct required bronze job."""
    return batches.join(gated_jobs(manifest).select("silver_job", F.explode("requires").alias("job_name")), "silver_job")


def _names(condition: Column) -> Column:
    """The required jobs that meet a condition, ascending."""
    return F.sort_array(F.collect_list(F.when(condition, F.col("job_name"))))


def _attempts(runs: DataFrame) -> DataFrame:
    """Per silver job and business date of its runs, whoever started them: first
    start, last start and first end of a successful attempt, and attempts still open."""
    ok = F.col("state") == SUCCESS
    dated = runs.withColumn("batch_date", iso_date("batch_date")).where(F.col("batch_date").isNotNull())
    return dated.groupBy(*PAIR).agg(
        F.min("started_at").alias("started_at"),
        F.max(F.when(ok, F.col("started_at"))).alias("last_good_start"),
        F.min(F.when(ok, F.col("ended_at"))).alias("first_good_end"),
        F.count_if(F.col("state").isNull()).alias("n_open"),
    )


def silver_rebuild_plan(ledger: DataFrame, runs: DataFrame, completion: DataFrame, manifest: DataFrame) -> DataFrame:
    """Released batches to run again: no run succeeded, or an input was loaded
    again after the last successful run began.

    `built_at` is when that run began, `reloaded` the inputs loaded since,
    `missing` those without a success now. `can_run` when nothing is missing and
    no attempt is still open. The ledger stays as it is."""
    loads = completion.where(F.col("status") == SUCCESS).groupBy("batch_date", "job_name").agg(F.max("completed_at").alias("loaded_at"))
    batches = _batches(ledger, manifest).join(_attempts(runs), PAIR, "left")
    inputs = _inputs(batches.select(*PAIR, F.col("last_good_start").alias("built_at"), "n_open"), manifest)
    plan = inputs.join(loads, ["batch_date", "job_name"], "left").groupBy(*PAIR).agg(
        F.first("built_at").alias("built_at"),
        _names(F.col("loaded_at") > F.col("built_at")).alias("reloaded"),
        _names(F.col("loaded_at").isNull()).alias("missing"),
        F.coalesce(F.first("n_open"), F.lit(0)).alias("n_open"),
    )
    can_run = (F.size("missing") == 0) & (F.col("n_open") == 0)
    return plan.where(F.col("built_at").isNull() | (F.size("reloaded") > 0)).select(
        *PAIR, "built_at", "reloaded", "missing", can_run.alias("can_run")
    )


def premature_releases(
    ledger: DataFrame, manifest: DataFrame, stored: DataFrame, log: DataFrame, completion: DataFrame
) -> DataFrame:
    """Batches released before all their inputs had succeeded, with the inputs
    `missing` at that moment and those `still_missing` in `completion`.

    When each bronze job was successful follows from the calls in time order; an
    input that succeeded before the release and failed afterwards wasn't missing."""
    inputs = _inputs(_batches(ledger, manifest), manifest).withColumn("at", F.unix_micros("released_at"))
    states, width = history.states_in_time(stored, log)
    found = history.next_done(inputs, history.done_spans(states, width), width)
    missing = found.where(F.col("start").isNull() | (F.col("start") > F.col("at")))
    now_done = completion.where(F.col("status") == SUCCESS).select("batch_date", "job_name", F.lit(True).alias("done_now")).distinct()
    missing = missing.join(now_done, ["batch_date", "job_name"], "left")
    return missing.groupBy(*PAIR, "released_at").agg(
        _names(F.lit(True)).alias("missing"), _names(F.col("done_now").isNull()).alias("still_missing")
    )


def _seconds(begin: str, end: str) -> Column:
    """Whole seconds from one time to another, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(begin)) / 1e6).cast("long")


def batch_timeline(ledger: DataFrame, manifest: DataFrame, runs: DataFrame, attainment: DataFrame) -> DataFrame:
    """Each released batch from its last input to its finished table: when it was
    ready, released, started and built, and the seconds between.

    Runs count whoever started them, failed attempts before the first success too."""
    times = _batches(ledger, manifest).join(attainment.select(*PAIR, "ready_at"), PAIR, "left").join(
        _attempts(runs).select(*PAIR, "started_at", F.col("first_good_end").alias("built_at")), PAIR, "left"
    )
    return times.select(
        *PAIR, "ready_at", "released_at", "started_at", "built_at",
        _seconds("ready_at", "released_at").alias("release_seconds"),
        _seconds("released_at", "started_at").alias("start_seconds"),
        _seconds("started_at", "built_at").alias("run_seconds"),
    )


def critical_upstreams(attainment: DataFrame, log: DataFrame) -> DataFrame:
    """Bronze jobs that were the last input of a batch: of how many batches and
    silver jobs, how often after the deadline and how late at most."""
    calls = distinct_calls(log).select(F.col("seq").alias("ready_seq"), "job_name")
    late = ~F.col("on_time")
    return attainment.where(F.col("ready_seq") > 0).join(calls, "ready_seq").groupBy("job_name").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.count_distinct("silver_job").alias("n_silver_jobs"),
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, _seconds("deadline", "ready_at"))).alias("max_seconds_late"),
    )
