"""When did each batch become ready, as completion calls arrived?

Readiness changes only where a key's state changes. The engine works on
*state changes*: rows (batch_date, job_name, table_name, pos, success) saying
that from position `pos` on, the key's latest outcome is (or is not) a
success. Positions are arrival seqs for `sla_attainment` and instants for
`gate_history_replay`. Two windowed passes, each over small partitions, turn
them into the spans in which a job was done on a date:

  key               success flips, +1 / -1 per key
  (date, job)       running count of successful tables; the job is done while
                    it is positive

A silver job may wait for a job that was done and undone many times, and many
silver jobs may wait for the same one. So spans are never joined with all who
wait for them: a batch asks each of its inputs for the next span only
(`next_done`, `first_ready`).

The rows are shuffled once by date and job. Where a single job has more calls on
a date than one task should order, every pass orders ranges of positions instead
(`gatehouse.operators.sequences`)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.dates import deadline_at, midnight_utc
from gatehouse.operators.audits import distinct_calls
from gatehouse.operators.completion import KEY, SUCCESS, valid_calls
from gatehouse.operators.gate import for_each_date, gated_jobs
from gatehouse.operators.sequences import has_large_groups, with_previous, with_running
from gatehouse.sources.warehouse import stored_rows

# The position of the stored table's state, before every call.
START = -(2**62)
# The end of a span that lasts.
FOREVER = 2**62
# How often open batches ask their inputs for the next span.
ROUNDS = 8
HOUR_US = 3_600 * 1_000_000
# Positions ordered together in one task: a million arrivals, or one day.
SEQ_RANGE = 1 << 20
TIME_RANGE = 24 * HOUR_US
JOB_DATE = ["batch_date", "job_name"]
# Calls of one instant count in the order they arrived in.
STATE_ORDER = ["pos", "seq", "success"]


def _together(states: DataFrame, width: int) -> tuple[DataFrame, int | None]:
    """The rows of each date and job in one place, and None for the width, unless
    some have too many rows for that."""
    if has_large_groups(states, JOB_DATE):
        return states, width
    return states.repartition(*JOB_DATE), None


def _success() -> Column:
    return (F.col("status") == F.lit(SUCCESS)).cast("int").alias("success")


def _initial_states(stored: DataFrame) -> DataFrame:
    """The stored table's rows; of repeated keys, a success is ordered last and counts."""
    return stored.select(*KEY, F.lit(START).cast("long").alias("pos"), _success())


def states_by_arrival(stored: DataFrame, log: DataFrame) -> tuple[DataFrame, int | None]:
    """State changes by seq, and the width to order them with. A call that was
    delivered twice changes nothing the second time."""
    calls = valid_calls(log).select(*KEY, F.col("seq").alias("pos"), _success())
    return _together(_initial_states(stored).unionByName(calls), SEQ_RANGE)


def states_in_time(stored: DataFrame, log: DataFrame) -> tuple[DataFrame, int | None]:
    """State changes in time, and the width to order them with: at instant t a
    key takes the outcome of its highest-seq valid call with completed_at at or
    before t. A call changes the state only when no earlier-visible call of the
    key has a higher seq."""
    calls = valid_calls(log).select(*KEY, F.unix_micros("completed_at").alias("pos"), "seq", _success())
    first = _initial_states(stored).withColumn("seq", F.lit(START).cast("long"))
    states, width = _together(first.unionByName(calls), TIME_RANGE)
    seen = with_running(states, KEY, STATE_ORDER, "seq", "_prev", width, how="max", inclusive=False)
    return seen.where(F.col("_prev").isNull() | (F.col("seq") >= F.col("_prev"))).drop("_prev"), width


def done_spans(states: DataFrame, width: int | None) -> DataFrame:
    """(batch_date, job_name, start, end) for every stretch in which a job had a
    successful table on a date; `end` is FOREVER while it lasts. `states` and
    `width` come from `states_by_arrival` or `states_in_time`."""
    order = [c for c in STATE_ORDER if c in states.columns]
    keyed = with_previous(states, KEY, order, ["success"], width)
    key_flips = (
        keyed.withColumn("d", F.col("success") - F.coalesce("prev_success", F.lit(0)))
        .where(F.col("d") != 0)
        .groupBy(*JOB_DATE, "pos")
        .agg(F.sum("d").alias("d"))
    )
    tables_ok = with_running(key_flips, JOB_DATE, ["pos"], "d", "n", width)
    done = F.col("n") > 0
    flips = tables_ok.where(done != (F.col("n") - F.col("d") > 0)).select(*JOB_DATE, "pos", done.alias("done"), (-F.col("pos")).alias("_rev"))
    return with_previous(flips, JOB_DATE, ["_rev"], ["pos"], width).where("done").select(
        *JOB_DATE, F.col("pos").alias("start"), F.coalesce("prev_pos", F.lit(FOREVER)).alias("end")
    )


def next_done(points: DataFrame, spans: DataFrame, width: int | None) -> DataFrame:
    """Add to points (batch_date, job_name, at, ...) the `start` and `end` of the
    job's first span that ends after `at`, null where there is none. The job is
    done at that position if the span has started by then."""
    span = F.struct((-F.col("end")).alias("rev_end"), "start")
    ends = spans.select(*JOB_DATE, (-F.col("end")).alias("_rev"), F.lit(1).alias("_is_span"), span.alias("_span"))
    asked = points.withColumns({"_rev": -F.col("at"), "_is_span": F.lit(0)})
    # From the last position to the first, a point comes before a span that ends there.
    both = asked.unionByName(ends, allowMissingColumns=True)
    found = with_running(both, JOB_DATE, ["_rev", "_is_span"], "_span", "_next", width, how="max")
    return found.where(F.col("_is_span") == 0).select(
        *points.columns, F.col("_next.start").alias("start"), (-F.col("_next.rev_end")).alias("end")
    )


def _inputs(manifest: DataFrame) -> DataFrame:
    return gated_jobs(manifest).select("silver_job", "n_required", F.explode("requires").alias("job_name"))


def _all_done(found: DataFrame) -> DataFrame:
    """Per batch whose inputs all have a span: `at`, when the last of these
    begins, and `until`, when the first of them ends."""
    return found.groupBy("silver_job", "batch_date", "n_required").agg(
        F.count("start").alias("n"), F.max("start").alias("at"), F.min("end").alias("until")
    ).where(F.col("n") == F.col("n_required")).drop("n")


def _first_overlap(waiting: DataFrame, spans: DataFrame) -> DataFrame:
    """The first position from which all inputs are done, from every span of every input."""
    later = waiting.select("silver_job", "n_required", *JOB_DATE, F.col("at").alias("since")).join(spans, JOB_DATE)
    edges = F.array(F.struct(F.col("start").alias("pos"), F.lit(1).alias("d")), F.struct(F.col("end").alias("pos"), F.lit(-1).alias("d")))
    steps = later.where(F.col("end") > F.col("since")).select("silver_job", "n_required", "batch_date", F.inline(edges))
    steps = steps.groupBy("silver_job", "n_required", "batch_date", "pos").agg(F.sum("d").alias("d"))
    counted = with_running(steps, ["silver_job", "batch_date"], ["pos"], "d", "n", None)
    return counted.where(F.col("n") == F.col("n_required")).groupBy("silver_job", "batch_date").agg(F.min("pos").alias("pos"))


def first_ready(spans: DataFrame, manifest: DataFrame, width: int | None) -> DataFrame:
    """(silver_job, batch_date, pos): the first position at which all required
    jobs of a gated silver job were done on a date.

    That is at the earliest when the last of them was first done. Where another
    had been undone by then, each input is asked for its next span from there on,
    and so forth. Batches that are open after ROUNDS such steps, whose inputs
    keep changing, are worked out from all spans."""
    spans, inputs = stored_rows(spans), _inputs(manifest)
    firsts = spans.groupBy(*JOB_DATE).agg(F.min(F.struct("start", "end")).alias("_first")).select(*JOB_DATE, "_first.*")
    met = stored_rows(_all_done(firsts.join(inputs, "job_name")))
    overlap = F.col("until") > F.col("at")
    ready = met.where(overlap).select("silver_job", "batch_date", F.col("at").alias("pos"))
    for step in range(ROUNDS + 1):
        waiting = met.where(~overlap)
        if waiting.isEmpty():
            break
        waiting = waiting.drop("until").join(inputs.drop("n_required"), "silver_job")
        if step == ROUNDS:
            return ready.unionByName(_first_overlap(waiting, spans))
        met = stored_rows(_all_done(next_done(waiting, spans, width)))
        ready = ready.unionByName(met.where(overlap).select("silver_job", "batch_date", F.col("at").alias("pos")))
    return ready


def sla_attainment(stored: DataFrame, log: DataFrame, manifest: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per gated silver job and business date of the valid calls: the first
    seq after which every required job had a success that date (0 when the
    stored table alone sufficed, null if never), that call's completed_at,
    the deadline and whether readiness came in time. `dates` are the
    distinct business dates of the valid calls."""
    states, width = states_by_arrival(stored, log)
    first = first_ready(done_spans(states, width), manifest, width).select(
        "silver_job", "batch_date", F.when(F.col("pos") == START, F.lit(0)).otherwise(F.col("pos")).alias("ready_seq")
    )
    timed = first.join(
        distinct_calls(log).select(F.col("seq").alias("ready_seq"), F.col("completed_at").alias("ready_at")), "ready_seq", "left"
    )
    pairs = for_each_date(gated_jobs(manifest).select("silver_job", "sla_hour_jst", "sla_minute_jst"), dates)
    out = pairs.join(timed, ["silver_job", "batch_date"], "left")
    deadline = deadline_at("batch_date", "sla_hour_jst", "sla_minute_jst")
    on_time = (
        F.when(F.col("ready_seq").isNull(), F.lit(False))
        .when(F.col("ready_seq") == 0, F.lit(True))
        .otherwise(F.col("ready_at") <= deadline)
    )
    return out.select("silver_job", "batch_date", "ready_seq", "ready_at", deadline.alias("deadline"), on_time.alias("on_time"))


def missed_deadlines(
    stored: DataFrame, log: DataFrame, manifest: DataFrame, ledger: DataFrame, dates: list[dt.date]
) -> DataFrame:
    """(silver_job, batch_date, deadline) for every gated silver job and given
    date whose inputs weren't all successful at the deadline, judged by the
    calls made until then, and that wasn't released by then either."""
    pairs = for_each_date(gated_jobs(manifest).select("silver_job", "sla_hour_jst", "sla_minute_jst"), dates)
    pairs = pairs.select("silver_job", "batch_date", deadline_at("batch_date", "sla_hour_jst", "sla_minute_jst").alias("deadline"))
    states, width = states_in_time(stored, log)
    asked = pairs.select("silver_job", "batch_date", F.unix_micros("deadline").alias("at")).join(_inputs(manifest), "silver_job")
    found = next_done(asked, done_spans(states, width), width)
    met = found.groupBy("silver_job", "batch_date", "n_required").agg(
        F.count_if(F.col("start") <= F.col("at")).alias("n")
    ).where(F.col("n") == F.col("n_required"))
    released = pairs.join(ledger.select("silver_job", "batch_date", "triggered_at"), ["silver_job", "batch_date"]).where(
        F.col("triggered_at") <= F.col("deadline")
    )
    key = ["silver_job", "batch_date"]
    return pairs.join(met.select(*key).unionByName(released.select(*key)).distinct(), key, "left_anti")


def _ceil_hour(us):
    return F.ceil(us / F.lit(HOUR_US)).cast("long") * F.lit(HOUR_US)


def gate_history_replay(
    stored: DataFrame,
    log: DataFrame,
    manifest: DataFrame,
    first_cut: dt.datetime,
    last_cut: dt.datetime,
    lookback_days: int = 3,
) -> DataFrame:
    """Replay the gate at every whole UTC hour from `first_cut` to `last_cut`
    over history, from an empty ledger: the release time of each pair is the
    first cut at which it is a candidate (its date has a row by then and lies
    inside the lookback of the cut) and ready on the calls visible by then."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    lo_us = (first_cut - epoch) // dt.timedelta(microseconds=1)
    hi_us = (last_cut - epoch) // dt.timedelta(microseconds=1)
    states, width = states_in_time(stored, log)
    visible = (
        valid_calls(log).groupBy("batch_date").agg(F.min(F.unix_micros("completed_at")).alias("seen"))
        .unionByName(stored.select("batch_date").distinct().select("batch_date", F.lit(START).cast("long").alias("seen")))
        .groupBy("batch_date").agg(F.min("seen").alias("seen"))
    )
    last_candidate = F.unix_micros(midnight_utc(F.date_add("batch_date", lookback_days + 1)))
    # A span between two cuts is never seen; the others begin and end at cuts.
    start = _ceil_hour(F.greatest("start", F.lit(lo_us)))
    end = F.when(F.col("end") == FOREVER, F.col("end")).otherwise(_ceil_hour(F.col("end")))
    limit = F.least(last_candidate, F.lit(hi_us + 1))
    spans = done_spans(states, width).select(*JOB_DATE, start.alias("start"), end.alias("end"))
    spans = spans.where((F.col("start") < F.col("end")) & (F.col("start") < limit))
    released = first_ready(spans, manifest, width).withColumnRenamed("pos", "cut").join(visible, "batch_date").where(
        (F.col("cut") >= F.col("seen")) & (F.col("cut") < limit)
    )
    jobs = gated_jobs(manifest).select("silver_job", "sla_hour_jst", "sla_minute_jst")
    deadline = deadline_at("batch_date", "sla_hour_jst", "sla_minute_jst")
    return released.join(jobs, "silver_job").select(
        "silver_job", "batch_date", F.timestamp_micros("cut").alias("released_at"), deadline.alias("deadline"),
        (F.timestamp_micros("cut") <= deadline).alias("on_time"),
    )
