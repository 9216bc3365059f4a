"""Audits of the completion log, the completion table and the release ledger.

They answer the questions the gate itself never asks: which dates were silent,
which loads failed and whom they hold back, which calls were late, duplicated
or regressed, and which releases no longer hold. Each is a grouped aggregate
or a window over one key, so each shuffles its input once on that key, with
map-side partial aggregation wherever the aggregate allows it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions.dates import deadline_at, iso_date, midnight_utc, utc_date
from gatehouse.operators.completion import FAILED, KEY, SUCCESS, valid_calls
from gatehouse.operators.gate import dependency_edges, gated_jobs
from gatehouse.operators.sequences import with_previous

# Arrivals ordered together in one task when a table's calls are ordered.
SEQ_RANGE = 1 << 20

# Characters that count as padding around a job or table name.
PADDING = "[ \\t\\n\\r\\f\\x0B]"


def _is(col: str, value: str) -> Column:
    return F.col(col) == F.lit(value)


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def distinct_calls(log: DataFrame) -> DataFrame:
    """Valid calls, one per distinct seq."""
    return valid_calls(log).dropDuplicates(["seq"])


def silent_dates(dates: DataFrame) -> DataFrame:
    """Calendar dates between the smallest and largest business date with no
    row at all. The calendar span is one short sequence; the anti-join against
    the distinct dates is broadcast-sized."""
    span = dates.agg(F.min("batch_date").alias("lo"), F.max("batch_date").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("batch_date")
    )
    return calendar.join(dates.select("batch_date").distinct(), "batch_date", "left_anti")


def failed_load_impact(completion: DataFrame, manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per business date and required bronze job that reported but never
    succeeded that date: each silver job it holds back, the deadline, and
    whether the pair was released anyway."""
    failed = (
        completion.groupBy("batch_date", "job_name")
        .agg(F.max(_is("status", SUCCESS).cast("int")).alias("_ok"))
        .where(F.col("_ok") == 0)
        .drop("_ok")
    )
    edges = dependency_edges(manifest)
    released = ledger.select("silver_job", "batch_date").distinct().withColumn("released", F.lit(True))
    impact = failed.join(edges, "job_name").join(released, ["silver_job", "batch_date"], "left")
    return impact.select(
        "batch_date",
        "job_name",
        "silver_job",
        deadline_at("batch_date", "sla_hour", "sla_minute").alias("deadline"),
        F.coalesce("released", F.lit(False)).alias("released"),
    )


def table_freshness(completion: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per bronze job and table: the latest successful business date, the
    latest date of any row, and days since the last success."""
    today = F.lit(as_of.astimezone(dt.timezone.utc).date())
    fresh = completion.groupBy("job_name", "table_name").agg(
        F.max(F.when(_is("status", SUCCESS), F.col("batch_date"))).alias("last_success_date"),
        F.max("batch_date").alias("last_seen_date"),
    )
    return fresh.withColumn(
        "days_since_success", F.datediff(today, F.col("last_success_date")).cast("int")
    )


def orphan_jobs(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Bronze jobs that report but nobody requires ('unreferenced'), and
    required jobs that never report ('never_reported')."""
    reporting = log.select("job_name").distinct()
    required = manifest.select(F.explode(F.array_compact("requires")).alias("job_name")).distinct()
    unreferenced = reporting.join(required, "job_name", "left_anti").withColumn("kind", F.lit("unreferenced"))
    never = required.join(reporting, "job_name", "left_anti").withColumn("kind", F.lit("never_reported"))
    return unreferenced.unionByName(never)


def duplicate_calls(log: DataFrame) -> DataFrame:
    """Seqs delivered more than once, and whether all copies are identical
    (every column equal, nulls equal). Two hash aggregates: copies of one
    whole row are counted first (grouping treats nulls as equal), then the
    variants of each seq."""
    variants = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        variants.groupBy("seq")
        .agg(F.sum("_n").cast("int").alias("n_copies"), F.count(F.lit(1)).alias("_variants"))
        .where(F.col("n_copies") > 1)
        .select("seq", "n_copies", (F.col("_variants") == 1).alias("identical"))
    )


def late_completions(log: DataFrame) -> DataFrame:
    """Valid calls reported at or after 00:00 UTC two days after their business
    date; `days_late` is the UTC date of the report minus the date minus one."""
    # Copies of a call are equal, so the few late ones are picked before copies are removed.
    late = valid_calls(log).where(F.col("completed_at") >= midnight_utc(F.date_add("batch_date", 2)))
    late = late.dropDuplicates(["seq"])
    return late.select(
        "seq", "batch_date", "job_name", "table_name", "status", "completed_at",
        (F.datediff(utc_date("completed_at"), F.col("batch_date")) - 1).cast("int").alias("days_late"),
    )


def ledger_duplicates(ledger: DataFrame) -> DataFrame:
    """(silver_job, batch_date) pairs released more than once."""
    return (
        ledger.groupBy("silver_job", "batch_date")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_releases"),
            F.min("triggered_at").alias("first_triggered_at"),
            F.max("triggered_at").alias("last_triggered_at"),
            F.array_sort(F.collect_set("trigger_run_id")).alias("run_ids"),
        )
        .where(F.col("n_releases") > 1)
    )


def released_then_failed(completion: DataFrame, manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Released pairs whose required jobs are no longer all successful on the
    current completion table. A release is final; this only reports."""
    pairs = ledger.select("silver_job", "batch_date").distinct()
    edges = gated_jobs(manifest).select("silver_job", F.explode("requires").alias("job_name"))
    done = completion.where(_is("status", SUCCESS)).select("batch_date", "job_name").distinct()
    return (
        pairs.join(edges, "silver_job")
        .join(done, ["batch_date", "job_name"], "left_anti")
        .groupBy("silver_job", "batch_date")
        .agg(F.sort_array(F.collect_list("job_name")).alias("missing"))
    )


def release_latency(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """When each pair was first released relative to its deadline."""
    first = ledger.groupBy("silver_job", "batch_date").agg(F.min("triggered_at").alias("first_triggered_at"))
    jobs = manifest.select("silver_job", "sla_hour_jst", "sla_minute_jst")
    timed = first.join(jobs, "silver_job").withColumn(
        "deadline", deadline_at("batch_date", "sla_hour_jst", "sla_minute_jst")
    )
    late_micros = F.unix_micros("first_triggered_at") - F.unix_micros("deadline")
    return timed.select(
        "silver_job", "batch_date", "first_triggered_at", "deadline",
        F.floor(late_micros / F.lit(1_000_000)).cast("long").alias("seconds_after_deadline"),
    )


def daily_ingest_summary(completion: DataFrame) -> DataFrame:
    """Per business date: jobs and tables reported, successes, failures, other
    statuses and rows loaded. Counted in stages (table, job, date) instead of
    expanding distinct counts, each summed up before its shuffle, so that a
    heavy date is never gathered in one task."""
    per_table = completion.groupBy("batch_date", "job_name", "table_name").agg(
        _count_if(_is("status", SUCCESS)).alias("s"),
        _count_if(_is("status", FAILED)).alias("f"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(_is("status", SUCCESS), F.col("row_count"))).alias("rows"),
    )
    per_job = per_table.groupBy("batch_date", "job_name").agg(
        F.count(F.lit(1)).alias("tables"), F.sum("s").alias("s"), F.sum("f").alias("f"),
        F.sum("n").alias("n"), F.sum("rows").alias("rows"),
    )
    return per_job.groupBy("batch_date").agg(
        F.count(F.lit(1)).cast("int").alias("n_jobs"),
        F.sum("tables").cast("int").alias("n_tables"),
        F.sum("s").cast("long").alias("n_success"),
        F.sum("f").cast("long").alias("n_failed"),
        (F.sum("n") - F.sum("s") - F.sum("f")).cast("long").alias("n_other"),
        F.sum("rows").cast("long").alias("rows_loaded"),
    )


def job_failure_rates(log: DataFrame) -> DataFrame:
    """Per bronze job: valid calls, successes, failures, other statuses and
    the failure share."""
    counts = distinct_calls(log).groupBy("job_name").agg(
        F.count(F.lit(1)).alias("n_calls"),
        _count_if(_is("status", SUCCESS)).alias("n_success"),
        _count_if(_is("status", FAILED)).alias("n_failed"),
    )
    return counts.select(
        "job_name", "n_calls", "n_success", "n_failed",
        (F.col("n_calls") - F.col("n_success") - F.col("n_failed")).alias("n_other"),
        (F.col("n_failed") / F.col("n_calls")).alias("failure_rate"),
    )


def overwritten_successes(log: DataFrame) -> DataFrame:
    """Keys whose last valid call is not a success although an earlier one was,
    so the gate now sees the load as missing."""
    per_key = valid_calls(log).groupBy(*KEY).agg(
        F.count_distinct("seq").cast("int").alias("n_calls"),
        F.max(F.struct("seq", "status")).alias("_last"),
        F.max(F.when(_is("status", SUCCESS), F.col("seq"))).alias("last_success_seq"),
    )
    return per_key.where(
        F.col("last_success_seq").isNotNull() & (F.col("_last.status") != F.lit(SUCCESS))
    ).select(*KEY, "n_calls", F.col("_last.status").alias("final_status"), "last_success_seq")


def row_count_drift(latest: DataFrame) -> DataFrame:
    """Each successful load's row count against the same table's previous
    successful load, by business date."""
    loads = latest.where(_is("status", SUCCESS) & F.col("row_count").isNotNull())
    order = Window.partitionBy("job_name", "table_name").orderBy("batch_date")
    drift = loads.select(
        "job_name", "table_name", "batch_date", "row_count",
        F.lag("batch_date").over(order).alias("prev_batch_date"),
        F.lag("row_count").over(order).alias("prev_row_count"),
    ).where(F.col("prev_batch_date").isNotNull())
    return drift.withColumn(
        "ratio",
        F.when(F.col("prev_row_count") != 0, F.col("row_count") / F.col("prev_row_count")),
    )


def source_version_regressions(log: DataFrame) -> DataFrame:
    """Calls that loaded an older source version than the same table's
    previous versioned call, in arrival order."""
    calls = distinct_calls(log).where(F.col("source_version").isNotNull()).select(
        "seq", "job_name", "table_name", "batch_date", "source_version"
    )
    steps = with_previous(calls, ["job_name", "table_name"], ["seq"], ["seq", "source_version"], SEQ_RANGE)
    return steps.where(F.col("source_version") < F.col("prev_source_version")).select(
        "seq", "job_name", "table_name", "batch_date", "source_version", "prev_seq", "prev_source_version"
    )


def run_id_trace(log: DataFrame) -> DataFrame:
    """Per calling run id: its calls, distinct keys and jobs, and the first
    and last arrival. Invalid calls count too; run ids are kept whole."""
    calls = log.where(F.col("run_id").isNotNull()).dropDuplicates(["seq"])
    return calls.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_calls"),
        F.count_distinct(F.struct("batch_date", "job_name", "table_name")).cast("int").alias("n_keys"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.array_sort(F.collect_set("job_name")).alias("job_names"),
    )


def constraint_violations(stored: DataFrame, ledger: DataFrame) -> DataFrame:
    """What the control tables' keys and NOT NULL columns forbid but Parquet
    storage does not enforce, as five counts (zeros included). Each table is
    read once: one grouped pass per key collects every count."""

    def any_null(cols: list[str]) -> Column:
        return F.greatest(*[F.col(c).isNull() for c in cols])

    def checks(df: DataFrame, table: str, key: list[str], required: list[str], status: bool) -> DataFrame:
        per_key = df.groupBy(*key).agg(
            F.count(F.lit(1)).alias("n"),
            _count_if(any_null(required)).alias("nulls"),
            _count_if(~F.col("status").isin(SUCCESS, FAILED) | F.col("status").isNull()).alias("odd")
            if status else F.lit(0).cast("long").alias("odd"),
        )
        totals = per_key.agg(
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("duplicate_key"),
            F.coalesce(F.sum("nulls"), F.lit(0)).cast("long").alias("null_required"),
            F.coalesce(F.sum("odd"), F.lit(0)).cast("long").alias("unknown_status"),
        )
        names = ["duplicate_key", "null_required"] + (["unknown_status"] if status else [])
        stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("n_rows")) for n in names]))
        return totals.select(F.lit(table).alias("table"), stacked.alias("c")).select("table", "c.check", "c.n_rows")

    return checks(stored, "control_state", KEY, KEY + ["status", "completed_at"], True).unionByName(
        checks(ledger, "release_ledger", ["silver_job", "batch_date"], ["silver_job", "batch_date", "triggered_at"], False)
    )


QUALITY_REASONS = (
    "bad_batch_date",
    "failure_with_row_count",
    "negative_row_count",
    "padded_name",
    "unknown_status",
)


def _padded(col: str) -> Column:
    c = F.col(col)
    return (c == F.lit("")) | c.rlike(f"^{PADDING}") | c.rlike(f"{PADDING}$")


def call_reasons(log: DataFrame) -> DataFrame:
    """Every call with the sorted list of rules it breaks (empty when none)."""
    checks = [
        ("bad_batch_date", iso_date(F.col("batch_date")).isNull()),
        ("failure_with_row_count", _is("status", FAILED) & F.col("row_count").isNotNull()),
        ("negative_row_count", F.col("row_count") < 0),
        ("padded_name", _padded("job_name") | _padded("table_name")),
        ("unknown_status", ~F.col("status").isin(SUCCESS, FAILED) | F.col("status").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return log.withColumn("reasons", reasons)


def control_quality_audit(log: DataFrame) -> DataFrame:
    """Calls that break the completion table's rules, one row per seq, with
    all reasons and the number of copies delivered."""
    # Copies of a call are equal and break the same rules.
    flagged = call_reasons(log).where(F.size("reasons") > 0)
    return flagged.groupBy("seq").agg(
        F.first("reasons").alias("reasons"), F.count(F.lit(1)).cast("int").alias("n_copies")
    )


def control_state_drift(stored: DataFrame, log: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored rows and logged calls that disagree, on the business dates both
    cover: stored keys the log never called, called keys the store lacks, and
    stored rows whose status differs from the key's last call."""
    calls_dates = latest.select("batch_date").distinct()
    shared = stored.select("batch_date").distinct().join(calls_dates, "batch_date", "left_semi")
    s = stored.join(shared, "batch_date", "left_semi").select(*KEY, F.col("status").alias("stored_status"))
    lg = latest.join(shared, "batch_date", "left_semi").select(*KEY, F.col("status").alias("log_status"))
    both = s.join(lg, KEY, "full_outer")
    kind = (
        F.when(F.col("log_status").isNull(), F.lit("only_stored"))
        .when(F.col("stored_status").isNull(), F.lit("only_log"))
        .when(F.col("stored_status") != F.col("log_status"), F.lit("status_differs"))
    )
    return both.select(*KEY, kind.alias("kind"), "stored_status", "log_status").where(F.col("kind").isNotNull())
