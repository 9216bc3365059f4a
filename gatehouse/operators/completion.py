"""The completion table and the log of completion calls it is built from.

Bronze ("raw ingest") jobs report each load outcome as a call. The completion
table keeps, per (batch_date, job_name, table_name), the whole row of the last
valid call, by arrival order `seq`, whatever the caller's clock says. Calls
whose business date is not exactly YYYY-MM-DD naming a real date are invalid
and change nothing. A call delivered twice carries the same `seq` and counts
once.

Everything here is one aggregation or one window keyed on the completion key,
so the log is shuffled once on that key, with a map-side partial aggregate
that folds repeated deliveries before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions.dates import iso_date

KEY = ["batch_date", "job_name", "table_name"]
VALUES = ["status", "row_count", "source_version", "run_id", "completed_at"]
COMPLETION_COLUMNS = KEY + VALUES
LEDGER_COLUMNS = ["silver_job", "batch_date", "triggered_at", "trigger_run_id"]

COMPLETION_SCHEMA = (
    "batch_date date, job_name string, table_name string, status string, "
    "row_count bigint, source_version bigint, run_id string, completed_at timestamp"
)
LEDGER_SCHEMA = "silver_job string, batch_date date, triggered_at timestamp, trigger_run_id string"

# Tasks that may share the rows of one business date.
DATE_PARTS = 8

SUCCESS = "success"
FAILED = "failed"


def parsed_calls(log: DataFrame) -> DataFrame:
    """Every logged call with `batch_date` parsed; null where the text is not
    a valid ISO date. Repeated deliveries are still present."""
    return log.select(
        "seq",
        iso_date(F.col("batch_date")).alias("batch_date"),
        "job_name",
        "table_name",
        "status",
        "row_count",
        "source_version",
        "run_id",
        "completed_at",
    )


def valid_calls(log: DataFrame, since: str | None = None) -> DataFrame:
    """Calls with a valid business date, repeated deliveries still present.

    `since` ('YYYY-MM-DD') keeps dates on or after it. It is also applied to
    the raw text, where it reaches the Parquet scan: for well-formed dates,
    text order is date order."""
    if since is not None:
        log = log.where(F.col("batch_date") >= F.lit(since))
    calls = parsed_calls(log).where(F.col("batch_date").isNotNull())
    if since is not None:
        calls = calls.where(F.col("batch_date") >= F.to_date(F.lit(since)))
    return calls


def completion_records(log: DataFrame) -> DataFrame:
    """One row per distinct seq with a valid business date, shaped into the
    completion-table columns plus `seq`; nothing else is changed."""
    return valid_calls(log).dropDuplicates(["seq"])


def _last_call(seq_and_values: list[str]) -> Column:
    return F.max(F.struct(*[F.col(c) for c in seq_and_values]))


def latest_completions(log: DataFrame, since: str | None = None) -> DataFrame:
    """The highest-seq valid call per completion key, with `n_calls`, the
    number of distinct valid calls the key received.

    `max(struct(seq, ...))` picks the last call in one hash aggregate with a
    partial (map-side) phase; repeated deliveries are identical rows and fold
    into the same maximum."""
    calls = valid_calls(log, since)
    last = (
        calls.groupBy(*KEY)
        .agg(
            _last_call(["seq"] + VALUES).alias("_last"),
            F.count_distinct("seq").cast("int").alias("n_calls"),
        )
    )
    return last.select(*KEY, "_last.seq", *[f"_last.{c}" for c in VALUES], "n_calls")


def last_calls(log: DataFrame, since: str | None = None, values: list[str] = VALUES) -> DataFrame:
    """The highest-seq valid call per completion key. Without the number of calls,
    which `latest_completions` adds, each call is shuffled once at most."""
    last = valid_calls(log, since).groupBy(*KEY).agg(_last_call(["seq"] + values).alias("_last"))
    return last.select(*KEY, "_last.seq", *[f"_last.{c}" for c in values])


def upsert_actions(
    stored: DataFrame, log: DataFrame, since: str | None = None, values: list[str] = VALUES
) -> DataFrame:
    """Apply the latest valid call per key to a stored completion table.

    Returns the resulting rows with `action`: 'inserted' where the stored table
    had no row with the key, 'updated' where it had one or more (they collapse
    into the incoming row), 'kept' for stored rows whose key got no call.
    Stored rows are kept as they are, repeated keys included. `values` are the
    columns wanted beside the key; others are not sorted and shuffled along.

    One shuffle on the key: the stored rows and the last calls are unioned and
    a window over the key tells which side each key has."""
    incoming = last_calls(log, since, values).drop("seq").withColumn("_incoming", F.lit(True))
    if since is not None:
        stored = stored.where(F.col("batch_date") >= F.to_date(F.lit(since)))
    existing = stored.select(*KEY, *values).withColumn("_incoming", F.lit(False))
    by_key = Window.partitionBy(*KEY)
    both = incoming.unionByName(existing).select(
        "*",
        F.max(F.col("_incoming").cast("int")).over(by_key).alias("_has_call"),
        F.max((~F.col("_incoming")).cast("int")).over(by_key).alias("_has_stored"),
    )
    kept = both.where(F.col("_incoming") | (F.col("_has_call") == 0))
    action = (
        F.when(~F.col("_incoming"), F.lit("kept"))
        .when(F.col("_has_stored") == 1, F.lit("updated"))
        .otherwise(F.lit("inserted"))
    )
    return kept.select(*KEY, *values, action.alias("action"))


def apply_calls(stored: DataFrame, log: DataFrame, since: str | None = None, values: list[str] = VALUES) -> DataFrame:
    """The completion table after applying the log to `stored`: the last valid
    call per key replaces every stored row with that key, as a whole row; other
    stored rows are unchanged."""
    return upsert_actions(stored, log, since, values).drop("action")


def dealt_by_date(df: DataFrame) -> DataFrame:
    """Rows dealt over tasks by business date and one of DATE_PARTS parts of its
    keys, with that `part`. Equal keys are in one task, and a date is written as
    few files without another shuffle, however many rows it has."""
    part = F.pmod(F.hash("job_name", "table_name"), F.lit(DATE_PARTS))
    return df.withColumn("part", part).repartition("batch_date", "part")


def replace_rows(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The completion table with `rows` in place of all stored rows of their keys,
    dealt by date. A key with a null equals no other."""
    both = stored.select(*COMPLETION_COLUMNS, F.lit(False).alias("is_new")).unionByName(
        rows.select(*COMPLETION_COLUMNS, F.lit(True).alias("is_new"))
    )
    replaced = F.max("is_new").over(Window.partitionBy("batch_date", "part", "job_name", "table_name"))
    whole_key = F.col("batch_date").isNotNull() & F.col("job_name").isNotNull() & F.col("table_name").isNotNull()
    marked = dealt_by_date(both).withColumn("replaced", replaced & whole_key)
    return marked.where(F.col("is_new") | ~F.col("replaced")).select(*COMPLETION_COLUMNS)


def rebuild_completions(log: DataFrame) -> DataFrame:
    """The completion table from the whole log alone, one row per called key."""
    return last_calls(log).drop("seq")


def completion_dates(stored: DataFrame, log: DataFrame, since: str | None = None) -> DataFrame:
    """Distinct business dates of the completion table `apply_calls` would
    build, read from the two sources' date columns only: applying calls never
    removes a key, so the table's dates are the union of both."""
    if since is not None:
        stored = stored.where(F.col("batch_date") >= F.to_date(F.lit(since)))
    return (
        valid_calls(log, since)
        .select("batch_date")
        .unionByName(stored.select("batch_date"))
        .distinct()
    )
