"""Streams that keep the control tables current as completion calls arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatehouse.functions.dates import iso_date, utc_date
from gatehouse.operators import gate, history
from gatehouse.operators.completion import COMPLETION_SCHEMA
from gatehouse.sources.control_store import ControlStore
from gatehouse.sources.files import path_exists
from gatehouse.sources.warehouse import frozen
from gatehouse.streaming.sources import LOG_SCHEMA

STREAM_RUN_PREFIX = "gate-stream-"
# Calls come at most so many days after the start of their business date.
PLAUSIBLE_DAYS = 60
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _apply_batch(store: ControlStore, calls: DataFrame) -> None:
    invalid = calls.where(iso_date(F.col("batch_date")).isNull())
    store.quarantine("calls", invalid, "seq")
    store.apply_calls(calls)


def _start(calls: DataFrame, handler, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = calls.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def completion_stream_upsert(
    store: ControlStore, calls: DataFrame, checkpoint: str, available_now: bool = False,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Apply each micro-batch of completion calls to the completion table, as
    `record_completions` applies calls. The highest seq wins per key, so a
    replayed batch or a call delivered twice changes nothing."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with store.writer():
            _apply_batch(store, batch)

    return _start(calls, handle, checkpoint, available_now, interval)


def gate_on_update(
    store: ControlStore,
    calls: DataFrame,
    manifest: DataFrame,
    checkpoint: str,
    as_of: dt.datetime | str | None = None,
    lookback_days: int = gate.DEFAULT_LOOKBACK_DAYS,
    available_now: bool = False,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """The streaming gate: each micro-batch of calls is applied to the
    completion table, the gate is evaluated against the ledger as it then
    stands, and newly ready pairs are appended with run id
    `gate-stream-<batch id>`. The append skips pairs the ledger holds, so
    no pair is released twice, across replays and restarts too. `as_of`
    None evaluates each batch at the wall clock."""
    manifest = frozen(manifest)

    def handle(batch: DataFrame, batch_id: int) -> None:
        now = as_of if as_of is not None else dt.datetime.now(dt.timezone.utc)
        with store.writer():
            _apply_batch(store, batch)
            decisions = gate.gate_decisions(store.completion(), store.ledger(), manifest, now, lookback_days)
            store.append_releases(gate.ready_batches(decisions), now, f"{STREAM_RUN_PREFIX}{batch_id}")

    return _start(calls, handle, checkpoint, available_now, interval)


def stream_releases(store: ControlStore) -> DataFrame:
    """The ledger rows the streaming gate appended."""
    return store.ledger().where(F.col("trigger_run_id").startswith(STREAM_RUN_PREFIX)).select("silver_job", "batch_date")


class BreachWatch:
    """Alerts for missed deadlines, each silver job and date once.

    Under `<store>/breach_watch` it keeps the completion table as it was at the
    start, the calls seen since, the instant up to which deadlines were judged,
    and the alerts. A deadline is judged by the calls made until then, so the
    alerts don't depend on how calls are batched or when they are checked."""

    def __init__(self, store: ControlStore, manifest: DataFrame):
        self.store, self.manifest, self.spark = store, manifest, store.spark
        self.root = f"{store.root}/breach_watch"
        if not path_exists(self.spark, f"{self.root}/base/_SUCCESS"):
            store.completion().write.mode("overwrite").parquet(f"{self.root}/base")

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def add_calls(self, calls: DataFrame, batch_id: int) -> None:
        """Remember a micro-batch by business date, so that a check reads only
        open dates; a replayed one replaces itself."""
        dated = calls.withColumn("day", iso_date("batch_date"))
        dated.write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/calls/batch={batch_id}")

    def check(self, now: dt.datetime) -> None:
        """Judge every deadline since the last check up to `now`."""
        until = (now - EPOCH) // dt.timedelta(microseconds=1)
        since = self._read("judged", "until_us long").agg(F.max("until_us")).first()[0]
        if since is not None and since >= until:
            return
        base, calls = self._read("base", COMPLETION_SCHEMA), self._read("calls", f"{LOG_SCHEMA}, day date")
        calls = calls.where(F.col("day") <= F.lit(now.date()))
        if since is not None:
            # A deadline is at most two days after the start of its business date.
            recent = F.lit((EPOCH + dt.timedelta(microseconds=since)).date() - dt.timedelta(days=2))
            base, calls = base.where(F.col("batch_date") >= recent), calls.where(F.col("day") >= recent)
        known = base.select("batch_date").unionByName(calls.select(F.col("day").alias("batch_date")))
        dates = [d for d in gate.date_list(known) if d <= now.date()]
        if dates:
            missed = history.missed_deadlines(
                base.where(F.col("batch_date").isin(dates)), calls.drop("day"), self.manifest, self.store.ledger(), dates
            )
            at = F.unix_micros("deadline")
            new = missed.where((at <= until) & (at > (since if since is not None else -(2**62))))
            new.write.mode("overwrite").parquet(f"{self.root}/alerts/until={until}")
        self.spark.createDataFrame([(until,)], "until_us long").write.mode("append").parquet(f"{self.root}/judged")

    def alerts(self) -> DataFrame:
        """(silver_job, batch_date, deadline) of every alert so far."""
        return self._read("alerts", "silver_job string, batch_date date, deadline timestamp")


def breach_watch(
    store: ControlStore,
    calls: DataFrame,
    manifest: DataFrame,
    checkpoint: str,
    lateness: dt.timedelta = dt.timedelta(minutes=15),
    available_now: bool = False,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Alert each silver job and date once, when its deadline passes with
    inputs still missing, `lateness` after it, since calls may arrive so late. A
    running stream has a clock that ticks every second, so it alerts while no
    calls arrive at all. With `available_now` it replays the calls there are, and
    the latest `completed_at` is the clock. See `BreachWatch`."""
    watch = BreachWatch(store, frozen(manifest))
    if not available_now:
        calls = calls.unionByName(_ticks(calls))
    is_call = F.col("seq").isNotNull()
    # A caller's clock that is far ahead must not move the stream's.
    plausible = F.datediff(utc_date("completed_at"), iso_date("batch_date")) <= PLAUSIBLE_DAYS
    clock = F.when(plausible if available_now else ~is_call, F.unix_micros("completed_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        n_calls, now = batch.agg(F.count_if(is_call), F.max(clock)).first()
        if n_calls:
            watch.add_calls(batch.where(is_call), batch_id)
        if now is not None:
            watch.check(EPOCH + dt.timedelta(microseconds=now) - lateness)

    return _start(calls, handle, checkpoint, available_now, interval)


def _ticks(calls: DataFrame) -> DataFrame:
    """A row every second with the time in place of `completed_at` and no call."""
    ticks = calls.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in calls.schema if f.name != "completed_at"]
    return ticks.select(*columns, F.col("timestamp").alias("completed_at"))
