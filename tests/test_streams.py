import contextlib
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from gatehouse.operators import gate
from gatehouse.operators.bursts import update_bursts_by_job
from gatehouse.operators.completion import apply_calls
from gatehouse.operators.trips import fare_by_zip
from gatehouse.sources.control_store import ControlStore
from gatehouse.streaming import control_streams, sources, table_streams
from tests.compare import norm
from tests.conftest import sf_dir


def bag(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


def write_chunks(df, folder, order_col, n_chunks):
    """Append `df` to `folder` as n files, in `order_col` order."""
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // n_chunks + 1
    for i in range(n_chunks):
        part = df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def inputs(spark):
    d = sf_dir("sf0.001")
    read = lambda n: spark.read.parquet(f"{d}/{n}.parquet")
    return {n: read(n) for n in ["load_outcomes", "control_state", "release_ledger", "dependency_manifest",
                                 "taxi_trips", "landing_files"]}


def seeded(spark, root, inputs):
    store = ControlStore(spark, root)
    store.seed(inputs["control_state"], inputs["release_ledger"])
    return store


def test_completion_stream_with_restart_equals_batch(spark, tmp_path, inputs):
    log = inputs["load_outcomes"]
    src, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    store = seeded(spark, str(tmp_path / "store"), inputs)
    write_chunks(log.where("seq <= 3000"), src, "seq", 3)
    stream = sources.completion_log_stream(spark, src, files_per_batch=1)
    control_streams.completion_stream_upsert(store, stream, ckpt, available_now=True).awaitTermination()
    write_chunks(log.where("seq > 3000"), src, "seq", 3)
    control_streams.completion_stream_upsert(store, stream, ckpt, available_now=True).awaitTermination()
    assert bag(store.completion()) == bag(apply_calls(inputs["control_state"], log))


def test_gate_on_update_laws(spark, tmp_path, inputs):
    log, manifest, ledger0 = inputs["load_outcomes"], inputs["dependency_manifest"], inputs["release_ledger"]
    src, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    store = seeded(spark, str(tmp_path / "store"), inputs)
    as_of = "2026-11-01 00:00:00"
    write_chunks(log, src, "seq", 4)
    stream = sources.completion_log_stream(spark, src, files_per_batch=1)
    control_streams.gate_on_update(store, stream, manifest, ckpt, as_of, available_now=True).awaitTermination()
    released = bag(control_streams.stream_releases(store))
    assert len(released) == len(set(released))
    initial = set(bag(ledger0.select("silver_job", "batch_date")))
    assert not set(released) & initial
    final = gate.gate_decisions(apply_calls(inputs["control_state"], log), ledger0, manifest, as_of)
    must = set(bag(gate.ready_batches(final))) - initial
    assert must <= set(released)
    # Each release was ready after some seq-ordered prefix of the log.
    cuts = [r[1] for r in spark.read.parquet(src).groupBy(F.input_file_name()).agg(F.max("seq")).collect()]
    ready_somewhere = set()
    for cut in cuts:
        table = apply_calls(inputs["control_state"], log.where(F.col("seq") <= cut))
        ready_somewhere |= set(bag(gate.ready_batches(gate.gate_decisions(table, ledger0, manifest, as_of))))
    assert set(released) <= ready_somewhere
    control_streams.gate_on_update(store, stream, manifest, ckpt, as_of, available_now=True).awaitTermination()
    assert bag(control_streams.stream_releases(store)) == released


def test_trip_fare_stream_equals_batch(spark, tmp_path, inputs):
    trips = inputs["taxi_trips"].withColumn("_o", F.unix_micros("tpep_pickup_datetime"))
    src, ckpt, target = str(tmp_path / "trips"), str(tmp_path / "ckpt"), str(tmp_path / "zones")
    write_chunks(trips.drop("_o").withColumn("_o", F.unix_micros("tpep_pickup_datetime")), src, "_o", 3)
    stream = sources.parquet_stream(spark, src, sources.TRIPS_SCHEMA, 1)
    table_streams.trip_fare_stream(stream, target, ckpt, available_now=True).awaitTermination()
    table_streams.trip_fare_stream(stream, target, ckpt, available_now=True).awaitTermination()
    assert bag(spark.read.parquet(target)) == bag(fare_by_zip(inputs["taxi_trips"]))


def test_burst_stream_equals_batch(spark, tmp_path, inputs):
    log = inputs["load_outcomes"]
    src, ckpt, target = str(tmp_path / "log"), str(tmp_path / "ckpt"), str(tmp_path / "bursts")
    write_chunks(log, src, "seq", 4)
    # A made-up closing call far in the future, so the watermark passes every real burst.
    sentinel = spark.createDataFrame(
        [(10**12, "2099-01-01", "zz_end", "t", "success", None, None, None, dt.datetime(2099, 1, 1))],
        sources.LOG_SCHEMA,
    )
    sentinel.coalesce(1).write.mode("append").parquet(src)
    stream = sources.completion_log_stream(spark, src, files_per_batch=1)
    table_streams.update_bursts_stream(stream, target, ckpt, available_now=True).awaitTermination()
    got = spark.read.parquet(target).select("job_name", "burst_start", "burst_end", "n_updates")
    assert bag(got) == bag(update_bursts_by_job(log))


def test_breach_watch_equals_a_replay_of_the_log(spark, tmp_path, inputs):
    log, manifest = inputs["load_outcomes"], inputs["dependency_manifest"]
    alerts = []
    for chunks in (2, 5):
        src, ckpt = str(tmp_path / f"log{chunks}"), str(tmp_path / f"ckpt{chunks}")
        store = seeded(spark, str(tmp_path / f"store{chunks}"), inputs)
        write_chunks(log, src, "seq", chunks)
        stream = sources.completion_log_stream(spark, src, files_per_batch=1)
        control_streams.breach_watch(store, stream, manifest, ckpt, available_now=True).awaitTermination()
        watch = control_streams.BreachWatch(store, manifest)
        watch.check(dt.datetime(2026, 11, 20, tzinfo=dt.timezone.utc))  # no calls arrive any more
        alerts.append(sorted((r.silver_job, r.batch_date) for r in watch.alerts().collect()))

    # The plain replay: at each deadline, what the calls made until then say.
    calls = {}
    for r in log.orderBy("seq").collect():
        if re.fullmatch(r"\d{4}-\d\d-\d\d", r.batch_date):
            with contextlib.suppress(ValueError):
                calls.setdefault(dt.date.fromisoformat(r.batch_date), []).append(r)
    base = {}
    for r in inputs["control_state"].collect():
        base.setdefault(r.batch_date, {}).setdefault((r.job_name, r.table_name), set()).add(r.status)
    released = {}
    for r in inputs["release_ledger"].collect():
        key = (r.silver_job, r.batch_date)
        released[key] = min(r.triggered_at, released.get(key, r.triggered_at))
    expected = []
    for job in manifest.collect():
        for date in sorted(calls.keys() | base.keys()) if job.requires else []:
            hour, minute = (9 if job.sla_hour_jst is None else job.sla_hour_jst), job.sla_minute_jst or 0
            deadline = dt.datetime(date.year, date.month, date.day) + dt.timedelta(days=1, hours=hour - 9, minutes=minute)
            state = dict(base.get(date, {}))
            for r in calls.get(date, []):
                if r.completed_at <= deadline:
                    state[r.job_name, r.table_name] = {r.status}
            done = {name for (name, _), statuses in state.items() if "success" in statuses}
            if set(job.requires) - done and released.get((job.silver_job, date), dt.datetime.max) > deadline:
                expected.append((job.silver_job, date))
    assert alerts[0] == alerts[1] == sorted(expected) and len(expected) > 40


def test_breach_watch_alerts_while_no_calls_arrive(spark, tmp_path):
    """A deadline passes some seconds after the only call, one with a clock far ahead."""
    now = dt.datetime.now(dt.timezone.utc)
    deadline = now.replace(second=0, microsecond=0)
    in_japan = deadline + dt.timedelta(hours=9)
    date = in_japan.date() - dt.timedelta(days=1)
    store = ControlStore(spark, str(tmp_path / "store"))
    store.init()
    manifest = spark.createDataFrame(
        [("late", ["a", "b"], in_japan.hour, in_japan.minute), ("done", ["a"], in_japan.hour, in_japan.minute)],
        "silver_job string, requires array<string>, sla_hour_jst int, sla_minute_jst int",
    )
    calls = [
        (1, date.isoformat(), "a", "t", "success", None, None, None, deadline - dt.timedelta(hours=1)),
        (2, date.isoformat(), "c", "t", "success", None, None, None, dt.datetime(2099, 1, 1)),
    ]
    spark.createDataFrame(calls, sources.LOG_SCHEMA).write.parquet(str(tmp_path / "log"))
    stream = sources.completion_log_stream(spark, str(tmp_path / "log"))
    lateness = now - deadline + dt.timedelta(seconds=15)
    query = control_streams.breach_watch(store, stream, manifest, str(tmp_path / "ckpt"), lateness, interval="1 second")
    watch, alerts = control_streams.BreachWatch(store, manifest), []
    try:
        for _ in range(60):
            assert query.isActive
            alerts = [(r.silver_job, r.batch_date, r.deadline) for r in watch.alerts().collect()]
            if alerts:
                break
            query.awaitTermination(1)
    finally:
        query.stop()
    assert alerts == [("late", date, deadline.replace(tzinfo=None))]


def test_gate_on_update_restart_releases_nothing_twice(spark, tmp_path, inputs):
    log, manifest, ledger0 = inputs["load_outcomes"], inputs["dependency_manifest"], inputs["release_ledger"]
    src, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    store = seeded(spark, str(tmp_path / "store"), inputs)
    as_of = "2026-11-01 00:00:00"
    write_chunks(log.where("seq <= 2500"), src, "seq", 2)
    stream = sources.completion_log_stream(spark, src, files_per_batch=1)
    control_streams.gate_on_update(store, stream, manifest, ckpt, as_of, available_now=True).awaitTermination()
    early = set(bag(control_streams.stream_releases(store)))
    write_chunks(log.where("seq > 2500"), src, "seq", 2)
    control_streams.gate_on_update(store, stream, manifest, ckpt, as_of, available_now=True).awaitTermination()
    released = bag(control_streams.stream_releases(store))
    assert len(released) == len(set(released)) and early <= set(released)
    final = gate.gate_decisions(apply_calls(inputs["control_state"], log), ledger0, manifest, as_of)
    initial = set(bag(ledger0.select("silver_job", "batch_date")))
    assert set(bag(gate.ready_batches(final))) - initial <= set(released)
    assert bag(store.completion()) == bag(apply_calls(inputs["control_state"], log))
