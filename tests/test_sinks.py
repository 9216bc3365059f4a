import datetime as dt

import pytest
from pyspark.sql import functions as F

from gatehouse.operators.completion import COMPLETION_COLUMNS, apply_calls
from gatehouse.plans import control_jobs, refresh_jobs
from gatehouse.plans.gate_run import SlaBreach, UnusableJobIds
from gatehouse.sources.control_store import ControlStore
from tests.compare import norm
from tests.conftest import sf_dir

LOG_SCHEMA = (
    "seq bigint, batch_date string, job_name string, table_name string, status string, "
    "row_count bigint, source_version bigint, run_id string, completed_at timestamp"
)
MANIFEST_SCHEMA = "silver_job string, requires array<string>, sla_hour_jst int, sla_minute_jst int"


def ts(text):
    return dt.datetime.fromisoformat(text)


def rows(df):
    return sorted(tuple(norm(v) for v in r) for r in df.select(*COMPLETION_COLUMNS).collect())


def new_store(spark, scratch):
    store = ControlStore(spark, scratch)
    store.init()
    return store


def test_upsert_rules(spark, scratch):
    store = new_store(spark, scratch)
    log = spark.createDataFrame([
        (1, "2024-01-10", "a", "t1", "success", 5, 1, "r1", ts("2024-01-10 10:00:00")),
        (2, "2024-01-10", "a", "t2", "success", 6, 1, "r1", ts("2024-01-10 10:00:00")),
        (3, "2024-01-10", "a", "t1", "failed", None, None, None, ts("2024-01-09 09:00:00")),
        (3, "2024-01-10", "a", "t1", "failed", None, None, None, ts("2024-01-09 09:00:00")),
        (4, "2024-02-30", "a", "t1", "success", 1, 1, "r2", ts("2024-01-10 10:00:00")),
    ], LOG_SCHEMA)
    out = rows(control_jobs.record_completions(store, log))
    # Two tables of one job stay two rows; the later failure wins with NULLs despite its older clock.
    assert out == [
        ("2024-01-10", "a", "t1", "failed", None, None, None, "2024-01-09 09:00:00"),
        ("2024-01-10", "a", "t2", "success", 6, 1, "r1", "2024-01-10 10:00:00"),
    ]
    quarantined = spark.read.parquet(store.quarantine_path("calls")).select("seq").collect()
    assert [r.seq for r in quarantined] == [4]
    assert rows(control_jobs.record_completions(store, log)) == out
    assert spark.read.parquet(store.quarantine_path("calls")).count() == 1


def test_chunks_equal_whole_and_untouched_dates_stay(spark, tmp_path):
    data = sf_dir("sf0.001")
    log = spark.read.parquet(data + "/load_outcomes.parquet")
    stored = spark.read.parquet(data + "/control_state.parquet")
    ledger = spark.read.parquet(data + "/release_ledger.parquet")
    whole = ControlStore(spark, str(tmp_path / "whole"))
    whole.seed(stored, ledger)
    chunked = ControlStore(spark, str(tmp_path / "chunked"))
    chunked.seed(stored, ledger)
    control_jobs.record_completions(whole, log)
    cut = 3000
    control_jobs.record_completions(chunked, log.where(F.col("seq") <= cut))
    first_dates = {r[0] for r in chunked.completion().select("batch_date").distinct().collect()}
    later_dates = {
        r[0] for r in log.where(F.col("seq") > cut).select(F.try_to_date("batch_date", "yyyy-MM-dd")).collect()
    }
    untouched = sorted(d for d in first_dates - later_dates if d is not None)
    part = lambda d: sorted(f for f in chunked.completion().inputFiles() if f"batch_date={d.isoformat()}" in f)
    before = {d: part(d) for d in untouched}
    control_jobs.record_completions(chunked, log.where(F.col("seq") > cut))
    assert rows(whole.completion()) == rows(chunked.completion())
    assert rows(whole.completion()) == rows(apply_calls(stored, log))
    assert untouched and all(before.values()) and {d: part(d) for d in untouched} == before


def test_init_keeps_rows_and_is_repeatable(spark, tmp_path):
    data = sf_dir("sf0.001")
    store = ControlStore(spark, str(tmp_path / "s"))
    assert sorted(tuple(r) for r in store.init().collect()) == [("completion", 0), ("ledger", 0)]
    seeded = ControlStore(spark, str(tmp_path / "t"))
    seeded.seed(spark.read.parquet(data + "/control_state.parquet"), spark.read.parquet(data + "/release_ledger.parquet"))
    first = sorted(tuple(r) for r in control_jobs.control_tables_init(seeded).collect())
    assert first == [("completion", 2929), ("ledger", 498)]
    assert sorted(tuple(r) for r in control_jobs.control_tables_init(seeded).collect()) == first


def _gate_inputs(spark, store):
    log = spark.createDataFrame([
        (1, "2024-01-10", "a", "t", "success", 1, 1, "r", ts("2024-01-10 10:00:00")),
        (2, "2024-01-10", "b", "t", "success", 1, 1, "r", ts("2024-01-10 11:00:00")),
        (3, "2024-01-11", "a", "t", "success", 1, 1, "r", ts("2024-01-11 10:00:00")),
    ], LOG_SCHEMA)
    control_jobs.record_completions(store, log)
    return spark.createDataFrame([("s", ["a", "b"], 9, 0)], MANIFEST_SCHEMA)


def test_gate_run_releases_once_and_reports_after_append(spark, scratch):
    store = new_store(spark, scratch)
    manifest = _gate_inputs(spark, store)
    as_of = "2024-01-12 00:00:01+00:00"
    with pytest.raises(SlaBreach, match=r"s batch=2024-01-11 missing=\['b'\]"):
        control_jobs.gate_run(store, manifest, as_of, "run-1")
    ledger = [(r.silver_job, r.batch_date.isoformat(), r.trigger_run_id) for r in store.ledger().collect()]
    assert ledger == [("s", "2024-01-10", "run-1")]
    result = control_jobs.gate_run(store, manifest, as_of, "run-2", fail_on_breach=False)
    assert result.released.count() == 0 and result.n_breaches == 1
    assert store.ledger().count() == 1


def test_exactly_at_deadline_is_waiting(spark, scratch):
    store = new_store(spark, scratch)
    manifest = _gate_inputs(spark, store)
    result = control_jobs.gate_run(store, manifest, "2024-01-12 00:00:00+00:00", "run-1")
    assert result.n_breaches == 0


def test_trigger_append_twice_adds_nothing(spark, scratch):
    store = new_store(spark, scratch)
    manifest = _gate_inputs(spark, store)
    first = control_jobs.trigger_append(store, manifest, "2024-01-11 12:00:00", "run-1").count()
    second = control_jobs.trigger_append(store, manifest, "2024-01-11 12:00:00", "run-2").count()
    assert first == second == 1


def test_registry_stops_or_only_reports(spark, scratch):
    store = new_store(spark, scratch)
    manifest = _gate_inputs(spark, store).unionByName(
        spark.createDataFrame([("x", ["a"], 9, 0)], MANIFEST_SCHEMA)
    )
    registry = spark.createDataFrame(
        [(1, "prod", ts("2024-01-01 00:00:00"), '{"s": "2", "unused": 3}')],
        "registry_id bigint, env string, deployed_at timestamp, silver_job_ids string",
    )
    with pytest.raises(UnusableJobIds):
        control_jobs.gate_run(store, manifest, "2024-01-11 12:00:00", "r", job_registry=registry)
    assert store.ledger().count() == 0
    result = control_jobs.gate_run(store, manifest, "2024-01-11 12:00:00", "r", job_registry=registry,
                                   strict_ids=False)
    assert result.unusable_ids == ["x"]
    assert sorted({r.silver_job for r in result.released.collect()}) == ["s", "x"]


def test_old_call_delivered_again_changes_nothing(spark, scratch):
    store = new_store(spark, scratch)
    call = lambda seq, status: (seq, "2024-01-10", "a", "t", status, None, None, None, ts("2024-01-10 10:00:00"))
    for seq, status in [(1, "success"), (2, "failed"), (1, "success")]:
        control_jobs.record_completions(store, spark.createDataFrame([call(seq, status)], LOG_SCHEMA))
        stored = [r.status for r in store.completion().collect()]
    assert stored == ["failed"]


def test_record_completion_from_plain_arguments(spark, scratch):
    store = new_store(spark, scratch)
    control_jobs.record_completion(store, "a", "t", "2024-01-10", "success", row_count=3)
    control_jobs.record_completion(store, "a", "u", "2024-01-10", "success")
    out = control_jobs.record_completion(store, "a", "t", "2024-01-10", "failed", completed_at="2024-01-01 00:00:00")
    assert [(r[2], r[3], r[4]) for r in rows(out)] == [("t", "failed", None), ("u", "success", None)]
    for text in ("2024-1-10", "2024-02-30", "20240110"):
        with pytest.raises(ValueError):
            control_jobs.record_completion(store, "a", "t", text, "success")


def test_audited_load_records_then_raises(spark, scratch):
    from gatehouse.plans.load_jobs import audited_load

    def broken():
        raise OSError("no such source")

    store = new_store(spark, scratch)
    assert audited_load(store, lambda: 7, "j", "good", "2024-01-10") == 7
    with pytest.raises(OSError):
        audited_load(store, broken, "j", "bad", "2024-01-10")
    assert [(r[2], r[3], r[4]) for r in rows(store.completion())] == [("bad", "failed", None), ("good", "success", 7)]


def test_bronze_load_adds_files_and_replaces_newer_uploads(spark, scratch):
    from gatehouse.plans import load_jobs

    header = "tpep_pickup_datetime,tpep_dropoff_datetime,trip_distance,fare_amount,pickup_zip,dropoff_zip,notes"
    line = "\r\n2026-09-01 10:00:00,2026-09-01 10:10:00,1.5,7.25,10023,10001,"
    schema = "file_id bigint, path string, arrived_at timestamp, body string"
    # Made-up uploads for the test: two files of one date, then the first again with more trips.
    uploads = [(1, "x/2026-09-01/a.csv", 1), (2, "x/2026-09-01/b.csv", 2), (3, "x/2026-09-01/a.csv", 3), (4, "x/a.csv", 1)]
    store = new_store(spark, scratch + "/store")
    for file_id, path, n in uploads:
        files = spark.createDataFrame([(file_id, path, ts("2026-09-02 00:00:00"), header + line * n + "\r\n")], schema)
        load_jobs.load_landing(store, files, scratch + "/bronze")
    stored_ids = lambda: [r.file_id for r in load_jobs.bronze_trips(spark, scratch + "/bronze").orderBy("file_id").collect()]
    assert stored_ids() == [2, 2, 3, 3, 3, 4]
    # Newer uploads without any good record take the older rows away too.
    for file_id, path in [(5, "x/2026-09-01/a.csv"), (6, "x/a.csv")]:
        files = spark.createDataFrame([(file_id, path, ts("2026-09-03 00:00:00"), header + "\r\n")], schema)
        load_jobs.load_landing(store, files, scratch + "/bronze")
    assert stored_ids() == [2, 2]


def test_ingest_that_cannot_write_is_recorded_as_failed(spark, scratch, monkeypatch):
    from gatehouse.plans import load_jobs

    def full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(load_jobs, "write_bronze", full)
    files = spark.createDataFrame([(1, "x/2026-09-01/a.json", ts("2026-09-02 00:00:00"), "[]")],
                                  "file_id bigint, path string, arrived_at timestamp, body string")
    store = new_store(spark, scratch)
    with pytest.raises(OSError):
        load_jobs.audited_ingest(store, files, scratch + "/bronze", "run-1")
    assert [(r[0], r[3]) for r in rows(store.completion())] == [("2026-09-01", "failed")]


def test_refresh_reaches_derived_table(spark, scratch):
    trips = spark.createDataFrame(
        [(ts("2024-01-01 00:00:00"), ts("2024-01-01 00:10:00"), 1.0, 10.10, 10023, 1),
         (ts("2024-01-01 00:00:00"), ts("2024-01-01 00:10:00"), 1.0, -0.10, 10023, 1),
         (ts("2024-01-01 00:00:00"), ts("2024-01-01 00:10:00"), 1.0, None, 10024, 1),
         (ts("2024-01-01 00:00:00"), ts("2024-01-01 00:10:00"), 1.0, 0.20, None, 1)],
        "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, "
        "fare_amount double, pickup_zip int, dropoff_zip int",
    )
    out = refresh_jobs.trips_refresh(trips, "t_first", "t_second", "t_zones", scratch)
    assert sorted((tuple(r) for r in out.collect()), key=str) == sorted([(10023, 10.0), (10024, None), (None, 0.2)], key=str)
    assert spark.read.table("t_second").count() == 4
    again = refresh_jobs.materialize_chain(trips.where("pickup_zip = 10024"), "t_first", "t_zones", scratch)
    assert [tuple(r) for r in again.collect()] == [(10024, None)]


def test_audited_ingest_records_each_date(spark, scratch):
    from gatehouse.plans.load_jobs import LoadFailed, audited_ingest, bronze_trips

    header = "tpep_pickup_datetime,tpep_dropoff_datetime,trip_distance,fare_amount,pickup_zip,dropoff_zip,notes"
    good = header + "\r\n2026-09-01 10:00:00,2026-09-01 10:10:00,1.5,7.25,10023,10001,\r\n"
    bad_row = header + "\r\n2026-09-02 10:00:00,2026-09-02 10:10:00,abc,7.25,10023,10001,\r\n" + good.split("\r\n", 1)[1]
    # Made-up uploads for the test: a good date, a date with one bad record, a date with an unsupported file.
    files = spark.createDataFrame([
        (1, "landing/trips/2026-09-01/a.csv", ts("2026-09-02 00:00:00"), good),
        (2, "landing/trips/2026-09-02/b.csv", ts("2026-09-03 00:00:00"), bad_row),
        (3, "landing/trips/2026-09-03/c.xlsx", ts("2026-09-04 00:00:00"), good),
        (4, "landing/trips/2026-09-03/d.csv", ts("2026-09-04 00:00:00"), good),
    ], "file_id bigint, path string, arrived_at timestamp, body string")
    store = ControlStore(spark, scratch + "/store")
    store.init()
    with pytest.raises(LoadFailed):
        audited_ingest(store, files, scratch + "/bronze", "run-1", "2026-09-05 00:00:00")
    calls = sorted((r.batch_date.isoformat(), r.status, r.row_count, r.run_id) for r in store.completion().collect())
    assert calls == [("2026-09-01", "success", 1, "run-1"), ("2026-09-02", "success", 1, "run-1"),
                     ("2026-09-03", "failed", None, "run-1")]
    bronze = bronze_trips(spark, scratch + "/bronze")
    assert sorted(r.batch_date.isoformat() for r in bronze.select("batch_date").collect()) == ["2026-09-01", "2026-09-02"]


def test_screened_calls_split_into_quarantine_and_pass(spark, scratch):
    log = spark.createDataFrame([
        (1, "2024-01-10", "a", "t", "success", 5, 1, "r", ts("2024-01-10 10:00:00")),
        (2, "2024-01-10", "a ", "t", "failed", 3, 1, "r", ts("2024-01-10 10:00:00")),
        (2, "2024-01-10", "a ", "t", "failed", 3, 1, "r", ts("2024-01-10 10:00:00")),
        (3, "2024-1-10", "a", "t", "ok", -1, 1, "r", ts("2024-01-10 10:00:00")),
    ], LOG_SCHEMA)
    store = new_store(spark, scratch)
    passed = control_jobs.screen_calls(store, log)
    assert [r.seq for r in passed.collect()] == [1]
    control_jobs.screen_calls(store, log)
    q = sorted((r.seq, tuple(r.reasons)) for r in spark.read.parquet(store.quarantine_path("call_audit")).collect())
    assert q == [(2, ("failure_with_row_count", "padded_name")),
                 (3, ("bad_batch_date", "negative_row_count", "unknown_status"))]


def test_breach_carries_alert_summary(spark, scratch):
    store = new_store(spark, scratch)
    manifest = _gate_inputs(spark, store)
    with pytest.raises(SlaBreach) as err:
        control_jobs.gate_run(store, manifest, "2024-01-12 00:00:01+00:00", "run-1")
    assert [(s["silver_job"], s["n_dates"], s["missing_jobs"]) for s in err.value.summary] == [("s", 1, ["b"])]


def test_released_slice_of_another_table(spark):
    from gatehouse.operators.trips import released_slice

    orders = spark.createDataFrame([(1, "2026-09-01"), (2, "2026-09-02"), (3, None)], "id int, day string")
    kept = released_slice(orders, F.to_date("day"), [dt.date(2026, 9, 1), dt.date(2026, 9, 5)])
    assert [r.id for r in kept.collect()] == [1]
    assert released_slice(orders, F.to_date("day"), []).count() == 0
