import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from gatehouse.operators.completion import apply_calls
from gatehouse.plans import control_jobs
from gatehouse.sources.control_store import ControlStore
from gatehouse.sources.lease import LeaseLost, StoreBusy
from tests.conftest import sf_dir
from tests.test_sinks import LOG_SCHEMA, rows, ts


class Killed(BaseException):
    """Stands for the end of the process; nothing catches it."""


def kill(*_, **__):
    raise Killed


def call(seq, day, job="a", status="success", table="t"):
    return (seq, f"2024-01-{day:02d}", job, table, status, None, None, None, ts("2024-01-10 10:00:00"))


def new_store(spark, root, lease_seconds=0.4):
    store = ControlStore(spark, root)
    store.tables.lease.seconds = lease_seconds
    return store


def test_one_writer_at_a_time(spark, scratch):
    first, second = new_store(spark, scratch), new_store(spark, scratch)
    with first.writer():
        time.sleep(1)  # an active writer keeps its lease for longer than the lease's time
        with pytest.raises(StoreBusy), second.writer(patience=0):
            pass
    with second.writer(patience=0), second.writer(patience=0):
        pass


def test_threads_that_share_a_store_take_turns(spark, scratch):
    store = new_store(spark, scratch, lease_seconds=30)
    store.init()
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: control_jobs.record_completion(store, f"job{n}", "t", "2024-01-10", "success"), range(4)))
    assert sorted(r.job_name for r in store.completion().collect()) == ["job0", "job1", "job2", "job3"]


def test_replaced_writer_may_not_publish(spark, scratch):
    paused, other = new_store(spark, scratch), new_store(spark, scratch)
    paused.init()
    assert paused.tables.lease._take()  # without renewal, as when its machine stands still
    with other.writer():
        with pytest.raises(LeaseLost):
            paused.tables.publish({"completion": {"batch_date=2024-01-01": ["write=x"]}})
        other.replace(spark.createDataFrame([call(1, 10)], LOG_SCHEMA).withColumn("batch_date", F.to_date("batch_date")))
    assert len(rows(other.completion())) == 1 and other.tables.numbers() == [0, 1]


@pytest.mark.parametrize("place", ["write", "publish", "move"])
def test_writer_killed_at_any_point_loses_nothing(spark, scratch, monkeypatch, place):
    store = new_store(spark, scratch)
    store.init()
    first = spark.createDataFrame([call(1, 10), call(2, 10, "b"), call(3, 11)], LOG_SCHEMA)
    before = rows(control_jobs.record_completions(store, first))
    more = spark.createDataFrame([call(4, 10, status="failed"), call(5, 12)], LOG_SCHEMA)
    with monkeypatch.context() as patch:
        target = store.tables.files if place == "move" else store.tables
        patch.setattr(target, place, kill)
        with pytest.raises(Killed):
            control_jobs.record_completions(store, more)
    assert rows(store.completion()) == before
    again = new_store(spark, scratch)  # a new process, with a new run
    after = rows(control_jobs.record_completions(again, more))
    assert [(r[0], r[1], r[3]) for r in after] == [
        ("2024-01-10", "a", "failed"), ("2024-01-10", "b", "success"), ("2024-01-11", "a", "success"), ("2024-01-12", "a", "success"),
    ]


def test_dead_writers_lease_expires(spark, scratch):
    dead, heir = new_store(spark, scratch), new_store(spark, scratch)
    dead.init()
    assert dead.tables.lease._take()
    with pytest.raises(StoreBusy), heir.writer(patience=0):
        pass
    control_jobs.record_completion(heir, "a", "t", "2024-01-10", "success")  # waits until the lease has expired
    assert heir.completion().count() == 1


def test_versions_by_date_with_a_stop_and_a_restore(spark, scratch, monkeypatch):
    data = sf_dir("sf0.001")
    read = lambda name: spark.read.parquet(f"{data}/{name}.parquet")
    log, stored = read("load_outcomes"), read("control_state")
    whole, stopped = new_store(spark, f"{scratch}/whole"), new_store(spark, f"{scratch}/stopped")
    for store in (whole, stopped):
        store.seed(stored, read("release_ledger"))
    history = [tuple(r) for r in control_jobs.completion_table_versions(whole, log).orderBy("version").collect()]

    # Every version by itself: the stored table with the calls up to its date.
    table = {}
    for r in stored.collect():
        table.setdefault((r.batch_date, r.job_name, r.table_name), []).append(r)
    by_date = {}
    for r in log.withColumn("day", F.try_to_date("batch_date", "yyyy-MM-dd")).where("day IS NOT NULL AND length(batch_date) = 10").collect():
        by_date.setdefault(r.day, set()).add((r.day, r.job_name, r.table_name))
    want = [(0, None, sum(map(len, table.values())), 0, 0)]
    for n, day in enumerate(sorted(by_date), 1):
        old = by_date[day] & table.keys()
        table.update({key: [None] for key in by_date[day]})
        want.append((n, day, sum(map(len, table.values())), len(by_date[day]) - len(old), len(old)))
    assert history == want
    assert rows(whole.completion()) == rows(apply_calls(stored, log))
    middle = whole.completion(20)
    assert rows(middle) == rows(apply_calls(stored, log.where(F.col("batch_date") <= F.lit(str(history[20][1])))))

    # Stopped after some versions, then started again.
    publish, left = stopped.tables.publish, iter(range(7))
    with monkeypatch.context() as patch:
        patch.setattr(stopped.tables, "publish", lambda *a, **k: publish(*a, **k) if next(left, None) is not None else kill())
        with pytest.raises(Killed):
            control_jobs.completion_table_versions(stopped, log)
    assert stopped.tables.numbers() == list(range(8))
    assert [tuple(r) for r in control_jobs.completion_table_versions(stopped, log).orderBy("version").collect()] == want

    ledger = whole.ledger().count()
    number = whole.restore(3)
    assert number == len(want) and rows(whole.completion()) == rows(whole.completion(3))
    assert whole.ledger().count() == ledger and rows(whole.completion(number - 1)) == rows(apply_calls(stored, log))
    assert dt.date.fromisoformat(whole.tables.note(3)["batch_date"]) == want[3][1]
