import datetime as dt

import pytest

from gatehouse.operators import forecast_sql, releases, releases_sql
from gatehouse.operators.completion import COMPLETION_SCHEMA, LEDGER_SCHEMA
from gatehouse.plans import forecast_jobs, history_jobs
from gatehouse.streaming.sources import LOG_SCHEMA
from tests.compare import assert_same, duck
from tests.conftest import sf_dir

CASES = [
    (history_jobs.silver_rebuild_plan, releases_sql.SILVER_REBUILD_PLAN_SQL),
    (history_jobs.premature_releases, releases_sql.PREMATURE_RELEASES_SQL),
    (history_jobs.batch_timeline, releases_sql.BATCH_TIMELINE_SQL),
    (history_jobs.critical_upstreams, releases_sql.CRITICAL_UPSTREAMS_SQL),
    (forecast_jobs.deadline_forecast_accuracy, forecast_sql.DEADLINE_FORECAST_ACCURACY_SQL),
]
MANIFEST = "silver_job string, requires array<string>, sla_hour_jst int, sla_minute_jst int"
RUNS = "silver_job string, batch_date string, state string, started_at timestamp, ended_at timestamp"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_release_audit_matches_reference_sql(spark, folder, job, sql):
    data = sf_dir(folder)
    assert_same(job(spark, data), duck(data), sql)


def at(hour):
    return dt.datetime(2026, 9, 2, hour)


def test_what_a_rebuild_needs(spark):
    day, text = dt.date(2026, 9, 1), "2026-09-01"
    ledger = spark.createDataFrame([(job, day, at(1), None) for job in ("fresh", "stale", "never", "open", "gap", "free")], LEDGER_SCHEMA)
    manifest = spark.createDataFrame(
        [(job, ["a", "b", "a"], None, None) for job in ("fresh", "stale", "never", "open")] + [("gap", ["a", "c"], None, None), ("free", [], None, None)],
        MANIFEST,
    )
    done = spark.createDataFrame(
        [(day, "a", "t", "success", 1, 1, None, at(5)), (day, "b", "t", "success", 1, 1, None, at(3)), (day, "c", "t", "failed", 1, 1, None, at(3))],
        COMPLETION_SCHEMA,
    )
    runs = spark.createDataFrame(
        [("fresh", text, "success", at(5), at(6)), ("stale", text, "success", at(4), at(6)), ("open", text, None, at(4), None),
         ("never", text, "failed", at(6), at(7)), ("never", "", "success", at(6), at(7)), ("gap", text, "success ", at(6), at(7))],
        RUNS,
    )
    got = {r.silver_job: tuple(r)[2:] for r in releases.silver_rebuild_plan(ledger, runs, done, manifest).collect()}
    assert got == {
        "stale": (at(4), ["a"], [], True), "never": (None, [], [], True), "open": (None, [], [], False), "gap": (None, [], ["c"], False),
    }


def test_release_is_judged_by_what_was_known_then(spark):
    day, text = dt.date(2026, 9, 1), "2026-09-01"
    ledger = spark.createDataFrame([("s", day, at(4), None), ("s", day, at(9), None), ("t", day, at(6), None)], LEDGER_SCHEMA)
    manifest = spark.createDataFrame([("s", ["a", "b", "c"], None, None), ("t", ["a", "b"], None, None)], MANIFEST)
    stored = spark.createDataFrame([(day, "c", "t", "failed", 1, 1, None, at(1))], COMPLETION_SCHEMA)
    log = spark.createDataFrame(
        [(1, text, "a", "t", "success", 1, 1, None, at(3)), (2, text, "b", "t", "success", 1, 1, None, at(5)), (3, text, "a", "t", "failed", 1, 1, None, at(7))],
        LOG_SCHEMA,
    )
    final = stored.unionByName(spark.createDataFrame([(day, "b", "t", "success", 1, 1, None, at(5))], COMPLETION_SCHEMA))
    got = [tuple(r) for r in releases.premature_releases(ledger, manifest, stored, log, final).collect()]
    assert got == [("s", day, at(4), ["b", "c"], ["c"])]
