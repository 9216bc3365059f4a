"""The gate's rules on small hand-built tables."""

import datetime as dt

import pytest

from gatehouse.operators import completion, gate, sla
from gatehouse.operators.audits import call_reasons

COMPLETION = completion.COMPLETION_SCHEMA
MANIFEST = "silver_job string, requires array<string>, sla_hour_jst int, sla_minute_jst int"
LEDGER = completion.LEDGER_SCHEMA
D = dt.date(2024, 1, 10)
AT = dt.datetime(2024, 1, 10, 12, 0)
DEADLINE = "2024-01-11 00:00:00+00:00"


def rows(spark, *status_rows, date=D):
    return spark.createDataFrame(
        [(date, job, table, status, None, None, None, AT) for job, table, status in status_rows], COMPLETION
    )


def decide(spark, table, as_of=DEADLINE, manifest=None, ledger=None, lookback=3):
    manifest = manifest or spark.createDataFrame([("s", ["a", "b"], 9, 0)], MANIFEST)
    ledger = ledger or spark.createDataFrame([], LEDGER)
    out = gate.gate_decisions(table, ledger, manifest, as_of, lookback).collect()
    return {(r.silver_job, r.batch_date): (r.decision, list(r.missing)) for r in out}


def test_one_successful_table_of_a_job_is_enough(spark):
    table = rows(spark, ("a", "t1", "success"), ("a", "t2", "failed"), ("b", "t", "success"))
    assert decide(spark, table) == {("s", D): ("ready", [])}


def test_missing_job_without_rows(spark):
    table = rows(spark, ("a", "t1", "success"), ("a", "t2", "success"))
    assert decide(spark, table) == {("s", D): ("waiting", ["b"])}


def test_date_without_rows_is_never_evaluated(spark):
    empty = spark.createDataFrame([], COMPLETION)
    assert decide(spark, empty, as_of="2024-02-01 00:00:00") == {}


def test_unrelated_failure_makes_the_date_a_candidate(spark):
    table = rows(spark, ("other", "t", "failed"))
    assert decide(spark, table, as_of="2024-01-12 00:00:00") == {("s", D): ("breached", ["a", "b"])}


def test_lookback_is_inclusive_with_no_upper_bound(spark):
    table = rows(spark, ("a", "t", "failed"), date=dt.date(2024, 1, 9)).unionByName(
        rows(spark, ("a", "t", "failed"), date=dt.date(2024, 1, 10))
    ).unionByName(rows(spark, ("a", "t", "failed"), date=dt.date(2024, 1, 20)))
    dates = [r.batch_date for r in gate.candidate_batches(table, "2024-01-13 08:00:00", 3).collect()]
    assert dates == [dt.date(2024, 1, 10), dt.date(2024, 1, 20)]


def test_deadline_is_strict(spark):
    table = rows(spark, ("a", "t", "success"))
    assert decide(spark, table, as_of=DEADLINE)[("s", D)][0] == "waiting"
    assert decide(spark, table, as_of="2024-01-11 00:00:00.000001+00:00")[("s", D)][0] == "breached"


def test_eight_oclock_deadline_falls_on_the_business_date(spark):
    manifest = spark.createDataFrame([("s", ["a"], 8, None)], MANIFEST)
    deadline = gate.gate_decisions(rows(spark, ("x", "t", "failed")), spark.createDataFrame([], LEDGER),
                                   manifest, "2024-01-10 00:00:00").first().deadline
    assert deadline == dt.datetime(2024, 1, 10, 23, 0)


def test_late_completion_is_ready_not_breached(spark):
    table = rows(spark, ("a", "t", "success"), ("b", "t", "success"))
    assert decide(spark, table, as_of="2024-01-12 09:00:00")[("s", D)][0] == "ready"


def test_release_is_final(spark):
    table = rows(spark, ("a", "t", "failed"))
    ledger = spark.createDataFrame([("s", D, AT, "r1"), ("s", D, AT, "r2")], LEDGER)
    assert decide(spark, table, ledger=ledger)[("s", D)][0] == "already_triggered"


def test_status_must_be_exactly_success(spark):
    table = rows(spark, ("a", "t", "SUCCESS"), ("b", "t", "success "), ("b", "t2", "Success"))
    assert decide(spark, table)[("s", D)] == ("waiting", ["a", "b"])


def test_repeated_empty_and_quoted_requirements(spark):
    manifest = spark.createDataFrame(
        [("s", ["a", "a"], None, None), ("e", [], None, None), ("q", ["o'brien"], None, None)], MANIFEST
    )
    edges = sorted(tuple(r) for r in gate.dependency_edges(manifest).collect())
    assert edges == [("q", "o'brien", 9, 0), ("s", "a", 9, 0)]
    table = rows(spark, ("o'brien", "t", "success"))
    got = decide(spark, table, manifest=manifest, as_of="2024-01-12 00:00:00")
    assert got == {("s", D): ("breached", ["a"]), ("q", D): ("ready", [])}


def test_breach_message_quotes_like_a_python_list(spark):
    manifest = spark.createDataFrame([("s", ["o'brien", "b"], 9, 0), ("t", ["a"], 9, 0)], MANIFEST)
    table = rows(spark, ("x", "t", "failed"))
    decisions = gate.gate_decisions(table, spark.createDataFrame([], LEDGER), manifest, "2024-01-12 00:00:00")
    report = sla.sla_breach_report(gate.sla_breaches(decisions)).first()
    assert report.n_breaches == 2
    assert report.message == "s batch=2024-01-10 missing=['b', \"o'brien\"]; t batch=2024-01-10 missing=['a']"


def test_no_breach_gives_empty_message(spark):
    report = sla.sla_breach_report(spark.createDataFrame([], "silver_job string, batch_date date, deadline timestamp, missing array<string>")).first()
    assert (report.n_breaches, report.message) == (0, "")


@pytest.mark.parametrize("text,valid", [
    ("2024-02-29", True), ("2024-02-30", False), ("2026-09-31", False), ("2026-9-05", False),
    (" 2026-09-05", False), ("2026/09/05", False), ("05-09-2026", False), ("20260905", False),
])
def test_business_date_validation(spark, text, valid):
    log = spark.createDataFrame([(1, text, "a", "t", "success", 1, None, None, AT)],
                                "seq bigint, batch_date string, job_name string, table_name string, status string, "
                                "row_count bigint, source_version bigint, run_id string, completed_at timestamp")
    assert completion.completion_records(log).count() == (1 if valid else 0)
    reasons = call_reasons(log).first().reasons
    assert ("bad_batch_date" in reasons) == (not valid)
