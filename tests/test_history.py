"""The readiness history against plain-Python replays of the log."""

import datetime as dt
from collections import defaultdict

import pytest

from gatehouse.operators import history
from gatehouse.operators.completion_sql import VALID_CALLS
from gatehouse.plans import forecast_jobs, history_jobs
from gatehouse.plans.inputs import LoadAuditInputs
from tests.compare import duck, norm
from tests.conftest import sf_dir

UTC = dt.timezone.utc


def _load(folder):
    con = duck(sf_dir(folder))
    calls = con.execute("WITH" + VALID_CALLS + " SELECT seq, batch_date, job_name, table_name, status, completed_at FROM calls ORDER BY seq").fetchall()
    stored = con.execute("SELECT batch_date, job_name, table_name, status FROM control_state").fetchall()
    manifest = con.execute("SELECT silver_job, list_distinct(requires), sla_hour_jst, sla_minute_jst FROM dependency_manifest WHERE len(list_distinct(requires)) > 0").fetchall()
    return calls, stored, manifest


def _deadline(d, h, m):
    return dt.datetime(d.year, d.month, d.day, tzinfo=UTC) + dt.timedelta(days=1, hours=(9 if h is None else h) - 9, minutes=0 if m is None else m)


def _ready(ok, d, reqs):
    return all(ok[(d, j)] for j in reqs)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sla_attainment_matches_replay(spark, folder):
    calls, stored, manifest = _load(folder)
    state = defaultdict(bool)
    for d, j, t, s in stored:
        state[(d, j, t)] |= s == "success"
    ok = defaultdict(set)
    for (d, j, t), s in state.items():
        if s:
            ok[(d, j)].add(t)
    ok_any = lambda key: len(ok[key]) > 0
    dates = sorted({c[1] for c in calls})
    by_job = defaultdict(list)
    for s, reqs, h, m in manifest:
        for j in reqs:
            by_job[j].append(s)
    reqs_of = {s: reqs for s, reqs, h, m in manifest}
    first = {}
    check = lambda s, d: all(ok_any((d, j)) for j in reqs_of[s])
    for s in reqs_of:
        for d in dates:
            if check(s, d):
                first[(s, d)] = (0, None)
    for seq, d, j, t, status, at in calls:
        key = (d, j, t)
        state[key] = status == "success"
        (ok[(d, j)].add if state[key] else ok[(d, j)].discard)(t)
        if state[key]:
            for s in by_job[j]:
                if (s, d) not in first and check(s, d):
                    first[(s, d)] = (seq, at)
    expected = []
    for s, reqs, h, m in manifest:
        for d in dates:
            seq, at = first.get((s, d), (None, None))
            dl = _deadline(d, h, m)
            on_time = False if seq is None else (seq == 0 or at <= dl)
            expected.append(tuple(norm(v) for v in (s, d, seq, at, dl, on_time)))
    got = [tuple(norm(v) for v in r) for r in history_jobs.sla_attainment(spark, sf_dir(folder)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_gate_history_replay_matches_hourly_replay(spark, folder):
    calls, stored, manifest = _load(folder)
    first_cut = dt.datetime(2026, 8, 3, tzinfo=UTC)
    last_cut = dt.datetime(2026, 11, 2, tzinfo=UTC)
    state = {}
    stored_ok = defaultdict(bool)
    for d, j, t, s in stored:
        stored_ok[(d, j, t)] |= s == "success"
    stored_dates = {d for d, _, _, _ in stored}
    visible = {}
    call_dates = set()
    by_time = sorted(calls, key=lambda c: (c[5], c[0]))
    i = 0
    released = {}
    c = first_cut
    while c <= last_cut:
        while i < len(by_time) and by_time[i][5] <= c:
            seq, d, j, t, status, at = by_time[i]
            if (d, j, t) not in visible or seq > visible[(d, j, t)][0]:
                visible[(d, j, t)] = (seq, status == "success")
            call_dates.add(d)
            i += 1
        ok = defaultdict(bool)
        for (d, j, t), s in stored_ok.items():
            if (d, j, t) not in visible and s:
                ok[(d, j)] = True
        for (d, j, t), (_, s) in visible.items():
            if s:
                ok[(d, j)] = True
        today = c.date()
        cands = [d for d in stored_dates | call_dates if d >= today - dt.timedelta(days=3)]
        for s, reqs, h, m in manifest:
            for d in cands:
                if (s, d) not in released and all(ok[(d, j)] for j in reqs):
                    released[(s, d)] = (c, _deadline(d, h, m))
        c += dt.timedelta(hours=1)
    expected = sorted((tuple(norm(v) for v in (s, d, at, dl, at <= dl)) for (s, d), (at, dl) in released.items()), key=str)
    got = history_jobs.gate_history_replay(spark, sf_dir(folder), first_cut, last_cut)
    assert sorted((tuple(norm(v) for v in r) for r in got.collect()), key=str) == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sla_attainment_matches_reference_sql(spark, folder):
    from gatehouse.operators.history_sql import SLA_ATTAINMENT_SQL
    from tests.compare import assert_same

    data = sf_dir(folder)
    assert_same(history_jobs.sla_attainment(spark, data), duck(data), SLA_ATTAINMENT_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gate_history_replay_matches_reference_sql(spark, folder):
    from gatehouse.operators.history_sql import GATE_HISTORY_REPLAY_SQL
    from tests.compare import assert_same

    data = sf_dir(folder)
    assert_same(history_jobs.gate_history_replay(spark, data), duck(data), GATE_HISTORY_REPLAY_SQL)


# At most so many scans of the completion log, which every pass once repeated.
LOG_SCANS = {
    history_jobs.gate_history_replay: 2,
    history_jobs.premature_releases: 2,
    history_jobs.critical_upstreams: 3,
    history_jobs.batch_timeline: 2,
    forecast_jobs.breach_risk_scores: 4,
    history_jobs.sla_attainment: 2,
}


@pytest.mark.parametrize("job", LOG_SCANS)
def test_passes_share_their_scans_of_the_log(spark, job):
    plan = job(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("Relation [seq#") <= LOG_SCANS[job]


def test_deadlines_share_their_scans_of_the_log(spark):
    i = LoadAuditInputs(spark, sf_dir("sf0.001"))
    missed = history.missed_deadlines(i.stored, i.log, i.manifest, i.ledger, [dt.date(2026, 8, 10)])
    assert missed._jdf.queryExecution().optimizedPlan().toString().count("Relation [seq#") == 1


SPANS = "batch_date date, job_name string, start long, end long"
DAY = dt.date(2026, 9, 1)


@pytest.mark.parametrize("width", [None, 7])
def test_next_span_of_a_job_that_comes_and_goes(spark, width):
    spans = spark.createDataFrame([(DAY, "a", 10 * i, 10 * i + 5) for i in range(3)] + [(DAY, "b", 4, history.FOREVER)], SPANS)
    points = spark.createDataFrame([(DAY, job, at) for job in "abc" for at in (-3, 0, 4, 5, 20, 25)], "batch_date date, job_name string, at long")
    got = {(r.job_name, r.at): r.start for r in history.next_done(points, spans, width).collect()}
    a = {-3: 0, 0: 0, 4: 0, 5: 10, 20: 20, 25: None}
    assert got == {("a", at): start for at, start in a.items()} | {("b", at): 4 for at in a} | {("c", at): None for at in a}


@pytest.mark.parametrize("rounds", [0, 2, 8])
def test_first_ready_when_inputs_come_and_go(spark, monkeypatch, rounds):
    monkeypatch.setattr(history, "ROUNDS", rounds)
    spans = {
        "a": [(i, i + 2) for i in range(0, 40, 4)],
        "b": [(i + 2, i + 4) for i in range(0, 32, 4)] + [(35, history.FOREVER)],
        "c": [(history.START, 3), (9, 12)],
    }
    needs = {"s_a": "a", "s_ab": "ab", "s_ac": "ac", "s_bc": "bc", "s_abc": "abc", "s_ad": "ad"}
    manifest = spark.createDataFrame([(s, list(jobs), None, None) for s, jobs in needs.items()], "silver_job string, requires array<string>, sla_hour_jst int, sla_minute_jst int")
    rows = spark.createDataFrame([(DAY, job, *span) for job, own in spans.items() for span in own], SPANS)
    expected = {}
    for silver, jobs in needs.items():
        for pos in range(50):
            if all(any(start <= pos < end for start, end in spans.get(job, [])) for job in jobs):
                expected[silver] = pos
                break
    assert {r.silver_job: r.pos for r in history.first_ready(rows, manifest, None).collect()} == expected
