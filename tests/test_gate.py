import pytest

from gatehouse.operators import gate_sql
from gatehouse.plans import gate_jobs
from tests.compare import assert_same, duck
from tests.conftest import sf_dir

CASES = [
    (gate_jobs.gate_decisions, gate_sql.GATE_DECISIONS_SQL, False),
    (gate_jobs.candidate_batches, gate_sql.CANDIDATE_BATCHES_SQL, True),
    (gate_jobs.gate_candidates, gate_sql.GATE_CANDIDATES_SQL, False),
    (gate_jobs.untriggered_batches, gate_sql.UNTRIGGERED_BATCHES_SQL, False),
    (gate_jobs.missing_upstreams, gate_sql.MISSING_UPSTREAMS_SQL, False),
    (gate_jobs.ready_batches, gate_sql.READY_BATCHES_SQL, False),
    (gate_jobs.sla_breaches, gate_sql.SLA_BREACHES_SQL, False),
    (gate_jobs.successful_upstreams, gate_sql.SUCCESSFUL_UPSTREAMS_SQL, False),
    (gate_jobs.sla_deadlines, gate_sql.SLA_DEADLINES_SQL, False),
    (gate_jobs.dependency_edges, gate_sql.DEPENDENCY_EDGES_SQL, False),
    (gate_jobs.all_upstreams, gate_sql.ALL_UPSTREAMS_SQL, True),
    (gate_jobs.gate_decision_summary, gate_sql.GATE_DECISION_SUMMARY_SQL, False),
    (gate_jobs.upstream_fanout, gate_sql.UPSTREAM_FANOUT_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_gate_matches_reference_sql(spark, folder, job, sql, ordered):
    data = sf_dir(folder)
    assert_same(job(spark, data), duck(data), sql, ordered)


def test_all_four_decisions_occur(spark):
    rows = gate_jobs.gate_decisions(spark, sf_dir("sf0.01")).groupBy("decision").count().collect()
    assert {r["decision"] for r in rows} == {"already_triggered", "ready", "breached", "waiting"}
