"""Laws of the completion upsert on random small logs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gatehouse.operators.completion import COMPLETION_COLUMNS, COMPLETION_SCHEMA, apply_calls
from gatehouse.operators import gate

LOG_SCHEMA = (
    "seq bigint, batch_date string, job_name string, table_name string, status string, "
    "row_count bigint, source_version bigint, run_id string, completed_at timestamp"
)
DATES = ["2024-01-10", "2024-01-11", "2024-02-30", "2024-1-12"]
BASE = dt.datetime(2024, 1, 10)

call = st.tuples(
    st.sampled_from(DATES), st.sampled_from(["a", "b"]), st.sampled_from(["t1", "t2"]),
    st.sampled_from(["success", "failed", "SUCCESS"]), st.one_of(st.none(), st.integers(0, 9)),
    st.integers(0, 1000),
)
stored_row = st.tuples(
    st.sampled_from(DATES[:2]), st.sampled_from(["a", "b"]), st.sampled_from(["t1", "t2"]),
    st.sampled_from(["success", "failed"]),
)


def to_log(spark, calls, copies):
    rows = []
    for seq, (d, j, t, s, n, minutes) in enumerate(calls, start=1):
        row = (seq, d, j, t, s, n, None, f"r{seq}", BASE + dt.timedelta(minutes=minutes))
        rows += [row] * (2 if seq in copies else 1)
    return spark.createDataFrame(rows, LOG_SCHEMA)


def to_stored(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), j, t, s, None, None, None, BASE) for d, j, t, s in rows], COMPLETION_SCHEMA
    )


def model(stored, calls):
    """The completion table a one-call-at-a-time upsert leaves."""
    table = {}
    for d, j, t, s in stored:
        table.setdefault((d, j, t), []).append((d, j, t, s, None, None, None, BASE))
    for seq, (d, j, t, s, n, minutes) in enumerate(calls, start=1):
        try:
            dt.date.fromisoformat(d)
        except ValueError:
            continue
        if len(d) != 10:
            continue
        table[(d, j, t)] = [(d, j, t, s, n, None, f"r{seq}", BASE + dt.timedelta(minutes=minutes))]
    return sorted(repr(r) for rs in table.values() for r in rs)


def bag(df):
    return sorted(repr((r.batch_date.isoformat(), r.job_name, r.table_name, r.status, r.row_count,
                        r.source_version, r.run_id, r.completed_at)) for r in df.select(*COMPLETION_COLUMNS).collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(calls=st.lists(call, max_size=12), stored=st.lists(stored_row, max_size=5),
       cut=st.integers(0, 12), copies=st.sets(st.integers(1, 12)))
def test_upsert_laws(spark, calls, stored, cut, copies):
    log = to_log(spark, calls, copies)
    base = to_stored(spark, stored)
    whole = apply_calls(base, log)
    assert bag(whole) == model(stored, calls)
    assert bag(apply_calls(whole, log)) == bag(whole)
    first = apply_calls(base, log.where(f"seq <= {cut}"))
    assert bag(apply_calls(first, log.where(f"seq > {cut}"))) == bag(whole)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=st.lists(stored_row, min_size=1, max_size=8))
def test_each_pair_gets_exactly_one_decision(spark, stored):
    table = to_stored(spark, stored)
    manifest = spark.createDataFrame([("s", ["a", "b"], 9, 0), ("u", ["b"], 8, 30)],
                                     "silver_job string, requires array<string>, sla_hour_jst int, sla_minute_jst int")
    ledger = spark.createDataFrame([], "silver_job string, batch_date date, triggered_at timestamp, trigger_run_id string")
    rows = gate.gate_decisions(table, ledger, manifest, "2024-01-11 23:45:00").collect()
    pairs = [(r.silver_job, r.batch_date) for r in rows]
    assert len(pairs) == len(set(pairs)) == 2 * len({d for d, _, _, _ in stored})
    assert all(r.decision in gate.DECISIONS for r in rows)
