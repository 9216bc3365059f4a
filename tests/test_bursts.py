import datetime as dt

import pytest

from gatehouse.operators import bursts, bursts_sql
from gatehouse.plans import audit_jobs
from tests.compare import assert_same, duck
from tests.conftest import sf_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_update_bursts_match_reference_sql(spark, folder):
    data = sf_dir(folder)
    assert_same(audit_jobs.update_bursts(spark, data), duck(data), bursts_sql.UPDATE_BURSTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bursts_by_job_match_reference_sql(spark, folder):
    data = sf_dir(folder)
    assert_same(audit_jobs.update_bursts_by_job(spark, data), duck(data), bursts_sql.UPDATE_BURSTS_BY_JOB_SQL)


def test_gap_boundaries(spark):
    base = dt.datetime(2024, 1, 1)
    times = [0, 120, 241, 241, 361, 481.000001]
    df = spark.createDataFrame([(base + dt.timedelta(seconds=s),) for s in times], "completed_at timestamp")
    got = sorted((r.burst_start, r.n_updates) for r in bursts.bursts(df, "completed_at", 120).collect())
    # 0 and 120 are exactly one gap apart; 241 comes 121 s after 120; 481.000001 is just over a gap after 361.
    assert got == [(base, 2), (base + dt.timedelta(seconds=241), 3), (base + dt.timedelta(seconds=481.000001), 1)]


def test_per_job_bursts_cross_bucket_edges(spark):
    base = dt.datetime(2024, 1, 1, 0, 1, 59)
    rows = [("a", base), ("a", base + dt.timedelta(seconds=2)), ("a", base + dt.timedelta(seconds=500)),
            ("b", base + dt.timedelta(seconds=100))]
    df = spark.createDataFrame(rows, "job_name string, completed_at timestamp")
    got = sorted((r.job_name, r.n_updates) for r in bursts.bursts(df, "completed_at", 120, ["job_name"]).collect())
    assert got == [("a", 1), ("a", 2), ("b", 1)]
