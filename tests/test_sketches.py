import math

import pytest
from pyspark.sql import functions as F

from gatehouse.plans import audit_jobs, table_jobs
from gatehouse.plans.zone_totals import ZoneTotals, apply_increment, catch_up, pickup_dates
from gatehouse.operators.trips import fare_by_zip
from gatehouse.functions.dates import utc_date
from tests.compare import duck, norm
from tests.conftest import sf_dir


def _within(value, ordered, q):
    n = len(ordered)
    lo = min(max(math.ceil((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return ordered[lo - 1] - 1e-6 <= value <= ordered[hi - 1] + 1e-6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fare_quantiles_within_rank_error(spark, folder):
    data = sf_dir(folder)
    groups = {}
    for zip_, fare in duck(data).execute(
        "SELECT pickup_zip, fare_amount FROM taxi_trips WHERE fare_amount IS NOT NULL"
    ).fetchall():
        groups.setdefault(zip_, []).append(fare)
    rows = table_jobs.approx_zip_fare_quantiles(spark, data).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[r.pickup_zip])
        assert r.n_fares == len(values)
        assert _within(r.median_fare, values, 0.5) and _within(r.p90_fare, values, 0.9)


def test_latency_quantiles_within_rank_error(spark):
    data = sf_dir("sf0.01")
    from gatehouse.operators.completion_sql import VALID_CALLS

    sql = "WITH" + VALID_CALLS + """
    SELECT job_name, (epoch_us(completed_at) - CAST(batch_date - DATE '1970-01-01' AS BIGINT) * 86400000000) / 1e6
    FROM calls WHERE status = 'success'"""
    groups = {}
    for job, latency in duck(data).execute(sql).fetchall():
        groups.setdefault(job, []).append(latency)
    rows = audit_jobs.completion_latency_quantiles(spark, data).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[r.job_name])
        assert r.n_calls == len(values)
        assert _within(r.p50_seconds, values, 0.5) and _within(r.p95_seconds, values, 0.95)


def test_distinct_runs_within_five_percent(spark):
    data = sf_dir("sf0.01")
    exact = dict(duck(data).execute(
        "SELECT job_name, count(DISTINCT run_id) FROM load_outcomes GROUP BY job_name").fetchall())
    for r in audit_jobs.approx_distinct_runs(spark, data).collect():
        assert abs(r.runs_estimate - exact[r.job_name]) <= 0.05 * exact[r.job_name]


def test_zone_totals_match_after_every_increment(spark, scratch):
    trips = spark.read.parquet(sf_dir("sf0.001") + "/taxi_trips.parquet")
    store = ZoneTotals(spark, scratch)
    dates = pickup_dates(trips)
    bag = lambda df: sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)
    catch_up(store, trips, dates[-3])
    assert bag(store.totals()) == bag(fare_by_zip(trips.where(utc_date("tpep_pickup_datetime") <= dates[-3])))
    for d in dates[-2:]:
        apply_increment(store, trips, d)
        assert bag(store.totals()) == bag(fare_by_zip(trips.where(utc_date("tpep_pickup_datetime") <= d)))
    apply_increment(store, trips, dates[-1])
    assert bag(store.totals()) == bag(fare_by_zip(trips))


def test_zone_totals_hold_trips_without_a_pickup_time(spark, scratch):
    trips = spark.read.parquet(sf_dir("sf0.001") + "/taxi_trips.parquet").limit(50)
    trips = trips.unionByName(trips.withColumn("tpep_pickup_datetime", F.lit(None).cast("timestamp")))
    store = ZoneTotals(spark, scratch)
    bag = lambda df: sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)
    assert bag(catch_up(store, trips)) == bag(fare_by_zip(trips))
    assert store.applied() == pickup_dates(trips) and store.applied()[0] is None
    assert bag(apply_increment(store, trips, None)) == bag(fare_by_zip(trips))
