"""Properties of the physical plans: filters reach the scans, no Python
runs in the gate, no nested-loop joins, and the number of Spark jobs does
not grow with the manifest."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from gatehouse.operators import gate
from gatehouse.operators.completion import COMPLETION_SCHEMA, last_calls, replace_rows
from gatehouse.plans import gate_jobs, table_jobs
from gatehouse.plans.inputs import LoadAuditInputs
from gatehouse.streaming.sources import LOG_SCHEMA
from tests.conftest import sf_dir


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_gate_plan_reads_only_recent_dates_without_python(spark):
    plan = executed_plan(gate_jobs.gate_decisions(spark, sf_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    for table in ("load_outcomes", "control_state", "release_ledger"):
        line = next(s for s in scans if f"{table}.parquet" in s)
        assert "GreaterThanOrEqual(batch_date" in line or "In(batch_date" in line, line
    for bad in ("ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_trip_scans_read_only_needed_columns(spark):
    plan = executed_plan(table_jobs.fare_by_zip(spark, sf_dir("sf0.01")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<fare_amount:double,pickup_zip:int>" in scan
    assert "partial_sum" in plan


def _jobs_for(spark, fn):
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "count jobs")
    try:
        fn()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_gate_job_count_does_not_grow_with_the_manifest(spark):
    inputs = LoadAuditInputs(spark, sf_dir("sf0.001"))
    now = inputs.clock(None)
    small = inputs.manifest
    wide = small
    for i in range(20):
        wide = wide.unionByName(small.withColumn("silver_job", F.concat(F.col("silver_job"), F.lit(f"_{i}"))))

    def run(manifest):
        def go():
            start = gate.lookback_start(now, 3)
            gate.gate_decisions(inputs.completion(start), inputs.ledger, manifest, now, 3,
                                inputs.dates_since(start)).write.format("noop").mode("overwrite").save()
        return go

    assert _jobs_for(spark, run(wide)) == _jobs_for(spark, run(small))


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_applying_calls_shuffles_them_and_the_table_once(spark):
    day = dt.date(2026, 9, 1)
    log = spark.createDataFrame([(n, "2026-09-01", "a", "t", status, None, None, None, None) for n, status in enumerate(["failed", "success"])], LOG_SCHEMA)
    stored = spark.createDataFrame([(day, job, table, "old", None, None, None, None) for job, table in [("a", "t"), ("a", "t"), ("a", None), ("b", "t")]], COMPLETION_SCHEMA)
    last = last_calls(log)
    assert _shuffles(last) == 1
    new = replace_rows(stored, spark.createDataFrame(last.drop("seq").collect(), COMPLETION_SCHEMA))
    assert _shuffles(new) == 1
    got = {(r.job_name, r.table_name, r.status) for r in new.collect()}
    assert got == {("a", "t", "success"), ("a", None, "old"), ("b", "t", "old")}
