"""Command line: run a job over a folder of tables and show its rows.

    python -m gatehouse list
    python -m gatehouse run gate_decisions /data/load_audit --as-of 2026-10-31T23:30:00Z
    python -m gatehouse preview /data/load_audit --catalog spark_catalog --schema landing
    python -m gatehouse record /stores/control /data/load_audit
    python -m gatehouse gate /stores/control /data/load_audit --run-id run-42 --env prod

`record` applies the folder's load_outcomes to the control store; `gate` runs
the scheduled gate against the store with the folder's dependency_manifest
and job_registry, releases ready pairs, prints the breach report and exits
with status 1 when anything is breached (2 when job ids are unusable).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from gatehouse.plans import (
    audit_jobs,
    completion_jobs,
    control_jobs,
    forecast_jobs,
    gate_jobs,
    history_jobs,
    ingest_jobs,
    refresh_jobs,
    registry_jobs,
    table_jobs,
)
from gatehouse.plans.gate_run import SlaBreach, UnusableJobIds
from gatehouse.plans.inputs import LoadAuditInputs
from gatehouse.sources.control_store import ControlStore

JOB_MODULES = (
    gate_jobs, completion_jobs, audit_jobs, table_jobs, registry_jobs, ingest_jobs, history_jobs, forecast_jobs,
)


def read_only_jobs() -> dict:
    """Public (spark, data_dir) functions of the read-only job modules."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gatehouse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and show its rows")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--as-of", dest="as_of")
    run.add_argument("--rows", type=int, default=20)
    preview = sub.add_parser("preview", help="show five trips after setting default catalog and schema")
    preview.add_argument("data_dir")
    preview.add_argument("--catalog", default="spark_catalog")
    preview.add_argument("--schema", default="landing")
    record = sub.add_parser("record", help="apply logged completion calls to a control store")
    record.add_argument("store")
    record.add_argument("data_dir")
    gate_cmd = sub.add_parser("gate", help="run the scheduled gate against a control store")
    gate_cmd.add_argument("store")
    gate_cmd.add_argument("data_dir")
    gate_cmd.add_argument("--run-id", required=True)
    gate_cmd.add_argument("--as-of", dest="as_of")
    gate_cmd.add_argument("--lookback-days", type=int, default=3)
    gate_cmd.add_argument("--env", default="prod")
    gate_cmd.add_argument("--allow-unusable-ids", action="store_true")
    args = parser.parse_args(argv)

    jobs = read_only_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    spark = SparkSession.builder.appName(f"gatehouse-{args.command}").getOrCreate()
    if args.command == "preview":
        refresh_jobs.trips_preview(spark, args.data_dir, args.catalog, args.schema).show()
        return
    if args.command in ("record", "gate"):
        store = ControlStore(spark, args.store)
        store.init()
        inputs = LoadAuditInputs(spark, args.data_dir)
        if args.command == "record":
            control_jobs.record_completions(store, inputs.log)
            return
        as_of = args.as_of or dt.datetime.now(dt.timezone.utc)
        try:
            result = control_jobs.gate_run(
                store, inputs.manifest, as_of, args.run_id, args.lookback_days, inputs.registry, args.env,
                strict_ids=not args.allow_unusable_ids,
            )
        except UnusableJobIds as err:
            print(err)
            raise SystemExit(2)
        except SlaBreach as err:
            print(err)
            raise SystemExit(1)
        result.released.show(truncate=False)
        return
    fn = jobs[args.job]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    fn(spark, args.data_dir, **kwargs).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
