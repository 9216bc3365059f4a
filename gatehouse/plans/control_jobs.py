"""Jobs that write the control tables of a `ControlStore`."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.dates import instant, iso_date
from gatehouse.operators import gate
from gatehouse.operators.audits import call_reasons
from gatehouse.operators.completion import COMPLETION_SCHEMA
from gatehouse.plans.gate_run import GateRunResult, run_gate
from gatehouse.sources.control_store import ControlStore


def record_completions(store: ControlStore, log: DataFrame) -> DataFrame:
    """Apply logged calls to the completion table.

    Calls with an invalid business date go to the 'calls' quarantine table
    with their seq and change nothing; for every other key the highest-seq
    call replaces the stored rows. Only dates that received valid calls are
    rewritten, and a rerun changes nothing. Returns the completion table."""
    with store.writer():
        invalid = log.where(iso_date(F.col("batch_date")).isNull())
        store.quarantine("calls", invalid, "seq")
        store.apply_calls(log)
    return store.completion()


def record_completion(
    store: ControlStore,
    job_name: str,
    table_name: str,
    batch_date: str,
    status: str,
    row_count: int | None = None,
    source_version: int | None = None,
    run_id: str | None = None,
    completed_at: dt.datetime | str | None = None,
) -> DataFrame:
    """Record one load's outcome, as the last task of a bronze job does.

    The row replaces all stored rows of its business date, job and table,
    whatever their outcome or time; arguments left out are stored as null, the
    time as now. `batch_date` must be YYYY-MM-DD naming a real date, else
    ValueError is raised and nothing is written. Returns the completion table."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", batch_date):
        raise ValueError(f"not a YYYY-MM-DD date: {batch_date!r}")
    day = dt.date.fromisoformat(batch_date)
    when = instant(completed_at) if completed_at is not None else dt.datetime.now(dt.timezone.utc)
    row = (day, job_name, table_name, status, row_count, source_version, run_id, when)
    store.replace(store.spark.createDataFrame([row], COMPLETION_SCHEMA))
    return store.completion()


def screen_calls(store: ControlStore, log: DataFrame) -> DataFrame:
    """Screen calls before they are applied: calls breaking a completion-table
    rule go to the 'call_audit' quarantine table with all their reasons (once
    per seq); the other calls are returned unchanged."""
    flagged = call_reasons(log)
    store.quarantine("call_audit", flagged.where(F.size("reasons") > 0), "seq")
    return flagged.where(F.size("reasons") == 0).drop("reasons")


def rebuild_control_table(store: ControlStore, log: DataFrame) -> DataFrame:
    """Replace the whole completion table with the one the log alone gives."""
    return store.rebuild(log)


def completion_table_versions(store: ControlStore, log: DataFrame) -> DataFrame:
    """Apply logged calls date by date, each as a version of its own, and return
    the versions of the store (see `ControlStore.history`). Calls with an invalid
    business date are quarantined."""
    with store.writer():
        store.quarantine("calls", log.where(iso_date(F.col("batch_date")).isNull()), "seq")
        store.apply_by_date(log)
    return store.history()


def control_tables_init(store: ControlStore) -> DataFrame:
    """Create missing control tables, keeping existing rows; (table, n_rows)."""
    return store.init()


def trigger_append(
    store: ControlStore,
    manifest: DataFrame,
    as_of: dt.datetime | str,
    run_id: str,
    lookback_days: int = gate.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Append the ready pairs to the ledger and return the whole ledger."""
    with store.writer():
        decisions = gate.gate_decisions(store.completion(), store.ledger(), manifest, as_of, lookback_days)
        store.append_releases(gate.ready_batches(decisions), as_of, run_id)
    return store.ledger()


def gate_run(
    store: ControlStore,
    manifest: DataFrame,
    as_of: dt.datetime | str,
    run_id: str,
    lookback_days: int = gate.DEFAULT_LOOKBACK_DAYS,
    job_registry: DataFrame | None = None,
    env: str = "prod",
    strict_ids: bool = True,
    fail_on_breach: bool = True,
) -> GateRunResult:
    """The scheduled gate run; see `gatehouse.plans.gate_run`."""
    return run_gate(store, manifest, as_of, run_id, lookback_days, job_registry, env, strict_ids, fail_on_breach)
