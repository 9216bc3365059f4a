"""The scheduled gate run against a control store.

1. Check the deployed job ids (`registry_check`) and report the jobs without a
   usable one; by default they stop the run before anything is evaluated.
2. As the store's only writer, decide every recent pair and freeze the
   decisions in the checkpoint folder, so the append below cannot change them.
3. Append the 'ready' pairs to the ledger, stamped with `as_of` and `run_id`.
   A pair already in the ledger is never appended again, so a rerun adds
   nothing and a run stopped before its append can simply be rerun.
4. After the append, report the breached pairs; the run then fails.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.dates import instant
from gatehouse.operators import gate, registry, sla
from gatehouse.sources.control_store import ControlStore
from gatehouse.sources.warehouse import frozen


class SlaBreach(RuntimeError):
    """Raised after the append when some pairs missed their deadline; carries
    the per-job alert summary for the failure notification."""

    def __init__(self, message: str, summary: list[dict]):
        super().__init__(message)
        self.summary = summary


class UnusableJobIds(RuntimeError):
    """Raised before evaluation when a silver job has no usable deployed id."""


@dataclass
class GateRunResult:
    released: DataFrame
    n_breaches: int
    message: str
    unusable_ids: list[str]
    alert_summary: list[dict]


def run_gate(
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
    """Release every ready pair once and report breaches.

    Silver jobs without a usable id fail the run before it evaluates anything;
    with `strict_ids` False they are only reported, and hold nothing back."""
    now = instant(as_of)
    unusable: list[str] = []
    if job_registry is not None:
        bad = registry.registry_check(manifest, job_registry, env).where(F.col("status") != "ok")
        unusable = sorted(r["silver_job"] for r in bad.select("silver_job").collect())
        if unusable and strict_ids:
            raise UnusableJobIds(f"silver jobs without a usable job id in {env}: {unusable}")
    with store.writer():
        decisions = frozen(
            gate.gate_decisions(store.completion(), store.ledger(), manifest, now, lookback_days)
        )
        released = store.append_releases(gate.ready_batches(decisions), now, run_id)
        breaches = gate.sla_breaches(decisions)
        report = sla.sla_breach_report(breaches).first()
        summary = []
        if report["n_breaches"]:
            # One row per breached silver job: bounded by the manifest, sent with the alert.
            summary = [r.asDict() for r in sla.sla_alert_report(breaches).orderBy("silver_job").collect()]
    if report["n_breaches"] and fail_on_breach:
        raise SlaBreach("SLA breach: " + report["message"], summary)
    return GateRunResult(released, report["n_breaches"], report["message"], unusable, summary)
