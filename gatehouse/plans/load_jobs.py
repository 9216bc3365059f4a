"""Writing file loads: uploaded trip files into the bronze trips table, with
quarantine tables and one audited completion call per business date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.dates import instant, instant_column
from gatehouse.operators.completion import FAILED, SUCCESS
from gatehouse.operators.gate import date_list
from gatehouse.plans.control_jobs import record_completion
from gatehouse.plans.inputs import LoadAuditInputs
from gatehouse.sources import landing
from gatehouse.sources.control_store import ControlStore
from gatehouse.sources.versions import VersionedTables, date_folder
from gatehouse.sources.warehouse import frozen, scratch_path

DEFAULT_JOB = "bronze_taxi_trips"
DEFAULT_TABLE = "taxi_trips"
BRONZE = "trips"
BRONZE_SCHEMA = "path string, " + landing.LOADED_SCHEMA
OUTCOME_SCHEMA = "batch_date date, job_name string, table_name string, status string, row_count long"


class LoadFailed(RuntimeError):
    """Raised after recording when some business dates failed to load."""


def bronze_trips(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The loaded trip records with the `path` of the upload each came from."""
    return VersionedTables(spark, bronze_path).read(BRONZE, BRONZE_SCHEMA)


def write_bronze(loaded: DataFrame, paths: DataFrame, bronze_path: str) -> dict[dt.date | None, int]:
    """Put loaded records in the bronze table in place of all rows that earlier
    uploads of `paths` left there, also where the new upload has no good record.

    All other rows stay, and only the business dates of the paths are written. The
    change is published at once. Returns the records loaded per business date,
    counted while they were written."""
    tables = VersionedTables(loaded.sparkSession, bronze_path)
    paths = paths.select("path").distinct()
    # The calendar bounds the number of dates.
    dates = [row[0] for row in paths.select(landing.upload_date(F.col("path"))).distinct().collect()]
    if not dates:
        return {}
    with tables.lease.held():
        contents = tables.contents().get(BRONZE, {})
        stored = tables.read(BRONZE, BRONZE_SCHEMA, only={f: contents[f] for f in map(date_folder, dates) if f in contents})
        written = Observation("records loaded")
        counts = [F.count_if(F.col("is_new") & F.col("batch_date").eqNullSafe(F.lit(d))).alias(str(d)) for d in dates]
        kept = stored.join(paths, "path", "left_anti").withColumn("is_new", F.lit(False))
        rows = loaded.select(*stored.columns, F.lit(True).alias("is_new")).unionByName(kept)
        new = tables.replace_dates(BRONZE, rows.observe(written, *counts).drop("is_new"), dates)
    counted = written.get if new else {}  # nothing is counted where nothing is written
    return {d: counted.get(str(d), 0) for d in dates}


def _quarantine(store: ControlStore, read: DataFrame) -> None:
    store.quarantine("trip_files", landing.bad_files(read), "file_id")
    records = landing.bad_records(read).withColumn("_id", F.concat_ws("#", "file_id", "record_no"))
    store.quarantine("trip_records", records, "_id")


def load_uploads(store: ControlStore, files: DataFrame, bronze_path: str) -> DataFrame:
    """Load the latest upload of each path: good records to the bronze table,
    bad records and whole bad files to quarantine tables. Every body is parsed
    once. Returns all that was read, with the problems (see `landing.read_uploads`)."""
    read = frozen(landing.read_uploads(files))
    _quarantine(store, read)
    write_bronze(read.where(F.col("problem").isNull()), files, bronze_path)
    return read


def load_landing(store: ControlStore, files: DataFrame, bronze_path: str) -> DataFrame:
    """Load uploads as `load_uploads` does and return the loaded records."""
    return landing.loaded_records(load_uploads(store, files, bronze_path))


def landing_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a folder's uploaded trip files into a fresh bronze table under the
    shared folder, with its quarantine tables."""
    root = scratch_path(spark, "trip-ingest")
    return load_landing(ControlStore(spark, root), LoadAuditInputs(spark, data_dir).landing, f"{root}/bronze_trips")


def audited_load(
    store: ControlStore,
    load: Callable[[], int],
    job_name: str,
    table_name: str,
    batch_date: str,
    run_id: str | None = None,
) -> int:
    """Run any table's load and record its outcome as a completion.

    `load` writes the table and returns the number of rows written. When it
    raises, 'failed' is recorded first and the error is raised again."""
    call = {"job_name": job_name, "table_name": table_name, "batch_date": batch_date, "run_id": run_id}
    try:
        rows = load()
    except Exception:
        record_completion(store, status="failed", **call)
        raise
    record_completion(store, status="success", row_count=rows, **call)
    return rows


def record_outcomes(store: ControlStore, outcomes: DataFrame, run_id: str, as_of: dt.datetime | str | None = None) -> None:
    """Record load outcomes (batch_date, job_name, table_name, status, row_count) as completions."""
    now = instant(as_of) if as_of is not None else dt.datetime.now(dt.timezone.utc)
    store.replace(
        outcomes.select(
            "*",
            F.lit(None).cast("long").alias("source_version"),
            F.lit(run_id).cast("string").alias("run_id"),
            instant_column(now).alias("completed_at"),
        )
    )


def audited_ingest(
    store: ControlStore,
    files: DataFrame,
    bronze_path: str,
    run_id: str,
    as_of: dt.datetime | str | None = None,
    job_name: str = DEFAULT_JOB,
    table_name: str = DEFAULT_TABLE,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Load every business date's trip files as one load per date and record
    its outcome as a completion: 'success' with the rows loaded when no file of
    the date was quarantined whole, else 'failed' with no row count. Successful
    dates are written to the bronze table. Returns one row per date: batch_date,
    job_name, table_name, status, row_count. When a date failed, `LoadFailed` is
    raised after everything is recorded; when reading or writing itself raises,
    every date is recorded as failed and the error is raised again."""
    dated = files.where(landing.upload_date(F.col("path")).isNotNull())
    dates = date_list(dated.select(landing.upload_date(F.col("path")).alias("batch_date")))

    def record(rows: dict[dt.date, int]) -> DataFrame:
        """Dates without a number of rows have failed."""
        calls = [(day, job_name, table_name, SUCCESS if day in rows else FAILED, rows.get(day)) for day in dates]
        outcome = files.sparkSession.createDataFrame(calls, OUTCOME_SCHEMA)
        record_outcomes(store, outcome, run_id, as_of)
        return outcome

    try:
        read = frozen(landing.read_uploads(files))
        bad = set(date_list(read.where(F.col("problem") != landing.BAD_RECORD)))
        whole = [day for day in dates if day not in bad]
        good = read.where(F.col("problem").isNull() & F.col("batch_date").isin(whole))
        loaded = write_bronze(good, dated.where(landing.upload_date(F.col("path")).isin(whole)), bronze_path)
        _quarantine(store, read)
    except Exception:
        record({})
        raise
    outcome = record(loaded)
    if bad and raise_on_failure:
        raise LoadFailed(f"{len(bad)} business dates failed to load")
    return outcome


def audited_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a folder's uploaded trip files date by date into a fresh store
    under the shared folder, record each date's outcome, and return the
    outcomes instead of raising."""
    inputs = LoadAuditInputs(spark, data_dir)
    root = scratch_path(spark, "audited-ingest")
    store = ControlStore(spark, root)
    store.init()
    return audited_ingest(store, inputs.landing, f"{root}/bronze_trips", run_id="audited-ingest",
                          as_of=None, raise_on_failure=False)
