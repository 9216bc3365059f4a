"""Silver tables: what released silver jobs build from the dates released to them.

Each table is kept in versions and built date by date, so building a date again
replaces that date's rows only, in any order, and a stopped build changes nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.dates import instant
from gatehouse.operators import gate
from gatehouse.operators.completion import FAILED, SUCCESS
from gatehouse.operators.trips import CENTS, released_slice
from gatehouse.plans.inputs import LoadAuditInputs
from gatehouse.plans.load_jobs import (
    DEFAULT_JOB,
    DEFAULT_TABLE,
    LoadFailed,
    bronze_trips,
    load_uploads,
    record_outcomes,
)
from gatehouse.sources import landing
from gatehouse.sources.control_store import ControlStore
from gatehouse.sources.versions import VersionedTables, date_folder
from gatehouse.sources.warehouse import frozen, scratch_path

FARES = "trip_fares"
FARES_JOB = "silver_trip_fares"
MANIFEST_SCHEMA = "silver_job string, requires array<string>, sla_hour_jst int, sla_minute_jst int"
FARES_SCHEMA = "batch_date date, pickup_zip int, n_trips bigint, total_fare double"

SALES = "sales"
SALES_SCHEMA = (
    "batch_date date, order_key bigint, line_number int, quantity double, extended_price double, "
    "customer_key bigint, customer_name string, market_segment string"
)
INVENTORY = "inventory"
INVENTORY_SCHEMA = (
    "batch_date date, warehouse_key bigint, part_key bigint, warehouse_name string, "
    "pieces_in double, pieces_out double, balance double"
)


def released_dates(ledger: DataFrame, silver_job: str) -> list[dt.date]:
    """The business dates released to a silver job; the calendar bounds their number."""
    return gate.date_list(ledger.where(F.col("silver_job") == silver_job))


def trip_fares(trips: DataFrame) -> DataFrame:
    """Trips and fares per business date and pickup ZIP, exact to the cent."""
    return trips.groupBy("batch_date", "pickup_zip").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum(F.col("fare_amount").cast(CENTS)).cast("double").alias("total_fare")
    )


def _load_outcomes(files: DataFrame, read: DataFrame) -> DataFrame:
    """One outcome per business date: success when any of its files could be read."""
    day = landing.upload_date(F.col("path")).alias("batch_date")
    uploads = files.select("path", day).distinct().groupBy("batch_date").agg(F.count(F.lit(1)).alias("n_files"))
    bad = landing.bad_files(read).select(day).groupBy("batch_date").agg(F.count(F.lit(1)).alias("n_bad"))
    n_loaded = landing.loaded_records(read).groupBy("batch_date").agg(F.count(F.lit(1)).alias("n_loaded"))
    succeeded = F.col("n_files") > F.coalesce("n_bad", F.lit(0))
    return uploads.join(bad, "batch_date", "left").join(n_loaded, "batch_date", "left").select(
        "batch_date",
        F.lit(DEFAULT_JOB).alias("job_name"),
        F.lit(DEFAULT_TABLE).alias("table_name"),
        F.when(succeeded, SUCCESS).otherwise(FAILED).alias("status"),
        F.when(succeeded, F.coalesce("n_loaded", F.lit(0))).cast("long").alias("row_count"),
    )


def landing_to_silver(
    store: ControlStore,
    files: DataFrame,
    bronze_path: str,
    silver_path: str,
    run_id: str,
    as_of: dt.datetime | str | None = None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """One ingest cycle: load uploaded trip files, record each business date's
    outcome, release complete dates to the fares job and build its table.

    Bad records and unreadable files are quarantined, as are files whose path
    names no business date. A date succeeds when any of its files can be read.
    Every step leaves what is done already as it is, so a cycle that was stopped
    is finished by the next one: dates released but not built are built then.
    When a date failed, `LoadFailed` is raised at the end. Returns the fare table."""
    spark = store.spark
    now = instant(as_of) if as_of is not None else dt.datetime.now(dt.timezone.utc)
    day = landing.upload_date(F.col("path"))
    undated = landing.latest_uploads(files.where(day.isNull())).select("file_id", "path", F.lit("no_business_date").alias("reason"))
    store.quarantine("trip_files", undated, "file_id")
    dated = files.where(day.isNotNull())
    outcomes = frozen(_load_outcomes(dated, load_uploads(store, dated, bronze_path)))
    record_outcomes(store, outcomes, run_id, now)

    manifest = spark.createDataFrame([(FARES_JOB, [DEFAULT_JOB], None, None)], MANIFEST_SCHEMA)
    with store.writer():
        recorded = gate.date_list(store.completion())
        lookback = max([(now.date() - min(recorded)).days, 0]) if recorded else 0
        decisions = frozen(gate.gate_decisions(store.completion(), store.ledger(), manifest, now, lookback))
        store.append_releases(gate.ready_batches(decisions), now, run_id)

    silver = VersionedTables(spark, silver_path)
    arrived, built = set(gate.date_list(outcomes)), silver.contents().get(FARES, {})
    due = [d for d in released_dates(store.ledger(), FARES_JOB) if d in arrived or date_folder(d) not in built]
    if due:
        trips = released_slice(bronze_trips(spark, bronze_path), F.col("batch_date"), due)
        silver.replace_dates(FARES, trip_fares(trips), due)
    failed = gate.date_list(outcomes.where(F.col("status") == FAILED))
    if failed and raise_on_failure:
        raise LoadFailed(f"{len(failed)} business dates failed to load: {', '.join(map(str, failed))}")
    return silver.read(FARES, FARES_SCHEMA)


def landing_to_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first ingest cycle over a folder's uploaded trip files, with fresh
    tables under the shared folder; failed dates are recorded, not raised."""
    root = scratch_path(spark, "landing-to-silver")
    store = ControlStore(spark, f"{root}/control")
    store.init()
    files = LoadAuditInputs(spark, data_dir).landing
    return landing_to_silver(store, files, f"{root}/bronze", f"{root}/silver", "first-cycle", raise_on_failure=False)


def silver_sales(orders: DataFrame, lines: DataFrame, customers: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The order lines of released business dates with their customers.

    `orders` carry their business date as `batch_date`. Repeated lines stay
    repeated; lines without an order are left out, unknown customers are null."""
    released = released_slice(orders, F.col("batch_date"), dates).select("batch_date", "o_orderkey", "o_custkey")
    names = customers.select("c_custkey", F.col("c_name").alias("customer_name"), F.col("c_mktsegment").alias("market_segment"))
    joined = lines.join(released, F.col("l_orderkey") == F.col("o_orderkey")).join(names, F.col("o_custkey") == F.col("c_custkey"), "left")
    return joined.select(
        "batch_date",
        F.col("l_orderkey").cast("long").alias("order_key"),
        F.col("l_linenumber").cast("int").alias("line_number"),
        F.col("l_quantity").cast("double").alias("quantity"),
        F.col("l_extendedprice").cast("double").alias("extended_price"),
        F.col("o_custkey").cast("long").alias("customer_key"),
        "customer_name",
        "market_segment",
    )


def build_silver_sales(
    silver_path: str,
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    ledger: DataFrame,
    silver_job: str,
    dates: list[dt.date] | None = None,
) -> DataFrame:
    """Build the sales table for the business dates released to a silver job,
    or for those of them in `dates`; returns the whole table."""
    silver = VersionedTables(orders.sparkSession, silver_path)
    due = [d for d in released_dates(ledger, silver_job) if dates is None or d in dates]
    if due:
        silver.replace_dates(SALES, silver_sales(orders, lines, customers, due), due)
    return silver.read(SALES, SALES_SCHEMA)


def build_silver_inventory(
    silver_path: str,
    movements: DataFrame,
    warehouses: DataFrame,
    ledger: DataFrame,
    silver_job: str,
    dates: list[dt.date] | None = None,
) -> DataFrame:
    """Build daily stock movements and running balances for the business dates
    released to a silver job, or for those of them in `dates`; returns the whole table.

    `movements` have batch_date, warehouse_key, part_key, pieces_in and pieces_out,
    `warehouses` warehouse_key and warehouse_name. A balance covers all dates built
    so far up to its own, so building an earlier date late corrects the later ones.
    A warehouse and part have one row per date, which the calendar bounds."""
    silver = VersionedTables(movements.sparkSession, silver_path)
    due = [d for d in released_dates(ledger, silver_job) if dates is None or d in dates]
    if due:
        keys = ["warehouse_key", "part_key"]
        pieces = [F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in ("pieces_in", "pieces_out")]
        days = released_slice(movements, F.col("batch_date"), due).groupBy("batch_date", *keys).agg(*pieces)
        so_far = Window.partitionBy(*keys).orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        with silver.lease.held():
            stored = silver.read(INVENTORY, INVENTORY_SCHEMA).where(~F.col("batch_date").isin(due))
            later = gate.date_list(stored.where(F.col("batch_date") > F.lit(min(due))))
            rows = days.unionByName(stored.select(*days.columns)).withColumn(
                "balance", F.sum(F.col("pieces_in") - F.col("pieces_out")).over(so_far)
            )
            named = rows.where(F.col("batch_date") >= F.lit(min(due))).join(warehouses, "warehouse_key", "left")
            silver.replace_dates(INVENTORY, named.select("batch_date", *keys, "warehouse_name", "pieces_in", "pieces_out", "balance"), due + later)
    return silver.read(INVENTORY, INVENTORY_SCHEMA)
