"""The daily table refresh: trip copies and the zone totals derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators.trips import fare_by_zip
from gatehouse.plans.inputs import LoadAuditInputs
from gatehouse.sources.catalog import attach_folder, materialize, table_scan, use_defaults
from gatehouse.sources.warehouse import scratch_path


def materialize_chain(trips: DataFrame, source_table: str, derived_table: str, root: str | None = None) -> DataFrame:
    """Store the trips as `source_table`, then store zone totals read back
    from that stored table as `derived_table`, and return the stored totals.
    The derived table reads the stored source, so refreshing the source and
    then the chain gives the totals of the new rows."""
    spark = trips.sparkSession
    materialize(trips, source_table, f"{root}/{source_table}" if root else None)
    totals = fare_by_zip(spark.read.table(source_table))
    return materialize(totals, derived_table, f"{root}/{derived_table}" if root else None)


def trips_refresh(
    trips: DataFrame,
    first_copy: str,
    second_copy: str,
    zone_totals: str,
    root: str | None = None,
) -> DataFrame:
    """Refresh three stored tables: two full copies of the trips and the zone
    totals built from the first copy after it is refreshed. Each refresh
    replaces the previous contents. Returns the stored zone totals."""
    loc = (lambda n: f"{root}/{n}") if root else (lambda n: None)
    materialize(trips, first_copy, loc(first_copy))
    materialize(trips, second_copy, loc(second_copy))
    spark = trips.sparkSession
    return materialize(fare_by_zip(spark.read.table(first_copy)), zone_totals, loc(zone_totals))


def _names(spark: SparkSession, label: str) -> tuple[str, str]:
    root = scratch_path(spark, label)
    prefix = root.rsplit("/", 1)[-1].replace("-", "_")
    return root, prefix


def trips_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the trip copies and zone totals from a folder's trips, into a
    fresh location under the shared folder."""
    root, prefix = _names(spark, "trips-refresh")
    trips = LoadAuditInputs(spark, data_dir).trips
    return trips_refresh(trips, f"{prefix}_trips", f"{prefix}_trips_copy", f"{prefix}_zones", root)


def materialize_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a folder's trips and the zone totals derived from the stored copy."""
    root, prefix = _names(spark, "zone-chain")
    trips = LoadAuditInputs(spark, data_dir).trips
    return materialize_chain(trips, f"{prefix}_trips", f"{prefix}_zones", root)


def materialize_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a folder's trips as a named table and read it back."""
    root, prefix = _names(spark, "trips-table")
    return materialize(LoadAuditInputs(spark, data_dir).trips, f"{prefix}_trips", f"{root}/trips")


def table_scan_job(spark: SparkSession, data_dir: str, catalog: str = "spark_catalog", schema: str = "landing") -> DataFrame:
    """Attach the folder's trips as `catalog.schema.taxi_trips` and read them
    by their short name under those defaults."""
    attach_folder(spark, data_dir, schema, ["taxi_trips"])
    return table_scan(spark, "taxi_trips", catalog, schema)


def trips_preview(spark: SparkSession, data_dir: str, catalog: str = "spark_catalog", schema: str = "landing",
                  n: int = 5) -> DataFrame:
    """The command-line preview: set default catalog and schema, read the
    trips table by its full name and take five rows in no set order."""
    attach_folder(spark, data_dir, schema, ["taxi_trips"])
    use_defaults(spark, catalog, schema)
    return spark.read.table(f"{catalog}.{schema}.taxi_trips").limit(n)
