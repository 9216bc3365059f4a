"""Trip-table jobs over a folder of input tables (read only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators import sketches, trips
from gatehouse.operators.gate import date_list
from gatehouse.plans.inputs import LoadAuditInputs
from gatehouse.sources.warehouse import LOAD_AUDIT_TABLES, scratch_path

# The clickstream sessions job, which every manifest carries.
DEFAULT_SLICE_JOB = "silver_sessions"


def fare_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare totals per pickup ZIP over all trips."""
    return trips.fare_by_zip(LoadAuditInputs(spark, data_dir).trips)


def fare_by_zip_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and fare totals per pickup date and ZIP."""
    return trips.fare_by_zip_daily(LoadAuditInputs(spark, data_dir).trips)


def zip_fare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare statistics per pickup ZIP."""
    return trips.zip_fare_stats(LoadAuditInputs(spark, data_dir).trips)


def trips_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the trips that fail a quality check, with every reason, in a
    fresh table under the shared folder. Returns the quarantine table."""
    path = scratch_path(spark, "flagged-trips")
    trips.trips_quality_audit(LoadAuditInputs(spark, data_dir).trips).write.parquet(path)
    return spark.read.parquet(path)


def trips_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips with their copy counts."""
    return trips.trips_dedup(LoadAuditInputs(spark, data_dir).trips)


def released_trip_slice(spark: SparkSession, data_dir: str, silver_job: str = DEFAULT_SLICE_JOB) -> DataFrame:
    """The trips a released silver job reads: those on its released dates."""
    i = LoadAuditInputs(spark, data_dir)
    released = i.ledger.where(F.col("silver_job") == F.lit(silver_job))
    return trips.released_trip_slice(i.trips, date_list(released))


def table_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n trips in a repeatable order."""
    return trips.table_preview(LoadAuditInputs(spark, data_dir).trips, n)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each input table. Each count reads Parquet footers and row
    groups of one table; the union of one-row counts needs no shuffle."""
    i = LoadAuditInputs(spark, data_dir)
    counts = [
        i.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table"), "n_rows")
        for name in LOAD_AUDIT_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def approx_zip_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile fare per pickup ZIP."""
    return sketches.approx_zip_fare_quantiles(LoadAuditInputs(spark, data_dir).trips)


def quarantine_flagged_trips(trips_df: DataFrame, target: str) -> DataFrame:
    """Write the trips failing a quality check, with their reasons, to the
    quarantine table at `target` (replacing it) and return what was written."""
    flagged = trips.trips_quality_audit(trips_df)
    flagged.write.mode("overwrite").parquet(target)
    return trips_df.sparkSession.read.parquet(target)
