"""Streaming readers over folders where new Parquet files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = (
    "seq bigint, batch_date string, job_name string, table_name string, status string, "
    "row_count bigint, source_version bigint, run_id string, completed_at timestamp"
)
TRIPS_SCHEMA = (
    "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, "
    "fare_amount double, pickup_zip int, dropoff_zip int"
)
LANDING_SCHEMA = "file_id bigint, path string, arrived_at timestamp, body string"


def parquet_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files of a folder, oldest first, as a stream."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def completion_log_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Completion calls as they are appended to the log folder."""
    return parquet_stream(spark, folder, LOG_SCHEMA, files_per_batch)
