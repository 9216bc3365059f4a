"""Streams over trips and uploaded trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatehouse.functions.dates import iso_date
from gatehouse.operators.trips import CENTS
from gatehouse.sources import landing
from gatehouse.sources.control_store import ControlStore
from gatehouse.sources.warehouse import frozen


def trip_fare_stream(trips: DataFrame, target: str, checkpoint: str, available_now: bool = False,
                     interval: str = "60 seconds") -> StreamingQuery:
    """Fare totals per pickup ZIP kept in the stream's state store.

    The partial sums live in the checkpointed state (exact decimals), so a
    restart counts no trip twice; each micro-batch overwrites `target` with
    the complete, current totals. The state holds one row per ZIP."""
    totals = trips.groupBy("pickup_zip").agg(F.sum(F.col("fare_amount").cast(CENTS)).alias("total_fare"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("pickup_zip", F.col("total_fare").cast("double").alias("total_fare")).write.mode(
            "overwrite"
        ).parquet(target)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def landing_file_stream(
    store: ControlStore, files: DataFrame, bronze_path: str, checkpoint: str, available_now: bool = False,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Load every upload once as it arrives, re-uploads included, with the
    same quarantine rules as the batch load. Each micro-batch writes its own
    `stream_batch=<id>` folder in overwrite mode, so a replayed batch
    replaces its own output instead of adding to it."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        read = frozen(landing.read_uploads(batch, latest_only=False))
        store.quarantine("trip_files", landing.bad_files(read), "file_id")
        records = landing.bad_records(read).withColumn("_id", F.concat_ws("#", "file_id", "record_no"))
        store.quarantine("trip_records", records, "_id")
        landing.loaded_records(read).write.mode("overwrite").parquet(f"{bronze_path}/stream_batch={batch_id}")

    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def loaded_trips(bronze_path: str, spark) -> DataFrame:
    """The records the landing stream has loaded so far."""
    return spark.read.schema(landing.LOADED_SCHEMA).parquet(bronze_path).select(*landing.LOADED_COLUMNS)


def update_bursts_stream(
    calls: DataFrame, target: str, checkpoint: str, gap: str = "120 seconds", lateness: str = "20 minutes",
    available_now: bool = False, interval: str = "60 seconds",
) -> StreamingQuery:
    """Per bronze job, group valid calls into bursts that end after `gap`
    without a call, emitting each burst once it is closed.

    `completed_at` may trail arrival order by up to 15 minutes, so the
    watermark allows `lateness` (20 minutes) and no call is dropped as late.
    Copies of a call (same seq) are dropped within the watermark. Each job's
    sessions are kept in the checkpointed state store, so a restart changes
    nothing. Bursts are appended to the Parquet folder `target`."""
    valid = (
        calls.where(iso_date(F.col("batch_date")).isNotNull())
        .withWatermark("completed_at", lateness)
        .dropDuplicatesWithinWatermark(["seq"])
    )
    bursts = valid.groupBy("job_name", F.session_window("completed_at", gap).alias("s")).agg(
        F.min("completed_at").alias("burst_start"),
        F.max("completed_at").alias("burst_end"),
        F.count(F.lit(1)).alias("n_updates"),
    )
    out = bursts.select("job_name", "burst_start", "burst_end", "n_updates")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", target).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
