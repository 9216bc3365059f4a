"""Fare totals per pickup ZIP kept up to date one pickup date at a time.

The store holds one partition per applied pickup date with that date's totals
per ZIP, and the totals over all dates are summed up when they are read. A
date's partition is written whole, so applying a date again, or after a run
that was stopped while writing, gives the same totals. Trips without a pickup
time are an increment of their own, with null as its date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.dates import utc_date
from gatehouse.operators.gate import date_list
from gatehouse.operators.trips import CENTS
from gatehouse.plans.inputs import LoadAuditInputs
from gatehouse.sources.files import path_exists
from gatehouse.sources.warehouse import scratch_path

TOTALS_SCHEMA = "pickup_zip int, total_fare decimal(38,2), pickup_date date"


def _dates(days: DataFrame) -> list[dt.date | None]:
    """The distinct batch_date values in order, null first."""
    missing = not days.where(F.col("batch_date").isNull()).isEmpty()
    return [None] * missing + date_list(days)


class ZoneTotals:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/zone_totals"

    def _stored(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], TOTALS_SCHEMA)
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(self.path)

    def totals(self) -> DataFrame:
        """(pickup_zip, total_fare) over all applied dates."""
        return self._stored().groupBy("pickup_zip").agg(F.sum("total_fare").cast("double").alias("total_fare"))

    def applied(self) -> list[dt.date | None]:
        return _dates(self._stored().select(F.col("pickup_date").alias("batch_date")))

    def apply(self, trips: DataFrame, dates: list[dt.date | None]) -> None:
        """Store the totals of the given pickup dates, replacing what is there for them."""
        if not dates:
            return
        day = utc_date("tpep_pickup_datetime")
        chosen = day.isin([d for d in dates if d is not None]) | (day.isNull() & F.lit(None in dates))
        totals = (
            trips.where(chosen)
            .groupBy("pickup_zip", day.alias("pickup_date"))
            .agg(F.sum(F.col("fare_amount").cast(CENTS)).cast("decimal(38,2)").alias("total_fare"))
        )
        (
            totals.hint("rebalance", "pickup_date").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("pickup_date").parquet(self.path)
        )


def pickup_dates(trips: DataFrame) -> list[dt.date | None]:
    return _dates(trips.select(utc_date("tpep_pickup_datetime").alias("batch_date")))


def apply_increment(store: ZoneTotals, trips: DataFrame, date: dt.date | None) -> DataFrame:
    """Apply one pickup date and return the totals."""
    store.apply(trips, [date])
    return store.totals()


def catch_up(store: ZoneTotals, trips: DataFrame, until: dt.date | None = None) -> DataFrame:
    """Apply every pickup date not applied yet (up to `until`) in one job."""
    done = set(store.applied())
    store.apply(trips, [d for d in pickup_dates(trips) if d not in done and (until is None or d is None or d <= until)])
    return store.totals()


def zone_totals_incremental(spark: SparkSession, data_dir: str, daily_tail: int = 3) -> DataFrame:
    """Build the totals for a folder's trips incrementally in a fresh store:
    all but the last `daily_tail` pickup dates in one catch-up, then the last
    dates one increment at a time. Equal to `fare_by_zip` over all trips."""
    trips = LoadAuditInputs(spark, data_dir).trips
    store = ZoneTotals(spark, scratch_path(spark, "zone-totals"))
    dates = pickup_dates(trips)
    tail = dates[-daily_tail:] if daily_tail else []
    if len(dates) > len(tail):
        catch_up(store, trips, dates[-len(tail) - 1])
    for d in tail:
        apply_increment(store, trips, d)
    return store.totals()
