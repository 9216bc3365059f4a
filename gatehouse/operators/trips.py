"""Taxi-trip tables: zone fare totals, per-date totals, statistics, quality
flags, duplicate collapsing and the slice a released silver job reads.

Fare sums are taken as decimal(38,2) so totals are exact to the cent, and
cast back to double at the end. Nulls in `pickup_zip` form their own group.
ZIP 10023 alone holds about a tenth of all pickups: every grouping here is a
hash aggregate with a map-side partial phase, so a hot ZIP costs one partial
row per task, never a skewed shuffle partition."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.dates import midnight_utc, utc_date

TRIP_COLUMNS = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "pickup_zip",
    "dropoff_zip",
]

CENTS = "decimal(12,2)"


def exact_fare_sum(col: str = "fare_amount") -> Column:
    """The sum of non-null fares, exact to the cent, as a double; null when
    the group has no non-null fare."""
    return F.sum(F.col(col).cast(CENTS)).cast("double")


def fare_by_zip(trips: DataFrame) -> DataFrame:
    """Fare totals per pickup ZIP over all trips, unfiltered."""
    return trips.groupBy("pickup_zip").agg(exact_fare_sum().alias("total_fare"))


def fare_by_zip_daily(trips: DataFrame) -> DataFrame:
    """Trips and fare totals per UTC pickup date and ZIP."""
    return trips.groupBy(utc_date("tpep_pickup_datetime").alias("pickup_date"), "pickup_zip").agg(
        F.count(F.lit(1)).alias("n_trips"), exact_fare_sum().alias("total_fare")
    )


def zip_fare_stats(trips: DataFrame) -> DataFrame:
    """Per pickup ZIP: trips, null and negative fares, and the sum, mean,
    minimum and maximum of the non-null fares."""
    fare = F.col("fare_amount")
    return trips.groupBy("pickup_zip").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(F.when(fare.isNull(), 1).otherwise(0)).cast("long").alias("n_null_fares"),
        F.sum(F.when(fare < 0, 1).otherwise(0)).cast("long").alias("n_negative_fares"),
        exact_fare_sum().alias("total_fare"),
        F.avg(fare).alias("avg_fare"),
        F.min(fare).alias("min_fare"),
        F.max(fare).alias("max_fare"),
    )


def trip_checks() -> list[tuple[str, Column]]:
    """The trip quality checks, in the alphabetical order of their names."""
    return [
        ("dropoff_before_pickup", F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime")),
        ("negative_fare", F.col("fare_amount") < 0),
        ("null_dropoff_zip", F.col("dropoff_zip").isNull()),
        ("null_fare", F.col("fare_amount").isNull()),
        ("null_pickup_zip", F.col("pickup_zip").isNull()),
        ("zero_distance", F.col("trip_distance") == 0),
    ]


def trip_reasons(trips: DataFrame) -> DataFrame:
    """Every trip with the sorted list of checks it fails."""
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in trip_checks()]))
    return trips.select(*TRIP_COLUMNS, reasons.alias("reasons"))


def trips_quality_audit(trips: DataFrame) -> DataFrame:
    """Trips failing at least one check, each with all its reasons; repeated
    rows appear as often as they occur. A narrow filter, no shuffle."""
    return trip_reasons(trips).where(F.size("reasons") > 0)


def trips_dedup(trips: DataFrame) -> DataFrame:
    """One row per distinct trip (nulls equal to nulls) with its copy count."""
    return trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def released_trip_slice(trips: DataFrame, released_dates: list[dt.date]) -> DataFrame:
    """Trips whose UTC pickup date is one of the released dates.

    The dates come from the ledger (a calendar-bounded list), so this is a
    narrow filter with no join. A range on the raw pickup time is added as
    well; it reaches the Parquet scan and skips row groups outside the span."""
    if not released_dates:
        return trips.select(*TRIP_COLUMNS).limit(0)
    lo, hi = min(released_dates), max(released_dates) + dt.timedelta(days=1)
    pickup = F.col("tpep_pickup_datetime")
    in_span = (pickup >= midnight_utc(F.lit(lo))) & (pickup < midnight_utc(F.lit(hi)))
    return trips.where(in_span & utc_date(pickup).isin(released_dates)).select(*TRIP_COLUMNS)


def released_slice(rows: DataFrame, business_date: Column, released_dates: list[dt.date]) -> DataFrame:
    """The rows of any table whose business date has been released; `business_date`
    is a date column or an expression that gives one."""
    return rows.where(business_date.isin(released_dates))


def table_preview(trips: DataFrame, n: int = 5) -> DataFrame:
    """The first n trips in a stated order (all columns ascending, nulls
    first): a top-n, planned as a bounded per-task sort, never a full sort."""
    return trips.orderBy(*[F.col(c).asc_nulls_first() for c in TRIP_COLUMNS]).limit(n)
