"""The inputs the load-audit jobs share, read once per job from a folder."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from gatehouse.functions.dates import instant
from gatehouse.operators.completion import VALUES, apply_calls, completion_dates
from gatehouse.operators.gate import date_list
from gatehouse.sources.warehouse import read_table


@dataclass
class LoadAuditInputs:
    spark: SparkSession
    data_dir: str
    _dates: list[dt.date] | None = field(default=None, repr=False)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def log(self) -> DataFrame:
        return self.table("load_outcomes")

    @property
    def stored(self) -> DataFrame:
        return self.table("control_state")

    @property
    def ledger(self) -> DataFrame:
        return self.table("release_ledger")

    @property
    def manifest(self) -> DataFrame:
        return self.table("dependency_manifest")

    @property
    def registry(self) -> DataFrame:
        return self.table("job_registry")

    @property
    def trips(self) -> DataFrame:
        return self.table("taxi_trips")

    @property
    def landing(self) -> DataFrame:
        return self.table("landing_files")

    def completion(self, since: dt.date | None = None, values: list[str] = VALUES) -> DataFrame:
        """The completion table: the stored table with the logged calls applied.
        `since` limits it to business dates on or after that date, `values` to
        some columns beside the key."""
        return apply_calls(self.stored, self.log, since.isoformat() if since else None, values)

    def completion_dates(self, since: dt.date | None = None) -> DataFrame:
        return completion_dates(self.stored, self.log, since.isoformat() if since else None)

    def business_dates(self) -> list[dt.date]:
        """Every business date of the completion table, gathered once per job.
        The list is bounded by the calendar, not by the data volume."""
        if self._dates is None:
            self._dates = date_list(self.completion_dates())
        return self._dates

    def dates_since(self, start: dt.date) -> list[dt.date]:
        """Business dates on or after `start`. Unless every date is gathered
        already, only the recent ones are read: the start reaches both scans."""
        if self._dates is not None:
            return [d for d in self._dates if d >= start]
        return date_list(self.completion_dates(start))

    def snapshot_clock(self) -> dt.datetime:
        """The instant a snapshot of the tables is evaluated at when the caller
        gives none: 00:00 UTC after the newest business date of the completion
        table, the close of the latest business day. Re-running a job over the
        same tables then gives the same answer, which the wall clock would not."""
        dates = self.business_dates()
        if not dates:
            return dt.datetime.now(dt.timezone.utc)
        newest = dates[-1]
        close = newest + dt.timedelta(days=1)
        return dt.datetime(close.year, close.month, close.day, tzinfo=dt.timezone.utc)

    def clock(self, as_of: dt.datetime | str | None) -> dt.datetime:
        return self.snapshot_clock() if as_of is None else instant(as_of)
