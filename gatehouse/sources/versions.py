"""Tables that change in whole, numbered versions.

  <root>/<table>/write=<id>/batch_date=<date>/*.parquet   rows, never changed once written
  <root>/versions/<number>                                which of them make up each table

A writer first writes the rows of the business dates it changes to a new
folder, then publishes a version that names them in place of, or beside, the
dates' earlier folders. The version file gets its name in one step, so readers
see all of a change or nothing, over all tables at once, and a writer stopped
at any point leaves the last version whole. Dates that a version doesn't change
are shared with the version before. Renaming must be atomic, as it is on HDFS."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gatehouse.sources.files import SharedFiles
from gatehouse.sources.lease import WriterLease

# Per table, the write folders that hold each date's rows.
Contents = dict[str, dict[str, list[str]]]


def by_date(df: DataFrame) -> DataFrame:
    """Cluster rows by business date before a partitioned write, so each date
    is written as few files; adaptive execution still splits a hot date."""
    return df.hint("rebalance", "batch_date")


def date_folder(date: dt.date | None) -> str:
    """The folder name of a business date's rows, or of rows without one."""
    return f"batch_date={'__HIVE_DEFAULT_PARTITION__' if date is None else date.isoformat()}"


class VersionedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.files = SharedFiles(spark)
        self.lease = WriterLease(self.files, f"{self.root}/leases")

    def numbers(self) -> list[int]:
        """The numbers of all published versions, ascending."""
        return [int(name) for name in self.files.names(f"{self.root}/versions")]

    def _version(self, number: int | None) -> dict[str, Any]:
        if number is None:
            number = max(self.numbers(), default=None)
        if number is None:
            return {"tables": {}, "note": {}}
        return json.loads(self.files.read(f"{self.root}/versions/{number:012d}"))

    def contents(self, number: int | None = None) -> Contents:
        """What makes up each table of a version, of the latest by default."""
        return self._version(number)["tables"]

    def note(self, number: int) -> dict[str, Any]:
        """What the writer noted about a version."""
        return self._version(number)["note"]

    def read(self, table: str, schema: str, number: int | None = None, only: dict[str, list[str]] | None = None) -> DataFrame:
        """A table as of a version, or of its folders in `only`."""
        dates = self.contents(number).get(table, {}) if only is None else only
        base = f"{self.root}/{table}"
        paths = [f"{base}/{write}/{date}" for date, writes in sorted(dates.items()) for write in writes]
        empty = self.spark.createDataFrame([], schema)
        if not paths:
            return empty
        return self.spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*empty.columns)

    def write(self, table: str, rows: DataFrame, dealt: bool = False) -> dict[str, list[str]]:
        """Write rows that no version holds yet; returns their folders by date.
        Rows that are `dealt` over tasks by date already aren't shuffled again."""
        write = f"write=w{uuid.uuid4().hex}"
        folder = f"{self.root}/{table}/{write}"
        (rows if dealt else by_date(rows)).write.partitionBy("batch_date").parquet(folder)
        return {name: [write] for name in self.files.names(folder) if name.startswith("batch_date=")}

    def replace_dates(self, table: str, rows: DataFrame, dates: list[dt.date | None]) -> dict[str, list[str]]:
        """Publish `rows` in place of all that a table holds for these business
        dates; other dates stay. Returns the folders written by date."""
        gone = {date_folder(date) for date in dates}
        with self.lease.held():
            written = self.write(table, rows)
            kept = {folder: own for folder, own in self.contents().get(table, {}).items() if folder not in gone}
            self.publish({table: kept | written})
        return written

    def publish(self, tables: Contents, **note: Any) -> int:
        """Publish `tables` as the next version, those it leaves out unchanged;
        returns its number."""
        with self.lease.held():
            number = max(self.numbers(), default=-1) + 1
            text = json.dumps({"tables": self.contents() | tables, "note": note})
            draft = f"{self.root}/drafts/{uuid.uuid4().hex}"
            self.files.create(draft, text)
            self.lease.check()
            if not self.files.move(draft, f"{self.root}/versions/{number:012d}"):
                raise RuntimeError(f"version {number} of {self.root} was published by another writer")
        return number
