"""The control tables under one storage root, partitioned by batch_date:

  completion   the completion table
  ledger       the release ledger
  applied      per completion key, the arrival number of the last logged call
               that was applied, so that an old call that arrives again never
               undoes a newer one

Parquet has no MERGE, so an upsert rewrites the business dates it touches: their
stored rows are carried over and the called keys replaced. All tables are
published together as one new version (see `gatehouse.sources.versions`), by one
writer at a time. A writer stopped at any point loses nothing, and running it
again ends in the same tables."""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.dates import instant_column
from gatehouse.operators.completion import (
    COMPLETION_COLUMNS,
    COMPLETION_SCHEMA,
    KEY,
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    dealt_by_date,
    last_calls,
    rebuild_completions,
    replace_rows,
    valid_calls,
)
from gatehouse.operators.gate import date_list
from gatehouse.sources.files import path_exists
from gatehouse.sources.versions import VersionedTables, date_folder
from gatehouse.sources.warehouse import stored_rows

APPLIED_SCHEMA = "batch_date date, job_name string, table_name string, applied_seq bigint"
HISTORY_SCHEMA = "version bigint, batch_date date, n_rows bigint, n_inserted bigint, n_updated bigint"


class ControlStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = VersionedTables(spark, self.root)

    # -- creation -----------------------------------------------------------

    def init(self) -> DataFrame:
        """Create either table where it does not exist; existing rows are
        never dropped or rewritten. Returns (table, n_rows) for both."""
        missing = {"completion", "ledger"} - self.tables.contents().keys()
        if missing:
            self.tables.publish({name: {} for name in missing})
        return self.completion().agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit("completion").alias("table"), "n_rows"
        ).unionByName(
            self.ledger().agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("ledger").alias("table"), "n_rows")
        )

    def seed(self, completion_rows: DataFrame, ledger_rows: DataFrame) -> None:
        """Fill new tables from existing rows (a migration or a copy)."""
        if self.tables.numbers():
            raise ValueError(f"{self.root} already holds control tables")
        self.tables.publish({
            "completion": self.tables.write("completion", completion_rows.select(*COMPLETION_COLUMNS)),
            "ledger": self.tables.write("ledger", ledger_rows.select(*LEDGER_COLUMNS)),
        })

    # -- reading ------------------------------------------------------------

    def completion(self, version: int | None = None) -> DataFrame:
        """The completion table, as of a version or now."""
        return self.tables.read("completion", COMPLETION_SCHEMA, version)

    def ledger(self) -> DataFrame:
        return self.tables.read("ledger", LEDGER_SCHEMA)

    def applied(self) -> DataFrame:
        return self.tables.read("applied", APPLIED_SCHEMA)

    # -- writing ------------------------------------------------------------

    @contextlib.contextmanager
    def writer(self, patience: float | None = None) -> Iterator[None]:
        """Be the store's only writer for a block, which may read what it then
        changes. See `gatehouse.sources.lease`."""
        with self.tables.lease.held(patience):
            yield

    def _with_stored(self, rows: DataFrame, touched: list[dt.date]) -> DataFrame:
        """The new contents of the touched dates, with `rows` in place of their keys."""
        return replace_rows(self.completion().where(F.col("batch_date").isin(touched)), rows)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Put completion rows in place of all stored rows of their keys; only
        their business dates are rewritten. Returns the new contents of those dates."""
        with self.writer():
            touched = date_list(rows.select("batch_date").distinct())
            written = self.tables.write("completion", self._with_stored(rows, touched), dealt=True) if touched else {}
            if written:
                self.tables.publish({"completion": self.tables.contents().get("completion", {}) | written})
        return self.tables.read("completion", COMPLETION_SCHEMA, only=written)

    def _new_calls(self, log: DataFrame) -> DataFrame:
        """The last valid call per key, unless it or a later one was applied before."""
        applied = self.applied().where(F.col("batch_date").isin(date_list(valid_calls(log))))
        last = last_calls(log).join(applied, KEY, "left")
        return stored_rows(last.where(F.col("applied_seq").isNull() | (F.col("seq") > F.col("applied_seq"))))

    def _write_calls(self, new: DataFrame, touched: list[dt.date]) -> dict[str, dict[str, list[str]]]:
        """Write the touched dates of both tables that calls change."""
        marks = self.applied().where(F.col("batch_date").isin(touched)).unionByName(
            new.select(*KEY, F.col("seq").alias("applied_seq"))
        )
        last_marks = dealt_by_date(marks).groupBy("part", *KEY).agg(F.max("applied_seq").alias("applied_seq"))
        return {
            "completion": self.tables.write("completion", self._with_stored(new, touched), dealt=True),
            "applied": self.tables.write("applied", last_marks.drop("part"), dealt=True),
        }

    def apply_calls(self, log: DataFrame) -> DataFrame:
        """Apply logged calls: each valid call's key gets the last call's row,
        unless that call or a later one was applied before. Returns the rows
        written (the new contents of the dates that changed)."""
        with self.writer():
            new = self._new_calls(log)
            touched = date_list(new.select("batch_date").distinct())
            if not touched:
                return self.spark.createDataFrame([], COMPLETION_SCHEMA)
            written = self._write_calls(new, touched)
            stored = self.tables.contents()
            self.tables.publish({name: stored.get(name, {}) | dates for name, dates in written.items()})
        return self.tables.read("completion", COMPLETION_SCHEMA, only=written["completion"])

    def apply_by_date(self, log: DataFrame) -> None:
        """Apply logged calls as `apply_calls` does, with one version per business
        date, ascending. All dates are written by the same job; then each version
        only has to be published. Run again after a stop, it goes on with the
        dates that weren't published."""
        with self.writer():
            new = self._new_calls(log)
            touched = date_list(new.select("batch_date").distinct())
            if not touched:
                return
            before = self.completion()
            per_date = before.groupBy("batch_date").agg(F.count(F.lit(1)).alias("n"))
            stored_rows = {row.batch_date: row.n for row in per_date.collect()}
            known = new.select(*KEY).join(before.select(*KEY).distinct().withColumn("known", F.lit(True)), KEY, "left")
            keys = {row.batch_date: row for row in known.groupBy("batch_date").agg(F.count("known").alias("updated"), F.count(F.lit(1)).alias("n")).collect()}
            written = self._write_calls(new, touched)
            after = self.tables.read("completion", COMPLETION_SCHEMA, only=written["completion"])
            new_rows = {row.batch_date: row.n for row in after.groupBy("batch_date").agg(F.count(F.lit(1)).alias("n")).collect()}
            for date in touched:
                stored_rows[date] = new_rows[date]
                stored = self.tables.contents()
                self.tables.publish(
                    {name: stored.get(name, {}) | {date_folder(date): dates[date_folder(date)]} for name, dates in written.items()},
                    batch_date=date.isoformat(), n_rows=sum(stored_rows.values()),
                    n_inserted=keys[date].n - keys[date].updated, n_updated=keys[date].updated,
                )

    def restore(self, version: int) -> int:
        """Publish a new version whose completion table is that of an earlier
        one; returns its number. Releases are final, so the ledger stays."""
        with self.writer():
            earlier = self.tables.contents(version)
            return self.tables.publish({name: earlier.get(name, {}) for name in ("completion", "applied")})

    def history(self) -> DataFrame:
        """Every version with the business date applied, the rows of its
        completion table and the keys inserted and updated; nulls and zeros for a
        version that wasn't made by `apply_by_date`."""
        rows = []
        for number in self.tables.numbers():
            note = self.tables.note(number)
            date = dt.date.fromisoformat(note["batch_date"]) if "batch_date" in note else None
            n_rows = note["n_rows"] if "n_rows" in note else self.completion(number).count()
            rows.append((number, date, n_rows, note.get("n_inserted", 0), note.get("n_updated", 0)))
        return self.spark.createDataFrame(rows, HISTORY_SCHEMA)

    def rebuild(self, log: DataFrame) -> DataFrame:
        """Replace the whole completion table with the one the log alone gives."""
        with self.writer():
            written = self.tables.write("completion", rebuild_completions(log).select(*COMPLETION_COLUMNS))
            self.tables.publish({"completion": written})
        return self.completion()

    def append_releases(
        self, pairs: DataFrame, triggered_at: dt.datetime | str, run_id: str | None
    ) -> DataFrame:
        """Append (silver_job, batch_date) pairs the ledger does not hold yet,
        stamped with the release time and run id; returns the appended rows."""
        with self.writer():
            new = pairs.select("silver_job", "batch_date").distinct().join(
                self.ledger().select("silver_job", "batch_date"), ["silver_job", "batch_date"], "left_anti"
            )
            rows = new.select(
                "silver_job",
                "batch_date",
                instant_column(triggered_at).alias("triggered_at"),
                F.lit(run_id).cast("string").alias("trigger_run_id"),
            )
            written = self.tables.write("ledger", rows)
            if written:
                stored = self.tables.contents().get("ledger", {})
                self.tables.publish({"ledger": stored | {date: stored.get(date, []) + own for date, own in written.items()}})
        return self.tables.read("ledger", LEDGER_SCHEMA, only=written)

    def quarantine_path(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def quarantine(self, name: str, rows: DataFrame, key: str) -> None:
        """Append rows to a quarantine table, skipping keys it already holds,
        so a rerun adds nothing. The table's file list is fixed when the
        append is planned, so the append never reads its own output."""
        path = self.quarantine_path(name)
        new = rows.dropDuplicates([key])
        if path_exists(self.spark, path):
            new = new.join(self.spark.read.parquet(path).select(key), key, "left_anti")
        new.write.mode("append").parquet(path)
