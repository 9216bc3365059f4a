"""Bronze tables for uploads without a declared schema, one per file format.

A table has every column that any of its files has. A load writes only the
business dates of the files it brings. A column that is new is null in what is
stored already; only when a column's type changes are all dates written anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatehouse.plans.inputs import LoadAuditInputs
from gatehouse.sources import undeclared
from gatehouse.sources.control_store import ControlStore
from gatehouse.sources.landing import upload_date
from gatehouse.sources.versions import VersionedTables, date_folder
from gatehouse.sources.warehouse import frozen, scratch_path

FORMATS = ("csv", "json")
FACTS = "path string, batch_date date, format string, column_name string, n_filled long, fits array<string>"


def _schema(types: dict[str, str]) -> StructType:
    """Where a record comes from, and its own columns inside `record`, where no name can clash."""
    record = StructType()
    for name, column_type in types.items():
        record.add(name, undeclared.STORED_AS[column_type])
    return StructType().add("path", "string").add("file_id", "long").add("record_no", "integer").add("record", record).add("batch_date", "date")


def loaded_records(spark: SparkSession, bronze_path: str, kind: str) -> DataFrame:
    """The bronze table of a format: file_id, record_no, and all columns of its files."""
    tables = VersionedTables(spark, bronze_path)
    numbers = tables.numbers()
    types = tables.note(numbers[-1])["types"].get(kind, {}) if numbers else {}
    rows = tables.read(kind, _schema(types)) if types else spark.createDataFrame([], "file_id long, record_no int, record struct<>")
    return rows.select("file_id", "record_no", *[F.col("record").getField(name).alias(name) for name in types])


def _new_records(read: DataFrame, kind: str, types: dict[str, str]) -> DataFrame:
    records = read.where(F.col("problem").isNull() & (F.col("format") == kind)).select(
        "path", "file_id", "batch_date", "names", F.posexplode("records").alias("at", "values")
    )
    cells = [
        undeclared.typed_value(kind, F.get("values", (F.array_position("names", F.lit(name)) - 1).cast("int")), column_type).alias(name)
        for name, column_type in types.items()
    ]
    return records.select("path", "file_id", (F.col("at") + 1).cast("int").alias("record_no"), F.struct(*cells).alias("record"), "batch_date")


def _recast(stored: DataFrame, old: dict[str, str], types: dict[str, str]) -> DataFrame:
    """Stored records with the columns and types that the table has now."""
    cells = []
    for name, column_type in types.items():
        value = F.col("record").getField(name) if name in old else F.lit(None)
        cells.append(value.cast(undeclared.STORED_AS[column_type]).alias(name))
    return stored.withColumn("record", F.struct(*cells))


def load_undeclared(store: ControlStore, files: DataFrame, bronze_path: str) -> DataFrame:
    """Load the latest upload of each path into the table of its format, in
    place of the path's earlier upload; uploads with a problem are quarantined
    whole. Returns the columns of both tables (see `undeclared.column_report`)."""
    spark = store.spark
    read = frozen(undeclared.read_undeclared(files))
    bad = read.where(F.col("problem").isNotNull()).select("file_id", "path", F.col("problem").alias("reason"))
    store.quarantine("undeclared_files", bad, "file_id")
    paths = files.select("path").distinct()
    arrived = [row[0] for row in paths.select(upload_date(F.col("path"))).distinct().collect()]  # bounded by the calendar

    tables = VersionedTables(spark, bronze_path)
    with tables.lease.held():
        numbers, contents = tables.numbers(), tables.contents()
        before = tables.note(numbers[-1])["types"] if numbers else {}

        def held(name: str, schema, folders: set[str]) -> DataFrame:
            own = {f: writes for f, writes in contents.get(name, {}).items() if f in folders}
            return tables.read(name, schema, only=own).join(paths, "path", "left_anti")

        touched = {date_folder(day) for day in arrived}
        facts = undeclared.column_facts(read).unionByName(held("columns", FACTS, touched))
        changes = {"columns": {f: w for f, w in contents.get("columns", {}).items() if f not in touched} | tables.write("columns", facts)}
        report = undeclared.column_report(tables.read("columns", FACTS, only=changes["columns"]))
        types = {kind: {} for kind in FORMATS}
        for row in report.orderBy("format", "column_name").collect():  # one row per column
            types[row.format][row.column_name] = row.column_type
        for kind in FORMATS:
            old, new = before.get(kind, {}), types[kind]
            retyped = any(new.get(name, column_type) != column_type for name, column_type in old.items())
            rewritten = touched | set(contents.get(kind, {})) if retyped else touched
            kept = {f: writes for f, writes in contents.get(kind, {}).items() if f not in rewritten}
            if new:
                rows = _new_records(read, kind, new)
                if old:
                    stored = held(kind, _schema(old), rewritten)
                    rows = rows.unionByName(_recast(stored, old, new))
                kept |= tables.write(kind, rows)
            changes[kind] = kept
        tables.publish(changes, types=types)
    return report


def schemaless_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a folder's uploads into fresh tables under the shared folder, with
    names and types taken from the files, and report the columns."""
    root = scratch_path(spark, "undeclared-load")
    return load_undeclared(ControlStore(spark, f"{root}/control"), LoadAuditInputs(spark, data_dir).landing, f"{root}/bronze")
