"""Uploaded CSV and JSON files whose columns nobody declared.

Column names and types come from the files. Bodies are parsed by a small Python
helper, a hundred at a time; what a column holds is then summed up per file by
built-in expressions, so types are settled without looking at a record twice.

CSV values are text as written. JSON values are kept as JSON text until the
type of their column is known."""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, VariantType

from gatehouse.sources import landing

BAD_NAMES = "bad_column_names"
PARSED = "problem string, names array<string>, records array<array<string>>"

NUMBER = r"^(-?[0-9].*|NaN|-?Infinity)$"
# The types of JSON columns in the order in which they are tried, and what all
# values of a column must meet, as JSON text.
JSON_TYPES = {
    "string": lambda v: v.startswith('"'),
    "boolean": lambda v: v.isin("true", "false"),
    "bigint": lambda v: v.rlike("^-?[0-9]+$") & v.try_cast("bigint").isNotNull(),
    "double": lambda v: v.rlike(NUMBER),
}
MIXED = "mixed"


class _Written(float):
    """A number with the text it was written as."""

    def __new__(cls, text: str):
        number = super().__new__(cls, text)
        number.text = text
        return number


class _Record(dict):
    def __init__(self, pairs: list):
        super().__init__((name.lower(), value) for name, value in pairs)
        self.well_named = len(self) == len(pairs) and "" not in self


def _json_text(value) -> str | None:
    if value is None:
        return None
    return value.text if isinstance(value, _Written) else json.dumps(value, ensure_ascii=False)


def parse_upload(kind: str, body: str) -> tuple[str | None, list[str], list[list[str | None]]]:
    """The problem of an upload, or its column names in lower case and its
    records, each with a value or null per column."""
    if kind == "csv":
        rows = landing.split_csv_text(body)
        if not rows:
            return "unreadable_body", [], []
        names = [name.lower() for name in rows[0]]
        if len(set(names)) < len(names) or "" in names:
            return BAD_NAMES, [], []
        return None, names, [(row + [None] * len(names))[: len(names)] for row in rows[1:]]
    try:
        records = json.loads(body, object_pairs_hook=_Record, parse_float=_Written, parse_constant=_Written)
    except (ValueError, RecursionError):
        return "unreadable_body", [], []
    if not isinstance(records, list) or not all(isinstance(r, _Record) for r in records):
        return "unreadable_body", [], []
    if not all(r.well_named for r in records):
        return BAD_NAMES, [], []
    names = list(dict.fromkeys(name for r in records for name in r))
    return None, names, [[_json_text(r.get(name)) for name in names] for r in records]


# Shipped by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_undeclared(files: DataFrame) -> DataFrame:
    """(file_id, path, batch_date, format, problem, names, records) of the latest
    upload of each path. Uploads with a problem are to be quarantined whole:
    other suffixes, unreadable bodies, and headers or objects in which a name is
    empty or occurs twice, case ignored."""
    chosen = landing.latest_uploads(files).withColumn("format", landing.suffix(F.col("path")))
    known = F.col("format").isin("csv", "json")
    parse = F.udf(parse_upload, PARSED, useArrow=False).asNondeterministic()
    columns = ["file_id", "path", landing.upload_date(F.col("path")).alias("batch_date"), "format"]
    parsed = chosen.where(known).select(*columns, parse("format", "body").alias("parsed")).select(
        "file_id", "path", "batch_date", "format", "parsed.*"
    )
    other = chosen.where(F.coalesce(~known, F.lit(True))).select(
        *columns, F.lit("unsupported_suffix").alias("problem"),
        F.lit(None).cast("array<string>").alias("names"), F.lit(None).cast("array<array<string>>").alias("records"),
    )
    return parsed.unionByName(other)


def column_facts(read: DataFrame) -> DataFrame:
    """One row per file and column: how many records fill it, and which types fit all its values."""
    of_file = read.where(F.col("problem").isNull()).select("path", "batch_date", "format", "records", F.posexplode("names").alias("at", "column_name"))
    values = of_file.withColumn("held", F.filter(F.transform("records", lambda r: F.get(r, F.col("at"))), lambda v: v.isNotNull()))
    fits = [F.when(F.forall("held", test), name) for name, test in JSON_TYPES.items()]
    return values.select(
        "path", "batch_date", "format", "column_name",
        F.size(F.filter("held", lambda v: ~v.isin("", '""') | ((F.col("format") == "csv") & (v != "")))).cast("long").alias("n_filled"),
        F.when(F.col("format") == "csv", F.array(F.lit("string"))).otherwise(F.array_compact(F.array(*fits))).alias("fits"),
    )


def column_report(facts: DataFrame) -> DataFrame:
    """(format, column_name, column_type, n_files, n_filled) over all files: a
    column has the first type that fits it in every file, else 'mixed'."""
    every = {name: F.min(F.array_contains("fits", name)) for name in JSON_TYPES}
    chosen = F.coalesce(*[F.when(fits, name) for name, fits in every.items()], F.lit(MIXED))
    return facts.groupBy("format", "column_name").agg(
        chosen.alias("column_type"), F.count(F.lit(1)).alias("n_files"), F.sum("n_filled").alias("n_filled")
    )


STORED_AS = {"string": StringType(), "boolean": BooleanType(), "bigint": LongType(), "double": DoubleType(), MIXED: VariantType()}


def typed_value(kind: str, text: Column, column_type: str) -> Column:
    """A value as its column's type, from CSV text or JSON text."""
    if kind == "csv":
        return text
    if column_type == "string":
        return F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string")["v"]
    return F.parse_json(text) if column_type == MIXED else text.cast(column_type)
