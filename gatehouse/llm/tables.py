"""Small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.sources.warehouse import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table into the shared folder and read it back.

    Later steps then read columns of a compact file instead of repeating the
    work, also when an executor is lost."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The column's text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in `dropped`, all columns unchanged.
    Rows without a doc_id stay."""
    ids = dropped.select(F.col("doc_id").alias("doc_id"))
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)
