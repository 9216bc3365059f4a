"""Small tables that the tests of the text operators build."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: dict, **more) -> DataFrame:
    """A documents table with one row per (doc_id, text)."""
    rows = [(k, t, "en", "web", None if t is None else len(t)) for k, t in texts.items()]
    df = spark.createDataFrame(rows, DOCUMENTS)
    for name, value in more.items():
        df = df.withColumn(name, value)
    return df


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
