"""Named tables: reading by full or short name, and storing query results.

A folder of Parquet tables can be attached to the session catalog as a
schema, after which its tables are read by `catalog.schema.table` or, with
that catalog and schema as session defaults, by the bare table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.sources.warehouse import table_path


def _location(spark: SparkSession, qualified: str) -> tuple[str | None, str | None]:
    """(location, table type) of a catalog table."""
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()}
    return info.get("Location"), info.get("Type")


def _same_place(a: str | None, b: str) -> bool:
    norm = lambda p: (p or "").removeprefix("file:").rstrip("/")
    return norm(a) == norm(b)


def attach_folder(spark: SparkSession, data_dir: str, schema: str, tables: list[str]) -> None:
    """Register each `<name>.parquet` of a folder as an external table
    `schema.name` of the session catalog. A registration already pointing at
    the folder is kept; an external one pointing elsewhere is re-pointed
    (only catalog metadata changes, no file is touched); a managed table of
    that name is an error."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    for name in tables:
        qualified, path = f"`{schema}`.`{name}`", table_path(data_dir, name)
        if spark.catalog.tableExists(qualified):
            location, kind = _location(spark, qualified)
            if _same_place(location, path):
                continue
            if (kind or "").upper() != "EXTERNAL":
                raise ValueError(f"{schema}.{name} is a managed table; not re-pointing it to {path}")
            spark.sql(f"DROP TABLE {qualified}")
        spark.catalog.createTable(qualified, path=path, source="parquet")


def use_defaults(spark: SparkSession, catalog: str | None = None, schema: str | None = None) -> None:
    """Set the session's default catalog and schema."""
    if catalog:
        spark.catalog.setCurrentCatalog(catalog)
    if schema:
        spark.catalog.setCurrentDatabase(schema)


def table_scan(spark: SparkSession, name: str, catalog: str | None = None, schema: str | None = None) -> DataFrame:
    """Read a table by its full name, or by a short name resolved against the
    given default catalog and schema."""
    use_defaults(spark, catalog, schema)
    return spark.read.table(name)


def materialize(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Store a query's result as the named table, replacing earlier contents,
    and return the stored table read back. With `location`, the table's files
    live there; otherwise in the session's warehouse folder."""
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    spark = df.sparkSession
    spark.catalog.refreshTable(name)
    return spark.read.table(name)
