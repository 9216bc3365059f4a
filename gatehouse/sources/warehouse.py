"""Access to a folder of Parquet tables, one `<name>.parquet` per table, and to
the shared folder where jobs keep state and cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# The tables the load-audit jobs read.
LOAD_AUDIT_TABLES = (
    "load_outcomes",
    "control_state",
    "release_ledger",
    "dependency_manifest",
    "job_registry",
    "taxi_trips",
    "landing_files",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Jobs put checkpoints and their own scratch tables under it, so every
    executor sees them and a lost executor loses nothing."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused location under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def frozen(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame into the shared checkpoint folder and cut its
    lineage, so later writes to its sources cannot change it and a lost
    executor does not force a recomputation from the sources."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_rows(df: DataFrame) -> DataFrame:
    """Write a DataFrame's rows to the shared folder as Parquet and read them
    from there, so that what reads them more than once computes them once."""
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
