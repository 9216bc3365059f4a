"""Registry and manifest jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators import registry
from gatehouse.plans.inputs import LoadAuditInputs


def registry_check(spark: SparkSession, data_dir: str, env: str = "prod") -> DataFrame:
    """Each manifest silver job's deployed id in one environment, and whether it is usable."""
    i = LoadAuditInputs(spark, data_dir)
    return registry.registry_check(i.manifest, i.registry, env)


def registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """All registry objects merged per environment and name."""
    return registry.registry_merge(LoadAuditInputs(spark, data_dir).registry)


def manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest entries the gate rejects or cannot satisfy."""
    i = LoadAuditInputs(spark, data_dir)
    return registry.manifest_validation(i.manifest, i.log)
