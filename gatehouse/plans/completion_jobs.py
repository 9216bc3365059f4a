"""Completion-table jobs over a folder of load-audit tables (read only; the
writing versions live in `gatehouse.plans.control_jobs`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators import completion
from gatehouse.plans.inputs import LoadAuditInputs


def completion_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw calls shaped into the completion-table schema, one per valid seq."""
    return completion.completion_records(LoadAuditInputs(spark, data_dir).log)


def latest_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last valid call per completion key, with the key's call count."""
    return completion.latest_completions(LoadAuditInputs(spark, data_dir).log)


def completion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored completion table with every logged call applied."""
    return LoadAuditInputs(spark, data_dir).completion()


def rebuild_control_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The completion table rebuilt from the whole log alone."""
    return completion.rebuild_completions(LoadAuditInputs(spark, data_dir).log)


def completion_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged completion table, each row saying inserted, updated or kept."""
    inputs = LoadAuditInputs(spark, data_dir)
    return completion.upsert_actions(inputs.stored, inputs.log)
