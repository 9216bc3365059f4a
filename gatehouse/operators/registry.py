"""Deployed job ids and manifest checks.

A registry row holds a JSON object from silver job name to deployed job id;
an environment's registry is the union of its rows' objects. Ids are integers
written as JSON numbers or as strings of digits; anything else is unusable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+$"


def job_id_value(raw: Column) -> Column:
    """A JSON value's text read as a 64-bit integer; null when it is not one."""
    return F.when(raw.rlike(INTEGER_TEXT), raw.try_cast("bigint"))


def registry_entries(registry: DataFrame) -> DataFrame:
    """One row per (env, silver_job) entry of every registry object."""
    return registry.select(
        "env",
        F.explode(F.from_json("silver_job_ids", "map<string,string>")).alias("silver_job", "raw"),
    ).select("env", "silver_job", "raw", job_id_value(F.col("raw")).alias("job_id"))


def _merged(entries: DataFrame, keys: list[str]) -> DataFrame:
    return entries.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_entries"),
        F.max(F.col("job_id").isNull().cast("int")).alias("_invalid"),
        F.min("job_id").alias("_lo"),
        F.max("job_id").alias("_hi"),
    )


def registry_merge(registry: DataFrame) -> DataFrame:
    """One row per environment and name over all registry objects: how many
    objects name it, its id when they all agree on one integer, and whether
    they conflict (different integers, or a value that is no integer)."""
    merged = _merged(registry_entries(registry), ["env", "silver_job"])
    conflicting = (F.col("_invalid") == 1) | (F.col("_lo") != F.col("_hi"))
    return merged.select(
        "env", "silver_job",
        F.when(~conflicting, F.col("_lo")).alias("job_id"),
        "n_entries",
        conflicting.alias("conflicting"),
    )


def registry_check(manifest: DataFrame, registry: DataFrame, env: str = "prod") -> DataFrame:
    """Every manifest silver job with its deployed id in one environment and a
    status: 'ok', 'missing' (no object names it), 'invalid' (a value is not an
    integer) or 'conflict' (objects give different integers)."""
    merged = _merged(registry_entries(registry.where(F.col("env") == F.lit(env))), ["silver_job"])
    joined = manifest.select("silver_job").join(merged, "silver_job", "left")
    status = (
        F.when(F.col("n_entries").isNull(), F.lit("missing"))
        .when(F.col("_invalid") == 1, F.lit("invalid"))
        .when(F.col("_lo") != F.col("_hi"), F.lit("conflict"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "silver_job",
        F.when(status == "ok", F.col("_lo")).alias("job_id"),
        status.alias("status"),
    )


def manifest_validation(manifest: DataFrame, log: DataFrame) -> DataFrame:
    """Manifest entries the gate rejects or that cannot be satisfied:
    'empty_requires', 'repeated_requirement' (per repeated name),
    'never_reported' (per required name no call ever carried) and 'bad_sla'
    (hour outside 0..23 or minute outside 0..59)."""
    no_detail = F.lit(None).cast("string")
    empty = manifest.where(F.size("requires") == 0).select(
        "silver_job", F.lit("empty_requires").alias("problem"), no_detail.alias("detail")
    )
    names = manifest.select("silver_job", F.explode("requires").alias("detail"))
    repeated = (
        names.groupBy("silver_job", "detail").count().where(F.col("count") > 1)
        .select("silver_job", F.lit("repeated_requirement").alias("problem"), "detail")
    )
    reporting = log.select(F.col("job_name").alias("detail")).distinct()
    never = (
        names.where(F.col("detail").isNotNull()).distinct()
        .join(reporting, "detail", "left_anti")
        .select("silver_job", F.lit("never_reported").alias("problem"), "detail")
    )
    hour, minute = F.col("sla_hour_jst"), F.col("sla_minute_jst")
    bad = manifest.where(
        F.coalesce(~hour.between(0, 23), F.lit(False)) | F.coalesce(~minute.between(0, 59), F.lit(False))
    ).select("silver_job", F.lit("bad_sla").alias("problem"), no_detail.alias("detail"))
    return empty.unionByName(repeated).unionByName(never).unionByName(bad)
