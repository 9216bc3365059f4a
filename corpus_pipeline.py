"""Prepare a corpus for training: drop poor texts, exact and near copies and
benchmark text, then mix the sources.

Every stage takes (spark, docs, data_dir) and returns the documents it keeps
with all of their columns, so stages can be run alone, stored in between or put
in another order. The last one returns the training mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm import (
    decontamination,
    exact_dedup,
    near_dedup,
    quality_classifier,
    source_mixing,
)
from gatehouse.llm.tables import stored, without
from gatehouse.sources.warehouse import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, learned from those that the folder's labels cover."""
    model = quality_classifier.learn_quality(docs, read_table(spark, data_dir, "labels"))
    return quality_classifier.good_documents(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each exact text."""
    return without(docs, exact_dedup.exact_copies(docs).filter(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without(docs, near_dedup.near_duplicates(docs).filter(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a noticeable share of benchmark text."""
    found = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return without(docs, found.filter("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mixture: every document at least once, those of rare sources
    more often, with the pass and place of each draw."""
    draws = source_mixing.mix_sources(docs).select(F.col("doc_id").alias("drawn"), "pass", "place")
    draws = draws.dropDuplicates(["drawn", "pass"])
    return docs.join(draws, F.col("doc_id").eqNullSafe(F.col("drawn"))).drop("drawn")


STAGES = [
    ("quality", keep_good_texts),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("mixture", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
