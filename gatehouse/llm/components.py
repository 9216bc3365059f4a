"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.tables import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 2**40)).first())


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b): the smallest id it is
    connected with.

    Every round first ties the larger neighbours of each id to its smallest
    one, then its smaller neighbours, until each component is a star around its
    smallest id. The rounds grow with the logarithm of the longest chain, and
    the table of links never grows."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.filter(F.col("a") != F.col("b")).distinct(), "links")
    before, now = None, _state(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        larger = both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(larger.distinct(), "large-stars")
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter(F.col("a") != F.col("b"))
        links = stored(smaller.union(least).distinct(), "small-stars")
        before, now = now, _state(links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
