"""How text filters interact: what each of them removes in every possible order.

Whether a document fails a filter doesn't depend on the other filters. So each
document is a mask of the filters it fails, documents are counted per mask, and
all orders follow from those few counts by addition.

One filter removes repeated texts, which has to compare whole texts. A counting
Bloom filter in front clears texts that are certainly unique: every task counts
the cells of its texts, and the counts are added up. Only texts whose cells all
counted two or more are shuffled and compared."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gatehouse.llm.tables import stored, whole_text
from gatehouse.llm.word_hashes import mixed
from gatehouse.sources.warehouse import read_table

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
SUBSETS = range(1 << len(FILTERS))

# Cells per text and of the whole Bloom filter, which grows with the table up to
# a bound: each task gets one bit per cell, 256 MB at most. In a fuller filter
# more texts seem repeated; the comparison that follows is exact all the same.
CELLS_PER_TEXT = 3
LEAST_CELLS, MOST_CELLS = 1 << 16, 1 << 31
PART_CELLS = 1 << 20


def own_failures(text: Column) -> Column:
    """The mask of the filters that a text fails by itself.

    A: under 50 words. B: under 65 % of the words are distinct. C: over 5 % of
    the characters are A-Z. D: any of #$%&*| occurs."""
    words = F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1))
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    failures = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * capitals.cast("long") > 5 * F.char_length(text).cast("long"),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(failures)), F.lit(0))


def _cells(hashes: np.ndarray, cells: int) -> np.ndarray:
    """The cells of each text, one row per hash function."""
    rows = [mixed(hashes.view(np.uint64) + np.uint64(k)) & np.uint64(cells - 1) for k in range(CELLS_PER_TEXT)]
    return np.array(rows, dtype=np.int64)


def crowded_cells(hashes: DataFrame) -> np.ndarray:
    """One bit per cell of the merged filter: whether it counted two texts or more."""
    cells = min(MOST_CELLS, max(LEAST_CELLS, 1 << (8 * hashes.count()).bit_length()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell, n = np.unique(_cells(batch["text_hash"].to_numpy(), cells), return_counts=True)
            yield pd.DataFrame({"cell": cell, "n": n})

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(min(cells, PART_CELLS), dtype=bool)
        bits[rows["cell"].to_numpy() % PART_CELLS] = True
        return pd.DataFrame({"part": [key[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    counts = hashes.mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    parts = counts.filter(F.col("n") > 1).groupBy(F.floor(F.col("cell") / PART_CELLS).alias("part")).applyInPandas(pack, "part long, bits binary")
    bits = np.zeros(cells // 8, dtype=np.uint8)
    for row in parts.toLocalIterator():
        begin = row.part * PART_CELLS // 8
        bits[begin : begin + len(row.bits)] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits


def seems_repeated(text_hash: Column, crowded: np.ndarray) -> Column:
    """False only for texts that certainly occur once."""

    def look_up(hashes: pd.Series) -> pd.Series:
        at = _cells(hashes.to_numpy(), 8 * len(crowded))
        return pd.Series(((crowded[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=0))

    return pandas_udf(look_up, "boolean")(text_hash)


def failure_masks(docs: DataFrame) -> DataFrame:
    """(doc_id, part, mask): the filters that each document of a source fails.

    E, the last filter, is failed by texts identical to that of any smaller doc_id."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), whole_text().alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    own = stored(rows.select("doc_id", "part", "text_hash", own_failures(F.col("text")).alias("mask")), "filter-failures")
    crowded = crowded_cells(own.select("text_hash"))
    possible = rows.select("doc_id", "text", "text_hash").filter(seems_repeated(F.col("text_hash"), crowded))
    firsts = possible.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.first("text_hash").alias("text_hash"))
    firsts = stored(firsts.select("doc_id", "text_hash", F.lit(True).alias("is_first")), "first-texts")
    marked = own.withColumn("possible", seems_repeated(F.col("text_hash"), crowded)).join(firsts, ["doc_id", "text_hash"], "left")
    repeated = F.col("possible") & F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return marked.select("doc_id", "part", (F.col("mask") + F.when(repeated, REPEATED).otherwise(0)).alias("mask"))


def _mask_where(order: Column, condition) -> Column:
    """The filters whose place in an order, from 1, meets a condition."""
    return sum((F.when(condition(F.instr(order, name)), 1 << bit).otherwise(0) for bit, name in enumerate(FILTERS)), F.lit(0))


def order_effects(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, from (part, mask, n, good, toxic)."""
    clear = [  # documents that pass all filters of a subset, by subset
        F.array(*[F.sum(F.when(F.col("mask").bitwiseAND(s) == 0, F.col(name)).otherwise(0)) for s in SUBSETS]).alias(name)
        for name in ("n", "good", "toxic")
    ]
    alone = F.array(*[F.sum(F.when(F.col("mask") == 1 << bit, F.col("n")).otherwise(0)) for bit in range(len(FILTERS))])
    parts = counts.groupBy("part").agg(*clear, alone.alias("alone"))

    # How many orders put exactly the subset s before a filter.
    def orders(s: int) -> int:
        return factorial(s.bit_count()) * factorial(len(FILTERS) - 1 - s.bit_count())

    shares = [
        sum((orders(s) * (F.col("n")[s] - F.col("n")[s | 1 << bit]) for s in SUBSETS if not s >> bit & 1), F.lit(0).cast("long"))
        for bit in range(len(FILTERS))
    ]
    every = F.explode(F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)]))
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))
    rows = parts.withColumn("shapley", F.array(*shares)).withColumn("filter_order", every).withColumn("step", steps)
    rows = rows.withColumns(
        {
            "bit": F.instr(F.lit(FILTERS), F.substring("filter_order", F.col("step"), F.lit(1))) - 1,
            "before": _mask_where(F.col("filter_order"), lambda place: place < F.col("step")),
            "after": _mask_where(F.col("filter_order"), lambda place: place <= F.col("step")),
        }
    )

    def lost(name: str) -> Column:
        return F.get(name, "before") - F.get(name, "after")

    failing = F.get("n", F.lit(0)) - F.get("n", F.pow(F.lit(2), F.col("bit")).cast("int"))
    return rows.select(
        "part",
        "filter_order",
        "step",
        F.get("n", "after").alias("kept"),
        lost("n").alias("removed"),
        (failing - lost("n")).alias("redundant"),
        F.get("alone", "bit").alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.get("shapley", "bit").alias("shapley"),
    )


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, order of the five filters and step, with document counts.

    kept: left after the step. removed: by its filter, here. redundant: failing
    it too, but removed earlier. unique_fails: failing no other filter.
    good_lost, toxic_lost: removed here, of quality 1 or toxic 1 in `labels`.
    shapley: removed by the filter, summed over all orders.

    A null text is the empty one, a null source the source ''. Repeated rows
    count as often as they occur, but don't repeat their own doc_id's text; a row
    without doc_id repeats nothing. A document is good, or toxic, if any of its
    label rows says so. An empty table gives no rows."""
    masks = failure_masks(docs)
    marks = labels.filter(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    counts = masks.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    return order_effects(counts)


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction of the filters over all documents of the folder."""
    return filter_audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
