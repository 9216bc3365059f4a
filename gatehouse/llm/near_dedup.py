"""Near-duplicate documents by an inverted join of MinHash signatures.

A document's signature holds, for each of COORDINATES hash functions, the
smallest hash of its shingles. Two documents agree in a coordinate with the
probability of their similarity. Documents are posted under coordinate and
value, and those that meet are compared as full sets.

Only a prefix of each signature is posted: of COORDINATES values, rarest first,
two documents that agree in AGREEING must share one of the first
COORDINATES - AGREEING + 1. The rest is skipped, so text that many documents
hold in common brings no candidates by itself.

A group of copies isn't compared pair by pair. In each posting the document with
the commonest values is the hub; documents are first compared with their hub,
and only what is still apart afterwards is compared with each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.components import components
from gatehouse.llm.tables import stored, whole_text
from gatehouse.llm.word_hashes import hash_runs, hash_spans, hash_words, mixed, text_blocks
from gatehouse.sources.warehouse import read_table

SHINGLE_WORDS = 5
# Documents are linked when their sets' intersection is so much of their union, in percent.
LEAST_SIMILARITY = 75
# Of 64 coordinates, documents just similar enough agree in 48 +- 3.5; fewer than
# 34 happens to one such pair in twenty thousand.
COORDINATES, AGREEING = 64, 34
# Documents of a posting that are compared with each other in one task.
BLOCK_DOCUMENTS = 512
MATRIX_SHINGLES = 4096

_FACTORS = np.random.default_rng(11).integers(0, 2**63, COORDINATES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = np.random.default_rng(12).integers(0, 2**63, COORDINATES).astype(np.uint64)

SIGNATURES = "doc_id long, n_shingles long, set_low long, set_high long, signature array<long>"


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The distinct shingle hashes of each text; a shorter text is one shingle."""
    words = hash_words(texts)
    runs = hash_runs(words.hashes, SHINGLE_WORDS)
    sets = []
    for first, end in zip(words.firsts[:-1], words.firsts[1:], strict=True):
        if end - first >= SHINGLE_WORDS:
            sets.append(np.unique(runs[first : end - SHINGLE_WORDS + 1]))
        else:
            whole = hash_spans(words.hashes[first:end], np.array([0]), np.array([end - first]))
            sets.append(whole if end > first else whole[:0])
    return sets


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in text_blocks(batch["text"], lower=True):
            sets = shingle_sets(texts)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            low, high = np.zeros((2, len(sets)), dtype=np.uint64)
            signatures = np.zeros((len(sets), COORDINATES), dtype=np.uint64)
            if len(full):
                hashes = np.concatenate([sets[k] for k in full])
                begins = np.append(0, np.cumsum(sizes[full])[:-1])
                low[full] = np.add.reduceat(hashes, begins)
                high[full] = np.add.reduceat(mixed(hashes + np.uint64(1)), begins)
                for k in range(COORDINATES):
                    least = np.minimum.reduceat((hashes ^ _SHIFTS[k]) * _FACTORS[k], begins)
                    # The low bits name the coordinate, so that postings need no second key.
                    signatures[full, k] = (least & ~np.uint64(COORDINATES - 1)) | np.uint64(k)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].iloc[first : first + len(sets)].to_numpy(),
                    "n_shingles": sizes,
                    "set_low": low.view(np.int64),
                    "set_high": high.view(np.int64),
                    "signature": list(signatures.view(np.int64)),
                }
            )


def postings(sets: DataFrame) -> DataFrame:
    """(value, doc_id, common): the prefix of each signature, rarest values first.
    `common` is how common all values of the document are together."""
    each = sets.select("doc_id", F.explode("signature").alias("value"))
    repeated = each.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    shared = each.join(repeated, "value").groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("n", "value"))).alias("values"), F.sum("n").alias("common")
    )
    # Values that no other document has come first and need no posting.
    alone = COORDINATES - F.size("values")
    posted = COORDINATES - AGREEING + 1 - alone
    prefix = F.slice("values", 1, F.greatest(posted, F.lit(0)))
    return shared.select("doc_id", "common", F.explode(prefix).alias("v")).select(F.col("v.value").alias("value"), "doc_id", "common")


def hub_pairs(posted: DataFrame) -> DataFrame:
    """(a, b): every posted document with the hub that most of its postings name."""
    rank = F.struct("common", (-F.col("doc_id")).alias("minus_id"))
    hubs = posted.groupBy("value").agg(F.max(rank).alias("hub"))
    votes = posted.join(hubs, "value").filter(F.col("doc_id") != -F.col("hub.minus_id"))
    return (
        votes.groupBy("doc_id", "hub").agg(F.count(F.lit(1)).alias("votes"))
        .groupBy(F.col("doc_id").alias("a")).agg(F.max_by("hub", F.struct("votes", "hub")).alias("hub"))
        .select("a", (-F.col("hub.minus_id")).alias("b"))
    )


def _linked(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that connect what is similar among the texts of one posting, or of
    two of its blocks: at most one per document.

    The sizes of all intersections come from products of a matrix that says
    which text has which shingle."""
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
    sets = [s for _, texts in text_blocks(rows["text"], lower=True) for s in shingle_sets(texts)]
    sizes = np.array([len(s) for s in sets])
    shingles, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    shared = np.cumsum(counts > 1) - 1
    held = counts[at] > 1
    owners, at = owners[held], shared[at[held]]
    order = np.argsort(at, kind="stable")
    owners, at = owners[order], at[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for begin in range(0, int((counts > 1).sum()), MATRIX_SHINGLES):
        part = slice(*np.searchsorted(at, [begin, begin + MATRIX_SHINGLES]))
        has = np.zeros((len(sets), MATRIX_SHINGLES), dtype=np.float32)
        has[owners[part], at[part] - begin] = 1
        both += has @ has.T
    similar = 100 * both >= LEAST_SIMILARITY * (sizes[:, None] + sizes - both)
    np.fill_diagonal(similar, True)
    groups, before = np.arange(len(sets)), None
    while before is None or (groups != before).any():
        before, groups = groups, np.where(similar, groups, len(sets)).min(axis=1)
    ids = rows["doc_id"].to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[groups]})[groups != np.arange(len(sets))]


def remaining_links(posted: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """(a, b): links in the postings whose documents aren't all in one group yet.

    Postings of the same documents are compared once. A large posting is cut
    into blocks, and each task compares two of them."""
    placed = posted.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "value", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed_postings = (
        placed.groupBy("value")
        .agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64("doc_id").cast("decimal(20)")).alias("members"),
        )
        .filter(F.col("low") < F.col("high"))
        .groupBy("n", "members").agg(F.min("value").alias("value"))
        .select("value", F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    )
    dealt = (
        placed.join(mixed_postings, "value")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
    )
    return dealt.join(texts, "doc_id").groupBy("value", "first", "second").applyInPandas(_linked, "a long, b long")


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last, last_set = None, None
    for batch in batches:
        linked = []
        for own, other in zip(batch["text"], batch["other_text"], strict=True):
            if other != last:
                last, last_set = other, shingle_sets([other.encode("utf-8", "replace").lower()])[0]
            (own_set,) = shingle_sets([own.encode("utf-8", "replace").lower()])
            both = len(np.intersect1d(own_set, last_set, assume_unique=True))
            linked.append(100 * both >= LEAST_SIMILARITY * (len(own_set) + len(last_set) - both))
        yield batch.loc[linked, ["a", "b"]]


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    own = texts.select(F.col("doc_id").alias("a"), "text")
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other_text"))
    return pairs.join(own, "a").join(other, "b").select("a", "b", "text", "other_text").mapInPandas(_similar, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): the groups of documents that
    are connected by links of similar shingle sets, named by their smallest
    doc_id, which is the one that stays.

    A text without words has no shingles and is linked with nothing, like a row
    without doc_id, whose component_id is null and which stays. Rows that repeat
    a doc_id are one document."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    named = texts.filter(F.col("doc_id").isNotNull())
    signed = stored(named.mapInPandas(_signatures, SIGNATURES), "signatures")
    full = signed.filter(F.col("n_shingles") > 0)
    # Documents of the same set are one from here on.
    same_set = ["n_shingles", "set_low", "set_high"]
    firsts = stored(full.groupBy(*same_set).agg(F.min("doc_id").alias("first")), "distinct-sets")
    sets = full.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    posted = stored(postings(sets), "postings")
    active = stored(
        named.join(posted.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "posted-texts"
    )
    links = stored(similar_pairs(hub_pairs(posted), active), "hub-links")
    groups = components(links)
    more = stored(remaining_links(posted, active, groups), "more-links")
    groups = components(links.union(more)).withColumnRenamed("id", "first")
    found = full.join(firsts, same_set).join(groups, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )
    empty = signed.filter(F.col("n_shingles") == 0).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    nameless = texts.filter(F.col("doc_id").isNull()).mapInPandas(_signatures, SIGNATURES)
    rest = nameless.select("doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return found.unionByName(empty).unionByName(rest).withColumn("kept", kept)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents of the folder."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
