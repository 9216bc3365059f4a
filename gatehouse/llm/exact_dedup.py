"""Exact deduplication against an index of the digests seen before.

The index is cut into parts by digest. Each part holds a minimal perfect hash
over its distinct digests: a member's hash value is its own slot, so the slots
are plain arrays without gaps, holding the full digest, the document that
stays and the size of its group. A lookup computes one slot and compares the
32 digest bytes there; equal bytes prove a repeat, anything else is new."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.tables import stored, whole_text
from gatehouse.sources.warehouse import read_table

# Distinct digests in one part of the index, and documents that one task looks
# up in it at a time. Both only set the grain of the work.
PART_DIGESTS = 8192
LOOKUP_ROWS = 8192
# Stands for "no doc_id" in the index's arrays of integers.
NO_ID = -(2**63)

INDEX_SCHEMA = (
    "part long, levels binary, level_bits array<long>, digests binary, keep_ids binary,"
    " group_sizes binary, documents long"
)
FOUND_SCHEMA = "doc_id long, digest binary, n_chars long, keep_id long, group_size long"

EXACT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS kept,
       text_sha256
FROM texts
"""


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, digest): SHA-256 of each text without its white space."""
    text = whole_text()
    bare = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.char_length(text).cast("long").alias("n_chars"),
        F.unhex(F.sha2(bare, 256)).alias("digest"),
    )


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(parts))


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A new 64-bit hash of each digest for every level, from its first 16 bytes."""
    words = keys[:, :16].copy().view("<u8")
    step = (level + 1) * 0x9E3779B97F4A7C15 % 2**64
    x = words[:, 0] ^ (words[:, 1] + np.uint64(step))
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def perfect_hash(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit arrays of a minimal perfect hash over distinct digests, and each
    digest's slot.

    At each level every remaining digest picks one bit of an array twice as
    long as their number; those alone on their bit keep it, the others go on
    to the next level. A digest's slot is the number of set bits before its own."""
    levels: list[np.ndarray] = []
    slots = np.zeros(len(keys), dtype=np.int64)
    rest, taken = np.arange(len(keys)), 0
    while len(rest):
        size = max(64, 2 * len(rest))
        at = (_mixed(keys[rest], len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        settled = alone[at]
        slots[rest[settled]] = taken + np.cumsum(alone)[at[settled]] - 1
        taken += int(alone.sum())
        levels.append(alone)
        rest = rest[~settled]
    return levels, slots


def slots_of(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot each digest would have; -1 where no level holds it."""
    slots = np.full(len(keys), -1, dtype=np.int64)
    rest, before = np.arange(len(keys)), 0
    for number, bits in enumerate(levels):
        at = (_mixed(keys[rest], number) % np.uint64(len(bits))).astype(np.int64)
        hit = bits[at]
        slots[rest[hit]] = before + np.cumsum(bits)[at[hit]] - 1
        before += int(bits.sum())
        rest = rest[~hit]
    return slots


def _digest_rows(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint8).reshape(-1, 32)


def _index_part(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    keys = _digest_rows(rows["digest"])
    levels, slots = perfect_hash(keys)
    order = np.argsort(slots)
    return pd.DataFrame(
        {
            "part": [key[0]],
            "levels": [np.packbits(np.concatenate(levels)).tobytes()],
            "level_bits": [[len(bits) for bits in levels]],
            "digests": [keys[order].tobytes()],
            "keep_ids": [rows["keep_id"].to_numpy("int64")[order].tobytes()],
            "group_sizes": [rows["group_size"].to_numpy("int64")[order].tobytes()],
            "documents": [int(rows["group_size"].sum())],
        }
    )


def _winners(digests: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size). A row without doc_id never stays before one that has it."""
    rank = F.struct(
        F.col("doc_id").isNotNull().alias("named"), "n_chars", (-F.col("doc_id")).alias("minus_id")
    )
    best = digests.groupBy("digest").agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("group_size"))
    return best.select("digest", (-F.col("best.minus_id")).alias("keep_id"), "group_size")


def build_index(digests: DataFrame, parts: int) -> DataFrame:
    """One row per part of the index over the distinct digests of `digests`.

    Copies are counted before the shuffle, so a text that fills a third of the
    table is one row of its part."""
    winners = _winners(digests)
    entries = winners.select(
        _part(parts).alias("part"),
        "digest",
        F.coalesce("keep_id", F.lit(NO_ID)).alias("keep_id"),
        "group_size",
    )
    return entries.groupBy("part").applyInPandas(_index_part, INDEX_SCHEMA)


def _look_up(docs: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    docs = docs[["doc_id", "digest", "n_chars"]].reset_index(drop=True)
    docs["doc_id"] = docs["doc_id"].astype("Int64")
    keep_id = np.full(len(docs), None, dtype=object)
    group_size = np.full(len(docs), None, dtype=object)
    if len(docs) and len(index):
        part = index.iloc[0]
        keys = _digest_rows(docs["digest"])
        bits = np.unpackbits(np.frombuffer(part["levels"], dtype=np.uint8)).astype(bool)
        levels = np.split(bits[: sum(part["level_bits"])], np.cumsum(part["level_bits"])[:-1])
        slots = slots_of(keys, levels)
        held = np.frombuffer(part["digests"], dtype=np.uint8).reshape(-1, 32)
        equal = (slots >= 0) & (held[slots] == keys).all(axis=1)
        keep_id[equal] = np.frombuffer(part["keep_ids"], dtype=np.int64)[slots[equal]]
        group_size[equal] = np.frombuffer(part["group_sizes"], dtype=np.int64)[slots[equal]]
    return docs.assign(
        keep_id=pd.array(keep_id, dtype="Int64"), group_size=pd.array(group_size, dtype="Int64")
    )


def look_up(digests: DataFrame, index: DataFrame, parts: int) -> DataFrame:
    """Each document with the entry of its digest in the index, nulls when it has none.

    A part that many documents ask for is copied, and its documents are dealt
    over the copies, so no task gets more than about LOOKUP_ROWS of them."""
    asked = digests.withColumn("part", _part(parts))
    loads = asked.groupBy("part").count()
    copies = F.ceil(F.col("count") / LOOKUP_ROWS).cast("int")
    busy = loads.filter(F.col("count") > LOOKUP_ROWS).select("part", copies.alias("copies"))
    copies = F.coalesce("copies", F.lit(1))
    dealt = asked.join(busy, "part", "left").withColumn(
        "copy", F.pmod(F.xxhash64("doc_id"), copies).cast("int")
    )
    copied = index.join(busy, "part", "left").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), copies - 1))
    )
    found = (
        dealt.drop("copies")
        .groupBy("part", "copy")
        .cogroup(copied.drop("copies").groupBy("part", "copy"))
        .applyInPandas(_look_up, FOUND_SCHEMA)
    )
    return found.withColumn("keep_id", F.nullif("keep_id", F.lit(NO_ID)))


def exact_copies(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """For every document, the one that stays of all documents with equal text.

    Texts are equal when they agree after deleting ASCII white space; null is
    the empty text. Of equal texts the longest original stays, then the
    smallest doc_id. Returns (doc_id, keep_id, group_size, kept, text_sha256),
    one row per input row; an input row without doc_id has keep_id of its
    group, and null when its group has no doc_id at all. Rows repeated under
    one doc_id count as copies, and each is reported.

    With `history`, the index is built from its (doc_id, text) rows instead:
    a document whose text it holds is a repeat of the historical document,
    which always stays, and the others are grouped among themselves.
    group_size then counts the group in the table that holds its winner."""
    digests = stored(text_digests(docs), "text-digests")
    known = digests if history is None else stored(text_digests(history), "history-digests")
    parts = max(1, -(-known.count() // PART_DIGESTS))
    index = stored(build_index(known, parts), "digest-index")
    found = look_up(digests, index, parts)
    if history is not None:
        found = stored(found, "looked-up")
        new = found.filter(F.col("group_size").isNull()).drop("keep_id", "group_size")
        grouped = new.join(_winners(new), "digest").select(
            "doc_id", "digest", "n_chars", "keep_id", "group_size"
        )
        found = found.filter(F.col("group_size").isNotNull()).unionByName(grouped)
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents of the folder."""
    return exact_copies(read_table(spark, data_dir, "documents"))
