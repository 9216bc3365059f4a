"""How likely each text is: under a probabilistic suffix tree, and under the
frequencies of its words alone.

Counts of all words and character sequences of a large corpus fit neither on one
machine nor in a broadcast. Texts are therefore packed in blocks: each block
lists its distinct words and sequences once, the lists are summed up over all
blocks part by part, and every block gets the totals of its own list back. What
is shuffled is the packed text and what is distinct in a block, never each
word or sequence that occurs."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.suffix_tree import (
    DEPTH,
    TEXT_BITS,
    Texts,
    Tree,
    distinct_grams,
    gram_logs,
    gram_parts,
    joined,
    learn_tree,
    text_scores,
)
from gatehouse.llm.tables import stored, whole_text
from gatehouse.llm.word_hashes import BLOCK_BYTES, hash_words
from gatehouse.sources.warehouse import read_table

# Text that is packed together, and text whose words make one more part. They
# only set the grain of the work.
BLOCK_CHARS, PART_CHARS = 8_000_000, 8_000_000
BLOCK_TEXTS = 1 << TEXT_BITS
# Logs of the tree's probabilities are sent back in steps of this size, rounded
# down, so that the probabilities of all texts never exceed one.
LOG_STEP = 1 / 2048

BLOCKS = "block long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, data binary"
LISTS = "block long, part int, keys binary, counts binary"
WORD_TOTALS = "block long, part int, totals binary, kinds long, tokens long"
GRAM_TOTALS = "block long, part int, totals binary"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _packed(values: np.ndarray) -> bytes:
    """Numbers byte by byte, first the lowest bytes of all, and compressed."""
    return zlib.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _packed_texts(rows: pd.DataFrame) -> pd.DataFrame:
    data, sizes = joined(rows["text"])
    return pd.DataFrame(
        {
            "block": [int.from_bytes(os.urandom(7), "big")],
            "doc_ids": [[None if pd.isna(k) else int(k) for k in rows["doc_id"]]],
            "held_out": [rows["held_out"].tolist()],
            "sizes": [sizes],
            "data": [zlib.compress(data, 6)],
        }
    )


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, size, count = [], 0, 0
    for batch in batches:
        begin = 0
        for k, length in enumerate(batch["text"].str.len().to_numpy()):
            size, count = size + int(length), count + 1
            if size >= BLOCK_CHARS or count == BLOCK_TEXTS:
                yield _packed_texts(pd.concat([*held, batch.iloc[begin : k + 1]]))
                held, size, count, begin = [], 0, 0, k + 1
        if begin < len(batch):
            held.append(batch.iloc[begin:])
    if held:
        yield _packed_texts(pd.concat(held))


def _texts(data: bytes, sizes: np.ndarray) -> Texts:
    return Texts(np.frombuffer(zlib.decompress(data), dtype=np.uint8), np.asarray(sizes, dtype=np.int64))


def _training_texts(blocks: pd.DataFrame) -> Iterator[Texts]:
    for row in blocks.itertuples():
        texts, learned = _texts(row.data, row.sizes), ~np.asarray(row.held_out, dtype=bool)
        if learned.any():
            yield Texts(texts.data[np.repeat(learned, texts.sizes + DEPTH)], texts.sizes[learned])


def _distinct_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words' hashes, the number of each word among them, and the words per text."""
    data, ends = texts.data.tobytes(), np.cumsum(texts.sizes + DEPTH)
    hashes, counts, held, size = [], [], [], 0
    for end, length in zip(ends.tolist(), texts.sizes.tolist(), strict=True):
        held.append(data[end - length : end])
        size += length
        if size >= BLOCK_BYTES or end == len(data):
            words = hash_words(held)
            hashes.append(words.hashes)
            counts.append(np.diff(words.firsts))
            held, size = [], 0
    return *np.unique(np.concatenate(hashes), return_inverse=True), np.concatenate(counts)


def _lists(block: int, parts: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """Ascending keys with their training counts, by part."""
    order = np.argsort(parts, kind="stable")
    used, firsts = np.unique(parts[order], return_index=True)
    own = np.split(order, firsts)[1:]
    return pd.DataFrame(
        {
            "block": block,
            "part": used,
            "keys": [_packed(np.diff(keys[k], prepend=keys.dtype.type(0))) for k in own],
            "counts": [_packed(counts[k].astype(np.uint32)) for k in own],
        }
    )


def _word_parts(hashes: np.ndarray, part_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(63) - np.uint64(part_bits) >> np.uint64(1)).astype(np.int64)


def _word_lists(batches: Iterator[pd.DataFrame], part_bits: int) -> Iterator[pd.DataFrame]:
    for row in (row for batch in batches for row in batch.itertuples()):
        hashes, numbers, sizes = _distinct_words(_texts(row.data, row.sizes))
        learned = np.repeat(~np.asarray(row.held_out, dtype=bool), sizes)
        yield _lists(row.block, _word_parts(hashes, part_bits), hashes, np.bincount(numbers[learned], minlength=len(hashes)))


def _gram_lists(batches: Iterator[pd.DataFrame], symbols: np.ndarray, part_bits: int) -> Iterator[pd.DataFrame]:
    for row in (row for batch in batches for row in batch.itertuples()):
        grams = distinct_grams(symbols, _texts(row.data, row.sizes))
        learned = ~np.asarray(row.held_out, dtype=bool)
        counts = np.add.reduceat(learned[grams.owners], grams.firsts, dtype=np.int64)
        yield _lists(row.block, gram_parts(grams.grams, part_bits), grams.grams, counts)


def _summed(lists: pd.DataFrame, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of a part, their counts, where each list has them, and where the next lists begin."""
    keys = [np.cumsum(_unpacked(k, kind), dtype=kind) for k in lists["keys"]]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(at, np.concatenate([_unpacked(c, np.uint32) for c in lists["counts"]]), minlength=len(distinct))
    return distinct, counts, at, np.cumsum([len(k) for k in keys])[:-1]


def _add_up_words(key: tuple, lists: pd.DataFrame) -> pd.DataFrame:
    """The totals of a part's words, for each block in the order of its own list."""
    _, counts, at, cuts = _summed(lists, np.uint64)
    totals = counts.astype(np.int64)
    out = pd.DataFrame({"block": lists["block"], "part": key[0], "totals": [_packed(t) for t in np.split(totals[at], cuts)], "kinds": 0, "tokens": 0})
    out.loc[out.index[0], ["kinds", "tokens"]] = int((totals > 0).sum()), int(totals.sum())
    return out


def _add_up_grams(key: tuple, lists: pd.DataFrame, dense: np.ndarray) -> pd.DataFrame:
    """The log10 probabilities of a part's character sequences, for each block in the order of its own list."""
    grams, counts, at, cuts = _summed(lists, np.int64)
    steps = np.floor(gram_logs(grams, counts, dense) / LOG_STEP).astype(np.int16)
    return pd.DataFrame({"block": lists["block"], "part": -1 - key[0], "totals": [_packed(s) for s in np.split(steps[at], cuts)]})


def _returned(totals: pd.DataFrame, parts: np.ndarray, kind: type) -> np.ndarray:
    """What all parts sent back, in the order of the block's distinct keys."""
    out = np.empty(len(parts), dtype=kind)
    out[np.argsort(parts, kind="stable")] = np.concatenate([_unpacked(t, kind) for t in totals["totals"]])
    return out


def _score_block(
    documents: pd.DataFrame, totals: pd.DataFrame, tree: Tree, part_bits: int, tokens: int, kinds: int, ends: int
) -> pd.DataFrame:
    row = documents.iloc[0]
    texts = _texts(row["data"], row["sizes"])
    of_words = totals["part"] >= 0
    hashes, numbers, sizes = _distinct_words(texts)
    own = _returned(totals[of_words].sort_values("part"), _word_parts(hashes, part_bits), np.int64)[numbers] if len(hashes) else np.zeros(0)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    logs = np.bincount(owner, np.log10(own + 1.0), minlength=len(sizes)) + np.log10(ends + 1.0)
    grams = distinct_grams(tree.symbols, texts)
    steps = _returned(totals[~of_words].sort_values("part", ascending=False), gram_parts(grams.grams, part_bits), np.int16)
    return pd.DataFrame(
        {
            "doc_id": pd.array(row["doc_ids"], dtype="Int64"),
            "held_out": row["held_out"],
            "n_tokens": sizes + 1,
            "n_known": np.bincount(owner, own > 0, minlength=len(sizes)).astype(np.int64) + int(ends > 0),
            "train_tokens": tokens,
            "base_score": logs - (sizes + 1) * np.log10(tokens + kinds + 1.0),
            "score": text_scores(tree.within, texts, grams, steps * LOG_STEP),
        }
    )


def text_likelihood(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)
    for every document, learned from all that aren't held out.

    Tokens are the words between ASCII white space, A-Z in lower case, and one
    end per text; n_known of them occur in the train_tokens of the training
    texts. base_score adds the log10 of their add-one frequencies; score is the
    log10 probability of the text under the suffix tree, each symbol's rounded
    down to a multiple of LOG_STEP. Null counts as the empty text, which is just
    its end. Repeated rows are scored and learned as often."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    blocks = stored(texts.mapInPandas(_pack, BLOCKS), "packed-texts")
    learned = F.size(F.filter("held_out", lambda held: ~held))
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    chars, ends = blocks.agg(F.coalesce(F.sum(size), F.lit(0)), F.coalesce(F.sum(learned), F.lit(0))).first()
    part_bits = (chars // PART_CHARS).bit_length()
    tree = learn_tree(blocks.select("held_out", "sizes", "data"), _training_texts)
    symbols, dense = tree.symbols, tree.dense

    def add_up_grams(key: tuple, lists: pd.DataFrame) -> pd.DataFrame:
        return _add_up_grams(key, lists, dense)

    listed = blocks.select("block", "held_out", "sizes", "data")
    words = listed.mapInPandas(partial(_word_lists, part_bits=part_bits), LISTS).groupBy("part")
    words = stored(words.applyInPandas(_add_up_words, WORD_TOTALS), "word-totals")
    grams = listed.mapInPandas(partial(_gram_lists, symbols=symbols, part_bits=part_bits), LISTS).groupBy("part")
    totals = words.select("block", "part", "totals").unionByName(grams.applyInPandas(add_up_grams, GRAM_TOTALS))

    kinds, tokens = words.agg(F.coalesce(F.sum("kinds"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    small = tree._replace(dense=None)
    score = partial(_score_block, tree=small, part_bits=part_bits, tokens=tokens + ends, kinds=kinds + int(ends > 0), ends=ends)

    def score_block(key: tuple, documents: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        return score(documents, own)

    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(score_block, SCORES)


def text_likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of all documents of the folder; a seventh of them, by the
    checksum of their id, is held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return text_likelihood(read_table(spark, data_dir, "documents"), checksum % 7 == 2)
