"""A probabilistic suffix tree over the characters of texts.

The tree predicts the next symbol from the longest context it holds. A context
is held only where its distribution diverges enough from that of the next
shorter one to pay for itself. Unseen symbols fall back on shorter contexts.
Symbols are bytes; the rarest bytes share one symbol, divided by frequency.

A gram is a symbol behind its context, as one number: the nearest symbol of the
context in the highest bits, the symbol itself in the lowest. Sorted grams thus
keep all contexts with the same ending together. Only the probabilities after
the shortest contexts are held in one place. The branches below them grow with
the corpus and are worked out part by part: all contexts that end in the same
ROOT_DEPTH symbols lie in one part."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.word_hashes import mixed

SYMBOL_BITS = 6
SYMBOLS = 1 << SYMBOL_BITS
# Symbols of the longest contexts, of those that are held in one dense table, and
# of the contexts whose branches stay together.
DEPTH, DENSE_DEPTH = 7, 3
ROOT_DEPTH = DENSE_DEPTH + 1
# A context is held when it saves so many nats in the training text, however long that is.
LEAST_GAIN = 6.0
START = b"\n" * DEPTH
# A gram and the number of its text share 64 bits.
TEXT_BITS = 64 - SYMBOL_BITS * (DEPTH + 1)


class Texts(NamedTuple):
    """Up to 2 ** TEXT_BITS texts in a row, each behind a START of its own."""

    data: np.ndarray
    sizes: np.ndarray  # bytes of each text, without its start

    def inside(self) -> np.ndarray:
        """Places that belong to texts, not to the starts in front of them."""
        out = np.ones(len(self.data), dtype=bool)
        begins = np.cumsum(self.sizes + DEPTH) - self.sizes
        out[(begins[:, None] - 1 - np.arange(DEPTH)).ravel()] = False
        return out


class Tree(NamedTuple):
    symbols: np.ndarray  # the symbol of each byte
    within: np.ndarray  # log10 probability of each byte within its symbol
    dense: np.ndarray  # probability by gram of DENSE_DEPTH


class Grams(NamedTuple):
    """Distinct grams of some texts, ascending, and the text of each occurrence."""

    grams: np.ndarray
    firsts: np.ndarray  # the first occurrence of each gram
    owners: np.ndarray


def spelled(text: str | None) -> bytes:
    """The words of a text, A-Z in lower case, divided by a space and closed by
    a line end, which no word holds."""
    return b" ".join((text or "").encode("utf-8", "replace").lower().split()) + b"\n"


def joined(texts: Sequence[str | None]) -> tuple[bytes, list[int]]:
    """The data and the sizes of Texts."""
    data = [spelled(text) for text in texts]
    return b"".join(START + d for d in data), [len(d) for d in data]


def _grams(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The gram at each place, with a context of `depth` symbols."""
    out = symbols.astype(np.uint64)
    for back in range(1, depth + 1):
        nearer = symbols[:-back].astype(np.uint64)
        nearer <<= np.uint64(SYMBOL_BITS * (depth + 1 - back))
        out[back:] |= nearer
    return out


def _shortened(grams: np.ndarray, depth: int) -> np.ndarray:
    """Grams of DEPTH with only the nearest `depth` symbols of their contexts."""
    return grams >> SYMBOL_BITS * (DEPTH + 1 - depth) << SYMBOL_BITS | grams & (SYMBOLS - 1)


def _byte_counts(blocks: Iterator[Texts]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(256, dtype=np.int64)
    for texts in blocks:
        counts += np.bincount(texts.data[texts.inside()], minlength=256)
    yield pd.DataFrame({"code": np.arange(256), "n": counts})


def _gram_counts(blocks: Iterator[Texts], symbols: np.ndarray) -> Iterator[pd.DataFrame]:
    for texts in blocks:
        grams = _grams(symbols[texts.data], DENSE_DEPTH)[texts.inside()].astype(np.uint32)
        used, n = np.unique(grams, return_counts=True)
        yield pd.DataFrame({"code": used.astype(np.int64), "n": n})


def _gains(own: np.ndarray, shorter: np.ndarray, n: np.ndarray) -> np.ndarray:
    """What each gram saves in the training text by a context of its own, in nats."""
    return n * np.log(own / shorter)


def _dense(counts: np.ndarray) -> np.ndarray:
    """Probabilities by gram of DENSE_DEPTH, each level smoothed by the one above."""
    chances = np.full((1, SYMBOLS), 1 / SYMBOLS, dtype=np.float32)
    for depth in range(DENSE_DEPTH + 1):
        n = counts.reshape(SYMBOLS**depth, -1, SYMBOLS).sum(axis=1, dtype=np.float32)
        kinds = np.maximum((n > 0).sum(axis=1, keepdims=True), 1).astype(np.float32)
        shorter = np.repeat(chances, SYMBOLS if depth else 1, axis=0)
        chances = (n + kinds * shorter) / (n.sum(axis=1, keepdims=True) + kinds)
        if depth:
            unheld = _gains(chances, shorter, n).sum(axis=1) < LEAST_GAIN
            chances[unheld] = shorter[unheld]
    return chances.ravel()


def _summed(counts: DataFrame, size: int) -> np.ndarray:
    """Counts by code, of which there are no more than `size`."""
    rows = counts.groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size, dtype=np.float32 if size > 256 else np.float64)
    out[rows["code"].to_numpy(dtype=np.int64)] = rows["n"]
    return out


def learn_tree(blocks: DataFrame, opened) -> Tree:
    """Learn the symbols and the shortest contexts from all training texts.
    `opened` turns a batch of the blocks' rows into Texts."""

    def counted(count) -> DataFrame:
        return blocks.mapInPandas(lambda batches: count(t for b in batches for t in opened(b)), "code long, n long")

    counts = _summed(counted(_byte_counts), 256)
    order = np.argsort(-counts, kind="stable")
    symbols = np.full(256, SYMBOLS - 1, dtype=np.uint8)
    symbols[order[: SYMBOLS - 1]] = np.arange(SYMBOLS - 1)
    shared = counts[order[SYMBOLS - 1 :]] + 1
    within = np.zeros(256)
    within[order[SYMBOLS - 1 :]] = np.log10(shared / shared.sum())
    return Tree(symbols, within, _dense(_summed(counted(partial(_gram_counts, symbols=symbols)), SYMBOLS ** (DENSE_DEPTH + 1))))


def distinct_grams(symbols: np.ndarray, texts: Texts) -> Grams:
    """All grams of the texts, sorted together with the numbers of their texts."""
    keys = _grams(symbols[texts.data], DEPTH)[texts.inside()]
    keys <<= np.uint64(TEXT_BITS)
    keys |= np.repeat(np.arange(len(texts.sizes), dtype=np.uint64), texts.sizes)
    keys.sort()
    owners = (keys & np.uint64((1 << TEXT_BITS) - 1)).astype(np.uint16)
    keys >>= np.uint64(TEXT_BITS)
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return Grams(keys[firsts].astype(np.int64), firsts, owners)


def gram_parts(grams: np.ndarray, part_bits: int) -> np.ndarray:
    """The part of each gram, by the ending of its context."""
    roots = (grams >> SYMBOL_BITS * (DEPTH + 1 - ROOT_DEPTH)).astype(np.uint64)
    return (mixed(roots) & np.uint64((1 << part_bits) - 1)).astype(np.int64)


def gram_logs(grams: np.ndarray, counts: np.ndarray, dense: np.ndarray) -> np.ndarray:
    """The log10 probability of each gram's last symbol behind its context.

    `grams` are all distinct grams of a part, also those that only occur in
    texts to be scored; `counts` is how often the training texts hold them."""
    chances = dense[_shortened(grams, DENSE_DEPTH)].astype(np.float64)
    for depth in range(ROOT_DEPTH, DEPTH + 1):
        level, at = np.unique(_shortened(grams, depth), return_inverse=True)
        shorter = np.empty(len(level))
        shorter[at] = chances
        n = np.bincount(at, counts, minlength=len(level))
        of = np.cumsum(np.diff(level >> SYMBOL_BITS, prepend=-1) != 0) - 1
        total, kinds = np.bincount(of, n), np.bincount(of, n > 0)
        own = (n + kinds[of] * shorter) / np.maximum(total + kinds, 1)[of]
        seen = n > 0
        gains = np.bincount(of[seen], _gains(own[seen], shorter[seen], n[seen]), minlength=len(total))
        chances = np.where(gains[of] >= LEAST_GAIN, own, shorter)[at]
    return np.log10(chances)


def text_scores(tree_within: np.ndarray, texts: Texts, grams: Grams, logs: np.ndarray) -> np.ndarray:
    """The log10 probability of each text, from the logs of its distinct grams."""
    each = np.repeat(logs, np.diff(np.append(grams.firsts, len(grams.owners))))
    spread = np.add.reduceat(tree_within[texts.data[texts.inside()]], np.cumsum(texts.sizes) - texts.sizes)
    return spread + np.bincount(grams.owners, each, minlength=len(texts.sizes))
