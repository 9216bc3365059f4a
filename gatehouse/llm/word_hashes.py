"""Hash the words of many texts at once, in arrays instead of Python strings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Texts are hashed together up to this size; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# A random number per byte; white space adds nothing to a word.
_CODES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
_CODES[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse


class Words(NamedTuple):
    """Hashes of all words of a block, the first word of each text (and the
    end), and where each word begins and ends in the block's bytes."""

    hashes: np.ndarray
    firsts: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    data: bytes


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, BLOCK_BYTES + 1024)
_INVERSES = _powers(pow(_BASE, -1, 2**64), BLOCK_BYTES + 1024)


def _scales(count: int) -> tuple[np.ndarray, np.ndarray]:
    if count <= len(_POWERS):
        return _POWERS[:count], _INVERSES[:count]
    return _powers(_BASE, count), _powers(pow(_BASE, -1, 2**64), count)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the information of each hash over all of its bits."""
    h = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def text_blocks(texts: Sequence[str | None], lower: bool = False) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8, cut into blocks, each with the number of its first text.
    `lower` takes the case from A-Z only."""
    block, size, first = [], 0, 0
    for number, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if block and size + len(data) > BLOCK_BYTES:
            yield first, block
            block, size, first = [], 0, number
        block.append(data.lower() if lower else data)
        size += len(data) + 1
    if block:
        yield first, block


def hash_words(texts: list[bytes]) -> Words:
    """Split texts at ASCII white space and hash every word."""
    data = b"\n".join(texts) + b"\n"
    codes = np.frombuffer(data, dtype=np.uint8)
    space = _SPACE[codes]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.append(0, edges)
    begins, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([0] + [len(text) + 1 for text in texts])
    firsts = np.searchsorted(begins, offsets)
    if not len(begins):
        return Words(np.zeros(0, dtype=np.uint64), firsts, begins, ends, data)
    powers, inverses = _scales(len(codes))
    sums = np.add.reduceat(_CODES[codes] * powers, begins)
    return Words(mixed(sums * inverses[begins]), firsts, begins, ends, data)


def hash_spans(hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the word hashes from each begin up to its end."""
    powers, inverses = _scales(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[begins]) * inverses[begins])


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` consecutive word hashes, also across texts."""
    begins = np.arange(max(0, len(hashes) - size + 1))
    return hash_spans(hashes, begins, begins + size)


def run_starts(firsts: np.ndarray, size: int) -> np.ndarray:
    """Where runs of `size` words begin that lie within one text."""
    inside = np.zeros(firsts[-1] + 1, dtype=np.int32)
    long = np.diff(firsts) >= size
    np.add.at(inside, firsts[:-1][long], 1)
    np.add.at(inside, firsts[1:][long] - size + 1, -1)
    return np.flatnonzero(np.cumsum(inside[:-1]))
