"""Compress vectors to short codes: each part of a vector is replaced by the
nearest entry of its codebook, which is learned by Lloyd's algorithm.

Vectors are stored in blocks, and each block holds a tree per part: leaves of
neighbouring points, every node a box with the number and sum of its points. A
second tree lies over the codebook's entries. Both are descended together. The
least and greatest distance between two boxes rule entries out for whole nodes;
a node with one entry left is assigned by its sum, without a look at its
points. Only the points of leaves with several entries left are compared with
each of those, in whole numbers, so no result depends on rounding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.tables import stored
from gatehouse.sources.warehouse import read_table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
# Components are stored as whole multiples of 1/SCALE.
SCALE = 256
# Points of a tree's leaf at most.
LEAF_POINTS = 16

BLOCKS = "vec_ids array<long>, labels array<string>, points binary, owners binary"


class Boxes:
    """The nodes of one level of a tree, for all parts in a row: the ranges of
    points they cover, their corners and their sums."""

    def __init__(self, points: np.ndarray, edges: np.ndarray):
        size = points.shape[1]
        flat = points.reshape(-1, points.shape[2])
        # Nodes without points get some place; their counts are 0.
        starts = np.minimum((np.arange(len(points))[:, None] * size + edges[:-1]).ravel(), len(flat) - 1)
        self.begins, self.counts = starts, np.tile(np.diff(edges), len(points))
        self.low, self.high = np.minimum.reduceat(flat, starts), np.maximum.reduceat(flat, starts)
        self.sums = np.add.reduceat(flat, starts)


def node_edges(size: int, depth: int) -> np.ndarray:
    return size * np.arange((1 << depth) + 1) >> depth


def tree_depth(size: int, leaf: int) -> int:
    """Levels below the root so that each leaf holds at most `leaf` points."""
    return (-(-size // leaf) - 1).bit_length()


def tree_order(points: np.ndarray, depth: int) -> np.ndarray:
    """For each part, the order that puts the points of every node next to each
    other. A node is halved across its widest side."""
    parts, size, _ = points.shape
    order = np.tile(np.arange(size), (parts, 1))
    rows = np.arange(parts)[:, None]
    for level in range(depth):
        edges = node_edges(size, level)
        own = points[rows, order]
        boxes = Boxes(own, edges)
        widest = (boxes.high - boxes.low).argmax(axis=1).reshape(parts, -1)
        node = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        values = np.take_along_axis(own, widest[:, node][:, :, None], axis=2)[:, :, 0]
        span = int(values.max() - values.min()) + 1
        order = np.take_along_axis(order, np.argsort(node * span + (values - values.min()), axis=1, kind="stable"), axis=1)
    return order


def _bounds(points: Boxes, entries: Boxes, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest squared distance between the points of two boxes."""
    over, under = points.low[a] - entries.high[b], entries.low[b] - points.high[a]
    near = np.maximum(np.maximum(over, under), 0)
    far = np.maximum(points.high[a] - entries.low[b], entries.high[b] - points.low[a])
    return (near * near).sum(axis=1), (far * far).sum(axis=1)


def nearest(points: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point, the lowest of equally near ones, and
    the number and sum of the points of every entry.

    `points` (part, place, component) lie in the order of `tree_order`."""
    parts, size, width = points.shape
    n_entries = codebooks.shape[1]
    depth, entry_depth = tree_depth(size, LEAF_POINTS), tree_depth(n_entries, 1)
    entry_order = tree_order(codebooks, entry_depth)
    entries = np.take_along_axis(codebooks, entry_order[:, :, None], axis=1)
    entry_levels = [Boxes(entries, node_edges(n_entries, k)) for k in range(entry_depth + 1)]
    single = entry_levels[-1]  # its nodes hold one entry at most
    codes = np.empty(parts * size, dtype=np.int64)
    counts = np.zeros(parts * n_entries, dtype=np.int64)
    sums = np.zeros((parts * n_entries, width), dtype=np.int64)
    entry_number = (np.arange(parts)[:, None] * n_entries + entry_order).ravel()

    a = b = np.arange(parts)  # pairs of a node of points and a node of entries
    level = 0
    for depth_now in range(depth + 1):
        boxes = Boxes(points, node_edges(size, depth_now))
        while True:
            least, greatest = _bounds(boxes, entry_levels[level], a, b)
            firsts = np.flatnonzero(np.diff(a, prepend=-1))
            limit = np.minimum.reduceat(greatest, firsts) if len(a) else greatest
            keep = least <= np.repeat(limit, np.diff(np.append(firsts, len(a))))
            a, b = a[keep], b[keep]
            if level == entry_depth or (level > depth_now and depth_now < depth):
                break
            # The nodes of all parts are numbered in a row, so those below b are 2b and 2b + 1.
            a, b, level = np.repeat(a, 2), np.column_stack([2 * b, 2 * b + 1]).ravel(), level + 1
            held = entry_levels[level].counts[b] > 0
            a, b = a[held], b[held]
        if level == entry_depth and len(a):
            firsts = np.flatnonzero(np.diff(a, prepend=-1))
            settled = np.diff(np.append(firsts, len(a))) == 1
            whole, owner = a[firsts[settled]], entry_number[single.begins[b[firsts[settled]]]]
            np.add.at(counts, owner, boxes.counts[whole])
            np.add.at(sums, owner, boxes.sums[whole])
            codes[_ranges(boxes.begins[whole], boxes.counts[whole])] = np.repeat(owner, boxes.counts[whole])
            open_pairs = np.repeat(~settled, np.diff(np.append(firsts, len(a))))
            a, b = a[open_pairs], b[open_pairs]
        if depth_now < depth:
            # Both halves of a node keep its entries; pairs of one node stay together.
            firsts = np.flatnonzero(np.diff(a, prepend=-1))
            lengths = np.diff(np.append(firsts, len(a)))
            again = _ranges(np.repeat(firsts, 2), np.repeat(lengths, 2))
            second = np.repeat(np.tile([0, 1], len(firsts)), np.repeat(lengths, 2))
            a, b = 2 * a[again] + second, b[again]
    if len(a):
        flat = points.reshape(-1, width)
        lengths = boxes.counts[a]
        at = _ranges(boxes.begins[a], lengths)
        own = np.repeat(entry_number[single.begins[b]], lengths)
        distance = ((flat[at] - codebooks.reshape(-1, width)[own]) ** 2).sum(axis=1)
        best = np.full(len(flat), np.iinfo(np.int64).max)
        np.minimum.at(best, at, distance)
        ties = distance == best[at]
        chosen = np.full(len(flat), parts * n_entries)
        np.minimum.at(chosen, at[ties], own[ties])
        places = np.flatnonzero(chosen < parts * n_entries)
        codes[places] = chosen[places]
        np.add.at(counts, codes[places], 1)
        np.add.at(sums, codes[places], flat[places])
    codes = codes.reshape(parts, size) - np.arange(parts)[:, None] * n_entries
    return codes, counts.reshape(parts, n_entries), sums.reshape(parts, n_entries, width)


def _ranges(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, as many as its length, in a row."""
    offsets = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(begins - offsets, lengths)


def _whole_numbers(vectors: pd.Series) -> np.ndarray:
    """(part, place, component) of vectors in whole multiples of 1/SCALE."""
    values = np.floor(np.array(vectors.tolist(), dtype=np.float64) * SCALE).astype(np.int64)
    return values.reshape(len(values), PARTS, -1).transpose(1, 0, 2)


def _plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each batch of vectors as a block, its points in the order of the trees."""
    for batch in batches:
        if len(batch):
            points = _whole_numbers(batch["vector"])
            order = tree_order(points, tree_depth(len(batch), LEAF_POINTS))
            points = np.take_along_axis(points, order[:, :, None], axis=1)
            yield pd.DataFrame(
                {
                    "vec_ids": [batch["vec_id"].to_numpy()],
                    "labels": [batch["label"].tolist()],
                    "points": [points.astype(np.int32).tobytes()],
                    "owners": [order.astype(np.int32).tobytes()],
                }
            )


def _points(row, n: int) -> np.ndarray:
    return np.frombuffer(row.points, dtype=np.int32).reshape(PARTS, n, -1).astype(np.int64)


def _learned(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the mean of the points nearest to it, rounded down."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((codebooks.shape[0] * codebooks.shape[1], codebooks.shape[2] + 1), dtype=np.int64)
        for batch in batches:
            for row in batch.itertuples():
                _, counts, sums = nearest(_points(row, row.n), codebooks)
                totals += np.concatenate([counts[:, :, None], sums], axis=2).reshape(totals.shape)
        yield pd.DataFrame({"at": np.arange(totals.size), "total": totals.ravel()})

    sums = blocks.select("points", F.size("vec_ids").alias("n")).mapInPandas(add_up, "at int, total long")
    rows = sums.groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    totals = np.zeros(codebooks.shape[0] * codebooks.shape[1] * (codebooks.shape[2] + 1), dtype=np.int64)
    totals[rows["at"].to_numpy()] = rows["total"]
    totals = totals.reshape(*codebooks.shape[:2], -1)
    counts = totals[:, :, :1]
    return np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), codebooks)


def _encoded(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                n = len(row.vec_ids)
                points = _points(row, n)
                codes, _, _ = nearest(points, codebooks)
                error = ((points - np.take_along_axis(codebooks, codes[:, :, None], axis=1)) ** 2).sum(axis=2)
                order = np.frombuffer(row.owners, dtype=np.int32).reshape(PARTS, n)
                own_codes, own_error = np.empty((n, PARTS), dtype=np.uint8), np.zeros(n, dtype=np.int64)
                for part in range(PARTS):
                    own_codes[order[part], part] = codes[part]
                    own_error[order[part]] += error[part]
                yield pd.DataFrame({"vec_id": row.vec_ids, "label": row.labels, "code": [c.tobytes() for c in own_codes], "error": own_error})

    return blocks.select("vec_ids", "labels", "points", "owners").mapInPandas(encode, "vec_id long, label string, code binary, error long")


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every vector, and the codebooks by part,
    entry and component.

    A code holds one byte per part, the number of the nearest entry; error is the
    squared distance to the entries in units of 1/SCALE². Codebooks begin as the
    ENTRIES vectors with the smallest vec_ids, fewer where there are fewer, and are
    learned in ROUNDS rounds from all vectors.

    Vectors that are null or hold a null, NaN or infinity are left out, rows
    without vec_id too. All others need one length, a multiple of PARTS, and
    components below 2^22; else the run fails. Repeated rows are encoded as often."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("string").alias("label")
    ).filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite)
    first = rows.select("vec_id", "vector").orderBy("vec_id", "vector").limit(ENTRIES).toPandas()
    if not len(first):
        return rows.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((PARTS, 0, 0), dtype=np.int64)
    codebooks = _whole_numbers(first["vector"])
    blocks = stored(rows.mapInPandas(_plant, BLOCKS), "vector-blocks")
    for _ in range(ROUNDS):
        codebooks = _learned(blocks, codebooks)
    return _encoded(blocks, codebooks), codebooks


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all vectors of the folder, with the error summed over equal
    labels and a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    # Stored before it is joined, so that a label with very many vectors is split over tasks.
    codes = stored(codes, "vector-codes")
    errors = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label"), "label-errors")
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256")
    )
