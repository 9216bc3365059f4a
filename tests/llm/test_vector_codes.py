import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatehouse.llm import vector_codes
from tests.conftest import sf_dir
from tests.llm.helpers import by_id

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows: list) -> tuple[dict, list]:
    """Lloyd's algorithm with every distance worked out."""
    kept = sorted((k, v, label) for k, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    whole = np.array([[math.floor(256 * x) for x in v] for _, v, _ in kept]).reshape(len(kept), 16, -1)
    books = [whole[:64, p].copy() for p in range(16)]

    def assign():
        distances = [((whole[:, p, None, :] - books[p][None]) ** 2).sum(axis=2) for p in range(16)]
        return [d.argmin(axis=1) for d in distances], sum(d.min(axis=1) for d in distances)

    for _ in range(2):
        codes, _ = assign()
        for p in range(16):
            for entry in set(codes[p]):
                own = whole[codes[p] == entry, p]
                books[p][entry] = own.sum(axis=0) // len(own)
    codes, errors = assign()
    by_label = Counter()
    for (_, _, label), error in zip(kept, errors, strict=True):
        by_label[label] += int(error)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    return {
        k: ("".join(f"{codes[p][n]:02x}" for p in range(16)), int(errors[n]), by_label[label], digest) for n, (k, _, label) in enumerate(kept)
    }


def result(df) -> dict:
    return {k: tuple(r)[1:] for k, r in by_id(df, "vec_id").items()}


@pytest.mark.parametrize("n", [1, 5, 64, 65, 700])
def test_odd_rows_ties_and_few_vectors(spark, scratch, n):
    rng = np.random.default_rng(n)
    rows = [(int(k) * 3, [float(x) for x in rng.integers(-3, 4, 32) / 100], int(k) % 3 or None) for k in range(n)]
    rows += [(1, None, 1), (2, [None] * 32, 1), (4, [math.nan] * 32, 2), (5, [math.inf] * 32, 2), (7, [-0.001] * 32, None), (10_000, [1000.5] * 32, 1)]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({"vector": F.lit("?"), "code": F.lit("?")})
    table.write.parquet(f"{scratch}/embeddings.parquet")
    assert result(vector_codes.vector_codes_job(spark, scratch)) == brute_force(rows)


def test_no_vectors(spark, scratch):
    spark.createDataFrame([(1, None, 1)], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    assert vector_codes.vector_codes_job(spark, scratch).count() == 0


def test_pruned_search_finds_the_nearest_entries():
    rng = np.random.default_rng(3)
    for size, entries, spread in [(1, 1, 9), (40, 3, 2), (3000, 64, 200), (777, 50, 3)]:
        points = rng.integers(-spread, spread + 1, (16, size, 4)) + rng.integers(0, 3, (16, size, 1)) * 500
        books = rng.integers(-spread, spread + 1, (16, entries, 4)) + rng.integers(0, 3, (16, entries, 1)) * 500
        order = vector_codes.tree_order(points, vector_codes.tree_depth(size, vector_codes.LEAF_POINTS))
        assert (np.sort(order, axis=1) == np.arange(size)).all()
        points = np.take_along_axis(points, order[:, :, None], axis=1)
        codes, counts, sums = vector_codes.nearest(points, books)
        want = ((points[:, :, None] - books[:, None]) ** 2).sum(axis=3).argmin(axis=2)
        assert (codes == want).all()
        for part in range(16):
            assert (counts[part] == np.bincount(want[part], minlength=entries)).all()
            assert (sums[part][want[part][0]] == points[part][want[part] == want[part][0]].sum(axis=0)).all()


def test_vectors_of_a_folder(spark):
    table = spark.read.parquet(f"{sf_dir('sf0.01')}/embeddings.parquet").select("vec_id", "embedding", "label")
    assert result(vector_codes.vector_codes_job(spark, sf_dir("sf0.01"))) == brute_force([tuple(r) for r in table.collect()])
