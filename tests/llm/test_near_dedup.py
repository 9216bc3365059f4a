import random

import pytest
from pyspark.sql import functions as F

from gatehouse.llm import near_dedup
from gatehouse.llm.components import components
from gatehouse.llm.near_dedup import near_duplicates, near_duplicates_job
from tests.conftest import sf_dir
from tests.llm.helpers import by_id, documents


def shingles(text):
    words = bytes(text or "", "utf-8").lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4)))


def brute_force(texts: dict) -> dict:
    """Every pair of documents that share a shingle is compared."""
    sets = {k: shingles(t) for k, t in texts.items()}
    parent = {k: k for k in texts}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    by_shingle = {}
    for k, own in sets.items():
        for s in own:
            by_shingle.setdefault(s, []).append(k)
    for a, b in {(a, b) for ids in by_shingle.values() for a in ids for b in ids if a < b}:
        if root(a) != root(b) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {k: (len(sets[k]), root(k)) for k in texts}


def edited(rng, text, share):
    return " ".join(rng.choice(["x", "É", "zz"]) + str(rng.random()) if rng.random() < share else w for w in text.split())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    say = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    texts = {k: say(rng.randrange(1, 200)) for k in range(60)}
    base, passage = say(150), say(60)
    texts |= {k: edited(rng, base, 0.02) for k in range(100, 220)}  # a large group around a text that isn't there
    texts |= {k: passage + " " + say(rng.randrange(60)) for k in range(300, 380)}  # a common passage, few links
    chain = say(100).split()
    texts |= {400 + k: " ".join(chain[6 * k : 6 * k + 60]) for k in range(7)}  # each is similar to its neighbours only
    texts |= {500: None, 501: "", 502: " \n", 503: "one", 504: "One", 505: "one two", 506: texts[5].upper(), 507: texts[5] + "\n", 508: "la " * 90_000}
    return texts


def test_groups_agree_with_brute_force(spark, texts):
    docs = documents(spark, texts, component_id=F.lit("clash"), signature=F.lit(1))
    got = by_id(near_duplicates(docs))
    want = brute_force(texts)
    assert {k: (r.n_shingles, r.component_id) for k, r in got.items()} == want
    assert all(r.kept == (k == r.component_id) for k, r in got.items())
    assert 100 < sum(k != root for k, (_, root) in want.items()) < 250


def test_large_postings_are_compared_in_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 8)
    few = {k: t for k, t in texts.items() if 300 <= k < 500}
    got = by_id(near_duplicates(documents(spark, few)))
    assert {k: r.component_id for k, r in got.items()} == {k: root for k, (_, root) in brute_force(few).items()}


def test_sample_documents(spark):
    folder = sf_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = by_id(near_duplicates_job(spark, folder))
    assert {k: (r.n_shingles, r.component_id) for k, r in got.items()} == brute_force(texts)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(2, "a b"), (2, "a b"), (None, "a b"), (1, "A b"), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, 0, True), (0, 0, True), (1, 1, True), (2, 1, False), (2, 1, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_long_chains_are_connected(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("SELECT 500L, 400L UNION ALL SELECT 7L, 7L"))
    got = {r.id: r.component for r in components(links).collect()}
    assert got == {k: 0 for k in range(201)} | {400: 400, 500: 400}
