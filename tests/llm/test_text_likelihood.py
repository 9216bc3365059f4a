import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatehouse.llm import text_likelihood as likelihood
from tests.conftest import sf_dir
from tests.llm.helpers import by_id, documents


def words(text):
    return bytes(text or "", "utf-8").lower().split() + [None]


def brute_force(texts, held_out):
    counts = Counter(w for k, t in texts.items() if k not in held_out for w in words(t))
    total = sum(counts.values())
    out = {}
    for k, t in texts.items():
        logs = [math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words(t)]
        out[k] = (k in held_out, len(logs), sum(counts[w] > 0 for w in words(t)), total, pytest.approx(sum(logs), rel=1e-9))
    return out


def result(rows):
    return {k: (r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for k, r in rows.items()}


def test_word_scores_agree_with_brute_force(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "BLOCK_CHARS", 500)
    monkeypatch.setattr(likelihood, "PART_CHARS", 400)
    rng = random.Random(2)
    texts = {k: " ".join(rng.choice(["the", "The", "É", "é", "a\x00b", f"w{rng.randrange(300)}"]) for _ in range(rng.randrange(50))) for k in range(150)}
    texts |= {200: None, 201: "", 202: "\n", 203: "w1 " * 60_000}
    docs = documents(spark, texts, held_out=F.lit("clash"), score=F.lit(1))
    rows = by_id(likelihood.text_likelihood(docs, F.col("doc_id") % 3 == 0))
    assert result(rows) == brute_force(texts, {k for k in texts if k % 3 == 0})
    assert all(-math.inf < r.score < 0 for r in rows.values())


def test_tree_predicts_held_out_texts_better_than_word_frequencies(spark):
    rows = likelihood.text_likelihood_job(spark, sf_dir("sf0.1")).toPandas()
    held = rows[rows["held_out"]]
    assert len(rows) == 10_000 and 1200 < len(held) < 1700
    assert held["score"].sum() > 0.98 * held["base_score"].sum()


def tree_scores(spark, learned, texts):
    """Scores of texts under the tree of others."""
    docs = documents(spark, dict(enumerate(texts))).unionByName(learned.withColumn("doc_id", F.lit(-1).cast("long")))
    rows = by_id(likelihood.text_likelihood(docs, F.col("doc_id") >= 0))
    return np.array([rows[k].score for k in range(len(texts))])


def test_long_contexts_are_held_in_a_large_corpus(spark):
    """What follows depends on a letter four or seven places back, in a few of 31 million characters."""
    words = ["xaaay", "zaaaw", "qbbbbbbe", "rbbbbbbf"]
    rare = documents(spark, {k: words[k % 4] for k in range(160)})
    rest = spark.range(1500).select(F.col("id").alias("doc_id"), F.repeat(F.lit("lo "), 7000).alias("text"))
    learned = rare.unionByName(rest, allowMissingColumns=True)
    right, wrong, far_right, far_wrong = tree_scores(spark, learned, ["xaaay", "xaaaw", "qbbbbbbe", "qbbbbbbf"])
    assert right > wrong + 1 and far_right > far_wrong + 1


def test_tree_is_a_distribution(spark, monkeypatch):
    """After any context, the probabilities of all next symbols add up to one."""
    docs = documents(spark, {k: "abab abba ab " * 20 + "abbb" for k in range(3)})
    # A text is its words and a closing line end: of all texts up to some length none may have more than its share.
    letters = ["a", "b"]
    shorter = [""]
    every = [""]
    for _ in range(7):
        shorter = [t + x for t in shorter for x in letters]
        every += shorter
    mass = (10 ** tree_scores(spark, docs, every)).sum()
    assert mass <= 1 + 1e-6
    texts = ["abab", None, "xyz é" * 5000, "abba"]
    together = tree_scores(spark, docs, texts)
    monkeypatch.setattr(likelihood, "BLOCK_CHARS", 1)
    monkeypatch.setattr(likelihood, "PART_CHARS", 1000)
    assert np.allclose(together, tree_scores(spark, docs, texts))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    got = likelihood.text_likelihood(docs, F.col("doc_id") == 2).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(0, 3, 3, 9), (1, 3, 3, 9), (1, 3, 3, 9), (2, 1, 1, 9)]
    alone = likelihood.text_likelihood(docs, F.lit(True)).collect()
    assert {(r.n_known, r.train_tokens) for r in alone} == {(0, 0)}
    assert likelihood.text_likelihood(docs.limit(0), F.lit(False)).count() == 0
