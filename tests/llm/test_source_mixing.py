import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gatehouse.llm import source_mixing
from gatehouse.llm.source_mixing import mix_sources


@pytest.fixture(scope="module")
def docs(spark):
    """Source a holds 800 of 1000 tokens, b 150, null 50, in documents of five tokens."""
    source = F.when(F.col("id") < 160, "a").when(F.col("id") < 190, "b")
    df = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("a b c  d\ne").alias("text"), source.alias("source"))
    return df.withColumn("weight", F.lit("clash")).withColumn("pass", F.lit(0)).cache()


def tokens_by_source(rows):
    out = Counter()
    for r in rows:
        out[r.source] += r.tokens
    return out


def test_weights_reach_the_wanted_evenness_and_use_every_document(docs):
    rows = mix_sources(docs, evenness=0.9).collect()
    weights = {r.source: r.weight for r in rows}
    entropy = -sum(w * math.log(w) for w in weights.values()) / math.log(3)
    assert entropy == pytest.approx(0.9, abs=1e-4)
    drawn = tokens_by_source(rows)
    assert {r.doc_id for r in rows} == set(range(200)) and drawn["a"] == 800
    for source, weight in weights.items():
        assert drawn[source] == pytest.approx(weight * 800 / weights["a"], abs=5)


def test_repetition_limit_and_budget(docs):
    rows = mix_sources(docs, evenness=None, max_repeats=2.0).collect()
    assert max(Counter(r.doc_id for r in rows).values()) == 2
    assert tokens_by_source(rows)[None] == 100
    assert sum(r.tokens for r in mix_sources(docs, budget=300).collect()) == pytest.approx(300, abs=15)
    with pytest.raises(ValueError):
        mix_sources(docs, evenness=0.9, max_repeats=2.0)


def test_every_stretch_has_the_weights_whatever_the_blocks(docs, monkeypatch):
    monkeypatch.setattr(source_mixing, "BLOCK_DOCUMENTS", 7)
    rows = sorted(mix_sources(docs, evenness=1.0).collect(), key=lambda r: r.place)
    assert tokens_by_source(rows) == {"a": 800, "b": 800, None: 800}
    half = tokens_by_source(rows[: len(rows) // 2])
    assert all(half[s] == pytest.approx(400, abs=15) for s in half)
    # Each pass holds every document at most once.
    assert max(Counter((r.doc_id, r["pass"]) for r in rows).values()) == 1


def test_a_huge_source_keeps_its_last_short_documents(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "document_tokens", lambda docs: docs)
    tokens = F.when(F.col("id") == 0, 20_000_000_000).otherwise(1)
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), tokens.alias("tokens"))
    assert sorted(r.doc_id for r in mix_sources(docs).collect()) == list(range(40))


def test_a_tiny_source_is_repeated_within_the_limit(spark, monkeypatch):
    sized = spark.createDataFrame([(1, "huge", 20_000_000_000), (2, "tiny", 1)], "doc_id long, source string, tokens long")
    monkeypatch.setattr(source_mixing, "document_tokens", lambda docs: docs)
    drawn = Counter(row.source for row in mix_sources(sized).collect())
    assert drawn["huge"] == 1 and 900 <= drawn["tiny"] <= source_mixing.MOST_REPEATS


def test_odd_tables(spark):
    schema = "doc_id long, text string, source string"
    rows = [(1, None, "a"), (2, "", None), (None, "x " * 100_000, "a"), (3, "y", "b"), (3, "y", "b")]
    got = mix_sources(spark.createDataFrame(rows, schema), evenness=0.5).collect()
    assert {r.doc_id for r in got} == {1, 2, 3, None}
    empty = mix_sources(spark.createDataFrame([], schema))
    assert empty.count() == 0 and empty.columns == ["doc_id", "source", "tokens", "pass", "place", "weight"]
