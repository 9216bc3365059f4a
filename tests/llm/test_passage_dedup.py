import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatehouse.llm import passage_dedup
from gatehouse.llm.passage_dedup import remove_repeated_passages, repeated_passages_job
from gatehouse.llm.word_hashes import hash_words, text_blocks
from tests.conftest import sf_dir
from tests.llm.helpers import by_id, documents


def brute_force(texts: dict, size: int = 50) -> dict:
    first, out = {}, {}
    words = {k: (t or "").encode().split() for k, t in texts.items()}
    for k in sorted(words):
        for n in range(len(words[k]) - size + 1):
            first.setdefault(b" ".join(words[k][n : n + size]), k)
    for k, w in words.items():
        gone = set()
        for n in range(len(w) - size + 1):
            if first[b" ".join(w[n : n + size])] < k:
                gone.update(range(n, n + size))
        out[k] = (" ".join(x.decode() for n, x in enumerate(w) if n not in gone), len(w), len(gone))
    return out


def result(df):
    return {k: (r.text, r.n_words, r.n_removed) for k, r in by_id(df).items()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    say = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    passages = [say(n) for n in (49, 50, 51, 80, 200)]
    texts = {k: say(rng.randrange(30)) + "\n" + rng.choice(passages) + "\t " + say(rng.randrange(60)) for k in range(120)}
    texts |= {k: texts[k - 100] for k in range(200, 215)}
    for k in range(215, 240):  # near copies: one word differs
        words = passages[4].split()
        words[rng.randrange(200)] = "É"
        texts[k] = " ".join(words)
    return texts | {300: None, 301: "", 302: "la " * 300, 303: "la " * 500, 304: passages[4][:-1], 305: say(250_000) + " " + passages[1]}


def test_agrees_with_brute_force(spark, texts):
    docs = documents(spark, texts, anchor=F.lit("clash"), starts=F.lit(1))
    got = result(remove_repeated_passages(docs))
    assert got == brute_force(texts)
    assert sum(r[2] > 0 for r in got.values()) > 90


def test_every_occurrence_in_a_document_goes(spark):
    rng = random.Random(3)
    a, b, x, y, shared = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for n in (40, 40, 40, 40, 60))
    texts = {1: f"{a} {shared} {b}", 2: f"{x} {shared} {y} {x} {shared} {y}", 3: f"{shared} {y} {shared} {b}"}
    got = result(remove_repeated_passages(documents(spark, texts)))
    assert got == brute_force(texts)
    assert got[2][2] == 120


def test_a_full_sketch_loses_nothing(spark, texts, monkeypatch):
    monkeypatch.setattr(passage_dedup, "LEAST_CELLS", 64)
    monkeypatch.setattr(passage_dedup, "MOST_CELLS", 64)
    monkeypatch.setattr(passage_dedup, "BROADCAST_DOCUMENTS", 0)
    few = {k: t for k, t in texts.items() if k < 300}
    assert result(remove_repeated_passages(documents(spark, few))) == brute_force(few)


def test_sample_documents(spark):
    folder = sf_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    want = {k: (n, gone, hashlib.sha256(t.encode()).hexdigest()) for k, (t, n, gone) in brute_force(texts).items()}
    assert {k: (r.n_words, r.n_removed, r.kept_sha256) for k, r in by_id(repeated_passages_job(spark, folder)).items()} == want


def test_odd_rows(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(2, text), (2, text), (None, text), (1, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect()) == [(0, 0), (1, 0), (2, 60), (2, 60)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_words_are_hashed_by_their_bytes():
    texts = ["a bc  a\n", "", None, " É\x0bbc\xa0x ", "x" * 3_000_000 + " a"]
    seen = {}
    for first, block in text_blocks(texts):
        words = hash_words(block)
        for k, data in enumerate(block):
            own = words.hashes[words.firsts[k] : words.firsts[k + 1]]
            assert len(own) == len(data.split())
            for word, h in zip(data.split(), own, strict=True):
                assert seen.setdefault(word, h) == h
    assert len(np.unique(list(seen.values()))) == len(seen) == 5


def test_texts_that_repeat_nothing(spark):
    texts = {k: " ".join(f"w{k}x{n}" for n in range(80)) for k in range(3)}
    got = by_id(remove_repeated_passages(documents(spark, texts)))
    assert {k: (r.text, r.n_removed) for k, r in got.items()} == {k: (t, 0) for k, t in texts.items()}
