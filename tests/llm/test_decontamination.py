import hashlib
import random
import re

from pyspark.sql import functions as F

from gatehouse.llm import decontamination
from gatehouse.llm.decontamination import find_contamination
from tests.llm.helpers import by_id, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def brute_force(texts: dict, items: list) -> dict:
    windows = []
    for item_id, text in items:
        w = words(text)
        size = min(13, len(w))
        windows += [(item_id, tuple(w[k : k + size])) for k in range(len(w) - size + 1) if w]
    out = {}
    for key, text in texts.items():
        w = words(text)
        hit, ids = set(), set()
        for item_id, window in windows:
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    ids.add(item_id)
        names = ",".join(sorted(str(i) for i in ids if i is not None))
        out[key] = (len(w), len(hit), len(ids), hashlib.sha256(names.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w))
    return out


def result(df):
    return {k: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for k, r in by_id(df).items()}


def test_agrees_with_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["a", "B", "c", "É", "é", "x9", "日本"]
    say = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "\n", ", ", "_"]) for _ in range(n))
    items = [(k, say(rng.choice([12, 13, 14, 30, 60, 5]))) for k in range(12)] + [(3, say(20)), (50, None), (51, "?!"), (52, "É"), (None, say(15))]
    texts = {k: say(rng.randrange(60)) for k in range(60)} | {100: None, 101: "", 102: "...", 103: "w " * 30_000}
    for k in range(60, 90):
        other = (rng.choice(items)[1] or "").upper().replace("é".upper(), "É")
        texts[k] = say(rng.randrange(300)) + other[rng.randrange(20) :] + say(rng.randrange(10))
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("words", F.lit("clash"))
    docs = documents(spark, texts, words=F.lit("clash"), hits=F.lit(1))
    want = brute_force(texts, items)
    assert result(find_contamination(docs, benchmark)) == want
    assert sum(w[4] for w in want.values()) > 20


def test_large_benchmarks_are_joined_by_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    text = " ".join(f"w{k}" for k in range(30))
    docs = documents(spark, {1: "a " + text, 2: "b"})
    got = result(find_contamination(docs, spark.createDataFrame([("q", text), ("q", text)], "item_id string, text string")))
    assert got[1][:3] == (31, 30, 1) and got[2][:3] == (1, 0, 0)


def test_empty_tables(spark):
    docs = documents(spark, {1: "a b"})
    none = spark.createDataFrame([], "item_id long, text string")
    assert result(find_contamination(docs, none))[1][:3] == (2, 0, 0)
    assert find_contamination(docs.limit(0), none).count() == 0
    nameless = spark.createDataFrame([(None, "a b")], "doc_id long, text string")
    assert find_contamination(nameless, nameless.withColumnRenamed("doc_id", "item_id")).first().n_hit == 0
