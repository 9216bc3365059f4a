import re
from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from gatehouse.llm import filter_audit
from tests.conftest import sf_dir
from tests.llm.helpers import documents

LABELS = "doc_id long, quality int, toxic int"


def brute_force(docs: list, labels: dict) -> dict:
    """Applies the filters document by document, order by order."""
    first = {}
    for k, text, _ in docs:
        if k is not None:
            first[text or ""] = min(k, first.get(text or "", k))
    failed = []
    for k, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search("[#$%&*|]", text) is not None,
            "E": k is not None and first[text] < k,
        }
        failed.append((part or "", {f for f, x in fails.items() if x}, *labels.get(k, (0, 0))))
    out, shapley = {}, Counter()
    for part in {f[0] for f in failed}:
        for order in permutations("ABCDE"):
            left, removed_before = [f for f in failed if f[0] == part], []
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                unique = sum(f[0] == part and f[1] == {name} for f in failed)
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in f[1] for f in removed_before), unique,
                    sum(f[2] == 1 for f in gone), sum(f[3] == 1 for f in gone),
                )
                removed_before += gone
                shapley[part, name] += len(gone)
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def result(df) -> dict:
    return {(r[0], r[1], r[2]): tuple(r)[3:] for r in df.collect()}


def test_small_documents_in_every_order(spark):
    plain = " ".join(f"w{k}" for k in range(60))
    rows = [
        (1, plain, "a"), (2, plain, "a"), (3, plain, None), (4, plain + " #", "a"), (5, "A" * 90, "a"), (6, "", "b"), (7, None, "b"),
        (8, "same " * 80, "a"), (8, "same " * 80, "a"), (None, plain, "b"), (10, plain + " ", "b"), (11, "X|Y " * 30_000, "b"), (0, "X|Y " * 30_000, ""),
    ]
    labels = {1: (1, 0), 2: (1, 1), 5: (0, 1), 8: (1, 0), 99: (1, 1)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("mask", F.lit("?")).withColumn("part", F.lit("?"))
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(1, None, None), (None, 1, 1)], LABELS)
    assert result(filter_audit.filter_audit(docs, marks)) == brute_force(rows, labels)
    assert filter_audit.filter_audit(docs.limit(0), marks).count() == 0


def test_the_bloom_filter_never_clears_a_repeated_text(spark):
    docs = documents(spark, {k: f"text {k // 2 if k < 400 else k}" for k in range(2000)}).withColumn("text_hash", F.xxhash64("text"))
    crowded = filter_audit.crowded_cells(docs.select("text_hash"))
    marked = docs.select("doc_id", filter_audit.seems_repeated(F.col("text_hash"), crowded).alias("seems")).collect()
    assert all(r.seems for r in marked if r.doc_id < 400)
    assert np.mean([r.seems for r in marked if r.doc_id >= 400]) < 0.2


def test_documents_of_a_folder(spark):
    folder = sf_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert result(filter_audit.filter_audit_job(spark, folder)) == brute_force(docs, labels)
