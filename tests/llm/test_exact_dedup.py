import hashlib
import re

import duckdb
import numpy as np
from pyspark.sql import functions as F

from gatehouse.llm import exact_dedup
from tests.conftest import sf_dir
from tests.llm.helpers import by_id, documents


def test_equal_texts_keep_the_longest_then_the_smallest_id(spark):
    texts = {1: "a b", 2: "a  b", 3: "ab", 4: "a\tb ", 5: "c", 6: "", 7: None, 8: " ", 9: "x" * 200_000}
    # Extra columns named like the operator's own must not disturb it.
    docs = documents(spark, texts, digest=F.lit("?"), part=F.lit(1), keep_id=F.lit(2))
    got = by_id(exact_dedup.exact_copies(docs))
    assert {k: (r.keep_id, r.group_size, r.kept) for k, r in got.items()} == {
        1: (2, 4, False), 2: (2, 4, True), 3: (2, 4, False), 4: (2, 4, False), 5: (5, 1, True),
        6: (8, 3, False), 7: (8, 3, False), 8: (8, 3, True), 9: (9, 1, True),
    }
    for k, r in got.items():
        bare = re.sub(r"[\x20\x09-\x0D]+", "", texts[k] or "")
        assert r.text_sha256 == hashlib.sha256(bare.encode()).hexdigest()


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "longer  text"), (3, "longer text"), (None, "alone")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_dedup.exact_copies(docs).collect())
    assert got == [(0, 0, 1, False), (0, 3, 2, False), (3, 3, 2, True)]
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0


def test_history_removes_repeats_and_groups_the_rest(spark):
    history = documents(spark, {1: "seen", 2: "s een"})
    new = documents(spark, {10: "seen", 11: "fresh", 12: "fre sh", 13: "other"})
    got = by_id(exact_dedup.exact_copies(new, history))
    assert {k: (r.keep_id, r.kept) for k, r in got.items()} == {
        10: (2, False), 11: (12, False), 12: (12, True), 13: (13, True),
    }


def test_a_text_that_fills_the_table_is_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "LOOKUP_ROWS", 50)
    monkeypatch.setattr(exact_dedup, "PART_DIGESTS", 20)
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    got = by_id(exact_dedup.exact_copies(docs))
    assert len(got) == 600
    assert all(r.keep_id == (0 if k % 2 == 0 else k) and r.group_size == (300 if k % 2 == 0 else 1) for k, r in got.items())


def test_perfect_hash_is_minimal_and_finds_members():
    keys = np.random.default_rng(1).integers(0, 256, (5000, 32)).astype(np.uint8)
    levels, slots = exact_dedup.perfect_hash(keys)
    assert sorted(slots) == list(range(5000))
    assert (exact_dedup.slots_of(keys, levels) == slots).all()


def test_documents_match_the_reference_sql(spark):
    folder = sf_dir("sf0.01")
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        want = sorted(db.execute(exact_dedup.EXACT_COPIES_SQL).fetchall())
    assert sorted(tuple(r) for r in exact_dedup.exact_copies_job(spark, folder).collect()) == want
