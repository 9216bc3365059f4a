import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gatehouse.llm import quality_classifier as quality
from tests.conftest import sf_dir
from tests.llm.helpers import documents


@pytest.fixture(scope="module")
def scored(spark):
    """Scores of the sample documents, with the labels of those that were held out."""
    labels = spark.read.parquet(f"{sf_dir('sf0.1')}/labels.parquet")
    rows = quality.quality_scores_job(spark, sf_dir("sf0.1"))
    return rows.join(labels.withColumnRenamed("quality", "label"), "doc_id", "left").toPandas()


def test_held_out_documents_are_told_apart(scored):
    tested = scored[scored["held_out"] & scored["label"].notna()]
    assert len(tested) > 500
    ranks, good = tested["score"].rank(), tested["label"] == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.97
    assert (tested["predicted"] == tested["label"]).mean() > 0.97


def test_every_document_is_scored(scored):
    assert len(scored) == 10_000 and scored["score"].between(0, 1).all()
    assert ((scored["score"] >= 0.7) == (scored["predicted"] == 1)).all()


def test_chunks_cover_the_whole_text():
    for length in (0, 1, 127, 128, 129, 224, 225, 5000):
        starts = quality.chunk_starts(length)
        covered = np.unique(np.concatenate([np.arange(s, s + quality.CHUNK_BYTES) for s in starts]))
        assert len(covered) == max(length, quality.CHUNK_BYTES) and len(set(starts)) == len(starts)


def test_the_end_of_a_long_text_counts():
    net = quality.train(
        [np.full((2, quality.CHUNK_BYTES), ord(c), dtype=np.uint8) for c in "ab" * 20], np.array([1, 0] * 20, dtype=np.float32)
    )
    clean, spoiled = quality.scores(net, pd.Series(["a" * 600_000, "a" * 600_000 + "b" * 300]))
    assert clean > 0.9 and spoiled < clean


def test_odd_tables(spark):
    docs = documents(spark, {1: None, 2: "", 3: "é"}, quality=F.lit("clash"), score=F.lit("clash"))
    none = spark.createDataFrame([(None, 1), (1, None), (2, 5)], "doc_id long, quality int")
    model = quality.learn_quality(docs, none)
    assert {r[0] for r in docs.select(quality.quality_score(model)).collect()} == {0.5}
    assert quality.good_documents(docs, model).count() == 3
    both = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (3, 1)], "doc_id long, quality int")
    model = quality.learn_quality(docs, both)
    assert all(0 < r[0] < 1 for r in docs.select(quality.quality_score(model)).collect())
    assert quality.good_documents(docs.limit(0), model).count() == 0
    assert quality.good_documents(docs, model).columns == docs.columns
