import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gatehouse.llm import quality_classifier
from tests.llm.helpers import documents


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A small corpus with one case for each stage."""
    rng = random.Random(1)
    say = lambda n: " ".join(rng.choice(["stone", "river", "walks", "under", "light", "seven", "green"]) + str(rng.randrange(90)) for _ in range(n))
    texts = {k: say(120) for k in range(60)}
    item = say(30)
    near = texts[5].split()
    near[60] = "other"
    texts |= {100: texts[3] + " ", 101: " ".join(near), 102: say(120) + " " + item, 103: None, 104: ""}
    texts |= {k: "$$$ ### " * 60 + say(5) for k in range(200, 230)}
    docs = documents(spark, texts, source=F.when(F.col("doc_id") % 5 == 0, "rare").otherwise("common"))
    path = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = docs.filter("doc_id < 60 OR doc_id >= 200").select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"))
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_drops_its_cases_and_keeps_the_rest(spark, folder, monkeypatch):
    monkeypatch.setattr(quality_classifier, "STEPS", 150)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).cache()
        assert left.columns == docs.columns
        gone[name] = {r.doc_id for r in docs.select("doc_id").subtract(left.select("doc_id")).collect()}
        docs = left
    assert set(range(200, 230)) <= gone["quality"] <= set(range(200, 230)) | {103, 104}
    assert gone["exact_copies"] - {104} == {3}
    assert gone["near_copies"] == {101}
    assert gone["contamination"] == {102}
    name, mix = corpus_pipeline.STAGES[-1]
    rows = mix(spark, docs, folder).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(rows) > docs.count()


def test_stages_take_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
