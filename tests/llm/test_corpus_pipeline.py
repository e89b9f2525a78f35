"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_unique_documents_stay_when_files_are_read_in_other_partitions(spark, tmp_path):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(8))) for i in range(120)]
    rows += [(1000 + i, text) for i, text in rows[:30]]
    path = str(tmp_path / "docs")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(12).write.parquet(path)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "1k")
        kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.read.parquet(path), "")
        spark.conf.set(setting, "128m")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        got = [r.doc_id % 1000 for r in kept.collect()]
    finally:
        spark.conf.set(setting, before)
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sorted(got) == list(range(120))


@pytest.fixture(scope="module")
def odd_documents(spark, tmp_path_factory):
    """Made-up documents with nulls, repeats, an empty text and columns named like those the stages use inside."""
    folder = str(tmp_path_factory.mktemp("tables"))
    words = lambda seed: " ".join(f"word{(seed * 37 + k * k) % 997}" for k in range(60))
    rows = [(i, words(i), ["en", None][i % 2], ["web", "book", None][i % 3]) for i in range(60)]
    rows += [(None, None, None, None), (7, "", "en", "web"), (3, words(3), "en", "web"), (61, words(61) + " token = Abc123Def456", "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("long"))
    docs = docs.withColumns({name: F.lit(i) for i, name in enumerate(["_row", "row", "doc", "_source", "cell0", "_coded", "score", "class_id"])})
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_keep_columns_and_take_odd_rows(spark, odd_documents, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = spark.read.parquet(os.path.join(odd_documents, "documents.parquet"))
    out = stage(spark, docs, odd_documents)
    if name != "tokens":
        assert out.columns == docs.columns
        assert {r._source for r in out.select("_source").distinct().collect()} == {3}
    texts = {r[0]: r[1] for r in out.select("doc_id", "ids" if name == "tokens" else "text").collect()}
    if name == "near duplicates":
        assert out.where("doc_id = 3").count() == 1 and out.count() >= 61
    if name == "secrets":
        assert texts[61].endswith(" [secret]") and out.count() == docs.count()
    if name == "tokens":
        assert texts[7] == [] and len(texts[5]) > 60 and out.count() == docs.count()
    assert stage(spark, docs.limit(0), odd_documents).count() == 0


def test_whole_run(spark, odd_documents):
    got = corpus_pipeline.run(spark, odd_documents)
    assert got.columns == ["doc_id", "ids", "decoded"] and 0 < got.count() <= 64
