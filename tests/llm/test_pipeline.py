"""The corpus pipeline from documents to packed sequences."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer vocabularies")
def test_pipeline_packs_what_the_stages_keep(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    given = {r.doc_id for r in docs.select("doc_id").collect()}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, small_dir).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= given, name
        assert name == "packing" or docs.columns == columns
        given = left
    assert docs.groupBy("doc_id").agg((F.sum("length") == F.max("doc_tokens")).alias("whole")).where("not whole").isEmpty()
    assert not corpus_pipeline._working


def test_stages_keep_columns_whose_names_they_use(spark, small_dir):
    names = ["id", "spans", "doc", "clean", "masked", "kept", "component_id"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small_dir)
        assert left.columns == docs.columns, name
        assert left.where(" or ".join(f"{n} <> concat('{n}', doc_id)" for n in names)).isEmpty() and not left.isEmpty(), name
