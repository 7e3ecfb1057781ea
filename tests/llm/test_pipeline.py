"""The stages of the document pipeline, on the sample tables and on odd rows."""
import os

import corpus_pipeline
from thermostar.llm.scratch import stored


def test_stages_keep_columns_and_pack_what_is_left(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf0001), "stage")
        assert docs.columns == columns, name
    assert 0 < docs.select("doc_id").distinct().count() < rows
    packed = corpus_pipeline.packing(spark, docs, sf0001)
    assert packed.where("piece = 0").count() == docs.count()


def test_stages_accept_odd_and_missing_documents(spark, documents, sf0001):
    good = " ".join(f"word{i}" for i in range(30))
    for docs in (documents([(1, None), (2, good), (2, good), (None, good), (4, "")]), documents([good]).limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stored(stage(spark, docs, sf0001), "stage")
