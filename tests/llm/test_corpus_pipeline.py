from __future__ import annotations

import corpus_pipeline
from tests.llm.helpers import documents


def test_stages_keep_clean_documents_and_columns(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.7 * docs.count(), name
        docs = kept
    assert docs.count() < before


def test_whole_run(spark, data_dir):
    rows = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert {"doc_id", "token_ids", "text"} <= {*rows.columns}
    assert rows.where("size(token_ids) > 0 and text = ''").count() == 0


def test_empty_table_passes_every_stage(spark, data_dir):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_dir}/sf0.01")
    assert docs.count() == 0
