"""The corpus pipeline over real tables."""

import os

import corpus_pipeline

DATA_DIR = os.environ["TEST_DATA_DIR"]


def test_each_stage_keeps_columns_and_the_last_packs_what_is_left(spark, tmp_path):
    folder = os.path.join(DATA_DIR, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        assert after <= before
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert after == before
