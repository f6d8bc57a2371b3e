"""The corpus pipeline: each stage keeps whole rows, and its decisions take effect."""

import corpus_pipeline


def test_stages_narrow_the_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.schema.names == docs.schema.names
        ids = {r.doc_id for r in left.select("doc_id").collect()}
        assert ids <= kept
        docs, kept = docs.join(left.select("doc_id"), "doc_id", "left_semi").select(*docs.columns), ids
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept
