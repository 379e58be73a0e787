import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", list(STAGES)[1:])
def test_stages_take_odd_and_empty_tables(spark, small_dir, odd_docs, no_docs, name):
    stage = STAGES[name]
    kept = stage(spark, odd_docs, small_dir)
    if name != list(STAGES)[-1]:
        assert kept.schema.names == odd_docs.schema.names
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert {1, 6, 9} <= ids <= {r["doc_id"] for r in odd_docs.collect()}
    assert stage(spark, no_docs, small_dir).count() == 0


def test_the_mix_holds_documents_of_the_corpus(spark, small_dir):
    ids = {r["doc_id"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id").collect()}
    mixed = corpus_pipeline.run(spark, small_dir)
    assert {r["doc_id"] for r in mixed.select("doc_id").distinct().collect()} <= ids
    assert mixed.columns == ["shard", "slot", "first_word", "doc_id", "source", "text"] and not mixed.isEmpty()
