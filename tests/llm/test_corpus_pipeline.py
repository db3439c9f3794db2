"""The whole pipeline over the smallest landed tables."""

import corpus_pipeline


def test_stages_keep_the_columns_and_end_in_tokens(spark, small):
    source = docs = spark.read.parquet(f"{small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, small).cache()
        assert docs.schema.names == source.schema.names and 0 < docs.count() <= before.count()
    tokens = corpus_pipeline.as_tokens(spark, docs, small)
    assert tokens.count() == docs.count() and tokens.where("size(token_ids) != n_tokens").isEmpty()
