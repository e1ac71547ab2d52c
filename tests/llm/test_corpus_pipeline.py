"""The corpus pipeline as a whole, on the smallest tables."""

import corpus_pipeline


def test_stages_hand_on_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns == [*docs.columns, "ids"]
    kept = {r.doc_id for r in result.select("doc_id").collect()}
    assert kept and kept < {r.doc_id for r in docs.select("doc_id").collect()}


def test_stages_accept_no_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
    assert docs.count() == 0


def test_tokens_leave_all_columns_of_the_documents(spark, sf0001):
    docs = spark.createDataFrame([(1, "one two", "mine")], "doc_id long, text string, decoded string")
    row = corpus_pipeline.encode(spark, docs, sf0001).first()
    assert (row.doc_id, row.text, row.decoded, len(row.ids)) == (1, "one two", "mine", 2)
