"""The whole pipeline on a few invented documents."""

import corpus_pipeline


def test_an_empty_table_gives_empty_results(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
