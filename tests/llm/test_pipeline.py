import os

import corpus_pipeline


def test_stages_narrow_the_corpus(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        out = corpus_pipeline.run(spark, folder)
        assert out.columns == [*docs.columns, "copies"]
        assert 0 < out.count() < docs.count()
        assert out.join(docs, "doc_id", "left_anti").count() == 0
