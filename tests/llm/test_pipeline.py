"""The corpus pipeline on the stored tables."""

import corpus_pipeline


def test_stages_keep_the_columns_and_their_decisions_take_effect(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).checkpoint()
        assert docs.columns == columns, name
        counts.append(docs.count())
    toxic, lines, near, clean = counts[1:]
    assert counts[0] > toxic == lines > near > clean > 0.6 * counts[0]
    pieces = corpus_pipeline.pack(spark, docs, data_dir)
    assert pieces.select("doc_id").distinct().count() == clean
