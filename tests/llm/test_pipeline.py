import os

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = before = spark.read.parquet(f"{base}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, base), "test")
        assert docs.columns == before.columns, name
        sizes.append(docs.count())
    assert 0.85 * sizes[0] < sizes[1] < sizes[0] and 0.85 * sizes[1] < sizes[2] < sizes[1] and sizes[3] == sizes[2]
    assert not docs.where("text RLIKE '[a-z]+[.][0-9]+@mail'").join(before, "text").count()
    placed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert placed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    assert {r["doc_id"] for r in placed.select("doc_id").distinct().collect()} <= set(range(sizes[0]))


def test_empty_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
