import os

from reelspark.llm.toxicity import score, toxic_documents, train


def test_offending_sentences_are_located(spark):
    # Made up for the test: "glorp" and "blarg" stand for insults.
    rows, labels = [], []
    for k in range(200):
        bad = ["Go away glorp you!", "What a blarg."][k % 2] if k % 4 < 2 else "All is well."
        rows.append((k, f"Word{k} one two.\n{bad} The end of it{k % 7}.", "x"))
        labels.append((k, int(k % 4 < 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    model = train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    new = [(1, "Fine. Nothing here.", ""), (2, "Fine. You GLORP! Fine.", ""), (3, None, ""), (4, "", ""), (5, "ok. " * 30_000 + "blarg", "")]
    out = {r["doc_id"]: r for r in score(spark.createDataFrame(new, docs.schema), model).collect()}
    assert [out[k]["predicted"] for k in range(1, 6)] == [0, 1, 0, 0, 1]
    found = out[2]["sentences"]
    assert [new[1][1][s["start"]:s["end"]] for s in found] == [" You GLORP!"]
    assert score(docs.limit(0), model).count() == 0


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    model = train(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert [r["predicted"] for r in score(docs, model).collect()] == [0, 0, 0]


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = toxic_documents(spark, base).toPandas()
    both = found.merge(spark.read.parquet(f"{base}/labels.parquet").toPandas(), on="doc_id")
    held = both[both.held_out]
    assert found.score.between(0, 1).all()
    assert held[held.toxic == 1].predicted.mean() > 0.85 and held[held.toxic == 0].predicted.mean() < 0.01
