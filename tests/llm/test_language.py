import os

import numpy as np
import pytest

from reelspark.llm.language import document_languages, identify, profile, train


def test_profile_sees_whole_texts_and_letters_only():
    assert profile(None) is None and profile("") is None and profile("12 ... \n") is None
    assert np.allclose(profile("Ab, cd"), profile("ab *** 7 CD"))
    assert not np.allclose(profile("a" * 50_000 + " zebra"), profile("a" * 50_000))


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = document_languages(spark, base).toPandas().set_index("doc_id")
    lang = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang").toPandas().set_index("doc_id").lang
    held = found[found.held_out]
    assert len(found) == len(lang) and found.score.between(0, 1).all()
    assert (held.lang_pred == lang[held.index]).mean() > 0.98


@pytest.mark.parametrize("languages", [[], ["it"]])
def test_few_languages_and_odd_texts(spark, languages):
    rows = [(k, "ciao mondo", x, "a") for k, x in enumerate(languages)] + [(8, None, None, "b"), (9, "...", None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    out = identify(docs, train(docs)).toPandas()
    assert out.lang_pred.tolist() == [*languages, "und", "und"]
    assert out.columns.tolist() == ["doc_id", "text", "lang", "lang_pred", "score"]
    assert identify(docs.limit(0), train(docs)).count() == 0
