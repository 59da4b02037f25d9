import os

import numpy as np
import pytest

from reelspark.llm.mixing import draw_counts, level_targets, mix, mixed_documents, permute, words_taken


def reshared(sizes, weights, total, most):
    """Plain version: share by weight, stop the full ones, share the excess again."""
    targets, open_, left = np.zeros(len(sizes)), np.array(sizes) > 0, total
    while left > 1e-6 and open_.any():
        targets[open_] += left * weights[open_] / weights[open_].sum()
        left = np.maximum(targets - most * sizes, 0).sum()
        targets = np.minimum(targets, most * sizes)
        open_ = targets < most * sizes - 1e-9
    return targets


def test_targets_match_repeated_sharing():
    rng = np.random.default_rng(5)
    for _ in range(50):
        sizes, weights = rng.integers(0, 1000, 7), np.resize([3.0, 1, 2], 7)
        assert np.allclose(level_targets(sizes, weights, 1.5 * sizes.sum(), 2), reshared(sizes, weights, 1.5 * sizes.sum(), 2), atol=1e-3)


def test_permutation_and_draws():
    for n in (1, 2, 3, 100, 1025):
        size = np.full(n, n)
        assert sorted(permute(np.arange(n), size, np.full(n, 9))) == list(range(n))
    counts = draw_counts(np.array([0, 5, 1000]), 7, 1)
    assert counts.sum(0).tolist() == [0, 5, 1000] and counts.sum(1).max() - counts.sum(1).min() <= 1


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_sources_meet_their_targets(spark, part):
    base = os.path.join(os.environ["TEST_DATA_DIR"], part)
    first, again = (words_taken(spark, base).toPandas().sort_values(["doc_id", "size"], ignore_index=True) for _ in range(2))
    assert first.equals(again)
    assert len(first) == spark.read.parquet(f"{base}/documents.parquet").count()
    assert (first.taken <= 2 * first["size"]).all()
    by = first.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert (abs(by.taken - by.target) <= 128 * 2).all()
    assert first.taken.sum() == pytest.approx(1.5 * first["size"].sum(), rel=0.02)


def test_mixed_texts_keep_whole_documents_and_words(spark):
    rows = [(i, f"s{i % 2}", " ".join(f"w{i}_{k}\n" for k in range(n)), i) for i, n in enumerate([5, 300, 0, 40, 7, 90])]
    rows += [(9, None, None, 1), (1, *rows[1][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size long")
    out = mixed_documents(docs, share=2.0, block=16).toPandas()  # all of it, twice
    assert list(out.columns) == docs.columns
    for doc_id, _, text, _ in rows[:6]:
        own = out[out.doc_id == doc_id].text
        copies = 4 if doc_id == 1 else 2 if text else 0
        assert own.tolist() == [text] * copies
    half = mixed_documents(docs, share=0.5, block=16).toPandas()
    words = [w for t in half.text for w in t.split()]
    assert len(words) == len(set(words)) or half.doc_id.eq(1).any()


def test_blocks_are_drawn_by_one_python_function(spark, capsys):
    docs = spark.createDataFrame([(1, "s", "a b c")], "doc_id long, source string, text string")
    mix(docs)[1].explain()
    plan = capsys.readouterr().out  # each function keeps Python processes of its own busy
    assert plan.count("EvalPython") + plan.count("InPandas") == 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixed_documents(empty).count() == 0
