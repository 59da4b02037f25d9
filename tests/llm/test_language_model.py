import math
import os
from collections import Counter

import numpy as np
import pytest

from reelspark.llm import language_model
from reelspark.llm.language_model import BackoffModel, discounts, score, scored_documents, unpacked


def plain_scores(train, texts, order):
    """The same model in plain Python; also the sum of chances after each context."""
    def grams(text, k):
        words = [*(text or "").lower().split(), "<end>"]
        padded = ["<start>"] * (k - 1) + words
        return [tuple(padded[i:i + k]) for i in range(len(words))]

    counts = {k: Counter(g for t in train for g in grams(t, k)) for k in range(1, order + 1)}
    keep = {}
    for k, c in counts.items():
        d = discounts(Counter(c.values()))
        keep[k] = {g: n * d[n - 1] if n <= 5 else n for g, n in c.items()}
    total, left = sum(counts[1].values()), sum(keep[1].values())
    unknown = max(1 - left / total, 1 / (total + 1))

    def chance(context, word):
        k = len(context) + 1
        if k == 1:
            return keep[1][word,] * (1 - unknown) / left if (word,) in keep[1] else unknown
        after = [g for g in counts[k] if g[:-1] == context]
        if not after:
            return chance(context[1:], word)
        size, kept = sum(counts[k][g] for g in after), sum(keep[k][g] for g in after)
        free = max(1 - kept / size, 1 / (size + 1))
        if (*context, word) in after:
            return keep[k][*context, word] * (1 - free) / kept
        return free * chance(context[1:], word) / (1 - sum(chance(context[1:], g[-1]) for g in after))

    for context in {g[:-1] for t in texts for g in grams(t, order)}:
        assert sum(chance(context, w) for w in [*(w for w, in counts[1]), "<unknown>"]) == pytest.approx(1)
    return [sum(math.log10(chance(g[:-1], g[-1])) for g in grams(t, order)) for t in texts]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_the_plain_model(spark, order):
    train = ["a b a b a c", "A b\nd e", "b b b a a a a a a a", "c", "", None, "a b a b a c", "x y z " * 3]
    texts = [*train, "new words here", "a new b", "c a b d"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n int")
    model = BackoffModel(docs.where(f"doc_id < {len(train)}"), order)
    found = [r["score"] for r in score(docs, model).orderBy("doc_id").collect()]
    assert found == pytest.approx(plain_scores(train, texts, order))
    assert score(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_do_not_depend_on_how_sequences_are_dealt(spark, order):
    texts = ["a b a b a c", "A b\nd e", "b b b a a a a a a a", "c", "", None, "a b a b a c", "x y z " * 3, "new a b", "c a b d z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = BackoffModel(docs.where("doc_id < 8"), order, common=6, room=4)
    assert model.numbers.buckets > 5 and (model.pairs is None) == (order == 2)  # frequent words are spread, rare ones have no number
    found = [r["score"] for r in score(docs, model).orderBy("doc_id").collect()]
    assert found == pytest.approx(plain_scores(texts[:8], texts, order))


def test_sequences_take_little_room(spark):
    rng = np.random.default_rng(1)  # made-up words, nearly every three of them different
    texts = [" ".join(f"w{k}" for k in rng.zipf(1.3, 500) % 50_000) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stored = BackoffModel(docs).seen.selectExpr("sum(length(data))").first()[0]
    assert stored < 6 * 500 * 200


def test_buckets_are_told_briefly_whose_words_they_get(spark, monkeypatch):
    rng = np.random.default_rng(1)  # made-up words
    docs = spark.createDataFrame([(k, " ".join(f"w{w}" for w in rng.zipf(1.3, 50) % 5000)) for k in range(1000)], "doc_id long, text string")
    plain, sent = language_model.asked, []
    monkeypatch.setattr(language_model, "asked", lambda *given: sent.append(plain(*given)) or sent[-1])
    assert score(docs, BackoffModel(docs, room=5000)).count() == 1000
    texts = [r["texts"] for part in sent for r in part.select("texts").collect()]
    assert sum(map(len, texts)) < 4 * sum(unpacked(x).shape[1] for x in texts)


def test_rows_that_share_an_id_are_scored_one_by_one(spark):
    rows = [(1, "a b a"), (1, "a b a"), (1, "b"), (None, "b"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r["doc_id"], r["n_tokens"], round(r["score"], 9)) for r in score(docs, BackoffModel(docs)).collect()]
    assert sorted(n for _, n, _ in found) == [1, 2, 2, 4, 4]
    assert len(set(found)) == 4 and len({s for _, n, s in found if n == 2}) == 1


def test_without_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = BackoffModel(docs.limit(0))
    assert score(docs.limit(0), model).count() == 0
    alone = score(docs, model).collect()  # without training, every word is unknown for sure
    assert {(r["n_known"], r["score"], r["base_score"]) for r in alone} == {(0, 0.0, 0.0)}


def test_held_out_texts_are_likelier_than_by_word_counts(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = scored_documents(spark, base).toPandas()
    held = found[found.held_out]
    assert len(found) == 1000 and 50 < len(held) < 200
    assert held.score.sum() > held.base_score.sum() and (found.n_known <= found.n_tokens).all()
