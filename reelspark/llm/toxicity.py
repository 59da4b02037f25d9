"""Toxic documents and the sentences that make them so.

Only whole documents are labelled. A document counts as toxic if at least one of
its sentences is, so the chances of its sentences are joined by a noisy-or and
the weights of words are learned through it. The trained weights then score
single sentences, which locates the offending ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.common import in_fold, read, stored

SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
LETTERS = re.compile(r"[^\W\d_]+")


def marks(word: str) -> list[str]:
    """What a word is known by: itself and its beginnings, which inflected forms share."""
    return [f"{word}$", *(word[:k] for k in range(5, min(len(word), 10)))]


class WordWeights(dict):
    """The summed weights of a word's marks, remembered for each word."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > 100_000:
            self.clear()
        self[word] = found = sum(self.weights.get(m, 0.0) for m in marks(word))
        return found


class ToxicityModel:
    """leak: the chance that a document without any offending sentence is labelled toxic."""

    def __init__(self, weights: dict[str, float], bias: float, leak: float):
        self.weights, self.bias, self.leak = weights, bias, leak
        self.words: WordWeights | None = None

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's chance to be toxic; start, end and chance of each sentence that is more likely toxic than not."""
        if self.words is None:
            self.words = WordWeights(self.weights)
        clean, found = 1 - self.leak, []
        lower = (text or "").lower()
        if any(map(self.words.__getitem__, set(LETTERS.findall(lower)))):
            lower = lower if len(lower) == len(text) else text  # positions are those of the text
            for s in SENTENCE.finditer(lower):
                total = sum(map(self.words.__getitem__, set(LETTERS.findall(s[0].lower()))))
                if total:
                    chance = 1 / (1 + np.exp(-(self.bias + total)))
                    clean *= 1 - chance
                    if chance >= 0.5:
                        found.append((s.start(), s.end(), float(chance)))
        return float(1 - clean), found


def fit(sentences: pd.DataFrame, toxic: np.ndarray, size: int, steps: int = 400) -> tuple[np.ndarray, float, float]:
    """Maximum likelihood of the documents' labels by gradient steps.

    sentences has a row for each mark in a sentence: doc, sentence, mark (numbers
    from 0). Weights don't fall below 0: a sentence can't excuse another.
    """
    doc_of = sentences.drop_duplicates("sentence").sort_values("sentence")["doc"].to_numpy(np.int64)
    at, mark = sentences["sentence"].to_numpy(np.int64), sentences["mark"].to_numpy(np.int64)
    # Weights of the marks, the bias, and the leak; both last ones before the logistic function.
    theta = np.concatenate((np.full(size, 0.5), [-2.0, -3.0]))
    slope, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[size] + np.bincount(at, theta[mark], len(doc_of))
        log_clean = np.bincount(doc_of, np.logaddexp(0, z), len(toxic)) + np.logaddexp(0, theta[-1])
        pull = np.where(toxic, -1 / np.expm1(np.maximum(log_clean, 1e-9)), 1.0)
        by_sentence = pull[doc_of] / (1 + np.exp(-z))
        grad = np.concatenate((np.bincount(mark, by_sentence[at], size) + 0.05 * theta[:size] + 0.05,
                               [by_sentence.sum() + 0.05 * theta[size], pull.sum() / (1 + np.exp(-theta[-1]))]))
        slope, square = 0.9 * slope + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        theta -= 0.1 * slope / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        theta[:size] = np.maximum(theta[:size], 0)
    return theta[:size], float(theta[size]), float(1 / (1 + np.exp(-theta[-1])))


def train(docs: DataFrame, labels: DataFrame, documents: int = 10_000, size: int = 4_000) -> ToxicityModel:
    """Learn from the texts of about `documents` labelled documents, chosen by id.

    Marks that come in toxic documents clearly more often than chance become
    features, `size` at most. Null labels are left out. Without toxic
    documents every score is near 0.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    share = min(1.0, documents / max(known.join(docs.select("doc_id"), "doc_id", "left_semi").count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = stored(docs.select("doc_id", "text").join(chosen, "doc_id"), "toxicity-sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["_toxic"]):
                seen[int(toxic)].update({m for w in set(LETTERS.findall((text or "").lower())) for m in marks(w)})
            yield pd.concat([pd.DataFrame({"mark": list(c), "label": y, "n": list(c.values())}) for y, c in seen.items()])

    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("_toxic"), F.lit(0))).first()
    if not toxic:
        return ToxicityModel({}, 0.0, 0.0)
    rate = toxic / total
    n, hits = F.sum("n"), F.sum(F.col("n") * F.col("label"))
    lead = (hits - n * rate) / F.sqrt(n * rate * (1 - rate) + 0.3)  # in standard deviations
    names = [r["mark"] for r in sample.mapInPandas(count, "mark string, label int, n long").groupBy("mark")
             .agg(lead.alias("lead")).where("lead >= 3").orderBy(F.desc("lead"), "mark").limit(size).collect()]
    number = {m: k for k, m in enumerate(names)}

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, k, number[m]) for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for k, s in enumerate(SENTENCE.findall((text or "").lower()))
                    for m in {m for w in LETTERS.findall(s) for m in marks(w)} if m in number]
            yield pd.DataFrame(rows, columns=["doc_id", "sentence", "mark"])

    answers = sample.select("doc_id", "_toxic").toPandas().sort_values("doc_id", ignore_index=True)
    found = sample.mapInPandas(find, "doc_id long, sentence long, mark int").toPandas() \
        .sort_values(["doc_id", "sentence", "mark"], ignore_index=True)
    found["doc"] = np.searchsorted(answers["doc_id"], found["doc_id"])
    found["sentence"] = found.groupby(["doc", "sentence"], sort=True).ngroup()
    weights, bias, leak = fit(found, answers["_toxic"].to_numpy() == 1, len(names))
    return ToxicityModel({m: float(w) for m, w in zip(names, weights) if w > 1e-3}, bias, leak)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score, predicted and the offending sentences (start, end, chance) of each whole text.

    A text that is null or empty has the score of a document without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # `size` weights at most

    @F.pandas_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def judge(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.score(t) for t in text], columns=["score", "sentences"])

    kept = [c for c in docs.columns if c not in ("score", "predicted", "sentences")]
    return docs.withColumn("_found", judge("text")).select(
        *kept, "_found.score", (F.col("_found.score") >= 0.5).cast("int").alias("predicted"), "_found.sentences")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, held_out = read(spark, base_dir, "documents"), in_fold("doc_id", 5, 0)
    model = train(docs.where(~held_out), read(spark, base_dir, "labels"))
    return score(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
