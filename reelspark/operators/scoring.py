"""Pluggable model scoring inside Spark tasks.

A scorer is created once per Python worker by a factory (so a model is loaded
once, not per row) and applied to Arrow batches through ``mapInPandas``. The
default comment scorer is a word-polarity lexicon learned with Spark from the
comments that already carry a score; the default description encoder hashes
words into a fixed number of dimensions. Both are stand-ins with the same
interface as a real sentiment classifier or sentence encoder.
"""

from __future__ import annotations

import hashlib
import math
import re
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.functions.text import clean_comment

# Task code defined here travels by value, so Python workers need no copy of
# this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = r"(?U)[^\p{L}\p{N}']+"


# ---- comment sentiment ------------------------------------------------------

def learn_polarity(scored: DataFrame, prior: float = 2.0) -> DataFrame:
    """(word, weight): mean score of the comments containing each word.

    Words are counted once per comment. ``prior`` neutral comments are added to
    each word's own, so rare words weigh little. Grows with the comment table
    and is computed with one aggregation.
    """
    words = scored.select(F.col("sentiment").alias("s"),
                          F.array_distinct(F.filter(F.split(F.lower(clean_comment("text")), WORD),
                                                    lambda w: F.length(w) > 1)).alias("ws"))
    return (words.select("s", F.explode("ws").alias("word")).groupBy("word")
            .agg((F.sum("s") / (F.count("s") + prior)).alias("weight")))


def score_with_lexicon(pending: DataFrame, polarity: DataFrame, text_col: str = "masked_text") -> DataFrame:
    """Join-based scoring: the lexicon is a table, the texts are exploded words."""
    words = pending.select("source", "comment_key",
                           F.explode_outer(F.array_distinct(F.filter(F.split(F.lower(clean_comment(text_col)), WORD),
                                                                     lambda w: F.length(w) > 1))).alias("word"))
    s = (words.join(polarity, "word", "left").groupBy("source", "comment_key")
         .agg(F.coalesce(F.avg("weight"), F.lit(0.0)).alias("_m")))
    return s.select("source", "comment_key", F.round(F.greatest(F.least("_m", F.lit(1.0)), F.lit(-1.0)), 4)
                    .alias("sentiment"))


def softmax_value(logits: np.ndarray) -> np.ndarray:
    """Positive minus negative probability from (negative, neutral, positive) logits."""
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    p = e / e.sum(axis=1, keepdims=True)
    return np.round(p[:, 2] - p[:, 0], 4)


def score_with_model(pending: DataFrame, make_model: Callable[[], Callable[[list[str]], np.ndarray]],
                     text_col: str = "masked_text", batch: int = 64) -> DataFrame:
    """Score texts with a classifier returning (negative, neutral, positive) logits."""
    def run(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = make_model()
        for pdf in it:
            texts = pdf[text_col].fillna("").tolist()
            vals = []
            for i in range(0, len(texts), batch):
                vals.append(softmax_value(np.asarray(model(texts[i:i + batch]), dtype=np.float64)))
            v = np.concatenate(vals) if vals else np.zeros(0)
            yield pd.DataFrame({"source": pdf["source"], "comment_key": pdf["comment_key"], "sentiment": v})
    return pending.select("source", "comment_key", text_col).mapInPandas(
        run, "source string, comment_key string, sentiment double")


def write_back(stored: DataFrame, scores: DataFrame) -> DataFrame:
    """Stored comments with new scores filled in where none was stored."""
    s = scores.select("source", "comment_key", F.col("sentiment").alias("_new"))
    return (stored.join(s, ["source", "comment_key"], "left")
            .withColumn("sentiment", F.coalesce("sentiment", "_new")).drop("_new"))


# ---- description embeddings -------------------------------------------------

EMBED_DIM = 32
PLACEHOLDER_TEXT = "no description"


def hashing_encoder(dim: int = EMBED_DIM) -> Callable[[list[str]], np.ndarray]:
    """Signed feature hashing of lower-case words, unit length (all-zero for no words)."""
    def encode(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), dim), dtype=np.float64)
        for i, t in enumerate(texts):
            for w in re.findall(r"\w+", (t or "").lower()):
                h = int.from_bytes(hashlib.blake2b(w.encode("utf-8"), digest_size=8).digest(), "little")
                out[i, h % dim] += 1.0 if (h >> 63) & 1 else -1.0
        return out
    return encode


def encode_descriptions(films: DataFrame, make_encoder: Callable[[], Callable[[list[str]], np.ndarray]],
                        batch: int = 32) -> DataFrame:
    """(imdb_id, embedding array<float>) for each film: encoded, L2-normalised."""
    def run(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = make_encoder()
        for pdf in it:
            texts = [t if isinstance(t, str) and t.strip() else PLACEHOLDER_TEXT for t in pdf["description"]]
            rows = []
            for i in range(0, len(texts), batch):
                m = np.asarray(enc(texts[i:i + batch]), dtype=np.float64)
                n = np.linalg.norm(m, axis=1, keepdims=True)
                rows.append(np.where(n > 0, m / np.where(n > 0, n, 1.0), 0.0))
            mat = np.vstack(rows) if rows else np.zeros((0, 1))
            yield pd.DataFrame({"imdb_id": pdf["imdb_id"], "embedding": [r.astype(np.float32).tolist() for r in mat]})
    return films.select("imdb_id", "description").mapInPandas(run, "imdb_id string, embedding array<float>")


def vector_rows(cat: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Film vector table rows: embedding plus lower-case token lists."""
    from reelspark.functions.text import split_list, split_people

    def low(c):
        return F.transform(c, lambda x: F.lower(x))
    return cat.join(embeddings, "imdb_id").select(
        "imdb_id", "title", "embedding", low(split_list("genre")).alias("genres_list"),
        low(split_people("actors")).alias("actors_list"), low(split_people("director")).alias("director_list"))


def unit_length_ok(v: list[float]) -> bool:
    n = math.sqrt(sum(x * x for x in v))
    return n == 0 or abs(n - 1) < 1e-5
