"""Language identification in two steps: the language family, then the language within it.

Both steps ask one linear support vector machine for each pair of candidates.
Close languages are so told apart by a model that has seen only them.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.common import in_fold, read

#: Language codes by family. A language that isn't listed is a family of its own.
FAMILIES = {
    "Baltic": "lt lv",
    "Germanic": "af da de en fo is lb nl nn no sv yi",
    "Indic": "bn gu hi mr ne pa si ur",
    "Romance": "ca es fr gl it oc pt ro",
    "Semitic": "am ar he mt",
    "Slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tk tr tt ug uz",
    "Uralic": "et fi hu",
}
FAMILY = {language: family for family, codes in FAMILIES.items() for language in codes.split()}
#: Letter trigrams are hashed into so many features.
FEATURES = 1 << 12


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def profile(text: str | None) -> np.ndarray | None:
    """Shares of the trigrams around each letter, as a vector of length 1; None without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    codes = np.concatenate(([0], np.where(letters()[codes], codes, 0), [0])).astype(np.uint32)
    middle = codes[1:-1] > 0
    if not middle.any():
        return None
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    grams = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(20))[middle]
    counts = np.sqrt(np.bincount(grams, minlength=FEATURES))
    return counts / np.linalg.norm(counts)


class Pairwise:
    """A linear machine for each pair of classes; the class that wins most pairs is chosen."""

    def __init__(self, classes: list[str], weights: np.ndarray, bias: np.ndarray):
        self.classes, self.weights, self.bias = classes, weights, bias

    def choose(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the chosen class, and by how much it beat its closest rival."""
        n = len(self.classes)
        margins = np.full((len(rows), n, n), np.inf)  # of the first over the second
        for (i, j), w, b in zip(combinations(range(n), 2), self.weights, self.bias):
            margins[:, i, j] = rows @ w + b
            margins[:, j, i] = -margins[:, i, j]
        wins = (margins > 0).sum(2) + np.tanh(margins.min(2, initial=np.inf)) / 4  # ties: the clearer one
        best = wins.argmax(1)
        return best, margins[np.arange(len(rows)), best].min(1)


def machine(rows: np.ndarray, side: np.ndarray, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear support vector machine with squared hinge loss; side is 1 or -1.

    Newton steps: solve for the rows inside the margin until these stay the same.
    """
    products, inside = rows @ rows.T + 1, np.ones(len(rows), bool)
    for _ in range(30):
        used = inside
        own = products[np.ix_(used, used)] + penalty * len(rows) * np.eye(used.sum())
        share = np.linalg.solve(own, side[used])
        inside = side * (products[:, used] @ share) < 1
        if (inside == used).all() or not inside.any():
            break
    return rows[used].T @ share, float(share.sum())


def fit_pairwise(rows: np.ndarray, label: np.ndarray, classes: list[str]) -> Pairwise:
    found = []
    for first, second in combinations(classes, 2):
        own = (label == first) | (label == second)
        found.append(machine(rows[own], np.where(label[own] == first, 1.0, -1.0)))
    return Pairwise(classes, np.array([w for w, _ in found]), np.array([b for _, b in found]))


class LanguageModel:
    def __init__(self, families: Pairwise, languages: list[Pairwise]):
        self.families, self.languages = families, languages

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        profiles = [profile(t) for t in texts]
        out = pd.DataFrame({"lang_pred": "und", "score": np.zeros(len(texts))})
        known = np.array([k for k, p in enumerate(profiles) if p is not None], int)
        if not len(known) or not self.languages:
            return out
        rows = np.stack([profiles[k] for k in known])
        family, lead = self.families.choose(rows)
        for k, model in enumerate(self.languages):
            if (own := family == k).any():
                language, margin = model.choose(rows[own])
                out.loc[known[own], "lang_pred"] = np.array(model.classes, object)[language]
                out.loc[known[own], "score"] = 1 / (1 + np.exp(-3 * np.minimum(lead[own], margin)))
        return out


def train(docs: DataFrame, documents: int = 3000) -> LanguageModel:
    """Learn from the text and lang of docs: from about `documents` of them, chosen by id, equally many of each language.

    Rows without a language or a letter are left out. Without any row, every
    text is undetermined; with one language, all texts with a letter have it.
    """
    sizes = {r["lang"]: r["count"] for r in docs.where("lang IS NOT NULL").groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, documents / len(sizes) / size).otherwise(share)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    @F.pandas_udf("binary")
    def features(text: pd.Series) -> pd.Series:
        return pd.Series([None if (p := profile(t)) is None else p.astype("float32").tobytes() for t in text], dtype=object)

    sample = chosen.select("doc_id", "lang", features("text").alias("profile")).where("profile IS NOT NULL") \
        .toPandas().sort_values(["doc_id", "lang"])
    rows = np.array([np.frombuffer(p, "float32") for p in sample["profile"]], float).reshape(len(sample), FEATURES)
    lang = sample["lang"].to_numpy(object)
    family = np.array([FAMILY.get(x, x) for x in lang], object)
    names = sorted(set(family))
    return LanguageModel(fit_pairwise(rows, family, names),
                         [fit_pairwise(rows, lang, sorted(set(lang[family == name]))) for name in names])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) from the whole text; `und` and 0 for a text that is null or has no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # some vectors of FEATURES numbers for each pair

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        parts = [shared.value.predict(list(text[k:k + 512])) for k in range(0, len(text), 512)]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang_pred": [], "score": []})

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_found", predict("text")).select(*kept, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read(spark, base_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
