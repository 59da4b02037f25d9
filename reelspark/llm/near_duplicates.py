"""Near-duplicate documents by MinHash.

A document is its set of word shingles. The minima of many hash functions over
the set agree between two documents as often as the sets overlap, so documents
that agree in a whole band of minima become candidates. A candidate is first
checked on signatures. What then hangs together is compared on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.common import read, stored
from reelspark.llm.components import connected_components
from reelspark.llm.words import STEP, mixed, word_hashes

#: Two sets with an overlap of 0.8 agree in at least one band but for about 1 in 80,000 cases.
BANDS, BAND_ROWS = 48, 7
#: Minima that the signature check compares, a byte of each.
SIGNATURE = 128
_random = np.random.default_rng(2024).integers(1, 1 << 32, (2, BANDS * BAND_ROWS, 1), dtype=np.uint64).astype(np.uint32)
FACTORS, SHIFTS = _random[0] | np.uint32(1), _random[1]


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct runs of `words` words; of a shorter text, the whole as one; empty without words."""
    hashes = word_hashes(text)
    size = min(words, len(hashes))
    if not size:
        return hashes
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * STEP + hashes[k:len(hashes) - size + 1 + k]
    return np.unique(mixed(total))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function."""
    short, out = (hashes >> np.uint64(32)).astype(np.uint32), np.full(len(FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 512):  # parts that fit into the processor's cache
        np.minimum(out, (FACTORS * short[at:at + 512] + SHIFTS).min(1), out=out)
    return out


def band_keys(minima: np.ndarray) -> np.ndarray:
    total = np.arange(BANDS, dtype=np.uint64)
    for column in minima.reshape(BANDS, BAND_ROWS).T:
        total = mixed(total * STEP + column)
    return total.view(np.int64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """For each document: n_shingles, a fingerprint of its set, its band keys and its signature."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = shingles(text, words)
                if len(own):
                    least = minima(own)
                    rows.append((doc_id, len(own), int(mixed(own * STEP).sum().view(np.int64)), band_keys(least),
                                 least[::-2][:SIGNATURE].astype(np.uint8).tobytes()))
                else:
                    rows.append((doc_id, 0, 0, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "fingerprint", "bands", "signature"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, fingerprint long, bands array<long>, signature binary")


def candidates(rows: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between documents that share a band and whose signatures agree in about `least` or more.

    In each band, documents meet one representative of those with the same key,
    chosen by chance and differently in different bands. So a large group costs
    a few links for each document, not all pairs.
    """
    keys = rows.select("doc_id", F.explode("bands").alias("key"))
    turn = F.xxhash64("doc_id", F.pmod("key", F.lit(8)))
    groups = keys.groupBy("key").agg(F.min(F.struct(turn, "doc_id"))["doc_id"].alias("b"), F.count("*").alias("n")).where("n > 1")
    met = keys.join(groups, "key").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()

    @F.pandas_udf("double")
    def agreement(one: pd.Series, other: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, SIGNATURE) for x in (one, other))
        return pd.Series((a == b).mean(1))

    own = rows.select(F.col("doc_id").alias("a"), F.col("signature").alias("_a"))
    other = rows.select(F.col("doc_id").alias("b"), F.col("signature").alias("_b"))
    return met.join(own, "a").join(other, "b").where(agreement("_a", "_b") >= least).select("a", "b")


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """All pairs of sets with 100 * intersection >= percent * union, found through the shingles they share."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    by_shingle = owner[np.argsort(shingle, kind="stable")]
    ends = np.cumsum(np.bincount(shingle))
    lengths, pairs = np.diff(ends, prepend=0), []
    for k, (end, size) in enumerate(zip(np.cumsum(sizes), sizes)):
        own = shingle[end - size:end]
        own = own[lengths[own] > 1]
        at = np.repeat(ends[own] - np.cumsum(lengths[own]), lengths[own]) + np.arange(lengths[own].sum())
        common = np.bincount(by_shingle[at], minlength=len(sets))
        near = np.flatnonzero(100 * common >= percent * (sizes + size - common))
        pairs.append(np.column_stack((np.full(len(near), k), near))[near > k])
    return np.concatenate(pairs)


def connecting(pairs: np.ndarray) -> list[tuple[int, int]]:
    """As few of the pairs as connect what all of them connect."""
    parent: dict[int, int] = {}

    def top(node: int) -> int:
        while (above := parent.get(node, node)) != node:
            parent[node] = node = parent.get(above, above)  # halves the way for later calls
        return node

    needed = []
    for one, other in pairs.tolist():
        a, b = top(one), top(other)
        if a != b:
            parent[a] = b
            needed.append((one, other))
    return needed


def confirmed(docs: DataFrame, groups: DataFrame, words: int, percent: int, most: int) -> DataFrame:
    """Links on full sets within each group, enough to connect what all of them connect.

    groups: doc_id, group, n_shingles. Groups of over `most` shingles are dealt
    over blocks, and each two blocks are compared in a task of their own.
    """
    sizes = groups.groupBy("group").agg(F.ceil(F.sum("n_shingles") / most).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"), F.col("other")
    dealt = groups.join(sizes, "group").withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("doc_id", "group", F.least("own", other).alias("first"), F.greatest("own", other).alias("second"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = linked([shingles(t, words) for t in rows["text"]], percent)
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame([(ids[i], ids[j]) for i, j in connecting(pairs)], columns=["a", "b"])

    return docs.select("doc_id", "text").join(dealt, "doc_id").groupBy("group", "first", "second") \
        .applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, most: int = 500_000) -> DataFrame:
    """Group documents whose shingle sets have an overlap (Jaccard) of at least `percent` percent.

    Needs doc_id and text; other columns are ignored. Returns for each row:
    doc_id, n_shingles, component_id (the smallest doc_id that links reach) and
    kept, which is true for that document alone. Case (A-Z) and white space
    don't count. Texts without a word are linked with nothing.
    """
    rows = stored(sketches(docs, words), "sketches")
    # Equal sets are one document from here on.
    copies = rows.where("n_shingles > 0").groupBy("fingerprint", "n_shingles").agg(F.min("doc_id").alias("first"))
    single = stored(rows.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
                    .dropDuplicates(["doc_id"]), "sets")
    near = connected_components(candidates(single, percent / 100 - 0.2))
    groups = near.select(F.col("node").alias("doc_id"), F.col("component").alias("group")) \
        .unionByName(near.select(F.col("component").alias("doc_id"), F.col("component").alias("group")).distinct())
    sized = groups.join(single.select("doc_id", "n_shingles"), "doc_id")
    found = connected_components(confirmed(docs, sized, words, percent, most))
    return rows.select("doc_id", "n_shingles", "fingerprint").join(copies, ["fingerprint", "n_shingles"], "left") \
        .join(found, F.col("first") == F.col("node"), "left") \
        .withColumn("component_id", F.coalesce("component", "first", "doc_id")) \
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def grouped_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on runs of four words."""
    return near_duplicates(read(spark, base_dir, "documents"), words=4)
