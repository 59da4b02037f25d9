"""Mixing sources to target weights.

The documents of each source are laid end to end and cut into blocks of a fixed
number of words. The mix is a row of slots, dealt over output shards. Each shard
draws how many of its slots go to each source; the k-th slot of a source takes
the block that a pseudorandom permutation of the source's blocks has at k. So a
block comes again only when all blocks of its source are used, and every shard
can be built on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.common import WORD, offsets, read, stored


def level_targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Share total by weight; no source gets over `most` times its size, what it can't take is shared again."""
    caps, targets = most * sizes.astype(float), np.zeros(len(sizes))
    order = np.argsort(caps / weights, kind="stable")  # those that fill up first
    left, weight = float(total), float(weights.sum())
    for i in order:
        targets[i] = min(caps[i], left * weights[i] / weight)
        left -= targets[i]
        weight -= weights[i]
    return targets


def draw_counts(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Slots of each source in each shard: multinomial draws over what the sources still owe.

    The columns add up to `slots`, so the whole mix meets its targets exactly.
    """
    rng, left = np.random.default_rng(seed), slots.astype(np.int64).copy()
    counts = np.zeros((shards, len(slots)), np.int64)
    for shard in range(shards):
        need = left.sum() // (shards - shard)
        while need:
            drawn = np.minimum(rng.multinomial(need, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            need -= drawn.sum()
    return counts


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 for each key: a small Feistel network, walked until inside."""
    half = np.uint64(1) * ((np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    mask, out, todo = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        x, h, m, k = out[todo], half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = x >> h, x & m
        for turn in range(4):
            mixed = (right + k + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = out >= size.astype(np.uint64)
    return out.astype(np.int64)


def placed(docs: DataFrame, sources: pd.DataFrame) -> DataFrame:
    """Where each document begins in the row of its source's words; adds the source's number."""
    # An Arrow table gets to Spark without Python processes on the executors.
    names = docs.sparkSession.createDataFrame(pa.table({
        "_source": pa.array(range(len(sources)), pa.int32()), "_name": pa.array(sources["source"], pa.string()),
        "source_size": pa.array(sources["source_size"], pa.int64()), "target": pa.array(sources["target"], pa.float64())}))
    known = docs.join(names, F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    return offsets(known, ["_source"], ["doc_id", "_text", "size"], "size", "_start")


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
        block: int = 128, shards: int = 64, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Choose the blocks of a mix of `share` times all words.

    Needs doc_id, text and source; other columns are ignored. The sources, by
    code point and null last, have the given weights in turn. None gives more
    than `most` times its words. Returns two tables:

    * the documents: doc_id, source, size, source_size, target, and `_text`,
      `_source`, `_start`, which tell rows with the same id apart;
    * the spans that the mix takes: shard, slot, the document's doc_id, `_text`,
      `_source`, `_start`, the first word and the number of words.

    Documents without words are in the first table only. The driver holds one
    row for each source and, for each shard, one number for each source.
    """
    spark = docs.sparkSession
    sized = stored(docs.select(
        F.col("doc_id"), F.col("source").cast("string").alias("source"), F.xxhash64("text").alias("_text"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .orderBy(F.col("source").asc_nulls_last()).toPandas()
    sources["source"] = sources["source"].astype(object).where(sources["source"].notna(), None)
    sizes = sources["source_size"].to_numpy(np.int64)
    sources["target"] = level_targets(sizes, np.resize(np.array(weights, float), len(sizes)), share * sizes.sum(), most)
    blocks = -(-sizes // block)
    slots = np.rint(sources["target"].to_numpy(float) * blocks / np.maximum(sizes, 1)).astype(np.int64)
    counts = draw_counts(slots, shards, seed)
    earlier = np.cumsum(counts, 0) - counts  # slots that a source has in the shards before
    shard_ends, ends = np.cumsum(counts.sum(1)), np.cumsum(counts, 1)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch["id"].to_numpy()
            shard = np.searchsorted(shard_ends, at, side="right")
            size = counts.sum(1)[shard]
            inside = permute(at - (shard_ends[shard] - size), size, shard + seed)  # so that the sources alternate
            source = np.zeros(len(at), np.int64)
            for s in np.unique(shard):
                source[shard == s] = np.searchsorted(ends[s], inside[shard == s], side="right")
            nth = earlier[shard, source] + inside - (ends[shard, source] - counts[shard, source])
            turn, index = nth // blocks[source], nth % blocks[source]
            yield pd.DataFrame({"slot": at, "shard": shard, "_source": source,
                                "_block": permute(index, blocks[source], (turn + 1) * 1_000_003 + source + seed)})

    # A function of whole rows runs once. The join's null checks would make Spark call a column's function twice.
    drawn = spark.range(int(slots.sum())).mapInPandas(choose, "slot long, shard int, _source int, _block long")
    documents = stored(placed(sized, sources), "placed")
    first, last = F.floor(F.col("_start") / block), F.floor((F.col("_start") + F.col("size") - 1) / block)
    cut = documents.where("size > 0").withColumn("_block", F.explode(F.sequence(first, last)))
    begin = F.greatest(F.col("_start"), F.col("_block") * block)
    end = F.least(F.col("_start") + F.col("size"), (F.col("_block") + 1) * block)
    spans = cut.join(drawn, ["_source", "_block"]).select(
        "shard", "slot", "doc_id", "_text", "_source", "_start",
        (begin - F.col("_start")).alias("begin"), (end - begin).alias("words"))
    return documents, spans


ROW = ["doc_id", "_text", "_source", "_start"]


def words_taken(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document, its size, its source's size and target, and how many of its words the mix takes."""
    documents, spans = mix(read(spark, base_dir, "documents"))
    taken = spans.groupBy(*ROW).agg(F.sum("words").alias("taken"))
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ROW]
    return documents.alias("d").join(taken.alias("t"), [*same, F.col("size") > 0], "left").select(
        "d.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The texts of a mix, with the columns of docs.

    A document has a row for each unbroken run of words that the mix takes of
    it, so one that is taken whole keeps its text, and one that is taken twice
    comes twice. `n_chars`, if there is one, is counted anew.
    """
    _, spans = mix(docs, **options)
    # The n-th time that a block is drawn belongs to the n-th copy of the document.
    nth = F.row_number().over(Window.partitionBy(*ROW, "begin").orderBy("slot"))
    runs = spans.withColumn("_copy", nth).groupBy("doc_id", "_text").agg(
        F.sort_array(F.collect_list(F.struct("_start", "_copy", "begin", "words"))).alias("_spans"))

    @F.pandas_udf("array<string>")
    def parts(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_text(t, s) for t, s in zip(text, spans)])

    own = docs.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"])
    same = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("d._text") == F.col("r._text"))
    texts = own.alias("d").join(runs.alias("r"), same).select("d.*", F.explode(parts("d.text", "_spans")).alias("_part"))
    new = {"text": F.col("_part"), "n_chars": F.length("_part").cast("long")}
    return texts.select(*[new.get(c, F.col(c)).alias(c) for c in docs.columns])


def cut_text(text: str, spans: Sequence[dict]) -> list[str]:
    """The text of each run of adjoining spans; white space stays with the word before it."""
    runs: list[list] = []
    for s in spans:
        if runs and runs[-1][:3] == [s["_start"], s["_copy"], s["begin"]]:
            runs[-1][2] += s["words"]
        else:
            runs.append([s["_start"], s["_copy"], s["begin"] + s["words"], s["begin"]])
    starts = [m.start() for m in re.finditer(WORD, text)]
    at = [0, *starts[1:], len(text)]
    return [text[at[begin]:at[end]] for _, _, end, begin in runs]
