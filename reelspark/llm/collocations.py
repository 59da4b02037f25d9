"""Phrases whose words stand together more often than by chance, by dynamic itemset counting.

The documents are dealt over a few shards, which are scanned in turn, over and
over. A phrase starts to be counted with the next shard once both phrases
that are one word shorter, its beginning and its end, have been met often
enough, and it is counted through one full cycle. So longer phrases don't wait
until the shorter ones are counted to the end.

Phrases are 64-bit numbers made of their language and words; only the frequent
ones are spelt out, at last. The phrase of no words stands at every word, so its
count is the number of words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.common import LOWER, UPPER, Scratch, read, stored
from reelspark.llm.words import STEP, mixed

#: Phrases don't reach over these signs.
BREAKS = b".,;:!?\n\v\f\r"
#: Bytes of text that a task works on at once, and different phrases that it holds before it passes them on.
CHUNK, HELD = 1 << 20, 2_000_000
#: A number for each byte; a capital has that of its small letter.
SIGNS = np.random.default_rng(77).integers(1, 1 << 63, 256, dtype=np.uint64)
SIGNS[list(UPPER.encode())] = SIGNS[list(LOWER.encode())]
#: What a byte does: 0 is part of a word, 1 ends a word, 2 ends a piece of text.
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = 1
KINDS[list(BREAKS)] = 2
#: Weighs a word's bytes by their place; odd, so that it has an inverse.
WEIGHT = 0xD1342543DE82EF95


class Words:
    """The words of several texts, joined by line ends: where each begins and ends, its number, the end of its piece."""

    weights: list[np.ndarray] = []  # kept for the longest input so far

    def __init__(self, data: bytes, starts: np.ndarray, languages: np.ndarray):
        signs = np.frombuffer(data, np.uint8)
        kinds = KINDS[signs]
        edges = np.flatnonzero(np.diff(kinds == 0, prepend=False, append=False))
        self.first, self.last = edges[::2], edges[1::2]
        if not self.weights or len(self.weights[0]) < len(signs):
            factors = WEIGHT, pow(WEIGHT, -1, 1 << 64)
            self.weights[:] = [np.cumprod(np.full(len(signs) + 1, f, np.uint64)) for f in factors]
        up, down = self.weights
        # The weighted bytes are summed over the whole input; a word's part is shifted to where all words begin.
        sums = np.concatenate(([np.uint64(0)], np.cumsum(SIGNS[signs] * up[:len(signs)])))
        self.text = np.searchsorted(starts, self.first, side="right") - 1
        self.start = mixed(languages[self.text] + STEP)
        self.number = mixed(mixed((sums[self.last] - sums[self.first]) * down[self.first]) + self.start)
        pieces = np.cumsum(kinds == 2)[self.first]
        self.end = np.searchsorted(pieces, pieces, side="right")


def parts(text: bytes) -> Iterator[bytes]:
    """A long text in parts of about CHUNK bytes, cut where a piece ends."""
    at = 0
    while len(text) - at > CHUNK and (cut := re.compile(b"[" + BREAKS + b"]").search(text, at + CHUNK)):
        yield text[at:cut.start()]
        at = cut.end()
    yield text[at:]


def chunks(batch: pd.DataFrame) -> Iterator[tuple[bytes, Words, np.ndarray]]:
    """The texts of a batch, several at a time, as bytes and words, with the row of each text or part."""
    languages = batch["language"].to_numpy(np.int64).view(np.uint64)

    def joined() -> tuple[bytes, Words, np.ndarray]:
        data = b"\n".join(texts)
        return data, Words(data, np.cumsum([0, *(len(t) + 1 for t in texts[:-1])]), languages[rows]), np.array(rows)

    texts, rows, size = [], [], 0
    for row, text in enumerate(batch["text"]):
        for part in parts(text.encode("utf-8", "replace")):
            texts.append(part)
            rows.append(row)
            size += len(part)
            if size > CHUNK:
                yield joined()
                texts, rows, size = [], [], 0
    if texts:
        yield joined()


#: The mark of phrases that nothing is known about.
NEVER = 255


class Marks:
    """A byte for each phrase, in a table whose size doesn't depend on the texts.

    Phrases that fall on the same place share the lowest mark. So some are
    counted or spelt in vain, but no count changes.
    """

    def __init__(self, bits: int):
        self.bits, self.marks = bits, np.full(1 << bits, NEVER, np.uint8)

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self.marks[keys >> np.uint64(64 - self.bits)]

    def lower(self, phrases: DataFrame, mark: Column) -> bool:
        """Mark phrases, given by the column key; at most the size of the table comes back. True if any mark changed."""
        place = F.shiftrightunsigned("key", 64 - self.bits).cast("int").alias("place")
        found = phrases.groupBy(place).agg(F.min(mark.cast("int")).alias("mark")).toPandas()
        places, marks = found["place"].to_numpy(np.int64), found["mark"].to_numpy(np.uint8)
        lower = marks < self.marks[places]
        self.marks[places[lower]] = marks[lower]
        return bool(lower.any())


def windows(words: Words, longest: int, marks: Marks) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, the phrases whose parts are all marked: their places, numbers, and highest mark of a part."""
    none = np.zeros(len(words.number), np.uint8)
    places, key, mark = np.arange(len(none)), words.number, marks.of(words.number)
    yield 0, places, words.start, none
    yield 1, places, key, none
    for size in range(2, longest + 1):
        both = np.maximum(mark[:-1], mark[1:])
        at = np.flatnonzero(both < NEVER)
        at = at[words.end[at] >= at + size]
        keys = mixed(key[at] * STEP + words.number[at + size - 1])
        yield size, at, keys, both[at]
        key, mark = np.zeros_like(key), np.full_like(mark, NEVER)
        key[at], mark[at] = keys, np.maximum(both[at], marks.of(keys))


def summed(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """key, since, n: equal keys as one, in which they have the same step in common."""
    keys, since, n = map(np.concatenate, zip(*found))
    keys, first, at = np.unique(keys, return_index=True, return_inverse=True)
    return keys, since[first], np.bincount(at, n, len(keys)).astype(np.int64)


def counted(texts: DataFrame, longest: int, marks: Broadcast, last: int) -> DataFrame:
    """key, since, n: the phrases that are counted since a later step than `last`, each task's own added up.

    A phrase is counted since the step that marks the later of its parts.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frame() -> pd.DataFrame:
            return pd.DataFrame({"key": held[0][0].view(np.int64), "since": held[0][1], "n": held[0][2]})

        held, size = [], 0
        for batch in batches:
            for _, words, _ in chunks(batch):
                for _, _, keys, since in windows(words, longest, marks.value):
                    new = since.astype(int) > last
                    keys, first, n = np.unique(keys[new], return_index=True, return_counts=True)
                    held.append((keys, since[new][first], n))
                    size += len(keys)
            if size > HELD:
                held = [summed(held)]
                size = len(held[0][0])
                if size > HELD // 2:
                    yield frame()
                    held, size = [], 0
        if held:
            held = [summed(held)]
            yield frame()

    return texts.select("text", "language").mapInPandas(count, "key long, since short, n long")


def spelt(texts: DataFrame, longest: int, marks: Broadcast) -> DataFrame:
    """key, lang, phrase: the words of marked phrases, and of a few others.

    A phrase with the mark m is spelt at one of 2^m places, chosen by chance.
    """
    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, langs = {}, batch["lang"].to_numpy()
            for data, words, own in chunks(batch):
                dice = mixed(np.arange(len(words.number), dtype=np.uint64) + np.uint64(zlib.crc32(data)) * STEP) >> np.uint64(1)
                for size, at, keys, _ in windows(words, longest, marks.value):
                    mark = marks.value.of(keys)
                    some = np.flatnonzero((mark < NEVER) & (dice[at] >> (np.uint64(63) - np.minimum(mark, 63)) == 0))
                    for key, k in zip(keys[some].view(np.int64).tolist(), at[some].tolist()):
                        if key not in rows:
                            text = data[words.first[k]:words.last[k + size - 1]] if size else b""
                            rows[key] = key, langs[own[words.text[k]]], b" ".join(text.lower().split()).decode()
            yield pd.DataFrame(list(rows.values()), columns=["key", "lang", "phrase"])

    return texts.select("text", "language", "lang").mapInPandas(spell, "key long, lang string, phrase string")


def frequent_phrases(docs: DataFrame, least: int, longest: int, shards: int = 4, bits: int = 22) -> DataFrame:
    """lang, phrase, size, n: all phrases of up to `longest` words that occur `least` times or more in their language.

    The phrase of no words, with size 0, tells the number of words.
    """
    spark = docs.sparkSession
    scratch, context = Scratch(spark, "phrases"), spark.sparkContext
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = scratch.put(docs.select(F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("language"),
                                    (F.monotonically_increasing_id() % shards).cast("int").alias("shard")), "texts", "shard")
    # Marked with the step from which longer phrases can be counted. Each step scans a shard, and `shards` steps are a cycle.
    marks, step, latest, totals = Marks(bits), 0, 0, None
    while step < latest + shards:
        sent = context.broadcast(marks)
        more = counted(texts.where(F.col("shard") == step % shards), longest, sent, step - shards)
        more = (more if totals is None else more.unionByName(totals)).groupBy("key", "since").agg(F.sum("n").alias("n"))
        # What has been counted through a full cycle stays only if it is frequent.
        totals = scratch.put(more.where((F.col("n") >= least) | (F.col("since") > step + 1 - shards)), f"totals-{step}")
        scratch.remove(f"totals-{step - 1}")
        sent.destroy()
        step += 1
        if marks.lower(totals.where(F.col("n") >= least), F.lit(step)):
            latest = step
    found, missing = None, totals
    while found is None or not missing.isEmpty():
        # Each phrase is spelt at about 16 to 32 places; in the unlikely case that none was drawn, it is looked for again.
        wanted, often = Marks(bits), F.floor(F.log2("n")) - 4 if found is None else F.lit(0)
        wanted.lower(missing, F.greatest(often, F.lit(0)))
        sent = context.broadcast(wanted)
        names = spelt(texts, longest, sent).groupBy("key").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))
        named = stored(missing.join(names, "key").select("key", "lang", "phrase", "n"), "frequent-phrases")
        found = named if found is None else found.unionByName(named)
        sent.destroy()
        missing = totals.join(found, "key", "left_anti")
    scratch.remove()
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return found.select("lang", "phrase", size.alias("size"), "n")


def scored(phrases: DataFrame, percent: int) -> DataFrame:
    """lang, phrase, a, l, r, n, score: what frequent_phrases found, scored at the weakest cut and without mere parts."""
    words, size = F.split("phrase", " "), F.col("size").cast("int")
    counts = phrases.where("size > 0").select("lang", "phrase", F.col("n").alias("count"))
    cuts = phrases.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), size.alias("size")) \
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))) \
        .withColumn("first", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ")) \
        .withColumn("rest", F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " "))
    for part, n in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.withColumnsRenamed({"phrase": part, "count": n}), ["lang", part])
    total = phrases.where("size = 0").select("lang", F.col("n").alias("total"))
    # Decimals hold the products, which may pass 64 bits.
    wide = [f"cast({c} as decimal(38, 0))" for c in ("a", "total", "l", "r")]
    score = F.expr("1000 * {} * {} div ({} * {})".format(*wide))
    weakest = cuts.join(total, "lang").groupBy("lang", "phrase", "a", F.col("total").alias("n")) \
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # If a longer phrase is frequent enough, so is the part of it that is one word longer than this one.
    shorter = F.explode(F.array(F.slice(words, F.lit(1), size - 1), F.slice(words, F.lit(2), size - 1)))
    longer = phrases.where("size > 2").select("lang", F.col("n").alias("longer"), shorter.alias("part")) \
        .groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("longer").alias("longer"))
    return weakest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True))) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, percent: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Needs text and lang; other columns are ignored. A phrase has 2 to `longest`
    words of one piece of text and occurs a times, `least` at the least. With n
    words in the language, a phrase cut in two parts that occur l and r times
    scores 1000 * a * n / (l * r), rounded down; its weakest cut counts, the first
    of equals. A phrase is left out if a longer one has it as a part and occurs
    `percent` percent as often. Returns lang, rank, phrase, a, l, r, n, score: the
    first `top` of each language.

    A-Z count as a-z. A null lang is `und`. Null and empty texts have no words;
    repeated rows count as often as they come. An empty table gives no rows.
    """
    found = scored(frequent_phrases(docs, least, longest), percent)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collocations of all documents."""
    return collocations(read(spark, base_dir, "documents"))
