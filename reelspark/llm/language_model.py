"""Scoring texts with a Katz backoff model of word sequences.

Words are counted first. Sequences as long as the order of the model are then dealt
over buckets by the word before the last one, and stored there with their counts, as
packed arrays. A bucket holds all that a context's chances depend on, so the shorter
sequences are counted and the chances worked out where they are needed. Counts up to 5
are discounted after Good-Turing. What the discounts free in a context goes to the
words not seen there, in proportion to their chances after the context without
its first word, so each context's chances add up to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.common import Scratch, in_fold, read
from reelspark.llm.words import STEP, distinct_words, mixed

#: Numbers of the token that ends a text, and of what stands before its first word.
END, START = 1, 2
#: Higher counts are trusted as they are.
DISCOUNTED = 5


def discounts(counts: dict[int, int]) -> list[float]:
    """What remains of counts 1 to DISCOUNTED, given how many things were counted so often.

    Where small tables leave the Good-Turing estimate without a value between
    0 and 1, half a count is taken off.
    """
    n = [counts.get(r, 0) for r in range(DISCOUNTED + 2)]
    common = n[-1] * (DISCOUNTED + 1) / n[1] if n[1] else 1.0
    out = []
    for r in range(1, DISCOUNTED + 1):
        share = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common < 1 else 0.0
        out.append(share if 0 < share < 1 else (r - 0.5) / r)
    return out


def kept(n: str, shares: list[float]) -> Column:
    """The discounted count."""
    out = F.col(n).cast("double")
    for r, share in enumerate(shares, 1):
        out = F.when(F.col(n) == r, r * share).otherwise(out)
    return out


def discounted(n: np.ndarray, shares: list[float]) -> np.ndarray:
    """The same for an array of counts."""
    return n * np.array([1.0, *shares, 1.0])[np.minimum(n, DISCOUNTED + 1)]


def counts_of_counts(table: DataFrame) -> dict[int, int]:
    return {r["n"]: r["count"] for r in table.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()}


def word_counts(docs: DataFrame) -> DataFrame:
    """word, n: counted in the tasks first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, which, sizes = distinct_words(batch["text"])
            yield pd.DataFrame({"word": np.append(words.view(np.int64), END), "n": np.append(np.bincount(which, minlength=len(words)), len(sizes))})

    return docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def packed(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, stored byte by byte: the upper bytes of small numbers take next to no room."""
    table = np.stack(columns).astype(np.int64)
    signs = np.ascontiguousarray(table.view(np.uint8).reshape(-1, 8).T)
    return np.array(table.shape, np.int64).tobytes() + pa.compress(signs, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    width, length = np.frombuffer(data, np.int64, 2)
    signs = pa.decompress(memoryview(data)[16:], int(8 * width * length), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(signs, np.uint8).reshape(8, -1).T).view(np.int64).reshape(width, length)


class Numbers:
    """Small numbers and the counts of the most frequent words; others keep their hash.

    Sequences are dealt over `buckets`. Those after a word that is more frequent
    than `room` are spread over several, by the word before it.
    """

    def __init__(self, counted: DataFrame, size: int, tokens: int, room: int, order: int):
        words, least = counted.where(F.col("word") != END), 1
        # As many rows as there are different counts.
        for n, times in sorted(((r["n"], r["count"]) for r in words.groupBy("n").count().collect()), reverse=True):
            size -= times
            if size < 0:
                least = n + 1
                break
        top = words.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
        words = top["word"].to_numpy(np.int64)
        order_ = np.argsort(words)
        ends = counted.where(F.col("word") == END).first()
        counts = np.concatenate(([0, ends["n"] if ends else 0, 0], top["n"].to_numpy(np.int64)))
        # Sent to each executor once for all tables of the model.
        self.shared = counted.sparkSession.sparkContext.broadcast((words[order_], order_.astype(np.int32), counts))
        self.buckets, self.size = int(tokens // room + 1), len(counts)
        spread = counts // room + 1
        self.spread = spread[:np.flatnonzero(spread > 1).max(initial=0) + 1] if order > 2 else np.ones(1, int)

    def __call__(self, asked: np.ndarray) -> np.ndarray:
        words, order, _ = self.shared.value
        if not len(words):
            return asked
        at = np.minimum(np.searchsorted(words, asked), len(words) - 1)
        return np.where(words[at] == asked, order[at] + np.int64(START + 1), asked)

    def common(self, words: np.ndarray) -> np.ndarray:
        return (words >= 0) & (words < self.size)

    def turns(self, words: np.ndarray) -> np.ndarray:
        """Over how many buckets the sequences after each word are spread."""
        few = (words >= 0) & (words < len(self.spread))
        return np.where(few, self.spread[np.where(few, words, 0)], 1)

    def bucket(self, rows: np.ndarray) -> np.ndarray:
        turn = mixed(rows[-3].view(np.uint64)) % self.turns(rows[-2]).astype(np.uint64) if len(rows) > 2 else np.uint64(0)
        return self.place(rows[-2], turn)

    def place(self, word: np.ndarray, turn: np.ndarray | np.uint64) -> np.ndarray:
        return (mixed(mixed(word.view(np.uint64)) + STEP * turn) % np.uint64(self.buckets)).astype(np.int64)


def numbered(texts: pd.Series, numbers: Numbers) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts, end to end, and how many each text has."""
    words, which, sizes = distinct_words(texts)
    return np.insert(numbers(words.view(np.int64))[which], np.cumsum(sizes), END), sizes + 1


def sequences(words: np.ndarray, sizes: np.ndarray, order: int) -> np.ndarray:
    """A column for each token: the words before it, and itself. Texts lie end to end."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.stack([*(np.where(place >= back, np.roll(words, back), START) for back in range(order - 1, 0, -1)), words])


def keys(rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for each context of k - 1 words, and one for the context with the word that follows."""
    context = np.zeros(rows.shape[1], np.uint64)
    for back in range(1, k):
        context = mixed(context * STEP + rows[-1 - back].view(np.uint64) + np.uint64(back))
    return context, mixed(context * STEP + rows[-1].view(np.uint64))


def summed(rows: np.ndarray, n: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences of k words, in the order in which they first come, and their counts."""
    which, _ = pd.factorize(keys(rows, k)[1])
    first = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))
    return rows[:, first], np.bincount(which, n, len(first)).astype(np.int64)


def alike(rows: np.ndarray) -> np.ndarray:
    """An order that brings sequences with the same last words together, so that they take less room."""
    # Words without a number count as the last one, so that their hashes lie together.
    before, last, first = (np.minimum(rows[k].view(np.uint64), np.uint64((1 << 21) - 1)) for k in (-2, -1, 0))
    return np.argsort(before << np.uint64(42) | last << np.uint64(21) | first)


def looked_up(table: tuple[np.ndarray, np.ndarray], asked: np.ndarray, missing: float) -> np.ndarray:
    names, values = table
    if not len(names):
        return np.full(len(asked), missing)
    at = np.minimum(np.searchsorted(names, asked), len(names) - 1)
    return np.where(names[at] == asked, values[at], missing)


def by_bucket(rows: np.ndarray, bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the places of its columns, in their order."""
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, first[1:]))


#: What rows of a bucket hold, in the order in which they are needed.
RARE, PAIRS, SEEN, ASKED = range(4)
ROW = "part int, bucket long, kind int, data binary, texts binary"
#: Texts are scored with one part of the buckets after the other, so that only a part is on its way at once.
PARTS = 4


class BackoffModel:
    """The counts of a model, in tables.

    counted: word, n. seen: the longest sequences with their counts, a row for each
    bucket. pairs: word, next and n, for words whose sequences are spread over buckets.
    """

    def __init__(self, docs: DataFrame, order: int = 3, common: int = 1 << 19, room: int = 500_000):
        self.order, self.scratch = order, Scratch(docs.sparkSession, "language_model")
        self.tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.counted = self.scratch.put(word_counts(docs), "counted")
        self.tokens, self.types = self.counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        self.numbers = Numbers(self.counted, common, self.tokens, room, order)
        word_shares = discounts(counts_of_counts(self.counted))
        total = self.counted.agg(F.sum(kept("n", word_shares))).first()[0] or 0.0
        # Unknown words are one more word; they get what the discounts free, at least a share of one token.
        unknown = max(1 - total / max(self.tokens, 1), 1 / (self.tokens + 1))
        self.parts = min(PARTS, self.numbers.buckets)
        self.seen = self.scratch.put(self.count(docs), "seen", "part")
        self.pairs = self.scratch.put(self.pairs_of_frequent_words(), "pairs") if (self.numbers.spread > 1).any() else None
        self.chances = Chances(self.numbers, order, word_shares, unknown, (1 - unknown) / total if total else 0.0, self.shares())

    def count(self, docs: DataFrame) -> DataFrame:
        numbers, order, parts = self.numbers, self.order, self.parts

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    rows = sequences(*numbered(batch["text"], numbers), order)
                    rows, n = summed(rows, np.ones(rows.shape[1]), order)
                    yield pd.DataFrame([(b, packed(*rows[:, at], n[at])) for b, at in by_bucket(rows, numbers.bucket(rows))],
                                       columns=["bucket", "data"])

        def add(bucket: pd.DataFrame) -> pd.DataFrame:
            waiting, size = [], 0
            for data in bucket["data"]:
                waiting.append(unpacked(data))
                size += waiting[-1].shape[1]
                if size > 2 * waiting[0].shape[1] + 1_000_000:  # equal ones are added up before they become too many
                    waiting = [np.vstack(summed((all_ := np.hstack(waiting))[:-1], all_[-1], order))]
                    size = waiting[0].shape[1]
            rows, n = summed((all_ := np.hstack(waiting))[:-1], all_[-1], order)
            at = alike(rows)
            number = int(bucket["bucket"].iloc[0])
            return pd.DataFrame([(number % parts, number, SEEN, packed(*rows[:, at], n[at]), None)],
                                columns=["part", "bucket", "kind", "data", "texts"])

        return docs.select("text").mapInPandas(deal, "bucket long, data binary") \
            .repartition(self.tasks, "bucket").groupBy("bucket").applyInPandas(add, ROW)

    def pairs_of_frequent_words(self) -> DataFrame:
        numbers = self.numbers

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for data in batch["data"]:
                    rows = unpacked(data)
                    own, n = summed((spread := rows[:, numbers.turns(rows[-3]) > 1])[-3:-1], spread[-1], 2)
                    yield pd.DataFrame({"word": own[0], "next": own[1], "n": n})

        return self.seen.select("data").mapInPandas(find, "word long, next long, n long").groupBy("word", "next").agg(F.sum("n").alias("n"))

    def shares(self) -> dict[int, list[float]]:
        """The discounts of sequences of 2 words, and so on up to the order."""
        numbers, order = self.numbers, self.order

        def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for data in batch["data"]:
                    rows = unpacked(data)
                    for k in range(2, order + 1):
                        own = rows[:, numbers.turns(rows[-3]) == 1] if k == 2 else rows
                        n, times = np.unique(summed(own[:-1], own[-1], k)[1], return_counts=True)
                        yield pd.DataFrame({"k": k, "n": n, "times": times})[n <= DISCOUNTED + 1]

        found = {k: {} for k in range(2, order + 1)}
        for r in self.seen.select("data").mapInPandas(tally, "k int, n long, times long").groupBy("k", "n").agg(F.sum("times")).collect():
            found[r[0]][r[1]] = r[2]
        for n, times in (counts_of_counts(self.pairs) if self.pairs is not None else {}).items():
            found[2][n] = found[2].get(n, 0) + times
        return {k: discounts(n) for k, n in found.items()}

    def dealt_pairs(self) -> DataFrame:
        """The pairs of a frequent word for each bucket that has some of its sequences."""
        numbers, parts = self.numbers, self.parts

        def deal(pairs: pd.DataFrame) -> pd.DataFrame:
            word = pairs["word"].to_numpy(np.int64)
            data = packed(word, pairs["next"].to_numpy(), pairs["n"].to_numpy())
            turns = np.arange(numbers.turns(word[:1])[0], dtype=np.uint64)
            return pd.DataFrame([(b % parts, b, PAIRS, data, None) for b in np.unique(numbers.place(word[:1], turns)).tolist()],
                                columns=["part", "bucket", "kind", "data", "texts"])

        return self.pairs.groupBy("word").applyInPandas(deal, ROW)

    def rare_words(self, texts: DataFrame) -> DataFrame:
        """For each bucket, the counts of those words in its sequences and in those of stored texts that have no number."""
        numbers, parts, order = self.numbers, self.parts, self.order

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for bucket, data in zip(batch["bucket"], batch["data"]):
                    words = np.unique(unpacked(data)[order - 1])
                    yield pd.DataFrame({"word": words[~numbers.common(words)]}).assign(bucket=bucket)

        def find_in_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for words, names in zip(batch["words"], batch["texts"]):
                    rows = sequences(unpacked(words)[0], unpacked(names)[1], order)
                    rows = rows[:, ~numbers.common(rows[-1])]
                    yield pd.DataFrame({"word": rows[-1], "bucket": numbers.bucket(rows)}).drop_duplicates()

        def pack(bucket: pd.DataFrame) -> pd.DataFrame:
            number = int(bucket["bucket"].iloc[0])
            return pd.DataFrame([(number % parts, number, RARE, packed(bucket["word"].to_numpy(), bucket["n"].to_numpy()), None)],
                                columns=["part", "bucket", "kind", "data", "texts"])

        # Each table has a function of its own: one after the other would keep twice as many Python processes busy.
        return self.seen.select("bucket", "data").mapInPandas(find, "word long, bucket long") \
            .unionByName(texts.select("words", "texts").mapInPandas(find_in_texts, "word long, bucket long")).distinct().join(self.counted, "word").groupBy("bucket").applyInPandas(pack, ROW)


class Chances:
    """The chances of words after the contexts of one bucket at a time."""

    def __init__(self, numbers: Numbers, order: int, word_shares: list[float], unknown: float, scale: float, shares: dict[int, list[float]]):
        self.numbers, self.order, self.word_shares, self.unknown, self.scale, self.shares = \
            numbers, order, word_shares, unknown, scale, shares

    def word_count(self, words: np.ndarray) -> np.ndarray:
        common = self.numbers.common(words)
        out = self.numbers.shared.value[2][np.where(common, words, 0)]
        out[~common] = looked_up(self.rare, words[~common], 0)
        return out

    def alone(self, n: np.ndarray) -> np.ndarray:
        """Chances without context, by the words' counts; 0 is the count of unknown words."""
        return np.where(n > 0, discounted(n, self.word_shares) * self.scale, self.unknown)

    def learn(self, rare: list[np.ndarray], pairs: list[np.ndarray], seen: list[np.ndarray]) -> None:
        """Take in the counts of a bucket."""
        words = np.hstack([np.empty((2, 0), np.int64), *rare])
        words = words[:, np.argsort(words[0])]
        self.rare, self.words, self.contexts = (words[0], words[1]), {}, {}
        rows = np.hstack([np.empty((self.order + 1, 0), np.int64), *seen])
        for k in range(2, self.order + 1):
            own = rows
            if k == 2:  # those of spread words were added up over all buckets
                own = np.hstack([rows[-3:, self.numbers.turns(rows[-3]) == 1], *pairs])
            own, n = summed(own[:-1], own[-1], k)
            # Whatever was seen after a context was also seen after the shorter one.
            lower = self.alone(self.word_count(own[-1])) if k == 2 else looked_up(self.words[k - 1], keys(own, k - 1)[1], 0.0)
            context, word = keys(own, k)
            names, which = np.unique(context, return_inverse=True)
            rest = discounted(n, self.shares[k])
            total, left, below = (np.bincount(which, x, len(names)) for x in (n, rest, lower))
            free = np.maximum(1 - left / total, 1 / (total + 1))
            with np.errstate(divide="ignore"):
                self.contexts[k] = names, free / (1 - below)
            at = np.argsort(word)
            self.words[k] = word[at], (((1 - free) / left)[which] * rest)[at]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The log10 chance of each token after the words before it."""
        out, left = np.zeros(rows.shape[1]), np.arange(rows.shape[1])
        for k in range(self.order, 1, -1):
            context, word = keys(rows[:, left], k)
            chance = looked_up(self.words[k], word, 0.0)
            met = chance > 0
            out[left[met]] += np.log10(chance[met])
            left = left[~met]
            unseen = looked_up(self.contexts[k], context[~met], 1.0)
            out[left] += np.log10(np.where((unseen > 0) & np.isfinite(unseen), unseen, 1.0))
        out[left] += np.log10(self.alone(self.word_count(rows[-1, left])))
        return out


def asked(texts: DataFrame, model: BackoffModel, part: int) -> DataFrame:
    """The sequences of stored texts that belong to one part of the model's buckets, dealt over them."""
    numbers, order, parts = model.numbers, model.order, model.parts

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for words, texts in zip(batch["words"], batch["texts"]):
                places, sizes = unpacked(texts)
                rows, owner = sequences(unpacked(words)[0], sizes, order), np.repeat(np.arange(len(sizes)), sizes)
                bucket = numbers.bucket(rows)
                own = np.flatnonzero(bucket % parts == part)
                rows, owner, bucket = rows[:, own], owner[own], bucket[own]
                out = []
                for b, at in by_bucket(rows, bucket) if len(bucket) else []:
                    text, n = np.unique(owner[at], return_counts=True)
                    out.append((b % parts, b, ASKED, packed(*rows[:, at]), packed(places[text], n)))
                yield pd.DataFrame(out, columns=["part", "bucket", "kind", "data", "texts"])

    return texts.select("words", "texts").mapInPandas(deal, ROW)


SUMS = ["score", "base_score", "n_known", "n_tokens", "rows"]


def answered(rows: DataFrame, model: BackoffModel) -> DataFrame:
    """place and sums over the tokens of each text, as far as they lie in the given buckets."""
    chances, tokens, types = model.chances, model.tokens, model.types

    def total(found: list[np.ndarray], places: list[np.ndarray]) -> pd.DataFrame:
        place, which = np.unique(np.concatenate(places), return_inverse=True)
        return pd.DataFrame({"place": place} | {c: np.bincount(which, x, len(place)) for c, x in zip(SUMS, np.hstack(found))})

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, counts, found, places, size = None, None, [], [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.bucket != current:
                    current, counts = row.bucket, ([], [], [])
                if row.kind != ASKED:
                    counts[row.kind].append(unpacked(row.data))
                    continue
                if counts is not None:
                    chances.learn(*counts)
                    counts = None
                own, (place, sizes) = unpacked(row.data), unpacked(row.texts)
                n = chances.word_count(own[-1])
                base = np.log10((n + 0.1) / (tokens + 0.1 * (types + 1)))
                each = np.stack([chances.score(own), base, n > 0, np.ones(len(n)), own[-1] == END])
                found.append(np.add.reduceat(each, np.cumsum(sizes) - sizes, axis=1))
                places.append(place)
                size += len(place)
                if size > 500_000:
                    yield total(found, places)
                    found, places, size = [], [], 0
        if found:
            yield total(found, places)

    return rows.repartition(model.tasks, "bucket").sortWithinPartitions("bucket", "kind") \
        .mapInPandas(answer, ", ".join(["place long", *(f"{c} double" for c in SUMS)])) \
        .groupBy("place").agg(*[F.sum(c).alias(c) for c in SUMS])


def score(docs: DataFrame, model: BackoffModel) -> DataFrame:
    """The log10 probability of each whole text under the model and under smoothed word counts.

    Needs doc_id and text; other columns are ignored. A null text is empty: it
    has the end token only. Each row is scored on its own, also if rows share a doc_id.
    """
    scratch, numbers = Scratch(docs.sparkSession, "scores"), model.numbers
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("name"), "text")

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Every bucket that has words of a text is told whose they are; places in a row take far less room there than names.
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            if len(batch):
                words, sizes = numbered(batch["text"], numbers)
                places = np.arange(place, place := place + len(sizes))
                yield pd.DataFrame({"words": [packed(words)], "texts": [packed(places, sizes)], "names": [packed(places, batch["name"].to_numpy())]})

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for names in batch["names"]:
                yield pd.DataFrame(unpacked(names).T, columns=["place", "name"])

    texts = scratch.put(named.select("name", "text").mapInPandas(number, "words binary, texts binary, names binary"), "texts")
    help_ = [] if model.pairs is None else [model.dealt_pairs()]
    if model.types > numbers.size - START:
        help_.append(model.rare_words(texts))
    known = [model.seen, *(scratch.put(x, f"help{k}", "part") for k, x in enumerate(help_))]
    sums = [scratch.put(answered(reduce(DataFrame.unionByName, [*(x.where(F.col("part") == part) for x in known), asked(texts, model, part)]),
                                 model), f"sums{part}") for part in range(model.parts)]
    found = reduce(DataFrame.unionByName, sums).groupBy("place").agg(*[F.sum(c).alias(c) for c in SUMS]) \
        .join(texts.select("names").mapInPandas(name, "place long, name long"), "place").groupBy("name").agg(*[F.sum(c).alias(c) for c in SUMS])
    # Each text has one end; equal rows were summed together.
    each = [(F.col(c) / F.col("rows")).cast(t).alias(c) for c, t in
            [("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double")]]
    return named.select("doc_id", "name").join(found, "name").select("doc_id", *each, F.lit(model.tokens).cast("long").alias("train_tokens"))


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, scored by a model of nine tenths of them."""
    docs, held_out = read(spark, base_dir, "documents"), in_fold("doc_id", 10, 0)
    found = score(docs, BackoffModel(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
