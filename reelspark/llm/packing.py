"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents are tokenised and cut into pieces of at most one sequence. Only the
number of pieces of each length matters for the packing, so the search for good
fillings works on that histogram: its size is bounded by the sequence length,
whatever the size of the corpus. The tasks then put each piece in its place.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.common import ASCII_LOWER, LOWER, UPPER, WORD, offsets, read, stored, tokenizer_file

#: What a worker remembers at most: encoded words as written, and their letters alone.
KNOWN_WORDS, KNOWN_PARTS = 300_000, 1_000_000


class KnownWords(dict):
    """Token ids by word, little-endian unsigned 32-bit numbers; a new word is encoded when it is first asked for.

    Made for tokenizers that split at white space and between letters and other
    signs. Apart from its capitals and the punctuation behind it, a new word is
    mostly a known one.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.parts = Tokenizer.from_str(definition), {"": b""}
        self.word = re.compile(r"([^\W\d_İ]+)([!#$%&*,.:;?]*)")
        same = self.ids(UPPER) == self.ids(LOWER)
        self.case = ASCII_LOWER if same else {}

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        split = self.word.fullmatch(word)
        letters, tail = (split[1].translate(self.case), split[2]) if split else (word, "")
        found = self.part(letters) + self.part(tail)
        if len(self) < KNOWN_WORDS:
            self[word] = found
        return found

    def part(self, part: str) -> bytes:
        """Ids of letters or signs. Full memories stay as they are: frequent words come early."""
        found = self.parts.get(part)
        if found is None:
            found = self.ids(part)
            if len(self.parts) < KNOWN_PARTS:
                self.parts[part] = found
        return found


#: White space to Python's split(), but not to tokenizers.
NOT_SPACE = re.compile("[\x1c-\x1f]")


class WordEncoder:
    """Token ids of whole texts."""

    def __init__(self, definition: str):
        self.known = KnownWords(definition)

    def encode(self, text: str) -> bytes:
        words = re.findall(WORD, text) if NOT_SPACE.search(text) else text.split()
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int, end_id: int = 0) -> DataFrame:
    """Cut each document's ids, closed by end_id, into pieces of `length`; the last may be shorter.

    Returns doc_id, piece, start, length, ids_crc32. A null text has the end id only.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


# --- bin completion ---------------------------------------------------------

#: (lengths in one sequence, largest first; number of sequences filled so)
Filling = tuple[tuple[int, ...], int]


def take(counts: dict[int, int], items: tuple[int, ...]) -> int:
    """Remove this filling from counts as often as they allow; the number of times."""
    need = {x: items.count(x) for x in set(items)}
    times = min(counts[x] // n for x, n in need.items())
    for x, n in need.items():
        counts[x] -= n * times
        if not counts[x]:
            del counts[x]
    return times


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Largest piece first, each place filled by the largest piece that fits: the first incumbent."""
    left, out = dict(counts), []
    sizes = sorted(left)
    while left:
        items, room, used = [], capacity, {}
        while (k := bisect_right(sizes, room)) and room:
            while k and left.get(sizes[k - 1], 0) <= used.get(sizes[k - 1], 0):
                k -= 1
            if not k:
                break
            x = sizes[k - 1]
            n = min(room // x, left[x] - used.get(x, 0))
            items += [x] * n
            used[x] = used.get(x, 0) + n
            room -= n * x
        out.append((tuple(items), take(left, tuple(items))))
        sizes = [x for x in sizes if x in left]
    return out


def dominated(items: tuple[int, ...], slack: int, sizes: list[int]) -> bool:
    """True if one free piece could replace some of the items and still fit, leaving the smaller ones free."""
    for k in range(1, min(len(items), 3) + 1):
        for part in set(combinations(items, k)):
            low = sum(part) + (k == 1)
            at = bisect_left(sizes, low)
            if at < len(sizes) and sizes[at] <= sum(part) + slack and sizes[at] not in items:
                return True
    return False


def fillings(counts: dict[int, int], room: int, waste: int, sizes: list[int], most: int) -> list[tuple[int, ...]]:
    """Undominated sets of pieces that leave at most `waste` of the room, fullest first; stops after `most` sets."""
    if counts.get(room):
        return [(room,)]  # a single piece that fits exactly dominates every other set
    found: list[tuple[int, ...]] = []
    steps = 0

    def extend(items: tuple[int, ...], left: int, top: int) -> None:
        nonlocal steps
        steps += 1
        if left <= waste and not (sizes and sizes[0] <= left and sizes[0] <= top and counts[sizes[0]] > items.count(sizes[0])):
            found.append(items)
        for k in range(bisect_right(sizes, min(left, top)) - 1, -1, -1):
            if len(found) >= most or steps > 40 * most:
                return
            if counts[sizes[k]] > items.count(sizes[k]):
                extend((*items, sizes[k]), left - sizes[k], sizes[k])

    extend((), room, room)
    full = [x for x in found if not dominated(x, room - sum(x), sizes)] or found
    return sorted(full, key=lambda x: (-sum(x), len(x)))


def complete_bins(counts: dict[int, int], capacity: int, nodes: int = 4_000, width: int = 8) -> list[Filling]:
    """Fill sequences around the largest remaining piece, branch over its fillings, prune by waste.

    The search keeps the best packing so far and follows a branch only while
    its waste leaves room for a packing with fewer sequences. It ends when the
    packing is as small as the sum of lengths allows, or after `nodes` steps.
    Each step tries at most `width` fillings, found in about 40 * `width` steps, and
    only the newest 40 * `width` open branches are kept. All pieces are packed in
    any case, but these limits may cost some sequences more than necessary.
    Equal sequences are filled in one step, so the steps don't grow with the corpus.
    """
    best = best_fit(counts, capacity)
    total, size = sum(x * n for x, n in counts.items()), sum(n for _, n in best)
    least = -(-total // capacity)
    # Each entry: pieces left, fillings so far, sequences so far, waste so far.
    branches = [(dict(counts), (), 0, 0)]
    while branches and size > least and nodes:
        nodes -= 1
        left, done, used, wasted = branches.pop()
        spare = (size - 1) * capacity - total - wasted
        if spare < 0:
            continue
        if not left:
            chain = []
            while done:
                done, filling = done
                chain.append(filling)
            best, size = chain[::-1], used
            continue
        sizes = sorted(left)
        largest = sizes[-1]
        rest = {**left, largest: left[largest] - 1}
        after = []
        for items in fillings(rest, capacity - largest, min(spare, capacity), sizes, width):
            now = dict(left)
            times = take(now, (largest, *items))
            waste = wasted + times * (capacity - largest - sum(items))
            after.append((now, (done, ((largest, *items), times)), used + times, waste))
        branches += after[::-1]  # the fullest is followed first
        del branches[:-4 * width * 10]
    return best


def places(packing: list[Filling]) -> pd.DataFrame:
    """One row per filling and length in it: which pieces, by their number within the length, go where."""
    rows, first, taken = [], 0, {}
    for items, times in packing:
        offset = 0
        for x in dict.fromkeys(items):
            n = items.count(x)
            rows.append((x, taken.get(x, 0), times, first, offset))
            taken[x] = taken.get(x, 0) + n * times
            offset += n * x
        first += times
    return pd.DataFrame(rows, columns=["length", "rank", "times", "first", "offset"]).sort_values(["length", "rank"])


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every piece of every document in a sequence of at most `length` tokens.

    Needs doc_id and text; other columns are ignored. Returns doc_id, piece,
    start, length, ids_crc32, sequence_id, offset. Texts that are null or empty
    are one end id. Repeated rows are packed as often as they come. An empty
    table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, length, end_id), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # `length` rows at most
    table = places(complete_bins(counts, length))
    # One sorted key holds a length and a number within it.
    wide = 1 << 48
    keys = table["length"].to_numpy(np.int64) * wide + table["rank"].to_numpy(np.int64)
    rank0, times, first, offset = (table[c].to_numpy(np.int64) for c in ("rank", "times", "first", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, size.to_numpy() * wide + rank.to_numpy(), side="right") - 1
        nth = rank.to_numpy() - rank0[at]
        return pd.DataFrame({"sequence_id": first[at] + nth % times[at],
                             "offset": offset[at] + nth // times[at] * size.to_numpy()})

    numbered = offsets(pieces, ["length"], ["doc_id", "piece", "start", "ids_crc32"], None, "_rank")
    return numbered.withColumn("_at", place("length", "_rank")) \
        .select(*pieces.columns, "_at.sequence_id", "_at.offset")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read(spark, base_dir, "documents"), tokenizer_file(None, "word_bpe_49k.json"))
