"""Counting tokens under a unigram vocabulary without making the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text. A Viterbi pass
keeps, for each position, the best score and the number of pieces behind it.
Counts are those of the unigram tokenizer with the same vocabulary, ties included.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.common import read, tokenizer_file

#: Stands for a space in vocabulary pieces.
SPACE = "\u2581"
#: An unknown character scores so much less than the worst piece.
UNKNOWN_PENALTY = 10.0

Vocabulary = tuple[tuple[str, float], ...]


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces and scores of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return tuple((model.id_to_piece(k), model.get_score(k)) for k in range(model.vocab_size()))


class PieceCounts(dict):
    """Number of tokens by stretch of text, remembered for stretches that were seen."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        if missing := {f"<0x{b:02X}>" for b in range(256)} - {p for p, _ in vocabulary}:
            raise ValueError(f"the vocabulary lacks {len(missing)} byte pieces, which unknown characters need")
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        # Texts may be cut where no piece can cross: before a space, and around line ends.
        cut = not any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p, re.S) for p, _ in vocabulary)
        self.stretch = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if cut else r"(?s).+")

    def __missing__(self, text: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        scores, counts = [0.0], [0]
        ends = self.pieces.iter(text)
        end, found = next(ends, (len(text), None))
        for at, character in enumerate(text):
            best, count, single = None, 0, False
            # Pieces that end here come longest first; of equal scores the first stays.
            while end == at:
                length, score = found
                score += scores[at + 1 - length]
                single |= length == 1
                if best is None or score > best:
                    best, count = score, counts[at + 1 - length] + 1
                end, found = next(ends, (len(text), None))
            if not single and (best is None or scores[at] + self.unknown > best):
                best, count = scores[at] + self.unknown, counts[at] + len(character.encode("utf-8", "replace"))
            scores.append(best)
            counts.append(count)
        if len(text) < 60:
            self[text] = counts[-1]
        return counts[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, self.stretch.findall(SPACE + text.replace(" ", SPACE))))


@lru_cache(maxsize=1)
def piece_counts(vocabulary: Vocabulary) -> PieceCounts:
    return PieceCounts(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add n_tokens, the number of tokens of the whole text; 0 for a text that is null or empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("long")
    def count(text: pd.Series) -> pd.Series:
        counts = piece_counts(shared.value)
        return pd.Series([counts.count(t) for t in text], dtype="int64")

    return docs.withColumn("n_tokens", count("text"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of tokens of every document."""
    vocabulary = read_vocabulary(tokenizer_file(None, "piece_bpe_32k.model"))
    return count_tokens(read(spark, base_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")
