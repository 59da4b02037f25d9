"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir), works on all documents that the stage
before it kept, and returns them with the columns of the documents table; the
last one returns where each piece of each document lies in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.common import read, stored, tokenizer_file
from reelspark.llm.mixing import mixed_documents
from reelspark.llm.near_duplicates import near_duplicates
from reelspark.llm.packing import pack
from reelspark.llm.pseudonyms import pseudonymize, session_key
from reelspark.llm.toxicity import score, train


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not, as learned from the labels table."""
    model = train(docs, read(spark, base_dir, "labels"))
    return score(docs, model).where("predicted = 0").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest doc_id.

    Rows with the same doc_id stay or go together; rows without one stay.
    """
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal data."""
    new = pseudonymize(docs, session_key(spark))
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.length("text").cast("long"))
    return new.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Draw blocks of text until each source has its share; a text may come in parts, or twice."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place all texts in as few sequences of 2048 tokens as possible."""
    return pack(docs, tokenizer_file(None, "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result but the last is written and read again."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
