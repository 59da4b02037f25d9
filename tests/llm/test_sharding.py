import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelspark.llm.sharding import numbered, shard_of, sharded_documents, write_shards


def test_shares_follow_the_weights_and_a_new_shard_takes_rows_only_into_itself(spark):
    weights = [1.0, 2.0, 0.0, 5.0]
    keys = spark.range(80_000).select(F.col("id").alias("doc_id"))
    rows = keys.select("doc_id", shard_of(["doc_id"], weights).alias("now"), shard_of(["doc_id"], [*weights, 4.0]).alias("then"),
                       shard_of(["doc_id"], [1.0, 2.0, 0.0, 0.0]).alias("without")).toPandas()
    assert (rows.now.value_counts(normalize=True) - pd.Series({0: 1 / 8, 1: 2 / 8, 3: 5 / 8})).abs().max() < 0.01
    moved = rows[rows.now != rows.then]
    assert set(moved.then) == {4} and abs(len(moved) / len(rows) - 1 / 3) < 0.01
    assert set(rows[rows.now != rows.without].now) == {3}  # only the rows of the shard that went


def test_written_shards_hold_every_row_once(spark, tmp_path):
    # Made-up rows: a key on half of all rows, missing keys and texts, repeated rows, a column named like the new one.
    rows = [(k % 50 if k % 2 else 7, None if k % 9 == 0 else f"é{k % 20}", 99) for k in range(400)] + [(None, "x", 1), (None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(5)
    shards = write_shards(docs, str(tmp_path / "out"), [1, 1, 1])
    assert sorted(map(str, shards.select("doc_id", "text").collect())) == sorted(map(str, docs.select("doc_id", "text").collect()))
    found = numbered(shards, doc_id=F.col("doc_id")).toPandas()
    assert len(found) == len(rows) and set(found.shard) <= {0, 1, 2}
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert found.groupby("doc_id", dropna=False).shard.nunique().max() == 1
    assert numbered(write_shards(docs.limit(0), str(tmp_path / "none"), [1, 1]), doc_id=F.col("doc_id")).count() == 0


@pytest.mark.parametrize("texts", [["", None, "aé", "b" * 100_000]])
def test_sizes_and_checksums_are_those_of_the_bytes(spark, tmp_path, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = sharded_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    signs = [(t or "").encode() for t in texts]
    assert [(r["size"], r["text_crc32"]) for r in found] == [(len(s) + 1, zlib.crc32(s)) for s in signs]
    assert all(r["grown_shard"] in (r["shard"], 8) and r["law"] == "key" for r in found)
